"""Campaign planning and measurement: delivery against plan, control groups, station plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposurekit.functions import UNKNOWN, UNKNOWN_KEY, is_current, utc_date, week_start
from exposurekit.operators.linear import linear_exposure_rows
from exposurekit.sources import Tables


def order_delivery_vs_plan(tables: Tables, clients: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Weighted impressions each linear order delivered between two dates, against its planned volume.

    A customer with several client master rows counts once. Orders without a plan, and plans without
    delivery, appear with 0 on the side they lack; ``ratio`` is NULL when nothing was planned.
    """
    rows = linear_exposure_rows(tables, clients, start, end).drop("client_name", "client_id", "cust_key").distinct()
    delivery = rows.groupBy("ord_nbr").agg(
        F.count(F.lit(1)).alias("exposures"), F.sum("impression_contribution").alias("delivered")
    )
    current = is_current("eff_end_dt") & F.col("wk_strt_dt").between(F.lit(start), F.lit(end))
    plan = tables.order_plan.where(current).distinct().groupBy("ord_nbr").agg(F.sum("pln_impr_cnt").alias("planned"))

    def amount(name: str, kind: str) -> F.Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)

    both = delivery.join(plan, "ord_nbr", "full").select(
        "ord_nbr", amount("planned", "bigint"), amount("exposures", "bigint"), amount("delivered", "decimal(28,6)")
    )
    ratio = F.col("delivered").cast("double") / F.col("planned").cast("double")
    return both.withColumn("ratio", F.when(F.col("planned") != 0, ratio))


def household_activity(
    household_ids: DataFrame, home_geo: DataFrame, tuning_event: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """``(bgid, market, active_weeks)`` of every known household.

    The market is the smallest home market of its subscribers, or '-1'; a week is active when one of
    them tuned in between the two dates.
    """
    in_period = (F.col("sbsc_guid_key") != UNKNOWN_KEY) & utc_date("ad_evnt_start_ts").between(F.lit(start), F.lit(end))
    weeks = (
        tuning_event.where(in_period)
        .select("sbsc_guid_key", week_start(utc_date("ad_evnt_start_ts")).alias("week"))
        .distinct()
    )
    homes = (
        home_geo.where(F.col("sbsc_guid_key") != UNKNOWN_KEY)
        .groupBy("sbsc_guid_key")
        .agg(F.min("geography").alias("geography"))
    )
    return (
        household_ids.where(F.col("bgid") != UNKNOWN)
        .join(homes, "sbsc_guid_key", "left")
        .join(weeks, "sbsc_guid_key", "left")
        .groupBy("bgid")
        .agg(
            F.coalesce(F.min("geography"), F.lit(UNKNOWN)).alias("market"),
            F.size(F.collect_set("week")).alias("active_weeks"),
        )
    )


def lift_control_groups(exposures: DataFrame, households: DataFrame) -> DataFrame:
    """Per client, home market and activity: households reached, those not reached, and their weight.

    ``households`` is ``household_activity``. Weighting each unreached household of a group by
    ``weight`` gives the controls the same mix of markets and activity as the reached ones.
    """
    clients = exposures.groupBy("bgid").agg(
        F.collect_set(F.struct(F.lit(False).alias("everyone"), "client_id")).alias("clients")
    )
    # Each household counts once for the whole group and once for every client that reached it.
    group = F.array(F.struct(F.lit(True).alias("everyone"), F.lit(None).cast("string").alias("client_id")))
    counts = (
        households.join(clients, "bgid", "left")
        .select("market", "active_weeks", F.explode(F.when(F.col("clients").isNull(), group).otherwise(
            F.concat(group, "clients"))).alias("c"))
        .groupBy("market", "active_weeks", "c.everyone", "c.client_id")
        .agg(F.count(F.lit(1)).alias("exposed"))
    )
    alike = Window.partitionBy("market", "active_weeks")
    size = F.max(F.when(F.col("everyone"), F.col("exposed"))).over(alike)
    return (
        counts.withColumn("controls", size - F.col("exposed"))
        .where(~F.col("everyone"))
        .select(
            "client_id",
            "market",
            "active_weeks",
            "exposed",
            "controls",
            F.when(F.col("controls") > 0, F.col("exposed") / F.col("controls")).alias("weight"),
        )
    )


def station_reach_plan(tuning_event: DataFrame, household_ids: DataFrame, at_once: int = 12) -> DataFrame:
    """Stations in the order in which each adds the most households not reached before.

    Households collapse to counts per set of stations. Each pass counts what every station would still
    add, then counts the open households of the ``at_once`` best by which of them reach each household.
    Steps are taken from these counts until a station outside could do better. The driver holds one
    number per station and at most ``2 ** at_once`` counts.
    """
    viewers = tuning_event.where((F.col("sbsc_guid_key") != UNKNOWN_KEY) & F.col("stn_key").isNotNull())
    reach = (
        viewers.select("sbsc_guid_key", "stn_key")
        .distinct()
        .join(household_ids.where(F.col("bgid") != UNKNOWN), "sbsc_guid_key")
        .groupBy("bgid")
        .agg(F.array_sort(F.collect_set("stn_key")).alias("stations"))
        .groupBy("stations")
        .agg(F.count(F.lit(1)).alias("households"))
        .checkpoint()
    )
    totals: dict[int, int] = {}
    steps: list[tuple[int, int]] = []
    while True:
        taken = F.array(*[F.lit(station) for station, _ in steps]).cast("array<bigint>")
        left = reach.where(~F.arrays_overlap("stations", taken))
        per_station = left.select(F.explode("stations").alias("stn_key"), "households").groupBy("stn_key")
        gains = {row[0]: row[1] for row in per_station.agg(F.sum("households")).collect()}
        if not gains:
            break
        totals = totals or dict(gains)

        def rank(station: int) -> tuple[int, int]:
            return -gains[station], station

        order = sorted(gains, key=rank)
        best, others = order[:at_once], order[at_once:]
        reached_by = sum((F.array_contains("stations", s).cast("int") * (1 << i) for i, s in enumerate(best)), F.lit(0))
        counts = [(r[0], r[1]) for r in left.groupBy(reached_by.alias("by")).agg(F.sum("households")).collect()]
        while True:
            top = min(best, key=rank)
            if not gains[top] or (others and rank(others[0]) < rank(top)):
                break
            steps.append((top, gains[top]))
            counts = [(by, n) for by, n in counts if not by >> best.index(top) & 1]
            for i, station in enumerate(best):
                gains[station] = sum(n for by, n in counts if by >> i & 1)

    everyone, reached, rows = sum(n for _, n in steps), 0, []
    for step, (station, new) in enumerate(steps, 1):
        reached += new
        rows.append((step, station, totals[station], new, reached, reached / everyone))
    return reach.sparkSession.createDataFrame(
        rows,
        "step int, stn_key bigint, station_households bigint, new_households bigint, "
        "cumulative_households bigint, share double",
    )
