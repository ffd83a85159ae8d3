"""What advertising does for a client's site: visits credited to campaigns, and visits it adds.

Visits have the columns ``visit_key, visit_ts, client_id, bgid``, one row per visit, client and household.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposurekit.functions import UNKNOWN, packed_id
from exposurekit.operators.planning import lift_control_groups


def _known(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("client_id").isNotNull() & (F.col("bgid") != UNKNOWN))


def attribute_visits(visits: DataFrame, exposures: DataFrame, days: int = 30) -> DataFrame:
    """Visits and credit per client, product and campaign.

    A visit is credited in equal parts to the distinct times its household saw each campaign of the client
    in the ``days`` before it, its own time included. Visits without one count under a NULL product and
    campaign, so that a client's credit adds up to its visits. Rows without a client or a known household
    don't count.

    Joining, counting touches and sharing credit all work by client and household, after one shuffle.
    """
    home = ["client_id", "bgid"]
    seen = F.col("viewership_start_ts_utc")
    by_home = ["client_id", packed_id("bgid").alias("bgid")]
    touches = _known(exposures).select(*by_home, "product", "campaign", seen).repartition(*home).distinct()
    visits = _known(visits).select(*by_home, "visit_key", "visit_ts").repartition(*home).distinct()
    in_time = seen.between(F.col("visit_ts") - F.make_dt_interval(F.lit(days)), F.col("visit_ts"))
    v, t = visits.alias("v"), touches.alias("t")
    same_home = (F.col("v.client_id") == F.col("t.client_id")) & (F.col("v.bgid") == F.col("t.bgid"))
    shares = (
        v.join(t, same_home & in_time, "left")
        .groupBy("v.client_id", "v.bgid", "visit_key", "visit_ts", "product", "campaign")
        .agg(F.count("*").alias("touches"))
    )
    visit = Window.partitionBy("client_id", "bgid", "visit_key", "visit_ts")
    return (
        shares.withColumn("credit", F.col("touches") / F.sum("touches").over(visit))
        .groupBy("client_id", "product", "campaign")
        .agg(F.count("*").alias("visits"), F.sum("credit").alias("credit"))
    )


def visit_lift(visits: DataFrame, exposures: DataFrame, households: DataFrame) -> DataFrame:
    """Per client, the share of exposed households that visit its site, against that of their controls.

    ``households`` is ``household_activity``. Controls live in the same market and are as active as the
    exposed households; their weights make both sides alike. Groups without controls, and exposures
    without a client, are left out. ``lift`` is the difference of the two rates.
    """
    group = ["client_id", "market", "active_weeks"]
    # Both are read twice, and exposures are dear to compute.
    reached = exposures.where("client_id IS NOT NULL").select("client_id", "bgid").distinct().checkpoint()
    households = households.checkpoint()
    groups = lift_control_groups(reached, households).where("controls > 0")
    visitors = (
        _known(visits)
        .select("client_id", "bgid")
        .distinct()
        .join(reached.withColumn("reached", F.lit(True)), ["client_id", "bgid"], "left")
        .join(households, "bgid")
        .groupBy(*group)
        .agg(F.count("reached").alias("exposed_visitors"), F.count_if(F.col("reached").isNull()).alias("others"))
    )
    rate = F.coalesce(F.sum("exposed_visitors"), F.lit(0)) / F.sum("exposed")
    control_rate = F.coalesce(F.sum(F.col("weight") * F.col("others")), F.lit(0.0)) / F.sum("exposed")
    return (
        groups.join(visitors, group, "left")
        .groupBy("client_id")
        .agg(
            F.sum("exposed").alias("exposed"),
            F.sum("controls").alias("controls"),
            rate.alias("exposed_rate"),
            control_rate.alias("control_rate"),
        )
        .withColumn("lift", F.col("exposed_rate") - F.col("control_rate"))
    )
