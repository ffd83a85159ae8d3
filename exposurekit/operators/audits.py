"""Data-quality and operations audits of the exposure sources.

Each audit is a set of joins against de-duplicated key sets followed by one
aggregation, so it scans the large facts once and never shuffles them more
than the key joins require.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposurekit.functions import (
    UNKNOWN_KEY,
    hour_start,
    is_current,
    or_unknown,
    utc_date,
    watched_fraction,
    whole_seconds_between,
)
from exposurekit.operators.joins import bounded_broadcast
from exposurekit.operators.linear import linear_household_ids
from exposurekit.operators.streaming_tv import is_impression
from exposurekit.sources import Tables, views


def _flag(keys: DataFrame, name: str) -> DataFrame:
    return keys.distinct().withColumn(name, F.lit(True))


def tuning_orphan_counts(tables: Tables) -> DataFrame:
    """Tuning rows, repeats included, lacking each lookup the linear exposures need."""
    t = tables.tuning_event.select(
        "ad_evnt_key", "stn_key", "ad_evnt_start_dt", "ord_nbr", "eclipse_regn_nm", "cust_key", "spot_key",
        "dma_cd_key", "sbsc_guid_key",
    )
    zones = bounded_broadcast(tables.ad_zone.where(is_current("eff_end_dt")).select("syscode").distinct())
    airings = (
        tables.ad_airing.select("ad_evnt_key", "stn_key", "ad_evnt_start_dt", "syscode")
        .distinct()
        .join(zones.withColumn("zone_ok", F.lit(True)), "syscode", "left")
        .groupBy("ad_evnt_key", "stn_key", "ad_evnt_start_dt")
        .agg(F.max(F.coalesce("zone_ok", F.lit(False))).alias("has_zone"))
        .withColumn("has_airing", F.lit(True))
    )
    orders = _flag(tables.sales_order.select("ord_nbr", "eclipse_regn_nm"), "has_order")
    customers = bounded_broadcast(_flag(tables.ad_customer.select("cust_key"), "has_customer"))
    spots = bounded_broadcast(_flag(views.spot_dim(tables.ad_customer).select("cust_key", "spot_key"), "has_spot"))
    markets = bounded_broadcast(_flag(tables.market.select("dma_cd_key"), "has_market"))
    subs = _flag(tables.subscriber.select("sbsc_guid_key", F.lit(0).alias("spread")), "has_subscriber")
    # Unknown subscribers match nothing; a second key deals their rows out over many tasks.
    spread = F.when(F.col("sbsc_guid_key") == UNKNOWN_KEY, F.pmod(F.hash("ad_evnt_key"), F.lit(4096))).otherwise(0)
    flagged = (
        t.join(airings, ["ad_evnt_key", "stn_key", "ad_evnt_start_dt"], "left")
        .join(orders, ["ord_nbr", "eclipse_regn_nm"], "left")
        .join(customers, "cust_key", "left")
        .join(spots, ["cust_key", "spot_key"], "left")
        .join(markets, "dma_cd_key", "left")
        .withColumn("spread", spread)
        .join(subs, ["sbsc_guid_key", "spread"], "left")
    )
    missing = {
        "airing": F.col("has_airing").isNull(),
        "order": F.col("has_order").isNull(),
        "customer": F.col("has_customer").isNull(),
        "spot": F.col("has_spot").isNull(),
        "market": F.col("has_market").isNull(),
        "subscriber": (F.col("sbsc_guid_key") == UNKNOWN_KEY) | F.col("has_subscriber").isNull(),
        "zone": F.col("has_airing").isNotNull() & ~F.col("has_zone"),
    }
    totals = flagged.agg(
        F.count(F.lit(1)).alias("total"), *[F.count(F.when(cond, 1)).alias(name) for name, cond in missing.items()]
    )
    stacked = totals.select(
        "total",
        F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).alias("rows")) for n in missing])).alias("c"),
    )
    return stacked.select(
        "c.check", "c.rows", F.when(F.col("total") > 0, F.col("c.rows") / F.col("total")).alias("share")
    )


def duplicate_tuning_audit(tuning_event: DataFrame) -> DataFrame:
    """Per airing date: all tuning rows, distinct rows and the surplus of exact copies."""
    copies = tuning_event.groupBy(*tuning_event.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        copies.groupBy("ad_evnt_start_dt")
        .agg(F.sum("n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("surplus", F.col("total_rows") - F.col("distinct_rows"))
    )


def stream_redelivery_audit(stream_event: DataFrame) -> DataFrame:
    """Per event date: all ad-server rows, distinct event keys and the surplus of re-deliveries."""
    per_key = stream_event.groupBy("evnt_utc_dt", "ad_evnt_key").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_key.groupBy("evnt_utc_dt")
        .agg(F.sum("n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_keys"))
        .withColumn("surplus", F.col("total_rows") - F.col("distinct_keys"))
    )


def stream_date_mismatch(stream_event: DataFrame) -> DataFrame:
    """Ad-server rows whose date column is not their timestamp's UTC date, counted per date pair."""
    return (
        stream_event.withColumn("ts_date", utc_date("evnt_utc_ts"))
        .where(~F.col("evnt_utc_dt").eqNullSafe(F.col("ts_date")))
        .groupBy("evnt_utc_dt", "ts_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(is_impression(), 1)).alias("impressions"))
    )


def multi_market_zips(market: DataFrame, ad_zone: DataFrame, subscriber: DataFrame) -> DataFrame:
    """ZIPs whose current market or usable zone is missing or ambiguous."""
    mz = views.zip_market_xref(market)
    zz = views.zip_zone_xref(ad_zone)
    markets = mz.where(is_current("eff_end_dt")).groupBy("zip_key").agg(F.count_distinct("dma_cd_key").alias("markets"))
    usable = zz.where(
        is_current("eff_end_dt")
        & is_current("sys_eff_end_dt")
        & F.col("utc_offst_num").isNotNull()
        & F.col("inact_ind").isNotNull()
        & (F.col("inact_ind") != 1)
    )
    zones = usable.groupBy("zip_key").agg(F.count_distinct("syscode_key").alias("usable_zones"))
    subs = (
        subscriber.where(is_current("eff_end_dt")).groupBy("zip_key").agg(F.count(F.lit(1)).alias("subscribers"))
    )
    zips = (
        subscriber.where(is_current("eff_end_dt")).select("zip_key")
        .union(mz.select("zip_key"))
        .union(zz.select("zip_key"))
        .where(F.col("zip_key").isNotNull())
        .distinct()
    )
    out = (
        zips.join(markets, "zip_key", "left")
        .join(zones, "zip_key", "left")
        .join(subs, "zip_key", "left")
        .select(
            "zip_key",
            F.coalesce("markets", F.lit(0)).cast("bigint").alias("markets"),
            F.coalesce("usable_zones", F.lit(0)).cast("bigint").alias("usable_zones"),
            F.coalesce("subscribers", F.lit(0)).cast("bigint").alias("subscribers"),
        )
    )
    return out.where((F.col("markets") != 1) | (F.col("usable_zones") != 1))


def client_tuning_volume(tuning_event: DataFrame) -> DataFrame:
    """Tuning rows per customer, their share, distinct known subscribers and a dense volume rank.

    The counts are computed once and written to the shared checkpoint folder; total and rank come from
    them. The rank runs over the distinct row counts, which are far fewer than customers.
    """
    per_customer = tuning_event.groupBy("cust_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(F.col("sbsc_guid_key") != UNKNOWN_KEY, F.col("sbsc_guid_key"))).alias("subscribers"),
    ).checkpoint()
    total = per_customer.agg(F.sum("rows").alias("total"))
    levels = per_customer.select("rows").distinct()
    ranks = levels.withColumn("volume_rank", F.dense_rank().over(Window.orderBy(F.col("rows").desc())).cast("int"))
    return (
        per_customer.join(ranks, "rows", "inner")
        .crossJoin(F.broadcast(total))
        .select("cust_key", "rows", (F.col("rows") / F.col("total")).alias("share"), "subscribers", "volume_rank")
    )


def household_path_disagreement(subscriber: DataFrame, household_link: DataFrame) -> DataFrame:
    """Subscribers whose household ids differ between the crosswalk route and the direct route."""
    lin = linear_household_ids(subscriber, household_link).groupBy("sbsc_guid_key").agg(
        F.array_sort(F.collect_set("bgid")).alias("linear_ids")
    )
    direct = (
        household_link.where(F.col("curr_flg") == "Y")
        .select("sbsc_guid_key", or_unknown("blockgraph_id").alias("bgid"))
        .groupBy("sbsc_guid_key")
        .agg(F.array_sort(F.collect_set("bgid")).alias("streaming_ids"))
    )
    empty = F.array().cast("array<string>")
    joined = lin.join(direct, "sbsc_guid_key", "full").select(
        "sbsc_guid_key",
        F.coalesce("linear_ids", empty).alias("linear_ids"),
        F.coalesce("streaming_ids", empty).alias("streaming_ids"),
    )
    kind = (
        F.when(F.size("streaming_ids") == 0, "linear_only")
        .when(F.size("linear_ids") == 0, "streaming_only")
        .otherwise("different")
    )
    return joined.where(F.col("linear_ids") != F.col("streaming_ids")).withColumn("kind", kind)


def station_completion_quantiles(tuning_event: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate median and 90th percentile of the watched fraction per station.

    ``percentile_approx`` keeps a bounded summary per station and merges
    partial summaries across tasks, so a station with a huge share of rows
    never gathers its values in one place.
    """
    x = watched_fraction(whole_seconds_between("ad_tuning_evnt_start_ts", "ad_tuning_evnt_end_ts"), "spot_lgth")
    vals = tuning_event.select("stn_key", x.cast("double").alias("x")).where(F.col("x").isNotNull())
    return (
        vals.groupBy("stn_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.percentile_approx("x", F.array(F.lit(0.5), F.lit(0.9)), accuracy).alias("q"),
        )
        .select("stn_key", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def tuning_sessions(tuning_event: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Viewing sessions per subscriber: runs of tunings with no start gap over ``gap_minutes``.

    Sorting windows run per (subscriber, UTC hour), never over a whole
    subscriber, so even a subscriber with a large share of all rows is spread
    over many tasks.  What crosses an hour boundary is carried by small
    per-hour aggregates: the previous hour's last start, and the start of
    the session still open at the end of earlier hours.  A session is
    identified by its first start, which is its group key.
    """
    ts, sub = "ad_tuning_evnt_start_ts", "sbsc_guid_key"
    # One shuffle by (subscriber, hour) serves the dedup, the in-hour windows,
    # the per-hour aggregates and the joins back to those aggregates.
    rows = (
        tuning_event.where(F.col(sub) != UNKNOWN_KEY)
        .withColumn("hour", hour_start(ts))
        .repartition(sub, "hour")
        .distinct()
        .select(sub, "ad_evnt_key", ts, "ad_tuning_evnt_end_ts", "hour")
    )
    by_hour = Window.partitionBy(sub).orderBy("hour")
    in_hour = Window.partitionBy(sub, "hour").orderBy(ts)
    last_starts = (
        rows.groupBy(sub, "hour")
        .agg(F.max(ts).alias("hour_last"))
        .select(sub, "hour", F.lag("hour_last").over(by_hour).alias("prev_hour_last"))
    )
    prev = F.coalesce(F.lag(ts).over(in_hour), F.col("prev_hour_last"))
    longest_gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    flagged = (
        rows.join(last_starts, [sub, "hour"], "inner")
        .withColumn("opens", prev.isNull() | (F.col(ts) - prev > longest_gap))
        .withColumn(
            "open_in_hour",
            F.max(F.when(F.col("opens"), F.col(ts))).over(in_hour.rowsBetween(Window.unboundedPreceding, 0)),
        )
    )
    carried = (
        flagged.groupBy(sub, "hour")
        .agg(F.max(F.when(F.col("opens"), F.col(ts))).alias("hour_open"))
        .select(
            sub,
            "hour",
            F.last("hour_open", ignorenulls=True)
            .over(by_hour.rowsBetween(Window.unboundedPreceding, -1))
            .alias("open_before"),
        )
    )
    sessions = flagged.join(carried, [sub, "hour"], "inner").withColumn(
        "session_start", F.coalesce("open_in_hour", "open_before")
    )
    return sessions.groupBy(sub, "session_start").agg(
        F.coalesce(F.max("ad_tuning_evnt_end_ts"), F.max(ts)).alias("session_end"),
        F.count(F.lit(1)).alias("tunings"),
        F.count_distinct("ad_evnt_key").alias("airings"),
    )


def campaign_pacing(ad_campaign: DataFrame, impressions: DataFrame) -> DataFrame:
    """Impressions per live campaign inside and outside its flight, and per flight day."""
    camps = ad_campaign.select(
        "cmpgn_key", F.to_date("cmpgn_start_ts").alias("start_dt"), F.to_date("cmpgn_end_ts").alias("end_dt")
    ).where(F.col("end_dt") >= F.col("start_dt"))
    daily = impressions.groupBy("cmpgn_key", "evnt_utc_dt").agg(F.count(F.lit(1)).alias("n"))
    joined = camps.join(daily, "cmpgn_key", "left")
    inside = F.col("evnt_utc_dt").between(F.col("start_dt"), F.col("end_dt"))
    out = joined.groupBy("cmpgn_key", "start_dt", "end_dt").agg(
        F.coalesce(F.sum(F.when(inside, F.col("n"))), F.lit(0)).cast("bigint").alias("in_flight"),
        F.coalesce(F.sum(F.when(~inside, F.col("n"))), F.lit(0)).cast("bigint").alias("outside"),
    )
    days = (F.datediff("end_dt", "start_dt") + 1).cast("int")
    return out.select(
        "cmpgn_key",
        "start_dt",
        "end_dt",
        days.alias("flight_days"),
        "in_flight",
        "outside",
        (F.col("in_flight") / days).alias("per_flight_day"),
    )
