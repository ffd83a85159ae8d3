"""Delivery reports over exposure rows in the extract layout.

Every report is a grouped aggregation with partial (map-side) aggregation.
Household counts exclude the unknown household '-1'.  Windows only run over
already-aggregated rows whose groups are bounded (a client's stations, a
campaign's creatives or days), never over raw exposure rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposurekit.functions import UNKNOWN, local_time, packed_id, utc_date, week_start
from exposurekit.operators.reach import SKETCH_LOG_SIZE

WEIGHTED_TYPE = "decimal(28,6)"


def _households() -> F.Column:
    return F.count_distinct(F.when(F.col("bgid") != UNKNOWN, packed_id("bgid")))


def _weighted() -> F.Column:
    return F.sum("impression_contribution").cast(WEIGHTED_TYPE)


def _known_households(e: DataFrame) -> DataFrame:
    return e.where(F.col("bgid") != UNKNOWN)


def weekly_client_impressions(e: DataFrame) -> DataFrame:
    """Rows, weighted impressions and households per client, product and Monday-started week."""
    return (
        e.withColumn("week_start", week_start(utc_date("viewership_start_ts_utc")))
        .groupBy("client_id", "client_name", "product", "week_start")
        .agg(F.count(F.lit(1)).alias("exposures"), _weighted().alias("weighted"), _households().alias("households"))
    )


def campaign_household_reach(e: DataFrame) -> DataFrame:
    """Households, rows and first and last view per client, product and campaign."""
    return e.groupBy("client_id", "product", "campaign").agg(
        F.count(F.lit(1)).alias("exposures"),
        _households().alias("households"),
        F.min("viewership_start_ts_utc").alias("first_seen"),
        F.max("viewership_start_ts_utc").alias("last_seen"),
    )


def approx_campaign_reach(e: DataFrame, log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Exact rows and a HyperLogLog household estimate per client, product and campaign.

    A sketch grows with its households up to ``2 ** log_size`` bytes, so many small campaigns take little memory.
    """
    return e.groupBy("client_id", "product", "campaign").agg(
        F.count(F.lit(1)).alias("exposures"),
        F.hll_sketch_estimate(
            F.hll_sketch_agg(F.when(F.col("bgid") != UNKNOWN, F.col("bgid")), F.lit(log_size))
        ).alias("households_est"),
    )


def campaign_frequency_distribution(e: DataFrame, top_bucket: int = 10) -> DataFrame:
    """Households per campaign and product by exposure count, with ``top_bucket`` meaning that many or more."""
    per_household = _known_households(e).groupBy("campaign", "product", "bgid").agg(F.count(F.lit(1)).alias("freq"))
    return (
        per_household.withColumn("bucket", F.least(F.col("freq"), F.lit(top_bucket)).cast("int"))
        .groupBy("campaign", "product", "bucket")
        .agg(F.count(F.lit(1)).alias("households"))
    )


def cross_platform_overlap(e: DataFrame) -> DataFrame:
    """Per client, households reached on linear only, streaming only, or both."""
    per_household = _known_households(e).groupBy("client_id", "bgid").agg(
        F.max(F.col("product") == "LINEAR").alias("lin"), F.max(F.col("product") == "STREAMING_TV").alias("str")
    )
    out = per_household.groupBy("client_id").agg(
        F.count(F.when(F.col("lin") & ~F.col("str"), 1)).alias("linear_only"),
        F.count(F.when(~F.col("lin") & F.col("str"), 1)).alias("streaming_only"),
        F.count(F.when(F.col("lin") & F.col("str"), 1)).alias("both"),
    )
    return out.withColumn("total", F.col("linear_only") + F.col("streaming_only") + F.col("both"))


def incremental_reach_by_week(e: DataFrame) -> DataFrame:
    """Households each client reached up to the end of each week: linear, streaming, streaming alone, either.

    A household counts from its first week on each product. It leaves ``incremental_households`` in the
    week in which linear reaches it too.
    """
    week = week_start(utc_date("viewership_start_ts_utc"))
    known = F.col("bgid") != UNKNOWN
    per_household = e.groupBy("client_id", "bgid").agg(
        F.collect_set(week).alias("weeks"),
        F.min(F.when(known & (F.col("product") == "LINEAR"), week)).alias("linear"),
        F.min(F.when(known & (F.col("product") == "STREAMING_TV"), week)).alias("streaming"),
    )
    rows = per_household.withColumn("week_start", F.explode("weeks"))
    alone = F.col("linear").isNull() | (F.col("streaming") < F.col("linear"))
    joins = {
        "linear_households": F.count(F.when(F.col("week_start") == F.col("linear"), 1)),
        "streaming_households": F.count(F.when(F.col("week_start") == F.col("streaming"), 1)),
        "incremental_households": F.count(F.when((F.col("week_start") == F.col("streaming")) & alone, 1))
        - F.count(F.when((F.col("week_start") == F.col("linear")) & (F.col("streaming") < F.col("linear")), 1)),
        "total_households": F.count(F.when(F.col("week_start") == F.least("linear", "streaming"), 1)),
    }
    weekly = rows.groupBy("client_id", "week_start").agg(*[c.alias(name) for name, c in joins.items()])
    so_far = Window.partitionBy("client_id").orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    return weekly.select("client_id", "week_start", *[F.sum(name).over(so_far).alias(name) for name in joins])


def market_daily_exposures(e: DataFrame) -> DataFrame:
    """Rows, weighted impressions and households per market, product and UTC view date."""
    return (
        e.withColumn("view_date", utc_date("viewership_start_ts_utc"))
        .groupBy("geography", "product", "view_date")
        .agg(F.count(F.lit(1)).alias("exposures"), _weighted().alias("weighted"), _households().alias("households"))
    )


def top_stations_per_client(e: DataFrame, top: int = 5) -> DataFrame:
    """Each client's leading linear stations by rows; ties share a rank and are all kept."""
    counts = e.where(F.col("product") == "LINEAR").groupBy("client_id", "station").agg(
        F.count(F.lit(1)).alias("exposures")
    )
    w = Window.partitionBy("client_id").orderBy(F.col("exposures").desc())
    return counts.withColumn("station_rank", F.rank().over(w).cast("int")).where(F.col("station_rank") <= top)


def daypart_exposures(e: DataFrame) -> DataFrame:
    """Rows and weighted impressions per product and local hour of the view."""
    local = local_time("viewership_start_ts_utc", "spot_local_utc_offset")
    return (
        e.withColumn("local_hour", F.hour(local).cast("int"))
        .groupBy("product", "local_hour")
        .agg(F.count(F.lit(1)).alias("exposures"), _weighted().alias("weighted"))
    )


def frequency_cap_breaches(e: DataFrame, cap: int = 3) -> DataFrame:
    """Households shown one client's campaign more than ``cap`` times in one local day."""
    local_date = F.coalesce(
        F.to_date(local_time("viewership_start_ts_utc", "spot_local_utc_offset")), utc_date("viewership_start_ts_utc")
    )
    return (
        _known_households(e)
        .withColumn("local_date", local_date)
        .groupBy("client_id", "campaign", "bgid", "local_date")
        .agg(F.count(F.lit(1)).alias("exposures"), F.array_sort(F.collect_set("product")).alias("products"))
        .where(F.col("exposures") > cap)
    )


def client_exposure_trend(e: DataFrame) -> DataFrame:
    """Week-over-week change in rows per client and product."""
    weekly = (
        e.withColumn("week_start", week_start(utc_date("viewership_start_ts_utc")))
        .groupBy("client_id", "product", "week_start")
        .agg(F.count(F.lit(1)).alias("exposures"))
    )
    by_week = Window.partitionBy("client_id", "product").orderBy("week_start")
    follows = F.lag("week_start").over(by_week) == F.date_sub("week_start", 7)
    before = F.when(follows, F.lag("exposures").over(by_week)).otherwise(0)
    return weekly.withColumn("prev_exposures", before.cast("bigint")).withColumn(
        "change", F.col("exposures") - F.col("prev_exposures")
    )


def campaign_reach_curve(e: DataFrame) -> DataFrame:
    """New and cumulative households per campaign, product and view date."""
    household = ["campaign", "product", "household"]
    day = utc_date("viewership_start_ts_utc").alias("view_date")
    # Dealt out by household at once, as the window needs them.
    viewed = e.select("campaign", "product", packed_id("bgid").alias("household"), day).repartition(*household).distinct()
    by_household = Window.partitionBy(*household).orderBy("view_date")
    is_new = (F.row_number().over(by_household) == 1) & (F.col("household") != packed_id(F.lit(UNKNOWN)))
    daily = (
        viewed.withColumn("is_new", is_new)
        .groupBy("campaign", "product", "view_date")
        .agg(F.count(F.when(F.col("is_new"), 1)).alias("new_households"))
    )
    w = Window.partitionBy("campaign", "product").orderBy("view_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_households", F.sum("new_households").over(w).cast("bigint")).select(
        "campaign", "product", "view_date", F.col("new_households").cast("bigint"), "cumulative_households"
    )


def creative_rotation_share(e: DataFrame) -> DataFrame:
    """Each creative's share of its streaming campaign's rows."""
    counts = e.where(F.col("product") == "STREAMING_TV").groupBy("campaign", "spot_id").agg(
        F.count(F.lit(1)).alias("exposures")
    )
    w = Window.partitionBy("campaign")
    return counts.withColumn("share", F.col("exposures") / F.sum("exposures").over(w))


def device_mix(e: DataFrame) -> DataFrame:
    """Streaming rows per client and device, with the device's share of the client's rows."""
    counts = e.where(F.col("product") == "STREAMING_TV").groupBy("client_id", "station").agg(
        F.count(F.lit(1)).alias("exposures")
    )
    w = Window.partitionBy("client_id")
    return counts.withColumn("share", F.col("exposures") / F.sum("exposures").over(w))


def geography_rollup(e: DataFrame) -> DataFrame:
    """Totals at four levels: client-product-market, client-product, client and grand total."""
    rolled = e.rollup("client_id", "product", "geography").agg(
        F.count(F.lit(1)).alias("exposures"), _weighted().alias("weighted"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "client_id", "product", "geography", "exposures", "weighted")


def household_first_exposure(e: DataFrame) -> DataFrame:
    """When and on which product each household first saw each client campaign (linear wins ties)."""
    first = F.min(
        F.struct(
            F.col("viewership_start_ts_utc").alias("ts"),
            F.when(F.col("product") == "LINEAR", 0).otherwise(1).alias("pref"),
            F.col("product").alias("product"),
        )
    )
    return (
        _known_households(e)
        .groupBy("client_id", "campaign", "bgid")
        .agg(first.alias("f"), F.count(F.lit(1)).alias("exposures"))
        .select(
            "client_id",
            "campaign",
            "bgid",
            F.col("f.ts").alias("first_ts"),
            F.col("f.product").alias("first_product"),
            "exposures",
        )
    )


def market_households(household_link: DataFrame, home_geo: DataFrame) -> DataFrame:
    """Distinct ``(geography, bgid)``: known households of current subscribers, by home market.

    A subscriber's households come from its current household rows; its
    home markets from ``home_geo`` (``subscriber_home_geo``), so a ZIP in two
    markets counts the household in both.
    """
    households = household_link.where((F.col("curr_flg") == "Y") & F.col("blockgraph_id").isNotNull()).select(
        "sbsc_guid_key", F.col("blockgraph_id").alias("bgid")
    )
    return households.join(home_geo.select("sbsc_guid_key", "geography"), "sbsc_guid_key", "inner").select(
        "geography", "bgid"
    ).distinct()


def market_household_penetration(e: DataFrame, universe: DataFrame) -> DataFrame:
    """Per client and market: households reached, those living in the market, and the market's share reached.

    ``universe`` is ``market_households``.  Linear rows carry the market of
    the airing and streaming rows the home market, so a household can be
    reached in a market it does not live in; ``penetration`` counts only
    reached households of the market's own universe.  NULL when the market
    has no known households.
    """
    place = ["geography", packed_id("bgid").alias("household")]
    # Dealt out by market and household at once, as the join needs them.
    reached = _known_households(e).select("client_id", *place).repartition("geography", "household").distinct()
    home = universe.select(*place, F.lit(True).alias("lives_here"))
    per_client = (
        reached.join(home, ["geography", "household"], "left")
        .groupBy("client_id", "geography")
        .agg(
            F.count(F.lit(1)).alias("reached_households"),
            F.count("lives_here").alias("reached_in_market"),
        )
    )
    sizes = universe.groupBy("geography").agg(F.count(F.lit(1)).alias("market_households"))
    return per_client.join(sizes, "geography", "left").select(
        "client_id",
        "geography",
        "reached_households",
        "reached_in_market",
        F.coalesce("market_households", F.lit(0)).alias("market_households"),
        (F.col("reached_in_market") / F.col("market_households")).alias("penetration"),
    )
