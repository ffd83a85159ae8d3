"""Where a subscriber lived when an ad was shown."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposurekit.functions import OPEN_END, utc_date
from exposurekit.operators.joins import bounded_broadcast
from exposurekit.operators.streaming_tv import home_zip_markets


def markets_at_viewing(impressions: DataFrame, subscriber: DataFrame, market: DataFrame) -> DataFrame:
    """Each impression with the home market its subscriber had on that day, and whether they have moved since.

    A home version holds from the day after the subscriber's previous end date to its own. Versions with
    the same end date all count, so an impression has one row per distinct market. Those without a home on
    the day, or with a home in no market, have none.
    """
    homes = subscriber.select("sbsc_guid_key", "zip_key", F.col("eff_end_dt").alias("until")).distinct()
    by_end = Window.partitionBy("sbsc_guid_key").orderBy("until")
    periods = (
        homes.select("sbsc_guid_key", "until")
        .distinct()
        .withColumn("after", F.lag("until").over(by_end))
    )
    markets = homes.join(bounded_broadcast(home_zip_markets(market)), "zip_key")
    lived = markets.select("sbsc_guid_key", "until", "geography").distinct().join(periods, ["sbsc_guid_key", "until"])
    now = Window.partitionBy("sbsc_guid_key", "geography")
    lived = lived.withColumn("moved", F.max("until").over(now) != F.lit(OPEN_END))
    day = utc_date("evnt_utc_ts")
    return (
        impressions.select("ad_evnt_key", "cmpgn_key", "sbsc_guid_key", "evnt_utc_ts", day.alias("day"))
        .join(lived, "sbsc_guid_key")
        .where((F.col("after").isNull() | (F.col("day") > F.col("after"))) & (F.col("day") <= F.col("until")))
        .select("ad_evnt_key", "cmpgn_key", "sbsc_guid_key", "evnt_utc_ts", "geography", "moved")
        .distinct()
    )
