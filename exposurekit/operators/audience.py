"""Audience of linear ads second by second."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposurekit.functions import UNKNOWN_KEY


def _seconds_after_start(moment: str) -> F.Column:
    """First whole second of the ad at or after ``moment``, exact to the microsecond in any time zone."""
    since = (F.col(moment) - F.col("ad_evnt_start_ts")).cast("interval second").cast("decimal(18,6)")
    return F.least(F.greatest(F.ceil(since), F.lit(0)), F.col("spot_lgth")).cast("int")


def second_by_second_audience(tuning_event: DataFrame) -> DataFrame:
    """Tunings of each ad copy and length that watch second 0, and every later second at which their number changes.

    Each tuning adds one at its first second and takes one away after its last, so the sums to be kept are
    one number per second of an ad, however many tunings it has.
    """
    watched = (
        tuning_event.where(
            (F.col("sbsc_guid_key") != UNKNOWN_KEY)
            & (F.col("spot_lgth") > 0)
            & F.col("ad_tuning_evnt_end_ts").isNotNull()
        )
        .distinct()
        .select(
            "spot_key",
            "spot_lgth",
            _seconds_after_start("ad_tuning_evnt_start_ts").alias("joined"),
            _seconds_after_start("ad_tuning_evnt_end_ts").alias("left"),
        )
    )
    stays = F.col("joined") < F.col("left")
    changes = F.array(
        # Every tuning counts at second 0, whether it watches or not.
        F.struct(F.lit(0).alias("second"), F.lit(0).alias("change"), F.lit(1).alias("tunings")),
        F.struct(F.col("joined").alias("second"), stays.cast("int").alias("change"), F.lit(0).alias("tunings")),
        F.struct(F.col("left").alias("second"), (-stays.cast("int")).alias("change"), F.lit(0).alias("tunings")),
    )
    seconds = (
        watched.select("spot_key", "spot_lgth", F.inline(changes))
        .groupBy("spot_key", "spot_lgth", "second")
        .agg(F.sum("change").alias("change"), F.sum("tunings").alias("tunings"))
        .where((F.col("second") == 0) | (F.col("change") != 0))
    )
    ad = Window.partitionBy("spot_key", "spot_lgth")
    so_far = ad.orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    return (
        seconds.withColumns({"tuned": F.sum("change").over(so_far), "tunings": F.sum("tunings").over(ad)})
        .where(F.col("second") < F.col("spot_lgth"))
        .select("spot_key", "spot_lgth", "second", "tuned", "tunings", (F.col("tuned") / F.col("tunings")).alias("share"))
    )
