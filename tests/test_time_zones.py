"""Time arithmetic gives the same values in any session time zone, also across a clock change."""

from __future__ import annotations

import pytest

from exposurekit.functions import hour_start, local_time, second_text, whole_seconds_between


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_results_do_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # New York skips the hour from 02:00 on this day.
        row = spark.sql(
            "SELECT timestamp_ntz'2027-03-14 01:59:50.9' AS a, timestamp_ntz'2027-03-14 02:00:10.1' AS b, -5 AS o"
        ).select(
            whole_seconds_between("a", "b").alias("seconds"),
            second_text("b").alias("text"),
            hour_start("b").cast("string").alias("hour"),
            local_time("b", "o").cast("string").alias("local"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == (20, "2027-03-14 02:00:10", "2027-03-14 02:00:00", "2027-03-13 21:00:10.1")
