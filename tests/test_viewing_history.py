"""Homes at viewing time, calendar windows and reach by day ranges, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from exposurekit.operators.homes import markets_at_viewing
from exposurekit.plans import reports

OPEN = dt.date(2099, 12, 31)


def test_markets_follow_the_home_of_the_day(spark):
    rng = random.Random(6)
    start = dt.date(2026, 11, 2)
    homes = [
        (s, f"a{s}", rng.randint(1, 6), rng.choice([OPEN, *(start + dt.timedelta(days=d) for d in (0, 3, 3, 9, 20))]))
        for s in range(12)
        for _ in range(rng.randint(0, 5))
    ]
    zips = {1: ["m1"], 2: ["m1", "m2"], 3: ["m3"], 4: [], 5: ["m2"], 6: [None]}
    codes = sorted({m for found in zips.values() for m in found}, key=str)
    market = spark.createDataFrame(
        [(i, m, [(z, OPEN) for z, found in zips.items() if m in found] + [(4, start)]) for i, m in enumerate(codes)],
        "dma_cd_key bigint, dma_cd string, zips array<struct<zip_key bigint, eff_end_dt date>>",
    )
    seen = [(i, 7, rng.randrange(12), dt.datetime(2026, 11, 2) + dt.timedelta(hours=rng.randrange(600))) for i in range(300)]
    expected = set()
    for event, campaign, subscriber, at in seen:
        own = [h for h in homes if h[0] == subscriber]
        until = min((h[3] for h in own if h[3] >= at.date()), default=None)
        now = {m or "-1" for h in own if h[3] == OPEN for m in zips[h[2]]}
        for geography in {m or "-1" for h in own if h[3] == until for m in zips[h[2]]}:
            expected.add((event, campaign, subscriber, at, geography, geography not in now))
    found = markets_at_viewing(
        spark.createDataFrame(seen, "ad_evnt_key bigint, cmpgn_key bigint, sbsc_guid_key bigint, evnt_utc_ts timestamp_ntz"),
        spark.createDataFrame(homes, "sbsc_guid_key bigint, sia_id string, zip_key bigint, eff_end_dt date"),
        market,
    ).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert {row[5] for row in expected} == {True, False}


def _calendar(spark, first, lengths):
    rows = []
    for length in lengths:
        rows += [(first + dt.timedelta(days=i), first, first + dt.timedelta(days=length - 1)) for i in range(length)]
        first += dt.timedelta(days=length)
    return spark.createDataFrame(rows, "clndr_dt date, clndr_week_start_dt date, clndr_week_end_dt date")


def test_reach_job_answers_whole_weeks_by_default(spark, data_root):
    folder = str(data_root / "sf0.001")
    found = reports.reach_for_any_period(spark, folder)
    assert found.select("range_start", "range_end").distinct().count() == 21
    whole = found.where("range_start = '2026-11-02' AND range_end = '2026-12-13'").agg(F.sum("exposures")).first()[0]
    assert whole == reports.period_exposures(spark, folder).where(
        F.to_date("viewership_start_ts_utc").between("2026-11-02", "2026-12-13")
    ).count()
