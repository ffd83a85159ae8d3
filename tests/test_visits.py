"""Site visits credited to campaigns, and the visits that advertising adds, on small built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from exposurekit.operators.visits import attribute_visits, visit_lift

NOON = dt.datetime(2026, 11, 30, 12)
VISITS = "visit_key bigint, visit_ts timestamp_ntz, client_id string, bgid string"
EXPOSURES = "client_id string, bgid string, product string, campaign string, viewership_start_ts_utc timestamp_ntz"


def _before(days: float) -> dt.datetime:
    return NOON - dt.timedelta(days=days)


def test_credit_is_shared_by_touches_in_time(spark):
    seen = [
        ("a", "h1", "LINEAR", "x", _before(0)),
        ("a", "h1", "LINEAR", "x", _before(30)),
        ("a", "h1", "LINEAR", "x", _before(30)),
        ("a", "h1", "LINEAR", None, _before(1)),
        ("a", "h1", "STREAMING_TV", "x", _before(2)),
        ("a", "h1", "LINEAR", "early", _before(30.001)),
        ("a", "h1", "LINEAR", "late", _before(-0.001)),
        ("b", "h1", "LINEAR", "other client", _before(1)),
        ("a", "h2", "LINEAR", "other home", _before(1)),
        ("a", "-1", "LINEAR", "x", _before(1)),
        (None, "h1", "LINEAR", "x", _before(1)),
    ]
    came = [(1, NOON, "a", "h1"), (1, NOON, "a", "h1"), (2, NOON, "a", "h3"), (3, NOON, "a", "-1"),
            (4, NOON, None, "h1"), (5, NOON, "a", None)]
    credit = attribute_visits(spark.createDataFrame(came, VISITS), spark.createDataFrame(seen, EXPOSURES))
    assert {tuple(r) for r in credit.collect()} == {
        ("a", "LINEAR", "x", 1, 0.5),
        ("a", "LINEAR", None, 1, 0.25),
        ("a", "STREAMING_TV", "x", 1, 0.25),
        ("a", None, None, 1, 1.0),
    }


def test_lift_weighs_controls_like_the_exposed(spark):
    # Market m: two exposed homes and four controls. Market n: one of each. Market o has no controls.
    homes = [(f"m{i}", "m", 3) for i in range(6)] + [("n0", "n", 1), ("n1", "n", 1), ("o0", "o", 2)]
    seen = [("a", home, "LINEAR", "x", NOON) for home in ("m0", "m1", "n0", "o0")] + [(None, "m2", "LINEAR", "x", NOON)]
    came = [(i, NOON, "a", home) for i, home in enumerate(["m0", "m0", "n0", "m2", "o0", "elsewhere"])]
    households = spark.createDataFrame(homes, "bgid string, market string, active_weeks int")
    exposures = spark.createDataFrame(seen, EXPOSURES)
    row = visit_lift(spark.createDataFrame(came, VISITS), exposures, households).collect()[0]
    assert (row.client_id, row.exposed, row.controls) == ("a", 3, 5)
    assert row.exposed_rate == pytest.approx(2 / 3)
    assert row.control_rate == pytest.approx((2 / 4) / 3)
    assert row.lift == pytest.approx(0.5)
    none = visit_lift(spark.createDataFrame([], VISITS), exposures, households).collect()[0]
    assert (none.exposed_rate, none.control_rate, none.lift) == (0, 0, 0)
    assert attribute_visits(spark.createDataFrame([], VISITS), exposures).count() == 0
