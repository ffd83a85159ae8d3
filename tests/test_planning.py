"""Station plans and name suggestions on small built rows."""

from __future__ import annotations

import random

import pytest

from exposurekit.operators.name_matching import advertiser_match_suggestions
from exposurekit.operators.planning import station_reach_plan


def _greedy(reach: dict[int, set[str]]) -> list[tuple[int, int, int]]:
    found, steps = set(), []
    while True:
        station = min(reach, key=lambda s: (-len(reach[s] - found), s), default=None)
        if station is None or not reach[station] - found:
            return steps
        steps.append((station, len(reach[station]), len(reach[station] - found)))
        found |= reach[station]


@pytest.mark.parametrize("at_once", [1, 3, 12])
def test_station_plan_equals_a_plain_greedy_search(spark, at_once):
    rng = random.Random(at_once)
    pairs = [(s, f"h{s // 2}" if s % 9 else "-1") for s in range(1, 80)] + [(-1, "h1")]
    rows = [(rng.choice([-1, *range(1, 90)]), int(rng.triangular(1, 15, 1))) for _ in range(300)]
    homes = dict(pairs)
    reach: dict[int, set[str]] = {}
    for subscriber, station in rows:
        if subscriber != -1 and homes.get(subscriber, "-1") != "-1":
            reach.setdefault(station, set()).add(homes[subscriber])
    tuning = spark.createDataFrame(rows, "sbsc_guid_key bigint, stn_key bigint")
    plan = station_reach_plan(tuning, spark.createDataFrame(pairs, "sbsc_guid_key bigint, bgid string"), at_once)
    got = plan.orderBy("step").collect()
    assert [(r.stn_key, r.station_households, r.new_households) for r in got] == _greedy(reach)
    assert got[-1].share == 1 and got[-1].cumulative_households == len(set().union(*reach.values()))


def test_station_plan_of_no_rows_is_empty(spark):
    tuning = spark.createDataFrame([], "sbsc_guid_key bigint, stn_key bigint")
    assert station_reach_plan(tuning, spark.createDataFrame([], "sbsc_guid_key bigint, bgid string")).count() == 0


def test_suggestions_take_the_single_best_number(spark):
    # Made-up company names.
    customers = spark.createDataFrame(
        [("Harbor Lane Bakery", " 17 "), ("HARBOR lane", "18"), ("Élan Motors", "30"), ("Elan Motors", "31"),
         ("Twin Oaks", "40"), ("Oaks, Twin", "41"), ("No Number", None), (None, "55")],
        "cust_nm string, cust_nbr string",
    )
    names = ["bakery harbor-lane", "ÉLAN motors", "twin oaks", "no number", "55", None, "", "harbor"]
    advertisers = spark.createDataFrame(
        [(i, i, "x", n) for i, n in enumerate(names)],
        "ad_key bigint, advtsr_id bigint, advtsr_xtrn_id string, advtsr_nm string",
    )
    got = {r.ad_key: (r.score, r.candidates, r.cust_nbr) for r in advertiser_match_suggestions(advertisers, customers).collect()}
    assert got == {
        0: (0.75, 1, "17"),
        1: (2 / 3, 1, "30"),
        2: (2 / 3, 2, None),
        3: (None, 0, None),
        4: (1.0, 1, "55"),
        5: (None, 0, None),
        6: (None, 0, None),
        7: (None, 0, None),
    }
