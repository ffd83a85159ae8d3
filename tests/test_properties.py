"""Properties checked against brute-force versions: sampling, approximations, identity clusters, plans."""

from __future__ import annotations

import collections
import datetime as dt
import random
import math

import pytest
from pyspark.sql import functions as F

from exposurekit.functions import watched_fraction, whole_seconds_between
from exposurekit.operators import audits, identity, reports as report_ops, sampling
from exposurekit.plans import reports
from exposurekit.sources import Tables


@pytest.fixture(scope="module")
def batch(spark, data_root):
    return reports.period_exposures(spark, str(data_root / "sf0.001")).persist()


def test_sample_counts_are_exact_and_never_exceed_the_input(batch):
    n = 25
    s1 = sampling.exposure_sample(batch, n, seed=11)
    rows = collections.Counter(map(tuple, s1.collect()))
    items = collections.Counter(map(tuple, batch.collect()))
    assert not rows - items
    per_client_in = collections.Counter(r[4] for r in items.elements())
    per_client_out = collections.Counter(r[4] for r in rows.elements())
    assert per_client_out == {c: min(n, k) for c, k in per_client_in.items()}
    assert collections.Counter(map(tuple, sampling.exposure_sample(batch, n, seed=11).collect())) == rows


def test_sample_of_identical_copies_counts_each_copy(spark, batch):
    one = batch.limit(1)
    copies = one.unionByName(one).unionByName(one)
    assert sampling.exposure_sample(copies, 2, seed=3).count() == 2
    assert sampling.exposure_sample(copies, 5, seed=3).count() == 3


def test_approx_reach_within_five_percent(spark, data_root):
    e = reports.period_exposures(spark, str(data_root / "sf0.01"))
    exact = {(r[0], r[1], r[2]): r.households for r in report_ops.campaign_household_reach(e).collect()}
    approx = {(r[0], r[1], r[2]): r.households_est for r in report_ops.approx_campaign_reach(e).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v, (k, v, approx[k])


def test_station_quantiles_within_two_percent(spark, data_root):
    t = Tables(spark, str(data_root / "sf0.01")).tuning_event
    got = {r.stn_key: r for r in audits.station_completion_quantiles(t).collect()}
    values = collections.defaultdict(list)
    vals = t.select(
        "stn_key",
        watched_fraction(whole_seconds_between("ad_tuning_evnt_start_ts", "ad_tuning_evnt_end_ts"), "spot_lgth")
        .cast("double")
        .alias("x"),
    ).where(F.col("x").isNotNull())
    for r in vals.collect():
        values[r.stn_key].append(r.x)
    assert got.keys() == values.keys()
    for stn, xs in values.items():
        xs.sort()
        assert got[stn].rows == len(xs)
        for q, approx in ((0.5, got[stn].p50), (0.9, got[stn].p90)):
            exact = xs[max(0, math.ceil(q * len(xs)) - 1)]
            assert abs(approx - exact) <= 0.02 * abs(exact) + 1e-12, (stn, q, exact, approx)


def _brute_components(subscriber_rows, household_rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb

    keys = set()
    for key, sia in subscriber_rows:
        if key is not None and key != -1:
            keys.add(key)
            find(("S", key))
            if sia is not None:
                union(("S", key), ("A", sia))
    for key, sia, bgid, flag in household_rows:
        if key is not None and key != -1:
            keys.add(key)
            find(("S", key))
            if flag == "Y":
                union(("A", sia), ("S", key))
                if bgid is not None:
                    union(("A", sia), ("B", bgid))
    groups = collections.defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    out = {}
    for members in groups.values():
        subs = [v for k, v in members if k == "S"]
        hh = {v for k, v in members if k == "B"}
        for s in subs:
            out[s] = (min(subs), len(subs), len(hh))
    return {k: out[k] for k in keys}


@pytest.mark.parametrize("table_set", ["odd", "sf0.001"])
def test_identity_components_match_union_find(spark, data_root, table_set):
    t = Tables(spark, str(data_root / table_set))
    got = {r.sbsc_guid_key: (r.component, r.subscribers, r.households)
           for r in identity.household_identity_components(t.subscriber, t.household_link).collect()}
    want = _brute_components(
        [(r.sbsc_guid_key, r.sia_id) for r in t.subscriber.collect()],
        [(r.sbsc_guid_key, r.sia_id, r.blockgraph_id, r.curr_flg) for r in t.household_link.collect()],
    )
    assert got == want


def _plan(df) -> str:
    """The physical plan as text, with scan metadata such as pushed filters written out in full."""
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_campaign_matching_is_an_equi_join(spark, data_root):
    plan = _plan(reports.matched_campaigns(spark, str(data_root / "sf0.001")))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_branches_run_without_python_and_push_date_filters(spark, data_root):
    src = str(data_root / "sf0.001")
    for df in (reports.period_exposures(spark, src), reports.weekly_client_impressions(spark, src)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
    lin = _plan(reports.period_linear_exposures(spark, src))
    assert "GreaterThanOrEqual(ad_evnt_start_dt,2026-11-02)" in lin
    stream = _plan(reports.period_streaming_exposures(spark, src))
    assert "GreaterThanOrEqual(evnt_utc_dt,2026-11-02)" in stream


def test_duplicated_source_rows_change_no_exposure(spark, data_root, scratch_dir):
    src = data_root / "sf0.001"
    tables = Tables(spark, str(src))
    doubled = {}
    for name in ("tuning_event", "ad_airing", "stream_event", "sales_order"):
        df = tables.table(name)
        path = f"{scratch_dir}/{name}.parquet"
        df.unionByName(df).write.parquet(path)
        doubled[name] = path
    from exposurekit.operators import clients, linear as lin_ops
    from exposurekit.plans.batch import exposure_parts

    k = clients.conform_clients(tables.ad_customer, tables.customer_master)
    twice = Tables(spark, str(src), overrides=doubled)
    a = exposure_parts(tables, k, reports.DEFAULT_PERIOD.start, reports.DEFAULT_PERIOD.end)
    b = exposure_parts(twice, k, reports.DEFAULT_PERIOD.start, reports.DEFAULT_PERIOD.end)
    for x, y in ((a.linear, b.linear), (a.streaming, b.streaming)):
        assert collections.Counter(map(tuple, x.collect())) == collections.Counter(map(tuple, y.collect()))
    assert lin_ops.LINEAR_COLUMNS == a.linear.columns


def _brute_sessions(rows, gap=dt.timedelta(minutes=30)):
    out = {}
    by_sub = collections.defaultdict(list)
    for key, sub, start, end in set(rows):
        if sub != -1:
            by_sub[sub].append((start, end, key))
    for sub, items in by_sub.items():
        items.sort(key=lambda x: x[0])
        current, prev = None, None
        for start, end, key in items:
            if prev is None or start - prev > gap:
                current = start
                out[(sub, current)] = {"ends": [], "starts": [], "keys": set(), "n": 0}
            s = out[(sub, current)]
            s["n"] += 1
            s["keys"].add(key)
            s["starts"].append(start)
            if end is not None:
                s["ends"].append(end)
            prev = start
    return {
        k: (max(v["ends"]) if v["ends"] else max(v["starts"]), v["n"], len(v["keys"])) for k, v in out.items()
    }


def test_sessions_match_a_brute_force_sessionizer(spark):
    rng = random.Random(17)
    rows = []
    base = dt.datetime(2026, 11, 2, 10, 40)
    for sub in (1, 2, 3, -1):
        t = base
        for i in range(120 if sub == 1 else 25):
            t = t + dt.timedelta(minutes=rng.choice([0, 5, 25, 30, 31, 59, 95, 240]), seconds=rng.choice([0, 1]))
            end = None if rng.random() < 0.2 else t + dt.timedelta(seconds=rng.randint(-10, 60))
            rows.append((rng.randint(1, 6), sub, t, end))
    rows += rows[:7]
    schema = (
        "ad_evnt_key bigint, sbsc_guid_key bigint, ad_tuning_evnt_start_ts timestamp_ntz, "
        "ad_tuning_evnt_end_ts timestamp_ntz"
    )
    got = {
        (r.sbsc_guid_key, r.session_start): (r.session_end, r.tunings, r.airings)
        for r in audits.tuning_sessions(spark.createDataFrame(rows, schema)).collect()
    }
    assert got == _brute_sessions(rows)
