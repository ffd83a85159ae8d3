"""Loads into the partitioned extract table: retention, replace, purge, refusal and rerun."""

from __future__ import annotations

import collections
import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from exposurekit.operators import clients, extract, store
from exposurekit.plans import loads
from exposurekit.plans.batch import build_exposure_batch
from exposurekit.sources import Tables

RUN = dt.datetime(2026, 12, 16, 6, 0, 0)


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.fixture
def table(spark, scratch_dir):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS ektest LOCATION '{scratch_dir}/db'")
    return f"ektest.extract_{uuid.uuid4().hex[:10]}"


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, str(data_root / "sf0.001"))


def _rows(spark, spec):
    """Minimal extract rows: one per (load number, process date, campaign)."""
    data = [
        ("C" + str(c), "LINEAR", "CLASSIC", "n", "id", "g", "b", "s", Decimal(1), "t", 30,
         dt.datetime(2026, 11, 3), -5, dt.datetime(2026, 11, 3), seq, day, dt.datetime.combine(day, dt.time(6)), None)
        for seq, day, c in spec
    ]
    return extract.conform_extract(spark.createDataFrame(data, extract.EXTRACT_SCHEMA))


def test_expired_dates_rank_newest_first(spark):
    days = [dt.date(2026, 11, 18), dt.date(2026, 11, 25), dt.date(2026, 12, 2), dt.date(2026, 12, 9)]
    x = _rows(spark, [(i + 1, d, 0) for i, d in enumerate(days)] + [(9, days[0], 1)])
    def got(n):
        return sorted(r[0] for r in extract.expired_process_dates(x, n).collect())

    assert got(3) == days[:2]
    assert got(1) == days
    assert got(10) == []
    assert extract.expired_process_dates(x.limit(0), 3).count() == 0
    with pytest.raises(ValueError):
        extract.expired_process_dates(x, 0)


def test_replace_drops_the_load_on_every_date_and_appends(spark, table):
    d1, d2, d3 = dt.date(2026, 12, 2), dt.date(2026, 12, 9), dt.date(2026, 12, 16)
    store.create_extract_table(spark, table)
    store.append_rows(table, _rows(spark, [(3, d1, 1), (4, d1, 2), (4, d2, 3)]))
    new = _rows(spark, [(4, d3, 7), (4, d3, 7)])
    loads.replace_load(spark, table, new, 4)
    got = sorted((r.ld_seq_nbr, r.process_dt, r.campaign) for r in store.read_extract(spark, table).collect())
    assert got == [(3, d1, "C1"), (4, d3, "C7"), (4, d3, "C7")]
    loads.replace_load(spark, table, new.limit(0), 4)
    assert [r.ld_seq_nbr for r in store.read_extract(spark, table).collect()] == [3]
    assert sorted(store.stored_partitions(spark, table)) == [(3, d1)]


def test_purge_removes_whole_dates_of_any_load(spark, table):
    d1, d2 = dt.date(2026, 12, 2), dt.date(2026, 12, 9)
    store.create_extract_table(spark, table)
    store.append_rows(table, _rows(spark, [(1, d1, 1), (2, d1, 2), (3, d2, 3)]))
    assert loads.purge_history(spark, table, [d1]) == 2
    assert [r.campaign for r in store.read_extract(spark, table).collect()] == ["C3"]


def test_retention_keeps_n_dates_then_one_fewer_on_a_second_run_that_day(spark, table, tables):
    k = clients.conform_clients(tables.ad_customer, tables.customer_master)
    days = [dt.datetime(2026, 12, 14, 6), dt.datetime(2026, 12, 15, 6), dt.datetime(2026, 12, 16, 6)]
    start, end = dt.date(2026, 11, 30), dt.date(2026, 12, 13)
    for seq, ts in enumerate(days, start=1):
        loads.ExposureLoad(spark, tables, table, k, start, end, seq, 2, ts).run()
    assert sorted({p[1] for p in store.stored_partitions(spark, table)}) == [d.date() for d in days[1:]]
    summary = loads.ExposureLoad(spark, tables, table, k, start, end, 4, 2, days[-1]).run()
    assert summary.expired_dates == [days[1].date()]
    assert sorted(store.stored_partitions(spark, table)) == [(3, days[2].date()), (4, days[2].date())]


def test_scheduled_load_matches_its_definition_and_replays_cleanly(spark, table, tables):
    store.create_extract_table(spark, table)
    old = _rows(spark, [(1, dt.date(2026, 12, 2), 1), (5, dt.date(2026, 12, 9), 2), (2, dt.date(2026, 12, 9), 3)])
    store.append_rows(table, old)
    summary = loads.run_scheduled_load(spark, tables, table, 5, 2, RUN)
    assert summary.expired_dates == [dt.date(2026, 12, 2)]
    assert (summary.window_start, summary.window_end) == (dt.date(2026, 11, 30), dt.date(2026, 12, 13))
    k = clients.scheduled_clients(
        clients.conform_clients(tables.ad_customer, tables.customer_master), clients.opted_in_accounts(tables.crm_account)
    )
    assert summary.client_rows == k.count()
    batch = build_exposure_batch(tables, k, summary.window_start, summary.window_end, 5, RUN)
    expected = _bag(old.where("ld_seq_nbr = 2")) + _bag(batch)
    assert _bag(store.read_extract(spark, table)) == expected
    loads.run_scheduled_load(spark, tables, table, 5, 3, RUN)
    assert _bag(store.read_extract(spark, table)) == expected


def test_over_long_value_refuses_the_load_and_changes_nothing(spark, table, tables):
    store.create_extract_table(spark, table)
    store.append_rows(table, _rows(spark, [(1, dt.date(2026, 12, 2), 1), (2, dt.date(2026, 12, 9), 2)]))
    before = _bag(store.read_extract(spark, table))
    k = clients.conform_clients(tables.ad_customer, tables.customer_master).withColumn("client_id", F.lit("x" * 51))
    run = loads.ExposureLoad(spark, tables, table, k, dt.date(2026, 11, 2), dt.date(2026, 12, 13), 2, 1, RUN)
    with pytest.raises(loads.LoadError):
        run.run()
    assert _bag(store.read_extract(spark, table)) == before
    with pytest.raises(loads.LoadError):
        loads.ExposureLoad(spark, tables, table, k, dt.date(2026, 12, 13), dt.date(2026, 11, 2), 2, 1, RUN)
    with pytest.raises(loads.LoadError):
        loads.ExposureLoad(spark, tables, table, k, dt.date(2026, 11, 2), dt.date(2026, 12, 13), 2, 0, RUN)


def test_rerun_after_a_stop_during_append_holds_one_copy(spark, table, tables):
    store.create_extract_table(spark, table)
    store.append_rows(table, _rows(spark, [(1, dt.date(2026, 12, 9), 1)]))
    numbers = [r[0] for r in tables.customer_master.select("cust_nbr").distinct().limit(40).collect()]
    args = (spark, tables, table, 7, 3, numbers, dt.date(2026, 11, 2), dt.date(2026, 12, 13), RUN)
    stopped = loads.on_demand_load(*args)
    stopped.prepare()
    stopped.delete()
    stopped.append(products=("LINEAR",))
    loads.run_on_demand_load(*args)
    k = clients.on_demand_clients(clients.conform_clients(tables.ad_customer, tables.customer_master), numbers)
    batch = build_exposure_batch(tables, k, dt.date(2026, 11, 2), dt.date(2026, 12, 13), 7, RUN)
    got = store.read_extract(spark, table)
    assert _bag(got.where("ld_seq_nbr = 7")) == _bag(batch)
    assert got.where("ld_seq_nbr = 1").count() == 1


def test_differences_count_copies_of_each_load(spark):
    day = dt.date(2026, 12, 2)
    stored = _rows(spark, [(1, day, 0), (1, day, 0), (1, day, 1), (2, day, 7)])
    fresh = _rows(spark, [(1, RUN.date(), 0), (1, RUN.date(), 2), (1, RUN.date(), 2), (3, day, 7)])
    got = {r.ld_seq_nbr: tuple(r)[1:] for r in extract.load_differences(stored, fresh).collect()}
    assert got == {1: ("LINEAR", 3, 3, 2, 2), 2: ("LINEAR", 1, 0, 0, 1), 3: ("LINEAR", 0, 1, 1, 0)}


def test_backfill_stores_only_undelivered_rows_and_reruns_alike(spark, table):
    day = dt.date(2026, 12, 2)
    store.create_extract_table(spark, table)
    store.append_rows(table, _rows(spark, [(1, day, 0), (2, day, 1)]))
    before = _bag(store.read_extract(spark, table))
    batch = _rows(spark, [(6, RUN.date(), c) for c in (0, 0, 1, 2, 2, 3)])
    for _ in range(2):
        loads.backfill_load(spark, table, batch, 6)
        now = store.read_extract(spark, table)
        assert _bag(now.where("ld_seq_nbr <> 6")) == before
        assert sorted(r.campaign for r in now.where("ld_seq_nbr = 6").collect()) == ["C2", "C2", "C3"]
