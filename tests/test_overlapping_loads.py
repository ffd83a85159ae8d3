"""Loads whose dates overlap: built in one pass, compared and merged without shuffling whole rows."""

from __future__ import annotations

import collections
import datetime as dt
import re
from decimal import Decimal

import pytest

from exposurekit.operators import clients, extract
from exposurekit.operators.extract import EXTRACT_SCHEMA, LoadWindow
from exposurekit.plans.batch import build_exposure_batch, build_exposure_batches
from exposurekit.sources import Tables


def _row(load: int, day: int, campaign: str | None, station: str | None) -> tuple:
    seen = dt.datetime(2026, 11, day, 20)
    run = dt.datetime(2026, 11, 20 + load, 6)
    return (campaign, "LINEAR", "CLASSIC", "c", "1", "g", "b", station, Decimal(5), "s", 30, seen, 0, seen, load, run.date(), run, None)


@pytest.fixture
def stored(spark):
    rows = [
        _row(1, 2, "a", None), _row(1, 2, None, "a"), _row(1, 3, "a", "x"), _row(1, 3, "a", "x"), _row(1, 3, "old", "x"),
        _row(2, 3, "a", "x"), _row(2, 3, "new", None), _row(2, 4, "a", "x"), _row(2, 4, "a", "x"),
    ]
    return spark.createDataFrame(rows, EXTRACT_SCHEMA)


def _shuffled_by(df) -> str:
    return " ".join(re.findall(r"hashpartitioning\([^)]*", df._jdf.queryExecution().executedPlan().toString()))


def test_loads_built_together_equal_loads_built_apart(spark, data_root):
    tables = Tables(spark, str(data_root / "sf0.001"))
    listed = clients.conform_clients(tables.ad_customer, tables.customer_master)
    windows = [
        LoadWindow(3, dt.date(2026, 11, 9), dt.date(2026, 11, 22), dt.datetime(2026, 11, 23, 6)),
        LoadWindow(4, dt.date(2026, 11, 16), dt.date(2026, 11, 29), dt.datetime(2026, 11, 30, 6)),
    ]
    together = build_exposure_batches(tables, listed, windows)
    apart = [build_exposure_batch(tables, listed, w.start, w.end, w.load_seq, w.run_ts) for w in windows]
    expected = collections.Counter(map(tuple, apart[0].unionByName(apart[1]).collect()))
    assert expected and collections.Counter(map(tuple, together.collect())) == expected


def test_loads_are_compared_without_shuffling_their_texts(stored):
    found = extract.load_differences(stored, stored.where("campaign IS NOT NULL"))
    assert "campaign" not in _shuffled_by(found)
    assert {tuple(r) for r in found.collect()} == {(1, "LINEAR", 5, 4, 0, 1), (2, "LINEAR", 4, 4, 0, 0)}


def test_undelivered_rows_are_found_without_shuffling_texts(stored):
    rows = extract.undelivered_rows(stored.where("ld_seq_nbr = 1"), stored.where("ld_seq_nbr = 2"))
    assert "campaign" not in _shuffled_by(rows)
    assert sorted((r.campaign or "", r.station or "") for r in rows.collect()) == [("", "a"), ("a", ""), ("old", "x")]
