"""Exposures from stored crosswalks: equal rows, and no shuffle of the stored side."""

from __future__ import annotations

import collections
import datetime as dt
import re
import uuid

import pytest

from exposurekit.operators import clients
from exposurekit.plans.batch import exposure_parts
from exposurekit.plans.crosswalks import store_crosswalks
from exposurekit.sources import Tables

START, END = dt.date(2026, 11, 2), dt.date(2026, 12, 13)


@pytest.fixture
def shuffled_joins(spark):
    """Joins as they are planned for large tables."""
    before = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _above_scan(plan: str, table: str) -> list[str]:
    """Operators between the scan of ``table`` and the join that reads it."""
    lines = plan.splitlines()
    at = next(i for i, line in enumerate(lines) if "FileScan" in line and table in line)
    depth = len(re.match(r"[\s:+|-]*", lines[at])[0])
    found = []
    for line in reversed(lines[:at]):
        here = len(re.match(r"[\s:+|-]*", line)[0])
        if here < depth:
            depth = here
            if "Join" in line:
                return found
            found.append(line)
    return found


def test_stored_crosswalks_are_joined_without_a_shuffle(spark, data_root, scratch_dir, shuffled_joins):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS ekwalk LOCATION '{scratch_dir}/db'")
    tables = Tables(spark, str(data_root / "sf0.001"))
    names = store_crosswalks(tables, f"ekwalk.w{uuid.uuid4().hex[:8]}", int(spark.conf.get("spark.sql.shuffle.partitions")))
    stored = Tables(spark, tables.root, names)
    conformed = clients.conform_clients(tables.ad_customer, tables.customer_master)
    plain, fast = (exposure_parts(t, conformed, START, END) for t in (tables, stored))
    for part, used in (("linear", ["linear_households"]), ("streaming", ["streaming_households", "subscriber_homes"])):
        expected, found = getattr(plain, part), getattr(fast, part)
        assert collections.Counter(map(tuple, found.collect())) == collections.Counter(map(tuple, expected.collect()))
        plan = found._jdf.queryExecution().executedPlan().toString()
        for name in used:
            above = _above_scan(plan, names[name].split(".")[1])
            assert above and not any("Exchange" in line for line in above), above
