"""Column expressions on hand-built rows: whole seconds, watched fraction, parsing, LIKE and dates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from exposurekit.functions import (
    contains_like,
    customer_number_candidate,
    local_time,
    packed_id,
    region_alias,
    trim_spaces,
    unpacked_id,
    watched_fraction,
    week_start,
    whole_seconds_between,
)


def _one(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("x")).collect()]


def test_whole_seconds_count_second_boundaries(spark):
    rows = [
        (dt.datetime(2026, 11, 2, 10, 0, 0, 900000), dt.datetime(2026, 11, 2, 10, 0, 1, 100000)),
        (dt.datetime(2026, 11, 2, 10, 0, 0, 100000), dt.datetime(2026, 11, 2, 10, 0, 0, 900000)),
        (dt.datetime(2026, 11, 2, 10, 0, 30), dt.datetime(2026, 11, 2, 10, 0, 0)),
        (dt.datetime(2026, 11, 2, 10, 0, 0), None),
    ]
    got = _one(spark, rows, "s timestamp_ntz, e timestamp_ntz", whole_seconds_between("s", "e"))
    assert got == [1, 0, -30, None]


def test_watched_fraction_rounds_half_up_and_is_not_clamped(spark):
    rows = [(15, 30), (1, 3), (2, 3), (-10, 30), (45, 30), (10, 0), (10, None), (None, 30), (1, 8), (-1, 8)]
    got = _one(spark, rows, "s bigint, n int", watched_fraction("s", "n"))
    assert got == [
        Decimal("0.500000"),
        Decimal("0.333333"),
        Decimal("0.666667"),
        Decimal("-0.333333"),
        Decimal("1.500000"),
        None,
        None,
        None,
        Decimal("0.125000"),
        Decimal("-0.125000"),
    ]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("(EXT-1001)", "1001"),
        ("EXT_1001", "1001"),
        ("1001))", "1001)"),
        ("1001--", None),
        ("", None),
        (None, None),
        ("CHR 1002", "1002"),
        ("TBD", "TBD"),
        ("-", None),
        ("EXT_1003\n", "1003"),
        ("1004\n\n", "1004\n"),
    ],
)
def test_customer_number_from_external_id(spark, text, expected):
    got = _one(spark, [(text,)], "t string", customer_number_candidate("t", "end"))
    assert got == [expected]


def test_name_route_with_literal_terminator_finds_nothing_without_ampersands(spark):
    got = _one(spark, [("Acme 1001",), ("Acme 1001&&",)], "t string", customer_number_candidate("t", "&&"))
    assert got[0] is None
    assert got[1] == "1001&&"


def test_contains_like_keeps_wildcards_and_literal_backslash(spark):
    rows = [
        ("91234", "123", True),
        ("A1", "1_", False),
        ("A1B", "_1_", True),
        ("X%Y", "%", True),
        ("C\\D", "\\", True),
        ("CD", "\\", False),
        ("anything", "", True),
        ("anything", None, None),
        (None, "1", None),
    ]
    df = spark.createDataFrame(rows, "t string, n string, want boolean")
    got = [(r[0], r[1]) for r in df.select(contains_like("t", "n"), "want").collect()]
    assert [g for g, _ in got] == [w for _, w in got]


def test_trim_region_week_and_local_time(spark):
    df = spark.createDataFrame(
        [("  12 ", "STLOUIS", dt.date(2026, 11, 8), dt.datetime(2026, 11, 2, 3, 0), -5)],
        "n string, r string, d date, ts timestamp_ntz, o int",
    )
    row = df.select(
        trim_spaces("n"),
        region_alias("r"),
        region_alias(F.lit("stlouis")),
        week_start("d"),
        week_start(F.lit(dt.date(2026, 11, 2))),
        local_time("ts", "o"),
    ).first()
    assert tuple(row) == ("12", "SAINTLOUIS", "stlouis", dt.date(2026, 11, 2), dt.date(2026, 11, 2), dt.datetime(2026, 11, 1, 22, 0))
    tab = spark.createDataFrame([("\t12\t",)], "n string").select(trim_spaces("n")).first()[0]
    assert tab == "\t12\t"


def test_packed_ids_come_back_unchanged_and_hexadecimal_ones_are_short(spark):
    ids = ["0123456789abcdef0123456789abcdef", "0123456789ABCDEF", "abc", "", "-1", "caf\u00e9", "\x00ab", "00", None]
    rows = [(i,) for i in ids]
    assert _one(spark, rows, "id string", unpacked_id(packed_id("id"))) == ids
    assert _one(spark, rows[:1], "id string", F.octet_length(packed_id("id"))) == [17]
    assert len(set(_one(spark, rows, "id string", F.hex(packed_id("id"))))) == len(ids)
