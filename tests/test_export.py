"""Export: delivery columns, gzip CSV parts under a byte cap, header file and exact round trip."""

from __future__ import annotations

import collections
import datetime as dt
import gzip
from decimal import Decimal
from pathlib import Path

from exposurekit.operators import extract


def _extract_rows(spark):
    # Made-up rows for the test, with the awkward texts a delivery must carry.
    texts = ["plain", "", None, "a,b", 'say "hi"', "two\nlines", "  edge  ", "Zoë", "x" * 40]
    data = []
    for i, t in enumerate(texts * 30):
        data.append(
            (t, "LINEAR" if i % 2 else "STREAMING_TV", "CLASSIC", t, f"SRC-{i}", "-1", t, "ST", Decimal(i), t,
             i % 60 - 1, dt.datetime(2026, 11, 3, 10, 0, 5, 999999), -5 if i % 3 else None,
             dt.datetime(2026, 11, 3, 10, 0, 0, 1), 1, dt.date(2026, 12, 16), dt.datetime(2026, 12, 16, 6),
             Decimal("0.123457") if i % 4 else None)
        )
    return spark.createDataFrame(data, extract.EXTRACT_SCHEMA)


def test_latest_load_is_the_highest_number(spark):
    rows = _extract_rows(spark)
    mixed = rows.union(rows.limit(5).withColumn("ld_seq_nbr", rows["ld_seq_nbr"] + 2))
    assert {r.ld_seq_nbr for r in extract.latest_load(mixed).collect()} == {3}
    assert extract.latest_load(rows.limit(0)).count() == 0
