"""A filter of fixed size that tells tasks which rows can matter, before anything is shuffled.

It may let rows through that don't matter, more of them the more values it holds, but never holds back one
that does. Whatever passes still has to be joined with the values themselves.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits in a filter, which takes 8 MiB.
BITS = 1 << 26


def bit_of(value: Column) -> Column:
    """Where the filter keeps a 64-bit hash."""
    return F.pmod(value, F.lit(BITS))


def collect_filter(rows: DataFrame, value: Column) -> np.ndarray:
    """The filter of all values in ``rows``. Spark builds it; the driver receives its bits only."""
    place = bit_of(value) + 1
    found = rows.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    parts = np.zeros((BITS >> 15, 1 << 12), np.uint8)
    for row in found.collect():
        parts[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return parts.ravel()


def may_hold(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which 64-bit hashes may be in the filter."""
    at = (values.view(np.uint64) & np.uint64(BITS - 1)).astype(np.int64)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
