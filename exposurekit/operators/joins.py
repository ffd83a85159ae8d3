"""Join helpers that broadcast a side only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Bytes that the lookups of one plan may take together when shipped whole to every task.
DEFAULT_BROADCAST_BYTES = 128 << 20
# A row's header in memory, and the fixed part of a value.
_ROW_BYTES, _VALUE_BYTES = 16, 8


def _row_bytes(df: DataFrame) -> Column:
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    fixed = F.lit(_ROW_BYTES + _VALUE_BYTES * len(df.columns))
    return sum((F.coalesce(F.octet_length(df[c]), F.lit(0)) for c in texts), fixed)


def bounded_broadcasts(*lookups: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> list[DataFrame]:
    """Each lookup as ``broadcast(df)`` while all broadcasts together stay within ``max_bytes``.

    The smallest lookups come first; the others are returned unchanged. All are measured in one Spark
    job, which reads no more rows of a lookup than could fit, so the check stays cheap for a large input.
    A lookup over the bound is joined by shuffle, which adaptive execution may still convert at run time
    from measured sizes. Use it for lookups joined to a large fact; joins between dimension-sized tables
    are left to adaptive execution.
    """
    if not lookups:
        return []
    sizes = None
    for i, df in enumerate(lookups):
        fit = max_bytes // (_ROW_BYTES + _VALUE_BYTES * len(df.columns)) + 1
        size = df.select(_row_bytes(df).cast("bigint").alias("b")).limit(fit).groupBy().agg(F.sum("b").alias("b"))
        size = size.select(F.lit(i).alias("i"), F.coalesce("b", F.lit(0)).alias("b"))
        sizes = size if sizes is None else sizes.unionByName(size)
    out, left = list(lookups), max_bytes
    for row in sorted(sizes.collect(), key=lambda r: r["b"]):
        left -= row["b"]
        if left >= 0:
            out[row["i"]] = F.broadcast(lookups[row["i"]])
    return out


def bounded_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when ``df`` takes at most ``max_bytes``, else ``df``."""
    return bounded_broadcasts(df, max_bytes=max_bytes)[0]
