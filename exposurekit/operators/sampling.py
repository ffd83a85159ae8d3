"""Reproducible per-client samples of exposure rows for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposurekit.functions import packed_id, unpacked_id
from exposurekit.operators.extract import EXTRACT_COLUMNS

_TWO_53 = float(2**53)


def _uniform(h: F.Column, k: F.Column) -> F.Column:
    """A value in (0, 1) hashed from a row hash and an occurrence number."""
    return (F.shiftrightunsigned(F.xxhash64(h, k), 11).cast("double") + 0.5) / _TWO_53


def exposure_sample(e: DataFrame, n: int = 100, seed: int = 7) -> DataFrame:
    """Up to ``n`` rows per client, drawn uniformly without replacement; same seed, same sample.

    Each occurrence of a row is one item with a uniform random key; the
    sample is the ``n`` smallest keys per client.  Identical copies are first
    counted (partial aggregation, so a huge group of copies costs nothing),
    then a row with ``c`` copies gets the ``min(c, n)`` smallest of ``c``
    uniform keys directly, as exact order statistics.  Keys are hashed from
    the seed and the row's values, so the draw does not depend on
    partitioning and survives task retries.  Each client's largest key in the
    sample is found from the keys alone, of which a task passes on ``n`` per
    client, so a hot client is split over tasks.  Only rows up to that key
    are then ranked.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    if n == 0:
        return e.select(*EXTRACT_COLUMNS).where(F.lit(False))
    rows = e.select(*EXTRACT_COLUMNS).withColumn("bgid", packed_id("bgid"))
    copies = rows.groupBy(*EXTRACT_COLUMNS).agg(F.count(F.lit(1)).alias("_c")).withColumn("bgid", unpacked_id("bgid"))
    copies = copies.withColumn("_h", F.xxhash64(F.lit(seed), *EXTRACT_COLUMNS))
    start = F.struct(F.lit(0.0).alias("prev"), F.array().cast("array<double>").alias("keys"))

    def step(acc, k):
        u = _uniform(F.col("_h"), k)
        nxt = 1.0 - (1.0 - acc["prev"]) * F.pow(1.0 - u, 1.0 / (F.col("_c") - k + 1))
        return F.struct(nxt.alias("prev"), F.array_append(acc["keys"], nxt).alias("keys"))

    keys = F.aggregate(F.sequence(F.lit(1).cast("bigint"), F.least(F.col("_c"), F.lit(n))), start, step)
    items = copies.select(*EXTRACT_COLUMNS, "_h", F.posexplode(keys["keys"]).alias("_i", "_u"))
    smallest = items.select("client_id", "_u").withColumn(
        "_r", F.row_number().over(Window.partitionBy("client_id").orderBy("_u"))
    )
    last = smallest.where(F.col("_r") <= n).groupBy(F.col("client_id").alias("_client")).agg(F.max("_u").alias("_last"))
    in_reach = F.col("client_id").eqNullSafe(F.col("_client")) & (F.col("_u") <= F.col("_last"))
    final = Window.partitionBy("client_id").orderBy("_u", "_h", "_i")
    return (
        items.join(F.broadcast(last), in_reach)
        .withColumn("_r", F.row_number().over(final))
        .where(F.col("_r") <= n)
        .select(*EXTRACT_COLUMNS)
    )
