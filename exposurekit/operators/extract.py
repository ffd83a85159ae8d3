"""The 18-column extract layout, load batches, retention and latest-load selection.

These are pure DataFrame functions; ``exposurekit.operators.store`` applies
the same rules to a stored, partitioned table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exposurekit.sources.tables import flat_schema

from exposurekit.functions import ntz_lit

EXTRACT_SCHEMA = flat_schema(
    "campaign string, product string, channel string, client_name string, client_id string, "
    "geography string, bgid string, station string, spot_id decimal(38,0), spot_name string, "
    "spot_length int, spot_start_ts_utc timestamp_ntz, spot_local_utc_offset int, "
    "viewership_start_ts_utc timestamp_ntz, ld_seq_nbr bigint, process_dt date, load_ts timestamp_ntz, "
    "impression_contribution decimal(18,6)"
)
EXTRACT_COLUMNS = [f.name for f in EXTRACT_SCHEMA.fields]
PARTITION_COLUMNS = ["ld_seq_nbr", "process_dt"]
# Columns stored as text of at most 50 characters.
BOUNDED_TEXT_COLUMNS = ("campaign", "client_id", "station")
MAX_TEXT_LENGTH = 50
# What an exposure is, apart from the load that stored it.
EXPOSURE_COLUMNS = [c for c in EXTRACT_COLUMNS if c not in (*PARTITION_COLUMNS, "load_ts")]
# Names of the two hashes that stand for an exposure where rows are only compared.
EXPOSURE_HASHES = ["exposure_hash_1", "exposure_hash_2"]


@dataclass(frozen=True)
class LoadWindow:
    """The dates that one load covers, both included, its number and its run time."""

    load_seq: int
    start: dt.date
    end: dt.date
    run_ts: dt.datetime


def loads_covering(windows: list[LoadWindow], day: str, arrived: str) -> F.Column:
    """Numbers of the loads whose dates hold ``day`` and that ran no earlier than ``arrived``, if that is set."""
    return F.array_compact(
        F.array(
            *[
                F.when(
                    F.col(day).between(F.lit(w.start), F.lit(w.end))
                    & (F.col(arrived).isNull() | (F.col(arrived) <= ntz_lit(w.run_ts))),
                    F.lit(int(w.load_seq)).cast("bigint"),
                )
                for w in windows
            ]
        )
    )


def exposure_hashes() -> list[F.Column]:
    """128 bits of hashes over an exposure's values, in which NULL differs from every value.

    Whole rows are wide; where they are only compared, these travel instead.
    """
    values = [v for c in EXPOSURE_COLUMNS for v in (F.col(c).cast(EXTRACT_SCHEMA[c].dataType), F.col(c).isNull())]
    return [F.xxhash64(F.lit(seed), *values).alias(name) for seed, name in enumerate(EXPOSURE_HASHES)]


def conform_extract(df: DataFrame) -> DataFrame:
    """Select the extract columns by name, in layout order, cast to the layout types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in EXTRACT_SCHEMA.fields])


def stamp_rows(rows: DataFrame, load_seq: int, run_ts: dt.datetime, contribution: F.Column | None = None) -> DataFrame:
    """Exposure rows in the extract layout with load number, process date and load time.

    Columns bind by name, so the two branches' different column orders never
    swap values.  ``contribution`` overrides ``impression_contribution``.
    """
    out = rows.withColumns(
        {
            "campaign": F.col("campaign").cast("string"),
            "spot_id": F.col("spot_id").cast("decimal(38,0)"),
            "ld_seq_nbr": F.lit(int(load_seq)).cast("bigint"),
            "process_dt": F.lit(run_ts.date()),
            "load_ts": ntz_lit(run_ts),
        }
    )
    if contribution is not None:
        out = out.withColumn("impression_contribution", contribution)
    return conform_extract(out)


def linear_extract_rows(linear: DataFrame, load_seq: int, run_ts: dt.datetime) -> DataFrame:
    """Linear exposures in the extract layout; ``cust_key`` is dropped, so rows may repeat."""
    return stamp_rows(linear, load_seq, run_ts)


def streaming_extract_rows(streaming: DataFrame, load_seq: int, run_ts: dt.datetime) -> DataFrame:
    """Streaming exposures in the extract layout with a contribution of exactly 1."""
    return stamp_rows(streaming, load_seq, run_ts, F.lit(1).cast("decimal(18,6)"))


def exposure_batch(linear: DataFrame, streaming: DataFrame, load_seq: int, run_ts: dt.datetime) -> DataFrame:
    """One load's new rows: linear then streaming, union all, no dedup."""
    return linear_extract_rows(linear, load_seq, run_ts).unionByName(
        streaming_extract_rows(streaming, load_seq, run_ts)
    )


def exposure_batches(linear: DataFrame, streaming: DataFrame, windows: list[LoadWindow]) -> DataFrame:
    """The new rows of several loads, from exposures that carry their load's number in ``ld_seq_nbr``."""

    def of_load(values: list[F.Column]) -> F.Column:
        cases = zip(windows, values, strict=True)
        return reduce(lambda out, case: out.when(F.col("ld_seq_nbr") == case[0].load_seq, case[1]), cases, F)

    rows = linear.unionByName(
        streaming.withColumn("impression_contribution", F.lit(1).cast("decimal(18,6)")), allowMissingColumns=True
    )
    run = {
        "process_dt": of_load([F.lit(w.run_ts.date()) for w in windows]),
        "load_ts": of_load([ntz_lit(w.run_ts) for w in windows]),
    }
    return conform_extract(rows.withColumns(run))


def expired_process_dates(extract: DataFrame, max_history: int) -> DataFrame:
    """Process dates ranked ``max_history`` or older, newest first.

    Computed on the table as it stands, before a run changes it: a run on a
    new day then keeps ``max_history`` dates and a second run that day keeps
    one fewer.  The window runs over the distinct dates only, whose number
    retention keeps small.
    """
    if max_history < 1:
        raise ValueError(f"max_history must be at least 1, got {max_history}")
    dates = extract.select("process_dt").where(F.col("process_dt").isNotNull()).distinct()
    ranked = dates.withColumn("rnk", F.rank().over(Window.orderBy(F.col("process_dt").desc())))
    return ranked.where(F.col("rnk") >= max_history).select("process_dt")


def replace_load_rows(extract: DataFrame, batch: DataFrame, load_seq: int) -> DataFrame:
    """Stored rows of other load numbers, on any date, plus the whole batch."""
    kept = extract.where(F.col("ld_seq_nbr").isNull() | (F.col("ld_seq_nbr") != F.lit(int(load_seq))))
    return conform_extract(kept).unionByName(conform_extract(batch))


def purge_history_rows(extract: DataFrame, expired: DataFrame) -> DataFrame:
    """Stored rows whose process date is not expired."""
    return conform_extract(extract.join(F.broadcast(expired.select("process_dt").distinct()), "process_dt", "left_anti"))


def latest_load(extract: DataFrame) -> DataFrame:
    """Rows of the highest load number; empty for an empty table.

    The maximum is a scalar subquery, which the optimizer turns into a
    partition filter on a table partitioned by load number.
    """
    top = extract.select(F.max("ld_seq_nbr")).scalar()
    return conform_extract(extract.where(F.col("ld_seq_nbr") == top))


def extract_field_length_check(batch: DataFrame, max_length: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Values of the bounded text columns longer than ``max_length`` characters, with row counts."""
    stacked = batch.select(
        "product",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in BOUNDED_TEXT_COLUMNS])
        ).alias("f"),
    ).select("f.field", "f.value", "product")
    return (
        stacked.where(F.char_length("value") > max_length)
        .groupBy("field", "value", "product")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def extract_load_inventory(extract: DataFrame) -> DataFrame:
    """Per load and process date: rows by product, viewing time span and load time."""
    return extract.groupBy("ld_seq_nbr", "process_dt").agg(
        F.count(F.when(F.col("product") == "LINEAR", 1)).alias("linear_rows"),
        F.count(F.when(F.col("product") == "STREAMING_TV", 1)).alias("streaming_rows"),
        F.min("viewership_start_ts_utc").alias("first_view"),
        F.max("viewership_start_ts_utc").alias("last_view"),
        F.max("load_ts").alias("load_ts"),
    )


def load_differences(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Per load and product, how stored rows differ from a fresh computation of the same loads.

    Rows are compared as bags on every column but the process date and load time, NULLs being equal.
    ``missing`` counts recomputed rows beyond their stored copies, ``surplus`` the reverse.
    """
    key = ["ld_seq_nbr", "product"]
    both = stored.select(*key, *exposure_hashes(), F.lit(1).alias("s"), F.lit(0).alias("r")).unionByName(
        recomputed.select(*key, *exposure_hashes(), F.lit(0).alias("s"), F.lit(1).alias("r"))
    )
    copies = both.groupBy(*key, *EXPOSURE_HASHES).agg(F.sum("s").alias("s"), F.sum("r").alias("r"))
    return copies.groupBy("ld_seq_nbr", "product").agg(
        F.sum("s").alias("stored"),
        F.sum("r").alias("recomputed"),
        F.sum(F.greatest(F.col("r") - F.col("s"), F.lit(0))).alias("missing"),
        F.sum(F.greatest(F.col("s") - F.col("r"), F.lit(0))).alias("surplus"),
    )


def undelivered_rows(rows: DataFrame, delivered: DataFrame) -> DataFrame:
    """``rows`` that equal no delivered exposure, all copies kept; NULLs are equal."""
    known = delivered.select(*exposure_hashes())
    return rows.select("*", *exposure_hashes()).join(known, EXPOSURE_HASHES, "left_anti").select(*rows.columns)
