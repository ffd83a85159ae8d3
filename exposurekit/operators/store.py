"""The stored extract table: a catalog table partitioned by load number and process date.

Both deletes a load performs are whole partitions, so they are expressed as
``ALTER TABLE ... DROP PARTITION`` and the catalog removes the files; nothing
is rewritten.  Appends are partitioned writes.  The table is assumed to have
a single writer at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from exposurekit.operators.extract import EXTRACT_COLUMNS, EXTRACT_SCHEMA, PARTITION_COLUMNS, conform_extract


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def create_extract_table(spark: SparkSession, table: str) -> None:
    """Create the empty, partitioned extract table if it does not exist."""
    if table_exists(spark, table):
        return
    # Later appends follow the options that the table was made with.
    compact_parquet(spark.createDataFrame([], EXTRACT_SCHEMA)).partitionBy(*PARTITION_COLUMNS).saveAsTable(table)


def read_extract(spark: SparkSession, table: str) -> DataFrame:
    """The stored rows in layout order; an absent table reads as empty history."""
    if not table_exists(spark, table):
        return spark.createDataFrame([], EXTRACT_SCHEMA)
    return conform_extract(spark.table(table))


def stored_partitions(spark: SparkSession, table: str) -> list[tuple[int, dt.date]]:
    """The (load number, process date) partitions present, from catalog metadata."""
    if not table_exists(spark, table):
        return []
    out = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        spec = dict(part.split("=", 1) for part in row[0].split("/"))
        out.append((int(spec["ld_seq_nbr"]), dt.date.fromisoformat(spec["process_dt"])))
    return out


def stored_process_dates(spark: SparkSession, table: str) -> DataFrame:
    """The table's process dates as a one-column DataFrame, from catalog metadata without reading data."""
    days = sorted({day for _, day in stored_partitions(spark, table)})
    return spark.createDataFrame([(d,) for d in days], "process_dt date")


def drop_partitions(spark: SparkSession, table: str, partitions: Iterable[tuple[int, dt.date]]) -> int:
    """Drop the given partitions in one statement; returns how many were named."""
    specs = sorted(set(partitions))
    if not specs:
        return 0
    clause = ", ".join(f"PARTITION (ld_seq_nbr={seq}, process_dt='{day.isoformat()}')" for seq, day in specs)
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {clause}")
    return len(specs)


def drop_load(spark: SparkSession, table: str, load_seq: int) -> int:
    """Remove every stored row of one load number, on any process date."""
    return drop_partitions(spark, table, [p for p in stored_partitions(spark, table) if p[0] == int(load_seq)])


def drop_process_dates(spark: SparkSession, table: str, dates: Iterable[dt.date]) -> int:
    """Remove every stored row on the given process dates, of any load."""
    wanted = set(dates)
    return drop_partitions(spark, table, [p for p in stored_partitions(spark, table) if p[1] in wanted])


def compact_parquet(rows: DataFrame) -> DataFrameWriter:
    """A Parquet writer for stored exposures. Zstandard packs their long hexadecimal ids, which Snappy leaves as they are."""
    return rows.write.format("parquet").option("compression", "zstd")


def append_rows(table: str, rows: DataFrame) -> None:
    """Append rows to the table, written into their load-number and process-date partitions.

    A household's rows stand together, so that its long id takes little room in the files.
    """
    rows = conform_extract(rows).sortWithinPartitions(*PARTITION_COLUMNS, "bgid")
    compact_parquet(rows).mode("append").partitionBy(*PARTITION_COLUMNS).saveAsTable(table)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running a load")
    return path.rstrip("/")


def stage_rows(spark: SparkSession, rows: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Write rows to a new folder under the shared checkpoint folder and read them back.

    This materialises a batch once, cuts its lineage, and lets a load fail
    before it changes the stored table if the batch cannot be computed.
    """
    path = f"{shared_dir(spark)}/exposurekit-staging/{label}-{uuid.uuid4().hex}"
    rows = conform_extract(rows).sortWithinPartitions("product", "bgid")
    compact_parquet(rows).partitionBy("product").save(path)
    staged = spark.read.schema(EXTRACT_SCHEMA).parquet(path)
    return conform_extract(staged), path


def remove_staged(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process wrote with ``stage_rows``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


__all__ = [
    "EXTRACT_COLUMNS",
    "append_rows",
    "compact_parquet",
    "create_extract_table",
    "drop_load",
    "drop_partitions",
    "drop_process_dates",
    "read_extract",
    "remove_staged",
    "shared_dir",
    "stored_process_dates",
    "stage_rows",
    "stored_partitions",
    "table_exists",
]
