"""Streaming ingest of ad-server impressions and running hourly counts.

Both jobs read the event feed with ``readStream`` and its declared schema and
write through ``foreachBatch``.  Each micro-batch is made idempotent against
the table it writes, so a batch replayed after a restart from the checkpoint
neither loses nor repeats rows:

* the ingest keeps impression rows, drops copies inside the batch, and
  appends only event keys the table does not hold yet (an anti-join against
  the table's partitions for the batch's dates, which partition pruning
  limits to those dates);
* the hourly counts recompute every hour touched by the batch from the
  de-duplicated impressions and overwrite just those date partitions.

No watermark drops late rows: a row days late still lands and still counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from exposurekit.functions import hour_start, utc_date
from exposurekit.operators.streaming_tv import is_impression
from exposurekit.sources.tables import SCHEMAS

EVENT_COLUMNS = [f.name for f in SCHEMAS["stream_event"].fields]
HOURLY_COLUMNS = ["cmpgn_key", "hour_start", "impressions", "households"]


def event_stream(spark: SparkSession, path: str, max_batch_bytes: int = 8 << 30) -> DataFrame:
    """The ad-server feed as a stream: every Parquet file at ``path``, now and later.

    ``path`` is a folder of part files or a glob. A batch takes files up to ``max_batch_bytes``, and
    always at least one, so a backlog of many small files is read in few batches.
    """
    return (
        spark.readStream.schema(SCHEMAS["stream_event"])
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path)
    )


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _with_partition_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    derived = {"ts_date": utc_date("evnt_utc_ts"), "ts_hour": F.hour("evnt_utc_ts")}
    return df.withColumns({c: derived[c] for c in cols if c not in df.columns})


def _new_impressions(batch: DataFrame, table_path: str, partition_cols: list[str]) -> DataFrame:
    """Impressions of the batch whose event key the table does not hold yet.

    Copies share every value, so a stored copy sits in the same partition;
    only the partitions the batch touches (short value lists read first) are
    compared, never the whole history.
    """
    rows = _with_partition_columns(batch.where(is_impression()), partition_cols)
    kept = rows.dropDuplicates(["ad_evnt_key"])
    spark = batch.sparkSession
    if _path_exists(spark, table_path):
        stored = spark.read.parquet(table_path)
        touched = rows.select(*partition_cols).distinct().collect()
        for c in partition_cols:
            stored = stored.where(F.col(c).isin(list({r[c] for r in touched})))
        kept = kept.join(stored.select("ad_evnt_key", *partition_cols), ["ad_evnt_key", *partition_cols], "left_anti")
    return kept


def _append(rows: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Append rows to a partitioned table in few files.

    Rows of one partition gather in one task before they are written; a partition over the advisory size
    is split over several, so a busy day doesn't hold up the batch.
    """
    rows.hint("rebalance", *partition_cols).write.mode("append").partitionBy(*partition_cols).parquet(path)


def append_new_impressions(batch: DataFrame, table_path: str) -> None:
    """Append the batch's new impressions to the table, partitioned by event date."""
    new = _new_impressions(batch, table_path, ["evnt_utc_dt"])
    _append(new.select(*EVENT_COLUMNS), table_path, ["evnt_utc_dt"])


def start_impression_ingest(
    events: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Start the ingest of ``events`` (a streaming DataFrame) into the impressions table."""
    writer = (
        events.writeStream.foreachBatch(lambda df, _: append_new_impressions(df, table_path))
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_impressions(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested impressions with the feed's 16 columns."""
    return spark.read.schema(SCHEMAS["stream_event"]).parquet(table_path).select(*EVENT_COLUMNS)


def update_hourly_counts(batch: DataFrame, impressions_path: str, counts_path: str) -> None:
    """Store the batch's new impressions, then recount every UTC hour the batch touched.

    The impression store and the counts are partitioned by UTC date and hour,
    so a batch reads and rewrites only the hours it holds rows for, however
    late they are.  The touched hours come from every impression in the
    batch, stored before or not, so a batch replayed after a stop between the
    two writes still recounts them.
    """
    spark = batch.sparkSession
    parts = ["ts_date", "ts_hour"]
    touched = [
        (r[0], r[1])
        for r in _with_partition_columns(batch.where(is_impression()), parts).select(*parts).distinct().collect()
    ]
    if not touched:
        return
    new = _new_impressions(batch, impressions_path, parts).select(*EVENT_COLUMNS, *parts)
    _append(new, impressions_path, parts)
    hours = spark.createDataFrame(touched, "ts_date date, ts_hour int")
    stored = (
        spark.read.parquet(impressions_path)
        .where(F.col("ts_date").isin(sorted({d for d, _ in touched})))
        .join(F.broadcast(hours), parts, "left_semi")
    )
    counts = stored.groupBy(
        *parts, "cmpgn_key", hour_start("evnt_utc_ts").alias("hour_start")
    ).agg(
        F.count_distinct("ad_evnt_key").alias("impressions"),
        F.count_distinct("sbsc_guid_key").alias("households"),
    )
    (
        counts.hint("rebalance", *parts)
        .write.option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy(*parts)
        .parquet(counts_path)
    )


def start_hourly_counts(
    events: DataFrame, impressions_path: str, counts_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Start the running count of impressions and households per campaign and UTC hour."""
    writer = (
        events.writeStream.foreachBatch(lambda df, _: update_hourly_counts(df, impressions_path, counts_path))
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_hourly_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The hourly counts table."""
    return spark.read.parquet(counts_path).select(
        F.col("cmpgn_key").cast("bigint"),
        F.col("hour_start").cast("timestamp_ntz"),
        F.col("impressions").cast("bigint"),
        F.col("households").cast("bigint"),
    )
