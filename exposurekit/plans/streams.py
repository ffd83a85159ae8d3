"""Runnable streaming jobs: drain the event feed in a source folder into fresh tables.

Outputs and checkpoints go to a new folder under the session's shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from exposurekit.operators.store import shared_dir
from exposurekit.streaming import impressions as stream_jobs



def _feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The event table as a stream. Written as a glob, the path may be one file or a folder of parts."""
    return stream_jobs.event_stream(spark, f"{source_dir}/stream_event.parque[t]")


def _run_dir(spark: SparkSession, label: str) -> str:
    return f"{shared_dir(spark)}/exposurekit-streams/{label}-{uuid.uuid4().hex}"


def ingest_impressions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drain the feed into a new impressions table and return its rows."""
    run = _run_dir(spark, "ingest")
    events = _feed(spark, source_dir)
    q = stream_jobs.start_impression_ingest(events, f"{run}/impressions", f"{run}/checkpoint")
    q.awaitTermination()
    return stream_jobs.read_impressions(spark, f"{run}/impressions")


def hourly_impressions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drain the feed into new hourly count tables and return the counts."""
    run = _run_dir(spark, "hourly")
    events = _feed(spark, source_dir)
    q = stream_jobs.start_hourly_counts(events, f"{run}/impressions", f"{run}/counts", f"{run}/checkpoint")
    q.awaitTermination()
    return stream_jobs.read_hourly_counts(spark, f"{run}/counts")
