"""A Spark session configured the way the library expects."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the library relies on: UTC session time, adaptive execution with
# skew-join splitting and partition coalescing, and Arrow for pandas exchange.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "exposurekit", conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``RECOMMENDED_CONF`` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
