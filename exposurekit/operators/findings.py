"""Labels for strings that a scan took for leaked credentials, drawn from their reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurekit.functions import trim_spaces


def labelled_findings(secret_finding: DataFrame) -> DataFrame:
    """One label per string and line: the latest review's verdict, how many reviews count, and whether they differ.

    Reviews without a verdict of ``secret`` or ``harmless`` don't count. Of reviews at the same time, the one
    with the highest key decides.
    """
    verdict = F.lower(trim_spaces("vrdct_txt"))
    counted = secret_finding.where(verdict.isin("secret", "harmless")).withColumn("secret", verdict == "secret")
    return counted.groupBy("cand_txt", "line_txt").agg(
        F.max_by("secret", F.struct("rvw_ts", "rvw_key")).alias("is_secret"),
        F.count("*").alias("reviews"),
        (F.min("secret") != F.max("secret")).alias("disputed"),
    )
