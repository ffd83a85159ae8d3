"""exposurekit: TV advertising exposure analytics on Spark.

For a set of advertising clients and a date range, the library works out which
households saw which ads on linear and streaming TV, weights each linear
exposure by the fraction of the ad that was watched, loads the result into a
load-versioned Parquet table with safe reruns and bounded history, and exports
the latest load as size-capped gzip CSV.  Everything runs as Spark DataFrame
plans; no Python UDF is on any hot path.
"""

__version__ = "0.1.0"
