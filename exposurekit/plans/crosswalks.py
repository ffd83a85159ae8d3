"""Store the subscriber crosswalks ready for joining, so that weekly loads don't shuffle them again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from exposurekit.operators.linear import linear_household_ids
from exposurekit.operators.streaming_tv import streaming_household_ids, subscriber_home_geo
from exposurekit.sources import Tables

KEY = "sbsc_guid_key"


def crosswalks(tables: Tables) -> dict[str, DataFrame]:
    """The maps from subscribers to households and home markets, by the names that ``Tables`` knows them by."""
    homes = subscriber_home_geo(tables.subscriber, tables.market, tables.ad_zone)
    return {
        "linear_households": linear_household_ids(tables.subscriber, tables.household_link),
        "streaming_households": streaming_household_ids(tables.household_link),
        "subscriber_homes": homes.drop("zip_key").distinct(),
    }


def store_crosswalks(tables: Tables, prefix: str, buckets: int) -> dict[str, str]:
    """Save each crosswalk as a new table ``<prefix>_<name>``, bucketed and sorted by subscriber.

    Returns the overrides that make ``Tables`` use them. Take as many buckets as the loads have shuffle
    partitions, and store the crosswalks again when their source tables change.
    """
    names = {}
    for name, rows in crosswalks(tables).items():
        names[name] = f"{prefix}_{name}"
        # One file per bucket, as each task holds the rows of one.
        rows.repartition(buckets, KEY).write.bucketBy(buckets, KEY).sortBy(KEY).saveAsTable(names[name])
    return names
