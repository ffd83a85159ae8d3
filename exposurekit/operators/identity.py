"""Connected identity clusters across the subscriber crosswalk and the household table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurekit.functions import UNKNOWN_KEY
from exposurekit.operators.graph import connected_components


def _node(kind: str, value: str) -> F.Column:
    return F.concat(F.lit(kind + ":"), F.col(value).cast("string"))


def identity_edges(subscriber: DataFrame, household_link: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between subscriber keys, accounts and household ids.

    Every known subscriber also links to itself, so that one without any account is a cluster of its
    own. An unknown subscriber links nothing, but its row still joins its account and household.
    """
    current = household_link.where(F.col("curr_flg") == "Y")
    known = F.col("sbsc_guid_key") != UNKNOWN_KEY
    sub, account, household = _node("S", "sbsc_guid_key"), _node("A", "sia_id"), _node("B", "blockgraph_id")
    keys = subscriber.select("sbsc_guid_key").union(household_link.select("sbsc_guid_key"))
    return (
        subscriber.where(known).select(sub.alias("a"), account.alias("b"))
        .union(current.where(known).select(sub, account))
        .union(current.select(account, household))
        .union(keys.where(known).select(sub, sub))
        .where("a IS NOT NULL AND b IS NOT NULL")
        .distinct()
    )


def household_identity_components(subscriber: DataFrame, household_link: DataFrame) -> DataFrame:
    """One row per subscriber key: its component (smallest subscriber key in it) and the component's size."""
    nodes = connected_components(identity_edges(subscriber, household_link), "a", "b")
    key = F.when(F.col("node").startswith("S:"), F.substring("node", 3, 64).cast("bigint"))
    clusters = nodes.withColumn("key", key).groupBy("component").agg(
        F.min("key").alias("smallest"),
        F.count("key").alias("subscribers"),
        F.count(F.when(F.col("node").startswith("B:"), 1)).alias("households"),
    )
    return (
        nodes.select("component", key.alias("sbsc_guid_key"))
        .where("sbsc_guid_key IS NOT NULL")
        .join(clusters, "component")
        .select("sbsc_guid_key", F.col("smallest").alias("component"), "subscribers", "households")
    )
