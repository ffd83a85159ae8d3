"""What exposure plans send over the network: keys, not texts."""

from __future__ import annotations

import re

import pytest

from exposurekit.operators import reports as delivery
from exposurekit.operators import visits
from exposurekit.operators.extract import EXTRACT_SCHEMA
from exposurekit.plans import reports


@pytest.fixture
def no_exposures(spark):
    """None, which a plan does not know."""
    return spark.createDataFrame(spark.sparkContext.emptyRDD(), EXTRACT_SCHEMA)


def test_linear_exposures_are_dealt_out_by_keys_only(spark, data_root):
    rows = reports.period_linear_exposures(spark, str(data_root / "sf0.001"))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert any("ad_evnt_key" in keys for keys in dealt)
    assert not any("spot_name" in keys or "impression_contribution" in keys for keys in dealt)


def test_reach_sketches_can_spill(spark, data_root):
    """Sketches of fixed size for every campaign would have to fit in a task's memory together."""
    rows = reports.approx_campaign_reach(spark, str(data_root / "sf0.001"))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ObjectHashAggregate\(keys=\[client_id", plan)


def test_tuning_events_travel_without_what_their_airing_shares(spark, data_root):
    """Orders and spots are looked up once per ad, so no lookup that outgrows a broadcast shuffles the events."""
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = reports.period_linear_exposures(spark, str(data_root / "sf0.001"))
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    dealt = re.findall(r"Exchange hashpartitioning\(sbsc_guid_key[^\n]*\n[^\n]*Project \[([^\n]*)\]", plan)
    events = [re.sub(r"xxhash64\(.*\) AS ad_hash", "ad_hash", columns) for columns in dealt if "ad_evnt_key" in columns]
    assert events
    assert not any(name in columns for columns in events for name in ("ord_nbr", "spot_key", "ad_evnt_start_ts"))


def test_a_sample_ranks_whole_rows_once(spark, data_root):
    rows = reports.exposure_sample(spark, str(data_root / "sf0.001"))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    windows = re.findall(r"Window \[row_number\(\)[^\n]*", plan)
    assert len(windows) == 2
    assert "BroadcastHashJoin [coalesce(client_id" in plan


def _dealt_by(rows):
    """The keys of every shuffle, with all joins planned as for large tables."""
    spark = rows.sparkSession
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)


def test_reach_curve_deals_households_out_once(no_exposures):
    """Then only counts, by day and by campaign."""
    assert len(_dealt_by(delivery.campaign_reach_curve(no_exposures))) == 3


def test_penetration_deals_exposures_out_once(spark, no_exposures):
    """By market and household, as the join with the market's households needs them."""
    universe = spark.createDataFrame(spark.sparkContext.emptyRDD(), "geography string, bgid string")
    assert len(_dealt_by(delivery.market_household_penetration(no_exposures, universe))) == 5


def test_attribution_deals_visits_and_exposures_out_once(spark, no_exposures):
    columns = "visit_key bigint, visit_ts timestamp_ntz, client_id string, bgid string"
    site = spark.createDataFrame(spark.sparkContext.emptyRDD(), columns)
    assert len(_dealt_by(visits.attribute_visits(site, no_exposures))) == 3
