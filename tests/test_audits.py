"""Drop audits, segments and the completion forecast: conservation and held-out checks."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from exposurekit.functions import UNKNOWN_KEY, is_current
from exposurekit.operators import clients, drops
from exposurekit.operators.streaming_tv import stream_impressions
from exposurekit.plans import reports
from exposurekit.plans.batch import campaign_matches
from exposurekit.sources import Tables, views

START, END = reports.DEFAULT_PERIOD.start, reports.DEFAULT_PERIOD.end


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, spark, data_root):
    return Tables(spark, str(data_root / request.param))


def test_linear_drops_account_for_every_row_and_kept_rows_survive_the_joins(spark, tables):
    k = clients.conform_clients(tables.ad_customer, tables.customer_master)
    audit = drops.linear_drop_audit(tables, k, START, END)
    totals = {r.lost_at: r.total for r in audit.groupBy("lost_at").agg(F.sum("rows").alias("total")).collect()}
    keys = k.select(F.col("customer_key").alias("cust_key")).distinct()
    t = tables.tuning_event.where(
        F.col("ad_evnt_start_dt").between(F.lit(START), F.lit(END)) & (F.col("sbsc_guid_key") != UNKNOWN_KEY)
    ).join(keys, "cust_key", "left_semi")
    assert sum(totals.values()) == t.count()
    zones = tables.ad_zone.where(is_current("eff_end_dt")).select("syscode").distinct()
    airing_keys = tables.ad_airing.join(zones, "syscode", "left_semi").select("ad_evnt_key", "stn_key", "ad_evnt_start_dt")
    households = (
        tables.subscriber.where(F.col("sia_id").isNotNull())
        .join(tables.household_link.where(F.col("curr_flg") == "Y"), "sia_id", "left_semi")
        .select("sbsc_guid_key")
    )
    survivors = (
        t.join(tables.sales_order, ["ord_nbr", "eclipse_regn_nm"], "left_semi")
        .join(airing_keys, ["ad_evnt_key", "stn_key", "ad_evnt_start_dt"], "left_semi")
        .join(tables.market, "dma_cd_key", "left_semi")
        .join(views.spot_dim(tables.ad_customer), ["cust_key", "spot_key"], "left_semi")
        .join(households, "sbsc_guid_key", "left_semi")
    )
    assert totals.get("kept", 0) == survivors.count()
    assert set(totals) <= set(drops.LINEAR_STAGES) | {"kept"}


def test_streaming_drops_account_for_every_impression(spark, tables):
    k = clients.conform_clients(tables.ad_customer, tables.customer_master)
    audit = drops.streaming_drop_audit(tables, k, campaign_matches(tables), START, END)
    total = audit.agg(F.sum("impressions")).first()[0] or 0
    assert total == stream_impressions(tables.stream_event, START, END).count()
    assert {r.lost_at for r in audit.collect()} <= set(drops.STREAMING_STAGES) | {"kept"}
