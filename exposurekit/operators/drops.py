"""Where rows are lost on the way to exposures: per-row attribution to the first failing join."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurekit.functions import UNKNOWN_KEY
from exposurekit.operators.joins import bounded_broadcast
from exposurekit.operators.linear import airing_zone_offset, linear_household_ids
from exposurekit.operators.streaming_tv import stream_impressions, subscriber_home_geo
from exposurekit.sources import Tables, views

# Joins of the linear branch in the order they are checked.
LINEAR_STAGES = ["order", "airing", "zone", "market", "spot", "subscriber", "household"]
# Joins of the streaming branch in the order they are checked.
STREAMING_STAGES = ["campaign_match", "client", "household", "home_geo", "site_section", "creative", "campaign"]


def _first_lost(stages: list[str]) -> F.Column:
    out = F.lit("kept")
    for stage in reversed(stages):
        out = F.when(F.col(f"ok_{stage}").isNull(), F.lit(stage)).otherwise(out)
    return out


def linear_drop_audit(tables: Tables, clients: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """In-window tuning rows of the clients by customer and the first linear join that lost them.

    Rows that survive every join are reported as 'kept'; counts include repeats.
    """
    keys = bounded_broadcast(clients.select(F.col("customer_key").alias("cust_key")).distinct())
    t = tables.tuning_event.where(
        F.col("ad_evnt_start_dt").between(F.lit(start), F.lit(end)) & (F.col("sbsc_guid_key") != UNKNOWN_KEY)
    ).join(keys, "cust_key", "left_semi")
    airings = tables.ad_airing.select("ad_evnt_key", "stn_key", "ad_evnt_start_dt").distinct().withColumn(
        "ok_airing", F.lit(True)
    )
    zoned = (
        airing_zone_offset(tables.ad_airing, tables.ad_zone)
        .select("ad_evnt_key", "stn_key", "ad_evnt_start_dt")
        .distinct()
        .withColumn("ok_zone", F.lit(True))
    )
    orders = tables.sales_order.select("ord_nbr", "eclipse_regn_nm").distinct().withColumn("ok_order", F.lit(True))
    markets = bounded_broadcast(tables.market.select("dma_cd_key").distinct().withColumn("ok_market", F.lit(True)))
    spots = bounded_broadcast(
        views.spot_dim(tables.ad_customer).select("cust_key", "spot_key").distinct().withColumn("ok_spot", F.lit(True))
    )
    subs = tables.subscriber.select("sbsc_guid_key").distinct().withColumn("ok_subscriber", F.lit(True))
    households = (
        linear_household_ids(tables.subscriber, tables.household_link)
        .select("sbsc_guid_key")
        .distinct()
        .withColumn("ok_household", F.lit(True))
    )
    flagged = (
        t.select("cust_key", "ord_nbr", "eclipse_regn_nm", "ad_evnt_key", "stn_key", "ad_evnt_start_dt", "dma_cd_key",
                 "spot_key", "sbsc_guid_key")
        .join(orders, ["ord_nbr", "eclipse_regn_nm"], "left")
        .join(airings, ["ad_evnt_key", "stn_key", "ad_evnt_start_dt"], "left")
        .join(zoned, ["ad_evnt_key", "stn_key", "ad_evnt_start_dt"], "left")
        .join(markets, "dma_cd_key", "left")
        .join(spots, ["cust_key", "spot_key"], "left")
        .join(subs, "sbsc_guid_key", "left")
        .join(households, "sbsc_guid_key", "left")
    )
    return flagged.groupBy("cust_key", _first_lost(LINEAR_STAGES).alias("lost_at")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def streaming_drop_audit(
    tables: Tables, clients: DataFrame, matches: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """In-window impressions by advertiser and the first streaming join that lost them.

    An impression whose campaign matches no order, or only orders of
    customers outside the client set, is lost at 'campaign_match' or 'client'.
    """
    imps = stream_impressions(tables.stream_event, start, end)
    matched = bounded_broadcast(matches.select("cmpgn_key").distinct().withColumn("ok_campaign_match", F.lit(True)))
    client_keys = clients.select(F.col("customer_key").alias("cust_key")).distinct()
    for_clients = bounded_broadcast(
        matches.select("cmpgn_key", "cust_key")
        .join(client_keys, "cust_key", "left_semi")
        .select("cmpgn_key")
        .distinct()
        .withColumn("ok_client", F.lit(True))
    )
    households = (
        tables.household_link.where(F.col("curr_flg") == "Y")
        .select("sbsc_guid_key")
        .distinct()
        .withColumn("ok_household", F.lit(True))
    )
    geo = (
        subscriber_home_geo(tables.subscriber, tables.market, tables.ad_zone)
        .select("sbsc_guid_key")
        .distinct()
        .withColumn("ok_home_geo", F.lit(True))
    )
    creatives = bounded_broadcast(
        views.creative_dim(tables.ad_campaign).select("crtv_key").distinct().withColumn("ok_creative", F.lit(True))
    )
    campaigns = bounded_broadcast(
        tables.ad_campaign.select("cmpgn_key").distinct().withColumn("ok_campaign", F.lit(True))
    )
    flagged = (
        imps.select("ad_evnt_key", "advtsr_key", "cmpgn_key", "sbsc_guid_key", "site_sctn_key", "crtv_key")
        .join(matched, "cmpgn_key", "left")
        .join(for_clients, "cmpgn_key", "left")
        .join(households, "sbsc_guid_key", "left")
        .join(geo, "sbsc_guid_key", "left")
        .join(creatives, "crtv_key", "left")
        .join(campaigns, "cmpgn_key", "left")
        .withColumn("ok_site_section", F.when(F.col("site_sctn_key") != UNKNOWN_KEY, F.lit(True)))
    )
    return flagged.groupBy("advtsr_key", _first_lost(STREAMING_STAGES).alias("lost_at")).agg(
        F.count(F.lit(1)).alias("impressions")
    )


__all__ = ["LINEAR_STAGES", "STREAMING_STAGES", "linear_drop_audit", "streaming_drop_audit"]
