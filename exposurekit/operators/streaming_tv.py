"""Streaming-TV branch: ad-server impressions attributed to clients through matched campaigns.

The impression fact is filtered in the scan (date column, known subscriber,
not excluded, impression events only) and de-duplicated, which collapses
re-delivered copies.  Campaign matches are reduced to the distinct
``(cmpgn_key, client)`` pairs before joining, so the one advertiser holding a
large share of events meets a small, broadcast map instead of a fan-out.
Subscriber geography is resolved once per subscriber and joined by shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurekit.functions import STREAMING_SPOT_START, UNKNOWN_KEY, is_current, ntz_lit, or_unknown
from exposurekit.operators.extract import LoadWindow, loads_covering
from exposurekit.operators.joins import bounded_broadcasts
from exposurekit.sources import Tables, views

IMPRESSION_COLUMNS = [
    "ad_evnt_key",
    "site_key",
    "site_nm",
    "sbsc_guid_key",
    "stn_key",
    "dma_key",
    "evnt_utc_ts",
    "evnt_dur",
    "crtv_key",
    "site_sctn_key",
    "parsed_dvic_nm",
    "advtsr_key",
    "cmpgn_key",
]

STREAMING_COLUMNS = [
    "campaign",
    "product",
    "channel",
    "client_id",
    "client_name",
    "geography",
    "bgid",
    "station",
    "spot_id",
    "spot_name",
    "spot_length",
    "spot_start_ts_utc",
    "spot_local_utc_offset",
    "viewership_start_ts_utc",
]

# Event name of an ad impression; compared case-sensitively.
IMPRESSION_EVENT = "defaultImpression"


def is_impression() -> F.Column:
    """Kept ad-server rows: impression events of known subscribers, not excluded."""
    return (
        (F.col("evnt_nm") == IMPRESSION_EVENT)
        & (F.col("exclude_rec") == 0)
        & (F.col("sbsc_guid_key") != UNKNOWN_KEY)
    )


def impression_rows(stream_event: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Impression rows whose date column lies in ``[start, end]``, re-delivered copies still present."""
    return stream_event.where(
        F.col("evnt_utc_dt").between(F.lit(start), F.lit(end)) & is_impression()
    ).select(*IMPRESSION_COLUMNS)


def stream_impressions(stream_event: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct impressions whose date column lies in ``[start, end]``."""
    return impression_rows(stream_event, start, end).distinct()


def dated_impressions(stream_event: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row per impression of ``stream_impressions``: ``(cmpgn_key, ad_evnt_key, evnt_utc_dt)``.

    Copies share their event key and all their values, so the event key
    identifies an impression and carries its date column.
    """
    return (
        stream_event.where(F.col("evnt_utc_dt").between(F.lit(start), F.lit(end)) & is_impression())
        .select("cmpgn_key", "ad_evnt_key", "evnt_utc_dt")
        .distinct()
    )


def home_zip_markets(market: DataFrame) -> DataFrame:
    """Distinct ``(zip_key, geography)`` of current market ZIP entries; a NULL code is '-1'."""
    return (
        views.zip_market_xref(market)
        .where(is_current("eff_end_dt"))
        .select("zip_key", or_unknown("dma_cd").alias("geography"))
        .distinct()
    )


def home_zip_zones(ad_zone: DataFrame) -> DataFrame:
    """Distinct ``(zip_key, utc_offset)`` of usable zones: current, active, with an offset, current coverage."""
    return (
        views.zip_zone_xref(ad_zone)
        .where(
            is_current("eff_end_dt")
            & is_current("sys_eff_end_dt")
            & F.col("utc_offst_num").isNotNull()
            & F.col("inact_ind").isNotNull()
            & (F.col("inact_ind") != 1)
        )
        .select("zip_key", F.col("utc_offst_num").alias("utc_offset"))
        .distinct()
    )


def subscriber_home_geo(
    subscriber: DataFrame,
    market: DataFrame,
    ad_zone: DataFrame,
    markets: DataFrame | None = None,
    zones: DataFrame | None = None,
) -> DataFrame:
    """Current home market and usable zone offset of each subscriber.

    A ZIP in several markets or zones gives several rows; a subscriber with
    no current version, market or usable zone gives none.  ``markets`` and
    ``zones`` pass already size-checked ``home_zip_markets`` and ``home_zip_zones``.
    """
    if markets is None or zones is None:
        markets, zones = bounded_broadcasts(home_zip_markets(market), home_zip_zones(ad_zone))
    current = (
        subscriber.where(is_current("eff_end_dt"))
        .select("sbsc_guid_key", "zip_key")
        .distinct()
    )
    return (
        current.join(markets, "zip_key", "inner")
        .join(zones, "zip_key", "inner")
        .select("sbsc_guid_key", "zip_key", "geography", "utc_offset")
        .distinct()
    )


def campaign_clients(matches: DataFrame, clients: DataFrame) -> DataFrame:
    """Distinct ``(cmpgn_key, client_id, client_name)`` reachable through matched orders."""
    client_list = clients.select(F.col("customer_key").alias("cust_key"), "client_id", "client_name").distinct()
    return (
        matches.select("cmpgn_key", "cust_key")
        .distinct()
        .join(client_list, "cust_key", "inner")
        .select("cmpgn_key", "client_id", "client_name")
        .distinct()
    )


def streaming_household_ids(household_link: DataFrame) -> DataFrame:
    """Distinct ``(sbsc_guid_key, bgid)`` of current household rows; a NULL household id is '-1'."""
    return (
        household_link.where(F.col("curr_flg") == "Y")
        .select("sbsc_guid_key", or_unknown("blockgraph_id").alias("bgid"))
        .distinct()
    )


def streaming_exposures(
    tables: Tables,
    clients: DataFrame,
    start: dt.date,
    end: dt.date,
    matches: DataFrame,
    impressions: DataFrame | None = None,
) -> DataFrame:
    """Distinct streaming-TV exposures of the clients' matched campaigns; columns ``STREAMING_COLUMNS``.

    Re-delivered copies give identical output rows, which the final DISTINCT
    collapses, so the impression fact is not de-duplicated on its own first:
    that would cost a full shuffle of the largest input for no change.
    """
    imps = impressions if impressions is not None else impression_rows(tables.stream_event, start, end)
    return _attributed(tables, clients, imps, matches).distinct()


def streaming_exposures_by_load(
    tables: Tables, clients: DataFrame, windows: list[LoadWindow], matches: DataFrame
) -> DataFrame:
    """The ``streaming_exposures`` of each load with its number in ``ld_seq_nbr``, from one pass over the events.

    Events have their first arrival in ``arrived``. A load holds those of its dates that had arrived when it ran.
    """
    loads = loads_covering(windows, "evnt_utc_dt", "arrived").alias("loads")
    imps = tables.stream_event.where(is_impression()).select(*IMPRESSION_COLUMNS, loads).where(F.size("loads") > 0)
    rows = _attributed(tables, clients, imps, matches, ["loads"])
    return rows.withColumn("ld_seq_nbr", F.explode("loads")).drop("loads").distinct()


def _attributed(
    tables: Tables, clients: DataFrame, imps: DataFrame, matches: DataFrame, event_columns: Sequence[str] = ()
) -> DataFrame:
    """``STREAMING_COLUMNS`` of each impression, copies kept, with ``event_columns`` of it beside them."""
    imps = imps.where(F.col("site_sctn_key") != UNKNOWN_KEY)
    by_campaign, creatives, campaign_ids, markets, zones = bounded_broadcasts(
        campaign_clients(matches, clients),
        views.creative_dim(tables.ad_campaign),
        tables.ad_campaign.select("cmpgn_key", "cmpgn_id").distinct(),
        home_zip_markets(tables.market),
        home_zip_zones(tables.ad_zone),
    )
    households = tables.crosswalk("streaming_households", lambda: streaming_household_ids(tables.household_link))
    geo = tables.crosswalk(
        "subscriber_homes",
        lambda: subscriber_home_geo(tables.subscriber, tables.market, tables.ad_zone, markets, zones)
        .drop("zip_key")
        .distinct(),
    )
    rows = (
        imps.select(
            "cmpgn_key", "sbsc_guid_key", "crtv_key", "site_nm", "parsed_dvic_nm", "evnt_dur", "evnt_utc_ts",
            *event_columns,
        )
        .join(by_campaign, "cmpgn_key", "inner")
        .join(campaign_ids, "cmpgn_key", "inner")
        .join(creatives, "crtv_key", "inner")
        .join(households, "sbsc_guid_key", "inner")
        .join(geo, "sbsc_guid_key", "inner")
    )
    return rows.select(
        F.col("cmpgn_id").cast("string").alias("campaign"),
        F.lit("STREAMING_TV").alias("product"),
        or_unknown("site_nm").alias("channel"),
        "client_id",
        "client_name",
        "geography",
        "bgid",
        or_unknown("parsed_dvic_nm").alias("station"),
        F.col("crtv_id").alias("spot_id"),
        or_unknown("crtv_nm").alias("spot_name"),
        F.coalesce(F.col("evnt_dur"), F.lit(-1)).alias("spot_length"),
        ntz_lit(STREAMING_SPOT_START).alias("spot_start_ts_utc"),
        F.col("utc_offset").alias("spot_local_utc_offset"),
        F.col("evnt_utc_ts").alias("viewership_start_ts_utc"),
        *event_columns,
    )
