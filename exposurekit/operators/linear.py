"""Linear TV branch: tuning events enriched into household exposures.

The plan filters the large tuning fact by date, known subscriber and client in
the scan, so that only client rows travel further.  These are dealt out twice,
by subscriber for the household crosswalk and by airing, and carry little more
than keys.  What an airing's rows share, such as its order, spot and station, is
looked up once per ad and joined last, so lookups that outgrow a broadcast never
shuffle the fact, and the final DISTINCT finds equal rows of an airing together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurekit.functions import (
    UNKNOWN_KEY,
    is_current,
    or_unknown,
    packed_id,
    unpacked_id,
    watched_fraction,
    whole_seconds_between,
)
from exposurekit.operators.extract import LoadWindow, loads_covering
from exposurekit.operators.joins import bounded_broadcast, bounded_broadcasts
from exposurekit.sources import Tables, views

LINEAR_COLUMNS = [
    "campaign",
    "product",
    "channel",
    "client_name",
    "client_id",
    "geography",
    "bgid",
    "station",
    "spot_id",
    "spot_name",
    "spot_length",
    "spot_start_ts_utc",
    "spot_local_utc_offset",
    "viewership_start_ts_utc",
    "cust_key",
    "impression_contribution",
]

# What a tuning event says about the ad itself, apart from who watched it where.
AD_COLUMNS = [
    "cust_key",
    "ord_nbr",
    "eclipse_regn_nm",
    "stn_key",
    "spot_key",
    "spot_lgth",
    "ad_evnt_start_dt",
    "ad_evnt_start_ts",
]


def tuning_watch_fraction(tuning_event: DataFrame) -> DataFrame:
    """Seconds tuned and watched fraction of every tuning row, repeats kept."""
    seconds = whole_seconds_between("ad_tuning_evnt_start_ts", "ad_tuning_evnt_end_ts")
    return tuning_event.select(
        "ad_evnt_key",
        "cust_key",
        "sbsc_guid_key",
        "spot_lgth",
        "ad_tuning_evnt_start_ts",
        seconds.alias("seconds_tuned"),
        watched_fraction(seconds, "spot_lgth").alias("impression_contribution"),
    )


def current_zone_offsets(ad_zone: DataFrame) -> DataFrame:
    """Distinct ``(syscode, utc_offst_num)`` of the current ad-zone versions."""
    return ad_zone.where(is_current("eff_end_dt")).select("syscode", "utc_offst_num").distinct()


def airing_zone_offset(ad_airing: DataFrame, ad_zone: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """Each airing with its station name and the UTC offset of its current ad zone.

    Airings whose zone code has no current zone are dropped; several current
    versions of a zone multiply rows.  Inactive zones and NULL offsets are kept.
    ``zones`` passes an already size-checked ``current_zone_offsets``.
    """
    if zones is None:
        zones = bounded_broadcast(current_zone_offsets(ad_zone))
    return (
        ad_airing.join(zones, "syscode", "inner")
        .select(
            "ad_evnt_key",
            "stn_key",
            "ad_evnt_start_dt",
            or_unknown("stn_norm_nm").alias("station"),
            "syscode",
            F.col("utc_offst_num").alias("utc_offset"),
        )
        .distinct()
    )


def linear_household_ids(subscriber: DataFrame, household_link: DataFrame) -> DataFrame:
    """Household ids a subscriber reaches through its account crosswalk.

    Subscriber rows of any version join current household rows on the account
    id; distinct ``(sbsc_guid_key, bgid)`` with a NULL household id as '-1'.
    """
    accounts = subscriber.where(F.col("sia_id").isNotNull()).select("sbsc_guid_key", "sia_id").distinct()
    households = (
        household_link.where(F.col("curr_flg") == "Y")
        .select("sia_id", or_unknown("blockgraph_id").alias("bgid"))
        .distinct()
    )
    return (
        accounts.join(households, "sia_id", "inner")
        .select("sbsc_guid_key", "bgid")
        .distinct()
    )


def linear_exposures(tables: Tables, clients: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct linear exposures of the clients' airings between two dates, inclusive.

    Columns are ``LINEAR_COLUMNS``; ``cust_key`` is part of the dedup, so rows
    that differ only in it stay apart here and become copies in the extract.
    """
    rows, client_list = _client_tunings(tables, clients, start, end)
    # Equal rows are removed before names come in: these depend on ``cust_key``, which stays.
    return _with_clients(rows.drop("ord_nbr").distinct(), client_list).select(*LINEAR_COLUMNS)


def linear_exposures_by_load(tables: Tables, clients: DataFrame, windows: list[LoadWindow]) -> DataFrame:
    """The ``linear_exposures`` of each load with its number in ``ld_seq_nbr``, from one pass over the events.

    Events have their first arrival in ``arrived``. A load holds those of its dates that had arrived when it ran.
    """
    event = ["ad_evnt_start_dt", "arrived"]
    first, last = min(w.start for w in windows), max(w.end for w in windows)
    rows, client_list = _client_tunings(tables, clients, first, last, event)
    rows = rows.withColumn("ld_seq_nbr", F.explode(loads_covering(windows, *event))).drop("ord_nbr", *event)
    return _with_clients(rows.distinct(), client_list).select(*LINEAR_COLUMNS, "ld_seq_nbr")


def linear_exposure_rows(tables: Tables, clients: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``LINEAR_COLUMNS`` and ``ord_nbr`` of the same exposures, before copies are removed."""
    return _with_clients(*_client_tunings(tables, clients, start, end)).select(*LINEAR_COLUMNS, "ord_nbr")


def _with_clients(rows: DataFrame, client_list: DataFrame) -> DataFrame:
    return rows.join(client_list, "cust_key", "inner").withColumns(
        {
            "product": F.lit("LINEAR"),
            "channel": F.lit("CLASSIC"),
            "spot_start_ts_utc": F.col("viewership_start_ts_utc"),
        }
    )


def _ad_hash() -> F.Column:
    """Tells the ads of one airing key apart; NULL differs from every value."""
    return F.xxhash64(*[v for c in AD_COLUMNS for v in (F.col(c), F.col(c).isNull())]).alias("ad_hash")


def _aired_ads(tuning: DataFrame, airings: DataFrame, orders: DataFrame, spots: DataFrame) -> DataFrame:
    """Per airing key, the ads that tuning events name, with their station, order and spot, in ``ads``.

    Many households tune in to an ad, so its lookups are joined once for all of them. One row per key:
    joined by that key alone, exposures stay together by it.
    """
    ads = (
        tuning.select("ad_evnt_key", *AD_COLUMNS)
        .distinct()
        .join(airings.drop("syscode"), ["ad_evnt_key", "stn_key", "ad_evnt_start_dt"], "inner")
        .join(orders, ["ord_nbr", "eclipse_regn_nm"], "inner")
        .join(spots, ["cust_key", "spot_key"], "inner")
    )
    shown = F.struct(
        _ad_hash(), "cust_key", "ord_nbr", "campaign", "station", "utc_offset", "spot_ttl", "spot_lgth",
        "ad_evnt_start_dt", "ad_evnt_start_ts",
    )
    return ads.groupBy("ad_evnt_key").agg(F.collect_set(shown).alias("ads"))


def _client_tunings(
    tables: Tables, clients: DataFrame, start: dt.date, end: dt.date, event_columns: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """The clients' exposures without the columns that ``_with_clients`` adds, and the client list it takes.

    ``event_columns`` of the tuning events are kept beside them.
    """
    tuning = tables.tuning_event.where(
        F.col("ad_evnt_start_dt").between(F.lit(start), F.lit(end)) & (F.col("sbsc_guid_key") != UNKNOWN_KEY)
    )
    client_list, orders, spots, markets, zones = bounded_broadcasts(
        clients.select(F.col("customer_key").alias("cust_key"), "client_name", "client_id").distinct(),
        tables.sales_order.select("ord_nbr", "eclipse_regn_nm", F.col("ctrc_nbr").alias("campaign")).distinct(),
        views.spot_dim(tables.ad_customer).distinct(),
        tables.market.select("dma_cd_key", "dma_cd").distinct(),
        current_zone_offsets(tables.ad_zone),
    )
    tuning = tuning.join(client_list.select("cust_key"), "cust_key", "left_semi")
    airings = airing_zone_offset(
        tables.ad_airing.where(F.col("ad_evnt_start_dt").between(F.lit(start), F.lit(end))), tables.ad_zone, zones
    )
    households = tables.crosswalk(
        "linear_households", lambda: linear_household_ids(tables.subscriber, tables.household_link)
    )

    seconds = whole_seconds_between("ad_tuning_evnt_start_ts", "ad_tuning_evnt_end_ts")
    rows = (
        tuning.select(
            "ad_evnt_key",
            _ad_hash(),
            "dma_cd_key",
            "sbsc_guid_key",
            watched_fraction(seconds, "spot_lgth").alias("impression_contribution"),
            *[c for c in event_columns if c != "ad_evnt_start_dt"],
        )
        .join(households, "sbsc_guid_key", "inner")
        .withColumn("bgid", packed_id("bgid"))
        .drop("sbsc_guid_key")
        .join(_aired_ads(tuning, airings, orders, spots), "ad_evnt_key", "inner")
        .withColumn("ad", F.explode(F.filter("ads", lambda ad: ad["ad_hash"] == F.col("ad_hash"))))
        .drop("ads", "ad_hash")
        .select("*", "ad.*")
        .join(markets, "dma_cd_key", "inner")
    )
    found = rows.select(
        "campaign",
        or_unknown("dma_cd").alias("geography"),
        unpacked_id("bgid").alias("bgid"),
        "station",
        F.col("ad_evnt_key").alias("spot_id"),
        or_unknown("spot_ttl").alias("spot_name"),
        F.coalesce(F.col("spot_lgth"), F.lit(-1)).alias("spot_length"),
        F.col("utc_offset").alias("spot_local_utc_offset"),
        F.col("ad_evnt_start_ts").alias("viewership_start_ts_utc"),
        "cust_key",
        "impression_contribution",
        "ord_nbr",
        *event_columns,
    )
    return found, client_list
