"""Flat dimension views derived from the nested source tables.

The customer table carries its spots, the CRM account its traffic ids and
opportunities, the campaign its advertiser and creatives, and the market and
ad zone tables their ZIP coverage.  These views flatten them with
``explode``-style generators so the operators can join on plain keys.
Each is lazy; Catalyst prunes the columns a caller does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def customer_dim(ad_customer: DataFrame) -> DataFrame:
    """Advertising customers per sales region, without their spots."""
    return ad_customer.select("cust_key", "cust_id", "cust_nm", "cust_nbr", "eclipse_regn_nm")


def spot_dim(ad_customer: DataFrame) -> DataFrame:
    """One row per spots element: (cust_key, spot_key, spot_ttl)."""
    return ad_customer.select("cust_key", F.inline("spots")).select("cust_key", "spot_key", "spot_ttl")


def crm_traffic_ids(crm_account: DataFrame) -> DataFrame:
    """One row per traffic-id element of each CRM account."""
    return crm_account.select("acct_id", "acct_nm", "eff_end_dt", "sf_use_flg", F.inline("traffic_ids"))


def creative_dim(ad_campaign: DataFrame) -> DataFrame:
    """Distinct creatives listed by any campaign: (crtv_key, crtv_id, crtv_nm)."""
    return ad_campaign.select(F.inline("creatives")).select("crtv_key", "crtv_id", "crtv_nm").distinct()


def advertiser_dim(ad_campaign: DataFrame) -> DataFrame:
    """Distinct advertisers of the campaigns."""
    return ad_campaign.select("advtsr_key", "advtsr_id", "advtsr_xtrn_id", "advtsr_nm").distinct()


def zip_market_xref(market: DataFrame) -> DataFrame:
    """One row per market ZIP entry: (zip_key, dma_cd_key, dma_cd, eff_end_dt)."""
    return market.select("dma_cd_key", "dma_cd", F.inline("zips")).select(
        "zip_key", "dma_cd_key", "dma_cd", "eff_end_dt"
    )


def zip_zone_xref(ad_zone: DataFrame) -> DataFrame:
    """One row per ad-zone ZIP entry, with the zone version's attributes."""
    return ad_zone.select(
        "syscode_key", "syscode", "utc_offst_num", "inact_ind", "eff_end_dt", F.inline("zips")
    ).select("zip_key", "sys_eff_end_dt", "syscode_key", "syscode", "utc_offst_num", "inact_ind", "eff_end_dt")
