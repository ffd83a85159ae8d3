"""Runnable report jobs: each takes a session and the folder holding the source tables.

The delivery reports all read the same exposure rows: the batch a load with
every conformed client would add for the reporting period below.  Parameters
have defaults so a job can be launched with just ``(spark, source_dir)``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from exposurekit.operators import audience, audits, campaigns, clients, drops, extract, findings, identity, linear
from exposurekit.operators import models, name_matching, planning, reach, reports, sampling, store, streaming_tv
from exposurekit.plans.batch import build_exposure_batch, campaign_matches, exposure_parts
from exposurekit.sources import Tables


@dataclass(frozen=True)
class ReportPeriod:
    """Dates, load number and run time of the exposure rows the reports read."""

    start: dt.date = dt.date(2026, 11, 2)
    end: dt.date = dt.date(2026, 12, 13)
    load_seq: int = 1
    run_ts: dt.datetime = dt.datetime(2026, 12, 16, 6, 0, 0)


DEFAULT_PERIOD = ReportPeriod()


def _tables(spark: SparkSession, source_dir: str) -> Tables:
    return Tables(spark, source_dir)


def conformed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Advertising customers matched to their current client master row."""
    t = _tables(spark, source_dir)
    return clients.conform_clients(t.ad_customer, t.customer_master)


def opted_in(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traffic ids of opted-in CRM accounts."""
    return clients.opted_in_accounts(_tables(spark, source_dir).crm_account)


def scheduled_client_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scheduled load's client list, fan-out kept."""
    return clients.scheduled_clients(conformed(spark, source_dir), opted_in(spark, source_dir))


def period_exposures(spark: SparkSession, source_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Exposure rows of every conformed client over the period, in the extract layout."""
    t = _tables(spark, source_dir)
    k = clients.conform_clients(t.ad_customer, t.customer_master)
    return build_exposure_batch(t, k, period.start, period.end, period.load_seq, period.run_ts)


def period_linear_exposures(spark: SparkSession, source_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Linear exposures of every conformed client over the period."""
    t = _tables(spark, source_dir)
    return linear.linear_exposures(t, conformed(spark, source_dir), period.start, period.end)


def period_streaming_exposures(
    spark: SparkSession, source_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Streaming-TV exposures of every conformed client over the period."""
    t = _tables(spark, source_dir)
    return exposure_parts(t, conformed(spark, source_dir), period.start, period.end).streaming


def period_stream_impressions(spark: SparkSession, source_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Impressions of known subscribers over the period, copies removed."""
    return streaming_tv.stream_impressions(_tables(spark, source_dir).stream_event, period.start, period.end)


def tuning_watch_fraction(spark: SparkSession, source_dir: str) -> DataFrame:
    return linear.tuning_watch_fraction(_tables(spark, source_dir).tuning_event)


def airing_zone_offset(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return linear.airing_zone_offset(t.ad_airing, t.ad_zone)


def linear_household_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return linear.linear_household_ids(t.subscriber, t.household_link)


def subscriber_home_geo(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return streaming_tv.subscriber_home_geo(t.subscriber, t.market, t.ad_zone)


def parsed_advertisers(spark: SparkSession, source_dir: str) -> DataFrame:
    return campaigns.parse_advertisers(_tables(spark, source_dir).ad_campaign)


def resolved_advertisers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return campaigns.resolve_advertisers(campaigns.parse_advertisers(t.ad_campaign), t.ad_customer)


def advertiser_campaign_list(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return campaigns.advertiser_campaigns(t.ad_campaign, resolved_advertisers(spark, source_dir))


def matched_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    return campaign_matches(_tables(spark, source_dir))


def unmatched_order_list(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return campaigns.unmatched_orders(t.sales_order, t.ad_customer, advertiser_campaign_list(spark, source_dir))


def unresolved_advertiser_list(spark: SparkSession, source_dir: str) -> DataFrame:
    return campaigns.unresolved_advertisers(resolved_advertisers(spark, source_dir))


def cancelled_campaign_list(spark: SparkSession, source_dir: str) -> DataFrame:
    return campaigns.cancelled_campaigns(_tables(spark, source_dir).ad_campaign)


def tuning_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.tuning_orphan_counts(_tables(spark, source_dir))


def duplicate_tunings(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_tuning_audit(_tables(spark, source_dir).tuning_event)


def stream_redeliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.stream_redelivery_audit(_tables(spark, source_dir).stream_event)


def stream_date_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.stream_date_mismatch(_tables(spark, source_dir).stream_event)


def ambiguous_zips(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return audits.multi_market_zips(t.market, t.ad_zone, t.subscriber)


def customer_tuning_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.client_tuning_volume(_tables(spark, source_dir).tuning_event)


def household_route_disagreement(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return audits.household_path_disagreement(t.subscriber, t.household_link)


def station_completion(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.station_completion_quantiles(_tables(spark, source_dir).tuning_event)


def viewing_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.tuning_sessions(_tables(spark, source_dir).tuning_event)


def identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return identity.household_identity_components(t.subscriber, t.household_link)


def pacing(spark: SparkSession, source_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    t = _tables(spark, source_dir)
    return audits.campaign_pacing(t.ad_campaign, streaming_tv.dated_impressions(t.stream_event, period.start, period.end))


def linear_drops(spark: SparkSession, source_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    t = _tables(spark, source_dir)
    return drops.linear_drop_audit(t, conformed(spark, source_dir), period.start, period.end)


def streaming_drops(spark: SparkSession, source_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    t = _tables(spark, source_dir)
    return drops.streaming_drop_audit(t, conformed(spark, source_dir), campaign_matches(t), period.start, period.end)


def completion_model(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return models.completion_forecast(t.tuning_event, t.ad_airing, t.ad_zone)


def viewing_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.household_viewing_segments(period_exposures(spark, source_dir))


def weekly_client_impressions(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekly_client_impressions(period_exposures(spark, source_dir))


def campaign_household_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.campaign_household_reach(period_exposures(spark, source_dir))


def approx_campaign_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_campaign_reach(period_exposures(spark, source_dir))


def campaign_frequency_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.campaign_frequency_distribution(period_exposures(spark, source_dir))


def cross_platform_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cross_platform_overlap(period_exposures(spark, source_dir))


def market_daily_exposures(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.market_daily_exposures(period_exposures(spark, source_dir))


def top_stations_per_client(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_stations_per_client(period_exposures(spark, source_dir))


def daypart_exposures(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daypart_exposures(period_exposures(spark, source_dir))


def frequency_cap_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.frequency_cap_breaches(period_exposures(spark, source_dir))


def incremental_reach_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.incremental_reach_by_week(period_exposures(spark, source_dir))


def client_exposure_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.client_exposure_trend(period_exposures(spark, source_dir))


def campaign_reach_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.campaign_reach_curve(period_exposures(spark, source_dir))


def creative_rotation_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.creative_rotation_share(period_exposures(spark, source_dir))


def device_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.device_mix(period_exposures(spark, source_dir))


def geography_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.geography_rollup(period_exposures(spark, source_dir))


def household_first_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.household_first_exposure(period_exposures(spark, source_dir))


def exposure_sample(spark: SparkSession, source_dir: str, n: int = 100, seed: int = 7) -> DataFrame:
    return sampling.exposure_sample(period_exposures(spark, source_dir), n, seed)


def batch_field_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Over-long bounded text values of the period's exposure rows."""
    return extract.extract_field_length_check(period_exposures(spark, source_dir))


def market_household_penetration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each market's known households that each client reached over the period."""
    t = _tables(spark, source_dir)
    geo = streaming_tv.subscriber_home_geo(t.subscriber, t.market, t.ad_zone)
    universe = reports.market_households(t.household_link, geo)
    return reports.market_household_penetration(period_exposures(spark, source_dir), universe)


def order_delivery(spark: SparkSession, source_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Orders that deliver too little or too much: weighted impressions against the plan."""
    clients_of_orders = conformed(spark, source_dir)
    return planning.order_delivery_vs_plan(_tables(spark, source_dir), clients_of_orders, period.start, period.end)


def active_households(spark: SparkSession, source_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Home market and active weeks of every known household over the period."""
    return planning.household_activity(
        linear_household_ids(spark, source_dir),
        subscriber_home_geo(spark, source_dir),
        _tables(spark, source_dir).tuning_event,
        period.start,
        period.end,
    )


def lift_controls(spark: SparkSession, source_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Weighted control groups for measuring each client's advertising lift."""
    households = active_households(spark, source_dir, period)
    return planning.lift_control_groups(period_exposures(spark, source_dir, period), households)


def station_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fewest stations for the widest household reach, most useful first."""
    return planning.station_reach_plan(_tables(spark, source_dir).tuning_event, linear_household_ids(spark, source_dir))


def advertiser_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Likely customer numbers for advertisers whose streaming exposures are lost for want of one."""
    return name_matching.advertiser_match_suggestions(
        unresolved_advertiser_list(spark, source_dir), _tables(spark, source_dir).ad_customer
    )


def audience_by_second(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where viewers join each ad copy and where they tune away."""
    return audience.second_by_second_audience(_tables(spark, source_dir).tuning_event)


def secret_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """One label for each reviewed string that may be a leaked credential."""
    return findings.labelled_findings(_tables(spark, source_dir).secret_finding)


def whole_weeks(period: ReportPeriod) -> list[tuple[dt.date, dt.date]]:
    """Every range from the start of a week of the period to the end of the same or a later one."""
    starts = [period.start + dt.timedelta(weeks=i) for i in range(((period.end - period.start).days + 1) // 7)]
    return [(a, b + dt.timedelta(days=6)) for a in starts for b in starts if a <= b]


def reach_for_any_period(
    spark: SparkSession,
    source_dir: str,
    ranges: list[tuple[dt.date, dt.date]] | None = None,
    period: ReportPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Household reach of each client in each range of days, by default all ranges of whole weeks.

    Daily summaries are stored once in the shared folder; the ranges read nothing else.
    """
    path = f"{store.shared_dir(spark)}/daily-reach-{uuid.uuid4().hex}"
    reach.daily_reach(period_exposures(spark, source_dir, period)).write.parquet(path)
    wanted = spark.createDataFrame(ranges or whole_weeks(period), "range_start date, range_end date")
    return reach.reach_in_ranges(spark.read.parquet(path), wanted)
