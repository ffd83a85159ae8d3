"""Builds one load's exposure batch from the source tables."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from exposurekit.operators import campaigns, extract, linear, streaming_tv
from exposurekit.operators.campaigns import DEFAULT_NAME_TERMINATOR
from exposurekit.operators.extract import LoadWindow
from exposurekit.sources import Tables
from exposurekit.sources.late import ArrivedTables


@dataclass(frozen=True)
class BatchParts:
    """The two branches of a batch before they are stamped."""

    linear: DataFrame
    streaming: DataFrame


def campaign_matches(tables: Tables, name_terminator: str = DEFAULT_NAME_TERMINATOR) -> DataFrame:
    """Orders matched to ad-server campaigns, from the source tables."""
    parsed = campaigns.parse_advertisers(tables.ad_campaign, name_terminator)
    resolved = campaigns.resolve_advertisers(parsed, tables.ad_customer)
    camps = campaigns.advertiser_campaigns(tables.ad_campaign, resolved)
    return campaigns.match_campaigns(tables.sales_order, tables.ad_customer, camps)


def exposure_parts(
    tables: Tables,
    clients: DataFrame,
    start: dt.date,
    end: dt.date,
    name_terminator: str = DEFAULT_NAME_TERMINATOR,
) -> BatchParts:
    """Linear and streaming exposures of the clients between two dates."""
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    lin = linear.linear_exposures(tables, clients, start, end)
    matches = campaign_matches(tables, name_terminator)
    stream = streaming_tv.streaming_exposures(tables, clients, start, end, matches)
    return BatchParts(lin, stream)


def build_exposure_batch(
    tables: Tables,
    clients: DataFrame,
    start: dt.date,
    end: dt.date,
    load_seq: int,
    run_ts: dt.datetime,
    name_terminator: str = DEFAULT_NAME_TERMINATOR,
) -> DataFrame:
    """The extract rows a load adds: linear then streaming exposures, stamped."""
    parts = exposure_parts(tables, clients, start, end, name_terminator)
    return extract.exposure_batch(parts.linear, parts.streaming, load_seq, run_ts)


def build_exposure_batches(
    tables: Tables,
    clients: DataFrame,
    windows: list[LoadWindow],
    as_it_stood: bool = False,
    name_terminator: str = DEFAULT_NAME_TERMINATOR,
) -> DataFrame:
    """The rows of several loads, each as ``build_exposure_batch`` gives them, from one pass over the events.

    With ``as_it_stood``, a load leaves out the events that first arrived after its run.
    """
    events = ArrivedTables(tables, as_it_stood)
    lin = linear.linear_exposures_by_load(events, clients, windows)
    matches = campaign_matches(tables, name_terminator)
    stream = streaming_tv.streaming_exposures_by_load(events, clients, windows, matches)
    return extract.exposure_batches(lin, stream, windows)
