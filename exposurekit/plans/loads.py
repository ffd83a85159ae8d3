"""The scheduled and on-demand loads into the extract table, and the export job.

A load runs in this order, so that a failure before the first delete leaves
the table exactly as it was and a rerun with the same arguments converges:

1. validate the parameters;
2. record the expired process dates of the table as found;
3. build the batch and fail on a bounded text value over 50 characters;
4. stage the batch in the shared checkpoint folder (one computation,
   lineage cut);
5. drop load L on every date, then the expired dates (whole partitions);
6. append the staged linear rows, then the streaming rows.

Re-running after a stop anywhere re-stages, drops whatever part of load L
landed, and appends it whole again: load L ends with exactly one copy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposurekit.operators import clients as client_ops
from exposurekit.operators import export as export_ops
from exposurekit.operators import extract, store
from exposurekit.operators.campaigns import DEFAULT_NAME_TERMINATOR
from exposurekit.operators.windows import calendar_window, reporting_window
from exposurekit.plans.batch import build_exposure_batch
from exposurekit.sources import Tables


class LoadError(RuntimeError):
    """A load refused to change the table."""


@dataclass
class RunSummary:
    """What a load reports: dates it purges, its client row count and its window."""

    expired_dates: list[dt.date]
    client_rows: int
    window_start: dt.date
    window_end: dt.date
    load_seq: int = 0
    staged_path: str | None = None
    steps: list[str] = field(default_factory=list)


def run_summary_frame(spark: SparkSession, summary: RunSummary) -> DataFrame:
    """The summary as a one-row DataFrame."""
    return spark.createDataFrame(
        [(sorted(summary.expired_dates), summary.client_rows, summary.window_start, summary.window_end)],
        "expired_dates array<date>, client_rows bigint, window_start date, window_end date",
    )


class ExposureLoad:
    """One run of a load, split into steps so a stopped run can be resumed or replayed."""

    def __init__(
        self,
        spark: SparkSession,
        tables: Tables,
        table: str,
        clients: DataFrame,
        start: dt.date,
        end: dt.date,
        load_seq: int,
        max_history: int,
        run_ts: dt.datetime,
        name_terminator: str = DEFAULT_NAME_TERMINATOR,
    ):
        if max_history < 1:
            raise LoadError(f"max_history must be at least 1, got {max_history}")
        if start > end:
            raise LoadError(f"start {start} is after end {end}")
        self.spark = spark
        self.tables = tables
        self.table = table
        self.clients = clients
        self.start, self.end = start, end
        self.load_seq = int(load_seq)
        self.max_history = max_history
        self.run_ts = run_ts
        self.name_terminator = name_terminator
        self.summary: RunSummary | None = None
        self._staged: DataFrame | None = None

    def prepare(self) -> RunSummary:
        """Steps 2-4: expired dates, client count, batch checks and staging; the table is untouched."""
        found = store.stored_process_dates(self.spark, self.table)
        expired = [r[0] for r in extract.expired_process_dates(found, self.max_history).collect()]
        client_rows = self.clients.count()
        batch = build_exposure_batch(
            self.tables, self.clients, self.start, self.end, self.load_seq, self.run_ts, self.name_terminator
        )
        staged, path = store.stage_rows(self.spark, batch, f"load-{self.load_seq}")
        too_long = extract.extract_field_length_check(staged).limit(5).collect()
        if too_long:
            store.remove_staged(self.spark, path)
            raise LoadError(f"values over {extract.MAX_TEXT_LENGTH} characters: {[tuple(r) for r in too_long]}")
        self._staged = staged
        self.summary = RunSummary(sorted(expired), client_rows, self.start, self.end, self.load_seq, path)
        self.summary.steps.append("staged")
        return self.summary

    def delete(self) -> None:
        """Step 5: drop load L on every date, then the expired dates recorded in ``prepare``."""
        assert self.summary is not None, "prepare() first"
        store.create_extract_table(self.spark, self.table)
        store.drop_load(self.spark, self.table, self.load_seq)
        store.drop_process_dates(self.spark, self.table, self.summary.expired_dates)
        self.summary.steps.append("deleted")

    def append(self, products: Iterable[str] = ("LINEAR", "STREAMING_TV")) -> None:
        """Step 6: append the staged rows, linear first, then streaming."""
        assert self._staged is not None and self.summary is not None, "prepare() first"
        for product in products:
            store.append_rows(self.table, self._staged.where(F.col("product") == product))
            self.summary.steps.append(f"appended {product}")

    def finish(self) -> None:
        """Remove the staging folder this run wrote."""
        if self.summary and self.summary.staged_path:
            store.remove_staged(self.spark, self.summary.staged_path)
            self.summary.staged_path = None

    def run(self) -> RunSummary:
        summary = self.prepare()
        self.delete()
        self.append()
        self.finish()
        return summary


def scheduled_load(
    spark: SparkSession,
    tables: Tables,
    table: str,
    load_seq: int,
    max_history: int,
    run_ts: dt.datetime,
    name_terminator: str = DEFAULT_NAME_TERMINATOR,
    calendar: DataFrame | None = None,
) -> ExposureLoad:
    """A scheduled load: opted-in clients over the last two complete weeks before ``run_ts``.

    Weeks run from Monday to Sunday, or as a ``calendar`` table says (see ``calendar_windows``).
    """
    conformed = client_ops.conform_clients(tables.ad_customer, tables.customer_master)
    opted = client_ops.opted_in_accounts(tables.crm_account)
    clients = client_ops.scheduled_clients(conformed, opted)
    day = run_ts.date()
    start, end = reporting_window(day) if calendar is None else calendar_window(calendar, day)
    return ExposureLoad(spark, tables, table, clients, start, end, load_seq, max_history, run_ts, name_terminator)


def on_demand_load(
    spark: SparkSession,
    tables: Tables,
    table: str,
    load_seq: int,
    max_history: int,
    client_numbers: Iterable[str] | DataFrame,
    start: dt.date,
    end: dt.date,
    run_ts: dt.datetime,
    name_terminator: str = DEFAULT_NAME_TERMINATOR,
) -> ExposureLoad:
    """An on-demand load: the caller's client numbers, in every region, over the caller's dates."""
    conformed = client_ops.conform_clients(tables.ad_customer, tables.customer_master)
    clients = client_ops.on_demand_clients(conformed, client_numbers)
    return ExposureLoad(spark, tables, table, clients, start, end, load_seq, max_history, run_ts, name_terminator)


def run_scheduled_load(spark, tables, table, load_seq, max_history, run_ts, **kw) -> RunSummary:
    """Run a scheduled load to completion and return its summary."""
    return scheduled_load(spark, tables, table, load_seq, max_history, run_ts, **kw).run()


def run_on_demand_load(spark, tables, table, load_seq, max_history, client_numbers, start, end, run_ts, **kw) -> RunSummary:
    """Run an on-demand load to completion and return its summary."""
    return on_demand_load(spark, tables, table, load_seq, max_history, client_numbers, start, end, run_ts, **kw).run()


def run_export(
    spark: SparkSession, table: str, out_dir: str, max_file_bytes: int = export_ops.DEFAULT_MAX_FILE_BYTES
) -> dict:
    """Export the highest load of the table as gzip CSV parts and a header file."""
    rows = export_ops.format_export(extract.latest_load(store.read_extract(spark, table)))
    return export_ops.write_export(rows, out_dir, max_file_bytes)


def replace_load(spark: SparkSession, table: str, batch: DataFrame, load_seq: int) -> None:
    """Upsert one load: drop its partitions on every date, then append the batch.

    The batch is staged first, so if it cannot be computed nothing is dropped.
    An empty batch still removes the load.
    """
    staged, path = store.stage_rows(spark, batch, f"replace-{int(load_seq)}")
    staged.count()
    store.create_extract_table(spark, table)
    store.drop_load(spark, table, load_seq)
    store.append_rows(table, staged)
    store.remove_staged(spark, path)


def backfill_load(spark: SparkSession, table: str, batch: DataFrame, load_seq: int) -> None:
    """Store, as one load, the rows of ``batch`` that no other stored load delivered.

    Rows an earlier run stored under the same load number don't count as delivered, so a rerun gives
    the same table. Other loads stay as they are, and nothing is purged.
    """
    others = store.read_extract(spark, table).where(F.col("ld_seq_nbr") != int(load_seq))
    replace_load(spark, table, extract.undelivered_rows(batch, others), load_seq)


def purge_history(spark: SparkSession, table: str, expired_dates: Iterable[dt.date]) -> int:
    """Drop the stored partitions of expired process dates; returns how many were named."""
    return store.drop_process_dates(spark, table, expired_dates)


def load_summary(
    spark: SparkSession, table: str, clients: DataFrame, start: dt.date, end: dt.date, max_history: int
) -> RunSummary:
    """The diagnostics a load would report, without building or writing its batch."""
    if max_history < 1:
        raise LoadError(f"max_history must be at least 1, got {max_history}")
    found = store.stored_process_dates(spark, table)
    expired = sorted(r[0] for r in extract.expired_process_dates(found, max_history).collect())
    return RunSummary(expired, clients.count(), start, end)
