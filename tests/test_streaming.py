"""Streaming ingest and hourly counts: copies dropped, late rows kept, restart gives the same tables."""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

from pyspark.sql import functions as F

from exposurekit.plans import streams
from exposurekit.sources.tables import SCHEMAS
from exposurekit.streaming import impressions as jobs


def _event(key, ts, nm="defaultImpression", sub=7, excl=0, cmpgn=1):
    return (key, 1, "site", sub, 0, 5, ts, 30, 9, 3, "tv", 2, cmpgn, ts.date(), excl, nm)


def _feed(spark, folder: Path, batches):
    folder.mkdir(parents=True, exist_ok=True)
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMAS["stream_event"]).coalesce(1).write.parquet(str(folder / f"b{i}"))


def _files(folder: Path):
    return sorted(str(p) for p in folder.rglob("*.parquet"))


def _stage_files(src: Path, dst: Path, names):
    dst.mkdir(parents=True, exist_ok=True)
    for i, name in enumerate(names):
        shutil.copy(name, dst / f"part-{i:03d}-{Path(name).parent.name}.parquet")


T0 = dt.datetime(2026, 11, 10, 12, 0, 0)
BATCHES = [
    [_event(1, T0), _event(2, T0 + dt.timedelta(minutes=5)), _event(1, T0), _event(3, T0, nm="DefaultImpression")],
    [_event(4, T0 + dt.timedelta(hours=2)), _event(2, T0 + dt.timedelta(minutes=5)), _event(5, T0, sub=-1)],
    [_event(6, T0 - dt.timedelta(days=3)), _event(7, T0, excl=1), _event(8, T0 + dt.timedelta(minutes=1), sub=8)],
]


def test_ingest_restarts_without_loss_or_repeats(spark, scratch_dir):
    root = Path(scratch_dir)
    _feed(spark, root / "made", BATCHES)
    files = _files(root / "made")
    feed = root / "feed"
    _stage_files(root / "made", feed, files[:2])
    table, ckpt = str(root / "imps"), str(root / "ckpt")
    jobs.start_impression_ingest(jobs.event_stream(spark, str(feed)), table, ckpt).awaitTermination()
    _stage_files(root / "made", feed, files)
    jobs.start_impression_ingest(jobs.event_stream(spark, str(feed)), table, ckpt).awaitTermination()
    got = jobs.read_impressions(spark, table)
    assert sorted(r.ad_evnt_key for r in got.collect()) == [1, 2, 4, 6, 8]
    assert got.columns == [f.name for f in SCHEMAS["stream_event"].fields]


def test_hourly_counts_include_late_rows(spark, scratch_dir):
    root = Path(scratch_dir)
    _feed(spark, root / "made", BATCHES)
    _stage_files(root / "made", root / "feed", _files(root / "made"))
    q = jobs.start_hourly_counts(
        jobs.event_stream(spark, str(root / "feed"), max_batch_bytes=1),
        str(root / "imps"), str(root / "counts"), str(root / "ckpt"),
    )
    q.awaitTermination()
    got = {(r.hour_start, r.impressions, r.households) for r in jobs.read_hourly_counts(spark, str(root / "counts")).collect()}
    assert got == {
        (T0, 3, 2),
        (T0 + dt.timedelta(hours=2), 1, 1),
        (T0 - dt.timedelta(days=3), 1, 1),
    }


def test_hourly_counts_restart_from_checkpoint(spark, scratch_dir):
    root = Path(scratch_dir)
    _feed(spark, root / "made", BATCHES)
    files = _files(root / "made")
    feed = root / "feed"
    paths = [str(root / "imps"), str(root / "counts"), str(root / "ckpt")]
    _stage_files(root / "made", feed, files[:1])
    jobs.start_hourly_counts(jobs.event_stream(spark, str(feed)), *paths).awaitTermination()
    _stage_files(root / "made", feed, files)
    jobs.start_hourly_counts(jobs.event_stream(spark, str(feed)), *paths).awaitTermination()
    got = sorted((r.hour_start, r.impressions, r.households) for r in jobs.read_hourly_counts(spark, paths[1]).collect())
    assert got == sorted([(T0, 3, 2), (T0 + dt.timedelta(hours=2), 1, 1), (T0 - dt.timedelta(days=3), 1, 1)])


def test_a_table_of_part_files_streams_like_one_file(spark, scratch_dir, data_root):
    events = spark.read.parquet(str(data_root / "sf0.001" / "stream_event.parquet"))
    events.repartition(5).write.parquet(f"{scratch_dir}/stream_event.parquet")
    for job in (streams.ingest_impressions, streams.hourly_impressions):
        parts, single = job(spark, scratch_dir), job(spark, str(data_root / "sf0.001"))
        assert parts.count() == single.count() > 0
        assert parts.exceptAll(single).count() == 0


def test_a_batch_leaves_one_file_in_each_small_partition(spark, scratch_dir):
    events = [_event(i, T0 + dt.timedelta(hours=i % 50)) for i in range(2000)]
    batch = spark.createDataFrame(events, SCHEMAS["stream_event"]).repartition(6)
    imps, hours, counts = (Path(scratch_dir) / name for name in ("imps", "hours", "counts"))
    jobs.append_new_impressions(batch, str(imps))
    jobs.update_hourly_counts(batch, str(hours), str(counts))
    assert len(_files(imps)) == len(list(imps.glob("evnt_utc_dt=*"))) == 3
    assert len(_files(hours)) == len(list(hours.glob("*/ts_hour=*"))) == len(_files(counts)) == 50
