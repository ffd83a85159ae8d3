"""Find benchmark passages in training documents by winnowing.

Both sides keep the smallest gram hash of every sliding window, so two texts that share a run of
``window`` words share a fingerprint there. A filter of fixed size over the benchmark's fingerprints picks
the document windows worth a look; these are joined with the benchmark's windows, and hits grow together
to spans. No document text is shuffled, and no benchmark text leaves the tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposurekit.llm.batches import record_batch, slices, text_bytes, text_rows
from exposurekit.llm.bit_filter import collect_filter, may_hold
from exposurekit.llm.scanning import ALPHANUMERIC, Words, scan_words, window_hashes, window_minima


def _windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start word and hash of every window that lies in one text."""
    hashes = window_hashes(words.hash, length)
    inside = words.text[: len(hashes)] == words.text[length - 1 :][: len(hashes)]
    start = np.flatnonzero(inside)
    return start, hashes[start]


def _winnowed(words: Words, length: int, gram: int) -> np.ndarray:
    """Smallest gram hash of each run of ``length`` words, by its start."""
    return window_minima(window_hashes(words.hash, gram), length - gram + 1)


def _benchmark_windows(length: int, gram: int):
    """Every window of each item, with its fingerprint. An item of fewer words is one window of its own size."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text", 2 << 20):
            words = scan_words(text_bytes(piece), ALPHANUMERIC)
            sizes = np.minimum(np.bincount(words.text, minlength=piece.num_rows), length)
            for size in sorted({int(s) for s in sizes if s}):
                start, window = _windows(words, size)
                own = sizes[words.text[start]] == size
                start, window = start[own], window[own]
                low = _winnowed(words, length, gram)[start] if size == length else window
                yield record_batch(
                    size=np.full(len(start), size, np.int32),
                    fingerprint=low.view(np.int64),
                    window=window.view(np.int64),
                    item=piece.column("doc_id").take(pa.array(words.text[start])),
                )

    return rows


def _likely_windows(length: int, gram: int, sizes: list[int], bits: np.ndarray):
    """Per document, its number of words and the windows whose fingerprint may be one of the benchmark's."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        row = (context.partitionId() if context else 0) << 33
        for piece in slices(batches, "text", 2 << 20):
            words = scan_words(text_bytes(piece), ALPHANUMERIC)
            bounds = words.bounds(piece.num_rows)
            found = [(np.empty(0, np.int64), np.empty(0, np.uint64), 0)]
            for size in sizes:
                start, window = _windows(words, size)
                low = _winnowed(words, length, gram)[start] if size == length else window
                near = may_hold(bits, low)
                found.append((start[near], window[near], size))
            start, window = (np.concatenate([f[i] for f in found]) for i in (0, 1))
            size = np.repeat([f[2] for f in found], [len(f[0]) for f in found])
            order = np.argsort(start, kind="stable")
            start, window, size = start[order], window[order], size[order]
            first = start - bounds[words.text[start]]
            yield record_batch(
                doc_id=piece.column("doc_id"),
                row=row + np.arange(piece.num_rows),
                n_words=np.diff(bounds).astype(np.int64),
                windows=pa.ListArray.from_arrays(
                    np.searchsorted(start, bounds).astype(np.int32),
                    pa.StructArray.from_arrays(
                        [pa.array(first), pa.array(size.astype(np.int32)), pa.array(window.view(np.int64))],
                        ["start", "size", "window"],
                    ),
                ),
            )
            row += piece.num_rows

    return rows


def _joined(spans: Column) -> Column:
    """Sorted spans, with those that overlap or touch made one."""

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        grown = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(
            (F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] >= span["start"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(grown)),
        ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, F.array().cast("array<struct<start:bigint,end:bigint>>"), add)


def benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    gram: int = 5,
) -> DataFrame:
    """Per document, the words that lie in any ``window``-word run of a benchmark item.

    Words are runs of digits, a-z in either case, and non-ASCII characters. An item of fewer words than a
    window is one window; an item without words matches nothing. Returns ``doc_id, n_words``, the ``hit``
    word ranges, ``n_hit``, the sorted ids of matching ``items``, and ``contaminated``. A null text has no
    words. Items without an id mark words but are not listed.
    """
    spark = documents.sparkSession
    base = f"{spark.sparkContext.getCheckpointDir()}/benchmark-hits-{uuid.uuid4().hex}"
    items = text_rows(benchmark, item_col, item_text_col).withColumn("doc_id", F.col("doc_id").cast("string"))
    items.mapInArrow(
        _benchmark_windows(window, gram), "size int, fingerprint bigint, window bigint, item string"
    ).distinct().write.parquet(f"{base}/benchmark")
    known = spark.read.parquet(f"{base}/benchmark")
    sizes = sorted(row["size"] for row in known.select("size").distinct().collect())

    rows = text_rows(documents, id_col, text_col)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    rows.mapInArrow(
        _likely_windows(window, gram, sizes, collect_filter(known, F.col("fingerprint"))),
        f"doc_id {id_type}, row bigint, n_words bigint, windows array<struct<start:bigint,size:int,window:bigint>>",
    ).write.parquet(f"{base}/documents")
    marked = spark.read.parquet(f"{base}/documents")

    owners = known.groupBy("size", "window").agg(F.collect_set("item").alias("items"))
    span = F.struct("start", (F.col("start") + F.col("size")).alias("end"))
    found = (
        marked.select("row", F.inline("windows"))
        .join(owners, ["size", "window"])
        .groupBy("row")
        .agg(F.sort_array(F.collect_set(span)).alias("spans"), F.collect_set("items").alias("items"))
        .select("row", _joined(F.col("spans")).alias("hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    )
    n_hit = F.aggregate("hit", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return (
        spark.read.parquet(f"{base}/documents")
        .drop("windows")
        .join(found, "row", "left")
        .withColumns(
            {
                "hit": F.coalesce("hit", F.array().cast("array<struct<start:bigint,end:bigint>>")),
                "items": F.coalesce("items", F.array().cast("array<string>")),
            }
        )
        .select("doc_id", "n_words", "hit", n_hit.alias("n_hit"), "items", (n_hit > 0).alias("contaminated"))
    )
