"""Find every text window of a fixed length that a corpus holds more than once.

Documents are symbol sequences: words or bytes. A window's *anchor* is its smallest hashed gram, which
depends on the window's content alone. Consecutive windows with the same anchor form a *passage*. Equal
windows share their anchor, so it is enough to compare passages that meet under one anchor:

1. Count each anchor over the corpus. Windows under an anchor that occurs once are unique.
2. Regroup the other passages by content. Copies collapse before they are shuffled, so a passage
   that a third of all documents share arrives as one row per map task.
3. Per anchor, an index compares the distinct passages and names the windows to keep.
4. Each document drops what its repeated windows cover, less the windows to keep.

Only the caller's symbol rule and index differ between word-level and byte-level removal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from exposurekit.llm.batches import record_batch, slices, text_bytes, text_rows, whole_groups
from exposurekit.llm.scanning import covered, spans, window_hashes, window_minima

#: Text bytes handled at once inside a task.
PIECE_BYTES = 1 << 19
#: Low bits of a window key that hold the position of a gram; the others order grams by hash.
_POSITION = np.uint64((1 << 34) - 1)


@dataclass(frozen=True)
class Symbols:
    """The symbols of a batch: text index (-1 between texts), byte range in ``buffer``, and hash."""

    buffer: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


@dataclass(frozen=True)
class Repeats:
    """A rule for repeated windows.

    ``read`` splits texts into symbols. ``index`` gets whole groups of distinct passages, sorted by
    anchor, document and place, and yields the windows that stay. ``render`` returns the text left.
    """

    read: Callable[[list], Symbols]
    index: Callable[[pa.RecordBatch, int], Iterator[pa.RecordBatch]]
    render: Callable[[Symbols, int, int, np.ndarray], bytes]
    length: int
    gram: int


@dataclass(frozen=True)
class _Runs:
    text: np.ndarray
    number: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray


def _runs(symbols: Symbols, rule: Repeats) -> _Runs:
    """Runs of consecutive windows with one anchor, numbered within their text."""
    grams = window_hashes(symbols.hash, rule.gram)
    width = rule.length - rule.gram + 1
    keyed = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
    at = (window_minima(keyed, width) & _POSITION).astype(np.int64)
    n = len(at)
    inside = (symbols.text[:n] == symbols.text[rule.length - 1 :][:n]) & (symbols.text[:n] >= 0)
    starts = np.flatnonzero(inside)
    at = at[starts]
    fresh = np.ones(len(starts), bool)
    fresh[1:] = (at[1:] != at[:-1]) | (np.diff(starts) > 1)
    begin = np.flatnonzero(fresh)
    end = np.append(begin[1:], len(starts)) - 1
    text = symbols.text[starts[begin]]
    number = np.arange(len(begin)) - np.searchsorted(text, text)
    return _Runs(text, number, starts[begin], starts[end[: len(begin)]], grams[at[begin]].view(np.int64))


def _repeated(runs: _Runs, unique: pa.Array) -> np.ndarray:
    """Which runs have an anchor that occurs again; ``unique`` lists the others per text."""
    mask = np.ones(len(runs.text), bool)
    base = np.searchsorted(runs.text, pc.list_parent_indices(unique).to_numpy())
    mask[base + pc.list_flatten(unique).to_numpy()] = False
    return mask


def _places(piece: pa.RecordBatch, text: np.ndarray, number: np.ndarray) -> np.ndarray:
    """A run's number below the version of its row, which tells rows of one id apart."""
    version = piece.column("version").to_numpy(zero_copy_only=False).astype(np.int64)
    return (version[text] << 32) | number


def _anchors(rule: Repeats):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text", PIECE_BYTES):
            runs = _runs(rule.read(text_bytes(piece)), rule)
            yield record_batch(
                anchor=runs.anchor,
                doc_id=piece.column("doc_id").take(pa.array(runs.text)),
                place=_places(piece, runs.text, runs.number),
            )

    return rows


def _passages(rule: Repeats):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text", PIECE_BYTES):
            symbols = rule.read(text_bytes(piece))
            runs = _runs(symbols, rule)
            at = np.flatnonzero(_repeated(runs, piece.column("unique")))
            buffer = symbols.buffer.tobytes()
            begin = symbols.start[runs.first[at]].tolist()
            end = symbols.end[runs.last[at] + rule.length - 1].tolist()
            found: dict[tuple[int, bytes], list[int]] = {}
            for i, t, a, b in zip(at.tolist(), runs.text[at].tolist(), begin, end, strict=True):
                found.setdefault((t, buffer[a:b]), [i, 0])[1] += 1
            first = np.array([v[0] for v in found.values()], np.int64)
            yield record_batch(
                anchor=runs.anchor[first],
                passage=pa.array([k[1] for k in found], pa.binary()),
                doc_id=piece.column("doc_id").take(pa.array(runs.text[first])),
                place=_places(piece, runs.text[first], runs.number[first]),
                copies=np.array([v[1] for v in found.values()], np.int64),
            )

    return rows


def _kept_windows(rule: Repeats, group_rows: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "anchor", group_rows):
            yield from rule.index(group, rule.length)

    return rows


def _removed(rule: Repeats):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text", PIECE_BYTES):
            symbols = rule.read(text_bytes(piece))
            runs = _runs(symbols, rule)
            n = len(symbols.text)
            change = np.zeros(n + 1, np.int8)
            again = _repeated(runs, piece.column("unique"))
            change[runs.first[again]] += 1
            change[runs.last[again] + 1] -= 1
            repeated = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
            kept = piece.column("kept")
            of = np.searchsorted(runs.text, pc.list_parent_indices(kept).to_numpy())
            kept = pc.list_flatten(kept)
            first = runs.first[of + kept.field("number").to_numpy()].tolist()
            for at, bits in zip(first, kept.field("windows").to_pylist(), strict=True):
                stay = np.unpackbits(np.frombuffer(bits, np.uint8))
                part = repeated[at : at + len(stay)]
                part &= stay[: len(part)] == 0
            gone = covered(repeated, rule.length)
            bounds = _text_bounds(symbols.text, piece.num_rows)
            opened, closed = spans(gone, symbols.text)
            out = {"n_symbols": [], "n_removed": [], "removed": [], "kept_text": []}
            for a, b in bounds:
                i, j = np.searchsorted(opened, [a, b])
                cut = np.stack([opened[i:j], closed[i:j]], 1)
                out["n_symbols"].append(b - a)
                out["n_removed"].append(int((cut[:, 1] - cut[:, 0]).sum()))
                out["removed"].append([{"start": s - a, "end": e - a} for s, e in cut.tolist()])
                out["kept_text"].append(rule.render(symbols, a, b, cut))
            yield record_batch(
                doc_id=piece.column("doc_id"),
                n_symbols=pa.array(out["n_symbols"], pa.int64()),
                n_removed=pa.array(out["n_removed"], pa.int64()),
                removed=pa.array(out["removed"], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                kept_text=pa.array(out["kept_text"], pa.binary()),
            )

    return rows


def _text_bounds(text: np.ndarray, n_texts: int) -> list[tuple[int, int]]:
    """Range of symbols of each text."""
    real = np.flatnonzero(text >= 0)
    cut = np.searchsorted(text[real], np.arange(n_texts + 1))
    real = np.append(real, len(text))
    return [
        (int(real[a]), int(real[b - 1]) + 1) if b > a else (0, 0)
        for a, b in zip(cut[:-1].tolist(), cut[1:].tolist(), strict=True)
    ]


def remove_repeats(
    documents: DataFrame, rule: Repeats, id_col: str, text_col: str, group_rows: int = 20_000
) -> DataFrame:
    """Per document: symbol counts, the maximal removed spans, and the text left.

    Returns ``doc_id, n_symbols, n_removed, removed, kept_text``. A null or empty text has no symbols.
    Rows that repeat an id are told apart by their text; rows equal in both count as one place, and so
    share their result. Rows without an id come last in document order.
    """
    plain = text_rows(documents, id_col, text_col)
    if isinstance(plain.schema["doc_id"].dataType, StringType):
        id_type, last_id = "string", "\U0010ffff"
    else:
        id_type, last_id = "bigint", (1 << 63) - 1
    rows = plain.select(
        F.coalesce(F.col("doc_id").cast(id_type), F.lit(last_id)).alias("doc_id"),
        F.abs(F.hash("text") % (1 << 30)).alias("version"),
        "text",
    )
    of_row = [F.col("doc_id"), F.shiftright("place", 32).cast("int").alias("version")]
    number = F.col("place").bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("number")
    unique = (
        rows.mapInArrow(_anchors(rule), f"anchor bigint, doc_id {id_type}, place bigint")
        .groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("doc_id"), F.max("place").alias("place"))
        .where("n = 1")
        .groupBy(*of_row)
        .agg(F.collect_list(number).alias("unique"))
        .checkpoint()
    )
    marked = rows.join(unique, ["doc_id", "version"], "left").withColumn(
        "unique", F.coalesce("unique", F.array().cast("array<int>"))
    )
    passages = (
        marked.mapInArrow(
            _passages(rule), f"anchor bigint, passage binary, doc_id {id_type}, place bigint, copies bigint"
        )
        .groupBy("anchor", "passage")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min_by("place", "doc_id").alias("place"),
            F.sum("copies").alias("copies"),
        )
    )
    kept = (
        passages.repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", "place")
        .mapInArrow(_kept_windows(rule, group_rows), f"doc_id {id_type}, place bigint, windows binary")
        .groupBy(*of_row)
        .agg(F.collect_list(F.struct(number, "windows")).alias("kept"))
    )
    whole = marked.join(kept, ["doc_id", "version"], "left").withColumn(
        "kept", F.coalesce("kept", F.array().cast("array<struct<number:int,windows:binary>>"))
    )
    return whole.mapInArrow(
        _removed(rule),
        f"doc_id {id_type}, n_symbols bigint, n_removed bigint, "
        "removed array<struct<start:bigint,end:bigint>>, kept_text binary",
    ).withColumn("doc_id", F.nullif("doc_id", F.lit(last_id)))
