"""Remove every byte run of a fixed length that a corpus holds more than once, all copies included.

Repetitive text has a Burrows-Wheeler transform of few runs. Between run boundaries, the longest
match of a text position follows from the position before it, one shorter each step. The index
therefore stores match lengths at run ends only, and one pass over the text streams all the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurekit.llm.batches import record_batch
from exposurekit.llm.passages import Repeats, Symbols, remove_repeats
from exposurekit.llm.scanning import join_texts, mix

_BYTE_HASH = mix(np.arange(1, 257, dtype=np.uint64))
#: Octal digits as the bytes 0xF8 to 0xFF, which no UTF-8 text holds. A number in them after each
#: passage makes its end unlike all others.
_END_DIGITS = bytes.maketrans(b"01234567", bytes(range(0xF8, 0x100)))


class RunLengthIndex:
    """Run-compressed Burrows-Wheeler transform of a byte text, with match lengths sampled at run ends."""

    def __init__(self, text: np.ndarray) -> None:
        self.size = n = len(text)
        # Seven symbols of nine bits fill a first sort key; 0 stands for the end of the text.
        padded = np.concatenate([text.astype(np.int64) + 1, np.zeros(7, np.int64)])
        key = np.zeros(n, np.int64)
        for i in range(7):
            key = (key << 9) | padded[i : i + n]
        levels, width = [], 7
        while True:
            order = np.argsort(key)
            ordered = key[order]
            step = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
            rank = np.empty(n + 1, np.int64)
            rank[order] = step + 1
            rank[n] = 0
            levels.append((width, rank))
            if step[-1] == n - 1:
                break
            key = rank[:n] * (n + 2) + rank[np.minimum(np.arange(n) + width, n)]
            width *= 2
        before = np.where(order, padded[order - 1], 0)
        edge = np.flatnonzero(before[1:] != before[:-1])
        upper, lower = order[edge], order[edge + 1]
        shared = self._common(levels, padded, upper, lower)
        #: Text positions at the last row of one run and the first row of the next, with their match.
        self.samples = (upper, lower, shared)

    def _common(self, levels, padded, a, b) -> np.ndarray:
        """Length of the common prefix of the suffixes at ``a`` and ``b``."""
        a, b, total = a.copy(), b.copy(), np.zeros(len(a), np.int64)
        for width, rank in reversed(levels):
            same = width * (rank[np.minimum(a, self.size)] == rank[np.minimum(b, self.size)])
            total, a, b = total + same, a + same, b + same
        going = np.ones(len(a), bool)
        for _ in range(7):
            going &= (np.maximum(a, b) < self.size) & (
                padded[np.minimum(a, self.size)] == padded[np.minimum(b, self.size)]
            )
            total, a, b = total + going, a + going, b + going
        return total

    def matching_statistics(self) -> np.ndarray:
        """For each text position, the length of the longest string there that also starts elsewhere."""
        upper, lower, shared = self.samples
        best = np.zeros(self.size, np.int64)
        for places in (upper, lower):
            reach = np.zeros(self.size, np.int64)
            reach[places] = shared + places
            best = np.maximum(best, np.maximum.accumulate(reach) - np.arange(self.size))
        return best


def _single_windows(group: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Windows of passages without a copy that start nowhere else either."""
    anchors = group.column("anchor").to_numpy()
    copies = group.column("copies").to_numpy()
    # An anchor with one distinct passage has nothing to compare: its windows are in every copy.
    shared = np.zeros(len(anchors), bool)
    shared[1:] = anchors[1:] == anchors[:-1]
    shared[:-1] |= shared[1:]
    at = np.flatnonzero(shared | (copies == 1))
    if not len(at):
        return
    group = group.take(pa.array(at))
    passages = group.column("passage").to_pylist()
    parts = [p + (b"%010o" % i).translate(_END_DIGITS) for i, p in enumerate(passages)]
    longest = RunLengthIndex(np.frombuffer(b"".join(parts), np.uint8)).matching_statistics()
    begin = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).tolist()
    rows, windows = [], []
    for i in np.flatnonzero(copies[at] == 1).tolist():
        keep = longest[begin[i] : begin[i] + len(passages[i]) - length + 1] < length
        if keep.any():
            rows.append(i)
            windows.append(np.packbits(keep).tobytes())
    kept = pa.array(rows, pa.int64())
    yield record_batch(
        doc_id=group.column("doc_id").take(kept),
        place=group.column("place").take(kept),
        windows=pa.array(windows, pa.binary()),
    )


def _read(texts: list) -> Symbols:
    buffer, offsets = join_texts(texts)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    text[offsets[1:] - 1] = -1
    place = np.arange(len(buffer), dtype=np.int64)
    return Symbols(buffer, text, place, place + 1, _BYTE_HASH[buffer])


def _render(symbols: Symbols, begin: int, end: int, removed: np.ndarray) -> bytes:
    kept = []
    for a, b in [*removed.tolist(), [end, end]]:
        kept.append(symbols.buffer[begin:a].tobytes())
        begin = b
    return b"".join(kept)


def remove_repeated_bytes(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 200, gram: int = 32
) -> DataFrame:
    """Remove each byte covered by a ``window``-byte string that also starts anywhere else.

    Texts are read as UTF-8, and no string runs from one document into the next. All copies go,
    overlapping ones and those within one document included; strings are judged on the input. Returns
    one row per document: ``doc_id, n_bytes, n_removed``, the ``removed`` byte ranges, and ``kept_bytes``,
    which may cut a character in two. Null and empty texts have no bytes.
    """
    rule = Repeats(_read, _single_windows, _render, window, gram)
    return remove_repeats(documents, rule, id_col, text_col, group_rows=4_000).select(
        "doc_id",
        F.col("n_symbols").alias("n_bytes"),
        "n_removed",
        "removed",
        F.col("kept_text").alias("kept_bytes"),
    )
