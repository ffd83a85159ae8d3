"""Remove word passages that an earlier document, or an earlier place in the same one, already holds.

Reference passages are sharded by anchor (see ``passages``). Each shard feeds a suffix automaton in
document order; every passage is first streamed through the automaton of all earlier ones, and its
matching statistics tell which windows were seen before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurekit.llm.batches import record_batch
from exposurekit.llm.passages import Repeats, Symbols, remove_repeats
from exposurekit.llm.scanning import SPACED, scan_words


class SuffixAutomaton:
    """A suffix automaton over word sequences, grown one sequence at a time."""

    def __init__(self) -> None:
        self.step: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, step: dict, link: int, length: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, parent: int, word, child: int) -> int:
        """The state for ``parent`` plus ``word`` alone, copied from ``child`` if that is longer."""
        if self.length[child] == self.length[parent] + 1:
            return child
        copy = self._state(dict(self.step[child]), self.link[child], self.length[parent] + 1)
        self.link[child] = copy
        while parent >= 0 and self.step[parent].get(word) == child:
            self.step[parent][word] = copy
            parent = self.link[parent]
        return copy

    def add(self, words: list) -> None:
        """Add a sequence; matches never run from one sequence into the next."""
        last = 0
        for word in words:
            known = self.step[last].get(word)
            if known is not None:
                last = self._split(last, word, known)
                continue
            state, at = self._state({}, 0, self.length[last] + 1), last
            while at >= 0 and word not in self.step[at]:
                self.step[at][word] = state
                at = self.link[at]
            if at >= 0:
                self.link[state] = self._split(at, word, self.step[at][word])
            last = state

    def matching_statistics(self, words: list) -> list[int]:
        """For each word, the length of the longest known run that ends there."""
        state = matched = 0
        out = []
        for word in words:
            while state and word not in self.step[state]:
                state = self.link[state]
                matched = self.length[state]
            following = self.step[state].get(word)
            if following is not None:
                state, matched = following, matched + 1
            out.append(matched)
        return out


def _first_windows(group: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Windows that no earlier passage of the same anchor holds."""
    anchors = group.column("anchor").to_numpy()
    passages = group.column("passage").to_pylist()
    alone = np.ones(len(anchors) + 1, bool)
    alone[1:-1] = anchors[1:] != anchors[:-1]
    rows, windows = [], []
    automaton = SuffixAutomaton()
    for i, passage in enumerate(passages):
        words = passage.split()
        if alone[i]:
            automaton = SuffixAutomaton()
            keep = [True] * (len(words) - length + 1)
        else:
            keep = [m < length for m in automaton.matching_statistics(words)[length - 1 :]]
        if not alone[i + 1]:
            automaton.add(words)
        if any(keep):
            rows.append(i)
            windows.append(np.packbits(keep).tobytes())
    at = pa.array(rows, pa.int64())
    yield record_batch(
        doc_id=group.column("doc_id").take(at),
        place=group.column("place").take(at),
        windows=pa.array(windows, pa.binary()),
    )


def _read(texts: list) -> Symbols:
    words = scan_words(texts, SPACED)
    return Symbols(words.buffer, words.text, words.start, words.end, words.hash)


def _render(symbols: Symbols, begin: int, end: int, removed: np.ndarray) -> bytes:
    kept = []
    for a, b in [*removed.tolist(), [end, end]]:
        if a > begin:
            kept += symbols.buffer[symbols.start[begin] : symbols.end[a - 1]].tobytes().split()
        begin = b
    return b" ".join(kept)


def remove_repeated_passages(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20, gram: int = 5
) -> DataFrame:
    """Remove each word covered by a ``window``-word run that also starts earlier in the corpus.

    Words are separated by ASCII white space and compared unchanged. "Earlier" means a smaller id, or
    the same document and an earlier start. Windows are judged on the input, so a removal never hides
    another repeat. Returns one row per document: ``doc_id, n_words, n_removed``, the ``removed`` word
    ranges, and ``kept_text``, the words left joined by single spaces. Null and blank texts have no words.
    """
    rule = Repeats(_read, _first_windows, _render, window, gram)
    return remove_repeats(documents, rule, id_col, text_col).select(
        "doc_id",
        F.col("n_symbols").alias("n_words"),
        "n_removed",
        "removed",
        F.col("kept_text").cast("string").alias("kept_text"),
    )
