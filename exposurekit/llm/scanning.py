"""Vectorised word splitting, hashing and sliding-window minima over the UTF-8 bytes of texts.

Every word rule used here tells word bytes from separators by the byte alone: all bytes of a
non-ASCII character are word bytes. A batch of texts is therefore split and hashed with a few numpy
passes, and no Python loop runs per word.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

#: Bytes hashed in one numpy pass, which bounds the temporary arrays whatever the length of a text.
SEGMENT_BYTES = 1 << 20

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Finish 64-bit hashes so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        row = np.full(n, base & _MASK, np.uint64)
        row[0] = 1
        out.append(np.multiply.accumulate(row))
    return out[0], out[1]


@dataclass(frozen=True)
class WordRule:
    """Which bytes belong to words, and whether A-Z count as a-z."""

    is_word: np.ndarray
    code: np.ndarray

    @classmethod
    def of(cls, separators: bytes, fold_case: bool) -> WordRule:
        is_word = np.ones(256, bool)
        is_word[np.frombuffer(separators, np.uint8)] = False
        code = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        if fold_case:
            code[65:91] = code[97:123]
        return cls(is_word, np.where(is_word, code, np.uint64(0)))


#: Words are runs of anything but space, tab, line feed, vertical tab, form feed, carriage return.
SPACED = WordRule.of(b" \t\n\x0b\x0c\r", fold_case=False)
#: Words are runs of digits, letters a-z in either case, and all non-ASCII characters.
ALPHANUMERIC = WordRule.of(
    bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True
)


@dataclass(frozen=True)
class Words:
    """The words of a batch: byte range in ``buffer``, hash, and index of the text each lies in."""

    buffer: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def bounds(self, n_texts: int) -> np.ndarray:
        """Index of the first word of each text, and the word count at the end."""
        return np.searchsorted(self.text, np.arange(n_texts + 1))


def join_texts(texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, a space after each, and the offset at which each text starts."""
    parts = [t or b"" for t in texts]
    offsets = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) + 1 for p in parts], out=offsets[1:])
    return np.frombuffer(b" ".join([*parts, b""]), np.uint8), offsets


def scan_words(texts: Sequence[bytes | None], rule: WordRule) -> Words:
    """Split and hash the words of many texts. A null text has no words."""
    buffer, offsets = join_texts(texts)
    mask = np.zeros(len(buffer) + 2, np.int8)
    mask[1:-1] = rule.is_word[buffer]
    edge = np.diff(mask)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    hashes = np.empty(len(start), np.uint64)
    done = 0
    while done < len(start):
        base = start[done]
        stop = max(done + 1, int(np.searchsorted(end, base + SEGMENT_BYTES, "right")))
        size = int(end[stop - 1] - base)
        power, inverse = _powers(1 << max(20, (size).bit_length()))
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(rule.code[buffer[base : base + size]] * power[:size], out=total[1:])
        a, b = start[done:stop] - base, end[done:stop] - base
        hashes[done:stop] = mix((total[b] - total[a]) * inverse[a])
        done = stop
    text = np.searchsorted(offsets, start, "right") - 1
    return Words(buffer, text, start, end, hashes)


def window_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` consecutive hashes, composed from runs of doubled length."""
    if len(hashes) < k:
        return np.empty(0, np.uint64)
    out, have = None, 0
    run, size, factor = hashes, 1, _WORD_BASE
    with np.errstate(over="ignore"):
        while True:
            if k & size:
                if out is None:
                    out, have, shift = run, size, factor
                else:
                    n = min(len(out), len(run) - have)
                    out = out[:n] + shift * run[have : have + n]
                    have, shift = have + size, shift * factor
            if size * 2 > k:
                break
            run = run[:-size] + factor * run[size:]
            size, factor = size * 2, factor * factor
        return mix(out[: len(hashes) - k + 1])


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` consecutive values."""
    if len(values) < width:
        return np.empty(0, values.dtype)
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def covered(windows: np.ndarray, length: int) -> np.ndarray:
    """Mask of the positions that lie in a window of ``length`` from any marked start."""
    total = np.concatenate([np.zeros(length, np.int64), np.cumsum(windows)])
    return total[length:] > total[:-length]


def spans(mask: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of marked positions; a run never leaves its text."""
    joined = np.zeros(len(mask) + 1, bool)
    joined[1:-1] = mask[1:] & mask[:-1] & (text[1:] == text[:-1])
    return np.flatnonzero(mask & ~joined[:-1]), np.flatnonzero(mask & ~joined[1:]) + 1
