"""Tokenize whole texts with a ready tokenizer, each distinct word once.

No token reaches over white space into the next word, so a text's ids are those of its words in order.
Natural text repeats its words, and a lookup is much cheaper than merging byte pairs again. A new word
is split once more, into its letters and the punctuation after them, which both repeat more often still.
Texts with a special token of the vocabulary, or with characters that libraries may or may not count as
white space, are encoded directly.

Byte-level vocabularies take many texts at a time: their words are cut and told apart in one pass over the
bytes, so that only distinct ones become Python strings.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Distinct words remembered by a worker; beyond that it starts afresh.
MAX_WORDS = 800_000
#: Distinct words remembered where many texts are encoded at a time, which finds most repeats by itself.
MAX_SHARED_WORDS = 200_000

_UNSURE_SPACE = re.compile(
    r"[\t\x0b-\r\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200d\u2028\u2029\u202f\u205f\u2060\u3000\ufeff]"
)
_DOUBLE_SPACE = ("  ", "\n\n", " \n", "\n ")
#: An optional space, Latin letters, and a rest that does not go on with a letter or an accent.
_LETTERS = re.compile("( ?)([A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+)((?:[\x00-\x40\\[-`{-\x7f].*)?)", re.DOTALL)
_PROBE = ["The", " the", " Straße,", " it's", " l'été.", "ÉTÉ", " a-b", " x"]


def byte_symbols() -> dict[int, str]:
    """The printable character that byte-level vocabularies use for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def _cut_words(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of UTF-8 ``data`` start, and which of them are an optional space and Latin letters alone.

    ``texts`` are the starts of the texts in it, all different. White space belongs to the word after it. Digits
    and ASCII punctuation after a word's letters are cut off, with all that follows them up to the next space.
    """
    space = (data == 32) | (data == 10)
    first = space.copy()
    first[1:] &= ~space[:-1]
    first[texts] = True
    # A single line break before a word is a token by itself.
    first[1:] |= first[:-1] & (data[:-1] == 10) & ~space[1:]
    starts = np.flatnonzero(first)
    # Letters from À to ÿ are the byte C3 and another one; × and ÷ lie between them.
    accented = np.zeros(len(data), bool)
    accented[:-1] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    letter = ((data | 32) >= 97) & ((data | 32) <= 122) | accented
    letter[1:] |= accented[:-1]
    others = np.append(np.flatnonzero(~letter), len(data))
    ends = np.append(starts[1:], len(data))
    begins = starts + (data[starts] == 32)
    # The first byte from ``begins`` on that is no letter.
    stops = others[np.append(0, np.cumsum(~letter, dtype=np.int32))[begins]]
    lettered = (begins < stops) & (stops >= ends)
    cut = (begins < stops) & (stops < ends)
    cut[cut] = data[stops[cut]] < 128
    words = np.concatenate([starts, stops[cut]])
    order = np.argsort(words, kind="stable")
    return words[order], np.concatenate([lettered | cut, np.zeros(cut.sum(), bool)])[order]


def _grown(array: np.ndarray, size: int) -> np.ndarray:
    """``array``, with room for ``size`` entries; doubling keeps the copies few."""
    while size > len(array):
        array = np.concatenate([array, np.empty_like(array)])
    return array


class _Memo(dict):
    """A dict that computes missing values."""

    def __init__(self, compute) -> None:
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str):
        self[key] = value = self.compute(key)
        return value


class WordTokenizer:
    """Encodes texts as arrays of token ids, by the tokenizer described in ``definition`` (its JSON)."""

    def __init__(self, definition: str, max_words: int = MAX_WORDS) -> None:
        self.max_words = max_words
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        config = json.loads(definition)
        self.special = [t["content"] for t in config.get("added_tokens", ())]
        # Byte-level vocabularies count the space before a word as part of it.
        self.spaced = (config.get("pre_tokenizer") or {}).get("type") == "ByteLevel"
        self.symbols = byte_symbols()
        self.symbol_codes = np.array([ord(self.symbols[b]) for b in range(256)], "<u2")
        self.by_letters = True
        self._forget()
        self.by_letters = all(self._word_ids(w) == self._encode(w) for w in _PROBE)
        self._forget()

    def _forget(self) -> None:
        self.slots = _Memo(self._slot)
        self.new: list[str] = []
        self.letters = _Memo(self._letter_ids)
        self.rests = _Memo(self._encode)
        # These hold ids as bytes, which the garbage collector needn't visit.
        self.shared = _Memo(lambda symbols: array("I", [t.id for t in self.model.tokenize(symbols)]).tobytes())
        self.others = _Memo(lambda word: array("I", self._encode(word.decode())).tobytes())
        self.ids = np.empty(1 << 20, np.uint32)
        # Where each word's ids start; one more entry marks the end of the last word's.
        self.start = np.zeros(1 << 16, np.int64)
        self.known = 0

    def _slot(self, word: str) -> int:
        self.new.append(word)
        return len(self.slots)

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _letter_ids(self, word: str) -> list[int]:
        text = word if self.spaced else word.lower()
        symbols = text.encode().decode("latin-1").translate(self.symbols)
        return [token.id for token in self.model.tokenize(symbols)]

    def _word_ids(self, word: str) -> list[int]:
        if self.by_letters and (found := _LETTERS.fullmatch(word)):
            space, letters, rest = found.groups()
            first = self.letters[space + letters if self.spaced else letters]
            return first + self.rests[rest] if rest else first
        return self._encode(word)

    def _learn(self) -> None:
        """Encode the words met since the last call."""
        if not self.new:
            return
        found = [self._word_ids(word) for word in self.new]
        self.new = []
        ends = self.start[self.known] + np.cumsum([len(ids) for ids in found])
        self.ids = _grown(self.ids, int(ends[-1]))
        self.ids[self.start[self.known] : ends[-1]] = np.array([i for ids in found for i in ids], np.uint32)
        self.start = _grown(self.start, self.known + len(found) + 1)
        self.start[self.known + 1 : self.known + 1 + len(found)] = ends
        self.known += len(found)

    def _split(self, text: str) -> list[str]:
        if not self.spaced:
            return text.split()
        if any(s in text for s in _DOUBLE_SPACE):
            return re.findall(r"\s*\S+|\s+", text)
        return re.findall(r"[ \n]?[^ \n]+|[ \n]", text)

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of ``text``, without special tokens added."""
        if not text:
            return np.empty(0, np.uint32)
        if _UNSURE_SPACE.search(text) or any(s in text for s in self.special):
            return np.array(self._encode(text), np.uint32)
        if len(self.slots) > self.max_words:
            self._forget()
        words = np.array(list(map(self.slots.__getitem__, self._split(text))), np.int64)
        self._learn()
        begin = self.start[words]
        size = self.start[words + 1] - begin
        before = np.cumsum(size) - size
        return self.ids[np.repeat(begin - before, size) + np.arange(size.sum())]

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text, as ``encode`` gives them."""
        if not (self.spaced and self.by_letters):
            return [self.encode(text) for text in texts.to_pylist()]
        strings = [text or "" for text in texts.to_pylist()]
        alone = {
            i: np.array(self._encode(text), np.uint32)
            for i, text in enumerate(strings)
            if _UNSURE_SPACE.search(text) or any(s in text for s in self.special)
        }
        encoded = [b"" if i in alone else text.encode() for i, text in enumerate(strings)]
        found = self._encode_plain(encoded)
        return [alone.get(i, ids) for i, ids in enumerate(found)]

    def _encode_plain(self, texts: list[bytes]) -> list[np.ndarray]:
        """Token ids of UTF-8 texts without special tokens and unusual white space."""
        joined = b"".join(texts)
        if not joined:
            return [np.empty(0, np.uint32)] * len(texts)
        data = np.frombuffer(joined, np.uint8)
        ends = np.cumsum([len(text) for text in texts])
        starts, lettered = _cut_words(data, np.unique(np.append(0, ends[ends < len(data)])))
        offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, offsets, pa.py_buffer(joined)])
        coded = words.dictionary_encode()
        which = coded.indices.to_numpy()
        by_letters = np.zeros(len(coded.dictionary), bool)
        by_letters[which] = lettered

        for memo in (self.shared, self.others):
            if len(memo) > MAX_SHARED_WORDS:
                memo.clear()
        _, offsets, distinct = coded.dictionary.buffers()
        bounds = np.frombuffer(offsets, np.int64)[: len(coded.dictionary) + 1].tolist()
        distinct = distinct.to_pybytes()[: bounds[-1]]
        # One symbol stands for each byte, so words lie at the same places in the symbols.
        symbols = self.symbol_codes[np.frombuffer(distinct, np.uint8)].tobytes().decode("utf-16-le")
        found = [
            self.shared[symbols[a:b]] if plain else self.others[distinct[a:b]]
            for a, b, plain in zip(bounds, bounds[1:], by_letters.tolist(), strict=False)
        ]
        sizes = np.array(list(map(len, found))) // 4
        flat = np.frombuffer(b"".join(found), np.uint32)
        begin = (np.cumsum(sizes) - sizes)[which]
        size = sizes[which]
        total = np.append(0, np.cumsum(size))
        ids = flat[np.repeat(begin - total[:-1], size) + np.arange(total[-1])]
        # A text ends where the next one's first word starts.
        return np.split(ids, total[np.searchsorted(starts, ends[:-1])])


@lru_cache(maxsize=2)
def word_tokenizer(definition: str, max_words: int = MAX_WORDS) -> WordTokenizer:
    """One tokenizer per worker process, which keeps its words from task to task."""
    return WordTokenizer(definition, max_words)


def read_definition(path: str) -> str:
    """A tokenizer file's content, which travels to the tasks; executors need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()
