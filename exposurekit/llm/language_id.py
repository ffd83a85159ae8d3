"""Language identification with one bit-sliced Bloom filter for all languages.

Each slot of the filter holds one bit per language. The slots of a gram, combined by AND, name every
language that has the gram among its frequent ones. A text's grams are looked up together; each
language's share of hits, less the share expected by chance, decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurekit.llm.batches import record_batch, slices, text_bytes, text_rows
from exposurekit.llm.scanning import mix

GRAM = 4
_PROBES = 3
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
#: Name of the result for texts without any letter.
UNDETERMINED = "und"


def _grams(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all byte grams of the texts, and the first gram of each text (with the end).

    A text's grams start at the space before it and at each of its bytes, and none reaches into the next text.
    """
    parts = [t or b"" for t in texts]
    gap = b" " * (GRAM - 1)
    buffer = np.frombuffer(gap.join([b"", *parts, b""]), np.uint8)
    code = _LOWER[np.concatenate([buffer, np.full(GRAM, 32, np.uint8)])]
    out = np.zeros(len(buffer), np.uint64)
    for i in range(GRAM):
        out = (out << np.uint64(8)) | code[i : i + len(buffer)]
    size = np.array([len(p) for p in parts], np.int64)
    start = np.cumsum(size + len(gap)) - size
    counts = np.where(size > 0, size + 1, 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    at = np.repeat(start - 1 - offsets[:-1], counts) + np.arange(offsets[-1])
    return out[at], offsets


@dataclass(frozen=True)
class LanguageFilter:
    """A bit per language in every slot, 64 to a word; ``chance`` is each language's rate of false hits."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray

    @classmethod
    def of(cls, grams: dict[str, list[int]]) -> LanguageFilter:
        languages = sorted(grams)
        size = 1 << max(12, (16 * sum(map(len, grams.values()))).bit_length())
        slots = np.zeros((-(-len(languages) // 64), size), np.uint64)
        for i, language in enumerate(languages):
            for at in cls._at(np.array(grams[language], np.uint64), size):
                np.bitwise_or.at(slots[i // 64], at, np.uint64(1 << i % 64))
        fill = [np.mean(slots[i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(languages))]
        return cls(languages, slots, np.array(fill, float) ** _PROBES)

    @staticmethod
    def _at(grams: np.ndarray, size: int) -> Iterator[np.ndarray]:
        hashes = mix(grams + np.uint64(1))
        for probe in range(_PROBES):
            yield (hashes >> np.uint64(21 * probe) & np.uint64(size - 1)).astype(np.int64)

    def containing(self, grams: np.ndarray) -> np.ndarray:
        """Bit masks of the languages that have each gram, one row for each 64 languages."""
        found = None
        for at in self._at(grams, self.slots.shape[1]):
            found = self.slots[:, at] if found is None else found & self.slots[:, at]
        return found

    def shares(self, texts: list[bytes | None]) -> np.ndarray:
        """Per text and language, the share of grams found, corrected for false hits."""
        grams, offsets = _grams(texts)
        found = self.containing(grams)
        counts = np.empty((len(texts), len(self.languages)))
        for i in range(len(self.languages)):
            total = np.concatenate([[0], np.cumsum(found[i // 64] >> np.uint64(i % 64) & np.uint64(1))])
            counts[:, i] = np.diff(total[offsets])
        share = counts / np.maximum(np.diff(offsets), 1)[:, None]
        return np.clip((share - self.chance) / (1 - self.chance), 0, 1)


def learn_languages(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    max_documents: int = 20_000,
    min_share: float = 1e-4,
) -> LanguageFilter:
    """Fit a filter on at most ``max_documents`` labelled rows, taken by the hash of their id.

    A language keeps the grams that make up at least ``min_share`` of all its grams. Rows without a language
    are ignored.
    """
    known = labelled.where(labelled[lang_col].isNotNull())
    chosen = (
        known.select(known[id_col].alias("doc_id"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
        .distinct()
    )
    rows = known.select(
        known[id_col].alias("doc_id"), known[text_col].cast("string").alias("text"), known[lang_col].alias("lang")
    ).join(F.broadcast(chosen), "doc_id")

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for piece in slices(batches, "text", 1 << 20):
            grams, offsets = _grams(text_bytes(piece))
            langs = np.array(piece.column("lang").to_pylist(), object)
            of = np.repeat(np.arange(len(langs)), np.diff(offsets))
            for lang in set(langs):
                codes, n = np.unique(grams[(langs == lang)[of]], return_counts=True)
                counts.setdefault(lang, Counter()).update(dict(zip(codes.tolist(), n.tolist())))
        for lang, found in counts.items():
            yield record_batch(
                lang=[lang] * len(found), gram=pa.array(list(found), pa.int64()), n=pa.array(list(found.values()), pa.int64())
            )

    grams = rows.mapInArrow(counted, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    total = grams.groupBy("lang").agg(F.sum("n").alias("total"))
    kept = grams.join(F.broadcast(total), "lang").where(F.col("n") >= min_share * F.col("total"))
    return LanguageFilter.of(
        {row["lang"]: row["grams"] for row in kept.groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect()}
    )


def _predict(rows: DataFrame, languages: LanguageFilter, with_text: bool = False) -> DataFrame:
    """``kept, lang_pred, score`` from rows ``kept, text``; ``kept`` is of any type. ``with_text`` returns the texts too."""
    rows = rows.select("kept", "text", F.col("text").rlike(r"\p{L}").alias("letters"))
    names = np.array([*languages.languages, UNDETERMINED], object)

    def predicted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text", 1 << 20):
            letters = piece.column("letters").fill_null(False).to_numpy(zero_copy_only=False)
            if len(languages.languages):
                share = languages.shares(text_bytes(piece))
                best = np.where(letters, share.argmax(axis=1), len(names) - 1)
                score = share.max(axis=1) / np.maximum(share.sum(axis=1), 1e-12)
            else:
                best, score = np.zeros(len(letters), np.int64), np.zeros(len(letters))
            yield record_batch(
                **({"text": piece.column("text")} if with_text else {}),
                kept=piece.column("kept"),
                lang_pred=pa.array(names[best].tolist(), pa.string()),
                score=pa.array(np.where(letters, score, 0.0), pa.float64()),
            )

    kind = rows.schema["kept"].dataType.simpleString()
    text = "text string, " if with_text else ""
    return rows.mapInArrow(predicted, f"{text}kept {kind}, lang_pred string, score double")


def predict_languages(
    documents: DataFrame, languages: LanguageFilter, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row, judged by its whole text alone.

    ``score`` is the winner's part of all languages' shares, from 0 to 1. A text that is null or has no
    letter is ``und`` with score 0. Ties, also those of a text that has no known gram, go to the language
    that sorts first. Where no language was learned, every text is ``und``.
    """
    rows = text_rows(documents, id_col, text_col).withColumnRenamed("doc_id", "kept")
    return _predict(rows, languages).withColumnRenamed("kept", "doc_id")


def in_languages(
    documents: DataFrame,
    languages: LanguageFilter,
    wanted: Collection[str] | None = None,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The rows of ``documents`` in one of the ``wanted`` languages, by default in any, with a null language filled in.

    Texts that are null or have no letter are in no language. Where no language was learned, all others
    are kept. Rows are judged where they lie, without a shuffle.
    """
    text = documents[text_col].cast("string")
    if not languages.languages:
        return documents.where(text.rlike(r"\p{L}"))
    others = [c for c in documents.columns if c != text_col]
    rest = F.struct(F.lit(0).alias("always"), *(documents[c].alias(f"c{i}") for i, c in enumerate(others)))
    found = _predict(documents.select(rest.alias("kept"), text.alias("text")), languages, with_text=True)
    known = found.where(F.col("lang_pred") != UNDETERMINED)
    if wanted is not None:
        known = known.where(F.col("lang_pred").isin(*wanted))
    own = {c: F.col("kept").getField(f"c{i}") for i, c in enumerate(others)} | {text_col: F.col("text")}
    if lang_col in own:
        own[lang_col] = F.coalesce(own[lang_col], "lang_pred")
    return known.select(*(own[c].alias(c) for c in documents.columns))
