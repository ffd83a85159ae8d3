"""Align the tokens of two tokenizers over the same texts, and count how often each pair of tokens meets.

A task merges the token ends of many texts in lockstep: one state vector holds a pointer into the tokens of
either tokenizer for every text. Each step emits the link of each text's current tokens, moves the pointer
of the token that ends first, or both where they end together, and drops texts that are done. A long text
takes several places in the state vector, so that the number of steps stays small.

How often a pair is linked in the whole corpus is only known after all texts. Texts therefore stay in
batches that list their distinct pairs once; the counts return to the batches by a join.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from exposurekit.llm.batches import record_batch, slices, text_bytes, text_rows
from exposurekit.llm.tokenizing import byte_symbols

#: Text bytes in one batch.
BATCH_BYTES = 1 << 20
#: First tokenizer's tokens that one place in the state vector walks over.
LANE_TOKENS = 512


#: How byte-level tokenizers split a text before they merge byte pairs.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_level(definition: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The tokenizer that ``definition`` describes, without special tokens, and the bytes of each token."""
    described = json.loads(definition)
    split = described.get("pre_tokenizer") or {}
    if described.get("normalizer") or split.get("type") != "ByteLevel" or not split.get("use_regex", True):
        raise ValueError("the first tokenizer must be byte-level, with the usual split and no normalizer")
    byte = {symbol: b for b, symbol in byte_symbols().items()}
    special = {token["content"] for token in described.get("added_tokens", ())}
    names = {name: i for name, i in described["model"]["vocab"].items() if name not in special}
    spelled = [b""] * (max(names.values()) + 1)
    for name, i in names.items():
        spelled[i] = bytes(byte[c] for c in name)
    ranks = {token: i for i, token in enumerate(spelled) if token}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), spelled


class TokenizerPair:
    """Both tokenizers, with the bytes and the length of each of their tokens."""

    def __init__(self, definition: str, model: bytes) -> None:
        self.first, first = _byte_level(definition)
        self.second = SentencePieceProcessor(model_proto=model)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        self.spelled = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.lengths = tuple(np.array([len(t) for t in table], np.int64) for table in (first, self.spelled))
        # Each id as text, followed by a comma or by what ends its side of a group.
        self.marked = tuple(
            np.array([f"{i}{mark}" for mark in (",", end) for i in range(len(table))], object)
            for table, end in zip((first, self.spelled), "|;", strict=True)
        )

    def encode(self, text: bytes | None) -> tuple[list[int], list[int]] | None:
        """Ids by both tokenizers, or nothing if they do not spell the text again."""
        if not text:
            return None
        try:
            plain = text.decode()
        except UnicodeDecodeError:
            return None
        # The first tokenizer keeps every byte; the second may change some.
        second = self.second.encode(plain)
        if b"".join(map(self.spelled.__getitem__, second)) != b" " + text:
            return None
        return self.first.encode_ordinary(" " + plain), second


def _numbered(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct codes, the place of each code among them, and how often each occurs."""
    if len(codes) and codes.max() >> 32:
        return np.unique(codes, return_inverse=True, return_counts=True)
    # Sorting codes and places as one number is much faster than an indirect sort.
    index = np.uint64((1 << 32) - 1)
    order = np.sort(codes.astype(np.uint64) << np.uint64(32) | np.arange(len(codes), dtype=np.uint64))
    found = order >> np.uint64(32)
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    place = np.empty(len(codes), np.int64)
    place[(order & index).astype(np.int64)] = np.cumsum(new) - 1
    start = np.flatnonzero(new)
    return found[start].astype(np.int64), place, np.diff(np.append(start, len(found)))


@lru_cache(maxsize=1)
def _tokenizer_pair(definition: str, model: bytes) -> TokenizerPair:
    return TokenizerPair(definition, model)


def merge_in_lockstep(
    end_a: np.ndarray, end_b: np.ndarray, texts: np.ndarray, lane: int = LANE_TOKENS
) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens ``(i, j)`` whose byte ranges overlap, in order.

    ``end_a`` and ``end_b`` are the ends of the tokens in the joined texts; ``texts`` names the first token
    of ``end_a`` in each text, and the number of tokens last.
    """
    size = np.diff(texts)
    lanes = -(-size // lane)
    nth = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    i = np.repeat(texts[:-1], lanes) + nth * lane
    stop = np.append(i[1:], texts[-1])
    j = np.searchsorted(end_b, np.where(i > 0, end_a[i - 1], 0), "right")
    # Every step moves at least one pointer, so i + j tells the links of the corpus apart, in order.
    link = np.full(len(end_a) + len(end_b), -1, np.int64)
    while len(i):
        link[i + j] = i
        a, b = end_a[i], end_b[j]
        i = i + (a <= b)
        j = j + (b <= a)
        going = i < stop
        if not going.all():
            i, j, stop = i[going], j[going], stop[going]
    at = np.flatnonzero(link >= 0)
    return link[at], at - link[at]


def _group_texts(pair: TokenizerPair, ids, last_a: np.ndarray, last_b: np.ndarray, tokens: np.ndarray) -> list[str]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``. ``tokens`` holds the first token of each text, of both."""
    parts = np.empty(len(ids[0]) + len(ids[1]), object)
    before = (np.concatenate([[0], last_b[:-1] + 1]), last_a + 1)
    for found, last, shift, marked in zip(ids, (last_a, last_b), before, pair.marked, strict=True):
        ends = np.zeros(len(found), np.int64)
        ends[last] = 1
        group = np.cumsum(ends) - ends
        parts[np.arange(len(found)) + shift[group]] = marked[found + ends * (len(marked) // 2)]
    listed = parts.tolist()
    return ["".join(listed[a:b])[:-1] for a, b in zip(tokens[:-1].tolist(), tokens[1:].tolist(), strict=True)]


def _align(definition: str, model: bytes):
    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _tokenizer_pair(definition, model)
        context = TaskContext.get()
        batch = (context.partitionId() if context else 0) << 32
        packer = zstandard.ZstdCompressor(level=1)
        for piece in slices(batches, "text", BATCH_BYTES):
            batch += 1
            found = [pair.encode(text) for text in text_bytes(piece)]
            ids = tuple(
                np.fromiter(chain.from_iterable(f[side] for f in found if f), np.int64) for side in (0, 1)
            )
            starts = tuple(np.cumsum([0, *(len(f[side]) if f else 0 for f in found)]) for side in (0, 1))
            ends = tuple(np.cumsum(length[i]) for length, i in zip(pair.lengths, ids, strict=True))
            i, j = merge_in_lockstep(*ends, starts[0])
            cut = np.flatnonzero(ends[0][i] == ends[1][j])
            links, groups = np.searchsorted(i, starts[0]), np.searchsorted(i[cut], starts[0])

            codes, place, times = _numbered(ids[0][i] * len(pair.spelled) + ids[1][j])
            codes = codes // len(pair.spelled) << 32 | codes % len(pair.spelled)
            # Frequent pairs get low numbers, which compress best.
            rank = np.empty(len(codes), np.uint32)
            rank[np.argsort(-times, kind="stable")] = np.arange(len(codes))
            place = rank[place]
            listed = np.empty(len(codes), np.int64)
            listed[rank], times[rank] = codes, times.copy()
            yield record_batch(
                doc_id=piece.column("doc_id"),
                n_a=np.diff(starts[0]),
                n_b=np.diff(starts[1]),
                n_groups=np.diff(groups),
                n_links=np.diff(links),
                groups=pa.array(_group_texts(pair, ids, i[cut], j[cut], starts[0] + starts[1]), pa.string()),
                batch=np.full(piece.num_rows, batch),
                links=pa.array(
                    [
                        packer.compress(np.sort(place[a:b]).view(np.uint8).reshape(-1, 4).T.tobytes())
                        for a, b in zip(links[:-1].tolist(), links[1:].tolist(), strict=True)
                    ],
                    pa.binary(),
                ),
                pairs=pa.array([listed] + [None] * (piece.num_rows - 1), pa.list_(pa.int64())),
                times=pa.array([times] + [None] * (piece.num_rows - 1), pa.list_(pa.int64())),
            )

    return aligned


def align_tokens(
    documents: DataFrame, definition: str, model: bytes, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokens of each text by two tokenizers, cut into groups that cover the same bytes.

    The first tokenizer is a byte-level one, described in ``definition``, and reads the text after a space;
    the second is the sentencepiece ``model``, which adds that space itself. Strings of special tokens are
    ordinary text. Returns ``doc_id``, token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links`` (pairs of
    overlapping tokens) and ``groups`` as text: ids of both sides in order, such as ``5,6|9;7|2,3``. The
    columns ``batch, links, pairs, times`` are for ``count_links``.

    Texts that are null or empty, or that either tokenizer does not spell again, such as texts with the mark
    that sentencepiece puts for a space, have no tokens. Repeated rows are aligned and counted each time.
    """
    rows = text_rows(documents, id_col, text_col)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        _align(definition, model),
        f"doc_id {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
        "batch bigint, links binary, pairs array<bigint>, times array<bigint>",
    )


def _sum_links(rows: pa.Table, counts: pa.Table) -> pa.Table:
    """Each text's links whose pair is its second token's most frequent one, and the sum of all links' counts."""
    place = counts.column("place").to_numpy()
    total, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
    total[place] = counts.column("total").to_numpy()
    best[place] = counts.column("best").to_numpy(zero_copy_only=False)
    reader = zstandard.ZstdDecompressor()
    n_best, count_sum = [], []
    for packed in rows.column("links").to_pylist():
        planes = np.frombuffer(reader.decompress(packed), np.uint8).reshape(4, -1)
        at = np.ascontiguousarray(planes.T).view(np.uint32).ravel()
        n_best.append(int(best[at].sum()))
        count_sum.append(int(total[at].sum()))
    kept = rows.drop_columns(["batch", "links"])
    return kept.append_column("n_best", pa.array(n_best, pa.int64())).append_column(
        "count_sum", pa.array(count_sum, pa.int64())
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Rows of ``align_tokens`` with ``n_best`` and ``count_sum``, measured over all of its texts.

    A pair's count is how many links of the corpus hold it. ``n_best`` counts a text's links whose pair has
    the highest count of all pairs with the same second token, ties included; ``count_sum`` adds the counts
    of all its links. Columns of ``aligned`` that are not needed here, such as ``groups``, can be dropped
    or replaced before; all others are kept.
    """
    spark = aligned.sparkSession
    path = f"{spark.sparkContext.getCheckpointDir()}/aligned-{uuid.uuid4().hex}"
    aligned.write.parquet(path)
    listed = spark.read.parquet(path).where("pairs IS NOT NULL")
    met = listed.select("batch", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "met"))
    met = met.select("batch", "place", F.col("met.pairs").alias("pair"), F.col("met.times").alias("n"))
    totals = met.groupBy("pair").agg(F.sum("n").alias("total"))
    second = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    highest = totals.groupBy(second.alias("second")).agg(F.max("total").alias("highest"))
    counts = totals.join(highest, second == F.col("second")).select(
        "pair", "total", (F.col("total") == F.col("highest")).alias("best")
    )
    rows = spark.read.parquet(path).drop("pairs", "times")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("batch", "links").schema)
    return (
        rows.groupBy("batch")
        .cogroup(met.join(counts, "pair").select("batch", "place", "total", "best").groupBy("batch"))
        .applyInArrow(_sum_links, f"{kept}, n_best bigint, count_sum bigint")
    )
