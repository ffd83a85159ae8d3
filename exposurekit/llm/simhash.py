"""Near-duplicate groups by SimHash, compared as vertical bit planes.

Fingerprints within the distance share at least two of five bit blocks when that distance is 3 or
less. Each pair of blocks therefore deals the distinct fingerprints into small buckets. A bucket keeps
its fingerprints as 64 bit planes of 64 entries a word. One pass over the planes updates the distances
of 64 pairs at a time in carry-save counters, and words whose entries have all left the radius are
dropped on the way. A bucket returns a spanning forest of its links, never all pairs. A large bucket is
compared block by block, each pair of blocks in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurekit.llm.batches import record_batch, slices, text_bytes, text_rows, whole_groups
from exposurekit.operators.graph import connected_components

_PIECE = 1 << 16
#: Fingerprints that one task compares with each other; larger buckets are cut into blocks of this size.
BLOCK = 8192
_ALL = np.uint64((1 << 64) - 1)


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Signed 64-bit SimHash of the shingles of ``text``; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    space = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    n = max(1, len(words) - shingle + 1)
    start = np.concatenate([[0], space + 1])[:n].tolist()
    end = np.append(space, len(line))[-n:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _PIECE):
        spans = zip(start[at : at + _PIECE], end[at : at + _PIECE], strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], 42) for a, b in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3
) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row, the fingerprint as a signed 64-bit number."""
    rows = text_rows(documents, id_col, text_col)

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text", 2 << 20):
            found = [fingerprint(text, shingle) for text in text_bytes(piece)]
            yield record_batch(doc_id=piece.column("doc_id"), fingerprint=pa.array(found, pa.int64()))

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"doc_id {id_type}, fingerprint bigint")


def join_trees(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the trees that the links ``a - b`` join; each root is the smallest entry of its tree."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]
    return label


def linked(values: np.ndarray, group: np.ndarray, radius: int, pairs_at_once: int = 1 << 18) -> np.ndarray:
    """Root of each value's tree of links within its group. ``group`` is sorted."""
    n = len(values)
    label = np.arange(n)
    first = np.searchsorted(group, group)
    after = np.searchsorted(group, group, "right")
    slot = (label - first) % 64
    word_start = np.flatnonzero(slot == 0)
    word = np.cumsum(slot == 0) - 1
    shift = slot.astype(np.uint64)
    one = np.uint64(1)
    planes = [
        np.bitwise_or.reduceat((values >> np.uint64(bit) & one) << shift, word_start) for bit in range(64)
    ]
    filled = np.bitwise_or.reduceat(one << shift, word_start)
    # Each value meets its own word and the later ones of its group.
    words = word[after - 1] - word + 1
    words[after - first == 1] = 0
    total = np.concatenate([[0], np.cumsum(words)])
    levels = max(1, int(radius).bit_length())
    begin = 0
    while begin < n:
        stop = max(begin + 1, int(np.searchsorted(total, total[begin] + pairs_at_once, "right")) - 1)
        row = np.repeat(np.arange(begin, stop), words[begin:stop])
        at = word[row] + np.arange(len(row)) - (total[row] - total[begin])
        # Counters start so that they overflow once the distance passes the radius.
        spare = (1 << levels) - 1 - radius
        counters = [np.full(len(row), _ALL if spare >> i & 1 else 0, np.uint64) for i in range(levels)]
        over = ~filled[at]
        for bit in range(64):
            carry = planes[bit][at] ^ (np.uint64(0) - (values[row] >> np.uint64(bit) & one))
            for i, counter in enumerate(counters):
                counters[i], carry = counter ^ carry, counter & carry
            over |= carry
            if bit % 8 == 7:
                near = over != _ALL
                row, at, over = row[near], at[near], over[near]
                counters = [c[near] for c in counters]
        for i in range(0, len(row), 1 << 14):
            bits = np.unpackbits((~over[i : i + (1 << 14)]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            pair, other = np.nonzero(bits)
            label = join_trees(label, row[i + pair], word_start[at[i + pair]] + other)
        begin = stop
    return label


def _forest(radius: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "bucket", 50_000):
            bucket = group.column("bucket").to_numpy()
            value = group.column("fingerprint").to_numpy().view(np.uint64)
            shared = np.zeros(len(bucket), bool)
            shared[1:] = bucket[1:] == bucket[:-1]
            shared[:-1] |= shared[1:]
            at = np.flatnonzero(shared)
            if not len(at):
                continue
            root = linked(value[at], bucket[at], radius)
            child = np.flatnonzero(root != np.arange(len(at)))
            first = group.column("first_id")
            yield record_batch(a=first.take(pa.array(at[child])), b=first.take(pa.array(at[root[child]])))

    return rows


def block_masks(radius: int) -> list[int]:
    """Bit masks such that fingerprints within ``radius`` agree under at least one of them."""
    blocks = radius + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(parts, 2)]


def _in_blocks(entries: DataFrame) -> DataFrame:
    """``entries`` with large buckets cut into blocks, and a smaller bucket for each pair of blocks."""
    large = entries.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != block)
    pairs = F.transform(others, lambda other: F.xxhash64("bucket", F.least(block, other), F.greatest(block, other)))
    buckets = F.when(F.col("blocks").isNull(), F.array("bucket")).otherwise(pairs)
    return entries.join(large, "bucket", "left").select(F.explode(buckets).alias("bucket"), "fingerprint", "first_id")


def near_duplicate_groups(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row: texts linked by at most ``max_bits`` bits.

    Words are separated by ASCII white space, with A-Z lower-cased; a text of fewer words than a shingle
    is one shingle. ``component_id`` is the smallest id reachable over links. Texts without words share
    the fingerprint zero, which links like any other. Rows without an id get a null component.
    """
    marked = fingerprints(documents, id_col, text_col, shingle).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    id_type = distinct.schema["first_id"].dataType.simpleString()
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("bigint") for m in block_masks(max_bits)])
    entries = (
        distinct.where("first_id IS NOT NULL")
        .select("fingerprint", "first_id", F.explode(masks).alias("mask"))
        .select(
            F.xxhash64("mask", F.col("mask").bitwiseAND(F.col("fingerprint"))).alias("bucket"),
            "fingerprint",
            "first_id",
        )
    )
    edges = (
        _in_blocks(entries)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_forest(max_bits), f"a {id_type}, b {id_type}")
    )
    components = connected_components(edges, "a", "b")
    groups = distinct.join(components, distinct["first_id"] == components["node"], "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
