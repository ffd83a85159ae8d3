"""How far the word use of each source departs from the other sources of its language, and by which terms.

Every (language, source) group has a segment tree over the kept terms, with the group's counts as leaves.
Spark deals the terms of a language out in segments, and a task builds one segment's subtree of every
group. Subtrees are hash-consed: equal runs of counts, such as the long runs of zeros, are one node in all
groups. Two groups are compared by walking both trees at once; equal pairs of nodes merge on the way down,
with their number, so each pair of counts is priced once. Sums over the segments give the divergence.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposurekit.llm.batches import record_batch, slices, text_bytes
from exposurekit.llm.scanning import WordRule, scan_words

#: Terms are runs of ASCII letters and non-ASCII characters.
LETTERS = WordRule.of(bytes(b for b in range(128) if not chr(b).isalpha()), fold_case=True)
#: Shares are whole numbers out of this scale.
SCALE_DIGITS = 9
#: Terms in one segment of the trees.
SEGMENT_TERMS = 4096
#: Node pairs that one walk holds at a time.
_PAIRS_AT_ONCE = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _term_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents with it, per language and source of a piece of rows."""
    for piece in slices(batches, "text", 8 << 20):
        words = scan_words(text_bytes(piece), LETTERS)
        if not len(words.hash):
            continue
        names = list(zip(piece.column("lang").to_pylist(), piece.column("source").to_pylist(), strict=True))
        groups = sorted(set(names))
        place = {name: i for i, name in enumerate(groups)}
        group_of = np.array([place[name] for name in names], np.int64)
        _, first, term = np.unique(words.hash, return_index=True, return_inverse=True)
        in_text, n = np.unique(words.text * len(first) + term, return_counts=True)
        key, at = np.unique(group_of[in_text // len(first)] * len(first) + in_text % len(first), return_inverse=True)
        group, term = key // len(first), first[key % len(first)]
        low = _LOWER[words.buffer].tobytes()
        spans = zip(words.start[term].tolist(), words.end[term].tolist(), strict=True)
        yield record_batch(
            lang=pa.array([groups[g][0] for g in group.tolist()], pa.string()),
            source=pa.array([groups[g][1] for g in group.tolist()], pa.string()),
            term=pa.array([low[a:b] for a, b in spans], pa.binary()),
            n=np.bincount(at, weights=n).astype(np.int64),
            docs=np.bincount(at).astype(np.int64),
        )


def shares(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """Smoothed shares ``1 + floor(10**9 * (count + 2) / (total + 2 * terms))`` by long division, without overflow."""
    rest, whole = np.broadcast_arrays(counts + 2, total + 2 * terms)
    out = rest // whole
    rest = rest % whole
    for _ in range(SCALE_DIGITS):
        rest = rest * 10
        out = out * 10 + rest // whole
        rest = rest % whole
    return out + 1


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def build_trees(counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Shared trees over the rows of ``counts``: each row's root, the children per level, the leaf values.

    Equal subtrees of any rows have one node number. Rows are padded to a power of two with -1.
    """
    width = 1 << max(0, int(counts.shape[1] - 1).bit_length())
    padded = np.full((len(counts), width), -1, np.int64)
    padded[:, : counts.shape[1]] = counts
    leaves, node = np.unique(padded, return_inverse=True)
    node = node.reshape(padded.shape)
    levels = []
    while node.shape[1] > 1:
        size = int(node.max()) + 1
        pairs, parent = np.unique(node[:, ::2] * size + node[:, 1::2], return_inverse=True)
        levels.append(np.stack([pairs // size, pairs % size]))
        node = parent.reshape(len(counts), -1)
    return node[:, 0], levels[::-1], leaves


def tree_distances(
    trees: tuple[np.ndarray, list[np.ndarray], np.ndarray], a: np.ndarray, b: np.ndarray, total: np.ndarray, terms: int
) -> np.ndarray:
    """Divergence of the rows ``a[i]`` and ``b[i]``, summed over the leaves of their trees."""
    root, levels, leaves = trees
    pair, left, right, times = np.arange(len(a)), root[a], root[b], np.ones(len(a), np.int64)
    for children in levels:
        pair = np.concatenate([pair, pair])
        left, right = children[:, left].ravel(), children[:, right].ravel()
        times = np.concatenate([times, times])
        # Node numbers of a level are below the number of leaves in the segment, times the number of rows.
        size = int(max(left.max(), right.max())) + 1
        key, at = np.unique((pair * size + left) * size + right, return_inverse=True)
        times = np.bincount(at, weights=times).astype(np.int64)
        pair, left, right = key // size // size, key // size % size, key % size
    real = leaves[left] >= 0
    pair, left, right, times = pair[real], left[real], right[real], times[real]
    price = _distance(
        shares(leaves[left], total[a[pair]], terms), shares(leaves[right], total[b[pair]], terms)
    )
    out = np.zeros(len(a), np.int64)
    np.add.at(out, pair, price * times)
    return out


def _compare_segment(top_terms: int):
    """One segment's part of the result: divergence between all groups of a language, and leading terms."""

    def compared(terms: pa.Table, groups: pa.Table) -> pa.Table:
        sources = groups.column("source").to_pylist()
        total = groups.column("total").to_numpy()
        kept = groups.column("terms")[0].as_py()
        order = np.argsort(np.array(terms.column("term").to_pylist(), object), kind="stable")
        terms = terms.take(pa.array(order))
        counts = np.zeros((len(sources), terms.num_rows), np.int64)
        place = {source: i for i, source in enumerate(sources)}
        for column, row in enumerate(terms.column("counts").to_pylist()):
            for found in row:
                counts[place[found["source"]], column] = found["n"]

        first, second = np.triu_indices(len(sources), 1)
        value = np.zeros(len(first), np.int64)
        leading: list[tuple[int, np.ndarray, np.ndarray]] = []
        if terms.num_rows:
            trees = build_trees(counts)
            step = max(1, _PAIRS_AT_ONCE // terms.num_rows)
            for at in range(0, len(first), step):
                value[at : at + step] = tree_distances(
                    trees, first[at : at + step], second[at : at + step], total, kept
                )
            common = shares(counts.sum(axis=0), total.sum(), kept)
            for i in range(len(sources)):
                own = shares(counts[i], total[i], kept)
                more = np.flatnonzero((counts[i] > 0) & (own > common))
                far = _distance(own[more], common[more])
                best = np.argsort(-far, kind="stable")[:top_terms]
                leading.append((i, more[best], far[best]))

        names = [s.encode() for s in sources]
        words = terms.column("term").to_pylist()
        owner = [*first.tolist(), *second.tolist(), *(i for i, at, _ in leading for _ in at)]
        item = [names[i] for i in [*second.tolist(), *first.tolist()]]
        item += [words[t] for _, at, _ in leading for t in at.tolist()]
        return pa.table(
            {
                "lang": pa.array([groups.column("lang")[0].as_py()] * len(owner), pa.string()),
                "source": pa.array([sources[i] for i in owner], pa.string()),
                "part": pa.array(["pair"] * (2 * len(first)) + ["term"] * (len(owner) - 2 * len(first)), pa.string()),
                "item": pa.array(item, pa.binary()),
                "value": np.concatenate([value, value, *(far for _, _, far in leading)]).astype(np.int64),
            }
        )

    return compared


def source_divergence(
    documents: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    min_documents: int = 10,
    top_terms: int = 10,
) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every language and source that occur together.

    Terms are runs of letters, with A-Z lower-cased; a language keeps those in at least ``min_documents`` of
    its documents. Rows of part ``pair`` give the divergence from each other source of the language, summed
    over all kept terms. Rows of part ``term`` give the ``top_terms`` terms that a source uses most in excess
    of its language. Ranks start at 1 with the highest value; equal values are ranked by item.

    A null text, language or source counts as empty. A group without terms is compared as one with zero
    counts, and a language without kept terms has divergence 0. Repeated rows count each time. An empty
    table gives no rows; further columns are ignored.
    """
    rows = documents.select(
        *(
            F.coalesce(documents[column].cast("string"), F.lit("")).alias(name)
            for name, column in (("text", text_col), ("lang", lang_col), ("source", source_col))
        )
    )
    spark = documents.sparkSession
    path = f"{spark.sparkContext.getCheckpointDir()}/terms-{uuid.uuid4().hex}"
    # Dealt out by term, all counts of a term meet in one task: its groups are merged, then its documents.
    (
        rows.mapInArrow(_term_counts, "lang string, source string, term binary, n bigint, docs bigint")
        .repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
        .where(F.col("docs") >= min_documents)
        .write.parquet(path)
    )
    terms = spark.read.parquet(path)
    segments = -(-terms.count() // SEGMENT_TERMS) or 1

    kept = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = terms.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("total"))
    groups = (
        rows.select("lang", "source")
        .distinct()
        .join(totals, ["lang", "source"], "left")
        .join(kept, "lang", "left")
        .na.fill(0, ["total", "terms"])
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(segments - 1))).alias("segment"))
    )
    dealt = terms.select("lang", "term", "counts", F.pmod(F.xxhash64("term"), F.lit(segments)).cast("int").alias("segment"))
    found = (
        dealt.groupBy("lang", "segment")
        .cogroup(groups.groupBy("lang", "segment"))
        .applyInArrow(_compare_segment(top_terms), "lang string, source string, part string, item binary, value bigint")
        .groupBy("lang", "source", "part", F.col("item").cast("string").alias("item"))
        .agg(F.sum("value").alias("value"))
    )
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = found.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
