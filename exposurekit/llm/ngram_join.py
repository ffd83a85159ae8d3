"""Link texts that share most of their word n-grams, by adaptive multi-match prefixes.

All n-grams have one order, the rarest first, from a table of counts that grows with the texts. Two sets that are
similar enough share at least ``k`` n-grams among the first ``n - overlap + k`` of each. A longer prefix
costs more index entries but demands more matches, so each text takes the ``k`` with the least expected
cost. Texts that meet in enough prefix entries fall into one cluster, and only clusters are verified, with
all their n-grams. Entries and links stay in proportion to the texts, however many of them are alike:
copies are one set, an entry that many sets share links each of them to one set only, and a cluster
returns a spanning forest of its links.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurekit.llm.batches import record_batch, slices, text_bytes, text_rows, whole_groups
from exposurekit.llm.bit_filter import collect_filter, may_hold
from exposurekit.llm.scanning import WordRule, mix, scan_words, window_hashes
from exposurekit.llm.simhash import join_trees
from exposurekit.operators.graph import connected_components

#: Words are runs of anything but ASCII white space; A-Z count as a-z.
FOLDED = WordRule.of(b" \t\n\x0b\x0c\r", fold_case=True)
#: Slots of the table that orders n-grams by how often they occur: at least, at most, and bytes of text for each.
#: Rare n-grams stand out only in slots that hold few others; without them, unlike texts share their prefixes.
SLOTS, MAX_SLOTS, SLOT_BYTES = 1 << 18, 1 << 24, 2048
#: Slots that are summed and sent as one row.
_PART = 1 << 14
#: Most n-grams that two prefixes may have to share.
MAX_MATCHES = 8
#: Cost of verifying a text, in index entries.
_VERIFY = 20.0
#: Unlike texts expected to share even a rare n-gram.
_BY_CHANCE = 0.05
#: Sets that share an entry are paired up to this number; beyond it, each is linked to the first.
PAIRED_SETS = 16
#: Sets and n-grams in one block of a cluster.
BLOCK_SETS = 1024
BLOCK_NGRAMS = 4 << 20
#: Holders of an n-gram in a cluster up to which they are paired one by one.
_FEW = 64


def ngram_sets(texts: list[bytes | None], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text as hashes, and where each text's begin (with the end).

    A text of fewer words is one n-gram.
    """
    words = scan_words(texts, FOLDED)
    sizes = np.bincount(words.text, minlength=len(texts))
    owners, hashes = [], []
    for size in sorted({int(s) for s in np.minimum(sizes, length) if s}):
        found = window_hashes(words.hash, size)
        owner = words.text[: len(found)]
        inside = owner == words.text[size - 1 :][: len(found)]
        if size < length:
            inside &= sizes[owner] == size
        owners.append(owner[inside])
        hashes.append(found[inside])
    if not owners:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    owner, found = np.concatenate(owners), np.concatenate(hashes)
    order = np.lexsort((found, owner))
    owner, found = owner[order], found[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _digests(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums that tell sets apart."""
    out = []
    for salt in (0x1D8E4E27C47D124F, 0x5851F42D4C957F2D):
        total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(salt)), dtype=np.uint64)])
        out.append((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))
    return out[0], out[1]


def slot_number(total_bytes: int) -> int:
    """Slots for texts of so many bytes, a power of two."""
    return min(max(SLOTS, 1 << (total_bytes // SLOT_BYTES).bit_length()), MAX_SLOTS)


def _count_slots(length: int, slots: int):
    """Occurrences of n-grams by slot; copies within a piece count once."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(slots, np.int32)
        for piece in slices(batches, "text", 4 << 20):
            hashes, bounds = ngram_sets(text_bytes(piece), length)
            _, first = np.unique(_digests(hashes, bounds)[0], return_index=True)
            once = np.zeros(piece.num_rows, bool)
            once[first] = True
            kept = hashes[np.repeat(once, np.diff(bounds))]
            np.add.at(total, (kept % np.uint64(slots)).astype(np.int64), 1)
        parts = total.reshape(-1, min(_PART, slots))
        for at in range(0, len(parts), 64) if total.any() else ():
            packed = [zlib.compress(p.tobytes(), 1) for p in parts[at : at + 64]]
            yield record_batch(part=np.arange(at, at + len(packed)), counts=pa.array(packed, pa.binary()))

    return counted


def _sum_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
            found = np.frombuffer(zlib.decompress(counts.as_buffer()), np.int32)
            total[part] = total.get(part, 0) + found.astype(np.int64)
    if total:
        sums = pa.array([c.astype(np.float32).tobytes() for c in total.values()], pa.binary())
        yield record_batch(part=list(total), counts=sums)


def slot_counts(rows: DataFrame, length: int) -> np.ndarray:
    """How many n-grams of all texts fall in each slot: at most ``MAX_SLOTS`` numbers, whatever the number of texts."""
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0]
    slots = slot_number(size or 0)
    kind = "part bigint, counts binary"
    parts = rows.mapInArrow(_count_slots(length, slots), kind).repartition("part").mapInArrow(_sum_slots, kind).collect()
    out = np.zeros(slots, np.float32).reshape(-1, min(_PART, slots))
    for part in parts:
        out[part["part"]] = np.frombuffer(part["counts"], np.float32)
    return out.ravel()


def choose_prefixes(
    hashes: np.ndarray, bounds: np.ndarray, slots: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per set, how many prefix entries a similar one must share, and the entries, with their bounds.

    Sets so small that only equal ones are similar have no entries.
    """
    size = np.diff(bounds)
    weight = slots[(hashes % np.uint64(len(slots))).astype(np.int64)]
    order = np.lexsort((hashes, weight, np.repeat(np.arange(len(size)), size)))
    # A slot also holds unrelated n-grams; the mean of all slots is their share.
    others = np.maximum(weight[order] - slots.mean(), _BY_CHANCE)
    total = np.concatenate([[0], np.cumsum(others, dtype=np.float64)])
    overlap = -(-percent * size // 100)
    best, matches = np.full(len(size), np.inf), np.ones(len(size), np.int64)
    for k in range(1, MAX_MATCHES + 1):
        length = np.minimum(size - overlap + k, size)
        cost = length + (total[bounds[:-1] + length] - total[bounds[:-1]]) * (1 + _VERIFY / k)
        better = (cost < best) & (k <= np.maximum(overlap, 1))
        best[better], matches[better] = cost[better], k
    length = np.where(100 * size // percent > size, np.minimum(size - overlap + matches, size), 0)
    ends = np.cumsum(length)
    at = np.repeat(bounds[:-1] - (ends - length), length) + np.arange(length.sum())
    return matches, hashes[order[at]], np.concatenate([[0], ends])


def _prefixes(length: int, percent: int, slots: np.ndarray):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text", 4 << 20):
            hashes, bounds = ngram_sets(text_bytes(piece), length)
            high, low = _digests(hashes, bounds)
            matches, entries, ends = choose_prefixes(hashes, bounds, slots, percent)
            yield record_batch(
                doc_id=piece.column("doc_id"),
                high=high,
                low=low,
                n_ngrams=np.diff(bounds).astype(np.int64),
                matches=matches,
                prefix=pa.ListArray.from_arrays(ends.astype(np.int32), entries.view(np.int64)),
            )

    return rows


def overlaps(first: list[np.ndarray], second: list[np.ndarray]) -> np.ndarray:
    """Number of common hashes of every set in ``first`` with every set in ``second``."""
    sets = [*first, *second]
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    out = np.zeros((len(first), len(second)), np.int64)

    # Hashes with few holders: every holder in ``first`` meets those in ``second``.
    few = (holders[column] > 1) & (holders[column] <= _FEW)
    left, right = few & (row < len(first)), few & (row >= len(first))
    order = np.argsort(column[right], kind="stable")
    known, other = column[right][order], row[right][order] - len(first)
    begin, end = np.searchsorted(known, column[left]), np.searchsorted(known, column[left], "right")
    for at in range(0, len(begin), 1 << 17):
        low, n = begin[at : at + (1 << 17)], (end - begin)[at : at + (1 << 17)]
        met = other[np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        pair = np.repeat(row[left][at : at + (1 << 17)], n) * len(second) + met
        out += np.bincount(pair, minlength=out.size).reshape(out.shape)

    # The others, as products of incidence matrices.
    many = np.flatnonzero(holders > _FEW)
    place = np.full(len(holders), -1)
    place[many] = np.arange(len(many))
    row, column = row[place[column] >= 0], place[column][place[column] >= 0]
    for at in range(0, len(many), 4096):
        here = (column >= at) & (column < at + 4096)
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[row[here], column[here] - at] = 1
        out += (holds[: len(first)] @ holds[len(first) :].T).astype(np.int64)
    return out


def _verify(length: int, percent: int):
    """Links inside one block, or between two blocks, of a cluster."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "task", 1_000, 32 << 20):
            texts = group.column("text").cast(pa.large_binary()).to_pylist()
            hashes, bounds = ngram_sets(texts, length)
            high, low = _digests(hashes, bounds)
            # An id can stand at several texts; each counts once, and only where it is the one meant.
            meant = (high == group.column("high").to_numpy()) & (low == group.column("low").to_numpy())
            task, block = group.column("task").to_numpy(), group.column("block").to_numpy()
            copies = group.column("copies").to_numpy()
            at = np.flatnonzero(meant)
            at = at[np.unique(np.stack([task[at], block[at], high[at], low[at]]), axis=1, return_index=True)[1]]
            at = at[np.lexsort((block[at], task[at]))]
            found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            for members in np.split(at, np.flatnonzero(np.diff(task[at])) + 1):
                if len(members) < 2:
                    continue
                size = np.diff(bounds)[members]
                cut = int(np.searchsorted(block[members], block[members[-1]]))
                left, right = (slice(0, cut), slice(cut, None)) if cut else (slice(None), slice(None))
                sets = [hashes[bounds[m] : bounds[m + 1]] for m in members]
                common = overlaps(sets[left], sets[right])
                union = size[left, None] + size[None, right] - common
                linked = 100 * common >= percent * union
                if not cut:
                    np.fill_diagonal(linked, False)
                a, b = np.nonzero(linked)
                weight = copies[members]
                degree = np.zeros(len(members), np.int64)
                np.add.at(degree, np.arange(len(members))[left][a], weight[right][b])
                if cut:
                    np.add.at(degree, np.arange(len(members))[right][b], weight[left][a])
                root = join_trees(np.arange(len(members)), a, b + cut)
                some = np.flatnonzero(degree)
                found.append((members[some], members[root[some]], degree[some]))
            if found:
                member, root, degree = (np.concatenate(part) for part in zip(*found, strict=True))
                key = group.column("key")
                yield record_batch(a=key.take(pa.array(member)), b=key.take(pa.array(root)), links=degree)

    return rows


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _candidates(marked: DataFrame, percent: int, path: str) -> DataFrame:
    """Edges ``a, b`` whose components hold every pair of similar sets."""
    sets = marked.where("n_ngrams > 0").groupBy("high", "low").agg(
        F.min("doc_id").alias("key"), *(F.first(c).alias(c) for c in ("n_ngrams", "matches", "prefix"))
    )
    # Dealt out once: counting and joining use the same shuffled entries.
    entries = (
        sets.where("key IS NOT NULL")
        .select("key", "n_ngrams", "matches", F.explode("prefix").alias("entry"))
        .repartition("entry")
    )
    shared = entries.groupBy("entry").agg(F.count("*").alias("sets"))
    met = _stored(entries.join(shared.where("sets > 1"), "entry"), path)
    usual = F.col("sets") > PAIRED_SETS
    common = met.where(usual).groupBy("key").agg(F.count("*").cast("int").alias("common"))
    met = met.join(common, "key", "left").na.fill(0, ["common"])

    # Like texts share many entries, and so many equal lists, which are counted before they are paired.
    lists = (
        met.where(~usual)
        .groupBy("entry")
        .agg(F.sort_array(F.collect_list(F.struct("key", "n_ngrams", "matches", "common"))).alias("members"))
        .groupBy("members")
        .agg(F.count("*").alias("n"))
    )
    pairs = (
        lists.select("n", "members", F.posexplode("members").alias("at", "x"))
        .select("n", "x", F.explode(F.expr("slice(members, at + 2, size(members))")).alias("y"))
        .where(
            F.least("x.n_ngrams", "y.n_ngrams") * 100 >= F.greatest("x.n_ngrams", "y.n_ngrams") * percent
        )
        .groupBy(F.col("x.key").alias("a"), F.col("y.key").alias("b"))
        .agg(
            F.sum("n").alias("n"),
            F.min(F.least("x.matches", "y.matches") - F.least("x.common", "y.common")).alias("matches"),
        )
        .where("n >= matches")
    )
    # Two sets may find all their matches in entries too common for pairs. Such an entry links the sets that
    # hold enough of them to its first set, apart for each number of matches that one of its sets demands.
    levels = met.where(usual & (F.col("common") > 0)).select(
        "key", "matches", "entry", F.explode(F.sequence(F.lit(1), F.least("common", "matches").cast("int"))).alias("level")
    )
    first = (
        levels.groupBy("entry", "level")
        .agg(F.min("key").alias("first"), F.max(F.col("matches") == F.col("level")).alias("demanded"))
        .where("demanded")
    )
    stars = levels.join(first, ["entry", "level"]).where(F.col("key") != F.col("first"))
    return pairs.select("a", "b").union(stars.select("key", "first")).distinct()


def _within(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Rows whose id is, or looks like, a member's ``key``."""
    bits = collect_filter(members, F.xxhash64("key"))

    def kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(bits, batch.column("hash").to_numpy())))

    id_type = rows.schema["doc_id"].dataType.simpleString()
    hashed = rows.select("*", F.xxhash64("doc_id").alias("hash"))
    return hashed.mapInArrow(kept, f"doc_id {id_type}, text string, hash bigint")


def similar_texts(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 3, percent: int = 90
) -> DataFrame:
    """``doc_id, n_ngrams, n_links, component_id`` per row: texts linked by their sets of word n-grams.

    Words are separated by ASCII white space, with A-Z lower-cased. Two texts are linked when the n-grams
    that both have are at least ``percent`` % of those that either has. A text of fewer than ``length`` words
    is one n-gram; a text that is null or has no words is linked with nothing. ``n_links`` is the number of
    other rows a row is linked with, copies included, and ``component_id`` the smallest id reachable over
    links, its own included. Rows without an id get a null component unless a linked row has one. An empty
    table gives no rows.
    """
    rows = text_rows(documents, id_col, text_col)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    spark = documents.sparkSession
    base = f"{spark.sparkContext.getCheckpointDir()}/ngram-join-{uuid.uuid4().hex}"
    marked = _stored(
        rows.mapInArrow(
            _prefixes(length, percent, slot_counts(rows, length)),
            f"doc_id {id_type}, high bigint, low bigint, n_ngrams bigint, matches bigint, prefix array<bigint>",
        ),
        f"{base}/rows",
    )
    sets = _stored(
        marked.where("n_ngrams > 0")
        .groupBy("high", "low")
        .agg(F.min("doc_id").alias("key"), F.count("*").alias("copies"), F.max("n_ngrams").alias("n_ngrams")),
        f"{base}/sets",
    )

    clusters = connected_components(_candidates(marked, percent, f"{base}/shared"), "a", "b")
    members = sets.join(clusters, sets["key"] == clusters["node"]).select(
        "key", "high", "low", "copies", "n_ngrams", F.col("component").alias("cluster")
    )
    blocks = members.groupBy("cluster").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_ngrams") / BLOCK_NGRAMS)).cast("int").alias("blocks")
    )
    own, other = F.least("block", "other"), F.greatest("block", "other")
    placed = (
        members.join(blocks, "cluster")
        .withColumn("block", F.pmod(F.xxhash64("high"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", "high", "low", "copies", "block", F.xxhash64("cluster", own, other).alias("task"))
        .checkpoint()
    )
    texts = _within(rows, placed)
    links = (
        texts.join(placed, texts["doc_id"] == placed["key"])
        .select("task", "block", "key", "high", "low", "copies", "text")
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(_verify(length, percent), f"a {id_type}, b {id_type}, links bigint")
        .checkpoint()
    )
    components = connected_components(links, "a", "b")
    degrees = links.groupBy("a").agg(F.sum("links").alias("links"))
    found = (
        sets.join(components, sets["key"] == components["node"], "left")
        .join(degrees, sets["key"] == degrees["a"], "left")
        .select("high", "low", "copies", "links", F.coalesce("component", "key").alias("component_id"))
    )
    full = marked.drop("prefix", "matches").join(found, ["high", "low"], "left")
    words = F.col("n_ngrams") > 0
    return full.select(
        "doc_id",
        "n_ngrams",
        F.when(words, F.coalesce("links", F.lit(0)) + F.col("copies") - 1).otherwise(0).alias("n_links"),
        F.when(words, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
