"""The n-gram join against a comparison of all pairs of texts. All texts are made up, odd ones included."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from exposurekit.llm import ngram_join
from exposurekit.llm.ngram_join import choose_prefixes, ngram_sets, overlaps, similar_texts
from exposurekit.llm.queries import similar_documents

LOWER = {i: i + 32 for i in range(65, 91)}


def ngrams(text, length=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return frozenset(" ".join(words[i : i + length]) for i in range(max(1, len(words) - length + 1))) if words else frozenset()


def expected(rows, length=3, percent=90):
    sets = [ngrams(text, length) for _, text in rows]
    root, links = list(range(len(rows))), [0] * len(rows)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            common = len(a & b) if a and b else 0
            if common and 100 * common >= percent * (len(a) + len(b) - common):
                links[i] += 1
                links[j] += 1
                root[max(find(i), find(j))] = min(find(i), find(j))
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        smallest[find(i)] = min(smallest.get(find(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), links[i], smallest[find(i)]) for i, (doc_id, _) in enumerate(rows))


def made_up_rows():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "One", "one", "one two", "ONE  two", "a b c", "x " * 3000, "x " * 500, "é É"]
    for size in (8, 11, 12, 30, 60, 120, 400):
        base = rng.choices(words, k=size)
        for edits in [0, 0, 1, 1, 1, 2, 2, 3, 4, 6, 9]:
            copy = list(base)
            for _ in range(edits if size > 20 else edits // 3):
                at = rng.randrange(len(copy))
                copy[at : at + rng.randint(0, 1)] = [rng.choice(words)]
            texts.append(" ".join(copy))
    # One common line at the top of otherwise different texts, and one family of near copies.
    texts += [" ".join(words[:12] + rng.choices(words, k=rng.randint(0, 40))) for _ in range(60)]
    base = rng.choices(words, k=100)
    for _ in range(60):
        copy = list(base)
        for at in rng.sample(range(100), rng.randint(0, 3)):
            copy[at] = rng.choice(words)
        texts.append(" ".join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("limits", [{}, {"PAIRED_SETS": 3, "BLOCK_SETS": 7}, {"SLOTS": 16, "MAX_MATCHES": 2}])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(ngram_join, name, value)
    rows = made_up_rows()
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id int, text string, copies int, task string")
    assert sorted(map(tuple, similar_texts(table.repartition(5)).collect())) == expected(rows)


def test_other_lengths_and_thresholds(spark):
    rows = made_up_rows()
    table = spark.createDataFrame(rows, "doc_id int, text string")
    assert sorted(map(tuple, similar_texts(table, length=2, percent=70).collect())) == expected(rows, 2, 70)


def test_rows_without_or_with_equal_ids(spark):
    long = "a b c d e f g h i j k l m n o p q r s t u v w x y z"
    rows = [(1, long), (1, "other words here"), (2, long), (2, long), (None, long), (None, "alone"), (3, "other words here")]
    found = similar_texts(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted(((r["doc_id"], r["n_links"], r["component_id"]) for r in found), key=str) == sorted(
        [(1, 3, 1), (1, 1, 1), (2, 3, 1), (2, 3, 1), (None, 3, 1), (None, 0, None), (3, 1, 1)], key=str
    )


def test_empty_table(spark):
    assert similar_texts(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_similar_sets_share_the_matches_that_their_prefixes_demand():
    rng = random.Random(1)
    usual, unusual = ([f"{kind}{i}" for i in range(200)] for kind in "ab")
    texts = [" ".join(base[: 200 - rng.randint(0, 15)]).encode() for base in (usual, unusual) for _ in range(20)]
    hashes, bounds = ngram_sets(texts, 3)
    slots = np.ones(1 << 12, np.float32)
    slots[(hashes[: bounds[20]] % np.uint64(len(slots))).astype(int)] = 30
    matches, entries, ends = choose_prefixes(hashes, bounds, slots, 90)
    assert len(set(matches.tolist())) > 1
    sets = [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    prefix = [set(entries[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    common = overlaps(sets, sets)
    for i in range(40):
        for j in range(i):
            if 100 * common[i, j] >= 90 * (len(sets[i]) + len(sets[j]) - common[i, j]):
                assert len(prefix[i] & prefix[j]) >= min(matches[i], matches[j])


def test_query_on_sample_tables(spark, data_root):
    folder = str(data_root / "sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    found = similar_documents(spark, folder).select("doc_id", "n_shingles", "n_links", "component_id")
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_slots_grow_with_the_texts():
    """Crowded slots would hide which n-grams are rare, and unlike texts would fall into one cluster."""
    assert ngram_join.slot_number(0) == ngram_join.SLOTS
    for size in (1 << 30, 8 << 30, 30 << 30):
        assert size / ngram_join.slot_number(size) <= ngram_join.SLOT_BYTES
