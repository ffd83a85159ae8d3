"""Source divergence against a plain computation with Python's exact integers. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from exposurekit.llm.queries import diverging_sources
from exposurekit.llm.source_divergence import build_trees, shares, source_divergence

TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def expected(rows, min_documents=10, top=10):
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    groups = defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = TERM.findall((text or "").encode().translate(LOWER))
        groups[lang].add(source)
        counts[lang, source].update(terms)
        seen[lang].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in seen[lang].items() if n >= min_documents]

        def share(count):
            whole = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // whole for t in kept}

        def far(p, q):
            return (p - q) ** 2 // (p + q)

        own = {s: share(counts[lang, s]) for s in sources}
        common = share(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(far(own[s][t], own[o][t]) for t in kept), o.encode()) for o in sources - {s}]
            terms = [
                (-far(own[s][t], common[t]), t) for t in kept if counts[lang, s][t] and own[s][t] > common[t]
            ]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(found, 1)}
    return out


def made_up_rows():
    rng = random.Random(3)
    words = ["The", "the", "Émile", "émile", "a-b", "x1y", "日本", "don't", *(f"w{chr(97 + i)}" for i in range(26))]
    rows = []
    for _ in range(400):
        source = rng.choice([None, "", "s1", "s1", "s1", "s2", "s3"])
        pool = words[: 12 + 5 * len(source or "")]
        rows.append((" ".join(rng.choices(pool, k=rng.randint(0, 30))), rng.choice(["en", "de", None]), source))
    rows += [(None, "en", "silent"), ("12 34", "fr", "a"), ("once", "fr", "b"), ("the " * 20_000, "en", "s2")]
    return rows + rows[:30]


def test_equals_plain_computation_with_odd_rows_and_clashing_names(spark):
    rows = made_up_rows()
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n int, item string")
    assert {tuple(r) for r in source_divergence(table).collect()} == expected(rows)
    assert {tuple(r) for r in source_divergence(table, min_documents=3, top_terms=2).collect()} == expected(rows, 3, 2)


def test_terms_in_many_segments_add_up(spark, monkeypatch):
    monkeypatch.setattr("exposurekit.llm.source_divergence.SEGMENT_TERMS", 5)
    rows = made_up_rows()
    table = spark.createDataFrame(rows, "text string, lang string, source string")
    assert {tuple(r) for r in source_divergence(table).collect()} == expected(rows)


def test_empty_table_gives_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_equal_subtrees_are_one_node():
    root, levels, leaves = build_trees(np.array([[0, 0, 0, 0, 5], [0, 0, 0, 0, 5], [0, 0, 0, 0, 6]]))
    assert root[0] == root[1] != root[2]
    assert leaves.tolist() == [-1, 0, 5, 6]
    # Below the roots: one node of zeros, one of padding, and one for each last count.
    assert [level.shape[1] for level in levels] == [2, 3, 4]


def test_shares_are_exact_for_counts_beyond_doubles():
    count, total = 5 * 10**14 + 1, 10**16 + 3
    assert shares(np.array([count]), np.array([total]), 7).tolist() == [1 + 10**9 * (count + 2) // (total + 14)]


def test_query_on_sample_tables(spark, data_root):
    folder = str(data_root / "sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang", "source").collect()]
    found = diverging_sources(spark, folder)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert {tuple(r) for r in found.collect()} == expected(rows)
