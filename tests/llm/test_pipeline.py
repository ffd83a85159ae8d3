"""The corpus pipeline on a few documents, one for each reason to drop one. All texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_drops_its_own_kind(spark, scratch_dir):
    rng = random.Random(1)
    texts = [" ".join(f"w{chr(97 + rng.randrange(26))}{rng.randrange(10**5)}" for _ in range(2500)) for _ in range(4)]
    near = texts[0].replace(texts[0].split()[1200], "other")
    leak = " ".join(texts[3].split()[50:70])
    rows = [(0, texts[0]), (1, texts[1]), (2, texts[1]), (3, near), (4, texts[2]), (5, texts[3]), (6, None), (7, "12 !")]
    documents = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    documents.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([("q", leak)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept = documents
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch_dir)
        assert kept.columns == documents.columns
        left.append(sorted(r.doc_id for r in kept.select("doc_id").collect()))
    assert left == [[0, 1, 2, 3, 4, 5], [0, 2, 3, 4, 5], [0, 2, 4, 5], [0, 2, 4]]
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).select("doc_id").collect()} == {0, 2, 4}


def test_rows_are_judged_by_themselves(spark, scratch_dir):
    rng = random.Random(2)
    texts = [" ".join(f"w{chr(97 + rng.randrange(26))}{rng.randrange(10**5)}" for _ in range(2500)) for _ in range(5)]
    near = texts[0].replace(texts[0].split()[1200], "other")
    rows = [
        (0, texts[0]), (None, near), (1, texts[1]), (1, texts[1]), (None, texts[2]), (3, texts[2]), (4, texts[3]), (4, "12 !"),
        (None, texts[4]), (5, texts[4] + " more"), (5, "a clean text of its own"), (None, "no id"), (None, "no id"),
    ]
    documents = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id bigint, text string, lang string")
    leak = " ".join(texts[4].split()[50:70])
    spark.createDataFrame([("q", leak)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents = stage(spark, documents, scratch_dir)
    kept = sorted((r.doc_id or 0, r.text) for r in documents.collect())
    expected = [(0, texts[0]), (0, "no id"), (1, texts[1]), (3, texts[2]), (4, texts[3]), (5, "a clean text of its own")]
    assert kept == sorted(expected)


def test_corpus_without_languages_and_with_clashing_names(spark, scratch_dir):
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(10**5)}" for _ in range(60)) for _ in range(3)]
    rows = [(i, text, None, f"kept {i}", i) for i, text in enumerate([*texts, texts[0], None, "12"])]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, kept string, _row_key int")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents = stage(spark, documents, scratch_dir)
    assert sorted(map(tuple, documents.collect())) == [rows[1], rows[2], rows[3]]
