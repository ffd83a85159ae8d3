"""Token alignment against a plain comparison of byte ranges. All texts are made up, odd ones included."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from exposurekit.llm.queries import aligned_tokenizers, tokenizer_file
from exposurekit.llm.token_alignment import align_tokens, count_links, merge_in_lockstep
from exposurekit.llm.tokenizing import read_definition

ODD = [
    None, "", " ", "a", "a ", " a", "  a  b ", "a\nb\n\nc", "\t", "x▁y", "▁", "日本　語", "é" * 50, "é",
    "<s> </s> <unk> <0x41>", "end <|endoftext|> here", "a\x00b", "👩‍👩‍👧 ok", "1234567 890", "don't  stop", "ﬁ ½", "\r\n x",
]


@pytest.fixture(scope="module")
def tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))


def expected(texts, tokenizers):
    from exposurekit.llm.tokenizing import byte_symbols

    first, second = tokenizers
    byte = {s: b for b, s in byte_symbols().items()}
    found, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        spelled_a = [bytes(byte[c] for c in first.id_to_token(i)) for i in a]
        spelled_b = [
            bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in ((i, second.id_to_piece(i)) for i in b)
        ]
        whole = b" " + (text or "").encode()
        if not text or b"".join(spelled_a) != whole or b"".join(spelled_b) != whole:
            found.append(([], [], [], []))
            continue
        ends = [np.cumsum([len(t) for t in side]).tolist() for side in (spelled_a, spelled_b)]
        links, groups, at = [], [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            to = [ends[0].index(end, at[0]) + 1, ends[1].index(end, at[1]) + 1]
            for i in range(at[0], to[0]):
                for j in range(at[1], to[1]):
                    low = max(([0] + ends[0])[i], ([0] + ends[1])[j])
                    if low < min(ends[0][i], ends[1][j]):
                        links.append((a[i], b[j]))
            groups.append(",".join(map(str, a[at[0] : to[0]])) + "|" + ",".join(map(str, b[at[1] : to[1]])))
            at = to
        counts.update(links)
        found.append((a, b, links, groups))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [
        (
            len(a), len(b), len(groups), len(links),
            sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for a, b, links, groups in found
    ]


def test_operator_equals_plain_comparison(spark, tokenizers):
    rng = random.Random(4)
    texts = [*ODD, *("".join(rng.choices("ab é.\n-T", k=rng.randint(1, 60))) for _ in range(100)), *ODD[:8], "ab c. " * 9000]
    rows = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id int, text string, batch int, links string")
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        aligned = align_tokens(rows.repartition(3), read_definition(tokenizer_file("byte_bpe_50k.json")), file.read())
    found = {
        r["doc_id"]: (
            r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["n_best"], r["count_sum"],
            hashlib.sha256(r["groups"].encode()).hexdigest() if r["groups"] else "",
        )
        for r in count_links(aligned).collect()
    }
    assert [found[i] for i in range(len(texts))] == expected(texts, tokenizers)


def test_long_texts_in_several_places_give_the_same_links():
    rng = np.random.default_rng(1)
    size = 5000
    end_a = np.sort(rng.choice(np.arange(1, size), 2000, replace=False))
    end_b = np.sort(rng.choice(np.arange(1, size), 1500, replace=False))
    end_a, end_b = np.append(end_a, size), np.append(end_b, size)
    texts = np.array([0, len(end_a)])
    whole = merge_in_lockstep(end_a, end_b, texts, lane=10**6)
    for lane in (1, 7, 512):
        parts = merge_in_lockstep(end_a, end_b, texts, lane=lane)
        assert all((a == b).all() for a, b in zip(whole, parts, strict=True))


def test_empty_table(spark):
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    rows = spark.createDataFrame([], "doc_id int, text string")
    assert count_links(align_tokens(rows, read_definition(tokenizer_file("byte_bpe_50k.json")), model)).count() == 0


def test_query_on_sample_tables(spark, data_root, tokenizers):
    folder = str(data_root / "sf0.001")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    found = {r[0]: tuple(r)[1:] for r in aligned_tokenizers(spark, folder).collect()}
    assert [found[r["doc_id"]] for r in rows] == expected([r["text"] for r in rows], tokenizers)
