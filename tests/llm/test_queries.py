"""Every column of the jobs over the sample tables, against plain computations of the same results."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pytest
import xxhash

from exposurekit.llm import queries, simhash
from exposurekit.llm.queries import tokenizer_file

LOWER = {i: i + 32 for i in range(65, 91)}
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text for r in sorted(rows)}


def _rows(found):
    return {r[0]: tuple(r)[1:] for r in found.collect()}


def _sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def _covered(starts, size, length):
    mask = np.zeros(length + 1, np.int64)
    for at in starts:
        mask[at] += 1
        mask[at + size] -= 1
    return np.cumsum(mask)[:length] > 0


def test_repeated_passages(spark, folder, texts):
    seen, expected = set(), {}
    for i, text in texts.items():
        words = WORDS.findall(text or "")
        repeated = []
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                repeated.append(at)
            seen.add(window)
        gone = _covered(repeated, 20, len(words))
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        expected[i] = (len(words), int(gone.sum()), _sha(kept))
    assert _rows(queries.repeated_passages(spark, folder)) == expected


def test_exact_copies(spark, folder, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text or ""].append(i)
    assert _rows(queries.exact_copies(spark, folder)) == {
        i: (max(same), len(same), i == max(same), _sha(text)) for text, same in groups.items() for i in same
    }


def test_repeated_bytes(spark, folder, texts):
    data = {i: (text or "").encode() for i, text in texts.items()}
    seen = Counter(xxhash.xxh64_intdigest(d[at : at + 200]) for d in data.values() for at in range(len(d) - 199))
    expected = {}
    for i, d in data.items():
        twice = [at for at in range(len(d) - 199) if seen[xxhash.xxh64_intdigest(d[at : at + 200])] > 1]
        gone = _covered(twice, 200, len(d))
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        kept = np.frombuffer(d, np.uint8)[~gone].tobytes()
        expected[i] = (len(d), int(gone.sum()), spans, _sha(kept))
    assert _rows(queries.repeated_bytes(spark, folder)) == expected


@pytest.mark.parametrize("block", [simhash.BLOCK, 20])
def test_near_duplicates(spark, folder, texts, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    prints = {}
    for i, text in texts.items():
        words = WORDS.findall((text or "").translate(LOWER))
        shingles = [" ".join(words[at : at + 3]) for at in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {i: i for i in prints}
    for i in prints:
        for j in prints:
            if j < i and (prints[i] ^ prints[j]).bit_count() <= 3 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    assert _rows(queries.near_duplicates(spark, folder)) == {i: (f"{p:016x}", root[i]) for i, p in prints.items()}


def test_contaminated_documents(spark, folder, texts):
    split = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+").findall
    windows = defaultdict(set)
    for item, text in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect():
        words = split((text or "").translate(LOWER))
        size = min(10, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[at : at + size])].add(str(item))
    expected = {}
    for i, text in texts.items():
        words = split((text or "").translate(LOWER))
        gone, items = np.zeros(len(words), bool), set()
        for size in {len(w) for w in windows}:
            hits = [at for at in range(len(words) - size + 1) if tuple(words[at : at + size]) in windows]
            gone |= _covered(hits, size, len(words))
            items |= {item for at in hits for item in windows[tuple(words[at : at + size])]}
        expected[i] = (len(words), int(gone.sum()), len(items), _sha(",".join(sorted(items))), bool(gone.any()))
    assert _rows(queries.contaminated_documents(spark, folder)) == expected


@lru_cache
def _tokenizer(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file(name))


def _ids(name, text, end):
    return np.array([*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_token_archive(spark, folder, texts):
    expected, start = {}, 0
    for i, text in texts.items():
        ids = _ids("byte_bpe_50k.json", text, 2)
        expected[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert _rows(queries.token_archive(spark, folder)) == expected


def test_packed_sequences(spark, folder, texts):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, folder).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        ids, at = _ids("word_bpe_49k.json", text, 1), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 2048


def test_classifiers_give_every_document_a_result(spark, folder, texts):
    languages = _rows(queries.document_languages(spark, folder))
    toxic = _rows(queries.toxic_documents(spark, folder))
    assert languages.keys() == toxic.keys() == texts.keys()
    for i, text in texts.items():
        held_out = zlib.crc32(str(i).encode()) % 4 == 2
        assert languages[i][0] == toxic[i][0] == held_out
        assert (languages[i][1] == "und") == (not any(c.isalpha() for c in text or ""))
        assert 0 <= languages[i][2] <= 1 and 0 <= toxic[i][1] <= 1
        assert toxic[i][2] == (toxic[i][1] >= 0.3)
