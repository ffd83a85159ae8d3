"""Each training-data operator against a brute-force version, on small rows built here.

All texts are made up for the tests, odd ones (nulls, blanks, repeats) included.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from exposurekit.llm import tokenizing
from exposurekit.llm.batches import whole_groups
from exposurekit.llm.byte_dedup import RunLengthIndex, remove_repeated_bytes
from exposurekit.llm.decontamination import benchmark_hits
from exposurekit.llm.exact_dedup import distinct_texts, grace_groups, with_copy_groups
from exposurekit.llm.language_id import LanguageFilter, in_languages, learn_languages, predict_languages
from exposurekit.llm.packing import pack, pack_documents
from exposurekit.llm.secrets import find_candidates, learn_secrets, scan_secrets
from exposurekit.llm.simhash import linked, near_duplicate_groups
from exposurekit.llm.substring_dedup import remove_repeated_passages
from exposurekit.llm.token_files import read_token_files, write_token_files
from exposurekit.llm.toxicity import ClauseGrammar, learn_grammar, score_toxicity
from exposurekit.operators.findings import labelled_findings

WORDS = ["a", "b", "cc", "é", "dd"]


def _words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def corpus() -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    shared = [_words(rng, 40) for _ in range(4)]
    rows = []
    for i in range(50):
        text = _words(rng, rng.randint(0, 80))
        if rng.random() < 0.6:
            passage, at = rng.choice(shared).split(), rng.randint(0, 15)
            text += " \n" + "  ".join(passage[at : at + rng.randint(5, 40)]) + " " + _words(rng, 10)
        rows.append((i, text))
    return [*rows, (50, None), (51, ""), (52, rows[3][1]), (53, "a " * 100), (54, "x\x00y" * 50)]


@pytest.fixture(scope="module")
def documents(spark, corpus):
    # The extra columns carry names that the operators use themselves.
    return spark.createDataFrame(
        [(i, t, "x", 7) for i, t in corpus], "doc_id bigint, text string, anchor string, n int"
    ).withColumnRenamed("n", "keep_id")


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.where("false")


def test_passages_seen_earlier_go(corpus, documents, nothing):
    seen, want = set(), {}
    for i, text in corpus:
        words = (text or "").split()
        gone = [False] * len(words)
        for at in range(len(words) - 5):
            window = tuple(words[at : at + 6])
            if window in seen:
                gone[at : at + 6] = [True] * 6
            seen.add(window)
        want[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    found = remove_repeated_passages(documents, window=6, gram=3).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == want
    assert sum(n for _, n, _ in want.values()) > 100
    assert remove_repeated_passages(nothing).count() == 0


def test_repeated_bytes_go_everywhere(corpus, documents, nothing):
    texts = {i: (t or "").encode() for i, t in corpus}
    counts = Counter(t[at : at + 20] for t in texts.values() for at in range(len(t) - 19))
    want = {}
    for i, text in texts.items():
        gone = bytearray(len(text))
        for at in range(len(text) - 19):
            if counts[text[at : at + 20]] > 1:
                gone[at : at + 20] = b"\1" * 20
        want[i] = (len(text), sum(gone), len(re.findall(b"\1+", gone)), bytes(c for c, g in zip(text, gone) if not g))
    found = remove_repeated_bytes(documents, window=20, gram=6).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, len(r.removed), bytes(r.kept_bytes)) for r in found} == want
    assert remove_repeated_bytes(nothing).count() == 0


def test_rows_without_or_with_repeated_ids_keep_their_own_text(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = spark.createDataFrame([(None, "lone words"), (1, text), (1, "other"), (2, text)], "doc_id bigint, text string")
    found = sorted((str(r.doc_id), r.n_removed, r.kept_text) for r in remove_repeated_passages(rows).collect())
    assert found == [("1", 0, "other"), ("1", 0, text), ("2", 30, ""), ("None", 0, "lone words")]


def test_groups_over_two_gigabytes_stay_whole():
    size = 1100 << 20
    passage = pa.Array.from_buffers(
        pa.binary(), 1, [None, pa.py_buffer(np.array([0, size], np.int32)), pa.py_buffer(np.zeros(size, np.uint8))]
    )
    batches = [pa.RecordBatch.from_arrays([pa.array([7]), passage], ["anchor", "passage"])] * 2
    assert [group.num_rows for group in whole_groups(batches, "anchor", 1)] == [2]


def test_groups_close_by_bytes():
    batches = [pa.RecordBatch.from_pydict({"anchor": [i, i + 1], "passage": [b"x" * 100] * 2}) for i in range(4)]
    groups = [g.column("anchor").to_pylist() for g in whole_groups(batches, "anchor", 1000, min_bytes=200)]
    assert groups == [[0], [1, 1], [2, 2], [3, 3], [4]]


def test_index_streams_longest_matches():
    rng = random.Random(1)
    for _ in range(200):
        text = bytes(rng.choice(b"ab\x00") for _ in range(rng.randint(2, 80)))
        found = RunLengthIndex(np.frombuffer(text, np.uint8)).matching_statistics()
        for at in range(len(text)):
            longest = max(
                n for n in range(len(text) - at + 1) if n == 0 or text.count(text[at : at + n]) > 1
                or text.find(text[at : at + n]) != at or text.find(text[at : at + n], at + 1) >= 0
            )
            assert found[at] == longest


def test_copies_group_under_the_last_id(corpus, documents, nothing):
    groups: dict[str, list[int]] = {}
    for i, text in corpus:
        groups.setdefault(text or "", []).append(i)
    found = with_copy_groups(documents).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == {
        i: (max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""])) for i, t in corpus
    }
    assert with_copy_groups(nothing).count() == 0


def test_grace_tables_spill_and_still_merge():
    rng = random.Random(2)
    texts = [b"%d" % rng.randint(0, 300) for _ in range(3000)]
    rows = [(xxhash.xxh128_digest(t), t, i, f"row {i}", 1) for i, t in enumerate(texts)]
    found = {t: rest for _, t, *rest in grace_groups(rows, table_bytes=2_000)}
    last = {t: i for i, t in enumerate(texts)}
    assert found == {t: [last[t], f"row {last[t]}", n] for t, n in Counter(texts).items()}


def test_copies_in_a_table_with_clashing_names(spark):
    rows = [(1, "a", "x", b"1", 5), (2, "a", "y", None, None), (3, None, "z", b"3", 7), (None, "", "w", b"4", 8)]
    table = spark.createDataFrame(rows, "doc_id int, text string, digest string, rest binary, no_text int")
    found = with_copy_groups(table)
    assert found.columns == [*table.columns, "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted((r.digest, r.no_text, r.keep_id, r.kept) for r in found.collect() if r.doc_id) == [
        ("x", 5, 2, False), ("y", None, 2, True), ("z", 7, 3, True)
    ]
    kept = distinct_texts(table)
    assert kept.schema.simpleString() == table.schema.simpleString()
    assert sorted(map(tuple, kept.collect())) == [rows[1], rows[2]]


@pytest.mark.parametrize("radius", [0, 1, 3, 5])
def test_bit_planes_link_what_pairs_do(radius):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(4)]
    values = []
    for _ in range(250):
        value = rng.choice(centres)
        for _ in range(rng.randint(0, 6)):
            value ^= 1 << rng.randrange(64)
        values.append(value)
    group = sorted(rng.randint(0, 2) for _ in values)
    root = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if group[i] == group[j] and (values[i] ^ values[j]).bit_count() <= radius and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = linked(np.array(values, np.uint64), np.array(group), radius, pairs_at_once=100)
    assert found.tolist() == root


def test_near_copies_share_a_component(spark, nothing):
    rng = random.Random(3)
    base = [f"w{rng.randint(0, 10**6)}" for _ in range(3000)]
    near = [*base[:1500], "changed", *base[1501:]]
    rows = [(7, " ".join(base)), (3, " ".join(near).upper()), (5, "something else entirely"), (6, None), (8, " ")]
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {7: 3, 3: 3, 5: 5, 6: 6, 8: 6}
    assert near_duplicate_groups(nothing).count() == 0


def test_benchmark_runs_are_found_whole(spark, corpus, documents, nothing):
    items = [("x", corpus[1][1]), ("y", "dd  é,a"), ("z", None), (None, corpus[9][1]), ("w", "...")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    split = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+").findall
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = split((text or "").lower())
        size = min(6, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[at : at + size]), set()).add(item)
    want = {}
    for i, text in corpus:
        words = split((text or "").lower())
        hit, found = [False] * len(words), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in windows:
                    found |= windows[tuple(words[at : at + size])]
                    hit[at : at + size] = [True] * size
        want[i] = (len(words), sum(hit), sorted(found - {None}))
    result = benchmark_hits(documents, benchmark, window=6, gram=3).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in result} == want
    for row in result:
        assert sum(end - start for start, end in row["hit"]) == row.n_hit
        assert all(a["end"] < b["start"] for a, b in zip(row["hit"], row["hit"][1:]))
    assert benchmark_hits(nothing, benchmark).count() == 0
    assert benchmark_hits(documents, benchmark.where("false")).where("contaminated").count() == 0


@pytest.mark.parametrize("capacity", [8, 64, 2048])
def test_packing_covers_every_token_once(capacity):
    rng = random.Random(capacity)
    for _ in range(60):
        lengths = [rng.randint(1, 2 * capacity) for _ in range(rng.randint(0, 60))]
        least = min(16, capacity // 2)
        sequences = pack(lengths, capacity, least)
        for sequence in sequences:
            used = sum(n for _, _, n in sequence)
            assert used <= capacity and (capacity - used < least or used & (used - 1) == 0)
        places = Counter((doc, at + i) for s in sequences for doc, at, n in s for i in range(n))
        assert places == Counter((doc, i) for doc, n in enumerate(lengths) for i in range(n))


def _direct(name: str, text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_packed_pieces_hold_the_tokenizers_ids(corpus, documents, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces: dict[int, list] = {}
    for row in pack_documents(documents, path, capacity=64).collect():
        pieces.setdefault(row.doc_id, []).append((row.start, row.ids))
    assert {i: sum((ids for _, ids in sorted(p)), []) for i, p in pieces.items()} == {
        i: [*_direct("word_bpe_49k.json", t), 1] for i, t in corpus
    }
    assert pack_documents(nothing, path).count() == 0


def test_many_texts_get_the_tokenizers_ids_and_few_words_are_kept(monkeypatch):
    """Texts of letters, accents, signs and white space in any order, made up for the test."""
    monkeypatch.setattr(tokenizing, "MAX_SHARED_WORDS", 100)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = tokenizing.WordTokenizer(tokenizing.read_definition(path))
    parts = ["a", "Ze", "é", "×", "ÿ", "œ", "Ж", "中", " ", "  ", "\n", " \n", "\n\n", ".", "'s", "12", "”", "\t", "\x00", "{"]
    draw = random.Random(5)
    texts = [None, "", *("".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(3000)), "<|endoftext|> a"]
    for at in range(0, len(texts), 50):
        some = texts[at : at + 50]
        found = [ids.tolist() for ids in tokenizer.encode_all(pa.array(some, pa.string()))]
        assert found == [tokenizer.tokenizer.encode(text or "", add_special_tokens=False).ids for text in some]
        assert len(tokenizer.shared) < 600 and len(tokenizer.others) < 600


def test_token_files_return_what_was_written(spark, scratch_dir, corpus, documents):
    odd = [" lead", "a\n\n\nb", "it's  l'été ", "<|endoftext|> x", "a\x1cb", "a b", "\t\tq\r\n z", "1a2 É!"]
    extra = spark.createDataFrame([(100 + i, t) for i, t in enumerate(odd)], "doc_id bigint, text string")
    rows = documents.select("doc_id", "text").union(extra)
    path = f"{scratch_dir}/tokens"
    write_token_files(rows, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start = 0
    found = {r.doc_id: r for r in read_token_files(spark, path).collect()}
    for i, text in [*corpus, *((100 + i, t) for i, t in enumerate(odd))]:
        ids = [*_direct("byte_bpe_50k.json", text), 2]
        assert (found[i].start, found[i].ids) == (start, ids)
        assert found[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_languages_are_told_apart(spark, nothing):
    rng = random.Random(4)
    parts = {"xx": ["tion", "the", "ing", "and"], "yy": ["ung", "sch", "ein", "und"]}
    rows = [
        (i, " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(30)), lang)
        for i, lang in enumerate(["xx", "yy"] * 40)
    ]
    rows += [(900, None, "xx"), (901, "12 34 !?", None), (902, "", None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    filters = learn_languages(table.where("doc_id < 60"))
    found = {r.doc_id: r for r in predict_languages(table.drop("lang"), filters).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[60:80])
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found.values())
    assert predict_languages(nothing, learn_languages(table.where("false"))).count() == 0

    kept = in_languages(table.withColumnRenamed("doc_id", "score"), filters, ["yy"])
    assert {r.score for r in kept.collect()} >= {i for i, _, lang in rows[60:80] if lang == "yy"}
    assert kept.columns == ["score", "text", "lang"]
    filled = in_languages(table.withColumn("lang", F.lit(None).cast("string")), filters).where("doc_id BETWEEN 60 AND 79")
    assert {r.doc_id: r.lang for r in filled.collect()} == {i: lang for i, _, lang in rows[60:80]}


def test_a_text_is_judged_whatever_stands_beside_it():
    texts = [b"der und die ", b"ok", b"a", None, b"", b"the and of", b"und", b"x" * 50]
    rng = random.Random(3)
    grams = {"de": b"und der die", "en": b"the and of ok"}
    languages = LanguageFilter.of(
        {name: [int.from_bytes(text[i : i + 4], "big") for i in range(len(text) - 3)] for name, text in grams.items()}
    )
    alone = {text: languages.shares([text])[0].tolist() for text in texts}
    for _ in range(20):
        rng.shuffle(texts)
        assert [row.tolist() for row in languages.shares(texts)] == [alone[text] for text in texts]
    assert alone[b"und"][0] > alone[b"und"][1]


def test_more_languages_than_bits_in_a_word():
    words = {f"l{i:03}": b"%c%c%c%c" % tuple(97 + (i * k) % 26 for k in (1, 3, 5, 7)) + b"%03d" % i for i in range(150)}
    languages = LanguageFilter.of(
        {name: [int.from_bytes(word[i : i + 4], "big") for i in range(4)] for name, word in words.items()}
    )
    share = languages.shares(list(words.values()))
    assert [languages.languages[i] for i in share.argmax(axis=1)] == list(words)


def test_toxic_clauses_raise_the_score(spark, nothing):
    # The insults are made-up words.
    rng = random.Random(6)
    words = [f"{a}{b}" for a in ("lor", "mip", "tas", "vek") for b in ("an", "el", "ir", "os", "um")]
    rows, labels = [], []
    for i in range(400):
        text = rng.choices(words, k=40)
        if i % 4 == 0:
            text[5:5] = rng.sample(["grobnik", "snarfel", "blurgat"], 2)
        rows.append((i, " ".join(text) + "."))
        labels.append((i, int(i % 4 == 0)))
    rows.append((999, None))
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    judged = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    grammar = learn_grammar(table, judged.where("doc_id < 300"))
    found = {r.doc_id: r.score for r in score_toxicity(table, grammar).collect()}
    assert all((found[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400))
    assert found[999] == 0
    assert score_toxicity(nothing, learn_grammar(table, judged.where("false"))).count() == 0


def test_threat_verbs_are_learned_from_labels(spark):
    # Made-up threats with a verb that the grammar does not know, which also stands in harmless texts.
    rng = random.Random(7)
    words = [f"{a}{b}" for a in ("lor", "mip", "tas", "vek") for b in ("an", "el", "ir", "os", "um")]
    rows, labels = [], []
    for i in range(400):
        text = [*rng.choices(words, k=30), rng.choice(words), "you"]
        if i % 2:
            text[9:9] = ["we", "will", "murder", "you"] if i % 4 == 1 else ["we", "will", "see", "a", "murder", "of", "crows"]
        rows.append((i, " ".join(text) + "."))
        labels.append((i, int(i % 4 == 1)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    grammar = learn_grammar(table, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    assert "murder" in grammar.threats
    assert grammar.score("Tonight we will murder you.") >= 0.3 > grammar.score("It was a murder in the old town.")


def test_clauses_are_read_in_order():
    # The insult is a made-up word, and all sentences are made up for the test.
    grammar = ClauseGrammar({"grobnik": 0.9})
    kinds = {
        "I will kill you": ["aimed"],
        "ich werde dich töten": ["aimed"],
        "I will not kill you": ["qualified"],
        "you kill time": [],
        "it may hurt if you fall": [],
        "you grobnik are not welcome": ["aimed"],
        "he isn't a grobnik": ["qualified"],
        "not clever but a grobnik": ["plain"],
        "the grobnik said so": ["plain"],
        "he said the grobnik left": ["qualified"],
        "kill the grobnik": ["plain"],
    }
    for text, expected in kinds.items():
        assert [kind for kind, e in grammar.evidence(text).items() if e] == expected, text
    assert grammar.score("I will kill you") >= 0.3


def test_weight_of_threats_is_learned(spark):
    # All sentences are made up for the test.
    rows = [(i, "I will kill you" if i % 2 else "we walk home", i % 2) for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    harmful = learn_grammar(table, table)
    harmless = learn_grammar(table, table.withColumn("toxic", 1 - F.col("toxic")))
    assert harmful.threat > 0.9 > 0.2 > harmless.threat


def test_forest_drops_false_secrets(spark, nothing):
    # Keys and paths are random text made for the test.
    rng = random.Random(8)
    rows = []
    for i in range(200):
        key = "".join(rng.choices("0123456789abcdef", k=40))
        path = "/usr/share/data/file" + str(rng.randint(100, 999)) + "/index.html"
        rows.append((i, f'set token = "{key}" now' if i % 2 else f"see page {path} there"))
    rows += [(900, None), (901, "")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    strings = F.regexp_extract("text", "([0-9a-f]{40}|/usr[^ ]*)", 1)
    labelled = table.where("doc_id < 120").select(
        strings.alias("cand_txt"), F.col("text").alias("line_txt"), (F.col("doc_id") % 2 == 1).alias("is_secret")
    )
    model = learn_secrets(labelled, table)
    found = scan_secrets(table, model).collect()
    assert len(found) == 200
    assert all(r.is_secret == (r.doc_id % 2 == 1) for r in found)
    assert scan_secrets(nothing, model).count() == 0
    unjudged = scan_secrets(table, learn_secrets(labelled.where("false"), nothing)).collect()
    assert len(unjudged) == 200 and {r.is_secret for r in unjudged} == {None}


def test_reviews_teach_which_strings_are_secrets(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    reviewed = labelled_findings(spark.read.parquet(f"{data_root}/sf0.1/secret_finding.parquet"))
    held_out = F.crc32(F.col("cand_txt").cast("binary")) % 4 == 2
    model = learn_secrets(reviewed.where(~held_out), documents)
    lines = reviewed.where(held_out & F.col("line_txt").isNotNull())
    lines = lines.select(F.struct("cand_txt", "is_secret").alias("review"), "line_txt")
    found = scan_secrets(lines, model, "review", "line_txt").select("doc_id.*", "candidate", "probability")
    found = found.selectExpr("cand_txt", "is_secret AS truth", "candidate", "probability >= 0.5 AS said")
    found = found.where("contains(candidate, cand_txt)").collect()
    # About a tenth of the reviews are mistaken, so no judge can do much better.
    assert len(found) > 600
    assert sum(r.truth == r.said for r in found) / len(found) > 0.85


def test_every_secret_of_a_word_is_a_candidate(spark):
    # The keys are made up for the test.
    one, two = "0123456789abcdef" * 2 + "01234567", "fedcba9876543210" * 2 + "76543210"
    texts = [
        f'{{"github_access_token":"{one}","next_page_of_results":"{two}"}}',
        f"user,{one},{two}",
        f"see https://files.example.org/download?access_token={one}&v=1",
        "password=hunter22xyz now",
        "a" * 300_000 + "1",
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = find_candidates(table).orderBy("doc_id", "candidate").collect()
    assert [(r.doc_id, r.word, r.candidate) for r in found] == [
        (0, 0, one), (0, 0, two), (1, 0, one), (1, 0, two), (2, 1, one), (3, 0, "hunter22xyz"), (4, 0, texts[4])
    ]
    assert ["token" in r.near for r in found[:5]] == [True, False, False, False, True]
    assert [r.near[-1:] for r in found[5:]] == [["password"], []]


def test_passwords_and_odd_strings_are_candidates(spark):
    # The passwords are made up for the test.
    texts = {
        "password: Sommer-Garten! now": ["Sommer-Garten!"],
        'the "apiKey": "okafor-Casino&Resort-51!", ok': ["okafor-Casino&Resort-51!"],
        "login with b1ueH0use until Friday": ["b1ueH0use"],
        "postgres://report:dRG8qUNv9ZBH@db.example.com:5432/tv": ["dRG8qUNv9ZBH"],
        "write to someone@mail1.example.com, please": [],
        "Geschwindigkeitsbegrenzung is a long word": [],
    }
    rows = [(i, text) for i, text in enumerate(texts)]
    found = find_candidates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    for i, text in rows:
        assert [r.candidate for r in found if r.doc_id == i] == texts[text]
