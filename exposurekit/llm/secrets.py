"""Scan texts for secrets: patterns propose candidates, a random forest drops the false ones.

The forest learns from reviewed findings. It sees a candidate's length and characters, how much of it
known words cover, how usual its letter pairs are, whether it looks like a path or an assigned value, and
the words before it. Known words and usual pairs are counted over the whole corpus. Everything runs as
DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a candidate looks like: at least 8 characters without a space, quote, bracket or separator. An
#: ampersand ends it where the next parameter of an address starts; equals signs may pad its end.
CANDIDATE = r"""(?:(?!&\w{1,40}=)[^\s"'`,;:=(){}<>\[\]@|]){8,}(?:={1,2}(?![^\s"'`,;]))?"""
#: What stands before an assigned value.
ASSIGNED = r"""[=:][\s"'`(\[{<$]*$"""
#: A host name, which is no candidate after an at sign.
HOST = r"^[A-Za-z0-9-]+([.][A-Za-z0-9-]+)+\W*$"
#: Characters before a candidate in which its neighbouring words stand.
CONTEXT = 80
#: Letter pairs that no known word holds count as this rare (natural logarithm of their share).
RARE = -8.0

FEATURES = (
    "length runs variety digits hex capitals symbols slashes dots assigned common usual"
).split()


@dataclass(frozen=True)
class SecretModel:
    """What the corpus and the reviews taught: ``lexicon`` has ``piece, known, usual``."""

    lexicon: DataFrame
    forest: PipelineModel | None


def _share(text: Column, pattern: str) -> Column:
    """Share of the characters of ``text`` that are part of a match."""
    return 1 - F.length(F.regexp_replace(text, pattern, "")) / F.length(text)


def _pairs(text: Column) -> Column:
    letters = F.split(text, "")
    count = F.length(text) - 1
    firsts, seconds = F.slice(letters, 1, count), F.slice(letters, 2, count)
    return F.zip_with(firsts, seconds, lambda a, b: F.concat(a, b))


def find_candidates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per candidate: ``doc_id``, ``word`` (its place among the words), ``candidate, assigned, near``.

    A match of ``CANDIDATE`` is one if it mixes letters with digits, or is the value in ``name = value`` or
    ``name: value``; from 16 characters on, digits alone or capitals inside also do. A word can have several.
    ``near`` lists the words shortly before it.
    Hosts of mail addresses are left out. Null and empty texts have none. Repeated rows each yield their candidates.
    """
    text = documents[text_col].cast("string")
    words = documents.select(documents[id_col].alias("doc_id"), F.split(text, r"\s+").alias("words"))

    def before(i: Column) -> Column:
        return F.slice("words", F.greatest(i - 7, F.lit(1)), F.least(i, F.lit(8)))

    def may_hold_one(w: Column, i: Column) -> Column:
        value = (i > 0) & F.get("words", F.greatest(i - 1, F.lit(0))).rlike(ASSIGNED)
        return (F.length(w) >= 8) & ((F.length(w) >= 16) | w.rlike("[0-9=:]") | value)

    near = words.select(
        "doc_id",
        F.explode(
            F.filter(
                F.transform(
                    "words",
                    lambda w, i: F.when(
                        may_hold_one(w, i),
                        F.struct(i.cast("bigint").alias("word"), w.alias("text"), before(i).alias("before")),
                    ),
                ),
                lambda found: found.isNotNull(),
            )
        ).alias("found"),
    ).select("doc_id", "found.*")
    matches = near.select(
        "doc_id",
        "word",
        F.right(F.concat_ws(" ", "before"), F.lit(CONTEXT)).alias("before"),
        F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("matches"),
        F.split("text", CANDIDATE).alias("gaps"),
    )
    # The context of a word's later matches starts at the match before them.
    previous = F.when(F.col("place") == 0, F.concat("before", F.lit(" "))).otherwise(
        F.get("matches", F.greatest(F.col("place") - 1, F.lit(0)))
    )
    context = F.right(F.concat(previous, F.get("gaps", F.col("place"))), F.lit(CONTEXT))
    found = matches.select("*", F.posexplode("matches").alias("place", "candidate")).select(
        "doc_id",
        "word",
        "candidate",
        (context.endswith("@") & F.col("candidate").rlike(HOST)).alias("host"),
        # In an address, two slashes follow the colon.
        (context.rlike(ASSIGNED) & ~F.col("candidate").startswith("//")).cast("double").alias("assigned"),
        F.regexp_extract_all(F.lower(context), F.lit(r"\p{L}+"), F.lit(0)).alias("near"),
    )
    c = F.col("candidate")
    mixed = c.rlike("[0-9]") & c.rlike(r"\p{L}") | (F.length(c) >= 16) & c.rlike("[0-9]|[a-z][A-Z].*[a-z][A-Z]")
    likely = mixed | (F.col("assigned") == 1)
    return found.where(likely & ~F.col("host")).drop("host")


def _words_or_none(words: str) -> Column:
    return F.when(F.size(words) > 0, F.col(words)).otherwise(F.array(F.lit("")))


def learn_lexicon(documents: DataFrame, text_col: str = "text", min_count: int = 5) -> DataFrame:
    """Words of three letters or more that stand ``min_count`` times in the corpus, and their letter pairs.

    Returns ``piece``, ``known`` (the length of a word, else NULL) and ``usual`` (for a pair, the logarithm of
    how often its second letter follows the first).
    """
    words = documents.select(F.explode(F.split(F.lower(documents[text_col].cast("string")), r"\s+")).alias("piece"))
    words = words.where(F.col("piece").rlike(r"^\p{L}{3,}$")).groupBy("piece").agg(F.count("*").alias("n"))
    words = words.where(F.col("n") >= min_count).checkpoint()
    pairs = words.select(F.explode(_pairs(F.col("piece"))).alias("piece"), "n")
    pairs = pairs.groupBy("piece").agg(F.sum("n").alias("n"))
    firsts = pairs.groupBy(F.left("piece", F.lit(1)).alias("first")).agg(F.sum("n").alias("all"))
    usual = pairs.join(firsts, F.left("piece", F.lit(1)) == F.col("first")).select(
        "piece", F.lit(None).cast("int").alias("known"), F.log(F.col("n") / F.col("all")).alias("usual")
    )
    known = words.select("piece", F.length("piece").alias("known"), F.lit(None).cast("double").alias("usual"))
    return known.unionByName(usual).checkpoint()


def _with_features(candidates: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``candidates`` with the columns of ``FEATURES``; they are written out first, as both sides read them."""
    candidates = candidates.checkpoint()
    c = F.col("candidate")
    parts = F.regexp_extract_all(c, F.lit(r"\p{Lu}?\p{Ll}{2,}|\p{Lu}{3,}"), F.lit(0))
    pieces = candidates.select("candidate").distinct().select(
        "candidate", F.explode(F.concat(F.transform(parts, F.lower), _pairs(F.lower(c)))).alias("piece")
    )
    judged = (
        pieces.join(lexicon, "piece", "left")
        .groupBy("candidate")
        .agg(
            F.sum("known").alias("known"),
            F.avg(F.when(F.length("piece") == 2, F.coalesce("usual", F.lit(RARE)))).alias("usual"),
        )
    )
    return candidates.join(judged, "candidate", "left").select(
        *candidates.columns,
        F.length(c).cast("double").alias("length"),
        F.length(F.regexp_replace(c, "[A-Z]+|[a-z]+|[0-9]+|[^A-Za-z0-9]+", "x")).cast("double").alias("runs"),
        (F.size(F.array_distinct(F.split(c, ""))) / F.length(c)).alias("variety"),
        _share(c, "[0-9]").alias("digits"),
        _share(c, "[0-9A-Fa-f]").alias("hex"),
        _share(c, r"\p{Lu}").alias("capitals"),
        _share(c, r"[^\p{L}0-9]").alias("symbols"),
        _share(c, "/").alias("slashes"),
        _share(c, "[.]").alias("dots"),
        (F.coalesce("known", F.lit(0)) / F.length(c)).alias("common"),
        F.coalesce("usual", F.lit(RARE)).alias("usual"),
    )


def learn_secrets(
    findings: DataFrame, documents: DataFrame, text_col: str = "text", max_findings: int = 50_000, max_words: int = 200
) -> SecretModel:
    """Fit the forest on reviewed findings, with word counts over all ``documents``.

    ``findings`` has ``cand_txt`` (the string), ``line_txt`` (its line, or NULL) and ``is_secret``. At most
    ``max_findings`` are used, taken by hash. The forest knows the ``max_words`` most frequent neighbouring
    words. Findings of a single class give a forest that always answers with it; without findings there is none.
    """
    label = F.col("is_secret").cast("double").alias("label")
    sample = (
        findings.where("cand_txt IS NOT NULL AND is_secret IS NOT NULL")
        .select("cand_txt", F.coalesce("line_txt", "cand_txt").alias("text"), label)
        .orderBy(F.xxhash64("cand_txt", "text"), "cand_txt", "text", "label")
        .limit(max_findings)
        .select(F.struct("cand_txt", "label").alias("finding"), "text")
    )
    # The line is read like any text, so the forest learns from what a scan would see.
    seen = find_candidates(sample, "finding").select("doc_id.*", "candidate", "assigned", "near")
    same = F.contains("candidate", "cand_txt") | F.contains("cand_txt", "candidate")
    lexicon = learn_lexicon(documents, text_col)
    learned = _with_features(seen.where(same), lexicon)
    if learned.isEmpty():
        return SecretModel(lexicon, None)
    # A context without words counts as one word, as a vocabulary can't be empty.
    learned = learned.withColumn("near", _words_or_none("near"))
    stages = [
        CountVectorizer(inputCol="near", outputCol="words", vocabSize=max_words, binary=True),
        VectorAssembler(inputCols=[*FEATURES, "words"], outputCol="features"),
        RandomForestClassifier(
            numTrees=60, maxDepth=9, minInstancesPerNode=5, featureSubsetStrategy="onethird", seed=7
        ),
    ]
    return SecretModel(lexicon, Pipeline(stages=stages).fit(learned))


def scan_secrets(
    documents: DataFrame,
    model: SecretModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.25,
) -> DataFrame:
    """Every candidate with the forest's ``probability`` and whether it ``is_secret``.

    Returns ``doc_id, word, candidate, probability, is_secret``. By default, missing a secret counts as much
    as three false alarms, hence the threshold of 1 in 4. A model without a forest gives NULL for both.
    """
    judged, chance = find_candidates(documents, id_col, text_col), F.lit(None).cast("double")
    if model.forest:
        judged = _with_features(judged, model.lexicon).withColumn("near", _words_or_none("near"))
        judged, chance = model.forest.transform(judged), F.element_at(vector_to_array("probability"), -1)
    return judged.select(
        "doc_id", "word", "candidate", chance.alias("probability"), (chance >= threshold).alias("is_secret")
    )
