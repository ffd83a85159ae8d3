"""Customer suggestions for advertisers whose number is unknown, by likeness of names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposurekit.functions import trim_spaces


def name_words(*texts: str) -> Column:
    """Sorted set of the lower-cased runs of letters and digits in the texts."""
    found = F.regexp_extract_all(F.concat_ws(" ", *texts), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(found, F.lower)))


def _rare_words(sets: DataFrame, frequency: DataFrame, min_score: float) -> DataFrame:
    """The rarest words of each set, so many that two sets alike enough must share one of them."""
    ranked = (
        sets.select("words", F.explode("words").alias("word"))
        .join(frequency, "word", "left")
        .groupBy("words")
        .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("sets", F.lit(0)).alias("sets"), "word"))).alias("ranked"))
    )
    needed = F.ceil(F.size("words") * min_score - 1e-9).cast("int")
    return ranked.select("words", F.explode(F.slice("ranked", 1, F.size("words") - needed + 1)).alias("r")).select(
        "words", "r.word"
    )


def advertiser_match_suggestions(unresolved: DataFrame, ad_customer: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The customer number most like each unresolved advertiser, or how many share the best score.

    Likeness is the share of common words among all words of both names. Names are compared only when
    they share a rare word, which every pair with at least ``min_score`` does.
    """
    if not 0 < min_score <= 1:
        raise ValueError(f"min_score must be over 0 and at most 1, got {min_score}")
    advertisers = unresolved.select(
        "ad_key", "advtsr_id", "advtsr_xtrn_id", "advtsr_nm", name_words("advtsr_nm").alias("words")
    )
    customers = (
        ad_customer.where(F.col("cust_nbr").isNotNull())
        .select(trim_spaces("cust_nbr").alias("number"), name_words("cust_nm", "cust_nbr").alias("words"))
        .distinct()
    )
    known = customers.select("words").distinct()
    frequency = known.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("sets"))
    ours = _rare_words(advertisers.select("words").distinct(), frequency, min_score)
    theirs = _rare_words(known, frequency, min_score).withColumnRenamed("words", "known_words")
    shared = F.size(F.array_intersect("words", "known_words"))
    alike = (
        ours.join(theirs, "word")
        .select("words", "known_words")
        .distinct()
        .withColumn("score", shared / F.size(F.array_union("words", "known_words")))
        .where(F.col("score") >= min_score)
    )
    best = (
        alike.join(customers.withColumnRenamed("words", "known_words"), "known_words")
        .groupBy("words", "number")
        .agg(F.max("score").alias("score"))
        .groupBy("words", "score")
        .agg(F.count(F.lit(1)).alias("candidates"), F.min("number").alias("number"))
        .groupBy("words")
        .agg(F.max(F.struct("score", "candidates", "number")).alias("best"))
    )
    return advertisers.join(best, "words", "left").select(
        "ad_key",
        "advtsr_id",
        "advtsr_xtrn_id",
        "advtsr_nm",
        F.col("best.score").alias("score"),
        F.coalesce("best.candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("best.candidates") == 1, F.col("best.number")).alias("cust_nbr"),
    )
