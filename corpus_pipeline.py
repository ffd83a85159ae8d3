"""Clean a corpus for training: language, exact copies, near copies, benchmark passages, then packing.

Every stage takes the documents its predecessor kept and returns those it keeps, with the same columns;
the last returns the packed sequences. Results are written as Parquet between stages, so a lost
executor costs at most one stage.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposurekit.llm.decontamination import benchmark_hits
from exposurekit.llm.exact_dedup import distinct_texts
from exposurekit.llm.language_id import in_languages, learn_languages
from exposurekit.llm.packing import pack_documents
from exposurekit.llm.queries import tokenizer_file
from exposurekit.llm.simhash import near_duplicate_groups


def _with_keys(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a unique key per row, as ids can be missing or occur twice, and the key's name.

    They are written to the shared folder, so that every read sees the same keys.
    """
    path = f"{spark.sparkContext.getCheckpointDir()}/keyed-{uuid.uuid4().hex}"
    key = f"row_{uuid.uuid4().hex}"
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), key


def _without(keyed: DataFrame, key: str, rejected: DataFrame) -> DataFrame:
    """Rows of ``keyed`` whose key is not among the ids of ``rejected``, without their keys."""
    return keyed.join(rejected.select(F.col("doc_id").alias(key)), key, "left_anti").drop(key)


def identify_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str, wanted: Collection[str] | None = None
) -> DataFrame:
    """Keep documents in a ``wanted`` language, by default in any, and fill in the language where it is missing.

    Null texts and those without a letter go. A corpus without any language label keeps all other documents.
    """
    return in_languages(docs, learn_languages(docs), wanted)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of identical texts, also where ids are missing or equal."""
    return distinct_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each SimHash group; rows without an id come last."""
    keyed, key = _with_keys(spark, docs)
    groups = near_duplicate_groups(keyed, id_col=key).select(F.col("doc_id").alias(key), "component_id")
    members = keyed.select(key, "doc_id").join(groups, key)
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", key)
    first = members.groupBy("component_id").agg(F.min(order)[key].alias("first"))
    others = members.join(first, "component_id").where(F.col(key) != F.col("first"))
    return _without(keyed, key, others.select(F.col(key).alias("doc_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    keyed, key = _with_keys(spark, docs)
    return _without(keyed, key, benchmark_hits(keyed, benchmark, id_col=key).where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences, with a small word store, as workers keep memory of earlier stages."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), max_words=150_000)


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents in ``sf_dir``; each result is written to the shared folder."""
    base = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
