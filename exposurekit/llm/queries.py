"""Jobs over a folder of tables, one per operator. Each returns a compact digest of the full result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exposurekit.llm.byte_dedup import remove_repeated_bytes
from exposurekit.llm.decontamination import benchmark_hits
from exposurekit.llm.exact_dedup import with_copy_groups
from exposurekit.llm.language_id import learn_languages, predict_languages
from exposurekit.llm.ngram_join import similar_texts
from exposurekit.llm.packing import pack_documents
from exposurekit.llm.simhash import near_duplicate_groups
from exposurekit.llm.source_divergence import source_divergence
from exposurekit.llm.substring_dedup import remove_repeated_passages
from exposurekit.llm.token_alignment import align_tokens, count_links
from exposurekit.llm.token_files import read_token_files, write_token_files
from exposurekit.llm.tokenizing import read_definition
from exposurekit.llm.toxicity import learn_grammar, score_toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """The quarter of documents, chosen by their id, that no classifier learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left after removing 20-word runs that an earlier place in the corpus holds."""
    return remove_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of identical texts that each document belongs to, and the one that stays."""
    return with_copy_groups(_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json")).drop("ids")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    documents = _table(spark, folder, "documents")
    languages = learn_languages(documents.where(~held_out(F.col("doc_id"))))
    return predict_languages(documents, languages).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return near_duplicate_groups(_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes left after removing every 200-byte string that occurs more than once."""
    return remove_repeated_bytes(_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files in the shared folder, and read them back."""
    path = f"{spark.sparkContext.getCheckpointDir()}/token-files-{uuid.uuid4().hex}"
    write_token_files(_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, learned from three quarters of the labelled ones."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    grammar = learn_grammar(documents, labels.where(~held_out(F.col("doc_id"))))
    return score_toxicity(documents, grammar).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in word use, and the terms that set each apart."""
    return source_divergence(_table(spark, folder, "documents"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Where a byte-level and a sentencepiece tokenizer cut each document alike, and how usual its token pairs are."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    definition = read_definition(tokenizer_file("byte_bpe_50k.json"))
    aligned = align_tokens(_table(spark, folder, "documents"), definition, model)
    digest = F.when(F.col("n_links") > 0, F.sha2("groups", 256)).otherwise("")
    counted = count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    found = similar_texts(_table(spark, folder, "documents"))
    return found.select("doc_id", F.col("n_ngrams").alias("n_shingles"), "component_id", "n_links")
