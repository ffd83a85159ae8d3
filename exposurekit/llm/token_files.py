"""Token ids in compressed byte planes, in document order, with an index over the chunks.

A chunk holds the ids of whole documents. Fixed-size blocks of ids are transposed into byte planes, so
the rarely changing high bytes lie together, and each plane is compressed by itself. Spark writes the
chunks as a Parquet table, whose commit survives lost executors on any shared store. The index columns
(shard, chunk, size, documents) can be read without the planes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exposurekit.llm.batches import record_batch, slices, text_rows
from exposurekit.llm.tokenizing import read_definition, word_tokenizer

#: Ids transposed together.
BLOCK_IDS = 1 << 16
#: A chunk is closed once it holds this many ids.
CHUNK_IDS = 1 << 20


def encode_planes(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of 32-bit ids, block after block, lowest byte first."""
    packer = zstandard.ZstdCompressor(level=3)
    planes = []
    for at in range(0, len(ids), BLOCK_IDS):
        block = ids[at : at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4)
        planes += [packer.compress(np.ascontiguousarray(block[:, i])) for i in range(4)]
    return planes


def decode_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that ``encode_planes`` stored."""
    unpacker = zstandard.ZstdDecompressor()
    raw = [np.frombuffer(unpacker.decompress(p), np.uint8) for p in planes]
    blocks = [np.stack(raw[i : i + 4], axis=1).ravel().view("<u4") for i in range(0, len(raw), 4)]
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 2,
) -> None:
    """Encode every text, append ``end_id``, and write the ids to ``path`` in ascending id order.

    A null or empty text is ``end_id`` alone. Rows without a document id come first; rows that share an id
    lie next to each other.
    """
    definition = read_definition(tokenizer_path)
    rows = text_rows(documents, id_col, text_col)
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        shard, chunk = TaskContext.get().partitionId(), 0
        docs, tokens, held = [], [], 0

        def close() -> pa.RecordBatch:
            ids = pa.concat_arrays(docs)
            return record_batch(
                shard=pa.array([shard], pa.int32()),
                chunk=pa.array([chunk], pa.int32()),
                n_ids=pa.array([held], pa.int64()),
                doc_ids=pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                doc_sizes=pa.array([[len(t) for t in tokens]], pa.list_(pa.int64())),
                planes=pa.array([encode_planes(np.concatenate(tokens))], pa.list_(pa.binary())),
            )

        for piece in slices(batches, "text", 2 << 20):
            docs.append(piece.column("doc_id"))
            for ids in tokenizer.encode_all(piece.column("text")):
                tokens.append(np.append(ids, np.uint32(end_id)))
                held += len(tokens[-1])
            if held >= CHUNK_IDS:
                yield close()
                docs, tokens, held, chunk = [], [], 0, chunk + 1
        if tokens:
            yield close()

    (
        rows.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            chunks,
            f"shard int, chunk int, n_ids bigint, doc_ids array<{id_type}>, doc_sizes array<bigint>, "
            "planes array<binary>",
        )
        .write.option("compression", "none")
        .parquet(path)
    )


def chunk_index(spark: SparkSession, path: str) -> DataFrame:
    """``shard, chunk, n_ids`` and ``first_id``, the number of ids in all chunks before."""
    sizes = spark.read.parquet(path).select("shard", "chunk", "n_ids")
    # One row per shard meets in a single task; chunks are summed within their shard.
    shards = (
        sizes.groupBy("shard")
        .agg(F.sum("n_ids").alias("n"))
        .select("shard", F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    )
    inside = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.withColumn("inner", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)))
        .join(shards, "shard")
        .select("shard", "chunk", "n_ids", (F.col("base") + F.col("inner")).alias("first_id"))
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files: ``doc_id``, ``start`` among all ids, ``n_tokens``, ``ids``, ``ids_crc32``."""
    stored = spark.read.parquet(path)
    id_type = stored.schema["doc_ids"].dataType.elementType.simpleString()
    whole = stored.select("shard", "chunk", "doc_ids", "doc_sizes", "planes").join(
        chunk_index(spark, path).select("shard", "chunk", "first_id"), ["shard", "chunk"]
    )

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ids = decode_planes(row.column("planes")[0].as_py())
                sizes = np.array(row.column("doc_sizes")[0].as_py(), np.int64)
                ends = np.cumsum(sizes)
                bounds = zip((ends - sizes).tolist(), ends.tolist(), strict=True)
                yield record_batch(
                    doc_id=row.column("doc_ids")[0].values,
                    start=row.column("first_id")[0].as_py() + ends - sizes,
                    n_tokens=sizes,
                    ids=pa.ListArray.from_arrays(
                        pa.array(np.append(0, ends), pa.int32()), pa.array(ids.astype(np.int32))
                    ),
                    ids_crc32=pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in bounds], pa.int64()),
                )

    return whole.mapInArrow(
        decoded, f"doc_id {id_type}, start bigint, n_tokens bigint, ids array<int>, ids_crc32 bigint"
    )
