"""Exact deduplication of whole texts by Grace hashing.

Copies first collapse inside each input partition, so a text that a third of all rows share crosses
the network once per partition. The distinct texts are then dealt out by digest, and each task groups
its share in a hash table that compares complete texts. Texts that no longer fit go to spill files,
split by further digest digits, and each file is grouped in turn.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposurekit.llm.batches import record_batch, slices

#: Text bytes that one hash table holds.
TABLE_BYTES = 24 << 20
_FAN_OUT = 16
_ENTRY_BYTES = 200

#: Digest and bytes of a text, the id and the other columns of its last row, and its number of rows.
Row = tuple[bytes, bytes, object, object, int]


def _merge(entry: list, last, rest, size: int) -> None:
    """Add rows of the same text to ``entry``: digest, last id, its other columns, number of rows."""
    if entry[1] is None or (last is not None and last > entry[1]):
        entry[1], entry[2] = last, rest
    entry[3] += size


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[Row]:
    for piece in slices(batches, "text", 2 << 20):
        yield from zip(*(c.to_pylist() for c in piece.columns), strict=True)


def grace_groups(rows: Iterable[Row], table_bytes: int = TABLE_BYTES, depth: int = 0) -> Iterator[Row]:
    """Merge rows of equal texts, in bounded memory.

    A Python dict serves as the open-addressing table: it probes by hash and compares whole texts.
    """
    table: dict[bytes, list] = {}
    spills: list = []
    room = table_bytes
    for digest, text, last, rest, size in rows:
        entry = table.get(text)
        if entry is not None:
            _merge(entry, last, rest, size)
        elif room > 0:
            table[text] = [digest, last, rest, size]
            room -= len(text) + _ENTRY_BYTES
        else:
            spills = spills or [tempfile.TemporaryFile() for _ in range(_FAN_OUT)]
            digit = digest[depth // 2 % len(digest)] >> (4 * (depth % 2)) & 15
            pickle.dump((digest, text, last, rest, size), spills[digit])
    for text, (digest, last, rest, size) in table.items():
        yield digest, text, last, rest, size
    table.clear()
    for spill in spills:
        spill.seek(0)
        with spill:
            yield from grace_groups(_reread(spill), table_bytes, depth + 1)


def _reread(spill) -> Iterator[Row]:
    while True:
        try:
            yield pickle.load(spill)
        except EOFError:
            return


def _local_groups(rows: Iterable[Row]) -> Iterator[Row]:
    """Collapse copies that lie near each other, one small table at a time."""
    table: dict[bytes, list] = {}
    held = 0
    for digest, text, last, rest, size in rows:
        entry = table.get(text)
        if entry is None:
            table[text] = [digest, last, rest, size]
            held += len(text) + _ENTRY_BYTES
        else:
            _merge(entry, last, rest, size)
        if held > TABLE_BYTES // 4:
            yield from ((e[0], text, *e[1:]) for text, e in table.items())
            table.clear()
            held = 0
    yield from ((e[0], text, *e[1:]) for text, e in table.items())


def _grouped(merge, with_text: bool):
    """Merge the rows of one task with ``merge`` and return them, without their texts unless asked for."""

    def merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None

        def noted() -> Iterator[pa.RecordBatch]:
            nonlocal schema
            for batch in batches:
                schema = batch.schema
                yield batch

        def batch_of(held: list[Row]) -> pa.RecordBatch:
            columns = dict(zip(schema.names, zip(*held, strict=True), strict=True))
            if not with_text:
                del columns["text"]
            return record_batch(**{name: pa.array(c, schema.field(name).type) for name, c in columns.items()})

        held, size = [], 0
        for row in merge(_rows(noted())):
            held.append(row)
            size += len(row[1]) if with_text else 0
            if len(held) == 10_000 or size > 4 << 20:
                yield batch_of(held)
                held, size = [], 0
        if held:
            yield batch_of(held)

    return merged


def _text_of(documents: DataFrame, text_col: str) -> Column:
    return F.coalesce(documents[text_col].cast("string"), F.lit(""))


def _groups(documents: DataFrame, id_col: str, text_col: str, rest: Column, with_text: bool) -> DataFrame:
    """One row per distinct text: its ``digest``, the ``last`` id with the ``rest`` of its row, and the ``size``."""
    text = _text_of(documents, text_col)
    rows = documents.select(
        F.unhex(F.sha2(text, 256)).alias("digest"),
        text.cast("binary").alias("text"),
        documents[id_col].alias("last"),
        rest.alias("rest"),
        F.lit(1).cast("bigint").alias("size"),
    )
    kinds = {f.name: f"{f.name} {f.dataType.simpleString()}" for f in rows.schema}
    local = rows.mapInArrow(_grouped(_local_groups, True), ", ".join(kinds.values()))
    if not with_text:
        del kinds["text"]
    return local.repartition("digest").mapInArrow(_grouped(grace_groups, with_text), ", ".join(kinds.values()))


def with_copy_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` with the group of each text: ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when identical; a null text counts as empty. The row with the largest id stays.
    Rows equal in both id and text cannot be told apart, so they stay or go together; a group whose ids
    are all null stays whole. Columns that already have one of the new names are replaced.
    """
    groups = _groups(documents, id_col, text_col, F.lit(None).cast("boolean"), with_text=False)
    own = [c for c in documents.columns if c not in ("keep_id", "group_size", "kept", "text_sha256")]
    # As one struct, the table's own columns cannot clash with the new ones.
    keyed = documents.select(
        F.struct(*(documents[c] for c in own)).alias("own"),
        documents[id_col].alias("id"),
        F.unhex(F.sha2(_text_of(documents, text_col), 256)).alias("digest"),
    )
    return keyed.join(groups, "digest").select(
        *(F.col("own").getField(c).alias(c) for c in own),
        F.col("last").alias("keep_id"),
        F.col("size").alias("group_size"),
        F.coalesce(F.col("id") == F.col("last"), F.col("last").isNull()).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def distinct_texts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``documents`` for each distinct text, whole and with its own columns: the one with the largest id.

    A null text counts as empty. Of rows without an id, or with the same one, any single row stays. Every
    text crosses the network at most once.
    """
    others = [c for c in documents.columns if c not in (id_col, text_col)]
    rest = F.struct(
        documents[text_col].isNull().alias("no_text"), *(documents[c].alias(f"c{i}") for i, c in enumerate(others))
    )
    groups = _groups(documents, id_col, text_col, rest, with_text=True)
    own = {c: F.col("rest").getField(f"c{i}") for i, c in enumerate(others)}
    own[id_col] = F.col("last")
    own[text_col] = F.when(~F.col("rest").getField("no_text"), F.col("text").cast("string"))
    return groups.select(*(own[c].alias(c) for c in documents.columns))
