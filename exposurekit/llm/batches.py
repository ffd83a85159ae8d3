"""Helpers that walk Arrow batches inside a task in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_rows(documents, id_col: str, text_col: str):
    """The id and text columns alone, under fixed names, so other columns cannot clash."""
    return documents.select(
        documents[id_col].alias("doc_id"), documents[text_col].cast("string").alias("text")
    )


def text_bytes(piece: pa.RecordBatch) -> list[bytes | None]:
    """The UTF-8 bytes of each text."""
    return piece.column("text").cast(pa.binary()).to_pylist()


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds at most ``max_bytes`` per piece, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(total, total[begin] + max_bytes, "right")) - 1
            end = min(max(end, begin + 1), batch.num_rows)
            yield batch.slice(begin, end - begin)
            begin = end
    # A worker lives on after its task; what Arrow holds for later batches would add up with the next stage.
    pa.default_memory_pool().release_unused()


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """All rows in one batch. Offsets of 64 bits keep columns over 2 GiB in one piece."""
    wide = {pa.binary(): pa.large_binary(), pa.string(): pa.large_string()}
    table = pa.Table.from_batches(batches)
    table = table.cast(pa.schema([field.with_type(wide.get(field.type, field.type)) for field in table.schema]))
    (whole,) = table.combine_chunks().to_batches()
    return whole


def whole_groups(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int, min_bytes: int = 256 << 20
) -> Iterator[pa.RecordBatch]:
    """Join batches sorted by ``key`` into pieces that split no group.

    A piece ends with the first group that brings it to ``min_rows`` or ``min_bytes``.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < min_rows and sum(b.nbytes for b in held) < min_bytes:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if last == 0 and len(held) > 1 and held[-2].column(key)[-1].as_py() == keys[0]:
            continue
        held[-1] = batch.slice(0, last)
        if whole := [b for b in held if b.num_rows]:
            yield _joined(whole)
        held = [batch.slice(last)]
    if held:
        yield _joined(held)


def record_batch(**columns) -> pa.RecordBatch:
    """A batch from named arrays or lists."""
    arrays = [c if isinstance(c, (pa.Array, pa.ChunkedArray)) else pa.array(c) for c in columns.values()]
    return pa.RecordBatch.from_arrays(arrays, names=list(columns))
