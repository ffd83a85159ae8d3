"""Pack token sequences for training by best-fit decreasing.

Documents longer than a sequence are first cut into full sequences. The rest, longest first, goes into
the open sequence with the tightest room, which a segment tree over the free capacities finds. Gaps
that are left are filled by cutting the emptiest sequence, and the last one splits into powers of two,
which need no padding. Each task packs its own documents, so nothing is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from exposurekit.llm.batches import record_batch, slices, text_rows
from exposurekit.llm.tokenizing import MAX_WORDS, read_definition, word_tokenizer

#: Tokens packed together; this bounds a task's memory.
BLOCK_TOKENS = 4 << 20

Piece = tuple[int, int, int]
"""Document number, start within it, and length."""


class OpenSequences:
    """Open sequences by free capacity, under a segment tree of the capacities in use."""

    def __init__(self, capacity: int) -> None:
        self.size = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.size)
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _set(self, room: int, used: bool) -> None:
        node = room + self.size
        while node and self.used[node] != used:
            self.used[node] = used
            node //= 2
            used = self.used[2 * node] or self.used[2 * node + 1] if node else used

    def put(self, sequence: int, room: int) -> None:
        if room:
            self.at[room].append(sequence)
            self._set(room, True)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``length``, and its room."""
        node = length + self.size
        while not self.used[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        room = node - self.size
        sequence = self.at[room].pop()
        if not self.at[room]:
            self._set(room, False)
        return sequence, room


def pack(lengths: list[int], capacity: int, least_piece: int = 16) -> list[list[Piece]]:
    """Sequences of pieces that together hold every token of the documents once.

    A sequence is shorter than ``capacity`` by less than ``least_piece``, or its length is a power of two.
    """
    sequences: list[list[Piece]] = []
    rest: list[Piece] = []
    for i, n in enumerate(lengths):
        whole = n - n % capacity
        sequences += [[(i, at, capacity)] for at in range(0, whole, capacity)]
        if n > whole:
            rest.append((i, whole, n - whole))
    rest.sort(key=lambda piece: -piece[2])
    begin, room_of, open_ones = len(sequences), {}, OpenSequences(capacity)
    for piece in rest:
        found = open_ones.take_tightest(piece[2])
        if found is None:
            found = len(sequences), capacity
            sequences.append([])
        sequence, room = found
        sequences[sequence].append(piece)
        room_of[sequence] = room - piece[2]
        open_ones.put(sequence, room - piece[2])
    short = sorted((s for s in range(begin, len(sequences)) if room_of[s] >= least_piece), key=room_of.get)
    low = 0
    while low < len(short) - 1:
        target, donor = short[low], short[-1]
        doc, at, n = sequences[donor].pop()
        moved = min(n, room_of[target])
        sequences[target].append((doc, at + n - moved, moved))
        if n > moved:
            sequences[donor].append((doc, at, n - moved))
        room_of[target] -= moved
        room_of[donor] += moved
        if not sequences[donor]:
            short.pop()
        if room_of[target] < least_piece:
            low += 1
    if low < len(short):
        pieces, sequences[short[low]] = sequences[short[low]], []
        sequences += _powers_of_two(pieces)
    return [s for s in sequences if s]


def _powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Deal pieces into sequences whose lengths are the binary digits of their total."""
    left = sum(n for _, _, n in pieces)
    pieces = pieces[::-1]
    while left:
        room = size = 1 << (left.bit_length() - 1)
        sequence = []
        while room:
            doc, at, n = pieces.pop()
            taken = min(n, room)
            sequence.append((doc, at, taken))
            room -= taken
            if n > taken:
                pieces.append((doc, at + taken, n - taken))
        left -= size
        yield sequence


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    end_id: int = 1,
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    A document is its token ids and then ``end_id``; a null or empty text is that id alone. Returns a row
    per piece: ``doc_id``, ``start`` in the document, ``length``, the piece's ``ids``, their ``ids_crc32`` as
    little-endian 32-bit numbers, ``doc_tokens``, ``sequence_id``, and ``offset`` in the sequence.
    A worker remembers ``max_words`` words; fewer take less memory and more time.
    """
    definition = read_definition(tokenizer_path)
    rows = text_rows(documents, id_col, text_col)

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition, max_words)
        number = TaskContext.get().partitionId() << 36
        ids, tokens, held = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal number
            sequences = pack([len(t) for t in tokens], capacity)
            for at in range(0, len(sequences), 512):
                out: list[tuple] = []
                for sequence in sequences[at : at + 512]:
                    offset = 0
                    for doc, start, n in sequence:
                        out.append((doc, start, n, number, offset, tokens[doc][start : start + n]))
                        offset += n
                    number += 1
                doc, start, length, sequence_id, offsets, parts = zip(*out, strict=True)
                yield record_batch(
                    doc_id=id_array(ids).take(pa.array(doc)),
                    start=pa.array(start, pa.int64()),
                    length=pa.array(length, pa.int64()),
                    ids=pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32()),
                        pa.array(np.concatenate(parts).astype(np.int32)),
                    ),
                    ids_crc32=pa.array([zlib.crc32(p.astype("<u4").tobytes()) for p in parts], pa.int64()),
                    doc_tokens=pa.array([len(tokens[d]) for d in doc], pa.int64()),
                    sequence_id=pa.array(sequence_id, pa.int64()),
                    offset=pa.array(offsets, pa.int64()),
                )

        def id_array(parts: list[pa.Array]) -> pa.Array:
            return pa.concat_arrays(parts)

        for piece in slices(batches, "text", 4 << 20):
            ids.append(piece.column("doc_id"))
            for text in piece.column("text").to_pylist():
                tokens.append(np.append(tokenizer.encode(text), np.uint32(end_id)))
                held += len(tokens[-1])
            if held > BLOCK_TOKENS:
                yield from flush()
                ids, tokens, held = [], [], 0
        if tokens:
            yield from flush()

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        packed,
        f"doc_id {id_type}, start bigint, length bigint, ids array<int>, ids_crc32 bigint, "
        "doc_tokens bigint, sequence_id bigint, offset bigint",
    )
