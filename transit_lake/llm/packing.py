"""Packing of tokenised documents into training sequences by harmonic classes.

A piece belongs to the class of sequences that hold a fixed number k of such pieces, each a k-th of
the capacity long. Documents are cut into pieces of exactly these lengths, the longest that fits
first, so each class fills its sequences with hardly any padding. Every worker packs the documents it
reads by itself; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_lake.llm.token_ids import word_encoder
from transit_lake.llm.word_hashes import slices

CAPACITY = 4096
COLUMNS = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


# Text tokenised and cut at once.
PACK_BYTES = 1 << 20

# Piece lengths: all of 64 or more that a whole number of times makes up the capacity, then powers of two.
LENGTHS = np.unique([CAPACITY // k for k in range(1, CAPACITY // 64 + 1)] + [1 << n for n in range(6)])


def cut(sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per piece length, the (document, start) of all pieces of that length."""
    full = sizes // CAPACITY
    rows = np.repeat(np.arange(len(sizes)), full)
    parts = [(np.full(len(rows), CAPACITY), rows, (np.arange(len(rows)) - np.repeat(np.cumsum(full) - full, full)) * CAPACITY)]
    starts, rows = full * CAPACITY, np.flatnonzero(sizes % CAPACITY)
    while len(rows):
        lengths = LENGTHS[np.searchsorted(LENGTHS, sizes[rows] - starts[rows], side="right") - 1]
        parts.append((lengths, rows, starts[rows]))
        starts[rows] += lengths
        rows = rows[starts[rows] < sizes[rows]]
    lengths, rows, starts = (np.concatenate(part) for part in zip(*parts, strict=True))
    order = np.argsort(lengths, kind="stable")
    found, at = np.unique(lengths[order], return_index=True)
    for length, own in zip(found.tolist(), np.split(order, at[1:]), strict=True):
        yield length, rows[own], starts[own]


class HarmonicClass:
    """The pieces of one length on one worker; only those of the unfinished sequence are kept."""

    def __init__(self, length: int, first_sequence: int):
        self.length, self.per_sequence, self.next = length, CAPACITY // length, first_sequence
        self.waiting = (pa.array([], pa.int64()), np.zeros((0, 2), np.int64), np.zeros((0, length), np.uint32))

    def add(self, keys: pa.Array, pieces: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        """Take pieces (start, doc_tokens) with their documents' keys and return those whose sequences are complete."""
        keys = pa.concat_arrays([self.waiting[0], keys])
        pieces, ids = np.concatenate([self.waiting[1], pieces]), np.concatenate([self.waiting[2], ids])
        done = len(pieces) // self.per_sequence * self.per_sequence
        self.waiting = (keys[done:], pieces[done:].copy(), ids[done:].copy())
        return self._placed(keys[:done], pieces[:done], ids[:done], self.per_sequence)

    def unfinished(self) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
        """(length, keys, pieces, ids) of the unfinished sequence's pieces, cut on into powers of two."""
        keys, pieces, ids = self.waiting
        start = 0
        for length in (1 << n for n in reversed(range(self.length.bit_length())) if self.length >> n & 1):
            yield length, keys, pieces + [start, 0], ids[:, start : start + length]
            start += length

    def finish(self) -> Iterator[pa.RecordBatch]:
        """Close the last sequence of a power of two: as shorter ones of 1, 2, 4, ... pieces, which need no padding."""
        size = self.per_sequence // 2
        while size:
            if len(self.waiting[0]) >= size:
                yield self._placed(*(x[:size] for x in self.waiting), size)
                self.waiting = tuple(x[size:] for x in self.waiting)
            size //= 2

    def _placed(self, keys: pa.Array, pieces: np.ndarray, ids: np.ndarray, per_sequence: int) -> pa.RecordBatch:
        n, index = len(pieces), np.arange(len(pieces))
        sequences = self.next + index // per_sequence
        self.next += n // per_sequence
        bounds = np.arange(n + 1, dtype=np.int32) * (4 * self.length)
        data = pa.py_buffer(np.ascontiguousarray(ids.astype("<u4")))
        columns = [pieces[:, 0], np.full(n, self.length), pieces[:, 1], sequences, index % per_sequence * self.length]
        names = [c.split()[0] for c in COLUMNS.split(", ")]
        return pa.RecordBatch.from_arrays([keys, *map(pa.array, columns), pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(bounds), data])], names)


def pack_documents(documents: DataFrame, definition: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every piece of every document with its place in a sequence, and its ids as little-endian
    32-bit integers.

    A document's ids end in ``end_id``; a null text counts as empty and gives that id alone. Each
    sequence holds 4096 ids or a few less, or a smaller power of two at the end of a worker's classes. Repeated
    documents are packed each, and so are those without a key; other columns are ignored. Keys are
    integers.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, worker = word_encoder(shared.value), TaskContext.get().partitionId()
        classes: dict[int, HarmonicClass] = {}

        def add(length: int, keys: pa.Array, pieces: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
            if length not in classes:
                classes[length] = HarmonicClass(length, worker << 44 | length << 31)
            ready = classes[length].add(keys, pieces, ids)
            if ready.num_rows:
                yield ready

        for batch in batches:
            for first, stop in slices(batch.column(1), PACK_BYTES):
                ids, bounds = encoder.encode(batch.column(1)[first:stop].to_pylist(), end_id)
                keys, sizes = batch.column(0)[first:stop], np.diff(bounds)
                for length, rows, starts in cut(sizes):
                    own = ids[(bounds[rows] + starts)[:, None] + np.arange(length)]
                    yield from add(length, keys.take(pa.array(rows)), np.column_stack([starts, sizes[rows]]), own)
        for each in [c for length, c in classes.items() if length & (length - 1)]:
            for part in each.unfinished():
                yield from add(*part)
        for length, each in classes.items():
            if not length & (length - 1):
                yield from each.finish()

    return documents.select(F.col(key).cast("long").alias("doc_id"), text).mapInArrow(pack, COLUMNS)
