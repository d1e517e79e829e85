"""Token ids of a corpus as files of compressed blocks, in document order.

Each row of a file is one block: the ids of some documents in a row, compressed with its own
checksum (see :mod:`transit_lake.llm.range_coder`), with the documents' keys and lengths beside
it. Blocks are written and read by Spark, so they live on any file system it knows, and a lost
task leaves nothing behind. A document is never split over blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transit_lake.llm.range_coder import decode_block, encode_block
from transit_lake.llm.token_ids import word_encoder
from transit_lake.llm.word_hashes import slices

# A block is closed once it holds this many ids.
BLOCK_IDS = 1 << 20

BLOCKS = "part int, part_start long, n_ids long, keys array<long>, sizes array<long>, block binary"


def write_token_files(documents: DataFrame, definition: str, end_id: int, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of every document, each followed by ``end_id``, in ascending order of the key.

    A null text counts as empty. Documents without a key come first; those with equal keys stand
    side by side in any order. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(shared.value), TaskContext.get().partitionId()
        start, waiting, keys, sizes = 0, [], [], []

        def block() -> pa.RecordBatch:
            ids = np.concatenate(waiting)
            values = [[part], [start], [len(ids)], [pa.concat_arrays(keys).to_pylist()], [np.concatenate(sizes)]]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            columns = [pa.array(v, t) for v, t in zip(values, types, strict=True)]
            columns.append(pa.array([encode_block(ids, len(encoder.ends_word))], pa.binary()))
            return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in BLOCKS.split(", ")])

        for batch in batches:
            for first, stop in slices(batch.column(1)):
                ids, bounds = encoder.encode(batch.column(1)[first:stop].to_pylist(), end_id)
                waiting.append(ids)
                keys.append(batch.column(0)[first:stop])
                sizes.append(np.diff(bounds))
                if sum(map(len, waiting)) >= BLOCK_IDS:
                    yield block()
                    start, waiting, keys, sizes = start + sum(map(len, waiting)), [], [], []
        if waiting:
            yield block()

    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(encode, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the files.

    ``start`` counts the ids of all documents before it, and ``ids`` are little-endian unsigned
    32-bit integers. A damaged block raises an error.
    """
    blocks = spark.read.parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, _, keys, sizes, block = (column[row] for column in batch.columns)
                ids, sizes = decode_block(block.as_py()), sizes.values.to_numpy()
                ends = np.cumsum(sizes)
                bounds = pa.py_buffer(np.concatenate(([0], ends * 4)).astype(np.int32))
                texts = pa.Array.from_buffers(pa.binary(), len(sizes), [None, bounds, pa.py_buffer(ids.astype("<u4"))])
                columns = [pa.array(np.full(len(sizes), part.as_py(), np.int32)), keys.values, pa.array(ends - sizes + start.as_py()), pa.array(sizes), texts]
                yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "place", "n_tokens", "ids"])

    # One row per written part: the running total is over as many rows as there were tasks.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before = parts.select("part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    documents = blocks.mapInArrow(decode, "part int, doc_id long, place long, n_tokens long, ids binary")
    return documents.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids")
