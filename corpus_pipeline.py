"""From raw documents to packed training sequences, in stages that each write their result.

Toxic documents go first, then all but one of each group of near copies, then documents that
hold benchmark passages; what is left is tokenised and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_lake.llm import decontamination, near_duplicates, queries, toxicity
from transit_lake.sources.storage import new_run_dir
from transit_lake.sources.tables import read_table

# Ids of dropped documents are sent to every worker up to this many (8 MB), else joined by shuffle.
MAX_SENT_IDS = 1_000_000

# Text that a task hands to its Python worker at once. Both hold each batch in full.
BATCH_BYTES = 2 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def without(docs: DataFrame, dropped: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents whose key isn't among ``dropped``; one without a key always stays."""
    dropped = dropped.distinct().checkpoint()
    if dropped.count() <= MAX_SENT_IDS:
        dropped = F.broadcast(dropped)
    return docs.join(dropped, key, "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the classifier chain, fitted on the labelled ones, finds toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest id.

    Rows are told apart by a number of their own, stored with them, so repeated rows of one id and
    copies without an id go too. Of repeated rows without any word one stays as well.
    """
    path = f"{new_run_dir(spark, 'numbered')}/documents"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicates.near_duplicate_groups(rows, "_row").select(F.col("id").alias("_row"), "group_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row", "digest")
    kept = (
        rows.select("_row", "doc_id", F.xxhash64("text").alias("digest"))
        .join(groups, "_row")
        .groupBy("group_id").agg(F.min(order).alias("first"))
        .select("first.*")
        .groupBy("doc_id", "digest", F.when(F.col("unnamed"), F.col("_row")).alias("own")).agg(F.min("_row").alias("_row"))
    )
    return without(rows, rows.select("_row").join(kept, "_row", "left_anti"), "_row").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark passage."""
    leaks = decontamination.benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return without(docs, leaks.select("doc_id"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the remaining documents and pack them into training sequences, with their ids."""
    return queries.packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a source folder and return the packed pieces.

    Every stage's result is written under the session's shared checkpoint folder and read back
    as the next one's input, so a lost executor never repeats an earlier stage.
    """
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    usual = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    try:
        for name, stage in STAGES:
            path = f"{folder}/{name}"
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    finally:
        spark.conf.set(BATCH_SETTING, usual)
    return docs
