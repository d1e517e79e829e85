"""Training-data jobs over a source folder, one function (spark, folder) each.

Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_lake.llm import (
    decontamination,
    embedding_links,
    hard_negatives,
    licenses,
    near_duplicates,
    packing,
    page_text,
    personal_data,
    sharding,
    source_divergence,
    token_counts,
    token_files,
    toxicity,
)
from transit_lake.llm.token_ids import read_definition
from transit_lake.sources.storage import new_run_dir
from transit_lake.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKED_END_ID = 2
STORED_END_ID = 1


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its bytes, its tokens and whether it is over 1024 tokens."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), read_definition(None, BYTE_TOKENIZER))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the probability of each toxicity category and whether it is toxic."""
    return toxicity.document_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Every document's pieces with their place in the training sequences and a checksum of their ids."""
    pieces = packing.pack_documents(documents, read_definition(None, WORD_TOKENIZER), PACKED_END_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 ids, one row per piece."""
    return packed_pieces(read_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in documents, with how much of the item each one holds."""
    return decontamination.benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents by shard, none holding more than 64 MB of text, and list what each one holds."""
    path = new_run_dir(spark, "shards")
    stored = sharding.write_shards(read_table(spark, folder, "documents"), "doc_id", F.octet_length("text"), path)
    return stored.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "shard")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids to compressed files, and list per document what the files hold."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), read_definition(None, WORD_TOKENIZER), STORED_END_ID, path)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences and licence notices in documents."""
    return licenses.license_matches(read_table(spark, folder, "documents"), licenses.known_licenses(spark))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_pages(read_table(spark, folder, "pages"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's number of near copies of the same label, and its group of them."""
    return embedding_links.embedding_links(read_table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector, for each of its five nearest positives.

    Labels as given would make negatives of other labels too easy to tell apart, so every seventh
    vector takes the next label.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(read_table(spark, folder, "embeddings").withColumn("label", moved), F.col("vec_id") % 100 == 0)


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the words that set each one apart."""
    return source_divergence.source_divergence(read_table(spark, folder, "documents"))


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a checksum of the known forms, and all spans."""
    found = personal_data.personal_data(read_table(spark, folder, "documents"))
    kinds = F.transform("known", lambda span: span["kind"])
    counts = [
        (F.size("known") - F.size(F.array_remove(kinds, at))).cast("long").alias(f"n_{kind}") for at, kind in enumerate(personal_data.KINDS)
    ]
    return found.select(
        "doc_id", *counts, F.sha2(personal_data.as_text("known"), 256).alias("base_sha256"), personal_data.as_text("spans").alias("spans")
    )
