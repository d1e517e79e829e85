"""Continuous bronze ingest of landed CSV files.

The landing folder is read as a file stream; each micro-batch holds whole files. The batch is
numbered into lines, mapped to bronze columns by each file's own header and written into one
partition per source file with dynamic partition overwrite. A micro-batch replayed after a
failure rewrites the same partitions, and the stream's checkpoint records processed files, so
each file lands exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transit_lake.operators.landing_checks import checked_bronze_rows
from transit_lake.plans.incremental import SOURCE_COLUMN, VERSION_COLUMN, read_file_partitions, write_file_partitions
from transit_lake.sources.landing import number_lines, text_lines


def landed_file_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 10) -> DataFrame:
    """Lines of '.csv' files arriving in ``landing_dir``, with their file and position."""
    stream = (
        spark.readStream.format("text")
        .option("pathGlobFilter", "*.csv")
        .option("lineSep", "\n")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing_dir)
    )
    return text_lines(stream)


def _load_batch(bronze_path: str):
    def load(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch)
        rows = checked_bronze_rows(lines, F.current_timestamp(), SOURCE_COLUMN)
        write_file_partitions(rows.withColumn(VERSION_COLUMN, F.lit(0).cast("long")), bronze_path)

    return load


def start_bronze_stream(
    spark: SparkSession,
    landing_dir: str,
    bronze_path: str,
    checkpoint_dir: str,
    files_per_batch: int = 10,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting ``landing_dir`` into ``bronze_path``; with ``available_now`` the query
    processes every file present and stops."""
    writer = (
        landed_file_stream(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(_load_batch(bronze_path))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_landing_folder(
    spark: SparkSession, landing_dir: str, bronze_path: str, checkpoint_dir: str, files_per_batch: int = 10
) -> DataFrame:
    """Run the ingest stream over every file present, then return the bronze rows."""
    start_bronze_stream(spark, landing_dir, bronze_path, checkpoint_dir, files_per_batch).awaitTermination()
    return read_file_partitions(spark, bronze_path)
