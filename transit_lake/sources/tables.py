"""Input tables of a source folder: one Parquet dataset per table, ``<folder>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transit_lake.schema import BRONZE_COLUMNS


# Partitions that shuffles of a trip history start with. Spark joins them up to its advisory size.
TRIP_PARTITIONS = 2000
PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Bytes of a trip history that one task reads. Its repetitive texts take 20 to 30 times as much memory as in Parquet.
TRIP_SPLIT_BYTES = 16 * 1024 * 1024
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def divide_shuffles(spark: SparkSession) -> None:
    """Let the session read files in small splits and start its shuffles with many partitions, unless it
    sets these itself.

    A task holds the rows of its split in memory to deal them out. Adaptive execution only joins partitions
    and can't divide those that a window or a grouping needs whole. With a fixed few, each task's share would
    grow with the history.
    """
    for setting, value in ((PARTITIONS_SETTING, TRIP_PARTITIONS), (SPLIT_SETTING, TRIP_SPLIT_BYTES)):
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)


def read_trip_log(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze trip history of a source folder, in bronze column order."""
    divide_shuffles(spark)
    return read_table(spark, folder, "trip_log").select(*BRONZE_COLUMNS)


def read_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every physical line of the landed trip files."""
    return read_table(spark, folder, "landed_lines").select("file_name", "line_no", "line")


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_files").select(
        "path", "file_name", "size_bytes", "modified_at"
    )


def read_catalog_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_responses").select(
        "response_id", "requested_at", "dataset", "body"
    )
