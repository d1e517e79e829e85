"""Incremental, restart-safe bronze loads.

A load takes the landed CSV files changed since a watermark, writes each file's rows into its
own partition of the bronze folder (source file and modification time) with dynamic partition
overwrite, and then records that version of the file in a ledger with the load time. A restarted
load skips versions in the ledger; one written but not yet recorded is written again into the same
partition, which replaces rather than duplicates it. So every version of a file lands exactly once
however far a stopped run got, and a file that changes later adds its new rows to the history.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType
from pyspark.errors import AnalysisException

from transit_lake.operators.joins import broadcast_if_bounded
from transit_lake.operators.landing_checks import checked_bronze_rows
from transit_lake.schema import BRONZE_COLUMNS, TRIP_FIELDS
from transit_lake.sources.landing import is_csv_name

SOURCE_COLUMN = "source_file"

# Modification time of the loaded version, in microseconds since 1970; 0 when it isn't known.
VERSION_COLUMN = "source_version"

LEDGER_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("modified_at", TimestampType(), True),
        StructField("loaded_at", TimestampType(), True),
    ]
)

BRONZE_FILE_SCHEMA = StructType(
    [StructField(f, StringType(), True) for f in TRIP_FIELDS]
    + [
        StructField("ingestion_timestamp", TimestampType(), True),
        StructField(SOURCE_COLUMN, StringType(), True),
        StructField(VERSION_COLUMN, LongType(), True),
    ]
)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Files already loaded, or an empty ledger when none has been written yet."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], LEDGER_SCHEMA)


def changed_files(files: DataFrame, watermark: _dt.datetime) -> DataFrame:
    """Listed '.csv' files modified after the watermark, each with its latest modification time."""
    return (
        files.where(is_csv_name("file_name") & (F.col("modified_at") > F.lit(watermark)))
        .groupBy("file_name")
        .agg(F.max("modified_at").alias("modified_at"))
    )


def write_file_partitions(rows: DataFrame, bronze_path: str) -> None:
    """Write rows partitioned by source file and version, replacing only the partitions being
    written. Rows are gathered by partition first, so each gets few files."""
    (
        rows.hint("rebalance", SOURCE_COLUMN, VERSION_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SOURCE_COLUMN, VERSION_COLUMN)
        .parquet(bronze_path)
    )


def load_changed_files(
    spark: SparkSession,
    lines: DataFrame,
    files: DataFrame,
    bronze_path: str,
    ledger_path: str,
    watermark: _dt.datetime,
    load_ts: Column,
    stop_after_write: bool = False,
) -> DataFrame:
    """Append landed files changed since ``watermark`` to bronze, each version once; returns the
    ledger rows of this load. Fails before writing when a file's header can't be loaded. ``stop_after_write`` ends the load before the ledger is
    written, as an interrupted run would."""
    pending = changed_files(files, watermark).join(
        read_ledger(spark, ledger_path), ["file_name", "modified_at"], "left_anti"
    )
    pending = pending.checkpoint()
    todo = lines.join(broadcast_if_bounded(pending), "file_name", "left_semi")
    versions = pending.select(F.col("file_name").alias(SOURCE_COLUMN), F.unix_micros("modified_at").alias(VERSION_COLUMN))
    rows = checked_bronze_rows(todo, load_ts, source_column=SOURCE_COLUMN)
    write_file_partitions(rows.join(broadcast_if_bounded(versions), SOURCE_COLUMN), bronze_path)
    if stop_after_write:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    loaded = pending.select("file_name", "modified_at", load_ts.alias("loaded_at"))
    loaded.write.mode("append").parquet(ledger_path)
    return loaded


def read_file_partitions(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Bronze rows written by file loads, with their source file."""
    return spark.read.schema(BRONZE_FILE_SCHEMA).parquet(bronze_path).select(*BRONZE_COLUMNS, SOURCE_COLUMN)
