"""Merging new trips into silver by trip key without rewriting all of silver.

Silver is kept as a Parquet store partitioned by service month. A merge parses the new batch and
rewrites only the months it touches: their stored rows and the batch rows are resolved by the silver survivor rule, staged to the
shared folder, and swapped in with dynamic partition overwrite. Rows of other months are
never read or written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.errors import AnalysisException

from transit_lake.operators.cleaning import keep_survivors, parse_trips
from transit_lake.schema import SILVER_COLUMNS
from transit_lake.sources import storage

MONTH_COLUMN = "service_month"

# Marks a staged merge whose months are all in the store.
SWAPPED = "_SWAPPED"


def service_month() -> F.Column:
    """Partition value of a trip: 'yyyy-MM' of its service date, 'none' without a date."""
    return F.coalesce(F.date_format("viagem", "yyyy-MM"), F.lit("none"))


def _store_schema(silver_schema: StructType) -> StructType:
    return StructType(list(silver_schema.fields) + [StructField(MONTH_COLUMN, StringType(), True)])


def write_store(silver: DataFrame, path: str) -> None:
    """Write a whole silver table as a month-partitioned store."""
    (
        silver.select(*SILVER_COLUMNS, service_month().alias(MONTH_COLUMN))
        .hint("rebalance", MONTH_COLUMN)
        .write.mode("overwrite")
        .partitionBy(MONTH_COLUMN)
        .parquet(path)
    )


def read_store(spark: SparkSession, path: str, silver_schema: StructType) -> DataFrame:
    """The silver rows of a store (empty when the store has not been written yet)."""
    try:
        stored = spark.read.schema(_store_schema(silver_schema)).parquet(path)
    except AnalysisException:
        stored = spark.createDataFrame([], _store_schema(silver_schema))
    return stored


def merge_trips(existing: DataFrame, batch_parsed: DataFrame) -> DataFrame:
    """Silver after merging a parsed batch: stored and new rows of a trip key compete under the
    silver survivor rule. Equals rebuilding silver from the old history plus the batch."""
    return keep_survivors(existing.select(*SILVER_COLUMNS).unionByName(batch_parsed.select(*SILVER_COLUMNS)))


def _swap_in(spark: SparkSession, staged: str, store_path: str, schema: StructType) -> None:
    """Replace the store's months by the staged ones; doing it again changes nothing."""
    (
        spark.read.schema(schema).parquet(staged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH_COLUMN)
        .parquet(store_path)
    )
    storage.write_marker(spark, f"{staged}/{SWAPPED}")


def finish_stopped_merges(spark: SparkSession, store_path: str, staging_root: str, schema: StructType) -> None:
    """Swap in every merge that was staged completely but may not have reached the store."""
    for staged in storage.sub_folders(spark, staging_root):
        if storage.exists(spark, f"{staged}/_SUCCESS") and not storage.exists(spark, f"{staged}/{SWAPPED}"):
            _swap_in(spark, staged, store_path, schema)


def merge_into_store(
    spark: SparkSession, store_path: str, staging_root: str, batch_bronze: DataFrame
) -> list[str]:
    """Upsert a bronze batch into a month-partitioned silver store; returns the months it
    rewrote (a short list: one value per service month in the batch).

    The batch is read twice, first for its service dates alone, which costs less than storing its typed
    rows. The touched months are read once and shuffled once. The merged months are staged first, so a
    run that dies while the store's folders are being replaced loses nothing: the next merge with
    the same ``staging_root`` completes it before it reads the store.
    """
    batch = parse_trips(batch_bronze).withColumn(MONTH_COLUMN, service_month())
    months = [r[0] for r in batch.select(MONTH_COLUMN).distinct().collect()]
    silver_schema = batch.select(*SILVER_COLUMNS).schema
    schema = _store_schema(silver_schema)
    finish_stopped_merges(spark, store_path, staging_root, schema)
    stored = read_store(spark, store_path, silver_schema).where(F.col(MONTH_COLUMN).isin(months))
    staged = f"{staging_root}/merge-{uuid.uuid4().hex[:12]}"
    (
        merge_trips(stored, batch)
        .withColumn(MONTH_COLUMN, service_month())
        .hint("rebalance", MONTH_COLUMN)
        .write.partitionBy(MONTH_COLUMN)
        .parquet(staged)
    )
    _swap_in(spark, staged, store_path, schema)
    storage.remove_folder(spark, staged)
    return months
