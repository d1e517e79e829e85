"""Whole runs: restart-safe incremental loads, upserts equal to rebuilds, repeatable refreshes."""

import datetime as dt

from pyspark.sql import functions as F

from comparison import assert_same_rows
from transit_lake.operators.cleaning import silver_trips
from transit_lake.plans import incremental, jobs, pipeline, upsert
from transit_lake.plans.pipeline import Lake
from transit_lake.schema import BRONZE_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA
from transit_lake.sources import storage, tables
from transit_lake.sources.landing import bronze_rows

WATERMARK = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)


def test_incremental_load_survives_a_stop(spark, sf001):
    lines = tables.read_landed_lines(spark, sf001)
    files = tables.read_landed_files(spark, sf001)
    t = storage.load_time(1738368000)
    clean = storage.new_run_dir(spark, "test-clean")
    incremental.load_changed_files(spark, lines, files, f"{clean}/b", f"{clean}/l", WATERMARK, t)
    expected = incremental.read_file_partitions(spark, f"{clean}/b").collect()

    stopped = storage.new_run_dir(spark, "test-stopped")
    incremental.load_changed_files(spark, lines, files, f"{stopped}/b", f"{stopped}/l", WATERMARK, t,
                                   stop_after_write=True)
    incremental.load_changed_files(spark, lines, files, f"{stopped}/b", f"{stopped}/l", WATERMARK, t)
    incremental.load_changed_files(spark, lines, files, f"{stopped}/b", f"{stopped}/l", WATERMARK, t)
    assert_same_rows(incremental.read_file_partitions(spark, f"{stopped}/b").collect(), expected)

    selected = {r.file_name for r in incremental.changed_files(files, WATERMARK).collect()}
    assert {r.source_file for r in expected} <= selected
    all_rows = bronze_rows(lines.where(F.col("file_name").isin(list(selected))), t, "source_file")
    assert len(expected) == all_rows.count()


def test_merge_equals_rebuild(spark, sf001):
    history = tables.read_trip_log(spark, sf001)
    batch = bronze_rows(tables.read_landed_lines(spark, sf001), storage.load_time(1738368000))
    merged = jobs.silver_merge_upsert(spark, sf001)
    rebuilt = silver_trips(history.unionByName(batch.select(*BRONZE_COLUMNS)))
    assert_same_rows(merged.collect(), rebuilt.collect())


def test_merge_of_an_older_batch_keeps_newer_rows(spark, sf001):
    history = tables.read_trip_log(spark, sf001)
    first_load = history.agg(F.min("ingestion_timestamp")).first()[0]
    older = history.where(F.col("ingestion_timestamp") == F.lit(first_load))
    run = storage.new_run_dir(spark, "test-merge-old")
    upsert.write_store(silver_trips(history), f"{run}/s")
    upsert.merge_into_store(spark, f"{run}/s", f"{run}/stage", older)
    got = upsert.read_store(spark, f"{run}/s", SILVER_SCHEMA).select(*SILVER_COLUMNS)
    assert_same_rows(got.collect(), silver_trips(history).collect())


def test_refresh_twice_changes_no_gold(spark, sf001):
    lake = Lake(storage.new_run_dir(spark, "test-refresh"))
    lines = tables.read_landed_lines(spark, sf001)
    history = tables.table_path(sf001, "trip_log")
    batch = bronze_rows(lines, storage.load_time(1738368000))
    pipeline.append_batch(batch, lake)
    first = pipeline.publish_layers(spark, lake, pipeline.read_bronze_history(spark, [history, lake.bronze]), lines)
    first_gold = {name: first[name].collect() for name in (pipeline.GOLD_DAILY, pipeline.GOLD_DAY_TYPES)}
    bronze_rows_before = spark.read.parquet(lake.bronze).count()
    pipeline.append_batch(batch, lake)
    assert spark.read.parquet(lake.bronze).count() == 2 * bronze_rows_before
    second = pipeline.publish_layers(spark, lake, pipeline.read_bronze_history(spark, [history, lake.bronze]), lines)
    for name, rows in first_gold.items():
        assert_same_rows(second[name].collect(), rows)
    assert second["rider_totals"].where("NOT matches").count() == 0
    assert spark.table(pipeline.QUALITY_TABLE).count() >= 6
