"""Shuffles of a trip history are divided by its size, not into the session's fixed few partitions."""

import pytest
from pyspark.sql import functions as F

from transit_lake.operators.cleaning import silver_trips
from transit_lake.plans import pipeline
from transit_lake.schema import BRONZE_COLUMNS
from transit_lake.sources import tables

TRIPS = 20_000


@pytest.fixture
def session(spark):
    own = spark.newSession()
    own.conf.unset(tables.PARTITIONS_SETTING)
    own.conf.set("spark.sql.shuffle.partitions", 2)
    own.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    own.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "8k")
    return own


def _silver(session, folder):
    values = {"viagem": F.lit("10/01/2024"), "linha": F.col("id").cast("string"), "ingestion_timestamp": F.timestamp_seconds(F.lit(0))}
    columns = [values.get(c, F.lit(None).cast("string")).alias(c) for c in BRONZE_COLUMNS]
    session.range(TRIPS).select(*columns).write.parquet(f"{folder}/trip_log.parquet")
    return silver_trips(tables.read_trip_log(session, str(folder)))


def test_no_task_sorts_a_fixed_share_of_the_history(session, tmp_path):
    per_task = [r["count"] for r in _silver(session, tmp_path).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == TRIPS
    assert max(per_task) < TRIPS / 4


def test_a_number_set_on_the_session_stays(session, tmp_path):
    session.conf.set(tables.PARTITIONS_SETTING, 3)
    assert _silver(session, tmp_path).count() == TRIPS
    assert session.conf.get(tables.PARTITIONS_SETTING) == "3"


def test_publishing_silver_divides_its_shuffles(session, tmp_path):
    values = {c: F.lit(None).cast("string") for c in BRONZE_COLUMNS} | {"ingestion_timestamp": F.timestamp_seconds(F.lit(0))}
    bronze = session.range(5).select(*[value.alias(c) for c, value in values.items()])
    pipeline.publish_silver(session, bronze, pipeline.Lake(str(tmp_path / "lake")))
    assert session.conf.get(tables.PARTITIONS_SETTING) == str(tables.TRIP_PARTITIONS)


def test_a_task_reads_a_small_part_of_the_history(session, tmp_path, monkeypatch):
    session.conf.unset(tables.SPLIT_SETTING)
    columns = [(F.timestamp_seconds("id") if c == "ingestion_timestamp" else F.sha2(F.col("id").cast("string"), 256)).alias(c) for c in BRONZE_COLUMNS]
    session.range(TRIPS).coalesce(1).select(*columns).write.parquet(f"{tmp_path}/trip_log.parquet")
    monkeypatch.setattr(tables, "TRIP_SPLIT_BYTES", 64 * 1024)
    assert tables.read_trip_log(session, str(tmp_path)).rdd.getNumPartitions() > 10
    session.conf.set(tables.SPLIT_SETTING, "128m")
    assert tables.read_trip_log(session, str(tmp_path)).rdd.getNumPartitions() <= 10
