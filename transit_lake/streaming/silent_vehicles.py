"""A stream that reports vehicles without a trip for a set time, also when they never run again.

Each vehicle's recent departures are kept in Spark's state store. An event-time timer wakes a vehicle
once the watermark has passed its earliest departure by the allowed silence, with or without new
rows; a departure without a successor is then reported, and all that can no longer matter is forgotten.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from transit_lake.functions.parsing import incident_code
from transit_lake.operators.cleaning import PARSED_TRIPS_SQL, parse_trips
from transit_lake.schema import LOAD_TIME
from transit_lake.streaming.trips import bronze_stream

DAY_MS = 86_400_000

# Spark drops rows at the watermark, not only those before it, so it is held back by this much.
MARGIN_MS = 1

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def departures(bronze: DataFrame) -> DataFrame:
    """(veiculo, departed) of the trips that ran: those with a vehicle, a departure time that isn't
    after their load, and no note that the trip was missed."""
    vehicle = F.trim("veiculo")
    ran = (F.col("saida_ts") <= F.col(LOAD_TIME)) & (vehicle != "") & F.coalesce(incident_code("ocorrencia") != "VN", F.lit(True))
    return parse_trips(bronze).where(ran).select(vehicle.alias("veiculo"), F.col("saida_ts").alias("departed"))


def split_departures(known: np.ndarray, watermark: int, silence: int) -> tuple[np.ndarray, np.ndarray]:
    """The departures that began a silence that is over by ``watermark``, and those still to be watched.

    ``known`` is sorted and without repeats; all times are in milliseconds. A departure is settled once
    its silence ends before the watermark, for later loads bring nothing that old.
    """
    settled = known + silence < watermark
    alone = np.append(np.diff(known) > silence, True)
    return known[settled & alone], known[~settled]


def silences(trips: DataFrame, silence_days: int, lateness_days: int) -> DataFrame:
    """(veiculo, last_departure) of a stream of departures, each silence once."""
    silence = silence_days * DAY_MS

    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        watermark = state.getCurrentWatermarkMs() + MARGIN_MS
        known = [np.array(state.get[0] if state.exists else [], np.int64)]
        for batch in batches:
            times = batch["at"].to_numpy(np.int64)
            known.append(times[times >= watermark] if watermark > MARGIN_MS else times)
        silent, watched = split_departures(np.unique(np.concatenate(known)), watermark, silence)
        if len(watched):
            state.update((watched.tolist(),))
            state.setTimeoutTimestamp(int(watched[0]) + silence)
        elif state.exists:
            state.remove()
        if len(silent):
            yield pd.DataFrame({"veiculo": key[0], "at": silent})

    found = (
        trips.withWatermark("departed", f"{lateness_days * DAY_MS + MARGIN_MS} milliseconds")
        .withColumn("at", F.unix_millis("departed"))
        .groupBy("veiculo")
        .applyInPandasWithState(watch, "veiculo string, at long", "times array<long>", "append", GroupStateTimeout.EventTimeTimeout)
    )
    return found.select("veiculo", F.timestamp_millis("at").alias("last_departure"))


def start_silent_vehicles(
    spark: SparkSession,
    bronze_dir: str,
    schema: StructType,
    reports: str,
    checkpoint_dir: str,
    silence_days: int = 7,
    lateness_days: int = 45,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append to ``reports`` each departure that no other of its vehicle followed within ``silence_days``.

    The watermark is the latest departure of earlier micro-batches less ``lateness_days``: older
    departures are dropped as late, and a silence is reported when the watermark has passed it. A load
    should therefore arrive as a whole in one micro-batch. Progress and state are in ``checkpoint_dir``.

    Every micro-batch opens and stores each partition of the state, also those without rows, so a new
    stream gets one partition per core instead of the session's number of shuffle partitions.
    """
    writer = (
        silences(departures(bronze_stream(spark, bronze_dir, schema, files_per_batch)), silence_days, lateness_days)
        .writeStream.format("parquet").outputMode("append").option("path", reports).option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    shuffle_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, shuffle_partitions)


def read_silences(spark: SparkSession, reports: str) -> DataFrame:
    return spark.read.schema("veiculo string, last_departure timestamp").parquet(reports)


# DuckDB SQL over trip_log: every load's watermark, then each kept departure's successor.
SILENT_VEHICLES_SQL = f"""
WITH departures AS (
  SELECT trim(veiculo) AS veiculo, saida_ts, ingestion_timestamp AS load FROM ({PARSED_TRIPS_SQL})
  WHERE saida_ts <= ingestion_timestamp AND trim(veiculo) <> '' AND coalesce(upper(trim(ocorrencia)), '') <> 'VN'
), tops AS (
  SELECT ingestion_timestamp AS load, max(d.top) AS top
  FROM (SELECT DISTINCT ingestion_timestamp FROM trip_log) LEFT JOIN (SELECT load, max(saida_ts) AS top FROM departures GROUP BY 1) d ON load = ingestion_timestamp
  GROUP BY 1
), marks AS (
  SELECT load, max(top) OVER (ORDER BY load ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 45 DAY AS mark FROM tops
), kept AS (
  SELECT DISTINCT veiculo, saida_ts FROM departures JOIN marks USING (load) WHERE mark IS NULL OR saida_ts >= mark
), followed AS (
  SELECT *, lead(saida_ts) OVER (PARTITION BY veiculo ORDER BY saida_ts) AS next FROM kept
)
SELECT veiculo, saida_ts FROM followed
WHERE (next IS NULL OR next > saida_ts + INTERVAL 7 DAY) AND saida_ts + INTERVAL 7 DAY < (SELECT max(top) - INTERVAL 45 DAY FROM tops)
"""
