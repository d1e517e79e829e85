"""Streams over the bronze history: silver upsert, the live daily summary and alerts.

Bronze loads arrive as Parquet files in load order. By default a micro-batch takes every file
that has arrived: the silver store is rewritten per touched service month, so each batch costs
about the months it touches, and fewer, larger batches are cheaper. A byte budget or a file
count can bound batches instead, so one load may span several batches and one batch may hold
several loads. Every sink is idempotent per micro-batch, so a replay after a
failure leaves the same result, and every rule depends on the load times in the rows, not on
how loads are grouped into batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from transit_lake.functions.parsing import incident_code
from transit_lake.operators import marts
from transit_lake.operators.cleaning import PARSED_TRIPS_SQL, parse_trips
from transit_lake.operators.joins import broadcast_if_bounded
from transit_lake.plans import upsert
from transit_lake.schema import BRONZE_COLUMNS, LOAD_TIME, SILVER_COLUMNS, TRIP_KEY


def bronze_stream(
    spark: SparkSession,
    bronze_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """The bronze history read as a stream of Parquet files, oldest first. A micro-batch takes
    every file that has arrived, or at most ``files_per_batch`` files, or files up to
    ``bytes_per_batch`` bytes (Spark accepts one of the two limits)."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(bronze_dir).select(*BRONZE_COLUMNS)


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --- silver upsert --------------------------------------------------------------------------


def _upsert_batch(store: str, staging_root: str):
    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        upsert.merge_into_store(batch.sparkSession, store, staging_root, batch)

    return upsert_batch


def start_silver_upsert(
    spark: SparkSession,
    bronze_dir: str,
    schema: StructType,
    store: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge each micro-batch of bronze into the month-partitioned silver store."""
    writer = (
        bronze_stream(spark, bronze_dir, schema, files_per_batch, bytes_per_batch)
        .writeStream.foreachBatch(_upsert_batch(store, f"{checkpoint_dir}/_staging"))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _run(writer, available_now)


def read_silver_store(spark: SparkSession, store: str, silver_schema: StructType) -> DataFrame:
    return upsert.read_store(spark, store, silver_schema).select(*SILVER_COLUMNS)


# --- live daily summary ---------------------------------------------------------------------


def _summary_batch(store: str, gold: str, staging_root: str):
    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        schema = parse_trips(batch).select(*SILVER_COLUMNS).schema
        months = upsert.merge_into_store(spark, store, f"{staging_root}/silver", batch)
        touched = upsert.read_store(spark, store, schema).where(F.col(upsert.MONTH_COLUMN).isin(months))
        daily = marts.daily_line_service(touched.select(*SILVER_COLUMNS))
        (
            daily.withColumn(upsert.MONTH_COLUMN, F.coalesce(F.date_format("data", "yyyy-MM"), F.lit("none")))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(upsert.MONTH_COLUMN)
            .parquet(gold)
        )

    return refresh


def start_daily_summary(
    spark: SparkSession,
    bronze_dir: str,
    schema: StructType,
    store: str,
    gold: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """After each micro-batch, merge it into silver and recompute the daily summary of the
    service months it touched, replacing those months of the published summary. A corrected
    re-delivery therefore replaces the trip's earlier contribution."""
    writer = (
        bronze_stream(spark, bronze_dir, schema, files_per_batch, bytes_per_batch)
        .writeStream.foreachBatch(_summary_batch(store, gold, f"{checkpoint_dir}/_staging"))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _run(writer, available_now)


def read_daily_summary(spark: SparkSession, gold: str) -> DataFrame:
    columns = [
        "data", "linha", "sublinha", "qtd_viagens", "qtd_veiculos", "distancia_percorrida",
        "qtd_fechadas", "passageiros_transportados", "faturamento_estimado",
    ]
    return spark.read.parquet(gold).select(*columns)


# --- incident alerts ------------------------------------------------------------------------

ALERT_COLUMNS = ["linha", "window_start", "window_end", "n_incidents"]
DAY_SECONDS = 86400


class AlertState:
    """State of the alert stream, kept as Parquet folders beside the stream's checkpoint.

    Every micro-batch writes its own ``batch=<id>`` folder in each part (overwritten if the
    batch is replayed) and reads only folders of earlier batches, so a replay after a failure
    gives the same state and each alert is emitted once. Trips and counts are stored by the month
    of their window, and months that end before the watermark are never read again.

    * ``tops``   - per load time seen in a batch, its latest departure (a load split over
      several batches has one row per batch);
    * ``trips``  - distinct incident trip keys kept so far, with their day window;
    * ``counts`` - per batch, the new distinct incident trips of each (line, day window);
    * ``alerts`` - the alerts raised by each batch, once per (line, day window).
    """

    def __init__(self, root: str):
        self.root = root

    def part(self, name: str) -> str:
        return f"{self.root}/{name}"

    def earlier(self, spark: SparkSession, name: str, batch_id: int, schema: str) -> DataFrame:
        try:
            df = spark.read.schema(f"{schema}, batch long").parquet(self.part(name))
        except AnalysisException:
            return spark.createDataFrame([], f"{schema}, batch long")
        return df.where(F.col("batch") < batch_id)

    def windows_from(self, spark: SparkSession, name: str, batch_id: int, schema: str, oldest: int | None) -> DataFrame:
        """Rows of earlier batches whose window starts at ``oldest`` (epoch seconds) or later; all if it is None."""
        df = self.earlier(spark, name, batch_id, f"{schema}, month string")
        if oldest is not None:
            start = F.timestamp_seconds(F.lit(oldest))
            df = df.where((F.col("month") >= F.date_format(start, "yyyy-MM")) & (F.col("window_start") >= start))
        return df.drop("month")

    def write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.part(name)}/batch={batch_id}")

    def write_windows(self, df: DataFrame, name: str, batch_id: int) -> None:
        months = df.withColumn("month", F.date_format("window_start", "yyyy-MM"))
        months.write.mode("overwrite").partitionBy("month").parquet(f"{self.part(name)}/batch={batch_id}")


def load_watermarks(tops: DataFrame, lateness_seconds: int) -> DataFrame:
    """Per load time, the earliest departure still accepted: the latest departure over all
    earlier loads minus the lateness, in epoch seconds (NULL for the first load).

    ``tops`` holds (load, top) rows, possibly several per load; they hold one row per load
    per batch, so the window over loads sees a short table whatever the trip volume.
    """
    per_load = tops.groupBy("load").agg(F.max("top").alias("top"))
    earlier = Window.orderBy("load").rowsBetween(Window.unboundedPreceding, -1)
    return per_load.select(
        "load", (F.max(F.unix_seconds("top")).over(earlier) - F.lit(lateness_seconds)).alias("mark")
    )


def _alert_batch(state: AlertState, lateness_seconds: int, min_incidents: int):
    key_schema = "viagem date, linha string, sublinha string, saida_ts timestamp, chegada_ts timestamp, window_start timestamp"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_trips(batch).select(*TRIP_KEY, "ocorrencia", LOAD_TIME).checkpoint()
        ran = F.when(F.col("saida_ts") <= F.col(LOAD_TIME), F.col("saida_ts"))
        batch_tops = parsed.groupBy(F.col(LOAD_TIME).alias("load")).agg(F.max(ran).alias("top"))
        earlier_tops = state.earlier(spark, "tops", batch_id, "load timestamp, top timestamp").select("load", "top")
        marks = (
            load_watermarks(earlier_tops.unionByName(batch_tops), lateness_seconds)
            .join(batch_tops.select("load"), "load", "left_semi")
            .checkpoint()
        )
        incidents = (
            parsed.where(
                incident_code("ocorrencia").isin("VI", "VN")
                & F.col("linha").isNotNull()
                & F.col("saida_ts").isNotNull()
            )
            .join(broadcast_if_bounded(marks.withColumnRenamed("load", LOAD_TIME)), LOAD_TIME)
            .where(F.col("mark").isNull() | (F.unix_seconds("saida_ts") >= F.col("mark")))
        )
        window = F.timestamp_seconds(F.floor(F.unix_seconds("saida_ts") / DAY_SECONDS) * DAY_SECONDS)
        keys = incidents.select(*TRIP_KEY, window.alias("window_start")).distinct()
        lowest = marks.agg(
            F.min("mark").alias("m"), F.count(F.lit(1)).alias("n"), F.count("mark").alias("n_marked")
        ).first()
        marked = lowest["n"] > 0 and lowest["n"] == lowest["n_marked"]
        oldest = lowest["m"] // DAY_SECONDS * DAY_SECONDS if marked else None
        seen = state.windows_from(spark, "trips", batch_id, key_schema, oldest)
        same = reduce(lambda a, b: a & b, [keys[k].eqNullSafe(seen[k]) for k in TRIP_KEY])
        new_keys = keys.join(seen, same, "left_anti").checkpoint()
        state.write_windows(new_keys, "trips", batch_id)
        increments = new_keys.groupBy("linha", "window_start").agg(F.count(F.lit(1)).alias("n_new"))
        state.write_windows(increments, "counts", batch_id)
        before = state.windows_from(spark, "counts", batch_id, "linha string, window_start timestamp, n_new long", oldest)
        totals_before = before.groupBy("linha", "window_start").agg(F.sum("n_new").alias("n_before"))
        crossed = (
            increments.join(totals_before, ["linha", "window_start"], "left")
            .select("linha", "window_start",
                    (F.coalesce("n_before", F.lit(0)) + F.col("n_new")).alias("n_incidents"),
                    F.coalesce("n_before", F.lit(0)).alias("n_before"))
            .where((F.col("n_incidents") >= min_incidents) & (F.col("n_before") < min_incidents))
            .drop("n_before")
        )
        state.write(crossed, "alerts", batch_id)
        state.write(batch_tops, "tops", batch_id)

    return process


def start_incident_alerts(
    spark: SparkSession,
    bronze_dir: str,
    schema: StructType,
    state_dir: str,
    checkpoint_dir: str,
    lateness_days: int = 45,
    min_incidents: int = 3,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Raise an alert once for each line and one-day window of departure (aligned to midnight
    UTC) holding ``min_incidents`` or more distinct incident trips.

    The watermark of a load is the latest departure over all earlier loads (by load time)
    minus ``lateness_days``; incident rows of that load departing before it are dropped as
    late. Departures dated after their own load don't move it. Watermarks come from the load times in the rows, so a micro-batch may hold several
    loads or part of one. Distinct trips are tracked across batches, and only the windows a
    batch touches are re-counted.
    """
    writer = (
        bronze_stream(spark, bronze_dir, schema, files_per_batch, bytes_per_batch)
        .writeStream.foreachBatch(_alert_batch(AlertState(state_dir), lateness_days * DAY_SECONDS, min_incidents))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _run(writer, available_now)


def read_alerts(spark: SparkSession, state_dir: str, min_incidents: int = 3) -> DataFrame:
    """Alerts with their current count of distinct incident trips."""
    state = AlertState(state_dir)
    counts = spark.read.schema("linha string, window_start timestamp, n_new long").parquet(state.part("counts"))
    totals = counts.groupBy("linha", "window_start").agg(
        F.sum("n_new").alias("n_incidents")
    )
    return totals.where(F.col("n_incidents") >= min_incidents).select(
        "linha",
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("window_end"),
        "n_incidents",
    )


# DuckDB SQL over trip_log: the watermark of every load, and the windows with three or more kept incident trips.
INCIDENT_ALERTS_SQL = f"""
WITH parsed AS ({PARSED_TRIPS_SQL}),
loads AS (SELECT ingestion_timestamp AS load, max(saida_ts) FILTER (WHERE saida_ts <= ingestion_timestamp) AS top FROM parsed GROUP BY 1),
marks AS (SELECT load, max(top) OVER (ORDER BY load ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 45 DAY AS mark FROM loads),
kept AS (
  SELECT DISTINCT p.viagem, p.linha, p.sublinha, p.saida_ts, p.chegada_ts
  FROM parsed p JOIN marks m ON p.ingestion_timestamp = m.load
  WHERE upper(trim(p.ocorrencia)) IN ('VI', 'VN') AND p.linha IS NOT NULL AND p.saida_ts IS NOT NULL AND (m.mark IS NULL OR p.saida_ts >= m.mark)
)
SELECT linha, date_trunc('day', saida_ts) AS window_start, date_trunc('day', saida_ts) + INTERVAL 1 DAY AS window_end, count(*) AS n_incidents
FROM kept GROUP BY 1, 2, 3 HAVING count(*) >= 3
"""
