"""Steps of the scheduled bronze -> silver -> gold run, as plain functions.

A run lives in one lake folder. Bronze is an append-only Parquet history; silver and every
gold table are overwritten from scratch on each run, so re-running a stopped run converges to
the same published tables. Namespaces are created before anything is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_lake.config import FARE
from transit_lake.operators import dimensions, marts, quality
from transit_lake.operators.cleaning import silver_trips
from transit_lake.operators.landing_checks import checked_bronze_rows
from transit_lake.schema import BRONZE_COLUMNS, DAILY_KEY
from transit_lake.sources import storage
from transit_lake.sources.landing import read_landed_lines
from transit_lake.sources.tables import divide_shuffles


@dataclass(frozen=True)
class Lake:
    """Folder layout of one lake: bronze history, silver and gold tables."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/trips"

    def table_path(self, namespace: str, table: str) -> str:
        return f"{self.root}/{namespace}/{table}"


SILVER_TABLE = "silver.silver_viagens"
GOLD_DAILY = "gold.gold_viagens"
GOLD_INCIDENTS = "gold.gold_ocorrencias"
GOLD_DAY_TYPES = "gold.gold_tipo_dia"
DIM_DAY_TYPES = "gold.dim_tipo_dia"
DIM_INCIDENTS = "gold.dim_ocorrencia"
QUALITY_TABLE = "gold.quality_report"


def _publish(df: DataFrame, lake: Lake, name: str) -> DataFrame:
    namespace, table = name.split(".")
    return storage.publish_table(df, name, lake.table_path(namespace, table))


def ingest_bronze(lines: DataFrame, lake: Lake, load_ts: Column) -> None:
    """Append the rows of landed trip files to the bronze history, all fields as text. Fails
    before writing when a file's header can't be loaded."""
    storage.append_parquet(checked_bronze_rows(lines, load_ts), lake.bronze)


def publish_silver(spark: SparkSession, bronze: DataFrame, lake: Lake) -> DataFrame:
    """Rebuild the silver trip table from the whole bronze history and overwrite it."""
    storage.ensure_namespaces(spark, lake.root, ["silver"])
    divide_shuffles(spark)
    return _publish(silver_trips(bronze), lake, SILVER_TABLE)


def publish_dimensions(spark: SparkSession, lake: Lake) -> tuple[DataFrame, DataFrame]:
    storage.ensure_namespaces(spark, lake.root, ["gold"])
    day_types = _publish(dimensions.day_type_dimension(spark), lake, DIM_DAY_TYPES)
    reasons = _publish(dimensions.incident_dimension(spark), lake, DIM_INCIDENTS)
    return day_types, reasons


def publish_daily(spark: SparkSession, silver: DataFrame, lake: Lake, fare: float = FARE) -> DataFrame:
    storage.ensure_namespaces(spark, lake.root, ["gold"])
    return _publish(marts.daily_line_service(silver, fare), lake, GOLD_DAILY)


def publish_incidents(spark: SparkSession, silver: DataFrame, lake: Lake) -> DataFrame:
    storage.ensure_namespaces(spark, lake.root, ["gold"])
    return _publish(marts.incident_summary(silver), lake, GOLD_INCIDENTS)


def publish_day_types(spark: SparkSession, silver: DataFrame, lake: Lake, fare: float = FARE) -> DataFrame:
    storage.ensure_namespaces(spark, lake.root, ["gold"])
    return _publish(marts.day_type_demand(silver, fare), lake, GOLD_DAY_TYPES)


def rider_totals(silver: DataFrame, daily: DataFrame, day_types: DataFrame) -> DataFrame:
    """Rider totals of silver and both rider summaries, and whether each equals silver's.

    One aggregation over the three inputs tagged by source, so each is scanned once.
    """
    sources = [
        ("silver", silver, "total_usuarios"),
        ("gold_viagens", daily, "passageiros_transportados"),
        ("gold_tipo_dia", day_types, "passageiros_transportados"),
    ]
    tagged = None
    for name, df, column in sources:
        part = df.select(F.lit(name).alias("_source"), F.col(column).cast("bigint").alias("_riders"))
        tagged = part if tagged is None else tagged.unionByName(part)
    totals = tagged.agg(
        *[F.sum(F.when(F.col("_source") == name, F.col("_riders"))).alias(name) for name, _, _ in sources]
    )
    stacked = totals.select(
        F.col("silver").alias("_silver"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("source"), F.col(name).alias("riders"))
                    for name in ("silver", "gold_viagens", "gold_tipo_dia")
                ]
            )
        ),
    )
    return stacked.select(
        "source", "riders", F.col("riders").eqNullSafe(F.col("_silver")).alias("matches")
    )


def assert_riders_reconcile(report: DataFrame) -> DataFrame:
    """Fail the run when a rider total differs from silver's; returns the report otherwise."""
    failed = report.where(~F.col("matches")).collect()
    if failed:
        raise AssertionError(f"rider totals disagree with silver: {failed}")
    return report


def quality_report(
    bronze: DataFrame, lines: DataFrame, silver: DataFrame, daily: DataFrame, fare: float = FARE
) -> DataFrame:
    """Every quality check over bronze, landing, silver and gold in one report; the checks of
    one table share a single aggregation."""
    parts = [
        ("bronze", quality.run_checks(bronze, [quality.not_empty(), quality.not_null("linha")])),
        ("landing", quality.check_required_columns(lines)),
        (
            "silver",
            quality.run_checks(silver, [quality.date_range("viagem"), quality.non_negative("total_usuarios")]),
        ),
        ("gold", quality.check_revenue(daily, fare=fare)),
        ("gold", quality.check_unique_key(daily, DAILY_KEY)),
    ]
    report = None
    for layer, part in parts:
        part = part.select(F.lit(layer).alias("layer"), "check", "violations", "passed")
        report = part if report is None else report.unionByName(part)
    return report


def read_bronze_history(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Bronze as the union of its folders (the existing history and new batches)."""
    return spark.read.parquet(*paths).select(*BRONZE_COLUMNS)


def publish_layers(
    spark: SparkSession, lake: Lake, bronze: DataFrame, lines: DataFrame | None = None, fare: float = FARE
) -> dict[str, DataFrame]:
    """Everything after bronze: silver, both code lists, the three summaries, the rider
    reconciliation (fails the run on a mismatch) and the quality report (never fails it).

    Silver is written once and the summaries read it back, so the trip history is parsed and
    deduplicated a single time per run.
    """
    storage.ensure_namespaces(spark, lake.root)
    silver = publish_silver(spark, bronze, lake)
    day_types, reasons = publish_dimensions(spark, lake)
    daily = publish_daily(spark, silver, lake, fare)
    incidents = publish_incidents(spark, silver, lake)
    demand = publish_day_types(spark, silver, lake, fare)
    totals = assert_riders_reconcile(rider_totals(silver, daily, demand).cache())
    published = {
        SILVER_TABLE: silver,
        DIM_DAY_TYPES: day_types,
        DIM_INCIDENTS: reasons,
        GOLD_DAILY: daily,
        GOLD_INCIDENTS: incidents,
        GOLD_DAY_TYPES: demand,
        "rider_totals": totals,
    }
    if lines is not None:
        report = quality_report(bronze, lines, silver, daily, fare)
        published[QUALITY_TABLE] = _publish(report, lake, QUALITY_TABLE)
    return published


def append_batch(batch: DataFrame, lake: Lake) -> None:
    """The bronze step of a run: append a batch of bronze rows to the run's history folder."""
    storage.append_parquet(batch.select(*BRONZE_COLUMNS), lake.bronze)


def run_summary(published: dict[str, DataFrame]) -> DataFrame:
    """One row per published table with its row count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        for name, df in published.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def refresh_from_folder(spark: SparkSession, csv_folder: str, lake: Lake, load_ts: Column) -> dict[str, DataFrame]:
    """One run over a folder of trip CSV files: load every '.csv' file into bronze, rebuild silver
    and publish the summaries.

    The files are numbered into lines once, then kept with the run. Running it again on the same
    folder appends the files to bronze again and publishes the same tables.
    """
    lines = read_landed_lines(spark, csv_folder).checkpoint()
    ingest_bronze(lines, lake, load_ts)
    return publish_layers(spark, lake, storage.read_bronze(spark, lake.bronze), lines)
