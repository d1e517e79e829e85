"""One entry point per published query: ``job(spark, source_folder) -> DataFrame``.

Each job reads the input tables of a source folder (``<folder>/<table>.parquet``), runs the
operators, performs the publishing steps the query calls for, and returns the result lazily.
Jobs that publish tables write them under a fresh run folder in the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_lake.config import FARE
from transit_lake.operators import (
    analytics,
    approx,
    catalog,
    dimensions,
    fleet,
    history,
    landing_checks,
    marts,
    models,
    quality,
    table_diff,
    timeseries,
    timetable,
    vehicles,
)
from transit_lake.operators.cleaning import compact_history, keep_survivors, keep_survivors_of_two, parse_trips
from transit_lake.operators.cleaning import silver_trips as build_silver
from transit_lake.plans import incremental, pipeline, upsert
from transit_lake.plans.pipeline import Lake
from transit_lake.schema import DAILY_KEY, LOAD_TIME, SILVER_COLUMNS, SILVER_SCHEMA
from transit_lake.sources import storage, tables

# Fixed load time of batches loaded by the ingest jobs: 2025-02-01 00:00:00 UTC.
DEFAULT_LOAD_EPOCH = 1738368000


def _lake(spark: SparkSession, label: str) -> Lake:
    return Lake(storage.new_run_dir(spark, label))


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return build_silver(tables.read_trip_log(spark, folder))


# --- bronze, silver and the three summaries -------------------------------------------------


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Append the landed trip files to a bronze Parquet history and return the appended rows."""
    lake = _lake(spark, "bronze_ingest")
    storage.ensure_namespaces(spark, lake.root, ["bronze"])
    lines = tables.read_landed_lines(spark, folder)
    pipeline.ingest_bronze(lines, lake, storage.load_time(DEFAULT_LOAD_EPOCH))
    return storage.read_bronze(spark, lake.bronze)


def bronze_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Write the bronze history anew with one row per distinct raw row; the old history stays as it is."""
    path = _lake(spark, "bronze_compaction").bronze
    compact_history(tables.read_trip_log(spark, folder)).write.parquet(path)
    return storage.read_parquet(spark, path)


def silver_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and publish the typed, deduplicated trip table from the whole bronze history."""
    lake = _lake(spark, "silver_trips")
    return pipeline.publish_silver(spark, tables.read_trip_log(spark, folder), lake)


def daily_line_service(spark: SparkSession, folder: str) -> DataFrame:
    lake = _lake(spark, "daily_line_service")
    return pipeline.publish_daily(spark, _silver(spark, folder), lake)


def incident_summary(spark: SparkSession, folder: str) -> DataFrame:
    lake = _lake(spark, "incident_summary")
    return pipeline.publish_incidents(spark, _silver(spark, folder), lake)


def day_type_demand(spark: SparkSession, folder: str) -> DataFrame:
    lake = _lake(spark, "day_type_demand")
    return pipeline.publish_day_types(spark, _silver(spark, folder), lake)


# --- labelled summaries ------------------------------------------------------


def label_incidents(spark: SparkSession, folder: str) -> DataFrame:
    incidents = marts.incident_summary(_silver(spark, folder))
    return dimensions.label_incidents(incidents, dimensions.incident_dimension(spark))


def label_day_types(spark: SparkSession, folder: str) -> DataFrame:
    demand = marts.day_type_demand(_silver(spark, folder))
    return dimensions.label_day_types(demand, dimensions.day_type_dimension(spark))


# --- quality checks -------------------------------------------------------------------------


def check_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_empty(tables.read_trip_log(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(tables.read_trip_log(spark, folder), "linha")


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_required_columns(tables.read_landed_lines(spark, folder))


def check_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_date_range(_silver(spark, folder), "viagem")


def check_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_non_negative(_silver(spark, folder), "total_usuarios")


def check_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_revenue(marts.daily_line_service(_silver(spark, folder)), fare=FARE)


def check_unique_key(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique_key(marts.daily_line_service(_silver(spark, folder)), DAILY_KEY)


def quality_report_all(spark: SparkSession, folder: str) -> DataFrame:
    """Run every check after a run and write the report as a table; failures do not stop it."""
    lake = _lake(spark, "quality_report_all")
    bronze = tables.read_trip_log(spark, folder)
    silver = pipeline.publish_silver(spark, bronze, lake)
    daily = pipeline.publish_daily(spark, silver, lake)
    report = pipeline.quality_report(bronze, tables.read_landed_lines(spark, folder), silver, daily)
    storage.ensure_namespaces(spark, lake.root, ["gold"])
    return storage.publish_table(report, pipeline.QUALITY_TABLE, lake.table_path("gold", "quality_report"))


def rider_totals_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Rider totals of silver and both rider summaries; fails when any disagrees."""
    lake = _lake(spark, "rider_totals_reconcile")
    silver = pipeline.publish_silver(spark, tables.read_trip_log(spark, folder), lake)
    daily = pipeline.publish_daily(spark, silver, lake)
    day_types = pipeline.publish_day_types(spark, silver, lake)
    report = pipeline.rider_totals(silver, daily, day_types)
    return pipeline.assert_riders_reconcile(report.cache())


def published_table_sql_read(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the daily summary, then read it back by catalog name with SQL."""
    lake = _lake(spark, "published_table_sql_read")
    pipeline.publish_daily(spark, _silver(spark, folder), lake)
    return spark.sql(f"SELECT * FROM {pipeline.GOLD_DAILY}")


# --- summaries of silver --------------------------------------------------------------------


def _over_silver(operator):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return operator(_silver(spark, folder))

    job.__name__ = operator.__name__
    job.__doc__ = operator.__doc__
    return job


peak_hour_profile = _over_silver(analytics.peak_hour_profile)
closed_trip_share = _over_silver(analytics.closed_trip_share)
closing_lag_by_month = _over_silver(analytics.closing_lag_by_month)
riders_per_km_by_line = _over_silver(analytics.riders_per_km_by_line)
weekday_demand = _over_silver(analytics.weekday_demand)
operator_summary = _over_silver(analytics.operator_summary)
ridership_cube = _over_silver(analytics.ridership_cube)
weekday_pivot_by_line = _over_silver(analytics.weekday_pivot_by_line)
line_monthly_ridership = _over_silver(analytics.line_monthly_ridership)
top_lines_by_month = _over_silver(analytics.top_lines_by_month)
daily_network_totals = _over_silver(analytics.daily_network_totals)
incident_rate_by_line = _over_silver(analytics.incident_rate_by_line)
trips_after_midnight = _over_silver(analytics.trips_after_midnight)
turnstile_consistency = _over_silver(analytics.turnstile_consistency)
trip_duration_stats = _over_silver(analytics.trip_duration_stats)
headway_by_line_hour = _over_silver(analytics.headway_by_line_hour)
line_dimension = _over_silver(analytics.line_dimension)
day_type_conflicts = _over_silver(analytics.day_type_conflicts)

line_service_gaps = _over_silver(timeseries.line_service_gaps)
cumulative_riders_by_line = _over_silver(timeseries.cumulative_riders_by_line)
moving_average_riders_7d = _over_silver(timeseries.moving_average_riders_7d)
day_over_day_change = _over_silver(timeseries.day_over_day_change)
ridership_anomaly_days = _over_silver(timeseries.ridership_anomaly_days)

vehicle_line_switches = _over_silver(vehicles.vehicle_line_switches)
vehicle_daily_utilisation = _over_silver(vehicles.vehicle_daily_utilisation)
mechanical_failures_by_vehicle = _over_silver(vehicles.mechanical_failures_by_vehicle)
vehicle_duty_blocks = _over_silver(vehicles.vehicle_duty_blocks)
line_vehicle_components = _over_silver(vehicles.line_vehicle_components)


def line_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    return timetable.line_punctuality(_silver(spark, folder), tables.read_table(spark, folder, "timetable"))


def timetable_fulfilment(spark: SparkSession, folder: str) -> DataFrame:
    return timetable.timetable_fulfilment(_silver(spark, folder), tables.read_table(spark, folder, "timetable"))


# --- fleet ----------------------------------------------------------------------------------


def peak_vehicle_requirement(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.peak_vehicle_requirement(_silver(spark, folder))


def fleet_daily_availability(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.fleet_daily_availability(_silver(spark, folder), tables.read_table(spark, folder, "fleet_register"))


def trip_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every version of each trip as a table, from which silver can be read as of any load."""
    lake = _lake(spark, "trip_version_history")
    storage.ensure_namespaces(spark, lake.root, ["silver"])
    versions = history.trip_version_history(tables.read_trip_log(spark, folder))
    return storage.publish_table(versions, "silver.trip_versions", lake.table_path("silver", "trip_versions"))


def fleet_register_audit(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.fleet_register_audit(_silver(spark, folder), tables.read_table(spark, folder, "fleet_register"))


def service_recovery_time(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.service_recovery_time(_silver(spark, folder))


def vehicle_trip_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.vehicle_trip_conflicts(_silver(spark, folder))


# Periods reported by vehicles_any_period, both dates included.
VEHICLE_PERIODS = [("2024-01-01", "2024-12-31"), ("2024-02-10", "2024-02-14"), ("2024-06-17", "2024-08-04"), ("2024-11-29", "2024-12-02")]


def vehicles_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Store one summary of the vehicles per line and date, and answer the periods from these alone."""
    path = f"{_lake(spark, 'vehicles_any_period').root}/daily_vehicles"
    approx.daily_vehicle_summaries(_silver(spark, folder)).write.parquet(path)
    return approx.vehicles_in_periods(storage.read_parquet(spark, path), VEHICLE_PERIODS)


def monthly_figure_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return history.monthly_figure_revisions(tables.read_trip_log(spark, folder))


def published_table_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the daily summary without and with the newest load, and list the rows that changed.

    Both are built from one pass over the trips and stored by service month, so only months that the load
    touched are compared.
    """
    path = f"{_lake(spark, 'published_table_diff').root}/daily"
    bronze = tables.read_trip_log(spark, folder)
    newest = F.lit(bronze.agg(F.max(LOAD_TIME)).first()[0])
    month = F.coalesce(F.date_format("data", "yyyy-MM"), F.lit("none")).alias("month")
    daily = marts.daily_line_service(keep_survivors_of_two(parse_trips(bronze), newest), by=("version",)).select("*", month)
    daily.write.partitionBy("version", "month").parquet(path)
    both = spark.read.schema(daily.schema).parquet(path)
    stored = [both.where(F.col("version") == version).drop("version") for version in ("old", "new")]
    return table_diff.table_diff(*stored, by="month", close="distancia_percorrida").drop("month")


approx_distinct_vehicles = _over_silver(approx.approx_distinct_vehicles)
approx_duration_quantiles = _over_silver(approx.approx_duration_quantiles)
approx_heavy_hitter_lines = _over_silver(approx.approx_heavy_hitter_lines)
sampled_rider_estimate = _over_silver(approx.sampled_rider_estimate)


def reason_code_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.reason_code_ranking(_silver(spark, folder), dimensions.incident_dimension(spark))


def incident_reason_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.incident_reason_mismatch(
        _silver(spark, folder), dimensions.incident_dimension(spark)
    )


# --- the bronze history before deduplication ------------------------------------------------


def _over_bronze(operator):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return operator(tables.read_trip_log(spark, folder))

    job.__name__ = operator.__name__
    job.__doc__ = operator.__doc__
    return job


duplicate_trip_versions = _over_bronze(history.duplicate_trip_versions)
correction_diff_report = _over_bronze(history.correction_diff_report)
load_history_summary = _over_bronze(history.load_history_summary)
unparsable_values_report = _over_bronze(history.unparsable_values_report)


def quarantine_bad_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Write failing bronze rows to a quarantine table and build silver from the rest."""
    lake = _lake(spark, "quarantine_bad_trips")
    storage.ensure_namespaces(spark, lake.root, ["silver"])
    quarantine, passing = history.split_by_trip_rules(tables.read_trip_log(spark, folder))
    stored = storage.publish_table(
        quarantine, "silver.quarantine_viagens", lake.table_path("silver", "quarantine_viagens")
    )
    clean_silver = keep_survivors(passing).select(*SILVER_COLUMNS)
    storage.publish_table(clean_silver, pipeline.SILVER_TABLE, lake.table_path("silver", "silver_viagens"))
    return stored


# --- landed files ---------------------------------------------------------------------------


def _over_lines(operator):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return operator(tables.read_landed_lines(spark, folder))

    job.__name__ = operator.__name__
    job.__doc__ = operator.__doc__
    return job


csv_header_normalize = _over_lines(landing_checks.csv_header_normalize)
schema_drift_by_file = _over_lines(landing_checks.schema_drift_by_file)
ragged_row_report = _over_lines(landing_checks.ragged_row_report)


def landed_file_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows of each landed file reach silver, and why the others don't."""
    return landing_checks.landed_file_lineage(tables.read_landed_lines(spark, folder), storage.load_time(DEFAULT_LOAD_EPOCH))


# --- the catalogue --------------------------------------------------------------------------


def _over_responses(operator):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return operator(tables.read_catalog_responses(spark, folder))

    job.__name__ = operator.__name__
    job.__doc__ = operator.__doc__
    return job



def flatten_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One row per resource of every good response; bad ones are reported with their reason in
    the table ``raw.failed_responses``."""
    lake = _lake(spark, "flatten_catalog")
    storage.ensure_namespaces(spark, lake.root, ["raw"])
    responses = tables.read_catalog_responses(spark, folder)
    failed = catalog.catalog_failed_responses(responses)
    storage.publish_table(failed, "raw.failed_responses", lake.table_path("raw", "failed_responses"))
    return catalog.flatten_catalog(responses)


def catalog_run_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The report of the check before a run, also when a dataset's newest response is bad."""
    return catalog.catalog_run_gate(tables.read_catalog_responses(spark, folder), report_only=True)


catalog_failed_responses = _over_responses(catalog.catalog_failed_responses)
catalog_name_conflicts = _over_responses(catalog.catalog_name_conflicts)
catalog_resource_history = _over_responses(catalog.catalog_resource_history)


def select_resources(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.select_resources(catalog.flatten_catalog(tables.read_catalog_responses(spark, folder)))


def landing_names(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.landing_names(catalog.flatten_catalog(tables.read_catalog_responses(spark, folder)))


def landed_files_not_in_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.landed_files_not_in_catalog(
        tables.read_landed_files(spark, folder), tables.read_catalog_responses(spark, folder)
    )


def catalog_download_plan(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_download_plan(
        tables.read_catalog_responses(spark, folder), tables.read_landed_files(spark, folder)
    )


def landing_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.landing_inventory(tables.read_landed_files(spark, folder))


# --- models ---------------------------------------------------------------------------------

rider_demand_forecast = _over_silver(models.rider_demand_forecast)
incident_risk_model = _over_silver(models.incident_risk_model)
vehicle_failure_clusters = _over_silver(models.vehicle_failure_clusters)


# --- whole runs -----------------------------------------------------------------------------

# Watermark of the incremental load: files modified after 2024-10-01 00:00:00 UTC.
INCREMENTAL_WATERMARK = _dt.datetime(2024, 10, 1, tzinfo=_dt.timezone.utc)


def incremental_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load landed CSV files changed since the watermark into bronze, each file once."""
    lake = _lake(spark, "incremental_bronze_ingest")
    storage.ensure_namespaces(spark, lake.root, ["bronze"])
    incremental.load_changed_files(
        spark,
        tables.read_landed_lines(spark, folder),
        tables.read_landed_files(spark, folder),
        lake.bronze,
        f"{lake.root}/bronze/_loaded_files",
        INCREMENTAL_WATERMARK,
        storage.load_time(DEFAULT_LOAD_EPOCH),
    )
    return incremental.read_file_partitions(spark, lake.bronze)


def silver_merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver from the trip history, then merge the landed files into it by trip key."""
    lake = _lake(spark, "silver_merge_upsert")
    store = f"{lake.root}/silver/silver_viagens_by_month"
    upsert.write_store(_silver(spark, folder), store)
    batch = landing_checks.checked_bronze_rows(tables.read_landed_lines(spark, folder), storage.load_time(DEFAULT_LOAD_EPOCH))
    upsert.merge_into_store(spark, store, f"{lake.root}/_staging", batch)
    return upsert.read_store(spark, store, SILVER_SCHEMA).select(*SILVER_COLUMNS)


def medallion_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled run: plan downloads, append the landed files to bronze, rebuild silver,
    publish both code lists and the three summaries, reconcile riders and report quality."""
    lake = _lake(spark, "medallion_full_refresh")
    storage.ensure_namespaces(spark, lake.root)
    plan = catalog.catalog_download_plan(
        tables.read_catalog_responses(spark, folder), tables.read_landed_files(spark, folder)
    )
    storage.publish_table(plan, "raw.download_plan", lake.table_path("raw", "download_plan"))
    lines = tables.read_landed_lines(spark, folder)
    pipeline.ingest_bronze(lines, lake, storage.load_time())
    bronze = pipeline.read_bronze_history(spark, [tables.table_path(folder, "trip_log"), lake.bronze])
    published = pipeline.publish_layers(spark, lake, bronze, lines)
    return pipeline.run_summary(published)
