"""Properties that must hold whatever the data: idempotent dedup, partitioning-independent
results, rider totals that reconcile, lookups that keep row counts."""

from pyspark.sql import functions as F

from comparison import assert_same_rows
from transit_lake.operators import dimensions, marts, quality
from transit_lake.operators.cleaning import compact_history, keep_survivors, parse_trips, silver_trips
from transit_lake.plans import pipeline
from transit_lake.schema import SILVER_COLUMNS
from transit_lake.sources import tables


def test_dedup_is_idempotent_and_partition_independent(spark, odd):
    bronze = tables.read_trip_log(spark, odd)
    once = silver_trips(bronze)
    twice = keep_survivors(once).select(*SILVER_COLUMNS)
    reshuffled = silver_trips(bronze.repartition(7, "veiculo").sortWithinPartitions(F.rand(3)))
    rows = once.collect()
    assert_same_rows(twice.collect(), rows)
    assert_same_rows(reshuffled.collect(), rows)


def test_keeps_the_latest_load_then_smallest_values(spark):
    rows = [
        ("05/03/2024", "L1", None, "1", "811", "07:05", "V2", "08:00", None, None, None, None, "08", "1",
         "N", "N", "F", "06/03/2024", "30", 100),
        ("05-03-2024", "L1", None, "1", "811", "07:05", "V1", "08:00", None, None, None, None, "08", "1",
         "N", "N", "F", "06/03/2024", "31", 100),
        ("05/03/2024", "L1", None, "1", "811", "07:05", "V9", "08:00", None, None, None, None, "08", "1",
         "N", "N", "F", "06/03/2024", "7", 50),
    ]
    schema = ", ".join(f"{c} string" for c in SILVER_COLUMNS[:19]) + ", t long"
    bronze = spark.createDataFrame(rows, schema).withColumn("ingestion_timestamp", F.timestamp_seconds("t")).drop("t")
    out = silver_trips(bronze).collect()
    assert len(out) == 1 and out[0].veiculo == "V1" and out[0].total_usuarios == 31


def test_rider_totals_reconcile_and_lookups_keep_rows(spark, sf001):
    silver = silver_trips(tables.read_trip_log(spark, sf001)).cache()
    daily = marts.daily_line_service(silver)
    demand = marts.day_type_demand(silver)
    report = {r.source: (r.riders, r.matches) for r in pipeline.rider_totals(silver, daily, demand).collect()}
    assert all(m for _, m in report.values()) and len({r for r, _ in report.values()}) == 1
    incidents = marts.incident_summary(silver)
    labelled = dimensions.label_incidents(incidents, dimensions.incident_dimension(spark))
    assert labelled.count() == incidents.count()
    assert labelled.where("justificativa = 'ZZZ' AND descricao IS NOT NULL").count() == 0
    typed = dimensions.label_day_types(demand, dimensions.day_type_dimension(spark))
    assert typed.count() == demand.count()
    labels = {r.tipo_dia: r.descricao for r in typed.select("tipo_dia", "descricao").distinct().collect()}
    assert labels.get("08") == labels.get("8") == "DIA ÚTIL" and labels.get("99") is None


def test_code_lists(spark):
    day_types = dimensions.day_type_dimension(spark).collect()
    reasons = dimensions.incident_dimension(spark).collect()
    assert len(day_types) == 34 and sorted(r.TIPO_DE_DIA for r in day_types) == list(range(1, 35))
    assert len(reasons) == 18
    assert sorted({r.CODIGO_VIAGEM for r in reasons}) == ["VI", "VN"]
    assert sum(r.CODIGO_VIAGEM == "VN" for r in reasons) == 4


def test_parse_keeps_one_row_per_bronze_row(spark, odd):
    bronze = tables.read_trip_log(spark, odd)
    assert parse_trips(bronze).count() == bronze.count()


def test_plans_run_python_free(spark, sf001):
    silver = silver_trips(tables.read_trip_log(spark, sf001))
    plan = marts.daily_line_service(silver)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    labelled = dimensions.label_incidents(marts.incident_summary(silver), dimensions.incident_dimension(spark))
    assert "BroadcastHashJoin" in labelled._jdf.queryExecution().executedPlan().toString()


def _read_schemas(df) -> list[str]:
    import re

    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    return re.findall(r"ReadSchema: (struct<[^\]\n]*?>)(?:,|\s|$)", plan)


def test_narrow_bronze_checks_read_only_their_column(spark, sf001):
    bronze = tables.read_trip_log(spark, sf001)
    report = quality.check_not_null(bronze, "linha")
    assert _read_schemas(report) == ["struct<linha:string>"]


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    from transit_lake.operators import analytics

    def run():
        silver = silver_trips(tables.read_trip_log(spark, sf001))
        return [
            silver.select("viagem", "saida_ts", "chegada_ts").collect(),
            analytics.headway_by_line_hour(silver).collect(),
            analytics.peak_hour_profile(silver).collect(),
        ]

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = run()
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        elsewhere = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for a, b in zip(in_utc, elsewhere):
        assert_same_rows(a, b)


def test_silver_is_the_same_from_the_compacted_history(spark, odd):
    history = tables.read_trip_log(spark, odd)
    compacted = compact_history(history)
    assert compacted.agg({"n_copies": "sum"}).first()[0] == history.count()
    assert_same_rows(silver_trips(compacted).collect(), silver_trips(history).collect())
