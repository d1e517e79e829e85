"""Each quality check seen both passing and failing, on small tables built here."""

import datetime as dt

from transit_lake.operators import quality


def _check(df):
    row = df.first()
    return row["check"], row["violations"], row["passed"]


def test_not_empty(spark):
    df = spark.createDataFrame([("L1",)], "linha string")
    assert _check(quality.check_not_empty(df)) == ("not_empty", 0, True)
    assert _check(quality.check_not_empty(df.where("false"))) == ("not_empty", 1, False)


def test_not_null_counts_repeats_and_ignores_blank(spark):
    df = spark.createDataFrame([("L1",), (" ",), (None,), (None,)], "linha string")
    assert _check(quality.check_not_null(df, "linha")) == ("not_null:linha", 2, False)


def test_date_range(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 1),), (dt.date(2024, 12, 31),), (None,), (dt.date(2023, 12, 31),), (dt.date(2025, 1, 1),)],
        "viagem date",
    )
    assert _check(quality.check_date_range(df, "viagem")) == ("date_range:viagem", 2, False)
    assert _check(quality.check_date_range(df.limit(3), "viagem"))[2]


def test_non_negative(spark):
    df = spark.createDataFrame([(45,), (0,), (None,), (-1,)], "total_usuarios int")
    assert _check(quality.check_non_negative(df, "total_usuarios")) == ("non_negative:total_usuarios", 1, False)


def test_revenue(spark):
    df = spark.createDataFrame(
        [(n, n * 6.25) for n in (1, 33, 8191)] + [(12, 75.00000001), (2, None), (None, 9.0), (3, -18.75)],
        "passageiros_transportados long, faturamento_estimado double",
    )
    assert _check(quality.check_revenue(df)) == ("revenue", 2, False)
    assert _check(quality.check_revenue(df.limit(3))) == ("revenue", 0, True)


def test_unique_key_treats_null_as_value(spark):
    df = spark.createDataFrame(
        [("2024-01-01", "L1", None), ("2024-01-01", "L1", None), ("2024-01-01", "L1", "A"), (None, None, None)],
        "data string, linha string, sublinha string",
    )
    assert _check(quality.check_unique_key(df, ["data", "linha", "sublinha"])) == (
        "unique_key:data,linha,sublinha", 1, False)


def test_required_columns(spark):
    lines = spark.createDataFrame(
        [("a.csv", 0, "VIAGEM;LINHA;SAIDA;CHEGADA\r"), ("b.csv", 0, " VIAGEM ;LINHA;saida")],
        "file_name string, line_no long, line string",
    )
    got = {r["check"]: (r.violations, r.passed) for r in quality.check_required_columns(lines).collect()}
    assert got == {"required_columns:a.csv": (0, True), "required_columns:b.csv": (3, False)}


def test_checks_of_one_table_share_one_aggregation(spark):
    df = spark.createDataFrame(
        [("L1", -1), (None, 4), ("L2", None)], "linha string, total_usuarios int"
    )
    report = quality.run_checks(
        df, [quality.not_empty(), quality.not_null("linha"), quality.non_negative("total_usuarios")]
    )
    assert [tuple(r) for r in report.collect()] == [
        ("not_empty", 0, True),
        ("not_null:linha", 1, False),
        ("non_negative:total_usuarios", 1, False),
    ]
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 1


def test_report_after_a_run_equals_each_check_alone(spark, sf001):
    from transit_lake.operators import marts
    from transit_lake.operators.cleaning import silver_trips
    from transit_lake.plans import jobs
    from transit_lake.schema import DAILY_KEY
    from transit_lake.sources import tables

    report = {(r.layer, r.check): (r.violations, r.passed) for r in jobs.quality_report_all(spark, sf001).collect()}
    bronze = tables.read_trip_log(spark, sf001)
    silver = silver_trips(bronze)
    daily = marts.daily_line_service(silver)
    alone = [
        ("bronze", quality.check_not_empty(bronze)),
        ("bronze", quality.check_not_null(bronze, "linha")),
        ("silver", quality.check_date_range(silver, "viagem")),
        ("silver", quality.check_non_negative(silver, "total_usuarios")),
        ("gold", quality.check_revenue(daily)),
        ("gold", quality.check_unique_key(daily, DAILY_KEY)),
    ]
    for layer, df in alone:
        check, violations, passed = _check(df)
        assert report[(layer, check)] == (violations, passed)
    assert sum(layer == "landing" for layer, _ in report) == tables.read_landed_lines(spark, sf001).where(
        "line_no = 0"
    ).select("file_name").distinct().count()
