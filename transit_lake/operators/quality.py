"""Data-quality checks over any layer.

Each check returns rows of (check, violations, passed) and runs as one aggregation, so a
check over a huge table is a single scan with map-side partial counts; :func:`run_checks`
evaluates several checks of one table in that same single aggregation.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transit_lake.config import FARE, SERVICE_YEAR_END, SERVICE_YEAR_START
from transit_lake.sources.landing import split_fields

REQUIRED_COLUMNS = ["LINHA", "VIAGEM", "SAIDA", "CHEGADA"]


def run_checks(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """Several checks over one table in a single aggregation: one scan with map-side partial
    counts, then one report row per check, in the order given."""
    counts = df.agg(*[v.cast("bigint").alias(f"_v{i}") for i, (_, v) in enumerate(checks)])
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("check"),
                F.col(f"_v{i}").alias("violations"),
                (F.col(f"_v{i}") == 0).alias("passed"),
            )
            for i, (name, _) in enumerate(checks)
        ]
    )
    return counts.select(F.inline(rows))


def not_empty() -> tuple[str, Column]:
    """One violation when the table has no row."""
    return "not_empty", F.when(F.count(F.lit(1)) == 0, 1).otherwise(0)


def not_null(column: str) -> tuple[str, Column]:
    """Rows whose ``column`` is NULL; blank text is not NULL."""
    return f"not_null:{column}", F.count_if(F.col(column).isNull())


def date_range(
    column: str, lo: _dt.date = SERVICE_YEAR_START, hi: _dt.date = SERVICE_YEAR_END
) -> tuple[str, Column]:
    """Non-NULL dates before ``lo`` or after ``hi`` (both inclusive bounds); NULL passes."""
    c = F.col(column)
    return f"date_range:{column}", F.count_if((c < F.lit(lo)) | (c > F.lit(hi)))


def non_negative(column: str) -> tuple[str, Column]:
    """Values below zero; NULL passes."""
    return f"non_negative:{column}", F.count_if(F.col(column) < 0)


def revenue_identity(
    revenue: str = "faturamento_estimado", riders: str = "passageiros_transportados", fare: float = FARE
) -> tuple[str, Column]:
    """Rows whose revenue differs from riders times fare as a double; NULLs pass."""
    expected = F.col(riders).cast("double") * F.lit(float(fare))
    return "revenue", F.count_if(F.col(revenue) != expected)


def check_not_empty(df: DataFrame) -> DataFrame:
    return run_checks(df, [not_empty()])


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return run_checks(df, [not_null(column)])


def check_date_range(
    df: DataFrame,
    column: str,
    lo: _dt.date = SERVICE_YEAR_START,
    hi: _dt.date = SERVICE_YEAR_END,
) -> DataFrame:
    return run_checks(df, [date_range(column, lo, hi)])


def check_non_negative(df: DataFrame, column: str) -> DataFrame:
    return run_checks(df, [non_negative(column)])


def check_revenue(
    df: DataFrame,
    revenue: str = "faturamento_estimado",
    riders: str = "passageiros_transportados",
    fare: float = FARE,
) -> DataFrame:
    return run_checks(df, [revenue_identity(revenue, riders, fare)])


def check_unique_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Surplus rows over distinct key combinations, NULL counting as a value.

    Counted as rows minus groups of one aggregation on the key, which shuffles only partial
    counts (a multi-column distinct count would skip keys holding a NULL).
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    violations = F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))
    return run_checks(per_key, [("unique_key:" + ",".join(keys), violations)])


def check_required_columns(lines: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Per landed file: required header names absent from its header line, compared exactly."""
    headers = lines.where(F.col("line_no") == 0).dropDuplicates(["file_name"])
    fields = split_fields("line")
    missing = reduce(
        lambda a, b: a + b,
        [F.when(F.array_contains(fields, name), 0).otherwise(1) for name in required],
    )
    violations = missing.cast("bigint")
    return headers.select(
        F.concat(F.lit("required_columns:"), F.col("file_name")).alias("check"),
        violations.alias("violations"),
        (violations == 0).alias("passed"),
    )


# --- DuckDB reference SQL over the source tables ---------------------------------------------


def _report_sql(name: str, violations: str, source: str) -> str:
    return (
        f"SELECT '{name}' AS \"check\", CAST({violations} AS BIGINT) AS violations, "
        f"CAST({violations} AS BIGINT) = 0 AS passed FROM {source}"
    )


def _silver_source() -> str:
    from transit_lake.operators.cleaning import SILVER_TRIPS_SQL

    return f"({SILVER_TRIPS_SQL})"


def _daily_source() -> str:
    from transit_lake.operators.marts import DAILY_LINE_SERVICE_SQL

    return f"({DAILY_LINE_SERVICE_SQL})"


CHECK_NOT_EMPTY_SQL = _report_sql("not_empty", "CASE WHEN count(*) = 0 THEN 1 ELSE 0 END", "trip_log")
CHECK_NOT_NULL_SQL = _report_sql("not_null:linha", "count(*) FILTER (WHERE linha IS NULL)", "trip_log")
CHECK_DATE_RANGE_SQL = _report_sql(
    "date_range:viagem",
    "count(*) FILTER (WHERE viagem < DATE '2024-01-01' OR viagem > DATE '2024-12-31')",
    _silver_source(),
)
CHECK_NON_NEGATIVE_SQL = _report_sql(
    "non_negative:total_usuarios", "count(*) FILTER (WHERE total_usuarios < 0)", _silver_source()
)
CHECK_REVENUE_SQL = _report_sql(
    "revenue",
    "count(*) FILTER (WHERE faturamento_estimado <> CAST(passageiros_transportados AS DOUBLE) * 6.25)",
    _daily_source(),
)
CHECK_UNIQUE_KEY_SQL = _report_sql(
    "unique_key:data,linha,sublinha",
    "count(*) - count(DISTINCT struct_pack(data, linha, sublinha))",
    _daily_source(),
)
CHECK_REQUIRED_COLUMNS_SQL = """
SELECT 'required_columns:' || file_name AS "check", CAST(violations AS BIGINT) AS violations,
       violations = 0 AS passed
FROM (SELECT file_name,
             4 - len(list_intersect(['LINHA', 'VIAGEM', 'SAIDA', 'CHEGADA'],
                                    string_split(regexp_replace(line, '\\r$', ''), ';'))) AS violations
      FROM (SELECT DISTINCT file_name, line FROM landed_lines WHERE line_no = 0))
"""
