"""What changed between two versions of a table: the rows that one of them has and the other lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transit_lake.operators.marts import DAILY_LINE_SERVICE_SQL

# Two values of the tolerant column count as equal within this share of the larger one.
TOLERANCE = 1e-9


def _text_of_double(column: str) -> Column:
    """Eleven significant digits: values that share them are equal within ``TOLERANCE``."""
    return F.format_string("%.10e", F.col(column).cast("double"))


def partition_digests(table: DataFrame, by: str, close: str | None = None) -> DataFrame:
    """(partition, n_rows, digest) of each value of ``by``, whatever the order of the rows.

    Equal digests mean equal rows. A sum keeps count of repeated rows, and the null flags keep
    apart rows whose values only changed places with a null.
    """
    values = [_text_of_double(c) if c == close else F.col(c) for c in sorted(table.columns)]
    row = F.xxhash64(*values, *[v.isNull() for v in values])
    return table.groupBy(F.col(by).alias("partition")).agg(
        F.count("*").alias("n_rows"), F.sum(row.cast("decimal(38,0)")).alias("digest")
    )


def changed_partitions(old: DataFrame, new: DataFrame, by: str, close: str | None = None) -> list:
    """The values of ``by`` whose rows may differ: one short row per partition reaches the caller."""
    sides = [partition_digests(table, by, close).withColumn("side", F.lit(side)) for side, table in enumerate((old, new))]
    unequal = (
        sides[0].unionByName(sides[1]).groupBy("partition")
        .agg(F.count("*").alias("n"), F.count_distinct("n_rows", "digest").alias("kinds"))
        .where("n = 1 OR kinds > 1")
    )
    return [row[0] for row in unequal.select("partition").collect()]


def row_differences(old: DataFrame, new: DataFrame, close: str | None = None) -> DataFrame:
    """``side`` ('old' or 'new') and the columns of every row that the other table lacks.

    Repeated rows count as often as they occur, NULL equals NULL, and values of the column ``close``
    are equal within ``TOLERANCE``. Equal rows are counted before they meet, so a row that repeats
    without end costs one row per task.
    """
    exact = [c for c in old.columns if c != close]
    sides = old.select("*", F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(new.select("*", F.lit(0).alias("_old"), F.lit(1).alias("_new")))
    rows = sides.groupBy(*old.columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    if close:
        # Values in order; one that is not close to the value before it begins a new run of equal ones.
        order = Window.partitionBy(*exact).orderBy(close)
        before = F.lag(close).over(order)
        near = F.abs(F.col(close) - before) <= TOLERANCE * F.greatest(F.abs(close), F.abs(before))
        rows = rows.withColumn("_begins", F.coalesce(~near, F.lit(True)).cast("int")).withColumn("_run", F.sum("_begins").over(order))
        run = Window.partitionBy(*exact, "_run")
        so_far = run.orderBy(close).rowsBetween(Window.unboundedPreceding, -1)
        surplus = F.sum(F.col("_old") - F.col("_new")).over(run)
        seen = [F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("_old", "_new")]
        left = [F.least(F.col("_old"), surplus - seen[0]), F.least(F.col("_new"), -surplus - seen[1])]
    else:
        left = [F.col("_old") - F.col("_new"), F.col("_new") - F.col("_old")]
    counted = rows.select(*old.columns, left[0].alias("_old"), left[1].alias("_new")).where("_old > 0 OR _new > 0")
    copies = F.explode(F.array_repeat(F.when(F.col("_old") > 0, "old").otherwise("new"), F.greatest("_old", "_new").cast("int")))
    return counted.select(copies.alias("side"), *old.columns)


def table_diff(old: DataFrame, new: DataFrame, by: str, close: str | None = None) -> DataFrame:
    """The :func:`row_differences` of two tables with equal columns, stored in partitions of ``by``.

    One pass over both tables gives a digest per partition; only partitions whose digests differ
    are read again and compared row by row. Columns of type map can't be compared.
    """
    if sorted(old.columns) != sorted(new.columns):
        raise ValueError(f"Columns differ: {sorted(set(old.columns) ^ set(new.columns))}")
    changed = changed_partitions(old, new, by, close)
    wanted = F.col(by).isin([value for value in changed if value is not None])
    if None in changed:
        wanted = F.col(by).isNull() | wanted
    return row_differences(old.where(wanted), new.where(wanted), close)


# DuckDB SQL over trip_log: the daily summary before and after the newest load, less what both have.
PUBLISHED_TABLE_DIFF_SQL = f"""
WITH new_version AS ({DAILY_LINE_SERVICE_SQL}),
old_version AS (
  WITH newest AS (SELECT max(ingestion_timestamp) AS load FROM trip_log),
  trip_log AS (SELECT trip_log.* FROM trip_log, newest WHERE ingestion_timestamp IS DISTINCT FROM load)
  SELECT * FROM ({DAILY_LINE_SERVICE_SQL})
), both_versions AS (
  SELECT 'old' AS side, * FROM old_version UNION ALL SELECT 'new', * FROM new_version
)
SELECT a.* FROM both_versions a WHERE NOT EXISTS (
  SELECT 1 FROM both_versions b
  WHERE a.side <> b.side AND a.data IS NOT DISTINCT FROM b.data AND a.linha IS NOT DISTINCT FROM b.linha
    AND a.sublinha IS NOT DISTINCT FROM b.sublinha AND a.qtd_viagens = b.qtd_viagens AND a.qtd_veiculos = b.qtd_veiculos
    AND a.qtd_fechadas = b.qtd_fechadas AND a.passageiros_transportados IS NOT DISTINCT FROM b.passageiros_transportados
    AND a.faturamento_estimado IS NOT DISTINCT FROM b.faturamento_estimado
    AND (a.distancia_percorrida IS NOT DISTINCT FROM b.distancia_percorrida
         OR abs(a.distancia_percorrida - b.distancia_percorrida) <= 1e-9 * greatest(abs(a.distancia_percorrida), abs(b.distancia_percorrida)))
)
"""
