"""Per-line daily rider series: running totals, moving averages, changes, gaps and anomalies.

Trips are first reduced to one row per (line, service date); every window then runs over a
line's dates, which number at most a few hundred per year whatever the trip volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transit_lake.config import SERVICE_YEAR_END, SERVICE_YEAR_START


def daily_riders(silver: DataFrame) -> DataFrame:
    """(linha, viagem, daily_riders): riders per line and date with a trip, 0 when none known."""
    return (
        silver.where(F.col("linha").isNotNull() & F.col("viagem").isNotNull())
        .groupBy("linha", "viagem")
        .agg(F.coalesce(F.sum("total_usuarios"), F.lit(0)).cast("bigint").alias("daily_riders"))
    )


def cumulative_riders_by_line(silver: DataFrame) -> DataFrame:
    """Daily riders per line with the running year-to-date total."""
    w = (
        Window.partitionBy("linha", F.year("viagem"))
        .orderBy("viagem")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily_riders(silver).withColumn("ytd_riders", F.sum("daily_riders").over(w))


def moving_average_riders_7d(silver: DataFrame) -> DataFrame:
    """Seven-calendar-day moving average of daily riders per line (days without trips are 0)."""
    w = Window.partitionBy("linha").orderBy(F.unix_date("viagem")).rangeBetween(-6, 0)
    return daily_riders(silver).select(
        "linha",
        "viagem",
        "daily_riders",
        (F.sum("daily_riders").over(w) / 7.0).alias("avg_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("n_service_days"),
    )


def day_over_day_change(silver: DataFrame) -> DataFrame:
    """Change of a line's daily riders against its previous service date."""
    w = Window.partitionBy("linha").orderBy("viagem")
    daily = daily_riders(silver)
    with_prev = daily.select(
        "linha",
        "viagem",
        "daily_riders",
        F.lag("viagem").over(w).alias("prev_date"),
        F.lag("daily_riders").over(w).alias("prev_riders"),
    )
    change = F.col("daily_riders") - F.col("prev_riders")
    return with_prev.select(
        "*",
        change.alias("change"),
        F.try_divide(change.cast("double"), F.col("prev_riders").cast("double")).alias("pct_change"),
    )


def ridership_anomaly_days(silver: DataFrame, min_dates: int = 30, threshold: float = 3.0) -> DataFrame:
    """Line-days whose riders deviate more than ``threshold`` population standard deviations
    from the line's mean, for lines with at least ``min_dates`` service dates."""
    line = Window.partitionBy("linha")
    stats = daily_riders(silver).select(
        "linha",
        "viagem",
        "daily_riders",
        F.avg("daily_riders").over(line).alias("mean"),
        F.stddev_pop("daily_riders").over(line).alias("std"),
        F.count(F.lit(1)).over(line).alias("_n"),
    )
    deviation = F.col("daily_riders") - F.col("mean")
    return stats.where(
        (F.col("_n") >= min_dates)
        & (F.col("std") > 0)
        & (F.abs(deviation) > F.lit(threshold) * F.col("std"))
    ).select("linha", "viagem", "daily_riders", "mean", "std", (deviation / F.col("std")).alias("z"))


def line_service_gaps(silver: DataFrame, lo=SERVICE_YEAR_START, hi=SERVICE_YEAR_END) -> DataFrame:
    """Runs of consecutive days without any trip inside each line's service period."""
    dates = (
        silver.where(
            F.col("linha").isNotNull()
            & F.col("viagem").isNotNull()
            & F.col("viagem").between(F.lit(lo), F.lit(hi))
        )
        .select("linha", "viagem")
        .distinct()
    )
    w = Window.partitionBy("linha").orderBy("viagem")
    nxt = dates.select("linha", "viagem", F.lead("viagem").over(w).alias("_next"))
    gap_days = F.datediff("_next", "viagem") - 1
    return nxt.where(gap_days > 0).select(
        "linha",
        F.date_add("viagem", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        gap_days.cast("int").alias("n_days"),
    )


# --- DuckDB reference SQL over trip_log -----------------------------------------------------


def _with_daily(select: str) -> str:
    from transit_lake.operators.cleaning import SILVER_TRIPS_SQL

    return (
        f"WITH silver AS ({SILVER_TRIPS_SQL}),\n"
        "daily AS (SELECT linha, viagem, CAST(coalesce(sum(total_usuarios), 0) AS BIGINT) AS daily_riders\n"
        "          FROM silver WHERE linha IS NOT NULL AND viagem IS NOT NULL GROUP BY 1, 2)\n"
        f"{select}"
    )


CUMULATIVE_RIDERS_BY_LINE_SQL = _with_daily("""
SELECT linha, viagem, daily_riders,
       CAST(sum(daily_riders) OVER (PARTITION BY linha, year(viagem) ORDER BY viagem
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS ytd_riders
FROM daily
""")

MOVING_AVERAGE_RIDERS_7D_SQL = _with_daily("""
SELECT a.linha, a.viagem, a.daily_riders, sum(b.daily_riders) / 7.0 AS avg_7d,
       CAST(count(*) AS INTEGER) AS n_service_days
FROM daily a JOIN daily b
  ON a.linha = b.linha AND b.viagem BETWEEN a.viagem - INTERVAL 6 DAY AND a.viagem
GROUP BY 1, 2, 3
""")

DAY_OVER_DAY_CHANGE_SQL = _with_daily("""
SELECT linha, viagem, daily_riders, prev_date, prev_riders, daily_riders - prev_riders AS change,
       CASE WHEN prev_riders <> 0 THEN CAST(daily_riders - prev_riders AS DOUBLE) / prev_riders END AS pct_change
FROM (SELECT *, lag(viagem) OVER (PARTITION BY linha ORDER BY viagem) AS prev_date,
             lag(daily_riders) OVER (PARTITION BY linha ORDER BY viagem) AS prev_riders FROM daily)
""")

RIDERSHIP_ANOMALY_DAYS_SQL = _with_daily("""
SELECT linha, viagem, daily_riders, mean, std, (daily_riders - mean) / std AS z
FROM (SELECT *, avg(daily_riders) OVER (PARTITION BY linha) AS mean,
             stddev_pop(daily_riders) OVER (PARTITION BY linha) AS std,
             count(*) OVER (PARTITION BY linha) AS n FROM daily)
WHERE n >= 30 AND std > 0 AND abs(daily_riders - mean) > 3 * std
""")

LINE_SERVICE_GAPS_SQL = _with_daily("""
SELECT linha, CAST(viagem + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(nxt - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(nxt - viagem - 1 AS INTEGER) AS n_days
FROM (SELECT linha, viagem, lead(viagem) OVER (PARTITION BY linha ORDER BY viagem) AS nxt
      FROM daily WHERE viagem BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
WHERE nxt - viagem > 1
""")
