"""Trips held against the published timetable: punctuality and fulfilment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transit_lake.functions.parsing import clock_minutes, day_type_code, incident_code
from transit_lake.functions.time import month_start, utc_hour
from transit_lake.operators.cleaning import SILVER_TRIPS_SQL

# A trip further than this from every scheduled departure belongs to none of them.
MAX_DELAY_MINUTES = 30


def was_run() -> Column:
    """True unless the trip is marked as not run."""
    return ~incident_code("ocorrencia").eqNullSafe("VN")


def scheduled_departures(timetable: DataFrame) -> DataFrame:
    """(linha, sublinha, pc, day_type, minute): the distinct departures with a readable time and day type."""
    text = F.trim("saida_programada")
    padded = F.when(text.rlike("^[0-9]:"), F.concat(F.lit("0"), text)).otherwise(text)
    return (
        timetable.select("linha", "sublinha", "pc", day_type_code("tipo_dia").alias("day_type"), clock_minutes(padded).alias("minute"))
        .dropna(subset=["linha", "day_type", "minute"])
        .distinct()
    )


def line_punctuality(silver: DataFrame, timetable: DataFrame) -> DataFrame:
    """Departure delay per line and hour against the nearest scheduled departure of the same day.

    Trips are counted per departure minute before they meet the timetable, and a line's
    departures of a day type travel as one list of at most 1,440 minutes.
    """
    key = ["linha", "sublinha", "pc", "day_type"]
    trips = (
        silver.where(F.col("linha").isNotNull() & F.col("saida_ts").isNotNull() & was_run())
        .withColumn("day_type", day_type_code("tipo_dia"))
        .withColumn("minute", F.floor(F.pmod(F.unix_seconds("saida_ts"), F.lit(86400)) / 60))
        .groupBy(*key, utc_hour("saida_ts").alias("hour"), "minute")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    lists = scheduled_departures(timetable).groupBy(*key).agg(F.collect_set("minute").alias("departures"))
    t, d = trips.alias("t"), lists.alias("d")
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"d.{c}")) for c in ("sublinha", "pc")]
    same += [F.col(f"t.{c}") == F.col(f"d.{c}") for c in ("linha", "day_type")]
    by_distance = F.transform("departures", lambda at: F.struct(F.abs(F.col("minute") - at).alias("gap"), at.alias("at")))
    matched = (
        t.join(d, same, "left")
        .select("t.linha", "hour", "n", "minute", F.array_min(by_distance).alias("nearest"))
        .withColumn("delay", F.when(F.col("nearest.gap") <= MAX_DELAY_MINUTES, F.col("minute") - F.col("nearest.at")))
        .withColumn("n_near", F.when(F.col("delay").isNotNull(), F.col("n")).otherwise(0))
    )
    n_matched = F.sum("n_near")
    return matched.groupBy("linha", "hour").agg(
        F.sum("n").alias("n_trips"),
        n_matched.alias("n_matched"),
        F.when(n_matched > 0, F.sum(F.col("delay") * F.col("n")) / n_matched).alias("avg_delay_min"),
        F.max("delay").cast("bigint").alias("max_delay_min"),
    )


def timetable_fulfilment(silver: DataFrame, timetable: DataFrame) -> DataFrame:
    """Trips run per line and month against the departures that the timetable promised.

    A date has the day type that most of its trips carry. Departures are counted per line and day
    type and dates per month and day type, so only these counts are joined.
    """
    daily = (
        silver.where("viagem IS NOT NULL")
        .groupBy("viagem", "linha", day_type_code("tipo_dia").alias("code"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(was_run()).alias("n_run"))
    )
    day_types = (
        daily.where("code IS NOT NULL")
        .groupBy("viagem", "code")
        .agg(F.sum("n").alias("n"))
        .groupBy("viagem")
        .agg(F.min(F.struct((-F.col("n")).alias("rank"), "code"))["code"].alias("day_type"))
    )
    dates = day_types.groupBy(month_start("viagem").alias("month"), "day_type").agg(F.count(F.lit(1)).alias("n_dates"))
    promised = (
        scheduled_departures(timetable)
        .groupBy("linha", "day_type")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(dates, "day_type")
        .select("linha", "month", (F.col("n") * F.col("n_dates")).alias("n_scheduled"), F.lit(0).cast("bigint").alias("n_run"))
    )
    run = (
        daily.where("linha IS NOT NULL AND n_run > 0")
        .join(day_types, "viagem", "left_semi")
        .select("linha", month_start("viagem").alias("month"), F.lit(0).cast("bigint").alias("n_scheduled"), "n_run")
    )
    return (
        promised.unionByName(run)
        .groupBy("linha", "month")
        .agg(F.sum("n_scheduled").alias("n_scheduled"), F.sum("n_run").alias("n_run"))
        .withColumn("fulfilment", F.when(F.col("n_scheduled") > 0, F.col("n_run") / F.col("n_scheduled")))
    )


_DAY_TYPE_SQL = "CASE WHEN regexp_full_match(trim(tipo_dia), '[0-9]+') THEN TRY_CAST(trim(tipo_dia) AS INTEGER) END"

_DEPARTURES_SQL = f"""
SELECT DISTINCT linha, sublinha, pc, {_DAY_TYPE_SQL} AS day_type,
       CAST(split_part(trim(saida_programada), ':', 1) AS INTEGER) * 60
         + CAST(split_part(trim(saida_programada), ':', 2) AS INTEGER) AS minute
FROM timetable
WHERE linha IS NOT NULL AND regexp_full_match(trim(tipo_dia), '[0-9]+')
  AND regexp_full_match(trim(saida_programada), '([01]?[0-9]|2[0-3]):[0-5][0-9]')
"""

# DuckDB SQL over trip_log and timetable: every trip with its own nearest departure, then per line and hour.
LINE_PUNCTUALITY_SQL = f"""
WITH trips AS (
  SELECT row_number() OVER () AS trip, linha, sublinha, pc, {_DAY_TYPE_SQL} AS day_type,
         hour(saida_ts) AS hour, hour(saida_ts) * 60 + minute(saida_ts) AS minute
  FROM ({SILVER_TRIPS_SQL})
  WHERE linha IS NOT NULL AND saida_ts IS NOT NULL AND upper(trim(ocorrencia)) IS DISTINCT FROM 'VN'
), matched AS (
  SELECT t.trip, t.minute - d.minute AS delay
  FROM trips t JOIN ({_DEPARTURES_SQL}) d
    ON t.linha = d.linha AND t.day_type = d.day_type AND t.sublinha IS NOT DISTINCT FROM d.sublinha
   AND t.pc IS NOT DISTINCT FROM d.pc AND abs(t.minute - d.minute) <= {MAX_DELAY_MINUTES}
  QUALIFY row_number() OVER (PARTITION BY t.trip ORDER BY abs(t.minute - d.minute), d.minute) = 1
)
SELECT linha, hour, count(*), count(delay), avg(delay), max(delay)
FROM trips LEFT JOIN matched USING (trip) GROUP BY linha, hour
"""

# DuckDB SQL over trip_log and timetable: departures listed date by date, against trips run.
TIMETABLE_FULFILMENT_SQL = f"""
WITH trips AS (SELECT *, {_DAY_TYPE_SQL} AS code FROM ({SILVER_TRIPS_SQL}) WHERE viagem IS NOT NULL),
dates AS (
  SELECT viagem, code AS day_type FROM trips WHERE code IS NOT NULL GROUP BY viagem, code
  QUALIFY row_number() OVER (PARTITION BY viagem ORDER BY count(*) DESC, code) = 1
), both_sides AS (
  SELECT linha, viagem, 1 AS scheduled, 0 AS run FROM dates JOIN ({_DEPARTURES_SQL}) USING (day_type)
  UNION ALL
  SELECT linha, viagem, 0, 1 FROM trips SEMI JOIN dates USING (viagem)
  WHERE linha IS NOT NULL AND upper(trim(ocorrencia)) IS DISTINCT FROM 'VN'
)
SELECT linha, CAST(date_trunc('month', viagem) AS DATE), sum(scheduled)::BIGINT, sum(run)::BIGINT,
       sum(run) / nullif(sum(scheduled), 0)
FROM both_sides GROUP BY 1, 2
"""
