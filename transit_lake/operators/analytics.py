"""Summaries of the silver trip table for planning and monitoring.

Every summary is a grouped aggregation over silver with partial aggregation before the
shuffle. Where a measure needs a second level (a mode, a majority, a rank), the first level
reduces rows to one per (group, value) before anything is gathered per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transit_lake.config import FARE
from transit_lake.functions.parsing import (
    day_type_code,
    incident_code,
    is_non_blank,
    parse_decimal,
    parse_service_date,
)
from transit_lake.functions.time import (
    iso_weekday,
    minutes_between,
    month_start,
    trip_duration_minutes,
    utc_hour,
)
from transit_lake.operators.joins import fixed_broadcast
from transit_lake.operators.marts import DISTANCE_SQL

WEEKDAY_COLUMNS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def _ratio(num, den):
    return F.try_divide(num.cast("double"), den.cast("double"))


def peak_hour_profile(silver: DataFrame) -> DataFrame:
    """Trips and riders by day-type code and departure hour."""
    return (
        silver.where(F.col("saida_ts").isNotNull())
        .groupBy(day_type_code("tipo_dia").alias("day_type"), utc_hour("saida_ts").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.sum("total_usuarios").alias("riders"),
            F.avg("total_usuarios").alias("avg_riders"),
        )
    )


def closed_trip_share(silver: DataFrame) -> DataFrame:
    """Share of trip records already closed per line and month."""
    return (
        silver.where(F.col("viagem").isNotNull())
        .groupBy("linha", month_start("viagem").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.count_if(F.col("indicador_fechamento") == "F").alias("n_closed"),
        )
        .withColumn("closed_share", _ratio(F.col("n_closed"), F.col("n_trips")))
    )


def closing_lag_by_month(silver: DataFrame, prompt_days: int = 3) -> DataFrame:
    """How quickly trip records are closed, per service month.

    Over closed records (indicator exactly 'F', as in the daily summary): how many there are,
    how many carry a readable closing date (the service-date rule), the mean and longest lag in
    days from service date to closing date, how many closed within ``prompt_days`` days, and
    how many claim a closing date before their service date. A month whose records are still
    closing late is not final yet.
    """
    lag = F.datediff(parse_service_date("data_fechamento"), F.col("viagem"))
    closed = silver.where(
        F.col("viagem").isNotNull() & (F.col("indicador_fechamento") == "F")
    ).select(month_start("viagem").alias("month"), lag.alias("_lag"))
    return closed.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_closed"),
        F.count("_lag").alias("n_dated"),
        F.avg("_lag").alias("avg_lag_days"),
        F.max("_lag").alias("max_lag_days"),
        F.count_if(F.col("_lag").between(0, prompt_days)).alias("n_prompt"),
        F.count_if(F.col("_lag") < 0).alias("n_before_service"),
    )


def riders_per_km_by_line(silver: DataFrame) -> DataFrame:
    """Riders per kilometre run, per line and month: the network's productivity measure.

    Counts the trips that ran and whose length in metres can be read, as in the daily summary:
    a trip not run covers no distance, and riders without a distance would distort the ratio.
    Riders per km is NULL when the distances sum to zero.
    """
    not_run = F.coalesce(incident_code("ocorrencia") == "VN", F.lit(False))
    return (
        silver.where(F.col("viagem").isNotNull() & F.col("linha").isNotNull())
        .where(~not_run & parse_decimal("extensao").isNotNull())
        .groupBy("linha", month_start("viagem").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            (F.sum(parse_decimal("extensao")) / 1000).alias("km"),
            F.sum("total_usuarios").alias("riders"),
        )
        .withColumn("riders_per_km", F.try_divide(F.col("riders"), F.nullif(F.col("km"), F.lit(0.0))))
    )


def weekday_demand(silver: DataFrame) -> DataFrame:
    """Riders and trips per weekday, with the average per service date."""
    return (
        silver.where(F.col("viagem").isNotNull())
        .groupBy(iso_weekday("viagem").alias("weekday"))
        .agg(
            F.count_distinct("viagem").alias("n_dates"),
            F.count(F.lit(1)).alias("n_trips"),
            F.sum("total_usuarios").alias("riders"),
        )
        .withColumn("riders_per_date", _ratio(F.col("riders"), F.col("n_dates")))
        .withColumn("is_weekend", F.col("weekday").isin(6, 7))
    )


def _per_line_vehicle(trips: DataFrame, key: str, incident_counts: dict) -> DataFrame:
    """Trips summed per (key, line, vehicle) before two distinct counts are taken over it.

    Spark evaluates several distinct counts by expanding each input row once per count;
    expanding these partial sums (about one row per vehicle and day) instead of every trip
    keeps that work proportional to the fleet, not to the trip volume.
    """
    return trips.groupBy(key, "linha", "veiculo").agg(
        F.count(F.lit(1)).alias("_trips"),
        F.sum("total_usuarios").alias("_riders"),
        *[F.count_if(cond).alias(name) for name, cond in incident_counts.items()],
    )


def operator_summary(silver: DataFrame, fare: float = FARE) -> DataFrame:
    """Lines, vehicles, trips, riders, revenue and incidents per operating company."""
    code = incident_code("ocorrencia")
    cells = _per_line_vehicle(silver, "concessionaria", {"_vi": code == "VI", "_vn": code == "VN"})
    return (
        cells.groupBy("concessionaria")
        .agg(
            F.count_distinct("linha").alias("n_lines"),
            F.count_distinct("veiculo").alias("n_vehicles"),
            F.sum("_trips").alias("n_trips"),
            F.sum("_riders").alias("riders"),
            F.sum("_vi").alias("n_vi"),
            F.sum("_vn").alias("n_vn"),
        )
        .select(
            "concessionaria", "n_lines", "n_vehicles", "n_trips", "riders",
            (F.col("riders") * F.lit(float(fare))).alias("revenue"), "n_vi", "n_vn",
        )
    )


def ridership_cube(silver: DataFrame) -> DataFrame:
    """Riders and trips for every combination of month, line and day type, with subtotals.

    Trips are first summed per (month, line, day type), the cube's finest cells, with
    partial aggregation before the shuffle; the cube then expands those cells (a few per
    line and month) rather than every trip, and adds up their counts and sums.
    """
    cells = (
        silver.where(F.col("viagem").isNotNull())
        .groupBy(
            month_start("viagem").alias("month"),
            "linha",
            day_type_code("tipo_dia").alias("day_type"),
        )
        .agg(F.count(F.lit(1)).alias("_trips"), F.sum("total_usuarios").alias("_riders"))
    )
    return (
        cells.cube("month", "linha", "day_type")
        .agg(
            F.grouping_id().cast("int").alias("gid"),
            F.sum("_trips").alias("n_trips"),
            F.sum("_riders").alias("riders"),
        )
        .select("month", "linha", "day_type", "gid", "n_trips", "riders")
    )


def weekday_pivot_by_line(silver: DataFrame) -> DataFrame:
    """One row per line with its riders split into seven weekday columns."""
    day = iso_weekday("viagem")
    return (
        silver.where(F.col("viagem").isNotNull())
        .groupBy("linha")
        .agg(
            *[
                F.sum(F.when(day == i + 1, F.col("total_usuarios"))).alias(name)
                for i, name in enumerate(WEEKDAY_COLUMNS)
            ],
            F.sum("total_usuarios").alias("total"),
        )
    )


def line_monthly_ridership(silver: DataFrame, fare: float = FARE) -> DataFrame:
    """Trips, vehicles, riders and revenue per line and calendar month."""
    return (
        silver.where(F.col("viagem").isNotNull())
        .groupBy("linha", month_start("viagem").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.count_distinct("veiculo").alias("n_vehicles"),
            F.sum("total_usuarios").alias("riders"),
        )
        .withColumn("revenue", F.col("riders") * F.lit(float(fare)))
    )


def top_lines_by_month(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` lines carrying most riders in each month (ties by line code)."""
    per_line = (
        silver.where(F.col("viagem").isNotNull() & F.col("linha").isNotNull())
        .groupBy(month_start("viagem").alias("month"), "linha")
        .agg(F.sum("total_usuarios").alias("riders"))
        .where(F.col("riders").isNotNull())
    )
    w = Window.partitionBy("month").orderBy(F.col("riders").desc(), F.col("linha").asc())
    return (
        per_line.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("month", F.col("rank").cast("int").alias("rank"), "linha", "riders")
    )


def daily_network_totals(silver: DataFrame, fare: float = FARE) -> DataFrame:
    """Network-wide trips, lines, vehicles, riders, revenue and incidents per service date."""
    cells = _per_line_vehicle(
        silver.where(F.col("viagem").isNotNull()), "viagem", {"_incidents": is_non_blank("ocorrencia")}
    )
    return (
        cells.groupBy("viagem")
        .agg(
            F.sum("_trips").alias("n_trips"),
            F.count_distinct("linha").alias("n_lines"),
            F.count_distinct("veiculo").alias("n_vehicles"),
            F.sum("_riders").alias("riders"),
            F.sum("_incidents").alias("n_incidents"),
        )
        .select(
            "viagem", "n_trips", "n_lines", "n_vehicles", "riders",
            (F.col("riders") * F.lit(float(fare))).alias("revenue"), "n_incidents",
        )
    )


def incident_rate_by_line(silver: DataFrame) -> DataFrame:
    """Interrupted and missed trips per thousand trips for each line."""
    code = incident_code("ocorrencia")
    return (
        silver.groupBy("linha")
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.count_if(code == "VI").alias("n_vi"),
            F.count_if(code == "VN").alias("n_vn"),
        )
        .withColumn(
            "rate_per_1000", _ratio(1000 * (F.col("n_vi") + F.col("n_vn")), F.col("n_trips"))
        )
    )


def incident_rows(silver: DataFrame) -> DataFrame:
    """Trips with an interruption or a missed run, the code read loosely ('vi ' is VI)."""
    return silver.where(incident_code("ocorrencia").isin("VI", "VN"))


def reason_code_ranking(silver: DataFrame, reasons: DataFrame) -> DataFrame:
    """Incident reasons ranked by trips hit, with label and share of all incidents.

    Codes are aggregated first; the ranking then runs over one row per reason code, a list
    bounded by the number of distinct codes.
    """
    per_code = (
        incident_rows(silver)
        .groupBy(incident_code("justificativa").alias("code"))
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.sum("total_usuarios").alias("riders_affected"),
        )
    )
    labels = fixed_broadcast(
        reasons.select(F.col("CODIGO_EVENTO").alias("_code"), F.col("DESCRICAO").alias("descricao"))
    )
    labelled = per_code.join(labels, per_code["code"] == labels["_code"], "left").drop("_code")
    everything = Window.partitionBy()
    ranked = Window.orderBy(F.col("n_trips").desc(), F.col("code").asc_nulls_last())
    return labelled.select(
        "code",
        "n_trips",
        "riders_affected",
        _ratio(F.col("n_trips"), F.sum("n_trips").over(everything)).alias("share"),
        "descricao",
        F.row_number().over(ranked).cast("int").alias("rank"),
    )


def trips_after_midnight(silver: DataFrame) -> DataFrame:
    """Per line, trips whose arrival clock time is earlier than departure."""
    return (
        silver.where(F.col("saida_ts").isNotNull() & F.col("chegada_ts").isNotNull())
        .groupBy("linha")
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.count_if(F.col("chegada_ts") < F.col("saida_ts")).alias("n_after_midnight"),
        )
        .withColumn("share", _ratio(F.col("n_after_midnight"), F.col("n_trips")))
    )


def turnstile_consistency(silver: DataFrame) -> DataFrame:
    """Per line, how often the turnstile difference disagrees with the reported riders."""
    checked = silver.where(
        F.col("catraca_saida").isNotNull()
        & F.col("catraca_chegada").isNotNull()
        & F.col("total_usuarios").isNotNull()
    )
    delta = F.col("catraca_chegada").cast("bigint") - F.col("catraca_saida").cast("bigint")
    return (
        checked.groupBy("linha")
        .agg(
            F.count(F.lit(1)).alias("n_checked"),
            F.count_if(delta != F.col("total_usuarios").cast("bigint")).alias("n_mismatch"),
            F.count_if(delta < 0).alias("n_negative"),
        )
        .withColumn("mismatch_share", _ratio(F.col("n_mismatch"), F.col("n_checked")))
    )


def trip_durations(silver: DataFrame) -> DataFrame:
    """(linha, duration) of trips with both timestamps, past-midnight arrivals corrected."""
    return silver.where(F.col("saida_ts").isNotNull() & F.col("chegada_ts").isNotNull()).select(
        "linha", trip_duration_minutes("saida_ts", "chegada_ts").alias("duration")
    )


def trip_duration_stats(silver: DataFrame) -> DataFrame:
    """Exact duration statistics per line.

    The quantiles are discrete: the smallest duration with at least the asked share of trips
    at or below it. Durations take at most 2,880 whole-minute values, so each group's
    partial state (a value -> count map) stays small however many trips the line has.
    """
    return (
        trip_durations(silver)
        .groupBy("linha")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("duration").alias("min_min"),
            F.max("duration").alias("max_min"),
            F.avg("duration").alias("avg_min"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration)").cast("bigint").alias("median_min"),
            F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY duration)").cast("bigint").alias("p90_min"),
        )
    )


def headway_by_line_hour(silver: DataFrame) -> DataFrame:
    """Average and longest gap between consecutive departures per line, sub-line, direction,
    date and hour; each gap is counted in the hour of the later departure.

    Departures are whole minutes on their service date, so trips are first counted per
    (date, line, sub-line, direction, minute) with a map-side partial aggregation. The ordered
    window then sees at most 1,440 rows per group however many trips the group holds, and a
    busy line never sends its trips to a single task. At a minute with ``n`` departures the
    first one's gap reaches back to the previous occupied minute and the other ``n - 1`` gaps
    are zero.
    """
    group = ["viagem", "linha", "sublinha", "pc"]
    per_minute = (
        silver.where(F.col("viagem").isNotNull() & F.col("saida_ts").isNotNull())
        .groupBy(*group, "saida_ts")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    w = Window.partitionBy(*group).orderBy("saida_ts")
    gap = minutes_between(F.lag("saida_ts").over(w), "saida_ts")
    gaps = per_minute.select(*group, utc_hour("saida_ts").alias("hour"), "_n", gap.alias("_gap"))
    n_gaps = F.col("_n") - 1 + F.when(F.col("_gap").isNotNull(), 1).otherwise(0)
    longest = F.greatest(F.col("_gap"), F.when(F.col("_n") > 1, F.lit(0).cast("bigint")))
    return (
        gaps.groupBy(*group, "hour")
        .agg(
            F.sum(n_gaps).alias("n_gaps"),
            F.sum(F.coalesce(F.col("_gap"), F.lit(0))).alias("_total"),
            F.max(longest).alias("max_headway_min"),
        )
        .where(F.col("n_gaps") > 0)
        .select(
            *group,
            "hour",
            "n_gaps",
            (F.col("_total") / F.col("n_gaps")).alias("avg_headway_min"),
            "max_headway_min",
        )
    )


def line_dimension(silver: DataFrame) -> DataFrame:
    """A line reference table: sub-lines, operators, service period, service days and the
    usual route length (the most frequent parsed length, ties toward the smaller)."""
    lines = silver.where(F.col("linha").isNotNull())
    base = lines.groupBy("linha").agg(
        F.array_sort(F.collect_set("sublinha")).alias("sublines"),
        F.array_sort(F.collect_set("concessionaria")).alias("operators"),
        F.min("viagem").alias("first_date"),
        F.max("viagem").alias("last_date"),
        F.count_distinct("viagem").alias("n_service_days"),
    )
    lengths = (
        lines.select("linha", parse_decimal("extensao").alias("_len"))
        .where(F.col("_len").isNotNull())
        .groupBy("linha", "_len")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("linha")
        .agg(F.max(F.struct(F.col("_n"), (-F.col("_len")).alias("_neg"))).alias("_best"))
        .select("linha", (-F.col("_best._neg")).alias("route_length_m"))
    )
    return base.join(lengths, "linha", "left").select(
        "linha", "sublines", "operators", "first_date", "last_date", "n_service_days", "route_length_m"
    )


def incident_reason_mismatch(silver: DataFrame, reasons: DataFrame) -> DataFrame:
    """Incident trips whose reason code is missing, unknown, or of the other incident type."""
    rows = silver.select(
        incident_code("ocorrencia").alias("incident"),
        incident_code("justificativa").alias("_reason"),
        "total_usuarios",
    ).where(F.col("incident").isin("VI", "VN"))
    codes = fixed_broadcast(
        reasons.select(F.col("CODIGO_EVENTO").alias("_code"), F.col("CODIGO_VIAGEM").alias("_type"))
    )
    joined = rows.join(codes, rows["_reason"] == codes["_code"], "left")
    problem = (
        F.when(F.col("_reason").isNull() | (F.col("_reason") == ""), F.lit("missing"))
        .when(F.col("_code").isNull(), F.lit("unknown"))
        .when(F.col("_type") != F.col("incident"), F.lit("wrong_type"))
    )
    flagged = joined.select(
        "incident",
        F.nullif(F.col("_reason"), F.lit("")).alias("reason"),
        problem.alias("problem"),
        "total_usuarios",
    ).where(F.col("problem").isNotNull())
    return flagged.groupBy("incident", "reason", "problem").agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("total_usuarios").alias("riders")
    )


def day_type_conflicts(silver: DataFrame) -> DataFrame:
    """Service dates carrying more than one day-type code across trips.

    Trips are first reduced to one row per (date, code), so the per-date step only sees the
    handful of codes a date carries.
    """
    per_code = (
        silver.where(F.col("viagem").isNotNull())
        .select("viagem", day_type_code("tipo_dia").alias("code"))
        .where(F.col("code").isNotNull())
        .groupBy("viagem", "code")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_date = per_code.groupBy("viagem").agg(
        F.array_sort(F.collect_list("code")).alias("codes"),
        F.sum("_n").alias("n_trips"),
        F.max(F.struct(F.col("_n"), (-F.col("code")).alias("_neg"))).alias("_top"),
    )
    return per_date.where(F.size("codes") >= 2).select(
        "viagem", "codes", "n_trips", (F.col("n_trips") - F.col("_top._n")).alias("n_minority")
    )


# --- DuckDB reference SQL over trip_log -----------------------------------------------------
# Each constant states one summary independently of the DataFrame code, for tests.


def _with_silver(select: str) -> str:
    from transit_lake.operators.cleaning import SILVER_TRIPS_SQL

    return f"WITH silver AS ({SILVER_TRIPS_SQL})\n{select}"


DAY_TYPE_CODE_SQL = (
    "CASE WHEN regexp_full_match(trim(tipo_dia), '[0-9]+') THEN TRY_CAST(trim(tipo_dia) AS INTEGER) END"
)
INCIDENT_CODE_SQL = "upper(trim(ocorrencia))"

MONTH_SQL = "CAST(date_trunc('month', viagem) AS DATE)"

PEAK_HOUR_PROFILE_SQL = _with_silver(f"""
SELECT {DAY_TYPE_CODE_SQL} AS day_type, CAST(hour(saida_ts) AS INTEGER) AS hour,
       count(*) AS n_trips, CAST(sum(total_usuarios) AS BIGINT) AS riders,
       avg(total_usuarios) AS avg_riders
FROM silver WHERE saida_ts IS NOT NULL GROUP BY 1, 2
""")

CLOSED_TRIP_SHARE_SQL = _with_silver(f"""
SELECT linha, {MONTH_SQL} AS month, count(*) AS n_trips,
       count(*) FILTER (WHERE indicador_fechamento = 'F') AS n_closed,
       CAST(count(*) FILTER (WHERE indicador_fechamento = 'F') AS DOUBLE) / count(*) AS closed_share
FROM silver WHERE viagem IS NOT NULL GROUP BY 1, 2
""")

CLOSING_DATE_SQL = (
    "CASE WHEN regexp_full_match(replace(data_fechamento, '-', '/'), '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
    "THEN CAST(try_strptime(replace(data_fechamento, '-', '/'), '%d/%m/%Y') AS DATE) END"
)

CLOSING_LAG_BY_MONTH_SQL = _with_silver(f"""
SELECT month, count(*) AS n_closed, count(lag) AS n_dated, avg(lag) AS avg_lag_days,
       max(lag) AS max_lag_days,
       count(*) FILTER (WHERE lag BETWEEN 0 AND 3) AS n_prompt,
       count(*) FILTER (WHERE lag < 0) AS n_before_service
FROM (SELECT {MONTH_SQL} AS month, CAST(date_diff('day', viagem, {CLOSING_DATE_SQL}) AS INTEGER) AS lag
      FROM silver WHERE viagem IS NOT NULL AND indicador_fechamento = 'F')
GROUP BY 1
""")

RIDERS_PER_KM_BY_LINE_SQL = _with_silver(f"""
SELECT linha, month, n_trips, km, riders,
       CASE WHEN km IS NULL OR km = 0 THEN NULL ELSE riders / km END AS riders_per_km
FROM (SELECT linha, {MONTH_SQL} AS month, count(*) AS n_trips, sum({DISTANCE_SQL}) / 1000 AS km,
             CAST(sum(total_usuarios) AS BIGINT) AS riders
      FROM silver
      WHERE viagem IS NOT NULL AND linha IS NOT NULL AND {DISTANCE_SQL} IS NOT NULL
        AND {INCIDENT_CODE_SQL} IS DISTINCT FROM 'VN' GROUP BY 1, 2)
""")

WEEKDAY_DEMAND_SQL = _with_silver("""
SELECT CAST(isodow(viagem) AS INTEGER) AS weekday, count(DISTINCT viagem) AS n_dates, count(*) AS n_trips,
       CAST(sum(total_usuarios) AS BIGINT) AS riders,
       CAST(sum(total_usuarios) AS DOUBLE) / count(DISTINCT viagem) AS riders_per_date,
       isodow(viagem) IN (6, 7) AS is_weekend
FROM silver WHERE viagem IS NOT NULL GROUP BY 1, 6
""")

OPERATOR_SUMMARY_SQL = _with_silver(f"""
SELECT concessionaria, count(DISTINCT linha) AS n_lines, count(DISTINCT veiculo) AS n_vehicles,
       count(*) AS n_trips, CAST(sum(total_usuarios) AS BIGINT) AS riders,
       CAST(sum(total_usuarios) AS BIGINT) * CAST(6.25 AS DOUBLE) AS revenue,
       count(*) FILTER (WHERE {INCIDENT_CODE_SQL} = 'VI') AS n_vi,
       count(*) FILTER (WHERE {INCIDENT_CODE_SQL} = 'VN') AS n_vn
FROM silver GROUP BY 1
""")

RIDERSHIP_CUBE_SQL = _with_silver(f"""
SELECT month, linha, day_type, CAST(GROUPING(month, linha, day_type) AS INTEGER) AS gid,
       count(*) AS n_trips, CAST(sum(total_usuarios) AS BIGINT) AS riders
FROM (SELECT {MONTH_SQL} AS month, linha, {DAY_TYPE_CODE_SQL} AS day_type, total_usuarios
      FROM silver WHERE viagem IS NOT NULL)
GROUP BY CUBE (month, linha, day_type)
""")

WEEKDAY_PIVOT_BY_LINE_SQL = _with_silver("""
SELECT linha,
       CAST(sum(total_usuarios) FILTER (WHERE isodow(viagem) = 1) AS BIGINT) AS mon,
       CAST(sum(total_usuarios) FILTER (WHERE isodow(viagem) = 2) AS BIGINT) AS tue,
       CAST(sum(total_usuarios) FILTER (WHERE isodow(viagem) = 3) AS BIGINT) AS wed,
       CAST(sum(total_usuarios) FILTER (WHERE isodow(viagem) = 4) AS BIGINT) AS thu,
       CAST(sum(total_usuarios) FILTER (WHERE isodow(viagem) = 5) AS BIGINT) AS fri,
       CAST(sum(total_usuarios) FILTER (WHERE isodow(viagem) = 6) AS BIGINT) AS sat,
       CAST(sum(total_usuarios) FILTER (WHERE isodow(viagem) = 7) AS BIGINT) AS sun,
       CAST(sum(total_usuarios) AS BIGINT) AS total
FROM silver WHERE viagem IS NOT NULL GROUP BY 1
""")

LINE_MONTHLY_RIDERSHIP_SQL = _with_silver(f"""
SELECT linha, {MONTH_SQL} AS month, count(*) AS n_trips, count(DISTINCT veiculo) AS n_vehicles,
       CAST(sum(total_usuarios) AS BIGINT) AS riders,
       CAST(sum(total_usuarios) AS BIGINT) * CAST(6.25 AS DOUBLE) AS revenue
FROM silver WHERE viagem IS NOT NULL GROUP BY 1, 2
""")

TOP_LINES_BY_MONTH_SQL = _with_silver(f"""
SELECT month, CAST(rank AS INTEGER) AS rank, linha, riders FROM (
  SELECT month, linha, riders,
         row_number() OVER (PARTITION BY month ORDER BY riders DESC, linha ASC) AS rank
  FROM (SELECT {MONTH_SQL} AS month, linha, CAST(sum(total_usuarios) AS BIGINT) AS riders
        FROM silver WHERE viagem IS NOT NULL AND linha IS NOT NULL GROUP BY 1, 2)
  WHERE riders IS NOT NULL
) WHERE rank <= 10
""")

DAILY_NETWORK_TOTALS_SQL = _with_silver("""
SELECT viagem, count(*) AS n_trips, count(DISTINCT linha) AS n_lines, count(DISTINCT veiculo) AS n_vehicles,
       CAST(sum(total_usuarios) AS BIGINT) AS riders,
       CAST(sum(total_usuarios) AS BIGINT) * CAST(6.25 AS DOUBLE) AS revenue,
       count(*) FILTER (WHERE trim(ocorrencia) <> '') AS n_incidents
FROM silver WHERE viagem IS NOT NULL GROUP BY 1
""")

INCIDENT_RATE_BY_LINE_SQL = _with_silver(f"""
SELECT linha, count(*) AS n_trips,
       count(*) FILTER (WHERE {INCIDENT_CODE_SQL} = 'VI') AS n_vi,
       count(*) FILTER (WHERE {INCIDENT_CODE_SQL} = 'VN') AS n_vn,
       1000.0 * count(*) FILTER (WHERE {INCIDENT_CODE_SQL} IN ('VI', 'VN')) / count(*) AS rate_per_1000
FROM silver GROUP BY 1
""")

def _reason_list_sql() -> str:
    """The incident reason code list as a DuckDB VALUES list (code, incident type, label)."""
    from transit_lake.operators.dimensions import INCIDENT_REASONS

    def text(value: str) -> str:
        return "'" + value.replace("'", "''") + "'"

    rows = ", ".join(f"({text(c)}, {text(t)}, {text(d)})" for c, t, d in INCIDENT_REASONS)
    return f"reasons(code, incident_type, descricao) AS (VALUES {rows})"


REASON_CODE_RANKING_SQL = _with_silver(f"""
, {_reason_list_sql()},
per_code AS (
  SELECT upper(trim(justificativa)) AS code, count(*) AS n_trips,
         CAST(sum(total_usuarios) AS BIGINT) AS riders_affected
  FROM silver WHERE {INCIDENT_CODE_SQL} IN ('VI', 'VN') GROUP BY 1)
SELECT p.code, p.n_trips, p.riders_affected,
       CAST(p.n_trips AS DOUBLE) / sum(p.n_trips) OVER () AS share, r.descricao,
       CAST(row_number() OVER (ORDER BY p.n_trips DESC, p.code ASC NULLS LAST) AS INTEGER) AS rank
FROM per_code p LEFT JOIN reasons r ON p.code = r.code
""")

INCIDENT_REASON_MISMATCH_SQL = _with_silver(f"""
, {_reason_list_sql()},
rows AS (
  SELECT {INCIDENT_CODE_SQL} AS incident, upper(trim(justificativa)) AS reason, total_usuarios
  FROM silver WHERE {INCIDENT_CODE_SQL} IN ('VI', 'VN')),
flagged AS (
  SELECT incident, nullif(reason, '') AS reason,
         CASE WHEN reason IS NULL OR reason = '' THEN 'missing'
              WHEN r.code IS NULL THEN 'unknown'
              WHEN r.incident_type <> incident THEN 'wrong_type' END AS problem,
         total_usuarios
  FROM rows LEFT JOIN reasons r ON rows.reason = r.code)
SELECT incident, reason, problem, count(*) AS n_trips, CAST(sum(total_usuarios) AS BIGINT) AS riders
FROM flagged WHERE problem IS NOT NULL GROUP BY 1, 2, 3
""")

TRIPS_AFTER_MIDNIGHT_SQL = _with_silver("""
SELECT linha, count(*) AS n_trips, count(*) FILTER (WHERE chegada_ts < saida_ts) AS n_after_midnight,
       CAST(count(*) FILTER (WHERE chegada_ts < saida_ts) AS DOUBLE) / count(*) AS share
FROM silver WHERE saida_ts IS NOT NULL AND chegada_ts IS NOT NULL GROUP BY 1
""")

TURNSTILE_CONSISTENCY_SQL = _with_silver("""
SELECT linha, count(*) AS n_checked,
       count(*) FILTER (WHERE CAST(catraca_chegada AS BIGINT) - catraca_saida <> total_usuarios) AS n_mismatch,
       count(*) FILTER (WHERE CAST(catraca_chegada AS BIGINT) - catraca_saida < 0) AS n_negative,
       CAST(count(*) FILTER (WHERE CAST(catraca_chegada AS BIGINT) - catraca_saida <> total_usuarios) AS DOUBLE)
         / count(*) AS mismatch_share
FROM silver
WHERE catraca_saida IS NOT NULL AND catraca_chegada IS NOT NULL AND total_usuarios IS NOT NULL
GROUP BY 1
""")

DURATION_SQL = (
    "CAST(epoch(chegada_ts) - epoch(saida_ts) AS BIGINT) // 60"
    " + CASE WHEN chegada_ts < saida_ts THEN 1440 ELSE 0 END"
)

TRIP_DURATION_STATS_SQL = _with_silver(f"""
, d AS (SELECT linha, {DURATION_SQL} AS duration FROM silver
           WHERE saida_ts IS NOT NULL AND chegada_ts IS NOT NULL),
     ranked AS (SELECT linha, duration,
                       count(*) OVER (PARTITION BY linha ORDER BY duration
                                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto,
                       count(*) OVER (PARTITION BY linha) AS n
                FROM d)
SELECT linha, max(n) AS n, min(duration) AS min_min, max(duration) AS max_min, avg(duration) AS avg_min,
       min(duration) FILTER (WHERE upto >= 0.5 * n) AS median_min,
       min(duration) FILTER (WHERE upto >= 0.9 * n) AS p90_min
FROM ranked GROUP BY 1
""")

HEADWAY_BY_LINE_HOUR_SQL = _with_silver("""
SELECT viagem, linha, sublinha, pc, CAST(hour(saida_ts) AS INTEGER) AS hour, count(*) AS n_gaps,
       avg(gap) AS avg_headway_min, max(gap) AS max_headway_min
FROM (SELECT viagem, linha, sublinha, pc, saida_ts,
             CAST(epoch(saida_ts) - epoch(lag(saida_ts) OVER (PARTITION BY viagem, linha, sublinha, pc
                                                            ORDER BY saida_ts)) AS BIGINT) // 60 AS gap
      FROM silver WHERE viagem IS NOT NULL AND saida_ts IS NOT NULL)
WHERE gap IS NOT NULL GROUP BY 1, 2, 3, 4, 5
""")

LINE_DIMENSION_SQL = _with_silver(f"""
, lines AS (SELECT * FROM silver WHERE linha IS NOT NULL),
     lengths AS (SELECT linha, len, count(*) AS n FROM (
                   SELECT linha, {DISTANCE_SQL} AS len FROM lines) WHERE len IS NOT NULL GROUP BY 1, 2),
     best AS (SELECT linha, len AS route_length_m FROM (
                SELECT *, row_number() OVER (PARTITION BY linha ORDER BY n DESC, len ASC) AS pick
                FROM lengths) WHERE pick = 1)
SELECT l.linha,
       coalesce(list_sort(list_distinct(list(sublinha) FILTER (WHERE sublinha IS NOT NULL))), []) AS sublines,
       coalesce(list_sort(list_distinct(list(concessionaria) FILTER (WHERE concessionaria IS NOT NULL))), [])
         AS operators,
       min(viagem) AS first_date, max(viagem) AS last_date, count(DISTINCT viagem) AS n_service_days,
       any_value(b.route_length_m) AS route_length_m
FROM lines l LEFT JOIN best b ON l.linha = b.linha GROUP BY l.linha
""")

DAY_TYPE_CONFLICTS_SQL = _with_silver(f"""
, c AS (SELECT viagem, {DAY_TYPE_CODE_SQL} AS code, count(*) AS n FROM silver
           WHERE viagem IS NOT NULL AND {DAY_TYPE_CODE_SQL} IS NOT NULL GROUP BY 1, 2)
SELECT viagem, list_sort(list(code)) AS codes, CAST(sum(n) AS BIGINT) AS n_trips,
       CAST(sum(n) - max(n) AS BIGINT) AS n_minority
FROM c GROUP BY 1 HAVING count(*) >= 2
""")
