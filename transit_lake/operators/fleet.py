"""The fleet in time: vehicles on the road at once, buses left idle, replacements and conflicting trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transit_lake.functions.parsing import incident_code
from transit_lake.functions.time import minutes_between
from transit_lake.operators.cleaning import SILVER_TRIPS_SQL
from transit_lake.operators.timetable import was_run

# A vehicle's trips are matched within such stretches of time, so that no vehicle's history has to fit one task.
CONFLICT_BIN_SECONDS = 3 * 3600


def trimmed(column: str) -> Column:
    """The text without outer spaces, NULL when nothing is left."""
    return F.nullif(F.trim(column), F.lit(""))


def next_day_arrival() -> Column:
    """The arrival, moved to the next day when its clock time is earlier than the departure's."""
    return F.when(F.col("chegada_ts") < F.col("saida_ts"), F.timestamp_seconds(F.unix_seconds("chegada_ts") + 86400)).otherwise(F.col("chegada_ts"))


def trips_on_the_road(silver: DataFrame) -> DataFrame:
    """Trips that were run by a known vehicle and took some time, with their true ``arrival``."""
    timed = silver.where(was_run() & F.col("veiculo").isNotNull() & (F.col("saida_ts") != F.col("chegada_ts")))
    return timed.withColumn("arrival", next_day_arrival())


def peak_vehicle_requirement(silver: DataFrame) -> DataFrame:
    """Most vehicles that each operator had on the road at one moment, per service date.

    Each vehicle's day is first reduced to one row per departure minute and cut into stretches that
    don't overlap. These add one vehicle at their start and take it away at their end; the changes are
    summed per minute, and only those sums (two days of minutes at most) are ordered and added up.
    """
    day, vehicle = ["concessionaria", "viagem"], ["concessionaria", "viagem", "veiculo"]
    starts = (
        trips_on_the_road(silver).where("viagem IS NOT NULL")
        .groupBy(*vehicle, F.unix_seconds("saida_ts").alias("start")).agg(F.max(F.unix_seconds("arrival")).alias("end"))
    )
    earlier = Window.partitionBy(*vehicle).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    stretches = starts.withColumn("covered", F.max("end").over(earlier)).withColumn("free", F.greatest("start", "covered")).where("end > free")
    changes = stretches.select(
        *day,
        F.explode(F.array(
            F.struct(F.col("free").alias("at"), F.lit(1).alias("change"), F.col("covered").isNull().cast("int").alias("new")),
            F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("new")),
        )).alias("event"),
    )
    minutes = changes.groupBy(*day, "event.at").agg(F.sum("event.change").alias("change"), F.sum("event.new").alias("new"))
    running = F.sum("change").over(Window.partitionBy(*day).orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    peak = F.max(F.struct("running", (-F.col("at")).alias("at")))
    return (
        minutes.withColumn("running", running).groupBy(*day).agg(peak.alias("peak"), F.sum("new").alias("n_vehicles"))
        .select(*day, F.col("peak.running").alias("peak_vehicles"), F.timestamp_seconds(-F.col("peak.at")).alias("peak_start"), "n_vehicles")
    )


def register_rows(register: DataFrame) -> DataFrame:
    """(vehicle, operator, first_day, last_day) of the register rows with a vehicle and an operator.

    An unknown start lies before all dates and a missing end after them.
    """
    return register.select(
        trimmed("veiculo").alias("vehicle"), trimmed("concessionaria").alias("operator"),
        F.coalesce("in_service_from", F.lit("0001-01-01").cast("date")).alias("first_day"),
        F.coalesce("in_service_to", F.lit("9999-12-31").cast("date")).alias("last_day"),
    ).where("vehicle IS NOT NULL AND operator IS NOT NULL").distinct()


def registered_periods(register: DataFrame) -> DataFrame:
    """(vehicle, operator, first_day, last_day): when each vehicle was registered, overlaps merged."""
    own = Window.partitionBy("vehicle", "operator").orderBy("first_day", "last_day")
    reached = F.max("last_day").over(own.rowsBetween(Window.unboundedPreceding, -1))
    return (
        register_rows(register).where("first_day <= last_day")
        .withColumn("new", F.coalesce(F.col("first_day") > reached, F.lit(True)).cast("int"))
        .withColumn("period", F.sum("new").over(own.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("vehicle", "operator", "period").agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        .drop("period")
    )


def fleet_daily_availability(silver: DataFrame, register: DataFrame) -> DataFrame:
    """Registered, running and idle vehicles per operator and service date.

    Registered vehicles are counted by the days on which their number changes, so vehicles and dates
    are never multiplied; only these steps, a few per operator, meet the list of dates.
    """
    days = silver.where("viagem IS NOT NULL").groupBy(F.col("viagem").alias("data"), trimmed("veiculo").alias("vehicle")).agg(F.max(was_run()).alias("run")).checkpoint()
    periods = registered_periods(register).checkpoint()
    ends = F.when(F.col("last_day") < F.lit("9999-12-31").cast("date"), F.date_add("last_day", 1))
    steps = (
        periods.select("operator", F.explode(F.array(F.struct(F.col("first_day").alias("at"), F.lit(1).alias("n")), F.struct(ends.alias("at"), F.lit(-1).alias("n")))).alias("step"))
        .where("step.at IS NOT NULL")
        .groupBy("operator", "step.at").agg(F.sum("step.n").alias("n"))
    )
    in_order = Window.partitionBy("operator").orderBy("at")
    steps = steps.withColumn("n_registered", F.sum("n").over(in_order)).withColumn("until", F.lead("at").over(in_order)).where("n_registered > 0")
    dates = days.select("data").distinct()
    registered = steps.join(F.broadcast(dates), (F.col("data") >= F.col("at")) & (F.col("until").isNull() | (F.col("data") < F.col("until"))))
    running = (
        days.where("run AND vehicle IS NOT NULL").join(periods, "vehicle").where("data BETWEEN first_day AND last_day")
        .groupBy("data", "operator").agg(F.count("*").alias("n_in_service"))
    )
    in_service = F.coalesce("n_in_service", F.lit(0))
    return registered.join(running, ["data", "operator"], "left").select(
        "data", F.col("operator").alias("concessionaria"), "n_registered", in_service.alias("n_in_service"), (F.col("n_registered") - in_service).alias("n_idle")
    )


def fleet_register_audit(silver: DataFrame, register: DataFrame) -> DataFrame:
    """Vehicles that ran for an operator on dates for which they weren't registered to it, and why.

    The problem is ``other_operator`` when the vehicle was registered to another one on that date,
    ``out_of_period`` when it was registered only on other dates, else ``unregistered``. Trips are summed
    per vehicle and date before they meet the register, of which each vehicle has a few rows.
    """
    day = ["concessionaria", "veiculo", "viagem"]
    days = (
        silver.where(was_run() & F.col("viagem").isNotNull())
        .select(trimmed("concessionaria").alias("concessionaria"), trimmed("veiculo").alias("veiculo"), "viagem", "total_usuarios")
        .where("concessionaria IS NOT NULL AND veiculo IS NOT NULL")
        .groupBy(*day).agg(F.count("*").alias("n"), F.sum("total_usuarios").alias("riders"))
    )
    holds = F.coalesce(F.col("viagem").between(F.col("first_day"), F.col("last_day")), F.lit(False))
    judged = days.join(register_rows(register), F.col("veiculo") == F.col("vehicle"), "left").groupBy(*day, "n", "riders").agg(
        F.bool_or(holds & (F.col("operator") == F.col("concessionaria"))).alias("in_order"), F.bool_or(holds).alias("elsewhere"), F.count("vehicle").alias("rows")
    )
    problem = F.when(F.col("elsewhere"), "other_operator").when(F.col("rows") > 0, "out_of_period").otherwise("unregistered")
    return (
        judged.where(~F.coalesce("in_order", F.lit(False)))
        .groupBy("concessionaria", "veiculo", problem.alias("problem"))
        .agg(F.sum("n").alias("n_trips"), F.min("viagem").alias("first_date"), F.max("viagem").alias("last_date"), F.sum("riders").alias("riders"))
    )


def service_recovery_time(silver: DataFrame) -> DataFrame:
    """For every interrupted trip, when another vehicle next served its line in the same direction.

    An as-of match in sorted passes. Departures that can be a replacement are first reduced to one row
    per line, direction and minute, with the least and greatest vehicle. Runs of minutes served by one
    and the same vehicle tell where the next other vehicle comes, so nothing is searched pair by pair.
    """
    line, code = ["linha", "pc"], incident_code("ocorrencia")
    trips = silver.where("linha IS NOT NULL AND saida_ts IS NOT NULL").withColumn("vehicle", trimmed("veiculo"))
    served = (
        trips.where(~F.coalesce(code.isin("VI", "VN"), F.lit(False)) & F.col("vehicle").isNotNull())
        .groupBy(*line, "saida_ts").agg(F.min("vehicle").alias("low"), F.max("vehicle").alias("high"))
    )
    forward, backward = Window.partitionBy(*line).orderBy("saida_ts"), Window.partitionBy(*line).orderBy(F.desc("saida_ts"))
    alone = F.when(F.col("low") == F.col("high"), F.col("low"))
    later = backward.rowsBetween(Window.unboundedPreceding, -1)
    served = (
        served.withColumn("same", F.coalesce(alone == F.lag(alone).over(forward), F.lit(False)))
        .withColumn("other", F.last(F.when(~F.col("same"), F.col("saida_ts")), ignorenulls=True).over(later))
        .select(*line, "saida_ts", F.struct("saida_ts", "low", "high", "other").alias("next"))
    )
    interrupted = trips.where(code == "VI").select("viagem", "linha", "sublinha", "saida_ts", "chegada_ts", "pc", "vehicle", F.lit(True).alias("interrupted"))
    # At equal times the interrupted trip comes first, going backward: its replacement must be later.
    passed = Window.partitionBy(*line).orderBy(F.desc("saida_ts"), F.col("interrupted").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    matched = interrupted.unionByName(served, allowMissingColumns=True).withColumn("next", F.last("next", ignorenulls=True).over(passed)).where("interrupted")
    own = (F.col("next.low") == F.col("vehicle")) & (F.col("next.high") == F.col("vehicle"))
    found = matched.withColumn("next_departure", F.when(own, F.col("next.other")).otherwise(F.col("next.saida_ts")))
    return found.select(
        "viagem", "linha", "sublinha", "saida_ts", "chegada_ts", "pc", "next_departure", minutes_between("saida_ts", "next_departure").alias("recovery_min")
    )


def vehicle_trip_conflicts(silver: DataFrame, bin_seconds: int = CONFLICT_BIN_SECONDS) -> DataFrame:
    """Pairs of trips that put one vehicle on two lines at the same time.

    Every trip enters the time bins that it touches and meets only trips of its vehicle there. A pair is
    reported in the bin in which its later departure lies, which both trips touch, so it appears once.
    The trips are stored first, so that the two sides of the join don't each build them anew.
    """
    start, end = F.unix_seconds("saida_ts"), F.unix_seconds("arrival")
    bins = F.sequence(F.floor(start / bin_seconds), F.floor((end - 1) / bin_seconds))
    trips = (
        trips_on_the_road(silver).select("linha", "sublinha", "saida_ts", "arrival", trimmed("veiculo").alias("veiculo"), F.trim("linha").alias("line"))
        .where("linha IS NOT NULL AND veiculo IS NOT NULL")
        .checkpoint()
        .withColumn("bin", F.explode(bins))
    )
    a, b = trips.alias("a"), trips.alias("b")
    first = (F.col("a.saida_ts") < F.col("b.saida_ts")) | ((F.col("a.saida_ts") == F.col("b.saida_ts")) & (F.col("a.line") < F.col("b.line")))
    meet = (F.col("a.veiculo") == F.col("b.veiculo")) & (F.col("a.bin") == F.col("b.bin")) & (F.col("a.line") != F.col("b.line"))
    once = F.floor(F.unix_seconds("b.saida_ts") / bin_seconds) == F.col("b.bin")
    pairs = a.join(b, meet & first & once & (F.col("b.saida_ts") < F.col("a.arrival")))
    sides = [F.col(f"{side}.{column}").alias(f"{name}_{side}") for side in "ab" for column, name in (("linha", "linha"), ("sublinha", "sublinha"), ("saida_ts", "departure"), ("arrival", "arrival"))]
    return pairs.select("a.veiculo", *sides, minutes_between("b.saida_ts", F.least("a.arrival", "b.arrival")).alias("overlap_min"))


_ROAD_SQL = f"""
SELECT *, CASE WHEN chegada_ts < saida_ts THEN chegada_ts + INTERVAL 1 DAY ELSE chegada_ts END AS arrival
FROM ({SILVER_TRIPS_SQL})
WHERE veiculo IS NOT NULL AND saida_ts <> chegada_ts AND upper(trim(ocorrencia)) IS DISTINCT FROM 'VN'
"""

# DuckDB SQL over trip_log: vehicles counted anew at every departure of the operator's day.
PEAK_VEHICLE_REQUIREMENT_SQL = f"""
WITH trips AS ({_ROAD_SQL}),
moments AS (SELECT DISTINCT concessionaria, viagem, saida_ts AS moment FROM trips WHERE viagem IS NOT NULL),
counts AS (
  SELECT m.concessionaria, m.viagem, moment, count(DISTINCT veiculo) AS n
  FROM moments m JOIN trips t ON m.concessionaria IS NOT DISTINCT FROM t.concessionaria AND m.viagem = t.viagem
   AND moment >= saida_ts AND moment < arrival
  GROUP BY ALL
), peaks AS (SELECT concessionaria, viagem, max(n) AS peak, arg_max(moment, (n, -epoch(moment))) AS peak_start FROM counts GROUP BY ALL)
SELECT p.concessionaria, p.viagem, peak, peak_start, count(DISTINCT veiculo)
FROM peaks p JOIN trips t ON p.concessionaria IS NOT DISTINCT FROM t.concessionaria AND p.viagem = t.viagem GROUP BY ALL
"""

# DuckDB SQL over trip_log and fleet_register: every registered vehicle listed for every date.
FLEET_DAILY_AVAILABILITY_SQL = f"""
WITH trips AS ({SILVER_TRIPS_SQL}),
ran AS (SELECT DISTINCT viagem AS data, trim(veiculo) AS vehicle FROM trips WHERE upper(trim(ocorrencia)) IS DISTINCT FROM 'VN'),
registered AS (
  SELECT DISTINCT data, trim(concessionaria) AS operator, trim(veiculo) AS vehicle
  FROM fleet_register JOIN (SELECT DISTINCT viagem AS data FROM trips WHERE viagem IS NOT NULL)
    ON data >= coalesce(in_service_from, data) AND data <= coalesce(in_service_to, data)
  WHERE trim(veiculo) <> '' AND trim(concessionaria) <> ''
)
SELECT r.data, operator, count(*), count(ran.vehicle), count(*) - count(ran.vehicle)
FROM registered r LEFT JOIN ran ON r.data = ran.data AND r.vehicle = ran.vehicle GROUP BY r.data, operator
"""

# DuckDB SQL over trip_log and fleet_register: the register searched anew for every trip.
FLEET_REGISTER_AUDIT_SQL = f"""
WITH trips AS (
  SELECT row_number() OVER () AS trip, trim(concessionaria) AS operator, trim(veiculo) AS vehicle, viagem, total_usuarios
  FROM ({SILVER_TRIPS_SQL})
  WHERE viagem IS NOT NULL AND upper(trim(ocorrencia)) IS DISTINCT FROM 'VN' AND trim(concessionaria) <> '' AND trim(veiculo) <> ''
), register AS (
  SELECT trim(concessionaria) AS owner, trim(veiculo) AS vehicle, in_service_from AS a, in_service_to AS b
  FROM fleet_register WHERE trim(concessionaria) <> '' AND trim(veiculo) <> ''
), known AS (SELECT trip FROM trips SEMI JOIN register USING (vehicle)),
held AS (
  SELECT trip, max(CAST(owner = operator AS INTEGER)) AS own
  FROM trips JOIN register USING (vehicle) WHERE (a IS NULL OR a <= viagem) AND (b IS NULL OR b >= viagem) GROUP BY trip
)
SELECT operator, vehicle,
       CASE WHEN own = 0 THEN 'other_operator' WHEN trip IN (SELECT trip FROM known) THEN 'out_of_period' ELSE 'unregistered' END AS problem,
       count(*), min(viagem), max(viagem), sum(total_usuarios)
FROM trips LEFT JOIN held USING (trip) WHERE own IS DISTINCT FROM 1 GROUP BY ALL
"""

# DuckDB SQL over trip_log: the earliest of all later trips that qualify, for each interrupted one.
SERVICE_RECOVERY_TIME_SQL = f"""
WITH trips AS (
  SELECT row_number() OVER () AS trip, *, upper(trim(ocorrencia)) AS code, nullif(trim(veiculo), '') AS vehicle
  FROM ({SILVER_TRIPS_SQL}) WHERE linha IS NOT NULL AND saida_ts IS NOT NULL
), found AS (
  SELECT x.trip, min(y.saida_ts) AS next_departure
  FROM trips x JOIN trips y ON x.linha = y.linha AND x.pc IS NOT DISTINCT FROM y.pc AND y.saida_ts > x.saida_ts
   AND y.vehicle IS NOT NULL AND (x.vehicle IS NULL OR x.vehicle <> y.vehicle)
  WHERE x.code = 'VI' AND (y.code IS NULL OR y.code NOT IN ('VI', 'VN')) GROUP BY x.trip
)
SELECT viagem, linha, sublinha, saida_ts, chegada_ts, pc, next_departure, date_diff('minute', saida_ts, next_departure)
FROM trips LEFT JOIN found USING (trip) WHERE code = 'VI'
"""

# DuckDB SQL over trip_log: every two trips of a vehicle compared.
VEHICLE_TRIP_CONFLICTS_SQL = f"""
WITH trips AS (SELECT *, trim(veiculo) AS vehicle, trim(linha) AS line FROM ({_ROAD_SQL}) WHERE linha IS NOT NULL AND trim(veiculo) <> '')
SELECT a.vehicle, a.linha, a.sublinha, a.saida_ts, a.arrival, b.linha, b.sublinha, b.saida_ts, b.arrival,
       date_diff('minute', b.saida_ts, least(a.arrival, b.arrival))
FROM trips a JOIN trips b ON a.vehicle = b.vehicle AND a.line <> b.line AND b.saida_ts < a.arrival
 AND (a.saida_ts < b.saida_ts OR (a.saida_ts = b.saida_ts AND a.line < b.line))
"""
