"""Vehicle-level views: daily utilisation, duty blocks, line switches, failures and the
line network formed by shared vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transit_lake.functions.parsing import is_non_blank, parse_decimal


def vehicle_line_switches(silver: DataFrame) -> DataFrame:
    """Vehicles that served more than one line on the same service date."""
    return (
        silver.where(
            F.col("veiculo").isNotNull() & F.col("viagem").isNotNull() & F.col("linha").isNotNull()
        )
        .groupBy("veiculo", "viagem")
        .agg(F.array_sort(F.collect_set("linha")).alias("lines"), F.count(F.lit(1)).alias("n_trips"))
        .where(F.size("lines") >= 2)
    )


def vehicle_daily_utilisation(silver: DataFrame) -> DataFrame:
    """Per vehicle and date: trips, lines, first departure, last arrival, distance and riders."""
    return (
        silver.where(F.col("veiculo").isNotNull() & F.col("viagem").isNotNull())
        .groupBy("veiculo", "viagem")
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.count_distinct("linha").alias("n_lines"),
            F.min("saida_ts").alias("first_departure"),
            F.max("chegada_ts").alias("last_arrival"),
            F.sum(parse_decimal("extensao")).alias("distance_m"),
            F.sum("total_usuarios").alias("riders"),
        )
    )


def mechanical_failures_by_vehicle(silver: DataFrame) -> DataFrame:
    """Vehicles with mechanical failures on incident trips: count, trips, rate, first and last."""
    failure = (F.col("falha_mecanica") == "S") & is_non_blank("ocorrencia")
    return (
        silver.where(F.col("veiculo").isNotNull())
        .groupBy("veiculo")
        .agg(
            F.count_if(failure).alias("n_failures"),
            F.count(F.lit(1)).alias("n_trips"),
            F.min(F.when(failure, F.col("viagem"))).alias("first_failure"),
            F.max(F.when(failure, F.col("viagem"))).alias("last_failure"),
        )
        .where(F.col("n_failures") > 0)
        .select(
            "veiculo",
            "n_failures",
            "n_trips",
            (F.col("n_failures") / F.col("n_trips")).alias("failure_rate"),
            "first_failure",
            "last_failure",
        )
    )


def vehicle_duty_blocks(silver: DataFrame, break_minutes: int = 60) -> DataFrame:
    """Split each vehicle's day into duty blocks separated by breaks over ``break_minutes``.

    Trips are ordered per (vehicle, date) by departure, arrival (NULL last) and line; a trip
    starts a block when it is the first, when the previous trip's arrival is NULL, or when it
    departs more than ``break_minutes`` after that arrival.

    Departures are whole minutes on the service date, so the work is done per departure
    minute and no vehicle-day is ever ordered trip by trip:

    1. identical trips merge into runs with a count, and runs into one row per (vehicle,
       date, minute) holding its trips with and without an arrival, the arrival of its last
       trip with one, its lines, and its no-arrival runs in order (one entry per line), all
       with map-side partial aggregation;
    2. inside a minute only the trips after the first no-arrival trip start blocks (an
       arrival is never before its own departure), so a window over at most 1,440 minutes
       per vehicle-day numbers the blocks;
    3. the minute's first trips form its main block, and each further no-arrival trip a block
       of its own, produced by exploding block ranges per run.
    """
    trips = silver.where(
        F.col("veiculo").isNotNull() & F.col("viagem").isNotNull() & F.col("saida_ts").isNotNull()
    )
    arrival = F.when(
        F.col("chegada_ts") < F.col("saida_ts"), F.col("chegada_ts") + F.expr("INTERVAL 1 DAY")
    ).otherwise(F.col("chegada_ts"))
    runs = (
        trips.groupBy("veiculo", "viagem", "saida_ts", "chegada_ts", "linha")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_arrival", arrival)
    )
    known = F.col("_arrival").isNotNull()
    in_order = F.struct(F.col("chegada_ts"), F.col("linha").isNull(), F.col("linha"))
    minutes = runs.groupBy("veiculo", "viagem", "saida_ts").agg(
        F.sum(F.when(known, F.col("_n")).otherwise(0)).alias("_n_known"),
        F.sum(F.when(~known, F.col("_n")).otherwise(0)).alias("_n_open"),
        F.max_by("_arrival", F.when(known, in_order)).alias("_last_known"),
        F.collect_set(F.when(known, F.col("linha"))).alias("_known_lines"),
        F.array_sort(
            F.collect_list(
                F.when(~known, F.struct(F.col("linha").isNull().alias("_null_line"), "linha", "_n"))
            )
        ).alias("_open_runs"),
    )
    order = Window.partitionBy("veiculo", "viagem").orderBy("saida_ts")
    end_arrival = F.when(F.col("_n_open") > 0, F.lit(None)).otherwise(F.col("_last_known"))
    prev_end = F.lag(end_arrival).over(order)
    seq = F.row_number().over(order)
    starts_first = F.when(
        (seq == 1)
        | prev_end.isNull()
        | (F.unix_seconds("saida_ts") - F.unix_seconds(prev_end) > break_minutes * 60),
        1,
    ).otherwise(0)
    extra = F.greatest(F.col("_n_open") - 1, F.lit(0))
    flagged = minutes.select(
        "*",
        end_arrival.alias("_end_arrival"),
        seq.alias("_seq"),
        (starts_first + extra).alias("_starts"),
        extra.alias("_extra"),
    )
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = flagged.withColumn(
        "_main", (F.sum("_starts").over(running) - F.col("_extra")).cast("int")
    )
    first_open_line = F.try_element_at("_open_runs", F.lit(1))["linha"]
    main_lines = F.when(
        (F.col("_n_open") > 0) & first_open_line.isNotNull(),
        F.array_union(F.col("_known_lines"), F.array(first_open_line)),
    ).otherwise(F.col("_known_lines"))
    heads = numbered.select(
        "veiculo",
        "viagem",
        F.col("_main").alias("block_no"),
        "saida_ts",
        F.col("_end_arrival").alias("_arrival"),
        "_seq",
        (F.col("_n_known") + F.least(F.col("_n_open"), F.lit(1))).alias("_trips"),
        main_lines.alias("_lines"),
    )
    # Each no-arrival run with the number of no-arrival trips before it in the minute.
    with_before = F.transform(
        "_open_runs",
        lambda run, i: F.struct(
            run["linha"].alias("linha"),
            run["_n"].alias("_n"),
            F.aggregate(F.slice("_open_runs", 1, i), F.lit(0).cast("long"), lambda acc, r: acc + r["_n"]).alias(
                "_before"
            ),
        ),
    )
    open_runs = numbered.where(F.col("_extra") > 0).select(
        "veiculo", "viagem", "saida_ts", "_seq", "_main", F.explode(with_before).alias("_run")
    )
    # No-arrival trips are numbered 1.. in the minute; trip k >= 2 is block _main + k - 1.
    first_k = F.greatest(F.col("_run._before") + 1, F.lit(2))
    last_k = F.col("_run._before") + F.col("_run._n")
    singles = open_runs.where(first_k <= last_k).select(
        "veiculo",
        "viagem",
        F.explode(
            F.sequence((F.col("_main") + first_k - 1).cast("int"), (F.col("_main") + last_k - 1).cast("int"))
        ).alias("block_no"),
        "saida_ts",
        F.lit(None).cast("timestamp").alias("_arrival"),
        "_seq",
        F.lit(1).cast("long").alias("_trips"),
        F.when(F.col("_run.linha").isNotNull(), F.array(F.col("_run.linha")))
        .otherwise(F.array().cast("array<string>"))
        .alias("_lines"),
    )
    return (
        heads.unionByName(singles)
        .groupBy("veiculo", "viagem", "block_no")
        .agg(
            F.min("saida_ts").alias("first_departure"),
            F.max_by("_arrival", "_seq").alias("last_arrival"),
            F.sum("_trips").alias("n_trips"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("_lines")))).alias("lines"),
        )
    )


def line_vehicle_components(silver: DataFrame) -> DataFrame:
    """Connected components of lines, two lines linked when some vehicle served both.

    Minimum-label propagation over the bipartite (line, vehicle) edge list: each round a
    vehicle takes the smallest label of its lines and a line the smallest label of its
    vehicles. No line-to-line pairs are ever formed, so a vehicle serving many lines costs
    one edge per line. Each round's labels (one row per line) are checkpointed to the shared
    checkpoint folder, which cuts lineage and survives executor loss. A label moves one
    vehicle hop per round, so the loop ends, when no label changes, after at most the
    component's diameter plus one rounds.
    """
    edges = (
        silver.where(F.col("linha").isNotNull() & F.col("veiculo").isNotNull())
        .select("linha", "veiculo")
        .distinct()
    )
    edges = edges.checkpoint()
    labels = edges.select("linha").distinct().withColumn("label", F.col("linha"))
    while True:
        vehicle_labels = (
            edges.join(labels, "linha").groupBy("veiculo").agg(F.min("label").alias("_vlabel"))
        )
        proposed = (
            edges.join(vehicle_labels, "veiculo").groupBy("linha").agg(F.min("_vlabel").alias("_new"))
        )
        updated = labels.join(proposed, "linha", "left").select(
            "linha",
            F.least(F.col("label"), F.coalesce(F.col("_new"), F.col("label"))).alias("label"),
            (F.coalesce(F.col("_new"), F.col("label")) < F.col("label")).alias("_changed"),
        )
        updated = updated.checkpoint()
        changed = updated.where("_changed").limit(1).count()
        labels = updated.select("linha", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "linha", F.col("label").alias("component"), "component_size"
    )


# --- DuckDB reference SQL over trip_log -----------------------------------------------------


def _with_silver(select: str) -> str:
    from transit_lake.operators.cleaning import SILVER_TRIPS_SQL

    return f"WITH RECURSIVE silver AS ({SILVER_TRIPS_SQL})\n{select}"


VEHICLE_LINE_SWITCHES_SQL = _with_silver("""
SELECT veiculo, viagem, list_sort(list_distinct(list(linha))) AS lines, count(*) AS n_trips
FROM silver WHERE veiculo IS NOT NULL AND viagem IS NOT NULL AND linha IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT linha) >= 2
""")

VEHICLE_DAILY_UTILISATION_SQL = _with_silver("""
SELECT veiculo, viagem, count(*) AS n_trips, count(DISTINCT linha) AS n_lines,
       min(saida_ts) AS first_departure, max(chegada_ts) AS last_arrival,
       sum(CASE WHEN regexp_full_match(extensao, ' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+) *')
                THEN TRY_CAST(trim(extensao) AS DOUBLE) END) AS distance_m,
       CAST(sum(total_usuarios) AS BIGINT) AS riders
FROM silver WHERE veiculo IS NOT NULL AND viagem IS NOT NULL GROUP BY 1, 2
""")

MECHANICAL_FAILURES_BY_VEHICLE_SQL = _with_silver("""
SELECT veiculo, n_failures, n_trips, CAST(n_failures AS DOUBLE) / n_trips AS failure_rate,
       first_failure, last_failure
FROM (SELECT veiculo,
             count(*) FILTER (WHERE falha_mecanica = 'S' AND trim(ocorrencia) <> '') AS n_failures,
             count(*) AS n_trips,
             min(viagem) FILTER (WHERE falha_mecanica = 'S' AND trim(ocorrencia) <> '') AS first_failure,
             max(viagem) FILTER (WHERE falha_mecanica = 'S' AND trim(ocorrencia) <> '') AS last_failure
      FROM silver WHERE veiculo IS NOT NULL GROUP BY 1)
WHERE n_failures > 0
""")

VEHICLE_DUTY_BLOCKS_SQL = _with_silver("""
, t AS (
  SELECT veiculo, viagem, linha, saida_ts,
         CASE WHEN chegada_ts < saida_ts THEN chegada_ts + INTERVAL 1 DAY ELSE chegada_ts END AS arrival,
         row_number() OVER w AS seq,
         lag(CASE WHEN chegada_ts < saida_ts THEN chegada_ts + INTERVAL 1 DAY ELSE chegada_ts END) OVER w AS prev_arrival
  FROM silver WHERE veiculo IS NOT NULL AND viagem IS NOT NULL AND saida_ts IS NOT NULL
  WINDOW w AS (PARTITION BY veiculo, viagem ORDER BY saida_ts, chegada_ts NULLS LAST, linha NULLS LAST)
), b AS (
  SELECT *, CAST(sum(CASE WHEN seq = 1 OR prev_arrival IS NULL
                               OR epoch(saida_ts) - epoch(prev_arrival) > 3600 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY veiculo, viagem ORDER BY seq) AS INTEGER) AS block_no
  FROM t
)
SELECT veiculo, viagem, block_no, min(saida_ts) AS first_departure, arg_max_null(arrival, seq) AS last_arrival,
       count(*) AS n_trips, coalesce(list_sort(list_distinct(list(linha) FILTER (WHERE linha IS NOT NULL))), []) AS lines
FROM b GROUP BY 1, 2, 3
""")

LINE_VEHICLE_COMPONENTS_SQL = _with_silver("""
, edges AS (
  SELECT DISTINCT linha, veiculo FROM silver WHERE linha IS NOT NULL AND veiculo IS NOT NULL
), links AS (
  SELECT DISTINCT a.linha AS src, b.linha AS dst FROM edges a JOIN edges b ON a.veiculo = b.veiculo
), reach(src, dst) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
), comp AS (SELECT src AS linha, min(dst) AS component FROM reach GROUP BY 1)
SELECT linha, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
""")
