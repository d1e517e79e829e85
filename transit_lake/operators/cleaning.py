"""Bronze -> silver: typing the trip text and keeping one row per trip.

Bronze holds every load ever appended, so the same trip arrives several times (re-appended
months, late files, corrected re-deliveries). Silver keeps one survivor per trip key: the
latest load, then the smallest remaining values in column order with NULLs last, which makes
the result independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transit_lake.functions.parsing import (
    parse_counter,
    parse_service_date,
    trip_timestamp,
)
from transit_lake.operators.joins import broadcast_if_bounded
from transit_lake.schema import BRONZE_COLUMNS, INT_FIELDS, LOAD_TIME, SILVER_COLUMNS, TRIP_FIELDS, TRIP_KEY


def parse_trips(bronze: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Type every bronze row as silver does, one output row per input row (no dedup).

    viagem becomes a date, the departure and arrival become timestamps on that date, and the
    two turnstile readings and the rider count become integers. Other fields pass through,
    and the extra columns named in ``keep`` are carried along at the end. All typing happens
    in a single projection.
    """
    service_date = parse_service_date("viagem")
    columns = []
    for field in TRIP_FIELDS:
        if field == "viagem":
            columns.append(service_date.alias("viagem"))
        elif field in INT_FIELDS:
            columns.append(parse_counter(field).alias(field))
        else:
            columns.append(F.col(field))
    columns += [
        F.col(LOAD_TIME),
        trip_timestamp(service_date, "saida").alias("saida_ts"),
        trip_timestamp(service_date, "chegada").alias("chegada_ts"),
    ]
    return bronze.select(*columns, *keep)


def survivor_order(key: list[str] = TRIP_KEY):
    """Preference among rows of one key: latest load, then the smallest remaining values in
    silver column order, NULLs last."""
    rest = [c for c in SILVER_COLUMNS if c not in key and c != LOAD_TIME]
    return [F.col(LOAD_TIME).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in rest]


def survivor_rank(key: list[str] = TRIP_KEY, earliest_load: bool = False) -> Column:
    """A struct whose smallest value among a key's rows marks the survivor of
    :func:`survivor_order`; with ``earliest_load`` the earliest load is preferred instead of
    the latest, the rest of the order unchanged.

    Each column contributes (is NULL, value), so NULLs sort last; the load time enters as
    signed epoch microseconds. Used with ``min_by`` it picks a row's value in a grouped
    aggregation, which Spark partially aggregates before the shuffle, so even a key held by
    a large share of all rows sends one row per map task.
    """
    micros = F.unix_micros(F.col(LOAD_TIME))
    fields = [F.col(LOAD_TIME).isNull(), micros if earliest_load else -micros]
    for c in SILVER_COLUMNS:
        if c not in key and c != LOAD_TIME:
            fields += [F.col(c).isNull(), F.col(c)]
    return F.struct(*[f.alias(f"_{i}") for i, f in enumerate(fields)])


def keep_survivors(trips: DataFrame, key: list[str] = TRIP_KEY) -> DataFrame:
    """One row per key (NULL equal to NULL), chosen by :func:`survivor_order`.

    Rows are dealt out by key before they are ranked. Ranking them where they are read, too, would
    sort every input split as a whole, while copies of a trip come with different loads and
    seldom lie in one split.
    """
    w = Window.partitionBy(*key).orderBy(*survivor_order(key))
    return trips.repartition(*key).withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


def keep_survivors_of_two(trips: DataFrame, newest: Column, key: list[str] = TRIP_KEY) -> DataFrame:
    """The survivors of :func:`keep_survivors` with and without the load ``newest``, the latest one, in one
    pass: ``version`` is 'new' or 'old', and a trip that both share comes once for each."""
    in_newest = F.col(LOAD_TIME).eqNullSafe(newest)
    within = Window.partitionBy(*key, "_newest").orderBy(*survivor_order(key))
    picked = trips.withColumn("_newest", in_newest).repartition(*key).withColumn("_pick", F.row_number().over(within)).where("_pick = 1")
    replaced = F.max("_newest").over(Window.partitionBy(*key))
    versions = F.when(F.col("_newest"), F.array(F.lit("new"))).when(replaced, F.array(F.lit("old"))).otherwise(F.array(F.lit("old"), F.lit("new")))
    return picked.withColumn("_versions", versions).withColumn("version", F.explode("_versions")).drop("_newest", "_pick", "_versions")


def _text_digest() -> Column:
    """MD5 of a raw row's 19 texts, each with its length, so that only equal rows share it."""
    texts = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in TRIP_FIELDS]
    return F.unhex(F.md5(F.concat(*texts)))


def restore_load_times(bronze: DataFrame, reappended: Column) -> DataFrame:
    """The deliveries of a history that one load appended again as a whole.

    A re-appended row is no new delivery: it is left out when a load before ``reappended`` has the
    same texts, and only a row without such a copy counts as delivered by that load. Rows are compared
    by digest, so the copies are not shuffled as a whole.
    """
    rows = bronze.withColumn("_digest", _text_digest())
    earlier = F.coalesce(F.col(LOAD_TIME) < reappended, F.lit(False))
    first_seen = rows.groupBy("_digest").agg(F.max(earlier).alias("_known")).where(~F.col("_known")).select("_digest").checkpoint()
    added = rows.where(~earlier).join(broadcast_if_bounded(first_seen), "_digest", "left_semi")
    return bronze.where(earlier).select(*BRONZE_COLUMNS).unionByName(added.select(*BRONZE_COLUMNS))


def compact_history(bronze: DataFrame) -> DataFrame:
    """One row per distinct raw row, with its latest and first load time and its number of copies.

    Silver prefers the latest load of a trip, so it is the same built from the compacted history.
    """
    return bronze.groupBy(*TRIP_FIELDS).agg(
        F.max(LOAD_TIME).alias(LOAD_TIME), F.min(LOAD_TIME).alias(f"first_{LOAD_TIME}"), F.count(F.lit(1)).alias("n_copies")
    )


def silver_trips(bronze: DataFrame) -> DataFrame:
    """The typed, deduplicated trip table built from the whole bronze history."""
    return keep_survivors(parse_trips(bronze)).select(*SILVER_COLUMNS)


def _counter_sql(column: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({column}), '[+-]?[0-9]+') "
        f"THEN TRY_CAST(trim({column}) AS INTEGER) END"
    )


def _clock_sql(column: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({column}, '([01][0-9]|2[0-3]):[0-5][0-9]') "
        f"THEN CAST(service_date AS TIMESTAMP) + to_minutes("
        f"CAST(substr({column}, 1, 2) AS INTEGER) * 60 + CAST(substr({column}, 4, 2) AS INTEGER)) END"
    )


def parsed_trips_sql(extra: str = "") -> str:
    """DuckDB SQL over trip_log typing every row by the silver rules; ``extra`` adds select
    items evaluated over the raw row (its text columns keep their names there)."""
    extra_items = f",\n       {extra}" if extra else ""
    return f"""
SELECT service_date AS viagem, linha, sublinha, pc, concessionaria, saida, veiculo, chegada,
       {_counter_sql('catraca_saida')} AS catraca_saida,
       {_counter_sql('catraca_chegada')} AS catraca_chegada,
       ocorrencia, justificativa, tipo_dia, extensao, falha_mecanica, evento_inseguro,
       indicador_fechamento, data_fechamento,
       {_counter_sql('total_usuarios')} AS total_usuarios,
       ingestion_timestamp,
       {_clock_sql('saida')} AS saida_ts,
       {_clock_sql('chegada')} AS chegada_ts{extra_items}
FROM (
  SELECT *,
         CASE WHEN regexp_full_match(replace(viagem, '-', '/'), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
              THEN CAST(try_strptime(replace(viagem, '-', '/'), '%d/%m/%Y') AS DATE) END AS service_date
  FROM trip_log
)
"""


# DuckDB SQL over trip_log: every bronze row typed by the silver rules (no dedup).
PARSED_TRIPS_SQL = parsed_trips_sql()

# DuckDB SQL over trip_log: the silver trip table, one survivor per trip key.
SILVER_TRIPS_SQL = f"""
SELECT * EXCLUDE (_pick) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY viagem, linha, sublinha, saida_ts, chegada_ts
    ORDER BY ingestion_timestamp DESC NULLS LAST, pc NULLS LAST, concessionaria NULLS LAST,
             saida NULLS LAST, veiculo NULLS LAST, chegada NULLS LAST, catraca_saida NULLS LAST,
             catraca_chegada NULLS LAST, ocorrencia NULLS LAST, justificativa NULLS LAST,
             tipo_dia NULLS LAST, extensao NULLS LAST, falha_mecanica NULLS LAST,
             evento_inseguro NULLS LAST, indicador_fechamento NULLS LAST,
             data_fechamento NULLS LAST, total_usuarios NULLS LAST) AS _pick
  FROM ({PARSED_TRIPS_SQL})
) WHERE _pick = 1
"""

# DuckDB SQL over trip_log: the history with one row per distinct raw row.
COMPACT_HISTORY_SQL = f"""
SELECT {', '.join(TRIP_FIELDS)}, max({LOAD_TIME}), min({LOAD_TIME}), count(*) FROM trip_log GROUP BY {', '.join(TRIP_FIELDS)}
"""
