"""Silver -> gold: the three published trip summaries.

Measures are defined once and shared. Each summary is one aggregation with partial
(map-side) aggregation; the exact distinct vehicle count adds a second, bounded shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transit_lake.config import FARE
from transit_lake.functions.parsing import is_non_blank, parse_decimal


def trips_with_date() -> Column:
    """Trips counted by their service date: trips not run count too, a NULL date does not."""
    return F.count("viagem")


def distinct_vehicles() -> Column:
    """Exact number of distinct non-NULL vehicle texts, case- and space-sensitive."""
    return F.count_distinct("veiculo")


def riders() -> Column:
    """Sum of riders; NULL when every value is NULL."""
    return F.sum("total_usuarios")


def distance() -> Column:
    """Sum of trip length read as a decimal number; NULL when nothing parses."""
    return F.sum(parse_decimal("extensao"))


def count_equal(column: str, code: str) -> Column:
    """Rows whose ``column`` equals ``code`` exactly; 0 when none do."""
    return F.count_if(F.col(column) == F.lit(code))


def estimate_revenue(riders_column: str, fare: float = FARE) -> Column:
    """Estimated revenue: riders times a flat fare, NULL when riders is NULL."""
    return F.col(riders_column) * F.lit(float(fare))


def daily_line_service(silver: DataFrame, fare: float = FARE, by: tuple[str, ...] = ()) -> DataFrame:
    """Trips, vehicles, distance, closed trips, riders and revenue per date, line and sub-line, and
    per value of the columns ``by``."""
    return (
        silver.groupBy(*by, F.col("viagem").alias("data"), "linha", "sublinha")
        .agg(
            trips_with_date().alias("qtd_viagens"),
            distinct_vehicles().alias("qtd_veiculos"),
            distance().alias("distancia_percorrida"),
            count_equal("indicador_fechamento", "F").alias("qtd_fechadas"),
            riders().alias("passageiros_transportados"),
        )
        .withColumn("faturamento_estimado", estimate_revenue("passageiros_transportados", fare))
    )


def incident_summary(silver: DataFrame) -> DataFrame:
    """Interrupted and missed trips, failures, unsafe events and affected riders per date, line,
    incident code and reason. Codes are grouped exactly as stored, so 'VI ' is its own group;
    rows with a NULL or blank incident code are dropped before the shuffle."""
    incidents = silver.where(F.col("ocorrencia").isNotNull() & is_non_blank("ocorrencia"))
    return incidents.groupBy(
        F.col("viagem").alias("data"), "linha", "ocorrencia", "justificativa"
    ).agg(
        count_equal("ocorrencia", "VI").alias("viagens_interrupidas"),
        count_equal("ocorrencia", "VN").alias("viagens_nao_realizadas"),
        count_equal("falha_mecanica", "S").alias("falhas_mecanicas"),
        count_equal("evento_inseguro", "S").alias("eventos_inseguros"),
        riders().alias("passageiros_afetados"),
    )


def day_type_demand(silver: DataFrame, fare: float = FARE) -> DataFrame:
    """Trips, vehicles, riders and revenue per day-type code (as stored) and line, all dates."""
    return (
        silver.groupBy("tipo_dia", "linha")
        .agg(
            trips_with_date().alias("qtd_viagens"),
            distinct_vehicles().alias("qtd_veiculos"),
            riders().alias("passageiros_transportados"),
        )
        .withColumn("faturamento_estimado", estimate_revenue("passageiros_transportados", fare))
    )


# DuckDB expression: trip length as a decimal number with '.', else NULL.
DISTANCE_SQL = (
    "CASE WHEN regexp_full_match(extensao, ' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+) *') "
    "THEN TRY_CAST(trim(extensao) AS DOUBLE) END"
)


def _over_silver(select: str) -> str:
    from transit_lake.operators.cleaning import SILVER_TRIPS_SQL

    return f"WITH silver AS ({SILVER_TRIPS_SQL})\n{select}"


# DuckDB SQL over trip_log: the daily line service summary.
DAILY_LINE_SERVICE_SQL = _over_silver(f"""
SELECT viagem AS data, linha, sublinha,
       count(viagem) AS qtd_viagens,
       count(DISTINCT veiculo) AS qtd_veiculos,
       sum({DISTANCE_SQL}) AS distancia_percorrida,
       count(*) FILTER (WHERE indicador_fechamento = 'F') AS qtd_fechadas,
       CAST(sum(total_usuarios) AS BIGINT) AS passageiros_transportados,
       CAST(sum(total_usuarios) AS BIGINT) * CAST(6.25 AS DOUBLE) AS faturamento_estimado
FROM silver GROUP BY viagem, linha, sublinha
""")

# DuckDB SQL over trip_log: the incident summary.
INCIDENT_SUMMARY_SQL = _over_silver("""
SELECT viagem AS data, linha, ocorrencia, justificativa,
       count(*) FILTER (WHERE ocorrencia = 'VI') AS viagens_interrupidas,
       count(*) FILTER (WHERE ocorrencia = 'VN') AS viagens_nao_realizadas,
       count(*) FILTER (WHERE falha_mecanica = 'S') AS falhas_mecanicas,
       count(*) FILTER (WHERE evento_inseguro = 'S') AS eventos_inseguros,
       CAST(sum(total_usuarios) AS BIGINT) AS passageiros_afetados
FROM silver WHERE trim(ocorrencia) <> ''
GROUP BY viagem, linha, ocorrencia, justificativa
""")

# DuckDB SQL over trip_log: demand per day-type code and line.
DAY_TYPE_DEMAND_SQL = _over_silver("""
SELECT tipo_dia, linha,
       count(viagem) AS qtd_viagens,
       count(DISTINCT veiculo) AS qtd_veiculos,
       CAST(sum(total_usuarios) AS BIGINT) AS passageiros_transportados,
       CAST(sum(total_usuarios) AS BIGINT) * CAST(6.25 AS DOUBLE) AS faturamento_estimado
FROM silver GROUP BY tipo_dia, linha
""")
