"""Column layouts shared by every layer."""

# The 19 trip fields of the source files, in their standard order, as bronze names them.
TRIP_FIELDS = [
    "viagem", "linha", "sublinha", "pc", "concessionaria", "saida", "veiculo", "chegada",
    "catraca_saida", "catraca_chegada", "ocorrencia", "justificativa", "tipo_dia", "extensao",
    "falha_mecanica", "evento_inseguro", "indicador_fechamento", "data_fechamento",
    "total_usuarios",
]

# The standard source header, one name per trip field, in the same order.
STANDARD_HEADER = [
    "VIAGEM", "LINHA", "SUBLINHA", "PC", "CONCESSIONARIA", "SAIDA", "VEICULO", "CHEGADA",
    "CATRACA SAIDA", "CATRACA CHEGADA", "OCORRENCIA", "JUSTIFICATIVA", "TIPO DIA", "EXTENSAO",
    "FALHA MECANICA", "EVENTO INSEGURO", "INDICADOR FECHAMENTO", "DATA FECHAMENTO",
    "TOTAL USUARIOS",
]

LOAD_TIME = "ingestion_timestamp"
BRONZE_COLUMNS = TRIP_FIELDS + [LOAD_TIME]

# Fields typed by the silver rules; the rest pass through as text.
INT_FIELDS = ["catraca_saida", "catraca_chegada", "total_usuarios"]
SILVER_COLUMNS = BRONZE_COLUMNS + ["saida_ts", "chegada_ts"]

# A trip is identified by its service date, line, sub-line, departure and arrival.
TRIP_KEY = ["viagem", "linha", "sublinha", "saida_ts", "chegada_ts"]

# Grain of the daily service summary.
DAILY_KEY = ["data", "linha", "sublinha"]


def _silver_schema():
    from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType, TimestampType

    types = {"viagem": DateType(), "ingestion_timestamp": TimestampType(), "saida_ts": TimestampType(),
             "chegada_ts": TimestampType()}
    types.update({c: IntegerType() for c in INT_FIELDS})
    return StructType([StructField(c, types.get(c, StringType()), True) for c in SILVER_COLUMNS])


def _bronze_schema():
    from pyspark.sql.types import StringType, StructField, StructType, TimestampType

    return StructType(
        [StructField(c, StringType(), True) for c in TRIP_FIELDS]
        + [StructField(LOAD_TIME, TimestampType(), True)]
    )


# Spark schemas of the bronze and silver trip tables.
SILVER_SCHEMA = _silver_schema()
BRONZE_SCHEMA = _bronze_schema()
