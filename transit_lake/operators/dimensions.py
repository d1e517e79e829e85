"""Code lists published with the summaries, and the lookups that label the summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from transit_lake.functions.parsing import day_type_code
from transit_lake.operators.joins import fixed_broadcast

DAY_TYPE_SCHEMA = StructType(
    [StructField("TIPO_DE_DIA", IntegerType(), True), StructField("DESCRICAO", StringType(), True)]
)

# The city's day-type codes and labels, as published with the trip data (34 codes).
DAY_TYPES = [
    (1, "DOMINGO E FERIADO"),
    (2, "SEGUNDA-FEIRA (LINHA 535)"),
    (3, "TERÇA-FEIRA (LINHA 535)"),
    (4, "QUARTA-FEIRA (LINHA 535)"),
    (5, "QUINTA-FEIRA (LINHA 535)"),
    (6, "SEXTA-FEIRA (LINHA 535)"),
    (7, "SÁBADO"),
    (8, "DIA ÚTIL"),
    (9, "DIA ÚTIL-ATÍPICO"),
    (10, "DIA ÚTIL-FÉRIAS DE JULHO"),
    (11, "DOMINGO"),
    (12, "FERIADO"),
    (13, "SEGUNDA-FEIRA DE CARNAVAL"),
    (14, "DIA ÚTIL-ATÍPICO ESPECIAL"),
    (15, "FERIADO/DIA ÚTIL"),
    (16, "SÃO LÁZARO"),
    (17, "PAIXÃO"),
    (18, "CARNABELO SEXTA-FEIRA"),
    (19, "CARNABELO SÁBADO"),
    (20, "CARNABELO DOMINGO"),
    (21, "CARNABELO SEGUNDA-FEIRA"),
    (22, "SÁBADO-ATÍPICO"),
    (23, "ATENDIMENTO AO JOCKEY CLUB"),
    (24, "QUARTA-FEIRA DE CINZAS"),
    (25, "SETE DE SETEMBRO"),
    (26, "SEXTA APÓS FERIADO"),
    (27, "DIA ÚTIL - TERCEIRO DECÊNDIO"),
    (28, "DIA ÚTIL - SEGUNDO DECÊNDIO"),
    (29, "COPA DO MUNDO - JOGO DO BRASIL"),
    (30, "SÁBADO DE CARNAVAL"),
    (31, "DOMINGO/TERÇA DE CARNAVAL"),
    (32, "DIA ÚTIL-COVID-19"),
    (33, "SÁBADO-COVID-19"),
    (34, "DOMINGO/FERIADO-COVID-19"),
]

INCIDENT_SCHEMA = StructType(
    [
        StructField("CODIGO_EVENTO", StringType(), True),
        StructField("CODIGO_VIAGEM", StringType(), True),
        StructField("DESCRICAO", StringType(), True),
    ]
)

# The city's incident reason codes: reason code, incident type (VN not run, VI interrupted), label.
INCIDENT_REASONS = [
    ("ODF", "VN", "ÔNIBUS COM DEFEITO"),
    ("STP", "VN", "SEM TRIPULAÇÃO"),
    ("APV", "VN", "ATRASO DE PERCURSO DE VIAGEM"),
    ("OUT", "VN", "OUTROS"),
    ("EAR", "VI", "ENTRADA DE AR"),
    ("EMB", "VI", "EMBREAGEM"),
    ("FRE", "VI", "FREIO"),
    ("MOT", "VI", "MOTOR"),
    ("ROD", "VI", "RODA"),
    ("POR", "VI", "PORTA"),
    ("PEL", "VI", "PARTE ELÉTRICA"),
    ("OUM", "VI", "OUTROS PROBLEMAS MECÂNICOS"),
    ("ATR", "VI", "ATROPELAMENTO"),
    ("ALB", "VI", "ABALROAMENTO"),
    ("OPE", "VI", "OUTROS ACIDENTES DE PERCURSO"),
    ("PNE", "VI", "PNEU FURADO"),
    ("DFP", "VI", "DEFEITO FREIO DE PORTA"),
    ("DRT", "VI", "DEFEITO ROLETE"),
]


def day_type_dimension(spark: SparkSession) -> DataFrame:
    """The day-type code list (dim_tipo_dia)."""
    return spark.createDataFrame(DAY_TYPES, DAY_TYPE_SCHEMA)


def incident_dimension(spark: SparkSession) -> DataFrame:
    """The incident reason code list (dim_ocorrencia)."""
    return spark.createDataFrame(INCIDENT_REASONS, INCIDENT_SCHEMA)


def label_incidents(incidents: DataFrame, reasons: DataFrame) -> DataFrame:
    """Add the reason's label and incident type to each incident summary row.

    The match is on the reason code alone, exactly as stored; unknown or NULL codes keep their
    row with NULL labels. The code list is a fixed literal, so it is broadcast.
    """
    lookup = fixed_broadcast(
        reasons.select(
            F.col("CODIGO_EVENTO").alias("_code"),
            F.col("DESCRICAO").alias("descricao"),
            F.col("CODIGO_VIAGEM").alias("codigo_viagem"),
        )
    )
    return incidents.join(lookup, incidents["justificativa"] == lookup["_code"], "left").drop("_code")


def label_day_types(demand: DataFrame, day_types: DataFrame) -> DataFrame:
    """Add the day type's label to each demand row; '08' and '8' both match code 8."""
    lookup = fixed_broadcast(
        day_types.select(F.col("TIPO_DE_DIA").alias("_code"), F.col("DESCRICAO").alias("descricao"))
    )
    keyed = demand.withColumn("_key", day_type_code("tipo_dia"))
    return keyed.join(lookup, keyed["_key"] == lookup["_code"], "left").drop("_key", "_code")
