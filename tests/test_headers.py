"""Header-name rules."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from transit_lake.functions.headers import (
    drop_unnamed_columns,
    normalize_column_names,
    snake_case,
    snake_case_col,
    trim_headers,
)
from pyspark.sql import functions as F


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("TIPO DIA", "tipo_dia"),
        ("  Falha Mecânica ", "falha_mec_nica"),
        ("data/hora - chegada", "data_hora_chegada"),
        ("__pc__2", "pc_2"),
        ("7 dias", "7_dias"),
        ("***", ""),
    ],
)
def test_snake_case(raw, expected):
    assert snake_case(raw) == expected


@given(st.text(st.sampled_from("aZ9 _-ãÉ;()"), max_size=12))
def test_snake_case_is_stable_and_plain(raw):
    name = snake_case(raw)
    assert snake_case(name) == name
    assert set(name) <= set("abcdefghijklmnopqrstuvwxyz0123456789_") and name == name.strip("_")


def test_column_and_python_rules_agree(spark):
    names = ["TIPO DIA", "  Falha Mecânica ", "data/hora - chegada", "__pc__2", "Ü 1;2"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(snake_case_col(F.col("n"))).collect()]
    assert got == [snake_case(n) for n in names]


def test_normalize_drops_blank_and_renames(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`LINHA ` int, ` ` int, `TOTAL USUARIOS` int")
    assert normalize_column_names(df).columns == ["linha", "total_usuarios"]


def test_normalize_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`A B` int, `A-B` int")
    with pytest.raises(ValueError, match="A B"):
        normalize_column_names(df)


def test_trim_then_drop_unnamed_keeps_values_by_position(spark):
    df = spark.createDataFrame([("a", "b", "c", "d")], ["  LINHA ", " ", "VIAGEM", ""])
    trimmed = trim_headers(df)
    assert trimmed.columns == ["LINHA", "", "VIAGEM", ""]
    kept = drop_unnamed_columns(trimmed)
    assert kept.columns == ["LINHA", "VIAGEM"]
    assert tuple(kept.first()) == ("a", "c")
    assert normalize_column_names(df).columns == ["linha", "viagem"]
