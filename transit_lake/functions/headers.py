"""Header-name rules, for DataFrame column names and for header fields held as text."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NON_ALNUM = re.compile(r"[^a-z0-9]+")


def snake_case(name: str) -> str:
    """Lower-case, turn each run of characters outside a-z/0-9 into one '_', strip outer '_'.

    Accented letters are outside a-z, so 'EXTENSÃO-KM' becomes 'extens_o_km'.
    """
    return _NON_ALNUM.sub("_", name.strip(" ").lower()).strip("_")


def snake_case_col(c: Column) -> Column:
    """The same rule as :func:`snake_case`, as a Column expression over header text."""
    lowered = F.lower(F.trim(c))
    return F.regexp_replace(F.regexp_replace(lowered, r"[^a-z0-9]+", "_"), r"^_+|_+$", "")


def trim_headers(df: DataFrame) -> DataFrame:
    """Columns renamed with the spaces around each name removed, in one projection."""
    return df.toDF(*[name.strip(" ") for name in df.columns])


def drop_unnamed_columns(df: DataFrame) -> DataFrame:
    """Columns whose name is blank removed, whatever they hold; selected by position, so
    repeated names elsewhere do not make the selection ambiguous."""
    kept = [i for i, name in enumerate(df.columns) if name.strip(" ") != ""]
    positional = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    return positional.select(*[F.col(f"_c{i}").alias(df.columns[i]) for i in kept])


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`snake_case`, positionally and in one projection.

    The same as :func:`trim_headers`, then :func:`drop_unnamed_columns`, then snake case, done
    in a single projection: columns whose name is blank are dropped first. Raises when two names collide or when no
    column is left, instead of producing an ambiguous schema.
    """
    kept = [i for i, name in enumerate(df.columns) if name.strip(" ") != ""]
    if not kept:
        raise ValueError("no named column to keep")
    new_names = [snake_case(df.columns[i]) for i in kept]
    seen: dict[str, str] = {}
    for i, new in zip(kept, new_names):
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {df.columns[i]!r} both normalise to {new!r}"
            )
        seen[new] = df.columns[i]
    positional = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    return positional.select(*[F.col(f"_c{i}").alias(n) for i, n in zip(kept, new_names)])


def bronze_field_name(c: Column) -> Column:
    """Bronze column name of a header field: outer spaces removed, lower-cased, inner spaces
    made '_', and the accented 'extensão' read as 'extensao' (TIPO DIA -> tipo_dia)."""
    name = F.regexp_replace(F.lower(F.trim(c)), " ", "_")
    return F.when(name == "extensão", F.lit("extensao")).otherwise(name)
