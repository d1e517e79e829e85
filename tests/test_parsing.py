"""Typing rules of silver on hand-made values, including the awkward ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from transit_lake.functions.parsing import (
    day_type_code,
    incident_code,
    is_non_blank,
    parse_counter,
    parse_decimal,
    parse_service_date,
    trip_timestamp,
)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("05/03/2024", dt.date(2024, 3, 5)),
        ("05-03-2024", dt.date(2024, 3, 5)),
        ("2024-03-05", None),
        ("31/02/2024", None),
        ("29/02/2024", dt.date(2024, 2, 29)),
        ("5/3/2024", None),
        (" 05/03/2024", None),
        (None, None),
    ],
)
def test_service_date(spark, text, expected):
    assert _one(spark, parse_service_date("v"), text) == expected


@pytest.mark.parametrize(
    "clock, expected",
    [
        ("07:05", dt.datetime(2024, 3, 5, 7, 5)),
        ("23:59", dt.datetime(2024, 3, 5, 23, 59)),
        ("7:05", None),
        ("24:00", None),
        ("07:05:09", None),
        (" 07:05", None),
        (None, None),
    ],
)
def test_trip_timestamp(spark, clock, expected):
    df = spark.createDataFrame([("05/03/2024", clock)], "d string, c string")
    got = df.select(trip_timestamp(parse_service_date("d"), "c").alias("t")).first()["t"]
    assert got == expected


def test_timestamp_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("05/03/2024", "07:05")], "d string, c string")
    ts = df.select(F.unix_seconds(trip_timestamp(parse_service_date("d"), "c")).alias("s")).first()["s"]
    assert ts == int(dt.datetime(2024, 3, 5, 7, 5, tzinfo=dt.timezone.utc).timestamp())


@pytest.mark.parametrize(
    "text, expected",
    [(" 12 ", 12), ("007", 7), ("+7", 7), ("-1", -1), ("12.7", None), ("12.0", None),
     ("3000000000", None), (" ", None), ("n/d", None), ("\t12", None), (None, None)],
)
def test_counter(spark, text, expected):
    assert _one(spark, parse_counter("v"), text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("7288", 7288.0), (" 14.5 ", 14.5), ("14,5", None), ("n/d", None), ("-3", -3.0), ("", None)],
)
def test_decimal(spark, text, expected):
    assert _one(spark, parse_decimal("v"), text) == expected


@pytest.mark.parametrize(
    "text, expected", [("08", 8), ("8", 8), (" 07 ", 7), ("99", 99), ("x1", None), ("-1", None), (None, None)]
)
def test_day_type_code(spark, text, expected):
    assert _one(spark, day_type_code("v"), text) == expected


def test_incident_code_and_blank(spark):
    df = spark.createDataFrame([("VI ",), (" vn",), ("  ",), (None,)], "v string")
    rows = df.select(incident_code("v").alias("c"), is_non_blank("v").alias("b")).collect()
    assert [(r.c, r.b) for r in rows] == [("VI", True), ("VN", True), ("", False), (None, False)]
