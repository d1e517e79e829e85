"""Differences of two tables made up for the tests, in both directions and with repeated rows."""

from collections import Counter

import pytest

from transit_lake.operators.table_diff import row_differences, table_diff

FIELDS = "part string, name string, n int, size double"
OLD = [("a", "x", 1, 1.0)] * 3 + [("a", None, 1, 2.0), ("a", "y", None, None), ("b", "same", 5, 0.1), (None, "z", 1, 1.0), ("c", "gone", 1, float("nan"))]
NEW = [("a", "x", 1, 1.0)] + [("a", None, None, 2.0), ("a", "y", None, None), ("b", "same", 5, 0.1 + 1e-12), (None, "z", 1, 1.0), (None, "z", 1, 1.0), ("d", "new", 1, 1.0)]


def _rows(df):
    return Counter(repr(tuple(r)) for r in df.collect())


def test_rows_are_counted_as_except_all_does(spark):
    old, new = spark.createDataFrame(OLD, FIELDS), spark.createDataFrame(NEW, FIELDS)
    for a, b in ((old, new), (new, old), (old, old), (old, new.limit(0))):
        found = table_diff(a, b, "part")
        for side, expected in (("old", a.exceptAll(b)), ("new", b.exceptAll(a))):
            assert _rows(found.where(f"side = '{side}'").drop("side")) == _rows(expected)


def test_close_values_are_equal(spark):
    found = table_diff(spark.createDataFrame(OLD, FIELDS), spark.createDataFrame(NEW, FIELDS), "part", close="size")
    assert not found.where("name = 'same'").count() and found.where("name = 'x' AND side = 'old'").count() == 2
    old = spark.createDataFrame([("k", v) for v in (1.0, 2.0, 3.0, 3.0)], "k string, v double")
    new = spark.createDataFrame([("k", v) for v in (2.0 + 1e-10, 3.0 - 1e-10, 4.0)], "k string, v double")
    assert sorted((r.side, r.v) for r in row_differences(old, new, "v").collect()) == [("new", 4.0), ("old", 1.0), ("old", 3.0)]


def test_equal_partitions_are_not_read_again(spark, tmp_path):
    versions = []
    for name, rows in (("old", OLD), ("new", [*OLD, ("c", "more", 1, 1.0)])):
        path = tmp_path / name
        spark.createDataFrame(rows, FIELDS).write.partitionBy("part").parquet(str(path))
        versions.append(spark.read.parquet(str(path)))
    found = table_diff(*versions, by="part")
    for file in tmp_path.glob("*/part=[ab]/*.parquet"):
        file.write_bytes(b"damaged for the test")
    assert [(r.side, r.name) for r in found.collect()] == [("new", "more")]


def test_tables_of_other_columns_are_refused(spark):
    old = spark.createDataFrame(OLD, FIELDS)
    with pytest.raises(ValueError, match="size"):
        table_diff(old, old.drop("size"), "part")
