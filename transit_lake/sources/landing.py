"""Landed trip files: reading them as numbered lines and shaping their rows for bronze.

Trip files are ';'-separated text with a header line. Headers differ between files (padding,
accents, trailing separators, swapped columns), so every data line is mapped to columns by
its own file's header rather than by position. Work is split per line, never per file, so a
single very large file is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transit_lake.functions.headers import bronze_field_name
from transit_lake.operators.joins import broadcast_if_bounded
from transit_lake.schema import BRONZE_COLUMNS, LOAD_TIME, TRIP_FIELDS

LINES_COLUMNS = ["file_name", "line_no", "line"]


def strip_cr(line: str | Column) -> Column:
    """The line without one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, r"\r\z", "")


def split_fields(line: str | Column) -> Column:
    """Fields of a line split on ';' with no quoting; a trailing ';' gives an empty last field."""
    return F.split(strip_cr(line), ";", -1)


def is_csv_name(name: str | Column) -> Column:
    """File names ending in '.csv' exactly (lower case; '.CSV' and '.csv.part' do not)."""
    c = F.col(name) if isinstance(name, str) else name
    return c.endswith(".csv")


def header_lines(lines: DataFrame) -> DataFrame:
    """Header line (line_no 0) of each landed file, once per file."""
    return lines.where(F.col("line_no") == 0).dropDuplicates(["file_name"])


def header_positions(headers: DataFrame) -> DataFrame:
    """One row per header line: the 1-based position of each trip field in it (0 if absent)."""
    headers = headers.select("file_name", F.transform(split_fields("line"), bronze_field_name).alias("names"))
    return headers.select(
        "file_name",
        *[F.array_position("names", field).cast("int").alias(f"_pos_{field}") for field in TRIP_FIELDS],
    )


def bronze_rows(
    lines: DataFrame, load_ts: Column, source_column: str | None = None, headers: DataFrame | None = None
) -> DataFrame:
    """Bronze rows of landed ``.csv`` files given as (file_name, line_no, line).

    One row per data line (line_no >= 1), repeats kept. Each field lands in the column its
    file's header names; missing fields are NULL, surplus fields are ignored, an empty field
    is NULL and any other text is kept exactly. Files without a header line give no rows.
    ``headers``, the files' :func:`header_lines`, saves reading the lines for them again.
    """
    csv = lines.where(is_csv_name("file_name"))
    positions = broadcast_if_bounded(header_positions(header_lines(csv) if headers is None else headers))
    data = csv.where(F.col("line_no") >= 1).select(
        "file_name", split_fields("line").alias("_fields")
    )
    joined = data.join(positions, "file_name")
    columns = []
    for field in TRIP_FIELDS:
        pos = F.col(f"_pos_{field}")
        value = F.when(pos > 0, F.try_element_at("_fields", pos))
        columns.append(F.nullif(value, F.lit("")).alias(field))
    columns.append(load_ts.alias(LOAD_TIME))
    if source_column:
        columns.append(F.col("file_name").alias(source_column))
    return joined.select(*columns)


def bronze_batch_columns(source_column: str | None = None) -> list[str]:
    return BRONZE_COLUMNS + ([source_column] if source_column else [])


def text_lines(df: DataFrame) -> DataFrame:
    """Lines of a text file source with the file and split they come from:
    (line, _path, file_name, _block)."""
    return df.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line) from :func:`text_lines`, numbering lines exactly per file.

    Within a split the lines keep their order, so a line's number is the count of lines in the
    file's earlier splits plus its index in its own split. The per-split counts form a table
    with one row per split, which is stored, so that the files are read for it only once, and
    broadcast after a size check.
    """
    raw = lines.withColumn("_row", F.monotonically_increasing_id())
    splits = raw.groupBy("_path", "_block").agg(
        F.min("_row").alias("_first_row"), F.count("*").alias("_n")
    )
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n").checkpoint()
    numbered = raw.join(broadcast_if_bounded(splits), ["_path", "_block"])
    return numbered.select(
        "file_name",
        (F.col("_offset") + F.col("_row") - F.col("_first_row")).alias("line_no"),
        "line",
    )


def read_landed_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read landed ``.csv`` files as (file_name, line_no, line), line 0 being the header.

    Files are read line by line in parallel splits; only '\\n' ends a line.
    """
    raw = spark.read.option("pathGlobFilter", "*.csv").option("lineSep", "\n").text(paths)
    return number_lines(text_lines(raw))
