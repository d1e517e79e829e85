"""Checks of landed trip files before they are loaded: header names, drift, ragged lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transit_lake.functions.headers import snake_case_col
from transit_lake.operators.cleaning import parse_trips, survivor_rank
from transit_lake.operators.joins import broadcast_if_bounded
from transit_lake.schema import SILVER_COLUMNS, STANDARD_HEADER, TRIP_KEY
from transit_lake.sources.landing import bronze_rows, header_lines, is_csv_name, split_fields


def csv_header_normalize(lines: DataFrame) -> DataFrame:
    """Each header field's cleaned column name, whether it is kept, and whether it collides."""
    fields = header_lines(lines).select(
        "file_name", F.posexplode(split_fields("line")).alias("position", "raw_name")
    )
    kept = F.trim(F.col("raw_name")) != ""
    named = fields.select(
        "file_name",
        F.col("position").cast("int").alias("position"),
        "raw_name",
        kept.alias("kept"),
        F.when(kept, snake_case_col(F.col("raw_name"))).alias("column_name"),
    )
    same_name = Window.partitionBy("file_name", "column_name")
    return named.withColumn(
        "collides",
        F.col("kept") & (F.count(F.lit(1)).over(same_name) > 1),
    )


def assert_headers_loadable(normalized: DataFrame) -> None:
    """Fail a load when a file has two kept columns with one name, or no kept column."""
    per_file = normalized.groupBy("file_name").agg(
        F.max(F.col("collides").cast("int")).alias("_collides"),
        F.max(F.col("kept").cast("int")).alias("_kept"),
    )
    bad = per_file.where((F.col("_collides") == 1) | (F.col("_kept") == 0)).limit(20).collect()
    if bad:
        raise ValueError(f"files with colliding or no usable columns: {[r.file_name for r in bad]}")


def checked_bronze_rows(lines: DataFrame, load_ts: Column, source_column: str | None = None) -> DataFrame:
    """Bronze rows of landed '.csv' files, after making sure that every header can be loaded.

    The headers are stored first, one row per file, so the lines are read once for them and once for the rows.
    """
    headers = header_lines(lines.where(is_csv_name("file_name"))).checkpoint()
    assert_headers_loadable(csv_header_normalize(headers))
    return bronze_rows(lines, load_ts, source_column, headers)


def schema_drift_by_file(lines: DataFrame, standard: list[str] = STANDARD_HEADER) -> DataFrame:
    """Files whose header differs from the standard trip header: missing, unexpected or
    reordered columns (names trimmed, empty fields ignored, compared exactly)."""
    std = F.array(*[F.lit(n) for n in standard])
    raw = header_lines(lines).select("file_name", split_fields("line").alias("_fields"))
    names = F.filter(F.transform("_fields", lambda x: F.trim(x)), lambda x: x != "")
    shaped = raw.select(
        "file_name",
        F.size("_fields").cast("int").alias("n_fields"),
        names.alias("_names"),
    ).select(
        "file_name",
        "n_fields",
        "_names",
        F.filter(std, lambda x: ~F.array_contains(F.col("_names"), x)).alias("missing"),
        F.filter("_names", lambda x: ~F.array_contains(std, x)).alias("unexpected"),
    )
    clean = (F.size("missing") == 0) & (F.size("unexpected") == 0)
    reordered = clean & (F.col("_names") != std)
    return shaped.select(
        "file_name",
        "n_fields",
        "missing",
        "unexpected",
        reordered.alias("reordered"),
        (clean & ~reordered).alias("conforms"),
    )


def ragged_row_report(lines: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their file's header line."""
    counted = lines.select(
        "file_name", "line_no", (F.size(split_fields("line"))).cast("int").alias("_n")
    )
    expected = broadcast_if_bounded(
        counted.where(F.col("line_no") == 0)
        .groupBy("file_name")
        .agg(F.min("_n").alias("expected"))
    )
    data = counted.where(F.col("line_no") >= 1)
    return data.join(expected, "file_name").where(F.col("_n") != F.col("expected")).select(
        "file_name", "line_no", "expected", F.col("_n").alias("actual")
    )


def landed_file_lineage(lines: DataFrame, load_ts: Column) -> DataFrame:
    """Per landed file, how many of its rows reach silver and why the others don't.

    A lost row is a copy of the one kept for its trip, has no readable date, or was replaced by another
    version. Of equal rows the one in the first file by name counts as kept. Equal rows of a file are
    counted before they are compared, and each trip's kept row is found by a grouped minimum, so the
    many rows without a date, which share one trip key per line, never meet in one task.
    """
    rows = parse_trips(bronze_rows(lines, load_ts, "file_name"), keep=["file_name"]).groupBy("file_name", *SILVER_COLUMNS).agg(F.count("*").alias("n"))
    ranked = rows.select("file_name", "n", *TRIP_KEY, survivor_rank().alias("rank"))
    kept = ranked.groupBy(*[F.col(c).alias(f"kept_{c}") for c in TRIP_KEY]).agg(F.min(F.struct("rank", "file_name")).alias("kept"))
    same_trip = F.lit(True)
    for column in TRIP_KEY:
        same_trip &= F.col(column).eqNullSafe(F.col(f"kept_{column}"))
    equal = F.col("rank").eqNullSafe(F.col("kept.rank"))
    survives = (equal & (F.col("file_name") == F.col("kept.file_name"))).cast("long")
    undated = F.col("viagem").isNull()
    counts = ranked.join(kept, same_trip).groupBy("file_name").agg(
        F.sum("n").alias("n_rows"),
        F.sum(survives).alias("n_kept"),
        F.sum(F.when(equal, F.col("n") - survives)).alias("n_copies"),
        F.sum(F.when(~equal & undated, F.col("n"))).alias("n_undated"),
        F.sum(F.when(~equal & ~undated, F.col("n"))).alias("n_replaced"),
    )
    files = header_lines(lines.where(is_csv_name("file_name"))).select("file_name")
    return files.join(counts, "file_name", "left").na.fill(0)
