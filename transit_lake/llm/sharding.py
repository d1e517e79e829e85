"""Shards of bounded size by extendible hashing.

Every row has an address, a string of hash bits. The directory starts with one bucket for all
rows; only a bucket over the byte limit is split on its next bit, and so on, until each fits.
Everything is summed per address prefix, so no step needs the rows of a bucket together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transit_lake.operators.joins import broadcast_if_bounded
from transit_lake.sources.storage import new_run_dir

SHARD_BYTES = 64 << 20

# Bits looked at in one pass over the sums; a bucket that is still too large goes on to the next.
STEP_BITS = 10
KEY_BITS, ADDRESS_BITS = 40, 60


def with_address(rows: DataFrame, key: str, size: Column) -> DataFrame:
    """Add each row's address and size and store the result, which fixes the addresses.

    The first 40 bits hash the key; the others differ between rows of the same key, so a key that
    repeats without end can be split too. A null key is a key like any other.
    """
    key_part = F.shiftrightunsigned(F.xxhash64(key), 64 - KEY_BITS)
    row_part = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 64 - (ADDRESS_BITS - KEY_BITS))
    address = F.shiftleft(key_part, ADDRESS_BITS - KEY_BITS).bitwiseOR(row_part)
    placed = rows.select("*", address.alias("_address"), F.coalesce(size, F.lit(0)).cast("long").alias("_size"))
    path = new_run_dir(rows.sparkSession, "addresses")
    placed.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(placed.schema).parquet(path)


def _prefix(bits: int) -> Column:
    return F.shiftrightunsigned("_address", ADDRESS_BITS - bits)


def _split(cells: DataFrame, known: int, limit: int) -> DataFrame:
    """For every cell of ``known + STEP_BITS`` bits the shortest prefix whose bytes fit the limit.

    ``cells`` has (cell, bytes, rows); ``depth`` is null where even the whole cell is too large.
    A single row can't be split, so its cell fits whatever its size.
    """
    depths = F.explode(F.sequence(F.lit(known), F.lit(known + STEP_BITS))).alias("depth")
    shorter = F.expr(f"shiftrightunsigned(cell, {known + STEP_BITS} - depth)")
    sums = (
        cells.select("cell", "bytes", "rows", depths)
        .groupBy("depth", shorter.alias("prefix"))
        .agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
        .where((F.col("bytes") <= limit) | (F.col("rows") == 1))
    )
    fitting = (
        cells.select("cell", depths)
        .withColumn("prefix", shorter)
        .join(sums.select("depth", "prefix"), ["depth", "prefix"])
        .groupBy("cell")
        .agg(F.min("depth").alias("depth"))
    )
    return cells.select("cell").join(fitting, "cell", "left")


def shard_rows(rows: DataFrame, key: str, size: Column, limit: int = SHARD_BYTES) -> DataFrame:
    """All rows with their ``shard``: the address bits its bucket shares, ``*`` if there is one bucket.

    No shard holds more than ``limit`` bytes, unless it consists of one larger row. Rows of the
    same key share a shard as long as they fit one. All columns of ``rows`` are returned, and an
    empty table gives an empty result.
    """
    placed = with_address(rows, key, size).withColumn("_depth", F.lit(None).cast("int"))
    open_rows, done = placed, []
    for known in range(0, ADDRESS_BITS, STEP_BITS):
        last = known + STEP_BITS >= ADDRESS_BITS
        cells = (
            open_rows.groupBy(_prefix(known + STEP_BITS).alias("cell"))
            .agg(F.sum("_size").alias("bytes"), F.count("*").alias("rows"))
            .checkpoint()
        )
        directory = _split(cells, known, limit).checkpoint()
        joined = open_rows.drop("_depth").withColumn("cell", _prefix(known + STEP_BITS)).join(
            broadcast_if_bounded(directory.withColumnRenamed("depth", "_depth")), "cell"
        ).drop("cell")
        if last:
            joined = joined.fillna(ADDRESS_BITS, ["_depth"])
        done.append(joined.where("_depth IS NOT NULL"))
        if last or directory.where("depth IS NULL").isEmpty():
            break
        open_rows = joined.where("_depth IS NULL")
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    bits = F.lpad(F.bin("_address"), ADDRESS_BITS, "0")
    name = F.when(F.col("_depth") == 0, F.lit("*")).otherwise(bits.substr(F.lit(1), F.col("_depth")))
    return result.select(*rows.columns, name.alias("shard"))


def write_shards(rows: DataFrame, key: str, size: Column, path: str, limit: int = SHARD_BYTES) -> DataFrame:
    """Write all rows as Parquet, one folder per shard, and return them read back with their ``shard``."""
    placed = shard_rows(rows, key, size, limit)
    placed.hint("rebalance", "shard").write.option("compression", "zstd").partitionBy("shard").parquet(path)
    return rows.sparkSession.read.schema(placed.schema).parquet(path)
