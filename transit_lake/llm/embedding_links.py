"""Near-duplicate embeddings: all pairs of a label whose cosine reaches a threshold.

Vectors are turned so that the directions of most variance come first. Cells along the first
direction keep apart vectors that are too far from each other to link; cells are dealt into
tiles of bounded size, and each pair of tiles that may hold links is compared by one task. A
tile pair adds up products a few dimensions at a time; what the others can still add is at most
the product of the remaining norms, and pairs that can't reach the threshold are given up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_lake.llm.components import connected_components

SIMILARITY = 0.98
TILE_ROWS = 1500
LEADING = 8

# Room for rounding when pairs are given up early; the final comparison has none.
SLACK = 1e-9


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors of a list column whose lists have the same length."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(rows: DataFrame) -> DataFrame:
    """The rows whose ``vector`` can link, with its ``size``: labelled, finite and not zero."""
    return (
        rows.where(F.col("label").isNotNull() & F.col("vector").isNotNull())
        .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0))
        .withColumn("size", F.size("vector"))
    )


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """The axes of most variance of all unit vectors of a length, as columns, the first one first."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column(0))
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "value"])

    sums = (
        vectors.where(F.col("size") == size).select("vector").mapInArrow(products, "cell long, value double")
        .groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    matrix = np.zeros(size * size)
    matrix[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return np.linalg.eigh(matrix.reshape(size, size))[1][:, ::-1].copy()


def compare_tiles(a: np.ndarray, b: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The (row of a, row of b) of all pairs of unit vectors whose cosine is at least ``similarity``."""
    sums = a[:, :LEADING] @ b[:, :LEADING].T
    rest = np.outer(np.linalg.norm(a[:, LEADING:], axis=1), np.linalg.norm(b[:, LEADING:], axis=1))
    i, j = np.nonzero(sums + rest >= similarity - SLACK)
    sums, at = sums[i, j], LEADING
    while at < a.shape[1] and len(i):
        stop = min(2 * at, a.shape[1])
        sums = sums + np.einsum("nd,nd->n", a[i, at:stop], b[j, at:stop])
        rest = np.linalg.norm(a[:, stop:], axis=1)[i] * np.linalg.norm(b[:, stop:], axis=1)[j]
        keep = sums + rest >= similarity - SLACK
        i, j, sums, at = i[keep], j[keep], sums[keep], stop
    return i[sums >= similarity], j[sums >= similarity]


def _lowest(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Each row's smallest id within its component of the links (i, j)."""
    low = ids.copy()
    while True:
        before = low.copy()
        np.minimum.at(low, i, low[j])
        np.minimum.at(low, j, low[i])
        if (low == before).all():
            return low


def tile_links(tiles: DataFrame, axes: np.ndarray, similarity: float) -> DataFrame:
    """(id, n_links, low) per tile pair: links counted with copies, and one id that leads to the rest."""
    shared = tiles.sparkSession.sparkContext.broadcast(axes)

    def compare(group: pa.Table) -> pa.Table:
        ids, copies, side = (group[c].to_numpy() for c in ("id", "copies", "side"))
        rows = _matrix(group["vector"].combine_chunks()) @ shared.value
        first, second = np.flatnonzero(side <= 0), np.flatnonzero(side != 0)
        same = bool(len(side)) and side[0] == -1
        if same:
            second = first = np.arange(len(ids))
        i, j = compare_tiles(rows[first], rows[second], similarity)
        i, j = first[i], second[j]
        if same:
            i, j = i[i < j], j[i < j]
        n = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        linked = np.flatnonzero(n)
        low = _lowest(ids, i, j)
        return pa.table({"id": ids[linked], "n_links": n[linked].astype(np.int64), "low": low[linked]})

    return tiles.groupBy("pair").applyInArrow(compare, "id long, n_links long, low long")


def _tile_pairs(rows: DataFrame) -> DataFrame:
    """Every row once for each pair of tiles that its tile is in; ``side`` is -1 where both are the same."""
    counts = rows.groupBy("label", "cell").agg(F.ceil(F.count("*") / TILE_ROWS).alias("tiles")).checkpoint()
    near = counts.select("label", F.explode(F.array(F.col("cell"), F.col("cell") + 1)).alias("cell"), F.col("cell").alias("cell_a"), F.col("tiles").alias("tiles_a"))
    pairs = (
        near.join(counts, ["label", "cell"])
        .withColumn("a", F.explode(F.sequence(F.lit(0), F.col("tiles_a") - 1)))
        .withColumn("b", F.explode(F.sequence(F.when(F.col("cell") == F.col("cell_a"), F.col("a")).otherwise(0), F.col("tiles") - 1)))
        .select("label", F.struct("cell_a", "a").alias("x"), F.struct("cell", "b").alias("y"))
        .withColumn("pair", F.struct("label", "x", "y"))
    )
    same = (F.col("x.cell_a") == F.col("y.cell")) & (F.col("x.a") == F.col("y.b"))
    sides = pairs.select(
        "label", "pair",
        F.explode(F.when(same, F.array(F.struct(F.lit(-1).alias("side"), F.col("x.cell_a").alias("cell"), F.col("x.a").alias("tile")))).otherwise(
            F.array(
                F.struct(F.lit(0).alias("side"), F.col("x.cell_a").alias("cell"), F.col("x.a").alias("tile")),
                F.struct(F.lit(1).alias("side"), F.col("y.cell").alias("cell"), F.col("y.b").alias("tile")),
            )
        )).alias("place"),
    ).select("label", "pair", "place.*")
    placed = rows.join(counts, ["label", "cell"]).withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles"))).drop("tiles")
    return placed.join(sides, ["label", "cell", "tile"])


def embedding_links(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", similarity: float = SIMILARITY
) -> DataFrame:
    """(id, n_links, component_id, kept) of every vector.

    Vectors of the same label link when their cosine in double precision is at least
    ``similarity``. A vector that is null or zero, has a null or non-finite component, or has no
    label links with nothing, and neither do vectors of different lengths. Equal vectors are
    compared once and counted as often as they occur. Vectors that share an id are vectors of their
    own, with a row each. Other columns are ignored.
    """
    spark = vectors.sparkSession
    named = vectors.select(
        F.col(key).cast("long").alias("vec_id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"),
        F.monotonically_increasing_id().alias("id"),
    ).checkpoint()
    known = usable(named)
    classes = known.groupBy("label", "size", "vector").agg(
        F.min("id").alias("id"), F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
    ).checkpoint()
    found = spark.createDataFrame([], "id long, n_links long, low long")
    reach = float(np.sqrt(2.0 - 2.0 * similarity)) + SLACK
    for (size,) in classes.select("size").distinct().orderBy("size").collect():
        axes = principal_axes(classes, size)
        first = F.array(*map(F.lit, axes[:, 0].tolist()))
        dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)
        place = dot(F.col("vector"), first) / F.sqrt(dot(F.col("vector"), F.col("vector")))
        rows = classes.where(F.col("size") == size).withColumn("cell", F.floor(place / reach))
        found = found.unionByName(tile_links(_tile_pairs(rows), axes, similarity))
    found = found.checkpoint()
    links = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    linked = classes.join(links, "id", "left").join(groups, "id", "left").withColumn("group", F.coalesce("component_id", "id")).drop("component_id")
    lowest = linked.groupBy("group").agg(F.min("vec_id").alias("component_id"))
    results = linked.join(lowest, "group").select(
        "label", "vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    members = known.join(results, ["label", "vector"]).select("id", "n_links", "component_id")
    return (
        named.select("id", "vec_id")
        .join(members, "id", "left")
        .select(F.col("vec_id").alias("id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
    )
