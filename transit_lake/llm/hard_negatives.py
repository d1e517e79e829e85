"""Hard negatives for contrastive training, searched in a packed R-tree of integer vectors.

Vectors are packed by sort-tile-recursive (STR) order into subtrees of bounded size, spread over
the cluster. Every node has a minimum bounding box, which bounds the inner product with any anchor
coordinate by coordinate. A best-first queue opens the boxes that promise most; a box outside an
anchor's score window, or strictly below the worst match that the anchor still wants, is skipped.
The result is exact.

Anchors are a stated part of the rows and are sent to the workers in blocks of bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transit_lake.sources.storage import new_run_dir

# Components are multiplied by this and rounded down, which makes all scores exact integers.
SCALE = 256

# Vectors with a larger scaled component take no part: their scores might not fit 64 bits.
MAX_COMPONENT = 1 << 28

# Rows of a subtree and of a leaf, and children of an inner node.
SUBTREE_ROWS, LEAF_ROWS, FANOUT = 4096, 64, 8

# Rows from which the coordinates and cuts of the tiles are chosen. They set the order of the rows only.
FIT_ROWS = 20_000

# Searches sent to every worker at once (about 0.5 kB each).
BLOCK_SEARCHES = 8192

_LOWEST, _HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


@dataclass(frozen=True)
class Tiles:
    """How rows are ordered: slabs of a first coordinate, slabs of a second within each, then a third."""

    coordinates: np.ndarray
    first: np.ndarray
    second: np.ndarray

    def order(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per vector its tile and its place there."""
        a, b, c = (vectors[:, min(at, vectors.shape[1] - 1)] for at in self.coordinates)
        slab = np.searchsorted(self.first, a, side="right")
        tile = (self.second[slab] <= b[:, None]).sum(axis=1)
        return slab * (self.second.shape[1] + 1) + tile, c


def fit_tiles(sample: np.ndarray, rows: int) -> Tiles:
    """Tiles of about one subtree each, cut at the quantiles of the three widest coordinates."""
    if not len(sample):
        return Tiles(np.zeros(3, np.int64), np.zeros(0), np.zeros((1, 0)))
    widest = np.argsort(-sample.astype(float).var(axis=0), kind="stable")[:3]
    widest = np.pad(widest, (0, 3 - len(widest)), mode="edge")
    slabs = max(1, round((rows / SUBTREE_ROWS) ** (1 / 3)))
    cuts = np.arange(1, slabs) / slabs
    first = np.quantile(sample[:, widest[0]], cuts)
    own = np.searchsorted(first, sample[:, widest[0]], side="right")
    second = [np.quantile(part if len(part) else sample[:, widest[1]], cuts) for part in (sample[own == s, widest[1]] for s in range(slabs))]
    return Tiles(widest, first, np.array(second).reshape(slabs, slabs - 1))


def integer_vectors(rows: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """(id, label, vector) with scaled integer components, without the rows that take no part."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < MAX_COMPONENT, F.lit(False)))
    return rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0) & sound).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.transform(scaled, lambda x: x.cast("int")).alias("vector")
    )


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1).astype(np.int64)


def _lengths(vectors: pa.Array) -> np.ndarray:
    return np.diff(vectors.offsets.to_numpy())


def _boxes(low: np.ndarray, high: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    starts = np.arange(0, len(low), size)
    return np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)


def _levels(rows: int) -> list[int]:
    """Number of nodes per level, from the leaves to the root."""
    counts = [-(-rows // LEAF_ROWS)]
    while counts[-1] > 1:
        counts.append(-(-counts[-1] // FANOUT))
    return counts


def build_tree(vectors: DataFrame, path: str) -> DataFrame:
    """Write the R-tree of ``vectors`` (id, label, vector) to ``path`` and read it back, one row per subtree.

    The label is the box's last coordinate. Rows are dealt by range with the id as tie-breaker, so
    neither a frequent label nor a vector with many copies ends up in one task.
    """
    spark, rows = vectors.sparkSession, vectors.count()
    share = min(1.0, FIT_ROWS / max(rows, 1))
    drawn = vectors.select("vector").where(F.rand(7) <= share).limit(2 * FIT_ROWS).toArrow()["vector"].combine_chunks()
    drawn = drawn.filter(pa.array(_lengths(drawn) == _lengths(drawn)[0])) if len(drawn) else drawn
    shared = spark.sparkContext.broadcast(fit_tiles(_matrix(drawn) if len(drawn) else np.zeros((0, 1)), rows))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = _lengths(batch.column(2))
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                tile, third = shared.value.order(_matrix(part.column(2)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(np.full(len(part), length, np.int64)), pa.array(tile, pa.int64()), pa.array(third, pa.int64())],
                    ["id", "label", "vector", "length", "tile", "third"],
                )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def subtree(length: int) -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting).combine_chunks()
            ids, labels = (table[c].to_numpy().astype(np.int64) for c in ("id", "label"))
            own = np.column_stack([_matrix(table["vector"].combine_chunks()), labels])
            low, high = _boxes(own, own, LEAF_ROWS)
            lows, highs = [low], [high]
            while len(low) > 1:
                low, high = _boxes(low, high, FANOUT)
                lows.append(low)
                highs.append(high)
            parts = [ids, own.astype(np.int64), np.concatenate(lows), np.concatenate(highs)]
            waiting.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([length]), pa.array([len(ids)]), *(pa.array([p.tobytes()], pa.binary()) for p in parts)],
                ["length", "rows", "ids", "vectors", "low", "high"],
            )

        before = None
        for batch in batches:
            lengths = batch.column(3).to_numpy()
            at = 0
            while at < len(batch):
                if waiting and lengths[at] != before:
                    yield subtree(before)
                before = int(lengths[at])
                room = SUBTREE_ROWS - sum(map(len, waiting))
                same = int(np.searchsorted(lengths[at:], before, side="right"))
                waiting.append(batch.slice(at, min(room, same)))
                at += len(waiting[-1])
                if sum(map(len, waiting)) == SUBTREE_ROWS:
                    yield subtree(before)
        if waiting:
            yield subtree(before)

    order = ["length", "label", "tile", "third", "id"]
    (
        vectors.mapInArrow(place, "id long, label long, vector array<int>, length long, tile long, third long")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(pack, "length long, rows long, ids binary, vectors binary, low binary, high binary")
        .write.parquet(path)
    )
    return spark.read.parquet(path)


class Search:
    """The best matches so far of a block of anchors, each within its own score window."""

    def __init__(self, table: pa.Table, most: int, same_label: bool):
        self.rows, self.ids, self.labels, self.low, self.high = (
            table[c].to_numpy().astype(np.int64) for c in ("search", "id", "label", "low", "high")
        )
        self.vectors, self.most, self.same_label = _matrix(table["vector"].combine_chunks()), most, same_label
        # The scores of the best matches, worst first, and all matches that may still be among them.
        self.best = np.full((len(self.rows), most), _LOWEST)
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.n_found = 0

    def product(self, own: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Exact inner products of rows with rows, in floating point where that is exact."""
        largest = float(np.abs(own).max(initial=0)) * float(np.abs(other).max(initial=0)) * own.shape[1]
        if largest < 1 << 52:
            return (own.astype(float) @ other.T.astype(float)).astype(np.int64)
        return own @ other.T

    def visit(self, ids: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Search one subtree; the last column of ``vectors`` and of the boxes is the label."""
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        most = self.product(up, high[:, :-1]) + self.product(down, low[:, :-1])
        least = self.product(up, low[:, :-1]) + self.product(down, high[:, :-1])
        own = self.labels[:, None]
        if self.same_label:
            possible = (low[:, -1] <= own) & (own <= high[:, -1])
        else:
            possible = (low[:, -1] != own) | (own != high[:, -1])
        possible &= (most >= self.low[:, None]) & (least <= self.high[:, None])
        promise = np.where(possible, most, _LOWEST).max(axis=0, initial=_LOWEST)
        counts = _levels(len(ids))
        firsts = np.concatenate(([0], np.cumsum(counts)))
        queue = [(-int(promise[-1]), len(counts) - 1, 0)]
        while queue:
            _, level, at = heapq.heappop(queue)
            node = firsts[level] + at
            wanted = np.flatnonzero(possible[:, node] & (most[:, node] >= self.best[:, 0]))
            if not len(wanted):
                continue
            if level:
                for child in range(at * FANOUT, min((at + 1) * FANOUT, counts[level - 1])):
                    heapq.heappush(queue, (-int(promise[firsts[level - 1] + child]), level - 1, child))
            else:
                rows = slice(at * LEAF_ROWS, (at + 1) * LEAF_ROWS)
                self.score(wanted, ids[rows], vectors[rows])

    def score(self, wanted: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.product(self.vectors[wanted], vectors[:, :-1])
        fits = (vectors[:, -1] == self.labels[wanted, None]) == self.same_label
        fits &= (ids != self.ids[wanted, None]) & (scores >= self.low[wanted, None]) & (scores <= self.high[wanted, None])
        fits &= scores >= self.best[wanted, :1]
        at, column = np.nonzero(fits)
        if not len(at):
            return
        self.found.append((wanted[at], scores[at, column], ids[column]))
        self.n_found += len(at)
        self.best[wanted] = np.sort(np.hstack([self.best[wanted], np.where(fits, scores, _LOWEST)]), axis=1)[:, -self.most :]
        if self.n_found > 4 * self.best.size + 100_000:
            self.found = [self.matches()]
            self.n_found = len(self.found[0][0])

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place in the block, score, id) of the best matches: higher scores first, then smaller ids."""
        if not self.found:
            return (np.zeros(0, np.int64),) * 3
        at, scores, ids = (np.concatenate(part) for part in zip(*self.found, strict=True))
        order = np.lexsort((ids, -scores, at))
        at, scores, ids = at[order], scores[order], ids[order]
        rank = np.arange(len(at)) - np.searchsorted(at, at)
        return at[rank < self.most], scores[rank < self.most], ids[rank < self.most]


def best_matches(tree: DataFrame, searches: DataFrame, most: int, same_label: bool) -> DataFrame:
    """(search, rank, match, score) of the ``most`` best rows of the tree for every search.

    ``searches`` has (search, id, label, vector, low, high): a number of its own, the anchor, and the
    scores allowed. Rows of the anchor's label match, or only those of other labels; the anchor's
    own id and vectors of another length never do.
    """
    spark = tree.sparkSession
    searches = searches.withColumn("length", F.size("vector")).checkpoint()
    found = spark.createDataFrame([], "search long, match long, score long")
    for length, n in sorted(map(tuple, searches.groupBy("length").count().collect())):
        blocks = -(-n // BLOCK_SEARCHES)
        for number in range(blocks):
            own = F.pmod(F.xxhash64("search"), F.lit(blocks)) == number
            block = searches.where((F.col("length") == length) & own).toArrow()
            if block.num_rows:
                found = found.unionByName(_search_block(tree.where(F.col("length") == length), block, most, same_label))
    order = Window.partitionBy("search").orderBy(F.desc("score"), "match")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _search_block(tree: DataFrame, block: pa.Table, most: int, same_label: bool) -> DataFrame:
    shared = tree.sparkSession.sparkContext.broadcast(block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(shared.value, most, same_label)
        for batch in batches:
            for row in range(len(batch)):
                ids, vectors, low, high = (np.frombuffer(batch.column(c)[row].as_buffer(), np.int64) for c in range(4))
                width = search.vectors.shape[1] + 1
                search.visit(ids, *(m.reshape(-1, width) for m in (vectors, low, high)))
        at, scores, ids = search.matches()
        yield pa.RecordBatch.from_arrays([pa.array(search.rows[at]), pa.array(ids), pa.array(scores)], ["search", "match", "score"])

    return tree.select("ids", "vectors", "low", "high").mapInArrow(run, "search long, match long, score long")


def hard_negatives(
    rows: DataFrame,
    anchors: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = SCALE,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of every anchor.

    ``anchors`` is a condition on the rows. An anchor's positives are the ``positives`` rows of its
    label with the highest score, the inner product of the scaled integer vectors; for each one,
    the best ``negatives`` rows of other labels are returned whose score is between ``window``
    percent of the positive's. Ties go to the smaller id.

    Rows take no part when the id, label, vector or a component is null, the vector is empty, or a
    component isn't finite or is too large. Vectors of different lengths never match. Of repeated
    rows each counts, but none with the anchor's own id. Other columns are ignored.
    """
    spark = rows.sparkSession
    folder = new_run_dir(spark, "vector-tree")
    tree = build_tree(integer_vectors(rows, key, vector, label, scale), folder)
    numbered = integer_vectors(rows.where(anchors), key, vector, label, scale).withColumn("anchor", F.monotonically_increasing_id()).checkpoint()
    everything = [F.lit(int(edge)).alias(name) for name, edge in (("low", _LOWEST), ("high", _HIGHEST))]
    best = best_matches(tree, numbered.select(F.col("anchor").alias("search"), "id", "label", "vector", *everything), positives, True)
    score = F.col("score").cast("decimal(20,0)")
    low, high = F.ceil(score * window[0] / 100), F.floor(score * window[1] / 100)
    pairs = (
        best.select(F.col("search").alias("anchor"), F.col("match").alias("positive_id"), F.col("score"))
        .join(numbered, "anchor")
        .select("*", low.cast("long").alias("low"), high.cast("long").alias("high"))
        .where("low <= high")
        .withColumn("search", F.monotonically_increasing_id())
        .checkpoint()
    )
    found = best_matches(tree, pairs.select("search", "id", "label", "vector", "low", "high"), negatives, False)
    return found.join(pairs.select("search", F.col("id").alias("anchor_id"), "positive_id", F.col("score").alias("positive_score")), "search").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("match").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
