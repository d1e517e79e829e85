"""Near-duplicate documents by weighted sampling of their word shingles.

Each text is a weighted set: its five-word shingles, weighted by count and by rarity in the
corpus (TF-IDF). Improved consistent weighted sampling (Ioffe, 2010) draws samples that two
sets share with a probability equal to their weighted Jaccard similarity; documents that agree
on a whole band of samples are compared in full, by the weighted Jaccard similarity of their
shingle counts.

Nothing grows with the size of a group of copies beyond the group itself: equal texts are
reduced to one representative first, the members of a band are compared with one of them, and only
those that this leaves in different groups are looked at again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transit_lake.llm.components import connected_components
from transit_lake.llm.word_hashes import hashed_words, mixed, shingles, slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# A pair at similarity s meets in some band with probability 1 - (1 - s^ROWS)^BANDS: 99.8% at 0.8.
BANDS, ROWS = 16, 5

# Documents of a band that one task compares with the picked ones.
PART_ROWS = 2048

# 64-bit words of a text's sketch. Each shingle turns one bit over.
SKETCH_WORDS = 16

# Shingle counts are kept per hash value, as in Spark's HashingTF, so the table has a fixed size.
COUNT_SLOTS = 1 << 18

# The sampling's random numbers: a pool of draws, each shingle and sample picking one by hash,
# with weights on a logarithmic grid of WEIGHT_STEP.
_POOL = 1 << 14
WEIGHT_STEP = 0.1
_WEIGHT_LEVELS = 160


def _sampling_table() -> np.ndarray:
    """Per weight level and draw, the sample's rank (upper 40 bits) and quantised weight (lower 24).

    Filled level by level, which bounds a worker's memory, and freed with its task.
    """
    draws = np.random.default_rng(20120711)
    r, c = draws.gamma(2.0, 1.0, _POOL), draws.gamma(2.0, 1.0, _POOL)
    beta = draws.uniform(0.0, 1.0, _POOL)
    table = np.empty((_WEIGHT_LEVELS, _POOL), np.uint64)
    for level in range(_WEIGHT_LEVELS):
        t = np.floor(level * WEIGHT_STEP / r + beta)
        log_a = np.log(c) - r * (t - beta) - r
        rank = np.clip((log_a + 64.0) / 128.0, 0.0, 1.0) * float((1 << 40) - 1)
        key = mixed(t.astype(np.int64).astype(np.uint64)) & np.uint64(0xFFFFFF)
        table[level] = (rank.astype(np.uint64) << np.uint64(24)) | key
    return table


def shingle_counts(documents: DataFrame, text: str) -> DataFrame:
    """(slot, n): in how many documents the shingles of each hash slot occur, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNT_SLOTS, np.int64)
        for batch in batches:
            for start, stop in slices(batch.column(0)):
                words, offsets = hashed_words(batch.column(0)[start:stop])
                found, bounds = shingles(words, offsets, SHINGLE_WORDS)
                found, _, _ = _weighted_set(found, bounds)
                totals += np.bincount((found % np.uint64(COUNT_SLOTS)).astype(np.int64), minlength=COUNT_SLOTS)
        slots = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(totals[slots])], ["slot", "n"])

    return documents.select(text).mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))


def shingle_weights(documents: DataFrame, text: str) -> np.ndarray:
    """The rarity weight of each hash slot: 1 for a shingle of every document, up to 2 for a unique one."""
    counts = np.zeros(COUNT_SLOTS)
    rows = shingle_counts(documents, text).toArrow()
    counts[rows["slot"].to_numpy()] = rows["n"].to_numpy()
    total = max(float(documents.count()), 2.0)
    return 2.0 - np.log(np.clip(counts, 1.0, total)) / np.log(total)


def _weighted_set(found: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles per text, how often each occurs there, and each text's first one."""
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((found, rows))
    found, rows = found[order], rows[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])
    at = np.flatnonzero(new)
    return found[at], np.diff(np.append(at, len(found))), np.searchsorted(rows[at], np.arange(len(bounds)))


def _band_keys(found: np.ndarray, weights: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> np.ndarray:
    """A row of band keys per text; every text must have a shingle."""
    level = np.minimum(np.rint(np.log(weights) / WEIGHT_STEP), _WEIGHT_LEVELS - 1).astype(np.int64) * _POOL
    flat, starts = table.ravel(), bounds[:-1]
    keys = np.zeros((len(starts), BANDS), np.uint64)
    for band in range(BANDS):
        for row in range(ROWS):
            turned = found * np.uint64(2 * int(mixed(np.array([band * ROWS + row + 1], np.uint64))[0] >> np.uint64(1)) + 1 & (1 << 64) - 1)
            drawn = flat[level + (turned >> np.uint64(50)).astype(np.int64)] ^ (turned >> np.uint64(20) & np.uint64(0xFFFFFF))
            keys[:, band] = mixed(keys[:, band] ^ np.minimum.reduceat(drawn, starts) ^ np.uint64(band + 1))
    return keys


def _sketches(found: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row of ``SKETCH_WORDS`` words per text; every text must have a shingle."""
    bit, word = np.uint64(1) << (found >> np.uint64(58)), found >> np.uint64(40) & np.uint64(SKETCH_WORDS - 1)
    columns = [np.bitwise_xor.reduceat(np.where(word == np.uint64(w), bit, np.uint64(0)), starts) for w in range(SKETCH_WORDS)]
    return np.column_stack(columns)


def _lists(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix of unsigned words as lists of long values."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel().view(np.int64)))


def signatures(documents: DataFrame, key: str, text: str, weights: np.ndarray) -> DataFrame:
    """(id, whole, n_words, bands, sketch) of every document that has a word: the hash of its whole
    word sequence, the number of words, one key per band and the sketch of its shingles."""
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _sampling_table()
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                words, offsets = hashed_words(batch.column(1)[start:stop])
                full = np.flatnonzero(np.diff(offsets))
                if not len(full):
                    continue
                found, bounds = shingles(words, offsets, SHINGLE_WORDS)
                sketches = _sketches(found, bounds[:-1][full])
                found, times, bounds = _weighted_set(found, bounds)
                bounds = np.append(bounds[:-1][full], bounds[-1])
                heavy = times * shared.value[(found % np.uint64(COUNT_SLOTS)).astype(np.int64)]
                keys = _band_keys(found, heavy, bounds, table)
                place = np.arange(len(words)) - np.repeat(offsets[:-1], np.diff(offsets))
                whole = np.add.reduceat(mixed(words + mixed(place.astype(np.uint64))), offsets[:-1][full])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[start:stop].take(pa.array(full)),
                        pa.array(whole.view(np.int64)),
                        pa.array(np.diff(offsets)[full]),
                        _lists(keys),
                        _lists(sketches),
                    ],
                    ["id", "whole", "n_words", "bands", "sketch"],
                )

    return documents.select(F.col(key).cast("long").alias("id"), text).mapInArrow(
        sign, "id long, whole long, n_words long, bands array<long>, sketch array<long>"
    )


def weighted_jaccard(pairs: DataFrame, text_a: str, text_b: str) -> DataFrame:
    """(a, b, similarity) of every pair of texts: shared over total shingles, each weighted by how
    often it occurs.

    Rarity has no part here: what a group of copies shares is common because of the group, so
    its edits would weigh the more the larger it is.
    """

    def weighted(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words, offsets = hashed_words(texts)
        found, times, bounds = _weighted_set(*shingles(words, offsets, SHINGLE_WORDS))
        for row in range(len(texts)):
            own = slice(bounds[row], bounds[row + 1])
            yield found[own], times[own]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(2)):
                part, similar = batch.slice(start, stop - start), []
                for (x, wx), (y, wy) in zip(weighted(part.column(2)), weighted(part.column(3)), strict=True):
                    _, at_x, at_y = np.intersect1d(x, y, assume_unique=True, return_indices=True)
                    total, both = wx.sum() + wy.sum(), np.minimum(wx[at_x], wy[at_y]).sum()
                    similar.append(both / (total - both) if total > both else 0.0)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(similar, pa.float64())], ["a", "b", "similarity"])

    return pairs.select("a", "b", text_a, text_b).mapInArrow(compare, "a long, b long, similarity double")


def shared_bands(banded: DataFrame) -> DataFrame:
    """The rows (band, id, size, sketch) of all band keys that at least two documents have, with ``parts`` and ``rank``.

    ``parts`` says into how many parts the band is cut for comparison.
    ``rank`` puts documents first that share their bands with many others. The text that a group of
    copies was made from does so in nearly all of its bands, so it meets most copies, and only once.
    """
    several = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = banded.join(several, "band").checkpoint()
    ranks = shared.groupBy("id").agg(F.struct((-F.sum(F.log("n"))).alias("alone"), F.xxhash64("id").alias("drawn")).alias("rank"))
    return shared.withColumn("parts", F.ceil(F.col("n") / PART_ROWS).cast("int")).drop("n").join(ranks, "id")


def unshared_shingles(texts: DataFrame) -> DataFrame:
    """(id, n): how many shingles of a text no other one of ``texts`` (id, text) has, where there are any."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                found, _, bounds = _weighted_set(*shingles(*hashed_words(batch.column(1)[start:stop]), SHINGLE_WORDS))
                rows = pa.array(np.repeat(np.arange(start, stop), np.diff(bounds)))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), pa.array(found.view(np.int64))], ["id", "shingle"])

    held = texts.select("id", "text").mapInArrow(read, "id long, shingle long").groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id"))
    return held.where("n = 1").groupBy("id").agg(F.count("*").alias("n"))


def open_bands(known: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The rows of ``known`` (band, id, size, own, ...) that may still link two groups ``own``.

    Bands of a single group are done. In the others, a document has no more in common with any other
    than the shingles that some document there shares. One that can't reach the similarity even
    so, with the shortest text of the band, is done as well.
    """
    several = known.groupBy("band").agg(F.min("own").alias("low"), F.max("own").alias("high"), F.min("size").alias("least")).where("low < high")
    mixed = known.join(several.select("band", "least"), "band").checkpoint()
    alone = unshared_shingles(texts.join(mixed.select("id").distinct(), "id", "left_semi"))
    bounded = mixed.join(alone, "id", "left").withColumn("most", F.col("size") - F.coalesce("n", F.lit(0)))
    possible = F.col("most") >= (similarity - 1e-9) * (F.col("size") + F.greatest("least", "most") - F.col("most"))
    return bounded.where(possible).select(known.columns)


def candidate_pairs(known: DataFrame, picks: DataFrame, similarity: float) -> DataFrame:
    """(a, b): each of ``picks`` with the documents of the other groups in its band that may be similar.

    Sketches differ in no more bits than the texts do in shingles, so no similar pair is left out. A band
    with many documents is cut into parts, and its picks are sent to each of them.
    """
    members = known.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    picks = picks.select(
        "band", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), *(F.col(c).alias(f"pick_{c}") for c in ("id", "own", "size", "sketch"))
    )
    differing = sum((F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("pick_sketch")[i])) for i in range(1, SKETCH_WORDS)), F.bit_count(F.col("sketch")[0].bitwiseXOR(F.col("pick_sketch")[0])))
    most = (F.col("size") + F.col("pick_size")) * ((1 - similarity) / (1 + similarity)) + 1e-6
    alike = (F.abs(F.col("size") - F.col("pick_size")) <= most) & (differing <= most)
    same_part = (members["band"] == picks["band"]) & (members["part"] == picks["part"])
    pairs = members.join(picks, same_part & (F.col("own") != F.col("pick_own")) & alike)
    return pairs.select(F.least("id", "pick_id").alias("a"), F.greatest("id", "pick_id").alias("b")).distinct()


def similar_pairs(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The rows of ``pairs`` (a, b) whose texts reach the similarity."""
    with_texts = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return weighted_jaccard(with_texts, "text_a", "text_b").where(F.col("similarity") >= similarity).select("a", "b")


def linked_groups(banded: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """(id, component_id) of the documents that link to another one.

    First, one document of each band is compared with all others there, which links most copies. Then
    all documents outside a band's largest group are compared with those of its other groups, so every
    two documents that share a band and aren't linked by then have been looked at.
    """
    known = banded.withColumn("own", F.col("id"))
    place = F.row_number().over(Window.partitionBy("band").orderBy("rank", "id"))
    first = known.withColumn("place", place).where("place = 1")
    links = similar_pairs(candidate_pairs(known, first, similarity), texts, similarity).checkpoint()
    groups = connected_components(links)
    known = open_bands(banded.join(groups, "id", "left").withColumn("own", F.coalesce("component_id", "id")).drop("component_id"), texts, similarity).checkpoint()
    largest = known.groupBy("band", "own").agg(F.count("*").alias("n")).groupBy("band").agg(F.max_by("own", F.struct("n", "own")).alias("largest"))
    others = known.join(largest, "band").where("own <> largest")
    more = similar_pairs(candidate_pairs(known, others, similarity), texts, similarity).checkpoint()
    return groups if more.isEmpty() else connected_components(groups.select(F.col("id").alias("a"), F.col("component_id").alias("b")).unionByName(more))


def near_duplicate_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """(id, group_id, kept): every document with its group of near copies.

    Documents link when the weighted Jaccard similarity of their five-word shingles is at least
    ``similarity``; groups are the connected components, named by their smallest id, and that
    document is the one kept. Texts of the same words are copies whatever their case,
    punctuation and white space. A text without any word (also null or empty) stands alone. An
    id that occurs several times gets one row. Other columns are ignored. Works on integer keys.
    """
    weights = shingle_weights(documents, text)
    signed = signatures(documents, key, text, weights).checkpoint()
    classes = (
        signed.groupBy("whole", "n_words")
        .agg(F.min(F.struct("id", "bands", "sketch")).alias("first"))
        .select("whole", "n_words", F.col("first.id").alias("first"), "first.bands", "first.sketch")
        .checkpoint()
    )
    size = F.greatest(F.col("n_words") - SHINGLE_WORDS + 1, F.lit(1)).alias("size")
    banded = shared_bands(classes.select(F.col("first").alias("id"), size, "sketch", F.explode("bands").alias("band"))).checkpoint()
    wanted = banded.select("id").distinct()
    texts = (
        documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
        .join(wanted, "id", "left_semi")
        .groupBy("id").agg(F.max("text").alias("text"))
        .checkpoint()
    )
    groups = linked_groups(banded, texts, similarity)
    members = (
        signed.select("id", "whole", "n_words")
        .join(classes.select("whole", "n_words", "first"), ["whole", "n_words"])
        .join(groups.withColumnRenamed("id", "first"), "first", "left")
        .select("id", F.coalesce("component_id", "first").alias("group_id"))
    )
    return (
        documents.select(F.col(key).cast("long").alias("id"))
        .distinct()
        .join(members.groupBy("id").agg(F.min("group_id").alias("group_id")), "id", "left")
        .select("id", F.coalesce("group_id", "id").alias("group_id"))
        .withColumn("kept", F.col("id") == F.col("group_id"))
    )
