"""Benchmark passages in training documents, found by shared word runs and scored by alignment.

The seeds of a benchmark item are its rare runs of four words: all that the documents hold, but for
those far more frequent than the item's others, which are common phrases. A copy is found by any
seed that its edits left whole. Where a document holds a seed, the surrounding passage is aligned
with the item word by word (Smith-Waterman), so edited, cut and reordered copies still score.
Passages that lack too many of the item's words to reach the wanted score are not aligned.

The benchmark is handled in blocks of bounded size, each matched in one pass over the documents,
so documents are never shuffled and a benchmark of any size works.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_lake.llm.word_hashes import hashed_words, shingles, slices

SEED_WORDS = 4

# A run that occurs this many times as often as the middle one of its item's runs is a common phrase.
COMMON = 100

# Share of an item's words that the best alignment must be worth.
SIMILARITY = 0.5
MATCH, MISMATCH, GAP = 2.0, -1.0, -1.0

# Benchmark text sent to every worker at once.
BLOCK_BYTES = 32 << 20


@dataclass(frozen=True)
class Seeds:
    """A block of benchmark items: their words, and where each seed occurs in them.

    ``keys`` is sorted; entry i says that item ``items[i]`` has this word run at ``places[i]``.
    """

    ids: np.ndarray
    words: list[np.ndarray]
    keys: np.ndarray
    items: np.ndarray
    places: np.ndarray


def item_runs(ids: np.ndarray, texts: pa.Array) -> Seeds:
    """All word runs of the items; items shorter than one run have none."""
    words, offsets = hashed_words(texts)
    runs, bounds = shingles(words, offsets, SEED_WORDS)
    items = np.repeat(np.arange(len(ids)), np.diff(bounds))
    places = np.arange(len(runs)) - bounds[items]
    order = np.argsort(runs, kind="stable")
    order = order[(np.diff(offsets) >= SEED_WORDS)[items[order]]]
    return Seeds(ids, [words[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)], runs[order], items[order], places[order])


def run_counts(documents: DataFrame, text: str, keys: np.ndarray) -> np.ndarray:
    """How often the documents hold each of the word runs ``keys``, which are sorted and distinct."""
    shared = documents.sparkSession.sparkContext.broadcast(keys)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = shared.value, np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for start, stop in slices(batch.column(0)):
                *_, runs = _hits(batch.column(0)[start:stop], known)
                places, times = np.unique(np.searchsorted(known, runs), return_counts=True)
                total[places] += times
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["place", "n"])

    found = documents.select(text).mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(keys), np.int64)
    counts[found["place"].to_numpy()] = found["n"].to_numpy()
    return counts


def rare_seeds(seeds: Seeds, keys: np.ndarray, counts: np.ndarray) -> Seeds:
    """The seeds that the documents hold, without the common phrases among them."""
    often = counts[np.searchsorted(keys, seeds.keys)]
    held = np.flatnonzero(often)
    held = held[np.lexsort((often[held], seeds.items[held]))]
    items, first, n = np.unique(seeds.items[held], return_index=True, return_counts=True)
    middle = np.zeros(len(seeds.ids))
    middle[items] = often[held[first + (n - 1) // 2]]
    keep = (often > 0) & (often < COMMON * middle[seeds.items])
    return Seeds(seeds.ids, seeds.words, seeds.keys[keep], seeds.items[keep], seeds.places[keep])


def _hits(texts: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words, text bounds, and the (text, place, run) of every word run that is among ``keys``."""
    words, offsets = hashed_words(texts)
    runs, bounds = shingles(words, offsets, SEED_WORDS)
    known = np.unique(keys)
    at = np.flatnonzero(known[np.minimum(np.searchsorted(known, runs), len(known) - 1)] == runs)
    rows = np.searchsorted(bounds, at, side="right") - 1
    return words, offsets, rows, at - bounds[rows], runs[at]


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """The best local alignment's score as a share of a full match, and the place after its last word."""
    slope = -GAP * np.arange(1, len(passage) + 1)
    above, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        score = np.maximum(above[:-1] + np.where(passage == word, MATCH, MISMATCH), above[1:] + GAP)
        row = np.maximum.accumulate(np.maximum(score, 0.0) + slope) - slope
        above[1:] = row
        top = int(row.argmax())
        if row[top] > best:
            best, end = float(row[top]), top + 1
    return best / (MATCH * len(item)), end


def _passages(rows: np.ndarray, places: np.ndarray, runs: np.ndarray, seeds: Seeds) -> Iterator[tuple[int, int, int, int]]:
    """(text, item, first word, last word) of the stretches around seeds that lie close together."""
    low, high = np.searchsorted(seeds.keys, runs), np.searchsorted(seeds.keys, runs, side="right")
    times = high - low
    entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
    rows, items = np.repeat(rows, times), seeds.items[entry]
    begins = np.repeat(places, times) - seeds.places[entry]
    if not len(rows):
        return
    sizes = np.array([len(w) for w in seeds.words])[items]
    order = np.lexsort((begins, items, rows))
    rows, items, begins, sizes = rows[order], items[order], begins[order], sizes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (items[1:] != items[:-1]) | (begins[1:] - begins[:-1] > sizes[1:])
    starts = np.flatnonzero(new)
    for a, b in zip(starts, np.append(starts[1:], len(rows)), strict=True):
        slack = int(sizes[a]) // 2
        yield int(rows[a]), int(items[a]), max(0, int(begins[a]) - slack), int(begins[b - 1]) + int(sizes[a]) + slack


def match_block(documents: DataFrame, key: str, text: str, seeds: Seeds, similarity: float) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(seeds)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                found = []
                words, offsets, rows, places, runs = _hits(batch.column(1)[start:stop], block.keys)
                for row, item, first, last in _passages(rows, places, runs, block):
                    passage = words[offsets[row] + first : min(offsets[row] + last, offsets[row + 1])]
                    # No alignment scores more than the share of the item's words that the passage has.
                    if np.isin(block.words[item], passage).mean() < similarity:
                        continue
                    score, end = align(block.words[item], passage)
                    if score >= similarity:
                        _, size = align(block.words[item][::-1], passage[:end][::-1])
                        found.append((start + row, int(block.ids[item]), score, first + end - size, first + end - 1))
                if found:
                    at, items, scores, firsts, lasts = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(at)), *map(pa.array, (items, scores, firsts, lasts))],
                        ["doc_id", "item_id", "similarity", "first_word", "last_word"],
                    )

    return documents.select(F.col(key).cast("long"), text).mapInArrow(
        match, "doc_id long, item_id long, similarity double, first_word long, last_word long"
    )


def benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """(doc_id, item_id, similarity, first_word, last_word) of every benchmark passage in a document.

    ``similarity`` is the alignment's score over that of the whole item, 1 for an exact copy;
    the words are counted from 0. Items without an id or of fewer than ``SEED_WORDS`` words can't
    be told from chance and match nothing, and neither do null or empty texts. Repeated documents
    or items give a row each; other columns are ignored.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = spark.createDataFrame([], "doc_id long, item_id long, similarity double, first_word long, last_word long")
    for number in range(blocks):
        table = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).toArrow()
        block = item_runs(table["item_id"].to_numpy(), table["text"].combine_chunks())
        if len(block.keys):
            keys = np.unique(block.keys)
            block = rare_seeds(block, keys, run_counts(documents, text, keys))
        if len(block.keys):
            found = found.unionByName(match_block(documents, key, text, block, similarity))
    return found
