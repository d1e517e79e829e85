"""How much the sources of each language differ in their words, and which words set each one apart.

Every source is a column of word counts over its language's vocabulary. The vocabulary is reordered
so that words with equal counts stand together, and each column becomes runs of equal counts. Two
columns are compared by intersecting the bounds of their runs: the difference is computed once per
shared run and multiplied by its length. All shares are integers, so the result is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A word is a run of ASCII letters and non-ASCII characters. These bytes end it.
_BREAKS = bytes(b for b in range(128) if not chr(b).isalpha())
_FOLDED = bytes.maketrans(_BREAKS + bytes(range(65, 91)), b" " * len(_BREAKS) + bytes(range(97, 123)))

# Documents of its language that a word must occur in.
MIN_DOCUMENTS = 10

# Shares of a source's words are counted in parts of this.
UNIT = 1_000_000_000

TOP_TERMS = 10

# Distinct words a task counts before it hands them on.
MAX_COUNTED = 300_000

# Cells of count columns held at once.
BLOCK_CELLS = 1 << 21


def word_counts(documents: DataFrame, text: str, lang: str, source: str) -> DataFrame:
    """(lang, source, term, n, docs) of every word: its occurrences and the documents that have it.

    Every language and source also has a row with a null term, so that none without words is lost.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter[bytes], Counter[bytes]]] = {}
        seen: set[tuple[str, str]] = set()

        def table(rows: dict) -> pa.RecordBatch:
            groups = [g for g, (total, _) in rows.items() for _ in total]
            terms = [t for total, _ in rows.values() for t in total]
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([g[0] for g in groups], pa.string()),
                    pa.array([g[1] for g in groups], pa.string()),
                    pa.array(terms, pa.binary()).cast(pa.string()),
                    pa.array([n for total, _ in rows.values() for n in total.values()], pa.int64()),
                    pa.array([docs[t] for total, docs in rows.values() for t in total], pa.int64()),
                ],
                ["lang", "source", "term", "n", "docs"],
            )

        held = 0
        for batch in batches:
            groups = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            for group, words in zip(groups, batch.column(2), strict=True):
                seen.add(group)
                total, docs = counts.setdefault(group, (Counter(), Counter()))
                held -= len(total)
                own = Counter(words.as_buffer().to_pybytes().translate(_FOLDED).split())
                total.update(own)
                docs.update(own.keys())
                held += len(total)
                if held > MAX_COUNTED:
                    yield table(counts)
                    counts, held = {}, 0
        if held:
            yield table(counts)
        if seen:
            langs, sources = zip(*seen, strict=True)
            none = pa.array([0] * len(seen), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(sources, pa.string()), pa.nulls(len(seen), pa.string()), none, none],
                ["lang", "source", "term", "n", "docs"],
            )

    texts = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    found = texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: str, total: str, terms: str) -> Column:
    """A word's share of its source in parts of ``UNIT``, from 1, each word counted twice more than it occurs."""
    return F.expr(f"1 + (({n} + 2) * {UNIT}BD) div (cast({total} AS decimal(20, 0)) + 2 * {terms})")


def shares(n: np.ndarray, total: int, terms: int) -> np.ndarray:
    """As :func:`share`, over an array of counts. Divides in three steps of 1000, which keeps to 64 bits."""
    whole = total + 2 * terms
    parts, rest = np.divmod(n + 2, whole)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, whole)
        parts = parts * 1000 + more
    return parts + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def run_starts(columns: np.ndarray) -> np.ndarray:
    """Per column, where a run of equal counts starts."""
    starts = np.ones(columns.shape, bool)
    starts[1:] = columns[1:] != columns[:-1]
    return starts


def compare_columns(columns: np.ndarray, lengths: np.ndarray, totals: list[int], terms: int) -> Iterator[tuple[int, int, int]]:
    """(a, b, value) of every two columns. ``lengths`` says how many words each row of counts stands for."""
    starts = run_starts(columns)
    runs = [np.flatnonzero(starts[:, c]) for c in range(columns.shape[1])]
    parts = [shares(columns[at, c], totals[c], terms) for c, at in enumerate(runs)]
    before = np.concatenate(([0], np.cumsum(lengths)))
    for a in range(len(runs)):
        for b in range(a + 1, len(runs)):
            bounds = np.union1d(runs[a], runs[b])
            p = parts[a][np.searchsorted(runs[a], bounds, side="right") - 1]
            q = parts[b][np.searchsorted(runs[b], bounds, side="right") - 1]
            size = before[np.append(bounds[1:], len(columns))] - before[bounds]
            yield a, b, int((difference(p, q) * size).sum())


def pair_values(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) of every two sources of a language with at least one kept word.

    ``groups`` (lang, source, total, terms) goes to every worker: it has one row per source, and the
    report itself has a row for every two of them.
    """
    known: dict[str, tuple[dict[str, int], list[int], int]] = {}
    for row in groups.orderBy("lang", "source").toLocalIterator():
        places, totals, _ = known.setdefault(row.lang, ({}, [], row.terms))
        places[row.source] = len(totals)
        totals.append(row.total)
    shared = counts.sparkSession.sparkContext.broadcast(known)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: Counter[tuple[str, int, int]] = Counter()

        def add(lang: str, rows: list[tuple[list[dict], int]]) -> None:
            places, totals, terms = shared.value[lang]
            columns = np.zeros((len(rows), len(totals)), np.int64)
            for at, (own, _) in enumerate(rows):
                for cell in own:
                    columns[at, places[cell["source"]]] = cell["n"]
            for a, b, value in compare_columns(columns, np.array([n for _, n in rows]), totals, terms):
                sums[lang, a, b] += value

        lang, waiting = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if waiting and (row["lang"] != lang or len(waiting) * len(shared.value[lang][1]) >= BLOCK_CELLS):
                    add(lang, waiting)
                    waiting = []
                lang = row["lang"]
                waiting.append((row["counts"], row["n_terms"]))
        if waiting:
            add(lang, waiting)
        if sums:
            names = {lang: list(places) for lang, (places, _, _) in shared.value.items()}
            rows = [(lang, names[lang][x], names[lang][y], value) for (lang, a, b), value in sums.items() for x, y in ((a, b), (b, a))]
            langs, sources, items, values = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(langs), pa.array(sources), pa.array(items), pa.array(values, pa.int64())], ["lang", "source", "item", "value"])

    # Words with the same counts in all sources become one row; sorting puts similar rows next to each other.
    equal = (
        counts.groupBy("lang", "term")
        .agg(F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts"))
        .groupBy("lang", "counts").agg(F.count("*").alias("n_terms"))
    )
    sorted_rows = equal.repartitionByRange("lang", "counts").sortWithinPartitions("lang", "counts")
    found = sorted_rows.mapInArrow(compare, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(documents: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(lang, source, part, item, value, rank) of every source of a language.

    Part ``pair`` compares the source with each other one of its language: the sum of the squared
    differences of their word shares over the shares' sum, 0 without any kept word. Part ``term``
    lists the ten words that the source uses more than its language does, by the same measure. Only
    words count that at least ``min_documents`` documents of the language have; only A-Z are
    lower-cased. Ranks start at 1 with the largest value, ties in byte order of the item.

    A null text, language or source counts as ``""``. Repeated documents each count, an empty table
    gives an empty result, and other columns are ignored.
    """
    counted = word_counts(documents, text, lang, source).checkpoint()
    vocabulary = (
        counted.where("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n_lang"))
        .where(F.col("docs") >= min_documents).select("lang", "term", "n_lang").checkpoint()
    )
    kept = counted.select("lang", "source", "term", "n").join(vocabulary, ["lang", "term"]).checkpoint()
    langs = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n_lang").alias("total_lang"))
    groups = (
        counted.where("term IS NULL").select("lang", "source")
        .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .fillna(0)
        .checkpoint()
    )
    other = groups.select("lang", F.col("source").alias("item"))
    pairs = (
        groups.select("lang", "source").join(other, "lang").where("source <> item")
        .join(pair_values(kept, groups), ["lang", "source", "item"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )
    terms = (
        kept.join(groups, ["lang", "source"])
        .select("lang", "source", "term", share("n", "total", "terms").alias("p"), share("n_lang", "total_lang", "terms").alias("q"))
        .where("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("((p - q) * (p - q)) div (p + q)").alias("value"))
    )
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked_terms = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(ranked_terms)
