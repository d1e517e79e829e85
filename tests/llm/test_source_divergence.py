"""Differences between sources against a plain count. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from transit_lake.llm import source_divergence

FIELDS = "doc_id long, text string, lang string, source string, term string, n string, value string, counts string"
_LOWER = {c: c + 32 for c in range(65, 91)}


def _table(spark, rows):
    """Documents with further columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, *row, "a", "b", "c", "d") for i, row in enumerate(rows)], FIELDS)


def _share(n, total, terms):
    return 1 + 10**9 * (n + 2) // (total + 2 * terms)


def _brute_force(rows, min_documents):
    counts, docs, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((x or "" for x in row) for row in rows):
        words = [w.translate(_LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(words)
        docs[lang].update(set(words))
        langs[lang].add(source)
    found = []
    for lang, sources in langs.items():
        kept = [w for w, n in docs[lang].items() if n >= min_documents]
        columns = {s: [counts[lang, s][w] for w in kept] for s in sources}
        whole = [sum(c) for c in zip(*columns.values())]
        p = {s: [_share(n, sum(c), len(kept)) for n in c] for s, c in columns.items()}
        q = [_share(n, sum(whole), len(kept)) for n in whole]
        for s in sources:
            pairs = [(-sum((a - b) ** 2 // (a + b) for a, b in zip(p[s], p[o])), o.encode()) for o in sources - {s}]
            terms = [(-((a - b) ** 2 // (a + b)), w.encode()) for a, b, w, n in zip(p[s], q, kept, columns[s]) if n and a > b]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                found += [(lang, s, part, item.decode(), -value, rank + 1) for rank, (value, item) in enumerate(values)]
    return found


@pytest.mark.parametrize("cells, counted", [(1 << 21, 300_000), (12, 20)])
def test_divergence_equals_brute_force(spark, monkeypatch, cells, counted):
    monkeypatch.setattr(source_divergence, "BLOCK_CELLS", cells)
    monkeypatch.setattr(source_divergence, "MAX_COUNTED", counted)
    draw = random.Random(4)
    words = ["The", "the", "of", "é", "É", "ñandú", "x-ray", "don't", "12", "日本", "ſ", "K", "a\0b", "é", *(f"w{'abcdefghijkl'[i % 12] * (i // 12 + 1)}" for i in range(40))]
    rows = [(" ".join(draw.choices(words, weights=[1 + (i + s) % 9 for i in range(len(words))], k=draw.randint(1, 60))), "en", f"s{s}") for s in range(5) for _ in range(9)]
    rows += [("The of the", "de", "s1"), ("nothing here", "de", "s2"), (None, "en", "empty"), ("", None, None), ("x", None, "s1"), ("the " * 30_000, "en", "s1"), (rows[0])]
    got = source_divergence.source_divergence(_table(spark, rows).repartition(4), min_documents=5).collect()
    assert sorted(map(tuple, got)) == sorted(_brute_force(rows, 5))
    assert source_divergence.source_divergence(_table(spark, rows).limit(0)).count() == 0


def test_shares_stay_exact_for_large_counts():
    counts = np.array([0, 1, 10**9, 3 * 10**12, 7 * 10**14])
    total, terms = int(counts.sum()), 50_000_000
    assert source_divergence.shares(counts, total, terms).tolist() == [_share(int(n), total, terms) for n in counts]
