"""Hard negatives against a search over all pairs. All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from transit_lake.llm import hard_negatives

FIELDS = "vec_id long, embedding array<float>, label int, id string, search string, score string, tile string"


def _table(spark, rows):
    """Vectors with further columns whose names the operator uses itself."""
    return spark.createDataFrame([(*row, "x", None, "y", "z") for row in rows], FIELDS)


def _brute_force(rows, anchors, positives, negatives):
    sound = [r for r in rows if None not in r and r[1] and all(x is not None and np.isfinite(x) and abs(x) < 2**20 for x in r[1])]
    vectors = {i: np.floor(np.float32(v).astype(float) * 256).astype(np.int64) for i, v, _ in sound}
    labels = {i: label for i, _, label in sound}
    found = []
    for anchor in filter(anchors, vectors):
        scores = {i: int(v @ vectors[anchor]) for i, v in vectors.items() if i != anchor and len(v) == len(vectors[anchor])}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if labels[i] == labels[anchor]][:positives]:
            best = scores[positive]
            hard = [i for i in ranked if labels[i] != labels[anchor] and 30 * best <= 100 * scores[i] <= 90 * best]
            found += [(anchor, positive, rank + 1, i, best, scores[i]) for rank, i in enumerate(hard[:negatives])]
    return found


@pytest.mark.parametrize("subtree, leaf, block", [(4096, 64, 8192), (50, 4, 7)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, subtree, leaf, block):
    monkeypatch.setattr(hard_negatives, "SUBTREE_ROWS", subtree)
    monkeypatch.setattr(hard_negatives, "BLOCK_SEARCHES", block)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + draw.normal(size=8) * 0.7).tolist(), i % 3) for i in range(400)]
    rows += [(i, rows[0][1], i % 2) for i in range(400, 520)]  # many copies, so ties decide
    rows += [(1000, None, 1), (1010, [1.0] * 8, None), (1020, [None] + [1.0] * 7, 0), (1030, [float("nan")] * 8, 0), (1040, [], 0), (1050, [1e30] * 8, 0)]
    rows += [(1060, [1.0, 2.0], 0), (1070, [2.0, 2.0], 0), (1080, [1.0, 1.0], 1), (1090, [0.0] * 8, 2), (None, [1.0] * 8, 2)]
    got = hard_negatives.hard_negatives(_table(spark, rows).repartition(5), F.col("vec_id") % 10 == 0, positives=3, negatives=4).collect()
    expected = _brute_force(rows, lambda i: i % 10 == 0, 3, 4)
    assert len(expected) > 200 and any(row[0] == 1060 for row in expected)
    assert sorted(map(tuple, got)) == sorted(expected)


def test_large_components_score_exactly(spark):
    rows = [(i, [float(2**19 - i * 7), float(i)], i % 2) for i in range(40)]
    got = hard_negatives.hard_negatives(_table(spark, rows), F.col("vec_id") < 3, window=(1, 100)).collect()
    assert len(got) > 50 and all(r.positive_score > 2**53 for r in got)
    vectors = {i: [int(x * 256) for x in v] for i, v, _ in rows}
    assert all(r.negative_score == sum(a * b for a, b in zip(vectors[r.anchor_id], vectors[r.negative_id])) for r in got)


def test_tables_without_anchors_or_rows(spark):
    rows = _table(spark, [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 1)])
    assert hard_negatives.hard_negatives(rows, F.col("vec_id") == 7).count() == 0
    assert hard_negatives.hard_negatives(rows.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(rows, F.lit(True)).count() == 0


def test_repeated_rows_each_count(spark):
    rows = [(1, [1.0], 0), (2, [1.0], 0), (2, [1.0], 0), (3, [0.5], 1), (3, [0.5], 1)]
    got = hard_negatives.hard_negatives(_table(spark, rows), F.col("vec_id") == 1).collect()
    assert sorted((r.positive_id, r.rank, r.negative_id) for r in got) == [(2, 1, 3), (2, 1, 3), (2, 2, 3), (2, 2, 3)]
