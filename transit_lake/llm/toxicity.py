"""Toxicity of documents by a chain of linear classifiers.

The categories are predicted one after another. Each category's logistic model sees the
document's words and word stems and the probabilities of the categories before it; in training
these come from models that have not seen the document (out-of-fold predictions), so the later
models learn how far the earlier ones can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_lake.llm.word_hashes import hashed_words_and_stems, slices

# A document's features: whole words and their first bytes, so that inflected and compound forms
# of a slur share features, hashed into a fixed number of slots.
STEM_BYTES = (4, 5, 6)
FEATURE_SLOTS = 1 << 20

# The models are fitted on at most this many labelled documents, picked by hash of their id.
MAX_LABELLED = 8000
MAX_FEATURES = 600
FOLDS = 3
THRESHOLD = 0.3

# Labels only tell toxic from other documents. The narrower categories are kinds of toxic documents,
# grouped by those of the features that tell toxicity best; the last category is the label itself.
KINDS = 2
TELLING_FEATURES = 60
CATEGORIES = [*(f"kind_{n}" for n in range(1, KINDS + 1)), "toxic"]


@dataclass(frozen=True)
class Linear:
    """A logistic model: weights of feature slots, of earlier categories, and the intercept."""

    slots: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    intercept: float


def document_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of every word in order, and per text the index of its first one."""
    found, offsets = hashed_words_and_stems(texts, STEM_BYTES)
    return (found % np.uint64(FEATURE_SLOTS)).astype(np.int32).ravel(), offsets * (len(STEM_BYTES) + 1)


def _presence(found: np.ndarray, rows: np.ndarray, n_rows: int, slots: np.ndarray) -> np.ndarray:
    """A 0/1 matrix telling which of the sorted ``slots`` each document has."""
    at = np.minimum(np.searchsorted(slots, found), max(len(slots) - 1, 0))
    matrix = np.zeros((n_rows, len(slots)), np.float64)
    if len(slots):
        hit = slots[at] == found
        matrix[rows[hit], at[hit]] = 1.0
    return matrix


def _gaps(found: np.ndarray, rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Per slot how much more often labelled documents have it than others, over its standard error."""
    positive = labels[rows] == 1
    n1, n0 = max(labels.sum(), 1.0), max((1 - labels).sum(), 1.0)
    with_1 = np.bincount(found[positive], minlength=FEATURE_SLOTS)
    with_0 = np.bincount(found[~positive], minlength=FEATURE_SLOTS)
    return np.where(with_1 + with_0 >= 2, (with_1 / n1 - with_0 / n0) / np.sqrt((with_1 + with_0 + 1.0) / (n1 + n0)), 0.0)


def toxic_kinds(found: np.ndarray, rows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """A 0/1 column per kind: the toxic documents, grouped by the telling features that they share (k-means)."""
    kinds = np.zeros((len(toxic), KINDS))
    gap = _gaps(found, rows, toxic)
    best = np.argpartition(-gap, TELLING_FEATURES)[:TELLING_FEATURES]
    points = _presence(found, rows, len(toxic), np.sort(best[gap[best] > 0]))[toxic == 1]
    if len(points) < KINDS:
        return kinds
    points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1.0)
    centres = points[:1]
    while len(centres) < KINDS:  # each further centre starts at the document least like those before it
        centres = np.vstack([centres, points[(points @ centres.T).max(axis=1).argmin()]])
    for _ in range(20):
        nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        centres = np.array([points[nearest == k].mean(axis=0) if (nearest == k).any() else centres[k] for k in range(KINDS)])
    kinds[np.flatnonzero(toxic == 1), nearest] = 1
    return kinds


def fit_linear(found: np.ndarray, rows: np.ndarray, labels: np.ndarray, earlier: np.ndarray, penalty: float = 0.3) -> Linear:
    """Logistic regression by Newton's method on the slots that tell the classes apart best.

    ``found`` and ``rows`` are the distinct (slot, document) entries; ``earlier`` holds a column
    per preceding category.
    """
    gap = np.abs(_gaps(found, rows, labels))
    best = np.argpartition(-gap, MAX_FEATURES)[:MAX_FEATURES]
    slots = np.sort(best[gap[best] > 0])
    x = np.hstack([_presence(found, rows, len(labels), slots), earlier, np.ones((len(labels), 1))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    beta = np.zeros(x.shape[1])
    for _ in range(12):
        p = 1.0 / (1.0 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (labels - p) - ridge * beta)
        beta += step
        if np.abs(step).max() < 1e-4:
            break
    n = len(slots)
    return Linear(slots, beta[:n], beta[n:-1], float(beta[-1]))


def predict(model: Linear, found: np.ndarray, rows: np.ndarray, n_rows: int, earlier: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(model.slots, found), max(len(model.slots) - 1, 0))
    score = np.full(n_rows, model.intercept)
    if len(model.slots):
        hit = model.slots[at] == found
        pairs = np.unique(rows[hit] * len(model.slots) + at[hit])
        score += np.bincount(pairs // len(model.slots), weights=model.weights[pairs % len(model.slots)], minlength=n_rows)
    score += earlier @ model.earlier
    return 1.0 / (1.0 + np.exp(-np.clip(score, -30, 30)))


def fit_chain(found: np.ndarray, rows: np.ndarray, labels: np.ndarray, folds: np.ndarray) -> list[Linear]:
    """One model per column of ``labels``; ``folds`` gives each document's fold."""
    chain, earlier = [], np.zeros((len(labels), 0))
    for target in labels.T.astype(float):
        chain.append(fit_linear(found, rows, target, earlier))
        unseen = np.zeros(len(labels))
        for fold in range(FOLDS):
            test, index = folds == fold, (np.cumsum(folds != fold) - 1).astype(np.int32)
            train = ~test[rows]
            part = fit_linear(found[train], index[rows[train]], target[~test], earlier[~test])
            unseen[test] = predict(part, found, rows, len(labels), earlier)[test]
        earlier = np.column_stack([earlier, unseen])
    return chain


def labelled_slots(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(id, slots, toxic) of the labelled documents to fit on; one of several rows with the same id."""
    texts = documents.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    picked = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").dropDuplicates(["doc_id"])
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    known = texts.join(F.broadcast(picked.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic"))), "id")
    known = known.groupBy("id").agg(F.min("text").alias("text"), F.min("toxic").alias("toxic"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                found, offsets = document_slots(batch.column(1)[start:stop])
                slots = [np.unique(found[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:stop], pa.array(slots, pa.list_(pa.int32())), batch.column(2)[start:stop]], ["id", "slots", "toxic"]
                )

    return known.mapInArrow(encode, "id long, slots array<int>, toxic int")


def toxicity_chain(documents: DataFrame, labels: DataFrame) -> list[Linear]:
    """Fit the chain on the labelled documents; without any, no document gets a category."""
    table = labelled_slots(documents, labels).toArrow().sort_by("id")
    if not table.num_rows:
        none = np.zeros(0)
        return [Linear(np.zeros(0, np.int64), none, np.zeros(i), -30.0) for i in range(len(CATEGORIES))]
    lists = table["slots"].combine_chunks()
    found = lists.flatten().to_numpy()
    rows = np.repeat(np.arange(len(lists), dtype=np.int32), np.diff(lists.offsets.to_numpy()))
    toxic = (table["toxic"].to_numpy() == 1).astype(float)
    return fit_chain(found, rows, np.column_stack([toxic_kinds(found, rows, toxic), toxic]), np.arange(len(lists)) % FOLDS)


def _chances(texts: pa.Array, chain: list[Linear]) -> np.ndarray:
    """A row per text and a column per category."""
    found, offsets = document_slots(texts)
    rows, chances = np.repeat(np.arange(len(texts)), np.diff(offsets)), np.zeros((len(texts), 0))
    for model in chain:
        chances = np.column_stack([chances, predict(model, found, rows, len(texts), chances)])
    return chances


def score_toxicity(documents: DataFrame, chain: list[Linear], names: list[str]) -> DataFrame:
    """(doc_id, a probability ``p_<category>`` each, toxic) of every document.

    A document is toxic when the last category reaches ``THRESHOLD``. A null text counts as
    empty. Repeated rows are scored each; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(chain)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                chances = _chances(batch.column(1)[start:stop], shared.value)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:stop], *map(pa.array, chances.T), pa.array(chances[:, -1] >= THRESHOLD)],
                    ["doc_id", *(f"p_{name}" for name in names), "toxic"],
                )

    columns = "".join(f"p_{name} double, " for name in names)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, f"doc_id long, {columns}toxic boolean")


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that aren't toxic, with all their columns. Only the texts are sent through Python."""
    shared = documents.sparkSession.sparkContext.broadcast(toxicity_chain(documents, labels))

    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([_chances(texts[a:b], shared.value)[:, -1] < THRESHOLD for a, b in slices(texts)]))

    return documents.where(clean("text"))


def document_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's category probabilities, from a chain fitted on the labelled ones."""
    return score_toxicity(documents, toxicity_chain(documents, labels), CATEGORIES)
