"""Words and word shingles of Arrow text columns as 64-bit hashes, computed on whole batches.

A word is a run of letters and digits of the lower-cased text; every non-ASCII character counts
as a letter. All functions work on the UTF-8 bytes of a batch at once, so no Python object is
made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text hashed at once: bounds the working memory of a task, not the length of a text.
SLICE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[[c for c in range(256) if c >= 128 or chr(c).isalnum()]] = True
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < size:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:size], _powers["down"][:size]


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column that hold about ``max_bytes`` each, one text at least.

    After the last one, Arrow's unused memory goes back to the system: workers outlive their task.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield start, stop
        start = stop
    pa.default_memory_pool().release_unused()


def _word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Running sums and unit powers to hash any byte span with, the first and the end byte of
    every word, and per text the index of its first word (one entry more than texts)."""
    lowered = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
    lowered = pa.concat_arrays([lowered])
    bounds = np.frombuffer(lowered.buffers()[1], np.int64)[lowered.offset : lowered.offset + len(lowered) + 1]
    first, last = int(bounds[0]), int(bounds[-1])
    if first == last:
        none = np.empty(0, np.int64)
        return np.zeros(1, np.uint64), np.ones(1, np.uint64), none, none, np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(lowered.buffers()[2], np.uint8)[first:last]
    bounds = bounds - first
    word = _IS_WORD[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[bounds] = True
    before = np.concatenate(([False], word[:-1])) & ~cut[:-1]
    after = np.concatenate((word[1:], [False])) & ~cut[1:]
    starts = np.flatnonzero(word & ~before)
    ends = np.flatnonzero(word & ~after) + 1
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up, out=sums[1:])
    return sums, down, starts, ends, np.searchsorted(starts, bounds)


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and per text the index of its first word (one entry more than texts).

    A null text has no words.
    """
    sums, down, starts, ends, offsets = _word_spans(texts)
    return mixed((sums[ends] - sums[starts]) * down[starts]), offsets


def hashed_words_and_stems(texts: pa.Array, stems: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`hashed_words`, with a column for the whole word and one for its first bytes of
    each length in ``stems``."""
    sums, down, starts, ends, offsets = _word_spans(texts)
    columns = [mixed((sums[ends] - sums[starts]) * down[starts])]
    for size in stems:
        columns.append(mixed((sums[np.minimum(starts + size, ends)] - sums[starts]) * down[starts] + np.uint64(size)))
    return np.stack(columns, axis=1), offsets


def shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the index of each text's first run.

    A text of fewer words, but at least one, has a single shorter run.
    """
    counts = np.diff(offsets)
    rolled = np.zeros(len(words), np.uint64)
    for step in range(size):
        rolled[: len(words) - step] += words[step:] * np.uint64(2 * step + 1)
        rolled = (rolled << np.uint64(7)) | (rolled >> np.uint64(57))
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        short = np.uint64(0)
        for value in words[offsets[row] : offsets[row + 1]]:
            short = mixed(np.array([short ^ value]))[0]
        rolled[offsets[row]] = short
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    bounds = np.concatenate(([0], np.cumsum(runs)))
    take = np.arange(bounds[-1]) + np.repeat(offsets[:-1] - bounds[:-1], runs)
    return mixed(rolled[take]), bounds
