"""Compression of token ids by an adaptive range coder that mixes predictions of three orders.

The next id is predicted from how often each id occurred so far (order 0), from what last followed
the previous id (order 1) and from what last followed the previous two (order 2). The mixture gives
the id an interval whose size is its probability, and the range coder narrows its range to it.

A block starts from an empty model and ends in a checksum, so it can be decoded alone. Its ids are
dealt into lanes, equal stretches that are coded in step with one another and share the model:
each step codes one id of every lane with whole-array operations.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"IDR1"
HEADER = struct.Struct("<4sIIII")
MAX_LANES, LANE_IDS = 2048, 64

# Order-0 frequencies add up to ORDER0_TOTAL; they are refreshed after this many steps.
ORDER0_TOTAL = 1 << 20
REFRESH = 8

CONTEXT_SLOTS = 1 << 18
CONFIDENCES = 8
MAX_ODDS = 15

_WORD = np.uint64(32)
_WORD_MASK = np.uint64(0xFFFFFFFF)


class Mixture:
    """The adaptive model of one block; encoder and decoder keep equal copies of it."""

    def __init__(self, vocabulary: int, lanes: int):
        self.vocabulary = vocabulary
        self.counts = np.zeros(vocabulary, np.int64)
        self.recent: list[np.ndarray] = []
        self.steps = 0
        self.contexts = [np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)]
        self.guesses = [np.zeros(vocabulary, np.int64), np.zeros(CONTEXT_SLOTS, np.int64)]
        self.trust = [np.zeros(vocabulary, np.int64), np.zeros(CONTEXT_SLOTS, np.int64)]
        self.hits = np.zeros((2, CONFIDENCES), np.int64)
        self.tries = np.full((2, CONFIDENCES), 2, np.int64)
        self._refresh()

    def _refresh(self) -> None:
        total = max(int(self.counts.sum()), 1)
        sizes = 1 + self.counts * (ORDER0_TOTAL - self.vocabulary) // total
        self.ends = np.cumsum(sizes)
        self.begins = self.ends - sizes

    def predict(self, n: int) -> None:
        """Look up, for the first ``n`` lanes, the ids expected by order 1 and 2 and their weights."""
        one, two = (c[:n] for c in self.contexts)
        self.slots = [one, (one * 0x9E3779B1 + two * 0x85EBCA6B & 0xFFFFFFFF) >> 14]
        self.expected = [g[s] for g, s in zip(self.guesses, self.slots, strict=True)]
        self.levels = [t[s] for t, s in zip(self.trust, self.slots, strict=True)]
        odds = np.minimum(self.hits * ORDER0_TOTAL // (self.tries - self.hits), MAX_ODDS * ORDER0_TOTAL)
        self.extra = [odds[k][level] for k, level in enumerate(self.levels)]
        self.total = self.ends[-1] + self.extra[0] + self.extra[1]

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and size of each id's interval within ``total``."""
        begin, size = self.begins[ids], self.ends[ids] - self.begins[ids]
        for expected, extra in zip(self.expected, self.extra, strict=True):
            begin = begin + extra * (expected < ids)
            size = size + extra * (expected == ids)
        return begin, size

    def find(self, point: np.ndarray) -> np.ndarray:
        """The ids whose intervals hold the points."""
        swap = self.expected[0] > self.expected[1]
        lower, upper = np.where(swap, self.expected[1], self.expected[0]), np.where(swap, self.expected[0], self.expected[1])
        for expected, extra in ((lower, np.where(swap, self.extra[1], self.extra[0])), (upper, np.where(swap, self.extra[0], self.extra[1]))):
            end = self.ends[expected]
            point = np.where(point < end, point, np.maximum(point - extra, end - 1))
        return np.searchsorted(self.ends, point, side="right")

    def update(self, ids: np.ndarray) -> None:
        n = len(ids)
        for k in range(2):
            hit, level, slot = self.expected[k] == ids, self.levels[k], self.slots[k]
            self.tries[k] += np.bincount(level, minlength=CONFIDENCES)
            self.hits[k] += np.bincount(level[hit], minlength=CONFIDENCES)
            self.trust[k][slot] = np.where(hit, np.minimum(level + 1, CONFIDENCES - 1), 0)
            self.guesses[k][slot] = ids
        self.contexts[1][:n] = self.contexts[0][:n]
        self.contexts[0][:n] = ids
        self.recent.append(ids)
        self.steps += 1
        if self.steps % REFRESH == 0 or self.steps in (1, 2, 4):
            self.counts += np.bincount(np.concatenate(self.recent), minlength=self.vocabulary)
            self.recent = []
            self._refresh()


def _lane_sizes(n: int, lanes: int) -> tuple[int, np.ndarray]:
    """Steps to code ``n`` ids, and how many lanes take part in each."""
    steps = -(-n // lanes)
    return steps, -(-(n - np.arange(steps)) // steps)


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """One block of ids, each below ``vocabulary``."""
    n = len(ids)
    lanes = min(MAX_LANES, n // LANE_IDS + 1)
    steps, active = _lane_sizes(n, lanes) if n else (0, [])
    padded = np.zeros(steps * lanes, np.int64)
    padded[:n] = ids
    by_step = np.ascontiguousarray(padded.reshape(lanes, steps).T)
    model = Mixture(vocabulary, lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 0xFFFFFFFFFFFFFFFF, np.uint64)
    words, sizes = np.zeros((lanes, steps + 2), np.uint32), np.zeros(lanes, np.int64)
    for step in range(steps):
        k = int(active[step])
        now = by_step[step, :k]
        model.predict(k)
        begin, size = model.interval(now)
        unit = span[:k] // model.total.astype(np.uint64)
        low[:k] += unit * begin.astype(np.uint64)
        span[:k] = unit * size.astype(np.uint64)
        _shift(low, span, k, lambda full: _emit(words, sizes, full, low))
        model.update(now)
    last = (low + _WORD_MASK) >> _WORD
    words[np.arange(lanes), sizes] = last.astype(np.uint32)
    sizes += 1
    body = sizes.astype("<u4").tobytes() + words[np.arange(steps + 2) < sizes[:, None]].astype("<u4").tobytes()
    head = HEADER.pack(MAGIC, n, lanes, vocabulary, zlib.crc32(ids.astype("<u4").tobytes()))
    return head + body + struct.pack("<I", zlib.crc32(head + body))


def _emit(words: np.ndarray, sizes: np.ndarray, full: np.ndarray, low: np.ndarray) -> None:
    words[full, sizes[full]] = (low[full] >> _WORD).astype(np.uint32)
    sizes[full] += 1


def _shift(low: np.ndarray, span: np.ndarray, k: int, move) -> None:
    """Hand on the upper word of every lane whose range has become smaller than a word.

    A range across a word boundary is cut there first, so the upper word never changes later.
    """
    full = np.flatnonzero(span[:k] <= _WORD_MASK)
    if len(full):
        a, b = low[full], span[full]
        across = (a >> _WORD) != ((a + b - np.uint64(1)) >> _WORD)
        b = np.where(across, (~a & _WORD_MASK) + np.uint64(1), b)
        move(full)
        low[full], span[full] = a << _WORD, b << _WORD


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; raises ValueError when it is damaged."""
    magic, n, lanes, vocabulary, checksum = HEADER.unpack_from(block)
    if magic != MAGIC or zlib.crc32(block[:-4]) != struct.unpack("<I", block[-4:])[0]:
        raise ValueError("damaged block of token ids")
    if not n:
        return np.empty(0, np.uint32)
    body = np.frombuffer(block, "<u4", offset=HEADER.size, count=(len(block) - HEADER.size) // 4 - 1)
    sizes = body[:lanes].astype(np.int64)
    words = np.concatenate([body[lanes:], np.zeros(2, np.uint32)]).astype(np.uint64)
    ends = np.cumsum(sizes)
    at = ends - sizes

    def take(which: np.ndarray | slice) -> np.ndarray:
        value = np.where(at[which] < ends[which], words[np.minimum(at[which], len(words) - 1)], np.uint64(0))
        at[which] += 1
        return value

    everyone = slice(None)
    code = take(everyone) << _WORD
    code |= take(everyone)
    steps, active = _lane_sizes(n, lanes)
    by_step = np.zeros((steps, lanes), np.int64)
    model = Mixture(vocabulary, lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 0xFFFFFFFFFFFFFFFF, np.uint64)

    def refill(full: np.ndarray) -> None:
        code[full] = code[full] << _WORD | take(full)

    for step in range(steps):
        k = int(active[step])
        model.predict(k)
        unit = span[:k] // model.total.astype(np.uint64)
        now = model.find(np.minimum(((code[:k] - low[:k]) // unit).astype(np.int64), model.total - 1))
        begin, size = model.interval(now)
        low[:k] += unit * begin.astype(np.uint64)
        span[:k] = unit * size.astype(np.uint64)
        _shift(low, span, k, refill)
        model.update(now)
        by_step[step, :k] = now
    ids = by_step.T.reshape(-1)[:n].astype(np.uint32)
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("damaged block of token ids")
    return ids
