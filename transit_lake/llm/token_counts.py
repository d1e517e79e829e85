"""Token counts by byte-pair merging, without making token ids.

A text is split into pieces as the tokenizer does; each piece starts as a linked list of its
bytes, and a heap hands out the adjacent pair of the lowest merge rank until none is left. The
count is the number of bytes less the number of merges.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from transit_lake.llm.word_hashes import slices

# Pieces whose counts a worker remembers; beyond it the memory starts anew.
MAX_PIECES = 600_000

TOKEN_LIMIT = 1024


class MergeCounter(dict):
    """Token counts of short texts, computed when first asked for.

    The tokenizer library only cuts a text into pieces, written with one character per byte.
    """

    def __init__(self, definition: str):
        super().__init__()
        content = json.loads(definition)
        vocabulary = content["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        self.cut = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        self.symbols, self.pieces = vocabulary, {}
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [vocabulary[a + b] for a, b in merges]
        special = sorted((t["content"] for t in content["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")

    def merge(self, piece: str) -> int:
        """The number of tokens of one piece."""
        symbols = [self.symbols[byte] for byte in piece]
        n, ranks = len(symbols), self.ranks
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapify(heap)
        count = n
        while heap:
            rank, i, left, right = heappop(heap)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue
            symbols[i], symbols[j] = self.merged[rank], -1
            count -= 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (pair := (symbols[i], symbols[k])) in ranks:
                    heappush(heap, (ranks[pair], i, *pair))
            if (h := before[i]) >= 0 and (pair := (symbols[h], symbols[i])) in ranks:
                heappush(heap, (ranks[pair], h, *pair))
        return count

    def merge_all(self, text: str) -> int:
        """The number of tokens of a text without special strings."""
        count = 0
        for piece, _ in self.cut(text):
            known = self.pieces.get(piece)
            if known is None:
                known = self.merge(piece)
                if len(piece) < 64:
                    self.pieces[piece] = known
            count += known
        return count

    def __missing__(self, text: str) -> int:
        count = self.merge_all(text)
        if len(text) < 64:
            self[text] = count
        return count

    def clear(self) -> None:
        super().clear()
        self.pieces.clear()

    def count(self, text: str) -> int:
        """The number of tokens of a whole text; special strings count as the one token they are.

        Where white space stands alone, a text can be cut before every blank and around every
        line break without changing its pieces, so counts of whole words are looked up.
        """
        if self.special.search(text):
            parts = self.special.split(text)
            return len(parts) - 1 + sum(map(self.count, parts))
        if "\0" in text or re.search(r"\s\s", text):
            return self.merge_all(text)
        return sum(map(self.__getitem__, text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")))


@lru_cache(maxsize=2)
def merge_counter(definition: str) -> MergeCounter:
    """One counter per worker process and definition, kept from task to task."""
    return MergeCounter(definition)


def count_tokens(documents: DataFrame, definition: str, key: str = "doc_id", text: str = "text", limit: int = TOKEN_LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every document under a byte-level tokenizer.

    A null text counts as empty: no bytes, no tokens. Repeated rows are counted each; other
    columns are ignored. No text is cut.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = merge_counter(shared.value)
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                texts = batch.column(1)[start:stop]
                if len(counter) > MAX_PIECES:
                    counter.clear()
                tokens = pa.array([counter.count(t) if t else 0 for t in texts.to_pylist()], pa.int64())
                n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0)[start:stop], n_bytes, tokens], ["doc_id", "n_bytes", "n_tokens"])

    counted = documents.select(F.col(key).cast("long").alias("doc_id"), text).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
