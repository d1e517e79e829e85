"""Token ids of texts from a tokenizer definition of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Distinct words whose ids a worker remembers; beyond it the memory starts anew.
MAX_WORDS = 450_000


def read_definition(folder: str | None, name: str) -> str:
    """The text of a tokenizer file, to send to the workers; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


# Marks that often end a word; they are tokens of their own after a letter.
MARKS = ".,"


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words it has seen.

    For tokenizers that lower the case, drop white space and keep letters apart from other
    characters: splitting a text at blanks and line breaks then never changes its ids, nor does
    splitting a mark from the Latin letters before it, and most words of a corpus repeat.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.marks = np.array([0, *(self.tokenizer.encode(m, add_special_tokens=False).ids[0] for m in MARKS)], np.uint32)
        self.known: dict[str, int] = {}
        self._forget_stems()

    def _forget_stems(self) -> None:
        self.known.clear()
        self.stems: dict[str, int] = {}
        self.ids = np.zeros(1, np.uint32)
        self.bounds = np.ones(1, np.int64)

    def _library(self, stems: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words one after another, and how many each has."""
        found = self.tokenizer.encode_batch_fast(stems, add_special_tokens=False)
        sizes = np.fromiter((len(x.ids) for x in found), np.int64, len(found))
        return np.fromiter((i for x in found for i in x.ids), np.uint32, int(sizes.sum())), sizes

    def _learn_stems(self, stems: list[str]) -> None:
        """Words of letters only are encoded as one text, since their last ids tell them apart."""
        plain, others = [s for s in stems if s.isalpha()], [s for s in stems if not s.isalpha()]
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, np.uint32)
        sizes = np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)
        if len(sizes) != len(plain):
            ids, sizes = self._library(plain)
        more_ids, more_sizes = self._library(others)
        self.stems.update(zip(plain + others, range(len(self.stems), len(self.stems) + len(stems)), strict=True))
        self.ids = np.concatenate([self.ids, ids, more_ids])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(np.concatenate([sizes, more_sizes]))])

    def _learn(self, words: list[str]) -> None:
        """Remember each word as its stem's number and the mark it ends in.

        A capital whose lower case ends in an accent of its own joins the mark, so it stays with it.
        """
        split = []
        for word in words:
            mark = MARKS.find(word[-1:]) + 1 if len(word) > 1 else 0
            stem = word[:-1] if mark else word
            if mark and not (stem.lower().isalpha() and max(stem) < "\u0250"):
                mark, stem = 0, word
            split.append((stem.lower() if stem.isascii() else stem, mark))
        new = list({stem for stem, _ in split}.difference(self.stems))
        if new:
            self._learn_stems(new)
        stems, n_marks = self.stems, len(MARKS) + 1
        self.known.update((word, stems[stem] * n_marks + mark) for word, (stem, mark) in zip(words, split, strict=True))

    def encode(self, texts: list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each followed by ``end_id``, and the bounds of each text."""
        words, counts = [], []
        for text in texts:
            own = (text or "").replace("\n", " ").split(" ")
            words += own
            counts.append(len(own))
        if len(self.stems) > MAX_WORDS:
            self._forget_stems()
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        new = list(set(words).difference(self.known))
        if new:
            self._learn(new)
        stem, mark = np.divmod(np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)), len(MARKS) + 1)
        marked, last = np.flatnonzero(mark), np.cumsum(counts) - 1
        sizes = self.bounds[stem + 1] - self.bounds[stem]
        sizes[marked] += 1
        sizes[last] += 1
        ends = np.cumsum(sizes)
        take = np.arange(ends[-1]) + np.repeat(self.bounds[stem] - ends + sizes, sizes)
        ids = self.ids[np.minimum(take, len(self.ids) - 1)]
        after = np.zeros(len(words), np.int64)
        after[last] = 1
        ids[ends[marked] - 1 - after[marked]] = self.marks[mark[marked]]
        ids[ends[last] - 1] = end_id
        return ids, np.concatenate(([0], ends[last]))


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per worker process and definition, kept from task to task."""
    return WordEncoder(definition)
