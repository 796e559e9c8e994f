"""Token ids of many texts at once, from the file of a public tokenizer."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words whose ids are kept (about 40 bytes each); beyond that they are learned anew.
KNOWN_WORDS = 1_000_000


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + length]``, one after another."""
    ends = np.cumsum(lengths)
    shift = starts - (ends - lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(shift, lengths)]


class WordTokenizer:
    """A tokenizer that drops white space, so that no token depends on what stands beyond a space.

    Words recur, so each is encoded once and then looked up.  The ids equal
    those of encoding every whole text.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self._tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids, self._ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where each of these distinct words is among the known ones; new words are learned."""
        if len(self._words) > KNOWN_WORDS:
            self._forget()
        new = words.filter(pc.invert(pc.is_in(words, value_set=self._words)))
        found = [e.ids for e in self._tokenizer.encode_batch(new.to_pylist(), add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))
        self._words = pa.concat_arrays([self._words, new])
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(lengths)])
        self._ids = np.concatenate([self._ids, ids])
        return pc.index_in(words, value_set=self._words).to_numpy()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids (unsigned 32-bit) of every text; a null text has none."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = pc.list_flatten(words).dictionary_encode()
        which = self._places(coded.dictionary)[coded.indices.to_numpy()]
        lengths = np.diff(self._ends)[which]
        tokens = ragged_take(self._ids, self._ends[which], lengths)
        ends = np.concatenate([[0], np.cumsum(lengths)])[words.offsets.to_numpy()]
        return [tokens[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file; a Python worker keeps it, with the words it knows, for its next tasks."""
    return WordTokenizer(path)
