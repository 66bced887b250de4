"""Token ids of whole texts, from a tokenizer file that the caller names."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from claimflow.llm.words import Words, split_words

_SLOT_BITS = 22


class Encoder:
    """Encodes texts as ``tokenizer.encode(text, add_special_tokens=False)`` does.

    A tokenizer that drops white space never joins characters across it, so
    each word is encoded once and its ids are looked up from then on. Up to
    ``limit`` words are remembered; after that the table starts anew. A
    tokenizer that keeps white space gets whole texts.
    """

    def __init__(self, path: str, limit: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self._tokenizer = Tokenizer.from_file(path)
        self._limit = limit
        self.width = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        a, b, stop, *joined = (x.tolist() for x in self._batch(["ab", "c", ".", "ab c", "ab\nc", "AB. ", " ", ","]))
        comma = joined.pop()
        self._by_word = joined == [a + b, a + b, a + stop, []] and self._batch(["ab,c"])[0].tolist() == a + comma + b
        self._forget()

    def _forget(self) -> None:
        """Row 0 of the word table stands for no word."""
        self._words, self._starts, self._sizes = np.zeros(1, np.uint64), np.zeros(1, np.int64), np.zeros(1, np.int64)
        self._ids = np.zeros(0, self.width)
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)  # by the leading bits of a word's hash: its row
        self._others: dict[int, int] = {}  # rows of words whose slot was taken

    def _batch(self, texts: list[str]) -> list[np.ndarray]:
        """What the tokenizer returns for a text is many times its ids, so it gets few texts at a time."""
        runs = (texts[k : k + 2000] for k in range(0, len(texts), 2000))
        return [np.array(x.ids, self.width) for run in runs for x in self._tokenizer.encode_batch_fast(run, add_special_tokens=False)]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and where each text's ids start, with the end last.

        A null text has no ids.
        """
        if not self._by_word:
            found = self._batch([x or "" for x in column.to_pylist()])
            return np.concatenate([np.zeros(0, self.width), *found]), np.cumsum([0, *map(len, found)])
        words = split_words(column, stops=b".,")
        # Composing an accent may depend on the letter's case; without accents of their own, case never matters.
        hashes = words.hashes(fold=not np.isin(words.data, (0xCC, 0xCD)).any())
        row = self._rows(words, hashes)
        sizes = self._sizes[row]
        ends = np.cumsum(sizes)
        place = np.repeat(self._starts[row] - (ends - sizes), sizes)
        place += np.arange(len(place))
        return self._ids[place], np.concatenate(([0], ends))[words.rows]

    def _rows(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Rows of the word table, after adding the words that are new."""
        if len(self._words) > self._limit:
            self._forget()
        slots = hashes >> np.uint64(64 - _SLOT_BITS)
        row = self._slots[slots]
        missed = np.flatnonzero(self._words[row] != hashes)
        kinds, first, kind = np.unique(hashes[missed], return_index=True, return_inverse=True)
        found = np.fromiter((self._others.get(x, 0) for x in kinds.tolist()), np.int32, len(kinds))
        new = np.flatnonzero(found == 0)
        if len(new):
            source = missed[first[new]]
            ids = self._batch([words.text(i, i + 1) for i in source.tolist()])
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            found[new] = len(self._words) + np.arange(len(new))
            self._starts = np.concatenate((self._starts, len(self._ids) + np.cumsum(sizes) - sizes))
            self._sizes = np.concatenate((self._sizes, sizes))
            self._words = np.concatenate((self._words, kinds[new]))
            self._ids = np.concatenate((self._ids, *ids))
            free = self._slots[slots[source]] == 0
            self._slots[slots[source[free]]] = found[new[free]]
            lost = self._slots[slots[source]] != found[new]
            self._others.update(zip(kinds[new[lost]].tolist(), found[new[lost]].tolist(), strict=True))
        row[missed] = found[kind]
        return row


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder for all tasks of a worker process, so that known words stay known."""
    return Encoder(path)
