"""Whole texts as numpy arrays of word hashes, for code that runs inside tasks.

The functions read the character buffer of an Arrow column, so no Python
object is made for a text or a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space of ASCII: tab to carriage return, and the space.
ASCII_SPACE = bytes([*range(0x09, 0x0E), 0x20])
#: The above and every other ASCII character that is neither letter nor digit.
ASCII_BREAKS = bytes(c for c in range(128) if not chr(c).isalnum())

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, so that any part of them serves as a hash."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(count: int) -> np.ndarray:
    return np.cumprod(np.full(count, _MULTIPLIER, np.uint64))


_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@dataclass
class Words:
    """The words of a column of texts, one after the other.

    ``rows[i]:rows[i + 1]`` are those of text ``i``. ``starts`` and ``ends`` are
    their byte positions in ``data``, the UTF-8 text of the whole column.
    """

    data: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def hashes(self, fold: bool = True) -> np.ndarray:
        """A 64-bit hash of each word; with ``fold``, the same for upper and lower case of A-Z."""
        data = np.concatenate((_LOWER[self.data] if fold else self.data, np.zeros(8, np.uint8)))
        eights = np.ndarray(len(data) - 7, "<u8", data.data, strides=(1,))
        sizes = self.ends - self.starts
        out = sizes.astype(np.uint64) * _MULTIPLIER
        rest, at = np.arange(len(out)), 0
        while len(rest):  # eight bytes of each word at a time
            left = sizes[rest] - at
            unused = np.uint64(8) * np.maximum(8 - left, 0).astype(np.uint64)
            value = (out[rest] ^ (eights[self.starts[rest] + at] << unused)) * _MULTIPLIER
            out[rest] = value ^ (value >> np.uint64(32))
            rest, at = rest[left > 8], at + 8
        return mix(out)

    def text(self, first: int, last: int) -> str:
        """The text from word ``first`` up to, not including, word ``last``."""
        return self.data[self.starts[first] : self.ends[last - 1]].tobytes().decode("utf-8", "replace")


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each text in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count or pa.types.is_null(column.type):
        column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    at = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64) if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def split_words(column: pa.Array, breaks: bytes = ASCII_SPACE, stops: bytes = b"") -> Words:
    """Cut each text at the bytes ``breaks``, and between an ASCII letter and a following byte of ``stops``."""
    data, texts = text_buffer(column)
    solid, letter, stop = np.ones(256, bool), np.zeros(256, bool), np.zeros(256, bool)
    solid[list(breaks)], letter[[*range(65, 91), *range(97, 123)]], stop[list(stops)] = False, True, True
    inside = solid[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    if stops:
        first[1:] |= letter[data[:-1]] & stop[data[1:]]
    cuts = texts[:-1][texts[:-1] < len(data)]
    first[cuts] = inside[cuts]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts = np.flatnonzero(first)
    return Words(data, texts, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, texts))


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash for each run of ``size`` words, in text order."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for place, factor in enumerate(_powers(size)):
        total += words[place : place + count] * factor
    return mix(total)


def shingle_sets(column: pa.Array, size: int = 5) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct ``size``-word shingles.

    Words stand between ASCII white space; A-Z count as a-z. A text of fewer
    words is one shingle; one without words has none.
    """
    words = split_words(column)
    hashes, out = words.hashes(), []
    grams = ngram_hashes(hashes, size)
    for start, end in zip(words.rows[:-1], words.rows[1:], strict=True):
        own = grams[start : end - size + 1] if end - start >= size else ngram_hashes(hashes[start:end], end - start) if end > start else grams[:0]
        own = np.sort(own)
        out.append(own[np.concatenate(([True], own[1:] != own[:-1]))] if len(own) else own)
    return out


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of text, or one longer row."""
    for batch in batches:
        if batch.num_rows:
            run = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)) // most
            cuts = [0, *(np.flatnonzero(run[1:] != run[:-1]) + 1).tolist(), batch.num_rows]
            yield from (batch.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:], strict=True))
            pa.default_memory_pool().release_unused()  # a worker lives on after its task
