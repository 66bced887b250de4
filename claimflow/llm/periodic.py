"""Stretches of text that repeat the same words over and over.

A run is a stretch of words with a period: words that many places apart are
equal, for at least four periods. Runs are found from string synchronising sets:
at each width, a power of two, hashes select positions by the words after them
alone, so both copies of a repeated passage have the same positions. Two
neighbouring positions with equal words after them propose their distance as a
period. Inside a region whose period is much smaller than the width nothing is
selected; these regions are known from the smaller widths, and the smallest
periods from comparing each word with the next few.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.words import Words, mix, pieces, split_words

PERIODS = 4  # the fewest periods in a run
SHORTEST = 6  # the fewest words in one
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LAST = np.uint64(2**64 - 1)


def _paired(ids: np.ndarray, width: int) -> np.ndarray:
    """Ids of stretches of twice the width; those that pass the end of all text mean nothing."""
    out = np.zeros_like(ids)
    out[:-width] = mix(ids[:-width] * _FACTOR + (ids[width:] ^ _FACTOR))
    return out


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row, from running minima inside blocks."""
    blocks = -(-len(values) // width) + 1
    padded = np.full(blocks * width, _LAST)
    padded[: len(values)] = values
    square = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(square, axis=1).ravel()
    behind = np.minimum.accumulate(square[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values)], ahead[width - 1 : width - 1 + len(values)])


def _small_periods(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for period in (1, 2, 3):
        same = np.zeros(len(words) + 1, np.int8)
        same[1 : len(words) - period + 1] = words[period:] == words[:-period] if len(words) > period else 0
        change = np.diff(same)
        start, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1) + period
        long = end - start >= PERIODS * period
        start, end = start[long], end[long]
        own = np.ones(len(start), bool) if period == 1 else ~np.all([words[start] == words[start + k] for k in range(1, period)], axis=0)
        yield start[own], end[own], np.full(own.sum(), period)


def _proposed(ids: np.ndarray, contexts: np.ndarray, repetitive: np.ndarray, ends: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of neighbouring selected positions with equal words after them: the first, and the distance."""
    least = _window_minimum(np.where(repetitive, _LAST, ids), width + 1)
    later = np.append(ids[width:], np.zeros(width, np.uint64))
    chosen = np.flatnonzero((least != _LAST) & ((least == ids) | (least == later)))
    chosen = chosen[chosen + 2 * width <= ends[np.searchsorted(ends, chosen, "right").clip(max=len(ends) - 1)]]
    order = np.argsort(contexts[chosen], kind="stable")
    at, context = chosen[order], contexts[chosen][order]
    apart = np.diff(at)
    pair = (context[1:] == context[:-1]) & (apart >= width) & (apart < 2 * width)
    return at[:-1][pair], apart[pair]


def _extended(words: np.ndarray, first: np.ndarray, period: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join pairs of one run, then add the fewer than ``width`` words that it has on each side."""
    order = np.lexsort((first, period))
    first, period = first[order], period[order]
    new = np.flatnonzero(np.concatenate(([True], (np.diff(period) != 0) | (np.diff(first) > 2 * width))))
    start, period = first[new], period[new]
    end = first[np.append(new[1:], len(first)) - 1] + period + 2 * width
    step = np.arange(width + 1)
    left = np.maximum(start[:, None] - 1 - step, 0)
    right = np.minimum(end[:, None] + step, len(words) - 1)
    before = (words[left] != words[left + period[:, None]]).argmax(axis=1)
    after = (words[right] != words[right - period[:, None]]).argmax(axis=1)
    return start - before, end + after, period


def find_runs(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Rows ``text, start, length, period`` of all runs, in this order; text ``i`` has the words ``rows[i]:rows[i + 1]``.

    ``start`` counts words of the text from 0. ``period`` is the smallest one of
    the run, and no neighbouring word continues it.
    """
    sizes = np.diff(rows)
    texts = len(sizes)
    # A mark that occurs once stands before the first text and after each, so no run passes it.
    places = np.arange(len(hashes)) + np.repeat(np.arange(texts), sizes) + 1
    words = mix(np.arange(len(hashes) + texts + 1, dtype=np.uint64) + _FACTOR)
    words[places] = hashes
    found = list(_small_periods(words))
    width, ids, at = 4, _paired(_paired(words, 1), 2), np.arange(len(words))
    sizes, kept = np.concatenate(([0], sizes)), None
    while sizes.max() >= PERIODS * width:
        long = sizes >= PERIODS * width
        kept = np.repeat(long, sizes + 1)
        ids, at, sizes = ids[kept], at[kept], sizes[long]
        repetitive = np.zeros(len(words) + 1, np.int64)
        for start, end, period in found:
            inside = (end - start >= width) & (period <= width // PERIODS)
            np.add.at(repetitive, start[inside], 1)
            np.add.at(repetitive, end[inside] - width + 1, -1)
        contexts = _paired(ids, width)
        first, period = _proposed(ids, contexts, np.cumsum(repetitive)[at] > 0, np.cumsum(sizes + 1) - 1, width)
        if len(first):
            start, end, period = _extended(words, at[first], period, width)
            long = end - start >= PERIODS * period
            found.append((start[long], end[long], period[long]))
        width, ids = 2 * width, contexts
    start, end, period = (np.concatenate(x).astype(np.int64) for x in zip(*found, strict=True))
    begins = rows[:-1] + np.arange(texts) + 1
    text = np.searchsorted(begins, start, "right") - 1
    out = np.stack((text, start - begins[text], end - start, period), axis=1) if texts else np.zeros((0, 4), np.int64)
    out = out[out[:, 2] >= SHORTEST]
    return out[np.lexsort((out[:, 3], out[:, 1], out[:, 0]))]


def collapse(words: Words, runs: np.ndarray) -> pa.Array:
    """Each text without what its runs repeat: of a run only the first period stays. Words stand one space apart.

    A byte that is no part of a word must follow each word.
    """
    repeated = np.zeros(len(words.starts) + 1, np.int64)
    first = words.rows[runs[:, 0]] + runs[:, 1]
    np.add.at(repeated, first + runs[:, 3], 1)
    np.add.at(repeated, first + runs[:, 2], -1)
    kept = np.flatnonzero(np.cumsum(repeated[:-1]) == 0)
    starts, ends = words.starts[kept], words.ends[kept]
    data = words.data.copy()
    data[ends] = ord(" ")
    edge = np.zeros(len(data) + 2, np.int8)
    edge[starts] += 1
    edge[ends + 1] -= 1
    inside = np.cumsum(edge[:-2], dtype=np.int8).astype(bool)
    counts = np.searchsorted(kept, words.rows)  # kept words before each text
    some = counts[1:] > counts[:-1]
    inside[ends[counts[1:][some] - 1]] = False  # no space after the last word
    sizes = np.concatenate(([0], np.cumsum(ends - starts + 1)))[counts]
    offsets = (sizes - np.concatenate(([0], np.cumsum(some)))).astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[inside]))


def repeated_stretches(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """All runs of every whole text, and the text without their repeats.

    Columns: ``doc_id``, ``runs`` (array of ``start, length, period``, by start,
    then period), ``collapsed``, then the columns ``carry`` as they are. Words
    stand between ASCII white space, and case counts. Each row gives one, also
    one that repeats an id; a null or empty text has no runs and collapses to an
    empty one. Other columns are not read. A task holds one batch of texts of
    about 2 MB, or one longer text, with some 100 bytes for each word.
    """
    run = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = batch.column("text").fill_null("")
            words = split_words(pc.binary_join_element_wise(texts, "", " "))
            runs = find_runs(words.hashes(fold=False), words.rows)
            values = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
            offsets = np.searchsorted(runs[:, 0], np.arange(batch.num_rows + 1)).astype(np.int32)
            columns = {f"kept_{k}": batch.column(k + 2) for k in range(len(carry))}
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "runs": pa.ListArray.from_arrays(pa.array(offsets), values).cast(run), "collapsed": collapse(words, runs)} | columns)

    rows = docs.select("doc_id", "text", *(F.col(c).alias(f"kept_{k}") for k, c in enumerate(carry)))
    kept = "".join(f", kept_{k} {docs.schema[c].dataType.simpleString()}" for k, c in enumerate(carry))
    found = rows.mapInArrow(search, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs array<struct<start:long,length:long,period:long>>, collapsed string{kept}")
    return found.withColumnsRenamed({f"kept_{k}": c for k, c in enumerate(carry)})
