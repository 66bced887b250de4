"""Pack documents into sequences by fitting repeated length patterns to their histogram.

The histogram of piece lengths is all that the plan needs, and its size depends
on the sequence length alone. Patterns are the ways to fill a sequence exactly
with up to three pieces. Non-negative least squares says how often to repeat
each; the counts are rounded, and the pieces that remain are packed by filling
one kind of sequence at a time, longest piece first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.tables import stored
from claimflow.llm.tokens import encoder
from claimflow.llm.words import pieces

_PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long, part int, place long, ids array<int>"


def fit_repeats(counts: np.ndarray, patterns: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Repeats x >= 0 of each pattern that make the lengths they use come closest to ``counts``.

    ``patterns`` has a row of lengths for each pattern, 0 for no piece. Solves
    the non-negative least squares problem by accelerated projected gradients.
    """
    size = len(counts)

    def used(x: np.ndarray) -> np.ndarray:
        out = np.zeros(size)
        for column in patterns.T:
            out += np.bincount(column, x, size)
        out[0] = 0
        return out

    def gradient(gap: np.ndarray) -> np.ndarray:
        return gap[patterns].sum(axis=1)

    # The largest eigenvalue of the normal equations, by power iteration, bounds the step.
    probe = np.ones(len(patterns))
    for _ in range(20):
        probe = gradient(used(probe))
        top = np.linalg.norm(probe)
        probe /= top
    target = counts.astype(float)
    target[0] = 0
    x = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(rounds):
        new = np.maximum(0, ahead - gradient(used(ahead) - target) / (1.05 * top))
        faster = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead, x, pace = new + (pace - 1) / faster * (new - x), new, faster
    return x


def full_patterns(counts: np.ndarray) -> np.ndarray:
    """All ways to fill a sequence exactly with one to three of the lengths that occur."""
    size = len(counts) - 1
    there = counts > 0
    there[0] = True  # no piece
    first, second = np.meshgrid(np.arange(size + 1), np.arange(size + 1), indexing="ij")
    third = size - first - second
    keep = (first >= second) & (second >= third) & (third >= 0)
    rows = np.stack([first[keep], second[keep], third[keep]], axis=1)
    return rows[there[rows].all(axis=1)]


def plan_sequences(counts: np.ndarray) -> list[tuple[int, list[tuple[int, int]]]]:
    """Kinds of sequences for a histogram: how often each repeats, and its (length, pieces) runs.

    ``counts[n]`` is the number of pieces of ``n`` tokens; the last entry is for
    full sequences. Every piece gets a place.
    """
    left, size, plan = counts.astype(np.int64), len(counts) - 1, []
    left[0] = 0
    patterns = full_patterns(left)
    if len(patterns):
        repeats = fit_repeats(left, patterns)
        for k in np.argsort(-repeats, kind="stable"):
            if repeats[k] < 0.5:
                break
            lengths, pieces = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
            times = min(int(repeats[k] + 0.5), int((left[lengths] // pieces).min()))
            if times:
                left[lengths] -= times * pieces
                plan.append((times, list(zip(lengths.tolist(), pieces.tolist(), strict=True))))
    return plan + fill_longest_first(left, size)


def fill_longest_first(left: np.ndarray, size: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Pack what is left: open a sequence with the longest piece, then add the longest that fits.

    A sequence is repeated for as long as its pieces last, so the steps grow
    with the number of lengths, not of pieces.
    """
    left, plan = left.copy(), []
    while len(there := np.flatnonzero(left)):
        room, runs = size, []
        while room and (at := np.searchsorted(there, room, "right")):
            length = int(there[at - 1])
            pieces = min(room // length, int(left[length]))
            runs.append((length, pieces))
            room -= length * pieces
            there = there[: at - 1]
        times = min(int(left[n]) // k for n, k in runs)
        for n, k in runs:
            left[n] -= times * k
        plan.append((times, runs))
    return plan


@dataclass
class Places:
    """Where the n-th piece of each length goes, as sorted arrays for binary search."""

    keys: np.ndarray  # length << 40 | number of the first piece
    sequence: np.ndarray
    offset: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, plan: list[tuple[int, list[tuple[int, int]]]]) -> Places:
        rows, seen, sequence = [], {}, 0
        for times, runs in plan:
            offset = 0
            for length, pieces in runs:
                first = seen.get(length, 0)
                rows.append((length << 40 | first, sequence, offset, pieces))
                seen[length] = first + times * pieces
                offset += length * pieces
            sequence += times
        return cls(*np.array(sorted(rows), np.int64).reshape(-1, 4).T)

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset for piece ``number`` among those of ``length``."""
        wanted = length.astype(np.int64) << 40 | number
        at = np.searchsorted(self.keys, wanted, "right") - 1
        turn, place = np.divmod(wanted - self.keys[at], self.pieces[at])
        return self.sequence[at] + turn, self.offset[at] + place * length


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """Token ids of every whole text and ``end_id``, cut every ``size`` tokens.

    ``place`` numbers the pieces of one length within ``part``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = encoder(tokenizer), TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in pieces(batches):
            ids, at = encode.encode(batch.column("text"))
            ids = np.insert(ids, at[1:], end_id).astype("<u4")
            tokens = np.diff(at) + 1
            parts = -(-tokens // size)
            row = np.repeat(np.arange(len(tokens)), parts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
            start = piece * size
            length = np.minimum(size, tokens[row] - start)
            ends = np.cumsum(length)
            order = np.argsort(length, kind="stable")
            sorted_length = length[order]
            place = np.empty(len(row), np.int64)
            place[order] = seen[sorted_length] + np.arange(len(row)) - np.searchsorted(sorted_length, sorted_length)
            seen += np.bincount(length, minlength=size + 1)
            sums = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends.tolist(), length.tolist(), strict=True)]
            lists = pa.ListArray.from_arrays(np.concatenate(([0], ends)).astype(np.int32), ids.astype(np.int32))
            columns = [batch.column("doc_id").take(pa.array(row)), piece.astype(np.int32), start, length.astype(np.int32), np.array(sums, np.int64), np.full(len(row), part, np.int32), place, lists]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], ["doc_id", "piece", "start", "length", "ids_crc32", "part", "place", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, size: int = 2048) -> DataFrame:
    """Give every piece of every document a place in a sequence of at most ``size`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset, ids``.
    A null or empty text is a piece of one token. Rows that repeat an id are
    packed each; a null id stays null. No documents give no rows.
    """
    cut = stored(cut_pieces(docs, tokenizer, end_id, size), "pieces")
    tallies = stored(cut.groupBy("part", "length").agg(F.count("*").alias("pieces")), "tallies")
    counts = np.zeros(size + 1, np.int64)
    for row in tallies.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():  # at most ``size`` rows
        counts[row.length] = row.pieces
    places = cut.sparkSession.sparkContext.broadcast(Places.of(plan_sequences(counts)))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = tallies.select("part", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))

    @F.pandas_udf("sequence_id long, offset long")
    def find(length, number):
        import pandas as pd

        sequence, offset = places.value.find(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    found = cut.join(before, ["part", "length"]).withColumn("found", find("length", F.col("place") + F.col("before")))
    return found.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "found.sequence_id", "found.offset", "ids")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each whole sequence, from the result of ``pack_documents``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p.ids)).alias("ids"))
