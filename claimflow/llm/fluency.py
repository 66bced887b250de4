"""Stupid-backoff scores of whole documents under the n-gram counts of the corpus.

Documents are dealt into chunks. A chunk sends each of its distinct n-grams
once, with its count, to the part of the count table that the n-gram's hash
selects, so the most frequent word costs one entry for each chunk. There the
counts are summed and go back to the chunks that asked. Sorted hashes keep both
sides in the same order, so only counts travel back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.words import Words, ngram_hashes, pieces, split_words


def _grams(words: Words, order: int) -> list[np.ndarray]:
    """For each n-gram size the hash of the n-gram that ends at each word, or 0 where the text is too short."""
    hashes, out = words.hashes(), []
    place = np.arange(len(hashes)) - np.repeat(words.rows[:-1], np.diff(words.rows))
    for size in range(1, order + 1):
        ending = np.zeros(len(hashes), np.uint64)
        ending[size - 1 :] = np.maximum(ngram_hashes(hashes, size), np.uint64(1))
        ending[place < size - 1] = 0
        out.append(ending)
    return out


def _distinct(grams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    every = np.sort(np.concatenate(grams))
    every = every[np.searchsorted(every, 1) :]
    last = np.flatnonzero(np.append(every[1:] != every[:-1], True)) if len(every) else np.zeros(0, np.int64)
    return every[last], np.diff(last, prepend=-1)


def _own_counts(grams: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How often each n-gram stands in its own text."""
    out = np.zeros(len(grams), np.int64)
    for start, end in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        if end > start:
            _, kind, counts = np.unique(grams[start:end], return_inverse=True, return_counts=True)
            out[start:end] = counts[kind]
    return out


def backoff_logs(counts: list[np.ndarray], total: np.ndarray, backoff: float) -> np.ndarray:
    """Logarithm of the score of each word.

    ``counts[n - 1]`` has the count of the n-gram that ends at each word. The
    longest n-gram with a count is divided by the count of its first words; each
    shorter one costs the factor ``backoff``. A word without a count counts half.
    """
    value = np.maximum(counts[0], 0.5) / np.maximum(total, 1)
    for longer, shorter in zip(counts[1:], counts[:-1], strict=True):
        context = np.concatenate(([0], shorter[:-1]))
        value = np.where((longer > 0) & (context > 0), longer / np.maximum(context, 1), backoff * value)
    return np.log(value)


def score_fluency(docs: DataFrame, order: int = 2, backoff: float = 0.4, chunk_bytes: int = 16 << 20) -> DataFrame:
    """Score every whole text by how the other documents use its words.

    Returns ``doc_id, n_words, log_score, mean_log`` for each row. A document's
    own n-grams are taken out of the counts, so it doesn't vouch for itself; its
    exact copies do. A text without words, or null, has score 0. Rows that
    repeat an id are scored each. Other columns are not read.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = split_words(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array([len(words.data)]), pa.array([len(words.starts)])], ["bytes", "words"])

    size = docs.select("text").mapInArrow(measure, "bytes long, words long").agg(F.sum("bytes"), F.sum("words")).first()
    chunks = 1 + (size[0] or 0) // chunk_bytes
    bits, all_words = int(chunks).bit_length(), size[1] or 0
    texts = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("chunk"))

    def ask(table: pa.Table) -> pa.Table:
        kinds, counts = _distinct(_grams(split_words(table["text"]), order))
        cuts = np.searchsorted(kinds, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)).tolist() + [len(kinds)]
        parts = [(k, a, b) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
        return pa.table({
            "chunk": pa.array([table["chunk"][0].as_py()] * len(parts), pa.int64()),
            "part": pa.array([k for k, _, _ in parts], pa.int32()),
            "grams": pa.array([kinds[a:b].tobytes() for _, a, b in parts], pa.binary()),
            "counts": pa.array([counts[a:b].astype(np.uint32).tobytes() for _, a, b in parts], pa.binary()),
        })

    def answer(table: pa.Table) -> pa.Table:
        grams = [np.frombuffer(x, np.uint64) for x in table["grams"].to_pylist()]
        _, kind = np.unique(np.concatenate(grams), return_inverse=True)
        totals = np.bincount(kind, np.concatenate([np.frombuffer(x, np.uint32) for x in table["counts"].to_pylist()]))[kind].astype(np.uint64)
        ends = np.cumsum([len(x) for x in grams])
        # Small counts, which most are, leave seven zero bytes to the compression of the shuffle.
        return table.select(["chunk", "part"]).append_column("totals", pa.array([totals[e - len(x) : e].tobytes() for e, x in zip(ends, grams, strict=True)], pa.binary()))

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        words = split_words(table["text"])
        grams = _grams(words, order)
        kinds, _ = _distinct(grams)
        parts = sorted(zip(answers["part"].to_pylist(), answers["totals"].to_pylist(), strict=True))
        totals = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x, np.uint64) for _, x in parts)]).astype(np.int64)
        counts = [np.where(g > 0, totals[np.minimum(np.searchsorted(kinds, g), len(kinds) - 1)] - _own_counts(g, words.rows), 0) for g in grams] if len(kinds) else grams
        number = np.diff(words.rows)
        logs = np.concatenate(([0], np.cumsum(backoff_logs(counts, np.repeat(all_words - number, number), backoff))))[words.rows] if len(kinds) else np.zeros(len(words.rows))
        sums = np.where(number > 0, np.diff(logs), 0.0)
        return pa.table({"doc_id": table["doc_id"], "n_words": number.astype(np.int64), "log_score": sums, "mean_log": sums / np.maximum(number, 1)})

    asked = texts.groupBy("chunk").applyInArrow(ask, "chunk long, part int, grams binary, counts binary")
    answered = asked.groupBy("part").applyInArrow(answer, "chunk long, part int, totals binary")
    return texts.groupBy("chunk").cogroup(answered.groupBy("chunk")).applyInArrow(score, "doc_id long, n_words long, log_score double, mean_log double")
