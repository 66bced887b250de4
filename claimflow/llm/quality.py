"""Text quality by gradient-boosted trees over statistics of whole documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimflow.llm.tables import carried, fold, labelled_sample, with_results
from claimflow.llm.words import ngram_hashes, pieces, split_words

#: Byte classes whose shares are statistics.
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "line": b"\n",
    "stop": b".,;:?'\"-()",
    "shout": b"!",
    "mark": b"#$%&*@^~",
    "bracket": b"<>{}[]|/\\=_+`",
}


def statistics(column: pa.Array) -> np.ndarray:
    """A row of statistics for each text; all are 0 for an empty or null one.

    The shares of byte classes, the logarithm of the number of words, the mean
    length of a word, and, of words and runs of three: how many are distinct and
    how many the most frequent one makes up.
    """
    words = split_words(column)
    hashes = words.hashes()
    size = np.maximum(np.diff(words.texts), 1)
    out = []
    for members in CLASSES.values():
        member = np.zeros(256, bool)
        member[list(members)] = True
        at = np.flatnonzero(member[words.data])
        out.append(np.diff(np.searchsorted(at, words.texts)) / size)
    count = np.diff(words.rows)
    letters = np.concatenate(([0], np.cumsum(words.ends - words.starts)))[words.rows]
    out += [np.log1p(count), np.diff(letters) / np.maximum(count, 1)]
    grams = ngram_hashes(hashes, 3)
    for values, width in ((hashes, 1), (grams, 3)):
        distinct, most = np.zeros(len(count)), np.zeros(len(count))
        for k, (start, end) in enumerate(zip(words.rows[:-1].tolist(), (words.rows[1:] - width + 1).tolist(), strict=True)):
            if end > start:
                own = np.sort(values[start:end])
                ends = np.flatnonzero(np.append(own[1:] != own[:-1], True))
                distinct[k] = len(ends) / len(own)
                most[k] = np.diff(ends, prepend=-1).max() / len(own)
        out += [distinct, most]
    return np.stack(out, axis=1)


@dataclass
class Trees:
    """Boosted trees of one depth, flattened: node ``n`` has the children ``2n + 1`` and ``2n + 2``."""

    feature: np.ndarray  # tree, node
    threshold: np.ndarray
    leaf: np.ndarray  # tree, place in the last level
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1; all rows walk down a tree together."""
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            while (node[:1] < len(feature)).any():
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, smooth: float = 2.0) -> Trees:
    """Boost trees on the logistic loss, choosing splits from histograms of gradients.

    One label only, or no rows, gives a model that always says the same.
    """
    mean = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(mean / (1 - mean)))
    inner, width = 2**depth - 1, rows.shape[1]
    feature, threshold, leaf = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    if not len(rows):
        return Trees(feature, threshold, leaf, base)
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], rows[:, f]) for f in range(width)], axis=1)
    total, every = np.full(len(rows), base), np.arange(len(rows))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * width + np.arange(width)) * bins + binned
            sums = [np.bincount(cell.ravel(), np.repeat(x, width), nodes * width * bins).reshape(nodes, width, bins).cumsum(axis=2) for x in (slope, curve)]
            (g, h), (all_g, all_h) = sums, (x[:, :, -1:] for x in sums)
            gain = g**2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth) - all_g**2 / (all_h + smooth)
            best = gain[:, :, :-1].reshape(nodes, -1).argmax(axis=1)
            f, b = np.divmod(best, bins - 1)
            useful = gain[np.arange(nodes), f, b] > 1e-6
            feature[tree, first : first + nodes] = f
            threshold[tree, first : first + nodes] = np.where(useful, edges[b, f], np.inf)
            node = 2 * node + 1 + (rows[every, feature[tree, node]] > threshold[tree, node])
        place = node - inner
        leaf[tree] = rate * np.bincount(place, slope, inner + 1) / (np.bincount(place, curve, inner + 1) + smooth)
        total += leaf[tree, place]
    return Trees(feature, threshold, leaf, base)


def train_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, limit: int = 20_000) -> Trees:
    """Fit the trees on at most ``limit`` labelled documents outside the held-out fold."""
    width = statistics(pa.array([""])).shape[1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = pa.FixedSizeListArray.from_arrays(pa.array(statistics(batch.column("text")).ravel()), width).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([rows, batch.column("label").cast(pa.float64())], ["row", "label"])

    found = labelled_sample(docs, labels, "quality", folds, held_out, limit).mapInArrow(measure, "row array<double>, label double").toArrow()
    rows = found["row"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    return fit_trees(rows, found["label"].to_numpy())


def score_quality(docs: DataFrame, model: Trees, folds: int = 5, held_out: int = 0, threshold: float = 0.3, carry: Sequence[str] = ()) -> DataFrame:
    """Score every whole text: ``doc_id, held_out, score, predicted``, then the columns ``carry`` as they are.

    Each row gets a score, also one with a null or empty text, or that repeats
    an id. Other columns are not read.
    """
    trees = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            scores = trees.value.score(statistics(batch.column("text")))
            yield carried(batch, carry, score=pa.array(scores), predicted=pa.array((scores >= threshold).astype(np.int32)))

    return with_results(docs, score, fold("doc_id", folds) == held_out, "score double, predicted int", carry)
