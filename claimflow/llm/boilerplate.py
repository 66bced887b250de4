"""Content and boilerplate lines of whole texts, and which documents have enough content to keep.

A linear-chain conditional random field labels the lines of a text together:
statistics of a line say what it looks like, and a penalty for each change of
label says that lines of one kind stand together. The best labelling of a text is
found with the Viterbi algorithm.

No line of the training data has a label, only documents do. So the chain learns
from documents of good quality with a passage of a bad one put inside.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.language import best_path
from claimflow.llm.tables import labelled_sample
from claimflow.llm.words import Words, mix, ngram_hashes, pieces, split_words

SYMBOLS = b"#*$%&|<>"
REPEATED = 8  # words in a window that counts as repeated text when it occurs again
FEWEST_WORDS = 20
MOST_REPEATED = 30  # percent of the words

#: Byte classes whose shares in a line are statistics.
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"-()", b"!", SYMBOLS, b"{}[]/\\=_+`@^~"]


@dataclass
class Lines:
    """The lines of a column of texts; those of text ``i`` are ``texts[i]:texts[i + 1]``."""

    words: Words  # each line counts as a text of its own here
    texts: np.ndarray
    copied: np.ndarray  # whether a line with words equals an earlier one of its text
    repeated: np.ndarray  # for each word, whether a window around it occurs again in its text

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.words.rows)


def _again(owner: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a code occurred before with the same owner, and where it occurs at least twice."""
    keys = mix(codes.astype(np.uint64) ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    equal = keys[order][1:] == keys[order][:-1]
    before, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:][equal]] = True
    twice[order[:-1][equal]] = True
    return before, before | twice


def split_lines(column: pa.Array) -> Lines:
    """Cut texts into lines and words; a null text is an empty one."""
    split = pc.split_pattern(column.fill_null(""), "\n")
    flat = split.flatten()
    texts = np.concatenate(([0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False)))).astype(np.int64)
    words = split_words(flat)
    codes = flat.dictionary_encode()
    codes = (codes.combine_chunks() if isinstance(codes, pa.ChunkedArray) else codes).indices.to_numpy()
    text = np.repeat(np.arange(len(column)), np.diff(texts))
    copied = _again(text, codes)[0] & (np.diff(words.rows) > 0)
    windows = ngram_hashes(words.hashes(fold=False), REPEATED)
    owner = np.repeat(text, np.diff(words.rows))
    whole = np.flatnonzero(owner[: len(windows)] == owner[REPEATED - 1 :]) if len(windows) else np.zeros(0, np.int64)
    at = whole[_again(owner[whole], windows[whole])[1]]
    edge = np.zeros(len(owner) + 1, np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + REPEATED, -1)
    return Lines(words, texts, copied, np.cumsum(edge[:-1]) > 0)


def _sums(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[ends])


def text_counts(lines: Lines) -> dict[str, np.ndarray]:
    """Counts that say whether a text is too short or repeats itself too much."""
    data, letters, symbol = lines.words.data, np.zeros(256, bool), np.zeros(256, bool)
    letters[:] = True
    letters[[*range(0x80, 0xC0), *range(0x09, 0x0E), 0x20]] = False  # bytes inside a character, and white space
    symbol[list(SYMBOLS)] = True
    of_bytes, of_words = lines.words.texts[lines.texts], lines.words.rows[lines.texts]
    return {
        "n_words": np.diff(of_words),
        "word_chars": _sums(letters[data], of_bytes),
        "n_symbols": _sums(symbol[data], of_bytes),
        "n_dup_lines": _sums(lines.copied, lines.texts),
        "n_repeat_words": _sums(lines.repeated, of_words),
    }


def line_statistics(lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """Statistics of each line that has a word, and where the lines of each text begin among these."""
    full = np.flatnonzero(lines.counts)
    words, count = lines.words, lines.counts[full]
    widths = words.ends - words.starts
    size = np.maximum(_sums(widths, words.rows)[full], 1)
    out = []
    for members in CLASSES:
        member = np.zeros(256, bool)
        member[list(members)] = True
        out.append(_sums(member[words.data], words.texts)[full] / size)
    last = words.data[words.ends[words.rows[full + 1] - 1] - 1] if len(full) else np.zeros(0, np.uint8)
    rows = np.searchsorted(full, lines.texts)
    first_line, last_line = np.zeros(len(full)), np.zeros(len(full))
    some = rows[1:] > rows[:-1]
    first_line[rows[:-1][some]], last_line[rows[1:][some] - 1] = 1, 1
    out += [
        np.log1p(count), size / count, _sums(widths <= 3, words.rows)[full] / count, _sums(lines.repeated, words.rows)[full] / count,
        lines.copied[full], np.isin(last, list(b".?!:\"'")), first_line, last_line,
    ]
    return np.stack(out, axis=1).astype(np.float32), rows


@dataclass
class Chain:
    """Weights of a chain with two labels: a line's score for being content is the sum over its statistics' bins."""

    edges: np.ndarray  # statistic, edge between two bins
    weights: np.ndarray  # statistic, bin
    bias: float
    penalty: float  # for each change of label

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return self.bias + sum((w[np.searchsorted(e, x)] for e, w, x in zip(self.edges, self.weights, rows.T, strict=False)), np.zeros(len(rows)))

    def content(self, rows: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Whether each line is content, in the best labelling of its text."""
        half = self.scores(rows).astype(np.float32) / 2
        return best_path(np.stack((-half, half), axis=1), texts, self.penalty) == 1


def _chances(scores: np.ndarray, used: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Chance of label 1 in each place, and of a change before it, by the forward-backward algorithm. Axes: place, sequence."""
    stay, change = 1 / (1 + np.exp(-penalty)), 1 / (1 + np.exp(penalty))
    one = 1 / (1 + np.exp(-scores))
    ahead, behind = np.empty_like(one), np.full_like(one, 0.5)  # chance of label 1 from what is before, and from what is after
    ahead[0] = one[0]
    for k in range(1, len(one)):
        came = ahead[k - 1] * stay + (1 - ahead[k - 1]) * change
        ahead[k] = came * one[k] / (came * one[k] + (1 - came) * (1 - one[k]))
    for k in range(len(one) - 2, -1, -1):
        after = behind[k + 1] * one[k + 1] / (behind[k + 1] * one[k + 1] + (1 - behind[k + 1]) * (1 - one[k + 1]))
        behind[k] = np.where(used[k + 1], after * stay + (1 - after) * change, 0.5)
    both = ahead * behind
    label = both / (both + (1 - ahead) * (1 - behind))
    right = behind[1:] * one[1:], (1 - behind[1:]) * (1 - one[1:])
    changed = change * (ahead[:-1] * right[1] + (1 - ahead[:-1]) * right[0])
    kept = stay * (ahead[:-1] * right[0] + (1 - ahead[:-1]) * right[1])
    return label, changed / (changed + kept)


def fit_chain(sequences: list[np.ndarray], labels: list[np.ndarray], bins: int = 8, steps: int = 150, rate: float = 0.1, smooth: float = 1.0) -> Chain:
    """Fit by gradient steps on the log-likelihood of whole label sequences.

    Without sequences every line is content.
    """
    if not sequences:
        return Chain(np.zeros((0, bins - 1)), np.zeros((0, bins)), 1.0, 0.0)
    rows = np.concatenate(sequences)
    width, sizes = rows.shape[1], np.array([len(x) for x in sequences])
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    cells = np.stack([np.searchsorted(e, x) + k * bins for k, (e, x) in enumerate(zip(edges, rows.T, strict=True))], axis=1)
    place, sequence = np.concatenate([np.arange(n) for n in sizes]), np.repeat(np.arange(len(sizes)), sizes)
    used, truth = np.zeros((sizes.max(), len(sizes)), bool), np.zeros((sizes.max(), len(sizes)))
    used[place, sequence], truth[place, sequence] = True, np.concatenate(labels)
    changes = (truth[1:] != truth[:-1]) & used[1:]
    value = np.zeros(width * bins + 2)  # weights, bias, penalty
    value[-1] = 1.0
    mean, spread = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):  # Adam
        scores = np.zeros(used.shape)
        scores[place, sequence] = value[cells].sum(axis=1) + value[-2]
        label, change = _chances(scores, used, value[-1])
        wrong = (truth - label)[place, sequence]
        slope = np.append(np.bincount(cells.ravel(), np.repeat(wrong, width), width * bins), [wrong.sum(), (change * used[1:]).sum() - changes.sum()])
        slope[:-2] -= smooth * value[:-2]
        slope /= len(rows)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        value += rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        value[-1] = max(value[-1], 0.0)
    return Chain(edges, value[:-2].reshape(width, bins), value[-2], float(value[-1]))


def spliced(good: list[np.ndarray], bad: list[np.ndarray], seed: int = 0) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Good and bad documents, and for each bad one a good one that holds it at a random place, with labels 1 and 0."""
    random = np.random.default_rng(seed)
    sequences, labels = [*good, *bad], [*(np.ones(len(x)) for x in good), *(np.zeros(len(x)) for x in bad)]
    for k, passage in enumerate(bad if good else []):
        host = good[k % len(good)]
        cut = int(random.integers(len(host) + 1))
        sequences.append(np.concatenate((host[:cut], passage, host[cut:])))
        labels.append(np.concatenate((np.ones(cut), np.zeros(len(passage)), np.ones(len(host) - cut))))
    return sequences, labels


def train_chain(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, limit: int = 5_000, most_lines: int = 48) -> Chain:
    """Fit the chain on at most ``limit`` labelled documents outside the held-out fold.

    Of a longer document ``most_lines`` lines in a row are used, from a place
    that depends on its content.
    """
    width = line_statistics(split_lines(pa.array([""])))[0].shape[1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows, texts = line_statistics(split_lines(batch.column("text")))
            spare = np.maximum(np.diff(texts) - most_lines, 0)
            first = texts[:-1] + (pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False) % (spare + 1))
            own = [rows[a : min(a + most_lines, b)].ravel() for a, b in zip(first.tolist(), texts[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.list_(pa.float32())), batch.column("label").cast(pa.int32())], ["rows", "label"])

    found = labelled_sample(docs, labels, "quality", folds, held_out, limit).mapInArrow(measure, "rows array<float>, label int").toArrow()
    sample = [(np.array(rows, np.float32).reshape(-1, width), label) for rows, label in zip(found["rows"].to_pylist(), found["label"].to_pylist(), strict=True) if rows]
    return fit_chain(*spliced([r for r, label in sample if label == 1], [r for r, label in sample if label == 0]))


def judge_lines(docs: DataFrame, chain: Chain, least_content: float = 0.5, carry: Sequence[str] = ()) -> DataFrame:
    """Judge every whole text by its counts and by the share of its words in content lines.

    Columns: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, content_share``, ``boilerplate`` (numbers of
    the lines marked so, from 0), then the columns ``carry`` as they are.

    A text fails the base rules with fewer than 20 words, or with over 30 % of its
    words in windows of eight words that occur again. Any other is kept if at
    least ``least_content`` of its words are content. A null or empty text has no
    words, so it fails. Each row gets a verdict, also one that repeats an id.
    Other columns are not read.
    """
    model = docs.sparkSession.sparkContext.broadcast(chain)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            lines = split_lines(batch.column("text"))
            counts = text_counts(lines)
            rows, texts = line_statistics(lines)
            content = model.value.content(rows, texts)
            full = np.flatnonzero(lines.counts)
            size = lines.counts[full]
            share = _sums(size * content, texts) / np.maximum(counts["n_words"], 1)
            failed = (counts["n_words"] < FEWEST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])
            number = full - np.repeat(lines.texts[:-1], np.diff(texts))
            offsets = np.concatenate(([0], np.cumsum(~content)))[texts].astype(np.int32)
            marked = pa.ListArray.from_arrays(pa.array(offsets), pa.array(number[~content].astype(np.int32)))
            columns = {"doc_id": batch.column("doc_id")} | {k: pa.array(v.astype(np.int64)) for k, v in counts.items()}
            columns |= {"base_failed": pa.array(failed), "kept": pa.array(~failed & (share >= least_content)), "content_share": pa.array(share), "boilerplate": marked}
            yield pa.RecordBatch.from_pydict(columns | {f"kept_{k}": batch.column(k + 2) for k in range(len(carry))})

    rows = docs.select("doc_id", "text", *(F.col(c).alias(f"kept_{k}") for k, c in enumerate(carry)))
    kept = "".join(f", kept_{k} {docs.schema[c].dataType.simpleString()}" for k, c in enumerate(carry))
    results = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, content_share double, boilerplate array<int>"
    found = rows.mapInArrow(judge, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {results}{kept}")
    return found.withColumnsRenamed({f"kept_{k}": c for k, c in enumerate(carry)})
