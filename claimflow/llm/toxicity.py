"""Toxicity by a convolutional text classifier over hashed word embeddings, trained in numpy.

A word's embedding joins two vectors, each found by another part of its hash,
so two words rarely share both. Filters of several widths slide over the words,
and the highest output of each filter over the whole text feeds a logistic
layer. Because filters are linear, a trained model keeps, for each place in a
filter, the filter's output for every hash value: applying it is a table lookup.

Many labelled texts are dealt to shares. Each share trains a network from the same
start, which knows the words of all texts, and the networks' parameters are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.tables import fold, labelled_sample, learnable, stored
from claimflow.llm.words import ASCII_BREAKS, Words, pieces, split_words

_BITS = 17
WIDTHS = (1, 2, 3)
# Parameters are averaged in blocks of this many.
_BLOCK = 1 << 16
# Logits are counted to this fraction when thresholds are set on many texts.
_STEPS = 1000

#: Frequent function words by which the language group of a text is told, for the calibration alone.
FUNCTION_WORDS = {
    "en": "the of and to in is that it was for with",
    "de": "der die und das den von zu mit ist nicht ein",
    "fr": "le la les des et du est une dans pour qui",
    "es": "el los las del que y una por con para se",
}


def _group_words() -> tuple[np.ndarray, np.ndarray]:
    lists = [x.split() for x in FUNCTION_WORDS.values()]
    hashes = split_words(pa.array([" ".join(x) for x in lists])).hashes()
    order = np.argsort(hashes)
    return hashes[order], np.repeat(np.arange(len(lists)), [len(x) for x in lists])[order]


def language_groups(words: Words, hashes: np.ndarray) -> np.ndarray:
    """The group whose function words a text has most of; one more group is for texts with none."""
    known, group = _group_words()
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    hit = np.flatnonzero(known[at] == hashes)
    row = np.searchsorted(words.rows, hit, "right") - 1
    groups = len(FUNCTION_WORDS)
    tally = np.bincount(row * groups + group[at[hit]], minlength=(len(words.rows) - 1) * groups).reshape(-1, groups)
    return np.where(tally.any(axis=1), tally.argmax(axis=1), groups)


def word_codes(hashes: np.ndarray) -> np.ndarray:
    """Two numbers for each word, from separate bits of its hash; the second counts on from the first's range."""
    mask = np.uint64((1 << _BITS) - 1)
    return np.stack([hashes & mask, (hashes >> np.uint64(32) & mask) + np.uint64(1 << _BITS)], axis=1).astype(np.int32)


@dataclass
class Network:
    """``tables[w][j]`` has the outputs of the filters of width ``w`` at place ``j``, by word code."""

    tables: dict[int, list[np.ndarray]]
    bias: dict[int, np.ndarray]
    weights: np.ndarray
    offset: float
    shift: np.ndarray = field(default_factory=lambda: np.zeros(len(FUNCTION_WORDS) + 1))

    def logits(self, codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Before calibration, for texts whose words are ``rows[i]:rows[i + 1]``."""
        pooled, every = [], np.arange(len(codes))
        last = np.repeat(rows[1:], np.diff(rows))
        for width in WIDTHS:
            bias = self.bias[width]
            best = np.repeat(np.maximum(bias, 0)[None], len(rows) - 1, axis=0)  # unknown words have no effect
            out = np.repeat(bias[None], len(codes), axis=0)
            for place, table in enumerate(self.tables[width]):
                own = table[codes[place:, 0]]
                own += table[codes[place:, 1]]
                out[: len(codes) - place] += own
            inside = every + width <= last
            out = np.where(inside[:, None], out, 0)
            full = np.flatnonzero(np.diff(rows))
            if len(full):
                best[full] = np.maximum(best[full], np.maximum.reduceat(out, rows[:-1][full], axis=0))
            pooled.append(best)
        return np.concatenate(pooled, axis=1) @ self.weights + self.offset

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability-like scores; 0.5 is the threshold calibrated for the text's language group."""
        words = split_words(column, ASCII_BREAKS)
        hashes = words.hashes()
        logits = self.logits(word_codes(hashes), words.rows)
        return 1 / (1 + np.exp(-np.clip(logits - self.shift[language_groups(words, hashes)], -30, 30)))


def word_counts(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """In how many clean and toxic texts each word code stands, and last the number of these texts."""
    counts = np.zeros((2, (2 << _BITS) + 1))
    for codes, label in zip(texts, labels.astype(int), strict=True):
        counts[label, np.unique(codes)] += 1
        counts[label, -1] += 1
    return counts


def fit_network(texts: list[np.ndarray], labels: np.ndarray, **options) -> Network:
    """Train on the word codes of each text."""
    return network_of(fit_state(texts, labels, word_counts(texts, labels), **options))


def fit_state(texts: list[np.ndarray], labels: np.ndarray, known: np.ndarray, filters: int = 4, size: int = 4, epochs: int = 12, rate: float = 0.02, least: int = 3, seed: int = 0) -> dict[str, np.ndarray]:
    """The parameters after training, from the ``word_counts`` of these texts or of more.

    Words in fewer than ``least`` texts keep a zero vector, as unseen words do.
    The first dimension starts from each word's log-odds of standing in a toxic
    text, and the first filter of each width starts by reading it.
    """
    rng, total = np.random.default_rng(seed), 2 << _BITS
    counts, toxic = known[:, :-1], max(int(known[1, -1]), 1)
    clean = max(int(known[:, -1].sum()) - toxic, 1)
    odds = np.log((counts[1] + 0.1) / (toxic + 0.2)) - np.log((counts[0] + 0.1) / (clean + 0.2))
    odds *= 1 - np.exp(-(odds**2) * np.minimum(counts[1], toxic) / 8)  # few toxic texts say little
    used = counts.sum(axis=0) >= least
    vectors = rng.normal(0, 0.05, (total, size)) * used[:, None]
    vectors[:, 0] = np.where(used, np.clip(odds, -3, 3) / 3, 0)
    kernel = {w: rng.normal(0, 0.2, (w, size, filters)) for w in WIDTHS}
    for w in WIDTHS:
        kernel[w][:, 0, 0] = 1 / w
    state = {"vectors": vectors, "out": np.full(filters * len(WIDTHS), 0.5), "offset": np.array([np.log(toxic / clean)])}
    state |= {f"kernel{w}": kernel[w] for w in WIDTHS} | {f"bias{w}": np.full(filters, -0.1) for w in WIDTHS}
    squares = {k: np.full_like(v, 1e-3) for k, v in state.items()}
    weight = np.where(labels == 1, min(5.0, max(1.0, known[:, -1].sum() / (4 * toxic))), 1.0)
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(order) // 64)):
            batch = [k for k in batch if len(texts[k])]
            if not batch:
                continue
            codes = np.concatenate([texts[k] for k in batch])
            sizes = np.array([len(texts[k]) for k in batch])
            rows = np.concatenate(([0], np.cumsum(sizes)))
            last = np.repeat(rows[1:], sizes)
            words = vectors[codes[:, 0]] + vectors[codes[:, 1]]
            pooled, places = [], []
            for w in WIDTHS:
                out = np.zeros((len(codes), filters)) + state[f"bias{w}"]
                for j in range(w):
                    out[: len(codes) - j] += words[j:] @ state[f"kernel{w}"][j]
                out[np.arange(len(codes)) + w > last] = 0
                at = np.stack([out[a:b].argmax(axis=0) + a for a, b in zip(rows[:-1], rows[1:], strict=True)])
                best = np.take_along_axis(out, at, axis=0)
                pooled.append(np.maximum(best, 0))
                places.append(np.where((best > 0) & (at + w <= rows[1:, None]), at, -1))
            hidden = np.concatenate(pooled, axis=1)
            chance = 1 / (1 + np.exp(-(hidden @ state["out"] + state["offset"])))
            error = (chance - labels[batch]) * weight[batch] / len(batch)
            change = {"out": hidden.T @ error, "offset": np.array([error.sum()])}
            back = error[:, None] * state["out"]
            rows_of, steps = [], []
            for i, w in enumerate(WIDTHS):
                doc, f = np.nonzero(places[i] >= 0)
                start, slope = places[i][doc, f], back[doc, i * filters + f]
                change[f"bias{w}"] = np.bincount(f, slope, filters)
                change[f"kernel{w}"] = np.zeros_like(state[f"kernel{w}"])
                for j in range(w):
                    np.add.at(change[f"kernel{w}"][j].T, f, words[start + j] * slope[:, None])
                    rows_of += [codes[start + j, 0], codes[start + j, 1]]
                    steps += [state[f"kernel{w}"][j].T[f] * slope[:, None]] * 2
            touched, inverse = np.unique(np.concatenate(rows_of), return_inverse=True)
            step = np.zeros((len(touched), size))
            np.add.at(step, inverse, np.concatenate(steps))
            squares["vectors"][touched] += step**2
            vectors[touched] -= used[touched, None] * rate * step / np.sqrt(squares["vectors"][touched])
            for k, slope in change.items():
                squares[k] += slope**2
                state[k] -= rate * slope / np.sqrt(squares[k])
    return state


def network_of(state: dict[str, np.ndarray]) -> Network:
    tables = {w: [(state["vectors"] @ state[f"kernel{w}"][j]).astype(np.float32) for j in range(w)] for w in WIDTHS}
    return Network(tables, {w: state[f"bias{w}"].astype(np.float32) for w in WIDTHS}, state["out"], float(state["offset"][0]))


def best_threshold(logits: np.ndarray, labels: np.ndarray, texts: np.ndarray | None = None) -> float:
    """The middle of the gap between neighbouring logits at which F1 is highest.

    If ``texts`` has how many texts share each logit, ``labels`` has how many of them are toxic.
    """
    order = np.argsort(-logits, kind="stable")
    found = np.cumsum(labels[order])
    marked = np.arange(1, len(order) + 1) if texts is None else np.cumsum(texts[order])
    f1 = 2 * found / (marked + labels.sum())
    k = int(f1.argmax())
    low = logits[order[k + 1]] if k + 1 < len(order) else logits[order[k]] - 1
    return float((logits[order[k]] + low) / 2)


def unseen_logits(texts: list[np.ndarray], labels: np.ndarray, parts: int) -> np.ndarray:
    """The logit of each text by a network trained on the other ``parts``."""
    part = np.random.default_rng(1).permutation(len(texts)) % parts
    out = np.zeros(len(texts))
    for own in range(parts):
        rest, mine = np.flatnonzero(part != own), np.flatnonzero(part == own)
        if len(rest) and len(mine):
            network = fit_network([texts[k] for k in rest], labels[rest])
            words = [texts[k] for k in mine]
            out[mine] = network.logits(np.concatenate(words), np.cumsum([0, *map(len, words)]))
    return out


def language_thresholds(logits: np.ndarray, labels: np.ndarray, groups: np.ndarray, lean: float, texts: np.ndarray | None = None) -> np.ndarray:
    """The threshold of each language group, and last that of texts without one.

    A group's own best threshold counts as much as its toxic texts, and that of
    all texts as much as ``lean`` of them.
    """
    common = best_threshold(logits, labels, texts)
    out = np.full(len(FUNCTION_WORDS) + 1, common)
    for group in range(len(out)):
        mine = groups == group
        if toxic := labels[mine].sum():
            out[group] = (toxic * best_threshold(logits[mine], labels[mine], None if texts is None else texts[mine]) + lean * common) / (toxic + lean)
    return out


def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word codes and the language group of each labelled text; its share is kept if it has one."""
    for batch in pieces(batches):
        words = split_words(batch.column("text"), ASCII_BREAKS)
        hashes = words.hashes()
        codes = word_codes(hashes)
        packed = [codes[a:b].tobytes() for a, b in zip(words.rows[:-1], words.rows[1:], strict=True)]
        kept = {c: batch.column(c) for c in ("share",) if c in batch.schema.names}
        yield pa.RecordBatch.from_pydict({"codes": pa.array(packed, pa.binary()), "language": pa.array(language_groups(words, hashes).astype(np.int32)), "label": batch.column("label").cast(pa.float64())} | kept)


ENCODED = "codes binary, language int, label double"


def decoded(rows: pa.Table | pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray]:
    """The word codes and labels of encoded texts."""
    return [np.frombuffer(x, np.int32).reshape(-1, 2) for x in rows.column("codes").to_pylist()], rows.column("label").to_numpy()


def train_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, share: int = 10_000, parts: int = 4, lean: float = 10) -> Network:
    """Train on every labelled document outside the held-out fold, in shares of about ``share``.

    Each language group gets its own threshold. It is set on all of these
    documents, each scored by a network that was trained without its part.
    """
    count = learnable(labels, "toxic", folds, held_out).count()
    if count > share:
        return train_in_shares(docs, learnable(labels, "toxic", folds, held_out), max(parts, -(-count // share)), parts, lean)
    found = labelled_sample(docs, labels, "toxic", folds, held_out, share).mapInArrow(encode, ENCODED).toArrow()
    texts, label = decoded(found)
    network = fit_network(texts, label)
    if label.any():
        network.shift = language_thresholds(unseen_logits(texts, label, parts), label, found["language"].to_numpy(), lean)
    return network


def train_in_shares(docs: DataFrame, labels: DataFrame, shares: int, parts: int, lean: float) -> Network:
    """Average the networks of all shares. A part is every ``parts``-th share."""
    dealt = labels.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(shares)).cast("int"))
    # Labels grow with the documents, so they are not sent whole to every task. Words are encoded where they are read, since their codes take more room.
    rows = stored(docs.select("doc_id", "text").where("text is not null").join(dealt.hint("merge"), "doc_id").select("text", "label", "share"), "labelled")
    spark = docs.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((word_counts(*decoded(batch)) for batch in encode(batches)), np.zeros((2, (2 << _BITS) + 1)))
        code = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(total[0, code]), pa.array(total[1, code])], ["code", "clean", "toxic"])

    counted = rows.select("text", "label").mapInArrow(count, "code long, clean double, toxic double").groupBy("code").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    known = np.zeros((2, (2 << _BITS) + 1))
    known[:, counted["code"].to_numpy()] = counted["clean"].to_numpy(), counted["toxic"].to_numpy()
    shapes = {k: v.shape for k, v in fit_state([], np.zeros(0), known).items()}
    words = spark.sparkContext.broadcast(known)

    def fit(table: pa.Table) -> pa.Table:
        state = fit_state(*decoded(pa.Table.from_batches(encode(table.to_batches()))), words.value)
        flat = np.concatenate([state[k].ravel() for k in shapes]).astype(np.float32)
        blocks = [flat[a : a + _BLOCK] for a in range(0, len(flat), _BLOCK)]
        part = table.column("share")[0].as_py() % parts
        return pa.table({"part": pa.array([part] * len(blocks), pa.int32()), "block": pa.array(range(len(blocks)), pa.int32()), "texts": pa.array([float(len(table))] * len(blocks)), "state": pa.array(blocks, pa.list_(pa.float32()))})

    def add(table: pa.Table) -> pa.Table:
        sizes = table.column("texts").to_numpy()
        total = sum(size * np.asarray(state.values, np.float64) for size, state in zip(sizes, table.column("state"), strict=True))
        return pa.table({"part": table.column("part")[:1], "block": table.column("block")[:1], "texts": pa.array([sizes.sum()]), "state": pa.array([total], pa.list_(pa.float64()))})

    fitted = rows.groupBy("share").applyInArrow(fit, "part int, block int, texts double, state array<float>")
    sums = fitted.groupBy("part", "block").applyInArrow(add, "part int, block int, texts double, state array<double>").orderBy("part", "block").toArrow()
    part, texts_of = sums["part"].to_numpy(), sums["texts"].to_numpy()

    cuts = np.cumsum([int(np.prod(shape)) for shape in shapes.values()])[:-1]

    def average(chosen: np.ndarray) -> np.ndarray:
        of_parts = [np.concatenate([sums["state"][int(k)].values.to_numpy() for k in np.flatnonzero(part == p)]) for p in np.unique(part[chosen])]
        return (sum(of_parts) / sum(texts_of[part == p][0] for p in np.unique(part[chosen]))).astype(np.float32)

    def restored(flat: np.ndarray) -> Network:
        return network_of({k: x.reshape(shape) for (k, shape), x in zip(shapes.items(), np.split(flat, cuts), strict=True)})

    network = restored(average(part >= 0))
    if not known[1, -1]:
        return network
    others = spark.sparkContext.broadcast({int(p): average(part != p) for p in np.unique(part)})  # networks would be six times as large

    def unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        networks = {p: restored(flat) for p, flat in others.value.items()}
        for batch in encode(batches):
            codes, _ = decoded(batch)
            own, logits = batch.column("share").to_numpy() % parts, np.zeros(len(codes))
            for p in np.unique(own):
                mine = np.flatnonzero(own == p)
                texts = [codes[k] for k in mine]
                logits[mine] = networks[int(p)].logits(np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
            yield pa.RecordBatch.from_arrays([batch.column("language"), pa.array(np.rint(logits * _STEPS).astype(np.int64)), batch.column("label")], ["language", "step", "label"])

    steps = rows.mapInArrow(unseen, "language int, step long, label double").groupBy("language", "step").agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("texts")).toArrow()
    network.shift = language_thresholds(steps["step"].to_numpy() / _STEPS, steps["toxic"].to_numpy(), steps["language"].to_numpy(), lean, steps["texts"].to_numpy())
    return network


def score_toxicity(docs: DataFrame, model: Network, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Score every whole text: ``doc_id, held_out, score, predicted``.

    Each row gets a score, also one with a null or empty text, or that repeats
    an id. Other columns are not read.
    """
    network = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            scores = network.value.scores(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    rows = docs.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "text")
    return rows.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")
