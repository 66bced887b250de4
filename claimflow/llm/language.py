"""Language of whole texts, by spans, for text that may mix languages.

Each word gets a score for each language from its runs of three bytes. Only the
languages written in the word's script are candidates. The Viterbi algorithm
then labels the words of a text so that their scores, less a penalty for each
switch of language, are highest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.tables import carried, fold, with_results
from claimflow.llm.words import ASCII_BREAKS, Words, pieces, split_words

#: First code point of each range and its script; what lies outside has none.
SCRIPTS = [
    (0x41, "Latin"), (0x5B, ""), (0x61, "Latin"), (0x7B, ""), (0xC0, "Latin"), (0xD7, ""), (0xD8, "Latin"), (0xF7, ""), (0xF8, "Latin"), (0x250, ""),
    (0x370, "Greek"), (0x400, "Cyrillic"), (0x530, "Armenian"), (0x590, "Hebrew"), (0x600, "Arabic"), (0x660, ""), (0x66E, "Arabic"), (0x6F0, ""), (0x6FA, "Arabic"), (0x780, ""),
    (0x900, "Devanagari"), (0x964, ""), (0x970, "Devanagari"), (0x980, "Bengali"), (0x9E6, ""), (0x9F0, "Bengali"), (0xA00, ""), (0xB80, "Tamil"), (0xC00, ""), (0xE00, "Thai"), (0xE80, ""),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, ""), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, ""),
    (0x3040, "Kana"), (0x3100, ""), (0x3400, "Han"), (0xA000, ""), (0xAC00, "Hangul"), (0xD7B0, ""),
]
_NAMES = sorted({name for _, name in SCRIPTS})  # "" is first
_STARTS = np.array([start for start, _ in SCRIPTS])
_SCRIPT = np.array([_NAMES.index(name) for _, name in SCRIPTS])

_BITS = 16
UNKNOWN = "und"
_RESULT = "lang_pred string, score double, spans array<struct<lang: string, start: int, end: int>>"


def scripts(words: Words) -> np.ndarray:
    """The script of each word, told by its first letter, as a place in the sorted script names."""
    data = np.concatenate((words.data, np.zeros(3, np.uint8)))
    out, rest, place = np.zeros(len(words.starts), np.int64), np.arange(len(words.starts)), words.starts
    while len(rest):
        a, b, c = (data[place + k].astype(np.int64) for k in range(3))
        code = np.where(a < 0x80, a, np.where(a < 0xE0, (a & 31) << 6 | b & 63, np.where(a < 0xF0, (a & 15) << 12 | (b & 63) << 6 | c & 63, 0)))
        at = np.searchsorted(_STARTS, code, "right") - 1
        out[rest] = np.where(at < 0, 0, _SCRIPT[at])
        place = place + 1 + (a >= 0xC0) + (a >= 0xE0) + (a >= 0xF0)
        left = (out[rest] == 0) & (place < words.ends[rest])
        rest, place = rest[left], place[left]
    return out


def byte_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """A number for each run of three bytes, edges counting as one byte, and where each word's runs start."""
    sizes = words.ends - words.starts
    ends = np.cumsum(sizes)
    at = np.arange(int(sizes.sum())) + np.repeat(words.starts - (ends - sizes), sizes)
    lower = np.frombuffer(bytes(range(256)).lower(), np.uint8)
    own = lower[words.data[at]].astype(np.uint32)
    before, after = np.roll(own, 1), np.roll(own, -1)
    full = sizes > 0
    before[(ends - sizes)[full]] = after[(ends - 1)[full]] = 32
    mixed = (own | before << np.uint32(8) | after << np.uint32(16)) * np.uint32(0x9E3779B1)
    return mixed >> np.uint32(32 - _BITS), ends - sizes


@dataclass
class Profiles:
    languages: list[str]
    scores: np.ndarray  # byte run, language: how much likelier than in the mean language
    allowed: np.ndarray  # script, language

    def word_scores(self, words: Words) -> np.ndarray:
        """Score of each word in each language; words without a known script count for none."""
        if not len(words.starts):
            return np.zeros((0, len(self.languages)), np.float32)
        runs, starts = byte_runs(words)
        scores = np.add.reduceat(self.scores[runs], starts, axis=0)
        allowed = self.allowed[scripts(words)]
        scores = np.where(allowed, scores, np.float32(-50))
        scores[~allowed.any(axis=1)] = 0
        return scores


def best_path(scores: np.ndarray, rows: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of every word, for texts whose words are ``rows[i]:rows[i + 1]``.

    All texts take a step at a time together, the longest first, so the texts
    that still have words stand at the front.
    """
    sizes = np.diff(rows)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = rows[:-1][order], sizes[order]
    out, longest = np.zeros(len(scores), np.int8), int(sizes.max(initial=0))
    if not longest:
        return out
    active = np.searchsorted(-sizes, -np.arange(1, longest + 1), "right")
    came = np.zeros(scores.shape, np.int8)  # the label before, for each label
    value = np.zeros((len(starts), scores.shape[1]), np.float32)
    labels = np.arange(scores.shape[1], dtype=np.int8)
    for step in range(longest):
        n = active[step]
        at = starts[:n] + step
        now = value[:n]
        if step:
            top = now.argmax(axis=1)
            other = now[np.arange(n), top][:, None] - penalty
            came[at] = np.where(now >= other, labels, top[:, None])
            now = np.maximum(now, other)
        value[:n] = now + scores[at]
    label = value.argmax(axis=1)
    for step in range(longest - 1, -1, -1):
        n = active[step]
        at = starts[:n] + step
        out[at] = label[:n]
        if step:
            label[:n] = came[at, label[:n]]
    return out


def label_texts(column: pa.Array, profiles: Profiles, penalty: float = 12.0) -> list[tuple[str, float, list[dict]]]:
    """Main language, score and spans of each text.

    Spans are character positions. The main language has the most bytes of
    words with a known script; the score is its share of them. A text that is
    null or has no letter is ``und``, with score 0 and no span.
    """
    words = split_words(column, ASCII_BREAKS)
    label = best_path(profiles.word_scores(words), words.rows, penalty)
    weight = np.where(scripts(words) > 0, words.ends - words.starts, 0)
    row = np.repeat(np.arange(len(words.rows) - 1), np.diff(words.rows))
    count = len(profiles.languages)
    share = np.bincount(row * count + label, weight, (len(words.rows) - 1) * count).reshape(-1, count)
    begun = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))  # characters before each byte
    change = np.flatnonzero(np.concatenate(([True], (label[1:] != label[:-1]) | (row[1:] != row[:-1])))) if len(row) else np.zeros(0, np.int64)
    last = np.append(change[1:], len(row)) - 1 if len(change) else change
    first_span = np.searchsorted(row[change], np.arange(len(words.rows)))
    zero = begun[words.texts[row[change]]]
    spans = [{"lang": profiles.languages[k], "start": a, "end": b} for k, a, b in zip(label[change].tolist(), (begun[words.starts[change]] - zero).tolist(), (begun[words.ends[last]] - zero).tolist(), strict=True)]
    out = []
    for k, own in enumerate(share):
        if not any(c.isalpha() for c in column[k].as_py() or ""):
            out.append((UNKNOWN, 0.0, []))
        elif own.sum() > 0:
            out.append((profiles.languages[int(own.argmax())], float(own.max() / own.sum()), spans[first_span[k] : first_span[k + 1]]))
        else:
            out.append((profiles.languages[0], 0.0, []))
    return out


def train_languages(docs: DataFrame, folds: int = 3, held_out: int = 1, limit: int = 20_000) -> Profiles:
    """Count byte runs and scripts by language in at most ``limit`` whole texts outside the held-out fold."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in pieces(batches):
            languages = np.array(batch.column("lang").to_pylist(), object)
            for language in set(languages):
                words = split_words(batch.column("text").filter(pa.array(languages == language)), ASCII_BREAKS)
                runs, script = byte_runs(words)[0], scripts(words)
                own = np.bincount(runs, minlength=1 << _BITS), np.bincount(script, minlength=len(_NAMES))
                totals[language] = totals.get(language, 0) + np.concatenate(own)
        for language, own in totals.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(own[at].astype(np.int64))], ["lang", "run", "n"])

    usable = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull() & (fold("doc_id", folds) != held_out))
    chosen = usable.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)  # texts stay where they are
    sample = usable.join(F.broadcast(chosen), "doc_id", "left_semi").select("text", "lang")
    found = sample.mapInArrow(count, "lang string, run int, n long").groupBy("lang", "run").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique()) or [UNKNOWN]
    counts = np.zeros(((1 << _BITS) + len(_NAMES), len(languages)))
    counts[found["run"], np.searchsorted(languages, found["lang"])] = found["n"]
    runs, script = counts[: 1 << _BITS], counts[1 << _BITS :]
    logs = np.log((runs + 0.2) / (runs.sum(axis=0) + 0.2 * len(runs)))
    allowed = script >= np.maximum(1, 0.01 * script.sum(axis=0))
    allowed[0] = False
    return Profiles(languages, (logs - logs.mean(axis=1, keepdims=True)).astype(np.float32), allowed)


def identify_languages(docs: DataFrame, profiles: Profiles, folds: int = 3, held_out: int = 1, carry: Sequence[str] = ()) -> DataFrame:
    """Label every whole text: ``doc_id, held_out, lang_pred, score, spans``, then the columns ``carry`` as they are.

    Each row gets a label, also one that repeats an id. Other columns are not read.
    """
    model = docs.sparkSession.sparkContext.broadcast(profiles)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in pieces(batches):
            found = list(zip(*label_texts(batch.column("text"), model.value), strict=True))
            yield carried(batch, carry, lang_pred=pa.array(found[0], pa.string()), score=pa.array(found[1], pa.float64()), spans=pa.array(found[2], spans))

    return with_results(docs, label, fold("doc_id", folds) == held_out, _RESULT, carry)
