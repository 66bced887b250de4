"""Phrases whose words keep together more than their frequencies explain, by language.

Phrases are counted size by size, and only those are looked at whose parts are
frequent themselves. The most frequent words have their rank as a number, so a
pair of them is a cell of a square table. Its tiles are counted by direct address
where they are well filled, and as sorted cells elsewhere; so are pairs of rarer
words. The frequent pairs are then ranked in turn, and two that share a word make
up a phrase of three.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.tables import stored
from claimflow.llm.words import Words, mix, pieces, split_words

STOPS = b".,;:!?\n\v\f\r"  # no phrase passes one
NO_LANGUAGE = "und"
RANKED = 8_192  # phrases of each size that are numbered by rank; bounds what is sent to tasks
TILE = 1_024  # a tile counts this many by this many pairs
FILTER_BITS = 1 << 26  # of the table that rules out rare phrases; bounds what is sent to tasks
BLOCK = 4_000_000  # pairs that a task counts at a time
_BUCKET = 32_768  # bits in a value of Spark's bitmap functions
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_TOP = np.uint64(1 << 63)


@dataclass
class Frequent:
    """The frequent phrases of one size, as far as tasks need to know them."""

    keys: np.ndarray  # sorted, of those with a rank
    ranks: np.ndarray
    bits: np.ndarray  # set for every frequent key, and for few others while the table is roomy

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each key, or for one without a rank the key itself with the top bit set."""
        if not len(self.keys):
            return keys | _TOP
        at = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], keys | _TOP)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        slot = keys & np.uint64(FILTER_BITS - 1)
        return (self.bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A number for each pair: its cell in the table of ranks, else a hash with the top bit set."""
    ranked = (first < RANKED) & (second < RANKED)
    return np.where(ranked, first * np.uint64(RANKED) + second, mix(first * _FACTOR + (second ^ _FACTOR)) | _TOP)


def count_sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    last = np.flatnonzero(np.append(keys[1:] != keys[:-1], True)) if len(keys) else np.zeros(0, np.int64)
    return keys[last], np.diff(last, prepend=-1)


def count_pairs(keys: np.ndarray, fill: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs and how often each occurs; a tile is dense with a pair for every ``fill`` cells."""
    ranked = keys < _TOP
    cells, tiles = keys[ranked], RANKED // TILE
    first, second = np.divmod(cells.astype(np.int64), RANKED)
    tile = ((first // TILE) * tiles + second // TILE).astype(np.uint16)
    address = (first % TILE) * TILE + second % TILE
    order = np.argsort(tile, kind="stable")
    cells, address = cells[order], address[order]
    edges = np.concatenate(([0], np.cumsum(np.bincount(tile, minlength=tiles * tiles))))
    found = [count_sorted(keys[~ranked])]
    for number, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)):
        if b - a >= TILE * TILE // fill:
            counts = np.bincount(address[a:b], minlength=TILE * TILE)
            full = np.flatnonzero(counts)
            row, column = number // tiles * TILE + full // TILE, number % tiles * TILE + full % TILE
            found.append(((row * RANKED + column).astype(np.uint64), counts[full]))
        elif b > a:
            found.append(count_sorted(cells[a:b]))
    return np.concatenate([k for k, _ in found]), np.concatenate([n for _, n in found])


def phrase_keys(words: Words, languages: np.ndarray, known: list[Frequent], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For sizes 1 to ``size``: the key of the phrase that begins at each word, and whether there is one with frequent parts."""
    count = len(words.starts)
    text = np.repeat(np.arange(len(words.rows) - 1), np.diff(words.rows))
    stop = np.zeros(256, bool)
    stop[list(STOPS)] = True
    piece = np.cumsum(stop[words.data], dtype=np.int64)[words.starts] if count else words.starts
    follows = np.zeros(count, bool)
    follows[:-1] = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
    keys, there = mix(words.hashes() ^ languages[text]), np.ones(count, bool)
    yield keys, there
    for frequent in known[: size - 1]:
        there &= frequent.may_hold(keys)
        there[:-1] &= there[1:]
        there &= follows
        numbers = frequent.numbers(keys)
        keys = pair_keys(numbers, np.append(numbers[1:], np.uint64(0))[:count])
        yield keys, there.copy()


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, np.ndarray, list[str]]]:
    """Words of each batch, and the hash and the name of each text's language."""
    hashes: dict[str, int] = {}
    for batch in pieces(batches):
        names = batch.column("lang").to_pylist()
        for name in set(names) - hashes.keys():
            hashes[name] = int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little")
        yield split_words(batch.column("text"), b" \t" + STOPS), np.array([hashes[x] for x in names], np.uint64), names


def _count_words(texts: DataFrame) -> DataFrame:
    """Every word of every language: ``lang, key, n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, languages, names in _scan(batches):
            keys = next(phrase_keys(words, languages, [], 1))[0]
            order = np.argsort(keys, kind="stable")
            new = np.flatnonzero(np.concatenate(([True], keys[order][1:] != keys[order][:-1]))) if len(keys) else order
            text = np.searchsorted(words.rows, order[new], "right") - 1
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([names[k] for k in text.tolist()], pa.string()),
                "key": pa.array(keys[order[new]].view(np.int64)),
                "n": pa.array(np.diff(np.append(new, len(keys)))),
            })

    return texts.mapInArrow(count, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))


def _count_phrases(texts: DataFrame, known: list[Frequent]) -> DataFrame:
    """Phrases one word longer than the last ``known`` ones, if their parts are frequent: ``key, n``."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            keys, n = count_pairs(np.concatenate(waiting))
            return pa.RecordBatch.from_pydict({"key": pa.array(keys.view(np.int64)), "n": pa.array(n.astype(np.int64))})

        waiting: list[np.ndarray] = []
        for words, languages, _ in _scan(batches):
            *_, (keys, there) = phrase_keys(words, languages, shared.value, len(shared.value) + 1)
            waiting.append(keys[there])
            if sum(map(len, waiting)) >= BLOCK:
                yield counted()
                waiting = []
        if waiting:
            yield counted()

    # Tasks have added up their own pairs, so rows are dealt out before the next sum.
    return texts.mapInArrow(count, "key long, n long").repartition("key").groupBy("key").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame) -> Frequent:
    """Rank the most frequent phrases of a table ``key, n`` and mark all of them in a table of bits."""
    top = counts.orderBy(F.desc("n"), "key").limit(RANKED).select("key").toArrow()["key"].to_numpy().view(np.uint64)
    order = np.argsort(top)
    slot = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    marks = counts.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bits = np.zeros((FILTER_BITS // _BUCKET, _BUCKET // 8), np.uint8)
    for bucket, own in zip(*(marks.toArrow()[c].to_pylist() for c in ("bucket", "bits")), strict=True) if len(top) else ():
        bits[bucket - 1] = np.frombuffer(own, np.uint8)
    return Frequent(top[order], order.astype(np.uint64), bits.ravel())


def _spell(texts: DataFrame, known: list[Frequent]) -> DataFrame:
    """The words of every frequent phrase: ``size, key, lang, phrase``; a few rare ones may be among them."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [np.zeros(0, np.uint64) for _ in shared.value]
        for words, languages, names in _scan(batches):
            data = words.data.tobytes().lower()
            for size, (keys, there) in enumerate(phrase_keys(words, languages, shared.value, len(shared.value)), 1):
                at = np.flatnonzero(there & shared.value[size - 1].may_hold(keys))
                own, first = np.unique(keys[at], return_index=True)
                place = np.searchsorted(seen[size - 1], own)
                new = np.append(seen[size - 1], np.uint64(0))[place] != own
                new |= place == len(seen[size - 1])
                seen[size - 1] = np.insert(seen[size - 1], place[new], own[new])
                at = at[first[new]]
                parts = [[data[a:b] for a, b in zip(words.starts[at + k].tolist(), words.ends[at + k].tolist(), strict=True)] for k in range(size)]
                text = np.searchsorted(words.rows, at, "right") - 1
                yield pa.RecordBatch.from_pydict({
                    "size": pa.array(np.full(len(at), size, np.int32)),
                    "key": pa.array(own[new].view(np.int64)),
                    "lang": pa.array([names[k] for k in text.tolist()], pa.string()),
                    "phrase": pa.array([b" ".join(p).decode("utf-8", "replace") for p in zip(*parts, strict=True)], pa.string()),
                })

    rows = texts.mapInArrow(spell, "size int, key long, lang string, phrase string")
    return rows.groupBy("size", "key").agg(F.min("lang").alias("lang"), F.min("phrase").alias("phrase"))


def count_phrases(docs: DataFrame, least: int = 10, longest: int = 3) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur at least ``least`` times, and the words of each language.

    Tables ``lang, phrase, size, n`` and ``lang, n``. Words and phrases are told
    apart by 63-bit hashes.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = stored(_count_words(texts), "word_counts")
    counts, known = [words.where(F.col("n") >= least).select("key", "n")], []
    for _ in range(1, longest):
        known.append(_frequent(counts[-1]))
        counts.append(stored(_count_phrases(texts, known).where(F.col("n") >= least), "phrase_counts"))
    known.append(_frequent(counts[-1]))
    every = counts[0].withColumn("size", F.lit(1))
    for size, own in enumerate(counts[1:], 2):
        every = every.unionByName(own.withColumn("size", F.lit(size)))
    phrases = _spell(texts, known).join(every, ["size", "key"]).select("lang", "phrase", "size", "n")
    return stored(phrases, "phrases"), words.groupBy("lang").agg(F.sum("n").alias("n"))


def score_phrases(phrases: DataFrame, held_by: int = 50) -> DataFrame:
    """Score phrases of two words or more: ``lang, phrase, a, l, r, score``.

    ``phrases`` has ``lang, phrase, size, n``, and all parts of each phrase. ``a``
    is how often the phrase occurs, ``l`` and ``r`` how often its two parts do
    where it is cut, and the score is a million times ``a * a / (l * r)``, rounded
    down; the cut with the lowest score counts, the first of equals. A phrase goes
    if ``held_by`` percent of its places or more lie in one longer phrase.
    """
    words = F.split("phrase", " ")
    part = lambda first, size: F.concat_ws(" ", F.slice("words", first, size))
    long = phrases.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("words"))
    cuts = long.select("*", F.explode(F.expr("sequence(1, size - 1)")).alias("cut")).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right")
    )
    counts = lambda side, n: phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    cuts = cuts.join(counts("left", "l"), ["lang", "left"]).join(counts("right", "r"), ["lang", "right"])
    squares, products = (exact("a") * exact("a")).alias("squares"), (exact("l") * exact("r")).alias("products")
    scored = cuts.select("lang", "phrase", "a", "cut", "l", "r", squares, products).withColumn("score", F.expr("(1000000 * squares) div products"))
    best = scored.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    inside = long.where("size > 2").select("lang", "a", "words", "size", F.explode(F.expr("sequence(2, size - 1)")).alias("width"))
    inside = inside.select("lang", "a", "words", "width", F.explode(F.expr("sequence(1, size - width + 1)")).alias("first"))
    longer = inside.groupBy("lang", part(F.col("first"), F.col("width")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = best.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < held_by * F.col("a"), F.lit(True)))
    return kept.select("lang", "phrase", "a", "best.l", "best.r", "best.score")


def top_phrases(docs: DataFrame, most: int = 2_000, least: int = 10, longest: int = 3) -> DataFrame:
    """The ``most`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    By score, then frequency, then the phrase itself; ``n`` counts the language's
    words. Reads ``lang`` and ``text`` of every row, repeated ones included. A null
    language is ``und``; a null or empty text has no words. A-Z count as a-z. Words
    stand between spaces and tabs, and no phrase passes a line's end or one of
    ``.,;:!?``. Counts may be up to 10**15.
    """
    phrases, words = count_phrases(docs, least, longest)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = score_phrases(phrases).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
