"""Training passages that copy test items, found by shared n-grams and scored by local alignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.tables import stored
from claimflow.llm.words import ngram_hashes, pieces, split_words

_SEED_BITS = 22  # of the filter that passes what may be a seed: half a megabyte, whatever the items
MATCH, MISMATCH, GAP = 2, -1, 1


def _grams(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word and hash of every run of ``size`` words that lies within one text."""
    words = split_words(column)
    grams = ngram_hashes(words.hashes(), size)
    row = np.repeat(np.arange(len(words.rows) - 1), np.diff(words.rows))[: len(grams)]
    at = np.arange(len(grams))
    inside = at + size <= words.rows[row + 1]
    return row[inside], (at - words.rows[row])[inside], grams[inside]


def _spot_seeds(table: DataFrame, key: str, size: int, passed: object = None) -> DataFrame:
    def spot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            row, place, gram = _grams(batch.column("text"), size)
            if passed is not None:
                slot = (gram >> np.uint64(64 - _SEED_BITS)).astype(np.int64)
                keep = passed.value[slot >> 3] >> (slot & 7) & 1 == 1
                row, place, gram = row[keep], place[keep], gram[keep]
            yield pa.RecordBatch.from_arrays([batch.column(key).take(pa.array(row)), pa.array(place.astype(np.int32)), pa.array(gram.view(np.int64))], [key, "place", "seed"])

    return table.select(key, "text").where(f"{key} is not null and text is not null").mapInArrow(spot, f"{key} long, place int, seed long")


def align(passage: np.ndarray, item: np.ndarray) -> tuple[int, int]:
    """The best local alignment score of two word sequences, and the end of its part of ``passage``.

    Smith-Waterman with a gap cost for each word. A whole row is computed at
    once: gaps along it are a running maximum.
    """
    slope = GAP * np.arange(len(passage) + 1)
    above, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        row = np.zeros_like(above)
        row[1:] = above[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row = np.maximum(np.maximum(row, above - GAP), 0)
        above = np.maximum.accumulate(row + slope) - slope
        k = int(above.argmax())
        if above[k] > best:
            best, end = int(above[k]), k
    return best, end


def contaminated_passages(docs: DataFrame, items: DataFrame, size: int = 3, least: float = 0.5) -> DataFrame:
    """Passages of documents that copy or rephrase a test item.

    Returns ``doc_id, item_id, score, first_word, last_word, passage`` with the
    best passage for each document and item. The score is the alignment's share
    of the score of a perfect copy, ``least`` or more. Seeds are all of an item's
    runs of ``size`` words, however often documents repeat them; two different ones
    must match, or the only one of an item such as "ha ha ha ha". Shorter or null items, null texts and rows without an id have no result; rows that repeat an
    id count as one.
    """
    spark = docs.sparkSession
    seeds = stored(_spot_seeds(items, "item_id", size), "seeds")
    slots = seeds.select(F.shiftrightunsigned("seed", 64 - _SEED_BITS).cast("int").alias("slot"))
    bytes_ = slots.groupBy(F.shiftright("slot", 3).alias("byte")).agg(F.bit_or(F.expr("shiftleft(1, slot & 7)")).alias("bits")).toArrow()
    passed = np.zeros(1 << (_SEED_BITS - 3), np.uint8)
    passed[bytes_["byte"].to_numpy()] = bytes_["bits"].to_numpy()
    places = stored(_spot_seeds(docs, "doc_id", size, spark.sparkContext.broadcast(passed)), "places")

    whole = seeds.groupBy("item_id").agg(F.count("*").alias("seeds"), F.countDistinct("seed").alias("kinds"))
    sought = seeds.join(whole, "item_id").select("seed", "item_id", "seeds", "kinds", F.col("place").alias("item_place"))
    # Where the item would start in the document; the hits of one copy agree but for inserted and removed words.
    hits = places.join(sought, "seed").withColumn("start", F.col("place") - F.col("item_place"))
    # Two sets of bands, half a band apart, so that the hits of one copy share a band of one set at least.
    halves = F.floor(2 * F.col("start") / (F.col("seeds") + size))
    band = F.explode(F.array(halves, halves + 1))  # a band is two halves, named by the later one
    hits = hits.select("*", band.alias("band"))
    spots = hits.groupBy("doc_id", "item_id", "band").agg(F.min("start").alias("low"), F.max("start").alias("high"), F.countDistinct("seed").alias("found"), F.first("kinds").alias("kinds"))
    spots = stored(spots.where("found >= least(2, kinds)").select("doc_id", "item_id", "low", "high").distinct(), "spots")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts, tests = split_words(batch.column("text")), split_words(batch.column("item_text"))
            text_hashes, test_hashes, out = texts.hashes(), tests.hashes(), []
            for k, (low, high) in enumerate(zip(batch.column("low").to_pylist(), batch.column("high").to_pylist(), strict=True)):
                item = test_hashes[tests.rows[k] : tests.rows[k + 1]]
                start = texts.rows[k]
                low = start + max(0, low - len(item) // 4)
                passage = text_hashes[low : min(texts.rows[k + 1], start + high + len(item) + len(item) // 4 + 1)]
                if np.isin(item, passage).sum() < least * len(item):
                    continue  # even if all words in common matched, the score would be too low
                value, end = align(passage, item)
                if value >= least * MATCH * len(item):
                    length = align(passage[:end][::-1], item[::-1])[1]
                    first, last = low + end - length, low + end
                    out.append((k, value / (MATCH * len(item)), int(first - start), int(last - start), texts.text(first, last)))
            if out:
                row, *columns = zip(*out, strict=True)
                kept = batch.take(pa.array(row))
                kinds = (pa.float64(), pa.int32(), pa.int32(), pa.string())
                yield pa.RecordBatch.from_arrays([kept.column("doc_id"), kept.column("item_id"), *map(pa.array, columns, kinds)], ["doc_id", "item_id", "score", "first_word", "last_word", "passage"])

    tests = items.select("item_id", F.col("text").alias("item_text")).dropDuplicates(["item_id"])
    pairs = docs.select("doc_id", "text").join(spots, "doc_id").join(tests, "item_id").select("doc_id", "item_id", "low", "high", "text", "item_text")
    found = pairs.mapInArrow(score, "doc_id long, item_id long, score double, first_word int, last_word int, passage string")
    best = F.max(F.struct("score", (-F.col("first_word")).alias("earliest"), "first_word", "last_word", "passage")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.score", "best.first_word", "best.last_word", "best.passage")
