"""Conversations from messages that quote each other.

Messages often carry no reference to what they answer, only quoted text. The
quoted passages are hashed in a normal form and joined to the messages that
wrote them before, which gives each reply its parent.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.tables import stored
from claimflow.llm.words import pieces

#: Quote marks before a line, a line that may introduce a quote that follows, and one that says so itself.
QUOTE_MARKS = re.compile(r"((?:\s{0,3}>)*)\s?", re.ASCII)
INTRODUCTION = re.compile(r"\s*(On|Am|Le|El)\b.*:\s*$")
WROTE = re.compile(r"\s*(On|Am|Le|El)\b.*\b(wrote|schrieb|écrit|escribió)\b.*:\s*$")
_SPANS = 200  # of message ids, so that a passage that many messages repeat is spread over tasks
_MARKS = "array<struct<level: int, length: int, depth: int, key: long>>"


def normal_form(text: str) -> str:
    """Lower case, with one space for all that is no letter or digit, since mail programs wrap and indent quotes."""
    return re.sub(r"[\W_]+", " ", text.lower()).strip()


def _digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=8).digest()


def read_message(text: str | None) -> tuple[str, list[tuple[int, int, int, int]]]:
    """What a message adds itself, and a key for each passage at each quote level.

    Passages are a level's whole text, its paragraphs and its lines. Lines that
    introduce a quote belong to none. Each passage has a key alone (depth 0)
    and one together with the whole text of the next 1, 2, ... levels below,
    which a reply carries one level deeper. Keys are ``level, length, depth, key``.
    """
    own, levels, previous, lines, deeper = [], {}, None, [], 0
    for line in reversed(re.split("\r\n?|\n", text or "")):
        marks = QUOTE_MARKS.match(line)
        level, line = marks[1].count(">"), line[marks.end() :]
        lines.append((level, line, deeper > level))
        deeper = level if line.strip() else deeper
    for level, line, quoting in reversed(lines):
        if (INTRODUCTION if quoting else WROTE).match(line):
            previous = None
            continue
        if level == 0:
            own.append(line)
        plain = normal_form(line)
        if plain and level != previous:
            levels.setdefault(level, []).append([])
        if plain:
            levels[level][-1].append(plain)
        previous = level if plain else None
    order, keys = sorted(levels), []
    whole = {level: " ".join(" ".join(lines) for lines in levels[level]) for level in order}
    for k, level in enumerate(order):
        passages = {whole[level], *(" ".join(lines) for lines in levels[level]), *(line for lines in levels[level] for line in lines)}
        hashed, below = [(len(p), _digest(p.encode("utf-8", "replace"))) for p in passages], b""
        for depth in range(len(order) - k):
            if depth:
                below = _digest(below + whole[order[k + depth]].encode("utf-8", "replace"))
            keys += [(level, length, depth, int.from_bytes(_digest(p + below), "little", signed=True)) for length, p in hashed]
    return "\n".join(own).strip(" \n\t"), keys


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("level", pa.int32()), ("length", pa.int32()), ("depth", pa.int32()), ("key", pa.int64())]))
    for batch in pieces(batches):
        texts, marks = zip(*map(read_message, batch.column("text").to_pylist()), strict=True)
        rows = [[dict(zip(("level", "length", "depth", "key"), m, strict=True)) for m in own] for own in marks]
        yield pa.RecordBatch.from_arrays([batch.column("message_id"), pa.array(texts, pa.string()), pa.array(rows, kind)], ["message_id", "text", "marks"])


def link_replies(messages: DataFrame) -> DataFrame:
    """Parent of each message: ``message_id, parent_id, text``, where ``text`` is free of quotes.

    The parent is an earlier message that wrote a passage which this one quotes:
    at the shallowest level where any is known, the longest such passage, with
    the most levels of quotes below it in common. Of messages that are still
    equal the latest before the reply counts. Null when a message quotes nothing
    known. Ids give the order of messages; rows without an id are left out, and
    of rows that repeat an id the one with the smallest text counts.
    """
    rows = messages.where("message_id is not null").groupBy("message_id").agg(F.min("text").alias("text"))
    read = stored(rows.mapInArrow(_read, f"message_id long, text string, marks {_MARKS}"), "messages")
    bounds = sorted({int(x) for x in read.approxQuantile("message_id", [k / _SPANS for k in range(1, _SPANS)], 0.1 / _SPANS)})
    span = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<long>"), lambda x: x <= F.col("message_id")))
    marks = read.select("message_id", span.alias("span"), F.explode("marks").alias("mark")).select("message_id", "span", "mark.*")

    # The latest writer before each quote: within its span of ids, or else in an earlier span.
    writer = F.max(F.when(F.col("level") == 0, F.col("message_id")))
    so_far = Window.partitionBy("key", "span").orderBy("message_id", F.col("level") == 0).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    quotes = marks.withColumn("near", writer.over(so_far)).where("level > 0")
    spans = marks.groupBy("key", "span").agg(writer.alias("last"))
    earlier = Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("key", "span", F.max("last").over(earlier).alias("far")).where("far is not null")
    found = quotes.join(spans, ["key", "span"], "left").withColumn("parent_id", F.coalesce("near", "far")).where("parent_id is not null")
    best = F.max(F.struct(-F.col("level"), "length", "depth", "parent_id"))["parent_id"]
    return read.select("message_id", "text").join(found.groupBy("message_id").agg(best.alias("parent_id")), "message_id", "left").select("message_id", "parent_id", "text")


def order_replies(links: DataFrame) -> DataFrame:
    """Conversation and turn of each message: ``conversation_id, turn, message_id, parent_id, text``.

    A conversation is all that answers one first message, directly or not; its
    turns count the steps from there, so a reply always follows what it answers.
    Each round doubles the steps that a message looks back, and messages that
    have reached the first one rest.
    """
    state = links.select("message_id", F.coalesce("parent_id", "message_id").alias("ahead"), F.when(F.col("parent_id").isNull(), 0).otherwise(1).alias("turn"), F.col("parent_id").isNull().alias("done"))
    state = stored(state, "replies")
    while not state.where("not done").isEmpty():
        ahead = state.toDF("ahead", "further", "steps", "there")
        moving = state.where("not done").join(ahead, "ahead").select("message_id", F.col("further").alias("ahead"), (F.col("turn") + F.col("steps")).alias("turn"), F.col("there").alias("done"))
        state = stored(state.where("done").union(moving), "replies")
    places = state.select("message_id", F.col("ahead").alias("conversation_id"), "turn")
    return links.join(places, "message_id").select("conversation_id", "turn", "message_id", "parent_id", "text")
