"""Documents whose shingle sets are alike, by an exact grouped prefix join.

Two sets whose overlap must be large share an element among the first few of
each, whatever the order of elements. With rare shingles first, these few are
seldom found elsewhere. Documents of the same size and the same first shingles
form one group, which stands for them all in the join. Each shared shingle also
bounds the overlap by what follows it, so most groups are dropped before the
texts are read again.

A crowd of near copies would still give all pairs of its members. So each
document is first compared with one other for each shared shingle. Only pairs
that these links leave in separate components are compared afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.components import components
from claimflow.llm.tables import stored
from claimflow.llm.words import pieces, shingle_sets

_SLOT_BITS = 18


def shingle_frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """How many documents have a shingle, by the leading bits of its hash; only the order of shingles uses it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _SLOT_BITS, np.int64)
        for batch in pieces(batches):
            sets = shingle_sets(batch.column("text"), words)
            if sets:
                total += np.bincount((np.concatenate(sets) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])

    parts = docs.select("text").mapInArrow(count, "counts binary").rdd.map(lambda row: np.frombuffer(row.counts, np.int64))
    return parts.treeReduce(np.add, depth=3)


def lists_of(arrays: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)]).astype(np.int32), np.concatenate(arrays))


def prefix_length(size: int, percent: int) -> int:
    """How many of a set's first elements must be looked at: one more than may be missing from the other."""
    return size - -(-percent * size // 100) + 1


def signature(own: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each of 2,048 bits.

    Signatures of two sets differ in no more bits than the sets in shingles.
    """
    odd = np.bincount((own & np.uint64(2047)).astype(np.int64), minlength=2048) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def first_shingles(own: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles of a set, as many as the join must look at."""
    order = np.lexsort((own, counts[(own >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)]))
    return own[order[: prefix_length(len(own), percent)]].view(np.int64) if len(own) else own.view(np.int64)


def prefixes(docs: DataFrame, counts: Broadcast, words: int, percent: int) -> DataFrame:
    """Size, digest, signature and first shingles of each document, the rarest first."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sizes, digests, keys, firsts, signs = [], [], [], [], []
            for own in shingle_sets(batch.column("text"), words):
                first = first_shingles(own, counts.value, percent)
                sizes.append(len(own))
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                keys.append(hashlib.blake2b(first.tobytes() + len(own).to_bytes(8, "little"), digest_size=16).digest())
                firsts.append(first)
                signs.append(signature(own))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int32()), pa.array(digests, pa.binary()), pa.array(keys, pa.binary()), lists_of(firsts), lists_of(signs)], ["doc_id", "size", "digest", "prefix_key", "prefix", "signature"])

    return docs.select("doc_id", "text").mapInArrow(take, "doc_id long, size int, digest binary, prefix_key binary, prefix array<long>, signature array<long>")


def _may_link(size: str, left: str, other_size: str, other_left: str, percent: int) -> Column:
    """Whether sets can link that share an element from which ``left`` elements of each remain, itself included."""
    needed = F.ceil((F.col(size) + F.col(other_size)) * percent / F.lit(100.0 + percent) - 1e-9)
    return (F.col(left) >= needed) & (F.col(other_left) >= needed)


def verified(pairs: DataFrame, docs: DataFrame, known: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of document ids whose shingle sets overlap enough.

    Signatures rule out most pairs, so few texts are read again.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists_of([x.view(np.int64) for x in shingle_sets(batch.column("text"), words)])], ["doc_id", "shingles"])

    signs = known.select("doc_id", "size", "signature").dropDuplicates(["doc_id"])
    a, b = (signs.toDF(k, f"{k}_size", f"{k}_signature") for k in "ab")
    total = F.col("a_size") + F.col("b_size")
    apart = F.aggregate(F.zip_with("a_signature", "b_signature", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    near = stored(pairs.join(a, "a").join(b, "b").where((total - apart) * (100 + percent) >= 2 * percent * total).select("a", "b"), "near")
    wanted = stored(near.select(F.col("a").alias("doc_id")).union(near.select("b")).distinct(), "wanted")
    texts = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = stored(texts.mapInArrow(fetch, "doc_id long, shingles array<long>"), "sets")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return near.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b").where(shared * (100 + percent) >= (F.size("a_set") + F.size("b_set")) * percent).select("a", "b")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Component of each document under the links "Jaccard similarity of ``percent`` % or more".

    Returns ``doc_id, n_shingles, component_id`` for each row: the size of its
    set of distinct ``words``-word shingles and the smallest id that links lead
    to. Documents without words link with nothing. A row without an id keeps
    its size, has no component and links with nothing. Repeated rows are copies of
    each other; an id is taken to name one text. Other columns are not read.
    """
    counts = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs, words))
    known = stored(prefixes(docs, counts, words, percent), "prefixes")
    usable = known.where("doc_id is not null and size > 0")
    # Equal sets are one member, and members with equal first shingles are one group.
    members = stored(usable.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.min("prefix_key").alias("prefix_key"), F.min("size").alias("size")), "members")
    heads = stored(members.groupBy("prefix_key").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")), "heads")
    members = members.join(heads, "prefix_key").select("digest", "doc_id", "head", "n")
    # Few documents stand for none, so leaving them out moves less than joining those that do.
    idle = stored(known.select("doc_id").join(heads.select(F.col("head").alias("doc_id")), "doc_id", "left_anti"), "idle")
    groups = known.where("doc_id is not null and size > 0").join(idle, "doc_id", "left_anti")
    posts = groups.select(F.col("doc_id").alias("head"), "size", F.posexplode("prefix").alias("place", "shingle"))
    posts = posts.select("shingle", "head", "size", (F.col("size") - F.col("place")).alias("left"))

    # The hub of a shingle is the group with the fewest shingles before it: the most central one.
    rank = F.struct(F.col("size") - F.col("left"), F.xxhash64("head"), F.col("head").alias("head"))
    reach = (100 + percent) * F.col("left") - percent * F.col("size")  # a partner is at most this large, in percent
    same = Window.partitionBy("shingle")
    posts = posts.withColumns({
        "groups": F.count("*").over(same), "hub": F.min(rank).over(same)["head"],
        "sizes": F.sum("size").over(same), "least": F.min("size").over(same), "reaches": F.sum(reach).over(same), "most": F.max(reach).over(same),
    }).where("groups > 1")
    two = F.col("groups") == 2  # then the sums tell exactly what the other group is
    partner = F.when(two, F.col("sizes") - F.col("size")).otherwise(F.col("least"))
    its_reach = F.when(two, F.col("reaches") - reach).otherwise(F.col("most"))
    posts = posts.where((reach >= percent * partner) & (its_reach >= percent * F.col("size")))
    posts = stored(posts.select("shingle", "head", "size", "left", "hub", "groups"), "posts")

    # First each member against the head of its group and of its shingles' hubs.
    to_hub = posts.where("head != hub").select("head", "hub").distinct()
    tried = members.where("n > 1").select(F.col("head").alias("a"), F.col("doc_id").alias("b")).union(members.join(to_hub, "head").select("hub", "doc_id"))
    tried = stored(tried.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "pairs")
    links = stored(verified(tried, docs, known, words, percent), "links")
    first = components(links)

    # Then what these links left apart. Where a shingle has more groups than the two just compared, groups of
    # one size, place and component are compared as one first, so a crowd costs little.
    placed = members.select("head", "n", "doc_id").join(first.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    spots = stored(posts.where("groups > 2").select("shingle", "size", "left", "head").join(placed, "head").drop("head", "n"), "spots")
    key = ["shingle", "size", "left", "component"]
    bunches = spots.select(*key).distinct()
    mixed = bunches.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle")
    bunches = bunches.join(mixed, "shingle")
    second = bunches.toDF("shingle", "size2", "left2", "component2")
    apart = bunches.join(second, "shingle").where((F.col("component") < F.col("component2")) & _may_link("size", "left", "size2", "left2", percent))
    a, b = spots.select(*key, F.col("doc_id").alias("a")), spots.select(*key, F.col("doc_id").alias("b")).toDF("shingle", "size2", "left2", "component2", "b")
    rest = apart.join(a, key).join(b, ["shingle", "size2", "left2", "component2"]).select("a", "b")
    inner = placed.where("n > 1").select("head", "component", F.col("doc_id").alias("a"))  # members of one group that its head didn't link
    inner = inner.join(inner.toDF("head", "component2", "b"), "head").where("component < component2").select("a", "b")
    # Of two groups that share a shingle, only the hub's head was compared with the other's members.
    others = placed.where("n > 1").select(F.col("head").alias("hub"), F.col("component").alias("component2"), F.col("doc_id").alias("b"))
    facing = posts.where("groups = 2 and head != hub").select("head", "hub").distinct().join(others, "hub")
    facing = facing.join(placed.select("head", "component", F.col("doc_id").alias("a")), "head").where("component != component2").select("a", "b")
    rest = rest.union(inner).union(facing).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    more = verified(rest.join(tried, ["a", "b"], "left_anti"), docs, known, words, percent)
    final = components(links.union(more))

    classes = members.select("digest", F.col("doc_id").alias("id")).join(final, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    rows = known.select("doc_id", F.col("size").cast("long").alias("n_shingles"), F.when(F.col("doc_id").isNotNull() & (F.col("size") > 0), F.col("digest")).alias("digest"))
    return rows.join(classes, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
