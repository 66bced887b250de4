"""Search-index exports: validation, hits, typed records and bulk lines.

An export is one JSON document whose ``response.hits.hits`` list holds the
hits; each hit carries ``_index``, ``_id``, ``_version`` and a ``fields``
object mapping field names (``.keyword`` twins are separate keys) to value
lists.  A field's value is its list's first element or a scalar as is; a
missing field, JSON null or an empty list takes the field's default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions import json as js

RATING_INDEX = "rating-index"
TOPIC_INDEX = "topic-index"
NO_TITLE, NO_CONTENT, UNKNOWN = "No Title", "No Content", "Unknown"


def parse_exports(exports: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each export with ``parsed``, ``valid``, ``n_hits``, ``took`` and its ``hits``, each as JSON text.

    Only the list is cut into hits here, so an export may be larger than the
    parser of single hits allows.
    """
    document = js.read_document(F.col("body"), "response struct<took:bigint,hits:struct<hits:array<string>>>")
    staged = exports.select("export_id", "index_name", *keep, js.is_document(F.col("body")).alias("parsed"), document["response"].alias("_r"))
    hits = F.col("_r.hits.hits")
    valid = F.col("parsed") & hits.isNotNull()
    return staged.select(
        "export_id",
        "index_name",
        *keep,
        "parsed",
        valid.alias("valid"),
        F.when(valid, F.size(hits)).cast("int").alias("n_hits"),
        F.when(F.col("parsed"), F.col("_r.took")).alias("took"),
        hits.alias("hits"),
    )


def flatten_hits(
    parsed: DataFrame, index_default: str = "unknown_index", id_default: str = "unknown_id", keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per hit of each valid export, with the raw ``fields`` variant."""
    cut = parsed.where("valid").select("export_id", "index_name", *keep, F.posexplode("hits").alias("pos", "hit"))
    rows = cut.withColumn("hit", F.try_parse_json("hit"))
    fields = js.get_field(F.col("hit"), "fields")
    raw_index = js.get_field(F.col("hit"), "_index", dtype="string")
    raw_id = js.get_field(F.col("hit"), "_id", dtype="string")
    return rows.select(
        "export_id",
        "index_name",
        *keep,
        F.col("pos").cast("int").alias("pos"),
        raw_index.alias("raw_index"),
        raw_id.alias("raw_id"),
        F.coalesce(raw_index, F.lit(index_default)).alias("_index"),
        F.coalesce(raw_id, F.lit(id_default)).alias("_id"),
        js.get_field(F.col("hit"), "_version", dtype="bigint").alias("version"),
        fields.alias("fields_v"),
    )


def fields_json(fields_v: Column) -> Column:
    """The ``fields`` object as JSON text, '{}' when missing."""
    return F.coalesce(F.to_json(fields_v), F.lit("{}"))


def field_text(fields_v: Column, name: str, default: str | None) -> Column:
    value = js.first_or_scalar(js.get_field(fields_v, name), "string")
    return F.coalesce(value, F.lit(default)) if default is not None else value


def topic_vector(fields_v: Column, name: str = "topicDistribution") -> Column:
    """The whole list of numbers; a scalar x gives [x]; missing/null/[] gives [0.0]."""
    values = js.number_list(js.get_field(fields_v, name))
    return F.when(F.size(values) > 0, values).otherwise(F.array(F.lit(0.0)))


def first_weight(fields_v: Column, name: str = "topicDistribution") -> Column:
    """The list's first number, a scalar as is, 0.0 when missing/null/[]."""
    return F.coalesce(js.first_or_scalar(js.get_field(fields_v, name), "double"), F.lit(0.0))


def rating_records(hits: DataFrame) -> DataFrame:
    """Rating-index hits as title, content and fake_news_rating records."""
    f = F.col("fields_v")
    return hits.select(
        "export_id", "pos", "_index", "_id", "raw_index", "raw_id",
        field_text(f, "title", NO_TITLE).alias("title"),
        field_text(f, "content", NO_CONTENT).alias("content"),
        field_text(f, "fake_news_rating", UNKNOWN).alias("fake_news_rating"),
    )


def topic_records(hits: DataFrame) -> DataFrame:
    """Topic-index hits as title, content, bigrams and topic mixture records."""
    f = F.col("fields_v")
    return hits.select(
        "export_id", "pos", "_index", "_id", "raw_index", "raw_id",
        field_text(f, "title", NO_TITLE).alias("title"),
        field_text(f, "content", NO_CONTENT).alias("content"),
        field_text(f, "bigrams", "").alias("bigrams"),
        topic_vector(f).alias("topicDistribution"),
        first_weight(f).alias("topic0"),
        field_text(f, "fake_news_rating", None).alias("fake_news_rating"),
    )


def latest_documents(hits: DataFrame) -> DataFrame:
    """The rating index as its exports last showed it: ``title`` (the ``_id``), ``content`` and ``rating``.

    ``hits`` carry ``exported_at``; those without an ``_id`` have no title and are left out.
    """
    f = F.col("fields_v")
    doc = F.struct(field_text(f, "content", None).alias("content"), field_text(f, "fake_news_rating", None).alias("rating"))
    last = F.max_by(doc, F.struct("exported_at", "export_id", "pos")).alias("doc")
    return hits.where("raw_id is not null").groupBy(F.col("raw_id").alias("title")).agg(last).select("title", "doc.*")


def compare_with_table(documents: DataFrame, table: DataFrame) -> DataFrame:
    """Each title of the index or the rating table, with what a repair of the index must do.

    ``status`` is 'missing' (only in the table), 'extra' (only in the index),
    'stale' (text or rating differ) or 'current'. ``content`` is the table's.
    """
    index = documents.select("title", F.col("content").alias("index_content"), F.col("rating").alias("index_rating"), F.lit(True).alias("indexed"))
    kept = table.select("title", "content", F.col("fake_news_rating").alias("table_rating"), F.lit(True).alias("kept"))
    same = F.col("index_content").eqNullSafe(F.col("content")) & F.col("index_rating").eqNullSafe(F.col("table_rating"))
    status = F.when(F.col("indexed").isNull(), "missing").when(F.col("kept").isNull(), "extra").when(same, "current").otherwise("stale")
    return index.join(kept, "title", "full").select("title", status.alias("status"), "index_rating", "table_rating", "content")


def action_line(index: Column, doc_id: Column) -> Column:
    """The bulk action ``{"index": {"_index": ..., "_id": ...}}``."""
    return F.to_json(F.struct(F.struct(index.alias("_index"), doc_id.alias("_id")).alias("index")))


def doc_line(*cols: Column, keep_nulls: bool = False) -> Column:
    """A document line: the given columns as one JSON object."""
    options = {"ignoreNullFields": "false"} if keep_nulls else {}
    return F.to_json(F.struct(*cols), options)
