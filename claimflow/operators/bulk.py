"""Bulk NDJSON files: pairing lines, importing by key and writing files.

A bulk file alternates an action line ``{"index": {"_index", "_id"}}`` and a
document line.  Lines end at '\\n' (a preceding '\\r' is dropped) and empty
lines are skipped.  Each file is one row, so pairs never straddle tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.json import get_field, is_json_object, parse_json

# Records per written file, so each file stays small enough to read whole.
DEFAULT_RECORDS_PER_FILE = 50_000


def pair_lines(files: DataFrame, content: str = "content", keep: tuple[str, ...] = ("file_id", "path")) -> DataFrame:
    """One row per (action, document) pair; an odd last line pairs with null.

    ``line`` is the 1-based line number of the action in its file.
    """
    numbered = F.transform(
        F.split(F.col(content), "\n"),
        lambda l, i: F.struct((i + 1).alias("line"), F.regexp_replace(l, "\r$", "").alias("text")),
    )
    staged = files.select(*keep, F.filter(numbered, lambda x: x["text"] != "").alias("_lines"))
    lines = F.col("_lines")
    pairs = F.filter(
        F.transform(
            lines,
            lambda x, i: F.when(
                i % 2 == 0,
                F.struct(
                    (i / 2).cast("int").alias("pair"),
                    x["line"].alias("line"),
                    x["text"].alias("action"),
                    F.get(lines, i + 1)["text"].alias("doc"),
                ),
            ),
        ),
        lambda p: p.isNotNull(),
    )
    return staged.select(*keep, F.inline(pairs))


def check_pairs(pairs: DataFrame) -> DataFrame:
    """Add ``_index``, ``_id`` and ``valid`` to each pair."""
    staged = pairs.withColumn("_av", parse_json(F.col("action"))).withColumn("_dv", parse_json(F.col("doc")))
    index_obj = get_field(F.col("_av"), "index")
    action_ok = is_json_object(F.col("action"), F.col("_av")) & F.coalesce(
        F.schema_of_variant(index_obj).startswith("OBJECT"), F.lit(False)
    )
    doc_ok = F.col("doc").isNotNull() & is_json_object(F.col("doc"), F.col("_dv"))
    return staged.select(
        *[c for c in pairs.columns],
        F.when(action_ok, get_field(F.col("_av"), "index", "_index", dtype="string")).alias("_index"),
        F.when(action_ok, get_field(F.col("_av"), "index", "_id", dtype="string")).alias("_id"),
        (action_ok & doc_ok).alias("valid"),
    )


def import_pairs(checked: DataFrame) -> DataFrame:
    """Valid pairs as documents; a repeated (_index, _id) keeps the last one.

    Order is (path, pair).  Pairs lacking ``_index`` or ``_id`` are kept as
    their own rows.  The per-key ``max_by`` aggregates partially per task.
    """
    valid = checked.where("valid")
    keyed = valid.where(F.col("_index").isNotNull() & F.col("_id").isNotNull())
    latest = keyed.groupBy("_index", "_id").agg(F.max_by("doc", F.struct("path", "pair")).alias("doc"))
    loose = valid.where(F.col("_index").isNull() | F.col("_id").isNull()).select("_index", "_id", "doc")
    return latest.unionByName(loose)


def rejected_pairs(checked: DataFrame) -> DataFrame:
    """Invalid or unpaired lines with their file and line number."""
    return checked.where(~F.col("valid")).select(
        "file_id", "path", "line", "pair", "action", "doc",
        F.when(F.col("doc").isNull(), F.lit("unpaired")).otherwise(F.lit("malformed")).alias("reason"),
    )


def write_bulk(lines: DataFrame, path: str, records_per_file: int = DEFAULT_RECORDS_PER_FILE) -> None:
    """Write ``action_line`` + ``doc_line`` pairs as NDJSON text files.

    Both lines of a pair go out as one text record, so an action is always
    directly followed by its document, whatever the partitioning.
    """
    (
        lines.select(F.concat_ws("\n", "action_line", "doc_line").alias("value"))
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", records_per_file)
        .text(path)
    )


def read_bulk_files(spark, path: str) -> DataFrame:
    """Read written bulk files whole: one row per file with ``path`` and ``content``."""
    from claimflow.sources.files import read_bulk

    return read_bulk(spark, path)
