"""Reading the text tables, writing intermediate ones, and splitting off held-out rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.config import new_run_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    What reads it starts from files that every executor sees, so a lost
    executor costs no earlier step.
    """
    spark = table.sparkSession
    path = f"{new_run_dir(spark, 'llm')}/{name}"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def fold(doc_id: str | Column, folds: int) -> Column:
    """A number below ``folds`` that depends on the document's id alone."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary") if isinstance(doc_id, str) else doc_id) % folds


def learnable(labels: DataFrame, label: str, folds: int, held_out: int) -> DataFrame:
    """``doc_id, label`` of every label outside the fold ``held_out``. Null ids and labels are left out."""
    found = labels.select("doc_id", F.col(label).alias("label"))
    return found.where(F.col("label").isNotNull() & (fold("doc_id", folds) != held_out))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, limit: int) -> DataFrame:
    """Whole texts of at most ``limit`` labelled documents outside the fold ``held_out``.

    Which ones depends on a hash of their ids. ``limit`` bounds what is sent to
    every task. Columns: ``text, label``. Null ids, texts and labels are left out.
    """
    chosen = learnable(labels, label, folds, held_out).orderBy(F.xxhash64("doc_id"), "label").limit(limit)
    texts = docs.select("doc_id", "text").where("text is not null")
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")


def with_results(docs: DataFrame, function: Callable, held_out: Column, results: str, carry: Sequence[str]) -> DataFrame:
    """``doc_id``, ``held_out``, what ``function`` adds from ``text``, and the columns ``carry``, in one pass."""
    rows = docs.select("doc_id", held_out.alias("held_out"), "text", *(F.col(c).alias(f"kept_{c}") for c in carry))
    kept = "".join(f", `kept_{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)
    found = rows.mapInArrow(function, f"doc_id long, held_out boolean, {results}{kept}")
    return found.withColumnsRenamed({f"kept_{c}": c for c in carry})


def carried(batch: pa.RecordBatch, carry: Sequence[str], **results: pa.Array) -> pa.RecordBatch:
    """The rows that ``with_results`` expects."""
    columns = {k: batch.column(k) for k in ("doc_id", "held_out")} | results | {f"kept_{c}": batch.column(f"kept_{c}") for c in carry}
    return pa.RecordBatch.from_pydict(columns)
