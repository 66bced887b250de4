"""Helpers that compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import importlib
import json
import math
import os

import duckdb

PLAN_MODULES = ("ratings", "text", "search", "exports", "reports", "models", "streams", "service")
JSON_COLUMNS = {"event", "fields", "doc", "action_line", "doc_line"}
TABLES = (
    "article_messages", "relay_messages", "headline_requests", "claim_responses",
    "index_exports", "bulk_files", "article_labels", "lemma_forms", "recorded_replies",
)


def plan(name: str):
    for mod in PLAN_MODULES:
        m = importlib.import_module(f"claimflow.plans.{mod}")
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def sql_text(name: str) -> str:
    here = os.path.dirname(importlib.import_module("claimflow.plans").__file__)
    with open(os.path.join(here, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def norm(v, col: str | None = None):
    if v is None:
        return None
    if col in JSON_COLUMNS and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True, ensure_ascii=False)
        except ValueError:
            return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(cols: list[str], rows) -> list[tuple]:
    out = [tuple(norm(r[i], c) for i, c in enumerate(cols)) for r in rows]
    return sorted(out, key=repr)


def compare(spark, data_dir: str, name: str) -> tuple[list, list]:
    df = plan(name)(spark, data_dir)
    cols, drows = duck(data_dir, sql_text(name))
    srows = df.select(*cols).collect()
    return rows_of(cols, srows), rows_of(cols, drows)
