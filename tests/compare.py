"""Compare a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter
from decimal import Decimal

import duckdb

FEED_NAMES = ["product_feed", "cart_feed", "user_feed", "user_manifests", "ingestion_log"]

# Columns holding JSON documents; they are compared as parsed values.
JSON_COLUMNS = {"raw_json"}


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _canon_json(value):
    if isinstance(value, dict):
        return tuple(sorted((k, _canon_json(v)) for k, v in value.items() if v is not None))
    if isinstance(value, list):
        return tuple(_canon_json(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    return value


def _norm(value, column: str, json_columns: set[str]):
    if value is None:
        return None
    if column in json_columns and isinstance(value, str):
        try:
            return ("json", _canon_json(json.loads(value)))
        except ValueError:
            return value
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, int):
        return Decimal(value).normalize()
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc)
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True), column, json_columns)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, k, json_columns)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, column, json_columns) for v in value)
    return value


def normalise(rows, columns, json_columns=None):
    json_columns = JSON_COLUMNS | set(json_columns or ())
    return Counter(tuple(_norm(v, c, json_columns) for v, c in zip(row, columns)) for row in rows)


def compare(spark_df, con, sql: str, json_columns=None, limit_report: int = 5) -> list[str]:
    """Return a list of differences (empty when the results agree)."""
    columns = spark_df.columns
    spark_rows = [tuple(r) for r in spark_df.collect()]
    rel = con.sql(sql)
    duck_columns = rel.columns
    problems = []
    if [c.lower() for c in duck_columns] != [c.lower() for c in columns]:
        problems.append(f"columns differ: spark {columns} duckdb {duck_columns}")
        return problems
    duck_rows = rel.fetchall()
    left = normalise(spark_rows, columns, json_columns)
    right = normalise(duck_rows, columns, json_columns)
    if left != right:
        only_spark = list((left - right).elements())
        only_duck = list((right - left).elements())
        problems.append(
            f"rows differ: spark {len(spark_rows)} duckdb {len(duck_rows)}; "
            f"{len(only_spark)} only in spark e.g. {only_spark[:limit_report]}; "
            f"{len(only_duck)} only in duckdb e.g. {only_duck[:limit_report]}")
    return problems
