"""Helpers comparing a Spark result with a DuckDB statement as multisets."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["enriched_topic", "raw_topic", "consumer_offsets", "archived_posts", "stored_posts",
          "feed_pages"]


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float) and value.is_integer():
        return int(value)
    return value


# Columns holding JSON text, compared by parsed value rather than by text.
JSON_COLUMNS = {"item", "raw_data"}


def _json_value(text):
    return None if text is None else json.dumps(json.loads(text), sort_keys=True)


def _row(names, values):
    return tuple(_json_value(v) if n in JSON_COLUMNS else _norm(v) for n, v in zip(names, values))


def spark_rows(df: DataFrame) -> Counter:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd HH:mm:ss").alias(f.name))
        else:
            cols.append(F.col(f.name))
    names = df.columns
    return Counter(_row(names, row) for row in df.select(*cols).collect())


def duckdb_rows(base_dir: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.isdir(path):
            path += "/*.parquet"
        if os.path.exists(path) or "*" in path:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    return Counter(_row(names, row) for row in result.fetchall())


def assert_same(df: DataFrame, base_dir: str, sql: str) -> None:
    got, want = spark_rows(df), duckdb_rows(base_dir, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
