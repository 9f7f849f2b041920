"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter
from decimal import Decimal

import duckdb

TOPICS = ("event_messages", "config_messages", "alert_messages")


def normalize(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return Decimal(value).normalize()
    if isinstance(value, int):
        return value
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(sorted((k, normalize(v)) for k, v in value.asDict().items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TOPICS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


# Columns holding JSON text whose formatting is free: compared as parsed JSON.
JSON_TEXT_COLUMNS = {"data"}


def _canonical(obj):
    if isinstance(obj, dict):
        return tuple(sorted((k, _canonical(v)) for k, v in obj.items()))
    if isinstance(obj, list):
        return tuple(_canonical(v) for v in obj)
    if isinstance(obj, Decimal):
        return obj.normalize()
    return obj


def _cell(name: str, value):
    if name in JSON_TEXT_COLUMNS and isinstance(value, str):
        return _canonical(json.loads(value, parse_float=Decimal, parse_int=Decimal))
    return normalize(value)


def as_multiset(names: list[str], rows, order: list[str]) -> Counter:
    idx = [names.index(c) for c in order]
    return Counter(tuple(_cell(order[k], r[i]) for k, i in enumerate(idx)) for r in rows)


def spark_multiset(df, order: list[str]) -> Counter:
    rows = df.select(*order).collect()
    return Counter(tuple(_cell(order[k], v) for k, v in enumerate(r)) for r in rows)
