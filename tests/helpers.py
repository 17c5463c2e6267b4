"""Comparison helpers: results as multisets, doubles within a tolerance."""

from __future__ import annotations

import datetime
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "grade_sheet_online",
    "grade_sheet_onsite",
    "activity_catalog",
    "session_registry",
    "feedback_dictionary",
    "student_registry",
    "attendance_log",
    "feedback_decisions",
)


def _norm(value):
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        rounded = float(f"{round(value, 9):.9g}")
        return 0.0 if rounded == 0 else rounded
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def normalize(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{base_dir}/{table}.parquet')")
    return con.sql(sql).fetchall()


def assert_same_rows(spark_rows, other_rows, label: str = "") -> None:
    left = normalize(spark_rows)
    right = normalize(other_rows)
    if left != right:
        only_left = list((left - right).items())[:5]
        only_right = list((right - left).items())[:5]
        raise AssertionError(
            f"{label}: {sum(left.values())} vs {sum(right.values())} rows; "
            f"only in Spark {only_left}; only in SQL {only_right}"
        )
