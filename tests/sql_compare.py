"""Compare a report's Spark result with its reference SQL run on DuckDB.

Used by the tests: both sides are reduced to sorted lists of normalised rows
(decimals as text, doubles rounded, timestamps as ISO text), and the column
names and types must agree.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os

from pyspark.sql import DataFrame

TABLES = ["locations", "hospitals", "staff_users", "staff_assignments", "procedures", "status_groups", "patients",
          "cases", "case_lines", "case_audit", "followups", "card_registry", "code_names", "empanelment_applications",
          "hospital_specialities", "chronic_cases"]

_SPARK_TO_DUCK = {
    "string": "VARCHAR", "bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "date": "DATE",
    "timestamp_ntz": "TIMESTAMP", "timestamp": "TIMESTAMP", "boolean": "BOOLEAN", "smallint": "SMALLINT",
}


def duckdb_connection(root: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral() else format(v, "f").rstrip("0")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_types(df: DataFrame) -> list[tuple[str, str]]:
    out = []
    for f in df.schema.fields:
        s = f.dataType.simpleString()
        if s.startswith("decimal"):
            out.append((f.name, s.replace("decimal", "DECIMAL").replace(",", ",")))
        else:
            out.append((f.name, _SPARK_TO_DUCK.get(s, s.upper())))
    return out


def compare(df: DataFrame, con, sql: str) -> list[str]:
    """Differences between ``df`` and ``sql`` (empty when they agree)."""
    problems: list[str] = []
    rel = con.sql(sql)
    d_types = [(n, str(t)) for n, t in zip(rel.columns, rel.types)]
    s_types = spark_types(df)
    if [n for n, _ in s_types] != [n for n, _ in d_types]:
        problems.append(f"columns differ: spark={[n for n, _ in s_types]} sql={[n for n, _ in d_types]}")
        return problems
    for (n, a), (_, b) in zip(s_types, d_types):
        if a.replace(" ", "") != b.replace(" ", ""):
            problems.append(f"type of {n}: spark={a} sql={b}")
    s_rows = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)
    d_rows = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_sort_key)
    if len(s_rows) != len(d_rows):
        problems.append(f"row count: spark={len(s_rows)} sql={len(d_rows)}")
    if s_rows != d_rows:
        s_set, d_set = set(s_rows), set(d_rows)
        only_s = [r for r in s_rows if r not in d_set][:3]
        only_d = [r for r in d_rows if r not in s_set][:3]
        problems.append(f"rows differ; only spark: {only_s}; only sql: {only_d}")
    return problems
