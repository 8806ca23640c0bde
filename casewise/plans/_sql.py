"""Helpers that write rule values into the reference SQL of the reports.

The reference SQL states what a report returns in plain SQL over the same
tables; tests run it on DuckDB and compare it with the Spark plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def sql_list(values: Iterable[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def sql_owner_case(column: str, owners: Mapping[str, Iterable[str]], extra: Iterable[tuple[str, str]] = ()) -> str:
    parts = [f"WHEN {column} IN ({sql_list(codes)}) THEN '{label}'" for label, codes in owners.items()]
    parts += [f"WHEN {cond} THEN '{label}'" for cond, label in extra]
    return "CASE " + " ".join(parts) + " END"


def sql_fy(column: str) -> str:
    """April-March fiscal year label 'FY23-24' in DuckDB SQL."""
    y = f"(year({column}) - CASE WHEN month({column}) <= 3 THEN 1 ELSE 0 END)"
    return (f"CASE WHEN {column} IS NOT NULL THEN 'FY' || lpad(CAST({y} % 100 AS VARCHAR), 2, '0') || '-' || "
            f"lpad(CAST(({y} + 1) % 100 AS VARCHAR), 2, '0') END")


def sql_hours(start: str, end: str) -> str:
    """Hour boundaries crossed from ``start`` to ``end``."""
    return f"date_diff('hour', {start}, {end})"


def ts(value: str) -> str:
    return f"TIMESTAMP '{value}'"
