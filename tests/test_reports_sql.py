"""Every report that has reference SQL matches it on DuckDB.

Each plan module keeps, beside a report function ``name``, a constant
``NAME_SQL`` stating the same result in plain SQL. The Spark result and the
SQL result must have the same columns, types and rows (order ignored).
Run on the regular tables and on the small set with NULLs and repeats.
"""

import importlib
import inspect
import pkgutil

import pytest

import casewise.plans
from conftest import data_dir
from sql_compare import compare, duckdb_connection


def _reports_with_sql():
    out = []
    for info in pkgutil.iter_modules(casewise.plans.__path__):
        mod = importlib.import_module(f"casewise.plans.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") and hasattr(mod, name.upper() + "_SQL"):
                out.append((info.name, name))
    return sorted(out)


REPORTS = _reports_with_sql()
_CONNECTIONS = {}


def _con(folder):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duckdb_connection(folder)
    return _CONNECTIONS[folder]


def test_reports_found():
    assert len(REPORTS) >= 50


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", REPORTS)
def test_report_matches_sql(spark, tables, module, name):
    folder = data_dir(tables)
    mod = importlib.import_module(f"casewise.plans.{module}")
    df = getattr(mod, name)(spark, folder)
    problems = compare(df, _con(folder), getattr(mod, name.upper() + "_SQL"))
    assert not problems, problems
