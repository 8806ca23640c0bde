"""Readers for the case-workflow tables.

``warehouse(spark, root)`` gives lazy access to every table below one folder
(``<root>/<table>.parquet``, a file or a folder of files). Each read applies the
declared schema and selects only what a report asks for, so Catalyst prunes
columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewise.session import path_join
from casewise.sources.schemas import SCHEMAS


class Warehouse:
    """Lazy, cached-by-name handles to the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            reader = self.spark.read
            if name in SCHEMAS:
                reader = reader.schema(SCHEMAS[name])
            self._frames[name] = reader.parquet(path_join(self.root, f"{name}.parquet"))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def derived(self, name: str, build) -> DataFrame:
        """A table derived from the others: the stored copy when one was
        handed in under ``name`` (see :meth:`with_tables`), else ``build()``."""
        return self._frames[name] if name in self._frames else build()

    def with_tables(self, **frames: DataFrame) -> "Warehouse":
        """A copy where some tables are replaced by the given DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        return Warehouse(self.spark, self.root, merged)


def warehouse(spark: SparkSession, source) -> Warehouse:
    """Accept a root folder or an existing :class:`Warehouse`."""
    if isinstance(source, Warehouse):
        return source
    return Warehouse(spark, str(source))
