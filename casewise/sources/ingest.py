"""Validated ingest of raw extracts into curated tables.

Raw extracts arrive as Parquet whose column types may drift from the
declared ones (amounts as text, times as strings). Each table is read as it
is, every declared column is cast to its declared type with ``try_cast``, and
each row is checked:

* ``missing:<col>`` — a column the table promises to fill is NULL (or absent);
* ``bad_type:<col>`` — a value was present but did not cast;
* ``duplicate_key`` — the table's key occurs on rows that differ (exact
  repeated rows are folded into one and are not an error);
* ``orphan_case`` — a line, log or follow-up row names a case that is not in
  the curated cases.

Rows with any reason go to ``<target>/quarantine/<table>`` with the reasons
joined by ``;`` and their raw values as text; the rest, cast, go to
``<target>/curated/<table>``. Both are versioned stores (``VersionedStore.read``). Every check is a column expression, a grouped
count on the key or an anti-join on case_id, so nothing is collected and the
work spreads over the cluster; exact repeats of keyed tables are folded with
``dropDuplicates`` before the key check. Keys and case ids are compared alone
first, so whole rows are shuffled only where they may be at fault.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.session import path_join, scratch_path, stored
from casewise.sources.schemas import PRIMARY_KEYS, REQUIRED, SCHEMAS
from casewise.sources.versions import VersionedStore

CASE_TABLES = ["cases", "patients", "case_lines", "case_audit", "followups"]
CHILDREN_OF_CASES = ("case_lines", "case_audit", "followups")
REASONS = "_reasons"
SMALL = 500_000  # ids that are sent to all tasks; more are joined by a shuffle


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(path_join(root, f"{table}.parquet"))


def typed_with_reasons(raw: DataFrame, table: str) -> DataFrame:
    """Declared columns cast to their types, the raw values as text
    (``_raw_<col>``) and an array of reasons per row."""
    schema = SCHEMAS[table]
    present = set(raw.columns)
    typed, raw_text, checks = [], [], []
    for field in schema.fields:
        name, dtype = field.name, field.dataType
        src = F.col(name) if name in present else F.lit(None)
        value = src if name in present and raw.schema[name].dataType == dtype else src.try_cast(dtype)
        typed.append(value.alias(name))
        raw_text.append(src.cast("string").alias(f"_raw_{name}"))
        checks.append(F.when(src.isNotNull() & value.isNull(), F.lit(f"bad_type:{name}")))
        if name in REQUIRED.get(table, []):
            checks.append(F.when(src.isNull(), F.lit(f"missing:{name}")))
    reasons = F.filter(F.array(*checks), lambda r: r.isNotNull())
    return raw.select(*typed, *raw_text, reasons.alias(REASONS))


def _few(ids: DataFrame, name: str) -> tuple[DataFrame, bool]:
    """The ids, stored, and whether they are few enough to send to every task."""
    ids = stored(ids, name)
    return ids, ids.count() <= SMALL


def _fold_and_flag(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    distinct = df.dropDuplicates([*columns])
    counts = distinct.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    flagged = distinct.join(counts, key, "left")
    return flagged.withColumn(REASONS, F.when(F.col("_n") > 1, F.array_append(REASONS, F.lit("duplicate_key")))
                              .otherwise(F.col(REASONS))).drop("_n")


def flag_duplicate_keys(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Fold rows that repeat exactly in ``columns`` (the raw values), then add ``duplicate_key`` to rows whose key is
    shared with a different row. Where few keys occur twice, only their rows and those without a key are shuffled."""
    again, few = _few(df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                      .filter("_n > 1").select(F.col(key).alias("_again")), "ingest-keys")
    if not few:
        return _fold_and_flag(df, key, columns)
    once = df.filter(F.col(key).isNotNull()).join(F.broadcast(again), F.col(key) == F.col("_again"), "left_anti")
    more = df.join(F.broadcast(again), F.col(key) == F.col("_again"), "left_semi").union(df.filter(F.col(key).isNull()))
    return once.unionByName(_fold_and_flag(more, key, columns))


def flag_orphans(df: DataFrame, case_ids: DataFrame) -> DataFrame:
    """Add ``orphan_case`` to rows whose case_id is not among ``case_ids``."""
    unknown, few = _few(df.select("case_id").filter(F.col("case_id").isNotNull()).distinct()
                        .join(case_ids.select("case_id"), "case_id", "left_anti").withColumn("_unknown", F.lit(True)),
                        "ingest-orphans")
    return (df.join(F.broadcast(unknown) if few else unknown, "case_id", "left")
            .withColumn(REASONS, F.when(F.col("_unknown"), F.array_append(REASONS, F.lit("orphan_case")))
                        .otherwise(F.col(REASONS))).drop("_unknown"))


def ingest_case_extracts(spark: SparkSession, raw_root: str, target: str | None = None,
                         tables: Sequence[str] = CASE_TABLES) -> DataFrame:
    """Validate and write each extract; returns (table, status, reason, rows).

    ``target`` defaults to a new folder under the session's checkpoint root.

    ``status`` is ``curated`` (reason NULL), ``quarantined`` with one row per
    reason, or ``folded`` for raw rows that repeat another exactly: every row
    read is accounted for. Cases are written first, so the orphan check of the child tables
    reads the curated cases.
    """
    target = target or scratch_path(spark, "ingest")
    order = sorted(tables, key=lambda t: 0 if t == "cases" else 1)
    summaries = []
    for table in order:
        columns = SCHEMAS[table].fieldNames()
        raw = read_raw(spark, raw_root, table)
        checked = typed_with_reasons(raw, table)
        if table in PRIMARY_KEYS:
            checked = flag_duplicate_keys(checked, PRIMARY_KEYS[table], [f"_raw_{c}" for c in columns])
        if table in CHILDREN_OF_CASES and "cases" in order:
            checked = flag_orphans(checked, VersionedStore(spark, path_join(target, "curated", "cases")).read())
        good = F.size(REASONS) == 0
        # The raw values are only kept where they go to quarantine.
        raw_text = [F.when(~good, F.col(f"_raw_{c}")).alias(f"_raw_{c}") for c in columns]
        checked = stored(checked.select(*columns, *raw_text, REASONS), f"ingest-{table}")
        bad = checked.filter(~good).select(*[F.col(f"_raw_{c}").alias(c) for c in columns],
                                           F.array_join(REASONS, ";").alias("reasons"))
        # A failed write leaves the tables of the run before in place.
        stores = [VersionedStore(spark, path_join(target, kind, table)) for kind in ("curated", "quarantine")]
        kept = sum(store.replace(rows)["rows"]
                   for store, rows in zip(stores, (checked.filter(good).select(*columns), bad), strict=True))
        curated, quarantined = (store.read() for store in stores)
        folded = raw.count() - kept
        if folded:
            summaries.append(spark.createDataFrame([(table, "folded", "exact_repeat", folded)],
                                                   "table string, status string, reason string, rows bigint"))
        summaries.append(curated.groupBy().agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(table).alias("table"), F.lit("curated").alias("status"),
                                 F.lit(None).cast("string").alias("reason"), "rows"))
        summaries.append(quarantined.select(F.explode(F.split("reasons", ";")).alias("reason"))
                         .groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(table).alias("table"), F.lit("quarantined").alias("status"), "reason",
                                 "rows"))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out
