"""Check of the references between tables before reports are rebuilt from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.sources import warehouse

# Each link: column, and the column of the table that should hold its values.
LINKS = {
    "cases.case_patient_no": "patients.patient_id",
    "cases.case_hosp_code": "hospitals.hosp_id",
    "cases.case_status": "code_names.cmb_dtl_id",
    "case_audit.act_id": "code_names.cmb_dtl_id",
    "case_lines.case_id": "cases.case_id",
    "case_audit.case_id": "cases.case_id",
    "followups.case_id": "cases.case_id",
    "case_lines.surgery_code": "procedures.surgery_id",
    "case_audit.act_by": "staff_users.user_id",
    "patients.village_code": "locations.loc_id",
    "hospitals.dist_id": "locations.loc_id",
}


def reference_integrity_report(spark: SparkSession, source) -> DataFrame:
    """Per link between tables: rows with a value, rows without, and rows and distinct values missing from the target.

    Every table is read once for all of its links. Its columns are reduced to
    counted values, which are then looked up in the targets by one join.
    """
    t = warehouse(spark, source)
    counted = []
    for table in dict.fromkeys(link.split(".")[0] for link in LINKS):
        own = [F.struct(F.lit(link).alias("link"), F.lit(target).alias("target"), F.col(link.split(".")[1]).alias("value"))
               for link, target in LINKS.items() if link.startswith(f"{table}.")]
        counted.append(t.table(table).select(F.inline(F.array(*own))).groupBy("link", "target", "value")
                       .agg(F.count(F.lit(1)).alias("rows")))
    held = [t.table(target.split(".")[0]).select(F.lit(target).alias("target"), F.col(target.split(".")[1]).alias("value"))
            for target in dict.fromkeys(LINKS.values())]
    held = reduce(DataFrame.union, held).where(F.col("value").isNotNull()).distinct().withColumn("held", F.lit(True))
    looked_up = reduce(DataFrame.union, counted).join(held, ["target", "value"], "left")
    missing = F.col("value").isNotNull() & F.col("held").isNull()
    sums = looked_up.groupBy("link").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("rows"))).alias("checked_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("rows"))).alias("null_rows"),
        F.sum(F.when(missing, F.col("rows"))).alias("missing_rows"), F.count_if(missing).alias("missing_values"))
    links = spark.range(1).select(F.explode(F.array(*map(F.lit, LINKS))).alias("link"))  # also links of empty tables
    return links.join(sums, "link", "left").fillna(0)


def _link_sql(link: str, target: str) -> str:
    (table, column), (other, key) = link.split("."), target.split(".")
    lost = f"{column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {other} WHERE {key} IS NOT NULL)"
    return (f"SELECT '{link}' AS link, count({column}) AS checked_rows, count(*) - count({column}) AS null_rows, "
            f"count(*) FILTER (WHERE {lost}) AS missing_rows, count(DISTINCT {column}) FILTER (WHERE {lost}) AS missing_values "
            f"FROM {table}")


REFERENCE_INTEGRITY_REPORT_SQL = " UNION ALL ".join(_link_sql(*x) for x in LINKS.items())
