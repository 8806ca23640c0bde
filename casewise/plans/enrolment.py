"""Enrolment of employees, pensioners and journalists in the employees'
scheme, and the people found in both programmes.

An employee's enrolment has versions; the newest (ties kept) is used with
every family member enrolled under it. A member is a dependant unless the
serial number, or failing it the relation code, is 0; a card counts as issued
by status (for employees and pensioners one more status counts for two
employee types). Journalists are shown in the same layout, with the columns
they do not have left NULL. People of either list are matched to the card
holders' programme by national id against the stacked identity lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.operators.latest import latest_per_key
from casewise.operators.locations import district_and_state
from casewise.sources import warehouse

CARD_ISSUED = "CD3020"
CARD_ISSUED_FOR_TYPES = ("CD3016", ("CD3024", "CD3023"))
JOURNALIST_CARD_ISSUED = "CD6105"

LAYOUT = ["programme", "member_id", "member_name", "household_id", "national_id", "card_no", "gender",
          "enroll_status", "enroll_status_name", "is_dependent", "member_code", "department", "designation",
          "posting_district", "home_district", "home_state", "office_district", "office_state", "member_type",
          "member_type_name", "is_card_generated", "card_generated_date", "enrolled_date", "in_both_programmes"]


def dependant_flag(serial: Column, relation: Column) -> Column:
    """0 when the serial number (else the relation code) is 0, NULL when both
    are NULL, 1 otherwise."""
    key = F.coalesce(serial.cast("string"), relation)
    return F.when(key.isNull(), F.lit(None).cast("int")).when(key == "0", F.lit(0)).otherwise(F.lit(1))


def _gender(c: str) -> Column:
    return F.when(F.col(c) == "M", "Male").when(F.col(c) == "F", "Female").otherwise("")


def _names(t, key: str, out: str) -> DataFrame:
    return t.code_names.groupBy("cmb_dtl_id").agg(F.min("cmb_dtl_name").alias(out)).withColumnRenamed(
        "cmb_dtl_id", key)


def known_national_ids(t) -> DataFrame:
    """Distinct national ids of the card holders' programme (all lists stacked)."""
    return (t.identity_registry.filter(F.col("aadhar_no").isNotNull())
            .select(F.col("aadhar_no").alias("national_id")).distinct().withColumn("_known", F.lit(1)))


def _with_geography(df: DataFrame, t, column: str, district: str, state: str | None) -> DataFrame:
    geo = district_and_state(t.locations, column, district, state or f"_{district}_state")
    out = df.join(geo, column, "left")
    return out if state else out.drop(f"_{district}_state")


def employee_enrolment_details(spark: SparkSession, source) -> DataFrame:
    """Members of each employee's or pensioner's latest enrolment."""
    t = warehouse(spark, source)
    latest = latest_per_key(t.enrolments, ["emp_code"], [F.col("crt_dt").desc()], keep_ties=True).distinct()
    family = t.enrolment_family
    rows = (latest.withColumnRenamed("crt_dt", "_enrolled").join(family, "enroll_prnt_id", "left")
            .join(_names(t, "enroll_status", "enroll_status_name"), "enroll_status", "left")
            .join(_names(t, "emp_type", "member_type_name"), "emp_type", "left"))
    rows = _with_geography(rows, t, "post_dist", "posting_district", None)
    rows = _with_geography(rows, t, "emp_hdist", "home_district", "home_state")
    rows = _with_geography(rows, t, "emp_odist", "office_district", "office_state")
    status, types = CARD_ISSUED_FOR_TYPES
    issued = (F.col("enroll_status") == CARD_ISSUED) | (
        (F.col("enroll_status") == status) & F.col("emp_type").isin(list(types)))
    issued = F.coalesce(issued, F.lit(False))
    rows = rows.join(known_national_ids(t), F.col("aadhar_id") == F.col("national_id"), "left")
    return rows.select(
        F.lit("Employee/Pensioner").alias("programme"), F.col("enroll_id").alias("member_id"),
        F.col("enroll_name").alias("member_name"), F.col("enroll_prnt_id").alias("household_id"),
        F.col("aadhar_id").alias("national_id"), F.col("ehf_card_no").alias("card_no"),
        _gender("enroll_gender").alias("gender"), "enroll_status", "enroll_status_name",
        dependant_flag(F.col("enroll_sno"), F.col("enroll_relation")).alias("is_dependent"),
        F.col("emp_code").alias("member_code"), F.col("prt_dept").alias("department"),
        F.col("dept_designation").alias("designation"), "posting_district", "home_district", "home_state",
        "office_district", "office_state", F.col("emp_type").alias("member_type"), "member_type_name",
        issued.cast("int").alias("is_card_generated"),
        F.when(issued, F.coalesce("lst_upd_dt", "crt_dt")).alias("card_generated_date"),
        F.to_date("_enrolled").cast("timestamp_ntz").alias("enrolled_date"),
        F.col("_known").isNotNull().cast("int").alias("in_both_programmes"))


def journalist_enrolment_details(spark: SparkSession, source) -> DataFrame:
    """Journalists' enrolments and members in the employees' layout."""
    t = warehouse(spark, source)
    rows = (t.journalist_enrolments.join(t.journalist_family, "journal_enroll_prnt_id", "left")
            .join(_names(t, "enroll_status", "enroll_status_name"), "enroll_status", "left"))
    rows = _with_geography(rows, t, "home_district", "home_district_name", "home_state")
    rows = _with_geography(rows, t, "ofc_district", "office_district", "office_state")
    rows = rows.join(known_national_ids(t), F.col("aadhar_id") == F.col("national_id"), "left")
    issued = F.coalesce(F.col("enroll_status") == JOURNALIST_CARD_ISSUED, F.lit(False))
    none = F.lit(None).cast("string")
    return rows.select(
        F.lit("Journalist").alias("programme"), F.col("journal_enroll_id").alias("member_id"),
        F.col("name").alias("member_name"), F.col("journal_enroll_prnt_id").alias("household_id"),
        F.col("aadhar_id").alias("national_id"), F.col("journal_card_no").alias("card_no"),
        _gender("gender").alias("gender"), "enroll_status", "enroll_status_name",
        dependant_flag(F.col("journal_enroll_sno"), F.col("relation")).alias("is_dependent"),
        F.col("journal_code").alias("member_code"), none.alias("department"), "designation",
        none.alias("posting_district"), F.col("home_district_name").alias("home_district"), "home_state",
        "office_district", "office_state", none.alias("member_type"), none.alias("member_type_name"),
        issued.cast("int").alias("is_card_generated"),
        F.when(issued, F.coalesce("lst_upd_dt", "crt_dt")).alias("card_generated_date"), "enrolled_date",
        F.col("_known").isNotNull().cast("int").alias("in_both_programmes"))


def enrolment_details(spark: SparkSession, source) -> DataFrame:
    """Employees, pensioners and journalists stacked in one layout."""
    return (employee_enrolment_details(spark, source).select(*LAYOUT)
            .unionByName(journalist_enrolment_details(spark, source).select(*LAYOUT)))


def common_programme_members(spark: SparkSession, source) -> DataFrame:
    """Members of the latest employee enrolments whose national id is on the
    card holders' identity lists, with the health id(s) found there."""
    t = warehouse(spark, source)
    ids = (t.identity_registry.filter(F.col("aadhar_no").isNotNull())
           .select(F.col("aadhar_no").alias("national_id"), "uhid").distinct())
    members = employee_enrolment_details(spark, source).filter(F.col("in_both_programmes") == 1)
    return members.join(ids, "national_id").select(
        "card_no", "enroll_status_name", "national_id", "member_id", "household_id", "member_type_name",
        "is_dependent", "member_code", "member_name", "posting_district", "home_district", "home_state",
        "designation", "department", "uhid")
