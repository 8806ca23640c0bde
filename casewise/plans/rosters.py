"""Hospital staff rosters stacked under one schema.

Each roster of an empanelled (active) hospital becomes rows of the same
layout: hospital, roster name, person or speciality, status and dates.
Coordinator postings come from the staff assignments; the specialities a
hospital offers are the speciality codes of its case lines, with the first
and last time each was used. Further rosters (doctors on duty, specialists,
paramedics) are passed in as DataFrames with any subset of the columns and
are stacked the same way.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewise.functions import full_name
from casewise.operators.locations import district_and_state
from casewise.operators.rosters import conform_union
from casewise.sources import warehouse

ROSTER_SCHEMA = T.StructType([
    T.StructField("hosp_id", T.StringType()),
    T.StructField("roster", T.StringType()),
    T.StructField("person_id", T.StringType()),
    T.StructField("person_name", T.StringType()),
    T.StructField("person_role", T.StringType()),
    T.StructField("speciality_code", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("start_dt", T.TimestampNTZType()),
    T.StructField("end_dt", T.TimestampNTZType()),
])

COORDINATOR_ROLES = ["MEDCO", "MITHRA", "NAM"]


def coordinator_postings(t) -> DataFrame:
    users = t.staff_users.filter(F.col("user_role").isin(COORDINATOR_ROLES)).select(
        "user_id", full_name("first_name", "last_name").alias("person_name"), F.col("user_role").alias("person_role"))
    return t.staff_assignments.join(users, "user_id").select(
        "hosp_id", F.col("user_id").alias("person_id"), "person_name", "person_role",
        F.when(F.col("eff_end_dt").isNull(), "Working").otherwise("Relieved").alias("status"),
        F.col("eff_start_dt").alias("start_dt"), F.col("eff_end_dt").alias("end_dt"))


def hospital_specialities(t) -> DataFrame:
    """Speciality codes used on each hospital's case lines, first and last use."""
    lines = t.case_lines.select("case_id", "dis_main_code", "crt_dt")
    cases = t.cases.select("case_id", F.col("case_hosp_code").alias("hosp_id"))
    return (lines.join(cases, "case_id").groupBy("hosp_id", "dis_main_code")
            .agg(F.min("crt_dt").alias("start_dt"), F.max("crt_dt").alias("end_dt"))
            .select("hosp_id", F.col("dis_main_code").alias("speciality_code"), "start_dt", "end_dt"))


def hospital_staff_rosters(spark: SparkSession, source,
                           extra_rosters: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Rosters of active hospitals stacked under ``ROSTER_SCHEMA``, with the
    hospital's name, district and state."""
    t = warehouse(spark, source)
    sources = {"coordinators": coordinator_postings(t), "specialities": hospital_specialities(t),
               **dict(extra_rosters or {})}
    stacked = conform_union(sources, ROSTER_SCHEMA)
    active = t.hospitals.filter(F.col("isactive_ap") == "Y").select("hosp_id", "hosp_name", "dist_id")
    geo = district_and_state(t.locations, "dist_id")
    return (stacked.join(active, "hosp_id").join(geo, "dist_id", "left")
            .select("hosp_id", "hosp_name", "district_name", "state_name",
                    *[c for c in ROSTER_SCHEMA.fieldNames() if c != "hosp_id"]))


HOSPITAL_STAFF_ROSTERS_SQL = """
WITH stacked AS (
  SELECT s.hosp_id, 'coordinators' AS roster, s.user_id AS person_id,
         coalesce(u.first_name, '') || ' ' || coalesce(u.last_name, '') AS person_name, u.user_role AS person_role,
         CAST(NULL AS VARCHAR) AS speciality_code,
         CASE WHEN s.eff_end_dt IS NULL THEN 'Working' ELSE 'Relieved' END AS status,
         s.eff_start_dt AS start_dt, s.eff_end_dt AS end_dt
  FROM staff_assignments s JOIN staff_users u ON u.user_id = s.user_id AND u.user_role IN ('MEDCO', 'MITHRA', 'NAM')
  UNION ALL
  SELECT c.case_hosp_code, 'specialities', NULL, NULL, NULL, l.dis_main_code, NULL, min(l.crt_dt), max(l.crt_dt)
  FROM case_lines l JOIN cases c ON c.case_id = l.case_id GROUP BY c.case_hosp_code, l.dis_main_code)
SELECT s.hosp_id, h.hosp_name, d.loc_name AS district_name, st.loc_name AS state_name, s.roster, s.person_id,
       s.person_name, s.person_role, s.speciality_code, s.status, s.start_dt, s.end_dt
FROM stacked s JOIN hospitals h ON h.hosp_id = s.hosp_id AND h.isactive_ap = 'Y'
LEFT JOIN locations d ON d.loc_id = h.dist_id LEFT JOIN locations st ON st.loc_id = d.loc_parnt_id
"""


def hospital_speciality_usage(spark: SparkSession, source) -> DataFrame:
    """Specialities each active hospital has treated: first and last use on a
    case line and the number of lines, with the hospital's district."""
    t = warehouse(spark, source)
    lines = t.case_lines.select("case_id", "dis_main_code", "crt_dt")
    cases = t.cases.select("case_id", F.col("case_hosp_code").alias("hosp_id"))
    usage = (lines.join(cases, "case_id").groupBy("hosp_id", "dis_main_code")
             .agg(F.min("crt_dt").alias("first_used"), F.max("crt_dt").alias("last_used"),
                  F.count(F.lit(1)).alias("lines")))
    active = t.hospitals.filter(F.col("isactive_ap") == "Y").select("hosp_id", "hosp_name", "dist_id")
    geo = district_and_state(t.locations, "dist_id")
    return (usage.join(active, "hosp_id").join(geo, "dist_id", "left")
            .select("hosp_id", "hosp_name", "district_name", F.col("dis_main_code").alias("speciality_code"),
                    "first_used", "last_used", "lines"))


HOSPITAL_SPECIALITY_USAGE_SQL = """
SELECT c.case_hosp_code AS hosp_id, h.hosp_name, d.loc_name AS district_name, l.dis_main_code AS speciality_code,
       min(l.crt_dt) AS first_used, max(l.crt_dt) AS last_used, count(*) AS lines
FROM case_lines l JOIN cases c ON c.case_id = l.case_id
JOIN hospitals h ON h.hosp_id = c.case_hosp_code AND h.isactive_ap = 'Y'
LEFT JOIN locations d ON d.loc_id = h.dist_id
GROUP BY c.case_hosp_code, h.hosp_name, d.loc_name, l.dis_main_code
"""
