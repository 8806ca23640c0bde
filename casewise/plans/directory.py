"""Directories: hospitals, the location tree, coordinator rosters, patient
registrations and households linked by shared cards or health ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions import fiscal_year, full_name, key_parent
from casewise.operators.graph import ancestor_closure, connected_components
from casewise.operators.locations import district_and_state, flatten_villages
from casewise.plans import rules as R
from casewise.plans._sql import sql_fy
from casewise.sources import warehouse

ALL_HOSPITAL_STATUSES = ("Y", "N", "D", "E", "R", "S")


def hospital_directory(spark: SparkSession, source, statuses: Sequence[str] = ALL_HOSPITAL_STATUSES) -> DataFrame:
    """Hospitals of the listed statuses with type, district, state and empanelment fiscal year."""
    t = warehouse(spark, source)
    h = t.hospitals.filter(F.col("isactive_ap").isin(list(statuses))).select(
        "hosp_id", "hosp_name", "hosp_type", "isactive_ap", "dist_id", "hosp_empnl_date")
    return h.join(district_and_state(t.locations, "dist_id"), "dist_id", "left").select(
        "hosp_id", "hosp_name", "hosp_type", "isactive_ap", "district_name", "state_name",
        fiscal_year("hosp_empnl_date").alias("empanelment_fy"))


HOSPITAL_DIRECTORY_SQL = f"""
SELECT h.hosp_id, h.hosp_name, h.hosp_type, h.isactive_ap, d.loc_name AS district_name, s.loc_name AS state_name,
       {sql_fy('h.hosp_empnl_date')} AS empanelment_fy
FROM hospitals h LEFT JOIN locations d ON d.loc_id = h.dist_id LEFT JOIN locations s ON s.loc_id = d.loc_parnt_id
WHERE h.isactive_ap IN ('Y', 'N', 'D', 'E', 'R', 'S')
"""


def location_hierarchy(spark: SparkSession, source) -> DataFrame:
    """Village, mandal, district and state ids and names for every village."""
    t = warehouse(spark, source)
    return flatten_villages(t.locations)


LOCATION_HIERARCHY_SQL = """
SELECT v.loc_id AS village_id, v.loc_name AS village_name, coalesce(v.loc_parnt_id, v.old_loc_parnt_id) AS mandal_id,
       m.loc_name AS mandal_name, m.loc_parnt_id AS district_id, d.loc_name AS district_name,
       d.loc_parnt_id AS state_id, s.loc_name AS state_name
FROM locations v LEFT JOIN locations m ON m.loc_id = coalesce(v.loc_parnt_id, v.old_loc_parnt_id)
LEFT JOIN locations d ON d.loc_id = m.loc_parnt_id LEFT JOIN locations s ON s.loc_id = d.loc_parnt_id
WHERE v.loc_hdr_id = 'LH8'
"""


def location_ancestor_closure(spark: SparkSession, source) -> DataFrame:
    """Every location with each ancestor reachable through parent links and the hop count."""
    t = warehouse(spark, source)
    closure = ancestor_closure(t.locations.select("loc_id", "loc_parnt_id"), "loc_id", "loc_parnt_id")
    return closure.select(F.col("node").alias("loc_id"), F.col("ancestor").alias("ancestor_id"),
                          F.col("hops").cast("int").alias("hops"))


LOCATION_ANCESTOR_CLOSURE_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT loc_id AS c, loc_parnt_id AS p FROM locations WHERE loc_parnt_id IS NOT NULL),
walk(loc_id, ancestor_id, hops, path) AS (
  SELECT c, p, 1, [c, p] FROM e WHERE c <> p
  UNION ALL
  SELECT w.loc_id, e.p, w.hops + 1, list_append(w.path, e.p)
  FROM walk w JOIN e ON e.c = w.ancestor_id
  WHERE NOT list_contains(w.path, e.p))
SELECT loc_id, ancestor_id, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY 1, 2
"""


def active_coordinators(spark: SparkSession, source) -> DataFrame:
    """Active hospital coordinators with an open assignment: latest start per
    hospital and its fiscal year."""
    t = warehouse(spark, source)
    users = t.staff_users.filter((F.col("user_role") == "MITHRA") & (F.col("active_yn") == "Y")).select("user_id")
    open_rows = t.staff_assignments.filter(F.col("eff_end_dt").isNull()).select("user_id", "hosp_id", "eff_start_dt")
    latest = open_rows.join(users, "user_id", "left_semi").groupBy("user_id", "hosp_id").agg(
        F.max("eff_start_dt").alias("latest_start"))
    hosp = t.hospitals.select("hosp_id", "hosp_name")
    return latest.join(hosp, "hosp_id", "left").select("user_id", "hosp_id", "hosp_name", "latest_start",
                                                        fiscal_year("latest_start").alias("start_fy"))


ACTIVE_COORDINATORS_SQL = f"""
WITH a AS (SELECT s.user_id, s.hosp_id, max(s.eff_start_dt) AS latest_start FROM staff_assignments s
           JOIN staff_users u ON u.user_id = s.user_id AND u.user_role = 'MITHRA' AND u.active_yn = 'Y'
           WHERE s.eff_end_dt IS NULL GROUP BY 1, 2)
SELECT a.user_id, a.hosp_id, h.hosp_name, a.latest_start, {sql_fy('a.latest_start')} AS start_fy
FROM a LEFT JOIN hospitals h ON h.hosp_id = a.hosp_id
"""


def medco_roster(spark: SparkSession, source) -> DataFrame:
    """Every assignment of hospital medical coordinators with a working flag."""
    t = warehouse(spark, source)
    users = t.staff_users.filter(F.col("user_role") == "MEDCO").select(
        "user_id", full_name("first_name", "last_name").alias("user_name"))
    hosp = t.hospitals.select("hosp_id", "hosp_name", "dist_id")
    rows = t.staff_assignments.join(users, "user_id").join(hosp, "hosp_id", "left")
    return rows.select("user_id", "user_name", "hosp_id", "hosp_name", "dist_id", "eff_start_dt", "eff_end_dt",
                       F.when(F.col("eff_end_dt").isNull(), "Y").otherwise("N").alias("working"))


MEDCO_ROSTER_SQL = """
SELECT s.user_id, coalesce(u.first_name, '') || ' ' || coalesce(u.last_name, '') AS user_name, s.hosp_id,
       h.hosp_name, h.dist_id, s.eff_start_dt, s.eff_end_dt,
       CASE WHEN s.eff_end_dt IS NULL THEN 'Y' ELSE 'N' END AS working
FROM staff_assignments s JOIN staff_users u ON u.user_id = s.user_id AND u.user_role = 'MEDCO'
LEFT JOIN hospitals h ON h.hosp_id = s.hosp_id
"""


def patient_registrations(spark: SparkSession, source) -> DataFrame:
    """Registrations at active hospitals with each resulting case; patients
    without a case are kept with NULL case fields."""
    t = warehouse(spark, source)
    active = t.hospitals.filter(F.col("isactive_ap") == "Y").select(F.col("hosp_id").alias("reg_hosp_id"))
    pats = t.patients.select("patient_id", "patient_ipop", "reg_hosp_id", "reg_hosp_date").join(
        active, "reg_hosp_id", "left_semi")
    cases = t.cases.select(F.col("case_patient_no").alias("patient_id"), "case_id", "case_status")
    return pats.join(cases, "patient_id", "left").select("patient_id", "patient_ipop", "reg_hosp_id",
                                                         "reg_hosp_date", "case_id", "case_status")


PATIENT_REGISTRATIONS_SQL = """
SELECT p.patient_id, p.patient_ipop, p.reg_hosp_id, p.reg_hosp_date, c.case_id, c.case_status
FROM patients p JOIN hospitals h ON h.hosp_id = p.reg_hosp_id AND h.isactive_ap = 'Y'
LEFT JOIN cases c ON c.case_patient_no = p.patient_id
"""


def household_identity_components(spark: SparkSession, source) -> DataFrame:
    """Patients grouped into households: connected components of "same family
    card" (placeholders and NULL never link) or "same health id" links."""
    t = warehouse(spark, source)
    p = t.patients.select("patient_id", "ration_card_no", "uhidvalue")
    fam = F.trim(key_parent(F.trim(F.col("ration_card_no"))))
    card_keys = p.select("patient_id", fam.alias("_f")).filter(
        F.col("_f").isNotNull() & ~F.col("_f").isin(R.PLACEHOLDER_CARDS)).select(
        "patient_id", F.concat(F.lit("card:"), F.col("_f")).alias("key"))
    id_keys = p.filter(F.col("uhidvalue").isNotNull()).select(
        "patient_id", F.concat(F.lit("uhid:"), F.col("uhidvalue")).alias("key"))
    comp = connected_components(card_keys.unionByName(id_keys), "patient_id", "key")
    labelled = p.select("patient_id").join(comp, "patient_id", "left").withColumn(
        "household_id", F.coalesce("component", "patient_id"))
    sizes = labelled.groupBy("household_id").agg(F.count(F.lit(1)).alias("household_size"))
    return labelled.join(sizes, "household_id").select("patient_id", "household_id", "household_size")


# Retired speciality codes, which the code names still list.
RETIRED_SPECIALITIES = [str(i) for i in range(1, 14)]


def hospital_speciality_directory(spark: SparkSession, source, renewal: int = 9) -> DataFrame:
    """Specialities granted to each hospital in one renewal cycle, with their number and the hospital's district and state."""
    t = warehouse(spark, source)
    names = t.code_names.where(~F.col("cmb_dtl_id").isin(RETIRED_SPECIALITIES)).select(
        F.col("cmb_dtl_id").alias("speciality_id"), F.col("cmb_dtl_name").alias("speciality_name"))
    granted = (t.hospital_specialities.where((F.col("renewal") == renewal) & (F.col("is_active_flg") == "Y"))
               .select("hosp_id", F.trim("speciality_id").alias("speciality_id")).distinct().join(names, "speciality_id"))
    counts = granted.groupBy("hosp_id").agg(F.count(F.lit(1)).alias("speciality_count"))
    districts = t.locations.select(F.col("loc_id").alias("dist_id"), F.col("loc_name").alias("district_name"),
                                   F.col("loc_parnt_id").alias("_state"))
    states = t.locations.select(F.col("loc_id").alias("_state"), F.col("loc_name").alias("state_name"))
    return (t.hospitals.select("hosp_id", "hosp_name", "dist_id").join(granted, "hosp_id").join(counts, "hosp_id")
            .join(districts, "dist_id", "left").join(states, "_state", "left")
            .select("hosp_id", "hosp_name", "district_name", "state_name", "speciality_id", "speciality_name", "speciality_count"))


HOSPITAL_SPECIALITY_DIRECTORY_SQL = """
SELECT h.hosp_id, h.hosp_name, d.loc_name AS district_name, s.loc_name AS state_name, n.cmb_dtl_id AS speciality_id,
       n.cmb_dtl_name AS speciality_name, count(*) OVER (PARTITION BY h.hosp_id) AS speciality_count
FROM hospitals h JOIN code_names n ON EXISTS (
    SELECT 1 FROM hospital_specialities g WHERE g.hosp_id = h.hosp_id AND trim(g.speciality_id) = n.cmb_dtl_id
                                          AND g.renewal = 9 AND g.is_active_flg = 'Y')
LEFT JOIN locations d ON d.loc_id = h.dist_id LEFT JOIN locations s ON s.loc_id = d.loc_parnt_id
WHERE try_cast(n.cmb_dtl_id AS INTEGER) IS NULL OR try_cast(n.cmb_dtl_id AS INTEGER) NOT BETWEEN 1 AND 13
"""
