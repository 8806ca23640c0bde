"""Network hospitals' specialities, accreditation and staff.

Each hospital declares the specialities it offers (per renewal cycle), holds
accreditations with validity periods, and lists doctors on duty, paramedics
and specialists, each doctor with the specialities registered for them.
These reports read those declared tables next to the hospitals and
locations; every join is on a hospital or registration key, and the
speciality and code tables are small lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.functions import fiscal_year
from casewise.operators.locations import district_and_state
from casewise.sources import warehouse

# Status of a hospital in the network, by its code.
HOSPITAL_STATUS = {"Y": "Active", "N": "In-Active", "D": "Delist", "E": "De-Empanelment", "R": "Re-Empanelment",
                   "S": "Suspended"}
CURRENT_RENEWAL = 9
# Speciality ids of the old numbering, left out of speciality lists.
OLD_SPECIALITY_IDS = ["1", "2", "3", "4", "5", "6", "7", "8", "9", "10", "11", "12", "13"]


def _status(c: str) -> Column:
    expr = None
    for code, label in HOSPITAL_STATUS.items():
        expr = F.when(F.col(c) == code, label) if expr is None else expr.when(F.col(c) == code, label)
    return expr


def _hospitals(t) -> DataFrame:
    h = t.hospitals.select("hosp_id", F.col("hosp_name").alias("hospital_name"), "isactive_ap",
                           _status("isactive_ap").alias("hosp_status"), "bed_strength", "govt_hosp_type",
                           "hosp_empnl_date", "dist_id",
                           F.when(F.col("hosp_type") == "C", "Corporate").when(F.col("hosp_type") == "G", "Government")
                           .alias("hospital_type"))
    return h.join(district_and_state(t.locations, "dist_id", "hospital_district", "hospital_state"), "dist_id",
                  "left").drop("dist_id")


def _speciality_names(t, key: str, name: str) -> DataFrame:
    return (t.specialities.filter(~F.col("dis_main_id").isin(OLD_SPECIALITY_IDS))
            .groupBy("dis_main_id").agg(F.min("dis_main_name").alias(name)).withColumnRenamed("dis_main_id", key))


def hospital_speciality_directory(spark: SparkSession, source, renewal: int = CURRENT_RENEWAL) -> DataFrame:
    """Hospitals of any status x their active specialities of a renewal
    cycle, with the whole sorted list of mapped specialities on the
    hospital's first row (by speciality code) and NULL on the others."""
    t = warehouse(spark, source)
    mapped = (t.hospital_specialities.filter((F.col("renewal") == renewal) & (F.col("is_active_flg") == "Y"))
              .select("hosp_id", F.trim("speciality_id").alias("speciality_code")).distinct())
    lists = mapped.groupBy("hosp_id").agg(
        F.array_join(F.array_sort(F.collect_set("speciality_code")), ",").alias("_all"))
    rows = (_hospitals(t).join(mapped, "hosp_id")
            .join(_speciality_names(t, "speciality_code", "speciality_name"), "speciality_code")
            .join(lists, "hosp_id", "left"))
    first = F.row_number().over(Window.partitionBy("hosp_id").orderBy("speciality_code")) == 1
    return rows.select("hosp_id", "hospital_name", "hosp_status", "bed_strength", "speciality_code",
                       "speciality_name", "hospital_type", "govt_hosp_type", "hosp_empnl_date", "hospital_district",
                       "hospital_state", F.when(first, F.col("_all")).alias("all_specialities_mapped"))


def hospital_accreditations(spark: SparkSession, source) -> DataFrame:
    """Each accredited hospital with its latest accreditation (by validity
    start, then number); hospitals without one are left out."""
    t = warehouse(spark, source)
    w = Window.partitionBy("hosp_id").orderBy(F.col("valid_from").desc_nulls_last(), F.col("nabh_no").desc())
    latest = t.accreditations.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    rows = _hospitals(t).join(latest, "hosp_id")
    return rows.select("hosp_id", "hospital_name", "hosp_status", "hospital_district", "hospital_state", "nabh_no",
                       F.col("request_number").alias("nabh_request_number"),
                       F.when(F.col("active_yn") == "Y", "Active").when(F.col("active_yn") == "N", "In-Active")
                       .alias("nabh_status"), F.col("valid_from").alias("nabh_valid_from"),
                       F.col("valid_to").alias("nabh_valid_to"))


def _staff_roster(t, staff: DataFrame, name_col: str, how: str) -> DataFrame:
    doctor_specs = (t.doctor_specialities.filter(F.col("is_activeyn") == "Y").select("reg_num", "spclty_code")
                    .distinct())
    approvals = t.code_names.groupBy("cmb_dtl_id").agg(F.min("cmb_dtl_name").alias("approval_status_name")) \
        .withColumnRenamed("cmb_dtl_id", "apprv_status")
    staff = staff.withColumn("staff_name", F.coalesce(F.col(name_col), F.lit(""))).drop(name_col)
    people = (staff.distinct().join(doctor_specs, "reg_num", "left")
              .join(_speciality_names(t, "spclty_code", "mapped_speciality_name"), "spclty_code", "left")
              .join(approvals, "apprv_status", "left"))
    rows = _hospitals(t).join(people, "hosp_id", how)
    return rows.select(
        "hosp_id", "hospital_name", "hosp_status", "hospital_type", "govt_hosp_type", "hospital_district",
        "hospital_state", "req_no", "reg_num", "staff_name",
        "is_activeyn", "apprv_status", "approval_status_name", "spclty_code", "mapped_speciality_name",
        F.when(F.col("is_activeyn") == "Y", "Working").when(F.col("is_activeyn") == "N", "Not Working")
        .alias("working_status"), F.col("crt_dt").alias("job_started_date"),
        F.col("lst_upd_dt").alias("job_ended_date"))


def duty_doctor_roster(spark: SparkSession, source) -> DataFrame:
    """Every hospital with its doctors on duty (hospitals without any kept)."""
    t = warehouse(spark, source)
    return _staff_roster(t, t.duty_doctors, "dctr_name", "left")


def paramedic_roster(spark: SparkSession, source) -> DataFrame:
    """Paramedics of each hospital (hospitals without any left out)."""
    t = warehouse(spark, source)
    return _staff_roster(t, t.paramedics, "prmdc_name", "inner")


def specialist_roster(spark: SparkSession, source) -> DataFrame:
    """Specialists of each hospital, consultant or in-house."""
    t = warehouse(spark, source)
    kind = (t.specialists.select("reg_num", "is_consultant").distinct()
            .select("reg_num", F.when(F.col("is_consultant") == "Y", "Consultant")
                    .when(F.col("is_consultant") == "N", "In-House").otherwise("").alias("specialist_type")))
    roster = _staff_roster(t, t.specialists.drop("is_consultant"), "splst_name", "inner")
    return roster.join(kind, "reg_num", "left")


def hospital_doctor_specialities(spark: SparkSession, source) -> DataFrame:
    """Doctor-speciality registrations of active hospitals (hospitals without
    any kept), with the speciality name."""
    t = warehouse(spark, source)
    names = t.specialities.groupBy("dis_main_id").agg(F.min("dis_main_name").alias("speciality_name")) \
        .withColumnRenamed("dis_main_id", "speciality_code")
    maps = t.doctor_specialities.select("hosp_id", "reg_num", F.col("spclty_code").alias("speciality_code"),
                                        F.col("is_activeyn").alias("doctor_active_yn"))
    rows = (_hospitals(t).filter(F.col("isactive_ap") == "Y").join(maps, "hosp_id", "left")
            .join(names, "speciality_code", "left"))
    return rows.select("reg_num", "hosp_id", "hospital_name", "speciality_code", "speciality_name",
                       "hospital_district", "hospital_type", "govt_hosp_type", "doctor_active_yn")


def staff_rosters_for_stacking(spark: SparkSession, source) -> dict[str, DataFrame]:
    """Duty doctors, paramedics and specialists in the columns of the stacked
    staff roster, to pass as its extra rosters."""
    out = {}
    for tag, build in (("duty_doctors", duty_doctor_roster), ("paramedics", paramedic_roster),
                       ("specialists", specialist_roster)):
        r = build(spark, source).filter(F.col("reg_num").isNotNull())
        out[tag] = r.select("hosp_id", F.col("reg_num").alias("person_id"), F.col("staff_name").alias("person_name"),
                            F.lit(tag).alias("person_role"), F.col("spclty_code").alias("speciality_code"),
                            F.col("working_status").alias("status"), F.col("job_started_date").alias("start_dt"),
                            F.col("job_ended_date").alias("end_dt"))
    return out


DENTAL_SPECIALITY = "S18"


def hospital_speciality_list(spark: SparkSession, source, statuses=tuple(HOSPITAL_STATUS)) -> DataFrame:
    """Hospitals of the listed statuses (``("Y",)`` for the empanelled list)
    x their active specialities, with a dental flag, the speciality
    description and the fiscal year of empanelment; hospitals without an
    active speciality are kept once with NULL speciality."""
    t = warehouse(spark, source)
    specs = (t.hospital_specialities.filter(F.col("is_active_flg") == "Y")
             .select("hosp_id", F.trim("speciality_id").alias("speciality_code")).distinct())
    names = t.specialities.groupBy("dis_main_id").agg(F.min("dis_main_name").alias("speciality_name")) \
        .withColumnRenamed("dis_main_id", "speciality_code")
    rows = (_hospitals(t).filter(F.col("isactive_ap").isin(list(statuses))).join(specs, "hosp_id", "left")
            .join(names, "speciality_code", "left"))
    return rows.select(
        "hosp_id", "hospital_name", "hosp_status", "hospital_type", "govt_hosp_type", "hospital_district",
        "hospital_state", "bed_strength", "hosp_empnl_date", "speciality_code", "speciality_name",
        F.concat(F.col("speciality_code"), F.lit(" - "), F.col("speciality_name")).alias("speciality_desc"),
        (F.coalesce(F.col("speciality_code"), F.lit("")) == DENTAL_SPECIALITY).cast("int").alias("is_dental_surgery"),
        fiscal_year("hosp_empnl_date").alias("empanelment_fy"))
