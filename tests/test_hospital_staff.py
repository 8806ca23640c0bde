"""Hospital specialities, accreditation and staff rosters on hand-built
tables (hospitals, doctors and registrations are made up for the test)."""

import datetime as dt
import os
import tempfile

import pytest

from casewise.plans import hospital_staff as HS
from casewise.plans.rosters import hospital_staff_rosters
from casewise.sources.schemas import SCHEMAS


def ts(text):
    return dt.datetime.fromisoformat(text)


def _row(table, **values):
    row = {f: None for f in SCHEMAS[table].fieldNames()}
    row.update(values)
    return tuple(row[f] for f in SCHEMAS[table].fieldNames())


@pytest.fixture(scope="module")
def root(spark):
    folder = tempfile.mkdtemp(prefix="hospital-staff-")
    tables = {
        "locations": [_row("locations", loc_id="D1", loc_name="District One", loc_hdr_id="LH6")],
        "hospitals": [_row("hospitals", hosp_id="H1", hosp_name="One", hosp_type="C", dist_id="D1", isactive_ap="Y"),
                      _row("hospitals", hosp_id="H2", hosp_name="Two", hosp_type="G", dist_id="D1", isactive_ap="N")],
        "code_names": [_row("code_names", cmb_dtl_id="CDA", cmb_dtl_name="Approved")],
        "specialities": [_row("specialities", dis_main_id="S1", dis_main_name="Surgery"),
                         _row("specialities", dis_main_id="S2", dis_main_name="Medicine"),
                         _row("specialities", dis_main_id="5", dis_main_name="Old numbering")],
        "hospital_specialities": [
            _row("hospital_specialities", hosp_id="H1", speciality_id=" S1", renewal=9, is_active_flg="Y"),
            _row("hospital_specialities", hosp_id="H1", speciality_id="S2", renewal=9, is_active_flg="Y"),
            _row("hospital_specialities", hosp_id="H1", speciality_id="5", renewal=9, is_active_flg="Y"),
            _row("hospital_specialities", hosp_id="H1", speciality_id="S3", renewal=8, is_active_flg="Y"),
            _row("hospital_specialities", hosp_id="H2", speciality_id="S2", renewal=9, is_active_flg="Y")],
        "accreditations": [
            _row("accreditations", hosp_id="H1", nabh_no="N-old", valid_from=ts("2020-01-01 00:00:00"), active_yn="N"),
            _row("accreditations", hosp_id="H1", nabh_no="N-new", valid_from=ts("2023-01-01 00:00:00"), active_yn="Y")],
        "duty_doctors": [_row("duty_doctors", hosp_id="H1", req_no="Q1", dctr_name="Dr Made Up", reg_num="R1",
                              is_activeyn="Y", apprv_status="CDA")],
        "paramedics": [_row("paramedics", hosp_id="H1", req_no="Q2", prmdc_name=None, reg_num="R2", is_activeyn="N")],
        "specialists": [_row("specialists", hosp_id="H2", req_no="Q3", splst_name="Dr Also Made Up", reg_num="R3",
                             is_consultant="Y", is_activeyn="Y")],
        "doctor_specialities": [_row("doctor_specialities", reg_num="R1", spclty_code="S1", hosp_id="H1",
                                     is_activeyn="Y")],
        "staff_users": [], "staff_assignments": [], "case_lines": [], "cases": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_speciality_directory(spark, root):
    rows = sorted((r.hosp_id, r.speciality_code, r.speciality_name, r.all_specialities_mapped, r.hosp_status)
                  for r in HS.hospital_speciality_directory(spark, root).collect())
    assert rows == [("H1", "S1", "Surgery", "5,S1,S2", "Active"), ("H1", "S2", "Medicine", None, "Active"),
                    ("H2", "S2", "Medicine", "S2", "In-Active")]


def test_accreditation(spark, root):
    rows = [(r.hosp_id, r.nabh_no, r.nabh_status) for r in HS.hospital_accreditations(spark, root).collect()]
    assert rows == [("H1", "N-new", "Active")]


def test_rosters(spark, root):
    duty = sorted((r.hosp_id, r.staff_name, r.working_status, r.mapped_speciality_name, r.approval_status_name)
                  for r in HS.duty_doctor_roster(spark, root).collect())
    assert duty == [("H1", "Dr Made Up", "Working", "Surgery", "Approved"), ("H2", None, None, None, None)]
    para = [(r.hosp_id, r.staff_name, r.working_status) for r in HS.paramedic_roster(spark, root).collect()]
    assert para == [("H1", "", "Not Working")]
    spec = [(r.hosp_id, r.specialist_type) for r in HS.specialist_roster(spark, root).collect()]
    assert spec == [("H2", "Consultant")]
    maps = [(r.hosp_id, r.reg_num, r.speciality_name) for r in HS.hospital_doctor_specialities(spark, root).collect()]
    assert maps == [("H1", "R1", "Surgery")]


def test_stacked_with_staff(spark, root):
    out = hospital_staff_rosters(spark, root, HS.staff_rosters_for_stacking(spark, root))
    rows = sorted((r.roster, r.person_id) for r in out.collect())
    assert rows == [("duty_doctors", "R1"), ("paramedics", "R2")]      # only the active hospital H1 is listed


def test_speciality_list(spark, root):
    rows = sorted((r.hosp_id, r.speciality_code, r.speciality_desc, r.is_dental_surgery)
                  for r in HS.hospital_speciality_list(spark, root).collect())
    assert rows == [("H1", "5", "5 - Old numbering", 0), ("H1", "S1", "S1 - Surgery", 0),
                    ("H1", "S2", "S2 - Medicine", 0), ("H1", "S3", None, 0), ("H2", "S2", "S2 - Medicine", 0)]
    active = {r.hosp_id for r in HS.hospital_speciality_list(spark, root, ("Y",)).collect()}
    assert active == {"H1"}
