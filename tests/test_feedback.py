"""Feedback reports on hand-built tables (patients, staff, answers and places
are made up for the test); the clock is fixed at 2026-12-01 00:00."""

import datetime as dt
import os
import tempfile

import pytest

from casewise.plans.feedback import (bedside_visit_feedback, coordinator_service_feedback, health_worker_feedback,
                                     hospital_daily_feedback)
from casewise.sources.schemas import FEEDBACK_QUESTIONS, SCHEMAS

AS_OF = "2026-12-01 00:00:00"


def ts(text):
    return dt.datetime.fromisoformat(text)


def _row(table, **values):
    row = {f: None for f in SCHEMAS[table].fieldNames()}
    row.update(values)
    return tuple(row[f] for f in SCHEMAS[table].fieldNames())


@pytest.fixture(scope="module")
def root(spark):
    folder = tempfile.mkdtemp(prefix="feedback-")
    tables = {
        "locations": [_row("locations", loc_id="S1", loc_name="State", loc_hdr_id="LH1"),
                      _row("locations", loc_id="D1", loc_name="District One", loc_parnt_id="S1", loc_hdr_id="LH6"),
                      _row("locations", loc_id="D2", loc_name="District Two", loc_parnt_id="S1", loc_hdr_id="LH6"),
                      _row("locations", loc_id="PHC1", loc_name="Centre One", loc_hdr_id="LH7"),
                      _row("locations", loc_id="PHC2", loc_name="Centre Two", loc_hdr_id="LH7"),
                      _row("locations", loc_id="SC1", loc_name="Secretariat One", old_loc_parnt_id="PHC1",
                           loc_hdr_id="LH8"),
                      _row("locations", loc_id="SC2", loc_name="Secretariat Two", old_loc_parnt_id="PHC2",
                           loc_hdr_id="LH8")],
        "hospitals": [_row("hospitals", hosp_id="H1", hosp_name="Active", hosp_type="C", dist_id="D1", isactive_ap="Y"),
                      _row("hospitals", hosp_id="H2", hosp_name="Closed", hosp_type="G", dist_id="D1", isactive_ap="N")],
        "staff_users": [_row("staff_users", user_id="U1", new_emp_code="MITHR1", first_name="Made", last_name="Up",
                             gender="F", user_role="MITHRA", active_yn="Y")],
        "patients": [_row("patients", patient_id="P1", ration_card_no="F1/1", gender="M", district_code="D2")],
        "cases": [_row("cases", case_id="C1", case_patient_no="P1", case_hosp_code="H1", crt_usr="U1",
                       case_regn_date=ts("2025-05-01 00:00:00"), cs_dis_dt=ts("2025-05-10 00:00:00")),
                  _row("cases", case_id="C2", case_patient_no="P1", case_hosp_code="H2", crt_usr="U1",
                       case_regn_date=ts("2025-06-01 00:00:00"))],
        "code_names": [_row("code_names", cmb_dtl_id="CD2", cmb_dtl_name="Registered")],
        "feedback_values": [_row("feedback_values", range_id="1", range_value="Yes"),
                            _row("feedback_values", range_id="2", range_value="Twice a day")],
        "hospital_feedback_forms": [_row("hospital_feedback_forms", hosp_feedback_id="HF1", hosp_id="H1", crt_usr="U1",
                                         crt_dt=ts("2026-01-05 09:00:00"), ward_clean_freq="2",
                                         lunch_time="1", dinner_time="9")],
        "bedside_visits": [_row("bedside_visits", case_id="C1", case_status="CD2", treatment_provided="YES",
                                food_provided="NO", facilities="MAYBE", crt_usr="U1", crt_dt=ts("2026-02-01 00:00:00")),
                           _row("bedside_visits", case_id="C2", case_status="CD2", treatment_provided="YES",
                                crt_usr="U1", crt_dt=ts("2026-02-01 00:00:00"))],
        "discharge_feedback": [_row("discharge_feedback", case_id="C1", mithra_service_satisfaction="Y",
                                    crt_dt=ts("2025-05-15 00:00:00")),
                               _row("discharge_feedback", case_id="D2", crt_dt=ts("2026-11-01 00:00:00"))],
        "discharges": [_row("discharges", case_id="D1", patient_district="Home District", sachivalayam_code="SC1",
                            sachivalayam_name="Secretariat One", cs_dis_dt=ts("2026-11-25 00:00:00")),
                       _row("discharges", case_id="D2", patient_district="Home District", sachivalayam_code="SC1",
                            sachivalayam_name="Secretariat One", cs_dis_dt=ts("2026-10-20 00:00:00"),
                            anm_push_date=ts("2026-10-22 12:00:00")),
                       _row("discharges", case_id="D3", patient_district="Home District", sachivalayam_code="SC1",
                            cs_dis_dt=ts("2026-11-30 00:00:00"))],
        "patient_transfers": [_row("patient_transfers", case_id="D2", district_id="D2", sachivalayam_id="SC2"),
                              _row("patient_transfers", case_id="D3")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_daily_feedback_decodes_answers(spark, root):
    (row,) = hospital_daily_feedback(spark, root).collect()
    assert row.ward_clean_freq == "Twice a day" and row.lunch_time == "Yes" and row.dinner_time is None
    assert row.staff_name == "Made Up" and row.feedback_fy == "FY25-26" and row.hospital_district == "District One"
    assert len(FEEDBACK_QUESTIONS) == 29


def test_bedside_scores_active_hospitals_only(spark, root):
    (row,) = bedside_visit_feedback(spark, root).collect()
    assert (row.case_id, row.treatment_provided, row.food_provided, row.facilities) == ("C1", 1, 0, None)
    assert row.case_status_name == "Registered" and row.visit_quarter == "Q4"


def test_coordinator_feedback(spark, root):
    (row,) = coordinator_service_feedback(spark, root).collect()
    assert (row.case_id, row.user_id, row.is_mithra_satisfied, row.patient_district) == ("C1", "U1", 1, "District Two")


def test_health_worker_feedback(spark, root):
    rows = {r.case_id: r for r in health_worker_feedback(spark, root, AS_OF).collect()}
    d1, d2, d3 = rows["D1"], rows["D2"], rows["D3"]
    assert (d1.is_case_pushed, d1.days_to_push, d1.is_transferred) == (1, 10.0, 0)
    assert (d1.final_district, d1.final_secretariat, d1.final_health_centre) == ("Home District", "Secretariat One",
                                                                               "Centre One")
    assert (d1.is_feedback_submitted, d1.days_to_feedback, d1.feedback_status) == (0, 6.0, "Within SLA")
    assert (d2.days_to_push, d2.final_district, d2.final_secretariat, d2.final_health_centre) == (
        2.5, "District Two", "Secretariat Two", "Centre Two")
    assert (d2.days_to_feedback, d2.feedback_status) == (12.0, "Beyond SLA")
    assert (d3.is_case_pushed, d3.is_transferred, d3.final_district, d3.final_secretariat) == (0, 1, None, None)
    assert d3.final_health_centre == "Centre One"
