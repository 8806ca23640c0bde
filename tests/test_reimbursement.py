"""Reimbursement registers and audit on hand-built tables (claims, people and
hospitals are made up for the test)."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest

from casewise.plans.reimbursement import reimbursement_audit_log, reimbursement_registers
from casewise.sources.schemas import SCHEMAS


def ts(text):
    return dt.datetime.fromisoformat(text)


def _row(table, **values):
    row = {f: None for f in SCHEMAS[table].fieldNames()}
    row.update(values)
    return tuple(row[f] for f in SCHEMAS[table].fieldNames())


@pytest.fixture(scope="module")
def root(spark):
    folder = tempfile.mkdtemp(prefix="reimbursement-")
    tables = {
        "locations": [_row("locations", loc_id="D1", loc_name="District One", loc_hdr_id="LH6")],
        "hospitals": [_row("hospitals", hosp_id="H1", hosp_name="Network Hospital", dist_id="D1")],
        "code_names": [_row("code_names", cmb_dtl_id="CD0011", cmb_dtl_name="Approved")],
        "specialities": [_row("specialities", dis_main_id="S1", dis_main_name="General Surgery")],
        "online_reimbursements": [
            _row("online_reimbursements", patient_seq="P1", claim_seq="R1", hospital_other_name="H1",
                 claim_status="CD0011", total_claimed_amount=D(1000), lst_upd_dt=ts("2024-03-01 00:00:00")),
            _row("online_reimbursements", patient_seq="P1", claim_seq="R1", hospital_other_name="H1",
                 claim_status="CD0011", total_claimed_amount=D(1000), lst_upd_dt=ts("2024-03-01 00:00:00")),
            _row("online_reimbursements", patient_seq="P2", claim_seq="R2", other_hosp_name="Clinic by the road",
                 claim_status="CD0099", lst_upd_dt=ts("2024-03-02 00:00:00"))],
        "offline_reimbursements": [
            _row("offline_reimbursements", patient_seq="P3", claim_seq="R3", hosp_name="H1",
                 ctd_net_admissble_amount=D(500), lst_upd_dt=ts("2024-04-01 00:00:00"))],
        "workflow_details": [_row("workflow_details", sno="1", transaction_id="P1", case_speciality="S1",
                                  submitted_dt=ts("2024-01-01 00:00:00"))],
        "reimbursement_audit": [
            _row("reimbursement_audit", claim_seq="R1", current_group_id="GP0003", case_status="CD605",
                 crt_usr="U1", crt_dt=ts("2024-02-01 00:00:00"), rec_status="C"),
            _row("reimbursement_audit", claim_seq="R1", current_group_id="GP0004", case_status="CD0011",
                 crt_usr="U1", crt_dt=ts("2024-02-20 00:00:00"), rec_status="C"),
            _row("reimbursement_audit", claim_seq="R1", current_group_id="GP9", case_status="CD0010",
                 crt_usr="U2", crt_dt=ts("2024-03-05 00:00:00"), rec_status="O")],
        "inward_register": [_row("inward_register", inward_id="IN1", crt_usr="U2", crt_dt=ts("2024-01-05 00:00:00")),
                            _row("inward_register", inward_id="IN2", crt_usr="U1", crt_dt=ts("2024-01-05 00:00:00"))],
        "scheme_users": [_row("scheme_users", user_id="U1", first_name="Made", last_name="Up", dsgn_id="DG1"),
                         _row("scheme_users", user_id="U2", first_name="Also", middle_name="M", last_name="Made",
                              dsgn_id="DG925")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_registers(spark, root):
    rows = {r.claim_number: r for r in reimbursement_registers(spark, root).collect()}
    assert sorted(rows) == ["R1", "R2", "R3"]                      # the repeated online row is folded
    r1, r2, r3 = rows["R1"], rows["R2"], rows["R3"]
    assert (r1.hosp_name, r1.hospital_district, r1.speciality_name) == ("Network Hospital", "District One",
                                                                        "General Surgery")
    assert (r1.claim_status_name, r1.claim_approved_date, r1.dispatched_date) == (
        "Approved", ts("2024-03-01 00:00:00"), ts("2024-02-20 00:00:00"))
    assert (r2.hosp_name, r2.claim_approved_date, r2.dispatched_date) == ("Clinic by the road", None, None)
    assert (r3.register, r3.hosp_name, r3.approved_amount) == ("offline", "Network Hospital", D("500.00"))


def test_audit_log(spark, root):
    rows = sorted(((r.claim_seq, r.role_name, r.mr_type, r.step_class, r.user_name)
                   for r in reimbursement_audit_log(spark, root).collect()), key=lambda r: tuple(map(str, r)))
    assert rows == sorted([("IN1", "a_REX", "offline", "inward", "Also M Made"),
                           ("R1", None, "online", "c_Pending", "Also M Made"),
                           ("R1", "c_CPD", "offline", "a_Verified", "Made  Up"),
                           ("R1", "g_CEO-MR", "online", "b_Approved", "Made  Up")], key=lambda r: tuple(map(str, r)))
