"""Enrolment details on hand-built tables (people, ids and cards are made up
for the test)."""

import datetime as dt
import os
import tempfile

import pytest

from casewise.plans.enrolment import common_programme_members, enrolment_details
from casewise.sources.schemas import SCHEMAS


def ts(text):
    return dt.datetime.fromisoformat(text)


def _row(table, **values):
    row = {f: None for f in SCHEMAS[table].fieldNames()}
    row.update(values)
    return tuple(row[f] for f in SCHEMAS[table].fieldNames())


@pytest.fixture(scope="module")
def root(spark):
    folder = tempfile.mkdtemp(prefix="enrolment-")
    tables = {
        "locations": [_row("locations", loc_id="S1", loc_name="State", loc_hdr_id="LH1"),
                      _row("locations", loc_id="D1", loc_name="District One", loc_parnt_id="S1", loc_hdr_id="LH6")],
        "code_names": [_row("code_names", cmb_dtl_id="CD3020", cmb_dtl_name="Card issued"),
                       _row("code_names", cmb_dtl_id="CD3023", cmb_dtl_name="Pensioner")],
        "enrolments": [_row("enrolments", emp_code="E1", enroll_prnt_id="OLD", emp_type="CD3023",
                            crt_dt=ts("2020-01-01 10:00:00")),
                       _row("enrolments", emp_code="E1", enroll_prnt_id="NEW", emp_type="CD3023", emp_hdist="D1",
                            crt_dt=ts("2021-01-01 10:00:00")),
                       _row("enrolments", emp_code="E2", enroll_prnt_id="H2", emp_type="CD3099",
                            crt_dt=ts("2021-01-01 10:00:00"))],
        "enrolment_family": [
            _row("enrolment_family", enroll_id="M1", enroll_prnt_id="NEW", aadhar_id="111", enroll_status="CD3016",
                 enroll_sno=0, enroll_gender="F", crt_dt=ts("2021-01-02 00:00:00")),
            _row("enrolment_family", enroll_id="M2", enroll_prnt_id="NEW", aadhar_id="222", enroll_status="CD3020",
                 enroll_relation="4", crt_dt=ts("2021-01-02 00:00:00"), lst_upd_dt=ts("2021-02-01 00:00:00")),
            _row("enrolment_family", enroll_id="M0", enroll_prnt_id="OLD", aadhar_id="000"),
            _row("enrolment_family", enroll_id="M3", enroll_prnt_id="H2", enroll_status="CD3016",
                 enroll_relation="0")],
        "journalist_enrolments": [_row("journalist_enrolments", journal_code="J1", journal_enroll_prnt_id="JH",
                                       enrolled_date=ts("2022-01-01 00:00:00"))],
        "journalist_family": [_row("journalist_family", journal_enroll_id="JM1", journal_enroll_prnt_id="JH",
                                   aadhar_id="222", enroll_status="CD6105", crt_dt=ts("2022-01-02 00:00:00"))],
        "identity_registry": [_row("identity_registry", aadhar_no="222", uhid="UH2", list_name="A"),
                              _row("identity_registry", aadhar_no="222", uhid="UH2", list_name="B"),
                              _row("identity_registry", aadhar_no="999", uhid="UH9", list_name="A")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_enrolment_details(spark, root):
    rows = {r.member_id: r for r in enrolment_details(spark, root).collect()}
    assert set(rows) == {"M1", "M2", "M3", "JM1"}          # M0 belongs to an older enrolment version
    m1, m2, m3, j = rows["M1"], rows["M2"], rows["M3"], rows["JM1"]
    assert (m1.is_dependent, m1.is_card_generated, m1.gender, m1.home_district) == (0, 1, "Female", "District One")
    assert (m2.is_dependent, m2.is_card_generated, m2.card_generated_date) == (1, 1, ts("2021-02-01 00:00:00"))
    assert (m3.is_dependent, m3.is_card_generated, m3.card_generated_date) == (0, 0, None)
    assert m1.enrolled_date == ts("2021-01-01 00:00:00") and m1.member_type_name == "Pensioner"
    assert (j.programme, j.is_card_generated, j.in_both_programmes, j.department) == ("Journalist", 1, 1, None)
    assert (m1.in_both_programmes, m2.in_both_programmes) == (0, 1)


def test_common_members(spark, root):
    rows = [(r.member_id, r.uhid) for r in common_programme_members(spark, root).collect()]
    assert rows == [("M2", "UH2")]
