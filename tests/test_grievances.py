"""Grievance and flag routing on hand-built tables (all ids, names and
complaints are made up for the test)."""

import datetime as dt
from decimal import Decimal as D
import os
import tempfile

import pytest

from casewise.plans.grievances import flagged_case_routing, grievance_and_flag_routing, grievance_routing
from casewise.sources.schemas import SCHEMAS

HOME = "Home State"


def ts(text):
    return dt.datetime.fromisoformat(text)


def _case(case_id, hosp):
    row = {f: None for f in SCHEMAS["cases"].fieldNames()}
    row.update(case_id=case_id, case_hosp_code=hosp)
    return tuple(row[f] for f in SCHEMAS["cases"].fieldNames())


def _grievance(gid, case_id, hosp, nature, amount, when="2024-01-01 10:00:00"):
    amount = None if amount is None else D(amount)
    return (gid, case_id, hosp, "SRC", "TYP", nature, "ST1", "CALL", None, None, "U1", None, ts(when), amount)


@pytest.fixture(scope="module")
def root(spark):
    folder = tempfile.mkdtemp(prefix="grievances-")
    tables = {
        "locations": [("S1", "Home State", None, None, "LH1", None), ("S2", "Other State", None, None, "LH1", None),
                      ("D1", "District One", "S1", None, "LH6", None), ("D2", "District Two", "S2", None, "LH6", None)],
        "hospitals": [("H1", "Home Hospital", "C", None, "D1", "Y", None, 10),
                      ("H2", "Away Hospital", "G", "DH", "D2", "Y", None, 10)],
        "cases": [_case("C1", "H2"), _case("C2", "H1"), _case("C3", "H1"), _case("C4", "H1")],
        "staff_users": [("U1", "E0001", "Made", "Up", None, "CEX", "Y")],
        "grievance_master": [("SRC", "Call centre"), ("TYP", "Complaint"), ("N1", "MONEY COLLECTION"),
                             ("N2", "DEATH CASE"), ("N3", "DENIAL OF TREATMENT"), ("N4", "OTHERS"), ("N5", "XYZ")],
        "code_names": [("ST1", "Open"), ("CDF1", "Forwarded after flagging"), ("CDF2", "Open flag"),
                       ("FT", "Excess billing")],
        "grievances": [
            _grievance("G1", "C1", "H1", "N1", 1000), _grievance("G2", None, "H1", "N1", 1000),
            _grievance("G3", None, "H1", "N1", 60000), _grievance("G4", None, "H1", "N2", None),
            _grievance("G5", None, "H1", "N3", None), _grievance("G6", None, "H1", "N3", None, "2020-12-15 00:00:00"),
            _grievance("G7", None, "H9", "N4", None), _grievance("G8", None, "H1", "N5", None)],
        "case_flags": [
            ("F1", "C2", None, "FT", "CDF2", "U1", "U1", "Y", ts("2023-12-01 00:00:00"), ts("2024-01-01 00:00:00")),
            ("F2", "C2", None, "FT", "CDF1", "U1", "U1", "Y", ts("2023-12-02 00:00:00"), ts("2024-02-01 00:00:00")),
            ("F3", "C3", None, "FT", "CDF2", "U1", "U1", "Y", ts("2023-12-01 00:00:00"), ts("2024-01-01 00:00:00")),
            ("F4", "C1", None, "FT", "CDF2", "U1", "U1", "Y", ts("2023-12-01 00:00:00"), ts("2024-01-01 00:00:00")),
            ("F5", "C4", None, "FT", "CDF2", "U1", "U1", "Y", ts("2020-11-30 00:00:00"), ts("2024-01-01 00:00:00"))],
        "case_flag_audit": [("C3", D(50000), ts("2024-01-01 00:00:00")), ("C3", D(10000), ts("2024-02-01 00:00:00")),
                            ("C2", D(5000), ts("2024-01-01 00:00:00"))],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_grievance_routing(spark, root):
    rows = {r.gr_seq_id: (r.hosp_id, r.hospital_state, r.committee)
            for r in grievance_routing(spark, root, home_state=HOME).collect()}
    assert rows == {"G1": ("H2", "Other State", "SDC"), "G2": ("H1", "Home State", "DDC"),
                    "G3": ("H1", "Home State", "SDC"), "G4": ("H1", "Home State", "SDC"),
                    "G5": ("H1", "Home State", "DDC"), "G7": ("H9", None, "SDC"),
                    "G8": ("H1", "Home State", None)}


def test_flag_routing(spark, root):
    rows = {r.case_id: (r.flg_id, r.amount, r.committee)
            for r in flagged_case_routing(spark, root, home_state=HOME).collect()}
    assert rows == {"C2": ("F2", 5000, "SDC"), "C3": ("F3", 10000, "DDC"), "C1": ("F4", None, "SDC")}


def test_stacked(spark, root):
    out = grievance_and_flag_routing(spark, root, home_state=HOME)
    assert out.filter("record_type = 'Grievance'").count() == 7
    assert out.filter("record_type = 'Flag'").count() == 3
