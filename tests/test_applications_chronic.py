"""Empanelment applications and chronic out-patient cases on hand-built tables.

Hospitals, applications, chronic cases and patients below are made up for
the test; the clock is fixed at 2026-12-01 00:00.
"""

import datetime as dt
import os
import tempfile

import pytest

from casewise.plans.applications import empanelment_backlog
from casewise.plans.chronic import chronic_backlog, chronic_case_register
from casewise.sources.schemas import SCHEMAS

AS_OF = "2026-12-01 00:00:00"


def ts(text):
    return dt.datetime.fromisoformat(text)


def _case(number, status, registered, changed, patient):
    return (number, f"N{number}", "H1", status, ts(registered), None, None, None, None, None, ts(changed), *patient)


@pytest.fixture(scope="module")
def root(spark):
    folder = tempfile.mkdtemp(prefix="wider-")
    tables = {
        "locations": [("S1", "State One", None, None, "LH1", None), ("D1", "District One", "S1", None, "LH6", None),
                      ("D2", "District Two", "S1", None, "LH6", None)],
        "hospitals": [("H1", "Hospital One", "C", None, "D1", "Y", None, 100)],
        "code_names": [("CD466", "Inspection assigned"), ("CD404", "Pending with executive")],
        "empanelment_applications": [
            ("A1", "H1", "Hosp A1", 50, "M1", "CD466", None, ts("2026-11-26 00:00:00")),
            ("A2", None, "Hosp A2", 60, None, "CD385", "CD2001", ts("2026-11-28 12:00:00")),
            ("A3", None, "Hosp A3", 70, None, "CD4457", None, ts("2026-11-30 00:30:00")),
            ("A4", None, "Hosp A4", 80, None, "CD999", None, ts("2026-11-01 00:00:00")),
            ("A5", None, "Hosp A5", 90, None, "CD466", None, ts("2026-11-23 00:00:00"))],
        "chronic_cases": [
            _case("C1", "CD404", "2025-05-01", "2026-11-28", ("F1/1", "E1", "Made Up One", "P", "0", 60, "F", "D1", "D2")),
            _case("C1", "CD404", "2025-05-01", "2026-11-28", ("F1/1", "E1", "Made Up One", "P", "0", 60, "F", "D1", "D2")),
            _case("C2", "CD407", "2026-02-01", "2026-11-01", ("F2/2", "E2", "Made Up Two", "E", "3", 40, "M", "D1", "D2")),
            _case("C3", "CD409", "2026-06-01", "2026-11-24", (None,) * 9),
            _case("C4", "CD4", "2026-06-01", "2026-11-24", (None,) * 9)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_empanelment_backlog(spark, root):
    rows = {(r.application_type, r.hospinfo_id): (r.pending_stage[:20], r.waiting_days, r.sla_class)
            for r in empanelment_backlog(spark, root, AS_OF).collect()}
    assert rows == {
        ("Empanelment", "A1"): ("Inspection Assigned ", 5.0, "Within SLA Application"),
        ("Empanelment", "A2"): ("Total Applications R", 2.5, "Beyond SLA Application"),
        ("Speciality inclusion", "A2"): ("EC Recomended for CE", 2.5, "Beyond SLA Application"),
        ("Empanelment", "A3"): ("Inspection Done / Pe", 1.0, "Within SLA Application"),
        ("Empanelment", "A5"): ("Inspection Assigned ", 8.0, "Beyond SLA Application"),
    }


def test_chronic_backlog_matrix(spark, root):
    rows = [tuple(r) for r in chronic_backlog(spark, root, AS_OF).collect()]
    assert rows == [("<= 7 days", 2, 1, 0, 0, 1, 0, 0, 0), ("> 7 days", 0, 0, 0, 0, 0, 1, 1, 0)]


def test_chronic_register(spark, root):
    rows = chronic_case_register(spark, root).collect()
    assert sorted(r.chronic_id for r in rows) == ["C1", "C1", "C2", "C3"]
    by_id = {r.chronic_id: r for r in rows}
    assert by_id["C1"].patient_district_final == "District One"
    assert by_id["C2"].patient_district_final == "District Two"
    assert by_id["C1"].is_dependent == 0 and by_id["C2"].is_dependent == 1
    assert by_id["C1"].fiscal_year == "FY25-26" and by_id["C2"].quarter == "Q4"
    assert by_id["C1"].chronic_status_name == "Pending with executive"
    assert by_id["C3"].patient_district_final is None
