"""Validated ingest: typed curated tables and a quarantine with reasons.

The raw extracts are built here with made-up ids; some values are broken on
purpose (text in an amount column, missing required fields, a key used by
two different rows, log rows of an unknown case).
"""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from casewise.sources.ingest import flag_duplicate_keys, flag_orphans, ingest_case_extracts, typed_with_reasons
from casewise.sources.schemas import SCHEMAS

T = dt.datetime(2024, 5, 1, 10, 0, 0)


def _cases_raw(spark):
    # Same columns as the declared schema, but amounts arrive as text.
    fields = [(f.name, "string" if f.dataType.simpleString().startswith("decimal") else f.dataType.simpleString())
              for f in SCHEMAS["cases"].fields]
    ddl = ", ".join(f"{n} {t}" for n, t in fields)

    def case(cid, sk, amount, patient="P1", hosp="H1"):
        row = {n: None for n, _ in fields}
        row.update(case_id=cid, case_sk=sk, case_no=f"N{sk}", case_hosp_code=hosp, case_patient_no=patient,
                   case_regn_date=T, crt_usr="u1", lst_upd_dt=T, tot_pckg_amt=amount)
        return tuple(row[n] for n, _ in fields)

    rows = [case("C1", 1, "1000.50"), case("C2", 2, "abc"), case("C3", 3, "10", patient=None),
            case("C4", 4, "20"), case("C4", 4, "20"), case("C5", 5, "30"), case("C5", 6, "31")]
    return spark.createDataFrame(rows, ddl)


def _audit_raw(spark):
    rows = [("C1", 1, "CD2", "u1", 1, T, None, None, "made-up remark", T),
            ("C9", 9, "CD2", "u1", 1, T, None, None, None, T),
            ("C1", 1, None, "u1", 2, T, None, None, None, T)]
    return spark.createDataFrame(rows, SCHEMAS["case_audit"])


def test_ingest_of_clean_tables_keeps_every_row(spark, sf_small):
    summary = ingest_case_extracts(spark, sf_small).collect()
    curated = {r.table: r.rows for r in summary if r.status == "curated"}
    for table in ["cases", "patients", "case_lines", "case_audit", "followups"]:
        assert curated[table] == spark.read.parquet(os.path.join(sf_small, f"{table}.parquet")).count()
    assert [r for r in summary if r.status == "quarantined"] == []


def test_log_rows_are_not_shuffled_to_find_orphans(spark):
    log = typed_with_reasons(_audit_raw(spark), "case_audit")
    checked = flag_orphans(log, spark.createDataFrame([("C1",), ("C1",), ("C2",)], "case_id string"))
    assert "Exchange hashpartitioning" not in checked._jdf.queryExecution().toString()
    assert sorted((r.case_id, list(r._reasons)) for r in checked.select("case_id", "_reasons").collect()) == [
        ("C1", []), ("C1", ["missing:act_id"]), ("C9", ["orphan_case"])]


def test_many_repeated_keys_give_the_same_flags(spark, monkeypatch):
    raw = typed_with_reasons(_cases_raw(spark), "cases")
    nameless = _cases_raw(spark).filter("case_id IN ('C1', 'C4')").withColumn("case_id", F.lit(None).cast("string"))
    raw = raw.union(typed_with_reasons(nameless, "cases"))
    columns = [c for c in raw.columns if c.startswith("_raw_")]
    found = []
    for small in (500_000, 0):
        monkeypatch.setattr("casewise.sources.ingest.SMALL", small)
        found.append(sorted(map(str, flag_duplicate_keys(raw, "case_id", columns).collect())))
    assert found[0] == found[1] and len(found[0]) == 8  # C4 and its nameless copy are folded
