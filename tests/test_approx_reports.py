"""Approximate reports and household components against exact answers
computed on DuckDB over the same tables, within the stated tolerances."""

import pytest

from casewise.plans.directory import household_identity_components
from casewise.plans.registry import (approx_claim_wait_quantiles, approx_distinct_patients_by_district,
                                     heavy_hitter_reviewers)
from conftest import data_dir
from sql_compare import duckdb_connection

FY = ("'FY' || lpad(CAST((year(c.case_regn_date) - CASE WHEN month(c.case_regn_date) <= 3 THEN 1 ELSE 0 END) % 100 "
      "AS VARCHAR), 2, '0') || '-' || lpad(CAST((year(c.case_regn_date) - CASE WHEN month(c.case_regn_date) <= 3 "
      "THEN 1 ELSE 0 END + 1) % 100 AS VARCHAR), 2, '0')")
TABLE_SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_distinct_patients_within_five_percent(spark, tables):
    folder = data_dir(tables)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duckdb_connection(folder).sql(
        f"SELECT p.district_code, {FY}, count(DISTINCT c.case_patient_no), count(*) FROM cases c "
        f"LEFT JOIN patients p ON p.patient_id = c.case_patient_no GROUP BY ALL").fetchall()}
    got = {(r.district_code, r.fiscal_year): (r.patients_est, r.cases)
           for r in approx_distinct_patients_by_district(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, (n, cases) in exact.items():
        est, got_cases = got[k]
        assert got_cases == cases
        assert est == n if n <= 100 else abs(est - n) <= 0.05 * n


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_wait_quantiles_within_one_percent_rank(spark, tables):
    folder = data_dir(tables)
    got = {r.claim_pending_by: r for r in approx_claim_wait_quantiles(spark, folder, "2026-12-01 00:00:00").collect()}
    owners = {"CEX": ["CD90", "CD0490"], "CPD": ["CD118", "CD384", "CD15741"],
              "CTD": ["CD1181", "CD1182", "CD1194", "CD1195", "CD1197"], "JEO": ["CD1186", "CD1193"],
              "EO": ["CD1185", "CD1191", "CD1192", "CD119"], "CEO": ["CD354", "CD1354", "CDP1354"]}
    con = duckdb_connection(folder)
    assert set(got) == {o for o, codes in owners.items() if con.sql(
        f"SELECT count(*) FROM cases WHERE case_status IN ({', '.join(repr(c) for c in codes)})").fetchall()[0][0]}
    for owner, codes in owners.items():
        hours = sorted(r[0] for r in con.sql(
            f"SELECT date_diff('hour', lst_upd_dt, TIMESTAMP '2026-12-01 00:00:00') FROM cases "
            f"WHERE case_status IN ({', '.join(repr(c) for c in codes)})").fetchall())
        if not hours:
            continue
        r = got[owner]
        n = len(hours)
        assert r.n == n
        for value, q in ((r.p50_hours, 0.5), (r.p90_hours, 0.9)):
            ranks = [i + 1 for i, h in enumerate(hours) if h == value]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_heavy_hitters_bounds(spark, tables):
    folder = data_dir(tables)
    con = duckdb_connection(folder)
    total = con.sql("SELECT count(*) FROM case_audit").fetchall()[0][0]
    exact = dict(con.sql("SELECT act_by, count(*) FROM case_audit WHERE act_by IS NOT NULL GROUP BY 1").fetchall())
    got = {r.act_by: r.actions_est for r in heavy_hitter_reviewers(spark, folder).collect()}
    for user, n in exact.items():
        if n >= 0.02 * total:
            assert user in got
        if n < 0.015 * total:
            assert user not in got
    for user, est in got.items():
        assert abs(est - exact[user]) <= 0.005 * total
    assert max(exact, key=exact.get) in got


def _components_brute_force(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for pid, card, uhid in rows:
        find(pid)
        if card is not None:
            fam = card.strip().split("/")[0].strip()
            if fam not in ("CMCO", "ARG", "NOARG"):
                by_key.setdefault(("card", fam), []).append(pid)
        if uhid is not None:
            by_key.setdefault(("uhid", uhid), []).append(pid)
    for members in by_key.values():
        for m in members[1:]:
            union(members[0], m)
    groups = {}
    for pid in parent:
        groups.setdefault(find(pid), []).append(pid)
    return {pid: (min(g), len(g)) for g in groups.values() for pid in g}


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_household_components_match_union_find(spark, tables):
    folder = data_dir(tables)
    rows = duckdb_connection(folder).sql("SELECT patient_id, ration_card_no, uhidvalue FROM patients").fetchall()
    want = _components_brute_force(rows)
    got = {r.patient_id: (r.household_id, r.household_size)
           for r in household_identity_components(spark, folder).collect()}
    assert got == want
