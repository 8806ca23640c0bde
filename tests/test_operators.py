"""Operators checked against plain-Python brute force on small built rows.

Rows include the awkward cases: NULL keys, ties, repeated rows, one key
holding most rows, cycles in a parent relation.
"""

import datetime as dt
import random

from pyspark.sql import functions as F

from casewise.operators.graph import ancestor_closure, connected_components
from casewise.operators.latest import latest_action_per_case, latest_per_key
from casewise.operators.quantiles import exact_quantiles
from casewise.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from casewise.plans.movement import distinct_actions


def _rows(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def _seq_rows(n=400, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        # one card holds about half the rows; some cards are NULL
        card = "HOT" if rnd.random() < 0.5 else rnd.choice(["A", "B", "C", None])
        t = base + dt.timedelta(hours=rnd.randint(0, 24 * 30))
        rows.append((f"c{i:04d}", card, t, rnd.choice(["S1", "S2", "M6"])))
    return rows


def test_distinct_actions_shuffle_only_what_is_asked(spark):
    # Made-up log rows: the second repeats the first; in the third a value stands in another column.
    base = ("c1", "f1", "CD1", "u1", 1, dt.datetime(2024, 1, 1), None, None, "seen", None)
    moved = (*base[:7], "seen", None, None)
    log = spark.createDataFrame([base, base, moved], "case_id string, case_fk string, act_id string, act_by string, act_order int, "
                                "crt_dt timestamp_ntz, apprv_amt double, surgery_id string, remarks string, load_dt timestamp_ntz")
    out = distinct_actions(log, ["case_id", "act_id"])
    assert _rows(out) == [("c1", "CD1")] * 2
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert all("remarks" not in line for line in plan.splitlines() if "Exchange" in line)


def test_exact_quantiles_at_all_sizes_of_values(spark):
    rnd = random.Random(5)
    rows = [(k, rnd.choice([-1, 1]) * rnd.randrange(2 ** rnd.choice([3, 20, 44, 59]))) for k in ("a", "b", None) for _ in range(101)]
    rows += [("a", None), ("c", None), ("d", 7), *[("e", 5)] * 9, ("e", 6)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r.k: (r.half, r.most) for r in exact_quantiles(df, ["k"], "v", {"half": 50, "most": 90}).collect()}
    want = {}
    for k in ("a", "b", None, "d", "e"):
        values = sorted(v for x, v in rows if x == k and v is not None)
        want[k] = tuple(values[-(-len(values) * p // 100) - 1] for p in (50, 90))
    assert got == want


def test_latest_per_key_ties_and_nulls(spark):
    t1, t2 = dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 1, 10)
    rows = [("a", "X", 1, t1), ("a", "Y", 2, t2), ("a", "Z", 3, t2), ("a", "W", 4, None),
            ("b", "X", 1, None), ("c", "Q", 1, t1), ("c", "Q", 1, t1)]
    df = spark.createDataFrame(rows, "case_id string, act_id string, act_order int, crt_dt timestamp_ntz")
    ties = _rows(latest_per_key(df, ["case_id"], [F.col("crt_dt").desc()], True, "crt_dt"), ["case_id", "act_id"])
    assert ties == [("a", "Y"), ("a", "Z"), ("c", "Q"), ("c", "Q")]
    one = _rows(latest_action_per_case(df), ["case_id", "act_id", "act_order"])
    assert one == [("a", "Z", 3), ("c", "Q", 1)]


def test_ancestor_closure_with_cycle(spark):
    edges = [("v1", "m1"), ("v2", "m1"), ("m1", "d1"), ("d1", "s1"), ("x", "y"), ("y", "x"), ("z", None)]
    df = spark.createDataFrame(edges, "child string, parent string")
    got = _rows(ancestor_closure(df), ["node", "ancestor", "hops"])
    parent = {}
    for c, p in edges:
        if p is not None:
            parent.setdefault(c, set()).add(p)
    want = set()
    for start in parent:
        seen, frontier, hops = {}, {start}, 0
        while frontier:
            hops += 1
            nxt = set()
            for n in frontier:
                for p in parent.get(n, ()):
                    if p != start and p not in seen:
                        seen[p] = hops
                        nxt.add(p)
            frontier = nxt
        want |= {(start, a, h) for a, h in seen.items()}
    assert got == sorted(want)


def test_connected_components_brute_force(spark):
    rnd = random.Random(11)
    links = [(f"p{rnd.randint(0, 60):02d}", f"k{rnd.randint(0, 40):02d}") for _ in range(70)]
    links += [(f"p{i:02d}", "hub") for i in range(61, 75)]
    df = spark.createDataFrame(links, "node string, key string")
    got = dict(_rows(connected_components(df, "node", "key")))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_key = {}
    for n, k in links:
        by_key.setdefault(k, []).append(n)
    for nodes in by_key.values():
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = {n for n, _ in links}
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    want = {n: min(members) for members in comp.values() for n in members}
    assert got == want


def test_approx_distinct_exact_for_small_groups(spark):
    rnd = random.Random(5)
    rows = [("big", f"u{rnd.randint(0, 5000)}") for _ in range(20000)]
    rows += [(g, f"u{rnd.randint(0, 30)}") for g in ["s1", "s2", None] for _ in range(100)]
    df = spark.createDataFrame(rows, "g string, u string")
    got = {r["g"]: r["n"] for r in approx_distinct(df, ["g"], "u", "n").collect()}
    exact = {}
    for g, u in rows:
        exact.setdefault(g, set()).add(u)
    for g in ["s1", "s2", None]:
        assert got[g] == len(exact[g])
    assert abs(got["big"] - len(exact["big"])) <= 0.05 * len(exact["big"])


def test_quantiles_and_heavy_hitters(spark):
    rnd = random.Random(9)
    vals = [rnd.randint(0, 1000) for _ in range(5000)]
    df = spark.createDataFrame([("q", v) for v in vals], "g string, v int")
    r = approx_quantiles(df, ["g"], "v", [0.5, 0.9], ["p50", "p90"]).collect()[0]
    s = sorted(vals)
    assert r["n"] == 5000
    assert abs(r["p50"] - s[2500]) <= 1
    assert abs(r["p90"] - s[4500]) <= 1

    users = ["bot"] * 3000 + [f"u{i % 97}" for i in range(7000)] + [None] * 500
    hf = spark.createDataFrame([(u,) for u in users], "act_by string")
    got = _rows(heavy_hitters(hf, "act_by", 0.02, "n"))
    total = len(users)
    want = sorted((u, users.count(u)) for u in set(users) if u is not None and users.count(u) >= 0.02 * total)
    assert got == want


def test_conform_union_stacks_unlike_rosters(spark):
    from pyspark.sql import types as T

    from casewise.operators.rosters import conform_union

    schema = T.StructType([T.StructField("hosp_id", T.StringType()), T.StructField("roster", T.StringType()),
                           T.StructField("person_name", T.StringType()), T.StructField("beds", T.IntegerType())])
    # Made-up doctor and speciality rows.
    doctors = spark.createDataFrame([("H1", "Dr A", "x"), ("H2", None, "y")], "hosp_id string, person_name string, other string")
    specs = spark.createDataFrame([("H1", 5)], "hosp_id string, beds bigint")
    out = conform_union({"doctors": doctors, "specialities": specs}, schema)
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in schema]
    assert sorted(out.collect(), key=str) == sorted([("H1", "doctors", "Dr A", None), ("H2", "doctors", None, None),
                                                     ("H1", "specialities", None, 5)], key=str)


def test_resolve_codes_falls_back_one_level(spark):
    from casewise.operators.locations import resolve_codes
    from casewise.sources.schemas import SCHEMAS

    # Made-up location tree: state S, district D, mandal M, village V.
    locs = spark.createDataFrame([("S", "State", None, None, "LH1", None), ("D", "Dist", "S", None, "LH6", None),
                                  ("M", "Mandal", "D", None, "LH7", None), ("V", "Village", "M", None, "LH8", None)],
                                 SCHEMAS["locations"])
    rows = spark.createDataFrame([(1, "V", "M", "D"), (2, "V", "X", "D"), (3, "V", "M", "X"), (4, "X", "X", "X"),
                                  (5, None, None, None)], "id int, v string, m string, d string")
    out = {r.id: (r.p_mandal, r.p_district, r.p_state)
           for r in resolve_codes(rows, locs, "v", "m", "d", "p_").collect()}
    assert out == {1: ("Mandal", "Dist", "State"), 2: ("Mandal", "Dist", "State"), 3: ("Mandal", "Dist", None),
                   4: (None, None, None), 5: (None, None, None)}


def test_household_links_on_cards_and_health_ids(spark):
    import os
    import tempfile

    from casewise.plans.directory import household_identity_components
    from casewise.sources.schemas import SCHEMAS

    def patient(pid, card, uhid):
        row = {f: None for f in SCHEMAS["patients"].fieldNames()}
        row.update(patient_id=pid, ration_card_no=card, uhidvalue=uhid)
        return tuple(row[f] for f in SCHEMAS["patients"].fieldNames())

    # Made-up patients: P1-P2 share a family card (one with spaces), P2-P3 a
    # health id, P4-P5 only the placeholder card, P6 has nothing.
    rows = [patient("P1", "F1/1", None), patient("P2", " F1/2 ", "U9"), patient("P3", "F7/1", "U9"),
            patient("P4", "CMCO", None), patient("P5", "CMCO/2", None), patient("P6", None, None)]
    root = tempfile.mkdtemp(prefix="households-")
    spark.createDataFrame(rows, SCHEMAS["patients"]).write.parquet(os.path.join(root, "patients.parquet"))
    got = {r.patient_id: (r.household_id, r.household_size)
           for r in household_identity_components(spark, root).collect()}
    assert got == {"P1": ("P1", 3), "P2": ("P1", 3), "P3": ("P1", 3), "P4": ("P4", 1), "P5": ("P5", 1),
                   "P6": ("P6", 1)}
