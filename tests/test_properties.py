"""Property tests of the column expressions against plain Python: each
generated example is a whole column checked in one Spark job."""

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from casewise.functions import (amount_band, fiscal_quarter, fiscal_year, hours_between, key_child_number,
                                key_parent)
from casewise.functions.rules import amount_band_table

TIMES = st.datetimes(min_value=dt.datetime(1999, 1, 1), max_value=dt.datetime(2031, 12, 31))


def _fy(d: dt.datetime) -> str:
    start = d.year if d.month >= 4 else d.year - 1
    return f"FY{start % 100:02d}-{(start + 1) % 100:02d}"


def _quarter(d: dt.datetime) -> str:
    return f"Q{((d.month - 4) % 12) // 3 + 1}"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(TIMES, TIMES), min_size=1, max_size=200))
def test_calendar_expressions(spark, pairs):
    df = spark.createDataFrame([(a, b) for a, b in pairs], "a timestamp_ntz, b timestamp_ntz")
    got = df.select(fiscal_year("a").alias("fy"), fiscal_quarter("a").alias("q"),
                    hours_between("a", "b").alias("h")).collect()
    for (a, b), r in zip(pairs, got):
        assert r.fy == _fy(a) and r.q == _quarter(a)
        cut_a, cut_b = a.replace(minute=0, second=0, microsecond=0), b.replace(minute=0, second=0, microsecond=0)
        assert r.h == int((cut_b - cut_a).total_seconds() // 3600)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.decimals(min_value=0, max_value=2_000_000, places=2, allow_nan=False), min_size=1, max_size=200))
def test_amount_bands_follow_the_edges(spark, amounts):
    df = spark.createDataFrame([(a,) for a in amounts], "x decimal(18,2)")
    got = [r.band for r in df.select(amount_band("x").alias("band")).collect()]
    order = {label: i for label, i in amount_band_table()}
    for x, band in zip(amounts, got):
        if x < 50000:
            want = "Below 50000"
        elif x <= 100000:
            want = "50001-100000"
        elif x <= 500000:
            lo = int((x - Decimal("0.01")) // 50000) * 50000
            want = f"{lo + 1}-{lo + 50000}"
        elif x <= 1000000:
            want = "500001-1000000"
        else:
            want = "Above 1000000"
        assert band == want and band in order


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="AB0123/ ", max_size=12)), min_size=1, max_size=200))
def test_compound_keys(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = df.select(key_parent("k").alias("p"), key_child_number("k").alias("n")).collect()
    for k, r in zip(keys, got):
        if k is None:
            assert r.p is None
            continue
        assert r.p == k.split("/")[0]
        tail = k.split("/", 1)[1] if "/" in k else None
        want = int(tail) if tail is not None and tail.strip().isdigit() and tail.strip() == tail else None
        if want is not None:
            assert r.n == want


CARD_ROWS = st.lists(st.tuples(st.sampled_from(["HOT", "HOT", "HOT", "C1", "C2", None]),
                               st.integers(min_value=0, max_value=5 * 24 * 60)),
                     min_size=1, max_size=150)
