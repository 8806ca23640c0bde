"""Streaming jobs over the action log: stops, restarts, replays and late rows.

Small logs are built here (case ids, users and codes are made up for the
test), landed as several files, and the stored result is compared with a
brute-force computation over all rows at once.
"""

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest

from casewise.sources.schemas import SCHEMAS
from casewise.streaming.case_state import read_case_state_result, run_case_state_job

T0 = dt.datetime(2024, 1, 1, 8, 0, 0)


def _row(case, act, by, order, minutes, load_minutes, amt=None):
    crt = None if minutes is None else T0 + dt.timedelta(minutes=minutes)
    return (case, 1, act, by, order, crt, amt, None, "made-up remark", T0 + dt.timedelta(minutes=load_minutes))


# Three arrival files. Case A: its latest row arrives late in the third file.
# Case B: two actions tie at its latest time (one by a NULL user), one of them
# repeated exactly in a later file. Case C: only an undated row plus one dated.
# Case D: a late row older than what is already known.
FILES = [
    [_row("A", "CD1", "u1", 1, 0, 1), _row("A", "CD2", "u2", 2, 60, 61), _row("B", "CD1", "u1", 1, 5, 6),
     _row("D", "CD5", "u3", 3, 300, 301)],
    [_row("B", "CD7", "u2", 2, 90, 91), _row("B", "CD8", None, 3, 90, 92), _row("C", "CD9", "u4", 1, None, 93),
     _row("C", "CD3", "u4", 2, 10, 94)],
    [_row("B", "CD7", "u2", 2, 90, 91), _row("A", "CD4", "u1", 3, 120, 5000), _row("D", "CD6", "u3", 1, 30, 5001),
     _row("A", "CD2", "u2", 2, 60, 61)],
]


def _land(spark, folder, rows, i):
    spark.createDataFrame(rows, SCHEMAS["case_audit"]).coalesce(1).write.parquet(os.path.join(folder, f"f{i:02d}"))


def _brute(rows):
    df = pd.DataFrame(rows, columns=SCHEMAS["case_audit"].fieldNames())
    return df[df["crt_dt"].notna()], df


def _expected(job, rows):
    dated, all_rows = _brute(rows)
    if job == "latest_case_action":
        top = dated.groupby("case_id")["crt_dt"].transform("max")
        out = dated[dated["crt_dt"] == top][["case_id", "act_id", "act_by", "crt_dt"]].drop_duplicates()
        return sorted(tuple(None if pd.isna(v) else v for v in r) for r in out.itertuples(index=False))
    if job == "current_status_counts":
        ordered = dated.sort_values(["case_id", "crt_dt", "act_order", "act_id"])
        current = ordered.groupby("case_id").tail(1)
        return sorted(current.groupby("act_id").size().items())
    distinct = all_rows.astype(str).drop_duplicates().index
    dedup = all_rows.loc[distinct]
    dedup = dedup[dedup["crt_dt"].notna()].copy()
    dedup["hour_start"] = pd.to_datetime(dedup["crt_dt"]).dt.floor("h")
    g = dedup.groupby(["hour_start", "act_id"])
    return sorted((h.to_pydatetime(), a, n, c) for (h, a), n, c in
                  zip(g.size().index, g.size().values, g["case_id"].nunique().values))


def _actual(spark, job, output):
    rows = read_case_state_result(spark, job, output).collect()
    if job == "latest_case_action":
        return sorted(tuple(r) for r in rows)
    if job == "current_status_counts":
        return sorted((r.act_id, r.cases) for r in rows)
    return sorted(tuple(r) for r in rows)


@pytest.mark.parametrize("job", ["latest_case_action", "current_status_counts", "hourly_action_counts"])
def test_restart_and_late_rows_match_batch(spark, job):
    feed = tempfile.mkdtemp(prefix="feed-")
    output = tempfile.mkdtemp(prefix="state-")
    for i, rows in enumerate(FILES[:2]):
        _land(spark, feed, rows, i)
    run_case_state_job(spark, job, feed, output, files_per_trigger=1)
    assert _actual(spark, job, output) == _expected(job, FILES[0] + FILES[1])
    _land(spark, feed, FILES[2], 2)
    run_case_state_job(spark, job, feed, output, files_per_trigger=1)
    every = FILES[0] + FILES[1] + FILES[2]
    assert _actual(spark, job, output) == _expected(job, every)

    # A batch whose commit was lost (stop during the write) runs again on restart
    # and replaces its first attempt instead of adding to it.
    commits = os.path.join(output, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    run_case_state_job(spark, job, feed, output, files_per_trigger=1)
    assert _actual(spark, job, output) == _expected(job, every)


def test_result_independent_of_batching(spark):
    every = FILES[0] + FILES[1] + FILES[2]
    feed = tempfile.mkdtemp(prefix="feed-")
    _land(spark, feed, list(reversed(every)), 0)
    output = tempfile.mkdtemp(prefix="state-")
    run_case_state_job(spark, "latest_case_action", feed, output)
    assert _actual(spark, "latest_case_action", output) == _expected("latest_case_action", every)


def test_many_small_files_share_a_micro_batch(spark):
    every = [r for rows in FILES for r in rows]
    feed, output = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="state-")
    for i, row in enumerate(every):
        _land(spark, feed, [row], i)
    run_case_state_job(spark, "hourly_action_counts", feed, output, bytes_per_trigger=1 << 20)
    assert [n for n in os.listdir(os.path.join(output, "table")) if n.startswith("batch_id=")] == ["batch_id=0"]
    assert _actual(spark, "hourly_action_counts", output) == _expected("hourly_action_counts", every)


def test_state_lies_on_disk_whatever_the_session_uses(spark):
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    in_memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    feed, output = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="state-")
    _land(spark, feed, FILES[0], 0)
    spark.conf.set(name, in_memory)
    try:
        run_case_state_job(spark, "latest_case_action", feed, output)
        assert spark.conf.get(name) == in_memory
    finally:
        spark.conf.set(name, before)
    with open(os.path.join(output, "checkpoint", "offsets", "0")) as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
    assert _actual(spark, "latest_case_action", output) == _expected("latest_case_action", FILES[0])
