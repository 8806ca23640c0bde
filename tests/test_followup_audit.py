"""Follow-up audit parts of the executive and trust-doctor reports, on
made-up follow-up log rows over the sf0.01 cases."""

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from casewise.plans.activity import executive_action_indicators, followup_trust_doctor_actions
from casewise.sources import warehouse
from casewise.sources.schemas import SCHEMAS


def ts(text):
    return dt.datetime.fromisoformat(text)


def test_followup_parts(spark, sf_small):
    case_id = warehouse(spark, sf_small).cases.orderBy("case_id").first().case_id
    rows = [(f"{case_id}/1", "CD64", "made-up-fex", 1, ts("2024-05-01 10:00:00")),
            (f"{case_id}/1", "CD64", "made-up-fex", 1, ts("2024-05-01 10:00:00")),
            (f"{case_id}/1", "CD65", "made-up-ftd", 2, ts("2024-05-02 10:00:00")),
            (f"{case_id}/1", "CD65", "made-up-ftd2", 3, ts("2024-05-02 10:00:00")),
            (f"{case_id}/1", "CD65", "made-up-ftd", 1, ts("2024-05-01 09:00:00")),
            ("NO-SUCH-CASE/1", "CD65", "made-up-ftd", 1, ts("2024-05-01 09:00:00"))]
    audit = spark.createDataFrame(rows, SCHEMAS["followup_audit"])

    base = executive_action_indicators(spark, sf_small)
    with_fex = executive_action_indicators(spark, sf_small, audit)
    fex = with_fex.filter(F.col("is_fex_action") == 1).collect()
    assert with_fex.count() == base.count() + 1
    assert [(r.case_id, r.executive_id, r.action_quarter) for r in fex] == [(case_id, "made-up-fex", "Q1")]

    # The trust-doctor report reads the follow-up log from the table folder:
    # a copy of the sf0.01 tables with the made-up log added.
    folder = tempfile.mkdtemp(prefix="fu-audit-")
    for name in ("cases", "staff_users"):
        shutil.copy(os.path.join(sf_small, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    audit.write.parquet(os.path.join(folder, "followup_audit.parquet"))
    got = sorted((r.case_followup_id, r.doctor_id, r.action_taken_date)
                 for r in followup_trust_doctor_actions(spark, folder).collect())
    assert got == [(f"{case_id}/1", "made-up-ftd", ts("2024-05-02 10:00:00")),
                   (f"{case_id}/1", "made-up-ftd2", ts("2024-05-02 10:00:00"))]
