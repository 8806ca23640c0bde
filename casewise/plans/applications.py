"""Hospital applications waiting in the empanelment workflow.

A hospital applies to join the network (empanelment) and later to add
specialities (speciality inclusion). Each application carries the status of
both workflows; the stage that holds it follows from the status code, the
wait is measured from its last update, and the SLA allows two days at every
stage but the district inspection, which has seven.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions import code_owner, days_from_hours
from casewise.operators.backlog import waiting_hours
from casewise.operators.sla import sla_class
from casewise.plans import rules as R
from casewise.sources import warehouse

# Stage holding an application, by status code (first match wins; CD4457 is
# listed under two stages and counts under the first).
EMPANELMENT_STAGES = {
    "Total Applications Registered - DyEO NT": ["CD385"],
    "Dy EO NT Pending / Approved - DyEO T": ["CD2308", "CD2408"],
    "DYEO- T Pending / Approved / EO EMP Pending Updated / Recommended Inspection by MCEC - EO EMP":
        ["CD2508", "CD2608", "CD4466", "CD3008"],
    "Recomenedd Reject by EO EMP / Application Registered / Pending Updated - EC Pre Inspection": ["CD2808", "CD386"],
    "Inspection Assigned - DC": ["CD466"],
    "Inspection Done / Pending Updated / CEO sent back - EC Post Inspection": ["CD391", "CD4457"],
    "EC Recomended for CEO Approval - CEO": ["CD2001"],
    "Awaiting for MOU submission - Hospital User": ["CD2002"],
    "EO EMP kept Pending / EC Preinspection kept Pending / EC Post Inspection Kept Pending - Network Hospital User":
        ["CD4465", "CD4457"],
}
INSPECTION_STAGE = "Inspection Assigned - DC"
SLA_DAYS = 2
INSPECTION_SLA_DAYS = 7
WITHIN_SLA = "Within SLA Application"
BEYOND_SLA = "Beyond SLA Application"

# (application type, status column) of the two workflows.
WORKFLOWS = [("Empanelment", "status"), ("Speciality inclusion", "enhanced_status")]


def empanelment_backlog(spark: SparkSession, source, as_of: str = R.DEFAULT_AS_OF) -> DataFrame:
    """Pending applications of both workflows: stage, status name, days since
    the last update (hour boundaries / 24, one decimal) and SLA class."""
    t = warehouse(spark, source)
    apps = t.empanelment_applications
    names = t.code_names.select(F.col("cmb_dtl_id").alias("_status"), F.col("cmb_dtl_name").alias("status_name"))
    parts = []
    for kind, status_col in WORKFLOWS:
        stage = code_owner(status_col, EMPANELMENT_STAGES)
        part = (apps.withColumn("pending_stage", stage).filter(F.col("pending_stage").isNotNull())
                .select(F.lit(kind).alias("application_type"), "hospinfo_id", "hosp_name", "hosp_bed_strength",
                        F.col(status_col).alias("_status"), F.col("upd_dt").alias("last_upd_dt"), "pending_stage",
                        days_from_hours(waiting_hours("upd_dt", as_of), 1).alias("waiting_days")))
        parts.append(part)
    rows = parts[0].unionByName(parts[1]).join(names, "_status", "left")
    sla = sla_class("pending_stage", "waiting_days", {INSPECTION_STAGE: INSPECTION_SLA_DAYS}, SLA_DAYS,
                    WITHIN_SLA, BEYOND_SLA)
    return rows.select("application_type", "hospinfo_id", "hosp_name", "hosp_bed_strength",
                       F.col("_status").alias("status"), "status_name", "last_upd_dt", "pending_stage",
                       "waiting_days", sla.alias("sla_class"))
