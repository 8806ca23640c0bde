"""Nightly rebuild of the stored reports and their freshness probe.

``rebuild_reports`` recomputes every report of ``REPORTS`` from the current
tables and stores it under ``<target>/<report>``, stamped with the run time
in ``last_refreshed_dt``. Each report is a versioned store: readers
(``read_report``) find the version before until the new one is whole, and a
report that fails keeps its old rows. Work many reports share (the set of cases that
reached approval, a pass over the whole action log) is computed once per
rebuild, stored under ``<target>/_shared`` and handed to every report. Reports are independent Spark jobs; a few run
at once from driver threads so small reports do not leave the cluster idle.

``report_freshness`` gives, per report, the latest stamp, the row count and a
status: ``fresh`` when stamped by the given run, ``stale`` when older, ``empty``
when stored without rows, ``missing`` when never stored and ``failed`` when the run could not rebuild
it (the error text is kept; a failing report does not stop the others). It reads
only the small version files, so it costs the same however large the reports are.
"""

from __future__ import annotations

import datetime as dt
import inspect
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions.calendar import as_timestamp
from casewise.operators.status import acted, reached_group
from casewise.plans import (activity, allowance, applications, backlog, chronic, cohorts, directory, flows, followups,
                            integrity, lifecycle, movement, registry, rosters, screening, spending, turnaround)
from casewise.plans import rules as R
from casewise.session import path_join, scratch_path
from casewise.sources import Warehouse, warehouse
from casewise.sources.versions import VersionedStore

STAMP = "last_refreshed_dt"

# Every stored report, by the name of its folder.
REPORTS: dict[str, Callable[..., DataFrame]] = {
    "preauth_backlog_matrix": backlog.preauth_backlog_matrix,
    "preauth_backlog_details": backlog.preauth_backlog_details,
    "claims_backlog_matrix": backlog.claims_backlog_matrix,
    "claims_backlog_details": backlog.claims_backlog_details,
    "followup_backlog_matrix": backlog.followup_backlog_matrix,
    "followup_backlog_details": backlog.followup_backlog_details,
    "pending_claims_backlog": backlog.pending_claims_backlog,
    "pending_claims_sla": backlog.pending_claims_sla,
    "verification_to_decision_time": turnaround.verification_to_decision_time,
    "decision_to_discharge_time": turnaround.decision_to_discharge_time,
    "raised_to_forwarded_time": turnaround.raised_to_forwarded_time,
    "forwarded_to_verified_time": turnaround.forwarded_to_verified_time,
    "registration_to_decision_time": turnaround.registration_to_decision_time,
    "registration_to_raise_time": turnaround.registration_to_raise_time,
    "trust_doctor_daily_activity": activity.trust_doctor_daily_activity,
    "executive_daily_activity": activity.executive_daily_activity,
    "reviewer_latest_actions": activity.reviewer_latest_actions,
    "panel_doctor_performance": activity.panel_doctor_performance,
    "case_milestones": activity.case_milestones,
    "late_action_arrivals": activity.late_action_arrivals,
    "cancer_cases": cohorts.cancer_cases,
    "cancer_claim_hours": cohorts.cancer_claim_hours,
    "govt_hospital_preauths": cohorts.govt_hospital_preauths,
    "govt_hospital_deliveries": cohorts.govt_hospital_deliveries,
    "delivery_cases": cohorts.delivery_cases,
    "bifurcation_case_era": cohorts.bifurcation_case_era,
    "placeholder_card_approved_cases": cohorts.placeholder_card_approved_cases,
    "hospital_vs_patient_district": cohorts.hospital_vs_patient_district,
    "benefit_overview": cohorts.benefit_overview,
    "approved_amount_bands": cohorts.approved_amount_bands,
    "fiscal_period_labels": cohorts.fiscal_period_labels,
    "case_feature_summary": cohorts.case_feature_summary,
    "card_procedure_repeats": screening.card_procedure_repeats,
    "card_speciality_repeats": screening.card_speciality_repeats,
    "card_multi_procedure_use": screening.card_multi_procedure_use,
    "card_multi_speciality_use": screening.card_multi_speciality_use,
    "chemo_gap_days": screening.chemo_gap_days,
    "unique_patients_by_year": screening.unique_patients_by_year,
    "household_multi_member_cases": screening.household_multi_member_cases,
    "allowance_eligible_paid": allowance.allowance_eligible_paid,
    "allowance_account_submitted": allowance.allowance_account_submitted,
    "allowance_benefit_overview": allowance.allowance_benefit_overview,
    "allowance_paid_overlap": allowance.allowance_paid_overlap,
    "spec_procedure_claim_flows": flows.spec_procedure_claim_flows,
    "spec_procedure_preauth_flows": flows.spec_procedure_preauth_flows,
    "district_procedure_amount_rank": flows.district_procedure_amount_rank,
    "district_procedure_count_rank": flows.district_procedure_count_rank,
    "registry_card_union": registry.registry_card_union,
    "registry_cards_utilisation": registry.registry_cards_utilisation,
    "registry_case_lines": registry.registry_case_lines,
    "approx_distinct_patients_by_district": registry.approx_distinct_patients_by_district,
    "approx_claim_wait_quantiles": registry.approx_claim_wait_quantiles,
    "heavy_hitter_reviewers": registry.heavy_hitter_reviewers,
    "onbed_action_latest": activity.onbed_action_latest,
    "hospital_directory": directory.hospital_directory,
    "location_hierarchy": directory.location_hierarchy,
    "location_ancestor_closure": directory.location_ancestor_closure,
    "active_coordinators": directory.active_coordinators,
    "medco_roster": directory.medco_roster,
    "patient_registrations": directory.patient_registrations,
    "household_identity_components": directory.household_identity_components,
    "followup_claim_details": followups.followup_claim_details,
    "followup_stage_tracking": followups.followup_stage_tracking,
    "followup_case_claim_stages": followups.followup_case_claim_stages,
    "followup_tracking_wide": followups.followup_tracking_wide,
    "case_lifecycle_wide": lifecycle.case_lifecycle_wide,
    "reviewer_action_log": activity.reviewer_action_log,
    "hospital_staff_rosters": rosters.hospital_staff_rosters,
    "radiotherapy_cases": cohorts.radiotherapy_cases,
    "rejected_case_districts": cohorts.rejected_case_districts,
    "followup_case_register": followups.followup_case_register,
    "executive_action_indicators": activity.executive_action_indicators,
    "discharge_facilitation": activity.discharge_facilitation,
    "claim_amount_band_counts": lifecycle.claim_amount_band_counts,
    "hospital_speciality_usage": rosters.hospital_speciality_usage,
    "forwarding_delay_details": turnaround.forwarding_delay_details,
    "reviewer_latest_by_action": activity.reviewer_latest_by_action,
    "claims_backlog_history": movement.claims_backlog_history,
    "case_action_transitions": movement.case_action_transitions,
    "claims_spend_rollup": spending.claims_spend_rollup,
    "hospital_price_index": spending.hospital_price_index,
    "reference_integrity_report": integrity.reference_integrity_report,
    "hospital_speciality_directory": directory.hospital_speciality_directory,
    "empanelment_backlog": applications.empanelment_backlog,
    "chronic_backlog": chronic.chronic_backlog,
    "chronic_case_register": chronic.chronic_case_register,
}


def build_report(spark: SparkSession, name: str, source, as_of: str) -> DataFrame:
    """One report computed from ``source``; reports that read the clock get ``as_of``."""
    fn = REPORTS[name]
    kwargs = {"as_of": as_of} if "as_of" in inspect.signature(fn).parameters else {}
    return fn(spark, source, **kwargs)


# Reports that grow with the case volume are stored in one folder per fiscal
# year (of the column named), so readers of one year prune the rest. Rows are
# not shuffled to their year first: each task writes its own rows of each
# year, so a busy year is still written by every task.
PARTITION_COLUMNS = {
    "case_lifecycle_wide": "case_regn_fy",
    "case_feature_summary": "regn_fy",
    "reviewer_action_log": "action_fy",
    "executive_action_indicators": "action_fy",
    "followup_case_register": "case_regn_fy",
}


def store_report(df: DataFrame, target: str, name: str, stamp: str) -> None:
    """Make ``df``, stamped with the run time, the current version of the stored report."""
    VersionedStore(df.sparkSession, path_join(target, name)).replace(
        df.withColumn(STAMP, as_timestamp(stamp)), PARTITION_COLUMNS.get(name), stamp=stamp)


def read_report(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The current version of a stored report."""
    return VersionedStore(spark, path_join(target, name)).read()


def shared_tables(spark: SparkSession, source, folder: str) -> Warehouse:
    """The warehouse with the derived tables many reports share computed
    once and stored under ``folder``: the cases that reached approval and the
    cases whose allowance was paid (one pass over the log each, instead of
    one per report)."""
    t = warehouse(spark, source)
    shared = {f"reached_{R.APPROVED_GROUP}": reached_group(t, R.APPROVED_GROUP),
              f"acted_{R.ALLOWANCE_PAID}": acted(t, [R.ALLOWANCE_PAID])}
    stored = {}
    for name, df in shared.items():
        store = VersionedStore(spark, path_join(folder, name))
        store.replace(df)
        stored[name] = store.read()
    return t.with_tables(**stored)


def rebuild_reports(spark: SparkSession, source, target: str | None = None, as_of: str | None = None,
                    reports: Sequence[str] | None = None, parallel: int = 4) -> DataFrame:
    """Recompute and store every report; returns :func:`report_freshness` of the run.

    ``as_of`` is the run time: it stamps the rows and is the clock of reports
    that look back from now (default: the current time, to the second).
    ``target`` defaults to a new folder under the session's checkpoint root.
    """
    target = target or scratch_path(spark, "reports")
    stamp = as_of or dt.datetime.now().replace(microsecond=0).isoformat(sep=" ")
    names = list(reports or REPORTS)
    tables = shared_tables(spark, source, path_join(target, "_shared"))

    def run(name: str) -> tuple[str, str | None]:
        # A report that fails (after Spark's own task and stage retries) is
        # recorded and the others still run; its previous version stays.
        try:
            store_report(build_report(spark, name, tables, stamp), target, name, stamp)
            return name, None
        except Exception as exc:
            return name, f"{type(exc).__name__}: {exc}"

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        errors = {name: err for name, err in pool.map(run, names) if err}
    return report_freshness(spark, target, names, stamp, errors)


def report_freshness(spark: SparkSession, target: str, reports: Sequence[str] | None = None,
                     expected: str | None = None, errors: dict[str, str] | None = None) -> DataFrame:
    """Per report: latest stamp, rows, status (see the module docstring;
    ``failed`` when ``errors`` names the report) and the error text."""
    errors = errors or {}
    parts = []
    for name in reports or REPORTS:
        version = VersionedStore(spark, path_join(target, name)).current() or {"stamp": None, "rows": None}
        latest = version["stamp"] and dt.datetime.fromisoformat(version["stamp"])
        parts.append((name, latest, version["rows"], errors.get(name)))
    out = spark.createDataFrame(parts, f"report string, {STAMP} timestamp_ntz, rows bigint, error string")
    fresh = F.col(STAMP) == as_timestamp(expected) if expected else F.lit(True)
    status = (F.when(F.col("error").isNotNull(), "failed").when(F.col("rows").isNull(), "missing")
              .when(F.col("rows") == 0, "empty")
              .when(fresh, "fresh").otherwise("stale"))
    return out.withColumn("status", status)


def rebuilt_report_freshness(spark: SparkSession, source) -> DataFrame:
    """What a probe finds after a rebuild of all reports into a new folder."""
    target = scratch_path(spark, "reports")
    rebuild_reports(spark, source, target)
    return report_freshness(spark, target).select("report", STAMP, "rows", "status")
