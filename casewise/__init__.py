"""Case-workflow analytics on Spark.

Reports over health-insurance case data (registrations, pre-authorisations,
claims, follow-ups and the action log) built from composable DataFrame
operators: backlog ageing, SLA classes, turnaround times, fiscal calendars,
latest-record selection, location hierarchies, stage pivots, rankings and
repeat-use screening.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
