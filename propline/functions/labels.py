"""Code-to-label lookups used by the extracts and the job dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Schedule period types of the PM extract (matched ignoring case).
PERIOD_TYPE_LABELS = {"D": "Day", "W": "Week", "M": "Month"}

# Job schedule frequency types.
FREQUENCY_LABELS = {
    1: "One time",
    4: "Daily",
    8: "Weekly",
    16: "Monthly",
    32: "Monthly (relative)",
    64: "When SQL Server Agent starts",
    128: "Start when CPU idle",
}

# Outcome of a job's latest run on the dashboard.
LAST_RUN_STATUS_LABELS = {
    0: "Failed",
    1: "Succeeded",
    2: "Retry (step failed and retried)",
    3: "Canceled",
    4: "In Progress (or Unknown)",
}

# Outcome of a run in the grouped run history.
RUN_STATUS_LABELS = {0: "Failed", 1: "Succeeded", 2: "Retry", 3: "Canceled"}

# Job health categories, in dashboard order.
JOB_CATEGORIES = [
    "Active_wSchedule_Successful",
    "Active_wSchedule_Failure",
    "Active_Manual_Successful",
    "Active_Manual_Failure",
    "Active_Never_Executed",
    "Inactive_Scheduled",
    "Inactive_Manual",
]


def decode(c: Column, labels: dict, default=None) -> Column:
    """Map a code to its label with a CASE chain; unknown codes get ``default``."""
    expr = None
    for code, label in labels.items():
        expr = (F.when(c == F.lit(code), F.lit(label)) if expr is None
                else expr.when(c == F.lit(code), F.lit(label)))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def yes_no(c: Column) -> Column:
    return F.when(c == 1, F.lit("Yes")).otherwise(F.lit("No"))


def period_type_label(c: Column) -> Column:
    return decode(F.upper(c), PERIOD_TYPE_LABELS, "")
