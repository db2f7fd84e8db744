"""Per-user revenue: the summary and the mart projection.

``summarize_users`` is one ``groupBy`` with all measures in one ``agg``:
Spark runs a partial aggregate in every scan task and shuffles only one
partial row per user per task, so a user holding a large share of the
events costs no more shuffle than any other user.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.measures import summary_measures
from ledgerflow.operators.staging import stage_valid

MART_COLUMNS = (
    "user_id",
    "purchase_count",
    "refund_count",
    "gross_revenue",
    "total_refunds",
    "net_revenue",
    "last_event_at",
    "refreshed_at",
)


def summarize_users(events: DataFrame) -> DataFrame:
    """One row per user id as exact text (NULL users form one group)."""
    return events.groupBy("user_id").agg(*summary_measures())


def audit_time(run_at: dt.datetime | None = None):
    """The audit column: the given instant (naive means UTC) or the query's start time."""
    if run_at is None:
        return F.current_timestamp()
    if run_at.tzinfo is None:
        run_at = run_at.replace(tzinfo=dt.timezone.utc)
    stamp = run_at.astimezone(dt.timezone.utc)
    return F.make_timestamp_ltz(
        F.lit(stamp.year),
        F.lit(stamp.month),
        F.lit(stamp.day),
        F.lit(stamp.hour),
        F.lit(stamp.minute),
        F.lit(stamp.second + stamp.microsecond / 1e6).cast("decimal(16,6)"),
        F.lit("UTC"),
    )


def user_revenue(summary: DataFrame, run_at: dt.datetime | None = None) -> DataFrame:
    """Mart rows: the summary with net recomputed and the audit time added."""
    return summary.select(
        "user_id",
        "purchase_count",
        "refund_count",
        "gross_revenue",
        "total_refunds",
        (F.col("gross_revenue") - F.col("total_refunds")).alias("net_revenue"),
        "last_event_at",
        audit_time(run_at).alias("refreshed_at"),
    )


def user_event_summary(raw: DataFrame) -> DataFrame:
    """Readable raw events, staged and summarized per user."""
    return summarize_users(stage_valid(raw))


def user_revenue_mart(raw: DataFrame, run_at: dt.datetime | None = None) -> DataFrame:
    """Readable raw events to mart rows, as one lazy plan."""
    return user_revenue(user_event_summary(raw), run_at)
