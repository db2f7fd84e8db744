"""Per-user revenue measures as aggregate Columns.

They are meant to be used together in one ``agg`` so Spark computes all of
them in a single partial + final hash aggregate.  Event types match
exactly: ``Purchase`` or ``purchase `` counts as neither purchase nor refund.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PURCHASE = "purchase"
REFUND = "refund"

# Column names of the per-user summary, in order.
SUMMARY_COLUMNS = (
    "user_id",
    "purchase_count",
    "refund_count",
    "gross_revenue",
    "total_refunds",
    "net_revenue",
    "last_event_at",
)


def count_of(kind: str, type_col: str = "event_type") -> Column:
    """Rows whose type is exactly ``kind``; 0 when none match."""
    return F.count_if(F.col(type_col) == F.lit(kind))


def amount_of(kind: str, type_col: str = "event_type", amount_col: str = "amount") -> Column:
    """Sum of ``kind`` amounts; other rows add 0.

    A NULL amount of a matching row adds nothing, so the sum is NULL only
    when every row in the group is of that kind with a NULL amount.
    """
    return F.sum(F.when(F.col(type_col) == F.lit(kind), F.col(amount_col)).otherwise(F.lit(0.0)))


def net_amount(gross: str = "gross_revenue", refunds: str = "total_refunds") -> Column:
    """Purchases minus refunds; NULL when either side is NULL, never rounded."""
    return F.col(gross) - F.col(refunds)


def latest(ts_col: str = "updated_at") -> Column:
    """Greatest event time over all rows of any type and status."""
    return F.max(ts_col)


def summary_measures(type_col: str = "event_type", amount_col: str = "amount", ts_col: str = "updated_at") -> list[Column]:
    """The six measures of the per-user summary, named."""
    gross = amount_of(PURCHASE, type_col, amount_col)
    refunds = amount_of(REFUND, type_col, amount_col)
    return [
        count_of(PURCHASE, type_col).alias("purchase_count"),
        count_of(REFUND, type_col).alias("refund_count"),
        gross.alias("gross_revenue"),
        refunds.alias("total_refunds"),
        (gross - refunds).alias("net_revenue"),
        latest(ts_col).alias("last_event_at"),
    ]


def merged_measures() -> list[Column]:
    """Combine partial summaries (same columns) into totals.

    Summing partial sums keeps the NULL rule of :func:`amount_of`: the total
    is NULL only when every partial is NULL.
    """
    return [
        F.sum("purchase_count").alias("purchase_count"),
        F.sum("refund_count").alias("refund_count"),
        F.sum("gross_revenue").alias("gross_revenue"),
        F.sum("total_refunds").alias("total_refunds"),
        F.max("last_event_at").alias("last_event_at"),
    ]
