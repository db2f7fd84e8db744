"""Revenue reports and data audits over raw and staged events.

Every report is a grouped aggregate whose partial aggregation runs in the
scan tasks, so a hot key (one user holds a large share of all events)
never lands in one task as rows.  Where a running total or a join per user
is needed, rows are first reduced to one row per (user, day) or
(user, month); a user's group is then bounded by the calendar, not by how
many events the user has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.measures import PURCHASE, REFUND, amount_of, count_of, summary_measures
from ledgerflow.functions.parsing import normalized, time_ok_sql
from ledgerflow.operators.staging import dedupe_latest, stage_valid, with_reason


def _typed(kind: str) -> Column:
    return F.col("event_type") == F.lit(kind)


def _signed_amount() -> Column:
    """Purchase amounts positive, refunds negative, everything else (and NULL) 0."""
    return (
        F.when(_typed(PURCHASE), F.coalesce(F.col("amount"), F.lit(0.0)))
        .when(_typed(REFUND), -F.coalesce(F.col("amount"), F.lit(0.0)))
        .otherwise(F.lit(0.0))
    )


def _sum_or_zero(kind: str) -> Column:
    """Sum of non-NULL amounts of ``kind``; 0 when there are none."""
    return F.coalesce(F.sum(F.when(_typed(kind), F.col("amount"))), F.lit(0.0))


def daily_revenue(raw: DataFrame) -> DataFrame:
    """Purchase and refund totals per event date, with distinct users of any type."""
    staged = stage_valid(raw).where(F.col("updated_at").isNotNull())
    daily = staged.groupBy(F.to_date("updated_at").alias("day")).agg(
        count_of(PURCHASE).alias("purchase_count"),
        count_of(REFUND).alias("refund_count"),
        _sum_or_zero(PURCHASE).alias("gross_revenue"),
        _sum_or_zero(REFUND).alias("total_refunds"),
        F.count_distinct("user_id").alias("users"),
    )
    return daily.select(
        "day",
        "purchase_count",
        "refund_count",
        "gross_revenue",
        "total_refunds",
        (F.col("gross_revenue") - F.col("total_refunds")).alias("net_revenue"),
        "users",
    )


def monthly_revenue_by_status(raw: DataFrame) -> DataFrame:
    """Purchase and refund totals per month of event time and exact status."""
    staged = stage_valid(raw).where(F.col("updated_at").isNotNull() & F.col("event_type").isin(PURCHASE, REFUND))
    return staged.groupBy(F.trunc("updated_at", "month").alias("month"), "status").agg(
        count_of(PURCHASE).alias("purchase_count"),
        _sum_or_zero(PURCHASE).alias("gross_revenue"),
        count_of(REFUND).alias("refund_count"),
        _sum_or_zero(REFUND).alias("total_refunds"),
    )


def lateness_seconds(updated_at: str = "updated_at", ingested_at: str = "ingested_at") -> Column:
    """Whole seconds from event time to arrival, rounded down."""
    micros = F.expr(f"timestampdiff(MICROSECOND, {updated_at}, {ingested_at})")
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def late_arrival_profile(raw: DataFrame) -> DataFrame:
    """Per arrival date: rows, rows with a readable time, rows over a day late, worst lateness."""
    timed_ok = F.expr(time_ok_sql()) & F.col("updated_at").isNotNull()
    event_time = F.when(timed_ok, F.expr("to_timestamp_ntz(updated_at, 'yyyy-MM-dd HH:mm:ss')"))
    rows = raw.select(F.col("ingested_at"), event_time.alias("event_time"))
    late = F.col("ingested_at") > F.col("event_time") + F.expr("INTERVAL 24 HOURS")
    return rows.groupBy(F.to_date("ingested_at").alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("event_time").alias("timed_rows"),
        F.count_if(late).alias("late_rows"),
        F.max(lateness_seconds("event_time", "ingested_at")).alias("max_lateness_seconds"),
    )


def top_users_by_net_revenue(summary: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` users with the highest net revenue (top-k, then ranked)."""
    ranked = summary.where(F.col("user_id").isNotNull() & F.col("net_revenue").isNotNull())
    top = ranked.orderBy(F.col("net_revenue").desc(), F.col("user_id").asc()).limit(n)
    order = Window.orderBy(F.col("net_revenue").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "user_id", "net_revenue")


def user_row_share(raw: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest user groups by raw rows, with their share of all rows."""
    groups = raw.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    # A plain row count reads no column of the scan.
    total = raw.agg(F.count(F.lit(1))).scalar()
    top = groups.orderBy(F.col("rows").desc(), F.col("user_id").asc_nulls_last()).limit(n)
    return top.select("user_id", "rows", (F.col("rows") / total).alias("share"))


def refund_ratio_by_user(summary: DataFrame) -> DataFrame:
    """Refund rate by count and by amount for users with purchases."""
    buyers = summary.where(F.col("user_id").isNotNull() & (F.col("purchase_count") > 0))
    amount_ratio = F.when(F.col("gross_revenue") != 0, F.col("total_refunds") / F.col("gross_revenue"))
    return buyers.select(
        "user_id",
        "purchase_count",
        "refund_count",
        (F.col("refund_count") / F.col("purchase_count")).alias("refund_rate"),
        amount_ratio.alias("amount_ratio"),
    )


def negative_net_users(summary: DataFrame) -> DataFrame:
    return summary.where(F.col("user_id").isNotNull() & (F.col("net_revenue") < 0)).select(
        "user_id", "net_revenue", "refund_count"
    )


def cumulative_net_by_user_day(raw: DataFrame) -> DataFrame:
    """Running net revenue per user through each day with events."""
    staged = stage_valid(raw).where(F.col("user_id").isNotNull() & F.col("updated_at").isNotNull())
    days = staged.groupBy("user_id", F.to_date("updated_at").alias("day")).agg(F.sum(_signed_amount()).alias("day_net"))
    running = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("user_id", "day", "day_net", F.sum("day_net").over(running).alias("cumulative_net"))


def _month_index(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c)


def purchase_cohort_revenue(raw: DataFrame) -> DataFrame:
    """Net revenue by first-purchase month and months since it."""
    staged = stage_valid(raw).where(
        F.col("user_id").isNotNull() & F.col("updated_at").isNotNull() & F.col("event_type").isin(PURCHASE, REFUND)
    )
    months = staged.groupBy("user_id", F.trunc("updated_at", "month").alias("month")).agg(
        F.sum(_signed_amount()).alias("net"),
        F.count_if(_typed(PURCHASE)).alias("purchases"),
    )
    # The first month with a purchase, over the user's monthly rows (bounded by the calendar).
    first_purchase = F.min(F.when(F.col("purchases") > 0, F.col("month"))).over(Window.partitionBy("user_id"))
    joined = months.withColumn("cohort_month", first_purchase).where(F.col("cohort_month").isNotNull())
    offset = (_month_index(F.col("month")) - _month_index(F.col("cohort_month"))).cast("int")
    return joined.groupBy("cohort_month", offset.alias("month_offset")).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("net").alias("net_revenue"),
    )


def event_type_variants(raw: DataFrame) -> DataFrame:
    """Each raw event type spelling, its normal form, rows, and whether it counts."""
    counts = raw.groupBy("event_type").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "event_type",
        normalized("event_type").alias("normalized"),
        "rows",
        F.coalesce(F.col("event_type").isin(PURCHASE, REFUND), F.lit(False)).alias("counted"),
    )


def user_id_variants(raw: DataFrame) -> DataFrame:
    """User ids written in several spellings that differ only in case or outer white space."""
    spellings = raw.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    grouped = spellings.groupBy(normalized("user_id").alias("normalized_user")).agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("rows").alias("rows")
    )
    return grouped.where(F.col("spellings") >= 2)


def quarantine_by_file(raw: DataFrame) -> DataFrame:
    """Per landing file: rows, distinct ids, unreadable rows by reason, arrival range."""
    tagged = with_reason(raw)
    return tagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count("reason").alias("invalid_rows"),
        F.count_if(F.col("reason") == "bad_amount").alias("bad_amount"),
        F.count_if(F.col("reason") == "bad_updated_at").alias("bad_updated_at"),
        F.min("ingested_at").alias("min_ingested_at"),
        F.max("ingested_at").alias("max_ingested_at"),
    )


def quarantine_trend(raw: DataFrame) -> DataFrame:
    """Unreadable rows per reason and arrival week, with the week's share.

    Weeks start on Monday of the ingestion date.  ``week_rows`` counts every
    row that arrived that week, readable or not, so ``share`` shows whether
    landing quality gets better or worse over time.  Weeks and reasons
    without a quarantined row have no row.  The grouped aggregate is
    partial in the scan tasks; the per-week total is a window over the
    already reduced (week, reason) rows.
    """
    tagged = with_reason(raw).select(
        "reason",
        F.trunc(F.to_date("ingested_at"), "week").alias("week_start"),
        "source_file",
    )
    per = tagged.groupBy("week_start", "reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_file").alias("files"),
    )
    week = Window.partitionBy("week_start")
    return (
        per.withColumn("week_rows", F.sum("rows").over(week))
        .where(F.col("reason").isNotNull())
        .select(
            "reason",
            "week_start",
            "rows",
            "files",
            "week_rows",
            (F.col("rows") / F.col("week_rows")).alias("share"),
        )
    )


def user_revenue_completed_only(raw: DataFrame) -> DataFrame:
    """Per-user summary over readable rows whose status is exactly ``completed``."""
    staged = stage_valid(raw).where(F.col("status") == "completed")
    return staged.groupBy("user_id").agg(*summary_measures())


# Start of the event year and the as-of points (first instant of each month after it).
AS_OF_FIRST = dt.date(2024, 2, 1)
AS_OF_LAST = dt.date(2025, 1, 1)


def user_revenue_as_of(raw: DataFrame, first: dt.date = AS_OF_FIRST, last: dt.date = AS_OF_LAST) -> DataFrame:
    """Per-user measures as they stood at the start of each month from ``first`` to ``last``.

    Rows are reduced to one partial per (user, event month) and added up along
    the months.  What a user has reached in a month stands at all as-of points
    up to their next month with events, so nothing is grouped after the points
    are made.
    """
    staged = stage_valid(raw).where(F.col("updated_at").isNotNull())
    gross = amount_of(PURCHASE)
    refunds = amount_of(REFUND)
    partials = staged.groupBy("user_id", F.trunc("updated_at", "month").alias("month")).agg(
        count_of(PURCHASE).alias("purchase_count"),
        count_of(REFUND).alias("refund_count"),
        gross.alias("gross_revenue"),
        refunds.alias("total_refunds"),
    )
    partials = partials.where(F.col("month") < F.lit(last))
    of_user = Window.partitionBy("user_id").orderBy("month")
    so_far = of_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    measures = ("purchase_count", "refund_count", "gross_revenue", "total_refunds")
    reached = partials.select(
        "user_id",
        F.greatest(F.add_months("month", 1), F.lit(first)).alias("start"),
        F.coalesce(F.lead("month").over(of_user), F.lit(last)).alias("end"),
        *[F.sum(m).over(so_far).alias(m) for m in measures],
    )
    points = F.when(F.col("start") <= F.col("end"), F.sequence("start", "end", F.expr("INTERVAL 1 MONTH")))
    return reached.withColumn("as_of_date", F.explode(points)).select(
        "as_of_date",
        "user_id",
        "purchase_count",
        "refund_count",
        "gross_revenue",
        "total_refunds",
        (F.col("gross_revenue") - F.col("total_refunds")).alias("net_revenue"),
    )


def revenue_restatement(raw: DataFrame) -> DataFrame:
    """Revenue per month of event time as known at each month start, and its change since the month start before.

    What is known at a point is the latest version of each event among the
    rows that arrived before it.  Versions are first summed by the span of
    points at which they were the latest; only those few sums are spread over
    the points.
    """

    def month_after(time: Column) -> Column:
        return F.add_months(F.trunc(time, "month"), 1)

    last_point = raw.agg(month_after(F.max("ingested_at"))).scalar()
    versions = dedupe_latest(raw, F.trunc("ingested_at", "month")).withColumn("known_from", month_after(F.col("ingested_at")))
    of_event = Window.partitionBy("event_id").orderBy("known_from")
    versions = versions.withColumn("replaced", F.lead("known_from").over(of_event))
    counted = versions.where(F.col("updated_at").isNotNull() & F.col("event_type").isin(PURCHASE, REFUND))
    spans = counted.groupBy("known_from", "replaced", F.trunc("updated_at", "month").alias("month")).agg(
        count_of(PURCHASE).alias("purchase_count"),
        count_of(REFUND).alias("refund_count"),
        _sum_or_zero(PURCHASE).alias("gross_revenue"),
        _sum_or_zero(REFUND).alias("total_refunds"),
    )
    points = F.sequence("known_from", F.coalesce(F.add_months("replaced", -1), last_point), F.expr("INTERVAL 1 MONTH"))
    measures = ["purchase_count", "refund_count", "gross_revenue", "total_refunds"]
    known = spans.withColumn("as_of", F.explode(points)).groupBy("as_of", "month").agg(*[F.sum(m).alias(m) for m in measures])
    known = known.withColumn("net_revenue", F.col("gross_revenue") - F.col("total_refunds"))
    of_month = Window.partitionBy("month").orderBy("as_of")
    follows = F.lag("as_of").over(of_month) == F.add_months("as_of", -1)
    before = F.when(follows, F.lag("net_revenue").over(of_month)).otherwise(F.lit(0.0))
    return known.select("as_of", "month", *measures, "net_revenue", F.round(F.col("net_revenue") - before, 2).alias("net_change"))


BAND_WIDTH = 100


def band_totals(before: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows per net-revenue band before and after ``changes``, rows with a column change of -1 or 1.

    The rows afterwards follow from those before and the changes; the changed
    table itself is not read.
    """
    cents = F.round("net_revenue", 2).cast("decimal(38,2)")
    band = (F.floor(cents / BAND_WIDTH) * BAND_WIDTH).cast("bigint").alias("band")
    rows = before.select(band, F.lit(0).alias("change")).unionByName(changes.select(band, "change"))
    counted = rows.groupBy("band").agg(
        F.count_if(F.col("change") == 0).alias("rows_before"), F.count_if(F.col("change") < 0).alias("rows_out"), F.count_if(F.col("change") > 0).alias("rows_in")
    )
    return counted.withColumn("rows_after", F.col("rows_before") - F.col("rows_out") + F.col("rows_in"))
