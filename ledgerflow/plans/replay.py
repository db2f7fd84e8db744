"""Replay of the scheduled daily incremental refresh, resumable.

The daily job refreshes the mart with the candidate summary of all events
ingested so far, keeping only users whose latest event time is strictly
past the stored mart's global high-water mark.  Replaying it shows what the
mart would hold today and how far it drifts from a full rebuild (late
events at or before the mark are missed until the user's next later event).

Running one Spark job per day would rescan the whole history every day.
Instead the replay advances in steps of ``days_per_step`` ingestion days
and, inside a step, applies every day's refresh rule at once:

* events are reduced to one partial per (user, ingestion day);
* a user's candidate row for day D is the running merge of the stored
  per-user totals and the step's partials up to D (a window per user,
  bounded by the step length, not by the user's event count);
* the mark before day D is the greatest event time of the stored mart,
  advanced by the greatest event time of each earlier day of the step (the
  mart's maximum only ever grows by the delta's maximum); a NULL mark stays
  NULL, so an empty or time-less first mart never merges again;
* a user is written on day D when the candidate row beats that mark; the
  last such day wins for a real user, and every such day adds a row for
  the NULL user, whose key never matches.

After each step its writes, the mart and the per-user totals are written to
new folders and a progress row names them, so a restart resumes after the last
completed day and each step's lineage starts from stored data.  More events of
the newest ingestion day may still arrive, so that day is a step of its own
that is never complete: the next run starts again from the day before it.
"""

from __future__ import annotations

import datetime as dt

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.measures import PURCHASE, REFUND, amount_of, count_of, merged_measures
from ledgerflow.operators.incremental import upsert
from ledgerflow.operators.staging import stage_valid
from ledgerflow.session import stored

TOTALS = ("purchase_count", "refund_count", "gross_revenue", "total_refunds", "last_event_at")
PROGRESS_SCHEMA = "step int, first_day date, last_day date, complete boolean, path string"


def _midnight_after(day: Column) -> Column:
    """Audit time of the run for ingestion day ``day``: the next midnight, UTC."""
    nxt = F.date_add(day, 1)
    return F.make_timestamp_ltz(F.year(nxt), F.month(nxt), F.dayofmonth(nxt), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def _partials(events: DataFrame) -> DataFrame:
    """One row per (user, ingestion day) with mergeable totals."""
    return events.groupBy("user_id", F.to_date("ingested_at").alias("day")).agg(
        count_of(PURCHASE).alias("purchase_count"),
        count_of(REFUND).alias("refund_count"),
        amount_of(PURCHASE).alias("gross_revenue"),
        amount_of(REFUND).alias("total_refunds"),
        F.max("updated_at").alias("last_event_at"),
    )


def _merge(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(*merged_measures())


def _mart_rows(df: DataFrame, day: Column) -> DataFrame:
    return df.select(
        "user_id",
        F.col("purchase_count").cast("bigint").alias("purchase_count"),
        F.col("refund_count").cast("bigint").alias("refund_count"),
        "gross_revenue",
        "total_refunds",
        (F.col("gross_revenue") - F.col("total_refunds")).alias("net_revenue"),
        "last_event_at",
        _midnight_after(day).alias("refreshed_at"),
    )


def step_writes(partials: DataFrame, totals: DataFrame, mart: DataFrame, first: dt.date) -> DataFrame:
    """Rows that each daily refresh of one step writes, with their ``day``; the step starts on ``first``.

    ``partials`` covers the step's days, ``totals`` the per-user totals of
    everything ingested before it and ``mart`` the mart before it.
    """
    anchor = mart.agg(F.max("last_event_at")).scalar()
    before = totals.select("user_id", F.date_sub(F.lit(first), 1).alias("day"), *TOTALS)
    history = before.unionByName(partials)
    running = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = history.select(
        "user_id",
        "day",
        *[F.sum(c).over(running).alias(c) for c in TOTALS[:4]],
        F.max("last_event_at").over(running).alias("last_event_at"),
    ).where(F.col("day") >= F.lit(first))
    day_max = partials.groupBy("day").agg(F.max("last_event_at").alias("day_max"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    marks = day_max.select(
        "day",
        F.when(anchor.isNotNull(), F.greatest(anchor, F.max("day_max").over(earlier))).alias("mark"),
    )
    return cumulative.join(marks, "day").where(F.col("last_event_at") > F.col("mark")).select("day", "user_id", *TOTALS)


def _last_writes(writes: DataFrame) -> DataFrame:
    """Mart rows left by a step's writes: the last one of each user, and every one of the NULL user."""
    latest = Window.partitionBy("user_id").orderBy(F.col("day").desc())
    chosen = writes.withColumn("_r", F.row_number().over(latest)).where(F.col("user_id").isNull() | (F.col("_r") == 1))
    return _mart_rows(chosen, F.col("day"))


def _steps(spark: SparkSession, folder: str) -> list[Row]:
    """Progress rows in effect: the complete steps, then the newest day if it follows them."""
    path = f"{folder}/progress"
    # Appending no rows creates the progress table if needed and changes nothing otherwise.
    spark.createDataFrame([], PROGRESS_SCHEMA).write.mode("append").parquet(path)
    rows = spark.read.schema(PROGRESS_SCHEMA).parquet(path).orderBy("step").collect()
    return [row for row in rows if row.complete or row is rows[-1]]


def _record(spark: SparkSession, folder: str, row: Row) -> Row:
    """Record a step whose tables are all written."""
    spark.createDataFrame([row], PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/progress")
    return row


def _day_slice(partials: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    return partials.where(F.col("day").between(F.lit(first), F.lit(last)))


def _stored_partials(raw: DataFrame, first: dt.date) -> DataFrame:
    """Partials of every day from ``first`` on, written once per call and read back."""
    events = stage_valid(raw, keep=("ingested_at",))
    return stored(_partials(events.where(F.col("ingested_at") >= F.lit(first).cast("timestamp_ntz"))), "replay-partials")


def replay_daily(spark: SparkSession, raw: DataFrame, folder: str, days_per_step: int = 92) -> DataFrame:
    """Final mart of the daily incremental refresh over every ingestion day.

    ``folder`` holds the replay's state; rerunning with the same folder
    resumes after the last completed day and replays only later arrivals,
    those on the newest day of the earlier run included.  The raw events are
    read once per call, into per-(user, ingestion day) partials of the days
    still to replay; each step reads only its days of that much smaller table.
    """
    span = raw.agg(F.min(F.to_date("ingested_at")).alias("lo"), F.max(F.to_date("ingested_at")).alias("hi")).first()
    if span["lo"] is None:
        raise ValueError("no events to replay")
    newest = span["hi"]
    steps = _steps(spark, folder)
    number = steps[-1].step + 1 if steps else 0
    done = next((row for row in reversed(steps) if row.complete), None)
    # Every ingestion day counts, even one whose rows are all unreadable.
    start = done.last_day + dt.timedelta(days=1) if done else span["lo"]
    if start > newest:
        return spark.read.parquet(f"{steps[-1].path}/mart")
    partials = _stored_partials(raw, start)
    while start <= newest:
        if done is None or start == newest:
            end = start
        else:
            end = min(newest - dt.timedelta(days=1), start + dt.timedelta(days=days_per_step - 1))
        days = _day_slice(partials, start, end)
        path = f"{folder}/steps/step-{number:05d}-{uuid.uuid4().hex[:8]}"
        if done is None:
            _merge(days).write.parquet(f"{path}/totals")
            totals = spark.read.parquet(f"{path}/totals")
            totals.select(F.lit(start).alias("day"), "user_id", *TOTALS).write.parquet(f"{path}/writes")
            mart = _mart_rows(totals, F.lit(start))
        else:
            before, mart = spark.read.parquet(f"{done.path}/totals"), spark.read.parquet(f"{done.path}/mart")
            _merge(before.unionByName(days.drop("day"))).write.parquet(f"{path}/totals")
            step_writes(days, before, mart, start).write.parquet(f"{path}/writes")
            mart = upsert(mart, _last_writes(spark.read.parquet(f"{path}/writes")), ["user_id"])
        mart.write.parquet(f"{path}/mart")
        done = _record(spark, folder, Row(step=number, first_day=start, last_day=end, complete=end < newest, path=path))
        number, start = number + 1, end + dt.timedelta(days=1)
    return spark.read.parquet(f"{done.path}/mart")


def replayed_totals(spark: SparkSession, folder: str) -> DataFrame:
    """What a full rebuild over everything replayed so far would hold, from the stored totals."""
    last = _steps(spark, folder)[-1]
    return _mart_rows(spark.read.parquet(f"{last.path}/totals"), F.lit(last.last_day))


def replay_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Each ingestion day's refresh with the mart rows it wrote, whatever steps the replay took."""
    written = spark.read.parquet(*[f"{row.path}/writes" for row in _steps(spark, folder)])
    return written.select(
        F.col("day").alias("ingest_date"),
        "user_id",
        *[F.col(c).cast("bigint").alias(c) for c in TOTALS[:2]],
        "gross_revenue",
        "total_refunds",
        (F.col("gross_revenue") - F.col("total_refunds")).alias("net_revenue"),
        "last_event_at",
    )


def replay_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per replay step: its days, what its refreshes wrote, and the mart after it.

    ``users_written`` counts the users whose row a refresh of the step
    wrote (a user written on several days of the step counts once),
    ``null_user_rows_written`` the rows added for the NULL user, and
    ``mart_rows`` and ``mark`` describe the mart the step left behind.  A
    resumed replay and an uninterrupted one end with the same mart and
    write each user on the same days; this report shows where the steps
    fell and that no completed day was replayed twice.  The last step is the
    newest ingestion day, which a later run replays again.
    """
    steps = _steps(spark, folder)
    progress = spark.createDataFrame(steps, PROGRESS_SCHEMA).select("step", "first_day", "last_day")
    step = F.regexp_extract(F.col("_metadata.file_path"), r"/step-([0-9]+)-", 1).cast("int").alias("step")
    writes = spark.read.parquet(*[f"{row.path}/writes" for row in steps]).select(step, "user_id")
    marts = spark.read.parquet(*[f"{row.path}/mart" for row in steps]).select(step, "last_event_at")
    written = writes.groupBy("step", "user_id").agg(F.count(F.lit(1)).alias("n")).groupBy("step").agg(
        F.count("user_id").alias("users_written"),
        F.sum(F.when(F.col("user_id").isNull(), F.col("n"))).alias("null_user_rows_written"),
    )
    left = marts.groupBy("step").agg(F.count(F.lit(1)).alias("mart_rows"), F.max("last_event_at").alias("mark"))
    return progress.join(written, "step", "left").join(left, "step", "left").select(
        "step",
        "first_day",
        "last_day",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("users_written", "null_user_rows_written", "mart_rows")],
        "mark",
    )


def _rel_differs(a: Column, b: Column, tol: float = 1e-9) -> Column:
    both = a.isNotNull() & b.isNotNull()
    gap = F.abs(a - b) > F.lit(tol) * F.greatest(F.abs(a), F.abs(b))
    return F.when(both, gap).otherwise(~a.eqNullSafe(b))


def drift(incremental: DataFrame, full: DataFrame) -> DataFrame:
    """Users whose replayed mart row differs from a full rebuild, or is missing on one side."""
    cols = ("purchase_count", "refund_count", "gross_revenue", "total_refunds", "net_revenue", "last_event_at")
    inc = incremental.where(F.col("user_id").isNotNull()).select(
        "user_id", F.lit(True).alias("in_incremental"), *[F.col(c).alias(f"i_{c}") for c in cols]
    )
    ful = full.where(F.col("user_id").isNotNull()).select(
        "user_id", F.lit(True).alias("in_full"), *[F.col(c).alias(f"f_{c}") for c in cols]
    )
    both = inc.join(ful, "user_id", "full_outer")
    present = F.col("in_incremental").isNotNull() & F.col("in_full").isNotNull()
    differs = (
        ~F.col("i_purchase_count").eqNullSafe(F.col("f_purchase_count"))
        | ~F.col("i_refund_count").eqNullSafe(F.col("f_refund_count"))
        | ~F.col("i_last_event_at").eqNullSafe(F.col("f_last_event_at"))
        | _rel_differs(F.col("i_gross_revenue"), F.col("f_gross_revenue"))
        | _rel_differs(F.col("i_total_refunds"), F.col("f_total_refunds"))
    )
    return both.where(~present | differs).select(
        "user_id",
        F.coalesce("in_incremental", F.lit(False)).alias("in_incremental"),
        F.coalesce("in_full", F.lit(False)).alias("in_full"),
        F.col("i_net_revenue").alias("incremental_net"),
        F.col("f_net_revenue").alias("full_net"),
        F.col("i_last_event_at").alias("incremental_last_event_at"),
        F.col("f_last_event_at").alias("full_last_event_at"),
    )
