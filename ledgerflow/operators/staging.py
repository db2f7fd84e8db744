"""Staging of raw events: readability checks, casts, quarantine, versions.

``raw_events`` holds text.  Staging renames ``id`` to ``event_id`` and casts
id, amount and event time.  Two flavours exist:

* :func:`stage_events` casts every row and fails the job on unreadable
  text, like a plain cast in the warehouse would;
* :func:`split_events` first tags each row with the first failing check,
  so readable rows continue and the rest are quarantined with a reason.

Both are single narrow projections: no shuffle, pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import parsing as P

RAW_COLUMNS = ("id", "event_type", "user_id", "amount", "status", "updated_at", "ingested_at", "source_file")
STAGED_COLUMNS = ("event_id", "event_type", "user_id", "amount", "status", "updated_at")


def stage_events(raw: DataFrame) -> DataFrame:
    """Rename and cast every raw row; unreadable id, amount or time fails the job."""
    return raw.select(
        P.strict_event_id("id").alias("event_id"),
        F.col("event_type"),
        F.col("user_id"),
        P.strict_amount("amount").alias("amount"),
        F.col("status"),
        P.strict_event_time("updated_at").alias("updated_at"),
    )


def with_reason(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``reason``: the first failing check, NULL when readable."""
    return raw.withColumn("reason", F.expr(P.reason_sql()))


def quarantined(raw: DataFrame) -> DataFrame:
    """Unreadable raw rows, unchanged, with their reason."""
    return with_reason(raw).where(F.col("reason").isNotNull())


def valid_rows(raw: DataFrame) -> DataFrame:
    """Readable raw rows, still as text."""
    return raw.where(F.expr(P.valid_sql()))


def stage_valid(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Readable rows in the staged schema, plus any raw columns in ``keep``."""
    return valid_rows(raw).select(*[F.expr(e) for e in P.staged_select_sql()], *keep)


def split_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(staged readable rows, quarantined rows with reason)."""
    return stage_valid(raw), quarantined(raw)


def _version_order(amount_text: str = "amount") -> list[Column]:
    """Order of versions of one event: arrival, then status, amount text, user."""
    return [
        F.col("ingested_at"),
        F.col("status"),
        F.col(amount_text),
        F.col("user_id"),
        F.col("event_type"),
        F.col("updated_at"),
    ]


def _by_event(rows: DataFrame) -> DataFrame:
    """Rows with their event id, dealt by it.

    Ids hardly repeat, so reducing them before the shuffle would only sort
    every row once more.
    """
    return rows.withColumn("event_id", F.expr(P.event_id_sql())).repartition("event_id")


def dedupe_latest(raw: DataFrame, *within: str | Column) -> DataFrame:
    """One staged row per non-NULL event id: its most recently ingested version.

    Ties on arrival go to the version whose status, then amount text, then
    user sorts last (NULL lowest), so the result does not depend on row order.
    With ``within``, each event has one such row per value of those columns.
    """
    rows = _by_event(valid_rows(raw).where(F.col("id").isNotNull()))
    latest = rows.groupBy("event_id", *within).agg(
        F.max(F.struct(*_version_order())).alias("v")
    )
    return latest.select(
        "event_id",
        F.col("v.event_type").alias("event_type"),
        F.col("v.user_id").alias("user_id"),
        F.expr(P.amount_sql("v.amount")).alias("amount"),
        F.col("v.status").alias("status"),
        F.expr(P.event_time_sql("v.updated_at")).alias("updated_at"),
        F.col("v.ingested_at").alias("ingested_at"),
    )


def latest_raw_rows(raw: DataFrame) -> DataFrame:
    """The raw rows, still as text, that :func:`dedupe_latest` keeps."""
    rows = _by_event(valid_rows(raw).where(F.col("id").isNotNull()))
    latest = rows.groupBy("event_id").agg(F.max(F.struct(*_version_order(), "id", "source_file")).alias("v"))
    return latest.select(*[F.col(f"v.{name}") for name in RAW_COLUMNS])


def correction_history(raw: DataFrame) -> DataFrame:
    """Events delivered in more than one distinct staged version.

    ``first_status`` and ``last_status`` come from the earliest and latest
    version in the order of :func:`dedupe_latest`.
    """
    rows = _by_event(valid_rows(raw).where(F.col("id").isNotNull())).select(
        "event_id",
        "event_type",
        "user_id",
        "amount",
        "status",
        "updated_at",
        "ingested_at",
    )
    order = _version_order()
    content = F.struct(
        "event_type",
        "user_id",
        F.expr(P.amount_sql()).alias("amount"),
        "status",
        F.expr(P.event_time_sql()).alias("updated_at"),
    )
    grouped = rows.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(content).alias("versions"),
        F.min(F.struct(*order)).alias("first"),
        F.max(F.struct(*order)).alias("last"),
    )
    return grouped.where(F.col("versions") >= 2).select(
        "event_id",
        "rows",
        "versions",
        F.col("first.status").alias("first_status"),
        F.col("last.status").alias("last_status"),
    )
