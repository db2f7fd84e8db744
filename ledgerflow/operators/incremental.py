"""Incremental maintenance of a keyed table on plain Parquet.

``refresh`` reproduces the mart's incremental run:

1. ``newer_than`` keeps candidate rows strictly newer than the stored
   table's high-water mark (an uncorrelated scalar subquery, so the mark is
   one small job and the filter stays in the candidate's plan);
2. ``sync_columns`` aligns the stored rows to the candidate's schema;
3. ``upsert`` replaces matched keys whole and keeps everything else.

The upsert is an anti-join plus a union: the stored side is shuffled once
by key against the (already key-partitioned) delta keys, and adaptive
execution turns it into a broadcast join when the delta is small.  Keys
match by plain equality, so a NULL key never matches and is inserted again.
Deletes do not propagate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.session import stored


def high_water_mark(target: DataFrame, ts_col: str, name: str = "mark") -> DataFrame:
    """One row: the greatest non-NULL ``ts_col``; NULL for an empty table."""
    return target.agg(F.max(ts_col).alias(name))


def mark_value(target: DataFrame, ts_col: str) -> Column:
    """The high-water mark as a scalar-subquery Column."""
    return target.agg(F.max(ts_col)).scalar()


def newer_than(df: DataFrame, target: DataFrame, ts_col: str) -> DataFrame:
    """Rows of ``df`` strictly newer than the target's mark.

    A NULL mark (empty target, or only NULL times) keeps nothing, as does a
    NULL time in ``df``.
    """
    return df.where(F.col(ts_col) > mark_value(target, ts_col))


def touched_keys(events: DataFrame, target: DataFrame, keys: Sequence[str], event_ts: str, mark_ts: str) -> DataFrame:
    """Distinct keys of the events strictly newer than the target's mark.

    A NULL key is a key like any other here.  Only the new events are
    shuffled, so the result is as small as the change since the last run.
    """
    return events.where(F.col(event_ts) > mark_value(target, mark_ts)).select(*keys).distinct()


def restrict_to(events: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Events whose key occurs in ``keys_df``; a NULL key matches a NULL key.

    With stored keys Spark knows their size: few of them are shipped to the
    scan tasks, where other events are dropped before any shuffle.
    """
    left, right = events.alias("_events"), keys_df.alias("_keys")
    cond = F.col(f"_events.{keys[0]}").eqNullSafe(F.col(f"_keys.{keys[0]}"))
    for k in keys[1:]:
        cond = cond & F.col(f"_events.{k}").eqNullSafe(F.col(f"_keys.{k}"))
    return left.join(right, cond, "left_semi").select(*[F.col(f"_events.{c}").alias(c) for c in events.columns])


def sync_columns(target: DataFrame, schema: StructType) -> DataFrame:
    """Stored rows in ``schema``: new columns NULL, removed ones dropped, types cast.

    Column names match case-insensitively.  Values are not backfilled.
    """
    present = {c.lower(): c for c in target.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(src).cast(field.dataType).alias(field.name))
    return target.select(*cols)


def _without_repeats(delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``delta`` itself, or a failed job if one of its non-NULL keys repeats."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    repeated = delta.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    first = repeated.agg(F.min(F.to_json(F.struct(*keys)))).scalar()
    failure = F.raise_error(F.concat(F.lit("delta repeats key "), first)).cast("boolean")
    return delta.where(F.when(first.isNotNull(), failure).otherwise(F.lit(True)))


def upsert(target: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key matches no delta key, plus every delta row.

    The target takes the delta's columns (call :func:`sync_columns` first
    when they differ).  A delta that repeats a non-NULL key fails the job,
    whatever the target holds, instead of inserting two rows for it.  The
    delta is read three times (keys, check, rows), so pass a stored one when
    it is costly to compute.
    """
    keys = list(keys)
    kept = target.join(delta.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(_without_repeats(delta, keys))


def changed_rows(target: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What :func:`upsert` changes: replaced target rows with change -1, written delta rows with change 1."""
    out = target.join(delta.select(*keys), on=list(keys), how="left_semi").select(*target.columns)
    return out.withColumn("change", F.lit(-1)).unionByName(delta.withColumn("change", F.lit(1)))


def refresh(
    candidate: DataFrame,
    target: DataFrame | None,
    keys: Sequence[str],
    ts_col: str,
    full_refresh: bool = False,
    stage_delta: bool = False,
) -> DataFrame:
    """Next state of an incremental table.

    Without a target, or when a full refresh is asked for, the candidate is
    the new table.  Otherwise the high-water filter, schema sync and upsert
    run in that order, as one plan.  An existing but empty target stays
    empty (its mark is NULL); a full refresh recovers it.

    The upsert reads the delta more than once (keys, check and rows).  With
    ``stage_delta`` the delta is written once to the work folder, so
    the candidate, usually a scan and aggregate of the whole history, is
    computed once; the delta itself is only the change since the last run.
    """
    if target is None or full_refresh:
        return candidate
    delta = newer_than(candidate, target, ts_col)
    if stage_delta:
        delta = stored(delta, "refresh-delta")
    synced = sync_columns(target, candidate.schema)
    return upsert(synced, delta, keys)
