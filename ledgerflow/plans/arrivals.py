"""Incremental refresh whose cost follows what has arrived since the last one.

Per-user totals of all complete ingestion days are stored beside the mart, both
in buckets by user.  A refresh reads the raw events from the newest day of its
predecessor on (more of that day may have arrived since), and of totals and
mart only the buckets of the users it meets there, which alone are written
anew.  The usual high-water rule and upsert apply, so the mart gets the same
rows as from a summary of the whole history.  Unreadable rows are set aside in
the same way: those of a complete day once, in files that are never written again.

One state row names the stored versions.  It is published last, so a run that
stops before can be repeated: the same events lead to the same mart.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.measures import merged_measures, summary_measures
from ledgerflow.operators.incremental import restrict_to, sync_columns, upsert
from ledgerflow.operators.staging import quarantined, stage_valid
from ledgerflow.operators.summary import user_revenue
from ledgerflow.plans.build import MART, MART_LAYER, Layers
from ledgerflow.session import run_folder, stored
from ledgerflow.sources.buckets import BUCKETS, BucketedTable

STATE = "refresh_state"
# First day that may be incomplete, version of the stored buckets, newest event time in the mart, and folders of
# the buckets and of the rows set aside on complete days and after them.
STATE_SCHEMA = "open_from date, version int, mark timestamp_ntz, buckets string, set_aside array<string>, set_aside_open string"
TOTALS_SCHEMA = "user_id string, purchase_count bigint, refund_count bigint, gross_revenue double, total_refunds double, last_event_at timestamp_ntz"


def _written(df: DataFrame, label: str) -> str:
    """Write ``df`` to a new folder and return its path."""
    path = f"{run_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return path


def _before(day: dt.date) -> Column:
    return F.col("ingested_at") < F.lit(day).cast("timestamp_ntz")


def refresh_from_arrivals(raw: DataFrame, layers: Layers, run_at: dt.datetime | None = None, buckets: int = BUCKETS) -> DataFrame:
    """The mart after a refresh; the first run reads everything, later ones only new arrivals.

    Without new arrivals the mart keeps its rows.  A mart that was built in
    another way is taken over by one run over the whole history.  ``buckets``
    counts on the first run and must stay the same after it.
    """
    spark = layers.store.spark
    state = layers.table(MART_LAYER, STATE).first() if layers.exists(MART_LAYER, STATE) else None
    folder = state.buckets if state else f"{layers.store.root}/buckets-{uuid.uuid4().hex}"
    version = state.version if state else 0
    after = version + 2  # a mart that is taken over is stored in between
    new = raw.where(~_before(state.open_from)) if state else raw
    newest = new.agg(F.to_date(F.max("ingested_at"))).first()[0] or (state.open_from if state else dt.date.min)

    events = stage_valid(new, keep=("ingested_at",))
    parts = spark.read.parquet(_written(events.groupBy("user_id", _before(newest).alias("complete")).agg(*summary_measures()), "arrival-totals"))
    done, open_ = (parts.where(F.col("complete") == flag).drop("complete", "net_revenue") for flag in (True, False))
    totals = BucketedTable(spark, f"{folder}/totals", TOTALS_SCHEMA, buckets=buckets)
    totals.change(done, lambda before, more: before.unionByName(more).groupBy("user_id").agg(*merged_measures()), version, after)
    # Only users with new arrivals can have an event past the mark: the refresh before took in all others.
    known = restrict_to(totals.read(after, totals.buckets_of(parts)), parts.select("user_id").distinct(), ["user_id"])
    candidate = user_revenue(known.unionByName(open_).groupBy("user_id").agg(*merged_measures()), run_at)

    mart = BucketedTable(spark, f"{folder}/mart", candidate.schema, buckets=buckets)
    before, mark, delta = version, state.mark if state else None, candidate
    if not state and layers.exists(MART_LAYER, MART):
        before += 1
        taken_over = mart.replace(sync_columns(layers.table(MART_LAYER, MART), candidate.schema), set(range(buckets)), version, before)
        mark = taken_over.agg(F.max("last_event_at")).first()[0]
    if before:
        # Without a mark, nothing is newer: an empty mart stays empty.
        delta = candidate.where(F.col("last_event_at") > F.lit(mark and str(mark)).cast("timestamp_ntz"))
    delta = stored(delta, "refresh-delta")
    mart.change(delta, lambda kept, rows: upsert(kept, rows, ["user_id"]), before, after)
    newer = delta.agg(F.max("last_event_at")).first()[0]
    published = layers.point_all(MART_LAYER, MART, list(mart.folders(after).values())) if mart.folders(after) else layers.publish_table(delta, MART_LAYER, MART)

    bad = quarantined(new)
    aside = [*(state.set_aside if state else []), _written(bad.where(_before(newest)), "set-aside")]
    row = (newest, after, newer or mark, folder, aside, _written(bad.where(~_before(newest)), "set-aside"))
    layers.publish_table(spark.createDataFrame([row], STATE_SCHEMA), MART_LAYER, STATE)
    return published


def rows_set_aside(layers: Layers) -> DataFrame:
    """Every unreadable row that the refreshes so far have met, with its reason."""
    state = layers.table(MART_LAYER, STATE).first()
    return layers.store.spark.read.parquet(*state.set_aside, state.set_aside_open)
