"""Layer builds: seed, staging view, mart table, each checked before the next.

The layers form one chain: ``raw_events`` (stored as landed) ->
``stg_events`` (a view, so later source changes show without a rebuild)
-> the per-user summary (never stored) -> ``fct_user_revenue`` (a table).
Each layer is written into the environment's own namespace for it, so a
review environment never writes where production reads.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import staged_select_sql, valid_sql
from ledgerflow.operators.history import extend_history
from ledgerflow.operators.incremental import refresh, restrict_to, sync_columns, touched_keys, upsert
from ledgerflow.operators.quality import DECLARED_RULES, failed_row_rule, quality_report
from ledgerflow.operators.staging import latest_raw_rows, quarantined, split_events
from ledgerflow.operators.summary import summarize_users, user_revenue
from ledgerflow.session import stored, work_root
from ledgerflow.sources.environments import Env
from ledgerflow.sources.landing import load_seed
from ledgerflow.sources.store import TableStore

# Layer schemas and relation names of the project.
SEED_LAYER, STAGING_LAYER, MART_LAYER = "seeds", "staging", "marts"
QUARANTINE_LAYER, REPORT_LAYER = "quarantine", "reports"
RAW, STAGED, SUMMARY, MART = "raw_events", "stg_events", "int_user_event_summary", "fct_user_revenue"
SET_ASIDE, HISTORY = "set_aside_events", "event_versions"


@dataclass(frozen=True)
class Layers:
    """Where one environment keeps each layer.

    ``databases`` names the layers with a database of their own, which only
    production uses.
    """

    env: Env
    store: TableStore
    databases: Mapping[str, str] = field(default_factory=dict)

    def where(self, layer: str) -> tuple[str, str]:
        return self.env.database_for(self.databases.get(layer)), self.env.schema_for(layer)

    def table(self, layer: str, name: str) -> DataFrame:
        return self.store.table(*self.where(layer), name)

    def exists(self, layer: str, name: str) -> bool:
        return self.store.exists(*self.where(layer), name)

    def publish_table(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        return self.store.publish_table(df, *self.where(layer), name)

    def point(self, layer: str, name: str, path: str) -> DataFrame:
        return self.store.point(*self.where(layer), name, path)

    def point_all(self, layer: str, name: str, folders: list[str]) -> DataFrame:
        return self.store.point_all(*self.where(layer), name, folders)

    def name_of(self, layer: str, name: str) -> str:
        return self.store.name(*self.where(layer), name)


def staging_view_sql(source_name: str) -> str:
    """SQL of the staging view: readable rows of the source, renamed and cast."""
    return f"SELECT {', '.join(staged_select_sql())} FROM {source_name} WHERE {valid_sql()}"


def publish_staging_view(layers: Layers, source_layer: str = SEED_LAYER, source: str = RAW) -> DataFrame:
    """Create or replace the staging view over the environment's source table."""
    db, schema = layers.where(STAGING_LAYER)
    return layers.store.publish_view(db, schema, STAGED, staging_view_sql(layers.name_of(source_layer, source)))


def publish_quarantine(raw: DataFrame, layers: Layers) -> DataFrame:
    """Store the unreadable rows, which staging leaves out, with their reason."""
    return layers.publish_table(quarantined(raw), QUARANTINE_LAYER, RAW)


def load_seed_table(path: str, layers: Layers, name: str = RAW) -> DataFrame:
    """Store a headed CSV file, or a folder of them, as a seed table; a reload replaces its contents."""
    return layers.publish_table(load_seed(layers.store.spark, path), SEED_LAYER, name)


def read_source(layers: Layers, name: str = RAW) -> DataFrame:
    """A source table from the environment's seed namespace, unchanged."""
    return layers.table(SEED_LAYER, name)


def build_user_revenue(raw: DataFrame, layers: Layers, run_at: dt.datetime | None = None) -> DataFrame:
    """Full rebuild: quarantine unreadable rows, stage, summarize, stamp, write.

    The quarantine and the mart are each written to a new version; the mart
    name switches only after its write succeeds.
    """
    staged, bad = split_events(raw)
    layers.publish_table(bad, QUARANTINE_LAYER, RAW)
    mart = user_revenue(summarize_users(staged), run_at)
    return layers.publish_table(mart, MART_LAYER, MART)


def refresh_user_revenue(
    raw: DataFrame, layers: Layers, run_at: dt.datetime | None = None, full_refresh: bool = False
) -> DataFrame:
    """Incremental refresh of the stored mart (full build when it does not exist yet)."""
    work_root(layers.store.spark)
    staged, bad = split_events(raw)
    layers.publish_table(bad, QUARANTINE_LAYER, RAW)
    candidate = user_revenue(summarize_users(staged), run_at)
    target = layers.table(MART_LAYER, MART) if layers.exists(MART_LAYER, MART) else None
    new = refresh(candidate, target, ["user_id"], "last_event_at", full_refresh=full_refresh, stage_delta=True)
    return layers.publish_table(new, MART_LAYER, MART)


def refresh_touched_user_revenue(raw: DataFrame, layers: Layers, run_at: dt.datetime | None = None) -> DataFrame:
    """Incremental refresh that summarizes only the users with an event past the mark.

    A user's latest event time beats the mark exactly when one of the
    user's events does, so summarizing the whole history of just those
    users yields the same delta, and the same new mart, as
    :func:`refresh_user_revenue`.  The touched users are found from the new
    events alone and stored, so Spark knows their size when it picks the
    semi-join that keeps their history.  That reads the history twice, which
    pays off when most users have had no event since the last run.
    """
    staged, bad = split_events(raw)
    layers.publish_table(bad, QUARANTINE_LAYER, RAW)
    if not layers.exists(MART_LAYER, MART):
        return layers.publish_table(user_revenue(summarize_users(staged), run_at), MART_LAYER, MART)
    target = layers.table(MART_LAYER, MART)
    touched = stored(touched_keys(staged, target, ["user_id"], "updated_at", "last_event_at"), "touched-users")
    history = restrict_to(staged, touched, ["user_id"])
    delta = stored(user_revenue(summarize_users(history), run_at), "refresh-delta")
    new = upsert(sync_columns(target, delta.schema), delta, ["user_id"])
    return layers.publish_table(new, MART_LAYER, MART)


def _failed_checks(relations: dict[str, DataFrame]) -> int:
    report = quality_report(relations, DECLARED_RULES)
    return report.agg(F.count_if(~F.col("passed"))).first()[0]


GATE_SCHEMA = "layer string, status string, failed_checks bigint"


def gated_build(spark: SparkSession, raw: DataFrame, layers: Layers, run_at: dt.datetime | None = None) -> DataFrame:
    """Build source, staging and mart in order; stop after the first failing layer.

    A layer is written, then checked.  A failing layer keeps its data; the
    later layers are skipped and an existing mart stays as it was.  Rows that
    the staging view leaves out are stored with their reason.
    """
    work_root(spark)
    results: list[tuple[str, str, int | None]] = []

    def record(layer: str, failed: int) -> bool:
        results.append((layer, "failed" if failed else "passed", failed))
        return failed == 0

    def skip(*names: str) -> None:
        results.extend((n, "skipped", None) for n in names)

    source = layers.publish_table(raw, SEED_LAYER, RAW)
    if not record("source", _failed_checks({RAW: source})):
        skip("staging", "mart")
    else:
        publish_quarantine(source, layers)
        staged = publish_staging_view(layers)
        if not record("staging", _failed_checks({STAGED: staged})):
            skip("mart")
        else:
            # Written once: the mart is built from it and both are checked.
            summary = summarize_users(staged).checkpoint()
            mart = layers.publish_table(user_revenue(summary, run_at), MART_LAYER, MART)
            record("mart", _failed_checks({SUMMARY: summary, MART: mart}))
    return spark.createDataFrame(results, GATE_SCHEMA)


class FailedChecks(RuntimeError):
    """A layer of a release failed its declared checks."""


def accepted_events(raw: DataFrame, layers: Layers) -> DataFrame:
    """Latest versions of events that pass every declared row rule, as raw rows.

    The other events and the unreadable rows are stored with their reason; an
    older version never takes the place of one that is set aside.
    """
    latest = stored(latest_raw_rows(raw).withColumn("reason", failed_row_rule()), "release-events")
    set_aside = latest.where(F.col("reason").isNotNull()).unionByName(quarantined(raw).select(latest.columns))
    layers.publish_table(set_aside, QUARANTINE_LAYER, SET_ASIDE)
    return latest.where(F.col("reason").isNull()).drop("reason")


def release(spark: SparkSession, raw: DataFrame, layers: Layers, run_at: dt.datetime | None = None) -> DataFrame:
    """Gated build of the mart from the accepted events.

    A layer that fails its checks fails the release and leaves an existing mart as it was.
    """
    report = gated_build(spark, accepted_events(raw, layers), layers, run_at)
    failed = [row.layer for row in report.where("status = 'failed'").collect()]
    if failed:
        raise FailedChecks(f"declared checks failed in layer {failed[0]}")
    return layers.table(MART_LAYER, MART)


def review_build(raw: DataFrame, review: Layers, run_at: dt.datetime | None = None) -> DataFrame:
    """Every declared check on a review environment after an incremental refresh of its mart.

    The environment should hold a rewound copy of the production mart.  Its
    source table, staging view and mart are written from the accepted events,
    and each is checked once it is written.  The report, also stored, decides
    whether the change may be merged: only if every row has passed.
    """
    source = review.publish_table(accepted_events(raw, review), SEED_LAYER, RAW)
    reports = [stored(quality_report({RAW: source}), "source-checks")]
    staged = publish_staging_view(review)
    reports.append(stored(quality_report({STAGED: staged}), "staging-checks"))
    summary = stored(summarize_users(staged), "review-summary")
    target = review.table(MART_LAYER, MART)
    refreshed = refresh(user_revenue(summary, run_at), target, ["user_id"], "last_event_at", stage_delta=True)
    mart = review.publish_table(refreshed, MART_LAYER, MART)
    reports.append(quality_report({SUMMARY: summary, MART: mart}))
    return review.publish_table(reduce(DataFrame.unionByName, reports), REPORT_LAYER, "checks")


def refresh_event_history(raw: DataFrame, layers: Layers, until: dt.datetime | None = None) -> DataFrame:
    """Bring the stored version history up to the rows that arrived before ``until``.

    Only rows past the newest version's start are read.  Those among them that
    an earlier run has seen changed nothing then and change nothing again.
    """
    history = layers.table(MART_LAYER, HISTORY) if layers.exists(MART_LAYER, HISTORY) else None
    newest = history.agg(F.max("valid_from")).first()[0] if history is not None else None
    if newest is not None:
        raw = raw.where(F.col("ingested_at") > F.lit(str(newest)).cast("timestamp_ntz"))
    if until is not None:
        raw = raw.where(F.col("ingested_at") < F.lit(str(until)).cast("timestamp_ntz"))
    return layers.publish_table(extend_history(raw, history), MART_LAYER, HISTORY)


PUBLISH_SCHEMA = "layer string, database_name string, schema_name string, relation_name string, row_count bigint"


def publish_layers(spark: SparkSession, raw: DataFrame, layers: Layers, run_at: dt.datetime | None = None) -> DataFrame:
    """Write seed table, staging view and mart table into the environment; report row counts."""
    seed = layers.publish_table(raw, SEED_LAYER, RAW)
    publish_quarantine(seed, layers)
    staged = publish_staging_view(layers)
    mart = layers.publish_table(user_revenue(summarize_users(staged), run_at), MART_LAYER, MART)
    rows = []
    for layer, name, df in ((SEED_LAYER, RAW, seed), (STAGING_LAYER, STAGED, staged), (MART_LAYER, MART, mart)):
        db, schema = layers.where(layer)
        rows.append((layer, db, schema, name, df.count()))
    return spark.createDataFrame(rows, PUBLISH_SCHEMA)
