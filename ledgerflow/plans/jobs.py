"""Runnable jobs over a folder of Parquet tables.

Each job takes a Spark session and a folder holding ``<table>.parquet``
files (``raw_events``, ``revenue_target``, ``env_targets``, ``model_nodes``,
``warehouse_relations``) and returns a DataFrame.  Jobs that write keep
their tables under a new folder of the session's work root
(``spark.checkpoint.dir``) and return what they read back from storage.

The fixed parameters below are the project's scheduled-run settings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import analytics as A
from ledgerflow.operators import approx as X
from ledgerflow.operators import incremental as I
from ledgerflow.operators import quality as Q
from ledgerflow.operators import reconcile as R
from ledgerflow.operators import repeats as E
from ledgerflow.operators import running as N
from ledgerflow.operators import sampling as P
from ledgerflow.operators import sandbox as S
from ledgerflow.operators import staging as G
from ledgerflow.operators import summary as U
from ledgerflow.plans import build as B
from ledgerflow.plans import replay as RP
from ledgerflow.plans.arrivals import refresh_from_arrivals
from ledgerflow.session import run_folder, stored, work_root
from ledgerflow.sources.environments import Env, env_from_row, layer_locations as _layer_locations, review_env_flags as _flags
from ledgerflow.sources.store import TableStore, read_parquet_table

# Audit time of the scheduled run, trim reference date and rewind depth.
RUN_AT = dt.datetime(2025, 4, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
AS_OF = dt.date(2024, 9, 30)
TRIM_DAYS = 1
# The production target and the review target that rehearses against it.
PRODUCTION = Env("prod", "analytics", "dbt_prod")
REVIEW = Env("check", "analytics_ci", "dbt_pr_ci")
# Environment targets that the publishing job and the release write to.
PUBLISH_TARGET_ID = 6
RELEASE_TARGET_ID = 1
# Layers that production keeps in a database of their own.
RELEASE_DATABASES = {B.MART_LAYER: " RAW_ARCHIVE "}


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "raw_events")


def _target(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "revenue_target")


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _store(spark: SparkSession, label: str) -> TableStore:
    """A fresh warehouse for one run: its own folder and its own catalog namespaces."""
    folder = run_folder(spark, label)
    return TableStore(spark, folder, warehouse=folder.rsplit("/", 1)[-1].replace("-", "_"))


def _layers(spark: SparkSession, env: Env, label: str) -> B.Layers:
    return B.Layers(env, _store(spark, label))


def _summary(spark: SparkSession, folder: str) -> DataFrame:
    return U.user_event_summary(_raw(spark, folder))


# ---------------------------------------------------------------- staging


def stage_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row staged; unreadable text fails the job."""
    return G.stage_events(_raw(spark, folder))


def quarantine_invalid_events(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable raw rows with their reason, written to their own table; the others go on to the staging view."""
    layers = _layers(spark, PRODUCTION, "quarantine")
    raw = layers.point(B.SEED_LAYER, B.RAW, _path(folder, "raw_events"))
    bad = B.publish_quarantine(raw, layers)
    B.publish_staging_view(layers)
    return bad


def dedupe_events_latest(spark: SparkSession, folder: str) -> DataFrame:
    return G.dedupe_latest(_raw(spark, folder))


def correction_history(spark: SparkSession, folder: str) -> DataFrame:
    return G.correction_history(_raw(spark, folder))


def event_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each event with its time span: a first run up to the reference date, then one for what arrived since."""
    layers = _layers(spark, PRODUCTION, "history")
    B.refresh_event_history(_raw(spark, folder), layers, dt.datetime.combine(AS_OF, dt.time()))
    return B.refresh_event_history(_raw(spark, folder), layers)


# ---------------------------------------------------------------- summary and mart


def user_event_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _summary(spark, folder)


def build_user_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Full rebuild of the stored mart; returns the rows read back."""
    return B.build_user_revenue(_raw(spark, folder), _layers(spark, PRODUCTION, "build"), RUN_AT)


def user_revenue_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    return U.summarize_users(G.dedupe_latest(_raw(spark, folder)))


def user_revenue_completed_only(spark: SparkSession, folder: str) -> DataFrame:
    return A.user_revenue_completed_only(_raw(spark, folder))


# ---------------------------------------------------------------- incremental maintenance


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    return I.high_water_mark(_target(spark, folder), "last_event_at")


def high_water_filter(spark: SparkSession, folder: str) -> DataFrame:
    return I.newer_than(_summary(spark, folder), _target(spark, folder), "last_event_at")


def merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    delta = stored(_summary(spark, folder), "summary")
    return I.upsert(I.sync_columns(_target(spark, folder), delta.schema), delta, ["user_id"])


def schema_sync(spark: SparkSession, folder: str) -> DataFrame:
    mart_schema = U.user_revenue(_summary(spark, folder), RUN_AT).schema
    return I.sync_columns(_target(spark, folder), mart_schema)


def _adopt_target(layers: B.Layers, folder: str) -> None:
    """Make the stored mart of ``folder`` the environment's current mart."""
    layers.point(B.MART_LAYER, B.MART, _path(folder, "revenue_target"))


def incremental_refresh_user_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored mart: new version written, then the name switched."""
    layers = _layers(spark, PRODUCTION, "refresh")
    _adopt_target(layers, folder)
    return B.refresh_user_revenue(_raw(spark, folder), layers, RUN_AT)


def refresh_affected_users_only(spark: SparkSession, folder: str) -> DataFrame:
    """The stored mart refreshed by summarizing only users with an event past its mark."""
    layers = _layers(spark, PRODUCTION, "touched")
    _adopt_target(layers, folder)
    return B.refresh_touched_user_revenue(_raw(spark, folder), layers, RUN_AT)


def bucketed_mart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The stored mart taken over into buckets by user, then refreshed by rewriting those of users with new events."""
    layers = _layers(spark, PRODUCTION, "buckets")
    _adopt_target(layers, folder)
    return refresh_from_arrivals(_raw(spark, folder), layers, RUN_AT)


def replay_daily_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Final mart of the daily incremental refresh replayed over every ingestion day."""
    state = run_folder(spark, "replay")
    return RP.replay_daily(spark, _raw(spark, folder), state)


def replay_restart_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per step of the daily replay: the days it covered and the users it wrote."""
    state = run_folder(spark, "replay")
    RP.replay_daily(spark, _raw(spark, folder), state)
    return RP.replay_audit(spark, state)


def replay_step_writes_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The mart rows that each simulated daily refresh writes, by ingestion day."""
    state = run_folder(spark, "replay")
    RP.replay_daily(spark, _raw(spark, folder), state)
    return RP.replay_writes(spark, state)


def incremental_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose replayed mart row differs from what a full rebuild holds."""
    state = run_folder(spark, "replay")
    replayed = RP.replay_daily(spark, _raw(spark, folder), state)
    return RP.drift(replayed, RP.replayed_totals(spark, state))


def stale_after_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return R.stale_after_refresh(_summary(spark, folder), _target(spark, folder))


def target_source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return R.target_source_reconciliation(_summary(spark, folder), _target(spark, folder))


def users_absent_from_source(spark: SparkSession, folder: str) -> DataFrame:
    return R.users_absent_from_source(_raw(spark, folder), _target(spark, folder))


def stored_mart_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return R.stored_mart_consistency(_target(spark, folder))


def stored_mart_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    mart_schema = U.user_revenue(_summary(spark, folder), RUN_AT).schema
    rows = R.schema_drift(_target(spark, folder).schema, mart_schema)
    return spark.createDataFrame(rows, "column_name string, stored_type string, new_type string, change string")


# ---------------------------------------------------------------- quality


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return Q.null_rows(_raw(spark, folder), "user_id")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return Q.duplicate_values(_raw(spark, folder), "id")


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return Q.unexpected_values(_raw(spark, folder), "event_type", Q.EVENT_TYPES)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The declared assertions over source, staging, summary and mart.

    The summary is written once to the checkpoint folder and the mart is
    derived from it, so the rules of the two later layers do not scan the raw
    events again.
    """
    work_root(spark)
    raw = _raw(spark, folder)
    summary = U.user_event_summary(raw).checkpoint()
    return Q.event_report(raw).unionByName(Q.quality_report({B.SUMMARY: summary, B.MART: U.user_revenue(summary, RUN_AT)}))


def gated_build(spark: SparkSession, folder: str) -> DataFrame:
    return B.gated_build(spark, _raw(spark, folder), _layers(spark, PRODUCTION, "gated"), RUN_AT)


# ---------------------------------------------------------------- environments and sandboxes


def _catalog(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_parquet_table(spark, folder, name)


def review_env_flags(spark: SparkSession, folder: str) -> DataFrame:
    return _flags(_catalog(spark, folder, "env_targets"))


def layer_locations(spark: SparkSession, folder: str) -> DataFrame:
    return _layer_locations(_catalog(spark, folder, "env_targets"), _catalog(spark, folder, "model_nodes"))


def clone_plan(spark: SparkSession, folder: str) -> DataFrame:
    return S.clone_plan(
        _catalog(spark, folder, "env_targets"),
        _catalog(spark, folder, "model_nodes"),
        _catalog(spark, folder, "warehouse_relations"),
    )


def clone_outcome_totals(spark: SparkSession, folder: str) -> DataFrame:
    return S.clone_outcome_totals(clone_plan(spark, folder))


def trim_recent(spark: SparkSession, folder: str) -> DataFrame:
    return S.trim_recent(_target(spark, folder), "LAST_EVENT_AT", TRIM_DAYS, AS_OF)


def trim_audit(spark: SparkSession, folder: str) -> DataFrame:
    return S.trim_audit(_target(spark, folder), "last_event_at", TRIM_DAYS, AS_OF)


def _prod_and_review(spark: SparkSession, folder: str, label: str) -> tuple[B.Layers, B.Layers]:
    store = _store(spark, label)
    prod, review = B.Layers(PRODUCTION, store), B.Layers(REVIEW, store)
    _adopt_target(prod, folder)
    return prod, review


def _mart_pair(prod: B.Layers, review: B.Layers, name: str = B.MART) -> tuple[S.Relation, S.Relation]:
    return S.Relation(*prod.where(B.MART_LAYER), name), S.Relation(*review.where(B.MART_LAYER), name)


def table_clone(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the stored mart into the review namespace once; returns the copy, and stores the outcome beside it."""
    prod, review = _prod_and_review(spark, folder, "clone")
    src, dst = _mart_pair(prod, review)
    outcome = S.clone_table(prod.store, src, dst)
    review.publish_table(spark.createDataFrame([(src.name, outcome)], "table_name string, outcome string"), B.REPORT_LAYER, "copies")
    return review.table(B.MART_LAYER, B.MART)


def sandbox_clone_trim(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the stored mart to review and rewind it; one report row."""
    store = _store(spark, "sandbox")
    prod, review = B.Layers(PRODUCTION, store), B.Layers(REVIEW, store)
    prod.point(B.MART_LAYER, "revenue_target", _path(folder, "revenue_target"))
    pair = _mart_pair(prod, review, "revenue_target")
    return S.prepare_sandbox(spark, store, [pair], "last_event_at", TRIM_DAYS, AS_OF)


def sandbox_rehearsal(spark: SparkSession, folder: str) -> DataFrame:
    """Rewound review copy of the stored mart, then refreshed incrementally; the copy's report and totals are stored beside it."""
    prod, review = _prod_and_review(spark, folder, "rehearsal")
    report = S.prepare_sandbox(spark, prod.store, [_mart_pair(prod, review)], "last_event_at", TRIM_DAYS, AS_OF)
    review.publish_table(report, B.REPORT_LAYER, "copies")
    review.publish_table(S.outcome_counts(report), B.REPORT_LAYER, "copy_totals")
    return B.refresh_user_revenue(_raw(spark, folder), review, RUN_AT)


def _env(spark: SparkSession, folder: str, target_id: int) -> Env:
    row = _catalog(spark, folder, "env_targets").where(F.col("target_id") == target_id).first()
    if row is None:
        raise ValueError(f"no environment target {target_id}")
    return env_from_row(row)


def env_publish(spark: SparkSession, folder: str) -> DataFrame:
    layers = _layers(spark, _env(spark, folder, PUBLISH_TARGET_ID), "publish")
    return B.publish_layers(spark, _raw(spark, folder), layers, RUN_AT)


def review_build(spark: SparkSession, folder: str) -> DataFrame:
    """Checks of a whole review build, on a rewound copy of the stored mart; production stays as it is."""
    store = _store(spark, "review")
    prod, review = B.Layers(PRODUCTION, store), B.Layers(_env(spark, folder, PUBLISH_TARGET_ID), store)
    _adopt_target(prod, folder)
    review.publish_table(S.prepare_sandbox(spark, store, [_mart_pair(prod, review)], "last_event_at", TRIM_DAYS, AS_OF), B.REPORT_LAYER, "copies")
    return B.review_build(_raw(spark, folder), review, RUN_AT)


def production_release(spark: SparkSession, folder: str) -> DataFrame:
    """The mart released to production from the events that pass every declared check."""
    layers = B.Layers(_env(spark, folder, RELEASE_TARGET_ID), _store(spark, "release"), RELEASE_DATABASES)
    return B.release(spark, _raw(spark, folder), layers, RUN_AT)


def source_scan(spark: SparkSession, folder: str) -> DataFrame:
    """raw_events read from the review environment's own source namespace."""
    store = _store(spark, "source")
    for env in (PRODUCTION, REVIEW):
        B.Layers(env, store).point(B.SEED_LAYER, B.RAW, _path(folder, "raw_events"))
    return B.read_source(B.Layers(REVIEW, store))


def publish_staging_view(spark: SparkSession, folder: str) -> DataFrame:
    layers = _layers(spark, PRODUCTION, "view")
    layers.point(B.SEED_LAYER, B.RAW, _path(folder, "raw_events"))
    return B.publish_staging_view(layers)


# ---------------------------------------------------------------- reports


def refund_purchase_link(spark: SparkSession, folder: str) -> DataFrame:
    return N.refund_purchase_link(_raw(spark, folder))


def lowest_running_net(spark: SparkSession, folder: str) -> DataFrame:
    return N.lowest_running_net(_raw(spark, folder))


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and revenue scores of every purchasing user, from the latest versions of events."""
    return N.user_segments(user_revenue_deduplicated(spark, folder))


def possible_double_charges(spark: SparkSession, folder: str) -> DataFrame:
    return E.possible_double_charges(_raw(spark, folder))


def id_repeats_between_days(spark: SparkSession, folder: str) -> DataFrame:
    """Ids that arrive again within 7, 30 and 90 days, from the stored table of days between arrivals."""
    layers = _layers(spark, PRODUCTION, "id-repeats")
    return E.id_repeats(layers.publish_table(E.arrival_gaps(_raw(spark, folder)), B.REPORT_LAYER, "arrival_gaps"))


def amount_drift(spark: SparkSession, folder: str) -> DataFrame:
    return X.amount_drift(_raw(spark, folder))


def user_retention_between_months(spark: SparkSession, folder: str) -> DataFrame:
    return X.user_retention(_raw(spark, folder))


def review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Users drawn for a review copy; it gets all their raw rows, and the estimated total revenue with its standard error."""
    raw, review = _raw(spark, folder), _layers(spark, REVIEW, "sample")
    users = _summary(spark, folder).where(F.col("user_id").isNotNull()).select("user_id", "gross_revenue")
    sample = stored(P.priority_sample(users, "user_id", "gross_revenue"), "sampled-users")
    review.publish_table(P.estimated_total(sample, "gross_revenue"), B.REPORT_LAYER, "sampled_revenue")
    rows = review.publish_table(raw.join(sample.select("user_id"), "user_id", "left_semi").select(raw.columns), B.SEED_LAYER, B.RAW)
    counts = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("event_rows"))
    return sample.join(counts, "user_id").select("user_id", "gross_revenue", "event_rows", F.col("estimate").alias("estimated_gross"))


def mart_change_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Mart rows per net-revenue band before and after a refresh; its changed rows are stored for review."""
    layers = _layers(spark, PRODUCTION, "changes")
    target = _target(spark, folder)
    candidate = U.user_revenue(_summary(spark, folder), RUN_AT)
    delta = stored(I.newer_than(candidate, target, "last_event_at"), "refresh-delta")
    changes = layers.publish_table(I.changed_rows(I.sync_columns(target, delta.schema), delta, ["user_id"]), B.REPORT_LAYER, "mart_changes")
    return A.band_totals(target, changes)


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    return A.revenue_restatement(_raw(spark, folder))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return A.daily_revenue(_raw(spark, folder))


def monthly_revenue_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return A.monthly_revenue_by_status(_raw(spark, folder))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    return A.late_arrival_profile(_raw(spark, folder))


def top_users_by_net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_users_by_net_revenue(_summary(spark, folder))


def user_row_share(spark: SparkSession, folder: str) -> DataFrame:
    return A.user_row_share(_raw(spark, folder))


def refund_ratio_by_user(spark: SparkSession, folder: str) -> DataFrame:
    return A.refund_ratio_by_user(_summary(spark, folder))


def negative_net_users(spark: SparkSession, folder: str) -> DataFrame:
    return A.negative_net_users(_summary(spark, folder))


def cumulative_net_by_user_day(spark: SparkSession, folder: str) -> DataFrame:
    return A.cumulative_net_by_user_day(_raw(spark, folder))


def purchase_cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return A.purchase_cohort_revenue(_raw(spark, folder))


def event_type_variants(spark: SparkSession, folder: str) -> DataFrame:
    return A.event_type_variants(_raw(spark, folder))


def user_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    return A.user_id_variants(_raw(spark, folder))


def quarantine_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return A.quarantine_by_file(_raw(spark, folder))


def quarantine_trend(spark: SparkSession, folder: str) -> DataFrame:
    return A.quarantine_trend(_raw(spark, folder))


def user_revenue_as_of_month_end(spark: SparkSession, folder: str) -> DataFrame:
    return A.user_revenue_as_of(_raw(spark, folder))


def approx_distinct_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_distinct_users_daily(_raw(spark, folder))


def approx_amount_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_amount_percentiles(_raw(spark, folder))


def approx_heavy_users(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_heavy_users(_raw(spark, folder))
