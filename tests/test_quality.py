import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import quality as Q
from ledgerflow.operators.staging import stage_valid
from ledgerflow.plans import build as B
from ledgerflow.session import run_folder
from ledgerflow.sources.environments import Env
from ledgerflow.sources.store import TableStore
from rows import raw_rows

# Made-up rows for the test, deliberately breaking the declared rules.
DIRTY = [
    ("1", "purchase", "a", "5", "completed", "2024-03-01 00:00:00"),
    ("1", "purchase", "a", "5", "completed", "2024-03-01 00:00:00"),
    ("1", "gift", "a", None, None, "2024-03-02 00:00:00"),
    (None, "gift", None, "2", "void", "2024-03-03 00:00:00"),
    (None, None, "b", "3", "failed", None),
]
CLEAN = [
    ("1", "purchase", "a", "5", "completed", "2024-03-01 00:00:00"),
    ("2", "refund", "a", "2", "pending", "2024-03-02 00:00:00"),
]


def test_single_checks(spark):
    raw = raw_rows(spark, DIRTY)
    assert Q.null_rows(raw, "id").count() == 2
    assert [tuple(r) for r in Q.duplicate_values(raw, "id").collect()] == [("1", 3)]
    assert sorted(tuple(r) for r in Q.unexpected_values(raw, "event_type", Q.EVENT_TYPES).collect()) == [("gift", 2)]


def test_all_source_rules_fail_on_dirty_rows(spark):
    report = Q.quality_report({"raw_events": raw_rows(spark, DIRTY)}).collect()
    assert len(report) == 8 and not any(r.passed for r in report)
    failures = {(r.column_name, r.rule): r.failures for r in report}
    assert failures[("id", "not_null")] == 2
    assert all(v == 1 for k, v in failures.items() if k != ("id", "not_null"))


def test_raw_and_staged_rules_agree_with_checks_of_each_table(spark):
    # Made-up unreadable rows, and one id in two spellings.
    raw = raw_rows(spark, DIRTY + [("x", "gift", None, "1", "void", None), (" 1", "refund", "b", "abc", "failed", None), (" 7", "refund", "b", "1", "failed", None), ("7", "refund", "b", "1", "failed", None)])
    for rows in (raw, raw.limit(0)):
        want = Q.quality_report({"raw_events": rows, "stg_events": stage_valid(rows)})
        assert sorted(map(tuple, Q.event_report(rows).collect())) == sorted(map(tuple, want.collect()))


def test_raw_and_staged_rules_take_two_scans(spark, tmp_path):
    raw_rows(spark, CLEAN).write.parquet(str(tmp_path / "raw"))
    plan = Q.event_report(spark.read.parquet(str(tmp_path / "raw")))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2


def test_declared_rules_count():
    assert len(Q.DECLARED_RULES) == 33


def _layers(spark):
    folder = run_folder(spark, "gate-test")
    return B.Layers(Env("prod", "analytics", "dbt_prod"), TableStore(spark, folder, warehouse="g" + folder.rsplit("-", 1)[-1]))


def test_gate_stops_and_keeps_existing_mart(spark):
    layers = _layers(spark)
    run_at = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
    ok = {r.layer: (r.status, r.failed_checks) for r in B.gated_build(spark, raw_rows(spark, CLEAN), layers, run_at).collect()}
    assert ok == {"source": ("passed", 0), "staging": ("passed", 0), "mart": ("passed", 0)}
    before = sorted(tuple(r) for r in layers.table(B.MART_LAYER, B.MART).collect())
    bad = {r.layer: (r.status, r.failed_checks) for r in B.gated_build(spark, raw_rows(spark, DIRTY), layers, run_at).collect()}
    assert bad == {"source": ("failed", 8), "staging": ("skipped", None), "mart": ("skipped", None)}
    assert sorted(tuple(r) for r in layers.table(B.MART_LAYER, B.MART).collect()) == before


def test_null_status_passes_source_and_fails_staging(spark):
    rows = CLEAN + [("3", "purchase", "c", "1", None, "2024-03-03 00:00:00")]
    got = {r.layer: r.status for r in B.gated_build(spark, raw_rows(spark, rows), _layers(spark)).collect()}
    assert got == {"source": "passed", "staging": "failed", "mart": "skipped"}


def test_release_sets_failing_events_aside(spark):
    layers = _layers(spark)
    layers = B.Layers(layers.env, layers.store, {B.MART_LAYER: " archive "})
    # Event 1 was fine before its last version; that one must not be replaced by the older.
    late = ("1", "purchase", "a", "5", "void", "2024-03-01 00:00:00", dt.datetime(2024, 5, 1))
    rows = raw_rows(spark, CLEAN + [late, ("3", "purchase", None, "1", "failed", "2024-03-01 00:00:00"), ("4", "refund", "a", "abc", "failed", None)])
    for _ in range(2):
        mart = B.release(spark, rows, layers).collect()
        assert [(r.user_id, r.purchase_count, r.refund_count) for r in mart] == [("a", 0, 1)]
    aside = {r.id: r.reason for r in layers.table(B.QUARANTINE_LAYER, B.SET_ASIDE).collect()}
    assert aside == {"1": "unexpected_status", "3": "null_user_id", "4": "bad_amount"}
    assert layers.store.exists("archive", "marts", B.MART) and not layers.store.exists("analytics", "marts", B.MART)


def test_release_fails_with_its_checks_and_keeps_the_mart(spark, monkeypatch):
    layers = _layers(spark)
    before = B.release(spark, raw_rows(spark, CLEAN), layers).collect()
    monkeypatch.setattr(B, "failed_row_rule", lambda: F.lit(None).cast("string"))
    with pytest.raises(B.FailedChecks):
        B.release(spark, raw_rows(spark, DIRTY), layers)
    assert layers.table(B.MART_LAYER, B.MART).collect() == before
