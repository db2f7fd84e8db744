"""Whole builds: seeds, quarantine, exit status, planned copies, and a session without any settings."""

import datetime as dt
import os
import subprocess
import sys
from pathlib import Path
from ledgerflow.operators.sandbox import Relation, clone_planned, outcome_counts
from ledgerflow.operators.staging import quarantined
from ledgerflow.operators.summary import user_event_summary
from ledgerflow.plans import build as B
from ledgerflow.plans.run_gated_build import run
from ledgerflow.session import run_folder
from ledgerflow.sources.environments import Env
from ledgerflow.sources.store import TableStore
from rows import raw_rows

READABLE = ("1", "purchase", "ada", "5", "completed", "2024-03-01 00:00:00")


def layers_for(spark, label):
    folder = run_folder(spark, label)
    return B.Layers(Env("prod", "analytics", "dbt_prod"), TableStore(spark, folder, warehouse="b" + folder.rsplit("-", 1)[-1]))


def test_a_seed_is_stored_with_inferred_types_and_replaced_on_reload(spark, tmp_path):
    layers, file = layers_for(spark, "seed-test"), tmp_path / "events.csv"
    file.write_text('id,amount,at,note\n1,2.5,2024-01-01 10:00:00,"a, b"\n2,,,\n')
    assert dict(B.load_seed_table(str(file), layers, "events").dtypes) == {"id": "int", "amount": "double", "at": "timestamp", "note": "string"}
    rows = layers.table(B.SEED_LAYER, "events").collect()
    assert [(r.id, r.amount, r.note) for r in rows] == [(1, 2.5, "a, b"), (2, None, None)]
    file.write_text("id,amount\n7,1\n")
    B.load_seed_table(str(file), layers, "events")
    assert [tuple(r) for r in layers.table(B.SEED_LAYER, "events").collect()] == [(7, 1)]


def test_ids_beyond_64_bits_are_set_aside(spark):
    rows = [("9" * 20, *READABLE[1:]), (" 9223372036854775807 ", *READABLE[1:]), ("2", *READABLE[1:5], "2024-02-30 00:00:00")]
    assert sorted((r.id, r.reason) for r in quarantined(raw_rows(spark, rows)).collect()) == [("2", "bad_updated_at"), ("9" * 20, "bad_id")]


def test_a_failing_layer_fails_the_run_after_the_report(spark, tmp_path):
    for name, rows, status in (("good", [READABLE], 0), ("bad", [READABLE, READABLE], 1)):
        raw_rows(spark, rows).write.parquet(f"{tmp_path}/{name}/raw_events.parquet")
        assert run(spark, f"{tmp_path}/{name}", f"{tmp_path}/{name}-report") == status
        assert spark.read.parquet(f"{tmp_path}/{name}-report").count() == 3


def test_published_layers_keep_unreadable_rows_aside(spark):
    layers = layers_for(spark, "publish-test")
    B.publish_layers(spark, raw_rows(spark, [READABLE, ("2", "purchase", "ada", "unreadable", "completed", None)]), layers)
    assert [r.reason for r in layers.table(B.QUARANTINE_LAYER, B.RAW).collect()] == ["bad_amount"]


def test_planned_copies_are_made_once(spark):
    store = layers_for(spark, "planned-copies").store
    times = [(i, dt.datetime(2024, 3, day)) for i, day in enumerate((1, 9, 12))]
    store.publish_table(spark.createDataFrame(times, "k int, UPDATED_AT timestamp_ntz"), "PROD", " OLD MARTS ", "SALES")
    plan = spark.createDataFrame(
        [("n1", " OLD MARTS ", "SALES", "A"), ("n2", "MARTS", "NONE", "B"), ("n3", " OLD MARTS ", "SALES", "A")],
        "node_id string, source_schema string, source_table string, dest_table string",
    ).selectExpr("*", "'PROD' AS source_database", "'CI' AS dest_database", "'PR_7' AS dest_schema")
    totals = Relation("CI", "REPORTS", "TOTALS")
    copy = lambda: clone_planned(spark, store, plan, "updated_at", 1, dt.date(2024, 3, 10), totals)
    first, second = copy(), copy()
    assert [(r.node_id, r.outcome, r.rows_before, r.rows_removed, r.rows_after) for r in first.collect()] == [
        ("n1", "cloned", 3, 1, 2), ("n2", "not_found", None, None, None), ("n3", "skipped", None, None, None)
    ]
    assert tuple(outcome_counts(first).first()) == (1, 1, 1)
    assert tuple(store.table("CI", "REPORTS", "TOTALS").first()) == tuple(outcome_counts(second).first()) == (0, 2, 1)
    assert store.table("PROD", " OLD MARTS ", "SALES").count() == 3


def test_a_fresh_session_without_settings_builds_the_mart(spark, tmp_path):
    raw_rows(spark, [READABLE]).write.parquet(f"{tmp_path}/tables/raw_events.parquet")
    (tmp_path / "conf").mkdir()
    code = (
        "from ledgerflow.session import get_session; from ledgerflow.plans import jobs; "
        f"assert jobs.build_user_revenue(get_session(master='local[1]'), {str(tmp_path / 'tables')!r}).count() == 1"
    )
    root = str(Path(B.__file__).parents[2])
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path / "conf"), "PYTHONPATH": root, "TMPDIR": str(tmp_path)}
    subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, check=True, timeout=300)
