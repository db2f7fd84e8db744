import datetime as dt

from ledgerflow.operators import sandbox as S
from ledgerflow.session import run_folder
from ledgerflow.sources.store import TableStore

TIMES = [
    dt.datetime(2024, 3, 8, 23, 59, 59),
    dt.datetime(2024, 3, 9, 0, 0, 0),
    dt.datetime(2024, 3, 9, 0, 0, 1),
    dt.datetime(2024, 3, 12, 0, 0, 0),
    None,
]
AS_OF = dt.date(2024, 3, 10)


def _table(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(TIMES)], "k int, updated_at timestamp_ntz")


def test_trim_keeps_cutoff_and_null_rows(spark):
    df = _table(spark)
    kept = sorted(r.k for r in S.trim_recent(df, "updated_at", 1, AS_OF).collect())
    assert kept == [0, 1, 4]
    assert sorted(r.k for r in S.trim_recent(df, "UPDATED_AT", 1, AS_OF).collect()) == kept
    assert S.trim_recent(df, "ingestiontime", 1, AS_OF).count() == 5
    audit = S.trim_audit(df, "updated_at", 1, AS_OF).first()
    assert (audit.rows_before, audit.rows_removed, audit.rows_after) == (5, 2, 3)


def test_copies_happen_once(spark):
    folder = run_folder(spark, "sandbox-test")
    store = TableStore(spark, folder, warehouse="t" + folder.rsplit("-", 1)[-1])
    src = S.Relation("analytics", "marts", "orders")
    dst = S.Relation("analytics_ci", "marts_pr_7", "orders")
    store.publish_table(_table(spark), src.database, src.schema, src.name)
    first = S.copy_and_trim(store, src, dst, "updated_at", 1, AS_OF)
    assert (first.outcome, first.rows_before, first.rows_removed, first.rows_after) == ("cloned", 5, 2, 3)
    assert store.table(src.database, src.schema, src.name).count() == 5
    second = S.copy_and_trim(store, src, dst, "updated_at", 1, AS_OF)
    assert second.outcome == "skipped" and store.table(dst.database, dst.schema, dst.name).count() == 3
    missing = S.copy_and_trim(store, S.Relation("analytics", "marts", "nope"), dst, "updated_at", 1, AS_OF)
    assert missing.outcome == "not_found"
    no_time = spark.createDataFrame([(1,), (2,)], "k int")
    store.publish_table(no_time, "analytics", "marts", "plain")
    plain = S.copy_and_trim(store, S.Relation("analytics", "marts", "plain"), S.Relation("analytics_ci", "marts_pr_7", "plain"), "updated_at", 1, AS_OF)
    assert (plain.outcome, plain.rows_after) == ("cloned", 2)
    report = S.prepare_sandbox(spark, store, [(src, dst)], "updated_at", 1, AS_OF, enabled=False)
    assert report.count() == 0
