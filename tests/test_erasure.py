"""Erased users are gone from every table and every version of it."""

import glob

from ledgerflow.operators.erasure import erase_users
from ledgerflow.operators.sandbox import Relation
from ledgerflow.session import run_folder
from ledgerflow.sources.store import TableStore


def test_all_spellings_go_and_nothing_else(spark):
    root = run_folder(spark, "erasure-test")
    store = TableStore(spark, root, warehouse="e" + root.rsplit("-", 1)[-1])
    rows = [("u1", 1), (" U1\t", 2), ("u2", 3), ("u2", 3), (None, 4), ("u10", 5), ("", 6)]
    tables = {name: Relation("db", "stored", name) for name in ("events", "people")}
    store.publish_table(spark.createDataFrame(rows, "user_id string, n long"), "db", "stored", "events")
    store.publish_table(spark.createDataFrame([("x", "U1 ")], "note string, user_id string"), "db", "stored", "people")
    requests = spark.createDataFrame([("u1 ",), ("U1",), (None,), ("gone",)], "user_id string")
    assert sorted(map(tuple, erase_users(store, tables, requests).collect())) == [("events", 7, 2, 5), ("people", 1, 1, 0)]
    left = sorted(map(tuple, store.table("db", "stored", "events").collect()), key=lambda row: row[1])
    assert left == rows[2:]
    assert store.table("db", "stored", "people").columns == ["note", "user_id"]
    assert len(glob.glob(f"{root.removeprefix('file:')}/*/events/v-*")) == 1
    assert {tuple(r)[2] for r in erase_users(store, tables, requests).collect()} == {0}


def test_few_requests_from_a_large_table_do_not_shuffle_the_stored_ones(spark, capsys):
    class Explained(TableStore):
        def publish_table(self, df, *name):
            df.explain()
            return super().publish_table(df, *name)

    root = run_folder(spark, "erasure-plan")
    store = Explained(spark, root, warehouse="e" + root.rsplit("-", 1)[-1])
    # Larger than what Spark broadcasts, so that only the size of the requests can decide.
    store.publish_table(spark.range(3_000_000).selectExpr("concat('u', id) AS user_id", "uuid() AS note"), "db", "stored", "events")
    requests = spark.range(3_000_000).where("id < 2").selectExpr("concat('u', id) AS user_id")
    capsys.readouterr()
    report = erase_users(store, {"events": Relation("db", "stored", "events")}, requests)
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert [tuple(row) for row in report.collect()] == [("events", 3_000_000, 2, 2_999_998)]
