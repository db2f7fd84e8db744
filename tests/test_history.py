import datetime as dt

from ledgerflow.operators.analytics import revenue_restatement
from ledgerflow.operators.history import extend_history
from ledgerflow.session import stored
from rows import raw_rows


def _at(month, day=1, hour=0):
    return dt.datetime(2024, month, day, hour)


# Made-up versions of two events, in arrival order.
VERSIONS = [
    ("1", "purchase", "ada", "5", "pending", "2024-03-01 00:00:00", _at(3, 2)),
    ("1", "purchase", "ada", "5.0", "pending", "2024-03-01 00:00:00", _at(3, 3)),
    ("1", "purchase", "ada", "5", "completed", "2024-03-01 00:00:00", _at(4, 2)),
    ("2", "refund", None, None, None, None, _at(4, 2)),
    ("1", "purchase", "ada", "5", "pending", "2024-03-01 00:00:00", _at(5, 2)),
    ("2", "refund", None, None, None, None, _at(5, 3)),
]


def test_history_closes_changed_versions_and_ignores_unchanged_rows(spark):
    got = sorted((r.event_id, r.version, r.status, r.valid_from, r.valid_to) for r in extend_history(raw_rows(spark, VERSIONS)).collect())
    assert got == [
        (1, 1, "pending", _at(3, 2), _at(4, 2)),
        (1, 2, "completed", _at(4, 2), _at(5, 2)),
        (1, 3, "pending", _at(5, 2), None),
        (2, 1, None, _at(4, 2), None),
    ]


def test_history_is_the_same_over_any_number_of_runs(spark):
    whole = sorted(map(str, extend_history(raw_rows(spark, VERSIONS)).collect()))
    for cut in range(1, len(VERSIONS)):
        first = extend_history(raw_rows(spark, VERSIONS[:cut]))
        assert sorted(map(str, extend_history(raw_rows(spark, VERSIONS[cut:]), first).collect())) == whole


def test_events_without_new_rows_are_not_shuffled(spark, capsys):
    first = stored(extend_history(raw_rows(spark, VERSIONS[:3])), "history")
    capsys.readouterr()
    extend_history(raw_rows(spark, VERSIONS[3:]), first).explain()
    plan = capsys.readouterr().out
    # Only the join that picks touched events feeds the shuffle by event; the history itself meets broadcast ids.
    assert "LeftAnti, BuildRight" in plan and "LeftSemi, BuildRight" in plan and "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning(event_id") == 1


def test_restatement_shows_corrections_only_from_the_next_month_start_on(spark):
    rows = [
        ("1", "purchase", "ada", "5", "completed", "2024-03-01 00:00:00", _at(3, 2)),
        ("2", "refund", "ada", "1", "completed", "2024-03-01 00:00:00", _at(4, 30)),
        ("1", "purchase", "ada", "7.50", "completed", "2024-03-01 00:00:00", _at(5, 1)),
        ("1", "gift", "ada", "7.50", "completed", "2024-03-01 00:00:00", _at(6, 1)),
    ]
    got = sorted((r.as_of.month, r.purchase_count, r.refund_count, r.net_revenue, r.net_change) for r in revenue_restatement(raw_rows(spark, rows)).collect())
    assert got == [(4, 1, 0, 5.0, 5.0), (5, 1, 1, 4.0, -1.0), (6, 1, 1, 6.5, 2.5), (7, 0, 1, -1.0, -7.5)]


def test_many_new_events_do_not_make_the_history_shuffle(spark, capsys):
    first = stored(extend_history(raw_rows(spark, VERSIONS[:3])), "history")
    new = [(str(i), "purchase", f"u{i}", str(i), "completed", "2024-05-01 00:00:00", _at(5, 4)) for i in range(10, 3000)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4000")
    try:
        capsys.readouterr()
        extend_history(raw_rows(spark, VERSIONS[3:] + new), first).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in capsys.readouterr().out
