import datetime as dt

import pytest
from pyspark.errors import PySparkException

from ledgerflow.operators.incremental import high_water_mark, refresh, sync_columns, upsert
from ledgerflow.operators.summary import user_revenue_mart
from ledgerflow.plans import build as B
from ledgerflow.session import run_folder
from ledgerflow.sources.environments import Env
from ledgerflow.sources.store import TableStore
from rows import by_user, raw_rows


def _purchase(i, user, amount, day):
    return (str(i), "purchase", user, str(amount), "completed", f"2024-03-{day:02d} 00:00:00")


RUNS = [
    [_purchase(1, "a", 10, 1), _purchase(2, "b", 20, 2), _purchase(3, "c", 30, 5)],
    [_purchase(4, "a", 1, 6), _purchase(5, "b", 2, 3), _purchase(6, "d", 40, 5), _purchase(7, "e", 50, 7)],
    [],
    [_purchase(8, "b", 3, 8)],
]


def _materialize(spark, df):
    return spark.createDataFrame(df.collect(), df.schema)


def test_incremental_runs_follow_the_global_strict_mark(spark):
    seen, target, stamps = [], None, {}
    expected_written = [{"a", "b", "c"}, {"a", "e"}, set(), {"b"}]
    expected_gross = [
        {"a": 10, "b": 20, "c": 30},
        {"a": 11, "b": 20, "c": 30, "e": 50},
        {"a": 11, "b": 20, "c": 30, "e": 50},
        {"a": 11, "b": 25, "c": 30, "e": 50},
    ]
    for n, batch in enumerate(RUNS):
        seen += batch
        run_at = dt.datetime(2024, 4, 1 + n, tzinfo=dt.timezone.utc)
        candidate = user_revenue_mart(raw_rows(spark, seen), run_at)
        target = _materialize(spark, refresh(candidate, target, ["user_id"], "last_event_at"))
        rows = by_user(target)
        assert {u: r["gross_revenue"] for u, r in rows.items()} == expected_gross[n]
        written = {u for u, r in rows.items() if r["refreshed_at"] is not None and r["refreshed_at"] == run_at.replace(tzinfo=None)}
        assert written == expected_written[n]
        stamps = {u: r["refreshed_at"] for u, r in rows.items()}
    full = refresh(user_revenue_mart(raw_rows(spark, seen)), target, ["user_id"], "last_event_at", full_refresh=True)
    assert {u: r["gross_revenue"] for u, r in by_user(full).items()} == {"a": 11, "b": 25, "c": 30, "d": 40, "e": 50}
    # Removing c's event leaves c in the mart: deletes never propagate.
    without_c = [r for r in seen if r[2] != "c"] + [_purchase(9, "a", 1, 9)]
    again = by_user(refresh(user_revenue_mart(raw_rows(spark, without_c)), target, ["user_id"], "last_event_at"))
    assert "c" in again and stamps


def test_empty_target_stays_empty(spark):
    candidate = user_revenue_mart(raw_rows(spark, RUNS[0]))
    empty = _materialize(spark, candidate).limit(0)
    assert refresh(candidate, empty, ["user_id"], "last_event_at").count() == 0
    assert high_water_mark(empty, "last_event_at").first()["mark"] is None


def test_null_keys_never_match_and_repeated_delta_keys_fail(spark):
    target = spark.createDataFrame([(None, 1), ("a", 2)], "k string, v int")
    delta = spark.createDataFrame([(None, 3), ("a", 4)], "k string, v int")
    got = sorted(upsert(target, delta, ["k"]).collect(), key=lambda r: (r.k is None, r.v))
    assert [(r.k, r.v) for r in got] == [("a", 4), (None, 1), (None, 3)]
    twice = spark.createDataFrame([("a", 3), ("a", 4)], "k string, v int")
    with pytest.raises(PySparkException):
        upsert(target, twice, ["k"]).collect()


def test_schema_sync_adds_drops_and_casts(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "k string, n int, old string")
    delta = spark.createDataFrame([("b", 5, 0.5), ("c", 6, 1.5)], "k string, n long, extra double")
    got = upsert(sync_columns(target, delta.schema), delta, ["k"])
    assert got.schema == delta.schema
    assert sorted(tuple(r) for r in got.collect()) == [("a", 1, None), ("b", 5, 0.5), ("c", 6, 1.5)]


def _layers(spark, label):
    folder = run_folder(spark, label)
    return B.Layers(Env("prod", "analytics", "dbt_prod"), TableStore(spark, folder, warehouse="r" + folder.rsplit("-", 1)[-1]))


def test_touched_user_refresh_equals_the_full_candidate_refresh(spark):
    first = [
        _purchase(1, "a", 10, 5),
        _purchase(2, "b", 20, 6),
        (str(3), "purchase", None, "5", "completed", "2024-03-04 00:00:00"),
        _purchase(4, "c", 1, 2),
    ]
    # Made-up later arrivals: a late event for c (before the mark, so missed),
    # a new event for b, a new user d, a NULL user past the mark and a
    # deliberately unreadable row.
    later = [
        _purchase(5, "c", 2, 1),
        _purchase(6, "b", 3, 9),
        _purchase(7, "d", 4, 8),
        (str(8), "refund", None, "1", "completed", "2024-03-10 00:00:00"),
        ("x", "purchase", "a", "1", "completed", "2024-03-11 00:00:00"),
    ]
    run_at = dt.datetime(2024, 4, 2, tzinfo=dt.timezone.utc)
    results = []
    for plan in ("full", "touched"):
        layers = _layers(spark, f"touched-{plan}")
        B.refresh_user_revenue(raw_rows(spark, first), layers, dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc))
        raw = raw_rows(spark, first + later)
        if plan == "full":
            new = B.refresh_user_revenue(raw, layers, run_at)
        else:
            new = B.refresh_touched_user_revenue(raw, layers, run_at)
        results.append(sorted((tuple(r) for r in new.collect()), key=lambda t: (t[0] is None, t[0] or "", t[3] or 0)))
    full, touched = results
    assert touched == full
    users = [r[0] for r in full]
    assert users.count(None) == 2 and {"a", "b", "c", "d"} <= set(users)
    gross = {r[0]: r[3] for r in full if r[0] is not None}
    assert gross == {"a": 10, "b": 23, "c": 1, "d": 4}


@pytest.mark.parametrize("stored_rows", [[], [("z", 1)]])
def test_a_delta_that_repeats_a_key_fails_whatever_is_stored(spark, stored_rows):
    target = spark.createDataFrame(stored_rows, "k string, v int")
    delta = spark.createDataFrame([("a", 1), ("a", 2)], "k string, v int")
    with pytest.raises(Exception, match="delta repeats key"):
        upsert(target, delta, ["k"]).collect()
    nulls = spark.createDataFrame([(None, 1), (None, 2)], "k string, v int")
    assert upsert(target, nulls, ["k"]).count() == 2 + len(stored_rows)
