import pytest
from pyspark.errors import PySparkException

from ledgerflow.operators import staging as G
from rows import raw_rows


def test_casts_round_and_keep_large_ids(spark):
    raw = raw_rows(
        spark,
        [
            ("3000000000", "purchase", "a", "1", "completed", "2024-03-01 00:00:00"),
            ("2.5", "purchase", "a", " 7 ", "completed", "2024-03-01 00:00:00"),
            (None, "purchase", "a", None, "completed", None),
        ],
    )
    got = sorted(G.stage_events(raw).collect(), key=lambda r: (r.event_id is None, r.event_id or 0))
    assert [r.event_id for r in got] == [3, 3000000000, None]
    assert [r.amount for r in got] == [7.0, 1.0, None]
    assert got[2].updated_at is None


# Made-up rows for the test, each with one deliberately unreadable field.
@pytest.mark.parametrize(
    "row",
    [
        ("1", "purchase", "a", "x", "completed", "2024-03-01 00:00:00"),
        ("1", "purchase", "a", "1", "completed", "03/05/2024 10:00"),
        ("N/A", "purchase", "a", "1", "completed", "2024-03-01 00:00:00"),
    ],
)
def test_strict_staging_fails_on_unreadable_text(spark, row):
    with pytest.raises(PySparkException):
        G.stage_events(raw_rows(spark, [row])).collect()


def test_quarantine_reasons_in_order(spark):
    # Made-up rows for the test; most are deliberately unreadable.
    raw = raw_rows(
        spark,
        [
            ("1", "purchase", "a", "1.50", "completed", "2024-03-01 00:00:00"),
            (" 2 ", "purchase", "a", " -12.50 ", "completed", "2024-03-01 00:00:00"),
            ("x", "purchase", "a", "abc", "completed", "bad"),
            ("4", "purchase", "a", "1,299.00", "completed", "bad"),
            ("5", "purchase", "a", "$40.00", "completed", "2024-03-01 00:00:00"),
            ("6", "purchase", "a", "12.5.0", "completed", "2024-03-01 00:00:00"),
            ("7", "purchase", "a", "1", "completed", "2024-01-22T07:05:00Z"),
            ("8", "purchase", "a", "1", "completed", "2024-02-30 10:00:00"),
            ("9", "purchase", "a", "1", "completed", " 2024-03-01 00:00:00"),
            ("10", "purchase", "a", "1.", "completed", "2024-03-01 00:00:00"),
        ],
    )
    reasons = {r.id: r.reason for r in G.quarantined(raw).collect()}
    assert reasons == {
        "x": "bad_id",
        "4": "bad_amount",
        "5": "bad_amount",
        "6": "bad_amount",
        "7": "bad_updated_at",
        "8": "bad_updated_at",
        "9": "bad_updated_at",
        "10": "bad_amount",
    }
    staged = {r.event_id: r.amount for r in G.stage_valid(raw).collect()}
    assert staged == {1: 1.5, 2: -12.5}


def test_latest_version_ignores_row_order(spark):
    rows = [
        ("1", "purchase", "a", "5", "completed", "2024-03-01 00:00:00"),
        ("1", "purchase", "a", "5", "completed", "2024-03-01 00:00:00"),
        ("1", "purchase", "a", "6", "void", "2024-03-01 00:00:00"),
        ("2", "refund", None, "3", None, None),
    ]
    import datetime as dt

    t0, t1 = dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 5)
    raw = raw_rows(spark, [rows[0] + (t0,), rows[1] + (t0,), rows[2] + (t1,), rows[3] + (t0,)])
    latest = {r.event_id: r for r in G.dedupe_latest(raw).collect()}
    assert latest[1].status == "void" and latest[1].amount == 6.0 and latest[1].ingested_at == t1
    assert latest[2].user_id is None
    flipped = raw_rows(spark, [rows[2] + (t1,), rows[3] + (t0,), rows[1] + (t0,), rows[0] + (t0,)])
    assert sorted(G.dedupe_latest(flipped).collect()) == sorted(G.dedupe_latest(raw).collect())
    history = {r.event_id: r for r in G.correction_history(raw).collect()}
    assert list(history) == [1]
    assert (history[1].rows, history[1].versions, history[1].first_status, history[1].last_status) == (3, 2, "completed", "void")
