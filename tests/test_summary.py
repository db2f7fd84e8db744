import datetime as dt

from ledgerflow.operators.staging import stage_valid
from ledgerflow.operators.summary import summarize_users, user_revenue
from rows import by_user, raw_rows

def test_mart_of_purchases_and_refunds(spark):
    """Two buyers, one with refunds beyond their purchases; pending and failed events count as well."""
    events = [
        ("11", "purchase", "ada", "12.5", "completed", "2024-06-02 07:00:00"),
        ("12", "purchase", "ada", "7.5", "failed", "2024-05-30 22:10:00"),
        ("13", "refund", "ada", "4", "pending", "2024-06-01 00:00:01"),
        ("14", "purchase", "bo", "1", "completed", "2024-02-29 12:00:00"),
        ("15", "refund", "bo", "3", "completed", "2024-03-01 12:00:00"),
    ]
    mart = by_user(user_revenue(summarize_users(stage_valid(raw_rows(spark, events))), dt.datetime(2024, 7, 1)))
    measures = ["purchase_count", "refund_count", "gross_revenue", "total_refunds", "net_revenue", "last_event_at"]
    assert {user: tuple(row[m] for m in measures) for user, row in mart.items()} == {
        "ada": (2, 1, 20.0, 4.0, 16.0, dt.datetime(2024, 6, 2, 7)),
        "bo": (1, 1, 1.0, 3.0, -2.0, dt.datetime(2024, 3, 1, 12)),
    }
    assert len({row["refreshed_at"] for row in mart.values()}) == 1


def test_nulls_unknown_types_and_status(spark):
    rows = [
        ("1", "purchase", "a", "10", "failed", "2024-03-01 00:00:00"),
        ("2", "refund", "b", "4", "completed", "2024-03-01 00:00:00"),
        ("3", "purchase", "c", None, "completed", "2024-03-01 00:00:00"),
        ("4", "purchase", "d", None, "completed", "2024-03-01 00:00:00"),
        ("5", "refund", "d", "3", "completed", "2024-03-01 00:00:00"),
        ("6", "Purchase", "e", "9", "completed", "2024-03-01 00:00:00"),
        ("7", None, "e", "9", "completed", "2024-03-02 00:00:00"),
        ("8", "purchase", "f", None, "completed", "2024-03-01 00:00:00"),
        ("9", "refund", "f", None, "completed", "2024-03-01 00:00:00"),
        ("10", "purchase", None, "1", "completed", "2024-03-01 00:00:00"),
        ("11", "purchase", None, "2", "completed", "2024-03-01 00:00:00"),
    ]
    got = by_user(summarize_users(stage_valid(raw_rows(spark, rows))))
    want = {
        "a": (1, 0, 10.0, 0.0, 10.0),
        "b": (0, 1, 0.0, 4.0, -4.0),
        "c": (1, 0, None, 0.0, None),
        "d": (1, 1, 0.0, 3.0, -3.0),
        "e": (0, 0, 0.0, 0.0, 0.0),
        "f": (1, 1, 0.0, 0.0, 0.0),
        None: (2, 0, 3.0, 0.0, 3.0),
    }
    assert {u: (r["purchase_count"], r["refund_count"], r["gross_revenue"], r["total_refunds"], r["net_revenue"]) for u, r in got.items()} == want
    assert got["e"]["last_event_at"] == dt.datetime(2024, 3, 2)
