import datetime as dt

from helpers import data_dir
from ledgerflow.operators.analytics import quarantine_trend, user_revenue_as_of
from ledgerflow.plans import jobs
from rows import raw_rows


def _at(day, hour=0):
    return dt.datetime(2024, 3, day, hour, 0, 0)


def test_quarantine_trend_counts_reasons_per_monday_week(spark):
    # Made-up rows for the test, several deliberately unreadable.
    # 2024-03-03 is a Sunday and 2024-03-04 a Monday: they fall in different weeks.
    rows = [
        ("1", "purchase", "a", "1", "completed", "2024-03-01 00:00:00", _at(3, 23)),
        ("x", "purchase", "a", "1", "completed", "2024-03-01 00:00:00", _at(3, 22)),
        ("2", "purchase", "a", "1,299.00", "completed", "2024-03-01 00:00:00", _at(4)),
        ("3", "purchase", "a", "abc", "completed", "bad time", _at(10, 12)),
        ("4", "refund", None, None, None, None, _at(10, 13)),
        ("5", "purchase", "b", "2", "completed", "03/05/2024 10:00", _at(9)),
        ("5", "purchase", "b", "2", "completed", "03/05/2024 10:00", _at(9)),
    ]
    got = {(r.reason, r.week_start): r.asDict() for r in quarantine_trend(raw_rows(spark, rows)).collect()}
    assert set(got) == {
        ("bad_id", dt.date(2024, 2, 26)),
        ("bad_amount", dt.date(2024, 3, 4)),
        ("bad_updated_at", dt.date(2024, 3, 4)),
    }
    assert got[("bad_id", dt.date(2024, 2, 26))]["rows"] == 1
    assert got[("bad_id", dt.date(2024, 2, 26))]["week_rows"] == 2
    # The first failing check decides: an unreadable amount and time is a bad amount.
    week = got[("bad_amount", dt.date(2024, 3, 4))]
    assert (week["rows"], week["files"], week["week_rows"]) == (2, 1, 5)
    assert abs(week["share"] - 0.4) < 1e-12
    # Repeated rows stay: both copies count.
    assert got[("bad_updated_at", dt.date(2024, 3, 4))]["rows"] == 2


def test_schema_drift_lists_every_column(spark):
    found = {tuple(r) for r in jobs.stored_mart_schema_drift(spark, data_dir("sf0.001")).collect()}
    assert found == {
        ("user_id", "string", "string", "kept"),
        ("purchase_count", "int", "bigint", "retyped"),
        ("refund_count", "int", "bigint", "retyped"),
        ("gross_revenue", "double", "double", "kept"),
        ("total_refunds", "double", "double", "kept"),
        ("net_revenue", "double", "double", "kept"),
        ("last_event_at", "timestamp_ntz", "timestamp_ntz", "kept"),
        ("refreshed_at", None, "timestamp", "added"),
        ("dbt_updated_at", "timestamp", None, "dropped"),
        ("legacy_segment", "string", None, "dropped"),
    }


def test_revenue_at_month_starts_is_not_grouped_again_for_each_point(spark, capsys):
    rows = [
        ("1", "purchase", "ada", "5", "completed", "2023-11-01 00:00:00"),
        ("2", "refund", "ada", "1", "completed", "2023-12-31 00:00:00"),
        ("3", "purchase", "ada", "2", "completed", "2024-11-30 23:59:59"),
        ("4", "purchase", None, None, "completed", "2024-12-01 00:00:00"),
    ]
    found = user_revenue_as_of(raw_rows(spark, rows))
    got = {(str(r.as_of_date), r.user_id): (r.purchase_count, r.refund_count, r.net_revenue) for r in found.collect()}
    months = [f"2024-{month:02}-01" for month in range(2, 13)]
    want = {(month, "ada"): (1, 1, 4.0) for month in months[:-1]}
    assert got == want | {("2024-12-01", "ada"): (2, 1, 6.0), ("2025-01-01", "ada"): (2, 1, 6.0), ("2025-01-01", None): (1, 0, None)}
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out.rsplit("Initial Plan", 1)[-1]
    assert plan.index("Generate") < plan.index("HashAggregate")
