"""The stepped replay against a literal day-by-day loop of the refresh."""

import datetime as dt

import pytest

from helpers import data_dir, diff_rows, rows_of
from ledgerflow.operators.incremental import refresh
from ledgerflow.operators.summary import user_revenue_mart
from ledgerflow.plans.replay import drift, replay_audit, replay_daily, replay_writes
from ledgerflow.session import run_folder
from ledgerflow.sources.store import read_parquet_table
from rows import raw_rows


def _event(i, kind, user, amount, when, arrived):
    return (str(i), kind, user, amount, "completed", when, arrived)


def _events():
    """Made-up arrivals over two weeks: late rows, a far-future time, NULL users, NULL times and unreadable text."""
    def day(d, h=12):
        return dt.datetime(2024, 1, d, h)

    return [
        _event(1, "purchase", "a", "10", "2024-01-01 10:00:00", day(1)),
        _event(2, "purchase", None, "5", "2024-01-01 11:00:00", day(1)),
        _event(3, "refund", "b", "3", None, day(1, 13)),
        _event(4, "purchase", "b", "20", "2024-01-02 09:00:00", day(2)),
        _event(5, "purchase", "c", "7", "2024-01-01 08:00:00", day(3)),
        _event(6, "purchase", None, "1", "2024-01-03 10:00:00", day(3)),
        _event(7, "purchase", "a", "abc", "2024-01-04 10:00:00", day(4)),
        _event(8, "refund", "a", "2", "2024-01-04 11:00:00", day(5)),
        _event(9, "Purchase", "d", "4", "2024-01-05 10:00:00", day(5)),
        _event(10, "purchase", "c", "9", "2024-01-06 10:00:00", day(7)),
        _event(11, "purchase", "e", None, "2024-01-07 10:00:00", day(7)),
        _event(12, "purchase", "b", "1", "2024-01-03 10:00:00", day(8)),
        _event(13, "purchase", "f", "6", "2031-12-25 23:21:14", day(9)),
        _event(14, "purchase", "a", "3", "2024-01-09 10:00:00", day(10)),
        _event(15, "purchase", None, "2", "2024-01-10 10:00:00", day(12)),
        _event(15, "purchase", None, "2", "2024-01-10 10:00:00", day(12)),
        _event(16, "refund", "c", "1", "2024-01-11 10:00:00", day(14)),
    ]


@pytest.fixture(scope="module")
def literal(spark):
    """The literal loop over the events: the final mart's rows, and per day (users written, NULL rows written, mart rows, mark)."""
    raw = raw_rows(spark, _events())
    days = sorted({r.ingested_at.date() for r in raw.collect()})
    day, mart, log = days[0], None, {}
    while day <= days[-1]:
        nxt = day + dt.timedelta(days=1)
        seen = raw.where(raw.ingested_at < dt.datetime.combine(nxt, dt.time()))
        run_at = dt.datetime.combine(nxt, dt.time(), tzinfo=dt.timezone.utc)
        new = refresh(user_revenue_mart(seen, run_at), mart, ["user_id"], "last_event_at")
        rows = new.collect()
        mart = spark.createDataFrame(rows, new.schema)
        fresh = [r for r in rows if r.refreshed_at == run_at.replace(tzinfo=None)]
        marks = [r.last_event_at for r in rows if r.last_event_at is not None]
        log[day] = (
            {r.user_id for r in fresh if r.user_id is not None},
            sum(r.user_id is None for r in fresh),
            len(rows),
            max(marks) if marks else None,
        )
        day = nxt
    return rows_of(rows), log


@pytest.mark.parametrize("days_per_step", [1, 3, 92])
def test_stepped_replay_equals_daily_loop(spark, literal, days_per_step):
    raw = raw_rows(spark, _events())
    got = replay_daily(spark, raw, run_folder(spark, "replay-test"), days_per_step=days_per_step)
    assert diff_rows(rows_of(got.collect()), literal[0]) == []


def test_restart_resumes_after_last_day(spark, literal):
    raw = raw_rows(spark, _events())
    folder = run_folder(spark, "replay-restart")
    early = raw.where(raw.ingested_at < dt.datetime(2024, 1, 6))
    replay_daily(spark, early, folder, days_per_step=2)
    resumed = replay_daily(spark, raw, folder, days_per_step=2)
    assert diff_rows(rows_of(resumed.collect()), literal[0]) == []


def test_stop_within_a_day_loses_no_later_arrival(spark):
    noon = dt.datetime(2024, 1, 5, 12)
    events = _events() + [
        _event(20, "purchase", "a", "5", "2024-01-05 15:00:00", noon + dt.timedelta(hours=4)),
        _event(21, "purchase", None, "6", "2024-01-05 16:00:00", noon + dt.timedelta(hours=5)),
    ]
    raw = raw_rows(spark, events)
    folder, whole = run_folder(spark, "replay-noon"), run_folder(spark, "replay-whole")
    replay_daily(spark, raw.where(raw.ingested_at <= noon), folder, days_per_step=3)
    resumed = replay_daily(spark, raw, folder, days_per_step=3)
    again = replay_daily(spark, raw, folder, days_per_step=3)
    want = rows_of(replay_daily(spark, raw, whole).collect())
    assert diff_rows(rows_of(resumed.collect()), want) == []
    assert diff_rows(rows_of(again.collect()), want) == []
    writes = [rows_of(replay_writes(spark, f).collect()) for f in (folder, whole)]
    assert diff_rows(*writes) == []


def test_drift_lists_missed_users(spark):
    raw = raw_rows(spark, _events())
    replayed = replay_daily(spark, raw, run_folder(spark, "replay-drift"))
    full = user_revenue_mart(raw)
    users = {r.user_id: r for r in drift(replayed, full).collect()}
    # After the far-future event the mark never moves again, so later events are missed.
    assert {"a", "c"} <= set(users)
    assert all(r.in_full for r in users.values())


def _expected_steps(log, audit):
    want = []
    for a in audit:
        days = [d for d in log if a.first_day <= d <= a.last_day]
        users = set().union(*(log[d][0] for d in days))
        last = log[a.last_day]
        want.append((a.step, len(users), sum(log[d][1] for d in days), last[2], last[3]))
    return want


@pytest.mark.parametrize("days_per_step", [1, 4])
def test_replay_audit_matches_the_daily_loop(spark, literal, days_per_step):
    raw = raw_rows(spark, _events())
    folder = run_folder(spark, "replay-audit")
    replay_daily(spark, raw, folder, days_per_step=days_per_step)
    audit = sorted(replay_audit(spark, folder).collect(), key=lambda r: r.step)
    got = [(a.step, a.users_written, a.null_user_rows_written, a.mart_rows, a.mark) for a in audit]
    assert got == _expected_steps(literal[1], audit)
    # Steps cover consecutive days from the first arrival to the last, once each.
    assert audit[0].first_day == dt.date(2024, 1, 1) and audit[-1].last_day == dt.date(2024, 1, 14)
    for prev, nxt in zip(audit, audit[1:]):
        assert nxt.first_day == prev.last_day + dt.timedelta(days=1)


def test_resumed_replay_audit_ends_like_an_uninterrupted_one(spark):
    raw = raw_rows(spark, _events())
    whole = run_folder(spark, "replay-audit-whole")
    replay_daily(spark, raw, whole, days_per_step=4)
    resumed = run_folder(spark, "replay-audit-resumed")
    replay_daily(spark, raw.where(raw.ingested_at < dt.datetime(2024, 1, 6)), resumed, days_per_step=4)
    replay_daily(spark, raw, resumed, days_per_step=4)
    a = sorted(replay_audit(spark, whole).collect(), key=lambda r: r.step)
    b = sorted(replay_audit(spark, resumed).collect(), key=lambda r: r.step)
    assert (a[-1].last_day, a[-1].mart_rows, a[-1].mark) == (b[-1].last_day, b[-1].mart_rows, b[-1].mark)
    # The first run ended on 5 January; more of that day could arrive, so the second run replayed it.
    assert dt.date(2024, 1, 5) in [r.first_day for r in b]
    for prev, nxt in zip(b, b[1:]):
        assert nxt.first_day == prev.last_day + dt.timedelta(days=1)


def test_replay_audit_describes_the_final_mart(spark):
    raw = read_parquet_table(spark, data_dir("odd"), "raw_events")
    folder = run_folder(spark, "replay-audit-odd")
    mart = replay_daily(spark, raw, folder)
    audit = sorted(replay_audit(spark, folder).collect(), key=lambda r: r.step)
    last = audit[-1]
    assert last.mart_rows == mart.count()
    assert last.mark == mart.agg({"last_event_at": "max"}).first()[0]
    written = mart.where(mart.user_id.isNotNull()).count()
    # Every real user of the final mart was written by at least one step.
    assert sum(a.users_written for a in audit) >= written
