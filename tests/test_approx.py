"""Approximate reports stay within their stated bounds of the exact answers."""

import math

import pytest

from helpers import data_dir, duck
from ledgerflow.plans import jobs
from ledgerflow.plans.expected_sql import _STAGED


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_users_within_five_percent(spark, folder):
    path = data_dir(folder)
    exact = dict(
        duck(path).execute(
            f"WITH {_STAGED} SELECT CAST(updated_at AS DATE), count(DISTINCT user_id) FROM staged "
            "WHERE updated_at IS NOT NULL AND user_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r.day: r.users_approx for r in jobs.approx_distinct_users_daily(spark, path).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_percentiles_rank_within_one_percent(spark, folder):
    path = data_dir(folder)
    con = duck(path)
    rows = con.execute(
        f"WITH {_STAGED} SELECT CAST(date_trunc('month', updated_at) AS DATE) AS m, amount FROM staged "
        "WHERE event_type = 'purchase' AND amount IS NOT NULL AND updated_at IS NOT NULL"
    ).fetchall()
    by_month = {}
    for m, a in rows:
        by_month.setdefault(m, []).append(a)
    got = {r.month: r for r in jobs.approx_amount_percentiles(spark, path).collect()}
    assert set(got) == set(by_month)
    for m, values in by_month.items():
        values.sort()
        n = len(values)
        assert got[m].n == n
        for q, v in ((0.5, got[m].p50), (0.9, got[m].p90), (0.99, got[m].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_users_bounds(spark, folder):
    path = data_dir(folder)
    sql = (
        f"WITH {_STAGED} SELECT user_id, count(*) FROM valid WHERE user_id IS NOT NULL GROUP BY 1"
    )
    exact = dict(duck(path).execute(sql).fetchall())
    n = sum(exact.values())
    got = {r.user_id: r.rows_approx for r in jobs.approx_heavy_users(spark, path).collect()}
    assert {u for u, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[u] >= 0.009 * n and abs(exact[u] - c) <= 0.001 * n for u, c in got.items())
