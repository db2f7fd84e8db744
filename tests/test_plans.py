"""Physical plans of the main jobs: shuffles, pruned scans, no Python in the hot path."""

import datetime as dt
import re

from helpers import data_dir
from ledgerflow.operators.summary import user_revenue_mart
from ledgerflow.plans import jobs
from ledgerflow.sources.store import read_parquet_table


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_flagship_plan_has_one_shuffle_and_a_pruned_scan(spark, capsys):
    raw = read_parquet_table(spark, data_dir("sf0.001"), "raw_events")
    plan = _plan(user_revenue_mart(raw, dt.datetime(2025, 4, 1)), capsys)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1
    schema = re.search(r"ReadSchema: (.*)", plan).group(1)
    for unused in ("status", "ingested_at", "source_file"):
        assert unused not in schema
    assert "partial_" in plan
    for python in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python not in plan


def test_reports_stay_in_the_jvm(spark, capsys):
    folder = data_dir("sf0.001")
    for name in ("daily_revenue", "cumulative_net_by_user_day", "user_revenue_as_of_month_end", "target_source_reconciliation"):
        plan = _plan(getattr(jobs, name)(spark, folder), capsys)
        assert "Python" not in plan, name
