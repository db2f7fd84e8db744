"""The refresh from stored totals and new arrivals against the refresh from the whole history."""

import datetime as dt

from helpers import data_dir, diff_rows, rows_of
from ledgerflow.operators.staging import quarantined
from ledgerflow.plans import build as B
from ledgerflow.plans.arrivals import refresh_from_arrivals, rows_set_aside
from ledgerflow.session import run_folder
from ledgerflow.sources.environments import Env
from ledgerflow.sources.store import TableStore, read_parquet_table


def _layers(spark, label):
    folder = run_folder(spark, label)
    return B.Layers(Env("prod", "analytics", "dbt_prod"), TableStore(spark, folder, warehouse="a" + folder.rsplit("-", 1)[-1]))


def test_same_mart_without_reading_earlier_days(spark):
    raw = read_parquet_table(spark, data_dir("odd"), "raw_events")
    whole, arrivals = _layers(spark, "whole-history"), _layers(spark, "new-arrivals")
    # Runs at noon, in the evening of the same day, months later, and once more without new events.
    stops = [dt.datetime(2024, 3, 5, 12), dt.datetime(2024, 3, 5, 20), dt.datetime(2024, 9, 1, 6), dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1)]
    needed_from = dt.datetime.min
    for number, stop in enumerate(stops):
        seen = raw.where(raw.ingested_at < stop)
        run_at = dt.datetime(2026, 2, 1 + number, tzinfo=dt.timezone.utc)
        want = B.refresh_user_revenue(seen, whole, run_at)
        # Earlier days are withheld here, so the result shows that they are not needed.
        got = refresh_from_arrivals(seen.where(seen.ingested_at >= needed_from), arrivals, run_at)
        assert diff_rows(rows_of(got.collect()), rows_of(want.collect())) == []
        needed_from = dt.datetime.combine(seen.agg({"ingested_at": "max"}).first()[0], dt.time())
    assert diff_rows(rows_of(rows_set_aside(arrivals).collect()), rows_of(quarantined(raw).collect())) == []
