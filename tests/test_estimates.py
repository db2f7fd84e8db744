"""Sketched and sampled reports stay within their stated error of the exact results."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from helpers import data_dir
from ledgerflow.operators.approx import amount_drift, user_retention
from ledgerflow.operators.sampling import estimated_total, priority_sample
from ledgerflow.operators.staging import stage_valid
from ledgerflow.plans import jobs
from ledgerflow.sources.store import read_parquet_table


def test_drift_is_close_to_the_exact_distance(spark):
    raw = read_parquet_table(spark, data_dir("sf0.01"), "raw_events")
    amounts = defaultdict(list)
    for row in stage_valid(raw, keep=("ingested_at",)).where("event_type = 'purchase' AND amount IS NOT NULL").collect():
        amounts[row.ingested_at.date()].append(row.amount)
    want = {}
    for day, own in amounts.items():
        before = [a for i in range(1, 29) for a in amounts.get(day - dt.timedelta(days=i), [])]
        if before:
            points = np.concatenate((own, before))
            shares = [np.searchsorted(np.sort(values), points, side="right") / len(values) for values in (own, before)]
            want[day] = (len(own), len(before), np.abs(shares[0] - shares[1]).max())
    found = {r.day: (r.rows, r.rows_before, r.distance) for r in amount_drift(raw).collect()}
    assert found.keys() == want.keys()
    for day, (rows, before, distance) in want.items():
        assert found[day][:2] == (rows, before) and found[day][2] == pytest.approx(distance, abs=0.02)


def test_retention_counts_users(spark):
    raw = read_parquet_table(spark, data_dir("odd"), "raw_events")
    months = defaultdict(set)
    for row in stage_valid(raw).where("event_type = 'purchase' AND user_id IS NOT NULL AND updated_at IS NOT NULL").collect():
        months[row.updated_at.date().replace(day=1)].add(row.user_id)
    # So few users fit in a sketch whole, so the counts are exact.
    want = {(a, b): (len(u & v), len(u - v), len(v - u)) for a, u in months.items() for b, v in months.items() if a < b}
    assert {(r[0], r[1]): tuple(r)[2:] for r in user_retention(raw).collect()} == want


def test_samples_estimate_the_total(spark):
    rows = [(f"u{i}", float(i % 40) ** 2) for i in range(400)] + [("large", 50_000.0), ("none", 0.0), ("unknown", None)]
    users = spark.createDataFrame(rows, "user_id string, gross double").repartition(3)
    total = sum(weight or 0 for _, weight in rows)
    estimates = []
    for seed in range(30):
        found = priority_sample(users, "user_id", "gross", 60, seed).cache()
        assert found.count() == 60 and found.where("user_id = 'large' AND estimate = 50000").count() == 1
        estimates.append(estimated_total(found, "gross").first())
    errors = [e.estimated_total - total for e in estimates]
    spread = (sum(e**2 for e in errors) / len(errors)) ** 0.5
    assert abs(sum(errors) / len(errors)) < 3 * spread / len(errors) ** 0.5
    assert 0.6 < spread / (sum(e.standard_error for e in estimates) / len(estimates)) < 1.6
    same = [sorted(priority_sample(users.repartition(n), "user_id", "gross", 60).collect()) for n in (1, 5)]
    assert same[0] == same[1]
    everyone = priority_sample(users, "user_id", "gross", 1000)
    assert everyone.count() == 391 and everyone.where("estimate <> gross").count() == 0


def test_review_copy_has_all_rows_of_the_sample(spark):
    folder = data_dir("sf0.001")
    found = {r.user_id: r for r in jobs.review_sample(spark, folder).collect()}
    raw = read_parquet_table(spark, folder, "raw_events")
    counts = {r.user_id: r["count"] for r in raw.groupBy("user_id").count().collect()}
    assert found and all(r.event_rows == counts[user] for user, r in found.items())
