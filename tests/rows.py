"""Builders for small raw-event tables used across tests."""

from __future__ import annotations

import datetime as dt

RAW_SCHEMA = (
    "id string, event_type string, user_id string, amount string, status string, "
    "updated_at string, ingested_at timestamp_ntz, source_file string"
)


def raw_rows(spark, rows):
    """rows: (id, event_type, user_id, amount, status, updated_at[, ingested_at])."""
    full = []
    for i, r in enumerate(rows):
        r = tuple(r)
        if len(r) == 6:
            r = r + (dt.datetime(2024, 3, 20, 0, 0, 0) + dt.timedelta(seconds=i),)
        full.append(r + ("s3://landing/test.csv",))
    return spark.createDataFrame(full, RAW_SCHEMA)


def by_user(df, key="user_id"):
    return {r[key]: r.asDict() for r in df.collect()}
