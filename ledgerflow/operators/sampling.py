"""Weighted samples from which totals can still be estimated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_USERS = 1000
SEED = 2024


def priority_sample(rows: DataFrame, key: str, weight: str, size: int = SAMPLE_USERS, seed: int = SEED) -> DataFrame:
    """``size`` of the ``rows`` with positive ``weight``, drawn by priority sampling, with their estimate.

    A row's priority is its weight over a number between 0 and 1 that a hash of
    seed and key picks, so neither row order nor partitions matter.  The rows
    of highest priority are taken, and the next priority is the threshold: the
    greater of it and a row's weight (column estimate) adds up to the total
    weight of all rows on average over seeds.  With no more rows than ``size``
    all are taken and the threshold is 0.
    """
    share = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) + 0.5) / float(1 << 53)
    ranked = rows.where(F.col(weight) > 0).withColumn("priority", F.col(weight) / share)
    # Take size + 1 rows by a distributed top-k; the last of them only gives the threshold.
    top = ranked.orderBy(F.desc("priority"), key).limit(size + 1)
    beyond = top.orderBy(F.desc("priority"), key).offset(size).agg(F.max("priority")).scalar()
    threshold = F.coalesce(beyond, F.lit(0.0))
    taken = top.orderBy(F.desc("priority"), key).limit(size)
    return taken.withColumn("threshold", threshold).withColumn("estimate", F.greatest(weight, "threshold")).drop("priority")


def estimated_total(sample: DataFrame, weight: str) -> DataFrame:
    """One row: the estimated total weight of all rows and its standard error."""
    variance = F.sum(F.col("threshold") * F.greatest(F.lit(0.0), F.col("threshold") - F.col(weight)))
    return sample.agg(F.sum("estimate").alias("estimated_total"), F.sqrt(variance).alias("standard_error"))
