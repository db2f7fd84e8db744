"""Approximate reports: distinct users, amount percentiles, heavy users.

Distinct counts use HyperLogLog++ and percentiles Greenwald-Khanna style
sketches, both built-in aggregates that merge per-task partial sketches, so
the shuffle carries sketches, not rows.

Drift of amounts compares quantile sketches and user retention intersects
theta sketches; both are kept per day or month and merged as needed.

Heavy users come from a frequent-items sketch, built in as well, in the same
scan that counts all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.staging import stage_valid, valid_rows
from ledgerflow.session import stored


def approx_distinct_users_daily(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per event date (relative standard deviation ``rsd``)."""
    staged = stage_valid(raw).where(F.col("updated_at").isNotNull() & F.col("user_id").isNotNull())
    return staged.groupBy(F.to_date("updated_at").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("users_approx")
    )


def approx_amount_percentiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentile of purchase amounts per month."""
    staged = stage_valid(raw).where(
        (F.col("event_type") == "purchase") & F.col("amount").isNotNull() & F.col("updated_at").isNotNull()
    )
    monthly = staged.groupBy(F.trunc("updated_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return monthly.select("month", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))])


def approx_heavy_users(raw: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Users holding at least ``share`` of readable rows with a user, approximately counted.

    Every user at or above the share is returned and none below nine tenths
    of it; ``tracked`` items keep each estimate within a thousandth of all rows.
    """
    users = valid_rows(raw).where(F.col("user_id").isNotNull())
    most = int(1.1 / share) + 1
    sketch = users.agg(F.expr(f"approx_top_k(user_id, {most}, {max(tracked, most)})").alias("top"), F.count(F.lit(1)).alias("total"))
    heavy = sketch.select("total", F.explode("top").alias("user"))
    return heavy.where(F.col("user.count") >= 0.95 * share * F.col("total")).select(
        F.col("user.item").alias("user_id"), F.col("user.count").alias("rows_approx")
    )


SKETCH_SIZE = 1000
RANK_STEPS = 200
BEFORE_DAYS = 28


def amount_drift(raw: DataFrame, before_days: int = BEFORE_DAYS) -> DataFrame:
    """Distance between the purchase amounts of each arrival day and those of the days before it.

    It is the greatest difference of the two shares of rows up to an amount.
    Each day is read once, into a quantile sketch whose ranks are exact to
    about 0.003.  The shares are compared as steps at 200 quantiles of either
    side, which adds at most 0.005.
    """
    purchases = stage_valid(raw, keep=("ingested_at",)).where((F.col("event_type") == "purchase") & F.col("amount").isNotNull())
    days = purchases.groupBy(F.to_date("ingested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.kll_sketch_agg_double("amount", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    days = stored(days, "amount-sketches")
    following = F.sequence(F.date_add("day", 1), F.date_add("day", before_days))
    before = days.select(F.explode(following).alias("day"), "rows", "sketch").groupBy("day").agg(
        F.sum("rows").alias("rows_before"), F.kll_merge_agg_double("sketch").alias("sketch_before")
    )
    ranks = F.array(*[F.lit((i + 0.5) / RANK_STEPS) for i in range(RANK_STEPS)])

    def steps(sketch: str, rise: int) -> Column:
        return F.transform(F.kll_sketch_get_quantile_double(sketch, ranks), lambda x: F.struct(x.alias("amount"), F.lit(rise).alias("rise")))

    both = days.join(before, "day").select("day", "rows", "rows_before", F.explode(F.concat(steps("sketch", 1), steps("sketch_before", -1))).alias("at"))
    points = both.groupBy("day", "rows", "rows_before", "at.amount").agg(F.sum("at.rise").alias("rise"))
    apart = F.abs(F.sum("rise").over(Window.partitionBy("day").orderBy("amount"))) / RANK_STEPS
    return points.withColumn("apart", apart).groupBy("day", "rows", "rows_before").agg(F.max("apart").alias("distance"))


# Sketches of 2^17 entries are exact up to that many users and right to about 0.3 % beyond.
THETA_ENTRIES = 17


def user_retention(raw: DataFrame) -> DataFrame:
    """Estimated users who purchased in both of two months, only in the earlier or only in the later one, for every two months."""
    purchases = stage_valid(raw).where((F.col("event_type") == "purchase") & F.col("user_id").isNotNull() & F.col("updated_at").isNotNull())
    months = purchases.groupBy(F.trunc("updated_at", "month").alias("month")).agg(F.theta_sketch_agg("user_id", THETA_ENTRIES).alias("users"))
    months = stored(months, "user-sketches")
    earlier, later = (months.select(F.col("month").alias(f"{name}_month"), F.col("users").alias(name)) for name in ("earlier", "later"))
    pairs = earlier.join(later, F.col("earlier_month") < F.col("later_month"))
    return pairs.select(
        "earlier_month",
        "later_month",
        F.theta_sketch_estimate(F.theta_intersection("earlier", "later")).alias("kept"),
        F.theta_sketch_estimate(F.theta_difference("earlier", "later")).alias("lost"),
        F.theta_sketch_estimate(F.theta_difference("later", "earlier")).alias("gained"),
    )
