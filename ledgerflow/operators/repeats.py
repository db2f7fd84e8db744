"""Events that may be repeats: equal charges close in time, and ids that arrive again on later days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.measures import PURCHASE
from ledgerflow.operators.staging import dedupe_latest, stage_valid

DAY_SECONDS = 86_400
WINDOW_DAYS = (7, 30, 90)


def possible_double_charges(raw: DataFrame, within: int = DAY_SECONDS) -> DataFrame:
    """Pairs of completed purchases of one user with equal amounts at most ``within`` seconds apart, each once.

    Times are cut into spans of that length; a purchase meets only those of its
    own span and the next one, so a user's purchases are never all compared.
    """
    events = dedupe_latest(raw).where(
        (F.col("event_type") == PURCHASE)
        & (F.col("status") == "completed")
        & (F.col("amount") > 0)
        & F.col("user_id").isNotNull()
        & F.col("updated_at").isNotNull()
    )
    second = F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', updated_at)")
    events = events.select("user_id", "amount", "event_id", second.alias("second")).withColumn("span", F.floor(F.col("second") / within))
    place = F.struct("second", "event_id").alias("place")
    earlier = events.select("user_id", "amount", place, F.explode(F.array("span", F.col("span") + 1)).alias("span"))
    later = events.select("user_id", "amount", "span", place.alias("later"))
    apart = F.col("later.second") - F.col("place.second")
    pairs = earlier.join(later, ["user_id", "amount", "span"]).where((F.col("place") < F.col("later")) & (apart <= within))
    return pairs.select(
        F.col("place.event_id").alias("first_id"), F.col("later.event_id").alias("second_id"), "user_id", "amount", apart.alias("seconds_apart")
    )


def arrival_gaps(raw: DataFrame) -> DataFrame:
    """Number of ids (n) that arrived on each day and next on a given later day, or never again (next_day NULL).

    This small table answers how many ids arrived in any range of days: those
    of its days whose next arrival lies beyond the range.
    """
    days = stage_valid(raw, keep=("ingested_at",)).where(F.col("event_id").isNotNull())
    days = days.select("event_id", F.to_date("ingested_at").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("event_id").orderBy("day"))
    return days.select("day", following.alias("next_day")).groupBy("day", "next_day").agg(F.count("*").alias("n"))


def id_repeats(gaps: DataFrame, window_days: tuple[int, ...] = WINDOW_DAYS) -> DataFrame:
    """Per day and window ending with it: distinct ids that arrived, and on how many more days they did so again."""
    windows = gaps.select("day").distinct().withColumn("window_days", F.explode(F.array(*map(F.lit, window_days))))
    longest = F.sequence("day", F.date_add("day", max(window_days) - 1))
    # Each count goes to the windows that hold its day.
    reached = gaps.select(F.col("day").alias("arrived"), "next_day", "n", F.explode(longest).alias("day"))
    held = windows.join(reached, "day").where(F.datediff("day", "arrived") < F.col("window_days"))
    last = F.col("next_day").isNull() | (F.col("next_day") > F.col("day"))
    counted = held.groupBy("day", "window_days").agg(
        F.sum(F.when(last, F.col("n")).otherwise(0)).alias("distinct_ids"), F.sum(F.when(last, 0).otherwise(F.col("n"))).alias("repeats")
    )
    return counted.select("day", "window_days", "distinct_ids", "repeats")
