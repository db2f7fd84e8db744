"""History of event versions: what each event said, and from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.staging import dedupe_latest
from ledgerflow.session import stored

CONTENTS = ("event_type", "user_id", "amount", "status", "updated_at")


def extend_history(arrived: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """``history`` after the raw rows ``arrived``, all of them later than those it was made from.

    One row per event and version with its contents, ``valid_from`` and
    ``valid_to`` (NULL for the current version).  A row starts a version if
    its staged contents differ from the row before; a return to earlier
    contents is a new version.  Of rows that arrived at the same time, the one
    that deduplication keeps counts.  Versions of events without new rows are
    passed on as they are: few events have new ones, and Spark sends their ids
    to the history instead of dealing the history by event.
    """
    rows = dedupe_latest(arrived, "ingested_at").select(
        "event_id", F.lit(None).cast("bigint").alias("version"), *CONTENTS, F.col("ingested_at").alias("valid_from")
    )
    if history is not None:
        rows = stored(rows, "arrived")
        closed, current = history.where(F.col("valid_to").isNotNull()), history.where(F.col("valid_to").isNull())
        # Most new rows are of new events, so only ids are compared to find the few that continue a version.
        ids = stored(current.select("event_id").join(rows.select("event_id"), "event_id", "left_semi"), "continued")
        untouched = closed.unionByName(current.join(ids, "event_id", "left_anti"))
        continued = current.join(ids, "event_id", "left_semi")
        rows = rows.unionByName(continued.drop("valid_to"))
    of_event = Window.partitionBy("event_id").orderBy("valid_from")
    contents = F.struct(*CONTENTS)
    first = F.coalesce(F.first("version").over(of_event), F.lit(1))
    rows = rows.select("*", first.alias("first"), (~contents.eqNullSafe(F.lag(contents).over(of_event))).alias("starts"))
    versions = rows.where("starts").select(
        "event_id",
        (F.col("first") + F.row_number().over(of_event) - 1).alias("version"),
        *CONTENTS,
        "valid_from",
        F.lead("valid_from").over(of_event).alias("valid_to"),
    )
    return versions if history is None else untouched.unionByName(versions)
