"""Review sandboxes: copy production incremental tables once and rewind them.

A review build is rehearsed against a copy of production so that its
incremental models actually run incrementally.  The copy is made only if
the source exists and the review copy does not (``not_found`` wins over
``skipped``); a fresh copy is then rewound by deleting its most recent
rows, so the next refresh has something to merge.

Copy, rewind and counts are one filtered write: the counts are observed on
the rows before the filter, so the source is read exactly once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.environments import is_review
from ledgerflow.sources.store import TableStore

CLONED, SKIPPED, NOT_FOUND = "cloned", "skipped", "not_found"


def find_column(df: DataFrame, name: str) -> str | None:
    """The column named ``name`` in any letter case, or None."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    return None


def trim_cutoff(days: int = 1, as_of: dt.date | None = None) -> Column:
    """Midnight at the start of ``as_of - days`` (as_of defaults to today)."""
    day = F.lit(as_of) if as_of is not None else F.current_date()
    return F.date_sub(day, days).cast("timestamp_ntz")


def _later_than_cutoff(df: DataFrame, col: str, days: int, as_of: dt.date | None) -> Column:
    cutoff = trim_cutoff(days, as_of)
    dtype = df.schema[col].dataType.simpleString()
    if dtype == "date":
        cutoff = cutoff.cast("date")
    elif dtype == "timestamp":
        cutoff = cutoff.cast("timestamp")
    return F.col(col) > cutoff


def trim_recent(df: DataFrame, ts_col: str, days: int = 1, as_of: dt.date | None = None) -> DataFrame:
    """Rows whose time is NULL or at most the cutoff; all rows if the column is missing."""
    col = find_column(df, ts_col)
    if col is None:
        return df
    later = _later_than_cutoff(df, col, days, as_of)
    return df.where(~F.coalesce(later, F.lit(False)))


def trim_audit(df: DataFrame, ts_col: str, days: int = 1, as_of: dt.date | None = None) -> DataFrame:
    """One row: rows_before, rows_removed (later than the cutoff) and rows_after."""
    col = find_column(df, ts_col)
    removed = F.count_if(_later_than_cutoff(df, col, days, as_of)) if col else F.lit(0)
    counts = df.agg(F.count(F.lit(1)).alias("rows_before"), removed.cast("bigint").alias("rows_removed"))
    return counts.withColumn("rows_after", F.col("rows_before") - F.col("rows_removed"))


@dataclass(frozen=True)
class Relation:
    database: str
    schema: str
    name: str

    @property
    def full_name(self) -> str:
        return f"{self.database}.{self.schema}.{self.name}"


@dataclass(frozen=True)
class CopyResult:
    table_name: str
    outcome: str
    rows_before: int | None = None
    rows_removed: int | None = None
    rows_after: int | None = None


def clone_table(store: TableStore, src: Relation, dst: Relation) -> str:
    """Copy ``src`` to ``dst`` once.  Returns cloned, skipped or not_found."""
    if not store.exists(src.database, src.schema, src.name):
        return NOT_FOUND
    if store.exists(dst.database, dst.schema, dst.name):
        return SKIPPED
    store.publish_table(store.table(src.database, src.schema, src.name), dst.database, dst.schema, dst.name)
    return CLONED


def copy_and_trim(
    store: TableStore,
    src: Relation,
    dst: Relation,
    ts_col: str,
    days: int = 1,
    as_of: dt.date | None = None,
) -> CopyResult:
    """Clone ``src`` to ``dst`` and rewind the fresh copy, in one filtered write."""
    if not store.exists(src.database, src.schema, src.name):
        return CopyResult(src.name, NOT_FOUND)
    if store.exists(dst.database, dst.schema, dst.name):
        return CopyResult(src.name, SKIPPED)
    source = store.table(src.database, src.schema, src.name)
    col = find_column(source, ts_col)
    removed = F.count_if(_later_than_cutoff(source, col, days, as_of)) if col else F.lit(0)
    obs = Observation(f"trim_{dst.name}")
    observed = source.observe(obs, F.count(F.lit(1)).alias("before"), removed.cast("bigint").alias("removed"))
    store.publish_table(trim_recent(observed, ts_col, days, as_of), dst.database, dst.schema, dst.name)
    m = obs.get
    return CopyResult(src.name, CLONED, m["before"], m["removed"], m["before"] - m["removed"])


REPORT_SCHEMA = "table_name string, outcome string, rows_before bigint, rows_removed bigint, rows_after bigint"


def prepare_sandbox(
    spark: SparkSession,
    store: TableStore,
    tables: Sequence[tuple[Relation, Relation]],
    ts_col: str,
    days: int = 1,
    as_of: dt.date | None = None,
    enabled: bool = True,
) -> DataFrame:
    """Copy and rewind each (source, destination) pair; one report row per table."""
    results = [] if not enabled else [copy_and_trim(store, s, d, ts_col, days, as_of) for s, d in tables]
    rows = [(r.table_name, r.outcome, r.rows_before, r.rows_removed, r.rows_after) for r in results]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


PLANNED_SCHEMA = (
    "node_id string, source_name string, dest_name string, outcome string, "
    "rows_before bigint, rows_removed bigint, rows_after bigint"
)


def clone_planned(
    spark: SparkSession,
    store: TableStore,
    plan: DataFrame,
    ts_col: str,
    days: int = 1,
    as_of: dt.date | None = None,
    totals: Relation | None = None,
) -> DataFrame:
    """Copy and rewind what :func:`clone_plan` selects for one review target, in node order.

    One report row per planned node; ``totals`` names a table for the number of each outcome.  A table that an earlier node or run has
    made already is skipped and stays as it is.
    """
    rows = []
    for node in plan.orderBy("node_id").collect():
        source = Relation(node.source_database, node.source_schema, node.source_table)
        dest = Relation(node.dest_database, node.dest_schema, node.dest_table)
        r = copy_and_trim(store, source, dest, ts_col, days, as_of)
        rows.append((node.node_id, source.full_name, dest.full_name, r.outcome, r.rows_before, r.rows_removed, r.rows_after))
    report = spark.createDataFrame(rows, PLANNED_SCHEMA)
    if totals:
        store.publish_table(outcome_counts(report), totals.database, totals.schema, totals.name)
    return report


def outcome_counts(report: DataFrame) -> DataFrame:
    """How many tables of a copy report were cloned, skipped and not found."""
    return report.agg(*[F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in (CLONED, SKIPPED, NOT_FOUND)])


def clone_plan(targets: DataFrame, nodes: DataFrame, relations: DataFrame) -> DataFrame:
    """For each review target and selected incremental model: what it copies and the outcome.

    Source names come from the model's production-location overrides, then
    its own database/schema, then the target's; the source table is the
    override or the second ``__``-separated part of the model name (models
    without one are left out).  The destination follows the review naming
    rule.  All names are upper-cased, never trimmed.
    """
    review = is_review(F.col("target_name"), F.col("schema_name"))
    t = targets.where(review).select(
        "target_id", F.col("database_name").alias("t_db"), F.col("schema_name").alias("t_schema")
    )
    second_part = F.when(
        F.col("model_name").contains("__"), F.try_element_at(F.split(F.col("model_name"), "__"), F.lit(2))
    )
    n = nodes.where(
        (F.col("resource_type") == "model") & (F.col("materialized") == "incremental") & F.col("selected")
    ).select(
        "node_id",
        "model_name",
        "alias",
        "custom_database",
        "custom_schema",
        "legacy_database",
        "legacy_schema",
        F.coalesce(F.col("legacy_name"), second_part).alias("src_table"),
    ).where(F.col("src_table").isNotNull())
    plan = n.crossJoin(t).select(
        "target_id",
        "node_id",
        F.upper(F.coalesce("legacy_database", "custom_database", "t_db")).alias("source_database"),
        F.upper(F.coalesce("legacy_schema", "custom_schema", "t_schema")).alias("source_schema"),
        F.upper("src_table").alias("source_table"),
        F.upper("t_db").alias("dest_database"),
        F.upper(
            F.when(F.col("custom_schema").isNotNull(), F.concat("custom_schema", F.lit("_"), "t_schema")).otherwise(
                F.col("t_schema")
            )
        ).alias("dest_schema"),
        F.upper(F.coalesce("alias", "model_name")).alias("dest_table"),
    )
    known = relations.select(
        F.upper("database_name").alias("r_db"), F.upper("schema_name").alias("r_schema"), F.upper("relation_name").alias("r_name")
    ).distinct()
    src_known = known.withColumn("src_found", F.lit(True))
    dst_known = known.withColumn("dst_found", F.lit(True))
    plan = plan.join(
        src_known,
        (plan.source_database == src_known.r_db) & (plan.source_schema == src_known.r_schema) & (plan.source_table == src_known.r_name),
        "left",
    ).drop("r_db", "r_schema", "r_name")
    plan = plan.join(
        dst_known,
        (plan.dest_database == dst_known.r_db) & (plan.dest_schema == dst_known.r_schema) & (plan.dest_table == dst_known.r_name),
        "left",
    ).drop("r_db", "r_schema", "r_name")
    outcome = (
        F.when(F.col("src_found").isNull(), F.lit(NOT_FOUND))
        .when(F.col("dst_found").isNotNull(), F.lit(SKIPPED))
        .otherwise(F.lit(CLONED))
    )
    return plan.select(
        "target_id",
        "node_id",
        "source_database",
        "source_schema",
        "source_table",
        "dest_database",
        "dest_schema",
        "dest_table",
        outcome.alias("outcome"),
    )


def clone_outcome_totals(plan: DataFrame) -> DataFrame:
    """Planned outcomes counted per review target."""
    return plan.groupBy("target_id").agg(
        F.count_if(F.col("outcome") == CLONED).alias("cloned"),
        F.count_if(F.col("outcome") == SKIPPED).alias("skipped"),
        F.count_if(F.col("outcome") == NOT_FOUND).alias("not_found"),
    )
