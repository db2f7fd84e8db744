"""Column assertions and the report that evaluates them.

A rule passes when it finds no violation.  Failures are counted in the
rule's own unit: rows for ``not_null``, distinct values for ``unique`` and
``accepted_values``.  An empty relation passes everything.

The report first counts the rows of a relation per combination of the
columns with accepted values; that small table decides all row-level rules.
Each ``unique`` column takes one grouped aggregate.  Raw and staged events
are checked together, since staging only drops rows and casts values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import valid_sql


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL, unchanged (an empty string is not NULL)."""
    return df.where(F.col(column).isNull())


def duplicate_values(df: DataFrame, column: str, count_name: str = "occurrences") -> DataFrame:
    """Each non-NULL value of ``column`` that occurs more than once, with its count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def unexpected_values(df: DataFrame, column: str, values: Sequence[str], count_name: str = "rows") -> DataFrame:
    """Each distinct non-NULL value outside ``values`` (exact match), with its row count."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


@dataclass(frozen=True)
class Rule:
    relation: str
    column: str
    rule: str  # not_null, unique or accepted_values
    values: tuple[str, ...] = ()


def _rules_for(relation: str, not_null: Sequence[str], unique: Sequence[str], accepted: Mapping[str, Sequence[str]]) -> list[Rule]:
    rules = [Rule(relation, c, "not_null") for c in not_null]
    rules += [Rule(relation, c, "unique") for c in unique]
    rules += [Rule(relation, c, "accepted_values", tuple(v)) for c, v in accepted.items()]
    return rules


# Accepted event types and statuses of the declared rules.
EVENT_TYPES = ("purchase", "refund")
STATUSES = ("completed", "pending", "failed")

# The 33 declared assertions of the four layers.
DECLARED_RULES: tuple[Rule, ...] = tuple(
    _rules_for(
        "raw_events",
        ["id", "event_type", "user_id", "amount", "updated_at"],
        ["id"],
        {"event_type": EVENT_TYPES, "status": STATUSES},
    )
    + _rules_for(
        "stg_events",
        ["event_id", "event_type", "user_id", "amount", "status", "updated_at"],
        ["event_id"],
        {"event_type": EVENT_TYPES},
    )
    + _rules_for(
        "int_user_event_summary",
        ["user_id", "purchase_count", "refund_count", "gross_revenue", "total_refunds", "net_revenue", "last_event_at"],
        ["user_id"],
        {},
    )
    + _rules_for(
        "fct_user_revenue",
        ["user_id", "purchase_count", "refund_count", "gross_revenue", "total_refunds", "net_revenue", "last_event_at", "refreshed_at"],
        ["user_id"],
        {},
    )
)

# Columns that staging renames.
RAW_NAMES = {"event_id": "id"}


def failed_row_rule() -> Column:
    """The first declared rule that a readable raw event fails by itself, NULL if none."""
    filled = [(F.col(c).isNull(), f"null_{c}") for c in ("event_type", "user_id", "amount", "status", "updated_at")]
    accepted = [(~F.col(c).isin(list(values)), f"unexpected_{c}") for c, values in (("event_type", EVENT_TYPES), ("status", STATUSES))]
    return F.coalesce(*[F.when(failed, F.lit(reason)) for failed, reason in filled + accepted])


def _profile(df: DataFrame, rules: Sequence[Rule], *by: Column) -> DataFrame:
    """Rows and NULLs per combination of the columns with accepted values."""
    checked = sorted({r.column for r in rules if r.rule == "accepted_values"})
    nulls = sorted({r.column for r in rules if r.rule == "not_null"})
    return df.groupBy(*checked, *by).agg(F.count("*").alias("n_rows"), *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in nulls])


def _row_failures(rule: Rule, column: str, among: Column) -> Column:
    """Failures of a row-level rule, as an aggregate over those rows of a profile that ``among`` picks."""
    if rule.rule == "not_null":
        return F.coalesce(F.sum(F.when(among, F.col(f"null_{column}"))), F.lit(0))
    return F.count_distinct(F.when(among & ~F.col(column).isin(list(rule.values)), F.col(column)))


def _report(df: DataFrame, failures: Sequence[tuple[Rule, Column]]) -> DataFrame:
    """One aggregate over ``df``, turned into one row per rule."""
    counted = df.agg(*[c.cast("bigint").alias(f"f{i}") for i, (_, c) in enumerate(failures)])
    rows = [
        F.struct(F.lit(r.relation).alias("relation"), F.lit(r.column).alias("column_name"), F.lit(r.rule).alias("rule"), F.col(f"f{i}").alias("failures"))
        for i, (r, _) in enumerate(failures)
    ]
    return counted.select(F.inline(F.array(*rows))).withColumn("passed", F.col("failures") == 0)


def event_report(raw: DataFrame) -> DataFrame:
    """The report on raw events and on their readable rows as staged, from two scans.

    A staged value is NULL exactly where the readable text is, so the counts
    per readability decide the rules of both.
    """
    rules = [r for r in DECLARED_RULES if r.relation in ("raw_events", "stg_events")]
    rules = [(r, RAW_NAMES.get(r.column, r.column), r.relation == "stg_events") for r in rules]
    by_row = [rule for rule in rules if rule[0].rule != "unique"]
    profile = _profile(raw, [Rule("raw_events", c, r.rule) for r, c, _ in by_row], F.expr(valid_sql()).alias("readable"))
    row_failures = [(r, _row_failures(r, c, F.col("readable") if staged else F.lit(True))) for r, c, staged in by_row]
    ids = raw.where(F.col("id").isNotNull()).groupBy("id").agg(F.count("*").alias("n"), F.count_if(F.expr(valid_sql())).alias("n_readable"))
    # Texts of one event id can differ in white space; unreadable ids have no readable rows.
    ids = ids.groupBy(F.expr("try_cast(id AS BIGINT)")).agg(F.count_if(F.col("n") > 1).alias("repeated"), F.sum("n_readable").alias("n_staged"))
    repeats = {False: F.coalesce(F.sum("repeated"), F.lit(0)), True: F.count_if(F.col("n_staged") > 1)}
    id_failures = [(r, repeats[staged]) for r, _, staged in rules if r.rule == "unique"]
    return _report(profile, row_failures).unionByName(_report(ids, id_failures))


def _relation_report(df: DataFrame, rules: Sequence[Rule]) -> list[DataFrame]:
    by_row = [r for r in rules if r.rule != "unique"]
    parts = [_report(_profile(df, by_row), [(r, _row_failures(r, r.column, F.lit(True))) for r in by_row])] if by_row else []
    return parts + [_report(duplicate_values(df, r.column), [(r, F.count("*"))]) for r in rules if r.rule == "unique"]


def quality_report(relations: Mapping[str, DataFrame], rules: Sequence[Rule] = DECLARED_RULES) -> DataFrame:
    """One row per rule: relation, column_name, rule, failures, passed.

    Rules whose relation is not given are left out.
    """
    parts: list[DataFrame] = []
    for name, df in relations.items():
        mine = [r for r in rules if r.relation == name]
        if mine:
            parts.extend(_relation_report(df, mine))
    if not parts:
        raise ValueError("no rule applies to the given relations")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
