"""Environment targets and where each layer is written.

A target names a database and a base schema.  Production targets (name
``uat``, ``prod`` or ``production``, in any case but untrimmed) honour a
model's own database and schema; every other target writes into its own
database and prefixes the model's schema to its base schema, so a review
build (``marts_dbt_pr_42``) never touches production.

Each rule exists twice: as plain Python for one chosen target (driver-side
configuration) and as Column expressions for whole catalog tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target names treated as production, and as review (pull-request) builds.
PRODUCTION_NAMES = ("uat", "prod", "production")
REVIEW_NAMES = ("ci", "pr", "slim_ci", "check")
# A base schema containing this marks a hosted review build.
HOSTED_REVIEW_MARK = "dbt_cloud_pr"


@dataclass(frozen=True)
class Env:
    name: str
    database: str
    schema: str

    @property
    def is_production(self) -> bool:
        return self.name.lower() in PRODUCTION_NAMES

    @property
    def is_review(self) -> bool:
        return self.name.lower() in REVIEW_NAMES or HOSTED_REVIEW_MARK in self.schema.lower()

    def database_for(self, custom_database: str | None = None) -> str:
        if self.is_production and custom_database is not None:
            return custom_database.strip()
        return self.database

    def schema_for(self, custom_schema: str | None = None) -> str:
        if custom_schema is None:
            return self.schema
        if self.is_production:
            return custom_schema.strip()
        return f"{custom_schema.strip()}_{self.schema}"


def review_schema(pr_number: int | None) -> str:
    """Base schema of a review target: one per pull request."""
    return f"dbt_pr_{pr_number}" if pr_number is not None else "dbt_pr_ci"


def env_from_row(row) -> Env:
    return Env(row["target_name"], row["database_name"], row["schema_name"])


def is_production(name: Column) -> Column:
    return F.lower(name).isin(list(PRODUCTION_NAMES))


def is_review(name: Column, schema: Column) -> Column:
    return F.lower(name).isin(list(REVIEW_NAMES)) | F.lower(schema).contains(HOSTED_REVIEW_MARK)


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def database_for(prod: Column, target_db: Column, custom_db: Column) -> Column:
    return F.when(prod & custom_db.isNotNull(), _trim(custom_db)).otherwise(target_db)


def schema_for(prod: Column, target_schema: Column, custom_schema: Column) -> Column:
    return (
        F.when(custom_schema.isNull(), target_schema)
        .when(prod, _trim(custom_schema))
        .otherwise(F.concat(_trim(custom_schema), F.lit("_"), target_schema))
    )


def review_env_flags(targets: DataFrame) -> DataFrame:
    """target_id, is_production, is_review for every target."""
    return targets.select(
        "target_id",
        is_production(F.col("target_name")).alias("is_production"),
        is_review(F.col("target_name"), F.col("schema_name")).alias("is_review"),
    )


def layer_locations(targets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Database, schema and relation of every node under every target.

    The answer is by definition one row per (target, node).
    """
    t = targets.select(
        "target_id",
        F.col("database_name").alias("t_database"),
        F.col("schema_name").alias("t_schema"),
        is_production(F.col("target_name")).alias("prod"),
    )
    pairs = nodes.select("node_id", "custom_database", "custom_schema", "alias", "model_name").crossJoin(t)
    return pairs.select(
        "target_id",
        "node_id",
        database_for(F.col("prod"), F.col("t_database"), F.col("custom_database")).alias("database_name"),
        schema_for(F.col("prod"), F.col("t_schema"), F.col("custom_schema")).alias("schema_name"),
        F.coalesce(F.col("alias"), F.col("model_name")).alias("relation_name"),
    )
