"""Erasing users from stored tables, in every spelling of their id."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import normalized
from ledgerflow.operators.sandbox import Relation
from ledgerflow.session import stored
from ledgerflow.sources.store import TableStore

REPORT_SCHEMA = "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint"


def erase_users(store: TableStore, tables: Mapping[str, Relation], requests: DataFrame) -> DataFrame:
    """Store each table again without the users in ``requests``; one report row per table.

    Ids are compared in lower case and without outer white space; rows without
    an id stay.  A table's name switches once its new version is written, so a
    stop midway leaves every table readable and the run can be repeated.  Then
    the versions before it that ``store`` has written are removed.
    """
    asked = requests.where(F.col("user_id").isNotNull()).select(normalized("user_id").alias("_asked")).distinct()
    # Stored, so that Spark knows how few they are and sends them to the tables instead of dealing the tables by user.
    asked = stored(asked, "asked")
    report = []
    for label, at in tables.items():
        name = (at.database, at.schema, at.name)
        rows = store.table(*name)
        counts = Observation(f"erase_{label}")
        found = rows.withColumn("_key", normalized("user_id")).join(asked, F.col("_key") == F.col("_asked"), "left")
        found = found.observe(counts, F.count(F.lit(1)).alias("before"), F.count("_asked").alias("erased"))
        store.publish_table(found.where(F.col("_asked").isNull()).select(*rows.columns), *name)
        store.remove_earlier_versions(*name)
        before, erased = counts.get["before"], counts.get["erased"]
        report.append((label, before, erased, before - erased))
    return store.spark.createDataFrame(report, REPORT_SCHEMA)
