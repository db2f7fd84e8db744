"""Run a checked build as a job: ``python -m ledgerflow.plans.run_gated_build TABLES REPORT [--review]``.

TABLES is the folder that holds ``raw_events.parquet`` and REPORT a new folder
for the report.  The exit status is 1 if a check failed, so that a scheduler
stops what depends on the mart or, with ``--review``, a change is not merged;
the report is written either way.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from ledgerflow.plans import jobs
from ledgerflow.session import get_session


def run(spark: SparkSession, tables: str, report: str, review: str = "") -> int:
    """Build, store the report, and return the exit status."""
    build, failed = (jobs.review_build, "not passed") if review == "--review" else (jobs.gated_build, "status = 'failed'")
    build(spark, tables).write.parquet(report)
    return int(spark.read.parquet(report).where(failed).count() > 0)


if __name__ == "__main__":
    sys.exit(run(get_session(app="gated-build"), *sys.argv[1:4]))
