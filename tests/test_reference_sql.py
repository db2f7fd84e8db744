"""Every job with an exact answer, against its reference SQL in DuckDB."""

import pytest

from helpers import data_dir, diff_rows, duck, duck_rows, spark_rows
from ledgerflow.plans import jobs
from ledgerflow.plans.expected_sql import EXPECTED

# Slow multi-step jobs are covered by their own tests.
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_matches_reference_sql(spark, folder, name):
    path = data_dir(folder)
    df = getattr(jobs, name)(spark, path)
    cols, want = duck_rows(duck(path), EXPECTED[name])
    assert list(df.columns) == cols
    assert diff_rows(spark_rows(df), want) == []
