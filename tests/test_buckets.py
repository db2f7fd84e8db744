"""Tables in buckets: a change rewrites the buckets it touches and no others."""

import glob
import os

from ledgerflow.session import run_folder
from ledgerflow.sources.buckets import BucketedTable

SCHEMA = "user_id string, n long"


def merged(before, delta):
    return before.join(delta.select("user_id"), "user_id", "left_anti").unionByName(delta)


def test_other_buckets_keep_their_files(spark):
    root = run_folder(spark, "buckets")
    table = BucketedTable(spark, root, SCHEMA, buckets=16)
    people = spark.createDataFrame([(f"u{i}", i) for i in range(100)] + [(None, -1)], SCHEMA)
    table.change(people, merged, 0, 1)
    before = table.folders(1)
    delta = spark.createDataFrame([("u3", 33), ("new", 1)], SCHEMA)
    changed = table.buckets_of(delta)
    table.change(delta, merged, 1, 2)
    after = table.folders(2)
    assert 0 < len(changed) <= 2
    assert {b for b in after if after[b] != before.get(b)} == changed
    rows = {r.user_id: r.n for r in table.read(2).collect()}
    assert rows == {f"u{i}": i for i in range(100)} | {None: -1, "u3": 33, "new": 1}
    # The version before stays readable, also to another session; older ones are gone once a third is written.
    other = BucketedTable(spark, root, SCHEMA, buckets=16)
    assert other.newest() == 2 and other.read(1).count() == 101
    table.change(delta, merged, 2, 3)
    local = lambda folder: folder.removeprefix("file:")
    assert not any(os.path.exists(local(before[b])) for b in changed)
    assert all(os.path.exists(local(folder)) for folder in table.folders(3).values())
    assert len(glob.glob(f"{local(root)}/versions/v=*")) == 2


def test_a_step_can_run_again_and_rows_can_vanish(spark):
    table = BucketedTable(spark, run_folder(spark, "buckets"), SCHEMA, buckets=4)
    table.change(spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA), merged, 0, 1)
    again = BucketedTable(spark, table.root, SCHEMA, buckets=4)
    for _ in range(2):
        again.change(spark.createDataFrame([("a", 5)], SCHEMA), merged, 1, 2)
    assert sorted(map(tuple, again.read(2).collect())) == [("a", 5), ("b", 2)]
    again.replace(again.read(2).where("false"), set(range(4)), 2, 3)
    assert again.read(3).count() == 0
    nothing = spark.createDataFrame([], SCHEMA)
    again.change(nothing, merged, 3, 4)
    assert again.read(4).count() == 0
