"""A keyed table stored in buckets, of which a change rewrites only those it touches.

Rows are dealt to a fixed number of buckets by the hash of their key.  Each
version is a list of folders, one per bucket: a bucket without changes keeps
its folder from the version before, so a refresh costs what the changed
buckets hold, not what the table holds.  Lists are written last and each by one
file, so a write that stops midway leaves the version before it in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.sources.store import folder_exists, remove_folder

# A bucket should hold some hundred megabytes: a table of a hundred terabytes takes a few hundred thousand.
BUCKETS = 8
LIST_SCHEMA = "bucket int, folder string"


class BucketedTable:
    """Versions of one table under ``root``; version 0 is the empty table.

    Versions are numbered by the caller, so that a step that runs again makes
    the same version again.  Each write keeps the version it starts from and
    removes older folders, as far as this object has written them.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str, key: str = "user_id", buckets: int = BUCKETS):
        self.spark, self.root, self.schema, self.key, self.buckets = spark, root, schema, key, buckets
        self.lists: dict[int, dict[int, str]] = {0: {}}
        self.written: set[str] = set()

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def buckets_of(self, rows: DataFrame) -> set[int]:
        """Buckets that the keys of ``rows`` belong to."""
        return {row.bucket for row in rows.select(self.bucket().alias("bucket")).distinct().collect()}

    def _list(self, version: int) -> str:
        return f"{self.root}/versions/v={version}"

    def newest(self) -> int:
        """Number of the last version that holds rows."""
        return self.spark.read.schema(f"{LIST_SCHEMA}, v int").parquet(f"{self.root}/versions").agg(F.max("v")).first()[0] or 0

    def folders(self, version: int) -> dict[int, str]:
        """Folder of each bucket that holds rows."""
        if version not in self.lists:
            rows = self.spark.read.schema(LIST_SCHEMA).parquet(self._list(version)).collect()
            self.lists[version] = {row.bucket: row.folder for row in rows}
        return self.lists[version]

    def read(self, version: int, only: Iterable[int] | None = None) -> DataFrame:
        """Rows of a version, or of some of its buckets."""
        folders = self.folders(version)
        chosen = [folders[b] for b in (folders if only is None else only) if b in folders]
        if not chosen:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*chosen)

    def replace(self, rows: DataFrame, changed: set[int], before: int, after: int) -> DataFrame:
        """Version ``after``: ``rows`` in the ``changed`` buckets, all others as in version ``before``."""
        data = f"{self.root}/data-{uuid.uuid4().hex}"
        rows.withColumn("_bucket", self.bucket()).repartition("_bucket").write.partitionBy("_bucket").parquet(data)
        folders = {b: folder for b, folder in self.folders(before).items() if b not in changed}
        folders |= {b: f"{data}/_bucket={b}" for b in changed if folder_exists(self.spark, f"{data}/_bucket={b}")}
        listed = self.spark.createDataFrame(list(folders.items()), LIST_SCHEMA).coalesce(1)
        listed.write.mode("overwrite").parquet(self._list(after))
        self.lists[after] = folders
        self.written |= {self._list(after), data, *(f"{data}/_bucket={b}" for b in changed)}
        self._forget({before, after})
        return self.read(after)

    def change(self, delta: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], before: int, after: int) -> DataFrame:
        """Version ``after``: ``merge(stored rows, delta)`` in the buckets of ``delta``, which should be stored."""
        changed = self.buckets_of(delta)
        return self.replace(merge(self.read(before, changed), delta), changed, before, after)

    def _forget(self, kept: set[int]) -> None:
        """Remove what only other versions use."""
        used = {folder for version in kept for folder in self.folders(version).values()}
        used |= {folder.rsplit("/", 1)[0] for folder in used} | {self._list(version) for version in kept}
        for folder in sorted(self.written - used):
            remove_folder(self.spark, folder)
        self.written &= used
        self.lists = {version: self.lists[version] for version in {0, *kept}}
