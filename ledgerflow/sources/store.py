"""Named tables and views in the session catalog, backed by Parquet folders.

Plain Parquet cannot be merged into, deleted from or overwritten while it
is being read, so a table here is a chain of immutable versions: each
publish writes a new folder and, only after the write succeeds, repoints
the catalog name at it with ``CREATE OR REPLACE VIEW``.  A failed write
leaves the previous version readable, a schema change is just a new
version, and the new version may be computed from the old one.

Namespaces follow the warehouse's three-part names, folded into one level
(``<database>__<schema>``) because the session catalog has one level.
Old versions stay until the caller removes them.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


def identifier(name: str) -> str:
    """``name`` in lower case, with the code of each character that catalog names cannot hold."""
    return re.sub(r"[^a-z0-9_]", lambda m: f"_x{ord(m[0]):x}_", name.lower())


def namespace(database: str, schema: str, warehouse: str = "") -> str:
    """Catalog namespace of ``database.schema``, inside ``warehouse`` when given."""
    return "__".join(identifier(part) for part in (warehouse, database, schema) if part)


def qualified(database: str, schema: str, name: str, warehouse: str = "") -> str:
    return f"`{namespace(database, schema, warehouse)}`.`{identifier(name)}`"


def _storage(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, whichever it is, and the path for its calls."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def folder_exists(spark: SparkSession, path: str) -> bool:
    storage, folder = _storage(spark, path)
    return storage.exists(folder)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; only for folders that the caller made in this run."""
    storage, folder = _storage(spark, path)
    storage.delete(folder, True)


@dataclass(frozen=True)
class TableStore:
    """Catalog names over versioned folders under ``root``.

    ``warehouse`` prefixes every namespace, so separate warehouses (for
    example one per test run) can share a session without seeing each
    other's tables.
    """

    spark: SparkSession
    root: str
    warehouse: str = ""
    # Folders that this object has written, by table; the last one is current.
    written: dict[str, list[str]] = field(default_factory=dict, compare=False, repr=False)

    def ns(self, database: str, schema: str) -> str:
        return namespace(database, schema, self.warehouse)

    def name(self, database: str, schema: str, name: str) -> str:
        return qualified(database, schema, name, self.warehouse)

    def _folder(self, database: str, schema: str, name: str) -> str:
        return f"{self.root}/{self.ns(database, schema)}/{identifier(name)}/v-{uuid.uuid4().hex}"

    def ensure_namespace(self, database: str, schema: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.ns(database, schema)}`")

    def exists(self, database: str, schema: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.ns(database, schema)}.{identifier(name)}")

    def table(self, database: str, schema: str, name: str) -> DataFrame:
        return self.spark.table(self.name(database, schema, name))

    def point(self, database: str, schema: str, name: str, path: str) -> DataFrame:
        """Make ``name`` read the Parquet data at ``path`` (an existing folder or file)."""
        self.ensure_namespace(database, schema)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(database, schema, name)} AS SELECT * FROM parquet.`{path}`"
        )
        return self.table(database, schema, name)

    def point_all(self, database: str, schema: str, name: str, folders: list[str]) -> DataFrame:
        """Make ``name`` read several Parquet folders under ``root`` as one table."""
        inner = ",".join(sorted(folder.removeprefix(f"{self.root}/") for folder in folders))
        return self.point(database, schema, name, f"{self.root}/{{{inner}}}")

    def publish_table(self, df: DataFrame, database: str, schema: str, name: str) -> DataFrame:
        """Write ``df`` as a new version and switch the name to it."""
        path = self._folder(database, schema, name)
        df.write.parquet(path)
        self.written.setdefault(self.name(database, schema, name), []).append(path)
        return self.point(database, schema, name, path)

    def remove_earlier_versions(self, database: str, schema: str, name: str) -> None:
        """Delete the versions of a table that this object has written, but for the last one."""
        folders = self.written.get(self.name(database, schema, name), [])
        while len(folders) > 1:
            remove_folder(self.spark, folders.pop(0))

    def publish_view(self, database: str, schema: str, name: str, select_sql: str) -> DataFrame:
        """Store a query as a view; it is evaluated on every read."""
        self.ensure_namespace(database, schema)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(database, schema, name)} AS {select_sql}")
        return self.table(database, schema, name)

    def columns(self, database: str, schema: str, name: str) -> list[str]:
        return self.table(database, schema, name).columns


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder holding ``<name>.parquet`` files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
