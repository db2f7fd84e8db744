"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
# Streaming state on disk, with a fixed share of memory: one entry per user or event id outgrows an executor's heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "500",
    # Counting entries would look up each key once more.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def get_session(app: str = "ledgerflow", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Session with the settings these jobs assume.

    Adaptive execution re-plans joins and coalesces or splits shuffle
    partitions at runtime (a hot user key is split by the skew-join rule);
    times are read and written without zone, so the session zone only
    matters for the audit column, which is pinned to UTC.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config(map=STATE_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """The session has these settings inside, and streams started there keep them; afterwards it has its own again."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def state_on_disk(spark: SparkSession):
    """Streams started inside keep their state on disk, whatever the session's settings."""
    return settings(spark, STATE_SETTINGS)


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints, from ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage.  Only a local-mode
    session without the setting gets a fresh folder of its own, kept as the
    context's checkpoint folder so that later calls find it again.
    """
    context = spark.sparkContext
    root = context.getConf().get(CHECKPOINT_KEY) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="ledgerflow-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
        if not context.getConf().get(CHECKPOINT_KEY):
            root = context.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the work root for one run of one job."""
    path = f"{work_root(spark)}/ledgerflow/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder of the work root and read it back.

    Unlike a checkpoint, the files tell Spark how large the rows are, so that
    later joins with them are planned by their real size.
    """
    path = f"{run_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
