"""Loading landed CSV files: the raw events table and headed seed files.

Landing files hold one record per line (fields with commas or quotes are
quoted, so lines split cleanly and large files are read in parallel
pieces).  They are read with a declared all-text schema (no inference, so
``' u0001 '`` stays padded and ``'035'`` stays text) and appended to the raw
table by a file-stream query with ``availableNow``: the checkpoint records
every file already loaded, so a rerun over the same folder adds no rows
and a new file is loaded exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import settings

# Columns of a landing file, as written by the upstream exporter.
LANDING_SCHEMA = (
    "id string, event_type string, user_id string, amount string, status string, "
    "updated_at string, ingested_at timestamp_ntz"
)
# Arrival time layout in landing files.
ARRIVAL_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Spark looks up the files of a batch in up to this many tasks; unless told otherwise, in one task per file.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _csv_options(reader):
    return (
        reader.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", ARRIVAL_FORMAT)
        .option("recursiveFileLookup", "true")
    )


def _source_file(landing_dir: str, source_prefix: str | None) -> F.Column:
    """The file a row came from: ``source_prefix`` + its path inside the landing folder.

    Without a prefix the full path Spark read is kept.  Spark gives paths as
    URLs, in which spaces and other characters are escaped, but no plus sign.
    """
    url = F.col("_metadata.file_path")
    path = F.when(F.contains(url, F.lit("%")), F.url_decode(F.replace(url, F.lit("+"), F.lit("%2B")))).otherwise(url)
    if source_prefix is None:
        return path
    root = landing_dir.split("://", 1)[-1].strip("/") + "/"
    return F.concat(F.lit(source_prefix), F.substring(path, F.instr(path, root) + len(root), F.length(path)))


def landing_stream(spark: SparkSession, landing_dir: str, source_prefix: str | None = None, files_per_batch: int = 10_000) -> DataFrame:
    """Landing files as a stream of raw rows, with their source file."""
    reader = _csv_options(spark.readStream.schema(LANDING_SCHEMA)).option("maxFilesPerTrigger", files_per_batch)
    rows = reader.csv(landing_dir)
    return rows.select("*", _source_file(landing_dir, source_prefix).alias("source_file"))


def ingest_landing_csv(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint: str, source_prefix: str | None = None
) -> DataFrame:
    """Append every not-yet-loaded landing file to the raw table; return the table."""
    # The stream looks up its files by the session's settings of that moment, not by those it was started with.
    with settings(spark, {LISTING_TASKS: str(spark.sparkContext.defaultParallelism * 4)}):
        query = (
            landing_stream(spark, landing_dir, source_prefix)
            .writeStream.format("parquet")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start(table_dir)
        )
        query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"landing ingestion failed: {query.exception()}")
    return spark.read.parquet(table_dir)


def load_seed(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A headed CSV file as a table; column types are inferred unless ``schema`` is given.

    Empty fields are NULL.  A malformed line fails the load.
    """
    reader = spark.read.option("header", "true").option("mode", "FAILFAST").option("escape", '"')
    reader = reader.schema(schema) if schema else reader.option("inferSchema", "true")
    return reader.csv(path)
