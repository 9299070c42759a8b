"""Streaming loads where the newest version of each key wins.

A file stream appends every version it reads to a folder with Spark's own file
sink, and the table is the newest version per key of what the folder holds.  The
sink and the stream's checkpoint together store each version exactly once, so a run
stopped at any point resumes after the last finished batch, a repeated batch changes
nothing, and neither does the order in which versions arrive.

The folder grows with the changes.  To start a new one, store the table that a load
returns and pass it as ``base`` to later loads with a new folder and checkpoint.
Source files archived by then are not needed again; any still there are read once
more and change nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators.merge import newest_wins
from shopflow.operators.validate import valid_orders


def append_stream(rows: DataFrame, path: str, checkpoint: str) -> None:
    """Append the rows of every file not yet seen to ``path``, then stop."""
    (rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def newest_versions(spark: SparkSession, path: str, schema: T.StructType, key: str, ts: str, base: DataFrame | None = None) -> DataFrame:
    """One row per key of ``base`` and the versions in ``path``: the one with the greatest ``ts``, on a tie that of ``base``."""
    base = spark.createDataFrame([], schema) if base is None else base
    try:
        versions = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        # Nothing has arrived yet.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        versions = spark.createDataFrame([], schema)
    return newest_wins(base, versions, key, ts, [F.col(c) for c in schema.names if c not in (key, ts)])


def incremental_ingest(spark: SparkSession, source_dir: str, target_path: str, checkpoint: str, schema: T.StructType,
                       key: str = "item_id", ts: str = "modified_at", base: DataFrame | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Load new item files; returns the table, newest version per key.  Rows without a key are left out."""
    rows = file_stream(spark, source_dir, schema, max_files_per_trigger).where(F.col(key).isNotNull())
    append_stream(rows, target_path, checkpoint)
    return newest_versions(spark, target_path, schema, key, ts, base)


def order_stream_upsert(spark: SparkSession, source_dir: str, snapshot: DataFrame, target_path: str,
                        checkpoint: str, quarantine_path: str, schema: T.StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Load new order files over ``snapshot``; returns the order table, newest valid version per order.

    Orders failing validation go to ``quarantine_path`` with their reason.  Valid and
    rejected rows are two streams over the same files, each with its own position.
    """
    checked = valid_orders(file_stream(spark, source_dir, schema, max_files_per_trigger))
    append_stream(checked.rejected, quarantine_path, f"{checkpoint}/rejected")
    append_stream(checked.valid, target_path, f"{checkpoint}/valid")
    return newest_versions(spark, target_path, schema, "id", "modified_at", snapshot)
