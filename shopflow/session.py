"""Session helpers: a tuned builder and the shared folders jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "shopflow", **conf) -> SparkSession:
    """A session with adaptive execution on and the UI off.

    On a cluster leave ``master`` unset and let spark-submit decide.  Shuffle
    partitions default to Spark's own setting; AQE coalesces small ones and
    splits skewed join partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only
    when neither is set, as in a bare local session, a folder under the SQL
    warehouse is chosen and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = warehouse_root(spark).rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the tables jobs write: ``spark.shopflow.warehouse`` or the SQL warehouse."""
    root = spark.conf.get("spark.shopflow.warehouse", None)
    return root or spark.conf.get("spark.sql.warehouse.dir")


def state_dir(spark: SparkSession, name: str) -> str:
    """A durable folder for a stream's checkpoint or a job's saved position."""
    return checkpoint_dir(spark).rstrip("/") + "/" + name


def new_version() -> str:
    """A unique, sortable-enough tag for a freshly written table version."""
    return uuid.uuid4().hex


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for small intermediates that several branches of a plan read (the
    distinct values of a quantile, one row per customer), so the warehouse
    chain under them runs once instead of once per branch.  The checkpoint
    is reliable: a lost executor does not lose it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
