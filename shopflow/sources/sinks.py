"""Table sinks: versioned tables whose name switches only after a complete write.

Every write goes to a fresh folder ``<root>/<name>/v=<version>`` registered
as its own table; the public name is a view over the current version.  A
job can therefore read a table and replace it in the same plan (Parquet has
no MERGE or in-place DELETE), and readers never see a half-written table:
the view switches in one catalog operation after the write has committed.
Old versions are left in place for readers still holding them.

Names outlive the session: each publication also leaves a small record in a
folder of its own, from which a later session without a shared catalog restores
them.  No two writes share a folder, so loads can run side by side.
"""

from __future__ import annotations

import re
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shopflow.session import new_version, warehouse_root


def _ident(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


RECORD_SCHEMA = "published_at long, name string, version string, path string, query string"


class TableStore:
    """A folder of versioned Parquet tables with a catalog view per table name."""

    def __init__(self, spark: SparkSession, root: str | None = None, prefix: str = ""):
        self.spark = spark
        self.root = (root or warehouse_root(spark).rstrip("/") + "/shopflow").rstrip("/")
        self.prefix = prefix
        self._pending: list[tuple[str, str, str, str]] = []
        # Versions written through this store, so a job reads what it wrote
        # even if another job switches the same name meanwhile.
        self._written: dict[str, DataFrame] = {}

    def _switch(self, name: str, version: str, path: str, query: str, publish: bool) -> None:
        self._pending.append((name, version, path, query))
        if publish:
            self._publish([self._pending.pop()])

    def publish(self) -> None:
        """Switch every staged name to its new version, after the caller's checks passed."""
        self._publish(self._pending)
        self._pending = []

    def _publish(self, entries: list[tuple[str, str, str, str]]) -> None:
        """Record all names in one commit, then switch the session's views."""
        if not entries:
            return
        rows = [(time.time_ns(), *entry) for entry in entries]
        self.spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(f"{self.root}/_published/record={new_version()}")
        for name, _, _, query in entries:
            self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")

    def _last(self, name: str) -> Row | None:
        """The record of the last publication of ``name``, if there is one."""
        try:
            records = self.spark.read.schema(RECORD_SCHEMA).parquet(f"{self.root}/_published")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return records.where(F.col("name") == name).orderBy(F.desc("published_at")).first()

    def _restore(self, name: str) -> bool:
        """Register the last published version of ``name`` from the records, if there is one."""
        last = self._last(name)
        if last is None:
            return False
        if not self.spark.catalog.tableExists(last["version"]):
            self.spark.catalog.createTable(last["version"], path=last["path"], source="parquet")
            if any(column.isPartition for column in self.spark.catalog.listColumns(last["version"])):
                self.spark.catalog.recoverPartitions(last["version"])
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {last['query']}")
        return True

    def name(self, table: str) -> str:
        return _ident(self.prefix + table)

    def read(self, table: str) -> DataFrame:
        """The version this store wrote last under ``table``, else the published table."""
        if table in self._written:
            return self._written[table]
        self.exists(table)
        return self.spark.table(self.name(table))

    def exists(self, table: str) -> bool:
        """Whether ``table`` was published, in this session or an earlier one over the same folder."""
        name = self.name(table)
        return table in self._written or self.spark.catalog.tableExists(name) or self._restore(name)

    def write(self, df: DataFrame, table: str, bucket_by: str | None = None, buckets: int = 16,
              partition_by: list[str] | None = None, publish: bool = True, side_columns: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` as a new version of ``table`` and switch the name to it; returns the stored table.

        With ``publish=False`` the switch waits for :meth:`publish`, and the
        returned frame reads the new version directly.  ``side_columns`` are
        stored and returned, but readers of the name don't see them.
        """
        name = self.name(table)
        version = new_version()
        path = f"{self.root}/{name}/v={version}"
        vname = f"{name}__v{version}"
        writer = df.write.format("parquet").option("path", path).mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if bucket_by:
            # The same hash as the buckets': each task holds whole buckets, so a bucket is one file, sorted throughout.
            writer = df.repartition(buckets, bucket_by).write.format("parquet").option("path", path).mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer = writer.bucketBy(buckets, bucket_by).sortBy(bucket_by)
        writer.saveAsTable(vname)
        seen = ", ".join(f"`{c}`" for c in df.columns if c not in side_columns)
        query = f"SELECT {seen} FROM {vname}"
        self._switch(name, vname, path, query, publish)
        self._written[table] = self.spark.sql(query)
        return self.spark.table(vname)

    def replace_partitions(self, df: DataFrame, table: str) -> None:
        """Overwrite the partitions of a published table that ``df`` has rows of, and leave all others alone.

        ``df`` must not read the table itself.
        """
        last = self._last(self.name(table))
        keys = [column.name for column in self.spark.catalog.listColumns(last["version"]) if column.isPartition]
        # Few partitions, each in several files if it is large.
        (df.hint("rebalance", *keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys)
         .parquet(last["path"]))
        self.spark.catalog.recoverPartitions(last["version"])
        self.spark.catalog.refreshTable(last["version"])

    def write_split(self, df: DataFrame, status: str, kept: str, rejected: str,
                    publish: bool = True) -> tuple[DataFrame, DataFrame]:
        """Write ``df`` once, partitioned by ``status``; publish the NULL-status rows as ``kept``
        and the others as ``rejected``.  Both views switch after the single write commits."""
        name = self.name(kept) + "__split"
        version = new_version()
        path = f"{self.root}/{name}/v={version}"
        vname = f"{name}__v{version}"
        (df.write.format("parquet").option("path", path).mode("errorifexists").partitionBy(status)
         .saveAsTable(vname))
        cols = ", ".join(f"`{c}`" for c in df.columns if c != status)
        kept_sql = f"SELECT {cols} FROM {vname} WHERE `{status}` IS NULL"
        rejected_sql = f"SELECT {cols}, `{status}` FROM {vname} WHERE `{status}` IS NOT NULL"
        self._switch(self.name(kept), vname, path, kept_sql, publish)
        self._switch(self.name(rejected), vname, path, rejected_sql, publish)
        self._written[kept] = self.spark.sql(kept_sql)
        self._written[rejected] = self.spark.sql(rejected_sql)
        return self._written[kept], self._written[rejected]


def write_csv(df: DataFrame, path: str) -> None:
    """Comma-separated files with a header line, doubled inner quotes and edge spaces kept, replacing the folder's earlier contents."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
