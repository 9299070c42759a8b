"""Reading the source tables with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.schemas import SOURCE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema.

    The schema is given, never inferred, so a column that arrives with a
    different type fails the read instead of silently changing results.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = SOURCE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def source_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three source tables of a daily load: customers, orders and items."""
    return {
        "customer": read_table(spark, data_dir, "shop_customer"),
        "salesorder": read_table(spark, data_dir, "salesorder"),
        "salesorderitem": read_table(spark, data_dir, "salesorderitem"),
    }
