"""Lake layers as versioned catalog tables.

Every write goes to a fresh version folder `<root>/<layer>/<table>/<version>` and the
catalog table `<layer>.<table>` is then pointed at it. Replacing a table therefore
never deletes or rewrites files a reader may be scanning: readers see the old rows or
the new rows, and a job stopped part-way leaves the previous version in place. Old
versions stay on disk until a retention job removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def new_version() -> str:
    """A sortable, unique version name."""
    return time.strftime("v%Y%m%d%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def ensure_database(spark: SparkSession, root: str, database: str) -> None:
    """Create a catalog database whose own folder lives below the lake root."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}/_catalog/{database}'")


def write_counted(df: DataFrame, path: str, partition_by: str | None = None) -> int:
    """Write `df` as Parquet to a new folder and return the rows written, counted by an
    observation during the write rather than by a second pass."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def point_table(spark: SparkSession, table: str, path: str, keep_definition: bool = False) -> None:
    """Make catalog table `table` read the Parquet folder `path`.

    A new table is created from the folder. An existing one is switched to the new
    folder by one catalog update, keeping its column definition when
    `keep_definition` is set; otherwise it is re-created from the folder's schema.
    """
    if spark.catalog.tableExists(table):
        if keep_definition:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {table}")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")


class Lake:
    """Bronze, silver, gold and model tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str, version: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = version or new_version()

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}/{self.version}"

    def write(self, df: DataFrame, layer: str, name: str) -> int:
        """Write a new version of `layer.name`, publish it, return its row count."""
        ensure_database(self.spark, self.root, layer)
        path = self.path(layer, name)
        rows = write_counted(df, path)
        point_table(self.spark, f"`{layer}`.`{name}`", path)
        return rows

    def read(self, layer: str, name: str) -> DataFrame:
        """The current version of `layer.name`."""
        return self.spark.table(f"`{layer}`.`{name}`")


def write_layer(df: DataFrame, root: str, layer: str, name: str) -> str:
    """Write `df` as a new version folder of a lake table; returns the folder."""
    path = f"{root.rstrip('/')}/{layer}/{name}/{new_version()}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_layer(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a lake table folder, optionally under a fixed schema."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_partition(df: DataFrame, path: str, key: str, value) -> None:
    """Replace the slice `key = value` of a partitioned table by `df`, also when that is
    empty, and leave every other slice as it was."""
    df.drop(key).write.mode("overwrite").parquet(f"{path}/{key}={value}")


def read_partitions(spark: SparkSession, path: str, schema, key: str | None = None, value=None) -> DataFrame:
    """Read all slices, or one slice, of a partitioned table under one fixed schema;
    the key filter prunes the other slices' folders from the scan."""
    df = spark.read.schema(schema).parquet(path)
    if key is not None and value is not None:
        df = df.filter(F.col(key) == F.lit(value))
    return df.select(*schema.fieldNames())
