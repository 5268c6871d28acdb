"""Read the raw source tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import SOURCE_SCHEMAS


def source_path(root: str, table: str) -> str:
    """Location of one source table below a source folder: `<root>/<table>.parquet`."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one source table with its declared schema.

    The explicit schema skips inference, so the scan only touches the footers of the
    files it needs, and later projections prune columns down to the Parquet reader.
    """
    return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(source_path(root, table))


def read_sources(spark: SparkSession, root: str, tables) -> dict[str, DataFrame]:
    """Read several source tables into a name -> DataFrame mapping."""
    return {t: read_source(spark, root, t) for t in tables}
