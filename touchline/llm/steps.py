"""Intermediate tables of jobs that take several steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.sources.workspace import new_run_folder


def stored(df: DataFrame) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    Later steps then start from the files: a lost executor repeats none of the earlier work, the plan
    stays short however many rounds a job takes, and Spark knows the table's size.
    """
    folder = new_run_folder(df.sparkSession, "steps")
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
