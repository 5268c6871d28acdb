"""Where jobs that write tables put them.

On a cluster, tables written by a job go below the shared folder the cluster names in
`spark.checkpoint.dir`. Each run takes a fresh sub-folder, so a run never replaces or
removes what another run wrote. Only a local session without that setting gets a
private folder of its own, which becomes the session's checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set one only for local sessions lacking it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="touchline-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/touchline/{purpose}/{uuid.uuid4().hex}"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a step of a longer job below the checkpoint root and read it back: lineage
    ends there, and Spark knows the size of what it joins next."""
    folder = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
