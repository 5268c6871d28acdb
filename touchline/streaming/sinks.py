"""An upsert target for streaming aggregates, kept as a log of changed rows.

In update mode a streaming aggregate emits, per micro-batch, the full new value of
every key that changed. `UpdateLog` stores each batch's rows as one slice of a table
partitioned by batch id, written with dynamic partition overwrite: a batch replayed
after a failure replaces its own slice and nothing else, so the log is exactly-once
together with the query's checkpoint. The current table is the newest row of each
key; writes cost the size of the changes, not of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class UpdateLog:
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch handler: store the batch's changed rows as slice `batch_id`."""
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path)
        )

    def current(self, spark: SparkSession, keys: list[str], schema) -> DataFrame:
        """The newest row of each key, under the aggregate's schema. The pick is an
        aggregate with a map-side partial step, so a key updated in every batch costs
        one row per task before the shuffle."""
        columns = [f.name for f in schema.fields if f.name not in keys]
        with_batch = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        log = spark.read.schema(with_batch).parquet(self.path)
        latest = log.groupBy(*keys).agg(
            F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("batch_id")).alias("_row")
        )
        return latest.select(*keys, *[F.col("_row")[c].alias(c) for c in columns]).select(
            *[f.name for f in schema.fields if f.name != "batch_id"]
        )


def run_until_caught_up(df: DataFrame, log: UpdateLog, checkpoint: str, output_mode: str = "update") -> None:
    """Process everything available now through `log`, then stop. Progress is saved
    in `checkpoint`; starting again from it skips what was already processed."""
    query = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(log.write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def table_stream(spark: SparkSession, folder: str, file_glob: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files in `folder` whose names match `file_glob` (one table's
    file, such as `games.parquet`, or `*.parquet` for a folder of one table's files),
    at most `files_per_batch` new files per micro-batch."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
