"""The club-name cache file: one JSON object from club id (as text) to club name."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CACHE_SCHEMA = "club_id bigint, club_name string"


def import_name_cache(spark: SparkSession, path: str) -> DataFrame:
    """Turn the cache file into (club_id, club_name) rows, names unchanged.

    A missing file, an empty file or text that is not a JSON object gives no rows.
    The file is one JSON document, so it is parsed whole by one task; it holds one
    entry per club that ever lacked a name. Updated caches are stored as Parquet
    tables by `merge_name_cache`, which scale like any other table.
    """
    try:
        text = spark.read.text(path, wholetext=True)
    except AnalysisException:
        return spark.createDataFrame([], CACHE_SCHEMA)
    entries = text.select(F.explode(F.from_json("value", "map<string,string>")).alias("k", "v"))
    return entries.select(F.col("k").try_cast("bigint").alias("club_id"), F.col("v").alias("club_name"))
