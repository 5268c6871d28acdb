"""Publishing: the warehouse tables, the SQL views of the models and a partitioned
match table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.sources.lake import ensure_database, new_version, point_table, read_partitions, write_counted, write_partition

# Warehouse target of each gold table.
WAREHOUSE_TARGETS = (
    ("games", "gold_games"),
    ("transfer", "gold_transfer"),
    ("clubs", "gold_clubs"),
    ("players", "gold_players"),
    ("appearances", "gold_appearances"),
)

PUBLISH_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


class ColumnMismatch(ValueError):
    """The new rows lack a column the warehouse table defines."""


def matched(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """`df` with the columns of the existing table `name`, matched by name; unchanged if
    there is no such table. Fails if `df` lacks one."""
    if not spark.catalog.tableExists(name):
        return df
    target = spark.table(name).schema
    missing = [f.name for f in target.fields if f.name not in df.columns]
    if missing:
        raise ColumnMismatch(f"{name}: new rows lack columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str, database: str) -> dict[str, int]:
    """Create missing warehouse tables, or replace all rows of existing ones while keeping
    their definitions; the rows of each.

    First the columns of all tables are checked, then all new rows are written to new version
    folders. Only when that is done are the tables switched to them, each in one catalog
    update. So a mismatch or a failed write in any table leaves all of them as they were, and
    readers see old rows or new rows, never a mix or none.
    """
    ensure_database(spark, root, database)
    checked = {t: matched(spark, df, f"`{database}`.`{t}`") for t, df in tables.items()}
    version = new_version()
    rows = {t: write_counted(df, f"{root}/{database}/{t}/{version}") for t, df in checked.items()}
    for t in tables:
        point_table(spark, f"`{database}`.`{t}`", f"{root}/{database}/{t}/{version}", keep_definition=True)
    return rows


def publish_table(spark: SparkSession, df: DataFrame, root: str, database: str, table: str) -> int:
    """Publish one table; see `publish_tables`."""
    return publish_tables(spark, {table: df}, root, database)[table]


def publish_warehouse(spark: SparkSession, gold: dict[str, DataFrame], root: str, database: str = "warehouse") -> DataFrame:
    """Publish the five gold tables together; report each target's row count."""
    rows = publish_tables(spark, {t: gold[g] for t, g in WAREHOUSE_TARGETS}, root, database)
    return spark.createDataFrame(list(rows.items()), PUBLISH_SCHEMA)


def register_mart_views(spark: SparkSession, models: dict[str, DataFrame]) -> DataFrame:
    """Register each model as a temporary view under its name (replacing an earlier
    registration) and return (view_name, row_count) read back through SQL."""
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    parts = [
        spark.sql(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM `{name}`") for name in models
    ]
    return reduce(DataFrame.unionByName, parts)


def season_partitions(
    spark: SparkSession, gold_games: DataFrame, folder: str, season: int = 2024
) -> DataFrame:
    """Store matches split by season, then overwrite the slice of `season` with its
    rows that have a home score, leaving every other slice as written; read all
    slices back under the gold_games schema."""
    schema = gold_games.schema
    gold_games.write.mode("errorifexists").partitionBy("season").parquet(folder)
    replacement = gold_games.filter((F.col("season") == season) & F.col("home_club_goals").isNotNull())
    write_partition(replacement, folder, "season", season)
    return read_partitions(spark, folder, schema)
