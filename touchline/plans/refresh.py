"""The lakehouse refresh: sources to bronze, silver, gold and the five models.

Each layer is written as versioned catalog tables (see `touchline.sources.lake`) and
the next layer reads what was written, so every stage starts from stored Parquet:
lineage stays short, a lost executor only repeats the current stage, and a stopped
run leaves every table at its previous version. Running the refresh again produces
the same tables and rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.operators import marts, names, quality, refine
from touchline.operators.lookups import sized_lookup
from touchline.plans.layers import GOLD_TABLES, MODELS, SILVER_TABLES
from touchline.schemas import BRONZE_TABLES, PRIMARY_KEYS
from touchline.sources.lake import Lake
from touchline.sources.tables import read_source, read_sources
from touchline.sources.workspace import saved

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("column_count", T.LongType()),
        T.StructField("columns", T.StringType()),
    ]
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


class KeyViolation(RuntimeError):
    """A declared primary key of a source table is NULL or repeated."""


def snapshot_bronze(spark: SparkSession, source_root: str, lake: Lake, tables=BRONZE_TABLES) -> DataFrame:
    """Write each source table unchanged as a new bronze version; report each table's
    rows written, column count and column names."""
    rows = []
    for t in tables:
        df = read_source(spark, source_root, t)
        written = lake.write(df, "bronze", t)
        rows.append((t, written, len(df.columns), ",".join(df.columns)))
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def assert_keys(tables: dict[str, DataFrame]) -> None:
    """Stop with KeyViolation when a keyed source has a NULL or repeated key.

    Hashes are counted first, as they are smaller to shuffle than keys that are texts. The keys
    themselves are counted only if a hash is NULL or repeated, which also settles two keys of one hash.
    """
    hashed = {t: tables[t].select(F.when(F.col(k).isNotNull(), F.xxhash64(k)).alias(k)) for t, k in PRIMARY_KEYS.items()}
    if quality.check_unique_keys(hashed).count() == 0:
        return
    bad = quality.check_unique_keys({t: tables[t] for t in PRIMARY_KEYS}).limit(10).collect()
    if bad:
        sample = ", ".join(f"{r.table_name}={r.key_value!r} x{r.occurrences}" for r in bad)
        raise KeyViolation(f"primary key violations, nothing written: {sample}")


#: The tables of a delivery: those that become bronze tables, and the fetched club pages.
DELIVERED = (*BRONZE_TABLES, "club_pages")


def saved_name_cache(spark: SparkSession) -> DataFrame | None:
    """The club-name cache that the last refresh saved, if there was one."""
    return spark.table("`cache`.`name_cache`") if spark.catalog.tableExists("`cache`.`name_cache`") else None


def refresh_lakehouse(spark: SparkSession, source_root: str, lake: Lake) -> DataFrame:
    """Run the whole refresh over a folder of source tables, with the name cache in it, and
    report (layer, table_name, row_count) per table."""
    delivery = read_sources(spark, source_root, DELIVERED)
    return refresh_delivery(spark, delivery, lake, read_source(spark, source_root, "name_cache"))


def refresh_deliveries(spark: SparkSession, deliveries: Iterable[dict[str, DataFrame]], root: str, cache: DataFrame) -> DataFrame:
    """Refresh the lake below `root` by one delivery after the other; the reports of all runs,
    numbered from 1. The first run starts from `cache`, each later one from what the run before saved."""
    reports = []
    for run, delivery in enumerate(deliveries, 1):
        report = refresh_delivery(spark, delivery, Lake(spark, root), cache if run == 1 else None)
        reports.append(report.select(F.lit(run).cast("bigint").alias("run"), "*"))
    return reduce(DataFrame.unionByName, reports)


def refresh_delivery(spark: SparkSession, delivery: dict[str, DataFrame], lake: Lake, cache: DataFrame | None = None) -> DataFrame:
    """Run the whole refresh over the tables of one delivery and report (layer, table_name,
    row_count) per table.

    Known club names come from `cache`, by default from the cache that the last refresh
    saved. Names found in this run are added to it and saved as a new version, so a club keeps
    its name when its page is no longer delivered.
    """
    if cache is None:
        cache = saved_name_cache(spark)
    if cache is None:
        raise ValueError("no refresh has saved a name cache yet; pass one")
    assert_keys(delivery)
    report = []

    for t in BRONZE_TABLES:
        report.append(("bronze", t, lake.write(delivery[t], "bronze", t)))

    def bronze(t: str) -> DataFrame:
        return lake.read("bronze", t)

    pages = delivery["club_pages"]
    # Stored, as both the silver names and the next name cache take them.
    fetched = saved(names.new_names_for_cache(bronze("games"), cache, pages), "club_names")
    silver = {
        "silver_cups": refine.silver_cups(bronze("competitions")),
        "silver_players": refine.silver_players(bronze("players")),
        "silver_clubs": refine.silver_clubs(bronze("clubs")),
        "silver_games": refine.silver_games(bronze("games")),
        "silver_transfers": refine.silver_transfers(bronze("transfers"), bronze("players")),
        "silver_appearances": refine.silver_appearances(bronze("appearances"), bronze("game_lineups")),
        "silver_club_names": names.silver_club_names(bronze("games"), cache, pages, fetched=fetched),
    }
    for t in SILVER_TABLES:
        report.append(("silver", t, lake.write(silver[t], "silver", t)))

    lake.write(names.merge_name_cache(cache, fetched), "cache", "name_cache")

    def s(t: str) -> DataFrame:
        return lake.read("silver", t)

    gold = {
        "gold_games": refine.gold_games(
            s("silver_games"), sized_lookup(s("silver_club_names"), materialize=False), s("silver_cups")
        ),
        "gold_clubs": refine.gold_clubs(s("silver_clubs"), s("silver_cups")),
        "gold_transfer": refine.gold_transfer(s("silver_transfers")),
        "gold_players": refine.gold_players(s("silver_players")),
        "gold_appearances": refine.gold_appearances(s("silver_appearances")),
    }
    for t in GOLD_TABLES:
        report.append(("gold", t, lake.write(gold[t], "gold", t)))

    def g(t: str) -> DataFrame:
        return lake.read("gold", t)

    built = {
        "leaderboard": marts.leaderboard(g("gold_games")),
        "club_win_analysis": marts.club_win_analysis(g("gold_games")),
        "goal_formation": marts.goal_formation(g("gold_games")),
        "players_model": marts.players_model(g("gold_transfer"), g("gold_players")),
    }
    for t in MODELS[:4]:
        report.append(("model", t, lake.write(built[t], "model", t)))
    mart = marts.mart_player_transfer_analysis(lake.read("model", "players_model"))
    report.append(("model", MODELS[4], lake.write(mart, "model", MODELS[4])))
    return spark.createDataFrame(report, REPORT_SCHEMA)
