"""Data-quality checks. Each returns the offending values or a per-column profile
as a DataFrame, computed with one aggregate pass per table; keys are counted with a
map-side partial aggregate before any shuffle, so a value repeated in a third of all
rows costs no more than any other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.operators.lookups import sized_lookup
from touchline.schemas import PRIMARY_KEYS
from touchline.sources.workspace import saved


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL and non-NULL counts of every column of every table (one pass per table)."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)],
        )
        stacked = counts.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(name).alias("table_name"),
                            F.lit(c).alias("column_name"),
                            (F.col("_rows") - F.col(f"_nn{i}")).alias("null_count"),
                            F.col(f"_nn{i}").alias("non_null_count"),
                        )
                        for i, c in enumerate(df.columns)
                    ]
                )
            )
        )
        parts.append(stacked)
    return _union(parts)


def table_summary(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, column positions, names and Spark SQL types of each table.

    Column metadata comes from the schemas (a few rows per table); row counts are one
    aggregate per table, joined to the metadata by table name.
    """
    meta_schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("column_position", T.LongType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("data_type", T.StringType()),
        ]
    )
    meta = spark.createDataFrame(
        [
            (name, i + 1, f.name, f.dataType.simpleString())
            for name, df in tables.items()
            for i, f in enumerate(df.schema.fields)
        ],
        meta_schema,
    )
    counts = _union(
        [df.agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(n)) for n, df in tables.items()]
    )
    return meta.join(counts, "table_name", "inner").select(
        "table_name", "column_position", "column_name", "data_type", "row_count"
    )


def check_unique(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values occurring more than once, and NULL keys whatever their number."""
    return (
        df.groupBy(F.col(key).alias("_k"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter((F.col("occurrences") > 1) | F.col("_k").isNull())
        .select(F.lit(table_name).alias("table_name"), F.col("_k").cast("string").alias("key_value"), "occurrences")
    )


def check_unique_keys(tables: dict[str, DataFrame], silver_appearances: DataFrame | None = None) -> DataFrame:
    """NULL or repeated declared primary keys of the keyed tables, and appearance ids
    repeated by the line-up join when `silver_appearances` is given."""
    parts = [check_unique(tables[t], k, t) for t, k in PRIMARY_KEYS.items() if t in tables]
    if silver_appearances is not None:
        parts.append(check_unique(silver_appearances, "appearance_id", "silver_appearances"))
    return _union(parts)


# The live foreign keys: (child table, column, parent table, column).
REFERENCES = (
    ("appearances", "game_id", "games", "game_id"),
    ("appearances", "player_id", "players", "player_id"),
    ("appearances", "competition_id", "competitions", "competition_id"),
    ("games", "competition_id", "competitions", "competition_id"),
    ("games", "home_club_id", "clubs", "club_id"),
    ("games", "away_club_id", "clubs", "club_id"),
)


def check_reference(child: DataFrame, column: str, parent: DataFrame, parent_column: str, name: str) -> DataFrame:
    """Non-NULL child values without a parent, with the number of child rows carrying
    each. The child is reduced to distinct values with counts before the anti join."""
    values = child.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v")).agg(
        F.count(F.lit(1)).alias("child_rows")
    )
    keys = parent.select(F.col(parent_column).alias("_v"))
    return values.join(keys, "_v", "left_anti").select(
        F.lit(name).alias("check_name"), F.col("_v").cast("string").alias("missing_value"), "child_rows"
    )


def check_references(tables: dict[str, DataFrame], references=REFERENCES) -> DataFrame:
    """All foreign-key checks; check names read `child.column->parent.column`."""
    return _union(
        [
            check_reference(tables[c], cc, tables[p], pc, f"{c}.{cc}->{p}.{pc}")
            for c, cc, p, pc in references
        ]
    )


# Declared enumerations: (table, column, allowed values).
DOMAINS = (
    ("club_games", "hosting", ("Home", "Away")),
    ("competitions", "is_major_national_league", ("true", "false")),
)


def check_domain(df: DataFrame, column: str, values, name: str) -> DataFrame:
    """Values outside an enumeration (exact text; NULL allowed), with their row counts."""
    c = F.col(column)
    return (
        df.filter(c.isNotNull() & ~c.isin(list(values)))
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("check_name"), "value", "rows")
    )


def check_domains(tables: dict[str, DataFrame], domains=DOMAINS) -> DataFrame:
    return _union([check_domain(tables[t], c, v, f"{t}.{c}") for t, c, v in domains])


def mark_broken_rules(tables: dict[str, DataFrame], table: str, references=REFERENCES, domains=DOMAINS) -> DataFrame:
    """All rows of `table` with `broken_rules`, the names of the declared rules each breaks.

    Names start with the kind of rule: `key`, `reference` or `domain`. All rows that share a
    repeated key break it. Keys and references first find the offending values, a small set
    in sound data, so the table itself meets only these and not its parents. These sets are
    stored and counted at once: the table is not shuffled for one that can be broadcast.
    """
    df = tables[table]
    rules = []
    if table in PRIMARY_KEYS:
        key = PRIMARY_KEYS[table]
        repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter((F.col("_n") > 1) & F.col(key).isNotNull())
        rules.append((f"key {table}.{key}", key, repeated.select(key), F.col(key).isNull()))
    own = [r for r in references if r[0] == table]
    if own:
        # The distinct values of all referring columns from one scan. Each row holds a value of one column, the others are NULL.
        columns = list(dict.fromkeys(column for _, column, _, _ in own))
        present = saved(df.groupingSets([[c] for c in columns], *columns).agg(F.count(F.lit(1)).alias("_n")).drop("_n"), "references")
    for _, column, parent, parent_column in own:
        known = tables[parent].select(F.col(parent_column).alias(column))
        orphans = present.select(column).filter(F.col(column).isNotNull()).join(known, column, "left_anti")
        rules.append((f"reference {table}.{column}->{parent}.{parent_column}", column, orphans, F.lit(False)))
    found = df
    broken = []
    for i, (name, column, values, also) in enumerate(rules):
        values = sized_lookup(saved(values, "broken_values"), materialize=False)
        found = found.join(values.select(F.col(column).alias(f"_value{i}")), F.col(column) == F.col(f"_value{i}"), "left")
        broken.append(F.when(F.col(f"_value{i}").isNotNull() | also, F.lit(name)))
    for owner, column, values in domains:
        if owner == table:
            broken.append(F.when(F.col(column).isNotNull() & ~F.col(column).isin(list(values)), F.lit(f"domain {table}.{column}")))
    marks = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    return found.select(*df.columns, marks.alias("broken_rules"))


def club_games_reconciliation(club_games: DataFrame, games: DataFrame) -> DataFrame:
    """Distinct per-club match rows that have no side in the match table
    (`no_match`) or whose opponent, goals or hosting differ from it (`mismatch`).
    Sides compare NULL-safe; repeated match rows count once."""
    cols = ["game_id", "club_id", "opponent_id", "own_goals", "opponent_goals", "hosting"]

    def side(own: str, other: str, hosting: str):
        return F.struct(
            F.col("game_id").alias("game_id"),
            F.col(f"{own}_club_id").alias("club_id"),
            F.col(f"{other}_club_id").alias("opponent_id"),
            F.col(f"{own}_club_goals").alias("own_goals"),
            F.col(f"{other}_club_goals").alias("opponent_goals"),
            F.lit(hosting).alias("hosting"),
        )

    sides = games.select(F.inline(F.array(side("home", "away", "Home"), side("away", "home", "Away")))).distinct()
    rows = club_games.select(*cols).distinct()
    cond = [rows[c].eqNullSafe(sides[c]) for c in cols]
    unmatched = rows.join(sides, cond, "left_anti")
    slots = sides.select("game_id", "club_id").distinct()
    has_side = unmatched.join(slots, ["game_id", "club_id"], "left_semi")
    no_side = unmatched.join(slots, ["game_id", "club_id"], "left_anti")
    return (
        has_side.select("game_id", "club_id", "hosting", F.lit("mismatch").alias("issue"))
        .unionByName(no_side.select("game_id", "club_id", "hosting", F.lit("no_match").alias("issue")))
        .distinct()
    )


def repeated_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Total, distinct and repeated rows and groups of rows equal in every column."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.sum("_n").cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("_n") > 1).alias("repeated_groups"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("total_rows", F.lit(0).cast("bigint")).alias("total_rows"),
        "distinct_rows",
        (F.coalesce("total_rows", F.lit(0).cast("bigint")) - F.col("distinct_rows")).alias("repeated_rows"),
        "repeated_groups",
    )


def repeated_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([repeated_rows(df, name) for name, df in tables.items()])


# The declared not-null data tests of the five models.
NOT_NULL_RULES = {
    "players_model": ("player_id",),
    "mart_player_transfer_analysis": ("player_id",),
    "goal_formation": ("season", "name", "total_goals", "avg_attendance"),
    "club_win_analysis": ("club_id", "club_name", "season", "wins", "total_games", "win_rate"),
    "leaderboard": (
        "season", "competition_name", "club_id", "club_name", "games_played", "wins", "draws",
        "losses", "goals_for", "goals_against", "goal_difference", "points",
    ),
}


def check_not_null(models: dict[str, DataFrame], rules=NOT_NULL_RULES) -> DataFrame:
    """Violations of each not-null rule (one aggregate pass per model)."""
    parts = []
    for model, columns in rules.items():
        counts = models[model].agg(*[F.count_if(F.col(c).isNull()).alias(f"_v{i}") for i, c in enumerate(columns)])
        parts.append(
            counts.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(model).alias("model"),
                                F.lit(c).alias("column_name"),
                                F.col(f"_v{i}").alias("violations"),
                                (F.col(f"_v{i}") == 0).alias("passed"),
                            )
                            for i, c in enumerate(columns)
                        ]
                    )
                )
            )
        )
    return _union(parts)
