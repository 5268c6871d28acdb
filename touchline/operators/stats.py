"""Player and match statistics beyond the models: valuation histories, scorers,
discipline, and sketch-based distinct counts and quantiles.

Sketches are mergeable aggregates (HLL for distinct players, a quantile summary for
attendance and values): each task builds partial sketches, so memory per group stays
fixed however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def player_value_history(valuations: DataFrame) -> DataFrame:
    """Each player's distinct valuations in date order (then value, club, league; NULLs
    last) with order number, previous value, change and running peak."""
    v = valuations.select(
        "player_id", "date", "market_value_in_eur", "current_club_id", "player_club_domestic_competition_id"
    ).distinct()
    w = Window.partitionBy("player_id").orderBy(
        *[F.asc_nulls_last(c) for c in ("date", "market_value_in_eur", "current_club_id", "player_club_domestic_competition_id")]
    )
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("market_value_in_eur").over(w)
    return v.select(
        "player_id",
        F.row_number().over(w).cast("bigint").alias("valuation_order"),
        "date",
        "market_value_in_eur",
        "current_club_id",
        prev.alias("previous_value"),
        (F.col("market_value_in_eur") - prev).alias("value_change"),
        F.max("market_value_in_eur").over(running).alias("peak_value_to_date"),
    )


def game_seasons(games: DataFrame) -> DataFrame:
    """The season of each match id; repeated match rows count once.

    Shuffled on game_id and de-duplicated inside that partitioning, so a join on
    game_id needs no second shuffle of these rows.
    """
    return games.select("game_id", "season").repartition("game_id").distinct()


def top_scorers(appearances: DataFrame, games: DataFrame, players: DataFrame, k: int = 10) -> DataFrame:
    """The k top scorers per competition and season: goals, then assists (descending),
    then player id. Players without a goal are not ranked."""
    a = appearances.select("game_id", "competition_id", "player_id", "goals", "assists")
    per_player = (
        a.join(game_seasons(games), "game_id", "inner")
        .groupBy("competition_id", "season", "player_id")
        .agg(
            F.sum(F.coalesce("goals", F.lit(0))).cast("bigint").alias("goals"),
            F.sum(F.coalesce("assists", F.lit(0))).cast("bigint").alias("assists"),
            F.count(F.lit(1)).alias("appearances"),
        )
        .filter(F.col("goals") > 0)
    )
    w = Window.partitionBy("competition_id", "season").orderBy(
        F.desc("goals"), F.desc("assists"), F.asc_nulls_last("player_id")
    )
    ranked = per_player.withColumn("rank", F.row_number().over(w).cast("bigint")).filter(F.col("rank") <= k)
    names = players.select("player_id", F.col("name").alias("player_name"))
    return ranked.join(names, "player_id", "left").select(
        "competition_id", "season", "rank", "player_id", "player_name", "goals", "assists", "appearances"
    )


def player_season_output(appearances: DataFrame, games: DataFrame, players: DataFrame) -> DataFrame:
    """Per player, season and competition: appearances, minutes, goals, assists, cards
    and goals per 90 minutes (NULL without minutes played), with the player's name.

    Appearances are summed per player, season and competition after the season is
    attached by match id, so the name join carries one row per player season, not one
    per appearance.
    """
    a = appearances.select(
        "game_id", "player_id", "competition_id", "minutes_played", "goals", "assists", "yellow_cards", "red_cards"
    )

    def total(c: str) -> Column:
        return F.sum(F.coalesce(c, F.lit(0))).cast("bigint").alias(c)

    per_season = (
        a.join(game_seasons(games), "game_id", "inner")
        .groupBy("player_id", "season", "competition_id")
        .agg(
            F.count(F.lit(1)).alias("appearances"),
            *[total(c) for c in ("minutes_played", "goals", "assists", "yellow_cards", "red_cards")],
        )
    )
    names = players.select("player_id", F.col("name").alias("player_name"))
    return per_season.join(names, "player_id", "left").select(
        "player_id",
        "player_name",
        "season",
        "competition_id",
        "appearances",
        "minutes_played",
        "goals",
        "assists",
        "yellow_cards",
        "red_cards",
        F.when(
            F.col("minutes_played") > 0,
            F.col("goals").cast("double") * F.lit(90.0) / F.col("minutes_played").cast("double"),
        ).alias("goals_per_90"),
    )


def discipline_summary(appearances: DataFrame, games: DataFrame) -> DataFrame:
    """Yellow and red cards per club and season, matches played and cards per match."""
    a = appearances.select("game_id", "player_club_id", "yellow_cards", "red_cards")
    g = a.join(game_seasons(games), "game_id", "inner")
    out = g.groupBy(F.col("player_club_id").alias("club_id"), "season").agg(
        F.sum(F.coalesce("yellow_cards", F.lit(0))).cast("bigint").alias("yellow_cards"),
        F.sum(F.coalesce("red_cards", F.lit(0))).cast("bigint").alias("red_cards"),
        F.count_distinct("game_id").alias("matches"),
    )
    return out.withColumn(
        "cards_per_match",
        (F.col("yellow_cards") + F.col("red_cards")).cast("double") / F.col("matches").cast("double"),
    )


def approx_distinct_players(appearances: DataFrame, games: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct players per competition and season from an HLL sketch.

    With 2^14 buckets the relative standard error is about 0.8%; below a few thousand
    players the sketch still keeps individual hashes, so small groups count exactly.
    """
    a = appearances.select("game_id", "competition_id", "player_id").join(game_seasons(games), "game_id", "inner")
    return a.groupBy("competition_id", "season").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("player_id", lg_config_k)).alias("players")
    )


def attendance_quantiles(games: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of attendance per competition and season
    over distinct match rows with a known attendance (rank error at most n/accuracy)."""
    g = games.distinct().filter(F.col("attendance").isNotNull())
    q = F.percentile_approx("attendance", [0.5, 0.9], accuracy)
    return g.groupBy("competition_id", "season").agg(F.count(F.lit(1)).alias("matches"), q.alias("_q")).select(
        "competition_id",
        "season",
        "matches",
        F.col("_q")[0].alias("median_attendance"),
        F.col("_q")[1].alias("p90_attendance"),
    )


def market_value_percentiles(players: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of current market values per position (NULL is a group)."""
    p = players.filter(F.col("market_value_in_eur").isNotNull())
    q = F.percentile_approx("market_value_in_eur", [0.25, 0.5, 0.75], accuracy)
    return p.groupBy("position").agg(F.count(F.lit(1)).alias("players"), q.alias("_q")).select(
        "position",
        "players",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )
