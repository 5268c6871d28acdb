"""Dashboard reports over the models.

Every report takes an optional selector (a competition, club or player name). With
`None` it answers for every competition, club or player in one distributed job, so
the dashboard can read one precomputed table instead of filtering a whole model per
request. Rankings use `row_number() <= k`, which Spark plans as a per-partition
group limit before the shuffle, so a club with a huge squad still ships at most k
rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.expressions import formation_family, money_label, percent_label
from touchline.schemas import EXCLUDED_REPORT_SEASON


def _select(df: DataFrame, column: str, value) -> DataFrame:
    return df if value is None else df.filter(F.col(column) == F.lit(value))


def _without_season(df: DataFrame, season: int = EXCLUDED_REPORT_SEASON) -> DataFrame:
    return df.filter(F.col("season") != F.lit(season))


def competition_summary(goal_formation: DataFrame, competition: str | None = None) -> DataFrame:
    """Per competition (season 2012 left out): seasons, mean goals per season and the
    plain mean of the seasons' mean attendance."""
    g = _select(_without_season(goal_formation), "name", competition).filter(F.col("name").isNotNull())
    return g.groupBy("name").agg(
        F.count(F.lit(1)).alias("seasons"),
        F.avg("total_goals").cast("double").alias("avg_goals_per_season"),
        F.avg("avg_attendance").cast("double").alias("avg_attendance"),
    )


def manager_impact(club_wins: DataFrame, club: str | None = None) -> DataFrame:
    """Per club name and manager: mean season win rate as a fraction, summed wins and
    games, seasons managed. A manager is credited with the whole record of every
    season in which the manager appears; clubs are identified by name."""
    c = _select(club_wins, "club_name", club).filter(
        F.col("club_name").isNotNull() & F.col("manager_name").isNotNull()
    )
    return c.groupBy("club_name", "manager_name").agg(
        (F.avg("win_rate") / F.lit(100.0)).alias("avg_win_rate"),
        F.sum("wins").cast("bigint").alias("wins"),
        F.sum("total_games").cast("bigint").alias("total_games"),
        F.count(F.lit(1)).alias("seasons_managed"),
    )


def current_squad(transfer_mart: DataFrame, club: str | None = None) -> DataFrame:
    """One row per club name and player name: the mart row with the highest current
    market value (NULLs last, ties to the smaller player id). Namesakes merge, and a
    player who never moved is absent."""
    m = _select(transfer_mart, "current_club_name", club).filter(F.col("current_club_name").isNotNull())
    w = Window.partitionBy("current_club_name", "player_name").orderBy(
        F.desc_nulls_last("current_market_value_in_eur"), F.asc_nulls_last("player_id")
    )
    return (
        m.select(
            "current_club_name", "player_name", "player_id", "position", "date_of_birth",
            "current_market_value_in_eur",
        )
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def squad_composition(squad: DataFrame, club: str | None = None) -> DataFrame:
    """Players per position in each club's current squad and each position's share."""
    s = _select(squad, "current_club_name", club).filter(F.col("position").isNotNull())
    counts = s.groupBy("current_club_name", "position").agg(F.count(F.lit(1)).alias("players"))
    total = F.sum("players").over(Window.partitionBy("current_club_name"))
    return counts.withColumn("share", F.col("players").cast("double") / total.cast("double"))


def top_valued_players(squad: DataFrame, club: str | None = None, k: int = 10) -> DataFrame:
    """The k most valuable players of each club's current squad (NULL values last,
    ties by player name)."""
    s = _select(squad, "current_club_name", club)
    w = Window.partitionBy("current_club_name").orderBy(
        F.desc_nulls_last("current_market_value_in_eur"), F.asc_nulls_last("player_name")
    )
    return (
        s.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .filter(F.col("rank") <= k)
        .select("current_club_name", "rank", "player_name", "position", "current_market_value_in_eur")
    )


def club_latest_season(club_wins: DataFrame, club: str | None = None) -> DataFrame:
    """Each club's newest season: season, win rate (percent) and manager; ties go to
    the smaller manager name (NULLs last), then the smaller club id."""
    c = _select(club_wins, "club_name", club)
    w = Window.partitionBy("club_name").orderBy(
        F.desc("season"), F.asc_nulls_last("manager_name"), F.asc_nulls_last("club_id")
    )
    return (
        c.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("club_name", "season", "win_rate", "manager_name")
    )


def club_performance(club_wins: DataFrame, club: str | None = None) -> DataFrame:
    """Win rate and games per season, one row per manager, oldest season first."""
    c = _select(club_wins, "club_name", club)
    return c.select("club_id", "club_name", "season", "manager_name", "win_rate", "total_games").orderBy(
        "season", "club_name", "club_id", F.asc_nulls_last("manager_name")
    )


STANDINGS_TABLE_COLUMNS = (
    "competition_name", "season", "position", "club_name", "games_played", "wins", "draws",
    "losses", "goals_for", "goals_against", "goal_difference", "points",
)


def standings_table(leaderboard: DataFrame, competition: str | None = None, season: int | None = None) -> DataFrame:
    """A competition season's standings as shown, stages ignored, by position (NULLs last)."""
    lb = _select(_select(leaderboard, "competition_name", competition), "season", season)
    return lb.select(*STANDINGS_TABLE_COLUMNS).orderBy(
        F.asc_nulls_last("position"), "competition_name", "season", F.desc("points"), "club_name"
    )


def top_teams(
    leaderboard: DataFrame, competition: str | None = None, season: int | None = None, k: int = 5
) -> DataFrame:
    """The k standings rows with most points per competition and season, stages
    ignored; a club can appear once per stage."""
    lb = _select(_select(leaderboard, "competition_name", competition), "season", season)
    w = Window.partitionBy("competition_name", "season").orderBy(
        F.desc("points"), F.desc("goal_difference"), F.desc("goals_for"),
        F.asc_nulls_last("stage"), F.asc_nulls_last("club_id"), F.asc_nulls_last("club_name"),
    )
    return (
        lb.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .filter(F.col("rank") <= k)
        .select("competition_name", "season", "rank", "stage", "club_id", "club_name", "points",
                "goal_difference", "goals_for")
    )


def competition_season_stats(goal_formation: DataFrame, competition: str | None = None) -> DataFrame:
    """Per competition and season (2012 left out): goals, attendance, best formation
    and its win rate as a fraction; oldest season first."""
    g = _select(_without_season(goal_formation), "name", competition)
    return g.select(
        "name", "season", "total_goals", "avg_attendance", "best_formation",
        (F.col("best_formation_win_rate") / F.lit(100.0)).alias("best_formation_win_fraction"),
    ).orderBy("season", F.asc_nulls_last("name"))


def formation_timeline(goal_formation: DataFrame, competition: str | None = None) -> DataFrame:
    """Per competition and season (2012 left out): best formation, its family, its win
    fraction and total goals; oldest season first."""
    g = _select(_without_season(goal_formation), "name", competition)
    return g.select(
        "name",
        "season",
        "best_formation",
        formation_family("best_formation").alias("formation_family"),
        (F.col("best_formation_win_rate") / F.lit(100.0)).alias("win_fraction"),
        "total_goals",
    ).orderBy("season", F.asc_nulls_last("name"))


def formation_family_counts(goal_formation: DataFrame, competition: str | None = None) -> DataFrame:
    """Per competition: the number of seasons each formation family was best, most
    frequent first."""
    t = formation_timeline(goal_formation, competition).filter(F.col("formation_family").isNotNull())
    return (
        t.groupBy("name", "formation_family")
        .agg(F.count(F.lit(1)).alias("seasons"))
        .orderBy(F.desc("seasons"), F.asc_nulls_last("name"), "formation_family")
    )


PLAYER_CARD_COLUMNS = (
    "player_name", "player_id", "date_of_birth", "position", "hometown", "foot", "height_in_cm",
    "current_club_name", "current_market_value_in_eur", "highest_market_value_in_eur", "image_url",
    "total_transfers", "value_change", "value_change_percentage", "first_transfer_season",
    "last_transfer_season",
)


def player_card(transfer_mart: DataFrame, player: str | None = None) -> DataFrame:
    """One profile card per player name, from the row with the largest season text
    (ties: larger transfer order, smaller player id, then the smaller metrics)."""
    m = _select(transfer_mart, "player_name", player)
    w = Window.partitionBy("player_name").orderBy(
        F.desc_nulls_last("transfer_season"),
        F.desc_nulls_last("transfer_order"),
        *[
            F.asc_nulls_last(c)
            for c in ("player_id", "total_transfers", "min_transfer_value", "max_transfer_value",
                      "avg_transfer_value", "first_transfer_season", "last_transfer_season")
        ],
    )
    return m.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).select(*PLAYER_CARD_COLUMNS)


def player_profile_labels(card: DataFrame) -> DataFrame:
    """Display labels of each player card."""
    return card.select(
        "player_name",
        F.when(F.col("height_in_cm").isNull(), F.lit("Unknown"))
        .otherwise(F.concat(F.col("height_in_cm").cast("string"), F.lit(" cm")))
        .alias("height_label"),
        money_label("current_market_value_in_eur", "Unknown").alias("current_value_label"),
        money_label("highest_market_value_in_eur", "Unknown").alias("highest_value_label"),
        money_label("value_change", "N/A").alias("value_change_label"),
        F.when(F.col("value_change").isNotNull(), percent_label("value_change_percentage")).alias(
            "change_percent_label"
        ),
        F.concat("first_transfer_season", F.lit(" - "), "last_transfer_season").alias("career_span"),
    )


def player_transfer_history(transfer_mart: DataFrame, player: str | None = None) -> DataFrame:
    """A player's transfers by name, oldest season text first."""
    m = _select(transfer_mart, "player_name", player)
    return m.select(
        "player_name", "transfer_season", "from_club_name", "to_club_name", "transfer_market_value_in_eur"
    ).orderBy(F.asc_nulls_last("transfer_season"), F.asc_nulls_last("player_name"))


def selector_values(
    goal_formation: DataFrame, leaderboard: DataFrame, club_wins: DataFrame, transfer_mart: DataFrame
) -> DataFrame:
    """The values offered by the dashboard selectors, one row per distinct value."""
    none = F.lit(None).cast("string")

    def values(df: DataFrame, selector: str, value, scope=none) -> DataFrame:
        return df.select(F.lit(selector).alias("selector"), scope.alias("scope"), value.cast("string").alias("value"))

    parts = [
        values(goal_formation, "competition", F.col("name")),
        values(leaderboard, "standings_competition", F.col("competition_name")),
        values(leaderboard, "season", F.col("season"), F.col("competition_name")),
        values(club_wins, "club", F.col("club_name")),
        values(transfer_mart, "player", F.col("player_name")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("value").isNotNull()).distinct()


def sample_rows(df: DataFrame, n: int = 5, seed: int | None = None) -> DataFrame:
    """Preview a table: its first n rows, or, with a seed, n rows picked by a seeded
    hash of each row. The same seed and input give the same rows; the pick is a
    distributed top-n, so no task holds more than n rows per partition."""
    if seed is None:
        return df.limit(n)
    key = F.xxhash64(*[F.col(c) for c in df.columns], F.lit(seed))
    return df.withColumn("_pick", key).orderBy("_pick", *df.columns).limit(n).drop("_pick")
