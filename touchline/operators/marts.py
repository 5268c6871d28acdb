"""The five analysis models: standings, club win records, formations and transfers.

Each model is one lazy plan over the gold tables. Match rows are read once and turned
into two rows per match (one per side) with `inline(array(home, away))` instead of a
union of two scans; every aggregate has a map-side partial step, so a club that plays
in a large share of matches never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.expressions import result_flags, stage, win_percentage
from touchline.schemas import (
    FORMATION_MIN_MATCHES,
    FORMATION_MIN_USES,
    STANDINGS_FIRST_SEASON,
    STANDINGS_LAST_SEASON,
    TRACKED_CLUBS,
)


def match_sides(games: DataFrame, *extra: str) -> DataFrame:
    """Two rows per match, one per side, each from that side's point of view:
    club_id, club_name, manager_name, formation, goals_for, goals_against, plus `extra`
    match columns carried unchanged."""

    def side(own: str, other: str) -> Column:
        return F.struct(
            *[F.col(c).alias(c) for c in extra],
            F.lit(own).alias("side"),
            F.col(f"{own}_club_id").alias("club_id"),
            F.col(f"{own}_club_name").alias("club_name"),
            F.col(f"{own}_club_manager_name").alias("manager_name"),
            F.col(f"{own}_club_formation").alias("formation"),
            F.col(f"{own}_club_goals").alias("goals_for"),
            F.col(f"{other}_club_goals").alias("goals_against"),
        )

    return games.select(F.inline(F.array(side("home", "away"), side("away", "home"))))


# ---------------------------------------------------------------- leaderboard


def filter_seasons(games: DataFrame, first: int, last: int) -> DataFrame:
    """Inclusive season range."""
    return games.filter(F.col("season").between(F.lit(first), F.lit(last)))


def competition_format(games: DataFrame) -> DataFrame:
    """Per season and competition name: `league` with over 20 distinct rounds whose
    largest round text ends in `. Matchday`; else `tournament` when a round starts
    with `Group`; else `cup`. Round texts compare as plain text."""
    return games.groupBy("season", F.col("name").alias("competition_name")).agg(
        competition_format_of("round").alias("format")
    )


ROUND_KEYS = ["season", "competition_name", "round", "club_id"]
RECORD_MEASURES = ("games", "wins", "draws", "losses", "gf", "ga")
_RECORD_ENTRY = "struct<name:string," + ",".join(f"{m}:bigint" for m in RECORD_MEASURES) + ">"


def side_round_records(games: DataFrame) -> DataFrame:
    """Per side, season, competition, round, club id and club name: games, wins, draws,
    losses, goals for and against (a NULL score is a game without a result).

    One pass over the matches: each match becomes its two sides, which are shuffled
    once on (season, competition, round, club). A club plays once or twice per round,
    so a map-side partial aggregate would not shrink anything; the grouping here and
    the pairing of home and away records in `club_round_record` both run inside that
    one partitioning.
    """

    def side(own: str, other: str) -> Column:
        gf, ga = F.col(f"{own}_club_goals"), F.col(f"{other}_club_goals")
        win, draw, loss = result_flags(gf, ga)
        return F.struct(
            F.lit(own).alias("side"),
            F.col(f"{own}_club_id").alias("club_id"),
            F.col(f"{own}_club_name").alias("club_name"),
            win.alias("_w"),
            draw.alias("_d"),
            loss.alias("_l"),
            F.coalesce(gf, F.lit(0)).alias("_gf"),
            F.coalesce(ga, F.lit(0)).alias("_ga"),
        )

    sides = games.select(
        "season",
        F.col("name").alias("competition_name"),
        "round",
        F.inline(F.array(side("home", "away"), side("away", "home"))),
    )
    return (
        sides.repartition(*ROUND_KEYS)
        .groupBy("side", *ROUND_KEYS, "club_name")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.sum("_w").cast("bigint").alias("wins"),
            F.sum("_d").cast("bigint").alias("draws"),
            F.sum("_l").cast("bigint").alias("losses"),
            F.sum("_gf").cast("bigint").alias("gf"),
            F.sum("_ga").cast("bigint").alias("ga"),
        )
    )


def club_round_record(records: DataFrame) -> DataFrame:
    """Per round, a club's home records (one per home spelling) paired with its away
    records (one per away spelling), as a full outer join on the round and club id
    pairs them: every home spelling with every away spelling, or one side alone when
    the club played only at home or only away. The club name is the home spelling,
    else the away one; missing measures count as 0.

    The records of one round and club are gathered into two short lists (one entry
    per spelling) and paired in place, so no join and no second shuffle is needed.
    """
    entry = "named_struct('name', club_name, " + ", ".join(f"'{m}', CAST({m} AS BIGINT)" for m in RECORD_MEASURES) + ")"
    grouped = records.groupBy(*ROUND_KEYS).agg(
        F.expr(f"collect_list(CASE WHEN side = 'home' THEN {entry} END)").alias("_h"),
        F.expr(f"collect_list(CASE WHEN side = 'away' THEN {entry} END)").alias("_a"),
    )
    none = f"CAST(NULL AS {_RECORD_ENTRY})"
    pairs = (
        "CASE WHEN size(_h) > 0 AND size(_a) > 0 "
        "THEN flatten(transform(_h, h -> transform(_a, a -> named_struct('h', h, 'a', a)))) "
        f"WHEN size(_h) > 0 THEN transform(_h, h -> named_struct('h', h, 'a', {none})) "
        f"ELSE transform(_a, a -> named_struct('h', {none}, 'a', a)) END"
    )
    paired = grouped.selectExpr(*ROUND_KEYS, f"inline({pairs})")
    totals = [
        f"coalesce(h.{m}, 0) + coalesce(a.{m}, 0) AS {alias}"
        for m, alias in zip(RECORD_MEASURES, ("games_played", "wins", "draws", "losses", "goals_for", "goals_against"))
    ]
    return paired.selectExpr(*ROUND_KEYS, "coalesce(h.name, a.name) AS club_name", *totals)


def competition_format_of(round_: str) -> Column:
    """`league` with over 20 distinct rounds whose largest round text ends in
    `. Matchday`; else `tournament` when a round starts with `Group`; else `cup`.
    Round texts compare as plain text. An aggregate."""
    r = F.col(round_)
    return (
        F.when((F.count_distinct(r) > 20) & F.max(r).endswith(". Matchday"), F.lit("league"))
        .when(F.bool_or(r.startswith("Group")), F.lit("tournament"))
        .otherwise(F.lit("cup"))
    )


def standings_from_records(records: DataFrame, formats: DataFrame) -> DataFrame:
    """The standings from per-round side records. Shared by the batch model and the
    streaming standings, which keep these records as running aggregates.

    `formats` has one row per competition season (see `competition_format`), few enough
    to be broadcast whatever the number of matches. The stage
    totals are summed on the map side first, and the ranking sees one row per club and
    stage, so no task receives all round records of a competition season.
    """
    rounds = club_round_record(records).join(F.broadcast(formats), ["season", "competition_name"])
    rounds = rounds.withColumn("stage", stage("round", "format"))
    out = standings_position(standings_totals(rounds))
    return out.select(*[F.col(c).cast("bigint") if c in _BIGINTS else F.col(c) for c in LEADERBOARD_COLUMNS])


def standings_input(gold_games_df: DataFrame, first: int, last: int) -> DataFrame:
    """The matches the standings count: the season window, with a competition name."""
    g = filter_seasons(gold_games_df, first, last).filter(F.col("name").isNotNull())
    return g.select(
        "season", "name", "round", "home_club_id", "away_club_id", "home_club_name",
        "away_club_name", "home_club_goals", "away_club_goals",
    )


LEADERBOARD_COLUMNS = (
    "season",
    "competition_name",
    "format",
    "stage",
    "club_id",
    "club_name",
    "games_played",
    "wins",
    "draws",
    "losses",
    "goals_for",
    "goals_against",
    "goal_difference",
    "points",
    "position",
)


def standings_totals(records: DataFrame) -> DataFrame:
    """Per season, competition, format, stage, club id and name: summed record, goal
    difference and points (3 per win, 1 per draw)."""
    t = records.groupBy("season", "competition_name", "format", "stage", "club_id", "club_name").agg(
        *[F.sum(c).alias(c) for c in ("games_played", "wins", "draws", "losses", "goals_for", "goals_against")]
    )
    return t.withColumn("goal_difference", F.col("goals_for") - F.col("goals_against")).withColumn(
        "points", F.col("wins") * 3 + F.col("draws")
    )


def standings_position(totals: DataFrame) -> DataFrame:
    """Position 1.. within season, competition and stage by points, goal difference and
    goals for (descending), then club id and name; set for leagues and tournament
    groups, NULL for knockout rounds."""
    w = Window.partitionBy("season", "competition_name", "stage").orderBy(
        F.desc("points"),
        F.desc("goal_difference"),
        F.desc("goals_for"),
        F.asc_nulls_last("club_id"),
        F.asc_nulls_last("club_name"),
    )
    ranked = (F.col("format") == "league") | F.col("stage").startswith("Group")
    return totals.withColumn(
        "position", F.when(ranked, F.row_number().over(w).cast("bigint"))
    )


def leaderboard(
    gold_games_df: DataFrame,
    first: int = STANDINGS_FIRST_SEASON,
    last: int = STANDINGS_LAST_SEASON,
    rounds: DataFrame | None = None,
) -> DataFrame:
    """Standings per season, competition, stage and club.

    Matches of the season window with a competition name count, repeated rows again.
    The format of each competition season decides the stage of each round; the round
    records of both sides are summed per stage and ranked. All shuffles happen after
    per-round aggregation, so their size is bounded by clubs x rounds, not matches. Given
    the `rounds` of all matches (season, name, round), the formats come from them, so that
    the repair of club names behind `gold_games_df` is not repeated.
    """
    games = standings_input(gold_games_df, first, last)
    formats = competition_format(games if rounds is None else filter_seasons(rounds, first, last))
    return standings_from_records(side_round_records(games), formats)


_BIGINTS = {
    "games_played", "wins", "draws", "losses", "goals_for", "goals_against",
    "goal_difference", "points", "position",
}


def matchday_numbers(
    gold_games_df: DataFrame,
    first: int = STANDINGS_FIRST_SEASON,
    last: int = STANDINGS_LAST_SEASON,
) -> DataFrame:
    """The matchday number of each match the standings use, with its competition format."""
    from touchline.functions.expressions import matchday_number

    g = filter_seasons(gold_games_df, first, last).filter(F.col("name").isNotNull())
    fmt = competition_format(g.select("season", "name", "round"))
    rows = g.select("game_id", "season", F.col("name").alias("competition_name"), "round")
    return rows.join(F.broadcast(fmt), ["season", "competition_name"], "inner").select(
        "game_id",
        "season",
        "competition_name",
        "round",
        "format",
        matchday_number("round", "format").alias("matchday_number"),
    )


# ---------------------------------------------------------------- club wins


def club_win_analysis(gold_games_df: DataFrame, club_ids=TRACKED_CLUBS) -> DataFrame:
    """Season record of each tracked club over all competitions, one row per manager.

    Sides of tracked clubs are grouped by club, name, season and manager in one
    aggregate; a window over (club, name, season) then adds the whole season's record
    to every manager's row. So each manager of a season is credited with that whole
    season, and a NULL manager is a manager value. Sides without a club name give no
    row.
    """
    clubs = list(club_ids)
    # Stated on the match columns first, so that the filter reaches the scan.
    games = gold_games_df.filter(F.col("home_club_id").isin(clubs) | F.col("away_club_id").isin(clubs))
    sides = match_sides(games, "season").filter(F.col("club_id").isin(clubs) & F.col("club_name").isNotNull())
    win = F.when(F.col("goals_for") > F.col("goals_against"), 1).otherwise(0)
    per_manager = sides.groupBy("club_id", "club_name", "season", "manager_name").agg(
        F.sum(win).alias("_w"), F.count(F.lit(1)).alias("_g")
    )
    season = Window.partitionBy("club_id", "club_name", "season")
    wins = F.sum("_w").over(season).cast("bigint")
    games = F.sum("_g").over(season).cast("bigint")
    return per_manager.select(
        "club_id",
        "club_name",
        "season",
        "manager_name",
        wins.alias("wins"),
        games.alias("total_games"),
        win_percentage(wins, games, scale=2).alias("win_rate"),
    )


# ---------------------------------------------------------------- formations


def goal_formation(
    gold_games_df: DataFrame,
    min_matches: int = FORMATION_MIN_MATCHES,
    min_uses: int = FORMATION_MIN_USES,
) -> DataFrame:
    """Goals, mean attendance and the best formation per season and competition.

    Goals and attendance cover matches with a known attendance (0 counts); a NULL
    score adds nothing to the goals. Formation win rates pool both sides; a formation
    is eligible when the competition season has fewer than `min_matches` matches or it
    was used at least `min_uses` times. The best eligible formation has the highest
    rate, ties to the smaller formation text.

    One pass over the matches: a single aggregate per competition season and formation
    (with a map-side partial step) yields both the formation records and the pieces of
    the match figures; one window per competition season then adds the totals and
    picks the best formation. A competition season holds one row per formation there.
    """
    keys = ["season", "competition_id", "name"]
    g = gold_games_df.select(
        *keys, "attendance", "home_club_goals", "away_club_goals",
        "home_club_formation", "away_club_formation",
    )

    # Each match gives two side rows. The home row also carries the match's own
    # figures (attendance and total goals), so summing them over all side rows of a
    # competition season counts every match once.
    def side(own: str, other: str) -> Column:
        home = own == "home"
        att = F.col("attendance") if home else F.lit(None).cast("bigint")
        return F.struct(
            F.lit(home).alias("_home"),
            F.col(f"{own}_club_formation").alias("formation"),
            F.col(f"{own}_club_goals").alias("_gf"),
            F.col(f"{other}_club_goals").alias("_ga"),
            att.alias("_att"),
        )

    sides = g.select(*keys, F.inline(F.array(side("home", "away"), side("away", "home"))))
    has_att = F.col("_att").isNotNull()
    per_formation = sides.groupBy(*keys, "formation").agg(
        F.count(F.lit(1)).alias("_uses"),
        F.sum(F.when(F.col("_gf") > F.col("_ga"), 1).otherwise(0)).alias("_wins"),
        F.count_if(F.col("_home")).alias("_matches"),
        F.count("_att").alias("_attended"),
        F.sum("_att").alias("_att_sum"),
        F.sum(F.when(has_att, F.col("_gf") + F.col("_ga"))).alias("_goals"),
    )

    season = Window.partitionBy(*keys)
    matches = F.sum("_matches").over(season)
    attended = F.sum("_attended").over(season)
    rate = win_percentage("_wins", "_uses")
    eligible = (
        F.col("formation").isNotNull()
        & F.col("name").isNotNull()
        & ((matches < min_matches) | (F.col("_uses") >= min_uses))
    )
    ranked = per_formation.select(
        *keys,
        "formation",
        eligible.alias("_eligible"),
        rate.alias("_rate"),
        F.sum("_goals").over(season).alias("total_goals"),
        F.try_divide(F.sum("_att_sum").over(season).cast("double"), attended.cast("double")).alias("avg_attendance"),
        attended.alias("_attended_matches"),
    )
    best_first = Window.partitionBy(*keys).orderBy(
        F.desc("_eligible"), F.desc("_rate"), F.asc_nulls_last("formation")
    )
    top = ranked.withColumn("_rank", F.row_number().over(best_first)).filter(
        (F.col("_rank") == 1) & (F.col("_attended_matches") > 0)
    )
    return top.select(
        "season",
        "name",
        F.col("total_goals").cast("bigint").alias("total_goals"),
        F.col("avg_attendance").cast("double").alias("avg_attendance"),
        F.when(F.col("_eligible"), F.col("formation")).alias("best_formation"),
        F.when(F.col("_eligible"), F.col("_rate")).alias("best_formation_win_rate"),
    )


# ---------------------------------------------------------------- transfers

PLAYERS_MODEL_COLUMNS = (
    "player_id",
    "player_name",
    "transfer_season",
    "from_club_name",
    "to_club_name",
    "transfer_market_value_in_eur",
    "current_club_name",
    "date_of_birth",
    "position",
    "hometown",
    "foot",
    "height_in_cm",
    "image_url",
    "current_market_value_in_eur",
    "highest_market_value_in_eur",
    "transfer_order",
    "previous_transfer_value",
    "next_transfer_value",
)


def transfer_window() -> Window:
    """A player's transfers in season-text order ('99/00' sorts after '23/24'), ties
    broken by clubs, value and name, NULLs last."""
    return Window.partitionBy("player_id").orderBy(
        *[
            F.asc_nulls_last(c)
            for c in ("transfer_season", "from_club_name", "to_club_name", "transfer_market_value_in_eur", "player_name")
        ]
    )


def players_model(gold_transfer_df: DataFrame, gold_players_df: DataFrame) -> DataFrame:
    """Each transfer with the player's profile, its place in the player's history and
    the neighbouring transfers' market values (NULL values are not skipped).

    One shuffle on player_id serves the join and the window: the join output is
    already hash-partitioned by player_id, so the window only sorts within it.
    """
    t = gold_transfer_df.select(
        "player_id", "player_name", "transfer_season", "from_club_name", "to_club_name",
        "transfer_market_value_in_eur",
    )
    p = gold_players_df.select(
        "player_id",
        "current_club_name",
        "date_of_birth",
        "position",
        "hometown",
        "foot",
        "height_in_cm",
        "image_url",
        F.col("market_value_in_eur").alias("current_market_value_in_eur"),
        "highest_market_value_in_eur",
    )
    w = transfer_window()
    value = F.col("transfer_market_value_in_eur")
    return t.join(p, "player_id", "left").select(
        *PLAYERS_MODEL_COLUMNS[:15],
        F.row_number().over(w).cast("bigint").alias("transfer_order"),
        F.lag(value).over(w).alias("previous_transfer_value"),
        F.lead(value).over(w).alias("next_transfer_value"),
    )


def transfer_metrics(history: DataFrame) -> DataFrame:
    """Per player id and name: transfer count, min, max and mean value, first and last
    season text."""
    v = F.col("transfer_market_value_in_eur")
    return history.groupBy("player_id", "player_name").agg(
        F.count(F.lit(1)).alias("total_transfers"),
        F.min(v).alias("min_transfer_value"),
        F.max(v).alias("max_transfer_value"),
        F.try_divide(F.sum(v).cast("double"), F.count(v).cast("double")).alias("avg_transfer_value"),
        F.min("transfer_season").alias("first_transfer_season"),
        F.max("transfer_season").alias("last_transfer_season"),
    )


def mart_player_transfer_analysis(players_model_df: DataFrame, gold_transfer_df: DataFrame | None = None) -> DataFrame:
    """Each players_model row with the player's career metrics and the value change
    from the previous transfer.

    Metrics are grouped by player id and name but joined on the id alone, so a player
    with two spellings shows each transfer once per spelling. Given the transfers, the
    metrics come from them alone and the model's joins and windows are not repeated.
    """
    from touchline.functions.expressions import value_change, value_change_percentage

    metrics = transfer_metrics(players_model_df if gold_transfer_df is None else gold_transfer_df).drop("player_name")
    v, prev = F.col("transfer_market_value_in_eur"), F.col("previous_transfer_value")
    return players_model_df.join(metrics, "player_id", "left").select(
        *PLAYERS_MODEL_COLUMNS,
        F.col("total_transfers").cast("bigint").alias("total_transfers"),
        "min_transfer_value",
        "max_transfer_value",
        "avg_transfer_value",
        "first_transfer_season",
        "last_transfer_season",
        value_change(v, prev).alias("value_change"),
        value_change_percentage(v, prev).alias("value_change_percentage"),
    )
