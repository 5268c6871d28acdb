"""Squads of clubs: their size and value over time, which team-mates do well together, and
points won or lost after the lead changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def squad_value_history(valuations: DataFrame) -> DataFrame:
    """One row per club and day on which its squad changed: players, their summed value and
    the change of that value.

    A valuation places a player in a club until the player's next one. Only the changes of
    a player travel to the clubs: one entry leaves the old club and one joins the new one. The
    running sums then see one row per club and day, also for a club with very many players.
    """
    value, club = F.col("market_value_in_eur"), F.col("current_club_id")
    placed = valuations.groupBy("player_id", "date").agg(
        F.min(F.struct((-value).alias("rank"), club.isNull().alias("no_club"), club.alias("club_id"), value.alias("value"))).alias("now")
    )
    career = Window.partitionBy("player_id").orderBy("date")
    placed = placed.select("date", F.struct("now.club_id", "now.value").alias("now"), F.lag(F.struct("now.club_id", "now.value")).over(career).alias("before"))

    def entry(of: str, sign: int) -> Column:
        return F.struct(F.col(f"{of}.club_id").alias("club_id"), F.lit(sign).alias("players"), (sign * F.col(f"{of}.value")).alias("value"))

    moves = placed.filter(~F.col("now").eqNullSafe(F.col("before"))).select("date", F.inline(F.array(entry("now", 1), entry("before", -1))))
    days = moves.filter("club_id IS NOT NULL").groupBy("club_id", "date").agg(F.sum("players").alias("players"), F.sum("value").alias("value_change"))
    so_far = Window.partitionBy("club_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "club_id", "date", F.sum("players").over(so_far).alias("players"), F.sum("value_change").over(so_far).alias("squad_value"), "value_change"
    )


def _side(own: str, other: str) -> Column:
    return F.struct(F.col(f"{own}_club_id").alias("club_id"), F.col(f"{own}_club_goals").alias("own"), F.col(f"{other}_club_goals").alias("other"))


def _points() -> Column:
    return F.when(F.col("own") > F.col("other"), 3).when(F.col("own") == F.col("other"), 1).otherwise(0)


def _scored(games: DataFrame) -> DataFrame:
    """Matches of two different clubs with a known score."""
    return games.filter("home_club_id <> away_club_id AND home_club_goals IS NOT NULL AND away_club_goals IS NOT NULL")


def player_partnerships(appearances: DataFrame, games: DataFrame) -> DataFrame:
    """Per season, club and pair of team-mates: the club's mean points in matches that both
    played and in those that just one of them played.

    Pairs are made inside the line-up of one match and summed before they are shuffled.
    What only one of them played follows from each player's own totals, which come as one
    short map per club and season.
    """
    sides = _scored(games).select("game_id", "season", F.inline(F.array(_side("home", "away"), _side("away", "home"))))
    results = sides.groupBy("game_id", "club_id").agg(F.min("season").alias("season"), F.max(_points()).alias("points"))
    teams = appearances.groupBy("game_id", F.col("player_club_id").alias("club_id")).agg(F.array_sort(F.collect_set("player_id")).alias("team"))
    played = teams.join(results, ["game_id", "club_id"]).select("season", "club_id", "points", "team")

    figures = [F.count(F.lit(1)).alias("matches"), F.sum("points").alias("points")]
    each = played.select("season", "club_id", "points", F.explode("team").alias("player")).groupBy("season", "club_id", "player").agg(*figures)
    squads = each.groupBy("season", "club_id").agg(F.map_from_entries(F.collect_list(F.struct("player", F.struct("matches", "points")))).alias("squad"))

    later = F.transform("team", lambda p, i: F.struct(p.alias("player_a"), F.slice("team", i + 2, F.size("team")).alias("others")))
    pairs = (
        played.select("season", "club_id", "points", F.inline(later)).select("season", "club_id", "points", "player_a", F.explode("others").alias("player_b"))
        .groupBy("season", "club_id", "player_a", "player_b").agg(*figures)
    )

    def apart(figure: str) -> Column:
        return F.col("squad")[F.col("player_a")][figure] + F.col("squad")[F.col("player_b")][figure] - 2 * F.col(figure)

    return pairs.join(squads, ["season", "club_id"]).select(
        "season", "club_id", "player_a", "player_b", F.col("matches").alias("matches_together"), (F.col("points") / F.col("matches")).alias("points_together"),
        apart("matches").alias("matches_apart"), F.try_divide(apart("points"), apart("matches")).alias("points_apart"),
    )


def comebacks(games: DataFrame, shots: DataFrame) -> DataFrame:
    """Per competition, season and club: matches in which it led or trailed, the points won
    after trailing and those dropped after leading.

    The running score comes from the goals among the shots, gathered into one short list per match.
    Goals of one minute count together. Matches without any shot are left out.
    """
    own_goal = F.col("shot_result") == "Own goal"
    goal = F.col("minute").isNotNull() & F.col("shot_result").isin("Goal", "Own goal")
    goals = shots.groupBy("game_id").agg(
        F.collect_list(F.when(goal, F.struct("minute", "club_id", F.when(own_goal, -1).otherwise(1).alias("worth")))).alias("goals")
    )

    def home_margin(goals: Column) -> Column:
        def worth(g: Column) -> Column:
            return F.when(g["club_id"] == F.col("home_club_id"), g["worth"]).when(g["club_id"] == F.col("away_club_id"), -g["worth"]).otherwise(0)

        return F.aggregate(goals, F.lit(0), lambda total, g: total + worth(g))

    margins = F.transform("goals", lambda at: home_margin(F.filter("goals", lambda g: g["minute"] <= at["minute"])))
    matches = _scored(games).distinct().join(goals, "game_id").withColumn("margins", margins)
    ahead, behind = F.exists("margins", lambda m: m > 0), F.exists("margins", lambda m: m < 0)

    def side(own: str, other: str, led: Column, trailed: Column) -> Column:
        return F.struct(_side(own, other).alias("side"), led.alias("led"), trailed.alias("trailed"))

    sides = matches.select(
        "competition_id", "season", F.inline(F.array(side("home", "away", ahead, behind), side("away", "home", behind, ahead)))
    ).select("competition_id", "season", "side.*", "led", "trailed")
    dropped = 3 - _points()
    return sides.groupBy("competition_id", "season", "club_id").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if("led").alias("led"), F.count_if("trailed").alias("trailed"),
        F.sum(F.when(F.col("trailed"), _points()).otherwise(0)).alias("points_won"), F.sum(F.when(F.col("led"), dropped).otherwise(0)).alias("points_dropped"),
    )
