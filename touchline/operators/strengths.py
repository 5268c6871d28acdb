"""Attack and defence strength of clubs, from coupled equations over all matches.

A club's goals depend on its own attack and on the defences it met, and these again on
the attacks they met. The equations are solved by turns: attacks from the defences, then
defences from the new attacks, until nothing moves. Pairs of clubs that met are summed up
first. Competition seasons with up to `PAIRS_IN_TASK` pairs are each solved within a
task. Larger ones are solved together, where each turn is a join of all pairs with the
clubs' current strengths; solved ones leave the loop.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.workspace import saved

GROUP = ["competition_id", "season"]
MAX_TURNS = 500
#: A row of a pair takes about 60 bytes in a task.
PAIRS_IN_TASK = 500_000
#: Strengths that move less than this in a turn are solved.
TOLERANCE = 1e-11


def paired_results(games: DataFrame) -> DataFrame:
    """Per competition season, club and opponent: matches at home and away, and the club's
    goals for and against in them. Repeated match rows count once; matches without a
    score and of a club against itself do not count."""
    scored = F.col("home_club_goals").isNotNull() & F.col("away_club_goals").isNotNull()
    matches = games.distinct().filter(scored & (F.col("home_club_id") != F.col("away_club_id")))

    def side(own: str, other: str, home: int):
        return F.struct(
            F.col(f"{own}_club_id").alias("club_id"),
            F.col(f"{other}_club_id").alias("opponent_id"),
            F.lit(home).alias("home"),
            F.col(f"{own}_club_goals").alias("scored"),
            F.col(f"{other}_club_goals").alias("conceded"),
        )

    sides = matches.select(*GROUP, F.inline(F.array(side("home", "away", 1), side("away", "home", 0))))
    at_home = F.col("home") == 1
    return sides.groupBy(*GROUP, "club_id", "opponent_id").agg(
        F.count_if(at_home).alias("at_home"),
        F.count_if(~at_home).alias("away"),
        F.sum("scored").alias("scored"),
        F.sum("conceded").alias("conceded"),
        F.sum(F.when(at_home, F.col("scored")).otherwise(0)).alias("home_goals"),
    )


def solve(pairs: pd.DataFrame, k: float) -> pd.DataFrame:
    """The strengths of all clubs of one competition season."""
    clubs, club = np.unique(pairs["club_id"], return_inverse=True)
    opponent, n = np.searchsorted(clubs, pairs["opponent_id"]), len(clubs)
    matches, scored, conceded = (np.bincount(club, x, n) for x in (pairs["at_home"] + pairs["away"], pairs["scored"], pairs["conceded"]))
    attack, defence = np.ones(n), np.ones(n)
    for _ in range(MAX_TURNS):
        before = np.concatenate([attack, defence])
        attack = (scored + k) / (k + np.bincount(club, pairs["s"] * defence[opponent], n))
        defence = (conceded + k) / (k + np.bincount(club, pairs["t"] * attack[opponent], n))
        # The equations make both sums equal, so what one side has too much is shared out at once.
        shift = np.sqrt(defence.sum() / attack.sum())
        attack, defence = attack * shift, defence / shift
        if np.abs(np.concatenate([attack, defence]) - before).max() <= TOLERANCE:
            return pd.DataFrame(
                {"competition_id": pairs["competition_id"].iloc[0], "season": pairs["season"].iloc[0], "club_id": clubs,
                 "matches": matches.astype(np.int64), "attack": attack, "defence": defence}
            )
    raise ArithmeticError(f"strengths still moved after {MAX_TURNS} turns")


def solve_together(pairs: DataFrame, k: float) -> DataFrame:
    """The same for competition seasons of any size, all at once."""
    pairs = saved(pairs, "club_strengths")
    clubs = pairs.groupBy(*GROUP, "club_id").agg(
        F.sum(F.col("at_home") + F.col("away")).alias("matches"),
        (F.sum("scored") + F.lit(k)).alias("scored"),
        (F.sum("conceded") + F.lit(k)).alias("conceded"),
    )
    clubs = saved(clubs.withColumns({"attack": F.lit(1.0), "defence": F.lit(1.0)}), "club_strengths")

    def turned(clubs: DataFrame, new: str, goals: str, weight: str, other: str) -> DataFrame:
        """Clubs with one of their strengths set anew from the other one of their opponents."""
        opponents = clubs.select(*GROUP, F.col("club_id").alias("opponent_id"), other)
        expected = pairs.join(opponents, [*GROUP, "opponent_id"]).groupBy(*GROUP, "club_id").agg((F.sum(F.col(weight) * F.col(other)) + F.lit(k)).alias("expected"))
        return saved(clubs.join(expected, [*GROUP, "club_id"]).withColumn(new, F.col(goals) / F.col("expected")).drop("expected"), "club_strengths")

    columns, solved = clubs.columns, []
    for _ in range(MAX_TURNS):
        turn = clubs.withColumns({"old_attack": F.col("attack"), "old_defence": F.col("defence")})
        turn = turned(turned(turn, "attack", "scored", "s", "defence"), "defence", "conceded", "t", "attack")
        shift = turn.groupBy(*GROUP).agg(F.sqrt(F.sum("defence") / F.sum("attack")).alias("shift"))
        turn = turn.join(shift, GROUP).withColumns({"attack": F.col("attack") * F.col("shift"), "defence": F.col("defence") / F.col("shift")})
        moved = F.greatest(F.abs(F.col("attack") - F.col("old_attack")), F.abs(F.col("defence") - F.col("old_defence")))
        turn = saved(turn.withColumn("moved", moved), "club_strengths")
        still = turn.filter(F.col("moved") > TOLERANCE).select(*GROUP).distinct()
        solved.append(turn.join(still, GROUP, "left_anti").select(*GROUP, "club_id", "matches", "attack", "defence"))
        clubs = turn.join(still, GROUP, "left_semi").select(*columns)
        if still.isEmpty():
            return reduce(DataFrame.unionByName, solved)
    raise ArithmeticError(f"strengths still moved after {MAX_TURNS} turns")


def club_strengths(games: DataFrame, k: float = 5.0, pairs_in_task: int = PAIRS_IN_TASK) -> DataFrame:
    """Matches, attack and defence of every club per competition and season.

    With H and A the mean home and away goals per match of the competition season,

    - attack = (goals scored + k) / (k + sum over the matches of s * the opponent's defence), s = H at home and A away;
    - defence = (goals conceded + k) / (k + sum over the matches of t * the opponent's attack), t = A at home and H away.

    `k` draws clubs with few matches towards 1. Higher defence means more goals conceded.
    """
    pairs = saved(paired_results(games), "club_strengths")
    # Each match is in two pairs, once at home.
    means = pairs.groupBy(*GROUP).agg(
        (F.sum("home_goals") / F.sum("at_home")).alias("h"),
        ((F.sum("scored") - F.sum("home_goals")) / F.sum("at_home")).alias("a"),
        F.count(F.lit(1)).alias("pairs"),
    )
    weighted = pairs.join(means, GROUP).withColumns(
        {"s": F.col("h") * F.col("at_home") + F.col("a") * F.col("away"), "t": F.col("a") * F.col("at_home") + F.col("h") * F.col("away")}
    )
    schema = "competition_id string, season bigint, club_id bigint, matches bigint, attack double, defence double"
    small = weighted.filter(F.col("pairs") <= pairs_in_task).groupBy(*GROUP).applyInPandas(lambda group: solve(group, k), schema)
    large = weighted.filter(F.col("pairs") > pairs_in_task)
    return small if large.isEmpty() else small.unionByName(solve_together(large, k))
