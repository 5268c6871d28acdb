"""Match-play statistics on small hand-built matches, against brute-force versions."""

from __future__ import annotations

import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from touchline.operators import matchplay

GAMES_DDL = (
    "game_id bigint, competition_id string, season bigint, date date, home_club_id bigint, "
    "away_club_id bigint, home_club_goals bigint, away_club_goals bigint"
)


def season_of_club_one():
    """Club 1 plays seven times in January, pauses until July (a gap of five empty
    months), plays twice on one July day, and once with an unknown score."""
    rows = []
    gid = 100
    for day in range(1, 8):
        rows.append((gid, "GB1", 2023, datetime.date(2024, 1, day * 3), 1, 2 + day % 3, day % 3, 1))
        gid += 1
    rows.append((gid, "GB1", 2024, datetime.date(2024, 7, 5), 3, 1, 2, 2))
    rows.append((gid + 1, "GB1", 2024, datetime.date(2024, 7, 5), 1, 4, 0, 3))
    rows.append((gid + 1, "GB1", 2024, datetime.date(2024, 7, 5), 1, 4, 0, 3))
    rows.append((gid + 2, "GB1", 2024, datetime.date(2024, 7, 9), 1, 2, None, 1))
    return rows


def brute_force_form(sides):
    w = Window.partitionBy("club_id").orderBy("date", "game_id", "side", "result").rowsBetween(-5, -1)
    hist = F.collect_list(F.struct("date", "game_id", "side", "result")).over(w)
    return sides.select(
        "game_id", "date", "club_id", "side",
        F.size(hist).cast("bigint"),
        F.aggregate(
            F.transform(hist, lambda e: F.when(e["result"] == "W", 3).when(e["result"] == "D", 1).otherwise(0)),
            F.lit(0), lambda a, b: a + b,
        ).cast("bigint"),
        F.array_join(F.transform(F.array_sort(hist), lambda e: e["result"]), ""),
    )


def test_club_form_carries_matches_across_empty_months(spark):
    games = spark.createDataFrame(season_of_club_one(), GAMES_DDL)
    got = matchplay.club_form(games)
    m = matchplay.scored_match_rows(games)
    sides = m.select(
        "game_id", "date",
        F.inline(F.array(
            F.struct(F.lit("home").alias("side"), F.col("home_club_id").alias("club_id"),
                     F.when(F.col("home_club_goals") > F.col("away_club_goals"), "W")
                     .when(F.col("home_club_goals") == F.col("away_club_goals"), "D").otherwise("L").alias("result")),
            F.struct(F.lit("away").alias("side"), F.col("away_club_id").alias("club_id"),
                     F.when(F.col("away_club_goals") > F.col("home_club_goals"), "W")
                     .when(F.col("away_club_goals") == F.col("home_club_goals"), "D").otherwise("L").alias("result")),
        )),
    )
    assert_rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in brute_force_form(sides).collect()])
    july = {r.game_id: (r.form_matches, r.form, r.form_points) for r in got.filter("club_id = 1 AND month(date) = 7").collect()}
    # Seven January results, then the July draw; the repeated row and the unknown score
    # count once and not at all.
    january = "".join("W" if d % 3 > 1 else "D" if d % 3 == 1 else "L" for d in range(1, 8))
    assert july[107] == (5, january[-5:], sum(3 if c == "W" else 1 if c == "D" else 0 for c in january[-5:]))
    assert july[108][1] == january[-4:] + "D"
    assert 109 not in july


def test_head_to_head_orders_each_pair(spark):
    games = spark.createDataFrame(season_of_club_one(), GAMES_DDL)
    got = {(r.club_a, r.club_b): r for r in matchplay.head_to_head(games).collect()}
    record = {k: (r.matches, r.club_a_wins, r.draws, r.club_b_wins) for k, r in got.items()}
    # 1-3: three January draws and the July draw played at club 3. 1-2: two January
    # losses; the July match has no score. 1-4: two January wins, one July loss (its
    # repeated row counts once).
    assert record == {(1, 3): (4, 0, 4, 0), (1, 2): (2, 0, 0, 2), (1, 4): (3, 2, 0, 1)}
    assert (got[(1, 4)].club_a_goals, got[(1, 4)].club_b_goals) == (4, 5)


def test_standings_by_matchday_carry_a_skipped_matchday(spark):
    # Three clubs over two matchdays; club 3 does not play on matchday 2, and a cup
    # round and an unscored league match do not count.
    rows = [
        (1, "GB1", 2023, "1. Matchday", datetime.date(2023, 8, 1), 1, 2, 2, 0),
        (2, "GB1", 2023, "1. Matchday", datetime.date(2023, 8, 1), 3, 3, 1, 1),
        (3, "GB1", 2023, "2. Matchday", datetime.date(2023, 8, 8), 2, 1, 1, 1),
        (4, "GB1", 2023, "2. Matchday", datetime.date(2023, 8, 8), 3, 2, None, None),
        (5, "GB1", 2023, "Final", datetime.date(2023, 8, 9), 3, 1, 5, 0),
    ]
    games = spark.createDataFrame(
        rows,
        "game_id bigint, competition_id string, season bigint, round string, date date, home_club_id bigint, "
        "away_club_id bigint, home_club_goals bigint, away_club_goals bigint",
    )
    got = {
        (r.matchday, r.club_id): (r.played, r.points, r.goal_difference, r.position)
        for r in matchplay.standings_by_matchday(games).collect()
    }
    # Club 3 drew a match against itself on matchday 1 (a made-up row): one played match
    # with a win-less draw counted from both sides.
    assert got[(1, 1)] == (1, 3, 2, 1)
    assert got[(1, 3)] == (2, 2, 0, 2)
    assert got[(1, 2)] == (1, 0, -2, 3)
    assert got[(2, 1)] == (2, 4, 2, 1)
    assert got[(2, 3)] == (2, 2, 0, 2)
    assert got[(2, 2)] == (2, 1, -2, 3)
    assert len(got) == 6
