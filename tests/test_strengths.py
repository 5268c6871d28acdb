"""Club strengths against their equations, similar players against all pairs, and the
shot model against the share of goals. Small rows are made up by the tests."""

from __future__ import annotations

import datetime
import math
import random

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.conftest import duck_for
from touchline.operators import shots, similar, strengths
from touchline.operators.asof import as_of_join
from touchline.plans import jobs

MATCHES = """
SELECT competition_id, season, home_club_id, away_club_id, home_club_goals, away_club_goals FROM (SELECT DISTINCT * FROM games)
WHERE home_club_goals IS NOT NULL AND away_club_goals IS NOT NULL AND home_club_id <> away_club_id
"""


def assert_equations_hold(found, matches, k=5.0):
    """Put the strengths into both equations of every club."""
    groups = {}
    for *group, home, away, hg, ag in matches:
        groups.setdefault(tuple(group), []).append((home, away, hg, ag))
    got = {(r.competition_id, r.season, r.club_id): r for r in found}
    seen = 0
    for group, rows in groups.items():
        h, a = (sum(r[i] for r in rows) / len(rows) for i in (2, 3))
        for club in {c for r in rows for c in r[:2]}:
            seen += 1
            own = got[(*group, club)]
            home, away = [r for r in rows if r[0] == club], [r for r in rows if r[1] == club]
            met = [(got[(*group, r[1])], h, a) for r in home] + [(got[(*group, r[0])], a, h) for r in away]
            scored, conceded = (sum(r[i] for r in home) + sum(r[5 - i] for r in away) for i in (2, 3))
            assert own.matches == len(met) and own.attack > 0 and own.defence > 0
            assert own.attack == pytest.approx((scored + k) / (k + sum(s * o.defence for o, s, _ in met)), abs=1e-9)
            assert own.defence == pytest.approx((conceded + k) / (k + sum(t * o.attack for o, _, t in met)), abs=1e-9)
    assert seen == len(got) == len(found)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_club_strengths_solve_their_equations(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_equations_hold(jobs.club_strengths(spark, root).collect(), duck_for(root).sql(MATCHES).fetchall())


def test_large_seasons_are_solved_together(spark):
    draw = random.Random(3)
    ddl = "competition_id string, season bigint, home_club_id bigint, away_club_id bigint, home_club_goals bigint, away_club_goals bigint, game_id bigint"
    rows = [("GB1", 2023, h, a, draw.randint(0, 4), draw.randint(0, 3)) for h in range(8) for a in range(8) if h != a]
    rows += [("CL", 2023, 1, 2, 0, 0), ("FAC", 2023, 1, 2, 3, 0), ("FAC", 2023, 3, 2, 0, 1)]
    games = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], ddl)
    # Only the league has more pairs than a task may take here.
    assert_equations_hold(strengths.club_strengths(games, pairs_in_task=4).collect(), rows)
    assert strengths.club_strengths(games.where("false")).count() == 0


def exact_neighbours(con, minutes=450):
    rows = con.sql(f"""
      SELECT player_id, any_value(p.position), sum(coalesce(goals, 0)) * 90 / sum(minutes_played), sum(coalesce(assists, 0)) * 90 / sum(minutes_played),
             sum(coalesce(yellow_cards, 0)) * 90 / sum(minutes_played), sum(minutes_played) / count(*)
      FROM appearances JOIN (SELECT DISTINCT player_id, position FROM players WHERE position IS NOT NULL) p USING (player_id)
      GROUP BY player_id HAVING sum(minutes_played) >= {minutes}""").fetchall()
    x = np.array([r[2:] for r in rows], float)
    return {r[0]: (r[1], v) for r, v in zip(rows, x / x.std(axis=0))}


def assert_nearest(found, players, k=5):
    by_player = {}
    for r in found:
        by_player.setdefault(r.player_id, []).append(r)
    for position in {p for p, _ in players.values()}:
        ids = np.array([i for i, (p, _) in players.items() if p == position])
        x = np.stack([players[i][1] for i in ids])
        for i, v in zip(ids, x):
            away = np.sort(np.sqrt(((x[ids != i] - v) ** 2).sum(axis=1)))[:k]
            got = sorted(by_player.pop(int(i), []), key=lambda r: r.rank)
            assert [r.rank for r in got] == list(range(1, len(away) + 1))
            others = [r.similar_player_id for r in got]
            assert i not in others and len(set(others)) == len(others) and all(players[o][0] == position for o in others)
            assert np.allclose([r.distance for r in got], away) and np.allclose([np.linalg.norm(players[o][1] - v) for o in others], away)
    assert not by_player


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_similar_players_are_the_nearest(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_nearest(jobs.similar_players(spark, root).collect(), exact_neighbours(duck_for(root)))


def test_similar_players_across_many_cells(spark, monkeypatch):
    """Small cells, so that most searches leave the own one; many players share a record."""
    monkeypatch.setattr(similar, "CELL", 20)
    draw = random.Random(5)
    players = [(i, draw.choice(["Attack", "Midfield"]) if i > 2 else "Goalkeeper") for i in range(900)]
    rows = [(i, 90 * 10, draw.choice([0, 0, 1, 2, 7]) if i % 3 else 0, draw.randint(0, 5) if i % 3 else 0, draw.randint(0, 9) if i % 3 else 0) for i, _ in players]
    appearances = spark.createDataFrame(rows, "player_id bigint, minutes_played bigint, goals bigint, assists bigint, yellow_cards bigint")
    found = similar.similar_players(spark.createDataFrame(players, "player_id bigint, position string"), appearances).collect()
    x = np.array([[g, a, y] for _, _, g, a, y in rows]) / 10
    assert_nearest(found, {i: (p, v) for (i, p), v in zip(players, x / x.std(axis=0))})


def test_metrics_that_do_not_vary_have_no_correlation(spark):
    ddl = "competition_id string, " + ", ".join(f"{m} bigint" for m in shots.METRICS)
    rows = [("CL", None, 1, 0, 3, 1, 2), ("GB1", 10, 1, 0, 3, None, 2), ("GB1", 20, 2, 0, 1, 1, None), ("GB1", 30, 3, 0, None, 1, 5)]
    found = {(r.competition_id, r.metric_a, r.metric_b): (r.observations, r.correlation) for r in shots.metric_correlations(spark.createDataFrame(rows, ddl)).collect()}
    assert len(found) == 30
    assert found["GB1", "attendance", "goals"] == (3, 1.0) and found["GB1", "goals", "shots"] == (2, -1.0)
    assert found["GB1", "goals", "red_cards"] == (3, None) and found["CL", "goals", "shots"] == (1, None) and found["CL", "attendance", "goals"] == (0, None)


def test_as_of_join_takes_the_latest_fact(spark):
    day = lambda n: datetime.date(2024, 1, n)
    left = spark.createDataFrame([(1, day(5), "a"), (1, day(5), "b"), (1, day(1), "c"), (1, None, "d"), (2, day(9), "e")], "k int, at date, name string")
    right = spark.createDataFrame([(1, day(5), 10), (1, day(5), 30), (1, day(5), 20), (1, day(6), 99), (1, day(4), 50), (1, day(5), None), (3, day(1), 7)], "k int, seen date, fact int")
    assert {r.name: r.fact for r in as_of_join(left, right, "k", "at", "seen", "fact").collect()} == {"a": 30, "b": 30, "c": None, "d": None, "e": None}


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_expected_goals_beat_the_share_of_goals(spark, request, folder):
    root = request.getfixturevalue(folder)
    truth = duck_for(root).sql("""
      SELECT shot_id, season, shot_result = 'Goal' FROM shots JOIN (SELECT game_id, min(season) AS season FROM games GROUP BY 1) USING (game_id)
      WHERE shot_result <> 'Own goal'""").fetchall()
    train = [goal for _, season, goal in truth if season <= 2022]
    share, actual = sum(train) / len(train), {i: goal for i, season, goal in truth if season in (2023, 2024)}
    found = {r.shot_id: r.expected_goal for r in jobs.expected_goals(spark, root).collect()}
    assert found.keys() == actual.keys() and all(0 <= p <= 1 for p in found.values())
    loss = lambda p: -sum(math.log(p(i) if goal else 1 - p(i)) for i, goal in actual.items())
    assert loss(found.get) <= 0.95 * loss(lambda i: share)


def test_shots_are_rated_in_a_session_that_observed_metrics(spark, sf0001):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    assert jobs.expected_goals(spark, sf0001).collect()
