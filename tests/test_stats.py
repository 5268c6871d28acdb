"""Sketch-based statistics against exact answers, sampling, and plan checks."""

from __future__ import annotations

import math

import pytest

from tests.conftest import duck_for
from touchline.operators import reports
from touchline.plans import jobs
from touchline.sources.tables import read_source


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_players(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {(r.competition_id, r.season): r.players for r in jobs.approx_distinct_players(spark, root).collect()}
    exact = duck_for(root).sql(
        "SELECT a.competition_id, g.season, count(DISTINCT a.player_id) FROM appearances a "
        "JOIN (SELECT DISTINCT game_id, season FROM games) g USING (game_id) GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(exact)
    for comp, season, n in exact:
        est = got[(comp, season)]
        assert est == n if n < 100 else abs(est - n) <= 0.05 * n


def _rank_ok(values, q, v):
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    slack = max(1, math.ceil(0.01 * n))
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - target) <= slack for r in ranks)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_attendance_quantiles(spark, request, folder):
    root = request.getfixturevalue(folder)
    groups = {}
    for comp, season, att in duck_for(root).sql(
        "SELECT competition_id, season, attendance FROM (SELECT DISTINCT * FROM games) WHERE attendance IS NOT NULL"
    ).fetchall():
        groups.setdefault((comp, season), []).append(att)
    got = jobs.attendance_quantiles(spark, root).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.competition_id, r.season)]
        assert r.matches == len(vals)
        assert _rank_ok(vals, 0.5, r.median_attendance) and _rank_ok(vals, 0.9, r.p90_attendance)
        assert r.median_attendance <= r.p90_attendance


def test_market_value_percentiles(spark, sf001):
    groups = {}
    for pos, v in duck_for(sf001).sql(
        "SELECT position, market_value_in_eur FROM players WHERE market_value_in_eur IS NOT NULL"
    ).fetchall():
        groups.setdefault(pos, []).append(v)
    for r in jobs.market_value_percentiles(spark, sf001).collect():
        vals = groups[r.position]
        assert r.players == len(vals)
        assert _rank_ok(vals, 0.25, r.p25) and _rank_ok(vals, 0.5, r.p50) and _rank_ok(vals, 0.75, r.p75)


def test_sample_rows(spark, odd):
    games = read_source(spark, odd, "games")
    table = [tuple(r) for r in games.collect()]
    for seed in (None, 1, 2):
        got = [tuple(r) for r in reports.sample_rows(games, 5, seed).collect()]
        assert len(got) == 5 and all(table.count(r) >= got.count(r) for r in got)
    assert reports.sample_rows(games, 5, 3).collect() == reports.sample_rows(games, 5, 3).collect()
    assert reports.sample_rows(games, 10**6, 3).count() == len(table)


PLAN_CHECKED = [
    "leaderboard", "club_win_analysis", "goal_formation", "players_model", "mart_player_transfer_analysis",
    "gold_games", "silver_appearances", "current_squad", "top_valued_players", "player_card", "top_scorers",
    "check_unique_keys", "check_references", "null_profile", "club_games_reconciliation",
    "home_advantage", "head_to_head", "goal_minute_bands", "card_reasons", "club_form", "transfer_flows",
    "club_captains", "player_season_output", "standings_by_matchday",
]


@pytest.mark.parametrize("name", PLAN_CHECKED)
def test_plans_stay_in_the_jvm(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan has {bad}"
