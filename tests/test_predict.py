"""The two learned models, judged on held-out rows against naive predictors."""

from __future__ import annotations

import math

import pytest

from tests.conftest import duck_for
from touchline.plans import jobs

OUTCOME_TRUTH = """
SELECT game_id, season, date,
       CASE WHEN home_club_goals > away_club_goals THEN 'home'
            WHEN home_club_goals < away_club_goals THEN 'away' ELSE 'draw' END AS outcome
FROM (SELECT DISTINCT * FROM games)
WHERE home_club_goals IS NOT NULL AND away_club_goals IS NOT NULL
"""


def outcome_scores(rows, truth):
    """Accuracy and mean log loss of the model and of the training label frequencies."""
    train = [t[3] for t in truth if t[1] <= 2022]
    freq = {o: train.count(o) / len(train) for o in ("home", "draw", "away")}
    latest = {}
    for game, season, date, outcome in truth:
        if season in (2023, 2024) and (game not in latest or date > latest[game][0]):
            latest[game] = (date, outcome)
    actual = {g: o for g, (_, o) in latest.items()}
    prob = lambda r, o: {"home": r.p_home, "draw": r.p_draw, "away": r.p_away}[o]
    model_acc = sum(r.predicted == actual[r.game_id] for r in rows) / len(rows)
    model_loss = -sum(math.log(prob(r, actual[r.game_id])) for r in rows) / len(rows)
    base_acc = sum(o == max(freq, key=freq.get) for o in actual.values()) / len(actual)
    base_loss = -sum(math.log(freq[o]) for o in actual.values()) / len(actual)
    return actual, model_acc, base_acc, model_loss, base_loss


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_match_outcome_model(spark, request, folder):
    root = request.getfixturevalue(folder)
    result = jobs.match_outcome_model(spark, root)
    assert result.columns == ["game_id", "p_home", "p_draw", "p_away", "predicted"]
    rows = result.collect()
    truth = duck_for(root).sql(OUTCOME_TRUTH).fetchall()
    actual, model_acc, base_acc, model_loss, base_loss = outcome_scores(rows, truth)
    assert sorted(r.game_id for r in rows) == sorted(actual)
    for r in rows:
        probs = {"home": r.p_home, "draw": r.p_draw, "away": r.p_away}
        assert all(0.0 <= p <= 1.0 for p in probs.values())
        assert sum(probs.values()) == pytest.approx(1.0, abs=1e-9)
        assert probs[r.predicted] == max(probs.values())
    assert model_acc >= base_acc
    assert model_loss < base_loss


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_market_value_model(spark, request, folder):
    root = request.getfixturevalue(folder)
    result = jobs.market_value_model(spark, root)
    assert result.columns == ["player_id", "predicted_value"]
    predicted = {r.player_id: r.predicted_value for r in result.collect()}
    valued = duck_for(root).sql(
        "SELECT player_id, market_value_in_eur FROM players WHERE market_value_in_eur IS NOT NULL"
    ).fetchall()
    train = sorted(v for p, v in valued if p % 5)
    mid = len(train) // 2
    median = train[mid] if len(train) % 2 else (train[mid - 1] + train[mid]) / 2
    held_out = [(p, v) for p, v in valued if p % 5 == 0]
    assert sorted(predicted) == sorted(p for p, _ in held_out)
    assert all(v >= 0 for v in predicted.values())
    rmse = lambda f: math.sqrt(sum((math.log1p(f(p)) - math.log1p(v)) ** 2 for p, v in held_out) / len(held_out))
    assert rmse(predicted.get) < rmse(lambda p: median)
