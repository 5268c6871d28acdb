"""Each job against its independently written DuckDB statement, on the regular test
tables and on the small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches_sql
from tests.conftest import duck_for
from touchline.operators import (
    careers_sql,
    matchplay_sql,
    names_sql,
    quality_sql,
    refine_sql,
    reports_sql,
    shots_sql,
    squads_sql,
    stats_sql,
)
from touchline.plans import jobs
from touchline.plans.layers import MODELS

CASES = {
    "silver_cups": refine_sql.SILVER_CUPS_SQL,
    "silver_players": refine_sql.SILVER_PLAYERS_SQL,
    "silver_clubs": refine_sql.SILVER_CLUBS_SQL,
    "silver_games": refine_sql.SILVER_GAMES_SQL,
    "silver_transfers": refine_sql.SILVER_TRANSFERS_SQL,
    "silver_appearances": refine_sql.SILVER_APPEARANCES_SQL,
    "gold_clubs": refine_sql.GOLD_CLUBS_SQL,
    "gold_transfer": refine_sql.GOLD_TRANSFER_SQL,
    "gold_players": refine_sql.GOLD_PLAYERS_SQL,
    "gold_appearances": refine_sql.GOLD_APPEARANCES_SQL,
    "appearance_lineup_detail": refine_sql.APPEARANCE_LINEUP_DETAIL_SQL,
    "player_profiles": refine_sql.PLAYER_PROFILES_SQL,
    "extract_club_names": names_sql.EXTRACT_CLUB_NAMES_SQL,
    "silver_club_names": names_sql.SILVER_CLUB_NAMES_SQL,
    "gold_games": names_sql.GOLD_GAMES_SQL,
    "uncached_club_ids": names_sql.UNCACHED_CLUB_IDS_SQL,
    "merge_name_cache": names_sql.MERGE_NAME_CACHE_SQL,
    "clubs_nameless_both_sides": names_sql.CLUBS_NAMELESS_BOTH_SIDES_SQL,
    "name_repair_audit": names_sql.NAME_REPAIR_AUDIT_SQL,
    "competition_summary": reports_sql.COMPETITION_SUMMARY_SQL,
    "manager_impact": reports_sql.MANAGER_IMPACT_SQL,
    "current_squad": reports_sql.CURRENT_SQUAD_SQL,
    "squad_composition": reports_sql.SQUAD_COMPOSITION_SQL,
    "top_valued_players": reports_sql.TOP_VALUED_PLAYERS_SQL,
    "club_latest_season": reports_sql.CLUB_LATEST_SEASON_SQL,
    "club_performance": reports_sql.CLUB_PERFORMANCE_SQL,
    "standings_table": reports_sql.STANDINGS_TABLE_SQL,
    "top_teams": reports_sql.TOP_TEAMS_SQL,
    "competition_season_stats": reports_sql.COMPETITION_SEASON_STATS_SQL,
    "formation_timeline": reports_sql.FORMATION_TIMELINE_SQL,
    "formation_family_counts": reports_sql.FORMATION_FAMILY_COUNTS_SQL,
    "player_card": reports_sql.PLAYER_CARD_SQL,
    "player_profile_labels": reports_sql.PLAYER_PROFILE_LABELS_SQL,
    "player_transfer_history": reports_sql.PLAYER_TRANSFER_HISTORY_SQL,
    "selector_values": reports_sql.SELECTOR_VALUES_SQL,
    "null_profile": quality_sql.NULL_PROFILE_SQL,
    "table_summary": quality_sql.TABLE_SUMMARY_SQL,
    "check_unique_keys": quality_sql.CHECK_UNIQUE_KEYS_SQL,
    "check_references": quality_sql.CHECK_REFERENCES_SQL,
    "check_domains": quality_sql.CHECK_DOMAINS_SQL,
    "club_games_reconciliation": quality_sql.CLUB_GAMES_RECONCILIATION_SQL,
    "repeated_rows_report": quality_sql.REPEATED_ROWS_REPORT_SQL,
    "model_not_null_tests": quality_sql.MODEL_NOT_NULL_TESTS_SQL,
    "player_value_history": stats_sql.PLAYER_VALUE_HISTORY_SQL,
    "top_scorers": stats_sql.TOP_SCORERS_SQL,
    "discipline_summary": stats_sql.DISCIPLINE_SUMMARY_SQL,
    "player_season_output": stats_sql.PLAYER_SEASON_OUTPUT_SQL,
    "home_advantage": matchplay_sql.HOME_ADVANTAGE_SQL,
    "head_to_head": matchplay_sql.HEAD_TO_HEAD_SQL,
    "goal_minute_bands": matchplay_sql.GOAL_MINUTE_BANDS_SQL,
    "card_reasons": matchplay_sql.CARD_REASONS_SQL,
    "club_form": matchplay_sql.CLUB_FORM_SQL,
    "transfer_flows": matchplay_sql.TRANSFER_FLOWS_SQL,
    "club_captains": matchplay_sql.CLUB_CAPTAINS_SQL,
    "standings_by_matchday": matchplay_sql.STANDINGS_BY_MATCHDAY_SQL,
    "player_exploration": refine_sql.PLAYER_EXPLORATION_SQL,
    "transfer_exploration": refine_sql.TRANSFER_EXPLORATION_SQL,
    "on_pitch_goal_balance": careers_sql.ON_PITCH_GOAL_BALANCE_SQL,
    "transfer_outcomes": careers_sql.TRANSFER_OUTCOMES_SQL,
    "match_team_stats": shots_sql.MATCH_TEAM_STATS_SQL,
    "metric_correlations": shots_sql.METRIC_CORRELATIONS_SQL,
    "squad_value_history": squads_sql.SQUAD_VALUE_HISTORY_SQL,
    "player_partnerships": squads_sql.PLAYER_PARTNERSHIPS_SQL,
    "comebacks": squads_sql.COMEBACKS_SQL,
}


#: Statements that read the models, which have worked cases of their own.
MODEL_READERS = {v for k, v in vars(reports_sql).items() if k.endswith("_SQL")} | {quality_sql.MODEL_NOT_NULL_TESTS_SQL}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_oracle(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    con = duck_for(root)
    if CASES[name] in MODEL_READERS:
        for model in MODELS:
            con.register(model, getattr(jobs, model)(spark, root).toArrow())
    assert_matches_sql(getattr(jobs, name)(spark, root), con, CASES[name])
