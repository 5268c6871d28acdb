"""DuckDB statements of the dashboard reports (all selectors left open), written
independently of the DataFrame code over the models as views under their names."""


COMPETITION_SUMMARY_SQL = f"""
SELECT name, count(*)::BIGINT AS seasons, avg(total_goals)::DOUBLE AS avg_goals_per_season,
       avg(avg_attendance)::DOUBLE AS avg_attendance
FROM goal_formation WHERE season <> 2012 AND name IS NOT NULL GROUP BY name
"""

MANAGER_IMPACT_SQL = f"""
SELECT club_name, manager_name, avg(win_rate) / 100.0 AS avg_win_rate, sum(wins)::BIGINT AS wins,
       sum(total_games)::BIGINT AS total_games, count(*)::BIGINT AS seasons_managed
FROM club_win_analysis
WHERE club_name IS NOT NULL AND manager_name IS NOT NULL
GROUP BY club_name, manager_name
"""

CURRENT_SQUAD_BODY = f"""
SELECT current_club_name, player_name, player_id, position, date_of_birth, current_market_value_in_eur
FROM (
  SELECT *, row_number() OVER (PARTITION BY current_club_name, player_name
                               ORDER BY current_market_value_in_eur DESC NULLS LAST, player_id ASC) AS rn
  FROM mart_player_transfer_analysis WHERE current_club_name IS NOT NULL
) WHERE rn = 1
"""
CURRENT_SQUAD_SQL = CURRENT_SQUAD_BODY

SQUAD_COMPOSITION_SQL = f"""
SELECT current_club_name, position, players,
       players::DOUBLE / sum(players) OVER (PARTITION BY current_club_name) AS share
FROM (
  SELECT current_club_name, position, count(*)::BIGINT AS players
  FROM ({CURRENT_SQUAD_BODY}) WHERE position IS NOT NULL GROUP BY current_club_name, position
)
"""

TOP_VALUED_PLAYERS_SQL = f"""
SELECT current_club_name, rnk AS rank, player_name, position, current_market_value_in_eur FROM (
  SELECT *, (row_number() OVER (PARTITION BY current_club_name
            ORDER BY current_market_value_in_eur DESC NULLS LAST, player_name ASC NULLS LAST))::BIGINT AS rnk
  FROM ({CURRENT_SQUAD_BODY})
) WHERE rnk <= 10
"""

CLUB_LATEST_SEASON_SQL = f"""
SELECT club_name, season, win_rate, manager_name FROM (
  SELECT *, row_number() OVER (PARTITION BY club_name
            ORDER BY season DESC, manager_name ASC NULLS LAST, club_id ASC) AS rn
  FROM club_win_analysis
) WHERE rn = 1
"""

CLUB_PERFORMANCE_SQL = f"""
SELECT club_id, club_name, season, manager_name, win_rate, total_games FROM club_win_analysis
"""

STANDINGS_TABLE_SQL = f"""
SELECT competition_name, season, position, club_name, games_played, wins, draws, losses,
       goals_for, goals_against, goal_difference, points
FROM leaderboard
"""

TOP_TEAMS_SQL = f"""
SELECT competition_name, season, rnk AS rank, stage, club_id, club_name, points, goal_difference, goals_for
FROM (
  SELECT *, (row_number() OVER (PARTITION BY competition_name, season
            ORDER BY points DESC, goal_difference DESC, goals_for DESC, stage ASC, club_id ASC,
                     club_name ASC NULLS LAST))::BIGINT AS rnk
  FROM leaderboard
) WHERE rnk <= 5
"""

COMPETITION_SEASON_STATS_SQL = f"""
SELECT name, season, total_goals, avg_attendance, best_formation,
       best_formation_win_rate / 100.0 AS best_formation_win_fraction
FROM goal_formation WHERE season <> 2012
"""

FORMATION_TIMELINE_BODY = f"""
SELECT name, season, best_formation,
       CASE WHEN best_formation LIKE '4-3%' THEN '4-3-3 Variations'
            WHEN best_formation LIKE '4-2-3%' THEN '4-2-3-1 Variations'
            WHEN best_formation LIKE '3-4%' OR best_formation LIKE '3-5%' THEN '3 at the back'
            ELSE best_formation END AS formation_family,
       best_formation_win_rate / 100.0 AS win_fraction, total_goals
FROM goal_formation WHERE season <> 2012
"""
FORMATION_TIMELINE_SQL = FORMATION_TIMELINE_BODY

FORMATION_FAMILY_COUNTS_SQL = f"""
SELECT name, formation_family, count(*)::BIGINT AS seasons
FROM ({FORMATION_TIMELINE_BODY}) WHERE formation_family IS NOT NULL
GROUP BY name, formation_family
"""

PLAYER_CARD_BODY = f"""
SELECT player_name, player_id, date_of_birth, position, hometown, foot, height_in_cm,
       current_club_name, current_market_value_in_eur, highest_market_value_in_eur, image_url,
       total_transfers, value_change, value_change_percentage, first_transfer_season,
       last_transfer_season
FROM (
  SELECT *, row_number() OVER (PARTITION BY player_name
            ORDER BY transfer_season DESC NULLS LAST, transfer_order DESC NULLS LAST,
                     player_id ASC NULLS LAST, total_transfers ASC NULLS LAST,
                     min_transfer_value ASC NULLS LAST, max_transfer_value ASC NULLS LAST,
                     avg_transfer_value ASC NULLS LAST, first_transfer_season ASC NULLS LAST,
                     last_transfer_season ASC NULLS LAST) AS rn
  FROM mart_player_transfer_analysis
) WHERE rn = 1
"""
PLAYER_CARD_SQL = PLAYER_CARD_BODY

PLAYER_PROFILE_LABELS_SQL = f"""
SELECT player_name,
       CASE WHEN height_in_cm IS NULL THEN 'Unknown' ELSE height_in_cm::VARCHAR || ' cm' END AS height_label,
       CASE WHEN current_market_value_in_eur IS NULL THEN 'Unknown'
            ELSE '€' || format('{{:,}}', current_market_value_in_eur) END AS current_value_label,
       CASE WHEN highest_market_value_in_eur IS NULL THEN 'Unknown'
            ELSE '€' || format('{{:,}}', highest_market_value_in_eur) END AS highest_value_label,
       CASE WHEN value_change IS NULL THEN 'N/A'
            ELSE '€' || format('{{:,}}', round_even(value_change, 0)::BIGINT) END AS value_change_label,
       CASE WHEN value_change IS NOT NULL AND value_change_percentage IS NOT NULL
            THEN printf('%.1f', round_even(value_change_percentage, 1)) || '%' END AS change_percent_label,
       first_transfer_season || ' - ' || last_transfer_season AS career_span
FROM ({PLAYER_CARD_BODY})
"""

PLAYER_TRANSFER_HISTORY_SQL = f"""
SELECT player_name, transfer_season, from_club_name, to_club_name, transfer_market_value_in_eur
FROM mart_player_transfer_analysis
"""

SELECTOR_VALUES_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT 'competition' AS selector, NULL::VARCHAR AS scope, name AS value FROM goal_formation
  UNION ALL SELECT 'standings_competition', NULL, competition_name FROM leaderboard
  UNION ALL SELECT 'season', competition_name, season::VARCHAR FROM leaderboard
  UNION ALL SELECT 'club', NULL, club_name FROM club_win_analysis
  UNION ALL SELECT 'player', NULL, player_name FROM mart_player_transfer_analysis
) WHERE value IS NOT NULL
"""
