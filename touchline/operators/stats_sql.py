"""DuckDB statements of the exact statistics, over the source tables as views."""

PLAYER_VALUE_HISTORY_SQL = """
SELECT player_id, (row_number() OVER w)::BIGINT AS valuation_order, date, market_value_in_eur,
       current_club_id, lag(market_value_in_eur) OVER w AS previous_value,
       market_value_in_eur - lag(market_value_in_eur) OVER w AS value_change,
       max(market_value_in_eur) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak_value_to_date
FROM (SELECT DISTINCT * FROM player_valuations)
WINDOW w AS (PARTITION BY player_id ORDER BY date ASC NULLS LAST, market_value_in_eur ASC NULLS LAST,
             current_club_id ASC NULLS LAST, player_club_domestic_competition_id ASC NULLS LAST)
"""

TOP_SCORERS_SQL = """
WITH gs AS (SELECT DISTINCT game_id, season FROM games),
pp AS (
  SELECT a.competition_id, gs.season, a.player_id, sum(coalesce(a.goals, 0))::BIGINT AS goals,
         sum(coalesce(a.assists, 0))::BIGINT AS assists, count(*)::BIGINT AS appearances
  FROM appearances a JOIN gs ON gs.game_id = a.game_id
  GROUP BY a.competition_id, gs.season, a.player_id
  HAVING sum(coalesce(a.goals, 0)) > 0
),
rk AS (
  SELECT *, (row_number() OVER (PARTITION BY competition_id, season
             ORDER BY goals DESC, assists DESC, player_id ASC))::BIGINT AS rnk FROM pp
)
SELECT rk.competition_id, rk.season, rk.rnk AS rank, rk.player_id, p.name AS player_name,
       rk.goals, rk.assists, rk.appearances
FROM rk LEFT JOIN players p ON p.player_id = rk.player_id WHERE rk.rnk <= 10
"""

DISCIPLINE_SUMMARY_SQL = """
WITH gs AS (SELECT DISTINCT game_id, season FROM games)
SELECT a.player_club_id AS club_id, gs.season, sum(coalesce(a.yellow_cards, 0))::BIGINT AS yellow_cards,
       sum(coalesce(a.red_cards, 0))::BIGINT AS red_cards, count(DISTINCT a.game_id)::BIGINT AS matches,
       (sum(coalesce(a.yellow_cards, 0)) + sum(coalesce(a.red_cards, 0)))::DOUBLE
         / count(DISTINCT a.game_id) AS cards_per_match
FROM appearances a JOIN gs ON gs.game_id = a.game_id
GROUP BY a.player_club_id, gs.season
"""

PLAYER_SEASON_OUTPUT_SQL = """
WITH gs AS (SELECT DISTINCT game_id, season FROM games),
ps AS (
  SELECT a.player_id, gs.season, a.competition_id, count(*)::BIGINT AS appearances,
         sum(coalesce(a.minutes_played, 0))::BIGINT AS minutes_played,
         sum(coalesce(a.goals, 0))::BIGINT AS goals, sum(coalesce(a.assists, 0))::BIGINT AS assists,
         sum(coalesce(a.yellow_cards, 0))::BIGINT AS yellow_cards,
         sum(coalesce(a.red_cards, 0))::BIGINT AS red_cards
  FROM appearances a JOIN gs ON gs.game_id = a.game_id
  GROUP BY a.player_id, gs.season, a.competition_id
)
SELECT ps.player_id, p.name AS player_name, ps.season, ps.competition_id, ps.appearances,
       ps.minutes_played, ps.goals, ps.assists, ps.yellow_cards, ps.red_cards,
       CASE WHEN ps.minutes_played > 0 THEN ps.goals::DOUBLE * 90.0 / ps.minutes_played END AS goals_per_90
FROM ps LEFT JOIN players p ON p.player_id = ps.player_id
"""
