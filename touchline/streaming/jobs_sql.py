"""DuckDB statements of what the streaming jobs hold once the whole input has
arrived, over the source tables as views."""


STREAM_LIVE_SCORES_SQL = """
WITH ev AS (SELECT DISTINCT ON (game_event_id) * FROM game_events),
sc AS (
  SELECT game_id, club_id, count(*) FILTER (WHERE type = 'Goals')::BIGINT AS goals,
         count(*) FILTER (WHERE type = 'Cards')::BIGINT AS cards, max(minute) AS last_minute
  FROM ev GROUP BY game_id, club_id
),
sides AS (SELECT game_id, home_club_id AS club_id FROM games UNION SELECT game_id, away_club_id FROM games),
clubs AS (
  SELECT game_id, club_id FROM sides WHERE game_id IN (SELECT game_id FROM sc)
  UNION ALL
  SELECT game_id, club_id FROM sc WHERE game_id NOT IN (SELECT game_id FROM sides)
)
SELECT c.game_id, c.club_id, coalesce(sc.goals, 0) AS goals, coalesce(sc.cards, 0) AS cards, sc.last_minute
FROM clubs c LEFT JOIN sc ON sc.game_id = c.game_id AND sc.club_id = c.club_id
"""

VALUATION_UPSERT_SQL = """
SELECT player_id, date, market_value_in_eur, current_club_id, player_club_domestic_competition_id, valuations
FROM (
  SELECT *, row_number() OVER (PARTITION BY player_id
            ORDER BY date DESC, market_value_in_eur DESC, current_club_id ASC NULLS LAST,
                     player_club_domestic_competition_id ASC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY player_id)::BIGINT AS valuations
  FROM player_valuations
) WHERE rn = 1
"""
