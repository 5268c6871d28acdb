"""DuckDB statements of the career statistics, written independently of the Spark jobs."""

ON_PITCH_GOAL_BALANCE_SQL = """
WITH squad AS (
  SELECT game_id, club_id, player_id, max(CASE WHEN type = 'starting_lineup' THEN 1 ELSE 0 END) AS starts
  FROM game_lineups GROUP BY ALL
), ev AS (SELECT * FROM game_events WHERE minute IS NOT NULL),
came AS (
  SELECT s.game_id, s.club_id, s.player_id, CASE WHEN starts = 1 THEN -1000 ELSE min(e.minute) END AS came_on
  FROM squad s LEFT JOIN ev e ON e.game_id = s.game_id AND e.player_in_id = s.player_id AND e.type = 'Substitutions'
  GROUP BY s.game_id, s.club_id, s.player_id, starts
), spell AS (
  SELECT c.game_id, c.club_id, c.player_id, c.came_on, coalesce(min(e.minute), 100000) AS went_off
  FROM came c LEFT JOIN ev e ON e.game_id = c.game_id AND e.player_id = c.player_id AND e.minute > c.came_on
    AND (e.type = 'Substitutions' OR (e.type = 'Cards' AND (e.description LIKE '%Red card%' OR e.description LIKE '%Second yellow%')))
  WHERE c.came_on IS NOT NULL GROUP BY ALL
), per_match AS (
  SELECT s.player_id, s.club_id, s.game_id,
         count(*) FILTER (e.club_id = s.club_id) AS gf, count(*) FILTER (e.club_id <> s.club_id) AS ga
  FROM spell s LEFT JOIN ev e ON e.game_id = s.game_id AND e.type = 'Goals' AND e.minute > s.came_on AND e.minute <= s.went_off
  GROUP BY ALL
)
SELECT player_id, club_id, season, count(*) AS matches, sum(gf)::BIGINT AS goals_for, sum(ga)::BIGINT AS goals_against,
       (sum(gf) - sum(ga))::BIGINT AS balance
FROM per_match JOIN (SELECT game_id, min(season) AS season FROM games GROUP BY game_id) USING (game_id)
GROUP BY player_id, club_id, season
"""

TRANSFER_OUTCOMES_SQL = """
WITH moves AS (
  SELECT player_id, transfer_date, from_club_id, to_club_id, max(transfer_fee) AS transfer_fee FROM transfers GROUP BY ALL
), spells AS (
  SELECT m.*, (SELECT min(n.transfer_date) FROM moves n WHERE n.player_id = m.player_id AND n.transfer_date > m.transfer_date) - 1 AS end_date
  FROM moves m
), valued AS (
  SELECT s.*,
    (SELECT max(market_value_in_eur) FROM player_valuations v WHERE v.player_id = s.player_id AND v.date =
      (SELECT max(w.date) FROM player_valuations w WHERE w.player_id = s.player_id AND w.date <= s.transfer_date)) AS value_before,
    (SELECT max(market_value_in_eur) FROM player_valuations v WHERE v.player_id = s.player_id AND v.date =
      (SELECT max(w.date) FROM player_valuations w WHERE w.player_id = s.player_id AND w.date <= coalesce(s.end_date, DATE '9999-12-31'))) AS value_after
  FROM spells s
)
SELECT v.player_id, v.transfer_date, v.from_club_id, v.to_club_id, v.end_date::DATE AS end_date, v.transfer_fee,
       count(a.appearance_id) AS appearances, coalesce(sum(a.minutes_played), 0)::BIGINT AS minutes,
       coalesce(sum(a.goals), 0)::BIGINT AS goals, coalesce(sum(a.assists), 0)::BIGINT AS assists,
       value_before, value_after, value_after - value_before AS value_gain
FROM valued v LEFT JOIN appearances a ON a.player_id = v.player_id AND a.player_club_id = v.to_club_id
  AND a.date >= v.transfer_date AND (v.end_date IS NULL OR a.date <= v.end_date)
GROUP BY ALL
"""
