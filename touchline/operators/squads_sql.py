"""DuckDB statements of the squad statistics, written independently of the Spark jobs."""

SQUAD_VALUE_HISTORY_SQL = """
WITH held AS (
  SELECT DISTINCT ON (player_id, date) player_id, date, current_club_id AS club_id, market_value_in_eur AS value
  FROM player_valuations ORDER BY player_id, date, market_value_in_eur DESC, current_club_id NULLS LAST
), spells AS (
  SELECT *, coalesce(lead(date) OVER (PARTITION BY player_id ORDER BY date), DATE '9999-12-31') AS until FROM held
), days AS (
  SELECT club_id, date FROM spells UNION SELECT club_id, until FROM spells WHERE until < DATE '9999-12-31'
), squads AS (
  SELECT d.club_id, d.date, count(s.player_id) AS players, coalesce(sum(s.value), 0)::BIGINT AS squad_value,
         coalesce(list_sort(list((s.player_id, s.value)) FILTER (s.player_id IS NOT NULL)), []) AS squad
  FROM days d LEFT JOIN spells s ON s.club_id = d.club_id AND s.date <= d.date AND d.date < s.until
  WHERE d.club_id IS NOT NULL GROUP BY d.club_id, d.date
), changed AS (
  SELECT * FROM squads QUALIFY squad IS DISTINCT FROM coalesce(lag(squad) OVER (PARTITION BY club_id ORDER BY date), [])
)
SELECT club_id, date, players, squad_value,
       squad_value - coalesce(lag(squad_value) OVER (PARTITION BY club_id ORDER BY date), 0) AS value_change
FROM changed
"""

PLAYER_PARTNERSHIPS_SQL = """
WITH sides AS (
  SELECT game_id, season, home_club_id AS club_id, home_club_goals - away_club_goals AS margin FROM games WHERE home_club_id <> away_club_id
  UNION ALL
  SELECT game_id, season, away_club_id, away_club_goals - home_club_goals FROM games WHERE home_club_id <> away_club_id
), results AS (
  SELECT game_id, club_id, min(season) AS season, max(CASE sign(margin) WHEN 1 THEN 3 WHEN 0 THEN 1 ELSE 0 END) AS points
  FROM sides WHERE margin IS NOT NULL GROUP BY ALL
), played AS (
  SELECT DISTINCT r.*, a.player_id FROM results r JOIN appearances a ON a.game_id = r.game_id AND a.player_club_id = r.club_id
), together AS (
  SELECT a.season, a.club_id, a.player_id AS player_a, b.player_id AS player_b, count(*) AS matches_together, avg(a.points) AS points_together
  FROM played a JOIN played b ON a.game_id = b.game_id AND a.club_id = b.club_id AND a.player_id < b.player_id GROUP BY ALL
), apart AS (
  SELECT t.season, t.club_id, player_a, player_b, p.game_id, any_value(p.points) AS points
  FROM together t JOIN played p ON p.season = t.season AND p.club_id = t.club_id AND p.player_id IN (player_a, player_b)
  GROUP BY t.season, t.club_id, player_a, player_b, p.game_id HAVING count(*) = 1
)
SELECT t.season, t.club_id, t.player_a, t.player_b, matches_together, points_together, count(x.game_id) AS matches_apart, avg(x.points) AS points_apart
FROM together t LEFT JOIN apart x ON x.season = t.season AND x.club_id = t.club_id AND x.player_a = t.player_a AND x.player_b = t.player_b
GROUP BY ALL
"""

COMEBACKS_SQL = """
WITH g AS (
  SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM games)
  WHERE home_club_id <> away_club_id AND home_club_goals IS NOT NULL AND away_club_goals IS NOT NULL AND game_id IN (SELECT game_id FROM shots)
), scored AS (
  SELECT id, minute, sum(CASE WHEN (club_id = home_club_id) = (shot_result = 'Goal') THEN 1 ELSE -1 END) AS margin
  FROM g JOIN shots s ON s.game_id = g.game_id AND s.club_id IN (home_club_id, away_club_id)
  WHERE minute IS NOT NULL AND shot_result IN ('Goal', 'Own goal') GROUP BY id, minute
), running AS (
  SELECT id, sum(margin) OVER (PARTITION BY id ORDER BY minute) AS margin FROM scored
), extremes AS (SELECT id, max(margin) AS high, min(margin) AS low FROM running GROUP BY id),
sides AS (
  SELECT competition_id, season, home_club_id AS club_id, sign(home_club_goals - away_club_goals) AS won, coalesce(high, 0) > 0 AS led, coalesce(low, 0) < 0 AS trailed
  FROM g LEFT JOIN extremes USING (id)
  UNION ALL
  SELECT competition_id, season, away_club_id, sign(away_club_goals - home_club_goals), coalesce(low, 0) < 0, coalesce(high, 0) > 0 FROM g LEFT JOIN extremes USING (id)
)
SELECT competition_id, season, club_id, count(*) AS matches, count(*) FILTER (led) AS led, count(*) FILTER (trailed) AS trailed,
       3 * count(*) FILTER (trailed AND won = 1) + count(*) FILTER (trailed AND won = 0) AS points_won,
       3 * count(*) FILTER (led AND won = -1) + 2 * count(*) FILTER (led AND won = 0) AS points_dropped
FROM sides GROUP BY ALL
"""
