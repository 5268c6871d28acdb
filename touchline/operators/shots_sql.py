"""DuckDB statements of the match statistics, written independently of the Spark jobs."""

MATCH_TEAM_STATS_SQL = """
WITH g AS (SELECT DISTINCT * FROM games), sides AS (
  SELECT game_id, competition_id, season, date, attendance, home_club_id AS club_id, 'Home' AS hosting, home_club_goals AS goals, away_club_goals AS other FROM g
  UNION ALL
  SELECT game_id, competition_id, season, date, attendance, away_club_id, 'Away', away_club_goals, home_club_goals FROM g
), s AS (
  SELECT game_id, club_id, count(*) FILTER (shot_result <> 'Own goal') AS shots, count(*) FILTER (shot_result IN ('Goal', 'Saved')) AS on_target
  FROM shots GROUP BY ALL
), c AS (
  SELECT game_id, player_club_id AS club_id, coalesce(sum(yellow_cards), 0) AS yellow, coalesce(sum(red_cards), 0) AS red FROM appearances GROUP BY ALL
)
SELECT x.game_id, competition_id, season, date, attendance, x.club_id, hosting, goals,
       CASE WHEN goals > other THEN 'W' WHEN goals = other THEN 'D' WHEN goals < other THEN 'L' END AS result,
       CASE WHEN x.game_id IN (SELECT game_id FROM shots) THEN coalesce(s.shots, 0) END AS shots,
       CASE WHEN x.game_id IN (SELECT game_id FROM shots) THEN coalesce(s.on_target, 0) END AS shots_on_target,
       CASE WHEN x.game_id IN (SELECT game_id FROM appearances) THEN coalesce(c.yellow, 0)::BIGINT END AS yellow_cards,
       CASE WHEN x.game_id IN (SELECT game_id FROM appearances) THEN coalesce(c.red, 0)::BIGINT END AS red_cards
FROM sides x LEFT JOIN s ON s.game_id = x.game_id AND s.club_id = x.club_id LEFT JOIN c ON c.game_id = x.game_id AND c.club_id = x.club_id
"""

METRIC_CORRELATIONS_SQL = f"""
WITH stats AS ({MATCH_TEAM_STATS_SQL}), numbered AS (SELECT row_number() OVER () AS id, * FROM stats), long AS (
  SELECT id, competition_id, metric, value FROM numbered
  UNPIVOT INCLUDE NULLS (value FOR metric IN (attendance, goals, red_cards, shots, shots_on_target, yellow_cards))
), pairs AS (
  SELECT a.competition_id, a.metric AS metric_a, b.metric AS metric_b, a.value::DOUBLE AS x, b.value::DOUBLE AS y
  FROM long a JOIN long b ON a.id = b.id AND a.metric < b.metric
)
SELECT competition_id, metric_a, metric_b, count(x + y) AS observations,
       CASE WHEN min(x) FILTER (y IS NOT NULL) < max(x) FILTER (y IS NOT NULL) AND min(y) FILTER (x IS NOT NULL) < max(y) FILTER (x IS NOT NULL)
            THEN round(corr(x, y), 6) END AS correlation
FROM pairs GROUP BY ALL
"""
