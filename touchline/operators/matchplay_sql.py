"""DuckDB statements of the match-play statistics, over the source tables as views."""

HOME_ADVANTAGE_SQL = """
WITH m AS (
  SELECT DISTINCT game_id, competition_id, season, date, home_club_id, away_club_id,
         home_club_goals, away_club_goals
  FROM games WHERE home_club_goals IS NOT NULL AND away_club_goals IS NOT NULL
)
SELECT competition_id, season, count(*)::BIGINT AS matches,
       count(*) FILTER (WHERE home_club_goals > away_club_goals)::BIGINT AS home_wins,
       count(*) FILTER (WHERE home_club_goals = away_club_goals)::BIGINT AS draws,
       count(*) FILTER (WHERE home_club_goals < away_club_goals)::BIGINT AS away_wins,
       (count(*) FILTER (WHERE home_club_goals > away_club_goals))::DOUBLE / count(*) AS home_win_share,
       (count(*) FILTER (WHERE home_club_goals = away_club_goals))::DOUBLE / count(*) AS draw_share,
       (count(*) FILTER (WHERE home_club_goals < away_club_goals))::DOUBLE / count(*) AS away_win_share,
       sum(home_club_goals)::DOUBLE / count(*) AS home_goals_per_match,
       sum(away_club_goals)::DOUBLE / count(*) AS away_goals_per_match
FROM m GROUP BY competition_id, season
"""

HEAD_TO_HEAD_SQL = """
WITH m AS (
  SELECT DISTINCT game_id, competition_id, season, date, home_club_id, away_club_id,
         home_club_goals, away_club_goals
  FROM games WHERE home_club_goals IS NOT NULL AND away_club_goals IS NOT NULL
),
p AS (
  SELECT CASE WHEN home_club_id <= away_club_id THEN home_club_id ELSE away_club_id END AS club_a,
         CASE WHEN home_club_id <= away_club_id THEN away_club_id ELSE home_club_id END AS club_b,
         date,
         CASE WHEN home_club_id < away_club_id THEN home_club_goals ELSE away_club_goals END AS a_goals,
         CASE WHEN home_club_id < away_club_id THEN away_club_goals ELSE home_club_goals END AS b_goals
  FROM m
)
SELECT club_a, club_b, count(*)::BIGINT AS matches,
       count(*) FILTER (WHERE a_goals > b_goals)::BIGINT AS club_a_wins,
       count(*) FILTER (WHERE a_goals = b_goals)::BIGINT AS draws,
       count(*) FILTER (WHERE a_goals < b_goals)::BIGINT AS club_b_wins,
       sum(a_goals)::BIGINT AS club_a_goals, sum(b_goals)::BIGINT AS club_b_goals,
       min(date) AS first_date, max(date) AS last_date
FROM p GROUP BY club_a, club_b
"""

GOAL_MINUTE_BANDS_SQL = """
WITH g AS (SELECT DISTINCT game_id, competition_id, season FROM games),
e AS (
  SELECT game_id,
         CASE WHEN minute IS NULL OR minute < 1 THEN 'unknown'
              WHEN minute > 90 THEN '90+'
              ELSE ((minute - 1) // 15 * 15 + 1)::VARCHAR || '-' || ((minute - 1) // 15 * 15 + 15)::VARCHAR
         END AS minute_band
  FROM game_events WHERE type = 'Goals'
),
s AS (
  SELECT g.competition_id, g.season, e.minute_band, count(*)::BIGINT AS goals
  FROM e JOIN g USING (game_id) GROUP BY ALL
)
SELECT competition_id, season, minute_band, goals,
       goals::DOUBLE / sum(goals) OVER (PARTITION BY competition_id, season) AS share
FROM s
"""

CARD_REASONS_SQL = """
WITH g AS (SELECT DISTINCT game_id, competition_id, season FROM games),
e AS (
  SELECT game_id,
         CASE WHEN contains(description, 'Second yellow') THEN 'second_yellow'
              WHEN contains(description, 'Red card') THEN 'red'
              WHEN contains(description, 'Yellow card') THEN 'yellow'
              ELSE 'unknown' END AS card,
         nullif(trim(string_split(description, ',')[3]), '') AS reason
  FROM game_events WHERE type = 'Cards'
),
s AS (
  SELECT g.competition_id, g.season, e.card, e.reason, count(*)::BIGINT AS cards
  FROM e JOIN g USING (game_id) GROUP BY ALL
)
SELECT competition_id, season, card, reason, cards,
       cards::DOUBLE / sum(cards) OVER (PARTITION BY competition_id, season) AS share
FROM s
"""

CLUB_FORM_SQL = """
WITH m AS (
  SELECT DISTINCT game_id, competition_id, season, date, home_club_id, away_club_id,
         home_club_goals, away_club_goals
  FROM games WHERE home_club_goals IS NOT NULL AND away_club_goals IS NOT NULL
),
s AS (
  SELECT game_id, date, home_club_id AS club_id, 'home' AS side,
         CASE WHEN home_club_goals > away_club_goals THEN 'W'
              WHEN home_club_goals = away_club_goals THEN 'D' ELSE 'L' END AS result
  FROM m
  UNION ALL
  SELECT game_id, date, away_club_id AS club_id, 'away' AS side,
         CASE WHEN away_club_goals > home_club_goals THEN 'W'
              WHEN away_club_goals = home_club_goals THEN 'D' ELSE 'L' END AS result
  FROM m
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY club_id ORDER BY date, game_id, side, result) AS rn FROM s
)
SELECT t.game_id, t.date, t.club_id, t.side,
       count(p.rn)::BIGINT AS form_matches,
       coalesce(sum(CASE p.result WHEN 'W' THEN 3 WHEN 'D' THEN 1 WHEN 'L' THEN 0 END), 0)::BIGINT AS form_points,
       coalesce(string_agg(p.result, '' ORDER BY p.rn), '') AS form
FROM r t LEFT JOIN r p ON p.club_id = t.club_id AND p.rn BETWEEN t.rn - 5 AND t.rn - 1
GROUP BY t.game_id, t.date, t.club_id, t.side, t.rn
"""

TRANSFER_FLOWS_SQL = """
WITH t AS (
  SELECT DISTINCT player_id, transfer_date, transfer_season, from_club_id, to_club_id, transfer_fee,
         market_value_in_eur, from_club_name, to_club_name, player_name
  FROM transfers
)
SELECT f.domestic_competition_id AS from_competition_id, o.domestic_competition_id AS to_competition_id,
       count(*)::BIGINT AS moves,
       count(*) FILTER (WHERE t.transfer_fee > 0)::BIGINT AS paid_moves,
       count(*) FILTER (WHERE t.transfer_fee = 0)::BIGINT AS free_moves,
       count(*) FILTER (WHERE t.transfer_fee IS NULL)::BIGINT AS unknown_fee_moves,
       sum(t.transfer_fee) AS total_fees,
       avg(t.market_value_in_eur::DOUBLE) AS mean_market_value
FROM t LEFT JOIN clubs f ON f.club_id = t.from_club_id LEFT JOIN clubs o ON o.club_id = t.to_club_id
GROUP BY ALL
"""

CLUB_CAPTAINS_SQL = """
WITH c AS (SELECT DISTINCT game_id, club_id, player_id FROM game_lineups WHERE team_captain),
s AS (SELECT DISTINCT game_id, season FROM games),
pp AS (
  SELECT c.club_id, s.season, c.player_id, count(*)::BIGINT AS captained
  FROM c JOIN s USING (game_id) GROUP BY ALL
),
cm AS (
  SELECT m.club_id, s.season, count(*)::BIGINT AS club_matches
  FROM (SELECT DISTINCT game_id, club_id FROM c) m JOIN s USING (game_id) GROUP BY ALL
)
SELECT pp.club_id, pp.season, pp.player_id, p.name AS player_name, pp.captained, cm.club_matches,
       pp.captained::DOUBLE / cm.club_matches AS share
FROM pp JOIN cm USING (club_id, season) LEFT JOIN players p ON p.player_id = pp.player_id
"""

STANDINGS_BY_MATCHDAY_SQL = """
WITH m AS (
  SELECT DISTINCT game_id, competition_id, season, round, date, home_club_id, away_club_id,
         home_club_goals, away_club_goals
  FROM games
  WHERE home_club_goals IS NOT NULL AND away_club_goals IS NOT NULL
    AND regexp_full_match(round, '[0-9]+\\. Matchday')
),
s AS (
  SELECT competition_id, season, CAST(split_part(round, '.', 1) AS BIGINT) AS matchday,
         home_club_id AS club_id, home_club_goals AS gf, away_club_goals AS ga FROM m
  UNION ALL
  SELECT competition_id, season, CAST(split_part(round, '.', 1) AS BIGINT) AS matchday,
         away_club_id AS club_id, away_club_goals AS gf, home_club_goals AS ga FROM m
),
pm AS (
  SELECT competition_id, season, club_id, matchday, count(*) AS played,
         count(*) FILTER (WHERE gf > ga) AS wins, count(*) FILTER (WHERE gf = ga) AS draws,
         count(*) FILTER (WHERE gf < ga) AS losses, sum(gf) AS gf, sum(ga) AS ga
  FROM s GROUP BY ALL
),
span AS (SELECT competition_id, season, max(matchday) AS last_day FROM pm GROUP BY ALL),
grid AS (
  SELECT c.competition_id, c.season, c.club_id, unnest(range(1, span.last_day + 1)) AS matchday
  FROM (SELECT DISTINCT competition_id, season, club_id FROM pm) c JOIN span USING (competition_id, season)
),
cum AS (
  SELECT g.competition_id, g.season, g.matchday, g.club_id,
         sum(coalesce(pm.played, 0)) OVER w AS played, sum(coalesce(pm.wins, 0)) OVER w AS wins,
         sum(coalesce(pm.draws, 0)) OVER w AS draws, sum(coalesce(pm.losses, 0)) OVER w AS losses,
         sum(coalesce(pm.gf, 0)) OVER w AS goals_for, sum(coalesce(pm.ga, 0)) OVER w AS goals_against
  FROM grid g LEFT JOIN pm USING (competition_id, season, club_id, matchday)
  WINDOW w AS (PARTITION BY g.competition_id, g.season, g.club_id ORDER BY g.matchday
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT competition_id, season, matchday, club_id, played::BIGINT AS played, wins::BIGINT AS wins,
       draws::BIGINT AS draws, losses::BIGINT AS losses, goals_for::BIGINT AS goals_for,
       goals_against::BIGINT AS goals_against, (goals_for - goals_against)::BIGINT AS goal_difference,
       (3 * wins + draws)::BIGINT AS points,
       (row_number() OVER (PARTITION BY competition_id, season, matchday
          ORDER BY 3 * wins + draws DESC, goals_for - goals_against DESC, goals_for DESC, club_id))::BIGINT AS position
FROM cum
"""
