"""DuckDB statements of the club-name repair, written independently of the DataFrame
code (RE2 patterns without back-references), over the source tables as views."""

from touchline.operators.refine_sql import ALLOW_LIST, SILVER_GAMES_BODY

PAGE_NAMES_BODY = r"""
SELECT club_id,
       regexp_replace(
         replace(replace(replace(replace(replace(replace(replace(
           substr(q, 2, length(q) - 2),
           '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&#39;', ''''), '&#039;', ''''),
           '&apos;', ''''), '&amp;', '&'),
         ' - Facts and data$', '') AS club_name
FROM (
  SELECT club_id,
         regexp_extract(tag, '\scontent\s*=\s*("[^"]*"|''[^'']*'')', 1) AS q
  FROM (
    SELECT club_id,
           regexp_extract(html, '<meta\b[^>]*?\sproperty\s*=\s*(?:"og:title"|''og:title'')[^>]*>', 0) AS tag
    FROM club_pages WHERE status = 200 AND html IS NOT NULL
  )
)
WHERE q <> ''
"""

EXTRACT_CLUB_NAMES_SQL = PAGE_NAMES_BODY

WANTED_IDS_BODY = f"""
SELECT home_club_id AS club_id FROM games
WHERE competition_id IN {ALLOW_LIST} AND (home_club_name IS NULL OR home_club_name = '')
UNION
SELECT away_club_id FROM games
WHERE competition_id IN {ALLOW_LIST} AND (away_club_name IS NULL OR away_club_name = '')
"""

CLUB_NAMES_BODY = f"""
SELECT club_id, club_name FROM name_cache WHERE club_id IN ({WANTED_IDS_BODY})
UNION ALL
SELECT club_id, club_name FROM ({PAGE_NAMES_BODY})
WHERE club_id IN ({WANTED_IDS_BODY}) AND club_id NOT IN (SELECT club_id FROM name_cache)
"""
SILVER_CLUB_NAMES_SQL = CLUB_NAMES_BODY

GOLD_GAMES_BODY = f"""
SELECT g.game_id, g.competition_id, g.season, g.round, g.date, g.home_club_id, g.away_club_id,
       g.home_club_goals, g.away_club_goals, g.home_club_manager_name, g.away_club_manager_name,
       g.stadium, g.attendance, g.referee, g.url, g.home_club_formation, g.away_club_formation,
       CASE WHEN g.home_club_name IS NULL OR g.home_club_name = '' THEN h.club_name
            ELSE g.home_club_name END AS home_club_name,
       CASE WHEN g.away_club_name IS NULL OR g.away_club_name = '' THEN a.club_name
            ELSE g.away_club_name END AS away_club_name,
       k.name
FROM ({SILVER_GAMES_BODY}) g
LEFT JOIN ({CLUB_NAMES_BODY}) h ON h.club_id = g.home_club_id
LEFT JOIN ({CLUB_NAMES_BODY}) a ON a.club_id = g.away_club_id
LEFT JOIN (SELECT competition_id, name FROM competitions WHERE competition_id IN {ALLOW_LIST}) k
  ON k.competition_id = g.competition_id
"""
GOLD_GAMES_SQL = GOLD_GAMES_BODY

UNCACHED_CLUB_IDS_SQL = f"""
SELECT club_id, 'https://www.transfermarkt.us/-/datenfakten/verein/' || CAST(club_id AS VARCHAR) AS url
FROM ({WANTED_IDS_BODY}) WHERE club_id NOT IN (SELECT club_id FROM name_cache)
"""

MERGE_NAME_CACHE_SQL = f"""
SELECT club_id, club_name FROM name_cache
UNION ALL
SELECT club_id, club_name FROM ({PAGE_NAMES_BODY})
WHERE club_id NOT IN (SELECT club_id FROM name_cache)
"""

CLUBS_NAMELESS_BOTH_SIDES_SQL = f"""
SELECT home_club_id AS club_id FROM games
WHERE competition_id IN {ALLOW_LIST} AND (home_club_name IS NULL OR home_club_name = '')
INTERSECT
SELECT away_club_id FROM games
WHERE competition_id IN {ALLOW_LIST} AND (away_club_name IS NULL OR away_club_name = '')
"""

NAME_REPAIR_AUDIT_SQL = f"""
WITH s AS ({SILVER_GAMES_BODY}), g AS ({GOLD_GAMES_BODY})
SELECT 'home' AS side,
  (SELECT count(*) FROM s WHERE home_club_name IS NULL OR home_club_name = '') AS games_before,
  (SELECT count(DISTINCT home_club_id) FROM s WHERE home_club_name IS NULL OR home_club_name = '') AS clubs_before,
  (SELECT count(*) FROM g WHERE home_club_name IS NULL OR home_club_name = '') AS games_after,
  (SELECT count(DISTINCT home_club_id) FROM g WHERE home_club_name IS NULL OR home_club_name = '') AS clubs_after
UNION ALL
SELECT 'away',
  (SELECT count(*) FROM s WHERE away_club_name IS NULL OR away_club_name = ''),
  (SELECT count(DISTINCT away_club_id) FROM s WHERE away_club_name IS NULL OR away_club_name = ''),
  (SELECT count(*) FROM g WHERE away_club_name IS NULL OR away_club_name = ''),
  (SELECT count(DISTINCT away_club_id) FROM g WHERE away_club_name IS NULL OR away_club_name = '')
"""
