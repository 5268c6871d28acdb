"""DuckDB statements of the data-quality checks, over the source tables as views.
Per-column statements are generated from the declared schemas."""

from touchline.operators.quality import DOMAINS, NOT_NULL_RULES, REFERENCES
from touchline.operators.refine_sql import SILVER_APPEARANCES_BODY
from touchline.schemas import PRIMARY_KEYS, SOURCE_SCHEMAS, SOURCE_TABLES

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
    f"(count(*) - count({f.name}))::BIGINT AS null_count, count({f.name})::BIGINT AS non_null_count FROM {t}"
    for t in SOURCE_TABLES
    for f in SOURCE_SCHEMAS[t].fields
)

TABLE_SUMMARY_SQL = (
    "SELECT c.table_name, c.ordinal_position::BIGINT AS column_position, c.column_name, "
    "CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' "
    "ELSE replace(lower(c.data_type), ' ', '') END AS data_type, n.row_count "
    "FROM information_schema.columns c JOIN ("
    + " UNION ALL ".join(f"SELECT '{t}' AS t, count(*)::BIGINT AS row_count FROM {t}" for t in SOURCE_TABLES)
    + ") n ON n.t = c.table_name"
)

CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*)::BIGINT AS occurrences "
        f"FROM {t} GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL"
        for t, k in PRIMARY_KEYS.items()
    ]
    + [
        "SELECT 'silver_appearances', CAST(appearance_id AS VARCHAR), count(*)::BIGINT "
        f"FROM ({SILVER_APPEARANCES_BODY}) GROUP BY appearance_id "
        "HAVING count(*) > 1 OR appearance_id IS NULL"
    ]
)

CHECK_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{cc}->{p}.{pc}' AS check_name, CAST(x.{cc} AS VARCHAR) AS missing_value, "
    f"count(*)::BIGINT AS child_rows FROM {c} x "
    f"WHERE x.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{cc}) GROUP BY x.{cc}"
    for c, cc, p, pc in REFERENCES
)

CHECK_DOMAINS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c}' AS check_name, {c} AS value, count(*)::BIGINT AS rows FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in vals)}) GROUP BY {c}"
    for t, c, vals in DOMAINS
)

CLUB_GAMES_RECONCILIATION_SQL = """
WITH sides AS (
  SELECT DISTINCT game_id, home_club_id AS club_id, away_club_id AS opponent_id,
         home_club_goals AS own_goals, away_club_goals AS opponent_goals, 'Home' AS hosting FROM games
  UNION
  SELECT DISTINCT game_id, away_club_id, home_club_id, away_club_goals, home_club_goals, 'Away' FROM games
),
r AS (SELECT DISTINCT game_id, club_id, opponent_id, own_goals, opponent_goals, hosting FROM club_games)
SELECT DISTINCT r.game_id, r.club_id, r.hosting,
       CASE WHEN EXISTS (SELECT 1 FROM sides s WHERE s.game_id = r.game_id AND s.club_id = r.club_id)
            THEN 'mismatch' ELSE 'no_match' END AS issue
FROM r
WHERE NOT EXISTS (
  SELECT 1 FROM sides s
  WHERE s.game_id IS NOT DISTINCT FROM r.game_id AND s.club_id IS NOT DISTINCT FROM r.club_id
    AND s.opponent_id IS NOT DISTINCT FROM r.opponent_id AND s.own_goals IS NOT DISTINCT FROM r.own_goals
    AND s.opponent_goals IS NOT DISTINCT FROM r.opponent_goals AND s.hosting IS NOT DISTINCT FROM r.hosting
)
"""


def _repeated(t: str) -> str:
    cols = ", ".join(f.name for f in SOURCE_SCHEMAS[t].fields)
    return (
        f"SELECT '{t}' AS table_name, sum(n)::BIGINT AS total_rows, count(*)::BIGINT AS distinct_rows, "
        f"(sum(n) - count(*))::BIGINT AS repeated_rows, count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_groups "
        f"FROM (SELECT count(*) AS n FROM {t} GROUP BY {cols})"
    )


REPEATED_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    _repeated(t) for t in ("games", "transfers", "player_valuations", "club_games")
)

_MODEL_BODIES = {
    "players_model": "SELECT * FROM players_model",
    "mart_player_transfer_analysis": "SELECT * FROM mart_player_transfer_analysis",
    "goal_formation": "SELECT * FROM goal_formation",
    "club_win_analysis": "SELECT * FROM club_win_analysis",
    "leaderboard": "SELECT * FROM leaderboard",
}

MODEL_NOT_NULL_TESTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS violations, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM ({_MODEL_BODIES[m]})"
    for m, cols in NOT_NULL_RULES.items()
    for c in cols
)
