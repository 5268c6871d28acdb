"""DuckDB statements of the silver and gold layers, written independently of the
DataFrame code, over the source tables registered as views under their names.
The tests compare each layer with its statement."""

ALLOW_LIST = "('CL', 'FAC', 'USC', 'EL', 'L1', 'ES1', 'FR1', 'GB1', 'IT1')"

SILVER_CUPS_SQL = f"""
SELECT competition_id, name, type, country_name, domestic_league_code, url
FROM competitions WHERE competition_id IN {ALLOW_LIST}
"""

SILVER_PLAYERS_SQL = """
SELECT player_id, name AS player_name, current_club_name, date_of_birth, position,
       city_of_birth || ', ' || country_of_birth AS hometown, foot, height_in_cm, image_url,
       market_value_in_eur, highest_market_value_in_eur
FROM players
"""

SILVER_CLUBS_SQL = f"""
SELECT club_id, name AS club_name, domestic_competition_id AS competition_id, squad_size,
       average_age, foreigners_number, foreigners_percentage, national_team_players,
       stadium_name, stadium_seats, net_transfer_record, last_season, url
FROM clubs WHERE domestic_competition_id IN {ALLOW_LIST}
"""

SILVER_GAMES_BODY = f"""
SELECT game_id, competition_id, season, round, date, home_club_id, away_club_id,
       home_club_goals, away_club_goals, home_club_manager_name, away_club_manager_name,
       stadium, attendance, referee, url, home_club_formation, away_club_formation,
       home_club_name, away_club_name
FROM games WHERE competition_id IN {ALLOW_LIST}
"""
SILVER_GAMES_SQL = SILVER_GAMES_BODY

SILVER_TRANSFERS_BODY = """
SELECT t.player_id, t.player_name, t.transfer_season, t.from_club_name, t.to_club_name,
       t.market_value_in_eur AS transfer_market_value_in_eur, p.name AS player_name_playerdf,
       p.position, p.country_of_birth, p.city_of_birth, p.country_of_citizenship
FROM transfers t LEFT JOIN players p ON p.player_id = t.player_id
"""
SILVER_TRANSFERS_SQL = SILVER_TRANSFERS_BODY

GOLD_TRANSFER_SQL = f"""
SELECT player_id, player_name, transfer_season, from_club_name, to_club_name,
       transfer_market_value_in_eur, player_name_playerdf
FROM ({SILVER_TRANSFERS_BODY})
"""

SILVER_APPEARANCES_BODY = f"""
SELECT a.game_id, a.player_id, a.appearance_id, a.player_club_id, a.player_name,
       a.competition_id, a.yellow_cards, a.red_cards, a.goals, a.assists, a.minutes_played,
       l.type, l.position, l.number, l.team_captain
FROM appearances a
JOIN (SELECT DISTINCT game_id, player_id, type, position, number, team_captain FROM game_lineups) l
  ON l.game_id = a.game_id AND l.player_id = a.player_id
WHERE a.competition_id IN {ALLOW_LIST}
"""
SILVER_APPEARANCES_SQL = SILVER_APPEARANCES_BODY
GOLD_APPEARANCES_SQL = SILVER_APPEARANCES_BODY
GOLD_PLAYERS_SQL = SILVER_PLAYERS_SQL

GOLD_CLUBS_SQL = f"""
SELECT c.club_id, c.name AS club_name, c.domestic_competition_id AS competition_id,
       c.squad_size, c.average_age, c.foreigners_percentage, c.stadium_name, k.name
FROM clubs c
LEFT JOIN (SELECT competition_id, name FROM competitions WHERE competition_id IN {ALLOW_LIST}) k
  ON k.competition_id = c.domestic_competition_id
WHERE c.domestic_competition_id IN {ALLOW_LIST}
"""

APPEARANCE_LINEUP_DETAIL_SQL = f"""
SELECT a.appearance_id, a.game_id, a.player_id, a.player_club_id, a.player_name,
       a.yellow_cards, a.red_cards, a.goals, a.assists, a.minutes_played,
       l.type, l.position, l.team_captain
FROM appearances a JOIN game_lineups l ON l.game_id = a.game_id AND l.player_id = a.player_id
WHERE a.competition_id IN {ALLOW_LIST}
"""

PLAYER_PROFILES_SQL = """
SELECT player_id, name, current_club_id, date_of_birth, position, foot, height_in_cm,
       image_url, current_club_name, market_value_in_eur, highest_market_value_in_eur,
       city_of_birth || ', ' || country_of_birth AS hometown
FROM players
"""

PLAYER_EXPLORATION_SQL = "SELECT * EXCLUDE (first_name, last_name, city_of_birth, contract_expiration_date) FROM players"

TRANSFER_EXPLORATION_SQL = "SELECT * EXCLUDE (transfer_date, transfer_fee) FROM transfers"
