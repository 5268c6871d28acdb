"""Declared schemas of the source tables and the shared default constants."""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Competitions the refresh keeps: the allow-list of competition ids.
ALLOWED_COMPETITIONS = ("CL", "FAC", "USC", "EL", "L1", "ES1", "FR1", "GB1", "IT1")

# Clubs followed by the club win analysis.
TRACKED_CLUBS = (281, 418, 11, 131, 31, 583, 631, 27, 148, 985)

# Season window of the standings model, inclusive.
STANDINGS_FIRST_SEASON = 2021
STANDINGS_LAST_SEASON = 2024

# Season the dashboard leaves out of competition reports.
EXCLUDED_REPORT_SEASON = 2012

# Formation eligibility: groups with fewer matches than this accept every formation,
# larger groups need at least FORMATION_MIN_USES uses.
FORMATION_MIN_MATCHES = 20
FORMATION_MIN_USES = 10


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal(") : -1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def _schema(spec: str) -> T.StructType:
    """Build a nullable StructType from 'name type, name type, ...' without a session."""
    pairs = re.findall(r"(\w+) (decimal\(\d+,\d+\)|\w+)", spec)
    return T.StructType([T.StructField(n, _type(t), True) for n, t in pairs])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "competitions": _schema(
        "competition_id string, competition_code string, name string, sub_type string, "
        "type string, country_id bigint, country_name string, domestic_league_code string, "
        "confederation string, url string, is_major_national_league string"
    ),
    "clubs": _schema(
        "club_id bigint, club_code string, name string, domestic_competition_id string, "
        "total_market_value string, squad_size bigint, average_age decimal(4,2), "
        "foreigners_number bigint, foreigners_percentage decimal(5,2), "
        "national_team_players bigint, stadium_name string, stadium_seats bigint, "
        "net_transfer_record string, coach_name string, last_season bigint, "
        "filename string, url string"
    ),
    "players": _schema(
        "player_id bigint, first_name string, last_name string, name string, "
        "last_season bigint, current_club_id bigint, player_code string, "
        "country_of_birth string, city_of_birth string, country_of_citizenship string, "
        "date_of_birth string, sub_position string, position string, foot string, "
        "height_in_cm bigint, contract_expiration_date string, agent_name string, "
        "image_url string, url string, current_club_domestic_competition_id string, "
        "current_club_name string, market_value_in_eur bigint, "
        "highest_market_value_in_eur bigint"
    ),
    "games": _schema(
        "game_id bigint, competition_id string, season bigint, round string, date date, "
        "home_club_id bigint, away_club_id bigint, home_club_goals bigint, "
        "away_club_goals bigint, home_club_position bigint, away_club_position bigint, "
        "home_club_manager_name string, away_club_manager_name string, stadium string, "
        "attendance bigint, referee string, url string, home_club_formation string, "
        "away_club_formation string, home_club_name string, away_club_name string, "
        "aggregate string, competition_type string"
    ),
    "game_lineups": _schema(
        "game_lineups_id string, date date, game_id bigint, player_id bigint, club_id bigint, "
        "player_name string, type string, position string, number bigint, team_captain boolean"
    ),
    "appearances": _schema(
        "appearance_id string, game_id bigint, player_id bigint, player_club_id bigint, "
        "player_current_club_id bigint, date date, player_name string, competition_id string, "
        "yellow_cards bigint, red_cards bigint, goals bigint, assists bigint, "
        "minutes_played bigint"
    ),
    "game_events": _schema(
        "game_event_id string, date date, game_id bigint, minute bigint, type string, "
        "club_id bigint, player_id bigint, description string, player_in_id bigint, "
        "player_assist_id bigint"
    ),
    "club_games": _schema(
        "game_id bigint, club_id bigint, own_goals bigint, own_position bigint, "
        "own_manager_name string, opponent_id bigint, opponent_goals bigint, "
        "opponent_position bigint, opponent_manager_name string, hosting string, "
        "is_win boolean"
    ),
    "transfers": _schema(
        "player_id bigint, transfer_date date, transfer_season string, from_club_id bigint, "
        "to_club_id bigint, from_club_name string, to_club_name string, "
        "transfer_fee decimal(15,3), market_value_in_eur decimal(15,3), player_name string"
    ),
    "player_valuations": _schema(
        "player_id bigint, date date, market_value_in_eur bigint, current_club_id bigint, "
        "player_club_domestic_competition_id string"
    ),
    "name_cache": _schema("club_id bigint, club_name string"),
    "club_pages": _schema("club_id bigint, status int, html string"),
    "shots": _schema(
        "shot_id bigint, game_id bigint, club_id bigint, player_id bigint, player_assist_id bigint, "
        "minute bigint, situation string, last_action string, shot_type string, shot_result string, "
        "position_x double, position_y double"
    ),
}

# Declared primary keys of the keyed source tables.
PRIMARY_KEYS: dict[str, str] = {
    "players": "player_id",
    "clubs": "club_id",
    "competitions": "competition_id",
    "appearances": "appearance_id",
    "game_lineups": "game_lineups_id",
    "game_events": "game_event_id",
}

# The eight tables the refresh snapshots into the bronze layer, in load order.
BRONZE_TABLES = (
    "appearances",
    "players",
    "games",
    "competitions",
    "clubs",
    "game_events",
    "transfers",
    "game_lineups",
)

# The twelve source tables of a refresh and its reports, in load order.
SOURCE_TABLES = (
    "competitions",
    "clubs",
    "players",
    "games",
    "game_lineups",
    "appearances",
    "game_events",
    "club_games",
    "transfers",
    "player_valuations",
    "name_cache",
    "club_pages",
)
