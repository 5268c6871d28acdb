"""Silver and gold layers: allow-list filters, projections and lookups.

Every function is DataFrame -> DataFrame. Filters and projections sit directly on
the scans, so Catalyst pushes the competition allow-list into the Parquet reader and
reads only the columns each layer keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import hometown, is_blank
from touchline.schemas import ALLOWED_COMPETITIONS

SILVER_PLAYER_COLUMNS = (
    "player_id",
    "player_name",
    "current_club_name",
    "date_of_birth",
    "position",
    "hometown",
    "foot",
    "height_in_cm",
    "image_url",
    "market_value_in_eur",
    "highest_market_value_in_eur",
)

SILVER_GAME_COLUMNS = (
    "game_id",
    "competition_id",
    "season",
    "round",
    "date",
    "home_club_id",
    "away_club_id",
    "home_club_goals",
    "away_club_goals",
    "home_club_manager_name",
    "away_club_manager_name",
    "stadium",
    "attendance",
    "referee",
    "url",
    "home_club_formation",
    "away_club_formation",
    "home_club_name",
    "away_club_name",
)

SILVER_APPEARANCE_COLUMNS = (
    "game_id",
    "player_id",
    "appearance_id",
    "player_club_id",
    "player_name",
    "competition_id",
    "yellow_cards",
    "red_cards",
    "goals",
    "assists",
    "minutes_played",
    "type",
    "position",
    "number",
    "team_captain",
)

LINEUP_ENTRY_COLUMNS = ("game_id", "player_id", "type", "position", "number", "team_captain")


def in_allow_list(column: str | Column, ids=ALLOWED_COMPETITIONS) -> Column:
    """Exact, case-sensitive membership of a competition id in the allow-list."""
    c = F.col(column) if isinstance(column, str) else column
    return c.isin(list(ids))


def filter_competitions(df: DataFrame, column: str, ids=ALLOWED_COMPETITIONS) -> DataFrame:
    """Keep rows whose competition id is in the allow-list."""
    return df.filter(in_allow_list(column, ids))


def silver_cups(competitions: DataFrame, ids=ALLOWED_COMPETITIONS) -> DataFrame:
    """Allow-listed competitions with six descriptive columns (cups and leagues alike)."""
    return filter_competitions(competitions, "competition_id", ids).select(
        "competition_id", "name", "type", "country_name", "domestic_league_code", "url"
    )


def silver_players(players: DataFrame) -> DataFrame:
    """Eleven profile columns per player, with a `city, country` hometown label."""
    return players.select(
        "player_id",
        F.col("name").alias("player_name"),
        "current_club_name",
        "date_of_birth",
        "position",
        hometown("city_of_birth", "country_of_birth").alias("hometown"),
        "foot",
        "height_in_cm",
        "image_url",
        "market_value_in_eur",
        "highest_market_value_in_eur",
    )


def silver_clubs(clubs: DataFrame, ids=ALLOWED_COMPETITIONS) -> DataFrame:
    """Clubs of allow-listed domestic competitions, renamed and trimmed to 13 columns."""
    return filter_competitions(clubs, "domestic_competition_id", ids).select(
        "club_id",
        F.col("name").alias("club_name"),
        F.col("domestic_competition_id").alias("competition_id"),
        "squad_size",
        "average_age",
        "foreigners_number",
        "foreigners_percentage",
        "national_team_players",
        "stadium_name",
        "stadium_seats",
        "net_transfer_record",
        "last_season",
        "url",
    )


def silver_games(games: DataFrame, ids=ALLOWED_COMPETITIONS) -> DataFrame:
    """Allow-listed matches without the position, aggregate and type columns."""
    return filter_competitions(games, "competition_id", ids).select(*SILVER_GAME_COLUMNS)


def silver_transfers(transfers: DataFrame, players: DataFrame) -> DataFrame:
    """Each transfer with the player's name, position and birth and citizenship details.

    A left join on player_id: a transfer whose player is unknown keeps NULL details.
    """
    p = players.select(
        "player_id",
        F.col("name").alias("player_name_playerdf"),
        "position",
        "country_of_birth",
        "city_of_birth",
        "country_of_citizenship",
    )
    return transfer_moves(transfers).join(p, "player_id", "left").select(
        "player_id",
        "player_name",
        "transfer_season",
        "from_club_name",
        "to_club_name",
        "transfer_market_value_in_eur",
        "player_name_playerdf",
        "position",
        "country_of_birth",
        "city_of_birth",
        "country_of_citizenship",
    )


def distinct_lineups(lineups: DataFrame, by_match_player: bool = False) -> DataFrame:
    """Distinct line-up entries on (game, player, type, position, number, captaincy).

    With `by_match_player`, the entries are first hash-partitioned on (game_id,
    player_id): the de-duplication is then satisfied by that partitioning and a join
    on the same two keys needs no second shuffle of the largest table.
    """
    entries = lineups.select(*LINEUP_ENTRY_COLUMNS)
    if by_match_player:
        entries = entries.repartition("game_id", "player_id")
    return entries.distinct()


def silver_appearances(
    appearances: DataFrame, lineups: DataFrame, ids=ALLOWED_COMPETITIONS
) -> DataFrame:
    """Allow-listed appearances joined to the distinct line-up entries of the same match
    and player. An appearance without an entry is dropped; two differing entries give
    two rows.

    Both sides shuffle once on (game_id, player_id); the line-up entries are
    de-duplicated inside that partitioning, so the largest table crosses the network
    once instead of twice.
    """
    a = filter_competitions(appearances, "competition_id", ids).select(
        "game_id",
        "player_id",
        "appearance_id",
        "player_club_id",
        "player_name",
        "competition_id",
        "yellow_cards",
        "red_cards",
        "goals",
        "assists",
        "minutes_played",
    )
    return a.join(distinct_lineups(lineups, by_match_player=True), ["game_id", "player_id"], "inner").select(
        *SILVER_APPEARANCE_COLUMNS
    )


def appearance_lineup_detail(
    appearances: DataFrame, lineups: DataFrame, ids=ALLOWED_COMPETITIONS
) -> DataFrame:
    """Allow-listed appearances joined to every line-up row of the same match and player,
    without de-duplication (an entry made twice gives two rows)."""
    a = filter_competitions(appearances, "competition_id", ids).select(
        "appearance_id",
        "game_id",
        "player_id",
        "player_club_id",
        "player_name",
        "yellow_cards",
        "red_cards",
        "goals",
        "assists",
        "minutes_played",
    )
    lu = lineups.select("game_id", "player_id", "type", "position", "team_captain")
    return a.join(lu, ["game_id", "player_id"], "inner").select(
        "appearance_id",
        "game_id",
        "player_id",
        "player_club_id",
        "player_name",
        "yellow_cards",
        "red_cards",
        "goals",
        "assists",
        "minutes_played",
        "type",
        "position",
        "team_captain",
    )


def fill_club_names(games: DataFrame, names: DataFrame) -> DataFrame:
    """Replace a NULL or empty club name on either side with the resolved name of that
    club id; an existing non-empty name always wins, and unresolved names stay NULL.

    `names` (club_id, club_name) is a lookup with one row per club id; callers hint it
    for broadcast after checking its size (see `touchline.operators.lookups`), so the
    matches are not shuffled for it. The row count of `games` never changes because
    club_id is unique in `names`.
    """
    home = names.select(F.col("club_id").alias("home_club_id"), F.col("club_name").alias("_home_fill"))
    away = names.select(F.col("club_id").alias("away_club_id"), F.col("club_name").alias("_away_fill"))
    cols = [c for c in games.columns]
    out = games.join(home, "home_club_id", "left").join(away, "away_club_id", "left")
    replaced = {
        "home_club_name": F.when(is_blank("home_club_name"), F.col("_home_fill")).otherwise(
            F.col("home_club_name")
        ),
        "away_club_name": F.when(is_blank("away_club_name"), F.col("_away_fill")).otherwise(
            F.col("away_club_name")
        ),
    }
    return out.select(*[replaced.get(c, F.col(c)).alias(c) for c in cols])


def gold_games(silver_games_df: DataFrame, club_names: DataFrame, cups: DataFrame) -> DataFrame:
    """Silver matches with repaired club names and the competition's name.

    `cups` is the allow-listed competitions table: one row per allowed id at most, so
    its broadcast is bounded by the allow-list, whatever the data size.
    """
    filled = fill_club_names(silver_games_df, club_names)
    comp = F.broadcast(cups.select("competition_id", "name"))
    return filled.join(comp, "competition_id", "left").select(*SILVER_GAME_COLUMNS, "name")


def competition_rounds(silver_games_df: DataFrame, cups: DataFrame) -> DataFrame:
    """Season, competition name and round of every match, which no name repair changes."""
    comp = F.broadcast(cups.select("competition_id", "name"))
    return silver_games_df.select("competition_id", "season", "round").join(comp, "competition_id").select("season", "name", "round")


def transfer_moves(transfers: DataFrame) -> DataFrame:
    """What the publishable transfers tell without the players table."""
    return transfers.select(
        "player_id", "player_name", "transfer_season", "from_club_name", "to_club_name",
        F.col("market_value_in_eur").alias("transfer_market_value_in_eur"),
    )


def gold_clubs(silver_clubs_df: DataFrame, cups: DataFrame) -> DataFrame:
    """Publishable club profiles: eight columns plus the domestic competition's name."""
    comp = F.broadcast(cups.select("competition_id", "name"))
    return silver_clubs_df.join(comp, "competition_id", "left").select(
        "club_id",
        "club_name",
        "competition_id",
        "squad_size",
        "average_age",
        "foreigners_percentage",
        "stadium_name",
        "name",
    )


GOLD_TRANSFER_COLUMNS = (
    "player_id",
    "player_name",
    "transfer_season",
    "from_club_name",
    "to_club_name",
    "transfer_market_value_in_eur",
    "player_name_playerdf",
)


def gold_transfer(silver_transfers_df: DataFrame) -> DataFrame:
    """Publishable transfers: silver transfers without position and birth details."""
    return silver_transfers_df.select(*GOLD_TRANSFER_COLUMNS)


def gold_players(silver_players_df: DataFrame) -> DataFrame:
    """The silver players table, promoted unchanged."""
    return silver_players_df.select(*SILVER_PLAYER_COLUMNS)


def gold_appearances(silver_appearances_df: DataFrame) -> DataFrame:
    """The silver appearances table, promoted unchanged."""
    return silver_appearances_df.select(*SILVER_APPEARANCE_COLUMNS)


# Columns left out when a source table is explored: player names and details not
# used in the analysis, and the transfer date and fee.
EXPLORATION_DROPS = {
    "players": ("first_name", "last_name", "city_of_birth", "contract_expiration_date"),
    "transfers": ("transfer_date", "transfer_fee"),
}


def exploration_columns(df: DataFrame, table: str) -> DataFrame:
    """The exploration view of a source table: players and transfers without the
    columns in `EXPLORATION_DROPS`; other tables unchanged."""
    return df.drop(*EXPLORATION_DROPS.get(table, ()))


def player_profiles(players: DataFrame) -> DataFrame:
    """The exploration profile of each player: eleven columns plus hometown."""
    return players.select(
        "player_id",
        "name",
        "current_club_id",
        "date_of_birth",
        "position",
        "foot",
        "height_in_cm",
        "image_url",
        "current_club_name",
        "market_value_in_eur",
        "highest_market_value_in_eur",
        hometown("city_of_birth", "country_of_birth").alias("hometown"),
    )
