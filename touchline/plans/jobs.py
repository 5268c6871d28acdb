"""Runnable jobs: each takes a SparkSession and the folder holding the source tables
(`<folder>/<table>.parquet`) and returns the job's result. Jobs of the layers and models also store it in the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import (
    careers,
    marts,
    matchplay,
    names,
    network,
    predict,
    quality,
    refine,
    reports,
    shots,
    similar,
    squads,
    stats,
    strengths,
)
from touchline.plans import quarantine, refresh, warehouse
from touchline.plans.layers import GOLD_TABLES, MODELS, Layers
from touchline.sources.lake import Lake
from touchline.sources.workspace import checkpoint_root, new_run_folder
from touchline.streaming import jobs as streaming
from touchline.schemas import PRIMARY_KEYS, SOURCE_TABLES


def lake_root(spark: SparkSession) -> str:
    """The lake below the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/touchline/lake"


def stored(spark: SparkSession, df: DataFrame, layer: str, name: str) -> DataFrame:
    """Write a new version of a lake table and return what was written."""
    lake = Lake(spark, lake_root(spark))
    lake.write(df, layer, name)
    return lake.read(layer, name)


# ------------------------------------------------------------------ layers


def silver_cups(spark: SparkSession, root: str) -> DataFrame:
    """Allow-listed competitions, six descriptive columns."""
    return stored(spark, Layers(spark, root).silver_cups(), "silver", "silver_cups")


def silver_players(spark: SparkSession, root: str) -> DataFrame:
    """Players with eleven profile columns and a hometown label."""
    return stored(spark, Layers(spark, root).silver_players(), "silver", "silver_players")


def silver_clubs(spark: SparkSession, root: str) -> DataFrame:
    """Clubs of allow-listed domestic competitions."""
    return stored(spark, Layers(spark, root).silver_clubs(), "silver", "silver_clubs")


def silver_games(spark: SparkSession, root: str) -> DataFrame:
    """Matches of allow-listed competitions."""
    return stored(spark, Layers(spark, root).silver_games(), "silver", "silver_games")


def silver_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Transfers with the player's name and birth and citizenship details."""
    return stored(spark, Layers(spark, root).silver_transfers(), "silver", "silver_transfers")


def silver_appearances(spark: SparkSession, root: str) -> DataFrame:
    """Allow-listed appearances joined to their distinct line-up entries."""
    return stored(spark, Layers(spark, root).silver_appearances(), "silver", "silver_appearances")


def silver_club_names(spark: SparkSession, root: str) -> DataFrame:
    """Resolved names of the clubs that lack one in allow-listed matches. Names read from
    pages are saved in a new version of the name cache."""
    lay = Layers(spark, root)
    cache = lay.source("name_cache")
    fresh = names.new_names_for_cache(lay.source("games"), cache, lay.source("club_pages"))
    stored(spark, names.merge_name_cache(cache, fresh), "cache", "name_cache")
    return stored(spark, Layers(spark, root).silver_club_names(), "silver", "silver_club_names")


def gold_games(spark: SparkSession, root: str) -> DataFrame:
    """Silver matches with repaired club names and the competition name."""
    return stored(spark, Layers(spark, root).gold_games(), "gold", "gold_games")


def gold_clubs(spark: SparkSession, root: str) -> DataFrame:
    """Club profiles with their domestic competition's name."""
    return stored(spark, Layers(spark, root).gold_clubs(), "gold", "gold_clubs")


def gold_transfer(spark: SparkSession, root: str) -> DataFrame:
    """Publishable transfers."""
    return stored(spark, Layers(spark, root).gold_transfer(), "gold", "gold_transfer")


def gold_players(spark: SparkSession, root: str) -> DataFrame:
    """Publishable players."""
    return stored(spark, Layers(spark, root).gold_players(), "gold", "gold_players")


def gold_appearances(spark: SparkSession, root: str) -> DataFrame:
    """Publishable appearances."""
    return stored(spark, Layers(spark, root).gold_appearances(), "gold", "gold_appearances")


# ------------------------------------------------------------------ models


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Standings per season, competition, stage and club, seasons 2021-2024."""
    return stored(spark, Layers(spark, root).leaderboard(), "model", "leaderboard")


def club_win_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Season win records of the tracked clubs, one row per manager."""
    return stored(spark, Layers(spark, root).club_win_analysis(), "model", "club_win_analysis")


def goal_formation(spark: SparkSession, root: str) -> DataFrame:
    """Goals, attendance and best formation per season and competition."""
    return stored(spark, Layers(spark, root).goal_formation(), "model", "goal_formation")


def players_model(spark: SparkSession, root: str) -> DataFrame:
    """Transfers with player profile, order and neighbouring values."""
    return stored(spark, Layers(spark, root).players_model(), "model", "players_model")


def mart_player_transfer_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Transfers with career metrics and value change."""
    return stored(spark, Layers(spark, root).mart_player_transfer_analysis(), "model", "mart_player_transfer_analysis")


def matchday_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Matchday number of each standings match, from its round text."""
    return marts.matchday_numbers(Layers(spark, root).gold_games())


# ------------------------------------------------------------------ names


def extract_club_names(spark: SparkSession, root: str) -> DataFrame:
    """Club names parsed from every fetched club page."""
    return names.extract_club_names(Layers(spark, root).source("club_pages"))


# Address of a club profile page, to which the club id is appended.
PAGE_BASE_URL = "https://www.transfermarkt.us/-/datenfakten/verein/"


def uncached_club_ids(spark: SparkSession, root: str, base_url: str = PAGE_BASE_URL) -> DataFrame:
    """Nameless clubs the cache lacks, with the page address to fetch."""
    lay = Layers(spark, root)
    return names.uncached_club_ids(lay.source("games"), lay.source("name_cache"), base_url)


def merge_name_cache(spark: SparkSession, root: str) -> DataFrame:
    """The cache with the names extracted from all pages added; cached names win."""
    lay = Layers(spark, root)
    merged = names.merge_name_cache(lay.source("name_cache"), names.extract_club_names(lay.source("club_pages")))
    return stored(spark, merged, "cache", "name_cache")


def clubs_nameless_both_sides(spark: SparkSession, root: str) -> DataFrame:
    """Clubs lacking a name both at home and away."""
    return names.clubs_nameless_both_sides(Layers(spark, root).source("games"))


def name_repair_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per side, nameless matches and clubs before and after the repair."""
    lay = Layers(spark, root)
    return names.name_repair_audit(lay.silver_games(), lay.gold_games())


# ------------------------------------------------------------------ exploration


def player_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Twelve-column exploration profile per player."""
    return refine.player_profiles(Layers(spark, root).source("players"))


def player_exploration(spark: SparkSession, root: str) -> DataFrame:
    """Players without the name parts, birth city and contract end."""
    return refine.exploration_columns(Layers(spark, root).source("players"), "players")


def transfer_exploration(spark: SparkSession, root: str) -> DataFrame:
    """Transfers without their date and fee."""
    return refine.exploration_columns(Layers(spark, root).source("transfers"), "transfers")


def appearance_lineup_detail(spark: SparkSession, root: str) -> DataFrame:
    """Allow-listed appearances joined to every line-up row."""
    lay = Layers(spark, root)
    return refine.appearance_lineup_detail(lay.source("appearances"), lay.source("game_lineups"))


# ------------------------------------------------------------------ reports


def competition_summary(spark: SparkSession, root: str, competition: str | None = None) -> DataFrame:
    """Per competition: seasons, mean goals per season and mean attendance."""
    return reports.competition_summary(Layers(spark, root).goal_formation(), competition)


def manager_impact(spark: SparkSession, root: str, club: str | None = None) -> DataFrame:
    """Per club and manager: mean win rate, wins, games and seasons."""
    return reports.manager_impact(Layers(spark, root).club_win_analysis(), club)


def current_squad(spark: SparkSession, root: str, club: str | None = None) -> DataFrame:
    """Each club's current squad, one row per player name."""
    return reports.current_squad(Layers(spark, root).mart_player_transfer_analysis(), club)


def squad_composition(spark: SparkSession, root: str, club: str | None = None) -> DataFrame:
    """Players per position in each club's current squad."""
    squad = reports.current_squad(Layers(spark, root).mart_player_transfer_analysis(), club)
    return reports.squad_composition(squad)


def top_valued_players(spark: SparkSession, root: str, club: str | None = None, k: int = 10) -> DataFrame:
    """The k most valuable players of each current squad."""
    squad = reports.current_squad(Layers(spark, root).mart_player_transfer_analysis(), club)
    return reports.top_valued_players(squad, k=k)


def club_latest_season(spark: SparkSession, root: str, club: str | None = None) -> DataFrame:
    """Each club's newest season record."""
    return reports.club_latest_season(Layers(spark, root).club_win_analysis(), club)


def club_performance(spark: SparkSession, root: str, club: str | None = None) -> DataFrame:
    """Win rate and games per season and manager."""
    return reports.club_performance(Layers(spark, root).club_win_analysis(), club)


def standings_table(spark: SparkSession, root: str, competition: str | None = None, season: int | None = None) -> DataFrame:
    """Standings as the dashboard shows them."""
    return reports.standings_table(Layers(spark, root).leaderboard(), competition, season)


def top_teams(spark: SparkSession, root: str, competition: str | None = None, season: int | None = None, k: int = 5) -> DataFrame:
    """The k best standings rows per competition and season."""
    return reports.top_teams(Layers(spark, root).leaderboard(), competition, season, k)


def competition_season_stats(spark: SparkSession, root: str, competition: str | None = None) -> DataFrame:
    """Goals, attendance and best formation per competition season."""
    return reports.competition_season_stats(Layers(spark, root).goal_formation(), competition)


def formation_timeline(spark: SparkSession, root: str, competition: str | None = None) -> DataFrame:
    """Best formation and its family per competition season."""
    return reports.formation_timeline(Layers(spark, root).goal_formation(), competition)


def formation_family_counts(spark: SparkSession, root: str, competition: str | None = None) -> DataFrame:
    """Seasons each formation family was best, per competition."""
    return reports.formation_family_counts(Layers(spark, root).goal_formation(), competition)


def player_card(spark: SparkSession, root: str, player: str | None = None) -> DataFrame:
    """Profile card per player name."""
    return reports.player_card(Layers(spark, root).mart_player_transfer_analysis(), player)


def player_profile_labels(spark: SparkSession, root: str, player: str | None = None) -> DataFrame:
    """Display labels of each player card."""
    card = reports.player_card(Layers(spark, root).mart_player_transfer_analysis(), player)
    return reports.player_profile_labels(card)


def player_transfer_history(spark: SparkSession, root: str, player: str | None = None) -> DataFrame:
    """Transfers by player name, oldest season first."""
    return reports.player_transfer_history(Layers(spark, root).mart_player_transfer_analysis(), player)


def selector_values(spark: SparkSession, root: str) -> DataFrame:
    """Values offered by the dashboard selectors."""
    lay = Layers(spark, root)
    return reports.selector_values(
        lay.goal_formation(), lay.leaderboard(), lay.club_win_analysis(), lay.mart_player_transfer_analysis()
    )


def sample_rows(spark: SparkSession, root: str, table: str = "games", n: int = 5, seed: int | None = None) -> DataFrame:
    """First n rows of a source table, or n seeded pseudo-random rows."""
    return reports.sample_rows(Layers(spark, root).source(table), n, seed)


# ------------------------------------------------------------------ quality


def _sources(spark: SparkSession, root: str, tables=SOURCE_TABLES) -> dict[str, DataFrame]:
    lay = Layers(spark, root)
    return {t: lay.source(t) for t in tables}


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL and non-NULL counts of every source column."""
    return quality.null_profile(_sources(spark, root))


def table_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row count and column names and types of every source table."""
    return quality.table_summary(spark, _sources(spark, root))


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """NULL or repeated primary keys, including appearance ids of silver appearances."""
    lay = Layers(spark, root)
    return quality.check_unique_keys(_sources(spark, root, tuple(PRIMARY_KEYS)), lay.silver_appearances())


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """Foreign-key values without a parent."""
    return quality.check_references(
        _sources(spark, root, ("appearances", "games", "players", "competitions", "clubs"))
    )


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the declared enumerations."""
    return quality.check_domains(_sources(spark, root, ("club_games", "competitions")))


def club_games_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per-club match rows that disagree with the match table."""
    lay = Layers(spark, root)
    return quality.club_games_reconciliation(lay.source("club_games"), lay.source("games"))


def repeated_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows of the tables without a declared key."""
    return quality.repeated_rows_report(
        _sources(spark, root, ("games", "transfers", "player_valuations", "club_games"))
    )


def model_not_null_tests(spark: SparkSession, root: str) -> DataFrame:
    """The 24 not-null data tests of the five models."""
    lay = Layers(spark, root)
    models = {m: getattr(lay, m)() for m in quality.NOT_NULL_RULES}
    return quality.check_not_null(models)


# ------------------------------------------------------------------ statistics


def player_value_history(spark: SparkSession, root: str) -> DataFrame:
    """Each player's valuations in date order with changes and running peak."""
    return stats.player_value_history(Layers(spark, root).source("player_valuations"))


def top_scorers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k top scorers of every competition and season."""
    lay = Layers(spark, root)
    return stats.top_scorers(lay.source("appearances"), lay.source("games"), lay.source("players"), k)


def player_season_output(spark: SparkSession, root: str) -> DataFrame:
    """Appearances, minutes, goals, assists and cards per player, season and competition."""
    lay = Layers(spark, root)
    return stats.player_season_output(lay.source("appearances"), lay.source("games"), lay.source("players"))


def discipline_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cards per club and season."""
    lay = Layers(spark, root)
    return stats.discipline_summary(lay.source("appearances"), lay.source("games"))


def approx_distinct_players(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct players per competition and season."""
    lay = Layers(spark, root)
    return stats.approx_distinct_players(lay.source("appearances"), lay.source("games"))


def attendance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate attendance median and 90th percentile per competition season."""
    return stats.attendance_quantiles(Layers(spark, root).source("games"))


def market_value_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate market-value quartiles per position."""
    return stats.market_value_percentiles(Layers(spark, root).source("players"))


def home_advantage(spark: SparkSession, root: str) -> DataFrame:
    """Home wins, draws and away wins with their shares per competition and season."""
    return matchplay.home_advantage(Layers(spark, root).source("games"))


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """The record of every pair of clubs that met."""
    return matchplay.head_to_head(Layers(spark, root).source("games"))


def goal_minute_bands(spark: SparkSession, root: str) -> DataFrame:
    """Goals per competition, season and minute band."""
    lay = Layers(spark, root)
    return matchplay.goal_minute_bands(lay.source("game_events"), lay.source("games"))


def card_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Cards per competition, season, kind and stated reason."""
    lay = Layers(spark, root)
    return matchplay.card_reasons(lay.source("game_events"), lay.source("games"))


def club_form(spark: SparkSession, root: str) -> DataFrame:
    """Each club's points and results in its previous five matches, before every match."""
    return matchplay.club_form(Layers(spark, root).source("games"))


def transfer_flows(spark: SparkSession, root: str) -> DataFrame:
    """Moves, fees and market values between pairs of domestic leagues."""
    lay = Layers(spark, root)
    return matchplay.transfer_flows(lay.source("transfers"), lay.source("clubs"))


def club_captains(spark: SparkSession, root: str) -> DataFrame:
    """Captains of each club and season with their matches as captain."""
    lay = Layers(spark, root)
    return matchplay.club_captains(lay.source("game_lineups"), lay.source("games"), lay.source("players"))


def standings_by_matchday(spark: SparkSession, root: str) -> DataFrame:
    """Each league's table after every matchday, with positions."""
    return matchplay.standings_by_matchday(Layers(spark, root).source("games"))


def transfer_network_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of clubs over the network of player moves between them."""
    return network.transfer_network_rank(Layers(spark, root).source("transfers"))


def match_outcome_model(spark: SparkSession, root: str) -> DataFrame:
    """Outcome probabilities of the 2023 and 2024 matches, learned from earlier seasons."""
    return predict.match_outcome_model(Layers(spark, root).source("games"))


def market_value_model(spark: SparkSession, root: str) -> DataFrame:
    """Estimated market values of held-out players, learned from the other players."""
    lay = Layers(spark, root)
    return predict.market_value_model(lay.source("players"), lay.source("appearances"), lay.source("games"))


def club_strengths(spark: SparkSession, root: str) -> DataFrame:
    """Attack and defence strength of every club per competition and season."""
    return strengths.club_strengths(Layers(spark, root).source("games"))


def on_pitch_goal_balance(spark: SparkSession, root: str) -> DataFrame:
    """Goals for and against while each player was on the pitch, per club and season."""
    lay = Layers(spark, root)
    return careers.on_pitch_goal_balance(lay.source("game_lineups"), lay.source("game_events"), lay.source("games"))


def similar_players(spark: SparkSession, root: str) -> DataFrame:
    """The five players of the same position with the most similar record, for every player."""
    lay = Layers(spark, root)
    return similar.similar_players(lay.source("players"), lay.source("appearances"))


def transfer_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What every transfer brought the buying club, on the pitch and in market value."""
    lay = Layers(spark, root)
    return careers.transfer_outcomes(lay.source("transfers"), lay.source("appearances"), lay.source("player_valuations"))


def match_team_stats(spark: SparkSession, root: str) -> DataFrame:
    """Goals, result, shots and cards of each side of every match."""
    lay = Layers(spark, root)
    return shots.match_team_stats(lay.source("games"), lay.source("shots"), lay.source("appearances"))


def metric_correlations(spark: SparkSession, root: str) -> DataFrame:
    """How goals, shots, cards and attendance go together in each competition."""
    return shots.metric_correlations(match_team_stats(spark, root))


def expected_goals(spark: SparkSession, root: str) -> DataFrame:
    """The chance of scoring of every shot of 2023 and 2024, learned from earlier seasons."""
    lay = Layers(spark, root)
    return shots.expected_goals(lay.source("shots"), lay.source("games"))


def squad_value_history(spark: SparkSession, root: str) -> DataFrame:
    """Size and market value of each club's squad on every day on which it changed."""
    return squads.squad_value_history(Layers(spark, root).source("player_valuations"))


def player_partnerships(spark: SparkSession, root: str) -> DataFrame:
    """Mean points of a club with both of two team-mates and with just one of them."""
    lay = Layers(spark, root)
    return squads.player_partnerships(lay.source("appearances"), lay.source("games"))


def comebacks(spark: SparkSession, root: str) -> DataFrame:
    """Points that each club won after trailing and dropped after leading."""
    lay = Layers(spark, root)
    return squads.comebacks(lay.source("games"), lay.source("shots"))


# ------------------------------------------------------------------ lake and warehouse


def snapshot_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot the eight refresh sources into new bronze table versions."""
    return refresh.snapshot_bronze(spark, root, Lake(spark, lake_root(spark)))


def quarantine_sources(spark: SparkSession, root: str) -> DataFrame:
    """Split the source tables into clean and quarantined rows; one row per table with their numbers."""
    tables = _sources(spark, root, quarantine.CHECKED_TABLES)
    return quarantine.quarantine_sources(spark, tables, Lake(spark, lake_root(spark)))


def refresh_lakehouse(spark: SparkSession, root: str) -> DataFrame:
    """The whole refresh from sources to models; one row per table written."""
    return refresh.refresh_lakehouse(spark, root, Lake(spark, lake_root(spark)))


def publish_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Publish the gold tables to the warehouse database of the session catalog."""
    lay = Layers(spark, root)
    gold = {t: getattr(lay, t)() for t in GOLD_TABLES}
    return warehouse.publish_warehouse(spark, gold, lake_root(spark))


def register_mart_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the five models as SQL views; one row per view with its row count."""
    lay = Layers(spark, root)
    return warehouse.register_mart_views(spark, {m: getattr(lay, m)() for m in MODELS})


def season_partitions(spark: SparkSession, root: str, season: int = 2024) -> DataFrame:
    """Gold matches stored by season with one season's slice overwritten."""
    folder = new_run_folder(spark, "season_partitions")
    return warehouse.season_partitions(spark, Layers(spark, root).gold_games(), folder, season)


# ------------------------------------------------------------------ streaming


def streamed_files(spark: SparkSession, root: str, table: str) -> tuple[str, str]:
    """The folder and file names to stream a table from, stored as one file or as a folder of parts."""
    name = f"{table}.parquet"
    single = spark.read.format("binaryFile").option("pathGlobFilter", name).load(root).select("path")
    return (f"{root}/{name}", "*") if single.isEmpty() else (root, name)


def stream_live_scores(spark: SparkSession, root: str) -> DataFrame:
    """Running scores per match and club from the match-event stream."""
    lay = Layers(spark, root)
    work = new_run_folder(spark, "stream_live_scores")
    return streaming.stream_live_scores(spark, *streamed_files(spark, root, "game_events"), lay.source("games"), work)


def stream_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Standings kept current from the stream of match rows."""
    lay = Layers(spark, root)
    work = new_run_folder(spark, "stream_leaderboard")
    return streaming.stream_leaderboard(
        spark, *streamed_files(spark, root, "games"), lay.source("competitions"), lay.source("name_cache"),
        lay.source("club_pages"), work,
    )


def valuation_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current valuation per player, merged from the valuation stream."""
    work = new_run_folder(spark, "valuation_upsert")
    return streaming.valuation_upsert(spark, *streamed_files(spark, root, "player_valuations"), work)
