"""Assemble the silver and gold layers and the models from the source tables.

These helpers wire the operators together lazily; nothing is computed until a job
writes or collects the result, so Catalyst sees each chain from scan to output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import marts, names, refine
from touchline.sources.tables import read_source


class Layers:
    """Lazy silver, gold and model DataFrames over one folder of source tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def source(self, table: str) -> DataFrame:
        return read_source(self.spark, self.root, table)

    def _memo(self, key: str, build) -> DataFrame:
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    # silver
    def silver_cups(self) -> DataFrame:
        return self._memo("silver_cups", lambda: refine.silver_cups(self.source("competitions")))

    def silver_players(self) -> DataFrame:
        return self._memo("silver_players", lambda: refine.silver_players(self.source("players")))

    def silver_clubs(self) -> DataFrame:
        return self._memo("silver_clubs", lambda: refine.silver_clubs(self.source("clubs")))

    def silver_games(self) -> DataFrame:
        return self._memo("silver_games", lambda: refine.silver_games(self.source("games")))

    def silver_transfers(self) -> DataFrame:
        return self._memo(
            "silver_transfers",
            lambda: refine.silver_transfers(self.source("transfers"), self.source("players")),
        )

    def silver_appearances(self) -> DataFrame:
        return self._memo(
            "silver_appearances",
            lambda: refine.silver_appearances(self.source("appearances"), self.source("game_lineups")),
        )

    def silver_club_names(self) -> DataFrame:
        return self._memo(
            "silver_club_names",
            lambda: names.silver_club_names(
                self.silver_games(), self.source("name_cache"), self.source("club_pages")
            ),
        )

    def name_lookup(self) -> DataFrame:
        """Cached or page names of any club id, counted and broadcast when small."""
        return self._memo(
            "name_lookup",
            lambda: names.resolved_names_lookup(self.source("name_cache"), self.source("club_pages")),
        )

    # gold
    def gold_games(self) -> DataFrame:
        return self._memo(
            "gold_games",
            lambda: refine.gold_games(self.silver_games(), self.name_lookup(), self.silver_cups()),
        )

    def gold_clubs(self) -> DataFrame:
        return self._memo("gold_clubs", lambda: refine.gold_clubs(self.silver_clubs(), self.silver_cups()))

    def gold_transfer(self) -> DataFrame:
        return self._memo("gold_transfer", lambda: refine.gold_transfer(self.silver_transfers()))

    def gold_players(self) -> DataFrame:
        return self._memo("gold_players", lambda: refine.gold_players(self.silver_players()))

    def gold_appearances(self) -> DataFrame:
        return self._memo("gold_appearances", lambda: refine.gold_appearances(self.silver_appearances()))

    def transfer_moves(self) -> DataFrame:
        """The transfers as the models read them, without the players' names of gold_transfer."""
        return refine.transfer_moves(self.source("transfers"))

    # models
    def leaderboard(self) -> DataFrame:
        return self._memo(
            "leaderboard",
            lambda: marts.leaderboard(
                self.gold_games(), rounds=refine.competition_rounds(self.silver_games(), self.silver_cups())
            ),
        )

    def club_win_analysis(self) -> DataFrame:
        return self._memo("club_win_analysis", lambda: marts.club_win_analysis(self.gold_games()))

    def goal_formation(self) -> DataFrame:
        return self._memo("goal_formation", lambda: marts.goal_formation(self.gold_games()))

    def players_model(self) -> DataFrame:
        return self._memo(
            "players_model", lambda: marts.players_model(self.transfer_moves(), self.gold_players())
        )

    def mart_player_transfer_analysis(self) -> DataFrame:
        return self._memo(
            "mart_player_transfer_analysis",
            lambda: marts.mart_player_transfer_analysis(self.players_model(), self.transfer_moves()),
        )


SILVER_TABLES = (
    "silver_cups",
    "silver_players",
    "silver_clubs",
    "silver_games",
    "silver_transfers",
    "silver_appearances",
    "silver_club_names",
)
GOLD_TABLES = ("gold_games", "gold_clubs", "gold_transfer", "gold_players", "gold_appearances")
MODELS = (
    "leaderboard",
    "club_win_analysis",
    "goal_formation",
    "players_model",
    "mart_player_transfer_analysis",
)
