"""The streaming jobs. Each streams one table, keeps its running aggregate in the
state store and publishes the changed rows through an `UpdateLog`; the current result
is read from the log (and, where needed, joined with fixed lookups at read time)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.expressions import is_blank, result_flags
from touchline.operators import marts, names, refine
from touchline.schemas import SOURCE_SCHEMAS, STANDINGS_FIRST_SEASON, STANDINGS_LAST_SEASON
from touchline.streaming.sinks import UpdateLog, run_until_caught_up, table_stream

# ------------------------------------------------------------------ live scores

SCORE_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("club_id", T.LongType()),
        T.StructField("goals", T.LongType()),
        T.StructField("cards", T.LongType()),
        T.StructField("last_minute", T.LongType()),
    ]
)


def live_score_updates(events: DataFrame) -> DataFrame:
    """Running goals, cards and latest minute per match and club from a stream of
    match events; an event id delivered again counts once (late events included, so
    the de-duplication keeps every id it has seen)."""
    return (
        events.dropDuplicates(["game_event_id"])
        .groupBy("game_id", "club_id")
        .agg(
            F.count_if(F.col("type") == "Goals").alias("goals"),
            F.count_if(F.col("type") == "Cards").alias("cards"),
            F.max("minute").alias("last_minute"),
        )
    )


def live_scores_table(scores: DataFrame, games: DataFrame) -> DataFrame:
    """One row per match with events and each of its clubs: the home and away clubs
    of its match rows, or, for a match missing from the match table, the clubs named
    in its events. A club without events scores 0."""
    sides = games.select(
        "game_id", F.explode(F.array("home_club_id", "away_club_id")).alias("club_id")
    ).distinct()
    event_games = scores.select("game_id").distinct()
    known = sides.join(event_games, "game_id", "left_semi")
    unknown = scores.select("game_id", "club_id").join(sides.select("game_id").distinct(), "game_id", "left_anti")
    clubs = known.unionByName(unknown)
    return clubs.join(scores, ["game_id", "club_id"], "left").select(
        "game_id",
        "club_id",
        F.coalesce("goals", F.lit(0).cast("bigint")).alias("goals"),
        F.coalesce("cards", F.lit(0).cast("bigint")).alias("cards"),
        "last_minute",
    )


def stream_live_scores(
    spark: SparkSession, events_folder: str, events_glob: str, games: DataFrame, work: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process the match events available now and return the current scores."""
    events = table_stream(spark, events_folder, events_glob, SOURCE_SCHEMAS["game_events"], files_per_batch)
    log = UpdateLog(f"{work}/scores")
    run_until_caught_up(live_score_updates(events), log, f"{work}/checkpoint")
    return live_scores_table(log.current(spark, ["game_id", "club_id"], SCORE_SCHEMA), games)


# ------------------------------------------------------------------ standings

_RECORD_MEASURES = ("games", "wins", "draws", "losses", "gf", "ga")
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("side", T.StringType()),
        T.StructField("season", T.LongType()),
        T.StructField("competition_name", T.StringType()),
        T.StructField("round", T.StringType()),
        T.StructField("club_id", T.LongType()),
        T.StructField("club_name", T.StringType()),
    ]
    + [T.StructField(m, T.LongType()) for m in _RECORD_MEASURES]
)
_RECORD_KEYS = ["side", "season", "competition_name", "round", "club_id", "club_name"]


def repaired_matches(games: DataFrame, lookup: DataFrame, cups: DataFrame) -> DataFrame:
    """Stream-side gold matches: allow-listed rows with repaired names and the
    competition name, from stream-static joins with the fixed lookups."""
    g = refine.silver_games(games)
    home = lookup.select(F.col("club_id").alias("home_club_id"), F.col("club_name").alias("_hn"))
    away = lookup.select(F.col("club_id").alias("away_club_id"), F.col("club_name").alias("_an"))
    comp = F.broadcast(cups.select("competition_id", "name"))
    out = g.join(home, "home_club_id", "left").join(away, "away_club_id", "left").join(comp, "competition_id", "left")
    return out.select(
        *[c for c in refine.SILVER_GAME_COLUMNS if c not in ("home_club_name", "away_club_name")],
        F.when(is_blank("home_club_name"), F.col("_hn")).otherwise(F.col("home_club_name")).alias("home_club_name"),
        F.when(is_blank("away_club_name"), F.col("_an")).otherwise(F.col("away_club_name")).alias("away_club_name"),
        "name",
    )


def round_record_updates(matches: DataFrame, first: int, last: int) -> DataFrame:
    """Running per-round records of each side, keyed like the batch model's records."""
    g = marts.standings_input(matches, first, last)

    def side(own: str, other: str):
        gf, ga = F.col(f"{own}_club_goals"), F.col(f"{other}_club_goals")
        win, draw, loss = result_flags(gf, ga)
        return F.struct(
            F.lit(own).alias("side"),
            F.col("season").alias("season"),
            F.col("name").alias("competition_name"),
            F.col("round").alias("round"),
            F.col(f"{own}_club_id").alias("club_id"),
            F.col(f"{own}_club_name").alias("club_name"),
            F.lit(1).alias("games"),
            win.alias("wins"),
            draw.alias("draws"),
            loss.alias("losses"),
            F.coalesce(gf, F.lit(0)).alias("gf"),
            F.coalesce(ga, F.lit(0)).alias("ga"),
        )

    sides = g.select(F.inline(F.array(side("home", "away"), side("away", "home"))))
    return sides.groupBy(*_RECORD_KEYS).agg(*[F.sum(m).cast("bigint").alias(m) for m in _RECORD_MEASURES])


def standings_from_log(records: DataFrame) -> DataFrame:
    """The standings from the current round records of both sides."""
    return marts.standings_from_records(records, marts.competition_format(records.withColumnRenamed("competition_name", "name")))


def stream_leaderboard(
    spark: SparkSession, games_folder: str, games_glob: str, competitions: DataFrame, cache: DataFrame,
    pages: DataFrame, work: str, first: int = STANDINGS_FIRST_SEASON, last: int = STANDINGS_LAST_SEASON,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process the match rows available now and return the current standings; format,
    stage and positions follow every row that has arrived."""
    games = table_stream(spark, games_folder, games_glob, SOURCE_SCHEMAS["games"], files_per_batch)
    lookup = names.resolved_names_lookup(cache, pages)
    matches = repaired_matches(games, lookup, refine.silver_cups(competitions))
    log = UpdateLog(f"{work}/records")
    run_until_caught_up(round_record_updates(matches, first, last), log, f"{work}/checkpoint")
    return standings_from_log(log.current(spark, _RECORD_KEYS, RECORD_SCHEMA))


# ------------------------------------------------------------------ valuations

VALUATION_SCHEMA = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("_best", T.StructType(
            [
                T.StructField("date", T.DateType()),
                T.StructField("market_value_in_eur", T.LongType()),
                T.StructField("_club_key", T.LongType()),
                T.StructField("_league_key", T.StringType()),
                T.StructField("current_club_id", T.LongType()),
                T.StructField("player_club_domestic_competition_id", T.StringType()),
            ]
        )),
        T.StructField("valuations", T.LongType()),
    ]
)


def _descending_text_key(c):
    """A text key whose largest value is the smallest text, NULL lowest of all: the hex
    digits of the UTF-8 bytes are complemented and 'G' (above every hex digit) ends
    the key, so a prefix ranks above its extensions."""
    hexed = F.hex(F.encode(c, "UTF-8"))
    return F.when(c.isNotNull(), F.concat(F.translate(hexed, "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G")))


def valuation_updates(valuations: DataFrame) -> DataFrame:
    """Running latest valuation and valuation count per player.

    The latest valuation is the largest of a struct ordered by date, then value, then
    the smaller club id and the smaller league id (NULLs last), so it is a plain
    streaming `max`: older or repeated valuations never replace a newer one, and
    arrival order does not matter.
    """
    club = F.col("current_club_id")
    best = F.struct(
        F.col("date").alias("date"),
        F.col("market_value_in_eur").alias("market_value_in_eur"),
        F.when(club.isNotNull(), -club).alias("_club_key"),
        _descending_text_key(F.col("player_club_domestic_competition_id")).alias("_league_key"),
        club.alias("current_club_id"),
        F.col("player_club_domestic_competition_id").alias("player_club_domestic_competition_id"),
    )
    return valuations.groupBy("player_id").agg(F.max(best).alias("_best"), F.count(F.lit(1)).alias("valuations"))


def current_valuations(state: DataFrame) -> DataFrame:
    return state.select(
        "player_id",
        F.col("_best.date").alias("date"),
        F.col("_best.market_value_in_eur").alias("market_value_in_eur"),
        F.col("_best.current_club_id").alias("current_club_id"),
        F.col("_best.player_club_domestic_competition_id").alias("player_club_domestic_competition_id"),
        "valuations",
    )


def valuation_upsert(
    spark: SparkSession, folder: str, file_glob: str, work: str, files_per_batch: int | None = None
) -> DataFrame:
    """Merge the valuations available now into the current-value table keyed by player."""
    stream = table_stream(spark, folder, file_glob, SOURCE_SCHEMAS["player_valuations"], files_per_batch)
    log = UpdateLog(f"{work}/current_value")
    run_until_caught_up(valuation_updates(stream), log, f"{work}/checkpoint")
    return current_valuations(log.current(spark, ["player_id"], VALUATION_SCHEMA))
