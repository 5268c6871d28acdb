"""What players brought their clubs: goals while they were on the pitch, and the outcome
of every transfer."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.asof import as_of_join

SENT_OFF = ("Red card", "Second yellow")


def on_pitch_goal_balance(game_lineups: DataFrame, game_events: DataFrame, games: DataFrame) -> DataFrame:
    """Per player, club and season: matches played, and the goals that the club scored and
    conceded while the player was on the pitch.

    The goals, substitutions and dismissals of a match (some dozens) are gathered into one
    row. Each player of its squads then finds the own minutes and the goals between them in
    that row, so nothing is paired beyond a match. A goal in the minute of coming on does
    not count, one in the minute of going off does.
    """
    minute, kind = F.col("minute"), F.col("type")
    sent_off = (kind == "Cards") & (F.contains("description", F.lit(SENT_OFF[0])) | F.contains("description", F.lit(SENT_OFF[1])))

    def entries(condition, player: str):
        return F.collect_list(F.when(condition, F.struct(minute.alias("minute"), F.col(player).alias("who"))))

    events = game_events.filter(minute.isNotNull()).groupBy("game_id").agg(
        entries(kind == "Goals", "club_id").alias("goals"),
        entries(kind == "Substitutions", "player_in_id").alias("on"),
        entries((kind == "Substitutions") | sent_off, "player_id").alias("off"),
    )
    squads = game_lineups.groupBy("game_id", "club_id", "player_id").agg(F.bool_or(F.col("type") == "starting_lineup").alias("starts"))
    seasons = games.groupBy("game_id").agg(F.min("season").alias("season"))
    players = squads.join(seasons, "game_id").join(events, "game_id", "left")

    def first_minute(of: str, after=None):
        own = F.filter(of, lambda e: (e["who"] == F.col("player_id")) & (F.lit(True) if after is None else e["minute"] > after))
        return F.array_min(F.transform(own, lambda e: e["minute"]))

    came_on = F.when(F.col("starts"), F.lit(-math.inf)).otherwise(first_minute("on"))
    played = players.withColumn("came_on", came_on).filter(F.col("came_on").isNotNull())
    played = played.withColumn("went_off", F.coalesce(first_minute("off", F.col("came_on")), F.lit(math.inf)))

    def goals(own: bool):
        def counts(g):
            return (g["minute"] > F.col("came_on")) & (g["minute"] <= F.col("went_off")) & ((g["who"] == F.col("club_id")) == F.lit(own))

        return F.sum(F.coalesce(F.size(F.filter("goals", counts)), F.lit(0)).cast("bigint"))

    totals = played.groupBy("player_id", "club_id", "season").agg(
        F.count(F.lit(1)).alias("matches"), goals(True).alias("goals_for"), goals(False).alias("goals_against")
    )
    return totals.withColumn("balance", F.col("goals_for") - F.col("goals_against"))


MOVE = ["player_id", "transfer_date", "from_club_id", "to_club_id"]
#: Stands for "until today" in a date column.
OPEN_END = "9999-12-31"


def transfer_outcomes(transfers: DataFrame, appearances: DataFrame, valuations: DataFrame) -> DataFrame:
    """One row per move: the spell until the player's next move, the record at the new club
    in it, and the market value at its start and end.

    A spell ends the day before the player's next later transfer date; moves of one day
    share it. An open spell has no end date and takes the latest valuation of all. Every
    appearance finds its spell, and every spell its valuations, by as-of joins.
    """
    moves = transfers.groupBy(*MOVE).agg(F.max("transfer_fee").alias("transfer_fee"))
    following = F.lead("transfer_date").over(Window.partitionBy("player_id").orderBy("transfer_date"))
    spells = moves.select("player_id", "transfer_date").distinct().withColumn("end_date", F.date_sub(following, 1))

    days = appearances.groupBy("player_id", F.col("player_club_id").alias("to_club_id"), "date").agg(
        F.count(F.lit(1)).alias("appearances"),
        *[F.sum(F.coalesce(c, F.lit(0))).alias(n) for c, n in (("minutes_played", "minutes"), ("goals", "goals"), ("assists", "assists"))],
    )
    record = ("appearances", "minutes", "goals", "assists")
    starts = moves.select("player_id", F.col("transfer_date").alias("since"), "transfer_date").distinct()
    at_club = as_of_join(days, starts, "player_id", "date", "since", "transfer_date")
    at_club = at_club.groupBy("player_id", "transfer_date", "to_club_id").agg(*[F.sum(c).alias(c) for c in record])

    values = valuations.select("player_id", "date", F.col("market_value_in_eur").alias("value_before"))
    spells = as_of_join(spells, values, "player_id", "transfer_date", "date", "value_before")
    spells = spells.withColumn("until", F.coalesce("end_date", F.lit(OPEN_END).cast("date")))
    spells = as_of_join(spells, values.withColumnRenamed("value_before", "value_after"), "player_id", "until", "date", "value_after")
    return (
        moves.join(spells, ["player_id", "transfer_date"])
        .join(at_club, ["player_id", "transfer_date", "to_club_id"], "left")
        .select(
            *MOVE, "end_date", "transfer_fee", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in record],
            "value_before", "value_after", (F.col("value_after") - F.col("value_before")).alias("value_gain"),
        )
    )
