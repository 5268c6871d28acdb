"""Shots and match statistics: what each side did in every match, how such figures go
together, and how likely a shot is to score."""

from __future__ import annotations

from itertools import combinations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.predict import LAST_TRAINING_SEASON, SCORED_SEASONS
from touchline.sources.workspace import new_run_folder, saved


def _by_club(df: DataFrame, club: str, **figures) -> DataFrame:
    """One row per match: a map from each of its clubs to the club's figures."""
    per_club = df.groupBy("game_id", F.col(club).alias("_club")).agg(*[f.cast("bigint").alias(n) for n, f in figures.items()])
    return per_club.groupBy("game_id").agg(F.map_from_entries(F.collect_list(F.struct("_club", F.struct(*figures)))).alias("_clubs"))


def match_team_stats(games: DataFrame, shots: DataFrame, appearances: DataFrame) -> DataFrame:
    """Two rows per distinct match row, one per side: goals, result, shots and cards.

    Shots and cards are NULL where the match has no row of that kind at all, and 0 where
    only the other side has some. Both are first reduced to one row per match.
    """
    result = F.col("shot_result")
    attempts = _by_club(
        shots, "club_id", shots=F.count_if(result != "Own goal"), shots_on_target=F.count_if(result.isin("Goal", "Saved"))
    ).withColumnRenamed("_clubs", "_shots")
    cards = _by_club(
        appearances, "player_club_id", **{c: F.sum(F.coalesce(c, F.lit(0))) for c in ("yellow_cards", "red_cards")}
    ).withColumnRenamed("_clubs", "_cards")

    def side(own: str, other: str, hosting: str):
        goals, against = F.col(f"{own}_club_goals"), F.col(f"{other}_club_goals")
        return F.struct(
            F.col(f"{own}_club_id").alias("club_id"),
            F.lit(hosting).alias("hosting"),
            goals.alias("goals"),
            F.when(goals > against, "W").when(goals == against, "D").when(goals < against, "L").alias("result"),
        )

    def figure(of: str, name: str):
        return F.when(F.col(of).isNotNull(), F.coalesce(F.try_element_at(of, F.col("club_id"))[name], F.lit(0))).alias(name)

    matches = games.distinct().join(attempts, "game_id", "left").join(cards, "game_id", "left")
    about = ["game_id", "competition_id", "season", "date", "attendance"]
    sides = matches.select(*about, "_shots", "_cards", F.inline(F.array(side("home", "away", "Home"), side("away", "home", "Away"))))
    return sides.select(
        *about, "club_id", "hosting", "goals", "result", figure("_shots", "shots"), figure("_shots", "shots_on_target"),
        figure("_cards", "yellow_cards"), figure("_cards", "red_cards"),
    )


METRICS = ("attendance", "goals", "red_cards", "shots", "shots_on_target", "yellow_cards")


def metric_correlations(team_stats: DataFrame) -> DataFrame:
    """Pearson's correlation of every pair of metrics per competition, over the rows that have both.

    All pairs are sums of one pass that tasks merge, so no competition is gathered anywhere.
    """
    pairs = list(combinations(METRICS, 2))
    sums = []
    for i, (a, b) in enumerate(pairs):
        # Only rows with both metrics count; one that does not vary there leaves no correlation.
        x, y = (F.when(F.col(other).isNotNull(), F.col(own)).cast("double") for own, other in ((a, b), (b, a)))
        r = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
        sums += [F.count(x).alias(f"n{i}"), F.round(r, 6).alias(f"r{i}")]
    rows = [
        F.struct(F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b"), F.col(f"n{i}").alias("observations"), F.col(f"r{i}").alias("correlation"))
        for i, (a, b) in enumerate(pairs)
    ]
    return team_stats.groupBy("competition_id").agg(*sums).select("competition_id", F.inline(F.array(*rows)))


# ------------------------------------------------------------------ expected goals

#: Size of a pitch and width of a goal in metres; positions are shares of the pitch.
LENGTH, BREADTH, GOAL = 105.0, 68.0, 7.32
_HOW = ("situation", "last_action", "shot_type")
_WHERE = ("distance", "near", "angle", "wide", "head_distance", "unplaced", "assisted", "late")


def shot_features(shots: DataFrame, games: DataFrame) -> DataFrame:
    """Every shot at the opponent's goal with its season, where it was taken from and how.

    The place counts by the distance to the goal and the angle in which the goal is seen. A
    shot without a position has the marker `unplaced` and zeros.
    """
    seasons = games.groupBy("game_id").agg(F.min("season").alias("season"))
    ahead = (1 - F.col("position_x")) * LENGTH
    aside = F.abs(F.col("position_y") - 0.5) * BREADTH
    distance = F.hypot(ahead, aside)
    angle = F.atan2(GOAL * ahead, ahead * ahead + aside * aside - (GOAL / 2) ** 2)
    placed = F.col("position_x").isNotNull() & F.col("position_y").isNotNull()
    header = F.col("shot_type") == "Head"
    where = {
        "distance": distance / 10,
        "near": F.log1p(distance),
        "angle": angle,
        "wide": aside / 10,
        "head_distance": F.when(header, distance / 10).otherwise(0.0),
    }
    return shots.filter(F.col("shot_result") != "Own goal").join(seasons, "game_id").select(
        "shot_id",
        "season",
        (F.col("shot_result") == "Goal").cast("double").alias("label"),
        *[F.coalesce(c, F.lit("none")).alias(c) for c in _HOW],
        *[F.when(placed, c).otherwise(0.0).alias(n) for n, c in where.items()],
        (~placed).cast("double").alias("unplaced"),
        F.col("player_assist_id").isNotNull().cast("double").alias("assisted"),
        (F.coalesce("minute", F.lit(45)) / 90.0).alias("late"),
    )


def expected_goals(shots: DataFrame, games: DataFrame) -> DataFrame:
    """The chance of scoring of every shot of the scored seasons, learned from the shots of
    earlier ones by a logistic regression over curved functions of the shot's place."""
    features = saved(shot_features(shots, games), "expected_goals")
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep", stringOrderType="alphabetAsc") for c in _HOW]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in _HOW], outputCols=[f"{c}_oh" for c in _HOW], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*_WHERE, *[f"{c}_oh" for c in _HOW]], outputCol="features")
    model = LogisticRegression(family="binomial", regParam=1e-3, elasticNetParam=0.0, maxIter=100)
    fitted = Pipeline(stages=[*indexers, encoder, assembler, model]).fit(features.filter(F.col("season") <= LAST_TRAINING_SEASON))
    # A model fitted to two classes keeps its training summary, and with that the session, which can't be sent to tasks
    # once a metric was observed in it. The stored model has no summary.
    folder = new_run_folder(features.sparkSession, "expected_goals_model")
    fitted.save(folder)
    scored = PipelineModel.load(folder).transform(features.filter(F.col("season").isin(*SCORED_SEASONS)))
    return scored.select("shot_id", vector_to_array("probability")[1].alias("expected_goal"))
