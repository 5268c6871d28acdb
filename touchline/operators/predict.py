"""Predictive models trained and applied on Spark: match outcomes and market values.

Features are DataFrame aggregates, and models are Spark ML estimators whose training
passes are distributed over the executors, so no table passes through the driver.

Match outcome: for each match, each club's record in all matches dated strictly before
it (matches, points and goal difference per match, overall and in the same season),
the competition and the formations feed a multinomial logistic regression. The record
before a match is the sum of whole months before its month (one row per club and
month, from an aggregate with a map-side partial step) plus the club's earlier days of
that month. A club with a very large share of all matches is thus split over many
(club, month) groups instead of being one window partition.

Market value: a ridge regression on ln(1 + value), from position, foot, height, age, the
current club's league and results, and the player's appearance record.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.sources.workspace import checkpoint_root

# Outcome labels in the order of the model's classes.
OUTCOMES = ("home", "draw", "away")
LAST_TRAINING_SEASON = 2022
SCORED_SEASONS = (2023, 2024)
HELD_OUT_EVERY = 5
# Candidate regularization strengths, chosen on training data only.
REGULARIZATION_GRID = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)

_MATCH_COLUMNS = (
    "game_id",
    "competition_id",
    "competition_type",
    "season",
    "date",
    "home_club_id",
    "away_club_id",
    "home_club_goals",
    "away_club_goals",
    "home_club_formation",
    "away_club_formation",
)
_FORM = ("n", "ppg", "gdpg")


def _category(c: str):
    """A categorical column with blank values as NULL, which the indexers keep apart."""
    return F.when(F.trim(F.col(c)) != "", F.col(c)).alias(c)


def scored_matches(games: DataFrame) -> DataFrame:
    """Distinct match rows with both scores, each with a stable `match_key`.

    Rows that differ in any column are different matches, even under one game id.
    The key is assigned once and the keyed table is written to the checkpoint folder,
    so a recomputed task can never hand out different keys.
    """
    checkpoint_root(games.sparkSession)
    matches = (
        games.distinct()
        .filter(F.col("home_club_goals").isNotNull() & F.col("away_club_goals").isNotNull())
        .select(
            *[
                _category(c) if c in ("competition_type", "home_club_formation", "away_club_formation") else c
                for c in _MATCH_COLUMNS
            ]
        )
        .withColumn("match_key", F.monotonically_increasing_id())
    )
    return matches.checkpoint(eager=True)


def _side_rows(matches: DataFrame) -> DataFrame:
    """Two rows per match, one per club, with points and goal difference."""
    side = F.inline(
        F.array(
            F.struct(
                F.lit(True).alias("home"),
                F.col("home_club_id").alias("club_id"),
                (F.col("home_club_goals") - F.col("away_club_goals")).alias("gd"),
            ),
            F.struct(
                F.lit(False).alias("home"),
                F.col("away_club_id").alias("club_id"),
                (F.col("away_club_goals") - F.col("home_club_goals")).alias("gd"),
            ),
        )
    )
    return matches.select("match_key", "season", "date", side).select(
        "match_key",
        "season",
        "date",
        "home",
        "club_id",
        "gd",
        F.when(F.col("gd") > 0, 3).when(F.col("gd") == 0, 1).otherwise(0).alias("pts"),
        F.trunc("date", "month").alias("month"),
        F.datediff("date", F.lit("1970-01-01")).alias("day"),
    )


def _record(n, pts, gd, prefix: str) -> list:
    """Matches, points per match and goal difference per match from running sums."""
    return [
        F.coalesce(n, F.lit(0)).cast("double").alias(f"{prefix}_n"),
        F.coalesce(F.try_divide(pts, n), F.lit(0.0)).alias(f"{prefix}_ppg"),
        F.coalesce(F.try_divide(gd, n), F.lit(0.0)).alias(f"{prefix}_gdpg"),
    ]


def pre_match_form(matches: DataFrame) -> DataFrame:
    """Per match and side: the club's record in matches dated strictly before it, over
    all earlier matches (`all_*`) and within the same season (`season_*`)."""
    sides = _side_rows(matches)
    monthly = sides.groupBy("club_id", "month").agg(
        F.count(F.lit(1)).alias("m_n"), F.sum("pts").alias("m_pts"), F.sum("gd").alias("m_gd")
    )
    before_month = Window.partitionBy("club_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    monthly = monthly.select(
        "club_id",
        "month",
        *[F.sum(c).over(before_month).alias(f"b_{c}") for c in ("m_n", "m_pts", "m_gd")],
    )
    earlier_days = Window.partitionBy("club_id", "month").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    seasonal = Window.partitionBy("club_id", "season").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    sides = sides.select(
        "match_key",
        "home",
        "club_id",
        "month",
        F.count(F.lit(1)).over(earlier_days).alias("d_n"),
        F.sum("pts").over(earlier_days).alias("d_pts"),
        F.sum("gd").over(earlier_days).alias("d_gd"),
        F.count(F.lit(1)).over(seasonal).alias("s_n"),
        F.sum("pts").over(seasonal).alias("s_pts"),
        F.sum("gd").over(seasonal).alias("s_gd"),
    )

    def total(c: str):
        return F.coalesce(F.col(f"b_m_{c}"), F.lit(0)) + F.coalesce(F.col(f"d_{c}"), F.lit(0))

    return sides.join(monthly, ["club_id", "month"], "left").select(
        "match_key",
        "home",
        *_record(total("n"), total("pts"), total("gd"), "all"),
        *_record(F.col("s_n"), F.col("s_pts"), F.col("s_gd"), "season"),
    )


def match_features(matches: DataFrame) -> DataFrame:
    """Matches with both clubs' pre-match records side by side and their differences."""
    form = pre_match_form(matches)
    names = [f"{scope}_{f}" for scope in ("all", "season") for f in _FORM]
    by_match = form.groupBy("match_key").agg(
        *[F.max(F.when(F.col("home"), F.col(c))).alias(f"home_{c}") for c in names],
        *[F.max(F.when(~F.col("home"), F.col(c))).alias(f"away_{c}") for c in names],
    )
    diffs = [(F.col(f"home_{c}") - F.col(f"away_{c}")).alias(f"diff_{c}") for c in names]
    return matches.join(by_match, "match_key", "inner").select("*", *diffs)


def outcome_label(home_goals: str = "home_club_goals", away_goals: str = "away_club_goals"):
    """0 for a home win, 1 for a draw, 2 for an away win (the order of `OUTCOMES`)."""
    return (
        F.when(F.col(home_goals) > F.col(away_goals), 0.0)
        .when(F.col(home_goals) == F.col(away_goals), 1.0)
        .otherwise(2.0)
    )


def _outcome_pipeline(reg: float) -> Pipeline:
    categorical = ["competition_id", "competition_type", "home_club_formation", "away_club_formation"]
    numeric = [
        f"{side}_{scope}_{f}" for side in ("home", "away", "diff") for scope in ("all", "season") for f in _FORM
    ]
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in categorical
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_oh" for c in categorical], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_oh" for c in categorical], outputCol="features")
    model = LogisticRegression(
        family="multinomial", regParam=reg, elasticNetParam=0.0, maxIter=200, standardization=True
    )
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def select_outcome_regularization(train: DataFrame, grid=REGULARIZATION_GRID) -> float:
    """The regularization strength whose model, fitted on all training seasons but the
    last, has the lowest log loss on the last one: a split in time, as the model is used.
    Where the features carry little signal, this picks strong regularization and the
    predictions stay near the label frequencies."""
    last = train.agg(F.max("season")).first()[0]
    earlier, later = train.filter(F.col("season") < last), train.filter(F.col("season") == last)
    if earlier.isEmpty() or later.isEmpty():
        return max(grid)
    loss = MulticlassClassificationEvaluator(metricName="logLoss")
    scores = {reg: loss.evaluate(_outcome_pipeline(reg).fit(earlier).transform(later)) for reg in grid}
    return min(scores, key=lambda reg: (scores[reg], -reg))


def match_outcome_model(games: DataFrame) -> DataFrame:
    """Outcome probabilities for the matches of the scored seasons.

    Trained on seasons up to `LAST_TRAINING_SEASON`; one row per scored game id with
    p_home, p_draw, p_away and the most probable outcome. Where different scored
    matches share a game id, the latest-dated one is reported.
    """
    features = match_features(scored_matches(games)).withColumn("label", outcome_label()).checkpoint(eager=True)
    train = features.filter(F.col("season") <= LAST_TRAINING_SEASON)
    scored = features.filter(F.col("season").isin(*SCORED_SEASONS))
    fitted = _outcome_pipeline(select_outcome_regularization(train)).fit(train)
    p = vector_to_array(F.col("probability"))
    probs = fitted.transform(scored).select(
        "game_id", "date", "match_key", *[p[i].alias(f"p_{o}") for i, o in enumerate(OUTCOMES)]
    )
    latest = Window.partitionBy("game_id").orderBy(F.desc("date"), F.asc("match_key"))
    best = F.greatest(*[F.col(f"p_{o}") for o in OUTCOMES])
    predicted = F.when(F.col("p_home") == best, "home").when(F.col("p_draw") == best, "draw").otherwise("away")
    return (
        probs.withColumn("_pick", F.row_number().over(latest))
        .filter(F.col("_pick") == 1)
        .select("game_id", "p_home", "p_draw", "p_away", predicted.alias("predicted"))
    )


# ------------------------------------------------------------------ market value


def appearance_record(appearances: DataFrame, players: DataFrame) -> DataFrame:
    """Per player: career and last-two-seasons totals of matches, minutes, goals,
    assists and cards. A season runs from July to June and is named by its first year;
    the last two seasons are counted back from the player's `last_season`."""
    season = F.when(F.month("date") >= 7, F.year("date")).otherwise(F.year("date") - 1)
    per_season = (
        appearances.select(
            "player_id", season.alias("season"), "minutes_played", "goals", "assists", "yellow_cards", "red_cards"
        )
        .groupBy("player_id", "season")
        .agg(
            F.count(F.lit(1)).alias("apps"),
            *[
                F.sum(F.coalesce(c, F.lit(0))).alias(c)
                for c in ("minutes_played", "goals", "assists", "yellow_cards", "red_cards")
            ],
        )
    )
    stats = ("apps", "minutes_played", "goals", "assists", "yellow_cards", "red_cards")
    recent = F.col("season") >= F.col("last_season") - 1
    return (
        per_season.join(players.select("player_id", "last_season"), "player_id", "inner")
        .groupBy("player_id")
        .agg(
            F.count(F.lit(1)).alias("seasons"),
            *[F.sum(c).alias(f"career_{c}") for c in stats],
            *[F.sum(F.when(recent, F.col(c)).otherwise(0)).alias(f"recent_{c}") for c in stats],
        )
    )


def club_results(games: DataFrame) -> DataFrame:
    """Per club: points per match and goal difference per match over its matches of its
    latest season with scored matches, and that season."""
    matches = games.distinct().filter(F.col("home_club_goals").isNotNull() & F.col("away_club_goals").isNotNull())
    sides = matches.select(
        "season",
        F.inline(
            F.array(
                F.struct(
                    F.col("home_club_id").alias("club_id"),
                    (F.col("home_club_goals") - F.col("away_club_goals")).alias("gd"),
                ),
                F.struct(
                    F.col("away_club_id").alias("club_id"),
                    (F.col("away_club_goals") - F.col("home_club_goals")).alias("gd"),
                ),
            )
        ),
    )
    per_season = sides.groupBy("club_id", "season").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("gd") > 0, 3).when(F.col("gd") == 0, 1).otherwise(0)).alias("pts"),
        F.sum("gd").alias("gd"),
    )
    latest = per_season.groupBy("club_id").agg(F.max_by(F.struct("season", "n", "pts", "gd"), "season").alias("s"))
    return latest.select(
        "club_id",
        F.col("s.season").alias("club_season"),
        (F.col("s.pts") / F.col("s.n")).alias("club_ppg"),
        (F.col("s.gd") / F.col("s.n")).alias("club_gdpg"),
    )


def player_features(players: DataFrame, appearances: DataFrame, games: DataFrame) -> DataFrame:
    """Players with a market value, their profile, age, club results and appearance
    record. Market values are kept only as the label."""
    born = F.substring("date_of_birth", 1, 10).try_cast("date")
    age = F.col("last_season") + F.lit(0.5) - (F.year(born) + (F.dayofyear(born) - 1) / F.lit(365.25))
    valued = players.filter(F.col("market_value_in_eur").isNotNull()).select(
        "player_id",
        _category("position"),
        _category("sub_position"),
        _category("foot"),
        _category("current_club_domestic_competition_id").alias("league"),
        F.col("height_in_cm").cast("double").alias("height"),
        age.alias("age"),
        F.col("last_season").cast("double").alias("last_season"),
        "current_club_id",
        F.log1p(F.col("market_value_in_eur").cast("double")).alias("label"),
    )
    record = appearance_record(appearances, players)
    return (
        valued.join(record, "player_id", "left")
        .join(club_results(games), valued["current_club_id"] == F.col("club_id"), "left")
        .drop("club_id")
    )


_VALUE_NUMERIC = (
    "height",
    "age",
    "last_season",
    "club_season",
    "club_ppg",
    "club_gdpg",
    "seasons",
    *[
        f"{scope}_{c}"
        for scope in ("career", "recent")
        for c in ("apps", "minutes_played", "goals", "assists", "yellow_cards", "red_cards")
    ],
)
_VALUE_CATEGORICAL = ("position", "sub_position", "foot", "league")
MISSING = 0.0
_VALUE_FLAGS = ("height_missing", "age_missing", "club_ppg_missing")


def _value_scale(c: str):
    """Counts on a log scale; other numbers as they are."""
    if c.startswith(("career_", "recent_")) or c == "seasons":
        return F.log1p(F.col(c).cast("double"))
    return F.col(c).cast("double")


def _value_pipeline() -> tuple[Pipeline, LinearRegression]:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in _VALUE_CATEGORICAL
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in _VALUE_CATEGORICAL],
        outputCols=[f"{c}_oh" for c in _VALUE_CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[*_VALUE_NUMERIC, *_VALUE_FLAGS, *[f"{c}_oh" for c in _VALUE_CATEGORICAL]], outputCol="features"
    )
    ridge = LinearRegression(elasticNetParam=0.0, standardization=True, maxIter=200)
    return Pipeline(stages=[*indexers, encoder, assembler, ridge]), ridge


def market_value_model(players: DataFrame, appearances: DataFrame, games: DataFrame, seed: int = 7) -> DataFrame:
    """Estimated market value of every held-out player (player_id divisible by
    `HELD_OUT_EVERY`), learned from the other players with a known value.

    A ridge regression on ln(1 + value), its strength chosen by 3-fold cross-validation
    on the training players; counts enter as ln(1 + count), and a missing number as
    `MISSING` with its own indicator.
    """
    features = player_features(players, appearances, games)
    features = features.select(
        "player_id",
        "label",
        *_VALUE_CATEGORICAL,
        *[F.coalesce(_value_scale(c), F.lit(MISSING)).alias(c) for c in _VALUE_NUMERIC],
        *[F.col(c[: -len("_missing")]).isNull().cast("double").alias(c) for c in _VALUE_FLAGS],
    ).checkpoint(eager=True)
    held_out = F.col("player_id") % HELD_OUT_EVERY == 0
    pipeline, ridge = _value_pipeline()
    grid = ParamGridBuilder().addGrid(ridge.regParam, list(REGULARIZATION_GRID)).build()
    search = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(metricName="rmse"),
        numFolds=3,
        seed=seed,
    )
    fitted = search.fit(features.filter(~held_out))
    return fitted.transform(features.filter(held_out)).select(
        "player_id", F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_value")
    )
