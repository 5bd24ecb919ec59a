"""Predict match results and scores from the goals both teams scored and conceded on earlier days.

Features are computed only from the games in the input DataFrame. Training receives only the
training seasons, so scores from a predicted season cannot leak into the model, even when the
seasons of different leagues overlap in time.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, count, expr, lit, zeroifnull

from matchmart.feeds.fixtures import explode_team_sides
from matchmart.models.training import SavedModel, feature_vector
from matchmart.operators.joining import skew_join
from matchmart.operators.picking import union_by_name
from matchmart.runtime import checkpoint
from matchmart.sources.versions import VersionedFolder

OUTCOMES = ("home", "draw", "away")
RESULT_MODEL = SavedModel("match_result", LogisticRegressionModel)
GOALS_MODEL = SavedModel("match_goals", LinearRegressionModel)

# Smoothing prior: each team starts with this many pseudo-games at the typical score.
_PRIOR_GAMES = 8
_TYPICAL_GOALS = 1.35
# Probability floor, so that no outcome gets zero probability, even one unseen in training.
_MIN_PROBABILITY = 1e-4


def with_team_strengths(games: DataFrame) -> DataFrame:
    """Add each side's ``attack`` and ``leakiness``: smoothed goals for and against per prior game.

    Games are pre-aggregated by team and day, so a window partition has at most one row per date.
    """
    daily_totals = explode_team_sides(games, "full_date").groupBy(
        "team_id", "full_date"
    )
    daily_totals = daily_totals.agg(
        count("*").alias("games"),
        F.sum("goals_for").alias("attack"),
        F.sum("goals_against").alias("leakiness"),
    )
    history_window = Window.partitionBy("team_id").orderBy("full_date")
    history_window = history_window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_previous(name: str) -> Column:
        return zeroifnull(F.sum(name).over(history_window))

    prior_goals = _PRIOR_GAMES * _TYPICAL_GOALS
    n_games = sum_previous("games") + _PRIOR_GAMES
    rates = [
        ((sum_previous(name) + prior_goals) / n_games).alias(name)
        for name in ("attack", "leakiness")
    ]
    strengths = daily_totals.select("full_date", "team_id", *rates)
    for side in ("home", "away"):
        side_strengths = strengths.toDF(
            "full_date", *(f"{side}_{name}" for name in strengths.columns[1:])
        )
        games = skew_join(games, side_strengths, [f"{side}_team_id", "full_date"])
    return games


def train_result_model(games: DataFrame, models: VersionedFolder) -> None:
    """Train a multinomial logistic regression that predicts outcome probabilities."""
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(OUTCOMES)}}
    label = _outcome_index().cast("double").alias("label", metadata=label_metadata)
    examples = checkpoint(with_team_strengths(games).select(label, _edge()))
    estimator = LogisticRegression(family="multinomial", regParam=0.001)
    RESULT_MODEL.train(models, estimator, examples)


def predict_results(
    games: DataFrame, condition: Column, models: VersionedFolder
) -> DataFrame:
    """Return the actual outcome and predicted probabilities of the games matching ``condition``.

    Falls back to uniform probabilities if there is no trained model.
    """
    df = with_team_strengths(games).filter(condition).select("*", _edge())
    if model := RESULT_MODEL.load(models):
        df = model.transform(df).withColumn(
            "chances", vector_to_array(col("probability"))
        )
    else:
        df = df.withColumn(
            "chances", array_repeat(lit(1 / len(OUTCOMES)), len(OUTCOMES))
        )
    scale = 1 - len(OUTCOMES) * _MIN_PROBABILITY
    return df.select(
        "match_id",
        lit(list(OUTCOMES))[_outcome_index()].alias("outcome"),
        *(
            (col("chances")[index] * scale + _MIN_PROBABILITY).alias(f"p_{outcome}")
            for index, outcome in enumerate(OUTCOMES)
        ),
    )


def train_goals_model(games: DataFrame, models: VersionedFolder) -> None:
    """Regress a side's goals on its attack, the opponent's defence and home advantage."""
    games_with_strengths = checkpoint(with_team_strengths(games))
    examples = union_by_name(
        games_with_strengths.select(
            col(f"{side}_goals").alias("label"), _matchup_features(side)
        )
        for side in ("home", "away")
    )
    GOALS_MODEL.train(
        models, LinearRegression(regParam=0.01, solver="normal"), examples
    )


def predict_goals(
    games: DataFrame, condition: Column, models: VersionedFolder
) -> DataFrame:
    """Return the actual and expected goals of the games matching ``condition``.

    Falls back to one goal per side if there is no trained model.
    """
    df = with_team_strengths(games).filter(condition)
    model = GOALS_MODEL.load(models)
    for side in ("home", "away"):
        df = df.select("*", _matchup_features(side))
        df = model.transform(df) if model else df.withColumn("prediction", lit(1.0))
        df = df.withColumn(f"expected_{side}", expr("greatest(prediction, 0D)"))
        df = df.drop("features", "prediction")
    return df.select(
        "match_id", "home_goals", "away_goals", "expected_home", "expected_away"
    )


def _outcome_index() -> Column:
    return expr("IF(home_goals > away_goals, 0, IF(home_goals = away_goals, 1, 2))")


def _edge() -> Column:
    """Build a feature vector of the home side's attack and defence advantage over the away side."""
    differences = ["home_attack - away_attack", "away_leakiness - home_leakiness"]
    return feature_vector([expr(difference) for difference in differences])


def _matchup_features(side: str) -> Column:
    opponent = "away" if side == "home" else "home"
    return feature_vector(
        [lit(int(side == "home")), f"{side}_attack", f"{opponent}_leakiness"]
    )
