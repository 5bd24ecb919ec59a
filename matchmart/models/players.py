"""Predict a player's match rating and position from match statistics."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, zeroifnull

from matchmart.feeds.rosters import ENTRY_ORDER, explode_roster_entries
from matchmart.functions.figures import is_goalkeeper, parse_rating
from matchmart.models.training import SavedModel, feature_vector
from matchmart.operators.picking import first_per_group
from matchmart.sources.versions import VersionedFolder

POSITIONS = ("Goalkeeper", "Defender", "Midfielder", "Attacker")
COUNT_METRICS = (
    "minutes",
    "goals",
    "assists",
    "saves",
    "conceded",
    "shots",
    "shots_on_target",
    "passes",
    "tackles",
    "yellow_cards",
    "red_cards",
)
RATING_METRICS = (*COUNT_METRICS, "position", "rating")

RATING_MODEL = SavedModel("player_rating", LinearRegressionModel)
POSITION_MODEL = SavedModel("player_position", PipelineModel)


def build_rating_examples(appearances: DataFrame) -> DataFrame:
    """Return each appearance's ``features`` and its ``rating``, which is null if invalid."""
    goalkeeper_flag = is_goalkeeper(col("position")).cast("int")
    return appearances.select(
        "match_id",
        "player_id",
        parse_rating(col("rating")).alias("rating"),
        feature_vector([*map(zeroifnull, COUNT_METRICS), goalkeeper_flag]),
    )


def train_rating_model(examples: DataFrame, models: VersionedFolder) -> None:
    """Train a ridge regression on the examples that have a rating, in a single pass."""
    estimator = LinearRegression(labelCol="rating", regParam=0.001, solver="normal")
    RATING_MODEL.train(models, estimator, examples.filter("rating IS NOT NULL"))


def predict_ratings(examples: DataFrame, models: VersionedFolder) -> DataFrame:
    """Return each example's ``predicted`` rating, clamped to [0, 10], or null without a model."""
    predicted = "double(NULL)"
    if model := RATING_MODEL.load(models):
        examples = model.transform(examples)
        predicted = "least(greatest(prediction, 0D), 10D)"
    return examples.selectExpr(
        "match_id", "player_id", "rating", f"{predicted} AS predicted"
    )


def build_position_examples(appearances: DataFrame, squads: DataFrame) -> DataFrame:
    """Return each player's summed metrics as ``features`` and latest known ``roster_position``."""
    metric_sums = [F.sum(greatest(metric, lit(0))) for metric in COUNT_METRICS]
    features = appearances.groupBy("player_id").agg(feature_vector(metric_sums))
    entries = explode_roster_entries(squads).filter(col("position").isin(*POSITIONS))
    latest_entries = first_per_group(
        entries, ["player_id"], [desc(column) for column in ENTRY_ORDER]
    )
    labels = latest_entries.selectExpr("player_id", "position AS roster_position")
    return features.join(labels, "player_id", "left")


def train_position_model(examples: DataFrame, models: VersionedFolder) -> None:
    """Train a multinomial naive Bayes classifier on each position's distribution of actions.

    The model uses raw counts, so a player with only a few minutes carries little weight, both in
    training and relative to the class prior.
    """
    stages = [
        StringIndexer(inputCol="roster_position", outputCol="label"),
        NaiveBayes(),
    ]
    labelled_examples = examples.filter("roster_position IS NOT NULL")
    POSITION_MODEL.train(models, Pipeline(stages=stages), labelled_examples)


def predict_positions(examples: DataFrame, models: VersionedFolder) -> DataFrame:
    """Return each example's ``predicted`` position, or null without a model."""
    predicted = lit(None).cast("string")
    if model := POSITION_MODEL.load(models):
        label_indexer, classifier = model.stages
        examples = classifier.transform(examples)
        predicted = lit(list(label_indexer.labels))[col("prediction").cast("int")]
    return examples.select("player_id", "roster_position", predicted.alias("predicted"))
