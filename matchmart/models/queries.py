"""Model entry points that read a directory of input tables, train, save and score held-out rows.

Models are saved in ``folder``, which defaults to a new path in the session's shared directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from matchmart.feeds.fixtures import dated_games
from matchmart.feeds.listings import appearances
from matchmart.models import matches, players, styles
from matchmart.runtime import checkpoint, new_temp_path, spool
from matchmart.schemas.feeds import FIXTURES, SQUADS
from matchmart.sources.tables import read_statistics, read_table
from matchmart.sources.versions import VersionedFolder

FIRST_PREDICTED_SEASON = 2024


def _open_model_store(spark: SparkSession, folder: str | None) -> VersionedFolder:
    return VersionedFolder(spark, folder or new_temp_path(spark, "models"))


def _is_holdout(id_column: str) -> Column:
    """Return a condition that selects the 20% of IDs held out from training for evaluation."""
    return col(id_column) % 5 == 0


def _load_games(spark: SparkSession, data_dir: str) -> DataFrame:
    games_df = dated_games(read_table(spark, data_dir, FIXTURES)).filter(
        "season IS NOT NULL"
    )
    team_cols = ["home_team_id", "away_team_id", "home_goals", "away_goals"]
    return spool(games_df.select("match_id", "season", "full_date", *team_cols))


def _load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    statistics_df = read_statistics(
        spark, data_dir, ["minutes", *styles.PROFILE_METRICS]
    )
    return styles.build_profiles(appearances(statistics_df))


def predict_match_result(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    from_season: int = FIRST_PREDICTED_SEASON,
) -> DataFrame:
    """Predict home win, draw and away win probabilities for games from ``from_season`` onward.

    The model is trained on earlier seasons.
    """
    games_df = _load_games(spark, data_dir)
    model_store = _open_model_store(spark, folder)
    is_test = col("season") >= from_season
    matches.train_result_model(games_df.filter(~is_test), model_store)
    return matches.predict_results(games_df, is_test, model_store)


def predict_goals(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    from_season: int = FIRST_PREDICTED_SEASON,
) -> DataFrame:
    """Predict both teams' expected goals for games from ``from_season`` onward.

    The model is trained on earlier seasons.
    """
    games_df = _load_games(spark, data_dir)
    model_store = _open_model_store(spark, folder)
    is_test = col("season") >= from_season
    matches.train_goals_model(games_df.filter(~is_test), model_store)
    return matches.predict_goals(games_df, is_test, model_store)


def predict_player_rating(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict ratings from player statistics for unrated and held-out appearances."""
    appearances_df = appearances(
        read_statistics(spark, data_dir, players.RATING_METRICS)
    )
    examples_df = checkpoint(players.build_rating_examples(appearances_df))
    model_store = _open_model_store(spark, folder)
    is_train = ~_is_holdout("match_id") & col("rating").isNotNull()
    players.train_rating_model(examples_df.filter(is_train), model_store)
    return players.predict_ratings(examples_df.filter(~is_train), model_store)


def infer_player_position(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict positions from statistics for held-out players and those with no roster position."""
    appearances_df = appearances(
        read_statistics(spark, data_dir, players.COUNT_METRICS)
    )
    examples_df = checkpoint(
        players.build_position_examples(
            appearances_df, read_table(spark, data_dir, SQUADS)
        )
    )
    model_store = _open_model_store(spark, folder)
    is_train = ~_is_holdout("player_id") & col("roster_position").isNotNull()
    players.train_position_model(examples_df.filter(is_train), model_store)
    return players.predict_positions(examples_df.filter(~is_train), model_store)


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five players with the most similar profile to each regular player."""
    return styles.find_similar_players(_load_profiles(spark, data_dir))


def player_style_clusters(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Cluster regular players into six playing styles by their per-minute statistics."""
    return styles.cluster_styles(
        _load_profiles(spark, data_dir), _open_model_store(spark, folder)
    )
