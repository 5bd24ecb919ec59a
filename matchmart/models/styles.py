"""Player profiles, similarity search and playing style clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, lit

from matchmart.analytics.players import MIN_REGULAR_MINUTES
from matchmart.functions.figures import total
from matchmart.models.training import fit
from matchmart.operators.neighbours import nearest_neighbours
from matchmart.runtime import checkpoint_with_metrics
from matchmart.sources.versions import Version, VersionedFolder

PROFILE_METRICS = ("goals", "assists", "saves", "shots", "passes", "tackles")
NUM_SIMILAR_PLAYERS = 5
NUM_STYLE_CLUSTERS = 6

_CENTROIDS_DATASET = "style_centres"


def build_profiles(
    appearances_df: DataFrame, min_minutes: int = MIN_REGULAR_MINUTES
) -> DataFrame:
    """Build each regular player's ``profile``, an array of per-minute metrics as z-scores."""
    rates_df = (
        appearances_df.groupBy("player_id")
        .agg(*map(total, ("minutes", *PROFILE_METRICS)))
        .filter(col("minutes") >= min_minutes)
        .withColumns(
            {metric: expr(f"{metric} / minutes") for metric in PROFILE_METRICS}
        )
    )
    stat_exprs = {
        name: expr(
            f"array(avg({name}), IF(min({name}) < max({name}), stddev_pop({name}), 0))"
        )
        for name in PROFILE_METRICS
    }
    rates_df, stats = checkpoint_with_metrics(rates_df, **stat_exprs)

    def z_score(metric: str) -> Column:
        mean, stddev = stats[metric]
        return (col(metric) - mean) / stddev if stddev else lit(0.0)

    profile = array(*map(z_score, PROFILE_METRICS))
    return rates_df.select("player_id", "minutes", profile.alias("profile"))


def find_similar_players(
    profiles_df: DataFrame, k: int = NUM_SIMILAR_PLAYERS
) -> DataFrame:
    """Return each player's ``k`` nearest neighbours by Euclidean distance between profiles."""
    points_df = profiles_df.selectExpr("player_id AS id", "profile AS point")
    return nearest_neighbours(points_df, k).toDF(
        "player_id", "seq", "similar_id", "distance"
    )


def cluster_styles(
    profiles_df: DataFrame, model_store: VersionedFolder, k: int = NUM_STYLE_CLUSTERS
) -> DataFrame:
    """Assign each player a k-means ``cluster`` and write the centroids to ``model_store``."""
    features_df = profiles_df.withColumn("features", array_to_vector(col("profile")))
    # All z-scores are 0 only when there is a single distinct profile, which makes k-means fail.
    if profiles_df.filter("exists(profile, score -> score != 0)").isEmpty():
        clustered_df = features_df.withColumn("cluster", lit(0))
    else:
        estimator = KMeans(k=k, predictionCol="cluster", maxIter=300, seed=1)
        clustered_df = fit(estimator, features_df).transform(features_df)

    means = [
        expr(f"avg(profile[{axis}]) AS {name}")
        for axis, name in enumerate(PROFILE_METRICS)
    ]
    with model_store.change() as txn:
        centroids_df = clustered_df.groupBy("cluster").agg(
            count("*").alias("players"), *means
        )
        centroids_df.write.parquet(txn.replace(_CENTROIDS_DATASET))
    return clustered_df.select("player_id", "minutes", "cluster")


def style_centres(version: Version) -> DataFrame:
    """Read the player count and centroid of each style cluster."""
    metrics_ddl = ", ".join(f"{metric} DOUBLE" for metric in PROFILE_METRICS)
    return version.table(
        _CENTROIDS_DATASET, f"cluster INT, players BIGINT, {metrics_ddl}"
    )
