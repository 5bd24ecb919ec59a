"""Tests that models beat baselines on held-out data, avoid leakage and handle tiny datasets."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans

from matchmart.models import queries, styles, training
from matchmart.sources.versions import VersionedFolder
from tests.support.compare import rows_of, select
from tests.support.rows import (
    block,
    make_feed_rows,
    fixture,
    listing,
    roster,
    statistics,
    write_tables,
)

TRAINING_GAMES_SQL = "FROM games WHERE full_date IS NOT NULL AND season < 2024"


def _load_standardized_profiles(data_dir):
    stat_fields = (
        "goals.total goals.assists goals.saves shots.total passes.total tackles.total"
    )
    rates_sql = ", ".join(
        f"coalesce(sum(s.{f}), 0) / sum(s.games.minutes)" for f in stat_fields.split()
    )
    rows = select(
        data_dir,
        f"SELECT player_id, {rates_sql} FROM appearances GROUP BY 1 HAVING sum(s.games.minutes) >= 450",
    )
    features = np.array([row[1:] for row in rows])
    return [row[0] for row in rows], (features - features.mean(axis=0)) / features.std(
        axis=0
    )


def test_result_model_beats_class_prior_baseline(spark, sample_dir):
    outcomes = select(
        sample_dir, f"SELECT sign(away_goals - home_goals) + 1 {TRAINING_GAMES_SQL}"
    )
    class_priors = np.bincount(np.ravel(outcomes)) / len(outcomes)

    predictions = rows_of(queries.predict_match_result(spark, sample_dir))
    labels = [("home", "draw", "away").index(row[1]) for row in predictions]
    probabilities = np.array([row[2:] for row in predictions])
    assert probabilities.min() > 0 and probabilities.sum(axis=1) == pytest.approx(1)
    log_loss = -np.log(probabilities[range(len(labels)), labels]).mean()
    assert log_loss < 0.98 * -np.log(class_priors[labels]).mean()


def test_goals_model_beats_mean_baseline(spark, sample_dir):
    mean_goals = select(
        sample_dir, f"SELECT avg(home_goals), avg(away_goals) {TRAINING_GAMES_SQL}"
    )
    predictions = np.array(rows_of(queries.predict_goals(spark, sample_dir)))
    actual_goals = predictions[:, 1:3]
    predicted_goals = predictions[:, 3:]
    assert predicted_goals.min() >= 0
    assert ((actual_goals - predicted_goals) ** 2).mean() < 0.97 * (
        (actual_goals - mean_goals) ** 2
    ).mean()


@pytest.mark.parametrize(
    "predict", [queries.predict_match_result, queries.predict_goals]
)
def test_predictions_do_not_leak_same_day_or_future_scores(spark, tmp_path, predict):
    # The training season extends past the prediction date, so it could leak those scores.
    training_fixtures = [
        fixture(
            n,
            1 + n % 3,
            1 + (n + 1) % 3,
            (n % 4, n % 3),
            f"2024-03-{n:02d}",
            season=2023,
        )
        for n in range(1, 29)
    ]

    def get_predictions(name, goals):
        same_day = [
            fixture(101, 1, 2, goals, "2024-03-10"),
            fixture(102, 3, 1, goals, "2024-03-10"),
        ]
        next_day = fixture(103, 2, 3, goals, "2024-03-11")
        data_dir = write_tables(
            tmp_path / name,
            fixtures=make_feed_rows([*training_fixtures, *same_day, next_day]),
        )
        return np.array([row[-2:] for row in rows_of(predict(spark, data_dir))])

    with_home_wins = get_predictions("one", (9, 0))
    with_away_wins = get_predictions("other", (0, 4))
    assert with_home_wins[:2] == pytest.approx(with_away_wins[:2])
    assert with_home_wins[2] != pytest.approx(with_away_wins[2])


def test_rating_model_beats_mean_baseline(spark, sample_dir):
    predictions = queries.predict_player_rating(spark, sample_dir).toPandas()
    labelled = predictions.dropna(subset="rating").astype({"rating": float})
    assert predictions.predicted.between(0, 10).all() and len(labelled) < len(
        predictions
    )
    assert (labelled.match_id % 5 == 0).all()
    assert (
        np.sqrt(((labelled.rating - labelled.predicted) ** 2).mean())
        < 0.75 * labelled.rating.std()
    )


def test_position_model_beats_majority_class_baseline(spark, sample_dir):
    predictions = rows_of(queries.infer_player_position(spark, sample_dir))
    labelled = [
        (player_id, label, predicted)
        for player_id, label, predicted in predictions
        if label
    ]
    assert all(player_id % 5 == 0 for player_id, _, _ in labelled) and len(
        labelled
    ) < len(predictions)
    majority_count = max(Counter(label for _, label, _ in labelled).values())
    assert sum(
        label == predicted for _, label, predicted in labelled
    ) > majority_count + 0.3 * len(labelled)


def _write_minimal_tables(tmp_path, number, season):
    """Write feeds with two matches and two players, the second of each held out.

    ``number`` is the first player's ID and the match ID of their statistics. ``season`` is the
    season of the first fixture.
    """
    player_stats = {"minutes": 90, "rating": "7", "passes": -1}
    fixtures = [fixture(1, goals=(0, 0), season=season), fixture(2, date="2024-09-01")]
    return write_tables(
        tmp_path,
        fixtures=make_feed_rows(fixtures),
        squads=make_feed_rows([roster((number, "A", "Defender"))]),
        fixture_player_stats=make_feed_rows(
            statistics(n, block(1, listing(n, **player_stats))) for n in (number, 10)
        ),
    )


def test_predictions_without_training_rows(spark, tmp_path):
    data_dir = _write_minimal_tables(tmp_path, number=5, season=None)
    one_third = pytest.approx(1 / 3)
    assert rows_of(queries.predict_match_result(spark, data_dir)) == [
        (2, "home", *[one_third] * 3)
    ]
    assert rows_of(queries.predict_goals(spark, data_dir)) == [(2, 1, 0, 1.0, 1.0)]
    assert (
        rows_of(queries.predict_player_rating(spark, data_dir), "predicted")
        == [(None,)] * 2
    )
    assert (
        rows_of(queries.infer_player_position(spark, data_dir), "predicted")
        == [(None,)] * 2
    )


def test_predictions_from_a_single_training_row(spark, tmp_path):
    data_dir = _write_minimal_tables(tmp_path, number=1, season=2023)
    ((_, _, *probabilities),) = rows_of(queries.predict_match_result(spark, data_dir))
    assert min(probabilities) > 0 and sum(probabilities) == pytest.approx(1)
    assert rows_of(queries.predict_goals(spark, data_dir)) == [(2, 1, 0, 0.0, 0.0)]
    assert rows_of(queries.predict_player_rating(spark, data_dir), "predicted") == [
        (7.0,)
    ]
    assert rows_of(queries.infer_player_position(spark, data_dir)) == [
        (10, None, "Defender")
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_similar_players_returns_five_nearest_neighbours(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    player_ids, profiles = _load_standardized_profiles(data_dir)
    index_by_id = {player_id: n for n, player_id in enumerate(player_ids)}
    distances = np.linalg.norm(profiles[:, None] - profiles[None], axis=2)
    sorted_distances = np.sort(distances, axis=1)

    actual = rows_of(queries.similar_players(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (p, seq) for p in sorted(player_ids) for seq in range(1, 6)
    ]
    for player_id, seq, neighbour_id, distance in actual:
        assert distance == pytest.approx(
            distances[index_by_id[player_id], index_by_id[neighbour_id]], abs=1e-8
        )
        assert distance == pytest.approx(
            sorted_distances[index_by_id[player_id], seq], abs=1e-8
        )


def test_style_clusters_explain_most_variance_and_save_centroids(
    spark, sample_dir, tmp_path
):
    player_ids, profiles = _load_standardized_profiles(sample_dir)
    clusters_df = queries.player_style_clusters(spark, sample_dir, str(tmp_path))
    cluster_by_player = dict(rows_of(clusters_df, "player_id", "cluster"))
    clusters = np.array([cluster_by_player[player_id] for player_id in player_ids])

    cluster_means = np.array([profiles[clusters == n].mean(axis=0) for n in range(6)])
    assert ((profiles - cluster_means[clusters]) ** 2).sum() < 0.4 * (profiles**2).sum()
    centroids_df = styles.style_centres(VersionedFolder(spark, str(tmp_path)).current())
    assert np.array(rows_of(centroids_df))[:, 2:] == pytest.approx(
        cluster_means, abs=1e-8
    )


@pytest.mark.parametrize("regulars", [0, 3])
def test_similarity_and_clustering_handle_empty_or_identical_profiles(
    spark, tmp_path, regulars
):
    lineup = [listing(n, minutes=450, passes=100) for n in range(regulars)]
    rows = make_feed_rows([statistics(1, block(1, *lineup, listing(9, minutes=449)))])
    data_dir = write_tables(tmp_path, fixture_player_stats=rows)

    distances = rows_of(queries.similar_players(spark, data_dir), "distance")
    assert distances == [(0.0,)] * (regulars * (regulars - 1))
    assert (
        rows_of(queries.player_style_clusters(spark, data_dir), "cluster")
        == [(0,)] * regulars
    )


@pytest.mark.parametrize("estimator", [LogisticRegression, KMeans])
@pytest.mark.parametrize("iterations", [1, 100])
def test_fit_logs_non_convergence(spark, caplog, estimator, iterations):
    df = spark.range(60, numPartitions=2).selectExpr(
        "id", "int(id % 7 + id > 30) AS label"
    )
    training_df = df.select("label", training.feature_vector(["id"]))
    training.fit(estimator(maxIter=iterations), training_df)
    assert ("did not converge" in caplog.text) == (iterations == 1)
