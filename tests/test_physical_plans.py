"""Physical plan checks for skew handling, nested schema pruning and shuffle counts."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from matchmart.catalog import all_queries
from matchmart.operators.joining import skew_join

QUERIES = all_queries()


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, settings, plan_of
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    scores_df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS team", "xxhash64(id) AS score"
    )
    max_df = scores_df.groupBy("team").agg(F.max("score").alias("best"))
    below_max_df = (
        skew_join(scores_df, max_df, ["team"])
        .groupBy("team")
        .agg(expr("count_if(score < best)"))
    )

    assert sum(count for _, count in below_max_df.collect()) == 90_000 - 5000
    assert "skew=true" in plan_of(below_max_df)


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("team_record", ["logo", "venue", "name"]),
        ("match_history", ["logo", "venue"]),
        ("head_to_head", ["logo", "league"]),
        ("build_fact_gk_stat", ["name", "rating", "passes"]),
        ("top_scorers", ["rating", "passes", "cards"]),
        ("incomplete_runs", ["stats", "players", "teams"]),
    ],
)
def test_unused_nested_fields_are_pruned(spark, sample_dir, plan_of, name, unread):
    read_schemas = " ".join(
        re.findall(r"ReadSchema: (.*)", plan_of(QUERIES[name](spark, sample_dir)))
    )
    assert read_schemas and not [
        field for field in unread if f"{field}:" in read_schemas
    ]


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("build_fact_match", 1),
        ("build_fact_player_stat", 1),
        ("build_dim_player", 1),
        ("flatten_listings", 1),
        ("head_to_head", 2),
    ],
)
def test_plan_has_expected_shuffle_count(spark, sample_dir, plan_of, name, shuffles):
    assert plan_of(QUERIES[name](spark, sample_dir)).count("Exchange") == shuffles
