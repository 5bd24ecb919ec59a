"""Cross-club analytics queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from matchmart.analytics import form, history, players, ratings, standings, summaries
from matchmart.feeds.fixtures import dated_games, games
from matchmart.feeds.listings import appearances
from matchmart.runtime import new_temp_path
from matchmart.schemas.feeds import FIXTURES, SQUADS
from matchmart.sources.tables import read_statistics, read_table
from matchmart.sources.versions import VersionedFolder


def _read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return games(read_table(spark, data_dir, FIXTURES))


def _read_dated_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return dated_games(read_table(spark, data_dir, FIXTURES))


def _read_appearances(
    spark: SparkSession, data_dir: str, *stat_names: str
) -> DataFrame:
    return appearances(read_statistics(spark, data_dir, ["minutes", *stat_names]))


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings for each league and season."""
    return standings.final_standings(_read_games(spark, data_dir))


def standings_by_matchweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's points and rank after each matchweek of a league season."""
    return standings.weekly_standings(_read_games(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record and latest match for each pair of teams."""
    return form.head_to_head_records(_read_dated_games(spark, data_dir))


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's rolling five-game form and rest days before each game."""
    return form.pre_match_form(_read_dated_games(spark, data_dir))


def result_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest winning, unbeaten, losing and clean-sheet streaks."""
    return form.longest_streaks(_read_dated_games(spark, data_dir))


def player_per90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-90 stats for regular players, with their scoring percentile by position."""
    return players.rates_per_90(
        _read_appearances(spark, data_dir, "position", *players.PER90_STATS)
    )


def teammate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent teammate pairs with their combined goals and assists in shared matches."""
    return players.partnerships(_read_appearances(spark, data_dir, "goals", "assists"))


def player_on_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's points per season in games with and without each of its players."""
    return players.points_with_and_without(
        _read_games(spark, data_dir), _read_appearances(spark, data_dir)
    )


def player_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player transfers inferred from consecutive appearances."""
    return players.moves(
        _read_dated_games(spark, data_dir), _read_appearances(spark, data_dir)
    )


def fixture_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kickoff, status and score changes between a club's fetches of a match."""
    return history.fixture_changes(read_table(spark, data_dir, FIXTURES))


def merge_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each run inserted, updated or left unchanged in its club's match fact table."""
    return history.merge_counts_per_run(read_table(spark, data_dir, FIXTURES))


def squad_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of squad membership, tracking player name and position."""
    return history.squad_periods(read_table(spark, data_dir, SQUADS))


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's Colley rating per season, which adjusts for opponent strength."""
    return ratings.colley_ratings(_read_games(spark, data_dir))


def team_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's PageRank in the loser-to-winner graph."""
    return ratings.pagerank(_read_games(spark, data_dir))


def monthly_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's Elo rating by month."""
    return ratings.elo_by_month(_read_dated_games(spark, data_dir))


def connected_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's connected components of teams, within which ratings are comparable."""
    return ratings.connected_team_components(_read_games(spark, data_dir))


def approx_distinct_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write player HLL sketches per league and season, and roll them up into distinct counts."""
    statistics = read_statistics(spark, data_dir, ["minutes"])
    sketches = summaries.player_sketches(
        read_table(spark, data_dir, FIXTURES), statistics
    )
    with VersionedFolder(
        spark, output_dir or new_temp_path(spark, "player-sketches")
    ).change() as txn:
        sketches.write.parquet(txn.replace("sketches"))
    return summaries.estimate_distinct_players(
        txn.after.table("sketches", summaries.SKETCH_SCHEMA)
    )


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10th, 50th and 90th percentiles of match ratings per team and position."""
    return summaries.rating_percentiles(
        _read_appearances(spark, data_dir, "position", "rating")
    )
