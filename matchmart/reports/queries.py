"""Dashboard reports for every club, computed directly from a directory of input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from matchmart.feeds import fixtures as fixture_feed
from matchmart.reports import matches, players
from matchmart.reports.labels import RESULT_LABELS
from matchmart.schemas.feeds import FIXTURES
from matchmart.schemas.star import DIM_VENUE, FACT_MATCH
from matchmart.scope import DEFAULT_SCOPE
from matchmart.sources.tables import read_statistics, read_table
from matchmart.star import dimensions, facts
from matchmart.star import queries as star
from matchmart.star.warehouse import run_sql

VENUE_REPORT_SQL = """
WITH records AS (
    SELECT
        club_id,
        venue_id,
        count(*) AS played,
        count_if(result = 'W') AS wins,
        sum(IF(home_team_id = club_id, home_goals, away_goals)) AS goals_for,
        sum(IF(home_team_id = club_id, away_goals, home_goals)) AS goals_against
    FROM fact_match
    WHERE result IS NOT NULL
    GROUP BY club_id, venue_id
)
SELECT club_id, venue_id, venue_name, city, capacity, played, wins, goals_for, goals_against
FROM records
JOIN dim_venue USING (club_id, venue_id)
WHERE played >= :min_played
"""


def _load_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.filter_reportable(
        facts.fact_match(read_table(spark, data_dir, FIXTURES))
    )


def _load_matches_with_season(spark: SparkSession, data_dir: str) -> DataFrame:
    fixtures_df = read_table(spark, data_dir, FIXTURES)
    return matches.with_calendar(
        facts.fact_match(fixtures_df), dimensions.dim_date(fixtures_df)
    )


def _load_scoring_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    statistics_df = read_statistics(spark, data_dir, ["position", "goals", "assists"])
    dim_player = star.build_dim_player(spark, data_dir)
    return players.scoring_totals(facts.fact_player_stat(statistics_df), dim_player)


def _load_keeper_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    fact_df = star.build_fact_gk_stat(spark, data_dir)
    return players.keeper_totals(fact_df, star.build_dim_player(spark, data_dir))


def match_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's matches with date, season and both team names, numbered newest first."""
    dim_team = star.build_dim_team(spark, data_dir)
    matches_df = matches.with_team_names(
        _load_matches_with_season(spark, data_dir), dim_team
    )
    return matches.build_match_list(matches_df)


def match_history(
    spark: SparkSession, data_dir: str, season: str | None = str(DEFAULT_SCOPE.season)
) -> DataFrame:
    """Return each club's matches in a season, including unplayed ones, with a score label."""
    season_df = matches.filter_by_season(
        _load_matches_with_season(spark, data_dir), season
    )
    return matches.history(
        matches.with_team_names(season_df, star.build_dim_team(spark, data_dir))
    )


def season_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasons that each club's reports can be filtered by, newest first."""
    return matches.seasons(_load_matches_with_season(spark, data_dir))


def team_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's wins, draws, losses, goals and win rate, per season and overall."""
    return matches.records(_load_matches_with_season(spark, data_dir))


def result_distribution(
    spark: SparkSession, data_dir: str, labels: Mapping[str, str] = RESULT_LABELS
) -> DataFrame:
    """Count each club's wins, draws and losses by display label, most frequent first."""
    return matches.count_outcomes(_load_matches(spark, data_dir), labels)


def goal_trend(
    spark: SparkSession, data_dir: str, labels: Mapping[str, str] | None = None
) -> DataFrame:
    """Return each club's goals for and against per played match as two chart series, oldest first."""
    return matches.build_goal_series(_load_matches(spark, data_dir), labels)


def record_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's record as a cube over the match's own season, competition and side."""
    return matches.build_record_cube(
        fixture_feed.matches(read_table(spark, data_dir, FIXTURES))
    )


def sql_venue_report(
    spark: SparkSession,
    data_dir: str,
    min_played: int = 2,
    query: str = VENUE_REPORT_SQL,
) -> DataFrame:
    """Run a SQL query for each club's record at venues with at least ``min_played`` matches."""
    tables = {
        FACT_MATCH: star.build_fact_match(spark, data_dir),
        DIM_VENUE: star.build_dim_venue(spark, data_dir),
    }
    return run_sql(tables, query, {"min_played": min_played})


def player_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's outfield totals by player name and position, ranked by goals and assists."""
    fact_df = star.build_fact_player_stat(spark, data_dir)
    totals_df = players.outfield_totals(fact_df, star.build_dim_player(spark, data_dir))
    return players.rank_outfield_players(totals_df)


def top_scorers(
    spark: SparkSession, data_dir: str, limit: int = players.LEADERBOARD_SIZE
) -> DataFrame:
    """Return each club's outfield players with the most goals."""
    return players.build_leaderboard(
        _load_scoring_totals(spark, data_dir), "goals", "assists", limit
    )


def top_assists(
    spark: SparkSession, data_dir: str, limit: int = players.LEADERBOARD_SIZE
) -> DataFrame:
    """Return each club's outfield players with the most assists."""
    return players.build_leaderboard(
        _load_scoring_totals(spark, data_dir), "assists", "goals", limit
    )


def keeper_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's goalkeeper totals by name, ranked by clean sheets and saves."""
    return players.rank_keepers(_load_keeper_totals(spark, data_dir))


def keeper_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's goalkeeper totals as saves and clean-sheet series."""
    return players.build_keeper_comparison(_load_keeper_totals(spark, data_dir))


def keeper_grand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's clean sheets, saves and goals conceded, summed over all its goalkeepers."""
    return players.club_keeper_totals(star.build_fact_gk_stat(spark, data_dir))
