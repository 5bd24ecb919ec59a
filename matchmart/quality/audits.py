"""Audits for data that satisfies the warehouse's rules but is still misleading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    desc_nulls_last,
    expr,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from matchmart.feeds.fixtures import games, matches, explode_team_sides
from matchmart.feeds.listings import (
    LISTING_ORDER,
    get_match_listings,
    get_club_listings,
    route,
)
from matchmart.feeds.rosters import ENTRY_ORDER, explode_roster_entries
from matchmart.functions.results import is_finished
from matchmart.functions.text import matchweek
from matchmart.operators.counting import rows_per
from matchmart.operators.joining import skew_join
from matchmart.operators.picking import merge_by_latest_run, latest_per_group
from matchmart.operators.sequences import numbered
from matchmart.schemas.feeds import CLUB_KEY, FEEDS, RUN_KEY
from matchmart.scope import NUM_RECENT_MATCHES
from matchmart.sources.tables import Feeds
from matchmart.star.dimensions import dim_date


def find_unreconciled_goals(fixtures: DataFrame, statistics: DataFrame) -> DataFrame:
    """Find teams whose players' goals or goals conceded in a game do not add up to the score."""
    join_key = ["match_id", "team_id"]
    goal_totals = (
        get_match_listings(statistics)
        .filter("has_figures")
        .groupBy(*join_key)
        .agg(
            F.sum(zeroifnull("goals")).alias("player_goals"),
            F.sum(zeroifnull("conceded")).alias("keeper_conceded"),
        )
    )
    return (
        explode_team_sides(games(fixtures), "match_id")
        .join(goal_totals, join_key)
        .filter("player_goals != goals_for OR keeper_conceded != goals_against")
        .select(
            *join_key, "goals_for", "goals_against", "player_goals", "keeper_conceded"
        )
    )


def find_matches_without_statistics(
    fixtures: DataFrame, statistics: DataFrame, batch_size: int = NUM_RECENT_MATCHES
) -> DataFrame:
    """Find finished matches with no listing for the club's own players, batched newest first."""
    has_own_listing = (
        "exists(stats, b -> b.team.id = club_id AND array_size(b.players) > 0)"
    )
    coverage_df = statistics.groupBy(
        "club_id", col("fixture_id").alias("match_id")
    ).agg(expr(f"bool_or(coalesce({has_own_listing}, false)) AS covered"))
    missing_df = (
        matches(fixtures)
        .filter(is_finished())
        .join(coverage_df, ["club_id", "match_id"], "left")
        .filter("covered IS NOT TRUE")
        .withColumn("reason", expr("IF(covered IS NULL, 'never_fetched', 'empty')"))
        .select("club_id", "match_id", "kickoff", "reason")
    )
    numbered_df = numbered(
        missing_df, CLUB_KEY, [desc_nulls_last("kickoff"), "match_id"]
    )
    return numbered_df.selectExpr(
        *missing_df.columns, f"(seq - 1) div {batch_size:d} + 1 AS batch"
    )


def find_position_conflicts(statistics: DataFrame) -> DataFrame:
    """Find players listed as both keeper and outfield player in a match, and so in both fact tables."""
    key = ["club_id", "match_id", "player_id"]
    latest_per_kind = [
        F.max(when(col("kind") == kind, struct(*LISTING_ORDER))).alias(kind)
        for kind in ("keeper", "outfield")
    ]
    return (
        get_club_listings(statistics)
        .filter("has_figures")
        .withColumn("kind", route())
        .groupBy(*key)
        .agg(*latest_per_kind)
        .filter("keeper IS NOT NULL AND outfield IS NOT NULL")
        .selectExpr(
            *key,
            "keeper.ord AS keeper_ord",
            "outfield.ord AS outfield_ord",
            "IF(keeper > outfield, 'keeper', 'outfield') AS latest",
        )
    )


def find_duplicate_player_names(squads: DataFrame) -> DataFrame:
    """Find roster names shared by several players of a club, which reports grouped by name would merge."""
    players = merge_by_latest_run(
        [explode_roster_entries(squads)], ["club_id", "player_id"], ENTRY_ORDER
    )
    return (
        players.filter("full_name IS NOT NULL")
        .groupBy("club_id", "full_name")
        .agg(
            count("*").alias("players"),
            size(collect_set("position")).cast("bigint").alias("positions"),
            sort_array(collect_list("player_id")).alias("player_ids"),
        )
        .filter("players > 1")
    )


def find_stale_matches(fixtures: DataFrame) -> DataFrame:
    """Find club matches whose date or score differs from another club's more recent fetch."""
    club_matches = matches(fixtures).selectExpr(
        "match_id",
        "club_id",
        "ord",
        "left(kickoff, 10) AS day",
        "struct(home_goals, away_goals) AS score",
    )
    latest_matches = latest_per_group(club_matches, ["match_id"]).selectExpr(
        "match_id",
        "club_id AS newest_club_id",
        "day AS newest_day",
        "score AS newest_score",
    )
    return (
        skew_join(club_matches, latest_matches, ["match_id"])
        .selectExpr(
            "match_id",
            "club_id",
            "newest_club_id",
            "NOT day <=> newest_day AS date_differs",
            "NOT score <=> newest_score AS score_differs",
        )
        .filter("date_differs OR score_differs")
    )


def find_mislabelled_matches(fixtures: DataFrame) -> DataFrame:
    """Find matches whose season or matchweek differs from the one in the date dimension."""
    dates = dim_date(fixtures).selectExpr(
        "club_id", "full_date", "int(season) AS date_season", "matchweek AS date_week"
    )
    match_labels = {
        "match_season": col("season"),
        "match_week": matchweek(col("round_label")),
    }
    return (
        skew_join(
            matches(fixtures).withColumns(match_labels), dates, ["club_id", "full_date"]
        )
        .filter("NOT (match_season <=> date_season AND match_week <=> date_week)")
        .select(
            "club_id",
            "match_id",
            "full_date",
            "match_season",
            "date_season",
            "match_week",
            "date_week",
        )
    )


def incomplete_runs(feeds: Feeds) -> DataFrame:
    """Find runs missing a profile, roster or fixtures, with a presence flag for each feed.

    These runs still load but degrade the data: a missing profile erases the club's founding
    year and venue capacity. Statistics are optional.
    """
    row_counts = rows_per({feed.name: df for feed, df in zip(FEEDS, feeds)}, RUN_KEY)
    flags_df = row_counts.selectExpr(
        *RUN_KEY, *(f"{feed.name} > 0 AS has_{feed.name}" for feed in FEEDS)
    )
    return flags_df.filter("NOT (has_team_info AND has_squads AND has_fixtures)")
