"""Per-club match reports. They accept both freshly built and stored star schema tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
)

from matchmart.functions import results
from matchmart.operators.joining import skew_join
from matchmart.operators.sequences import numbered, with_row_number
from matchmart.reports.labels import ALL_SEASONS, RESULT_LABELS
from matchmart.schemas.feeds import CLUB_KEY


def _date_column(fact_match: DataFrame) -> str:
    """Return the date join key: ``date_id`` for a stored fact table, ``full_date`` for a freshly built one."""
    return "date_id" if "date_id" in fact_match.columns else "full_date"


def filter_reportable(fact_match: DataFrame) -> DataFrame:
    """Keep matches that have a date and both team IDs."""
    return fact_match.dropna(
        subset=[_date_column(fact_match), "home_team_id", "away_team_id"]
    )


def with_calendar(fact_match: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return reportable matches with ``full_date`` and ``season`` from the date dimension."""
    join_key = ["club_id", _date_column(fact_match)]
    dates = dim_date.select(*dict.fromkeys([*join_key, "full_date", "season"]))
    return skew_join(filter_reportable(fact_match), dates, join_key)


def with_team_names(matches: DataFrame, dim_team: DataFrame) -> DataFrame:
    """Add ``home_team`` and ``away_team`` from the team dimension."""
    for side in ("home_team", "away_team"):
        team_names = dim_team.selectExpr(
            "club_id", f"team_id AS {side}_id", f"team_name AS {side}"
        )
        matches = skew_join(matches, team_names, ["club_id", f"{side}_id"])
    return matches


def filter_by_season(matches: DataFrame, season: str | None) -> DataFrame:
    """Filter matches to one season. ``None`` and ``ALL_SEASONS`` keep all rows."""
    return (
        matches
        if season in (None, ALL_SEASONS)
        else matches.filter(col("season") == season)
    )


def build_match_list(named_matches: DataFrame) -> DataFrame:
    """Return each club's matches, numbered newest first."""
    display_columns = ["full_date", "season", "competition", "home_team", "away_team"]
    display_columns += ["home_goals", "away_goals", "result"]
    df = named_matches.select("club_id", "match_id", *display_columns)
    return numbered(df, CLUB_KEY, [desc("full_date"), "match_id"]).select(
        "club_id", "match_id", "seq", *display_columns
    )


def history(
    named_matches: DataFrame, partition_by: Sequence[str] = CLUB_KEY
) -> DataFrame:
    """Return matches with a score label, including unplayed ones."""
    score = results.score_label(col("home_goals"), col("away_goals")).alias("score")
    return named_matches.select(
        *partition_by,
        "match_id",
        "full_date",
        "competition",
        "home_team",
        score,
        "away_team",
        "result",
    )


def build_match_history(
    named_matches: DataFrame, partition_by: Sequence[str] = CLUB_KEY
) -> DataFrame:
    """Return the ``history`` rows, numbered newest first within each ``partition_by`` group."""
    return numbered(
        history(named_matches, partition_by),
        partition_by,
        [desc("full_date"), "match_id"],
    )


def seasons(matches: DataFrame) -> DataFrame:
    """Return the seasons in which each club has a match, numbered newest first."""
    club_seasons = (
        matches.filter("season IS NOT NULL").select("club_id", "season").distinct()
    )
    return with_row_number(club_seasons, CLUB_KEY, [desc("season")])


def records(matches: DataFrame) -> DataFrame:
    """Aggregate each club's win/draw/loss record per season, plus an ``ALL_SEASONS`` total."""
    exploded_season = explode(array_compact(array("season", lit(ALL_SEASONS))))
    return (
        matches.withColumns(results.club_goals())
        .withColumn("season", exploded_season)
        .groupBy("club_id", "season")
        .agg(*results.record())
        .withColumn("win_rate", results.win_rate(col("wins"), col("played")))
        .withColumn("win_rate_label", results.percent_label(col("win_rate")))
    )


def count_outcomes(
    matches: DataFrame, labels: Mapping[str, str] = RESULT_LABELS
) -> DataFrame:
    """Count played matches per club and result label, numbered most frequent first."""
    counts = (
        matches.filter(results.is_played())
        .groupBy("club_id", results.result_label(col("result"), labels).alias("label"))
        .agg(count("*").alias("matches"))
    )
    return with_row_number(counts, CLUB_KEY, [desc("matches"), "label"])


def build_goal_series(
    matches: DataFrame, labels: Mapping[str, str] | None = None
) -> DataFrame:
    """Unpivot goals for and against in each played match into two series, numbered oldest first.

    ``labels`` maps the series ``goals_for`` and ``goals_against`` to display names.
    """
    goal_columns = results.club_goals()
    played_df = matches.filter(results.is_played()).withColumns(goal_columns)
    goals_df = played_df.select("club_id", "match_id", "full_date", *goal_columns)
    return (
        numbered(goals_df, CLUB_KEY, ["full_date", "match_id"])
        .unpivot(
            ["club_id", "match_id", "seq", "full_date"],
            list(goal_columns),
            "variable",
            "value",
        )
        .select("club_id", "match_id", "variable", "seq", "full_date", "value")
        .replace(
            {name: (labels or {}).get(name, name) for name in goal_columns},
            subset="variable",
        )
    )


def build_record_cube(matches: DataFrame) -> DataFrame:
    """Aggregate each club's record by season, competition and side, with all subtotals.

    ``summed_over`` is the grouping ID bitmask (4 for season, 2 for competition, 1 for side), which
    distinguishes a subtotal from a group with a null value. Matches are pre-aggregated so that only
    the finest-grain groups are expanded into the eight grouping sets.
    """
    dimensions = ["season", "competition", "side"]
    preaggregated_df = (
        matches.filter(results.is_played())
        .withColumns({"side": results.club_side(), **results.club_goals()})
        .groupBy("club_id", *dimensions)
        .agg(*results.record())
    )
    metrics = list(results.record_increments())
    grouping_sets = [
        ["club_id", *(d for i, d in enumerate(dimensions) if mask >> i & 1)]
        for mask in range(8)
    ]
    return (
        preaggregated_df.groupingSets(grouping_sets, "club_id", *dimensions)
        .agg(
            expr("int(grouping_id()) AS summed_over"),
            *(F.sum(m).alias(m) for m in metrics),
        )
        .select("club_id", "summed_over", *dimensions, *metrics)
    )
