"""Column expressions for match results from one team's perspective.

The expressions use the column names shared by all flattened match tables: ``club_id``,
``home_team_id``, ``home_goals`` and ``away_goals``, plus the derived ``goals_for`` and
``goals_against``.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    expr,
    format_number,
    lit,
    try_divide,
    try_element_at,
    when,
)


def club_is_home() -> Column:
    """Return whether the club is the home team. In every other case it is treated as away."""
    return expr("home_team_id <=> club_id")


def club_side() -> Column:
    """Return the club's side, ``home`` or ``away``."""
    return when(club_is_home(), "home").otherwise("away")


def club_goals() -> dict[str, Column]:
    """Return the club's ``goals_for`` and ``goals_against`` as a mapping for ``withColumns``."""
    is_home = club_is_home()
    home_goals = col("home_goals")
    away_goals = col("away_goals")
    return {
        "goals_for": when(is_home, home_goals).otherwise(away_goals),
        "goals_against": when(is_home, away_goals).otherwise(home_goals),
    }


def is_played() -> Column:
    """Return whether both goal counts are non-null, which includes live matches."""
    return expr("home_goals IS NOT NULL AND away_goals IS NOT NULL")


def is_finished() -> Column:
    """Return whether the match ended in normal time, meaning its status is exactly ``FT``."""
    return expr("status = 'FT'")


def result(goals_for: Column, goals_against: Column) -> Column:
    """Return ``W``, ``D`` or ``L``; null if either goal count is null."""
    return (
        when(goals_for > goals_against, "W")
        .when(goals_for == goals_against, "D")
        .when(goals_for < goals_against, "L")
    )


def club_result() -> Column:
    """Return the result from the club's perspective."""
    return result(**club_goals())


def points() -> Column:
    """Return 3 points for a win, 1 for a draw and 0 otherwise."""
    return expr("IF(goals_for > goals_against, 3, IF(goals_for = goals_against, 1, 0))")


def record_increments() -> dict[str, Column]:
    """Return one played match's contribution to each metric of a win/draw/loss record."""
    return {
        "played": lit(1),
        "wins": expr("int(goals_for > goals_against)"),
        "draws": expr("int(goals_for = goals_against)"),
        "losses": expr("int(goals_for < goals_against)"),
        "goals_for": col("goals_for"),
        "goals_against": col("goals_against"),
    }


def record() -> list[Column]:
    """Return the aggregates for a win/draw/loss record. Unplayed matches contribute 0, not null."""
    has_score = expr("goals_for IS NOT NULL AND goals_against IS NOT NULL")
    return [
        F.sum(when(has_score, increment).otherwise(0)).alias(name)
        for name, increment in record_increments().items()
    ]


def win_rate(wins: Column, played: Column) -> Column:
    """Return wins as a percentage of played matches, or 0 if none were played."""
    return coalesce(try_divide(wins, played) * 100, lit(0.0))


def percent_label(rate: Column) -> Column:
    """Format a double to one decimal place with a ``%`` suffix.

    Only exact binary ties round half to even: 6.25 becomes ``6.2%``.
    """
    return concat(format_number(rate, 1), lit("%"))


def score_label(home_goals: Column, away_goals: Column) -> Column:
    """Format a score as ``2 - 1``, with ``-`` in place of a null goal count."""
    goal_labels = [
        coalesce(goals.cast("string"), lit("-")) for goals in (home_goals, away_goals)
    ]
    return concat_ws(" - ", *goal_labels)


def result_label(code: Column, labels: Mapping[str, str]) -> Column:
    """Look up the display label for a result code; null if the code is unmapped."""
    lookup = create_map(*(lit(text) for pair in labels.items() for text in pair))
    return try_element_at(lookup, code)
