"""Flattened views of the squads feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.operators.joining import skew_join
from matchmart.operators.picking import first_per_group
from matchmart.schemas.feeds import FETCH_COLUMNS, RUN_KEY

ENTRY_ORDER = ("ord", "player_index")


def explode_roster_entries(squads: DataFrame) -> DataFrame:
    """Explode every team's rosters to one row per player, dropping entries without a player id."""
    entries = squads.selectExpr(
        *FETCH_COLUMNS,
        "team.id AS team_id",
        "posexplode(players) AS (player_index, entry)"
    )
    return entries.selectExpr(
        "* EXCEPT (entry)",
        "entry.id AS player_id",
        "entry.name AS full_name",
        "entry.position AS position",
    ).filter("player_id IS NOT NULL")


def filter_club_rosters(squads: DataFrame) -> DataFrame:
    """Keep the non-empty rosters for the club's own team."""
    return squads.filter("team.id = club_id AND array_size(players) > 0")


def get_latest_roster(squads: DataFrame) -> DataFrame:
    """Return each club's players from the latest run that fetched its own non-empty roster."""
    rosters = filter_club_rosters(squads)
    latest_runs = rosters.groupBy("club_id").agg(F.max("run_id").alias("run_id"))
    entries = explode_roster_entries(
        skew_join(rosters, latest_runs, RUN_KEY, "left_semi")
    )
    return first_per_group(entries, ["club_id", "player_id"], ENTRY_ORDER).select(
        "club_id", "player_id", "full_name", "position", "run_id"
    )
