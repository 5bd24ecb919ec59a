"""Per-match player statistics with date, opponent, venue and result, built from stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from matchmart.functions.results import club_side
from matchmart.operators.joining import skew_join
from matchmart.operators.picking import union_by_name
from matchmart.operators.pruning import build_pruning_filter
from matchmart.schemas import star
from matchmart.schemas.feeds import CLUB_KEY
from matchmart.star.build import StarTables
from matchmart.star.mart import prune_by_dates, join_players

_MATCH_KEY = ("club_id", "match_id")
_MATCH_CONTEXT_COLUMNS = (
    "full_date",
    "season",
    "competition",
    "side",
    "opponent",
    "venue_name",
    "result",
)
_METRIC_COLUMNS = (
    "minutes_played goals assists rating saves goals_conceded clean_sheet".split()
)
_ROLE_BY_FACT = {star.FACT_PLAYER_STAT: "outfield", star.FACT_GK_STAT: "keeper"}


def build_match_log(
    tables: StarTables,
    club_id: int | None = None,
    season: str | None = None,
    match_id: int | None = None,
    player_id: int | None = None,
) -> DataFrame:
    """Return one row per outfield or goalkeeper fact row, filtered by any given arguments.

    Lookups are left joins, so unmatched rows are kept with nulls. Warehouse tables are supported,
    but a mart's layout lets each kind of filter skip most of the data.
    """
    id_filters = {"club_id": club_id, "match_id": match_id, "player_id": player_id}
    tables = _filter_by_ids(
        tables, {name: value for name, value in id_filters.items() if value is not None}
    )
    if season is not None:
        dates = tables[star.DIM_DATE].filter(col("season") == str(season))
        tables |= {
            fact: prune_by_dates(tables[fact], dates)
            for fact in (star.FACT_MATCH, *_ROLE_BY_FACT)
        }

    player_names = tables[star.DIM_PLAYER].select("club_id", "player_id", "full_name")
    player_stats = union_by_name(
        join_players(tables[fact], player_names, "left").withColumn("role", lit(role))
        for fact, role in _ROLE_BY_FACT.items()
    )
    log_df = skew_join(player_stats, _build_match_context(tables), _MATCH_KEY, "left")
    log_df = log_df.select(
        *_MATCH_KEY,
        "player_id",
        "role",
        "full_name",
        *_MATCH_CONTEXT_COLUMNS,
        *_METRIC_COLUMNS
    )
    return log_df if season is None else log_df.filter(col("season") == str(season))


def _filter_by_ids(tables: StarTables, id_filters: dict[str, int]) -> StarTables:
    """Filter each table by the IDs that are part of its key, then prune to the remaining clubs."""
    tables = dict(tables)
    for table in tables:
        for name in id_filters.keys() & {*CLUB_KEY, *table.key}:
            tables[table] = tables[table].filter(col(name) == id_filters[name])
    if not id_filters or "club_id" in id_filters:
        return tables
    pruning_filter = build_pruning_filter(
        union_by_name(tables[fact].select(*CLUB_KEY) for fact in _ROLE_BY_FACT),
        CLUB_KEY,
    )
    return {table: df.filter(pruning_filter) for table, df in tables.items()}


def _build_match_context(tables: StarTables) -> DataFrame:
    """Join date, venue and opponent onto matches, so lookups run once per match rather than per player."""
    matches = tables[star.FACT_MATCH].withColumn("side", club_side())
    matches = matches.selectExpr(
        "*", "IF(side = 'home', away_team_id, home_team_id) AS team_id"
    )
    date_key = "date_id" if "date_id" in matches.columns else "full_date"
    lookups = {
        date_key: tables[star.DIM_DATE].select(
            *dict.fromkeys([*CLUB_KEY, date_key, "full_date", "season"])
        ),
        "venue_id": tables[star.DIM_VENUE].select(*CLUB_KEY, "venue_id", "venue_name"),
        "team_id": tables[star.DIM_TEAM].selectExpr(
            *CLUB_KEY, "team_id", "team_name AS opponent"
        ),
    }
    for join_column, dimension in lookups.items():
        matches = skew_join(matches, dimension, [*CLUB_KEY, join_column], "left")
    return matches.select(*_MATCH_KEY, *_MATCH_CONTEXT_COLUMNS)
