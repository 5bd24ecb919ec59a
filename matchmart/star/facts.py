"""Build the three fact tables from the raw feeds.

The ``*_rows`` functions return one staging row per feed entry: duplicate keys are kept and ratings
remain strings, so the loader can validate both. The ``fact_*`` functions return each club's
latest, typed row per key.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from matchmart.feeds.fixtures import fixture_rows, matches, with_date
from matchmart.feeds.listings import get_latest_listings, get_club_listings, route
from matchmart.functions.figures import clean_sheet
from matchmart.functions.results import club_result
from matchmart.functions.text import to_decimal
from matchmart.schemas.feeds import METRICS
from matchmart.schemas.star import PERCENTAGE_TYPE, RATING_TYPE

KEEPER_METRICS = ("minutes", "position", "saves", "conceded")
OUTFIELD_METRICS = tuple(name for name in METRICS if name not in ("saves", "conceded"))

# Metrics that are renamed in the fact tables.
_FACT_COLUMN_NAMES = {
    "minutes": "minutes_played",
    "shots": "shots_total",
    "passes": "passes_total",
    "accuracy": "passes_accuracy",
    "conceded": "goals_conceded",
}
# Outfield metrics for which the feed sends null instead of 0.
_COUNT_METRICS = (
    "goals",
    "assists",
    "shots",
    "shots_on_target",
    "passes",
    "tackles",
    "yellow_cards",
    "red_cards",
)


def _to_match_fact(dated_df: DataFrame) -> DataFrame:
    derived_columns = {
        "result": club_result(),
        "possession_pct": lit(None).cast(PERCENTAGE_TYPE),
    }
    return dated_df.withColumns(derived_columns).drop(
        "kickoff", "league_id", "season", "round_label"
    )


def _route_listings(statistics: DataFrame, target_route: str) -> DataFrame:
    df = get_club_listings(statistics).filter(route() == target_route)
    return df.drop("player_name", "position", "has_figures")


def build_match_rows(fixtures: DataFrame) -> DataFrame:
    """Return every fixture row, played or not, with the result from the club's perspective."""
    return _to_match_fact(with_date(fixture_rows(fixtures)))


def to_outfield_fact(listings: DataFrame) -> DataFrame:
    """Fill null counts with 0 and rename listing columns to match the outfield fact table."""
    count_columns = [name for name in _COUNT_METRICS if name in listings.columns]
    return listings.fillna(0, count_columns).withColumnsRenamed(_FACT_COLUMN_NAMES)


def to_keeper_fact(listings: DataFrame) -> DataFrame:
    """Add ``clean_sheet`` and rename listing columns to match the goalkeeper fact table."""
    is_clean_sheet = clean_sheet(col("minutes"), col("conceded"))
    return listings.withColumn("clean_sheet", is_clean_sheet).withColumnsRenamed(
        _FACT_COLUMN_NAMES
    )


def cast_decimals(df: DataFrame) -> DataFrame:
    """Cast outfield rating and pass accuracy to decimals. Unparseable values become null."""
    decimal_types = {"passes_accuracy": PERCENTAGE_TYPE, "rating": RATING_TYPE}
    return df.withColumns(
        {
            name: to_decimal(col(name), decimal_types[name])
            for name in decimal_types
            if name in df.columns
        }
    )


def build_outfield_rows(statistics: DataFrame) -> DataFrame:
    """Return the club's own non-goalkeeper listings that have metrics."""
    return to_outfield_fact(_route_listings(statistics, "outfield"))


def keeper_rows(statistics: DataFrame) -> DataFrame:
    """Return the club's own goalkeeper listings, by match position rather than roster position."""
    return to_keeper_fact(_route_listings(statistics, "keeper"))


def fact_match(fixtures: DataFrame) -> DataFrame:
    """Build the match fact table, with one row per club and match."""
    return _to_match_fact(matches(fixtures))


def fact_player_stat(statistics: DataFrame, typed: bool = True) -> DataFrame:
    """Build the outfield fact table, with one row per club, match and outfield player.

    If ``typed``, rating and accuracy are decimals (null if unparseable); otherwise they are strings.
    """
    latest_df = get_latest_listings(build_outfield_rows(statistics))
    return cast_decimals(latest_df) if typed else latest_df


def fact_gk_stat(statistics: DataFrame) -> DataFrame:
    """Build the goalkeeper fact table, with one row per club, match and goalkeeper."""
    return get_latest_listings(keeper_rows(statistics))
