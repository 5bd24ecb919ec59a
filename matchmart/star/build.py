"""Build all seven star schema tables from the four feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchmart.schemas import star
from matchmart.schemas.feeds import CLUB_KEY, RUN_KEY
from matchmart.scope import LEAGUE_NAME
from matchmart.sources.tables import Feeds
from matchmart.star import dimensions, facts

StarTables = dict[star.Table, DataFrame]


def _build_dimensions(feeds: Feeds, by: Sequence[str], league: str) -> StarTables:
    return {
        star.DIM_TEAM: dimensions.dim_team(feeds.team_info, feeds.fixtures, by, league),
        star.DIM_VENUE: dimensions.dim_venue(feeds.team_info, feeds.fixtures, by),
        star.DIM_DATE: dimensions.dim_date(feeds.fixtures, by),
        star.DIM_PLAYER: dimensions.dim_player(feeds.squads, feeds.statistics, by),
    }


def build_star_per_run(feeds: Feeds, league: str = LEAGUE_NAME) -> StarTables:
    """Build each run's staging tables. Facts keep duplicate keys, and ratings remain strings."""
    return {
        **_build_dimensions(feeds, RUN_KEY, league),
        star.FACT_MATCH: facts.build_match_rows(feeds.fixtures),
        star.FACT_PLAYER_STAT: facts.build_outfield_rows(feeds.statistics),
        star.FACT_GK_STAT: facts.keeper_rows(feeds.statistics),
    }


def build_star_per_club(
    feeds: Feeds, league: str = LEAGUE_NAME, typed: bool = True
) -> StarTables:
    """Build each club's current tables from all its runs. Ratings are strings unless ``typed``."""
    return {
        **_build_dimensions(feeds, CLUB_KEY, league),
        star.FACT_MATCH: facts.fact_match(feeds.fixtures),
        star.FACT_PLAYER_STAT: facts.fact_player_stat(feeds.statistics, typed),
        star.FACT_GK_STAT: facts.fact_gk_stat(feeds.statistics),
    }
