"""Export match, player and goalkeeper display sheets, with headings, row order and season choices."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    explode,
    lit,
)

from matchmart.operators.joining import skew_join
from matchmart.operators.picking import union_by_name
from matchmart.plans.dashboard import (
    build_named_matches,
    read_report,
    build_report_bases,
)
from matchmart.reports import matches, players
from matchmart.reports.labels import ALL_SEASONS, HEADINGS
from matchmart.runtime import run_concurrently
from matchmart.sources.versions import Version, VersionedFolder
from matchmart.star.mart import open_star

Headings = Mapping[str, Mapping[str, str]]

_ROW_KEY_COLUMNS = ("club_id", "choice", "seq")


def export_sheets(
    source_version: Version,
    folder: VersionedFolder,
    season_choice: str | None = None,
    headings: Headings = HEADINGS,
) -> None:
    """Overwrite the sheets in ``folder`` with sheets built from one warehouse or mart version.

    ``headings`` maps each sheet to its columns and their display names. History rows appear under
    both their season and ``ALL_SEASONS``, or only under ``season_choice`` if given. Clubs without
    matches are excluded from all sheets.
    """
    tables = open_star(source_version)
    season_matches, outfield, keepers = build_report_bases(tables, season_choice)
    all_matches = (
        season_matches
        if season_choice in (None, ALL_SEASONS)
        else build_named_matches(tables)
    )
    season_choices = array_distinct(array_compact(array(lit(ALL_SEASONS), "season")))
    exploded_df = season_matches.withColumn("choice", explode(season_choices))
    if season_choice is not None:
        exploded_df = exploded_df.filter(col("choice") == season_choice)

    def filter_to_clubs_with_matches(ranked_df: DataFrame) -> DataFrame:
        filtered_df = skew_join(
            ranked_df,
            all_matches.select("club_id").distinct(),
            ["club_id"],
            "left_semi",
        )
        return filtered_df.withColumn("choice", lit(ALL_SEASONS))

    sheets = {
        "history": matches.build_match_history(exploded_df, ["club_id", "choice"]),
        "players": filter_to_clubs_with_matches(
            players.rank_outfield_players(outfield)
        ),
        "keepers": filter_to_clubs_with_matches(players.rank_keepers(keepers)),
    }
    with folder.change(from_scratch=True) as txn:

        def write_sheet(name: str) -> None:
            display_columns = (
                col(column).alias(heading) for column, heading in headings[name].items()
            )
            sheets[name].select(*_ROW_KEY_COLUMNS, *display_columns).write.parquet(
                txn.replace(name)
            )

        run_concurrently(folder.spark, write_sheet, headings)


def read_displayed_rows(sheets: Version) -> DataFrame:
    """Read every row of the exported sheets, with ``headings`` and ``cells`` as string arrays."""

    def read_sheet(name: str) -> DataFrame:
        sheet_df = read_report(sheets, name)
        headings = sheet_df.columns[len(_ROW_KEY_COLUMNS) :]
        return sheet_df.select(
            "club_id",
            lit(name).alias("sheet"),
            "choice",
            col("seq").cast("bigint"),
            lit(headings).alias("headings"),
            array(
                *(
                    col(_quote_identifier(heading)).cast("string")
                    for heading in headings
                )
            ).alias("cells"),
        )

    return union_by_name(map(read_sheet, sheets.datasets))


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
