"""The seven tables of a club's star schema and the constraints on their staged records.

CSV readers and writers, validation and merges are all derived from these definitions.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column of a staged table.

    ``length`` is the maximum string length in code points. ``parent`` is the table that a foreign
    key references. ``default`` is used on both insert and update when the file lacks the column.
    """

    name: str
    type: str
    length: int | None = None
    required: bool = False
    parent: str | None = None
    default: int | bool | None = None
    stored: bool = True


@dataclass(frozen=True)
class Table:
    """A star schema table. Its key is unique per club; ``insert_only`` rows are never updated."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    insert_only: bool = False

    @property
    def file_name(self) -> str:
        """The name of the table's staged CSV file."""
        return f"{self.name}.csv"

    @property
    def field_names(self) -> list[str]:
        """The staged field names, in column order."""
        return [field.name for field in self.fields]

    @property
    def lasting_fields(self) -> list[Field]:
        """The fields that can be read back from the warehouse. Match dates are stored as date IDs."""
        return [
            field for field in self.fields if field.stored or field.name == "full_date"
        ]

    def requires(self, field: Field) -> bool:
        """Return whether the field must have a value, because it is required or part of the key."""
        return field.required or field.name in self.key


RATING_TYPE = "decimal(3,1)"
PERCENTAGE_TYPE = "decimal(5,2)"

DIM_TEAM = Table(
    "dim_team",
    key=("team_id",),
    fields=(
        Field("team_id", "bigint"),
        Field("team_name", "string", length=100, required=True),
        Field("league", "string", length=100),
        Field("founded_year", "int"),
        Field("logo_url", "string"),
    ),
)
DIM_VENUE = Table(
    "dim_venue",
    key=("venue_id",),
    fields=(
        Field("venue_id", "bigint"),
        Field("venue_name", "string", length=150),
        Field("city", "string", length=100),
        Field("capacity", "int"),
    ),
)
DIM_DATE = Table(
    "dim_date",
    key=("full_date",),
    fields=(
        Field("full_date", "date"),
        Field("season", "string", length=20),
        Field("matchweek", "int"),
        Field("day_of_week", "string", length=15),
        Field("month", "int"),
        Field("year", "int"),
    ),
    insert_only=True,
)
DIM_PLAYER = Table(
    "dim_player",
    key=("player_id",),
    fields=(
        Field("player_id", "bigint"),
        Field("team_id", "bigint", parent="dim_team"),
        Field("full_name", "string", length=150, required=True),
        Field("position", "string", length=50),
        Field("nationality", "string", length=100),
        Field("birth_date", "date"),
        Field("height_cm", "int"),
        Field("weight_kg", "int"),
    ),
)
FACT_MATCH = Table(
    "fact_match",
    key=("match_id",),
    fields=(
        Field("match_id", "bigint"),
        Field("full_date", "date", stored=False),
        Field("venue_id", "bigint", parent="dim_venue"),
        Field("home_team_id", "bigint", parent="dim_team"),
        Field("away_team_id", "bigint", parent="dim_team"),
        Field("competition", "string", length=100),
        Field("home_goals", "int"),
        Field("away_goals", "int"),
        Field("result", "string", length=1),
        Field("possession_pct", PERCENTAGE_TYPE),
        Field("status", "string", stored=False),
    ),
)
FACT_PLAYER_STAT = Table(
    "fact_player_stat",
    key=("match_id", "player_id"),
    fields=(
        Field("match_id", "bigint", parent="fact_match"),
        Field("player_id", "bigint", parent="dim_player"),
        Field("team_id", "bigint", parent="dim_team"),
        Field("minutes_played", "int"),
        Field("goals", "int", default=0),
        Field("assists", "int", default=0),
        Field("shots_total", "int", default=0),
        Field("shots_on_target", "int", default=0),
        Field("passes_total", "int", default=0),
        Field("passes_accuracy", PERCENTAGE_TYPE),
        Field("tackles", "int", default=0),
        Field("yellow_cards", "int", default=0),
        Field("red_cards", "int", default=0),
        Field("rating", RATING_TYPE),
    ),
)
FACT_GK_STAT = Table(
    "fact_gk_stat",
    key=("match_id", "player_id"),
    fields=(
        Field("match_id", "bigint", parent="fact_match"),
        Field("player_id", "bigint", parent="dim_player"),
        Field("minutes_played", "int"),
        Field("saves", "int", default=0),
        Field("goals_conceded", "int", default=0),
        Field("clean_sheet", "boolean", default=False),
    ),
)

# In dependency order: parent tables come before the tables that reference them.
TABLES = (
    DIM_TEAM,
    DIM_VENUE,
    DIM_DATE,
    DIM_PLAYER,
    FACT_MATCH,
    FACT_PLAYER_STAT,
    FACT_GK_STAT,
)
PARENT_TABLES = (DIM_TEAM, DIM_VENUE, DIM_PLAYER, FACT_MATCH)
