"""Pure Python reference implementations of the ETL jobs that process runs sequentially."""

import csv
import io
import json
import re
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from matchmart.schemas.star import TABLES


def get_nested_value(value, path):
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    return value


def group_by_run(rows):
    """Group rows by club and run, in run order, deduplicating and sorting each group by ``ord``."""
    runs = defaultdict(dict)
    for row in sorted(rows, key=lambda row: (row["run_id"], row["ord"])):
        runs[row["club_id"], row["run_id"]][row["ord"]] = row
    return {
        run_key: list(rows_by_ord.values()) for run_key, rows_by_ord in runs.items()
    }


def _parse_date(text):
    if not re.fullmatch(r"\d{4}-\d\d-\d\d", text):
        raise ValueError(text)
    return date.fromisoformat(text)


def _cast_field(text, field):
    if text in (None, ""):
        return None
    if field.type == "date":
        return _parse_date(text)
    if field.type == "boolean":
        return bool(["false", "true"].index(text.lower()))
    if field.type == "string":
        value = text
        is_valid = len(text) <= (field.length or len(text))
    elif field.type.startswith("decimal"):
        precision, scale = map(int, re.findall(r"\d+", field.type))
        value = Decimal(text).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
        is_valid = abs(value) < 10 ** (precision - scale)
    else:
        value = int(Decimal(text))
        limit = 2 ** (31 if field.type == "int" else 63)
        is_valid = value == Decimal(text) and -limit <= value < limit
    if not is_valid:
        raise ValueError(text)
    return value


def load_run(warehouse, files):
    """Validate one run's raw records and upsert them into a club's tables.

    Return the outcome and the numbers of rows inserted and updated.
    """
    batch = {}
    try:
        for table in TABLES:
            batch[table] = [
                {
                    f.name: _cast_field(text, f)
                    for f, text in zip(table.fields, record, strict=True)
                }
                for record in files.get(table.name, [])
            ]
    except (ValueError, ArithmeticError):
        return "type", 0, 0

    rows_by_key = {
        t.name: {tuple(row[k] for k in t.key): row for row in batch[t]} for t in TABLES
    }
    field_values = [
        (t, f, row[f.name]) for t in TABLES for row in batch[t] for f in t.fields
    ]
    if any(len(rows_by_key[table.name]) < len(batch[table]) for table in TABLES):
        return "key", 0, 0
    if any(
        value is None and table.requires(field) for table, field, value in field_values
    ):
        return "key", 0, 0
    for _, field, value in field_values:
        if field.parent and value is not None:
            if (value,) not in rows_by_key[field.parent] and (value,) not in warehouse[
                field.parent
            ]:
                return "reference", 0, 0

    inserted = updated = 0
    for table in TABLES:
        for key, row in rows_by_key[table.name].items():
            exists = key in warehouse[table.name]
            if not (exists and table.insert_only):
                warehouse[table.name][key] = row
                inserted = inserted + (not exists)
                updated = updated + exists
    return "loaded", inserted, updated


def load_staged_csv(staged_csv):
    """Load staged CSV rows and return each logged run's outcome and each club's final tables."""
    warehouses = defaultdict(lambda: defaultdict(dict))
    outcomes = []
    table_by_file = {table.file_name: table.name for table in TABLES}
    for (club, run), rows in group_by_run(
        r for r in staged_csv if r["file_name"] in table_by_file
    ).items():
        files = defaultdict(list)
        for row in rows:
            record = next(csv.reader(io.StringIO(row["csv_line"], newline="")), [])
            files[table_by_file[row["file_name"]]].append(record)
        outcome, inserted, updated = load_run(warehouses[club], files)
        outcomes.append((club, run, outcome, len(rows), inserted, updated))
    return outcomes, warehouses


def _align_to_header(table, header, line):
    """Return a CSV line's values in schema order, or [] if the header is invalid or mismatched."""
    names = header.split(",")
    record = next(csv.reader(io.StringIO(line, newline="")), [""])
    is_valid = len(set(names) & set(table.field_names)) == len(names) == len(record)
    if not is_valid or (table.name == "fact_match" and "full_date" not in names):
        return []
    defaults = {
        f.name: "" if f.default is None else str(f.default) for f in table.fields
    }
    return list((defaults | dict(zip(names, record))).values())


def load_deliveries(rows):
    """Load deliveries in arrival order and return all stored rows with stringified values."""
    tables = {t.file_name: t for t in TABLES}
    deliveries = defaultdict(lambda: defaultdict(list))
    for row in rows:
        if table := tables.get(row["file_name"]):
            files = deliveries[row["delivery_id"], row["run_id"], row["club_id"]]
            files[table.name].append(
                _align_to_header(table, row["header"], row["csv_line"])
            )

    def stringify(value):
        return str(value).lower() if isinstance(value, (int, Decimal, date)) else value

    warehouses = defaultdict(lambda: defaultdict(dict))
    stored_rows = {}
    for (delivery, run, club), files in sorted(deliveries.items()):
        if load_run(warehouses[club], files)[0] != "loaded":
            continue
        for table, record in (
            (table, record) for table in TABLES for record in files[table.name]
        ):
            row = {
                field.name: _cast_field(text, field)
                for field, text in zip(table.fields, record)
            }
            key = club, table.name, "/".join(str(row.pop(name)) for name in table.key)
            row.pop("status", None)
            if (
                "full_date" in row
                and (row["full_date"],) not in warehouses[club]["dim_date"]
            ):
                row["full_date"] = None
            _, stored_run, _, first_delivery = stored_rows.get(
                key, (None, run, None, delivery)
            )
            if stored_run <= run and not (table.insert_only and key in stored_rows):
                stored_rows[key] = (
                    tuple(map(stringify, row.values())),
                    run,
                    delivery,
                    first_delivery,
                )
    return [(*key, *values) for key, values in stored_rows.items()]


def _extract_run(responses):
    latest_responses = {
        (
            row["endpoint"],
            row["fixture_id"] if row["endpoint"] == "fixtures/players" else None,
        ): row
        for row in responses
    }

    def parse_items(endpoint, match_id=None):
        row = latest_responses.get((endpoint, match_id))
        payload = (
            json.loads(row["body"] or "") if row and row["http_status"] == 200 else None
        )
        if not isinstance(payload, dict):
            raise ValueError(endpoint)
        return payload["response"] if isinstance(payload.get("response"), list) else []

    fixtures = parse_items("fixtures")
    finished = [
        f for f in fixtures if get_nested_value(f, "fixture.status.short") == "FT"
    ]
    finished = [f["fixture"] for f in finished if f["fixture"].get("id") is not None]
    finished.sort(
        key=lambda f: (f.get("date") is not None, f.get("date") or ""), reverse=True
    )
    statistics = [
        (f["id"], parse_items("fixtures/players", f["id"])) for f in finished[:10]
    ]
    return parse_items("teams"), parse_items("players/squads"), fixtures, statistics


def _transform_run(club, profiles, rosters, fixtures, statistics):
    files, seen_keys = defaultdict(list), set()

    def get_required(value, path):
        if get_nested_value(value, path) is None:
            raise ValueError(path)
        return get_nested_value(value, path)

    def add_row(table, *values):
        if table.startswith("fact") or (table, values[0]) not in seen_keys:
            seen_keys.add((table, values[0]))
            files[table].append(
                [None if value is None else str(value) for value in values]
            )

    def add_team(team):
        add_row(
            "dim_team", get_required(team, "id"), team.get("name"), None, None, None
        )

    def add_venue(venue):
        if get_nested_value(venue, "id"):
            add_row(
                "dim_venue", venue["id"], venue.get("name"), venue.get("city"), None
            )

    for profile in profiles[:1]:
        add_team(get_nested_value(profile, "team"))
        add_venue(get_nested_value(profile, "venue"))
    for item in fixtures:
        match_date = _parse_date(get_required(item, "fixture.date")[:10])
        home = get_nested_value(item, "teams.home")
        away = get_nested_value(item, "teams.away")
        add_team(home)
        add_team(away)
        add_venue(get_nested_value(item, "fixture.venue"))
        add_row("dim_date", match_date, *[None] * 5)
        goals = [
            get_nested_value(item, "goals.home"),
            get_nested_value(item, "goals.away"),
        ]
        result = None
        if None not in goals:
            goal_diff = (goals[0] - goals[1]) * (1 if home["id"] == club else -1)
            result = "DWL"[(goal_diff > 0) - (goal_diff < 0)]
        keys = (
            get_required(item, "fixture.id"),
            match_date,
            get_nested_value(item, "fixture.venue.id"),
            home["id"],
            away["id"],
        )
        add_row(
            "fact_match",
            *keys,
            get_nested_value(item, "league.name"),
            *goals,
            result,
            None,
            None,
        )
    for item in rosters:
        team_id = get_required(item, "team.id")
        for entry in item.get("players") or []:
            attributes = get_nested_value(entry, "name"), get_nested_value(
                entry, "position"
            )
            add_row(
                "dim_player",
                get_required(entry, "id"),
                team_id,
                *attributes,
                *[None] * 4,
            )
    for match_id, team_stats in [
        (m, team_stats) for m, match_stats in statistics for team_stats in match_stats
    ]:
        is_own_team = get_required(team_stats, "team.id") == club
        for player_stats in team_stats.get("players") or []:
            player_id, entries = get_required(
                player_stats, "player.id"
            ), player_stats.get("statistics")
            position = (
                get_nested_value(entries[0], "games.position") if entries else None
            )
            if is_own_team:
                name = get_nested_value(player_stats, "player.name")
                add_row("dim_player", player_id, club, name, position, *[None] * 4)
            if is_own_team and position in ("G", "g"):
                add_row("fact_gk_stat", match_id, player_id, *[None] * 4)
            elif is_own_team and entries:
                accuracy, rating = (
                    get_nested_value(entries[0], p)
                    for p in ("passes.accuracy", "games.rating")
                )
                metrics = *[0] * 6, accuracy, *[0] * 3, rating
                add_row("fact_player_stat", match_id, player_id, club, *metrics)
    return files


def refresh(api_responses):
    """Return the matches stored by a refresh, each with its outfield and goalkeeper row counts."""
    warehouses = defaultdict(lambda: defaultdict(dict))
    for (club, _), responses in group_by_run(api_responses).items():
        try:
            files = _transform_run(club, *_extract_run(responses))
        except ValueError:
            continue
        load_run(warehouses[club], files)
    output_columns = "match_id full_date competition home_team_id away_team_id home_goals away_goals result"
    fact_tables = ("fact_player_stat", "fact_gk_stat")
    return [
        (
            club,
            *(match[name] for name in output_columns.split()),
            *(
                sum(key[0] == match["match_id"] for key in tables[fact_table])
                for fact_table in fact_tables
            ),
        )
        for club, tables in warehouses.items()
        for match in tables["fact_match"].values()
    ]
