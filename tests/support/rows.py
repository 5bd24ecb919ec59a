"""Builders for small input tables. All teams, players and API responses are synthetic."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchmart.schemas.feeds import (
    API_RESPONSES,
    FEEDS,
    METRICS,
    STAGED_CSV,
    STAGED_DELIVERIES,
)

INPUT_TABLES = {
    feed.name: feed for feed in (*FEEDS, API_RESPONSES, STAGED_CSV, STAGED_DELIVERIES)
}


def get_fetch_time(run):
    return datetime(2023, 11, 27, 6, tzinfo=timezone.utc) + timedelta(weeks=run)


def make_feed_rows(items, run=1, club=1):
    """Build one run's feed rows by adding ingestion metadata to the items, preserving order."""
    first_ord = run * 10**7 + club % 1000 * 10**4
    return [
        {
            "ord": first_ord + i,
            "run_id": run,
            "club_id": club,
            "fetched_at": get_fetch_time(run),
            **item,
        }
        for i, item in enumerate(items)
    ]


def team(team_id, name=None, **extra_fields):
    return {"id": team_id, "name": name or f"Team {team_id}", **extra_fields}


def profile(team_id=1, name=None, venue=None, **extra_fields):
    return {"team": team(team_id, name, **extra_fields), "venue": venue}


def roster(*players, team_id=1):
    """Build a roster from ``(id, name, position)`` tuples."""
    entries = [dict(zip(("id", "name", "position"), player)) for player in players]
    return {"team": {"id": team_id}, "players": entries}


def fixture(
    match_id,
    home=1,
    away=2,
    goals=(1, 0),
    date="2024-08-18",
    status="FT",
    venue=None,
    **league,
):
    teams = [side if isinstance(side, dict) else team(side) for side in (home, away)]
    kickoff = f"{date}T15:00:00+00:00" if date and len(date) == 10 else date
    return {
        "fixture": {
            "id": match_id,
            "date": kickoff,
            "status": {"short": status},
            "venue": venue,
        },
        "league": {
            "id": 39,
            "name": "League",
            "season": 2024,
            "round": "Week - 1",
            **league,
        },
        "teams": dict(zip(("home", "away"), teams)),
        "goals": dict(zip(("home", "away"), goals)),
    }


def figures(**values):
    metric_groups = {}
    for name, value in values.items():
        group, field, _ = METRICS[name]
        metric_groups.setdefault(group, {})[field] = value
    return metric_groups


def listing(player_id, name=None, **values):
    player = {"id": player_id, "name": name or f"Player {player_id}"}
    return {"player": player, "statistics": [figures(**values)] if values else []}


def block(team_id, *player_stats):
    return {"team": {"id": team_id}, "players": list(player_stats)}


def statistics(match_id, *team_stats):
    return {"fixture_id": match_id, "stats": list(team_stats)}


def make_api_response(
    endpoint, items=(), match_id=None, status=200, errors=(), **extra_fields
):
    body = json.dumps({"errors": errors, "response": items}, ensure_ascii=False)
    metadata = {
        "endpoint": endpoint,
        "fixture_id": match_id,
        "attempt": 1,
        "http_status": status,
    }
    return {**metadata, "body": body, **extra_fields}


def make_staged_csv_lines(**lines_by_table):
    """Build staged CSV rows from lists of lines keyed by table name."""
    return [
        {"file_name": f"{table}.csv", "csv_line": line}
        for table, lines in lines_by_table.items()
        for line in lines
    ]


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark, rows, schema):
    """Create a DataFrame from dictionaries or tuples."""
    column_names = StructType.fromDDL(schema).names
    rows = [
        row if isinstance(row, dict) else dict(zip(column_names, row)) for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(folder, **rows_by_table):
    """Write all input tables, empty where no rows are given, and return the folder."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, feed in INPUT_TABLES.items():
        table = make_arrow_table(rows_by_table.get(name, ()), feed.schema)
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def add_input_file(folder, name, rows):
    """Append a new Parquet part file to an input table."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(rows, INPUT_TABLES[name].schema), part_path)


def read_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()
