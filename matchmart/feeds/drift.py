"""The fields and value types that the API really sends, which declared schemas would hide."""

import json
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline, pandas_udf

from matchmart.feeds.responses import judged
from matchmart.operators.picking import deduplicate_fetches
from matchmart.runtime import configure_worker_pythonpath

# JSON's name for each type that its values are read as.
_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_JSON_TOKEN_PATTERN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|[\[\]{}]|[\w.+-]+')


def infer_response_schema(responses: DataFrame) -> DataFrame:
    """Per endpoint, path and kind of value: how often, in how many bodies and when it was sent.

    A path reads like ``$.response[].team.id``. It is ``mixed`` if it has several kinds but null.
    """
    configure_worker_pythonpath(responses.sparkSession)
    good = judged(deduplicate_fetches(responses.where("http_status = 200"))).where(
        "good"
    )
    found = good.select(
        "endpoint", "fetched_at", inline(_make_path_type_counter()("body"))
    )
    # A path has at most six rows.
    kinds = count_if(col("kind") != "null").over(Window.partitionBy("endpoint", "path"))
    return (
        found.groupBy("endpoint", "path", "kind")
        .agg(
            F.sum("values").alias("occurrences"),
            count("*").alias("bodies"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("mixed", kinds > 1)
    )


def parse_deep_json(document: str) -> object:
    """A valid JSON document's value, with all numbers as floats."""
    try:
        return json.loads(document, parse_int=float)
    except RecursionError:
        unfinished = [[]]
    for token in _JSON_TOKEN_PATTERN.findall(document):
        if token in "[{":
            unfinished.append([])
        elif token in "]}":
            parts = unfinished.pop()
            unfinished[-1].append(
                parts if token == "]" else dict(zip(parts[::2], parts[1::2]))
            )
        else:
            unfinished[-1].append(json.loads(token, parse_int=float))
    return unfinished[0][0]


def _make_path_type_counter():
    """A function that counts a document's values by path and kind. SQL cannot walk to any depth."""

    def walk(body: str) -> Iterator[tuple[str, str]]:
        waiting = [("$", parse_deep_json(body))]
        while waiting:
            path, value = waiting.pop()
            yield path, _JSON_TYPE_NAMES[type(value)]
            if isinstance(value, dict):
                waiting += [(f"{path}.{key}", member) for key, member in value.items()]
            elif isinstance(value, list):
                waiting += [(f"{path}[]", element) for element in value]

    def counted(body: str) -> list[dict]:
        return [
            {
                "path": path.encode(errors="replace").decode(),
                "kind": kind,
                "values": values,
            }
            for (path, kind), values in Counter(walk(body)).items()
        ]

    @pandas_udf("ARRAY<STRUCT<path: STRING, kind: STRING, values: BIGINT>>")
    def census(bodies: pd.Series) -> pd.Series:
        return bodies.map(counted)

    return census
