"""Helpers for building small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections import Counter

import duckdb
from pyspark.sql.functions import lit

from tests.support.rows import make_arrow_table, make_df, read_rows

COLUMNS = ("doc_id", "text", "lang", "source")
SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row digest count spans node label group term verdict kept start _place".split()
)


def make_random_text(seed, num_words, alphabet="aeioubcdfghklmnprst"):
    """Generate random words, with a line break about every twelve words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )
    return "".join(word + rng.choice(" " * 11 + "\n") for word in words).strip()


def make_edge_case_rows(first_id=9000, long_words=30_000):
    """Build rows with nulls in every column, empty, blank and long texts, and duplicate rows/ids."""
    texts = [
        None,
        "",
        " \n\t",
        "\U0001f600 naïve \x00 İstanbul",
        make_random_text("long", long_words),
    ]
    rows = [(first_id + n, text, "en", "web") for n, text in enumerate(texts)]
    duplicate_row = (first_id + 10, make_random_text("repeated", 70), None, None)
    null_id_rows = [
        (None, make_random_text("nameless", 70), "en", None),
        (None, None, None, None),
    ]
    duplicate_id_row = (first_id + 10, make_random_text("same id", 70), "en", "web")
    return [*rows, duplicate_row, duplicate_row, duplicate_id_row, *null_id_rows]


def numbered(texts):
    return [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]


def documents(spark, rows):
    """Create a multi-partition DataFrame with extra columns that collide with internal names."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return make_df(spark, rows, SCHEMA).repartition(3).withColumns(extra_columns)


def read_sample_rows(sample_dir):
    return [
        tuple(row[name] for name in COLUMNS)
        for row in read_rows(sample_dir, "documents")
    ]


def assert_matches_sql(result_df, rows, sql):
    """Assert that the result matches the DuckDB query on the query's columns, in any row order."""
    with duckdb.connect() as conn:
        records = [dict(zip(COLUMNS, row)) for row in rows]
        conn.register("documents", make_arrow_table(records, SCHEMA))
        expected = conn.sql(sql)
        actual = result_df.select(*expected.columns).collect()
        assert Counter(map(tuple, actual)) == Counter(expected.fetchall())
