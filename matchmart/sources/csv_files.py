"""Write star schema tables to staged CSV files and read their records back as strings.

Records from files and from the log of staged lines share one schema: the four fetch columns,
``file_name`` and ``fields``. ``fields`` holds the raw string values in declared order, or is null
if the field count is wrong. This allows all seven files to be validated in a single pass, and a
value that fails to cast to be reported in its original form.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_csv,
    get,
    lit,
    repeat,
    size,
    split,
    transform,
    when,
)

from matchmart.functions.text import to_type
from matchmart.runtime import spool
from matchmart.schemas.feeds import FETCH_COLUMNS, FETCH_SCHEMA
from matchmart.schemas.star import FACT_MATCH, TABLES, Table
from matchmart.sources import files, splitting
from matchmart.sources.json_files import GZIP_OPTIONS, TIMESTAMP_FORMAT

log = logging.getLogger(__name__)

# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_DIALECT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}
_CORRUPT_RECORD_COLUMN = "_malformed"
_READ_OPTIONS = {
    **_DIALECT_OPTIONS,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Multiline fields make a file expensive to split across tasks, so keep files small.
_RECORDS_PER_FILE = 1_000_000


def _text_schema(column_names: Sequence[str]) -> str:
    return ", ".join(
        f"`{name}` STRING" for name in [*column_names, _CORRUPT_RECORD_COLUMN]
    )


def _file_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(header=True, multiLine=True, **_READ_OPTIONS)


def _read_files(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read CSV files and add a ``source_file`` column. Large files are split across tasks.

    Splitting relies on counting quotes. If any large file has irregular quoting, fall back to
    reading each file in a single task.
    """
    raw_df = _file_reader(spark).schema(schema).csv(list(paths))
    unsplit_df = raw_df.withColumn("source_file", col("_metadata.file_path"))
    if not splitting.any_large(spark, paths):
        return unsplit_df
    try:
        records_df = splitting.records_of_large_files(spark, paths, splitting.CSV)
    except splitting.IrregularFile as exc:
        log.warning("Reading files whole, as the quoting of %s is irregular", exc)
        return unsplit_df
    return unsplit_df.filter(~splitting.is_large(spark)).union(
        _parse_records(records_df, schema)
    )


def _parse_records(records_df: DataFrame, schema: str) -> DataFrame:
    """Parse raw records like the file reader does: skip headers and empty lines, normalize CRLF."""
    normalized_text_sql = r"IF(endswith(text, '\r'), replace(left(text, length(text) - 1), '\r\n', '\n'), text)"
    non_empty_df = records_df.withColumn("text", expr(normalized_text_sql)).filter(
        "text != ''"
    )
    headers_df = non_empty_df.groupBy("source_file").agg(
        F.min("record_index").alias("record_index")
    )
    lines_df = non_empty_df.join(spool(headers_df), headers_df.columns, "left_anti")
    # Spark parses a whitespace-only line as an all-null record, even though it has only one field.
    line = expr("""IF(text RLIKE r'[^\x00-\x20]', text, '"' || text || '"')""")
    parsed_once = explode(array(from_csv(line, schema, _READ_OPTIONS))).alias("row")
    return lines_df.select("source_file", parsed_once).select("row.*", "source_file")


def write_table(
    df: DataFrame, table: Table, output_dir: str, compressed: bool = False
) -> None:
    """Write the fetch columns and staged fields as CSV with headers. Empty strings become null."""
    file_options = (
        GZIP_OPTIONS if compressed else {"maxRecordsPerFile": _RECORDS_PER_FILE}
    )
    df.select(*FETCH_COLUMNS, *table.field_names).write.options(
        header=True, emptyValue="", **file_options, **_DIALECT_OPTIONS
    ).csv(output_dir)


def read_table(spark: SparkSession, table: Table, paths: Sequence[str]) -> DataFrame:
    """Read a table's files with its staged fields as strings. Empty ``paths`` yields no rows."""
    schema = f"{FETCH_SCHEMA}, {_text_schema(table.field_names)}"
    return _read_files(spark, paths, schema)


def read_by_header(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read a table's fields as strings, taking the column order from the file's header.

    Missing columns are filled with their defaults. A missing file yields no rows.
    """
    paths = [path] if files.exists(spark, path) else []
    header = _file_reader(spark).csv(paths).columns if paths else []
    df = _read_files(spark, paths, _text_schema(header or table.field_names))
    missing_fields = [field for field in table.fields if field.name not in df.columns]
    return df.withColumns(
        {field.name: lit(field.default).cast("string") for field in missing_fields}
    )


def to_records(df: DataFrame, table: Table) -> DataFrame:
    """Convert a DataFrame with one column per table field to the common record schema."""
    fields_sql = f"array({', '.join(f'string({name})' for name in table.field_names)})"
    if _CORRUPT_RECORD_COLUMN in df.columns:
        fields_sql = f"IF({_CORRUPT_RECORD_COLUMN} IS NULL, {fields_sql}, NULL)"
    return df.selectExpr(
        *FETCH_COLUMNS, f"'{table.file_name}' AS file_name", f"{fields_sql} AS fields"
    )


def parse_lines(
    staged_csv_df: DataFrame, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Parse the logged CSV lines of the given tables into records."""

    def parse_fields(table: Table) -> Column:
        def to_field_array(row: Column) -> Column:
            return when(
                row[_CORRUPT_RECORD_COLUMN].isNull(),
                array(*(row[n] for n in table.field_names)),
            )

        parsed_once = array(
            from_csv("csv_line", _text_schema(table.field_names), _READ_OPTIONS)
        )
        return when(
            col("file_name") == table.file_name,
            transform(parsed_once, to_field_array)[0],
        )

    lines_df = staged_csv_df.filter(
        col("file_name").isin([table.file_name for table in tables])
    )
    # Spark parses a blank line as an all-null record, even though it has only one field.
    fields = when(col("csv_line").contains(","), coalesce(*map(parse_fields, tables)))
    return lines_df.select(*FETCH_COLUMNS, "file_name", fields.alias("fields"))


def parse_lines_with_headers(deliveries_df: DataFrame) -> DataFrame:
    """Parse logged CSV lines into records using each line's ``header``, defaulting missing fields.

    ``fields`` is also null if the header has a duplicate or unknown column, or omits the match
    date from a ``fact_match`` file.
    """
    padded_width = max(len(table.fields) for table in TABLES) + 1
    positional_cols = [f"slot{n}" for n in range(padded_width)]
    header_names, row = col("names"), col("row")

    def parse_fields(table: Table) -> Column:
        def get_value_or_default(name: str, default: object) -> Column:
            position = array_position(header_names, name).cast("int")
            raw_value = get(col("values"), position - 1)
            return when(position > 0, raw_value).otherwise(lit(default).cast("string"))

        is_valid_header = size(
            array_intersect(header_names, lit(table.field_names))
        ) == size(header_names)
        if table is FACT_MATCH:
            is_valid_header &= array_contains(header_names, "full_date")
        fields = array(
            *(get_value_or_default(field.name, field.default) for field in table.fields)
        )
        return when((col("file_name") == table.file_name) & is_valid_header, fields)

    # Pad based on the header size, so a line fits the schema only if its field count matches.
    padded_line = concat(
        "csv_line", repeat(lit(","), padded_width - size(header_names))
    )
    parsed_once = explode(
        array(from_csv(padded_line, _text_schema(positional_cols), _READ_OPTIONS))
    )
    fields = when(
        row[_CORRUPT_RECORD_COLUMN].isNull(), coalesce(*map(parse_fields, TABLES))
    )
    return (
        deliveries_df.filter(
            col("file_name").isin([table.file_name for table in TABLES])
        )
        .withColumn("names", split("header", ","))
        .withColumn("row", parsed_once)
        .withColumn("values", array(*(row[column] for column in positional_cols)))
        .select(*FETCH_COLUMNS, "delivery_id", "file_name", fields.alias("fields"))
    )


def cast_records(records_df: DataFrame, table: Table) -> DataFrame:
    """Return the table's records with one typed column per field. Failed casts become null."""
    return records_df.filter(col("file_name") == table.file_name).select(
        *FETCH_COLUMNS,
        "delivery_id",
        *(
            to_type(expr(f"fields[{index}]"), field.type).alias(field.name)
            for index, field in enumerate(table.fields)
        ),
    )
