"""Read and write nested feeds as UTF-8 JSON, preserving nulls and leaving non-ASCII text unescaped.

Jobs exchange data as JSON Lines, uncompressed or as multiple gzip files, which can be read in
parallel. Pretty-printed arrays are for tools that expect one JSON document per file.
"""

from collections.abc import Sequence

from pyspark.errors import PySparkValueError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    posexplode,
    raise_error,
    replace,
    sort_array,
    struct,
    to_json,
    when,
)

from matchmart.functions.bodies import STRICT_JSON, parse_whole
from matchmart.functions.nesting import folded, let
from matchmart.operators.picking import SortOrder
from matchmart.operators.sequences import POSITION, slice_by_range
from matchmart.sources import files, splitting

# Spark's default timestamp format for text files drops microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Gzip files are not splittable, so cap the number of records per file.
GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    "maxRecordsPerFile": "100000",
}

_LOSSLESS_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": TIMESTAMP_FORMAT}
_MALFORMED_ERROR_PREFIX = "Malformed JSON array file: "


def write_lines(df: DataFrame, output_dir: str, compressed: bool = False) -> None:
    """Write JSON Lines to a new directory, as gzip files if ``compressed``."""
    df.write.options(**_LOSSLESS_OPTIONS, **(GZIP_OPTIONS if compressed else {})).json(
        output_dir
    )


def read_lines(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read JSON Lines, failing on any line that does not match the schema."""
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", **STRICT_JSON)
        .json(list(paths))
    )


def write_arrays(
    df: DataFrame, output_dir: str, order: SortOrder, rows_per_file: int = 2000
) -> None:
    """Write rows, sorted by ``order``, to files that each contain one pretty-printed JSON array.

    Each file is written as a single value, so its size is capped at ``rows_per_file`` rows.
    """
    row_json = to_json(struct(*df.columns), {**_LOSSLESS_OPTIONS, "pretty": "true"})
    indented_json = concat(lit("  "), replace(row_json, lit("\n"), lit("\n  ")))
    elements = sort_array(collect_list(struct(POSITION, indented_json.alias("text"))))[
        "text"
    ]
    array_json = concat(lit("[\n"), array_join(elements, ",\n"), lit("\n]"))
    arrays_df = (
        slice_by_range(df, order)
        .groupBy(expr(f"{POSITION} div {rows_per_file:d}"))
        .agg(array_json.alias("value"))
    )
    arrays_df.select("value").write.option("maxRecordsPerFile", 1).text(output_dir)


def read_arrays(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read files, or directories of files, that each contain one JSON array.

    ``source_file`` and ``element_index`` record the element order. Missing paths and empty arrays
    yield no rows; a malformed file fails the read. Large files are split across tasks.
    """
    existing_paths = [path for path in paths if files.exists(spark, path)]
    small_files_df = spark.read.text(existing_paths, wholetext=True).filter(
        ~splitting.is_large(spark)
    )
    arrays_df = small_files_df.selectExpr(
        "_metadata.file_path source_file", "0L first", "0 at_least", "value"
    )
    if splitting.any_large(spark, existing_paths):
        arrays_df = arrays_df.unionByName(_split_large_arrays(spark, existing_paths))

    def parse_array(text: Column) -> Column:
        return parse_whole(text, f"ARRAY<STRUCT<{schema}>>")

    def validate_elements(elements: Column) -> Column:
        malformed_error = raise_error(
            concat(lit(_MALFORMED_ERROR_PREFIX), col("source_file"))
        )
        return when(array_size(elements) >= col("at_least"), elements).otherwise(
            malformed_error
        )

    parsed = coalesce(parse_array(col("value")), let(folded(col("value")), parse_array))
    elements = posexplode(let(parsed, validate_elements)).alias("place", "element")
    return arrays_df.select("source_file", "first", elements).selectExpr(
        "source_file", "first + place AS element_index", "element.*"
    )


def _split_large_arrays(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Split large files into single-element arrays. A file is valid if all of its arrays are."""
    try:
        records_df = splitting.records_of_large_files(
            spark, paths, splitting.JSON_ARRAY
        )
    except splitting.IrregularFile as exc:
        raise PySparkValueError(f"{_MALFORMED_ERROR_PREFIX}{exc}") from exc
    return records_df.selectExpr(
        "source_file",
        "record_index AS first",
        "int(record_index > 0 OR NOT is_last) AS at_least",
        "IF(record_index = 0, '', '[') || text || IF(is_last, '', ']') AS value",
    )
