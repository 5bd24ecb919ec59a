"""Main text extraction from web pages, using a wrapper inferred per host from all its pages.

Only page structure is shuffled, not page text. Pages are merged by tree aggregation, a few hundred
at a time, so even a heavily skewed host is spread over all tasks. Row hashes determine the merge
groups (lanes) and merge order, so a wrapper does not depend on partitioning. Because wrapper size
is bounded, the same pass also counts every text block by path, whatever the site's size. It uses
the same rule as the wrapper: a path is static if its text never varies, and a slot otherwise.
"""

import json
from collections.abc import Iterator
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    lower,
    regexp_extract,
    sort_array,
    to_json,
)

from matchmart.llm import wrappers
from matchmart.llm.articles import (
    MIN_TEMPLATE_PAGES,
    iter_blocks_with_path_hash,
    extract_article,
)
from matchmart.llm.markup import parse
from matchmart.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    map_rows,
    store,
    values,
)
from matchmart.operators.joining import skew_join
from matchmart.operators.picking import union_by_name

_HOST_PATTERN = r"^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)"
_WRAPPER_SCHEMA = "host STRING, salt BIGINT, wrapper BINARY"
_PATH_STATS_TYPE = "ARRAY<STRUCT<path: BIGINT, n: BIGINT, digest: BIGINT>>"
_MERGED_WRAPPER_SCHEMA = (
    f"{_WRAPPER_SCHEMA}, n_pages BIGINT, lanes BIGINT, paths {_PATH_STATS_TYPE}"
)
_MERGED_AT_ONCE = 256
_VARIABLE_TEXT_DIGEST = -1


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return each ``host`` with its ``wrapper`` and its static text counts (``fixed``).

    Pages without a URL are grouped under an empty host name.
    """

    def serialize_structure(host: str, salt: int, html: str) -> Iterator[tuple]:
        yield host, salt, wrappers.to_bytes(parse(html))

    pages = _with_host(pages).selectExpr(
        "host", "xxhash64(page_id, url) AS salt", "html"
    )
    page_counts = pages.groupBy("host").agg(F.count("*").alias("lanes"))
    partials = skew_join(
        map_rows(pages, serialize_structure, _WRAPPER_SCHEMA), page_counts, ["host"]
    )
    levels = []
    while not levels or not partials.isEmpty():
        next_level = partials.withColumn("lanes", ceil(col("lanes") / _MERGED_AT_ONCE))
        salted = next_level.selectExpr(
            "*", "host || '/' || pmod(xxhash64(salt, wrapper), lanes) AS lane"
        )
        merge = partial(_merge_wrappers, count_paths=not levels)
        levels.append(
            store(
                map_groups(salted, "lane", ["wrapper"], merge, _MERGED_WRAPPER_SCHEMA)
            )
        )
        partials = levels[-1].filter("lanes > 1").drop("paths")
    hosts = union_by_name(levels).filter("lanes = 1")
    static_paths = _find_static_paths(
        levels[0].selectExpr("host", "inline(paths)"), hosts
    )
    return store(hosts.select("host", "wrapper").join(static_paths, "host", "left"))


def extract_main_text(
    pages: DataFrame,
    host_wrappers: DataFrame,
    min_template_pages: int = MIN_TEMPLATE_PAGES,
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its length ``n_chars`` for each row.

    A minor static block is excluded from articles once it appears on ``min_template_pages`` pages.
    A lower threshold detects the templates of smaller sites but risks false positives.

    The text is empty if the HTML is null, empty or all boilerplate. If a host has no wrapper, each
    page serves as its own. Duplicate rows and rows with a null id or URL each get a result. Pages
    are never truncated by length or nesting depth. Ties between candidate articles go to the first.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        load_wrapper = cache(wrappers.from_bytes)
        texts = []
        load_counts = cache(lambda counts_json: dict(json.loads(counts_json or "[]")))
        for html, wrapper_bytes, counts_json in values(
            batch.select(["html", "wrapper", "fixed"])
        ):
            page = parse(html)
            wrapper = load_wrapper(wrapper_bytes) if wrapper_bytes else page
            texts.append(
                extract_article(
                    wrapper, page, load_counts(counts_json), min_template_pages
                )
            )
        return batch["page_id"], batch["url"], texts, [len(text) for text in texts]

    joined = skew_join(_with_host(pages), host_wrappers, ["host"], "left").drop("host")
    return map_batches(
        joined, extract_batch, "page_id BIGINT, url STRING, text STRING, n_chars BIGINT"
    )


def _merge_wrappers(
    lane: str, batches: Iterator[pa.RecordBatch], count_paths: bool
) -> Iterator[Columns]:
    """Merge a lane's wrappers, collecting text counts and digests by path if ``count_paths``."""
    merged, path_stats = wrappers.empty_wrapper(), {}
    for batch in batches:
        for sample in map(wrappers.from_bytes, batch["wrapper"].to_pylist()):
            for node, path in iter_blocks_with_path_hash(sample) if count_paths else ():
                _, count, digest = path_stats.get(path, (path, 0, node.digest))
                path_stats[path] = (
                    path,
                    count + 1,
                    digest if digest == node.digest else _VARIABLE_TEXT_DIGEST,
                )
            wrappers.merge_sample(merged, sample)
    n_lanes = batch["lanes"][0].as_py()
    if n_lanes == 1:
        wrappers.prune(merged)
    host, _, lane_index = lane.rpartition("/")
    row = (
        host,
        int(lane_index),
        wrappers.to_bytes(merged),
        merged.seen,
        n_lanes,
        list(path_stats.values()),
    )
    yield [[value] for value in row]


def _find_static_paths(path_stats: DataFrame, hosts: DataFrame) -> DataFrame:
    """Return the frequent paths whose text never varies, with their counts, as JSON per ``host``.

    A path is frequent if it averages at least one text per four pages. This caps a host's list at
    four times its average number of blocks per page, regardless of page count.
    """
    is_static = expr(
        f"min(digest) = max(digest) AND min(digest) != {_VARIABLE_TEXT_DIGEST} AS unchanging"
    )
    counts = path_stats.groupBy("host", "path").agg(F.sum("n").alias("n"), is_static)
    counts = counts.filter("unchanging AND n > 1")
    counts = skew_join(counts, hosts.select("host", "n_pages"), ["host"])
    sorted_counts = sort_array(collect_list(array("path", "n")))
    return (
        counts.filter("4 * n >= n_pages")
        .groupBy("host")
        .agg(to_json(sorted_counts).alias("fixed"))
    )


def _with_host(pages: DataFrame) -> DataFrame:
    url, html = (
        coalesce(col(name).cast("string"), lit("")) for name in ("url", "html")
    )
    host = lower(regexp_extract(url, _HOST_PATTERN, 1)).alias("host")
    id_columns = col("page_id").cast("long"), col("url").cast("string")
    return pages.select(*id_columns, html.alias("html"), host)
