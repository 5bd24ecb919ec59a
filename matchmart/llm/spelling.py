"""Group spelling variants under their most frequent form using a permuterm index.

Each word is given a terminator and rotated. Words matching ``ho?se`` then have a rotation made of
the prefix ``se$ho`` plus one character, and ``hose`` has the rotation ``se$ho`` itself. After
sorting, each such prefix range is a contiguous run of rows whose words are at edit distance 1. A
range holds at most one word per character of the alphabet, regardless of corpus size.
"""

from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nth_value,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

from matchmart.llm.corpus import document_id, document_text
from matchmart.llm.tasks import Columns, map_batches, store, values
from matchmart.operators.joining import skew_join

LATIN_WORD_PATTERN = "[A-Za-zÀ-ÿ]+"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Neither byte occurs in valid UTF-8, so they cannot collide with a word's content.
_TERMINATOR, _DIGEST_MARK = b"\xff", b"\xfe"
# Longer prefixes and suffixes are hashed, otherwise long words would take quadratic space.
_MAX_UNHASHED_LENGTH = 32
_MAX_BATCH_BYTES = 2**17


def explode_words(docs: DataFrame, pattern: str = LATIN_WORD_PATTERN) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match of ``pattern``, lowercasing only A-Z.

    Null and empty texts produce no rows. Duplicate input rows are not deduplicated.
    """
    word_col = explode(regexp_extract_all(document_text(), lit(pattern), 0)).alias(
        "word"
    )
    is_ascii = length("word") == octet_length("word")
    translated = translate("word", _UPPER_CASE, _UPPER_CASE.lower())
    lowercased = when(is_ascii, lower("word")).otherwise(translated)
    return docs.select(document_id(), word_col).withColumn("word", lowercased)


def group_variants(
    words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2
) -> DataFrame:
    """Map each word to its preferred spelling.

    Returns one row per ``word`` with at least ``min_length`` code points and ``min_count``
    occurrences. ``n`` is its count and ``n_near`` is the number of such words at edit distance 1
    (one code point inserted, deleted or substituted). The most frequent neighbour, with ties broken
    by code point order, is its ``form`` if that neighbour's count ``form_n`` is at least ``ratio``
    times ``n``; otherwise both are null. ``root`` is found by following ``form`` transitively.

    Null words are ignored and empty input returns no rows. Very long words are handled like any
    other, in space linear in their length.
    """
    if ratio <= 1:
        raise ValueError(
            "The ratio must exceed 1, or two words could be each other's form."
        )
    eligible_words = words.select("word").filter(length("word") >= min_length)
    word_counts = eligible_words.groupBy("word").agg(count("*").alias("n"))
    # Ranks follow preference order, so a word's best neighbour is the one with the lowest rank.
    ranked = store(word_counts.filter(col("n") >= min_count)).orderBy(desc("n"), "word")
    vocabulary = store(ranked.withColumn("rank", monotonically_increasing_id()))

    neighbours = vocabulary.join(
        _find_neighbours(_build_rotations(vocabulary)), "rank", "left"
    )
    forms = vocabulary.selectExpr("rank AS form_rank", "word AS form", "n AS form_n")
    meets_ratio = col("form_n") >= ratio * col("n")
    word_forms = skew_join(neighbours, forms, ["form_rank"], "left")
    word_forms = word_forms.withColumns(
        {c: when(meets_ratio, col(c)) for c in forms.columns}
    )
    word_forms = store(word_forms)

    root_lookup = vocabulary.selectExpr("rank AS ancestor", "word AS root")
    roots = skew_join(_find_root_ancestors(word_forms), root_lookup, ["ancestor"])
    return word_forms.join(roots, "rank", "left").selectExpr(
        "word",
        "form",
        "nvl(root, word) AS root",
        "n",
        "nvl(n_near, 0) AS n_near",
        "form_n",
    )


def _build_rotations(vocabulary: DataFrame) -> DataFrame:
    """Index each rotation under two prefixes: in full (``whole``) and without its last character.

    ``doubled`` is true if the dropped character equals the preceding one.
    """

    def rotate_words(batch: pa.RecordBatch) -> Columns:
        prefixes, ranks, whole, doubled = [], [], [], []
        for word, rank in values(batch):
            heads = _affix_keys(word, from_end=False)
            tails = _affix_keys(word, from_end=True)[::-1]
            prefixes += map(_TERMINATOR.join, zip(tails, heads))
            prefixes += map(_TERMINATOR.join, zip(tails[1:], heads))
            ranks += [rank] * (len(heads) + len(word))
            whole += [True] * len(heads) + [False] * len(word)
            doubled += [False] * len(heads)
            doubled += [
                char == prev_char for char, prev_char in zip(word, [None, *word])
            ]
        return prefixes, ranks, whole, doubled

    schema = "prefix BINARY, rank BIGINT, whole BOOLEAN, doubled BOOLEAN"
    return map_batches(
        vocabulary.select("word", "rank"), rotate_words, schema, _MAX_BATCH_BYTES
    )


def _affix_keys(word: str, from_end: bool) -> list[bytes]:
    """Return a key for each prefix (suffix if ``from_end``), from empty to the whole word."""
    lengths = range(1, min(len(word), _MAX_UNHASHED_LENGTH) + 1)
    keys = [b"", *((word[-n:] if from_end else word[:n]).encode() for n in lengths)]
    for char in (word[::-1] if from_end else word)[_MAX_UNHASHED_LENGTH:]:
        keys.append(
            _DIGEST_MARK + blake2b(keys[-1] + char.encode(), digest_size=20).digest()
        )
    return keys


def _find_neighbours(rotations: DataFrame) -> DataFrame:
    """Return the neighbour count and best neighbour (``form_rank``) of each ``rank`` that has any.

    Only the size and top two words of each prefix range are needed, so pairs are never enumerated.
    Deleting any character in a run of identical ones gives the same word, so that neighbour is
    counted only at the first character of the run.
    """
    prefix_window = (
        Window.partitionBy("prefix")
        .orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    sorted_rotations = rotations.repartition("prefix").sortWithinPartitions(
        "prefix", "rank"
    )
    prefix_stats = sorted_rotations.withColumns(
        {
            "size": count("*").over(prefix_window),
            "n_whole": count_if("whole").over(prefix_window),
            "n_doubled": count_if("doubled").over(prefix_window),
            "first": first("rank").over(prefix_window),
            "second": nth_value("rank", 2).over(prefix_window),
        }
    )
    overcount_sql = (
        "CASE WHEN whole THEN n_doubled WHEN doubled THEN n_whole ELSE 0 END"
    )
    return (
        prefix_stats.filter("size > 1")
        .groupBy("rank")
        .agg(
            expr(f"sum(size - 1 - {overcount_sql}) AS n_near"),
            expr("min(IF(rank = first, second, first)) AS form_rank"),
        )
    )


def _find_root_ancestors(word_forms: DataFrame) -> DataFrame:
    """Find the root ``ancestor`` of each ``rank`` that has a form, using pointer jumping.

    Counts grow geometrically along a chain of forms, and each iteration doubles the hops covered.
    """
    ancestors = word_forms.filter("form IS NOT NULL").selectExpr(
        "rank", "form_rank AS ancestor"
    )
    while True:
        next_hops = ancestors.selectExpr("rank AS ancestor", "ancestor AS further")
        joined = store(skew_join(ancestors, next_hops, ["ancestor"], "left"))
        ancestors = joined.selectExpr("rank", "nvl(further, ancestor) AS ancestor")
        if joined.filter("further IS NOT NULL").isEmpty():
            return ancestors
