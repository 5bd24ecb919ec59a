"""Quality filtering of documents that are statistical outliers for their language and source.

Two base rules apply first: a text must have at least 50 words, and at most half of them may be in
repeated trigrams. The remaining documents are compared with a robust estimate of their peer group's
distribution, which tolerates low-quality documents as long as they are under 25% of the group.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expm1,
    expr,
    lit,
    log1p,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from matchmart.llm.corpus import document_id, document_text
from matchmart.llm.covariance import RobustCovarianceEstimator, chi_square_quantile
from matchmart.llm.tasks import map_rows, store
from matchmart.operators.joining import skew_join

SYMBOLS = b"#*$%&|<>"
DIGITS = b"0123456789"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_digits",
    "n_capitals",
)

# Maps each feature expression to the fallback scale used when most peers have the same value.
# Log and arcsine square root transforms make sizes and proportions approximately normal.
QUALITY_FEATURES = {
    "ln(n_words)": 1.0,
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_digits / word_chars))": 0.07,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.12,
}
_PEER_GROUP_LEVELS = ("'corpus'", "to_json(array(origin.lang))", "to_json(origin)")


def evaluate_quality(
    docs: DataFrame, tail_probability: float = 1e-7, half_weight_size: int = 20
) -> DataFrame:
    """Return each row's ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``distance``.

    A row is an outlier if a normal distribution has less than ``tail_probability`` of its mass
    beyond the row's Mahalanobis ``distance``. A peer group is the rows with the same ``lang`` and
    ``source`` that pass the base rules; null is treated as a regular value. Small groups give noisy
    estimates, so the group-level distance is shrunk towards the language-level distance, which is
    shrunk towards the corpus-level distance. A group of ``half_weight_size`` distinct rows has
    weight 0.5. Every row that passes the base rules gets a distance. Null texts have zero words,
    and long texts are not truncated. Duplicate rows and rows with null ids each get a result.
    """
    estimator = RobustCovarianceEstimator(tuple(QUALITY_FEATURES.values()))
    features = when(~col("base_failed"), array(*map(expr, QUALITY_FEATURES)))
    rows = store(text_statistics(docs)).withColumns(
        {"point": features, "blend": lit(None)}
    )
    group_keys = [xxhash64(expr(level)) for level in _PEER_GROUP_LEVELS]
    points = (
        rows.select(explode(array(*group_keys)).alias("group"), "point")
        .dropna()
        .distinct()
    )
    estimates = store(
        estimator.estimate(points).join(points.groupBy("group").count(), "group")
    )

    log_distance = log1p(estimator.squared_distance())
    weight = 1 / (1 + (half_weight_size / col("count")) ** 4)
    for group_key in group_keys:
        scored = skew_join(
            rows.withColumn("group", group_key), estimates, ["group"], "left"
        )
        scored = scored.withColumns({"own": log_distance, "trust": weight})
        blended_log_distance = expr("trust * own + (1 - trust) * nvl(blend, own)")
        rows = scored.withColumn("blend", blended_log_distance).select(*rows.columns)
    rows = rows.withColumn("distance", sqrt(expm1("blend")))
    is_inlier = (
        zeroifnull("distance")
        <= chi_square_quantile(1 - tail_probability, len(QUALITY_FEATURES)) ** 0.5
    )
    is_kept = (is_inlier & ~col("base_failed")).alias("kept")
    return rows.select(
        "doc_id",
        *COUNT_COLUMNS[:5],
        "base_failed",
        is_kept,
        "distance",
        *COUNT_COLUMNS[5:],
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``origin``, ``COUNT_COLUMNS`` and ``base_failed``."""

    def compute_counts(
        doc_id: int | None, lang: str, source: str, text: bytes
    ) -> Iterator[tuple]:
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        n_symbols, n_digits, n_capitals = (
            len(text) - len(text.translate(None, charset))
            for charset in (SYMBOLS, DIGITS, CAPITALS)
        )
        word_chars = len(b"".join(words).decode(errors="replace"))
        repeat_counts = len(lines) - len(set(lines)), _count_words_in_repeated_trigrams(
            words
        )
        counts = (
            len(words),
            word_chars,
            n_symbols,
            *repeat_counts,
            len(lines),
            n_digits,
            n_capitals,
        )
        yield doc_id, lang, source, *counts

    origin_columns = [col(name).cast("string") for name in ("lang", "source")]
    texts = docs.select(document_id(), *origin_columns, document_text().cast("binary"))
    count_fields = ", ".join(f"{name} BIGINT" for name in COUNT_COLUMNS)
    stats = map_rows(
        texts,
        compute_counts,
        f"doc_id BIGINT, lang STRING, source STRING, {count_fields}",
    )
    return stats.selectExpr(
        "doc_id",
        "struct(lang, source) AS origin",
        *COUNT_COLUMNS,
        "n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed",
    )


def _count_words_in_repeated_trigrams(words: list[bytes]) -> int:
    if len(words) < 4:
        return 0
    word_ids = np.fromiter(map({}.setdefault, words, count()), np.int64, len(words))
    _, bigram_ids = np.unique(
        word_ids[:-2] * len(word_ids) + word_ids[1:-1], return_inverse=True
    )
    trigram_ids = bigram_ids * len(word_ids) + word_ids[2:]
    _, trigram_ids, trigram_counts = np.unique(
        trigram_ids, return_inverse=True, return_counts=True
    )
    return int(
        np.count_nonzero(np.convolve(trigram_counts[trigram_ids] > 1, [True] * 3))
    )
