"""Language identification with averaged subword embeddings (after Joulin et al., 2017).

A text is represented by the mean embedding of its words' hashed character 2-, 3- and 4-grams, and
a linear softmax layer maps that to probabilities. The model is trained by stochastic gradient
descent on a bounded sample, with a holdout set to calibrate the probabilities and rejection rule.
"""

import math
import sys
import unicodedata
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from matchmart.llm.corpus import document_id, document_text
from matchmart.llm.tasks import map_rows, configure_arrow_batch_size
from matchmart.operators.picking import first_per_group, top_n_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
BUCKET_BITS = 18
DIMENSIONS = 15

_SPACE_CODE_POINT = ord(" ")
_STEP = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)
_SUBWORD_BATCH_SIZE = 2**14
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


class _TrainingExample(NamedTuple):
    language: int
    buckets: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class _PackedExamples(Sequence):
    """Pairs of language index and ``_pack_bucket_counts`` output, decompressed only on access."""

    items: list[tuple[int, bytes]]

    def __len__(self) -> int:
        return len(self.items)

    def __getitem__(self, index: int) -> _TrainingExample:
        language, packed = self.items[index]
        deltas, counts = np.frombuffer(zlib.decompress(packed), np.uint32).reshape(
            2, -1
        )
        return _TrainingExample(
            language, deltas.cumsum(dtype=np.intp), np.float32(counts / counts.sum())
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. It uses 16 MB regardless of corpus size.

    ``table`` has one row per hash bucket: its embedding, then a flag set to 1 if seen in training.
    ``weights`` are already divided by the calibrated temperature.
    """

    languages: tuple[str, ...]
    table: np.ndarray
    weights: np.ndarray
    min_confidence: float
    min_familiar: float

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Return the most likely language of the full text, its probability and a rejection flag.

        A text is rejected if that probability is low or too few of its subwords were seen in
        training. A null text or one without letters is ``und`` and rejected. A model trained on no
        data labels every text ``und`` and rejects only those null or letterless texts. Ties are
        broken by language name.
        """
        if not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        if not self.languages:
            return UNDETERMINED, 0.0, False
        buckets = subwords(text)
        total = np.zeros(self.table.shape[1])
        for start in range(0, len(buckets), _SUBWORD_BATCH_SIZE):
            rows = self.table.take(buckets[start : start + _SUBWORD_BATCH_SIZE], axis=0)
            total += np.ones(len(rows), np.float32) @ rows
        mean = total / len(buckets)
        probabilities = _softmax(mean[:-1] @ self.weights)
        best = probabilities.argmax()
        rejected = (
            probabilities[best] < self.min_confidence or mean[-1] < self.min_familiar
        )
        return self.languages[best], float(probabilities[best]), bool(rejected)

    def verdict(self, spark: SparkSession, text: Column) -> Column:
        """Apply ``classify`` as a UDF, returning a struct of ``lang_pred``, ``score``, ``rejected``."""
        configure_arrow_batch_size(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf("lang_pred STRING, score DOUBLE, rejected BOOLEAN")
        def classify(texts: pa.Array) -> pa.Array:
            return pa.array(
                [broadcast_model.value.classify(text.as_py()) for text in texts],
                _PREDICTION_TYPE,
            )

        return classify(text)


def train(
    docs: DataFrame,
    sample_rows: int = 4000,
    steps: int = 20_000,
    min_confidence: float = 0.6,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on at most ``sample_rows`` rows.

    The sample is deduplicated and has an equal quota per language. Rows with no language or no
    letters are ignored. Each row yields two examples: the subword counts of its full, untruncated
    text and those of a short substring. Every fifth row is held out for calibration, and the rest
    are used in full shuffled epochs until at least ``steps`` updates have run. The model depends
    only on row contents, not on ids or storage layout.
    """
    sample = sorted(_build_examples(_sample_per_language(docs, sample_rows)).collect())
    languages = tuple(sorted({example.lang for example in sample}))
    training_set = _PackedExamples([])
    holdout_set = _PackedExamples([])
    for language, rank, _, packed in sample:
        (training_set if rank % 5 else holdout_set).items.append(
            (languages.index(language), packed)
        )

    table, weights = _descend(training_set, len(languages), steps)
    temperature, min_familiar = _calibrate(table, weights, holdout_set)
    return LanguageModel(
        languages, table, weights / temperature, min_confidence, min_familiar
    )


def detect_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``rejected`` per row, including duplicates."""
    prediction = model.verdict(docs.sparkSession, document_text()).alias("verdict")
    return docs.select(document_id(), prediction).select("doc_id", "verdict.*")


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out the rows that the model rejects, leaving the rest unchanged."""
    return docs.filter(~model.verdict(docs.sparkSession, document_text())["rejected"])


def subwords(text: str) -> np.ndarray:
    """Return the hash buckets of the character 2-, 3- and 4-grams of each space-padded word."""
    chars = _build_case_fold_table().take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    )
    in_word = chars != _SPACE_CODE_POINT
    bigrams = chars[:-1] * _STEP + chars[1:]
    trigrams = bigrams[:-1] * _STEP + chars[2:]
    fourgrams = trigrams[:-1] * _STEP + chars[3:]
    ngram_hashes = [
        bigrams[in_word[:-1] | in_word[1:]],
        trigrams[in_word[1:-1]],
        fourgrams[in_word[1:-2] & in_word[2:-1]],
    ]
    return np.concatenate(ngram_hashes) * _SPREAD >> (32 - BUCKET_BITS)


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup that lowercases letters and marks and maps the rest to a space."""
    chars = map(chr, range(sys.maxunicode + 1))
    folded = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else _SPACE_CODE_POINT
        for c in chars
    )
    return np.fromiter(folded, np.uint32)


def _sample_per_language(docs: DataFrame, sample_rows: int) -> DataFrame:
    labelled = docs.select(col("lang").cast("string"), document_text()).dropna()
    labelled = labelled.filter(col("text").rlike(r"\p{L}"))
    row_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(row_counts) > min(MAX_LANGUAGES, sample_rows):
        raise ValueError(
            f"There are more than {min(MAX_LANGUAGES, sample_rows)} languages."
        )
    quota = sample_rows // max(len(row_counts), 1)

    # Downsample each language to about twice its quota to avoid sorting the whole corpus.
    fractions = chain.from_iterable(
        (lang, 2 * quota / n_rows) for lang, n_rows in row_counts.items()
    )
    fraction = create_map(*map(lit, fractions)).cast("map<string, double>")[col("lang")]
    hashed = labelled.withColumn("draw", shiftrightunsigned(xxhash64("text"), 1))
    deduplicated = first_per_group(
        hashed.filter(col("draw") < fraction * 2.0**63), ["lang", "draw"], ["draw"]
    )
    return top_n_per_group(deduplicated, ["lang"], ["draw"], quota, "place")


def _build_examples(sample: DataFrame) -> DataFrame:
    def generate_examples(
        lang: str, text: str, seed: int, rank: int
    ) -> Iterator[tuple]:
        rng = np.random.default_rng(seed)
        start = rng.integers(len(text))
        length = rng.integers(10, 100)
        for part, buckets in enumerate(
            map(subwords, (text, text[start : start + length]))
        ):
            if len(buckets):
                yield lang, rank, part, _pack_bucket_counts(buckets)

    return map_rows(
        sample, generate_examples, "lang STRING, place INT, part INT, counts BINARY"
    )


def _pack_bucket_counts(buckets: np.ndarray) -> bytes:
    """Compress the distinct buckets and their counts, delta-encoding buckets to keep values small."""
    distinct, counts = np.unique(buckets, return_counts=True)
    return zlib.compress(np.uint32([np.diff(distinct, prepend=0), counts]).tobytes())


def _descend(
    examples: Sequence[_TrainingExample], n_languages: int, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy by SGD, with a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(0)
    table = np.zeros((2**BUCKET_BITS, DIMENSIONS + 1), np.float32)
    weights = np.float32(rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, n_languages)))
    epochs = math.ceil(steps / len(examples)) if examples else 0
    shuffled_indices = [
        index for _ in range(epochs) for index in rng.permutation(len(examples))
    ]
    for step, index in enumerate(shuffled_indices):
        language, buckets, frequencies = examples[index]
        learning_rate = 0.1 * (1 - step / len(shuffled_indices))
        rows = table[buckets]
        hidden = frequencies @ rows[:, :-1]
        error = _softmax(hidden @ weights)
        error[language] -= 1
        # Averaging spreads the gradient over all subwords, so embeddings get a higher learning rate.
        rows[:, :-1] -= 100 * learning_rate * np.outer(frequencies, weights @ error)
        rows[:, -1] = 1
        table[buckets] = rows
        weights -= learning_rate * np.outer(hidden, error)
    return table, weights


def _calibrate(
    table: np.ndarray, weights: np.ndarray, examples: Sequence[_TrainingExample]
) -> tuple[float, float]:
    """Return the best temperature for holdout examples and half their median known-subword ratio."""
    if not examples:
        return 1.0, 0.0
    means = np.array(
        [example.shares @ table[example.buckets] for example in examples], float
    )
    logits = means[:, :-1] @ weights
    n_languages = weights.shape[1]
    # As in Platt scaling, smooth the targets by sample size to avoid overconfidence.
    smoothing = 1 / (len(examples) + 2)
    targets = np.eye(n_languages)[[example.language for example in examples]]
    targets = targets * (1 - smoothing) + smoothing / n_languages

    def loss(temperature: float) -> float:
        return -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()

    return float(min(np.geomspace(0.1, 10, 81), key=loss)), float(
        np.median(means[:, -1]) / 2
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
