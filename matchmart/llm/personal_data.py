"""Redact PII and the terms that could disclose it (based on Sánchez and Batet, 2016).

Regular expressions detect the protected entities: email addresses, IP addresses, card numbers and
phone numbers. Masking these is not enough if another term, such as a name, rarely occurs without
them. Each term's disclosure risk is therefore estimated from the corpus as its pointwise mutual
information with the entity, divided by the entity's information content. A risky term is
generalised to a prefix, or removed if the prefix is also risky. Only built-in Spark functions are
used.

Every text contains terms unique to it, and raw counts would flag all of them as risky. The
conditional probability of the entity is therefore smoothed towards its document-level prior:

    P(entity | term) = (n_both + c * P(entity)) / (n_term + c)
    c = novelty * P(entity) ** (n_texts - 1)

Here ``c`` is the expected number of unrelated terms that co-occur with the entity in ``n_texts``
distinct texts by chance. Novelty is estimated from terms that never co-occur with any entity: it is
the average number of such terms, with the same shape and document frequency, per entity-free
document. The shapes are numbers, alphanumeric codes, names (never written in lowercase) and other
words, including all words in caseless scripts.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_union,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    exp,
    explode,
    forall,
    get,
    inline,
    least,
    length,
    lit,
    log,
    lower,
    regexp_replace,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from matchmart.llm.corpus import document_text
from matchmart.llm.spans import (
    let,
    find_match_spans,
    matches,
    replace_spans,
    with_covered,
)
from matchmart.llm.tasks import store
from matchmart.operators.joining import materialize_keys, skew_join

GENERALISED, REMOVED = "generalised", "removed"

_REDACTION_MARKER = "[REMOVED]"
_ALPHANUMERIC_CHARS = r"\p{L}\p{M}\p{N}"
_TERM_PATTERN = f"[{_ALPHANUMERIC_CHARS}]++"
_TERM_SHAPE_SQL = r"""CASE WHEN endswith(term, '*') THEN NULL WHEN term NOT RLIKE r'\P{N}' THEN 'number'
    WHEN term RLIKE r'\p{N}' THEN 'code' WHEN n_capital = n_term THEN 'name' ELSE 'word' END"""
_FEATURES_TYPE = "array<struct<term: string, capital: string>>"
_SPANS_TYPE = (
    "array<struct<start: int, rank: int, end: int, kind: string, replacement: string>>"
)
# A term is common if it reaches both this fraction of documents and this document count.
_COMMON_SHARE, _COMMON_DOCS = 1 / 2000, 20
# Prefilter a text's words against its list of risky terms only if the list is at most this long.
_SHORT_LIST_MAX_SIZE = 64


@dataclass(frozen=True)
class Detector:
    """Detects one entity type as ``pattern`` matches that pass ``valid``. All must contain ``hint``."""

    kind: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column] = lambda _: lit(True)


def _extract_digits(value: Column) -> Column:
    return matches(value, "[0-9]")


def _is_ip_address(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_card_number(value: Column) -> Column:
    digits = reverse(_extract_digits(value)).cast("array<int>")
    weighted_digits = transform(digits, lambda digit, index: digit * (1 + index % 2))
    luhn_sum = aggregate(
        weighted_digits, lit(0), lambda acc, n: acc + n - 9 * (n > 9).cast("int")
    )
    return size(digits).between(14, 19) & (luhn_sum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return size(_extract_digits(value)).between(10, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic
# runtime and stack overflows on very long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Detector("ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    Detector("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    Detector("phone", r"\+", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
)


@dataclass(frozen=True)
class Sanitiser:
    """Redacts PII using configurable detectors and a disclosure threshold.

    A term and an entity co-occur in every document that contains both, at any distance. Every pair
    that co-occurs in at least ``min_texts`` distinct texts is evaluated. A term is risky if it
    discloses at least the fraction ``threshold`` of the entity's information content. Its
    generalisation keeps the first ``kept_letters`` letters and is evaluated conservatively, without
    smoothing.
    """

    detectors: Sequence[Detector] = DETECTORS
    threshold: float = 0.9
    min_texts: int = 1
    kept_letters: int = 3

    def sanitise(self, docs: DataFrame, spans_column: str | None = None) -> DataFrame:
        """Redact entities and their risky terms in the ``text`` column.

        Terms are redacted only in documents that contain their entity, so rows without an entity,
        including null and empty texts, are unchanged. Ids are ignored and duplicate rows are
        preserved. If given, ``spans_column`` is added or overwritten with the ``kind``, ``start``
        and exclusive ``end`` of each detected span, sorted by start and then by detector order.
        Texts are never truncated, so each must fit in task memory together with its terms. Empty
        input returns no rows.
        """
        has_entity = self._holds_entity(document_text())
        pii_docs = docs.filter(has_entity).select(struct("*").alias("row"))
        pii_docs = store(pii_docs).withColumn("digest", unhex(sha2("row.text", 256)))
        texts = pii_docs.groupBy("digest", "row.text").agg(count("*").alias("copies"))
        texts = store(texts.withColumn("mentions", self._mentions(col("text"))))

        term_spans = self._term_spans(texts, self._risky_terms(docs, texts))
        all_spans = concat(
            self._entity_spans(col("row.text")), coalesce("terms", array())
        )
        safe_spans = let(let(sort_array(all_spans), with_covered), self._without_leaks)
        redactions = F.filter(
            safe_spans, lambda s: (s.rank < len(self.detectors)) | (s.end > s.covered)
        )
        rows = skew_join(pii_docs, term_spans, ["digest"], "left").select(
            "row", redactions.alias("spans")
        )

        redacted_row = col("row").withField(
            "text", replace_spans(col("row.text"), col("spans"))
        )
        clean_docs = docs.filter(~has_entity)
        if spans_column:
            output_spans = transform(
                "spans", lambda s: s.dropFields("rank", "replacement", "covered")
            )
            redacted_row = redacted_row.withField(spans_column, output_spans)
            clean_docs = clean_docs.withColumn(spans_column, array())
        return clean_docs.union(rows.select(redacted_row.alias("row")).select("row.*"))

    def _holds_entity(self, text: Column) -> Column:
        conditions = (
            text.rlike(detector.hint)
            & exists(matches(text, detector.pattern), detector.valid)
            for detector in self.detectors
        )
        return reduce(operator.or_, conditions)

    def _mentions(self, text: Column) -> Column:
        def detect_mentions(rank: int, detector: Detector) -> Column:
            valid_matches = F.filter(
                find_match_spans(text, detector.pattern),
                lambda m: detector.valid(m.value),
            )
            return transform(
                valid_matches, lambda mention: mention.withField("rank", lit(rank))
            )

        return concat(
            *(
                detect_mentions(rank, detector)
                for rank, detector in enumerate(self.detectors)
            )
        )

    def _entity_spans(self, text: Column) -> Column:
        def to_span(mention: Column) -> Column:
            kind = lit([detector.kind for detector in self.detectors])[mention.rank]
            mask = concat(lit("["), upper(kind), lit("]"))
            return struct(mention.start, mention.rank, mention.end, kind, mask)

        return transform(self._mentions(text), to_span).cast(_SPANS_TYPE)

    def _without_leaks(self, spans: Column) -> Column:
        """Fully redact terms whose retained prefix would expose part of an overlapping entity."""

        def redact_if_leaking(span: Column, index: Column) -> Column:
            overlaps_next = get(spans, index + 1).start < span.start + self.kept_letters
            leaks_entity = (span.kind == GENERALISED) & (
                (span.start < span.covered) | overlaps_next
            )
            redacted = span.withField("kind", lit(REMOVED)).withField(
                "replacement", lit(_REDACTION_MARKER)
            )
            return when(leaks_entity, redacted).otherwise(span)

        return transform(spans, redact_if_leaking)

    def _broader(self, term: Column) -> Column:
        return concat(substring(term, 1, self.kept_letters), lit("*"))

    def _features(self, text: Column) -> Column:
        """Extract each distinct ``term`` or generalisation, with ``capital`` set if never lowercase."""

        def build_features(raw_terms: Column, terms: Column) -> Column:
            all_terms = concat(terms, transform(terms, self._broader))
            capitalized_terms = array_except(terms, raw_terms)
            return let(
                capitalized_terms,
                lambda caps: arrays_zip(array_union(caps, all_terms), caps),
            )

        def extract_features(raw_terms: Column) -> Column:
            return let(
                transform(raw_terms, lambda w: lower(w)),
                lambda t: build_features(raw_terms, t),
            )

        return let(array_distinct(matches(text, _TERM_PATTERN)), extract_features).cast(
            _FEATURES_TYPE
        )

    def _vocabulary(self, docs: DataFrame) -> DataFrame:
        """Return each ``term`` in the corpus with its document frequency and ``shape``."""
        counts = count("*").alias("n_term"), count("capital").alias("n_capital")
        terms = (
            docs.select(inline(self._features(document_text())))
            .groupBy("term")
            .agg(*counts)
        )
        return store(terms.selectExpr("term", "n_term", f"{_TERM_SHAPE_SQL} AS shape"))

    def _rare_terms(
        self, texts: DataFrame, vocabulary: DataFrame, n_docs: int
    ) -> DataFrame:
        """Return the terms per ``digest`` whose document frequency is at most the text's ``reach``.

        A few common terms make up most of any text, so they are filtered out before the shuffle.
        """
        common_terms = vocabulary.filter(
            col("n_term") >= max(_COMMON_DOCS, n_docs * _COMMON_SHARE)
        )
        common_terms = materialize_keys(
            common_terms.selectExpr("term", "n_term AS n_common")
        )
        text_terms = texts.select(
            "digest", "reach", inline(self._features(col("text")))
        )
        text_terms = skew_join(text_terms, common_terms, ["term"], "left").filter(
            "nvl(n_common, 0) <= reach"
        )
        term_counts = skew_join(
            text_terms.select("digest", "reach", "term"), vocabulary, ["term"]
        )
        return term_counts.filter("n_term <= reach").drop("reach")

    def _risky_terms(self, docs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return each ``term`` per ``digest`` that discloses an entity, with a ``removed`` flag."""
        n_docs = docs.count()
        prior = col("n_entity") / max(n_docs, 1)
        information = -log(prior)

        def discloses_entity(
            n_both: Column, pseudocount: Column | float = 0.0
        ) -> Column:
            posterior = (n_both + pseudocount * prior) / (col("n_term") + pseudocount)
            return (information > 0) & (
                information + log(posterior) >= self.threshold * information
            )

        text_entities = store(_map_texts_to_entities(texts))
        vocabulary = self._vocabulary(docs)
        text_terms = texts.select("digest", inline(self._features(col("text")))).drop(
            "capital"
        )
        # Prune pairs that would stay below the threshold even if they always co-occurred.
        max_doc_freq = (
            F.max(col("n_entity") * exp((1 - self.threshold) * information)) + 1
        )
        freq_limits = text_entities.groupBy("digest").agg(max_doc_freq.alias("reach"))
        rare_terms = self._rare_terms(
            texts.join(freq_limits, "digest"), vocabulary, n_docs
        )
        pairs = skew_join(rare_terms, text_entities, ["digest"])
        pairs = store(pairs.filter(discloses_entity(least("n_entity", "n_term"))))
        n_clean_docs = n_docs - texts.agg(zeroifnull(F.sum("copies"))).first()[0]
        background_terms = vocabulary.join(
            text_terms.select("term").distinct(), "term", "left_anti"
        )
        cooccurrences = pairs.groupBy(
            "entity", "term", "n_entity", "n_term", "shape"
        ).agg(F.sum("copies").alias("n_both"), count("*").alias("n_texts"))
        cooccurrences = skew_join(
            cooccurrences,
            _estimate_term_novelty(background_terms, n_clean_docs),
            ["shape", "n_texts"],
            "left",
        )
        pseudocount = zeroifnull("novelty") * prior ** (col("n_texts") - 1)
        risky_pairs = cooccurrences.filter(
            (col("n_texts") >= self.min_texts)
            & discloses_entity(col("n_both"), pseudocount)
        )
        risky_terms = skew_join(
            pairs, risky_pairs.select("entity", "term"), ["entity", "term"]
        )
        risky_terms = store(risky_terms.select("digest", "term").distinct())

        full_terms = risky_terms.filter(~col("term").endswith("*"))
        full_terms = full_terms.withColumn("broader", self._broader(col("term")))
        risky_prefixes = risky_terms.selectExpr(
            "digest", "term AS broader", "true AS still_risky"
        )
        should_remove = col("still_risky").isNotNull() | (
            length("term") <= self.kept_letters
        )
        flagged_terms = full_terms.join(risky_prefixes, ["digest", "broader"], "left")
        return store(
            flagged_terms.select("digest", "term", should_remove.alias("removed"))
        )

    def _term_spans(self, texts: DataFrame, risky_terms: DataFrame) -> DataFrame:
        """Return, per ``digest``, the spans of all ``terms`` that disclose an entity in that text."""

        def may_be_risky(word: Column) -> Column:
            is_listed = array_contains("listed", lower(word.value))
            return (size("listed") > _SHORT_LIST_MAX_SIZE) | is_listed

        term_lists = risky_terms.groupBy("digest").agg(
            collect_list("term").alias("listed")
        )
        candidate_spans = F.filter(
            find_match_spans(col("text"), _TERM_PATTERN), may_be_risky
        )
        words = texts.join(term_lists, "digest").select(
            "digest", inline(candidate_spans)
        )
        risky_words = skew_join(
            words.withColumn("term", lower("value")), risky_terms, ["digest", "term"]
        )
        kind = when(col("removed"), REMOVED).otherwise(GENERALISED)
        mask = when(col("removed"), _REDACTION_MARKER).otherwise(
            self._broader(col("value"))
        )
        span = struct("start", lit(len(self.detectors)), "end", kind, mask)
        return store(
            risky_words.groupBy("digest").agg(
                collect_list(span).cast(_SPANS_TYPE).alias("terms")
            )
        )


def _normalize_entity(mention: Column) -> Column:
    """Hash a mention into an entity id, ignoring case, spaces, parentheses and hyphens."""
    return xxhash64(mention.rank, regexp_replace(lower(mention.value), "[ ()-]", ""))


def _estimate_term_novelty(background_terms: DataFrame, n_clean_docs: int) -> DataFrame:
    """Estimate ``novelty`` (occurrences per entity-free document) by ``shape`` and ``n_texts``."""
    grouped = background_terms.groupBy("shape", col("n_term").alias("n_texts"))
    return grouped.agg((F.sum("n_term") / max(n_clean_docs, 1)).alias("novelty"))


def _map_texts_to_entities(texts: DataFrame) -> DataFrame:
    """Return each text's ``digest`` and ``copies`` with each ``entity`` and its document frequency.

    Entities that occur in exactly the same texts are disclosed by the same terms, so they are
    merged. A long list of addresses is therefore joined with its terms only once.
    """
    entities = array_distinct(transform("mentions", _normalize_entity))
    text_entities = texts.select("digest", "copies", explode(entities).alias("entity"))
    text_set_hash = bit_xor(xxhash64("digest")).alias("holders")
    entity_stats = text_entities.groupBy("entity").agg(
        F.sum("copies").alias("n_entity"), text_set_hash
    )
    text_entities = skew_join(text_entities, entity_stats, ["entity"])
    return text_entities.selectExpr(
        "digest", "copies", "holders AS entity", "n_entity"
    ).distinct()
