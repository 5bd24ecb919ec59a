"""Align two tokenizers over a corpus to transfer labels, logits or embeddings from A to B.

``align`` splits each text into groups of tokens that cover the same bytes. A *link* is an A token
and a B token whose byte spans overlap. ``count_pairs`` computes the document frequency of each
linked id pair, and ``score_links`` uses those counts to score how typical a document's links are.
No text or token is shuffled unless the counts table is too large to broadcast.
"""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, struct

from matchmart.llm.arrays import find_runs
from matchmart.llm.corpus import document_id, document_text
from matchmart.llm.shared_cuts import find_aligned_groups, find_overlapping_tokens
from matchmart.llm.tasks import Columns, map_batches, store
from matchmart.llm.token_bytes import ByteTokenizer
from matchmart.operators.joining import skew_join

_ALIGNED_SCHEMA = (
    "doc_id BIGINT, n_a BIGINT, n_b BIGINT, n_groups BIGINT, a_ids BINARY, b_ids BINARY"
)
_SCORE_COLUMNS = ("n_links", "n_best", "count_sum")
# An id pair is packed into one integer, leaving the high bits for the row index within the batch.
_ID_BITS = 20
_MAX_BATCH_BYTES = 2**20
_PLAIN_WORD_PATTERN = r"^[\x00-\x{7FF}]{1,60}[!-~\x{C0}-\x{7FF}]$"


def id_type(vocabulary_size: int) -> np.dtype:
    """Return the dtype used to pack token ids for a vocabulary of the given size."""
    return np.dtype("<u2" if vocabulary_size <= 2**16 else "<u4")


class Tokens(NamedTuple):
    """Concatenated token ids of several texts, with each text's start offset and the end offset."""

    ids: np.ndarray
    borders: np.ndarray

    @classmethod
    def of(cls, id_lists: pa.ListArray) -> "Tokens":
        """Build ``Tokens`` from a column with one list of ids per text."""
        offsets = id_lists.offsets.to_numpy()
        return cls(id_lists.flatten().to_numpy(), offsets - offsets[0])

    @classmethod
    def unpacked(cls, packed: pa.BinaryArray, vocabulary_size: int) -> "Tokens":
        """Deserialize the output of ``packed``."""
        ids = np.frombuffer(b"".join(packed.to_pylist()), id_type(vocabulary_size))
        return cls(
            ids, _prefix_sums(pc.binary_length(packed).to_numpy()) // ids.itemsize
        )

    def packed(self, vocabulary_size: int) -> list[bytes]:
        """Serialize each text's ids to bytes, which Spark handles much faster than arrays."""
        ids = self.ids.astype(id_type(vocabulary_size))
        return [text_ids.tobytes() for text_ids in np.split(ids, self.borders[1:-1])]


class TokenizerPair:
    """Two tokenizers that both encode every text with a leading space."""

    def __init__(self, a: ByteTokenizer, b: ByteTokenizer) -> None:
        self.sides = a, b
        self.widths = [a.widths, b.widths]
        if max(map(len, self.widths)) > 2**_ID_BITS:
            raise ValueError(f"A vocabulary may have at most {2**_ID_BITS} ids.")

    def __getstate__(self) -> dict:
        return {"sides": self.sides, "widths": self.widths}

    def encode(self, texts: pa.StringArray) -> list[Tokens]:
        """Tokenize the texts with A and B, encoding each distinct word only once.

        A text that is empty, or that either tokenizer cannot round-trip, has no tokens.
        """
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        words, text_offsets = _words(prefixed, self._binding)
        words = words.dictionary_encode()
        is_plain = pc.match_substring_regex(words.dictionary, _PLAIN_WORD_PATTERN)
        last_bytes = pc.binary_slice(words.dictionary.view(pa.binary()), -1, 2**31 - 1)
        may_merge = pc.is_in(
            last_bytes, pa.array([bytes([b]) for b in self._binding], pa.binary())
        )
        is_plain = np.asarray(pc.and_not(is_plain, may_merge))
        plain = words.dictionary.filter(is_plain)
        others = words.dictionary.filter(~is_plain)
        encodings = [
            pa.concat_arrays(
                [tokenizer.spell_plain(plain), tokenizer.spell_each(others)]
            )
            for tokenizer in self.sides
        ]

        positions = (
            np.where(is_plain, is_plain.cumsum(), len(plain) + (~is_plain).cumsum()) - 1
        )
        word_indices = positions[words.indices.to_numpy()]
        failed = (
            np.minimum(*(encoded.value_lengths().to_numpy() for encoded in encodings))[
                word_indices
            ]
            == 0
        )
        is_valid = np.diff(_prefix_sums(failed)[text_offsets]) == 0
        word_indices = word_indices[np.repeat(is_valid, np.diff(text_offsets))]
        text_offsets = _prefix_sums(np.diff(text_offsets) * is_valid)
        word_tokens = [Tokens.of(encoded.take(word_indices)) for encoded in encodings]
        return [
            Tokens(ids, word_offsets[text_offsets]) for ids, word_offsets in word_tokens
        ]

    @property
    def _binding(self) -> list[int]:
        return sorted(self.sides[0].before_spaces | self.sides[1].before_spaces)

    @cached_property
    def numerals(self) -> pa.BinaryArray:
        """Lookup table of four strings per id, ending in ``,``, ``|``, ``;`` and no delimiter."""
        ids = range(max(map(len, self.widths)))
        return pa.array(
            [f"{n}{delimiter}" for n in ids for delimiter in (*",|;", "")], pa.binary()
        )


def align(docs: DataFrame, pair: TokenizerPair, written: bool = False) -> DataFrame:
    """Return each row's ``doc_id``, token counts ``n_a`` and ``n_b``, and group count ``n_groups``.

    ``a_ids`` and ``b_ids`` are packed as ``id_type``. ``a_sizes`` and ``b_sizes`` hold the number
    of tokens in each group; if ``written`` is set, they are replaced by a ``groups`` string such as
    ``a1,a2|b1;a3|b2,b3``. Null and empty texts have no tokens, nor do texts that either tokenizer
    fails to round-trip byte for byte. Duplicate rows and rows with a null id each produce a result,
    and empty input produces no rows. Long texts are not chunked, so aligning one takes tens of
    times its size in memory.
    """
    pair_bc = docs.sparkSession.sparkContext.broadcast(pair)

    def align_batch(batch: pa.RecordBatch) -> Columns:
        a, b = sides = pair_bc.value.encode(batch["text"])
        group_ends = find_aligned_groups(
            *_token_end_offsets(sides, pair_bc.value.widths), a.borders
        )
        group_offsets = np.searchsorted(group_ends[0], a.borders, side="right")
        counts = map(np.diff, (a.borders, b.borders, group_offsets))
        ids = map(Tokens.packed, sides, map(len, pair_bc.value.widths))
        if written:
            return (
                batch["doc_id"],
                *counts,
                *ids,
                _format_alignments(a, b, *group_ends, pair_bc.value.numerals),
            )
        sizes = (
            _to_list_array(np.diff(ends, prepend=0), group_offsets)
            for ends in group_ends
        )
        return batch["doc_id"], *counts, *ids, *sizes

    group_schema = (
        "groups STRING" if written else "a_sizes ARRAY<INT>, b_sizes ARRAY<INT>"
    )
    texts = docs.select(document_id(), document_text())
    return map_batches(
        texts, align_batch, f"{_ALIGNED_SCHEMA}, {group_schema}", _MAX_BATCH_BYTES
    )


def count_pairs(aligned: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Count the rows that contain each linked ``a_id`` and ``b_id`` pair, as ``n_docs``.

    ``best`` flags the highest count per A id, including ties. Duplicate rows are each counted.
    """
    widths = pair.widths

    def count_batch(batch: pa.RecordBatch) -> Columns:
        pair_keys, n_docs = np.unique(
            _count_distinct_links(batch, widths)[1], return_counts=True
        )
        return *np.divmod(pair_keys, 2**_ID_BITS), n_docs

    schema = "a_id INT, b_id INT, n BIGINT"
    partial_counts = map_batches(
        aligned.select("a_ids", "b_ids"), count_batch, schema, _MAX_BATCH_BYTES
    )
    counts = partial_counts.groupBy("a_id", "b_id").agg(F.sum("n").alias("n_docs"))
    # Window partitions are bounded: each A id has at most one row per B id.
    max_count = F.max("n_docs").over(Window.partitionBy("a_id"))
    return counts.withColumn("best", col("n_docs") == max_count)


def score_links(
    aligned: DataFrame,
    counts: DataFrame,
    pair: TokenizerPair,
    max_broadcast_pairs: int = 2_000_000,
) -> DataFrame:
    """Replace the token ids of the aligned rows with ``n_links``, ``n_best`` and ``count_sum``.

    ``n_best`` counts the links whose pair is ``best``, and ``count_sum`` sums ``n_docs`` over all
    links. Pairs missing from ``counts`` count as 0. The counts are broadcast if they have at most
    ``max_broadcast_pairs`` rows (17 bytes each) and joined otherwise, with the same result.
    """
    pair_key_expr = f"shiftleft(bigint(a_id), {_ID_BITS}) + b_id AS pair"
    counts = store(counts.selectExpr(pair_key_expr, "n_docs", "best"))
    passthrough_columns = aligned.drop("a_ids", "b_ids", *_SCORE_COLUMNS).columns
    rows = aligned.select(struct(*passthrough_columns).alias("row"), "a_ids", "b_ids")
    score_fn = (
        _score_with_local_counts
        if counts.count() <= max_broadcast_pairs
        else _score_with_join
    )
    return score_fn(rows, counts, pair.widths).select("row.*", *_SCORE_COLUMNS)


def _score_with_local_counts(
    rows: DataFrame, counts: DataFrame, widths: list[np.ndarray]
) -> DataFrame:
    pair_keys, n_docs, best = (column.to_numpy() for column in counts.toArrow().columns)
    # Missing pairs get index -1, which selects the appended defaults.
    lookup = pd.Index(pair_keys), np.append(best, False), np.append(n_docs, 0)
    lookup_bc = rows.sparkSession.sparkContext.broadcast(lookup)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        pair_index, *metrics = lookup_bc.value
        link_keys, offsets = _build_links(batch, widths)
        indices = pair_index.get_indexer(link_keys)
        sums = (np.diff(_prefix_sums(metric[indices])[offsets]) for metric in metrics)
        return batch["row"], np.diff(offsets), *sums

    score_schema = ", ".join(f"{name} BIGINT" for name in _SCORE_COLUMNS)
    schema = f"{rows.select('row').schema.toDDL()}, {score_schema}"
    return map_batches(rows, score_batch, schema, _MAX_BATCH_BYTES)


def _score_with_join(
    rows: DataFrame, counts: DataFrame, widths: list[np.ndarray]
) -> DataFrame:
    def explode_links(batch: pa.RecordBatch) -> Columns:
        row_indices, pair_keys, link_counts = _count_distinct_links(batch, widths)
        return batch["number"].take(row_indices), pair_keys, link_counts

    rows = store(rows.withColumn("number", monotonically_increasing_id()))
    links = map_batches(
        rows.drop("row"), explode_links, "number BIGINT, pair BIGINT, times BIGINT"
    )
    scores = (
        skew_join(links, counts, ["pair"], "left")
        .groupBy("number")
        .agg(
            expr("sum(times) AS n_links"),
            expr("sum(IF(best, times, 0)) AS n_best"),
            expr("sum(times * n_docs) AS count_sum"),
        )
    )
    return (
        rows.select("number", "row")
        .join(scores, "number", "left")
        .fillna(0, list(_SCORE_COLUMNS))
    )


def _build_links(
    batch: pa.RecordBatch, widths: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed id pair of every link, and the offsets that delimit each row's links."""
    a, b = sides = [
        Tokens.unpacked(batch[f"{s}_ids"], len(w)) for s, w in zip("ab", widths)
    ]
    a_indices, b_indices = find_overlapping_tokens(*_token_end_offsets(sides, widths))
    pair_keys = a.ids[a_indices].astype(np.int64) << _ID_BITS | b.ids[b_indices]
    return pair_keys, np.searchsorted(a_indices, a.borders)


def _count_distinct_links(
    batch: pa.RecordBatch, widths: list[np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Return the row index, packed id pair and occurrence count of each row's distinct pairs."""
    pair_keys, offsets = _build_links(batch, widths)
    row_pair_keys = (
        np.repeat(np.arange(len(batch)) << 2 * _ID_BITS, np.diff(offsets)) | pair_keys
    )
    row_pair_keys.sort()
    starts, run_lengths = find_runs(row_pair_keys)
    row_pair_keys = row_pair_keys[starts]
    return row_pair_keys >> 2 * _ID_BITS, row_pair_keys & (4**_ID_BITS - 1), run_lengths


def _words(
    texts: pa.StringArray, no_split_bytes: list[int]
) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts before each space that ends a word, and return the words and per-text offsets.

    It is safe to split after a visible ASCII character or one in U+00C0 to U+07FF, unless its last
    byte is in ``no_split_bytes``.
    """
    text_offsets = _prefix_sums(pc.binary_length(texts).to_numpy())
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8, text_offsets[-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = 2 + np.flatnonzero(data[2:] == 0x20)
    lead, last = data[spaces - 2], data[spaces - 1]
    after_word = ((last > 0x20) & (last < 0x7F)) | ((lead >= 0xC3) & (lead <= 0xDF))
    is_boundary[spaces] = after_word & ~np.isin(last, no_split_bytes)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return _to_string_array(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


def _format_alignments(
    a: Tokens,
    b: Tokens,
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    id_strings: pa.BinaryArray,
) -> pa.StringArray:
    sizes = np.column_stack([np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)])
    from_a = np.repeat(np.tile([True, False], len(sizes)), sizes.ravel())
    indices = np.empty(len(from_a), np.int32)
    indices[np.flatnonzero(from_a)], indices[np.flatnonzero(~from_a)] = (
        4 * a.ids,
        4 * b.ids,
    )
    text_offsets = a.borders + b.borders
    indices[a_ends + b_ends - sizes[:, 1] - 1] += 1
    indices[a_ends + b_ends - 1] += 2
    indices[np.unique(text_offsets)[1:] - 1] += 1
    _, offsets, data = id_strings.take(indices).buffers()
    return _to_string_array(data or b"", np.frombuffer(offsets, np.int32)[text_offsets])


def _token_end_offsets(
    sides: list[Tokens], widths: list[np.ndarray]
) -> list[np.ndarray]:
    return [width.take(tokens.ids).cumsum() for tokens, width in zip(sides, widths)]


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), values.astype(np.int32, copy=False)
    )


def _to_string_array(
    data: np.ndarray | pa.Buffer, offsets: np.ndarray
) -> pa.StringArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)
