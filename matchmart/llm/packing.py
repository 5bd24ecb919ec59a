"""Pack tokenized documents into training sequences.

Documents are split into chunks, the chunks are hash-partitioned into pools of bounded size, and
each pool is bin-packed into context windows by Karmarkar-Karp differencing. The result depends only
on the input rows, not on their order or partitioning.
"""

import math
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from matchmart.llm.corpus import document_id, document_text
from matchmart.llm.differencing import pack_windows
from matchmart.llm.tasks import Columns, map_groups, map_rows, store
from matchmart.llm.vocabulary import BoundedCache

ID_TYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 600_000

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))


class Encoder:
    """Applies a ``tokenizer.json`` word by word if it drops whitespace, otherwise to whole texts."""

    def __init__(self, path: str) -> None:
        self._source = Path(path).read_text("utf-8")

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as a buffer of ``ID_TYPE`` token ids, without special tokens."""
        words = text.split() if self._drops_white_space else [text]
        return b"".join(map(self._words.__getitem__, words))

    def __getstate__(self) -> dict:
        return {"_source": self._source}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._source)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        sample = b"a  b\tc\n.\x0b.\x0c1\r2 "
        return self._ids(sample) == b"".join(map(self._ids, sample.split()))

    @cached_property
    def _words(self) -> BoundedCache:
        """Per-word token id cache. Uses the fast path if it matches ``_ids`` on sample words."""
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        samples = [
            word.encode()
            for word in (
                _LATIN_LETTERS,
                _LATIN_LETTERS[::-1] + ".,",
                "a.",
                "A,",
                *added_tokens,
            )
        ]
        use_fast_path = all(
            self._plain_word_ids(word) == self._ids(word) for word in samples
        )
        return BoundedCache(
            self._plain_word_ids if use_fast_path else self._ids, WORD_CACHE_SIZE
        )

    @cached_property
    def _plain_word_ids(self) -> Callable[[bytes], bytes]:
        """Fast path for ``_ids``: Latin words skip the slow normalizer and pre-tokenizer steps."""
        tokenizer = self._tokenizer
        tokenize = self._tokenizer.model.tokenize
        if not (tokenizer.normalizer and tokenizer.pre_tokenizer):
            return self._ids
        normalize = tokenizer.normalizer.normalize_str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        translation_table = {
            ord(char): pre_tokenize(normalize(char))[0][0] for char in _LATIN_LETTERS
        }
        suffix_cache = BoundedCache(self._ids, 100)

        def encode_word(word: bytes) -> bytes:
            stem = word.rstrip(b".,")
            if not stem or (letters := stem.decode(errors="replace")).strip(
                _LATIN_LETTERS
            ):
                return self._ids(word)
            token_ids = array(
                "I",
                [token.id for token in tokenize(letters.translate(translation_table))],
            )
            return token_ids.tobytes() + suffix_cache[word[len(stem) :]]

        return encode_word

    def _ids(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return array("I", encoding.ids).tobytes()


def tokenize_and_chunk(
    docs: DataFrame, encoder: Encoder, capacity: int, end_id: int
) -> DataFrame:
    """Return chunks with ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (``ID_TYPE``).

    ``end_id`` is appended to each document's token ids, so a null or empty text yields only that
    id. A document is split only if it exceeds ``capacity``. Duplicate rows and null ids are
    processed like any other row.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    end_id_bytes = np.array(end_id, ID_TYPE).tobytes()

    def chunk_document(doc_id: int | None, text: bytes) -> Iterator[tuple]:
        ids = np.frombuffer(
            broadcast_encoder.value.encode(text) + end_id_bytes, ID_TYPE
        )
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            yield doc_id, start, len(chunk), len(ids), chunk.tobytes()

    schema = "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
    return map_rows(
        docs.select(document_id(), document_text().cast("binary")),
        chunk_document,
        schema,
    )


def pack(chunks: DataFrame, capacity: int, pool_size: int = 2048) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in it, overwriting existing values.

    Requires ``doc_id``, ``start`` and ``length``; other columns are passed through. Each task holds
    about ``pool_size`` chunks in memory at a time. Sequence ids are unique but not consecutive.
    """
    chunks = chunks.drop("sequence_id", "offset")
    rows = store(chunks.select(struct("*").alias("piece"), xxhash64("*").alias("draw")))
    n_pools = max(math.ceil(rows.count() / pool_size), 1)

    def pack_pool(pool_id: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sequence_id = pool_id
        for pool_chunks in _rechunk_arrays(
            2 * pool_size, (batch["piece"] for batch in batches)
        ):
            lengths = pool_chunks.field("length").to_pylist()
            indices, sequence_ids, offsets = [], [], []
            for window in pack_windows(lengths, capacity):
                indices += window
                sequence_ids += [sequence_id] * len(window)
                offsets += accumulate(
                    (lengths[index] for index in window[:-1]), initial=0
                )
                sequence_id += n_pools
            yield pool_chunks.take(indices), sequence_ids, offsets

    pooled = rows.withColumn("pool", pmod("draw", lit(n_pools)))
    schema = f"piece STRUCT<{_format_struct_fields(chunks)}>, sequence_id BIGINT, offset BIGINT"
    packed = map_groups(pooled, "pool", ["draw"], pack_pool, schema)
    return packed.select("piece.*", "sequence_id", "offset")


def layout(docs: DataFrame, encoder: Encoder, capacity: int, end_id: int) -> DataFrame:
    """Tokenize, chunk and pack documents, replacing token ids with an ``ids_crc32`` checksum."""
    chunks = tokenize_and_chunk(docs, encoder, capacity, end_id)
    chunks = chunks.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return pack(chunks, capacity)


def build_sequences(packed: DataFrame, capacity: int, padding_id: int = 0) -> DataFrame:
    """Return each ``sequence_id`` with its chunk ``lengths`` and ``ids`` padded to ``capacity``."""
    padding = np.array(padding_id, ID_TYPE).tobytes()
    sorted_chunks = array_sort(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            col("pieces.length").alias("lengths"),
            rpad(concatenated_ids, capacity * ID_TYPE.itemsize, lit(padding)).alias(
                "ids"
            ),
        )
    )


def _format_struct_fields(df: DataFrame) -> str:
    return ", ".join(f"`{name}`: {dtype}" for name, dtype in df.dtypes)


def _rechunk_arrays(max_size: int, arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Rebatch into arrays of up to ``max_size``. Only duplicate rows make a pool exceed that size."""
    buffer = next(arrays)
    for next_array in arrays:
        buffer = pa.concat_arrays([buffer, next_array])
        while len(buffer) > max_size:
            yield buffer[:max_size]
            buffer = buffer[max_size:]
    yield from (
        buffer[start : start + max_size] for start in range(0, len(buffer), max_size)
    )
