"""Byte-level BPE encoding by backtracking, and the matching decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own text, so merges do not need to be replayed. The encoder takes the longest token at the
current position, tries shorter ones while the pair is incompatible, and backtracks if none is
compatible. Failed positions are never revisited, which keeps the running time linear.
"""

import json
import math
import re
from array import array
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce
from tokenizers.pre_tokenizers import ByteLevel

from matchmart.llm.arrays import concat_ranges
from matchmart.llm.corpus import document_id, document_text
from matchmart.llm.tasks import Columns, map_batches
from matchmart.llm.vocabulary import BoundedCache

WORD_CACHE_SIZE = 600_000
PAIR_CACHE_SIZE = 200_000

# Unicode White_Space characters. No token spans a boundary from non-whitespace to whitespace.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD_PATTERN = re.compile(
    f"[{_WHITESPACE_CHARS}]*[^{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+"
)

# Vocabularies map printable bytes to themselves and all other bytes to code points from U+0100.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
_CODE_POINT_TO_BYTE = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), 256)
)


class BytePairCodec:
    """Encoder and decoder for a ``tokenizer.json``. Lookup tables are built lazily per process."""

    def __init__(self, path: str) -> None:
        self._source = Path(path).read_text("utf-8")
        _check_supported(json.loads(self._source))

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids. Added tokens that appear in the text map to their own ids."""
        return np.frombuffer(self._encoder.encode(text), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        token_bytes, offsets = self._offset_table
        ids = ids[(ids >= 0) & (ids < len(offsets) - 1)]
        starts = offsets[ids]
        data = token_bytes[concat_ranges(starts, offsets[ids + 1] - starts)]
        return data.tobytes().decode("utf-8", "replace")

    def __getstate__(self) -> dict:
        return {"_source": self._source}

    @cached_property
    def _encoder(self) -> "_Encoder":
        return _Encoder(json.loads(self._source))

    @cached_property
    def _offset_table(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens concatenated in id order, and each token's start offset."""
        config = json.loads(self._source)
        bytes_by_id = {
            token_id: token.translate(_CODE_POINT_TO_BYTE).encode("latin-1", "replace")
            for token, token_id in config["model"]["vocab"].items()
        }
        bytes_by_id |= {
            added["id"]: added["content"].encode() for added in config["added_tokens"]
        }
        token_bytes = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
        return np.frombuffer(b"".join(token_bytes), np.uint8), np.cumsum(
            [0, *map(len, token_bytes)]
        )


def encode(docs: DataFrame, codec: BytePairCodec, decoded: bool = False) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, including duplicates and null ``doc_id``s.

    Null or empty text yields an empty array. If ``decoded`` is true, a ``decoded`` column holds the
    round-tripped text, computed in the same pass over the data.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = [broadcast_codec.value.encode(text) for text in batch["text"].to_pylist()]
        decoded_columns = (
            [[broadcast_codec.value.decode(row) for row in ids]] if decoded else []
        )
        return batch["doc_id"], ids, *decoded_columns

    schema = "doc_id BIGINT, ids ARRAY<INT>" + (", decoded STRING" if decoded else "")
    return map_batches(
        docs.select(document_id(), document_text()), encode_batch, schema
    )


def decode(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``doc_id`` and decoded ``text`` per row. Null arrays and null token ids add no text."""
    broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(codec)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        rows = (row.values.drop_null().to_numpy() for row in batch["ids"])
        return batch["doc_id"], [broadcast_codec.value.decode(ids) for ids in rows]

    ids = coalesce("ids", F.array()).cast("array<int>").alias("ids")
    return map_batches(
        encoded_df.select(document_id(), ids),
        decode_batch,
        "doc_id BIGINT, text STRING",
    )


class _Encoder:
    def __init__(self, config: dict) -> None:
        vocabulary = config["model"]["vocab"]
        self._merge_rank: dict[tuple[int, int], int] = {}
        self._made_by: dict[int, tuple[int, int, int]] = {}
        reachable = {char: vocabulary[char] for char in ByteLevel.alphabet()}
        for rank, (first, second) in enumerate(_parse_merges(config)):
            if (
                first in reachable
                and second in reachable
                and first + second not in reachable
            ):
                pair = reachable[first], reachable[second]
                if self._stay_apart(pair):
                    token_id = reachable[first + second] = vocabulary[first + second]
                    self._merge_rank[pair], self._made_by[token_id] = rank, (
                        rank,
                        *pair,
                    )

        # Each match is (token id, length, match for the longest proper prefix that is a token).
        self._matcher = ahocorasick.Automaton()
        for token in sorted(reachable, key=len):
            prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
            prefix_match = next(
                (self._matcher.get(p) for p in prefixes if p in reachable), None
            )
            self._matcher.add_word(token, (reachable[token], len(token), prefix_match))
        self._matcher.make_automaton()

        self._added = {
            added["content"]: added["id"] for added in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Character classes depend on the Unicode version, so use the tokenizer's own pre-tokenizer
        # to split words into runs of letters, digits and other characters.
        self._splitter = ByteLevel(add_prefix_space=False)
        self._compatible = BoundedCache(self._stay_apart, PAIR_CACHE_SIZE)
        self._words = BoundedCache(self._encode_word, WORD_CACHE_SIZE)

    def encode(self, text: str) -> bytes:
        parts = self._added_pattern.split(text)
        parts[::2] = [
            b"".join(map(self._words.__getitem__, _WORD_PATTERN.findall(p)))
            for p in parts[::2]
        ]
        parts[1::2] = [
            array("i", [self._added[token]]).tobytes() for token in parts[1::2]
        ]
        return b"".join(parts)

    def _encode_word(self, word: str) -> bytes:
        token_ids = array("i")
        for pretoken, _ in self._splitter.pre_tokenize_str(word):
            token_ids.extend(self._backtrack(pretoken))
        return token_ids.tobytes()

    def _backtrack(self, pretoken: str) -> list[int]:
        longest_matches = [None] * (len(pretoken) + 1)
        for end_index, match in self._matcher.iter(pretoken):
            longest_matches[end_index + 1 - match[1]] = match

        stack = []
        dead_ends = set()
        pos = 0
        match = longest_matches[0]
        while match:
            token_id, length, prefix_match = match
            if pos + length not in dead_ends and (
                not stack or self._compatible[stack[-1][0], token_id]
            ):
                stack.append(match)
                pos += length
                match = longest_matches[pos]
            elif prefix_match:
                match = prefix_match
            else:
                dead_ends.add(pos)
                match = stack.pop()
                pos -= match[1]
        return [token_id for token_id, _, _ in stack]

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Return whether BPE forms both tokens without a merge crossing their boundary.

        Undoes the tokens' own merges in reverse order. For equal ranks, BPE merges the left first.
        """
        (left, right), rank_limit = pair, math.inf
        while self._merge_rank.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self._made_by.get(left, (-1, left, left))
            right_rank, right_prefix, _ = self._made_by.get(right, (-1, right, right))
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False


def _parse_merges(config: dict) -> list[list[str]]:
    return [
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type", "BPE"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            added[option]
            for added in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")
    known_tokens = set(ByteLevel.alphabet())
    for first, second in _parse_merges(config):
        if first not in known_tokens or second not in known_tokens:
            raise ValueError(
                f"The merge of {first!r} and {second!r} comes before its parts."
            )
        known_tokens.add(first + second)
