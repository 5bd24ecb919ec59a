"""Tokenizer adapters that map token ids to bytes, so different tokenizations can be aligned."""

import json
import re
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

_BEFORE_SPACE = re.compile(rb".(?= )", re.S)
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_WORDS_PER_CHUNK = 64
# Pre-tokenization pattern that byte-level tokenizers apply before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


class ByteTokenizer(ABC):
    """A tokenizer that is pickled with its file content, so workers do not need the file.

    ``token_bytes`` maps each id to its bytes, and ``widths`` to its byte length. A space starts a
    new token unless it follows one of the bytes in ``before_spaces``.
    """

    def __init__(self, path: str) -> None:
        self.content = Path(path).read_bytes()
        tokens = self._list_tokens()
        self.token_bytes = pa.array(tokens, pa.binary())
        self.widths = np.array([len(token) for token in tokens])
        self.before_spaces = {
            byte[0] for token in tokens for byte in _BEFORE_SPACE.findall(token)
        }

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_")
        }

    def spell_each(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each space-prefixed text, giving an empty list if it does not round-trip."""

        def encode_lossless(text: str) -> list[int]:
            ids = self._encode(text)
            return ids if self._joined(np.array(ids, np.int32)) == text.encode() else []

        return pa.array(
            [encode_lossless(text) for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    def spell_plain(self, words: pa.StringArray) -> pa.ListArray:
        """Batched ``spell_each`` for short words below U+0800 whose boundaries no token spans."""
        data, offsets = _get_data_and_offsets(words)
        chunk_ranges = pairwise([*offsets[:-1:_WORDS_PER_CHUNK].tolist(), len(data)])
        encoded = (
            self._encode_plain(data[start:end].decode()) for start, end in chunk_ranges
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        if self._joined(ids) != data:
            return self.spell_each(words)
        token_offsets = np.searchsorted(
            self.widths.take(ids).cumsum(), offsets, side="right"
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def _joined(self, ids: np.ndarray) -> bytes:
        return _get_data_and_offsets(self.token_bytes.take(ids))[0]

    def _encode_plain(self, text: str) -> list[int]:
        return self._encode(text)

    @abstractmethod
    def _encode(self, text: str) -> list[int]:
        """Encode a space-prefixed text, treating special tokens as plain text."""

    @abstractmethod
    def _list_tokens(self) -> list[bytes]:
        """Return the bytes of each token, indexed by id."""


class ByteLevelTokenizer(ByteTokenizer):
    """A byte-level tokenizer loaded from a Hugging Face ``tokenizers`` file."""

    def __init__(self, path: str) -> None:
        super().__init__(path)
        self.merges_by_id = _is_standard_bpe(json.loads(self.content))

    @cached_property
    def _model(self) -> Tokenizer:
        model = Tokenizer.from_buffer(self.content)
        model.encode_special_tokens = True
        model.no_truncation()
        model.no_padding()
        return model

    @cached_property
    def _by_rank(self) -> Encoding:
        ranks = {token: rank for rank, token in enumerate(self.token_bytes.to_pylist())}
        return Encoding(
            "own", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
        )

    def _encode(self, text: str) -> list[int]:
        return self._model.encode(text, add_special_tokens=False).ids

    def _encode_plain(self, text: str) -> list[int]:
        """Encode with tiktoken's rank-based merging where possible, as it is several times faster.

        The two libraries agree on long-established Unicode scripts.
        """
        return (
            self._by_rank.encode_ordinary(text)
            if self.merges_by_id
            else self._encode(text)
        )

    def _list_tokens(self) -> list[bytes]:
        """Decode the vocabulary to bytes.

        Entries store visible bytes as themselves and map the others, in order, to U+0100 onwards.
        """
        escaped_bytes = [
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(escaped_bytes, 0x100))
        entries = map(self._model.id_to_token, range(self._model.get_vocab_size()))
        return [
            entry.translate(byte_decoder).encode("latin-1", "replace")
            for entry in entries
        ]


class SentencePieceTokenizer(ByteTokenizer):
    """A tokenizer loaded from a SentencePiece model file."""

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    def _encode(self, text: str) -> list[int]:
        """Encode without the leading space, which the model adds itself except to empty text."""
        return self._model.encode(text[1:]) or [self._model.piece_to_id(_SPACE_MARK)]

    def _list_tokens(self) -> list[bytes]:
        """Decode the pieces, which store a space as U+2581 and a single byte as ``<0xHH>``."""

        def decode_piece(token_id: int) -> bytes:
            piece = self._model.id_to_piece(token_id)
            if self._model.is_byte(token_id):
                return bytes.fromhex(piece[3:5])
            return piece.replace(_SPACE_MARK, " ").encode()

        return [
            decode_piece(token_id) for token_id in range(self._model.get_piece_size())
        ]


def _is_standard_bpe(config: dict) -> bool:
    """Check that a config applies only byte-level pre-tokenization and merges in token id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model.get("merges", ())]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        == ("ByteLevel", True)
        and all(token["special"] for token in config["added_tokens"])
        and bool(merged_tokens)
        and all(
            model["vocab"].get(token) == rank
            for rank, token in enumerate(merged_tokens, 256)
        )
    )


def _get_data_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated values of an unsliced array and the offsets that delimit them."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
    return (data[: offsets[-1]].to_pybytes() if offsets[-1] else b""), offsets
