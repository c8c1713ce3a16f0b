"""Byte-level BPE: encode text to token ids and decode it back, using tiktoken with a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.columns import BlockFunction, sanitize_text, with_block_columns

# The pre-tokenizer that GPT-2 style rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Safe split points, which no SPLIT_PATTERN match spans or looks past: the start of a whitespace
# run, and punctuation that follows a letter or digit.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]|(?<=[^\W_])[.,;:!?、。，]")

# Unicode White_Space characters. On a very long run, the lookahead in SPLIT_PATTERN overflows the stack of tiktoken's
# regex engine. Such a run is a single pre-token, except that its last character goes with any text that follows.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_WHITESPACE_MIN_CHARS = 1 << 16
_LONG_WHITESPACE_RUN = re.compile(
    rf"(?<![{_WHITESPACE_CHARS}])([{_WHITESPACE_CHARS}]{{{_LONG_WHITESPACE_MIN_CHARS},}})(?![^{_WHITESPACE_CHARS}])"
)

_TOKEN_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a rank file. They are serialized with the tasks, so only the driver needs the file."""

    rank_file: bytes

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        return cls(Path(path).read_bytes())

    def ranks(self) -> dict[bytes, int]:
        entries = (line.split() for line in self.rank_file.splitlines() if line)
        return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    round_trip: bool = False,
    chunk_chars: int = 16_384,
    text_col: str = "text",
) -> DataFrame:
    """Add ``tokens``, the ids packed as little-endian 32-bit integers in one binary value, and ``n_tokens``.

    Trainers can memory-map this layout. Long texts are encoded in chunks of about ``chunk_chars``
    characters, but the ids match tiktoken's output for the whole text. Special token strings are
    encoded as ordinary text. ``round_trip`` also adds ``decoded``, the bytes decoded from the ids, in
    the same pass. Null or empty text produces no tokens. All rows are kept, including duplicates,
    and empty input produces empty output.
    """

    def create_encoder() -> BlockFunction:
        codec = _Codec(vocabulary, chunk_chars)

        def encode_block(texts: pa.Array) -> Mapping[str, object]:
            ids = [codec.encode(text) for text in texts.to_pylist()]
            columns = {
                "tokens": [row.tobytes() for row in ids],
                "n_tokens": [len(row) for row in ids],
            }
            return (
                columns | {"decoded": [codec.decode(row) for row in ids]}
                if round_trip
                else columns
            )

        return encode_block

    schema = "tokens BINARY, n_tokens BIGINT" + (
        ", decoded BINARY" if round_trip else ""
    )
    return with_block_columns(docs, sanitize_text(text_col), schema, create_encoder)


def decode_documents(
    docs: DataFrame, vocabulary: Vocabulary, *, tokens_col: str = "tokens"
) -> DataFrame:
    """Add ``decoded``, the raw bytes of each row's tokens.

    The result is binary rather than a string because a token slice may start or end mid-character. Null
    tokens decode to empty bytes. A value with a truncated or unknown token id decodes to null.
    """

    def create_decoder() -> BlockFunction:
        codec = _Codec(vocabulary)
        return lambda packed: {
            "decoded": [codec.decode_packed(value) for value in packed.to_pylist()]
        }

    return with_block_columns(
        docs, F.coalesce(tokens_col, F.lit(b"")), "decoded BINARY", create_decoder
    )


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split ``text`` at the first safe boundary after every ``chunk_chars`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class _Codec:
    def __init__(self, vocabulary: Vocabulary, chunk_chars: int = 16_384) -> None:
        self._ranks = vocabulary.ranks()
        self._chunk_chars = chunk_chars
        self._encoding = self._splitting_by(SPLIT_PATTERN)
        self._whole_pieces: tiktoken.Encoding | None = None

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate(
            [
                self._encode_chunk(chunk)
                for chunk in split_at_safe_boundaries(text, self._chunk_chars)
            ]
        )

    def decode(self, ids: np.ndarray) -> bytes:
        step = self._chunk_chars
        return b"".join(
            self._encoding.decode_bytes(ids[i : i + step].tolist())
            for i in range(0, len(ids), step)
        )

    def decode_packed(self, packed: bytes) -> bytes | None:
        if len(packed) % _TOKEN_DTYPE.itemsize:
            return None
        try:
            return self.decode(np.frombuffer(packed, _TOKEN_DTYPE))
        except KeyError:
            return None

    def _encode_chunk(self, chunk: str) -> np.ndarray:
        """Encode a chunk. Except for long whitespace runs, tiktoken pre-tokenizes it with its own Unicode classes."""
        prefix, *parts = (
            _LONG_WHITESPACE_RUN.split(chunk)
            if len(chunk) >= _LONG_WHITESPACE_MIN_CHARS
            else [chunk]
        )
        ids = self._encoding.encode_ordinary(prefix)
        for whitespace, text in zip(parts[0::2], parts[1::2]):
            self._whole_pieces = self._whole_pieces or self._splitting_by(r"(?s).+")
            ids += self._whole_pieces.encode_ordinary(
                whitespace
            ) + self._encoding.encode_ordinary(text)
        return np.array(ids, _TOKEN_DTYPE)

    def _splitting_by(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )
