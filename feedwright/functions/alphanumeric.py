"""Random strings of digits and ASCII letters."""

from __future__ import annotations

import hashlib
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ALPHABET = string.digits + string.ascii_uppercase + string.ascii_lowercase

# Up to this length, one expression per character compiles to faster code than a loop does.
_UNROLLED_LENGTH = 16

# The five primes from the XXH64 specification, and the initial seed that Spark uses.
_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
_SPARK_HASH_SEED = 42


def random_alphanumeric(
    length: int | Column, key: Column | None = None, seed: int = 0
) -> Column:
    """Return a string of ``length`` characters sampled uniformly from ``ALPHABET``.

    With a ``key``, the result is deterministic and reproducible outside Spark: character ``i`` is
    indexed by the first eight hex digits of ``md5("<seed>:<key>:<i>")`` modulo 62. It is independent
    of row order and partitioning, so task retries produce the same value. A null key returns null.
    Without a key, the result is non-deterministic.
    """
    if isinstance(length, int) and length < 0:
        raise ValueError(f"length must not be negative, got {length}")
    if key is None:
        if not isinstance(length, int):
            raise ValueError("a length that varies by row needs a key")
        return F.randstr(length)
    prefix = F.concat(F.lit(f"{seed}:"), key.cast("string"), F.lit(":"))
    if isinstance(length, int) and 0 < length <= _UNROLLED_LENGTH:
        return F.concat(*(_random_char(prefix, F.lit(i)) for i in range(length)))
    length_col = F.lit(length)
    characters = F.transform(
        F.sequence(F.lit(0), length_col - 1), lambda i: _random_char(prefix, i)
    )
    return F.when(
        key.isNotNull(),
        F.when(length_col > 0, F.array_join(characters, "")).when(length_col == 0, ""),
    )


def generate_alphanumeric_for_key(length: int, key: object, seed: int = 0) -> str:
    """The string that ``random_alphanumeric`` gives for ``key``, for code that runs in Python."""
    digests = (
        hashlib.md5(f"{seed}:{key}:{i}".encode(), usedforsecurity=False).digest()
        for i in range(length)
    )
    return "".join(
        ALPHABET[int.from_bytes(digest[:4], "big") % len(ALPHABET)]
        for digest in digests
    )


def counter_string(length: int | Column, counter: Column, seed: int) -> Column:
    """Cheaply derive a string from a record counter, using ``xxhash64(seed, counter, i)`` for character ``i``."""

    def char_at(position: Column) -> Column:
        hash_value = F.xxhash64(
            F.lit(seed).cast("long"), counter.cast("long"), position.cast("long")
        )
        return F.substr(
            F.lit(ALPHABET),
            (F.pmod(hash_value, F.lit(len(ALPHABET))) + 1).cast("int"),
            F.lit(1),
        )

    if isinstance(length, int) and length <= _UNROLLED_LENGTH:
        return F.concat(F.lit(""), *(char_at(F.lit(i)) for i in range(length)))
    return F.array_join(
        F.transform(
            F.array_repeat(F.lit(0), length), lambda _, position: char_at(position)
        ),
        "",
    )


def generate_counter_strings(length: int, counters: np.ndarray, seed: int) -> pa.Array:
    """Compute ``counter_string`` for an array of counters, vectorized to avoid a per-row Python loop."""
    seed_hash = _xxhash64(
        np.array([seed], np.int64), np.array([_SPARK_HASH_SEED], np.uint64)
    )
    hashes = _xxhash64(np.arange(length), _xxhash64(counters, seed_hash)[:, None]).view(
        np.int64
    )
    characters = np.frombuffer(ALPHABET.encode(), np.uint8)[hashes % len(ALPHABET)]
    offsets = np.arange(len(counters) + 1, dtype=np.int32) * np.int32(length)
    return pa.StringArray.from_buffers(
        len(counters), pa.py_buffer(offsets), pa.py_buffer(characters.ravel())
    )


def _xxhash64(values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Compute the XXH64 hash of each 8-byte value."""
    p1, p2, p3, p4, p5 = map(np.uint64, _XXH64_PRIMES)
    lane = values.astype(np.uint64) * p2
    state = (seeds + p5 + 8) ^ (lane << 31 | lane >> 33) * p1
    state = (state << 27 | state >> 37) * p1 + p4
    state = (state ^ state >> 33) * p2
    state = (state ^ state >> 29) * p3
    return state ^ state >> 32


def _random_char(prefix: Column, position: Column) -> Column:
    digest = F.md5(F.concat(prefix, position.cast("string")))
    hash_value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.substr(
        F.lit(ALPHABET), (hash_value % len(ALPHABET) + 1).cast("int"), F.lit(1)
    )
