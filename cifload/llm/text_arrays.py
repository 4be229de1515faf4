"""Vectorised word hashing over Arrow text columns, shared by the operators that compare words.

A text column is handled as one byte array, so that cutting and hashing words costs a few numpy
passes instead of a Python object per word. A word's hash is a polynomial in its bytes. Modulo a power of two
alone some long words of two letters would collide whatever the base, so each hash also takes in the value of
another polynomial modulo a prime.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes between words: space and tab to carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes between words made of letters, digits and all non-ASCII characters (after lower-casing).
PUNCTUATION = np.zeros(256, dtype=bool)
PUNCTUATION[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True

_RANDOM = np.random.default_rng(20240607)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_PRIME = 2**31 - 1
_PRIME_BASE = 1_220_703_125
_PRIME_INVERSE = pow(_PRIME_BASE, -1, _PRIME)
_PRIME_VALUES = _RANDOM.integers(1, _PRIME, 256, dtype=np.uint64)
_powers: dict[tuple[int, int], np.ndarray] = {}


def _power_table(base: int, size: int, modulus: int = 2**64) -> np.ndarray:
    """The powers of the base from 0 on, at least `size` of them."""
    table = _powers.get((base, modulus), np.ones(1, np.uint64))
    while len(table) < size:
        more = table * np.uint64(pow(base, len(table), modulus))
        table = np.concatenate([table, more if modulus == 2**64 else more % np.uint64(modulus)])
    _powers[base, modulus] = table
    return table


def free_memory() -> None:
    """Give this worker's freed memory back to the system: Spark keeps idle workers beside the next stages."""
    _powers.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in GNU's C library
    if trim:
        trim(0)


def freeing(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """A function for mapInArrow that frees its worker's memory at its end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        free_memory()

    return run


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column (null as empty) and where each text starts, with the end last."""
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    ends = ends.astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = 4 << 20, rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of at most `rows` rows and `limit` text bytes (or one longer text), to
    bound memory."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = min(start + rows, max(start + 1, int(np.searchsorted(ends, before + limit, side="right"))))
        yield batch.slice(start, stop - start)
        start = stop


def _sums(terms: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(terms) + 1, dtype=np.uint64)
    np.cumsum(terms, out=sums[1:])
    return sums


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of each span of bytes: modulo 2 to the 64, and modulo a prime of 31 bits."""
    sums = _sums(_BYTE_VALUES[data] * _power_table(_BASE, len(data))[:len(data)])
    whole = (sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data) + 1)[starts]
    prime = np.uint64(_PRIME)
    # Each term is below 2 to the 31, so the sums over a batch are exact.
    sums = _sums(_PRIME_VALUES[data] * _power_table(_PRIME_BASE, len(data), _PRIME)[:len(data)] % prime)
    rest = (sums[ends] - sums[starts]) % prime * _power_table(_PRIME_INVERSE, len(data) + 1, _PRIME)[starts] % prime
    return whole, rest


def hash_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of each whole text, case included: one of 64 bits and one of 32."""
    data, bounds = text_bytes(texts)
    whole, rest = _hash_spans(data, bounds[:-1], bounds[1:])
    return mix(whole), rest.astype(np.uint32)


def hash_words(texts: pa.Array, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z lower-cased, in order, and where each text's words start."""
    data, bounds = text_bytes(texts)
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~separators[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    opens[edges] = inside[edges + 1]  # a text's first byte never continues the text before it
    closes[edges - 1] = inside[edges]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    whole, rest = _hash_spans(data, starts, ends)
    return mix(whole ^ mix(rest)), np.searchsorted(starts, bounds)
