"""Byte-level helpers for operators that read whole texts from Arrow batches.

Texts are handled in pieces of about a megabyte, so the arrays a task holds
follow the longest text and not the batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
#: Sums modulo 2^64 can't tell some spans of 512 bytes or more apart, whatever the base.
_LONG_WORD = 256
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Piece:
    """Consecutive rows of a batch: text ``i`` is ``data[ends[i]:ends[i + 1]]``."""

    first: int
    data: np.ndarray
    ends: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.ends) - 1


def pieces(column: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[Piece]:
    """Splits a text or binary column; a null counts as empty."""
    binary = pa.large_binary()
    column = column.cast(pa.large_string()).cast(binary) if pa.types.is_string(column.type) else column.cast(binary)
    if column.null_count:
        column = column.fill_null(b"")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(ends, ends[first] + piece_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Piece(first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
        first = last


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, or of its inverse for ``down``."""
    have = _powers[kind]
    if len(have) < n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        have = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        have[0] = 1
        have = _powers[kind] = np.multiply.accumulate(have)
    return have[:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` derives the hash of any span of bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * power("up", len(data)), out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end, alike wherever they stand.

    Only for spans under 512 bytes; ``word_hashes`` has no such limit.
    """
    return mixed((sums[ends] - sums[starts]) * power("down", len(sums))[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word ``data[start:end]``, of any length; words must not overlap."""
    out = span_hashes(prefix_sums(data), starts, ends)
    for k in np.flatnonzero(ends - starts >= _LONG_WORD):
        out[k] = int.from_bytes(hashlib.blake2b(data[starts[k] : ends[k]], digest_size=8).digest(), "little")
    return out


def words(piece: Piece, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs without separator bytes, and where each text's runs begin.

    ``separator`` says for each byte value whether it parts words; the third
    array has one entry per text and a last one for the end.
    """
    inside = np.zeros(len(piece.data) + 1, bool)
    inside[:-1] = ~separator[piece.data]
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    edge = np.zeros_like(inside)
    edge[piece.ends] = True
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    return starts, ends, np.searchsorted(starts, piece.ends)
