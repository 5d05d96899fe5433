"""Words of text columns: shared definitions and vectorised hashing.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. The numpy half works on the UTF-8
bytes of an Arrow string column, many documents at a time, inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE = 1 << 21
WHITE = " \t\n\x0b\f\r"

_SPACE = np.zeros(256, bool)
_SPACE[list(WHITE.encode())] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93  # odd, so it has an inverse modulo 2**64
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def mix(h: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit hashes (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


_LETTER = mix(np.arange(1, 257, dtype=np.uint64))


def _power(kind: str, n: int) -> np.ndarray:
    """Powers 0..n of the base ("up") or of its inverse ("down"), kept for reuse."""
    if len(_powers[kind]) <= n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(n + 1, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind]


def is_space(data: np.ndarray) -> np.ndarray:
    return _SPACE[data]


def text_blocks(column: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows of about ``limit`` bytes.

    ``offsets`` has one more entry than the run has rows. Null counts as empty;
    a text above the limit comes whole, alone in its block.
    """
    column = column.fill_null("").cast(pa.large_string())
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, len(column))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word, and for each document the number of its first word
    (with the total behind it)."""
    solid = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.empty(len(data), bool)
    before[:1], before[1:] = False, solid[:-1]
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    after = np.empty(len(data), bool)
    after[-1:], after[:-1] = False, solid[1:]
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """64-bit hash of the bytes of each span (a word, a line), with A-Z lower-cased unless told otherwise.

    Spans come in order. Long texts are hashed in pieces of about ``PIECE`` bytes, cut between spans.
    """
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        end = max(first + 1, int(np.searchsorted(ends, starts[first] + PIECE, "right")))
        begin, n = starts[first], int(ends[end - 1] - starts[first])
        piece = data[begin:begin + n]
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_LETTER[_LOWER[piece] if lower else piece] * _power("up", n)[:n], out=total[1:])
        at = starts[first:end] - begin
        out[first:end] = mix((total[ends[first:end] - begin] - total[at]) * _power("down", n)[at])
        first = end
    return out


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words (order matters)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + words[k:k + n]
    return mix(out)


def _count(column: pa.Array) -> pa.Array:
    counts = [np.diff(word_bounds(data, offsets)[2]) for _, data, offsets in text_blocks(column)]
    return pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))


def word_count(text: Column) -> Column:
    """Number of words; 0 for null. Counted on Arrow batches, at half the cost of a regular expression."""
    return F.arrow_udf(_count, "long")(text)
