"""Words, lines and their hashes over the texts of an Arrow batch, without a Python loop per row.

The texts of a batch are one array of UTF-8 bytes plus row offsets.  A span is
a half-open byte range; spans never cross rows.  Hashes are 64-bit polynomial
sums, so the hash of any span or window comes from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_VALUES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_POWERS: dict[int, np.ndarray] = {}
_CHUNK = 1 << 20

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32
_b = np.arange(256)
#: Letters a-z, digits and every byte of a non-ASCII character, after folding A-Z.
ALNUM = (_b >= 0x80) | ((_b >= 0x30) & (_b < 0x3A)) | ((_b >= 0x61) & (_b < 0x7B)) | ((_b >= 0x41) & (_b < 0x5B))


def blocks(column: pa.Array, limit: int = 4 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for runs of rows of about ``limit`` bytes.

    A longer text is a run of its own.  A null text is an empty one.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) else b"")
    column = column.cast(pa.large_binary())
    n = len(column)
    if not n:
        return
    _, at, data = column.buffers()
    at = np.frombuffer(at, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield first, end, data[at[first] : at[end]], at[first : end + 1] - at[first]
        first = end


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of True that stay within a row: starts, ends, and each row's first span (plus the total)."""
    n = len(inside)
    start, last = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    start[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    if len(_POWERS.get(base, ())) < n:
        row = np.full(max(n, _CHUNK + 1), base, np.uint64)
        row[0] = 1
        _POWERS[base] = np.multiply.accumulate(row)
    return _POWERS[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(pow(base, -1, 2**64), len(values) + 1)[starts])


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lane: int = 0) -> np.ndarray:
    """One hash per byte span; ``lane`` 1 is independent of lane 0."""
    out = np.zeros(len(starts), np.uint64)
    values, i = (_VALUES if lane == 0 else mix(_VALUES)), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _CHUNK, "right")))
        lo = starts[i]
        out[i:j] = _sums(values[data[lo : ends[j - 1]]], starts[i:j] - lo, ends[i:j] - lo, _BASES[lane])
        i = j
    return out


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each ``size`` consecutive word hashes, at the window's first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    at = np.arange(n)
    return _sums(words, at, at + size, 0xA24BAED4963EE407)


def window_rows(first: np.ndarray, size: int) -> np.ndarray:
    """True at each word (of those hash_windows covers) whose window ends within its row."""
    n = max(0, int(first[-1]) - size + 1)
    return np.repeat(first[1:], np.diff(first))[:n] >= np.arange(size, size + n)


def row_sums(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` over each row's words."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
