"""Words of Arrow text columns as numpy hashes, for operators that compare word sequences.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Texts are read straight from the column's buffers, so no Python object
is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[~_IS_WORD] = 0
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_tables: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables.get("up", ())) < n:
        size = max(n, _PIECE + (1 << 16))
        _tables["up"] = _powers(_BASE, size)
        _tables["down"] = _powers(pow(_BASE, -1, 2**64), size)
    return _tables["up"], _tables["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose ``column`` holds about ``max_bytes`` (one row at least)."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // max_bytes
    cuts = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset of each text in them; null reads as empty."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, and the index of each text's first word (one more at the end)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    is_word = _IS_WORD[data]
    starts_here = is_word.copy()
    starts_here[1:] &= ~is_word[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    starts_here[firsts] = is_word[firsts]
    starts = np.flatnonzero(starts_here)
    codes = _CODES[_LOWER] if lower else _CODES
    out = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(starts, starts[a] + _PIECE)))
        end = starts[b] if b < len(starts) else len(data)
        up, down = _power_tables(int(end - starts[a]))
        values = codes[data[starts[a] : end]] * up[: end - starts[a]]
        at = starts[a:b] - starts[a]
        out[a:b] = np.add.reduceat(values, at) * down[at]
        a = b
    return mix(out), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash per window of ``k`` words inside each text, and each text's first window.

    A text of fewer words than ``k``, but at least one, has its whole sequence as its
    only window.
    """
    n = np.diff(bounds)
    short = (n > 0) & (n < k)
    count = np.where(short, 1, np.maximum(n - k + 1, 0))
    first = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(first[-1]) + np.repeat(bounds[:-1] - first[:-1], count)
    padded = np.concatenate([words, np.zeros(k, np.uint64)])
    room = np.repeat(n, count) if short.any() else None
    total = np.zeros(len(at), np.uint64)
    for j in range(k):
        part = padded[at + j]
        if room is not None:
            part = np.where(room > j, part, np.uint64(0))
        total = mix(total + part + np.uint64(j + 1))
    return total, first
