"""Array-at-a-time access to text columns: UTF-8 bytes, words and hashes of many
documents at once, without a Python object for each word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nightledger._workers import ship_by_value

ship_by_value(__name__)

# Bytes that separate words: space, tab, line feed, vertical tab, form feed, return.
_GAPS = np.zeros(256, bool)
_GAPS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(29)


def byte_codes(fold_case: bool) -> np.ndarray:
    """A random odd number for each byte value."""
    codes = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> _SHIFT)
    values = values * _MIX
    return values ^ (values >> np.uint64(32))


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Order-sensitive hash of two hashes."""
    return mix(left * _BASE + right)


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base``, kept for the next block."""
    held = _POWERS.get(int(base))
    if held is None or len(held) < count:
        held = np.full(max(count, 5 << 18), base)
        held[0] = 1
        np.multiply.accumulate(held, out=held)
        if count <= 1 << 21:
            _POWERS[int(base)] = held
    return held[:count]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and where each text starts (one more entry
    than there are texts). A NULL is an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or starts[0] == starts[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose texts hold about ``limit`` bytes, so the
    arrays made from them stay small. A longer text comes alone and whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = np.flatnonzero(np.diff(block)) + 1
        for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
            yield batch.slice(start, stop - start)


def word_hashes(data: np.ndarray, starts: np.ndarray, gaps: np.ndarray = _GAPS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, A-Z taken as a-z, and where each text's words start.

    A word is a run of bytes other than ``gaps`` (white space unless given); it never reaches
    into the next text.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    inside = ~gaps[data]
    edges = np.zeros(len(data) + 1, bool)
    edges[starts] = True
    before = np.empty(len(data), bool)
    before[0] = False
    before[1:] = inside[:-1]
    first = np.flatnonzero(inside & (edges[:-1] | ~before))
    after = np.empty(len(data), bool)
    after[-1] = False
    after[:-1] = inside[1:]
    last = np.flatnonzero(inside & (edges[1:] | ~after)) + 1
    return range_hashes(byte_codes(fold_case=True)[data], first, last), np.searchsorted(first, starts)


def range_hashes(codes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of the ranges from ``first`` up to ``last`` of a sequence of byte codes."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(_BASE, len(codes)), out=sums[1:])
    return mix((sums[last] - sums[first]) * _powers(_BASE_INVERSE, len(codes))[np.minimum(first, len(codes) - 1)])


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes (a power of two) that start at each position."""
    hashes = byte_codes(fold_case=False)[data]
    span = 1
    while span < length:
        hashes = combine(hashes[:-span], hashes[span:])
        span *= 2
    return hashes
