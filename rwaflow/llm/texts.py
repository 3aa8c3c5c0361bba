"""Vectorised text primitives on Arrow string columns: words, lines and span hashes without a Python loop per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Text bytes handled at once; bounds the temporary arrays of a task whatever the batch size. A longer text is handled alone.
SLICE_BYTES = 1 << 19
# Shingle hashes keep this many bits; the rest of a sort key holds the text's index in its slice.
HASH_BITS = 52
SLICE_ROWS = 1 << (64 - HASH_BITS)

WORD = r"[^\x20\x09-\x0D]+"
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = np.random.default_rng(20_240_101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** n modulo 2 ** 64; kept between calls as far as a slice needs them."""
    powers = _powers.get(base)
    if powers is None or len(powers) <= n:
        steps = np.full(max(n, SLICE_BYTES) + 1, base, np.uint64)
        steps[0] = 1
        powers = np.multiply.accumulate(steps)
        if n <= SLICE_BYTES:
            _powers[base] = powers
    return powers[: n + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string or binary column and each row's offsets in them; null rows are empty."""
    column = column.cast(pa.large_binary()) if not pa.types.is_large_binary(column.type) else column
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold at most `size` bytes together."""
    if not batch.num_rows:
        return
    lengths = np.diff(flat(batch.column(column))[1])
    begin = total = 0
    for i, n in enumerate(lengths.tolist()):
        if i > begin and (total + n > size or i - begin >= SLICE_ROWS):
            yield batch.slice(begin, i - begin)
            begin, total = i, 0
        total += n
    yield batch.slice(begin)


def spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each maximal run of bytes outside `breaks`; runs end with their row."""
    inside = ~breaks[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    starts = np.flatnonzero(after & (~before | cut))
    ends = np.flatnonzero(before & (~after | cut))
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


class SpanHash:
    """Hashes of any byte spans of one slice, from one running sum: equal bytes have equal hashes wherever they lie."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * _power(_BASE, len(data))[:-1], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        back = _power(_INVERSE, len(self.sums) - 1)
        return mix((self.sums[ends] - self.sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def windows(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every `size` consecutive items of a row, and the index of each window's first item."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k : k + n]
    first = np.flatnonzero(rows[:n] == rows[size - 1 :])
    return mix(total[first]), first


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each row as sorted 52-bit hashes, all rows in one array, and each row's offsets in it.

    A row with fewer than `size` words has its whole sequence as one shingle; a row without words has none.
    """
    starts, ends, rows = spans(data, offsets)
    hashes = SpanHash(data)(starts, ends)
    shingles, first = windows(hashes, rows, size)
    owner = rows[first]
    count = np.bincount(rows, minlength=len(offsets) - 1)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        begin = np.searchsorted(rows, short)
        total = np.full(len(short), size, np.uint64)
        for k in range(size - 1):
            there = count[short] > k
            total[there] = mix(total[there] * np.uint64(_BASE) + hashes[begin[there] + k])
        shingles, owner = np.concatenate([shingles, total]), np.concatenate([owner, short])
    keys = np.sort((owner.astype(np.uint64) << np.uint64(HASH_BITS)) | (shingles >> np.uint64(64 - HASH_BITS)))
    if len(keys):
        keys = keys[np.append(True, keys[1:] != keys[:-1])]
    bounds = np.searchsorted(keys, np.arange(len(offsets), dtype=np.uint64) << np.uint64(HASH_BITS)) if len(offsets) <= SLICE_ROWS else np.append(np.searchsorted(keys, np.arange(SLICE_ROWS, dtype=np.uint64) << np.uint64(HASH_BITS)), len(keys))
    return keys & np.uint64((1 << HASH_BITS) - 1), bounds
