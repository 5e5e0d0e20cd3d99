"""Text columns as flat NumPy arrays, and hashes of words and byte strings.

Arrow batches are cut into slices of whole documents with about
``SLICE_BYTES`` of text, so memory stays bounded whatever the batch size; one
document is the smallest slice. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
BASE = 0xD1342543DE82EF95
INVERSE = pow(BASE, -1, 1 << 64)
GOLDEN = np.uint64(0x9E3779B97F4A7C15)

_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits of the hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN)
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) <= n:
        have = np.full(max(n + 1, 2 * SLICE_BYTES), base & (2**64 - 1), dtype=np.uint64)
        have[0] = 1
        have = np.cumprod(have)
        _powers[base] = have
    return have[: n + 1]


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes in one array, and where each text starts in it (one more entry ends the last)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``size`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hash`` gets the hash of any span."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data))[: len(data)], out=out[1:])
    return out


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Equal for equal byte strings, wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word (bytes between ASCII white space), and each text's number of words."""
    n = len(at) - 1
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(n, np.int64)
    word = ~SPACE[data]
    filled = np.flatnonzero(at[1:] > at[:-1])
    first, last = np.zeros(len(data), bool), np.zeros(len(data), bool)
    first[at[:-1][filled]] = True
    last[at[1:][filled] - 1] = True
    starts = np.flatnonzero(word & (first | ~np.concatenate([[False], word[:-1]])))
    ends = np.flatnonzero(word & (last | ~np.concatenate([word[1:], [False]]))) + 1
    counts = np.diff(np.searchsorted(starts, at))
    return span_hash(prefix_hash(data), starts, ends), counts


def shingles(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, text by text, and each text's number of them.

    A text with fewer words gives its whole sequence as one; one without words gives none.
    """
    first = np.cumsum(counts) - counts
    out_counts = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    total = int(out_counts.sum())
    out_first = np.cumsum(out_counts) - out_counts
    where = np.repeat(first - out_first, out_counts) + np.arange(total)
    length = np.repeat(np.minimum(counts, size), out_counts)
    h = np.zeros(total, np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for i in range(size):
        h = np.where(i < length, mix(h * GOLDEN + padded[where + i]), h)
    return h, out_counts


def distinct_sorted(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, and their number."""
    ends = np.cumsum(counts)
    values = values.copy()
    for a, b in zip(ends - counts, ends, strict=True):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[(ends - counts)[counts > 0]] = True
    return values[new], np.diff(np.concatenate([[0], np.cumsum(new)])[np.concatenate([[0], ends])])
