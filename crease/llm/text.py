"""Vectorised word handling for Arrow batches of texts.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; UTF-8 keeps those byte values for those
characters alone, so bytes and characters agree.  All functions work on the
bytes of several texts at once and never look across text ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# A random 64-bit value per byte, and an odd multiplier with its inverse, for
# prefix sums from which the hash of any substring follows by subtraction.
BYTE_CODES = np.random.default_rng(20240607).integers(1, 2**64, 256, dtype=np.uint64) | np.uint64(1)
MULTIPLIER = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(MULTIPLIER, -1, 2**64)


def gathered(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """All rows of a task; None if it has none."""
    found = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(found) if found else None


@dataclass
class Texts:
    """Rows first..last of a batch: their bytes and, per text, where it starts."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of rows of at most max_bytes, or one long text each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, places, values = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset: column.offset + n + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), n)
        yield Texts(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def word_spans(texts: Texts, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and per text the index of its first word (one more at the end).

    between tells for each byte whether it stands between words.
    """
    inside = np.zeros(len(texts.data) + 2, np.int8)
    inside[1:-1] = ~between[texts.data]
    change = inside[1:] != inside[:-1]
    starts = np.flatnonzero(change & (inside[1:] == 1))
    ends = np.flatnonzero(change & (inside[:-1] == 1))
    cuts = texts.offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(texts.data))])
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]  # one text ends and the next begins inside a run
    if len(cuts):
        starts = np.sort(np.concatenate([starts, cuts]))
        ends = np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, texts.offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64; kept for later calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, SLICE_BYTES + 1)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        _powers.clear() if len(_powers) > 2 else None
        _powers[base] = have
    return have[:n]


def prefix_hashes(data: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """Prefix sums from which substring_hashes takes the hash of any stretch."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers(MULTIPLIER, len(data)), out=out[1:])
    return out


def substring_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch, the same wherever the stretch stands."""
    return mix((prefix[ends] - prefix[starts]) * powers(INVERSE, len(prefix))[starts]
               + (ends - starts).astype(np.uint64))


LOWER_CODES = BYTE_CODES[LOWER]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word, A-Z taken as a-z if asked."""
    return substring_hashes(prefix_hashes(data, LOWER_CODES if lower else BYTE_CODES), starts, ends)


def word_counts(column: pa.Array) -> np.ndarray:
    """Words of every text of a string column."""
    counts = [np.zeros(0, np.int64)]
    for texts in slices(column):
        counts.append(np.diff(word_spans(texts)[2]))
    return np.concatenate(counts).astype(np.int64)
