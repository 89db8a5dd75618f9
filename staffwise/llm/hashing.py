"""Hash the words, word shingles and byte windows of many texts at once with numpy.

Texts are read straight from Arrow's buffers, several megabytes at a time.  A
hash of a byte range is the difference of two running sums of ``code[byte] *
BASE**position``, brought back to position zero; all arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
SLICE_BYTES = 1 << 21
SHINGLE_WORDS = 5

_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, length: int) -> np.ndarray:
    """``base`` to the power 0, 1, ... modulo 2**64; at least ``length`` of them, the most asked for so far."""
    if base not in _POWERS or len(_POWERS[base]) < length:
        steps = np.full(-(-length >> 18 << 18), base, dtype=np.uint64)
        steps[0] = 1
        _POWERS[base] = np.multiply.accumulate(steps)
    return _POWERS[base]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits, without collisions."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, offsets, bytes) for runs of rows of about ``limit`` bytes.

    ``offsets`` has one entry more than the run has rows and starts at 0.  Null
    texts count as empty.  A longer text is never cut: it makes a run of its own.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1)
        yield row, ends[row:last + 1] - ends[row], data[ends[row]:ends[last]]
        row = last


def running_sums(data: np.ndarray) -> np.ndarray:
    """Sums of the coded bytes before each position; one entry more than ``data``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * powers(BASE, len(data) + 1)[:len(data)], out=sums[1:])
    return sums


def words(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, end, hash) of each word; A-Z count as a-z, and only ASCII space divides."""
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    first = np.zeros(len(data) + 2, dtype=bool)
    first[offsets + 1] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[1:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[2:])) + 1
    sums = running_sums(data)
    hashes = mixed((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(data) + 1)[starts])
    rows = np.searchsorted(offsets, starts, side="right") - 1
    return rows, starts, ends, hashes


def shingle_sets(offsets: np.ndarray, data: np.ndarray, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row.

    A row with fewer words than ``width`` has one shingle of all its words, and a
    row without words has none.
    """
    rows, _, _, hashes = words(offsets, data)
    count = len(rows)
    shingles = np.zeros(count, dtype=np.uint64)
    for j in range(min(width, count)):
        same = rows[j:] == rows[:count - j]
        shingles[:count - j] += np.where(same, hashes[j:] * powers(BASE, width + 1)[j + 1], np.uint64(0))
    shingles = mixed(shingles)
    bounds = np.searchsorted(rows, np.arange(len(offsets)))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        found = np.sort(shingles[a:max(b - width + 1, min(a + 1, b))])
        yield found[np.concatenate(([True], found[1:] != found[:-1]))] if len(found) > 1 else found
