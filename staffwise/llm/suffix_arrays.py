"""Suffix arrays in numpy: order, common prefixes and equal windows of one block of bytes.

Blocks hold at most ``2**INDEX_BITS`` bytes, so that two ranks and a position fit one
64-bit number; numpy sorts such numbers several times faster than it sorts indices.
"""

from __future__ import annotations

import numpy as np

INDEX_BITS = 21
BLOCK_BYTES = (1 << INDEX_BITS) - 1
FIRST_BYTES = 5
LANES = 4096


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by the ``depth`` or more bytes that follow them.

    Larsson-Sadakane refinement: each pass doubles the sorted length and sorts only
    groups of suffixes that are still equal.
    """
    count = len(data)
    mask = (1 << INDEX_BITS) - 1
    padded = np.zeros(count + FIRST_BYTES, dtype=np.int64)
    padded[:count] = data
    keys = np.zeros(count, dtype=np.int64)
    for k in range(FIRST_BYTES):
        keys = (keys << 8) | padded[k:k + count]
    keys = np.sort((keys << INDEX_BITS) | np.arange(count))
    order = keys & mask
    slots = np.arange(count)
    ranks = np.zeros(count, dtype=np.int64)
    length = FIRST_BYTES
    heads = np.append(True, (keys[1:] >> INDEX_BITS) != (keys[:-1] >> INDEX_BITS))
    while True:
        found = keys & mask
        order[slots] = found
        leaders = slots[np.flatnonzero(heads)]
        ranks[found] = np.repeat(leaders, np.diff(np.append(np.flatnonzero(heads), len(slots))))
        alone = heads & np.append(heads[1:], True)
        slots = slots[~alone]
        if length >= depth or not len(slots):
            return order
        at = order[slots]
        after = at + length
        follower = np.where(after < count, ranks[np.minimum(after, count - 1)] + 1, 0)
        keys = np.sort((((ranks[at] << INDEX_BITS) | follower) << INDEX_BITS) | at)
        heads = np.append(True, (keys[1:] >> INDEX_BITS) != (keys[:-1] >> INDEX_BITS))
        length *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For each place in ``order``, the bytes shared with the place before it, up to ``limit``.

    Kasai's rule runs in many stretches of the text side by side: where the suffix before
    also moves on by one, just one shared byte is lost.  Elsewhere counting starts anew,
    as suffixes that agree beyond the sorted length may stand in any order.
    """
    count = len(data)
    before = np.full(count + 1, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    padded = np.append(data.astype(np.int16), np.full(limit + 1, -1, dtype=np.int16))
    shared = np.zeros(count, dtype=np.int64)
    stretch = -(-count // LANES)
    at = np.arange(0, count, stretch)
    last = np.minimum(at + stretch, count)
    size = np.zeros(len(at), dtype=np.int64)
    while len(at):
        other = before[at]
        more = (other >= 0) & (size < limit)
        more &= padded[at + size] == padded[np.where(more, other + size, 0)]
        more &= at + size < count
        done = ~more
        shared[at[done]] = np.where(other[done] >= 0, size[done], 0)
        follows = before[at + 1] == other + 1
        size = np.where(more, size + 1, np.where(follows, np.maximum(size - 1, 0), 0))
        at = at + done
        if (at == last).any():
            going = at < last
            at, last, size = at[going], last[going], size[going]
    return shared[order]


def equal_windows(data: np.ndarray, width: int) -> np.ndarray:
    """A number for each position; equal numbers mean that the next ``width`` bytes are equal."""
    order = suffix_array(data, width)
    classes = np.empty(len(data), dtype=np.int64)
    classes[order] = np.cumsum(common_prefixes(data, order, width) < width) - 1
    return classes
