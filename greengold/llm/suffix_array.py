"""Vectorized construction of the suffix array and longest common prefix (LCP) array for one shard of text."""

import numpy as np

from greengold.llm.arrays import sliding_uint64_view

# A suffix's group rank, sort key and position must fit together in one 64-bit integer.
MAX_BYTES = 2**21 - 1
_LANE_BYTES = 8


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``data`` by prefix doubling (Larsson and Sadakane, 2007).

    Suffixes that share their first ``depth`` bytes form a group, ranked by its position in the array. Each
    pass sorts the remaining unsorted groups by the rank of the suffix ``depth`` bytes ahead, which doubles
    ``depth``. Suffixes already in their final position are skipped in later passes.
    """
    size, bits = len(data), len(data).bit_length()
    if size > MAX_BYTES:
        raise ValueError(f"A shard may hold {MAX_BYTES} bytes at most")
    keys, depth = _pack_prefixes(data, 63 - bits)
    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    slots = suffixes = np.arange(size)
    while len(slots):
        keys <<= bits
        keys |= suffixes
        keys.sort()
        suffix_array[slots] = suffixes = keys & (1 << bits) - 1
        keys >>= bits
        is_group_start = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_group_start[1:-1])
        ranks[suffixes] = group_ranks = (
            np.maximum.accumulate(slots * is_group_start[:-1]) + 1
        )
        unsorted = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = group_ranks[unsorted] << bits | ranks.take(suffixes + depth, mode="clip")
        depth *= 2
    return suffix_array


def _pack_prefixes(data: np.ndarray, bits: int) -> tuple[np.ndarray, int]:
    """Pack each suffix's prefix into ``bits`` bits using a compacted alphabet. Return the keys and prefix length."""
    symbols = np.cumsum(np.bincount(data, minlength=256) > 0)
    base, depth = max(int(symbols[-1]) + 1, 2), 1
    while base ** (depth + 1) <= 1 << bits:
        depth += 1
    digits = np.concatenate(
        [symbols.astype(np.int16).take(data), np.zeros(depth, np.int16)]
    )
    keys = np.zeros(len(data), np.int64)
    for offset in range(depth):
        keys *= base
        keys += digits[offset : offset + len(data)]
    return keys, depth


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffix_array``, capped at ``limit`` bytes.

    In text order, the LCP drops by at most one from one suffix to the next, so comparison resumes from there
    (Kasai et al., 2001). The text is scanned in many short parallel lanes, eight bytes per comparison.
    """
    size = len(data)
    words = sliding_uint64_view(data, limit + 8).copy()
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    lcp_by_position = np.empty(size, np.int32)
    lcp = np.zeros(-(-size // _LANE_BYTES), np.int64)
    for step in range(min(_LANE_BYTES, size)):
        current = np.arange(step, size, _LANE_BYTES)
        previous = predecessors[step::_LANE_BYTES].copy()
        lcp = np.maximum(lcp[: len(current)] - 1, 0)
        max_lcp = np.minimum(size - np.maximum(current, previous), limit)
        matched = _common_prefix_bytes(
            words.take(current + lcp), words.take(previous + lcp)
        )
        lcp += matched
        lanes = np.flatnonzero((matched == 8) & (lcp < max_lcp))
        while len(lanes):
            matched = _common_prefix_bytes(
                words[current[lanes] + lcp[lanes]], words[previous[lanes] + lcp[lanes]]
            )
            lcp[lanes] += matched
            lanes = lanes[(matched == 8) & (lcp[lanes] < max_lcp[lanes])]
        lcp_by_position[step::_LANE_BYTES] = lcp = np.minimum(lcp, max_lcp)
    return lcp_by_position[suffix_array]


def _common_prefix_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the leading bytes shared by each pair of little-endian words."""
    difference = left ^ right
    return np.bitwise_count(~difference & difference - np.uint64(1)) >> 3
