"""Wu-Manber multi-pattern search over byte strings (Wu and Manber, 1994)."""

from collections.abc import Iterator, Sequence

import numpy as np

from greengold.llm.arrays import HASH_MULTIPLIER, sliding_uint64_view

# Bytes of text scanned by each cursor. All cursors advance together in one vectorized step.
_LANE_BYTES = 256


class PatternSet:
    """Patterns of at least two bytes, given as slices of ``source`` so that overlapping patterns share memory.

    The shortest pattern limits the shift distance, so patterns whose lengths differ by more than a factor of two
    get separate tables.
    """

    def __init__(self, source: bytes, starts: Sequence[int], lengths: Sequence[int]):
        self._source = source
        self._starts = np.array(starts, np.int64)
        self._lengths = np.array(lengths, np.int64)
        words = sliding_uint64_view(np.frombuffer(source, np.uint8))
        tiers = np.log2(np.minimum(self._lengths, 64)).astype(int)
        ids_by_tier = (np.flatnonzero(tiers == tier) for tier in np.unique(tiers))
        self._tables = [
            _Tables(words, ids, self._starts[ids], min(self._lengths[ids].min(), 255))
            for ids in ids_by_tier
        ]

    def find(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Yield ``(position, pattern_id)`` for every match, including overlapping ones, in no particular order."""
        words = sliding_uint64_view(np.frombuffer(text, np.uint8))
        for tables in self._tables:
            for position, pattern_id in tables.candidates(words):
                start = self._starts[pattern_id]
                if text.startswith(
                    self._source[start : start + self._lengths[pattern_id]], position
                ):
                    yield position, pattern_id


class _Tables:
    """Shift table and hash buckets built from the first ``prefix_length`` bytes of each pattern in a group."""

    def __init__(
        self,
        words: np.ndarray,
        pattern_ids: np.ndarray,
        starts: np.ndarray,
        prefix_length: int,
    ):
        self._block = int(min(8, prefix_length // 2 + 1))
        self._last = int(prefix_length) - self._block
        self._bits = min(
            max((len(pattern_ids) * (self._last + 1) * 8).bit_length(), 10), 24
        )
        # The safe shift aligns the window's last block with that block's rightmost occurrence in any pattern.
        self._shifts = np.full(1 << self._bits, self._last + 1, np.uint8)
        for offset in range(self._last + 1):
            self._shifts[self._hash(words[starts + offset])] = self._last - offset
        keys = self._bucket(words, starts)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._patterns = pattern_ids[order]

    def _hash(self, words: np.ndarray) -> np.ndarray:
        blocks = words & np.uint64((1 << 8 * self._block) - 1)
        return (blocks * HASH_MULTIPLIER >> np.uint64(64 - self._bits)).view(np.int64)

    def _bucket(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each window's bucket key: its suffix block hash, with its prefix hash as a secondary sort key."""
        return self._hash(words[starts + self._last]) << 32 | self._hash(words[starts])

    def _stops(self, words: np.ndarray) -> np.ndarray:
        """Return the start offsets of the windows that the shift table cannot rule out."""
        limit = len(words) - self._block + 1
        cursors = np.arange(self._last, limit, _LANE_BYTES)
        ends = np.minimum(cursors + _LANE_BYTES, limit)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._hash(words[cursors])]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < ends
            cursors = cursors[is_active]
            ends = ends[is_active]
        return np.concatenate(candidates) - self._last

    def candidates(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield ``(position, pattern_id)`` for each candidate position and every pattern in its bucket."""
        starts = self._stops(words)
        keys = self._bucket(words, starts)
        buckets = np.stack(
            [
                starts,
                np.searchsorted(self._keys, keys),
                np.searchsorted(self._keys, keys, "right"),
            ],
            1,
        )
        for position, bucket_start, bucket_end in buckets[
            buckets[:, 1] < buckets[:, 2]
        ].tolist():
            for pattern_id in self._patterns[bucket_start:bucket_end].tolist():
                yield position, pattern_id
