"""Anchors: short fingerprints that identify candidate duplicate windows across shards and route them for comparison.

A window's anchor is the minimum hash of its shorter substrings (a minimizer). Identical windows share an anchor,
as do most adjacent windows. A window does not need to be shuffled if its anchor occurs in no other shard. Hash
collisions only cause extra comparisons.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from greengold.llm.arrays import (
    HASH_MULTIPLIER,
    binary_column,
    byte_view,
    run_starts,
    sliding_uint64_view,
)
from greengold.llm.tasks import Batches

# Rows exchanged between document groups and anchor buckets. ``entries`` is a packed array of ``_ENTRY_DTYPE``.
ANCHOR_LISTS_SCHEMA = pa.schema(
    [("group", pa.int64()), ("bucket", pa.int64()), ("entries", pa.binary())]
)
_ENTRY_DTYPE = np.dtype([("hash", "<u4"), ("votes", "u1")])
# A shard contributes one vote per distinct anchor, plus one for every this many occurrences of it.
_REPEATS_PER_VOTE = 64
# Maximum vote count per entry. In result batches, this value marks a hot anchor.
HOT_MARKER = 255
_MAX_PENDING = 2**20


def substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of every substring of ``length`` bytes."""
    words = _mix_bits(
        sliding_uint64_view(data) & np.uint64((1 << 8 * min(length, 8)) - 1)
    )
    count = len(data) - length + 1
    hashes = words[:count].copy()
    for offset in range(length - 8, 0, -8):
        hashes *= HASH_MULTIPLIER
        hashes += words[offset : offset + count]
    return hashes


def window_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Compute the anchor of each window of ``length`` bytes.

    The hashed substring covers more than half of the window, so matches in unrelated text are rare.
    """
    substring_length = length // 2 + 1
    min_hashes = substring_hashes(data, substring_length)
    width = 1
    while step := min(width, length - substring_length + 1 - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return min_hashes


def to_bucket_codes(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Encode each hash as an int64 with its bucket in the high half and 32 more hash bits in the low half."""
    hashes = _mix_bits(_mix_bits(hashes))
    return (
        (hashes >> 32) * np.uint64(num_buckets) >> 32 << 32 | hashes & 0xFFFFFFFF
    ).view(np.int64)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * HASH_MULTIPLIER
    values ^= values >> 29
    return values


def votes(group: int, codes_by_shard: Iterable[np.ndarray]) -> pa.RecordBatch:
    """Sum the votes for each anchor across a group's shards, returning one row per bucket."""
    shard_votes = [np.empty(0, np.int64)]
    for codes in codes_by_shard:
        codes, repeats = np.unique(codes, return_counts=True)
        shard_votes.append(np.repeat(codes, 1 + repeats // _REPEATS_PER_VOTE))
    codes, counts = np.unique(np.concatenate(shard_votes), return_counts=True)
    return _pack_entries(np.stack([np.full(len(codes), group), codes, counts]))


def find_shared_anchors(batches: Batches, hot_votes: int) -> Iterator[pa.RecordBatch]:
    """Yield each group's anchors with multiple votes in one bucket, marking those that reach ``hot_votes`` as hot.

    Further votes cannot change the result for a hot anchor, so its entries are flushed early. As a result, an
    anchor that occurs in every group uses no more memory than any other.
    """
    pending, num_added = [], 0
    for batch in batches:
        pending.append(unpack_entries(batch))
        num_added += pending[-1].shape[1]
        if num_added > _MAX_PENDING:
            entries, totals = _sum_votes(pending)
            is_hot = totals >= hot_votes
            yield _build_result_batch(entries[:, is_hot], is_hot[is_hot])
            codes = np.unique(entries[1, is_hot])
            hot_sentinels = np.stack(
                [np.full_like(codes, -1), codes, np.full_like(codes, hot_votes)]
            )
            pending = [entries[:, ~is_hot], hot_sentinels]
            num_added = 0
    entries, totals = _sum_votes(pending)
    yield _build_result_batch(entries[:, totals > 1], totals[totals > 1] >= hot_votes)


def _sum_votes(pending: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    entries = np.concatenate(pending, axis=1)
    sorted_keys = np.sort(entries[1] << 32 | np.arange(entries.shape[1]))
    order = sorted_keys & 0xFFFFFFFF
    starts = run_starts(sorted_keys >> 32)
    totals = np.empty(len(order), np.int64)
    totals[order] = np.repeat(
        np.add.reduceat(entries[2, order], starts), np.diff(starts, append=len(order))
    )
    return entries, totals


def _build_result_batch(entries: np.ndarray, is_hot: np.ndarray) -> pa.RecordBatch:
    return _pack_entries(
        np.stack([*entries[:2], is_hot * HOT_MARKER])[:, entries[0] >= 0]
    )


def _pack_entries(entries: np.ndarray) -> pa.RecordBatch:
    groups, codes, counts = entries
    packed = np.empty(len(codes), _ENTRY_DTYPE)
    packed["hash"], packed["votes"] = codes, np.minimum(counts, HOT_MARKER)
    starts = run_starts(groups << 32 | codes >> 32)
    entry_lists = binary_column(packed, np.append(starts, len(codes)))
    return pa.record_batch(
        [groups[starts], codes[starts] >> 32, entry_lists], ANCHOR_LISTS_SCHEMA
    )


def unpack_entries(anchor_lists: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Unpack ``ANCHOR_LISTS_SCHEMA`` rows into three stacked arrays: each entry's group, code and vote count."""
    data, offsets = byte_view(anchor_lists["entries"])
    entries = data.view(_ENTRY_DTYPE)
    sizes = np.diff(offsets) // _ENTRY_DTYPE.itemsize
    groups, buckets = (
        np.repeat(anchor_lists[name].to_numpy(), sizes) for name in ("group", "bucket")
    )
    return np.stack([groups, buckets << 32 | entries["hash"], entries["votes"]])
