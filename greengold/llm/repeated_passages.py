"""Exact substring deduplication across documents, using suffix arrays.

A window is ``length`` consecutive bytes of one document, and is a duplicate if it also occurs in a document with a
smaller id. Documents are hash-partitioned into groups of a few megabytes, and each group's text is split into shards.

1. Shards emit votes for their anchors to identify the windows that may occur elsewhere (see ``anchors``).
2. Each shard builds a suffix array, in which equal windows are adjacent and share a long common prefix. This
   resolves duplicates within the shard. One copy of each window with a shared anchor is shuffled, as part of a
   passage, to the anchor's bucket. This avoids a quadratic comparison of all pairs of shards.
3. Each bucket sorts its incoming windows into suffix order, one run at a time, and merges the runs by binary
   search. Among equal windows, those from later documents are duplicates.
4. The matches are shuffled back to their groups, where the duplicate bytes are removed.

Windows are compared byte for byte, so the result is exact. The text is shuffled once and read three times.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from greengold.llm.anchors import (
    ANCHOR_LISTS_SCHEMA,
    HOT_MARKER,
    to_bucket_codes,
    find_shared_anchors,
    substring_hashes,
    unpack_entries,
    votes,
    window_anchors,
)
from greengold.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    byte_view,
    merge_spans,
    concat_ranges,
    run_starts,
    split_by_size,
    true_runs,
)
from greengold.llm.suffix_array import MAX_BYTES, build_lcp_array, build_suffix_array
from greengold.llm.tasks import BATCH_BYTES, Batches, map_groups, text_or_empty
from greengold.operators.balance import repeat_rows
from greengold.operators.joins import semi_join, anti_join
from greengold.sources.scratch import stage

# Both describe ``count`` consecutive windows from offset ``start`` of a group's text. A passage is sent with its bytes.
# A match marks the windows as duplicates; with nonzero ``back``, only if those ``back`` bytes earlier are duplicates.
_PASSAGE_DTYPE = np.dtype([("start", "<u4"), ("count", "<u4"), ("doc_id", "<i8")])
_MATCH_DTYPE = np.dtype([("start", "<u4"), ("count", "<u4"), ("back", "<u4")])

# ``spans`` packs passages and ``text`` their compressed bytes. If ``text`` is null, it packs pass-through matches.
_EXPORTS_SCHEMA = pa.schema(
    [
        ("group", pa.int64()),
        ("bucket", pa.int64()),
        ("spans", pa.binary()),
        ("text", pa.binary()),
    ]
)
_MATCHES_SCHEMA = pa.schema([("group", pa.int64()), ("spans", pa.binary())])
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_RESULT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_bytes", pa.int64()),
        ("removed_spans", pa.list_(_SPAN_TYPE)),
        ("kept", pa.binary()),
        ("copies", pa.int64()),
    ]
)


def remove_repeated_passages(
    documents: DataFrame,
    *,
    length: int = 50,
    shard_bytes: int = 2**16,
    group_bytes: int = 4 * 2**20,
    hot_votes: int = 2**14,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate passages, returning ``doc_id, n_bytes, removed_spans, kept`` for each row of ``documents``.

    A byte of the UTF-8 text is removed if it falls in a substring of ``length`` bytes that also occurs in a document
    with a smaller id. ``removed_spans`` are the maximal ranges ``[start, end)`` of removed bytes, and ``kept`` is
    the remaining text. It is binary because a span boundary may split a multibyte character.

    Null text is treated as empty. Rows with equal ids are not deduplicated against each other, and rows with a null
    id are excluded from matching. Other columns are ignored, and empty input produces empty output.

    The sizing options only affect performance. An anchor with ``hot_votes`` votes could skew its bucket, so its
    windows are hashed individually across all buckets. A row whose copies would overflow a group is processed once.
    """
    if not 2 < 2 * length <= shard_bytes <= MAX_BYTES or hot_votes < 2:
        raise ValueError(
            f"Need 2 < 2 * length <= shard_bytes <= {MAX_BYTES}, and hot_votes >= 2"
        )
    text = text_or_empty(text_column).cast("binary").alias("text")
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), text)
    texts = texts.withColumns(
        {"key": F.xxhash64("doc_id", "text"), "copies": F.lit(1).cast("long")}
    )
    key_stats = texts.groupBy("key").agg(
        F.count("*").alias("copies"), F.expr("max(length(text) + 32) AS bytes")
    )
    is_hot_key = f"copies > 1 AND copies * bytes > {group_bytes}"
    total_bytes, has_hot_keys = key_stats.selectExpr(
        f"sum(IF({is_hot_key}, 1, copies) * bytes)", f"any({is_hot_key})"
    ).first()
    if has_hot_keys:
        texts = _preaggregate_hot_keys(texts, stage(key_stats.where(is_hot_key)))
    n_groups = math.ceil((total_bytes or 1) / group_bytes)
    steps = _DeduplicationSteps(length, shard_bytes, 2 * n_groups)
    groups = texts.withColumn("group", F.pmod("key", F.lit(n_groups))).drop("key")

    def cogroup_with_documents(df: DataFrame, func, schema: pa.Schema) -> DataFrame:
        # Re-alias the columns to avoid ambiguous references, since one side derives from the other.
        aliased = groups.select(*(F.col(name).alias(name) for name in groups.columns))
        return (
            aliased.groupBy("group")
            .cogroup(df.groupBy("group"))
            .applyInArrow(func, from_arrow_schema(schema))
        )

    anchor_votes = groups.groupBy("group").applyInArrow(
        lambda rows: steps.vote(rows), from_arrow_schema(ANCHOR_LISTS_SCHEMA)
    )
    shared_anchors = map_groups(
        anchor_votes,
        "bucket",
        lambda batches: find_shared_anchors(batches, hot_votes),
        ANCHOR_LISTS_SCHEMA,
    )
    exports = cogroup_with_documents(
        shared_anchors,
        lambda rows, anchors: steps.index(rows, anchors),
        _EXPORTS_SCHEMA,
    )
    matches = map_groups(exports, "bucket", steps.merge, _MATCHES_SCHEMA)
    result = cogroup_with_documents(
        matches, lambda rows, match_rows: steps.cut(rows, match_rows), _RESULT_SCHEMA
    )
    return repeat_rows(result, "copies") if has_hot_keys else result.drop("copies")


def _preaggregate_hot_keys(texts: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Collapse identical rows with a key in ``hot_keys`` before any shuffle, storing their count in ``copies``."""
    aggregated = (
        semi_join(texts, hot_keys, ["key"])
        .groupBy("doc_id", "text", "key")
        .agg(F.count("*").alias("copies"))
    )
    return anti_join(texts, hot_keys, ["key"]).unionByName(stage(aggregated))


@dataclass
class _Texts:
    """Concatenated documents or passages. ``opens_window`` marks the offsets at which a full window starts."""

    data: np.ndarray
    bounds: np.ndarray
    doc_ids: np.ndarray
    opens_window: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, doc_ids: pa.Array, length: int) -> "_Texts":
        data, bounds = byte_view(texts)
        sizes = np.diff(bounds)
        counts = np.maximum(sizes - length + 1, 0) * np.asarray(doc_ids.is_valid())
        start_mask = np.repeat(
            np.tile([True, False], len(sizes)),
            np.stack([counts, sizes - counts], 1).ravel(),
        )
        return cls(data, bounds, np.asarray(doc_ids.fill_null(0)), start_mask)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1


@dataclass(frozen=True)
class _DeduplicationSteps:
    """Executor-side steps. All use the same order for a group's documents, so offsets are consistent across steps."""

    length: int
    shard_bytes: int
    buckets: int

    def _group(self, rows: pa.Table) -> tuple[int, pa.Table, _Texts]:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return (
            rows["group"][0].as_py(),
            rows,
            _Texts.of(rows["text"], rows["doc_id"], self.length),
        )

    def _shards(self, texts: _Texts) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each shard's offset, bytes and window start mask. Shards overlap so each window fits in exactly one."""
        stride = self.shard_bytes - self.length
        for start in range(0, len(texts.data) - self.length + 1, stride):
            data = texts.data[start : start + stride + self.length - 1]
            start_mask = texts.opens_window[start : start + len(data)].copy()
            start_mask[stride:] = False
            yield start, data, start_mask

    def vote(self, rows: pa.Table) -> pa.Table:
        """Return the anchor votes of a group's shards."""
        group, _, texts = self._group(rows)
        shard_anchors = (
            window_anchors(data, self.length) for _, data, _ in self._shards(texts)
        )
        return pa.table(
            votes(
                group,
                (
                    to_bucket_codes(anchors[run_starts(anchors)], self.buckets)
                    for anchors in shard_anchors
                ),
            )
        )

    def index(self, rows: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Return the matches found within a group, and the candidate passages to shuffle to buckets."""
        group, _, texts = self._group(rows)
        _, codes, markers = unpack_entries(shared_anchors)
        shared_codes = np.sort(codes)
        hot_codes = np.sort(codes[markers == HOT_MARKER])
        matches = []
        passages = [np.empty((3, 0), np.int64)]
        for start, data, start_mask in self._shards(texts):
            copies, back_offsets = self._copies(texts, start, data, start_mask)
            matches.append(
                np.rec.fromarrays(_runs(start + copies, back_offsets), _MATCH_DTYPE)
            )
            start_mask[copies] = False
            positions, codes = self._shared_windows(data, start_mask, shared_codes)
            passages.append(np.stack(_runs(start + positions, codes)))
        starts, counts, codes = np.concatenate(passages, axis=1)
        passage_bytes = pa.chunked_array(
            (chunk for _, chunk in self._passages(texts, starts, counts)), pa.binary()
        )
        is_earliest = _in_earliest_document(
            passage_bytes.combine_chunks(), texts.doc_ids[texts.rows_at(starts)]
        )
        matches.append(
            _build_repeat_matches(starts[~is_earliest], counts[~is_earliest])
        )
        local_matches = pa.record_batch(
            [[group], [group], [np.concatenate(matches).tobytes()], [None]],
            _EXPORTS_SCHEMA,
        )
        routed = self._routed(
            texts,
            starts[is_earliest],
            counts[is_earliest],
            codes[is_earliest],
            hot_codes,
        )
        return pa.Table.from_batches(
            [local_matches, *self._exports(group, texts, *routed)]
        )

    def _copies(
        self, texts: _Texts, start: int, data: np.ndarray, start_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's repeated windows and each one's distance to its first occurrence (0 if the ids differ)."""
        suffix_array = build_suffix_array(data)
        equals_prev = np.append(
            build_lcp_array(data, suffix_array, self.length) == self.length, False
        )
        ranks = np.flatnonzero(equals_prev[:-1] | equals_prev[1:])
        is_valid = start_mask[suffix_array[ranks]]
        positions = suffix_array[ranks][is_valid]
        run_offsets = run_starts(np.cumsum(~equals_prev[ranks])[is_valid])
        # Documents are sorted by id, so a window's first occurrence is in the document with the smallest id.
        first_positions = np.repeat(
            np.minimum.reduceat(positions, run_offsets),
            np.diff(run_offsets, append=len(positions)),
        )
        copies, first_positions = np.divmod(
            np.sort((positions << 32 | first_positions)[positions > first_positions]),
            1 << 32,
        )
        same_id = (
            texts.doc_ids[texts.rows_at(start + copies)]
            == texts.doc_ids[texts.rows_at(start + first_positions)]
        )
        return copies, (copies - first_positions) * same_id

    def _shared_windows(
        self, data: np.ndarray, start_mask: np.ndarray, shared_codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and anchor codes of a shard's windows that have a shared anchor."""
        anchors = window_anchors(data, self.length)
        starts = run_starts(anchors)
        codes = to_bucket_codes(anchors[starts], self.buckets)
        counts = np.diff(starts, append=len(anchors)) * _isin_sorted(
            codes, shared_codes
        )
        positions = concat_ranges(starts, counts)
        return (
            positions[start_mask[positions]],
            np.repeat(codes, counts)[start_mask[positions]],
        )

    def _passages(
        self, texts: _Texts, starts: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[slice, pa.Array]]:
        """Yield passage bytes in chunks, each with the slice of passages that it covers."""
        sizes = counts + self.length - 1
        for chunk in split_by_size(sizes, self.shard_bytes):
            yield chunk, binary_column(
                texts.data.take(concat_ranges(starts[chunk], sizes[chunk])),
                lengths_to_offsets(sizes[chunk]),
            )

    def _routed(
        self,
        texts: _Texts,
        starts: np.ndarray,
        counts: np.ndarray,
        codes: np.ndarray,
        hot_codes: np.ndarray,
    ) -> np.ndarray:
        """Return passage starts, counts and buckets, sorted by bucket. Hot-anchor windows are hashed individually."""
        is_hot = _isin_sorted(codes, hot_codes)
        routed = [np.stack([starts, counts, codes >> 32])[:, ~is_hot]]
        starts = starts[is_hot]
        counts = counts[is_hot]
        for chunk, passages in self._passages(texts, starts, counts):
            data, bounds = byte_view(passages)
            hashes = substring_hashes(data, self.length)[
                concat_ranges(bounds[:-1], counts[chunk])
            ]
            windows = concat_ranges(starts[chunk], counts[chunk])
            routed.append(
                np.stack(
                    [
                        windows,
                        np.ones_like(windows),
                        to_bucket_codes(hashes, self.buckets) >> 32,
                    ]
                )
            )
        routed = np.concatenate(routed, axis=1)
        return routed[:, np.argsort(routed[2], kind="stable")]

    def _exports(
        self,
        group: int,
        texts: _Texts,
        starts: np.ndarray,
        counts: np.ndarray,
        buckets: np.ndarray,
    ) -> Batches:
        spans = np.rec.fromarrays(
            [starts, counts, texts.doc_ids[texts.rows_at(starts)]], _PASSAGE_DTYPE
        )
        codec = pa.Codec("zstd", 1)
        for chunk, passages in self._passages(texts, starts, counts):
            (data, bounds), bucket_starts = byte_view(passages), run_starts(
                buckets[chunk]
            )
            compressed = [
                codec.compress(payload, asbytes=True)
                for payload in np.split(data, bounds[bucket_starts[1:]])
            ]
            packed = binary_column(
                spans[chunk], np.append(bucket_starts, len(passages))
            )
            yield pa.record_batch(
                [
                    np.full(len(bucket_starts), group),
                    buckets[chunk][bucket_starts],
                    packed,
                    compressed,
                ],
                _EXPORTS_SCHEMA,
            )

    def merge(self, batches: Batches) -> Batches:
        """Yield the matches for one bucket. Duplicate windows are dropped as they are found, to limit memory use."""
        merged = _Run(
            *(
                np.empty(0, dtype)
                for dtype in (f"S{self.length}", bool, np.int64, np.int64)
            )
        )
        for batch in batches:
            yield batch.filter(batch["text"].is_null()).select(_MATCHES_SCHEMA.names)
            texts, addresses, duplicates = self._distinct_passages(batch.drop_null())
            batch_duplicates = [duplicates]
            positions = np.flatnonzero(texts.opens_window)
            for start in range(0, len(positions), self.shard_bytes):
                run = self._sorted_run(
                    texts, addresses, positions[start : start + self.shard_bytes]
                )
                merged, duplicates = merged.merge(run)
                batch_duplicates.append(duplicates)
            yield _pack_matches_by_group(np.concatenate(batch_duplicates))

    def _distinct_passages(
        self, batch: pa.RecordBatch
    ) -> tuple[_Texts, np.ndarray, np.ndarray]:
        """Drop passages that exactly match a passage from an earlier document.

        Returns the remaining passages, their addresses, and the addresses of the dropped windows. An address packs
        the group into the high 32 bits and the offset in its text into the low 32 bits.
        """
        packed, bounds = byte_view(batch["spans"])
        passages = packed.view(_PASSAGE_DTYPE)
        counts = passages["count"].astype(np.int64)
        doc_ids = passages["doc_id"]
        groups = np.repeat(
            batch["group"].to_numpy(), np.diff(bounds) // _PASSAGE_DTYPE.itemsize
        )
        addresses = groups << 32 | passages["start"]
        offsets = lengths_to_offsets(counts + self.length - 1)
        data = pa.Codec("zstd").decompress(byte_view(batch["text"])[0], offsets[-1])
        texts = binary_column(np.frombuffer(data, np.uint8), offsets)
        is_earliest = _in_earliest_document(texts, doc_ids)
        distinct = _Texts.of(
            texts.filter(is_earliest), pa.array(doc_ids[is_earliest]), self.length
        )
        return (
            distinct,
            addresses[is_earliest],
            concat_ranges(addresses[~is_earliest], counts[~is_earliest]),
        )

    def _sorted_run(
        self, texts: _Texts, addresses: np.ndarray, positions: np.ndarray
    ) -> "_Run":
        rows = texts.rows_at(positions)
        windows = np.ndarray(
            len(texts.data) - self.length + 1,
            f"S{self.length}",
            texts.data,
            strides=(1,),
        )[positions]
        order = np.argsort(windows)
        windows = windows.take(order)
        window_addresses = addresses[rows] + positions - texts.bounds[rows]
        return _Run(
            windows,
            np.append(windows[:-1] == windows[1:], False),
            texts.doc_ids[rows[order]],
            window_addresses[order],
        )

    def cut(self, rows: pa.Table, match_rows: pa.Table) -> pa.Table:
        """Remove the duplicate windows listed in ``match_rows`` from a group's documents."""
        _, rows, texts = self._group(rows)
        matches = byte_view(match_rows["spans"])[0].view(_MATCH_DTYPE)
        is_duplicate = np.zeros(len(texts.data), bool)
        for subset in (matches[matches["back"] == 0], matches[matches["back"] > 0]):
            for chunk in split_by_size(subset["count"], BATCH_BYTES):
                starts, counts, back_offsets = (
                    subset[name][chunk].astype(np.int64) for name in _MATCH_DTYPE.names
                )
                windows = concat_ranges(starts, counts)
                is_duplicate[windows] = (
                    is_duplicate[windows - np.repeat(back_offsets, counts)]
                    if back_offsets.any()
                    else True
                )
        spans, deduplicated = [], []
        for doc_start, doc_end in zip(texts.bounds.tolist(), texts.bounds[1:].tolist()):
            spans.append(self._covered(is_duplicate[doc_start:doc_end]))
            bounds = [
                doc_start,
                *(doc_start + offset for span in spans[-1] for offset in span),
                doc_end,
            ]
            deduplicated.append(
                b"".join(
                    texts.data[start:stop]
                    for start, stop in zip(bounds[::2], bounds[1::2])
                )
            )
        removed_spans = pa.array(spans, pa.list_(_SPAN_TYPE))
        return pa.table(
            [
                rows["doc_id"],
                np.diff(texts.bounds),
                removed_spans,
                deduplicated,
                rows["copies"],
            ],
            _RESULT_SCHEMA,
        )

    def _covered(self, is_duplicate: np.ndarray) -> list[tuple[int, int]]:
        if not is_duplicate.any():
            return []
        starts, ends = true_runs(is_duplicate)
        return list(
            zip(
                *(
                    offsets.tolist()
                    for offsets in merge_spans(starts, ends + self.length - 1)
                )
            )
        )


@dataclass
class _Run:
    """A sorted run of windows, each with a flag for whether the next is equal, its document id and its address."""

    windows: np.ndarray
    equals_next: np.ndarray
    doc_ids: np.ndarray
    addresses: np.ndarray

    def merge(self, other: "_Run") -> tuple["_Run", np.ndarray]:
        """Merge with ``other`` by binary search. Return the deduplicated run and the addresses of the duplicates."""
        size = len(self.windows)
        insertion_points = np.searchsorted(self.windows, other.windows)
        has_match = (
            size > 0
            and self.windows.take(insertion_points, mode="clip") == other.windows
        )
        order = np.insert(
            np.arange(size), insertion_points, size + np.arange(len(insertion_points))
        )
        equals_next = np.concatenate([self.equals_next, other.equals_next | has_match])[
            order
        ]
        doc_ids = np.concatenate([self.doc_ids, other.doc_ids])[order]
        addresses = np.concatenate([self.addresses, other.addresses])[order]
        dense_ranks = lengths_to_offsets(~equals_next)[:-1]
        is_earliest = (
            doc_ids
            == np.minimum.reduceat(doc_ids, run_starts(dense_ranks))[dense_ranks]
        )
        windows = np.concatenate([self.windows, other.windows]).take(order[is_earliest])
        equals_next = np.diff(dense_ranks[is_earliest], append=-1) == 0
        return (
            _Run(windows, equals_next, doc_ids[is_earliest], addresses[is_earliest]),
            addresses[~is_earliest],
        )


def _isin_sorted(codes: np.ndarray, sorted_codes: np.ndarray) -> np.ndarray:
    if not len(sorted_codes):
        return np.zeros(len(codes), bool)
    return sorted_codes.take(np.searchsorted(sorted_codes, codes), mode="clip") == codes


def _in_earliest_document(passages: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    """Flag passages with the smallest id among identical passages. All windows of the others are duplicates."""
    dict_indices = passages.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(dict_indices), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, dict_indices, doc_ids)
    return doc_ids == min_doc_ids[dict_indices]


def _build_repeat_matches(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.rec.fromarrays([starts, counts, np.zeros_like(starts)], _MATCH_DTYPE)


def _runs(
    positions: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and label of each run of consecutive ``positions`` that share a label."""
    is_run_start = np.ones(len(positions), bool)
    is_run_start[1:] = (np.diff(positions) != 1) | (labels[1:] != labels[:-1])
    run_offsets = np.flatnonzero(is_run_start)
    return (
        positions[run_offsets],
        np.diff(run_offsets, append=len(positions)),
        labels[run_offsets],
    )


def _pack_matches_by_group(addresses: np.ndarray) -> pa.RecordBatch:
    addresses = np.sort(addresses)
    starts, counts, groups = _runs(addresses & 0xFFFFFFFF, addresses >> 32)
    matches = _build_repeat_matches(starts, counts)
    group_starts = run_starts(groups)
    return pa.record_batch(
        [
            groups[group_starts],
            binary_column(matches, np.append(group_starts, len(groups))),
        ],
        _MATCHES_SCHEMA,
    )
