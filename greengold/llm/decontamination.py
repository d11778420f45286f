"""Detect benchmark contamination in documents using Wu-Manber multi-pattern search.

Documents and benchmark items are normalized to lowercase words separated by single spaces. Each word window
(n-gram) of an item becomes a byte pattern. The search runs map-side, without shuffling the documents.
"""

import math
from collections import defaultdict
from collections.abc import Iterable
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greengold.llm.arrays import byte_view, merge_spans
from greengold.llm.tasks import add_columns, rows_to_batch, text_or_empty
from greengold.llm.wu_manber import PatternSet
from greengold.sources.scratch import stage

_SPACE, _BREAK = ord(" "), ord("\n")
# Digits, letters and all non-ASCII bytes are word characters. Only A-Z are lowercased.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_HITS_SCHEMA = pa.schema(
    [
        ("n_words", pa.int64()),
        ("hit_spans", pa.list_(_SPAN_TYPE)),
        ("item_ids", pa.list_(pa.string())),
    ]
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_share: float = 0.05,
    part_bytes: int = 4 * 2**20,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace the columns ``n_words, hit_spans, item_ids, n_hit, contaminated`` in ``documents``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A window is ``window`` consecutive words of an item, or
    the whole item if it is shorter. ``hit_spans`` holds the merged ``[start, end)`` word ranges that match a window,
    ``n_hit`` is the number of words in those ranges, and ``item_ids`` holds the distinct ids of the matched items as
    sorted strings. A document is contaminated if it has hits and they cover at least ``min_share`` of its words.

    Null or empty text has no words in either input. Items with a null id produce hits but are omitted from
    ``item_ids``. The output has one row per document row, and an empty benchmark produces no hits.

    The benchmark is split by size into parts of up to roughly ``part_bytes``, broadcast one at a time. Each
    additional part requires another scan of the documents, and a single join merges the hits from those scans.
    """
    if window < 1:
        raise ValueError("window must be positive")
    items_df = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty("text").alias("text")
    ).distinct()
    total_bytes = items_df.agg(
        F.expr("sum(octet_length(concat_ws(' ', item_id, text)) + 1)")
    ).first()[0]
    num_parts = max(math.ceil((total_bytes or 0) / part_bytes), 1)
    text = text_or_empty(text_column)

    def broadcast_index(part: int) -> Broadcast:
        part_items = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_parts)) == part
        ).toArrow()
        index = _WindowIndex(
            part_items["item_id"].to_pylist(), part_items["text"], window
        )
        return documents.sparkSession.sparkContext.broadcast(cloudpickle.dumps(index))

    def stage_hits(part: int) -> DataFrame:
        index = broadcast_index(part)
        hits_df = _search(
            documents.select(text.alias("text")), F.col("text"), index
        ).filter("size(hit_spans) > 0")
        staged_df = stage(
            hits_df.selectExpr(
                "sha2(text, 256) AS digest", "hit_spans", "item_ids"
            ).distinct()
        )
        index.destroy()
        return staged_df

    results_df = _search(documents, text, broadcast_index(0))
    if num_parts > 1:
        results_df = _merge_hits(
            results_df,
            text,
            reduce(DataFrame.union, map(stage_hits, range(1, num_parts))),
        )
    threshold = Fraction(str(min_share))
    counts_df = results_df.withColumn(
        "n_hit",
        F.expr("aggregate(hit_spans, 0L, (n, span) -> n + span.end - span.start)"),
    )
    condition = f"n_hit > 0 AND n_hit * {threshold.denominator}BD >= n_words * {threshold.numerator}BD"
    return counts_df.withColumn("contaminated", F.expr(condition))


def _search(df: DataFrame, text: Column, index: Broadcast) -> DataFrame:
    index_cache = []

    def search_batch(texts: pa.Array) -> pa.RecordBatch:
        if not index_cache:
            index_cache.append(cloudpickle.loads(index.value))
        return index_cache[0].search(texts)

    return add_columns(df, search_batch, _HITS_SCHEMA, text)


def _merge_hits(results_df: DataFrame, text: Column, hits_df: DataFrame) -> DataFrame:
    """Merge ``hits_df``, which has at most one row per text and benchmark part, into ``results_df``."""

    def merge_batch(spans: pa.Array) -> pa.RecordBatch:
        merged = [
            _union_spans((span["start"], span["end"]) for span in row_spans)
            for row_spans in spans.to_pylist()
        ]
        return pa.record_batch({"hit_spans": pa.array(merged, pa.list_(_SPAN_TYPE))})

    grouped_df = hits_df.groupBy("digest").agg(
        *(
            F.flatten(F.collect_list(name)).alias(name)
            for name in _HITS_SCHEMA.names[1:]
        )
    )
    # Stage the aggregate so both sides are shuffled for the join, which lets AQE split skewed join keys.
    grouped_df = stage(grouped_df)
    merged_columns = {
        name: F.concat(results_df[name], F.coalesce(grouped_df[name], F.array()))
        for name in _HITS_SCHEMA.names[1:]
    }
    merged_columns["item_ids"] = F.sort_array(
        F.array_distinct(merged_columns["item_ids"])
    )
    joined_df = results_df.join(
        grouped_df, F.sha2(text, 256) == grouped_df["digest"], "left"
    )
    columns = (
        merged_columns.get(name, results_df[f"`{name.replace('`', '``')}`"]).alias(name)
        for name in results_df.columns
    )
    return add_columns(
        joined_df.select(*columns),
        merge_batch,
        pa.schema([_HITS_SCHEMA.field("hit_spans")]),
        F.col("hit_spans"),
    )


def _union_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    spans = list(spans)
    return (
        list(
            zip(*(endpoints.tolist() for endpoints in merge_spans(*np.array(spans).T)))
        )
        if spans
        else []
    )


def _normalize_texts(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Normalize texts into a single buffer of the form ``" word word \\n word \\n"``.

    Return the buffer, the offsets of its spaces, and the number of spaces before each text. A text with n words
    has n + 1 spaces, and the newline after it prevents patterns from matching across texts.
    """
    data, offsets = byte_view(texts)
    translated = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    delimited = np.insert(
        translated,
        np.repeat(offsets, 3),
        np.tile([_SPACE, _BREAK, _SPACE], len(offsets)),
    )
    keep_mask = delimited != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    normalized = delimited[keep_mask]
    space_offsets = np.flatnonzero(normalized == _SPACE)
    return (
        normalized.tobytes(),
        space_offsets,
        np.searchsorted(space_offsets, np.flatnonzero(normalized == _BREAK)),
    )


class _WindowIndex:
    """Inverted index from distinct word windows to the benchmark items that contain them."""

    def __init__(self, item_ids: list[str | None], texts: pa.Array, window: int):
        buffer, space_offsets, text_starts = _normalize_texts(texts)
        space_offsets = space_offsets.tolist()
        pattern_ids = {}
        pattern_starts = []
        postings = []
        for item_idx, (start, end) in enumerate(
            zip(text_starts.tolist(), text_starts[1:].tolist())
        ):
            width = min(window, end - start - 1)
            for word_idx in range(start, end - width) if width else ():
                pattern_id = pattern_ids.setdefault(
                    buffer[
                        space_offsets[word_idx] : space_offsets[word_idx + width] + 1
                    ],
                    len(pattern_ids),
                )
                if pattern_id == len(pattern_starts):
                    pattern_starts.append(space_offsets[word_idx])
                postings.append(pattern_id << 32 | item_idx)
        self._patterns = PatternSet(buffer, pattern_starts, list(map(len, pattern_ids)))
        self._widths = np.array(
            [pattern.count(b" ") - 1 for pattern in pattern_ids], np.int32
        )
        unique_postings = np.unique(np.array(postings, np.int64))
        self._owner_bounds = np.searchsorted(
            unique_postings >> 32, np.arange(len(pattern_ids) + 1)
        )
        self._owners = unique_postings.astype(np.uint32)
        self._item_ids = item_ids

    def search(self, texts: pa.Array) -> pa.RecordBatch:
        buffer, space_offsets, text_starts = _normalize_texts(texts)
        match_offsets, pattern_ids = np.fromiter(
            self._patterns.find(buffer), (np.int64, 2)
        ).T
        word_indices = np.searchsorted(space_offsets, match_offsets)
        row_indices = np.searchsorted(text_starts, word_indices, "right") - 1
        starts = word_indices - text_starts[row_indices]
        spans = defaultdict(list)
        matches = defaultdict(set)
        for row, start, width, pattern_id in np.stack(
            [row_indices, starts, self._widths[pattern_ids], pattern_ids], 1
        ).tolist():
            spans[row].append((start, start + width))
            matches[row].add(pattern_id)
        word_counts = enumerate((np.diff(text_starts) - 1).tolist())
        return rows_to_batch(
            (
                (count, _union_spans(spans[row]), self._items(matches[row]))
                for row, count in word_counts
            ),
            _HITS_SCHEMA,
        )

    def _items(self, pattern_ids: set[int]) -> list[str]:
        posting_lists = (
            self._owners[
                self._owner_bounds[pattern_id] : self._owner_bounds[pattern_id + 1]
            ]
            for pattern_id in pattern_ids
        )
        return sorted(
            {
                self._item_ids[item_idx]
                for postings in posting_lists
                for item_idx in postings.tolist()
            }
            - {None}
        )
