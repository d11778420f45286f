"""Store a tokenized corpus as Parquet list columns that support selective reads.

``<path>/tokens`` holds one row per document, sorted by ascending ``doc_id`` within and across files. Row groups
and pages are small and have page indexes, so filtering by document skips unrelated pages, and metadata queries
never read the token ids. ``<path>/parts`` is written last and records each file's offset in the global token
stream, so no task needs to know how many tokens precede its partition.
"""

from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from greengold.llm.tasks import Batches, sanitize_utf8, map_batches
from greengold.llm.tokenizing import shared_encoder

_TOKENS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("part", pa.int32()),
        ("start_in_part", pa.int64()),
        ("n_tokens", pa.int64()),
        ("token_ids", pa.list_(pa.int32())),
    ]
)
# With dictionary encoding disabled, Parquet v2 writes integers as bit-packed deltas.
_ENCODINGS = {
    "dictionary": {
        "parquet.enable.dictionary#token_ids.list.element": "true",
        "parquet.writer.version": "v1",
    },
    "delta": {"parquet.writer.version": "v2"},
}


def write_token_files(
    documents_df: DataFrame,
    path: str,
    *,
    encoding: Literal["dictionary", "delta"] = "dictionary",
    row_group_bytes: int = 32 * 2**20,
    page_bytes: int = 256 * 2**10,
    page_rows: int = 128,
    end_id: int = 0,
    tokenizer_file: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each document, append ``end_id``, and write the result to the new directory ``path``.

    Null or empty text produces only ``end_id``. Every row is written: duplicate ids are ordered by text hash,
    and null ids sort last. Other columns are ignored, and empty input produces an empty table. Documents are
    never split, so a very long one can make a page or row group exceed the requested size.
    """
    if encoding not in _ENCODINGS:
        raise ValueError(f"encoding must be one of {sorted(_ENCODINGS)}")
    get_encoder = shared_encoder(documents_df.sparkSession, tokenizer_file, end_id)

    def tokenize(batches: Batches) -> Batches:
        batch_start = 0
        for batch in batches:
            ids, offsets = get_encoder().encode(batch["text"])
            part = np.full(len(batch), TaskContext.get().partitionId(), np.int32)
            id_lists = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), ids.view(np.int32)
            )
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    part,
                    batch_start + offsets[:-1],
                    np.diff(offsets),
                    id_lists,
                ],
                _TOKENS_SCHEMA,
            )
            batch_start += len(ids)

    texts_df = documents_df.select(
        F.col(id_column).cast("long").alias("doc_id"),
        sanitize_utf8(text_column).alias("text"),
    )
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    write_options = {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": 1,
        "parquet.enable.dictionary": "false",
        # Readers never filter pages by token id, and collecting these statistics adds overhead for every token.
        "parquet.column.statistics.enabled#token_ids.list.element": "false",
        "parquet.size.statistics.enabled": "false",
        "parquet.block.size": row_group_bytes,
        "parquet.page.size": page_bytes,
        "parquet.page.row.count.limit": page_rows,
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": page_rows,
    }
    tokens_df = map_batches(
        texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        tokenize,
        _TOKENS_SCHEMA,
    )
    tokens_df.write.options(**write_options | _ENCODINGS[encoding]).parquet(
        f"{path}/tokens"
    )
    _compute_part_offsets(
        documents_df.sparkSession.read.parquet(f"{path}/tokens")
    ).write.parquet(f"{path}/parts")


def _compute_part_offsets(tokens_df: DataFrame) -> DataFrame:
    """Compute each part's size and global offset. The unpartitioned window sees only one row per write task."""
    sizes_df = tokens_df.groupBy("part").agg(
        F.count("*").alias("part_documents"),
        F.sum("n_tokens").alias("part_tokens"),
        F.max("n_tokens").alias("longest"),
    )
    return sizes_df.withColumn(
        "part_start",
        F.sum("part_tokens").over(Window.orderBy("part")) - F.col("part_tokens"),
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, token_ids``, where ``start`` is the document's global token offset.

    Filters on ``doc_id`` are pushed down to the page indexes, and ``token_ids`` is pruned when unused.
    """
    return _with_global_offsets(
        spark.read.parquet(f"{path}/tokens"), spark.read.parquet(f"{path}/parts")
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Return the rows of :func:`read_token_files` sliced to the global token range ``[start, end)``."""
    parts_df = spark.read.parquet(f"{path}/parts").filter(
        f"part_start < {end} AND part_start + part_tokens > {start}"
    )
    first_part, last_part, min_offset, max_offset = parts_df.selectExpr(
        "min(part)",
        "max(part)",
        f"min_by({start} - part_start - longest, part)",
        f"max_by({end} - part_start, part)",
    ).first()
    part = F.col("part")
    offset = F.col("start_in_part")
    may_overlap = (
        part.between(first_part, last_part)
        & ((part > first_part) | (offset > min_offset))
        & ((part < last_part) | (offset < max_offset))
    )
    candidates_df = _with_global_offsets(
        spark.read.parquet(f"{path}/tokens").filter(may_overlap), parts_df
    )
    slice_start = F.greatest("start", F.lit(start))
    length = F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start
    ids = F.slice(
        "token_ids", (slice_start - F.col("start") + 1).cast("int"), length.cast("int")
    )
    overlapping_df = candidates_df.filter(length > 0)
    return overlapping_df.select(
        "doc_id",
        slice_start.alias("start"),
        length.alias("n_tokens"),
        ids.alias("token_ids"),
    )


def _with_global_offsets(tokens_df: DataFrame, parts_df: DataFrame) -> DataFrame:
    # Safe to broadcast: 12 bytes per write task is smaller than Spark's own listing of those files.
    joined_df = tokens_df.join(
        F.broadcast(parts_df.select("part", "part_start")), "part"
    )
    return joined_df.selectExpr(
        "doc_id", "part_start + start_in_part AS start", "n_tokens", "token_ids"
    )
