"""Pack tokenized documents into training sequences using harmonic bin packing.

A piece with more than ``capacity / (k + 1)`` and at most ``capacity / k`` tokens belongs to size class ``k``, and
a bin of that class holds exactly ``k`` pieces. Each task keeps one open bin per class and runs independently,
so tokens are never shuffled.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greengold.llm.tasks import Batches, rows_to_batches, sanitize_utf8, map_batches
from greengold.llm.tokenizing import shared_encoder

_PLACEMENT_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCES_SCHEMA = pa.schema(
    [
        ("sequence_id", pa.int64()),
        ("size_class", pa.int32()),
        ("n_tokens", pa.int64()),
        ("pieces", pa.list_(_PLACEMENT_TYPE)),
        ("token_ids", pa.binary()),
    ]
)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


def pack_documents(
    documents: DataFrame,
    *,
    capacity: int = 2048,
    classes: int = 16,
    slack: float = 0.02,
    end_id: int = 1,
    pad_id: int = 0,
    tokenizer_file: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize and pack documents into one row per sequence: ``sequence_id, size_class, n_tokens, pieces, token_ids``.

    Each document is encoded as its token ids followed by ``end_id``, and each token belongs to exactly one piece.
    ``pieces`` lists ``doc_id, start, length, doc_tokens, offset`` for each piece, with no gaps between pieces.
    ``token_ids`` holds little-endian uint32 ids, padded to ``capacity`` with ``pad_id`` unless ``n_tokens`` is a
    power of two. ``size_class`` is null for mixed bins, which hold pieces too short for any of the ``classes``
    and pieces from bins still open at the end of the partition.

    ``slack`` controls the trade-off between padding and splitting: a document may waste up to that fraction of its
    length, and is otherwise split to fit a size class better. At 1, only documents longer than ``capacity`` are split.

    Null or empty text is encoded as just ``end_id``. Duplicate rows and rows with null ids are packed normally.
    Other columns are ignored, and empty input produces empty output. A partition's sequences depend only on which
    rows it contains, so task retries are deterministic.
    """
    if capacity < 1 or classes < 1 or slack < 0:
        raise ValueError(
            "capacity and classes must be positive, and slack must not be negative"
        )
    get_encoder = shared_encoder(documents.sparkSession, tokenizer_file, end_id)

    def tokenize_and_split(batches: Batches) -> Iterator[Piece]:
        for batch in batches:
            token_ids, offsets = get_encoder().encode(batch["text"])
            for doc_id, doc_token_ids in zip(
                batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
            ):
                start = 0
                for length in piece_lengths(
                    len(doc_token_ids), capacity, classes, slack
                ):
                    yield Piece(
                        doc_id,
                        start,
                        len(doc_token_ids),
                        doc_token_ids[start : start + length].copy(),
                    )
                    start += length

    def pack_partition(batches: Batches) -> Batches:
        first_id = TaskContext.get().partitionId() << 32
        bins = enumerate(
            harmonic_bins(tokenize_and_split(batches), capacity, classes), first_id
        )
        rows = (
            (sequence_id, size_class, *_build_sequence(pieces, capacity, pad_id))
            for sequence_id, (size_class, pieces) in bins
        )
        return rows_to_batches(rows, _SEQUENCES_SCHEMA, lambda row: len(row[-1]))

    texts_df = documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        sanitize_utf8(text_column).alias("text"),
    )
    return map_batches(
        texts_df.sortWithinPartitions("doc_id", "text"),
        pack_partition,
        _SEQUENCES_SCHEMA,
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its position, ``token_ids`` and ``ids_crc32`` checksum."""
    token_ids_expr = "substring(token_ids, int(4 * offset + 1), int(4 * length))"
    return sequences.selectExpr(
        "sequence_id", "token_ids", "inline(pieces)"
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        f"crc32({token_ids_expr}) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        f"{token_ids_expr} AS token_ids",
    )


def piece_lengths(
    num_tokens: int, capacity: int, classes: int, slack: float
) -> Iterator[int]:
    """Yield a document's piece lengths, splitting off slot-sized pieces until the remainder fits within ``slack``."""
    remaining = num_tokens
    while remaining:
        size_class = capacity // remaining
        fits = (
            size_class > classes
            or size_class > 0
            and capacity // size_class - remaining <= slack * num_tokens
        )
        length = remaining if fits else capacity // (size_class + 1)
        yield length
        remaining -= length


def harmonic_bins(
    pieces: Iterable[Piece], capacity: int, classes: int
) -> Iterator[tuple[int | None, list[Piece]]]:
    """Yield ``(size_class, pieces)`` for each bin once it is full. Mixed bins use next-fit and have no size class."""
    open_bins: dict[int, list[Piece]] = {}
    mixed_bin, remaining_capacity = [], capacity

    def add_to_mixed_bin(piece: Piece) -> Iterator[tuple[None, list[Piece]]]:
        nonlocal mixed_bin, remaining_capacity
        if len(piece.ids) > remaining_capacity:
            yield None, mixed_bin
            mixed_bin, remaining_capacity = [], capacity
        mixed_bin.append(piece)
        remaining_capacity -= len(piece.ids)

    for piece in pieces:
        size_class = capacity // len(piece.ids)
        if size_class > classes:
            yield from add_to_mixed_bin(piece)
            continue
        open_bins.setdefault(size_class, []).append(piece)
        if len(open_bins[size_class]) == size_class:
            yield size_class, open_bins.pop(size_class)
    for size_class in sorted(open_bins):
        for piece in open_bins[size_class]:
            yield from add_to_mixed_bin(piece)
    if mixed_bin:
        yield None, mixed_bin


def _build_sequence(
    pieces: list[Piece], capacity: int, pad_id: int
) -> tuple[int, list[tuple], bytes]:
    token_ids = np.full(capacity, pad_id, "<u4")
    placements = []
    num_tokens = 0
    for piece in pieces:
        token_ids[num_tokens : num_tokens + len(piece.ids)] = piece.ids
        placements.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, num_tokens)
        )
        num_tokens += len(piece.ids)
    return (
        num_tokens,
        placements,
        (
            token_ids[:num_tokens] if num_tokens.bit_count() == 1 else token_ids
        ).tobytes(),
    )
