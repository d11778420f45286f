"""Test tokenization, sequence packing and token files against the tokenizer library's full-text token IDs."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from greengold.llm import tokenizing
from greengold.llm.packing import pack_documents, piece_lengths
from greengold.llm.queries import packed_pieces, stored_tokens
from greengold.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.helpers import row_multiset, physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS, reference_token_ids, prose, table

EDGE_CASE_FRAGMENTS = [
    *"ab Z9  \n\n\t\r.,!'éßяώ岚😀²\xa0\x85\u2003\u3000\u0301\x00\x1c",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def sample_ids(sample) -> dict[int, list[int]]:
    documents = (
        pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    return {
        doc_id: ids[:-1]
        for doc_id, ids in zip(
            documents["doc_id"], reference_token_ids(documents["text"], 0)
        )
    }


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(draw, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_MAX_KNOWN_IDS", 40_000)
    monkeypatch.setattr(tokenizing, "_SLOT_BITS", 10)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = tokenizing.Encoder(tokenizing.read_tokenizer(path), 7)
    for size in (0, 1, 1500, 1500, 1500):
        texts = [
            None,
            *(
                "".join(draw.choices(EDGE_CASE_FRAGMENTS, k=draw.randrange(25)))
                for _ in range(size)
            ),
        ]
        texts += [
            draw.choice("xy") * draw.randrange(22, 27) + draw.choice(["", "z", " z"])
            for _ in range(size // 50)
        ]
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts, 7, path)


def test_piece_padding_stays_within_slack():
    for num_tokens in range(1, 5000):
        lengths = list(piece_lengths(num_tokens, 2048, 16, 0.02))
        padding = sum(
            2048 // (2048 // length) - length
            for length in lengths
            if 2048 // length <= 16
        )
        assert (
            sum(lengths) == num_tokens
            and padding <= 0.02 * num_tokens
            and len(lengths) <= num_tokens // 2048 + 4
        )
        assert len(list(piece_lengths(num_tokens, 2048, 16, 1))) == -(
            -num_tokens // 2048
        )


@pytest.mark.parametrize("slack", [0.02, 1])
def test_packing_keeps_each_token_once_and_bins_by_size_class(spark, draw, slack):
    rows = [*EDGE_CASE_ROWS, (500, prose(draw, 20_000))] + [
        (n, prose(draw, draw.randrange(120))) for n in range(300)
    ]
    documents = table(spark, rows).selectExpr(
        "*", "'clash' AS sequence_id", "1 AS start"
    )
    sequences = pack_documents(
        documents, capacity=256, classes=8, slack=slack, pad_id=9
    ).collect()
    packed_tokens = Counter()
    for sequence in sequences:
        ids, lengths = np.frombuffer(sequence.token_ids, "<u4").tolist(), [
            piece.length for piece in sequence.pieces
        ]
        assert [*(piece.offset for piece in sequence.pieces), sequence.n_tokens] == [
            0,
            *accumulate(lengths),
        ]
        assert ids[sum(lengths) :] == [9] * (
            0 if sum(lengths).bit_count() == 1 else 256 - sum(lengths)
        )
        assert len(ids) <= 256
        if sequence.size_class:
            assert [256 // length for length in lengths] == [
                sequence.size_class
            ] * sequence.size_class
        for doc_id, start, length, doc_tokens, offset in sequence.pieces:
            packed_tokens.update(
                (doc_id, doc_tokens, *token)
                for token in enumerate(ids[offset : offset + length], start)
            )
    encoded = zip(
        (doc_id for doc_id, _ in rows),
        reference_token_ids([text for _, text in rows], 1),
    )
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_sample_is_packed_with_low_padding_and_no_shuffle(spark, sample, sample_ids):
    packed_df = packed_pieces(spark, sample)
    pieces = packed_df.collect()
    token_counts = defaultdict(int)
    for piece in sorted(pieces):
        ids = [*sample_ids[piece.doc_id], 1]
        assert (piece.start, piece.doc_tokens) == (token_counts[piece.doc_id], len(ids))
        assert piece.ids_crc32 == checksum(
            ids[piece.start : piece.start + piece.length]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {doc_id: len(ids) + 1 for doc_id, ids in sample_ids.items()}
    assert sum(token_counts.values()) > 0.98 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )
    assert "Exchange" not in physical_plan(packed_df)


def test_stored_tokens_read_back_in_order(spark, sample, sample_ids, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    starts = accumulate((len(ids) + 1 for ids in sample_ids.values()), initial=0)
    docs_with_offsets = zip(sample_ids, starts, sample_ids.values())
    expected = [
        (doc_id, start, len(ids) + 1, checksum([*ids, 0]))
        for doc_id, start, ids in docs_with_offsets
    ]
    assert row_multiset(stored_tokens(spark, sample)) == row_multiset(expected)


def rows_scanned(df) -> int:
    """Run the query and return the token file scan's output row count after data skipping."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return next(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "doc_id" in scan.schemaString()
    )


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_file_layout_supports_data_skipping(
    spark, draw, tmp_path, settings, encoding, stored_as
):
    settings({"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 2})
    rows = [(doc_id, prose(draw, 100)) for doc_id in range(600)]
    path = f"{tmp_path}/corpus"
    ids = reference_token_ids([text for _, text in rows], 0)
    write_token_files(
        table(spark, rows),
        path,
        encoding=encoding,
        row_group_bytes=40_000,
        page_rows=16,
    )
    files = sorted(Path(path, "tokens").glob("*.parquet"))
    assert [
        token_ids
        for file in files
        for token_ids in pq.read_table(file)["token_ids"].to_pylist()
    ] == ids
    for footer in map(pq.read_metadata, files):
        key_column, *_, token_column = (
            footer.row_group(0).column(i) for i in range(footer.num_columns)
        )
        assert footer.num_row_groups > 1 and stored_as in " ".join(
            token_column.encodings
        )
        assert key_column.has_column_index and token_column.has_offset_index

    all_tokens = sum(ids, [])
    lookup_df = read_token_files(spark, path).filter("doc_id = 333")
    assert lookup_df.collect() == [
        (333, len(sum(ids[:333], [])), len(ids[333]), ids[333])
    ]
    assert rows_scanned(lookup_df) <= 16
    assert "token_ids" not in physical_plan(
        read_token_files(spark, path).select("doc_id", "start", "n_tokens")
    )
    for start, end in (
        (0, 1),
        (1000, len(all_tokens) - 999),
        (len(all_tokens), len(all_tokens) + 5),
        (70_000, 70_900),
    ):
        range_df = read_token_range(spark, path, start, end)
        assert (
            sum((row.token_ids for row in sorted(range_df.collect())), [])
            == all_tokens[start:end]
        )
    assert rows_scanned(range_df) <= 32


def test_token_files_round_trip_edge_cases_and_reject_existing_path(
    spark, draw, tmp_path
):
    rows = [*EDGE_CASE_ROWS, (1, prose(draw, 50_000))]
    documents = table(spark, rows).selectExpr("*", "'clash' AS part")
    path = f"{tmp_path}/corpus"
    write_token_files(documents, path)
    stored = read_token_files(spark, path).sort("start").collect()
    assert [row.doc_id for row in stored] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id),
        None,
    ]
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]
    expected = zip(
        (doc_id for doc_id, _ in rows),
        map(tuple, reference_token_ids([text for _, text in rows], 0)),
    )
    assert row_multiset(
        (row.doc_id, tuple(row.token_ids)) for row in stored
    ) == row_multiset(expected)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_files(documents, path)


def test_empty_input_produces_no_tokens(spark, tmp_path):
    assert pack_documents(table(spark, [])).collect() == []
    write_token_files(table(spark, []), f"{tmp_path}/corpus")
    assert read_token_files(spark, f"{tmp_path}/corpus").collect() == []
