import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pyarrow.parquet as pq
import pytest

from greengold.llm import anchors, repeated_passages
from greengold.llm.queries import deduplicated_passages
from greengold.llm.repeated_passages import remove_repeated_passages
from greengold.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.helpers import row_multiset, physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS, prose, table


def brute_force_dedup(rows, window_size):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, text in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(text) - window_size + 1):
            min_id_by_window.setdefault(text[start : start + window_size], doc_id)
    for doc_id, text in encoded_rows:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1) if doc_id is not None else ():
            if min_id_by_window[text[start : start + window_size]] < doc_id:
                removal_mask[start : start + window_size] = b"x" * window_size
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def collect_results(result_df):
    return row_multiset(
        (*row[:2], tuple(map(tuple, row.removed_spans)), bytes(row.kept))
        for row in result_df.collect()
    )


@pytest.mark.parametrize(
    "text",
    [
        b"",
        b"a",
        b"banana",
        b"\0" * 300,
        b"ab" * 200 + b"\0",
        bytes(range(256)) * 3,
        random.Random(0).randbytes(999),
    ],
    ids=len,
)
def test_suffix_and_lcp_arrays_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == expected
    expected_lcp = [
        len(commonprefix([text[current:], text[previous:]]))
        for current, previous in zip(expected, [len(text), *expected])
    ]
    for limit in (1, 8, 50, 1000):
        assert build_lcp_array(data, suffix_array, limit).tolist() == [
            min(length, limit) for length in expected_lcp
        ]


@pytest.mark.parametrize(
    "options",
    [
        {"length": 50},
        {"length": 50, "shard_bytes": 700, "group_bytes": 9000},
        {"length": 50, "shard_bytes": 2000, "group_bytes": 30_000, "hot_votes": 3},
        {"length": 6, "shard_bytes": 5000, "group_bytes": 30_000},
    ],
    ids=["one shard", "many shards", "hot anchors", "short windows"],
)
def test_deduplication_matches_brute_force_regardless_of_sharding(spark, draw, options):
    passages = [prose(draw, num_words) for num_words in (5, 8, 9, 20, 60, 200)] + [
        "x" * 49,
        "y" * 50,
        "z\0" * 70,
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (None, passages[4]),
        (2**63 - 1, passages[4]),
        (-3, passages[3] * 3),
        (-3, passages[3]),
    ]
    rows += [
        (700, "ab " * 5000 + passages[5] * 9),
        (701, "ab " * 30),
        (-9, "b " + "ab " * 16),
    ]
    for doc_id in draw.sample(range(500), 120):
        parts = [
            draw.choice(passages)[draw.choice([0, 0, 7]) :]
            + prose(draw, draw.choice([0, 30]))
            for _ in "abc"
        ]
        rows.append((doc_id, passages[5] if doc_id % 3 == 0 else "".join(parts)))
    documents_df = table(spark, rows).selectExpr("*", "'clash' AS group", "1 AS kept")
    assert collect_results(
        remove_repeated_passages(documents_df, **options)
    ) == row_multiset(brute_force_dedup(rows, options["length"]))


def test_exact_duplicate_rows_do_not_create_oversized_groups(spark, draw, monkeypatch):
    shared_text = prose(draw, 40)
    group_bytes = 20_000
    original_vote = repeated_passages._DeduplicationSteps.vote
    rows = [
        *EDGE_CASE_ROWS,
        *((i, prose(draw, 30) + shared_text[i:]) for i in range(100)),
    ]
    rows += (
        [(50, shared_text)] * 700
        + [(None, shared_text)] * 500
        + [(None, None)] * 11_000
    )

    def vote_with_size_check(steps, group):
        if group.nbytes > 3 * group_bytes:
            raise MemoryError
        return original_vote(steps, group)

    monkeypatch.setattr(
        repeated_passages._DeduplicationSteps, "vote", vote_with_size_check
    )
    assert collect_results(
        remove_repeated_passages(table(spark, rows), group_bytes=group_bytes)
    ) == row_multiset(brute_force_dedup(rows, 50))


def test_matches_do_not_cross_document_boundaries(spark):
    rows = [(1, "a" * 30), (2, "b" * 30), (3, "a" * 30 + "b" * 30)]
    assert row_multiset(
        remove_repeated_passages(table(spark, rows)), "size(removed_spans)"
    ) == row_multiset([0, 0, 0])


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, "")]])
def test_handles_empty_input_and_null_or_empty_text(spark, rows):
    assert collect_results(
        remove_repeated_passages(table(spark, rows))
    ) == row_multiset(brute_force_dedup(rows, 50))


def test_flushing_hot_anchors_early_does_not_change_results(monkeypatch):
    rng = np.random.default_rng(0)
    batches = [
        anchors.votes(group, [np.append(rng.integers(400, size=20), 7)])
        for group in range(30)
    ]

    def collect_shared_anchors():
        return sorted(
            np.hstack(
                [
                    anchors.unpack_entries(batch)
                    for batch in anchors.find_shared_anchors(batches, 4)
                ]
            ).T.tolist()
        )

    baseline = collect_shared_anchors()
    monkeypatch.setattr(anchors, "_MAX_PENDING", 50)
    assert collect_shared_anchors() == baseline
    assert [votes for _, anchor_code, votes in baseline if anchor_code == 7] == [
        anchors.HOT_MARKER
    ] * 30


def test_report_matches_brute_force_and_shuffles_text_once(spark, data_dir):
    source_dir = data_dir / "sf0.001"
    rows = zip(
        *pq.read_table(source_dir / "documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    report_df = deduplicated_passages(spark, source_dir)
    assert row_multiset(report_df) == row_multiset(
        (
            doc_id,
            num_bytes,
            num_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, num_bytes, spans, retained_bytes in brute_force_dedup(rows, 50)
    )
    assert physical_plan(report_df).partition("Initial Plan")[0].count("FileScan") == 1
