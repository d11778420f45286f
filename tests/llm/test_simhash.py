import re
from itertools import combinations

import pytest
import xxhash

from greengold.llm.queries import simhash_groups
from greengold.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.helpers import row_multiset, physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS, prose, table


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def close_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def connected_components(vertices, edges) -> dict[int, frozenset]:
    components = {vertex: frozenset([vertex]) for vertex in vertices}
    for src, dst in edges:
        components |= dict.fromkeys(merged := components[src] | components[dst], merged)
    return components


@pytest.fixture
def rows(draw):
    """Return rows with chains of near-duplicates, many exact duplicates, unrelated texts and edge cases."""
    texts = [prose(draw, 40) for _ in range(30)] + [prose(draw, 30)] * 60
    for _ in range(4):
        texts.append(prose(draw, 300))
        for _ in range(12):
            texts.append(f"{texts[-1]} {prose(draw, 2)}")
    return [*EDGE_CASE_ROWS, *zip(draw.sample(range(1000), len(texts)), texts)]


def test_fingerprints_match_reference_implementation(draw):
    for text in [
        "",
        " \n",
        "One",
        "one TWO",
        "a b c d",
        "É\xa0b\x1cc\x0bd e\x00",
        prose(draw, 70_000),
    ]:
        assert compute_simhash(text.encode()) == reference_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_edges_produce_same_components_as_all_pairs_comparison(spark, draw, distance):
    bits = [0, 1, 2, 3, 17, 31, 32, 40, 62, 63]
    unsigned_fingerprints = {
        sum(1 << bit for bit in bits if draw.random() < 0.5)
        for _ in range(120 // (1 + distance**2))
    }
    fingerprints = [value - (value >> 63 << 64) for value in unsigned_fingerprints]
    edges = build_fingerprint_edges(
        table(spark, [(value,) for value in fingerprints], "fingerprint long"), distance
    ).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, close_pairs(fingerprints, distance)
    )


def test_groups_match_brute_force(spark, rows, tmp_path):
    table(spark, rows).selectExpr("*", "'clash' AS fingerprint").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    groups = connected_components(fingerprints, close_pairs(fingerprints, 2))
    assert any(
        len(close_pairs(group, 2)) < len(close_pairs(group, 64))
        for group in groups.values()
    ), "needs a chain"

    def get_min_doc_id(group):
        return min(
            (
                doc_id
                for doc_id, fingerprint in doc_fingerprints
                if fingerprint in group and doc_id is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(groups[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]
    assert row_multiset(simhash_groups(spark, tmp_path)) == row_multiset(expected)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    rows = [
        (3, "A b c"),
        (2, "a  B c"),
        (2, "a  B c"),
        (None, "a b c"),
        (2, "other"),
        (None, "x"),
        (8, None),
        (9, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, rows).selectExpr("*", "doc_id AS key", "0 AS is_first")
    )
    assert row_multiset(deduplicated_df) == row_multiset(
        [(2, "a  B c", 2, 0), (2, "other", 2, 0), (None, "x", None, 0), (8, None, 8, 0)]
    )


def test_deduplication_shuffles_text_once(spark, sample, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = physical_plan(
        drop_near_duplicates(spark.read.parquet(f"{sample}/documents.parquet"))
    )
    above_first_scan, _, rest = plan.partition("FileScan")
    assert "text#" in rest.splitlines()[0] and above_first_scan.count("Exchange") == 1


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(table(spark, [])).collect() == []
