import random
import re

import duckdb
import pytest

from greengold.llm.decontamination import find_contamination
from greengold.llm.queries import benchmark_overlap
from greengold.llm.wu_manber import PatternSet
from greengold.specs import load_sql
from tests.helpers import row_multiset, physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS, prose, table, random_words

ITEM_SCHEMA = "item_id long, text string"


def brute_force_overlap(text, items):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        ngram_size = min(13, len(item))
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
        }
        for start in range(len(words) - ngram_size + 1) if ngram_size else ():
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        ",".join(sorted(map(str, matched_ids - {None}))),
        0 < len(hit_positions) >= len(words) / 20,
    )


@pytest.mark.parametrize("alphabet", [b"ab", b"abcdefgh \x00"])
def test_pattern_set_finds_all_occurrences(alphabet):
    rng = random.Random(1)
    text = bytes(rng.choices(alphabet, k=3000))
    spans = [
        (rng.randrange(2600), rng.choice([2, 3, 5, 9, 17, 40, 70, 400]))
        for _ in range(60)
    ] + [(2990, 10)]
    expected = {
        (position, pattern_id)
        for pattern_id, (start, length) in enumerate(spans)
        for position in range(len(text))
        if text.startswith(text[start : start + length], position)
    }
    assert row_multiset(PatternSet(text, *zip(*spans)).find(text)) == row_multiset(
        expected
    )


@pytest.mark.parametrize("part_bytes", [2**20, 1200])
def test_hits_match_brute_force_regardless_of_benchmark_partitioning(
    spark, draw, part_bytes
):
    items = [
        (item_id, prose(draw, draw.choice([3, 12, 13, 14, 40])))
        for item_id in range(25)
    ]
    items += [
        (100, items[4][1]),
        items[0],
        (None, prose(draw, 20)),
        (101, None),
        (102, "?!"),
        (103, "Lone"),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (500, prose(draw, 30_000) + " " + items[1][1]),
        (501, "lone " * 50),
        (502, "alone lone1"),
    ]
    for i in range(120):
        passage_words = (draw.choice(items)[1] or "").split()[
            draw.choice([0, 0, 1, 9]) :
        ]
        passage = draw.choice([" ", ",\n", "_"]).join(passage_words)
        rows.append(
            (
                i,
                f"{prose(draw, draw.choice([0, 400]))} {passage.encode().upper().decode()}. {passage[:40]}",
            )
        )
    result_df = find_contamination(
        table(spark, rows), table(spark, items, ITEM_SCHEMA), part_bytes=part_bytes
    )
    expected = [(doc_id, *brute_force_overlap(text, items)) for doc_id, text in rows]
    assert row_multiset(
        result_df,
        "doc_id",
        "n_words",
        "n_hit",
        "array_join(item_ids, ',')",
        "contaminated",
    ) == row_multiset(expected)
    assert {(bool(hits), contaminated) for _, _, hits, _, contaminated in expected} == {
        (0, 0),
        (1, 0),
        (1, 1),
    }


def test_five_percent_threshold_is_inclusive_and_ngrams_do_not_span_documents(
    spark, draw
):
    item_words = random_words(draw, 13)
    word_lists = [
        item_words + ["x"] * 247,
        item_words + ["x"] * 248,
        item_words[:6],
        item_words[6:],
    ]
    documents_df = (
        table(
            spark,
            [(doc_id, " ".join(words)) for doc_id, words in enumerate(word_lists)],
        )
        .coalesce(1)
        .sort("doc_id")
    )
    results = find_contamination(
        documents_df, table(spark, [(1, " ".join(item_words))], ITEM_SCHEMA)
    ).collect()
    assert [row.hit_spans for row in results] == [[(0, 13)], [(0, 13)], [], []]
    assert [row.contaminated for row in results] == [True, False, False, False]


def test_handles_empty_inputs_and_column_name_collisions(spark):
    documents_df = table(
        spark,
        [("a b", "old", "kept", "too")],
        "text string, n_hit string, digest string, `a.b` string",
    )
    items_df = table(spark, [(1, "a"), (2, "b"), (3, "c")], ITEM_SCHEMA)
    for benchmark_df, expected_hits in ((items_df, 2), (items_df.limit(0), 0)):
        result_df = find_contamination(documents_df, benchmark_df, part_bytes=6)
        assert row_multiset(result_df, "n_hit", "digest", "`a.b`") == row_multiset(
            [(expected_hits, "kept", "too")]
        )
    assert find_contamination(documents_df.limit(0), items_df).collect() == []


def test_plan_evaluates_udf_once_without_shuffle(spark, sample):
    documents_df, benchmark_df = (
        spark.read.parquet(f"{sample}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    plan = physical_plan(
        find_contamination(documents_df, benchmark_df).filter("NOT contaminated")
    )
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


def test_benchmark_overlap_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample}/{name}.parquet").create_view(name)
        expected = connection.sql(load_sql("benchmark_overlap")).fetchall()
    assert row_multiset(benchmark_overlap(spark, sample)) == row_multiset(expected)
    assert any(row[-1] for row in expected)
