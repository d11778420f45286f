"""Test the shared operators against brute-force results, using skewed inputs where one key has a third of the rows."""

import random
import re
from collections import Counter
from datetime import timedelta
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest

from greengold.operators.balance import repeat_rows
from greengold.operators.graph import connected_components, page_rank
from greengold.operators.joins import (
    BROADCAST_LIMIT_CONF,
    size_aware_lookup_join,
    tiled_join,
    semi_join,
)
from greengold.operators.merge import upsert_by_key
from greengold.operators.overlap import count_shared_members
from greengold.operators.timeline import as_of_join, build_validity_periods
from greengold.schemas import LONG, TEXT, TIME, struct_of
from greengold.session import create_dataframe
from tests.helpers import AS_OF, row_multiset, physical_plan


@pytest.fixture
def draw():
    return random.Random(11)


def skewed_key(rng, num_keys=30):
    return "hot" if rng.random() < 1 / 3 else f"key {rng.randrange(num_keys)}"


def random_time(rng):
    return AS_OF + timedelta(minutes=5 * rng.randrange(100))


def random_versions(rng):
    values = {
        (skewed_key(rng), random_time(rng)): rng.choice(["a", "a", "a", "b", None])
        for _ in range(500)
    }
    return [(key, time, values[key, time]) for key, time in sorted(values)]


@pytest.mark.parametrize("minutes", [[], [1], [60], [30, 120]])
def test_validity_periods_are_independent_of_time_bucket_sizes(spark, draw, minutes):
    bucket_sizes = [timedelta(minutes=size) for size in minutes]
    versions, expected = random_versions(draw), []
    for key, key_versions in groupby(versions, lambda row: row[0]):
        runs = [list(run) for _, run in groupby(key_versions, lambda row: row[2])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (key, run[0][1], end, run[0][2], len(run))
            for run, end in zip(runs, end_times)
        ]
    versions_df = create_dataframe(
        spark, versions, struct_of(key=TEXT, time=TIME, value=TEXT)
    )
    assert row_multiset(
        build_validity_periods(versions_df, "key", "time", "value", bucket_sizes)
    ) == row_multiset(expected)


def test_as_of_join_matches_latest_version_at_or_before_event(spark, draw):
    versions = random_versions(draw)
    events = [(skewed_key(draw, 35), random_time(draw)) for _ in range(600)]

    def get_value_as_of(key, time):
        return (
            [None]
            + [
                value
                for version_key, valid_from, value in versions
                if version_key == key and valid_from <= time
            ]
        )[-1]

    joined_df = as_of_join(
        create_dataframe(spark, events, struct_of(key=TEXT, time=TIME)),
        create_dataframe(spark, versions, struct_of(key=TEXT, time=TIME, value=TEXT)),
        "key",
        "time",
    )
    assert row_multiset(joined_df) == row_multiset(
        (key, time, get_value_as_of(key, time)) for key, time in events
    )


@pytest.mark.parametrize("limit", [0, 10**6])
def test_upsert_and_semi_join_give_same_results_with_and_without_broadcast(
    spark, settings, limit
):
    settings({BROADCAST_LIMIT_CONF: limit, "spark.sql.autoBroadcastJoinThreshold": -1})
    schema = struct_of(value=LONG, key=TEXT)
    existing_df = create_dataframe(
        spark, [(1, "a"), (1, "a"), (2, "b"), (2, "b"), (3, None), (4, "A")], schema
    )
    batch_df = create_dataframe(spark, [(5, "a"), (5, "a"), (6, None)], schema)
    upserted_df = upsert_by_key(existing_df, batch_df, ["key"])
    assert row_multiset(upserted_df, "value") == row_multiset([2, 2, 3, 4, 5, 5, 6])
    assert row_multiset(semi_join(existing_df, batch_df, ["key"])) == row_multiset(
        [(1, "a")] * 2
    )
    assert set(re.findall(r"\w+Join", physical_plan(upserted_df))) == {
        "BroadcastHashJoin" if limit else "ShuffledHashJoin"
    }


@pytest.mark.parametrize("limit", [2**20, 0])
def test_size_aware_lookup_join_broadcasts_only_within_limit(spark, settings, limit):
    settings({BROADCAST_LIMIT_CONF: limit, "spark.sql.autoBroadcastJoinThreshold": -1})
    joined_df = size_aware_lookup_join(
        spark.range(3),
        spark.range(2).selectExpr("id", "id + 5 AS value"),
        ["id"],
        "left",
    )
    assert row_multiset(joined_df) == row_multiset([(0, 5), (1, 6), (2, None)])
    assert ("Broadcast" in physical_plan(joined_df)) == bool(limit)


def test_tiled_join_matches_plain_join(spark, draw):
    left, right = (
        [
            (draw.choice([skewed_key(draw), None]), draw.randrange(40))
            for _ in range(300)
        ]
        for _ in "lr"
    )
    joined_df = tiled_join(
        create_dataframe(spark, left, struct_of(key=TEXT, x=LONG)),
        create_dataframe(spark, right, struct_of(key=TEXT, y=LONG)),
        ["key"],
        tile_rows=3,
    )
    assert row_multiset(joined_df) == row_multiset(
        (key, x, y)
        for key, x in left
        for right_key, y in right
        if key and key == right_key
    )


def test_repeat_rows_across_chunks(spark):
    repeat_counts = {"one": 1, "full": 10_000, "over": 10_001, "many": 35_000}
    repeated_df = repeat_rows(
        create_dataframe(
            spark, list(repeat_counts.items()), struct_of(name=TEXT, n=LONG)
        ),
        "n",
    )
    assert dict(repeated_df.groupBy("name").count().collect()) == repeat_counts


@pytest.mark.parametrize("block_size", [2, 64])
def test_count_shared_members_counts_each_pair_once(spark, draw, block_size):
    memberships = sorted(
        {(skewed_key(draw, 100), f"owner {draw.randrange(25)}") for _ in range(400)}
    )
    expected = Counter(
        pair
        for _, rows in groupby(memberships, lambda row: row[0])
        for pair in combinations([row[1] for row in rows], 2)
    )
    overlap_df = count_shared_members(
        create_dataframe(spark, memberships, struct_of(item=TEXT, owner=TEXT)),
        "owner",
        "item",
        block_size,
    )
    assert row_multiset(overlap_df) == row_multiset(
        (*pair, count) for pair, count in expected.items()
    )


def test_connected_components_span_partitions(spark, settings, draw):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    chain = [f"link {i}" for i in draw.sample(range(300), 300)]
    leaves = [f"leaf {i}" for i in range(150)]
    edges = [
        *pairwise(chain),
        *(("hub", leaf) for leaf in leaves),
        ("alone", "alone"),
        ("", "é"),
        ("", "é"),
    ]
    labelled_nodes = connected_components(
        create_dataframe(spark, edges, struct_of(node=TEXT, neighbour=TEXT))
    ).collect()
    nodes_by_component = {}
    for node, component in sorted(labelled_nodes):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, [chain, ["hub", *leaves], ["alone"], ["", "é"]])
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize("has_cycles", [True, False])
def test_page_rank_matches_power_iteration(spark, draw, has_cycles):
    num_nodes, num_iterations = 40, 7
    pairs = {
        (
            draw.randrange(30),
            draw.choice([0, draw.randrange(num_nodes), draw.randrange(num_nodes)]),
        )
        for _ in range(90)
    }
    edges = [
        (src, dst)
        for src, dst in pairs
        if src != dst and (has_cycles or src // 10 > dst // 10)
    ]
    matrix = np.zeros((num_nodes, num_nodes))
    matrix[tuple(zip(*edges))] = 1
    matrix[matrix.sum(axis=1) == 0] = 1
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(num_iterations):
        expected = 0.15 / num_nodes + 0.85 * expected @ (
            matrix / matrix.sum(axis=1, keepdims=True)
        )
    ranks_df = page_rank(
        spark.range(num_nodes),
        create_dataframe(spark, edges, struct_of(source=LONG, target=LONG)),
        num_iterations,
    )
    assert [row.score for row in sorted(ranks_df.collect())] == pytest.approx(
        expected, rel=1e-10
    )
