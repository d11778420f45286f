import numpy as np
import pyarrow.parquet as pq
import pytest

from greengold.llm.neighbours import measure_recall, nearest_neighbours
from greengold.llm.projection_forest import Forest
from greengold.llm.queries import nearest_embeddings
from greengold.llm.vector_regions import fit_regions
from tests.helpers import physical_plan
from tests.llm.corpora import table

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(results, vectors: np.ndarray, query_ids) -> float:
    """Assert that ``results`` are ranked by exact distance and return recall@10 against brute-force search."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        neighbours = sorted(row for row in results if row.query_id == query_id)
        assert [row["rank"] for row in neighbours] == list(range(1, 11))
        assert [row.score for row in neighbours] == pytest.approx(
            sorted(distances[[row.vec_id for row in neighbours]]), rel=1e-12
        )
        hits += len(
            {row.vec_id for row in neighbours}
            & set(np.argsort(distances)[1:11].tolist())
        )
    assert len(results) == 10 * len(query_ids)
    return hits / len(results)


def test_recall_on_sample_embeddings(spark, data_dir):
    embeddings = pq.read_table(data_dir / "sf0.1" / "embeddings.parquet").sort_by(
        "vec_id"
    )["embedding"]
    result_df = nearest_embeddings(spark, data_dir / "sf0.1")
    assert (
        compute_recall(
            result_df.collect(),
            np.array(embeddings.to_pylist()),
            range(0, len(embeddings), 100),
        )
        >= 0.9
    )
    assert not any(
        operator in physical_plan(result_df)
        for operator in ("Join", "Cartesian", "Broadcast")
    )


def test_recall_is_maintained_across_shards_and_measured_correctly(spark):
    vectors = (
        np.random.default_rng(1)
        .normal(size=(6000, 24))
        .astype(np.float32)
        .astype(float)
    )
    vectors_df = table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    result_df = nearest_neighbours(
        vectors_df, queries_df, shard_size=2000, leaf_size=24
    ).cache()
    recall = compute_recall(result_df.collect(), vectors, range(0, 6000, 100))
    assert recall >= 0.9
    assert measure_recall(result_df, vectors_df, queries_df) == pytest.approx(recall)


def test_forest_indexes_all_vectors_and_prunes_candidates_on_low_rank_data():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(10_001, 5)) @ rng.normal(size=(5, 64))
    forest = Forest(vectors, 8, 32, rng)
    assert len(forest.candidates(vectors[0], 10**6)) == len(vectors)
    assert (
        len(forest.candidates(vectors[0], forest.leaves_needed(0.97, 10, 48, rng)))
        < len(vectors) / 10
    )


def test_queries_prune_most_regions_and_maintain_recall_on_low_rank_data(spark):
    rng = np.random.default_rng(3)
    vectors = (
        (rng.normal(size=(20_000, 3)) @ rng.normal(size=(3, 32)))
        .astype(np.float32)
        .astype(float)
    )
    vectors_df = table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    regions = fit_regions(
        vectors_df.toDF("id", "vector"), 64, k=10, recall=0.99, sample_size=4096, seed=0
    )
    assert regions.count == 65 and regions.visits <= 8
    result_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 100 = 0"),
        shard_size=300,
        sample_size=4096,
    )
    assert compute_recall(result_df.collect(), vectors, range(0, 20_000, 100)) >= 0.9


def test_returns_k_neighbours_when_one_id_dominates_nearby_regions(spark):
    rows = [(0, [1.0, float(i)]) for i in range(2000)] + [
        (vec_id, [1.0, 3000.0 + vec_id]) for vec_id in range(1, 13)
    ]
    result_df = nearest_neighbours(
        table(spark, rows, VECTOR_SCHEMA),
        table(spark, rows[:1], VECTOR_SCHEMA),
        shard_size=100,
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == list(range(1, 11))


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 100),
        (None, [1.0, 0.0]),
        (7, [1.0, 0.0, 0.0]),
        (8, [1.0, 0.0, 2.0]),
    ]
    rows += [
        (5, [1.0, 0.0]),
        (4, [1.0, 3.0]),
        (4, [1.0, 3.0]),
        (3, [1.0, -3.0]),
        (2, [9.0, 9.0]),
        (2, [5.0, 0.0]),
    ]
    vectors_df = table(spark, rows, VECTOR_SCHEMA).selectExpr(
        "*", "'clash' AS shard", "1 AS score"
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IN (5, 7) OR vec_id >= 100"), shard_size=3
    )
    assert sorted(result_df.collect()) == [
        (5, 1, 3, 3.0),
        (5, 2, 4, 3.0),
        (5, 3, 2, 4.0),
        (7, 1, 8, 2.0),
    ]


def test_handles_heavily_duplicated_vector_and_empty_inputs(spark):
    vectors_df = table(
        spark,
        [(vec_id, [1.0, float(vec_id >= 900) * vec_id]) for vec_id in range(1000)],
        VECTOR_SCHEMA,
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 3"), shard_size=400
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == [
        0,
        1,
        2,
        4,
        5,
        6,
        7,
        8,
        9,
        10,
    ]
    assert nearest_neighbours(vectors_df.limit(0), vectors_df).collect() == []
    assert nearest_neighbours(vectors_df, vectors_df.limit(0)).collect() == []
