"""Approximate nearest neighbour search using random projection forests.

Vectors are partitioned by spatial region into shards of bounded size (see ``vector_regions``). Each task builds
its shard's forest once, then processes the queries routed to that region in batches. Candidates from the visited
leaves are reranked by exact distance, and each query's top results are merged across shards. Neither input is
broadcast, and each vector is shuffled once.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greengold.llm.arrays import lengths_to_offsets
from greengold.llm.projection_forest import Forest, euclidean_distances
from greengold.llm.tasks import Batches, rows_to_batches, map_groups
from greengold.llm.vector_regions import Regions, as_matrix, fit_regions

_NEIGHBOURS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)

# Takes a shard's distinct vectors and returns a function that maps a query to candidate indices.
Indexer = Callable[[np.ndarray], Callable[[np.ndarray], np.ndarray]]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int = 10,
    recall: float = 0.97,
    trees: int = 16,
    leaf_size: int = 64,
    probes: int = 48,
    shard_size: int = 2**14,
    sample_size: int = 2**14,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the approximate ``k`` nearest ``vectors`` for each query as ``query_id, rank, vec_id, score``.

    ``score`` is the exact Euclidean distance in double precision, with ties broken by the smaller id. A query never
    matches its own id. Every vector is indexed. Each shard calibrates the number of leaves needed to reach
    ``recall`` against a brute-force search for ``probes`` of its own vectors, so the search cost adapts to the
    data. The number of regions to search is calibrated the same way. Regions are fitted on at most ``sample_size``
    vectors, with at most one region per shard and at most one per 16 sampled vectors.

    Rows are dropped if the id is null or the vector is null, empty, all zeros, or has a null or non-finite
    component. Only vectors of the same dimension are compared. Duplicate rows count once, and an id with several
    vectors is scored by its minimum distance. Other columns are ignored. The output is empty if either input is.
    """
    if (
        min(k, trees, probes, shard_size, sample_size) < 1
        or leaf_size < 2
        or not 0 < recall <= 1
    ):
        raise ValueError(
            "Need positive counts, a leaf_size of two or more, and 0 < recall <= 1"
        )

    def build_index(shard_vectors: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        rng = np.random.default_rng(seed)
        # Leaves are at least half full, so a size of 2k + 2 gives each one k vectors in addition to the query.
        forest = Forest(shard_vectors, trees, max(leaf_size, 2 * k + 2), rng)
        num_leaves = max(forest.leaves_needed(recall, k, probes, rng), trees)
        return lambda query: forest.candidates(query, num_leaves)

    vectors, queries = (
        _filter_valid_vectors(df, id_column, vector_column) for df in (vectors, queries)
    )
    num_shards = _shard_count(vectors, shard_size)
    if num_shards == 1:
        return _search(
            *_route_to_all_shards(vectors, queries, num_shards), build_index, k
        )
    # Recall losses across and within regions add up, so region routing gets a small share of the error budget.
    regions = fit_regions(
        vectors,
        num_shards,
        k=k,
        recall=1 - (1 - recall) / 4,
        sample_size=sample_size,
        seed=seed,
    )
    return _search(
        *_route_to_nearby_shards(vectors, queries, regions, shard_size, k),
        build_index,
        k,
    )


def measure_recall(
    results_df: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int = 10,
    shard_size: int = 2**14,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> float:
    """Return the fraction of the queries' true ``k`` nearest neighbours in ``results_df``, or 1 if none exist."""
    vectors, queries = (
        _filter_valid_vectors(df, id_column, vector_column) for df in (vectors, queries)
    )
    sharded_dfs = _route_to_all_shards(
        vectors, queries, _shard_count(vectors, shard_size)
    )
    exact_df = _search(
        *sharded_dfs, lambda shard_vectors: lambda _: np.arange(len(shard_vectors)), k
    )
    hits_df = exact_df.join(
        results_df.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits_df.agg(F.expr("coalesce(avg(coalesce(hit, 0)), 1)")).first()[0]


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    is_finite = "forall(vector, x -> abs(double(x)) < double('infinity'))"
    return df.filter(f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)")


def _shard_count(vectors: DataFrame, shard_size: int) -> int:
    return max(math.ceil(vectors.count() / shard_size), 1)


def _route_to_all_shards(
    vectors: DataFrame, queries: DataFrame, num_shards: int
) -> tuple[DataFrame, DataFrame]:
    """Hash each vector to one ``shard`` and replicate each query to all shards."""
    return (
        vectors.selectExpr("*", f"pmod(xxhash64(id, vector), {num_shards}) AS shard"),
        queries.selectExpr("*", f"explode(sequence(0L, {num_shards - 1})) AS shard"),
    )


def _route_to_nearby_shards(
    vectors: DataFrame, queries: DataFrame, regions: Regions, shard_size: int, k: int
) -> tuple[DataFrame, DataFrame]:
    """Hash each vector to one ``shard`` in its region and replicate each query to the shards of nearby regions."""
    assigned_df = regions.place(vectors)
    # Count an id with vectors in several regions only in the lowest-numbered one.
    is_first = F.expr("region = min(region) OVER (PARTITION BY id)")
    counts_df = (
        assigned_df.groupBy("id", "region").count().withColumn("is_first", is_first)
    )
    vector_counts, id_counts = np.zeros((2, regions.count), np.int64)
    for region, *counts in (
        counts_df.groupBy("region")
        .agg(F.sum("count"), F.count_if("is_first"))
        .collect()
    ):
        vector_counts[region], id_counts[region] = counts
    # Search enough regions that even the smallest ones together contain k ids other than the query's.
    min_visits = int(np.searchsorted(np.cumsum(np.sort(id_counts[:-1])), k + 1)) + 1
    regions = replace(
        regions, visits=min(max(regions.visits, min_visits), regions.count - 1)
    )
    shard_offsets = F.lit(
        lengths_to_offsets(np.maximum(-(-vector_counts // shard_size), 1)).astype(
            np.int64
        )
    )
    start = shard_offsets[F.col("region")]
    end = shard_offsets[F.col("region") + 1]
    return (
        assigned_df.select(
            "id",
            "vector",
            (start + F.pmod(F.xxhash64("id", "vector"), end - start)).alias("shard"),
        ),
        regions.route(queries).select(
            "id", "vector", F.explode(F.sequence(start, end - 1)).alias("shard")
        ),
    )


def _search(
    vectors: DataFrame, queries: DataFrame, indexer: Indexer, k: int
) -> DataFrame:
    combined_df = vectors.withColumn("is_query", F.lit(False)).union(
        queries.withColumn("is_query", F.lit(True))
    )
    combined_df = combined_df.withColumn(
        "shard", F.expr("(bigint(size(vector)) << 32) + shard")
    )

    def search_shard(batches: Batches) -> Batches:
        return rows_to_batches(
            _nearest_in_shard(batches, indexer, k), _NEIGHBOURS_SCHEMA, len
        )

    candidates_df = map_groups(
        combined_df, "shard", search_shard, _NEIGHBOURS_SCHEMA, "is_query"
    ).repartition("query_id")
    deduplicated_df = candidates_df.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return deduplicated_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _nearest_in_shard(
    batches: Batches, indexer: Indexer, k: int
) -> Iterator[tuple[int, int, float]]:
    """Yield the top ``k`` neighbours of each query within one shard.

    Vectors must precede queries in ``batches``. Duplicate vectors are indexed once, with all their ids.
    """
    ids_by_vector = defaultdict(set)
    get_candidates = None
    for batch in batches:
        matrix = as_matrix(batch["vector"], len(batch["vector"][0]))
        for row_id, vector, is_query in zip(
            batch["id"].to_pylist(), matrix, batch["is_query"].to_pylist()
        ):
            if not is_query:
                ids_by_vector[vector.tobytes()].add(row_id)
            elif ids_by_vector:
                if get_candidates is None:
                    vector_keys = sorted(ids_by_vector)
                    shard_vectors = np.frombuffer(b"".join(vector_keys)).reshape(
                        len(vector_keys), -1
                    )
                    ids = [sorted(ids_by_vector[key])[: k + 1] for key in vector_keys]
                    get_candidates = indexer(shard_vectors)
                candidates = get_candidates(vector)
                top_k = _select_top_k(
                    row_id,
                    candidates,
                    euclidean_distances(shard_vectors[candidates], vector),
                    ids,
                    k,
                )
                # A few ids with many vectors can fill all the visited leaves, so fall back to brute force.
                if len(top_k) < k:
                    top_k = _select_top_k(
                        row_id,
                        np.arange(len(shard_vectors)),
                        euclidean_distances(shard_vectors, vector),
                        ids,
                        k,
                    )
                yield from top_k


def _select_top_k(
    query_id: int,
    candidates: np.ndarray,
    scores: np.ndarray,
    ids: list[list[int]],
    k: int,
) -> list[tuple[int, int, float]]:
    scores_by_id, last_score = {}, 0.0
    for idx in np.argsort(scores):
        if len(scores_by_id) >= k and scores[idx] > last_score:
            break
        last_score = float(scores[idx])
        scores_by_id = {
            vec_id: last_score for vec_id in ids[candidates[idx]] if vec_id != query_id
        } | scores_by_id
    return [
        (query_id, vec_id, score)
        for score, vec_id in sorted(zip(scores_by_id.values(), scores_by_id))[:k]
    ]
