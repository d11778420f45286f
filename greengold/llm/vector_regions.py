"""Partition the vector space into regions so that a query does not have to search every index shard.

Regions are the leaves of a single random-projection tree fitted on a bounded sample. Each vector belongs to one
region, and a query searches only the nearest regions. Their number is calibrated against a brute-force search
over all vectors. A region's shard count scales with its size, so skewed regions do not produce larger tasks.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greengold.llm.projection_forest import Forest, Splits
from greengold.llm.tasks import Batches, add_columns, map_batches

# Samples per region: the minimum needed to fit it, and the maximum that is useful for estimating its medians.
_MIN_SAMPLED, _MAX_SAMPLED = 16, 256
_NUM_PROBES = 256

_REGION_SCHEMA = pa.schema([("region", pa.int32())])
_REGION_LIST_SCHEMA = pa.schema([("regions", pa.list_(pa.int32()))])
_NEAREST_SCHEMA = pa.schema(
    [("probe", pa.int64()), ("distance", pa.float64()), ("region", pa.int32())]
)


def as_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert vectors of the same ``dimension`` to a float64 matrix with one row per vector."""
    return (
        vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), dimension)
    )


@dataclass(frozen=True)
class Regions:
    """One region per tree leaf for vectors of dimension ``length``, plus a final fallback region for all others."""

    splits: Splits
    length: int
    visits: int

    @property
    def count(self) -> int:
        return self.splits.leaves_per_tree + 1

    def _fitting(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        indices = np.flatnonzero(vectors.value_lengths().to_numpy() == self.length)
        return indices, as_matrix(vectors.take(indices), self.length)

    def place(self, df: DataFrame) -> DataFrame:
        """Add the ``region`` that contains each row's ``vector``."""

        def assign_regions(vectors: pa.Array) -> pa.RecordBatch:
            indices, matrix = self._fitting(vectors)
            regions = np.full(len(vectors), self.count - 1, np.int32)
            regions[indices] = self.splits.leaves_of(matrix)
            return pa.record_batch([regions], _REGION_SCHEMA)

        return add_columns(df, assign_regions, _REGION_SCHEMA, F.col("vector"))

    def route(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per ``region`` to search for its ``vector``."""

        def select_regions(vectors: pa.Array) -> pa.RecordBatch:
            regions = [[self.count - 1]] * len(vectors)
            for index, query in zip(*self._fitting(vectors)):
                regions[index] = np.fromiter(
                    self.splits.nearest_leaves(query), np.int32, self.visits
                )
            return pa.record_batch([regions], _REGION_LIST_SCHEMA)

        routed_df = add_columns(
            df, select_regions, _REGION_LIST_SCHEMA, F.col("vector")
        )
        return routed_df.withColumn("region", F.explode("regions")).drop("regions")


def fit_regions(
    vectors_df: DataFrame,
    max_regions: int,
    *,
    k: int,
    recall: float,
    sample_size: int,
    seed: int,
) -> Regions:
    """Fit up to ``max_regions`` regions on at most ``sample_size`` rows of a non-empty ``id, vector`` DataFrame.

    The number of regions searched per query is tuned to reach ``recall`` on the ``k`` nearest neighbours of
    sampled probe vectors. Sampling is hash-based, so the regions do not depend on row order.
    """
    sample_size = min(sample_size, _MAX_SAMPLED * max_regions)
    # Pre-filter by hash so the final sort and limit stay small regardless of the number of input tasks.
    hashed_df = vectors_df.selectExpr(
        "vector", f"pmod(xxhash64({seed}, id, vector), 1L << 52) AS lot"
    )
    min_hash, num_distinct = hashed_df.selectExpr(
        "min(lot)", "approx_count_distinct(lot)"
    ).first()
    sampled_df = hashed_df.filter(
        F.col("lot") <= max(min_hash, min(2 * sample_size / num_distinct, 1) * 2**52)
    )
    sample = (
        sampled_df.distinct()
        .orderBy("lot")
        .limit(sample_size)
        .toArrow()["vector"]
        .combine_chunks()
    )
    dimensions = sample.value_lengths().to_numpy()
    dimension = int(np.bincount(dimensions).argmax())
    train_vectors = np.unique(
        as_matrix(sample.filter(dimensions == dimension), dimension), axis=0
    )
    rng = np.random.default_rng(seed)
    num_leaves = (
        1
        << max(min(max_regions, len(train_vectors) // _MIN_SAMPLED), 1).bit_length() - 1
    )
    regions = Regions(
        Forest(
            train_vectors, 1, math.ceil(len(train_vectors) / num_leaves), rng
        ).splits,
        dimension,
        1,
    )
    probes = train_vectors[rng.permutation(len(train_vectors))[:_NUM_PROBES]]
    visit_orders = [list(regions.splits.nearest_leaves(probe)) for probe in probes]
    visits = [
        visit_orders[probe_id].index(region) + 1
        for probe_id, region in _find_neighbour_regions(vectors_df, regions, probes, k)
    ]
    return replace(
        regions, visits=int(np.quantile(visits or [1], recall, method="higher"))
    )


def _find_neighbour_regions(
    vectors_df: DataFrame, regions: Regions, probes: np.ndarray, k: int
) -> list[tuple[int, int]]:
    """Return ``(probe index, region)`` for each probe's exact ``k`` nearest neighbours, without shuffling vectors."""

    def find_partition_nearest(batches: Batches) -> Batches:
        distances = np.empty((len(probes), 0))
        region_ids = np.empty((len(probes), 0), np.int32)
        for batch in batches:
            matrix = as_matrix(batch["vector"], regions.length)
            # Squared distance without the probe's squared norm, which does not affect the ranking.
            batch_distances = np.square(matrix).sum(1) - 2 * probes @ matrix.T
            distances = np.hstack([distances, batch_distances])
            region_ids = np.hstack(
                [
                    region_ids,
                    np.broadcast_to(
                        regions.splits.leaves_of(matrix), batch_distances.shape
                    ),
                ]
            )
            if distances.shape[1] > k + 1:
                nearest = np.argpartition(distances, k, axis=1)[:, : k + 1]
                distances = np.take_along_axis(distances, nearest, 1)
                region_ids = np.take_along_axis(region_ids, nearest, 1)
        probe_ids = np.repeat(np.arange(len(probes)), distances.shape[1])
        yield pa.record_batch(
            [probe_ids, distances.ravel(), region_ids.ravel()], _NEAREST_SCHEMA
        )

    candidates_df = map_batches(
        vectors_df.select("vector").filter(F.size("vector") == regions.length),
        find_partition_nearest,
        _NEAREST_SCHEMA,
    )
    rank = F.row_number().over(
        Window.partitionBy("probe").orderBy("distance", "region")
    )
    # Skip rank 1, which is the probe itself.
    ranked_df = candidates_df.withColumn("rank", rank).filter(
        f"rank <= {k + 1} AND rank > 1"
    )
    return ranked_df.select("probe", "region").collect()
