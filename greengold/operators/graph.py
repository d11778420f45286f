"""Iterative graph algorithms. Steps are checkpointed to shared storage, so losing an executor costs only one step."""

import math
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greengold.operators.joins import lookup_join
from greengold.sources.scratch import stage, stage_with_metric

# Steps that are written together reuse a single shuffle of the edges.
_STEPS_PER_WRITE = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for the undirected edges in the string columns ``node`` and ``neighbour``.

    ``component`` is the ID of one node in the component. A self-loop only declares that the node exists.

    The graph is contracted level by level. Each task merges the edges in its partition into clusters, and
    clusters from different tasks that share a node form the next, smaller graph. Cluster leaders are chosen
    with a new hash seed at each level, so even a long chain takes a logarithmic number of levels. No task
    needs all edges of a node, so hubs and giant components are split like any other skewed partition.
    """
    levels = []
    while True:
        clusters = stage(_local_clusters(edges, seed=len(levels)))
        # A node is in at most one cluster per task, which bounds the size of these sets.
        leaders = clusters.groupBy("node").agg(
            F.expr("sort_array(collect_set(leader)) AS leaders")
        )
        levels.append(leaders.selectExpr("node", "leaders[0] AS component"))
        shared_nodes = leaders.filter("size(leaders) > 1")
        edges = shared_nodes.selectExpr(
            "leaders[0] AS node",
            "explode(slice(leaders, 2, size(leaders))) AS neighbour",
        )
        edges, num_edges = stage_with_metric(edges.distinct(), F.count("*"))
        if not num_edges:
            return reduce(_propagate_components, reversed(levels))


def _propagate_components(upper: DataFrame, lower: DataFrame) -> DataFrame:
    mapping = upper.selectExpr("node AS component", "component AS final")
    return lookup_join(lower, mapping, ["component"], "left").selectExpr(
        "node", "coalesce(final, component) AS component"
    )


def _local_clusters(edges: DataFrame, seed: int) -> DataFrame:
    """Cluster each partition's edges and return ``node, leader``, where the leader has the cluster's lowest hash."""

    def cluster_partition(batches):
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        # Index nodes in hash order so that the lowest index in a cluster is its leader.
        endpoints = pa.chunked_array(
            table["node"].chunks + table["neighbour"].chunks
        ).cast(pa.large_string())
        endpoints = endpoints.combine_chunks().dictionary_encode()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[endpoints.indices] = np.concatenate(
            [table["node_hash"], table["neighbour_hash"]]
        )
        hash_order = np.argsort(hashes)
        src, dst = np.split(np.argsort(hash_order)[endpoints.indices], 2)
        parent = np.arange(len(hash_order))
        # Vectorized union-find: link each root to its lowest neighbour, then apply path compression.
        while (unmerged := src != dst).any():
            src, dst = src[unmerged], dst[unmerged]
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            src, dst = parent[src], parent[dst]
        node_ids = endpoints.dictionary.take(hash_order).cast(table["node"].type)
        yield pa.record_batch({"node": node_ids, "leader": node_ids.take(parent)})

    symmetric_edges = edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    hashed_edges = symmetric_edges.hint("rebalance", "node").selectExpr(
        "*",
        f"xxhash64({seed}, node) AS node_hash",
        f"xxhash64({seed}, neighbour) AS neighbour_hash",
    )
    return hashed_edges.mapInArrow(cluster_partition, "node string, leader string")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Add the PageRank ``score`` after ``iterations`` steps from a uniform start to ``nodes``, keyed by ``id``.

    ``edges`` are distinct ``source``, ``target`` pairs. Dangling nodes distribute their score uniformly.

    At each step every node gets the same base score, and the rest arrives along edges. A score is therefore a
    weighted sum of ``flow[k]``, the amount reaching the node after k hops if every node sends 1. Flows need no
    global aggregation between steps and only cover nodes at the end of a path of k edges, a set that shrinks
    quickly in a citation graph. The weights are derived from the flow totals, since scores sum to 1.
    """
    flows, totals = _compute_flows(edges, iterations, damping)
    num_nodes = max(nodes.count(), 1)
    base_scores = []
    for _ in range(iterations + 1):
        base_scores.append(
            (
                1
                - sum(
                    base * total for base, total in zip(reversed(base_scores), totals)
                )
            )
            / num_nodes
        )
    weights = F.lit(base_scores[::-1])
    inbound_scores = flows.groupBy("id").agg(
        F.sum(F.col("flow") * weights[F.col("hops")]).alias("score")
    )
    scored = nodes.join(inbound_scores, "id", "left")
    return scored.withColumn("score", F.coalesce("score", F.lit(0.0)) + base_scores[-1])


def _compute_flows(
    edges: DataFrame, max_hops: int, damping: float
) -> tuple[DataFrame, list[float]]:
    """Return ``hops, id, flow`` for 1 to ``max_hops`` hops, and the total flow for each hop count."""
    shares = edges.groupBy("source").agg(F.expr(f"{damping}D / count(*) AS share"))
    weighted_edges = stage(
        lookup_join(edges, shares, ["source"]).selectExpr(
            "source AS id", "target", "share"
        )
    )
    messages = weighted_edges.selectExpr("target", "share AS flow")
    staged_flows = []
    totals = []
    num_active_at_prune = math.inf
    for hops in batched(range(1, max_hops + 1), _STEPS_PER_WRITE):
        hop_flows = []
        for hop in hops:
            # Filter nulls here, or the next join adds the filter to its own branch only and prevents shuffle reuse.
            inflow = (
                messages.filter("target IS NOT NULL")
                .groupBy("target")
                .agg(F.expr("sum(flow) AS flow"))
            )
            hop_flows.append(
                inflow.selectExpr(f"{hop} AS hops", "target AS id", "flow")
            )
            messages = _propagate_flow(weighted_edges, hop_flows[-1])
        sums_sql = ", ".join(
            f"coalesce(sum(IF(hops = {hop}, flow, 0)), 0)" for hop in hops
        )
        metrics = F.expr(f"struct(count_if(hops = {hops[-1]}), {sums_sql})")
        flows, (num_active, *batch_totals) = stage_with_metric(
            reduce(DataFrame.union, hop_flows), metrics
        )
        staged_flows.append(flows)
        totals += batch_totals
        if not num_active or hops[-1] == max_hops:
            break
        frontier = flows.filter(f"hops = {hops[-1]}")
        # A node with no flow at this hop gets none at later hops, so its outgoing edges can be pruned.
        if num_active < num_active_at_prune / 2:
            weighted_edges = stage(weighted_edges.join(frontier, "id", "left_semi"))
            num_active_at_prune = num_active
        messages = _propagate_flow(weighted_edges, frontier)
    return reduce(DataFrame.union, staged_flows), totals


def _propagate_flow(weighted_edges: DataFrame, inflow: DataFrame) -> DataFrame:
    return weighted_edges.join(inflow, "id").selectExpr(
        "target", "flow * share AS flow"
    )
