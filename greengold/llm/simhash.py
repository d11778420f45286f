"""Near-duplicate detection with SimHash and a meet-in-the-middle Hamming ball search.

Two fingerprints within Hamming distance ``d`` share a variant about halfway between them. Each distinct fingerprint
therefore emits every variant within half the radius, and fingerprints that share a variant are compared. Only
fingerprints are shuffled. They are deduplicated first, so a variant's group never exceeds the size of a Hamming
ball, regardless of data skew.
"""

from itertools import combinations, repeat
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greengold.llm.tasks import add_columns, text_or_empty
from greengold.operators.graph import connected_components
from greengold.operators.joins import lookup_join
from greengold.session import get_shuffle_partitions
from greengold.sources.scratch import stage

_SEED = 42
_VOTE_BATCH_SIZE = 2**16 - 1
_FINGERPRINT_SCHEMA = pa.schema([("fingerprint", pa.int64())])


def compute_simhash(text: bytes, shingle: int = 3) -> int:
    """Return the unsigned SimHash of UTF-8 text: the bits set in over half the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Text with fewer than ``shingle`` words
    forms a single shingle, and text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(min(shingle, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(0, np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id, text_hash, fingerprint, component_id, is_first`` for each row of ``documents``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest id in
    the connected component. ``fingerprint`` is a signed 64-bit integer. ``is_first`` marks the group's
    representative: the document with the smallest id, with ties broken by the smallest ``text_hash``.

    Null, empty and blank texts have fingerprint zero and are matched like any other. Duplicate rows are preserved.
    Null ids sort last, so ``component_id`` is null only if every id in the group is null. Other columns are
    ignored, and empty input produces empty output.
    """
    if shingle < 1 or max_distance < 0:
        raise ValueError(
            "shingle must be positive, and max_distance must not be negative"
        )

    def compute_fingerprints(texts: pa.Array) -> pa.RecordBatch:
        values = [
            compute_simhash(text, shingle)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return pa.record_batch(
            [np.array(values, np.uint64).view(np.int64)], _FINGERPRINT_SCHEMA
        )

    texts = documents.select(
        F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )
    fingerprints = add_columns(
        texts, compute_fingerprints, _FINGERPRINT_SCHEMA, F.col("text")
    )
    fingerprints = stage(
        fingerprints.selectExpr("doc_id", "xxhash64(text) AS text_hash", "fingerprint")
    )
    first_doc = F.expr(
        "min(struct(doc_id IS NULL AS unknown, doc_id, text_hash)) AS first"
    )
    distinct_fingerprints = stage(fingerprints.groupBy("fingerprint").agg(first_doc))
    edges = build_fingerprint_edges(distinct_fingerprints, max_distance)
    components = connected_components(
        edges.selectExpr("hex(hub) AS node", "hex(fingerprint) AS neighbour")
    )
    members = stage(
        distinct_fingerprints.withColumn("node", F.hex("fingerprint")).join(
            components, "node"
        )
    )
    leaders = members.groupBy("component").agg(F.min("first").alias("leader"))
    leader_lookup = lookup_join(members, leaders, ["component"]).select(
        "fingerprint", "leader"
    )
    representatives = distinct_fingerprints.join(
        leader_lookup, "fingerprint", "left"
    ).selectExpr("fingerprint", "coalesce(leader, first) AS first")
    return lookup_join(fingerprints, representatives, ["fingerprint"]).selectExpr(
        "doc_id",
        "text_hash",
        "fingerprint",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AND text_hash = first.text_hash AS is_first",
    )


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return verified ``hub, fingerprint`` edges that connect all fingerprints within ``max_distance``.

    Instead of generating all pairs in a group, each member is linked to the hub, the member nearest to the variant.
    Any pair within ``max_distance`` shares a variant at most ``max_distance // 2`` from one of the two. The hub is
    at least as close to that variant, so it is within ``max_distance`` of both.
    """
    flip_counts = range((max_distance + 1) // 2 + 1)
    masks = [
        sum(1 << bit for bit in bits)
        for n_flips in flip_counts
        for bits in combinations(range(64), n_flips)
    ]
    flips = F.expr(
        f"explode(array({', '.join(f'{mask}L' for mask in np.array(masks, np.uint64).view(np.int64))}))"
    )
    # Repartition explicitly, or Spark would size tasks by the input fingerprints rather than the exploded variants.
    repartitioned = distinct_fingerprints.repartition(
        get_shuffle_partitions(distinct_fingerprints.sparkSession), "fingerprint"
    )
    exploded = repartitioned.select("fingerprint", flips.alias("flips"))
    variants = exploded.selectExpr("fingerprint ^ flips AS variant", "flips")
    window = Window.partitionBy("variant").orderBy(F.bit_count("flips"), "flips")
    with_hub = variants.withColumn(
        "hub_flips",
        F.first("flips").over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    pairs = with_hub.filter("flips != hub_flips").selectExpr(
        "variant ^ hub_flips AS hub", "variant ^ flips AS fingerprint"
    )
    return pairs.distinct().filter(f"bit_count(hub ^ fingerprint) <= {max_distance}")


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the representative row, with all its columns, of each group from :func:`find_near_duplicate_groups`.

    Among rows with the same id and text, an arbitrary one is kept.
    """
    groups = find_near_duplicate_groups(
        documents,
        shingle=shingle,
        max_distance=max_distance,
        id_column=id_column,
        text_column=text_column,
    )
    join_key = f"_{uuid4().hex}"
    key_expr = F.concat_ws(" ", F.xxhash64(text_or_empty(text_column)), id_column)
    representatives = (
        groups.filter("is_first")
        .select(F.concat_ws(" ", "text_hash", "doc_id").alias(join_key))
        .distinct()
    )
    # Duplicates are dropped both before and after the shuffle, and the inner join reuses that shuffle. A semi join
    # would be pushed below the deduplication and require a second shuffle.
    deduplicated = documents.withColumn(join_key, key_expr).dropDuplicates([join_key])
    return deduplicated.join(representatives, join_key).drop(join_key)
