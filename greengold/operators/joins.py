"""Equi-joins that handle skewed join keys. Null keys never match."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greengold.session import get_shuffle_partitions, run_concurrently
from greengold.sources.scratch import stage, stage_with_metric

# Session config for the maximum in-memory size, in bytes, of a key set that may be broadcast.
BROADCAST_LIMIT_CONF = "spark.greengold.maxBroadcastKeyBytes"
_DEFAULT_BROADCAST_LIMIT = 256 * 2**20
_HASH_ENTRY_BYTES = 64


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which has one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle,
    which a table just grouped by the keys does not. Adding the key hash to the join keys forces that
    shuffle, and lets the sort compare integers instead of DOIs with a common prefix.
    """
    key_hash = F.xxhash64(*keys)
    joined = df.withColumn("_hash", key_hash).join(
        lookup_df.withColumn("_hash", key_hash), ["_hash", *keys], how
    )
    return joined.drop("_hash")


def _size(df: DataFrame) -> Column:
    """Build an aggregate estimating the hash table size of ``df`` in bytes, duplicates included. Assumes scalar columns."""
    return F.coalesce(
        F.sum(F.octet_length(F.concat_ws("", *df.columns)) + _HASH_ENTRY_BYTES),
        F.lit(0),
    )


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_CONF, str(_DEFAULT_BROADCAST_LIMIT)))


def size_aware_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Stage ``lookup_df`` and use a broadcast join if it is small enough; otherwise use :func:`lookup_join`."""
    lookup_df, size_bytes = stage_with_metric(lookup_df, _size(lookup_df))
    if size_bytes <= _get_broadcast_limit(df.sparkSession):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return lookup_join(df, lookup_df, keys, how)


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``other``."""
    return _membership_join(df, other, keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key does not exist in ``other``."""
    return _membership_join(df, other, keys, "left_anti")


def _membership_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Semi- or anti-join a large table, avoiding a shuffle whenever the keys can be broadcast.

    The key size is measured up front, because AQE would start the shuffle before knowing it. As a result,
    ``other`` is read twice and should be materialized.
    """
    keys_df = other.select(*keys).dropna()
    if keys_df.select(_size(keys_df)).collect()[0][0] <= _get_broadcast_limit(
        df.sparkSession
    ):
        filtered = df.join(F.broadcast(keys_df), list(keys), how)
    else:
        # The key side of each partition is tiny, so a shuffle hash join is cheaper than a sort-merge join.
        filtered = lookup_join(df, keys_df.distinct().hint("shuffle_hash"), keys, how)
    return filtered.selectExpr(*df.columns)


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = 500
) -> DataFrame:
    """Perform a many-to-many inner join, salting both sides to handle skew.

    On each side, a key's rows are salted into buckets of about ``tile_rows``. Each pair of buckets (a tile) is
    joined independently, so the output of a hot key is evenly distributed without being shuffled.
    """

    def stage_with_row_ids(df: DataFrame) -> DataFrame:
        # Staging keeps each row's ID, and therefore its salt, stable across task retries.
        return stage(df.withColumn("_row", F.monotonically_increasing_id()))

    def count_buckets(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.expr(f"ceil(count(*) / {tile_rows}) AS {side}_strips")
        )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt_sql = f"pmod(xxhash64(_row), {side}_strips) AS {side}"
        other_salts_sql = (
            f"explode(sequence(0, {other_side}_strips - 1)) AS {other_side}"
        )
        return (
            lookup_join(df, bucket_counts, keys)
            .selectExpr(*df.columns, salt_sql, other_salts_sql)
            .drop("_row")
        )

    spark = left.sparkSession
    tile_keys = [*keys, "_left", "_right"]
    left, right = run_concurrently(
        spark, partial(stage_with_row_ids, left), partial(stage_with_row_ids, right)
    )
    bucket_counts = count_buckets(left, "_left").join(
        count_buckets(right, "_right"), list(keys)
    )
    tiled_left = assign_tiles(left, "_left", "_right").repartition(
        get_shuffle_partitions(spark), *tile_keys
    )
    tiled_right = assign_tiles(right, "_right", "_left").repartition(
        get_shuffle_partitions(spark), *tile_keys
    )
    return tiled_left.join(tiled_right, tile_keys).drop("_left", "_right")
