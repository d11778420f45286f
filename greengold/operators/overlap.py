"""Pairwise set intersection counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greengold.operators.joins import lookup_join
from greengold.session import get_shuffle_partitions


def count_shared_members(
    memberships: DataFrame, owner_col: str, member_col: str, block_size: int = 64
) -> DataFrame:
    """Return ``a, b, num_shared`` for each owner pair ``a < b`` with a common member. Input rows must be distinct.

    Members with the same owners are aggregated before pairs are generated, so a million articles in the
    same two mirrors yield one pair. When a member has many owners, they are hashed into blocks of about
    ``block_size``, which bounds both the array sizes and the work per row.
    """
    block_counts = memberships.groupBy(member_col).agg(
        F.expr(f"ceil(count(*) / {block_size}) AS blocks")
    )
    blocks = (
        lookup_join(
            memberships, block_counts.filter("blocks > 1"), [member_col], "left"
        )
        .groupBy(
            member_col,
            "blocks",
            F.expr(f"pmod(xxhash64({owner_col}), blocks) AS block"),
        )
        .agg(F.expr(f"sort_array(collect_list({owner_col})) AS owners"))
    )
    within_block = blocks.filter("size(owners) > 1").selectExpr(
        "owners AS these", "owners AS those"
    )
    multi_block = blocks.filter("blocks > 1")
    later_blocks = multi_block.filter("block > 0").selectExpr(
        member_col, "explode(sequence(0, block - 1)) AS block", "owners AS those"
    )
    cross_block = lookup_join(
        later_blocks, multi_block, [member_col, "block"]
    ).selectExpr("owners AS these", "those")
    block_pair_counts = (
        within_block.unionByName(cross_block).groupBy("these", "those").count()
    )
    return (
        block_pair_counts.repartition(get_shuffle_partitions(memberships.sparkSession))
        .selectExpr(
            "count", "these != those AS apart", "those", "explode(these) AS one"
        )
        .selectExpr("count", "apart", "one", "explode(those) AS other")
        .filter("apart OR one < other")
        .groupBy(F.expr("least(one, other) AS a"), F.expr("greatest(one, other) AS b"))
        .agg(F.expr("sum(count) AS num_shared"))
    )
