"""Change logs for year values that differ between two snapshots of a journal table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greengold.functions.times import timestamp_lit

# Every run logs this ISSN to distinguish a day with no changes from a job that did not run.
HEARTBEAT_ISSN = "XXXX-XXXX"


def find_year_changes(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys, ``old_year`` and ``new_year`` wherever ``year`` differs; a missing side is null.

    Each side is aggregated by key and year before the join. ``copies`` holds the number of row pairs that
    each change represents.
    """

    def count_by_year(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(*keys, F.expr(f"year AS {side}_year")).agg(
            F.expr(f"count(*) AS {side}_rows")
        )

    joined = count_by_year(old_df, "old").join(
        count_by_year(new_df, "new"), list(keys), "full"
    )
    return joined.filter("old_year IS DISTINCT FROM new_year").selectExpr(
        *keys,
        "old_year",
        "new_year",
        "coalesce(old_rows, 1) * coalesce(new_rows, 1) AS copies",
    )


def log_entries(changes: DataFrame, issn_col: str, as_of: datetime) -> DataFrame:
    """Return ``changes`` plus a heartbeat row, with the run time as ``update_time``."""
    heartbeat = changes.sparkSession.sql(f"SELECT '{HEARTBEAT_ISSN}' AS {issn_col}")
    return changes.unionByName(heartbeat, allowMissingColumns=True).select(
        timestamp_lit(as_of).alias("update_time"), "*"
    )
