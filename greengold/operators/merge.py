"""Merge operations that combine a table's existing rows with incoming ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greengold.operators.joins import anti_join


def upsert_by_key(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete the existing rows whose key is in ``updates``, then append all of ``updates``.

    Neither side is deduplicated, and a key containing a null never replaces a row.
    """
    return anti_join(existing, updates, keys).unionByName(updates)


def assert_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` unchanged, with a lazy check that fails on a null or duplicate key.

    The check adds no shuffle if ``df`` is the result of grouping by ``keys``.
    """
    value_aggs = [
        F.expr(f"any_value({name}) AS {name}")
        for name in df.columns
        if name not in keys
    ]
    grouped = df.groupBy(*keys).agg(F.expr("count(*) AS _copies"), *value_aggs)
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    error_sql = (
        f"raise_error('Null or repeated key: ' || to_json(struct({', '.join(keys)})))"
    )
    return grouped.filter(
        f"IF(_copies = 1 AND {keys_not_null}, true, {error_sql})"
    ).selectExpr(*df.columns)


def sync_by_key(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the keys and values of ``updates``, carrying over columns found only in ``existing``."""
    updates = assert_primary_key(updates, keys)
    preserved_cols = [name for name in existing.columns if name not in updates.columns]
    if not preserved_cols:
        return updates
    return updates.join(
        existing.select(*keys, *preserved_cols), list(keys), "left"
    ).select(*updates.columns, *preserved_cols)


def upsert(existing: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new keys from ``updates`` and update matching ones. Nulls also overwrite existing values."""
    unchanged = existing.join(updates.select(*keys), list(keys), "left_anti")
    return sync_by_key(existing, updates, keys).unionByName(
        unchanged, allowMissingColumns=True
    )


def upsert_counts(
    existing: DataFrame, counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert new keys from ``counts`` and add its non-key columns to the totals of matching keys."""
    totals = (
        F.expr(f"sum({name}) AS {name}") for name in counts.columns if name not in keys
    )
    return existing.unionByName(counts).groupBy(*keys).agg(*totals)


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` for each key, using map-side partial aggregation."""
    values_sql = ", ".join(name for name in df.columns if name not in keys)
    max_rows = df.groupBy(*keys).agg(
        F.expr(f"max_by(struct({values_sql}), struct({', '.join(order_cols)})) AS _row")
    )
    return max_rows.selectExpr(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )
