"""Per-key time series operations that avoid sending all rows of a key to one task.

A window partitioned only by key would do exactly that, so rows are split into time buckets instead. Windows
run within each bucket, and only one or two summary rows per bucket are processed across the key's full history.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greengold.functions.times import time_bucket

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def build_validity_periods(
    versions: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    bucket_sizes: Sequence[timedelta] = (MINUTE, DAY),
) -> DataFrame:
    """Merge each key's consecutive versions with equal ``value_col``. Rows must be unique by key and time.

    Returns the key, ``valid_from``, ``valid_to`` (null for the last period), the value and ``num_versions``.
    Periods are merged at each of ``bucket_sizes``, each a multiple of the previous one, and then across buckets.
    """
    periods = versions.selectExpr(
        key,
        value_col,
        f"{time_col} AS valid_from",
        "CAST(NULL AS timestamp_ntz) AS valid_to",
        "1L AS num_versions",
        "false AS _final",
    )
    for bucket in (
        *(time_bucket("valid_from", bucket_size) for bucket_size in bucket_sizes),
        F.lit(0),
    ):
        # A period between two others in its bucket is final, so later passes give it its own window partition.
        bucketed = periods.withColumn(
            "_part", F.struct(bucket, F.expr("IF(_final, valid_from, NULL) AS own"))
        )
        is_final = F.expr(
            "_part.own IS NOT NULL OR (_run > 1 AND valid_to IS NOT NULL)"
        )
        periods = _merge_adjacent_periods(bucketed, key, value_col).withColumn(
            "_final", is_final
        )
    return periods.select(key, "valid_from", "valid_to", value_col, "num_versions")


def _merge_adjacent_periods(periods: DataFrame, key: str, value_col: str) -> DataFrame:
    """Within each window partition, merge each open-ended period with the next one if their values are equal."""
    window_sql = f"OVER (PARTITION BY {key}, _part ORDER BY valid_from)"
    is_continuation = f"lag(valid_to IS NULL, 1, false) {window_sql} AND lag({value_col}) {window_sql} <=> {value_col}"
    merged = (
        periods.withColumn("_starts", F.expr(f"NOT ({is_continuation})"))
        .withColumn("_run", F.expr(f"count_if(_starts) {window_sql}"))
        .groupBy(key, "_part", "_run", value_col)
        .agg(
            F.expr("min(valid_from) AS valid_from"),
            F.expr("max(valid_to) AS valid_to"),
            F.expr("sum(num_versions) AS num_versions"),
        )
    )
    return merged.withColumn(
        "valid_to", F.expr(f"coalesce(valid_to, lead(valid_from) {window_sql})")
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    bucket_size: timedelta = HOUR,
) -> DataFrame:
    """Left-join each event to the latest version of its key at or before the event time.

    Keys and times must not be null, and versions must be unique by key and time. Each side is read twice. The
    cost is that of sorting both sides, regardless of how many events and versions a single key has.
    """
    value_cols = [name for name in versions.columns if name not in (key, time_col)]
    bucket = time_bucket(time_col, bucket_size).alias("_slice")
    timeline = events.select("*", bucket, F.lit(True).alias("_is_event")).unionByName(
        versions.select(
            key, time_col, bucket, F.struct(time_col, *value_cols).alias("_version")
        ),
        allowMissingColumns=True,
    )
    prior_buckets_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward = (
        timeline.groupBy(key, "_slice")
        .agg(F.max("_version").alias("_version"))
        .withColumn(
            "_version", F.last("_version", ignorenulls=True).over(prior_buckets_window)
        )
        .filter("_version IS NOT NULL")
    )
    # Nulls sort first, so a carried-forward version starts its bucket and versions precede events with the same time.
    fill_window = (
        Window.partitionBy(key, "_slice")
        .orderBy(time_col, "_is_event")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.unionByName(carried_forward, allowMissingColumns=True)
        .withColumn("_version", F.last("_version", ignorenulls=True).over(fill_window))
        .filter("_is_event")
        .select(*events.columns, *(f"_version.{name}" for name in value_cols))
    )
