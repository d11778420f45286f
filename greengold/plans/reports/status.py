"""Time series of open-access metrics across all articles."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greengold.functions.text import null_as_text
from greengold.functions.times import DEFAULT_AS_OF, timestamp_lit, needs_run_time
from greengold.plans.warehouse.history import STATUS_SERIES
from greengold.plans.warehouse.tables import LIVE
from greengold.sources.sinks import append_metrics, upsert_table
from greengold.sources.store import Store


@needs_run_time
def log_articles_by_status(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Record article counts per open-access status. A rerun overwrites its own counts."""
    store = Store(spark, source, target)
    counts = store.read(LIVE).groupBy(null_as_text("oa_status").alias("status")).count()
    metrics = counts.select(
        "status", timestamp_lit(as_of).alias("time"), F.expr("count AS num_articles")
    )
    return upsert_table(
        store, STATUS_SERIES, metrics, ["status", "time"], as_of
    ).filter(F.col("time") == timestamp_lit(as_of))


@needs_run_time
def log_articles_by_status_version(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Record article counts per status and version of the best open-access location."""
    store = Store(spark, source, target)
    group_cols = null_as_text("oa_status").alias("oa_status"), null_as_text(
        "best_oa_location.version"
    ).alias("version")
    counts = (
        store.read(LIVE).groupBy(*group_cols).agg(F.expr("count(*) AS num_articles"))
    )
    return append_metrics(store, "articles_by_status_version", counts, as_of)


@needs_run_time
def log_license_proportion(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Record the proportion of all articles, including closed ones, whose best open-access location has a license."""
    store = Store(spark, source, target)
    proportion_sql = "try_divide(count(best_oa_location.license), count(*)) AS proportion_of_dois_with_license"
    return append_metrics(
        store, "license_proportion", store.read(LIVE).selectExpr(proportion_sql), as_of
    )
