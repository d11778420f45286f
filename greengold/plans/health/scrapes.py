"""Metrics for recent scrapes. "Green" scrapes target repositories and "hybrid" scrapes target publishers.

Lookback windows have an exclusive start and no upper bound, so scrapes that finish during the run are included.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greengold.functions.publishers import scrape_group
from greengold.functions.times import (
    DEFAULT_AS_OF,
    lookback_start,
    needs_run_time,
    timestamp_sql,
)
from greengold.operators.balance import with_column_evaluated_once
from greengold.operators.documents import with_json_strings
from greengold.sources.sinks import append_metrics
from greengold.sources.store import Store

RATE_HOURS = 8
BREAKDOWN_HOURS = (2, 8)
PUBLISHER_HOURS = (24, 72, 168, 336)

ANY_ERROR = "error != ''"
# Exclude HTTP 403 responses, which do not reflect scraper health. The underscore is a LIKE wildcard.
SCRAPER_ERROR = f"{ANY_ERROR} AND error NOT LIKE '%status_code=403%'"

_LINK_DIMENSIONS = {
    "has_pdf": "string(scrape_pdf_url IS NOT NULL)",
    "has_metadata_url": "string(scrape_metadata_url IS NOT NULL)",
}


def filter_recent_scrapes(df: DataFrame, as_of: datetime, hours: int) -> DataFrame:
    """Return rows last scraped after ``as_of`` minus ``hours``."""
    return df.filter(F.col("scrape_updated") > lookback_start(as_of, hours=hours))


def compute_hourly_rates(counts: DataFrame, hours: int | str) -> DataFrame:
    """Replace the ``pages`` and ``errors`` columns with rates over ``hours`` (a number or a column name)."""
    pages_per_hour = f"pages / {hours}"
    errors_per_hour = f"errors / {hours}"
    return counts.selectExpr(
        "* EXCEPT (pages, errors)",
        f"{pages_per_hour} AS pages_scraped_per_hour",
        f"{errors_per_hour} AS errors_per_hour",
        f"{errors_per_hour} / greatest({pages_per_hour}, 1) AS error_rate",
    )


def count_by_lookback(
    scrapes: DataFrame,
    keys: Sequence[str],
    as_of: datetime,
    lookback_hours: Sequence[int],
) -> DataFrame:
    """Count scrapes by ``keys`` and lookback window, including zeros. Aggregates before exploding to limit fan-out."""
    counts_sql = ", ".join(
        f"{hours}L, count_if(scrape_updated > {timestamp_sql(as_of - timedelta(hours=hours))})"
        for hours in lookback_hours
    )
    counts = scrapes.groupBy(*keys).agg(F.expr(f"map({counts_sql}) AS counts"))
    return counts.selectExpr(*keys, "explode(counts) AS (interval_hours, count)")


def count_by_dimension(
    scrapes: DataFrame, dimensions: Mapping[str, str], as_of: datetime
) -> DataFrame:
    """Count scrapes by lookback window and dimension value. ``dimensions`` maps names to SQL expressions."""
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in dimensions.items())
    unpivoted = scrapes.selectExpr(
        "scrape_updated",
        f"stack({len(dimensions)}, {stack_args}) AS (dimension, value)",
    )
    counts = count_by_lookback(
        unpivoted, ["dimension", "value"], as_of, BREAKDOWN_HOURS
    )
    return counts.filter("count > 0").selectExpr(
        "interval_hours", "dimension", "value", "count"
    )


@needs_run_time
def log_green_scrape_rate(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Log hourly page and error rates for repository scrapes over the last eight hours."""
    store = Store(spark, source, target)
    pages = filter_recent_scrapes(store.read("page_new"), as_of, RATE_HOURS)
    counts = pages.selectExpr(
        "count(*) AS pages", f"sum(IF({SCRAPER_ERROR}, 1, 0)) AS errors"
    )
    return append_metrics(
        store, "green_scrape_rate", compute_hourly_rates(counts, RATE_HOURS), as_of
    )


@needs_run_time
def log_green_scrape_by_endpoint(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Log hourly rates for each repository with errors, including HTTP 403s, in the last eight hours."""
    store = Store(spark, source, target)
    pages = filter_recent_scrapes(store.read("page_new"), as_of, RATE_HOURS)
    counts = pages.groupBy("endpoint_id").agg(
        F.expr("count(*) AS pages"), F.expr(f"count_if({ANY_ERROR}) AS errors")
    )
    rates = compute_hourly_rates(counts.filter("errors > 0"), RATE_HOURS)
    return append_metrics(store, "green_scrape_by_endpoint", rates, as_of)


@needs_run_time
def log_green_scrape_breakdown(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Log repository scrape counts by version, licence and link presence for the last two and eight hours."""
    store = Store(spark, source, target)
    pages = filter_recent_scrapes(store.read("page_new"), as_of, max(BREAKDOWN_HOURS))
    dimensions = {
        name: name for name in ("scrape_version", "scrape_license")
    } | _LINK_DIMENSIONS
    return append_metrics(
        store,
        "green_scrape_breakdown",
        count_by_dimension(pages, dimensions, as_of),
        as_of,
    )


@needs_run_time
def log_hybrid_scrape_breakdown(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Log publisher scrape counts by evidence, licence, link presence and status for the last two and eight hours."""
    store = Store(spark, source, target)
    scrapes = filter_recent_scrapes(store.read("pub"), as_of, max(BREAKDOWN_HOURS))
    articles = with_json_strings(scrapes, "response_jsonb", "oa_status")
    dimensions = {
        name: name for name in ("scrape_evidence", "scrape_license", "oa_status")
    } | _LINK_DIMENSIONS
    return append_metrics(
        store,
        "hybrid_scrape_breakdown",
        count_by_dimension(articles, dimensions, as_of),
        as_of,
    )


@needs_run_time
def log_hybrid_status_by_publisher(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Log status counts for six large publishers' articles scraped in the last 1, 3, 7 and 14 days."""
    store = Store(spark, source, target)
    keys = ["publisher", "oa_status"]
    scrapes = filter_recent_scrapes(store.read("pub"), as_of, max(PUBLISHER_HOURS))
    counts_by_name = count_by_lookback(
        with_json_strings(scrapes, "response_jsonb", *keys),
        keys,
        as_of,
        PUBLISHER_HOURS,
    )
    normalized = with_column_evaluated_once(
        counts_by_name, "publisher", scrape_group("publisher")
    ).dropna(subset=keys)
    counts = normalized.groupBy("publisher", "interval_hours", "oa_status").agg(
        F.expr("sum(count) AS count")
    )
    return append_metrics(store, "hybrid_status_by_publisher", counts, as_of)


@needs_run_time
def endpoint_error_spikes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    baseline_days: int = 14,
    z_limit: float = 3.09,
) -> DataFrame:
    """Flag repositories whose error rate in the last eight hours is significantly above their baseline.

    Uses a pooled two-proportion z-test. The default ``z_limit`` gives a one-sided significance level of 0.001.
    """
    pages = filter_recent_scrapes(
        Store(spark, source, target).read("page_new"), as_of, 24 * baseline_days
    )
    pages = pages.withColumn(
        "recent", F.col("scrape_updated") > lookback_start(as_of, hours=RATE_HOURS)
    )
    counts = pages.groupBy("endpoint_id").agg(
        F.expr("count_if(recent) AS recent_pages"),
        F.expr(f"count_if(recent AND {ANY_ERROR}) AS recent_errors"),
        F.expr("count_if(NOT recent) AS earlier_pages"),
        F.expr(f"count_if(NOT recent AND {ANY_ERROR}) AS earlier_errors"),
    )
    pooled_rate = "(recent_errors + earlier_errors) / (recent_pages + earlier_pages)"
    standard_error = f"sqrt({pooled_rate} * (1 - {pooled_rate}) * (1 / recent_pages + 1 / earlier_pages))"
    rate_diff = "recent_errors / recent_pages - earlier_errors / earlier_pages"
    return (
        counts.filter(
            "endpoint_id IS NOT NULL AND recent_pages > 0 AND earlier_pages > 0"
        )
        .selectExpr("*", f"try_divide({rate_diff}, {standard_error}) AS z_score")
        .withColumn("is_spike", (F.col("z_score") > z_limit).eqNullSafe(True))
    )
