"""Runs of several health jobs: all metrics, and the upkeep of the queues."""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greengold.functions.times import (
    DEFAULT_AS_OF,
    timestamp_lit,
    needs_run_time,
    format_file_timestamp,
)
from greengold.plans.feeds.changefiles import log_next_feed_size
from greengold.plans.health import outcomes, queues, scrapes
from greengold.plans.reports import status
from greengold.session import run_concurrently
from greengold.sources.store import Store

log = logging.getLogger(__name__)

HEALTH_JOBS = (
    status.log_license_proportion,
    status.log_articles_by_status_version,
    outcomes.log_proxy_request_rate,
    scrapes.log_green_scrape_rate,
    scrapes.log_green_scrape_by_endpoint,
    scrapes.log_green_scrape_breakdown,
    scrapes.log_hybrid_scrape_breakdown,
    scrapes.log_hybrid_status_by_publisher,
    log_next_feed_size,
    queues.refresh_priority_histogram,
    queues.queue_throughput,
    queues.log_overdue_fraction,
    outcomes.log_status_transitions,
    outcomes.log_volatility,
    outcomes.log_pdf_validity,
)


def run_jobs(
    store: Store, jobs: Sequence[Callable[..., DataFrame]], as_of: datetime
) -> dict[str, DataFrame]:
    """Run ``jobs`` at once and return the rows that each has stored.

    Each job commits by itself, so one that fails holds up no other. The failures are raised together at the
    end.
    """

    def attempt(job: Callable[..., DataFrame]) -> DataFrame | Exception:
        try:
            return job(store.spark, store.source, store.target, as_of=as_of)
        except Exception as failure:
            log.exception("%s failed", job.__name__)
            return failure

    results = run_concurrently(store.spark, *(partial(attempt, job) for job in jobs))
    by_name = {job.__name__: result for job, result in zip(jobs, results)}
    if failures := {
        name: result
        for name, result in by_name.items()
        if isinstance(result, Exception)
    }:
        raise ExceptionGroup(
            f"Health jobs failed: {', '.join(failures)}", list(failures.values())
        )
    return by_name


@needs_run_time
def health_metrics_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Store all health metrics under one run time. Running it again adds only what is missing."""
    stored = run_jobs(Store(spark, source, target), HEALTH_JOBS, as_of)
    no_rows = spark.tvf.explode(F.lit(list(stored))).selectExpr(
        "col AS job", "0 AS rows"
    )
    counted = reduce(
        DataFrame.union,
        (rows.selectExpr(f"'{job}'", "1") for job, rows in stored.items()),
        no_rows,
    )
    return counted.groupBy("job").agg(
        timestamp_lit(as_of).alias("time"), F.expr("sum(rows) AS num_rows")
    )


@needs_run_time
def queue_upkeep_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Release stale claims and then those of paused workers, and show what each stage does to the volatility.

    Each stage stores the queues that the next one starts from. A restart skips the stages that are done.
    """
    store = Store(spark, source, target)
    steps = {
        "unstuck": queues.is_stale_worker_claim(as_of),
        "maintained": queues.is_paused_or_stale_claim(as_of),
    }
    stages = {
        "before": queues.read_queues_with_releases(
            store, before_run=f"unstuck-{format_file_timestamp(as_of)}"
        )
    }
    for name, condition in steps.items():
        run = f"{name}-{format_file_timestamp(as_of)}"
        if not store.has(queues.UPDATED_QUEUES_TABLE, run):
            queues.update_queues(store, condition, run)
        stages[name] = store.read_run(queues.UPDATED_QUEUES_TABLE, run)

    def figures(name: str, stored: DataFrame) -> DataFrame:
        spans = F.explode(
            F.lit(list(outcomes.VOLATILITY_HOURS)).cast("array<bigint>")
        ).alias("interval_hours")
        claims = stored.selectExpr(
            "count(started) AS claimed", "count_if(released) AS released"
        ).select(spans, "*")
        both = claims.join(
            outcomes.volatility(store.read("pub"), stored, as_of), "interval_hours"
        )
        return both.select(F.lit(name).alias("stage"), "*")

    return reduce(
        DataFrame.union, (figures(name, stored) for name, stored in stages.items())
    )
