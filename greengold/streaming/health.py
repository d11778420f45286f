"""Health metrics over event-time windows. Window starts are inclusive and window ends are exclusive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greengold.functions.times import date_partition_filter
from greengold.operators.merge import upsert_counts
from greengold.plans.health.outcomes import TRANSITION_HOURS
from greengold.plans.health.scrapes import SCRAPER_ERROR, compute_hourly_rates
from greengold.schemas import DOUBLE, LONG, TEXT, TIME, struct_of
from greengold.sources.store import Commit, Store
from greengold.streaming.runner import read_table_stream, run_stream

SCRAPE_RATES = "scrape_rates_by_window"
STATUS_TRANSITIONS = "status_transitions_by_window"
COUNTED_ARTICLES = "status_transition_articles"

# Windows of each duration start every two hours.
_SLIDE_HOURS = 2
_WINDOW_HOURS = (2, 8)

_RATES_SCHEMA = struct_of(
    window_hours=LONG,
    window_start=TIME,
    window_end=TIME,
    pages_scraped_per_hour=DOUBLE,
    errors_per_hour=DOUBLE,
    error_rate=DOUBLE,
)
_TRANSITIONS_SCHEMA = struct_of(
    window_start=TIME, oa_status_before=TEXT, oa_status_after=TEXT, num_dois=LONG
)


def compute_window_rates(bucket_counts: DataFrame) -> DataFrame:
    """Compute rates for all windows from ``pages`` and ``errors`` counts per slide interval, keyed by ``start``."""
    durations_sql = ", ".join(f"{hours}L" for hours in _WINDOW_HOURS)
    window_counts = (
        bucket_counts.selectExpr(
            "*", f"explode(array({durations_sql})) AS window_hours"
        )
        .selectExpr(
            "*", f"explode(sequence(0, window_hours - 1, {_SLIDE_HOURS})) AS hours_in"
        )
        .groupBy(
            "window_hours",
            F.expr("start - hours_in * INTERVAL 1 HOUR AS window_start"),
            F.expr("start + (window_hours - hours_in) * INTERVAL 1 HOUR AS window_end"),
        )
        .agg(F.expr("sum(pages) AS pages"), F.expr("sum(errors) AS errors"))
    )
    return compute_hourly_rates(window_counts, "window_hours")


def stream_scrape_rates(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    arrivals: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track repository scrape and error rates over two-hour tumbling and eight-hour sliding windows.

    The state holds only one row per two hours, so no watermark is needed and scrapes may arrive out of order.
    """
    store = Store(spark, source, target)
    bucket_counts = (
        read_table_stream(store, "page_new", arrivals, files_per_batch)
        .groupBy(F.window("scrape_updated", f"{_SLIDE_HOURS} hours"))
        .agg(
            F.expr("count(*) AS pages"), F.expr(f"count_if({SCRAPER_ERROR}) AS errors")
        )
        .select("window.start", "pages", "errors")
    )

    def write_batch(all_bucket_counts: DataFrame, commit: Commit) -> None:
        commit.replace(SCRAPE_RATES, compute_window_rates(all_bucket_counts))

    run_stream(
        store, bucket_counts, SCRAPE_RATES, write_batch, every, output_mode="complete"
    )
    return store.read(SCRAPE_RATES, _RATES_SCHEMA)


def stream_status_transitions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    arrivals: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute the exact distinct article count for each status transition in every eight-hour window.

    Articles already counted are stored in a table partitioned by day, and each batch reads only the affected
    partitions. The stream is therefore stateless, and refresh results are counted however late they arrive.
    """
    store = Store(spark, source, target)
    group_keys = ["window_start", "oa_status_before", "oa_status_after"]
    window_offset_sql = (
        f"hour(refresh_time) DIV {TRANSITION_HOURS} * INTERVAL {TRANSITION_HOURS} HOURS"
    )
    valid_results = read_table_stream(
        store, "pub_refresh_result", arrivals, files_per_batch
    ).dropna()
    refreshes = valid_results.withColumn(
        "day", F.expr("date(refresh_time)")
    ).selectExpr(
        f"CAST(day AS timestamp_ntz) + {window_offset_sql} AS window_start",
        *group_keys[1:],
        "id",
        "day",
    )

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        seen_articles = store.read(COUNTED_ARTICLES, batch_df.schema).filter(
            date_partition_filter(batch_df, "day")
        )
        commit.append(
            COUNTED_ARTICLES,
            batch_df.distinct().join(seen_articles, batch_df.columns, "left_anti"),
            "day",
        )
        counts = commit.read(COUNTED_ARTICLES).selectExpr(*group_keys, "1 AS num_dois")
        commit.replace(
            STATUS_TRANSITIONS,
            upsert_counts(
                store.read(STATUS_TRANSITIONS, _TRANSITIONS_SCHEMA), counts, group_keys
            ),
        )

    run_stream(store, refreshes, STATUS_TRANSITIONS, write_batch, every)
    return store.read(STATUS_TRANSITIONS, _TRANSITIONS_SCHEMA)
