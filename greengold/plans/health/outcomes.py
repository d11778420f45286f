"""Worker outcome metrics: refreshes, recomputations, link checks and proxy requests."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greengold.functions.json_values import json_integer_sql
from greengold.functions.times import (
    DEFAULT_AS_OF,
    lookback_start,
    needs_run_time,
    timestamp_sql,
)
from greengold.operators.documents import with_parsed_json
from greengold.plans.health.queues import QUEUES_TABLE, read_queues_with_releases
from greengold.sources.csv_files import read_saved_bodies
from greengold.sources.sinks import append_metrics
from greengold.sources.store import Store

TRANSITION_HOURS = 8
VOLATILITY_HOURS = (2, 48)
# Time window covered by each saved stats response from the scraping proxy.
PROXY_HOURS = 12


@needs_run_time
def log_status_transitions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Log the distinct article count per status transition for refreshes in the last eight hours."""
    store = Store(spark, source, target)
    status_cols = ["oa_status_before", "oa_status_after"]
    refreshes = store.read("pub_refresh_result").filter(
        F.col("refresh_time") >= lookback_start(as_of, hours=TRANSITION_HOURS)
    )
    counts = (
        refreshes.dropna(subset=status_cols)
        .groupBy(*status_cols)
        .agg(F.expr("count(DISTINCT id) AS num_dois"))
    )
    return append_metrics(store, "status_transitions", counts, as_of)


def volatility(pub: DataFrame, queues: DataFrame, as_of: datetime) -> DataFrame:
    """Count finished recomputations (``updated``) and those of changed articles (``changed``) per lookback window."""
    cutoffs_sql = ", ".join(
        f"{hours}L, {timestamp_sql(as_of - timedelta(hours=hours))}"
        for hours in VOLATILITY_HOURS
    )
    earliest_cutoff = lookback_start(as_of, hours=max(VOLATILITY_HOURS))
    recomputations = (
        queues.filter(
            (F.col("queue_name") == "pub_queue") & (F.col("finished") > earliest_cutoff)
        )
        .selectExpr(
            "id",
            "started",
            "finished",
            f"explode(map({cutoffs_sql})) AS (hours, cutoff)",
        )
        .filter("finished > cutoff")
        .groupBy("id", "hours", "cutoff")
        .agg(
            F.expr("count(*) AS finished"),
            F.expr("count_if(started IS NULL) AS unclaimed"),
        )
    )
    changes = pub.filter(F.col("last_changed_date") > earliest_cutoff).select(
        "id", "last_changed_date"
    )
    totals_sql = ", ".join(f"""struct(
            {hours}L AS interval_hours,
            coalesce(sum(unclaimed) FILTER (WHERE hours = {hours}), 0) AS updated,
            coalesce(sum(finished) FILTER (WHERE hours = {hours} AND last_changed_date > cutoff), 0) AS changed
        )""" for hours in VOLATILITY_HOURS)
    return recomputations.join(changes, "id", "left").selectExpr(
        f"inline(array({totals_sql}))"
    )


@needs_run_time
def changed_after_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = max(VOLATILITY_HOURS),
) -> DataFrame:
    """List the articles behind the volatility metric: those both recomputed and changed in the last ``hours``."""
    store = Store(spark, source, target)
    cutoff = lookback_start(as_of, hours=hours)
    finished = store.read(QUEUES_TABLE).filter(
        (F.col("queue_name") == "pub_queue") & (F.col("finished") > cutoff)
    )
    recomputations = finished.groupBy("id").agg(
        F.expr("max(finished) AS finished"), F.expr("count(*) AS recomputations")
    )
    changes = (
        store.read("pub")
        .filter(F.col("last_changed_date") > cutoff)
        .select("id", "last_changed_date")
    )
    return recomputations.join(changes, "id")


@needs_run_time
def log_volatility(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    after_releases: bool = False,
) -> DataFrame:
    """Log how many articles were recomputed, and how many changed, in the last two hours and two days.

    If ``after_releases`` is set, rows released in the target count as unclaimed even if the source queues
    still show them as claimed.
    """
    store = Store(spark, source, target)
    queues = (
        read_queues_with_releases(store) if after_releases else store.read(QUEUES_TABLE)
    )
    return append_metrics(
        store, "volatility", volatility(store.read("pub"), queues, as_of), as_of
    )


@needs_run_time
def log_pdf_validity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Log PDF URL validity counts. Unchecked URLs are assumed to be valid."""
    store = Store(spark, source, target)
    conditions = {
        "num_valid_pdfs": "is_pdf IS NOT FALSE",
        "num_responses": "is_pdf IS NULL OR http_status IS NOT NULL",
        "num_200": "is_pdf IS NULL OR http_status <=> 200",
        "num_unchecked_pdfs": "is_pdf IS NULL",
        "num_invalid_pdfs": "is_pdf IS FALSE",
    }
    count_exprs = (
        f"sum(int({condition})) AS {name}" for name, condition in conditions.items()
    )
    totals = store.read("pdf_url").selectExpr("count(*) AS num_urls", *count_exprs)
    return append_metrics(store, "pdf_validity", totals, as_of)


def extract_proxy_rates(proxy_stats: DataFrame) -> DataFrame:
    """Return clean requests per hour, truncated to an integer, for each stats response with a ``clean`` count."""
    clean_count = F.expr(
        json_integer_sql("try_variant_get(document.results, '$[0].clean')")
    )
    valid_stats = (
        with_parsed_json(proxy_stats, "body", "results")
        .withColumn("clean", clean_count)
        .filter("clean IS NOT NULL")
    )
    return valid_stats.selectExpr(
        "download_id",
        f"fetched_at - INTERVAL {PROXY_HOURS} HOURS AS window_start",
        "fetched_at AS window_end",
        f"clean DIV {PROXY_HOURS} AS requests_per_hr",
    )


@needs_run_time
def log_proxy_request_rate(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Append the scraping proxy's request rate for each new stats response and return the full time series."""
    store = Store(spark, source, target)
    table_name = "proxy_request_rate"
    rates = extract_proxy_rates(read_saved_bodies(store, "proxy_stats"))
    with store.commit(as_of) as commit:
        commit.append(
            table_name,
            rates.join(
                store.read(table_name, rates.schema), "download_id", "left_anti"
            ),
        )
    return store.read(table_name, rates.schema)
