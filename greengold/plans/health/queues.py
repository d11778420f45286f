"""Work queue metrics and jobs that release claims. A worker claims a row by setting ``started``."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greengold.functions.times import DEFAULT_AS_OF, lookback_start, needs_run_time
from greengold.operators.joins import lookup_join
from greengold.schemas import TEXT, TIME, struct_of
from greengold.sources.sinks import append_metrics, replace_table
from greengold.sources.store import Run, Store

QUEUES_TABLE = "work_queues"
# Workers keep modifying the source queues, so updates are written to a separate table.
UPDATED_QUEUES_TABLE = "updated_work_queues"

# Queues of incoming records, whose workers keep running during maintenance.
RECORD_QUEUES = ("doi_record_queue", "pubmed_record_queue", "pmh_record_queue")
# Queues whose workers are paused during maintenance.
PAUSED_QUEUES = (
    "pub_queue",
    "pub_refresh_queue",
    "pub_refresh_queue_aux",
    "page_green_scrape_queue",
    "pdf_url_check_queue",
)
# Harvesters use the same mechanism to claim repositories.
HARVEST_QUEUE = "endpoint"
MEASURED_QUEUES = (
    "pub_refresh_queue",
    "pub_queue",
    "page_green_scrape_queue",
    "pdf_url_check_queue",
)

STALE_CLAIM_HOURS = 8
THROUGHPUT_HOURS = 8

_CLEARED_CLAIM_SCHEMA = struct_of(queue_name=TEXT, id=TEXT, cleared_claim=TIME)


def is_stale_claim(queue_names: Sequence[str], as_of: datetime) -> Column:
    """Return whether a claim in ``queue_names`` has timed out, meaning its worker is presumed dead."""
    return F.col("queue_name").isin(*queue_names) & (
        F.col("started") < lookback_start(as_of, hours=STALE_CLAIM_HOURS)
    )


def release_claims(
    queues: DataFrame, previous_queues: DataFrame, condition: Column
) -> DataFrame:
    """Set ``started`` to null where ``condition`` holds or ``previous_queues`` already cleared the same claim.

    ``released`` flags newly cleared claims. ``cleared_claim`` holds the original ``started`` of every cleared claim.
    """
    join_keys = ["queue_name", "id", "started"]
    cleared_claims = previous_queues.selectExpr(
        "queue_name", "id", "cleared_claim AS started", "true AS was_cleared"
    )
    flagged = lookup_join(
        queues, cleared_claims.dropna().distinct(), join_keys, "left"
    ).withColumn(
        "released", F.expr("started IS NOT NULL AND was_cleared IS NULL") & condition
    )
    return flagged.selectExpr(
        "queue_name",
        "id",
        "IF(released OR was_cleared, NULL, started) AS started",
        "finished",
        "priority",
        "released",
        "IF(released OR was_cleared, started, NULL) AS cleared_claim",
    )


def read_queues_with_releases(store: Store, before_run: Run | None = None) -> DataFrame:
    """Read the work queues with previously released claims cleared, even if the source still shows them."""
    return release_claims(
        store.read(QUEUES_TABLE),
        store.read(UPDATED_QUEUES_TABLE, _CLEARED_CLAIM_SCHEMA, before=before_run),
        F.lit(False),
    )


def update_queues(store: Store, condition: Column, run: Run) -> DataFrame:
    """Release the claims matching ``condition``, then write and return the updated queues."""
    updated = release_claims(
        store.read(QUEUES_TABLE),
        store.read(UPDATED_QUEUES_TABLE, _CLEARED_CLAIM_SCHEMA),
        condition,
    )
    return replace_table(store, UPDATED_QUEUES_TABLE, updated, run).drop(
        "cleared_claim"
    )


def is_stale_worker_claim(as_of: datetime) -> Column:
    """Return whether a claim in any worker queue is stale."""
    return is_stale_claim(RECORD_QUEUES + PAUSED_QUEUES, as_of)


def is_paused_or_stale_claim(as_of: datetime) -> Column:
    """Return whether a claim belongs to a paused worker or harvester, or is stale."""
    return F.col("queue_name").isin(*PAUSED_QUEUES, HARVEST_QUEUE) | is_stale_claim(
        RECORD_QUEUES, as_of
    )


@needs_run_time
def unstick_queues(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Release worker claims older than eight hours."""
    return update_queues(
        Store(spark, source, target), is_stale_worker_claim(as_of), as_of
    )


@needs_run_time
def queue_maintenance(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Release all claims held by paused workers and harvesters, plus stale claims in the record queues."""
    return update_queues(
        Store(spark, source, target), is_paused_or_stale_claim(as_of), as_of
    )


@needs_run_time
def queue_backlog(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Count claimed, stale and never-finished rows per queue, before any claims are released."""
    queues = Store(spark, source, target).read(QUEUES_TABLE)
    return queues.groupBy("queue_name").agg(
        F.expr("count(*) AS num_rows"),
        F.expr("count(started) AS num_claimed"),
        F.count_if(
            F.col("started") < lookback_start(as_of, hours=STALE_CLAIM_HOURS)
        ).alias("num_stale"),
        F.expr("count_if(finished IS NULL) AS num_never_finished"),
        F.expr("min(started) AS oldest_claim"),
    )


def priority_histogram(queues: DataFrame) -> DataFrame:
    """Count refresh queue rows by ``priority``. Rows with a priority above 1 are overdue."""
    return queues.filter("queue_name = 'pub_refresh_queue'").groupBy("priority").count()


@needs_run_time
def refresh_priority_histogram(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the priority histogram table for the refresh queue."""
    store = Store(spark, source, target)
    return replace_table(
        store,
        "refresh_priority_histogram",
        priority_histogram(store.read(QUEUES_TABLE)),
        as_of,
    )


@needs_run_time
def log_overdue_fraction(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Log the fraction of refresh queue rows that are overdue, or null if there are none."""
    store = Store(spark, source, target)
    fraction_sql = "sum(count) FILTER (WHERE priority > 1) / sum(count) AS fraction"
    return append_metrics(
        store,
        "overdue_fraction",
        priority_histogram(store.read(QUEUES_TABLE)).selectExpr(fraction_sql),
        as_of,
    )


@needs_run_time
def queue_throughput(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the table of hourly throughput for the four main queues over the last eight hours."""
    store = Store(spark, source, target)
    is_recent = F.col("finished") > lookback_start(as_of, hours=THROUGHPUT_HOURS)
    finished = store.read(QUEUES_TABLE).filter(
        F.col("queue_name").isin(*MEASURED_QUEUES) & is_recent
    )
    counts_sql = ", ".join(
        f"'{name}', count_if(queue_name = '{name}')" for name in MEASURED_QUEUES
    )
    queue_counts = finished.selectExpr(
        f"explode(map({counts_sql})) AS (queue_name, num_finished)"
    )
    rates = queue_counts.selectExpr(
        "*", f"num_finished / {THROUGHPUT_HOURS} AS per_hour"
    )
    return replace_table(store, "queue_throughput", rates, as_of)
