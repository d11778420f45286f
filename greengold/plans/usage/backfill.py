"""Backfill the request table by day and detect missing days."""

import time
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greengold.functions.times import (
    DEFAULT_AS_OF,
    timestamp_lit,
    lookback_start,
    date_sequence,
    is_in_dates,
    needs_run_time,
    ceil_to_day,
    date_lit,
)
from greengold.operators.joins import lookup_join
from greengold.operators.merge import upsert
from greengold.operators.requests import (
    CLIENT_EMAIL,
    parse_client_lines,
    select_rejected_lines,
    select_valid_requests,
)
from greengold.plans.usage.logs import BACKFILLED_REQUESTS, read_requests
from greengold.schemas import REQUEST_SCHEMA, TIME, struct_of
from greengold.session import run_concurrently
from greengold.sources.log_archive import load_log_lines
from greengold.sources.scratch import stage
from greengold.sources.sinks import read_or_empty
from greengold.sources.store import Store

REQUEST_LOADS = "extension_request_loads"
QUARANTINE = "quarantined_request_lines"

FIRST_LOG_DAY = date(2019, 1, 1)
# Grace period for late-arriving log files, and timeout after which an unfinished retrieval is considered stale.
SETTLING_TIME = timedelta(days=2)
RETRIEVAL_TIMEOUT_HOURS = 1


def last_settled_day(as_of: datetime) -> date:
    """Return the latest day whose logs are expected to be complete."""
    return (as_of - SETTLING_TIME).date()


def days_in_progress(work_queues: DataFrame, as_of: datetime) -> DataFrame:
    """Return the days with an unfinished log retrieval that started within the last hour."""
    unfinished = work_queues.filter(
        "queue_name = 'log_retrieval_run' AND finished IS NULL"
    )
    active = unfinished.filter(
        F.col("started") > lookback_start(as_of, hours=RETRIEVAL_TIMEOUT_HOURS)
    )
    return (
        active.withColumn("day", F.expr("try_cast(id AS date)"))
        .filter("string(day) = id")
        .select("day")
        .distinct()
    )


@needs_run_time
def load_request_days(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    archive: str | None = None,
    day: date | None = None,
    client_email: str = CLIENT_EMAIL,
) -> DataFrame:
    """Load requests for one ``day``, or for all settled days, and return the full request table.

    Days that are already loaded or in progress are skipped without opening their files. The requests,
    quarantined lines and load log are committed atomically, so a day is never partially loaded.
    """
    store = Store(spark, source, target)
    start_time = time.monotonic()
    first, last = (day, day) if day else (FIRST_LOG_DAY, last_settled_day(as_of))
    is_due = _is_due(store, first, last, as_of)
    parsed = stage(
        parse_client_lines(
            load_log_lines(store, archive, delivered_by=as_of).filter(is_due),
            client_email,
        )
    )
    requests = select_valid_requests(parsed).withColumn(
        "loaded_at", timestamp_lit(as_of)
    )
    finished = as_of + timedelta(seconds=time.monotonic() - start_time)
    loads = requests.groupBy("day").agg(
        timestamp_lit(as_of).alias("started"),
        timestamp_lit(finished).alias("finished"),
        F.expr("count(*) AS requests"),
    )
    with store.commit(as_of) as commit:
        run_concurrently(
            spark,
            lambda: commit.append(BACKFILLED_REQUESTS, requests, partition_by="day"),
            lambda: commit.append(
                QUARANTINE, _exclude_quarantined(store, select_rejected_lines(parsed))
            ),
            lambda: commit.replace(
                REQUEST_LOADS,
                upsert(read_or_empty(store, REQUEST_LOADS, loads), loads, ["day"]),
            ),
        )
    return store.read(BACKFILLED_REQUESTS, struct_of(*REQUEST_SCHEMA, loaded_at=TIME))


def _is_due(store: Store, first: date, last: date, as_of: datetime) -> Column:
    """Build a predicate for the days that still need loading. Date literals let Spark prune whole files."""
    in_range = F.col("day").between(date_lit(first), date_lit(last))
    started_tasks = store.read("work_queues").filter(
        F.col("started") <= timestamp_lit(as_of)
    )
    in_progress_days = {
        row.day
        for row in days_in_progress(started_tasks, as_of).filter(in_range).collect()
    }
    loaded_days = set(map(date.fromisoformat, store.partitions(BACKFILLED_REQUESTS)))
    return in_range & ~is_in_dates("day", loaded_days | in_progress_days)


def _exclude_quarantined(store: Store, rejected_lines: DataFrame) -> DataFrame:
    """Drop lines that are already quarantined, since days with no valid requests are reprocessed on every run."""
    quarantined = (
        store.read(QUARANTINE, rejected_lines.schema)
        .select("file_path", "line")
        .distinct()
    )
    return lookup_join(
        rejected_lines, quarantined, quarantined.columns, "left_anti"
    ).select(*rejected_lines.columns)


@needs_run_time
def missing_request_days(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    archive: str | None = None,
    client_email: str = CLIENT_EMAIL,
    request_table: str | None = None,
) -> DataFrame:
    """Find settled days with no requests in the logs (or ``request_table``, if given) and flag the earliest."""
    last = last_settled_day(as_of)
    days = (
        read_requests(
            Store(spark, source, target), archive, client_email, request_table
        )
        .select("day")
        .distinct()
    )
    # The collected list is bounded: at most one entry per calendar day.
    present = days.filter(
        F.col("day").between(date_lit(FIRST_LOG_DAY), date_lit(last))
    ).agg(F.expr("collect_list(day) AS days"))
    gaps = present.select(
        F.posexplode(
            F.sort_array(F.array_except(date_sequence(FIRST_LOG_DAY, last), "days"))
        )
    )
    return gaps.selectExpr("col AS day", "pos = 0 AS is_earliest")


@needs_run_time
def day_load_status(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    archive: str | None = None,
    client_email: str = CLIENT_EMAIL,
    request_table: str | None = None,
) -> DataFrame:
    """Report the status of each settled day: loaded, in progress or missing.

    Reads the raw logs by default. Pass ``request_table`` to audit a loaded table instead.
    """
    store = Store(spark, source, target)
    calendar = spark.tvf.explode(
        date_sequence(FIRST_LOG_DAY, last_settled_day(as_of))
    ).toDF("day")
    counts = (
        read_requests(store, archive, client_email, request_table, delivered_by=as_of)
        .groupBy("day")
        .count()
    )
    in_progress_days = days_in_progress(store.read("work_queues"), as_of).withColumn(
        "is_busy", F.lit(True)
    )
    status_sql = "CASE WHEN is_busy THEN 'in_progress' WHEN count > 0 THEN 'loaded' ELSE 'missing' END AS status"
    joined = calendar.join(counts, "day", "left").join(in_progress_days, "day", "left")
    return joined.selectExpr("day", "coalesce(count, 0) AS records", status_sql)


def late_request_loss(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    archive: str | None = None,
    client_email: str = CLIENT_EMAIL,
) -> DataFrame:
    """Count the late-arriving requests a nightly backfill would miss per day, to help tune ``SETTLING_TIME``.

    Assumes each day is loaded only once, at the first midnight when it is settled and has a request.
    For ``archive`` files, the modification time is used as the delivery time.
    """
    lines = load_log_lines(Store(spark, source, target), archive)
    earliest_run = F.greatest(
        ceil_to_day("delivered_at"), F.col("day") + SETTLING_TIME.days
    )
    requests = parse_client_lines(
        lines, client_email, keep=("day", "delivered_at")
    ).filter("rejected IS NULL")
    counts_by_run = requests.groupBy("day", earliest_run.alias("run")).count()
    return counts_by_run.groupBy("day").agg(
        F.expr("min(run) AS loaded_on"),
        F.expr("max(run) AS complete_on"),
        F.expr("sum(count) AS requests"),
        F.expr("sum(count) - min_by(count, run) AS missed_requests"),
    )
