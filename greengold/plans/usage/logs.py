"""Read and parse web logs, from the hourly files in ``archive`` if given, otherwise from ``request_logs``."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greengold.functions.times import DEFAULT_AS_OF, needs_run_time
from greengold.operators.requests import (
    CLIENT_EMAIL,
    parse_client_lines,
    select_rejected_lines,
    select_valid_requests,
)
from greengold.schemas import REQUEST_SCHEMA
from greengold.sources.log_archive import (
    hourly_file_path,
    load_log_lines,
    read_log_archive,
    with_day_and_hour,
)
from greengold.sources.scratch import stage
from greengold.sources.sinks import guarded_replace
from greengold.sources.store import Store

log = logging.getLogger(__name__)

STREAMED_REQUESTS = "streamed_requests"
BACKFILLED_REQUESTS = "extension_requests"
UNPARSED_LINES = "unparsed_request_lines"


def read_requests(
    store: Store,
    archive: str | None = None,
    client_email: str = CLIENT_EMAIL,
    request_table: str | None = None,
    delivered_by: datetime | None = None,
) -> DataFrame:
    """Return a client's requests as ``day, time, doi``, parsed from logs up to the ``delivered_by`` cutoff.

    Set ``request_table`` to ``STREAMED_REQUESTS`` or ``BACKFILLED_REQUESTS`` to read a stored table instead.
    This skips parsing but only returns requests that have already been loaded.
    """
    if not request_table:
        return select_valid_requests(
            parse_client_lines(
                load_log_lines(store, archive, delivered_by), client_email
            )
        )
    if archive or client_email != CLIENT_EMAIL:
        raise ValueError(
            "A request table is read as it was loaded, so it takes no archive or client_email"
        )
    if not store.has(request_table):
        raise LookupError(f"{store.target} holds no table called {request_table}")
    return store.read(request_table, REQUEST_SCHEMA)


@needs_run_time
def parse_requests(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    archive: str | None = None,
    client_email: str = CLIENT_EMAIL,
) -> DataFrame:
    """Extract a client's DOI requests from the logs and write its rejected lines to ``UNPARSED_LINES``."""
    store = Store(spark, source, target)
    parsed = stage(parse_client_lines(load_log_lines(store, archive), client_email))
    with store.commit(as_of) as commit:
        rejected_count = guarded_replace(
            commit, UNPARSED_LINES, select_rejected_lines(parsed)
        )
    if rejected_count:
        log.warning(
            "%d lines of the client are no request; they are listed in %s",
            rejected_count,
            UNPARSED_LINES,
        )
    return select_valid_requests(parsed)


def compute_hourly_coverage(
    lines: DataFrame, deliveries: DataFrame | None = None
) -> DataFrame:
    """Return the line count and latest delivery time for all 24 hours of each day present in ``lines``.

    ``deliveries`` (``file_path, delivered_at``) overrides the delivery times in ``lines``. Use it when the
    archive's files were copied after they arrived.
    """
    records = lines.selectExpr("file_path", "delivered_at", "1 AS lines")
    if deliveries is not None:
        delivery_times = deliveries.select("file_path", "delivered_at")
        records = records.drop("delivered_at").unionByName(
            delivery_times, allowMissingColumns=True
        )
    files = records.groupBy("file_path").agg(
        F.expr("struct(sum(lines) AS lines, max(delivered_at) AS at) AS file")
    )
    # Staging blocks predicate pushdown, so the path check runs once per file instead of once per line.
    hours = with_day_and_hour(stage(files))
    days = hours.groupBy("day").agg(
        F.expr("map_from_entries(collect_list(struct(hour, file))) AS files")
    )
    return days.withColumn("hour", F.expr("explode(sequence(0, 23))")).select(
        "day",
        "hour",
        hourly_file_path().alias("file_path"),
        F.expr("coalesce(files[hour].lines, 0) AS num_lines"),
        F.expr("files[hour].at AS delivered_at"),
    )


def hourly_log_coverage(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    archive: str | None = None,
) -> DataFrame:
    """Report which hours of the log archive are present, late or missing."""
    if archive:
        return compute_hourly_coverage(read_log_archive(spark.read, archive))
    return compute_hourly_coverage(Store(spark, source, target).read("request_logs"))
