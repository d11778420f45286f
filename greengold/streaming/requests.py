"""Streaming jobs over web logs, read from the hourly files in ``archive`` if given, or else from ``request_logs``."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from greengold.functions.times import date_partition_filter
from greengold.operators.joins import semi_join
from greengold.operators.merge import upsert_counts
from greengold.operators.requests import (
    CLIENT_EMAIL,
    parse_client_lines,
    journals_by_doi,
    select_rejected_lines,
    select_valid_requests,
    count_requests_per_journal,
)
from greengold.plans.usage.logs import STREAMED_REQUESTS
from greengold.plans.warehouse.tables import LIVE
from greengold.schemas import DATE, LONG, REQUEST_SCHEMA, TEXT, struct_of
from greengold.session import run_concurrently
from greengold.sources.log_archive import read_log_archive, with_day_and_hour
from greengold.sources.scratch import stage
from greengold.sources.store import Commit, Store
from greengold.streaming.runner import file_stream_reader, read_table_stream, run_stream

QUARANTINE = "quarantined_streamed_lines"
JOURNAL_REQUESTS = "journal_requests_by_day"


def _read_log_stream(
    store: Store, archive: str | None, arrivals: str | None, files_per_batch: int | None
) -> DataFrame:
    if archive:
        lines = read_log_archive(file_stream_reader(store, files_per_batch), archive)
    else:
        lines = read_table_stream(store, "request_logs", arrivals, files_per_batch)
    return with_day_and_hour(lines)


def stream_requests(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    archive: str | None = None,
    arrivals: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    client_email: str = CLIENT_EMAIL,
) -> DataFrame:
    """Ingest each log file once on arrival. Unlike the daily backfill, this adds late files to their day partition."""
    store = Store(spark, source, target)

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        run_concurrently(
            spark,
            lambda: commit.append(
                STREAMED_REQUESTS, select_valid_requests(batch_df), partition_by="day"
            ),
            lambda: commit.append(QUARANTINE, select_rejected_lines(batch_df)),
        )

    parsed_lines = parse_client_lines(
        _read_log_stream(store, archive, arrivals, files_per_batch), client_email
    )
    run_stream(store, parsed_lines, STREAMED_REQUESTS, write_batch, every)
    return store.read(STREAMED_REQUESTS, REQUEST_SCHEMA)


def stream_journal_requests(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    archive: str | None = None,
    arrivals: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    client_email: str = CLIENT_EMAIL,
) -> DataFrame:
    """Incrementally update the total and open-access request counts per day and journal.

    Counts are stored in the table rather than in streaming state, so a file updates its day however late it arrives.
    Each batch overwrites only the affected partitions. Article data is snapshotted at the run's first batch.
    """
    store = Store(spark, source, target)
    schema = struct_of(
        request_date=DATE, issn_l=TEXT, requests=LONG, open_requests=LONG
    )
    requests = select_valid_requests(
        parse_client_lines(
            _read_log_stream(store, archive, arrivals, files_per_batch), client_email
        )
    )

    @cache
    def get_journal_lookup() -> DataFrame:
        return stage(journals_by_doi(store.read(LIVE)))

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        requested_articles = semi_join(
            get_journal_lookup(), batch_df.selectExpr("lower(doi) AS doi"), ["doi"]
        )
        batch_counts = count_requests_per_journal(
            batch_df, requested_articles, "request_date"
        )
        existing_counts = store.read(JOURNAL_REQUESTS, schema).filter(
            date_partition_filter(batch_df, "request_date")
        )
        totals = upsert_counts(
            existing_counts, batch_counts, ["request_date", "issn_l"]
        )
        commit.replace_partitions(JOURNAL_REQUESTS, totals, "request_date")

    run_stream(
        store,
        requests.selectExpr("date(time) AS request_date", "doi"),
        JOURNAL_REQUESTS,
        write_batch,
        every,
    )
    return store.read(JOURNAL_REQUESTS, schema)
