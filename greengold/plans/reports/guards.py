"""Minimum row count checks for loads that overwrite or delete stored rows."""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from greengold.functions.times import DEFAULT_AS_OF, needs_run_time
from greengold.operators.requests import CLIENT_EMAIL
from greengold.plans.registries.archive import (
    read_pmc_lookup,
    extract_published_ids,
    read_search_pages,
)
from greengold.plans.reports.journals import get_flagged_years, compute_journal_counts
from greengold.plans.reports.repositories import articles_by_journal_repo
from greengold.plans.usage.demand import journal_requests_by_month
from greengold.plans.usage.logs import read_requests
from greengold.plans.warehouse.tables import LIVE
from greengold.schemas import LONG, TEXT, struct_of
from greengold.session import create_dataframe, run_concurrently
from greengold.sources.store import Store

log = logging.getLogger(__name__)

# Minimum row count expected from each load on complete production data. A lower count indicates a broken input.
PRODUCTION_MIN_ROWS = {
    "sync_dois_by_journal_year_status": 999_999,
    "sync_articles_by_journal_repo": 999_999,
    "sync_journal_requests_by_month": 499_999,
    "replace_oa_journal_years": 99_999,
    "replace_doaj_journal_years": 49_999,
    "load_pmc_lookup": 4_999_999,
    "load_pmc_published_versions": 4_500_000,
}


@needs_run_time
def size_guard_check(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    archive: str | None = None,
    client_email: str = CLIENT_EMAIL,
    request_table: str | None = None,
) -> DataFrame:
    """Check each guarded load's row count against its production minimum, without writing anything.

    If counting raises an exception, the error is logged and the check fails with a null ``num_rows``.
    """
    store = Store(spark, source, target)
    get_requests = partial(read_requests, store, archive, client_email, request_table)
    query_builders = {
        "sync_dois_by_journal_year_status": lambda: compute_journal_counts(
            store.read(LIVE), as_of
        ),
        "sync_articles_by_journal_repo": lambda: articles_by_journal_repo(
            store.read(LIVE)
        ),
        "sync_journal_requests_by_month": lambda: journal_requests_by_month(
            get_requests(), store.read(LIVE)
        ),
        "replace_oa_journal_years": lambda: get_flagged_years(
            store.read(LIVE), "journal_is_oa"
        ),
        "replace_doaj_journal_years": lambda: get_flagged_years(
            store.read(LIVE), "journal_is_in_doaj"
        ),
        "load_pmc_lookup": lambda: read_pmc_lookup(store),
        "load_pmc_published_versions": lambda: extract_published_ids(
            read_search_pages(store)
        ),
    }
    row_counts = run_concurrently(
        spark,
        *(partial(_count, job, builder) for job, builder in query_builders.items()),
    )
    checks = [
        (job, row_count, PRODUCTION_MIN_ROWS[job])
        for job, row_count in zip(query_builders, row_counts)
    ]
    results = create_dataframe(
        spark, checks, struct_of(job=TEXT, num_rows=LONG, min_rows=LONG)
    )
    return results.selectExpr("*", "(num_rows >= min_rows) IS TRUE AS passed")


def _count(job: str, rows: Callable[[], DataFrame]) -> int | None:
    try:
        return rows().count()
    except Exception:
        log.exception("Could not count the rows of %s", job)
        return None
