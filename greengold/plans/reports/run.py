"""Refresh all journal report tables in a single run."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greengold.functions.times import (
    DEFAULT_AS_OF,
    needs_run_time,
    format_file_timestamp,
)
from greengold.plans.reports import journals
from greengold.plans.reports.guards import PRODUCTION_MIN_ROWS
from greengold.plans.reports.repositories import articles_by_journal_repo
from greengold.plans.usage.demand import journal_requests_by_month
from greengold.plans.usage.logs import read_requests
from greengold.plans.warehouse.history import REBUILT_LIVE, live_table_at_time
from greengold.plans.warehouse.loads import warehouse_ingest
from greengold.plans.warehouse.tables import LIVE
from greengold.session import run_concurrently
from greengold.sources.sinks import TooFewRowsError, append_metrics, sync_table
from greengold.sources.store import Store

log = logging.getLogger(__name__)

RUN_STATS = "journal_report_runs"

# Maps each report job to its target table and key columns.
REPORTS = {
    "sync_dois_by_journal_year_status": (journals.COUNTS, journals.COUNT_KEY),
    "oa_rates_by_journal_year": (journals.RATES, ("issn_l", "year")),
    "sync_articles_by_journal_repo": (
        "articles_by_journal_repo",
        ("issn_l", "endpoint_id"),
    ),
    "sync_journal_requests_by_month": (
        "journal_requests_by_month",
        ("month", "issn_l"),
    ),
    "replace_oa_journal_years": ("oa_journal_years", ("issn_l", "year")),
    "replace_doaj_journal_years": ("doaj_journal_years", ("issn_l", "year")),
}


@needs_run_time
def journal_reports_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    load_first: bool = False,
    from_history: bool = False,
    archive: str | None = None,
    min_rows: int | None = 1,
) -> DataFrame:
    """Refresh the six journal reports and record insert, update and delete counts. Returns stats for all runs.

    Articles come from the live table, or from the history at ``as_of`` if ``from_history`` is set. ``load_first``
    runs the daily warehouse load beforehand. A report with fewer than ``min_rows`` rows (its production minimum
    if None) logs an error and leaves its table unchanged. A restart skips completed reports.
    """
    store = Store(spark, source, target)
    run_id = f"reports-{format_file_timestamp(as_of)}"
    if store.has(RUN_STATS, as_of):
        return store.read(RUN_STATS)
    if load_first:
        warehouse_ingest(spark, source, store.target, as_of=as_of)
    if from_history:
        live_table_at_time(spark, source, store.target, as_of=as_of, instant=as_of)
    articles = store.read(REBUILT_LIVE if from_history else LIVE)
    reports = _build_reports(
        articles, read_requests(store, archive, delivered_by=as_of), as_of
    )

    def refresh_report(job: str) -> None:
        (table, key), job_min_rows = REPORTS[job], (
            PRODUCTION_MIN_ROWS[job] if min_rows is None else min_rows
        )
        try:
            if table == journals.COUNTS:
                journals.sync_counts_and_rates(
                    store, reports[job], run_id, job_min_rows
                )
            else:
                sync_table(store, table, reports[job], key, run_id, job_min_rows)
        except TooFewRowsError as exc:
            log.error("%s", exc)

    # Skip the rates table, which is written in the same commit as the counts.
    pending_jobs = [
        job
        for job, (table, _) in REPORTS.items()
        if table != journals.RATES and not store.has(table, run_id)
    ]
    run_concurrently(spark, *(partial(refresh_report, job) for job in pending_jobs))
    change_stats = (
        _compute_change_stats(
            job,
            key,
            *(
                store.read(table, reports[job].schema, before=cutoff)
                for cutoff in (run_id, None)
            ),
        )
        for job, (table, key) in REPORTS.items()
    )
    append_metrics(store, RUN_STATS, reduce(DataFrame.union, change_stats), as_of)
    return store.read(RUN_STATS)


def _build_reports(
    articles: DataFrame, requests: DataFrame, as_of: datetime
) -> dict[str, DataFrame]:
    counts = journals.compute_journal_counts(articles, as_of)
    return {
        "sync_dois_by_journal_year_status": counts,
        "oa_rates_by_journal_year": journals.compute_oa_rates(counts),
        "sync_articles_by_journal_repo": articles_by_journal_repo(articles),
        "sync_journal_requests_by_month": journal_requests_by_month(requests, articles),
        "replace_oa_journal_years": journals.get_flagged_years(
            articles, "journal_is_oa"
        ),
        "replace_doaj_journal_years": journals.get_flagged_years(
            articles, "journal_is_in_doaj"
        ),
    }


def _compute_change_stats(
    job: str, key: Sequence[str], old: DataFrame, new: DataFrame
) -> DataFrame:
    old = old.select(*key, F.struct("*").alias("old"))
    new = new.select(*key, F.struct("*").alias("new"))
    return old.join(new, list(key), "full").selectExpr(
        f"'{job}' AS job",
        "count(new) AS num_rows",
        "count_if(old IS NULL) AS inserted",
        "count_if(old != new) AS updated",
        "count_if(new IS NULL) AS deleted",
    )
