"""Point-in-time snapshots and change metrics derived from the version history."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greengold.functions.times import (
    DEFAULT_AS_OF,
    timestamp_lit,
    needs_run_time,
    ceil_to_day,
    date_lit,
)
from greengold.operators.joins import semi_join
from greengold.operators.timeline import build_validity_periods
from greengold.plans.warehouse.tables import (
    VERSION_KEY,
    is_at_or_before,
    is_after,
    read_history,
)
from greengold.schemas import ARTICLE_COLUMNS
from greengold.sources.sinks import append_metrics, replace_table, upsert_table
from greengold.sources.store import Store

REBUILT_LIVE = "api_live_rebuilt"
STATUS_SERIES = "articles_by_status"

# Fields tracked by the weekly change statistics, keyed by metric name suffix.
_TRACKED_FIELDS = {
    "oa_status": "oa_status",
    "best_url": "best_oa_location.url",
    "oa_locations": "oa_locations",
    "title": "title",
    "genre": "genre",
    "publisher": "publisher",
    "journal_name": "journal_name",
    "authors": "z_authors",
    "journal_issns": "journal_issns",
    "journal_issn_l": "journal_issn_l",
    "published_date": "published_date",
}


def read_versions(store: Store) -> DataFrame:
    """Return ``doi, updated, period, record, rank`` for history rows with a complete key.

    The row with the highest ``rank`` is a DOI's latest version. Timestamp ties are resolved in favour of the
    greatest source document.
    """
    versions = read_history(store).filter("doi IS NOT NULL AND period != 0")
    return versions.selectExpr(
        *VERSION_KEY, "period", "record", "struct(updated, tie_rank) AS rank"
    )


def latest_value(column: str, condition: str = "true") -> Column:
    """Build an aggregate that takes ``column`` from the latest :func:`read_versions` row matching ``condition``."""
    return F.expr(f"max_by({column}, IF({condition}, rank, NULL))")


def get_articles_as_of(
    versions: DataFrame, instant: datetime, columns: Sequence[str] = ARTICLE_COLUMNS
) -> DataFrame:
    """Return ``columns`` from each DOI's latest version at or before ``instant``."""
    fields_sql = ", ".join(
        name if name in VERSION_KEY else f"record.{name}" for name in columns
    )
    history = versions.filter(is_at_or_before(instant)).selectExpr(
        "doi", "rank", f"struct({fields_sql}) AS article"
    )
    return (
        history.groupBy("doi")
        .agg(latest_value("article").alias("article"))
        .select("article.*")
    )


@needs_run_time
def live_table_at_time(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    instant: datetime | None = None,
) -> DataFrame:
    """Rebuild the article table as of ``instant``, which defaults to the start of the ``as_of`` year.

    Writes the full snapshot to ``api_live_rebuilt`` and returns its main columns.
    """
    store = Store(spark, source, target)
    articles = get_articles_as_of(
        read_versions(store), instant or datetime(as_of.year, 1, 1)
    )
    return replace_table(store, REBUILT_LIVE, articles, as_of).selectExpr(
        "doi",
        "updated",
        "is_oa",
        "oa_status",
        "year",
        "journal_issn_l",
        "journal_is_oa",
        "best_oa_location.url AS best_url",
        "json_data",
    )


def compute_change_stats(
    versions: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Return one row counting the DOIs updated in the last ``days`` and their net changes over that window."""
    history = versions.filter(is_at_or_before(as_of)).withColumn(
        "is_recent", is_after(as_of - timedelta(days=days))
    )
    fields_sql = ", ".join(
        f"record.{field} AS {name}" for name, field in _TRACKED_FIELDS.items()
    )
    states = history.selectExpr(
        "doi",
        "rank",
        f"struct(is_recent, record.is_oa <=> true AS is_oa, {fields_sql}) AS state",
    )
    changed = semi_join(states, history.filter("is_recent"), ["doi"])
    state_pairs = changed.groupBy("doi").agg(
        latest_value("state", "state.is_recent").alias("new"),
        latest_value("state", "NOT state.is_recent").alias("old"),
    )
    return state_pairs.filter("new IS NOT NULL").selectExpr(
        "count(*) AS num_changed",
        "count_if(old IS NULL) AS num_new_dois",
        "count_if(new.is_oa AND NOT old.is_oa) AS num_became_oa",
        "count_if(old.is_oa AND NOT new.is_oa) AS num_became_closed",
        *(
            f"count_if(old IS NOT NULL AND old.{name} IS DISTINCT FROM new.{name}) AS num_changed_{name}"
            for name in _TRACKED_FIELDS
        ),
    )


@needs_run_time
def weekly_change_stats(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Append metrics for the articles added or changed in the last seven days, with per-field change counts."""
    store = Store(spark, source, target)
    return append_metrics(
        store,
        "weekly_change_stats",
        compute_change_stats(read_versions(store), as_of),
        as_of,
    )


def oa_status_periods(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return the validity periods of each article's open-access status."""
    ranked = read_versions(Store(spark, source, target)).select(
        *VERSION_KEY, "rank", "record.oa_status"
    )
    versions = ranked.groupBy(*VERSION_KEY).agg(
        latest_value("oa_status").alias("oa_status")
    )
    return build_validity_periods(versions, "doi", "updated", "oa_status")


def daily_status_counts(
    versions: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return ``status, time, num_articles`` at each midnight from ``first_day`` through ``last_day``.

    To avoid cross joining articles with days, each transition emits +1 for the new status and -1 for the old
    one, and the counts are running sums of the daily deltas. In both windows, a partition has at most one row
    per day.
    """
    history = versions.filter(is_at_or_before(datetime.combine(last_day, time())))
    statuses = history.selectExpr(
        *VERSION_KEY, "rank", "coalesce(record.oa_status, 'null') AS status"
    )
    by_doi_and_day = statuses.groupBy(
        "doi", F.greatest(ceil_to_day("updated"), date_lit(first_day)).alias("day")
    )
    deltas = (
        by_doi_and_day.agg(latest_value("status").alias("status"))
        .selectExpr(
            "day",
            "status",
            "lag(status) OVER (PARTITION BY doi ORDER BY day) AS previous",
        )
        .selectExpr("day", "stack(2, status, 1, previous, -1) AS (status, change)")
        .filter("status IS NOT NULL")
    )
    window_sql = "OVER (PARTITION BY status ORDER BY day)"
    totals = (
        deltas.groupBy("status", "day")
        .agg(F.expr("sum(change) AS change"))
        .selectExpr(
            "*",
            f"sum(change) {window_sql} AS num_articles",
            f"lead(day) {window_sql} - 1 AS until",
        )
        .filter("num_articles > 0")
    )
    days = F.explode(F.sequence("day", F.coalesce("until", date_lit(last_day))))
    return totals.withColumn("day", days).selectExpr(
        "status", "CAST(day AS timestamp_ntz) AS time", "num_articles"
    )


@needs_run_time
def backfill_status_series(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    first_day: date = date(2022, 1, 1),
) -> DataFrame:
    """Backfill article counts per status from the history table, for every midnight since ``first_day``."""
    store = Store(spark, source, target)
    counts = daily_status_counts(read_versions(store), first_day, as_of.date())
    series = upsert_table(store, STATUS_SERIES, counts, ["status", "time"], as_of)
    return series.filter("time = date(time)").filter(
        F.col("time").between(date_lit(first_day), timestamp_lit(as_of))
    )
