"""Journal-level open-access (OA) reports, keyed by linking ISSN (``issn_l``)."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greengold.functions.text import parse_year
from greengold.functions.times import DEFAULT_AS_OF, needs_run_time
from greengold.operators.articles import MAX_LIST_LENGTH
from greengold.operators.change_log import log_entries, find_year_changes
from greengold.operators.joins import semi_join
from greengold.operators.merge import sync_by_key, upsert
from greengold.plans.warehouse.history import get_articles_as_of, read_versions
from greengold.plans.warehouse.loads import LOOKBACK_DAYS, get_or_stage_daily_batch
from greengold.plans.warehouse.tables import ARTICLE_KEY, LIVE
from greengold.sources.scratch import stage
from greengold.sources.sinks import guarded_replace, replace_table, read_or_empty
from greengold.sources.store import Run, Store

COUNTS = "dois_by_journal_year_status"
COUNT_CHANGES = "dois_by_journal_year_status_changes"
RATES = "oa_rates_by_journal_year"
START_YEARS = "journal_oa_start_year"
START_YEAR_CHANGES = "journal_oa_start_year_changes"

COUNT_KEY = ("issn_l", "year", "oa_status")


def compute_journal_counts(articles: DataFrame, as_of: datetime) -> DataFrame:
    """Count rows per journal, year and status, excluding years that are unparseable or later than ``as_of``."""
    key_rows = articles.selectExpr(
        "journal_issn_l AS issn_l", "year", "oa_status"
    ).dropna()
    return (
        key_rows.filter(parse_year("year") <= as_of.year)
        .groupBy(*COUNT_KEY)
        .agg(F.expr("count(*) AS num_dois"))
    )


def compute_oa_rates(counts: DataFrame) -> DataFrame:
    """Compute the fraction of non-closed articles per journal and year from :func:`compute_journal_counts`."""
    return (
        counts.groupBy("issn_l", "year")
        .agg(
            F.expr("sum(num_dois) AS num_dois"),
            F.expr("sum(IF(oa_status = 'closed', 0, num_dois)) AS num_oa"),
        )
        .selectExpr("*", "num_oa / num_dois AS oa_rate")
    )


def get_flagged_years(articles: DataFrame, flag_col: str) -> DataFrame:
    """Return the distinct journal and year pairs where ``flag_col`` is true. Years are not validated."""
    return (
        articles.filter(flag_col)
        .selectExpr("journal_issn_l AS issn_l", "year")
        .dropna()
        .distinct()
    )


def compute_oa_start_years(articles: DataFrame) -> DataFrame:
    """Return the first year in which each journal was open access, as ``oa_year``."""
    oa_journal_articles = articles.filter("journal_is_oa")
    years = oa_journal_articles.select(
        F.expr("journal_issn_l AS issn_l"), parse_year("year").alias("year")
    )
    return years.dropna().groupBy("issn_l").agg(F.expr("min(year) AS oa_year"))


@needs_run_time
def sync_dois_by_journal_year_status(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    min_rows: int = 1,
) -> DataFrame:
    """Count articles per journal, year and status, and write the counts together with their OA rates."""
    store = Store(spark, source, target)
    return sync_counts_and_rates(
        store, compute_journal_counts(store.read(LIVE), as_of), as_of, min_rows
    )


def sync_counts_and_rates(
    store: Store, counts: DataFrame, run: Run, min_rows: int
) -> DataFrame:
    """Atomically sync the stored counts and OA rates with ``counts``."""
    with store.commit(run) as commit:
        guarded_replace(
            commit,
            COUNTS,
            sync_by_key(read_or_empty(store, COUNTS, counts), counts, COUNT_KEY),
            min_rows,
        )
        synced_counts = commit.read(COUNTS)
        commit.replace(RATES, compute_oa_rates(synced_counts))
    return synced_counts


@needs_run_time
def oa_rates_by_journal_year(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Refresh the table of OA rates per journal and year."""
    store = Store(spark, source, target)
    return replace_table(
        store,
        RATES,
        compute_oa_rates(compute_journal_counts(store.read(LIVE), as_of)),
        as_of,
    )


def compute_count_deltas(
    counts: DataFrame, live: DataFrame, batch: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the changes to ``counts`` from loading ``batch`` into ``live``, using only the affected rows."""
    increments = compute_journal_counts(batch, as_of)
    decrements = compute_journal_counts(
        semi_join(live, batch, ARTICLE_KEY), as_of
    ).withColumn("num_dois", F.expr("-num_dois"))
    deltas = (
        increments.unionByName(decrements)
        .groupBy(*COUNT_KEY)
        .agg(F.expr("sum(num_dois) AS net"))
        .filter("net != 0")
    )
    return (
        deltas.join(counts, list(COUNT_KEY), "left")
        .selectExpr(
            *COUNT_KEY,
            "coalesce(num_dois, 0) AS old_dois",
            "coalesce(num_dois, 0) + net AS new_dois",
        )
        .selectExpr(
            "*",
            "CASE 0 WHEN old_dois THEN 'insert' WHEN new_dois THEN 'delete' ELSE 'update' END AS action",
        )
    )


@needs_run_time
def incremental_journal_counts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    look_back_days: int = LOOKBACK_DAYS,
    list_cap: int = MAX_LIST_LENGTH,
) -> DataFrame:
    """Incrementally update the stored counts from the ``as_of`` warehouse load. Returns the changes by key.

    Stored counts are reused only if they reflect the live table immediately before that load.
    Otherwise they are recomputed first, so a skipped day or an intervening full sync is safe.
    """
    store = Store(spark, source, target)
    if not store.has(COUNT_CHANGES, as_of):
        live = store.read(LIVE, before=as_of)
        counts = (
            store.read(COUNTS)
            if _counts_match_previous_load(store, as_of)
            else stage(compute_journal_counts(live, as_of))
        )
        batch = get_or_stage_daily_batch(
            store, as_of, days=look_back_days, list_cap=list_cap
        )
        with store.commit(as_of) as commit:
            commit.append(
                COUNT_CHANGES, compute_count_deltas(counts, live, batch, as_of)
            )
            updates = commit.read(COUNT_CHANGES).selectExpr(
                *COUNT_KEY, "new_dois AS num_dois"
            )
            commit.replace(
                COUNTS, upsert(counts, updates, COUNT_KEY).filter("num_dois > 0")
            )
            commit.replace(RATES, compute_oa_rates(commit.read(COUNTS)))
    return store.read_run(COUNT_CHANGES, as_of)


def _counts_match_previous_load(store: Store, as_of: datetime) -> bool:
    """Return whether the incremental job wrote the stored counts for the previous load, in the year of ``as_of``."""
    counts_run_time = store.last_run_time(COUNTS)
    return (
        counts_run_time is not None
        and counts_run_time
        == store.last_run_time(LIVE, before=as_of)
        == store.last_run_time(COUNT_CHANGES)
        and counts_run_time.year == as_of.year
    )


@needs_run_time
def replace_oa_journal_years(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    min_rows: int = 1,
) -> DataFrame:
    """Overwrite the table of years in which each journal was open access."""
    store = Store(spark, source, target)
    years = get_flagged_years(store.read(LIVE), "journal_is_oa")
    return replace_table(store, "oa_journal_years", years, as_of, min_rows)


@needs_run_time
def replace_doaj_journal_years(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    min_rows: int = 1,
) -> DataFrame:
    """Overwrite the table of years in which each journal was listed in DOAJ."""
    store = Store(spark, source, target)
    years = get_flagged_years(store.read(LIVE), "journal_is_in_doaj")
    return replace_table(store, "doaj_journal_years", years, as_of, min_rows)


@needs_run_time
def refresh_journal_oa_start_year(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Refresh each journal's OA start year and log the changes. Returns this run's change log entries.

    The first run has no stored baseline, so it derives one from the article history as of January 1 of its year.
    """
    store = Store(spark, source, target)
    if not store.has(START_YEAR_CHANGES, as_of):
        if store.has(START_YEARS):
            old = store.read(START_YEARS)
        else:
            columns = ["journal_issn_l", "journal_is_oa", "year"]
            old = compute_oa_start_years(
                get_articles_as_of(
                    read_versions(store), datetime(as_of.year, 1, 1), columns
                )
            )
        with store.commit(as_of) as commit:
            commit.replace(START_YEARS, compute_oa_start_years(store.read(LIVE)))
            old, new = (
                years.withColumnRenamed("oa_year", "year")
                for years in (old, commit.read(START_YEARS))
            )
            changes = find_year_changes(old, new, ["issn_l"])
            changes = changes.selectExpr(
                "issn_l", "old_year AS old_oa_year", "new_year AS new_oa_year"
            )
            commit.append(START_YEAR_CHANGES, log_entries(changes, "issn_l", as_of))
    return store.read_run(START_YEAR_CHANGES, as_of)


@needs_run_time
def journal_oa_trend(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    min_years: int = 3,
) -> DataFrame:
    """Fit a weighted least-squares line to each journal's yearly OA rate. The slope is the rate change per year."""
    counts = compute_journal_counts(Store(spark, source, target).read(LIVE), as_of)
    # Sum as decimals to avoid precision loss: the formula subtracts large, nearly equal products.
    yearly_rates = compute_oa_rates(
        counts.withColumn("year", parse_year("year").cast("decimal(4, 0)"))
    )
    covariance_sql = (
        "sum(num_dois) * sum(year * num_oa) - sum(year * num_dois) * sum(num_oa)"
    )
    variance_sql = "sum(num_dois) * sum(year * year * num_dois) - sum(year * num_dois) * sum(year * num_dois)"
    trends = yearly_rates.groupBy("issn_l").agg(
        F.expr("count(*) AS num_years"),
        F.expr("sum(num_dois) AS num_dois"),
        F.expr("sum(num_oa) / sum(num_dois) AS oa_rate"),
        F.expr(
            f"try_divide(double({covariance_sql}), double({variance_sql})) AS slope"
        ),
    )
    return trends.filter(F.col("num_years") >= min_years).withColumn(
        "slope", F.expr("IF(abs(slope) < 1e-9, 0, slope)")
    )
