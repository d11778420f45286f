"""Request metrics by article and journal. DOIs are lowercased for all comparisons.

``archive``, ``client_email`` and ``request_table`` select the input requests; see :func:`read_requests`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greengold.functions.times import DEFAULT_AS_OF, needs_run_time, ceil_to_second
from greengold.operators.joins import lookup_join
from greengold.operators.requests import (
    CLIENT_EMAIL,
    journals_by_doi,
    count_requests_per_journal,
)
from greengold.operators.timeline import as_of_join
from greengold.plans.usage.logs import read_requests
from greengold.plans.warehouse.history import latest_value, read_versions
from greengold.plans.warehouse.tables import LIVE
from greengold.session import run_concurrently
from greengold.sources.scratch import stage
from greengold.sources.sinks import sync_table
from greengold.sources.store import Store

_MONTH = "trunc(day, 'month') AS month"

# A HyperLogLog sketch with 2^15 buckets estimates distinct counts with a standard error of 0.6%.
_SKETCH_BITS = 15


def journal_requests_by_month(requests: DataFrame, articles: DataFrame) -> DataFrame:
    """Count requests per month and journal."""
    counts = count_requests_per_journal(
        requests.selectExpr(_MONTH, "doi"), journals_by_doi(articles), "month"
    )
    return counts.drop("open_requests")


@needs_run_time
def sync_journal_requests_by_month(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    min_rows: int = 1,
    archive: str | None = None,
    client_email: str = CLIENT_EMAIL,
    request_table: str | None = None,
) -> DataFrame:
    """Count requests per month and journal, and sync the result to the stored table."""
    store = Store(spark, source, target)
    counts = journal_requests_by_month(
        read_requests(store, archive, client_email, request_table), store.read(LIVE)
    )
    return sync_table(
        store, "journal_requests_by_month", counts, ["month", "issn_l"], as_of, min_rows
    )


def top_requested_closed_articles(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    top: int = 100,
    archive: str | None = None,
    client_email: str = CLIENT_EMAIL,
    request_table: str | None = None,
) -> DataFrame:
    """Rank each month's most requested articles that are still closed.

    Each task keeps only its local ``top`` rows per month before the shuffle, which avoids sorting a full month.
    """
    store = Store(spark, source, target)
    doi = F.expr("lower(doi) AS doi")
    requests = read_requests(store, archive, client_email, request_table)
    counts = requests.groupBy(F.expr(_MONTH), doi).agg(F.expr("count(*) AS requests"))
    closed_dois = (
        store.read(LIVE)
        .groupBy(doi)
        .agg(F.expr("every(oa_status <=> 'closed') AS closed"))
        .filter("closed")
    )
    rank_sql = (
        "row_number() OVER (PARTITION BY month ORDER BY requests DESC, doi) AS rank"
    )
    ranked = lookup_join(counts, closed_dois, ["doi"], "left_semi").selectExpr(
        "month", rank_sql, "doi", "requests"
    )
    return ranked.filter(F.col("rank") <= top)


def statuses_by_second(versions: DataFrame) -> DataFrame:
    """Return ``doi, time, oa_status`` for the latest version per DOI and second, rounding update times up."""
    ranked = versions.selectExpr(
        "lower(doi) AS doi", "updated", "rank", "record.oa_status"
    )
    by_second = ranked.groupBy("doi", ceil_to_second("updated").alias("time"))
    return by_second.agg(latest_value("oa_status").alias("oa_status"))


def oa_status_at_request_time(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    archive: str | None = None,
    client_email: str = CLIENT_EMAIL,
    request_table: str | None = None,
) -> DataFrame:
    """Count daily requests by the article's open-access status at request time.

    Log timestamps have second precision. Both sides of the as-of join are pre-aggregated to that grain,
    which bounds the rows per time bucket even for a hot DOI.
    """
    store = Store(spark, source, target)

    def stage_request_counts() -> DataFrame:
        requests = read_requests(store, archive, client_email, request_table)
        return stage(
            requests.groupBy(F.expr("lower(doi) AS doi"), "time", "day").count()
        )

    def stage_statuses() -> DataFrame:
        return stage(statuses_by_second(read_versions(store)))

    return (
        as_of_join(
            *run_concurrently(spark, stage_request_counts, stage_statuses),
            "doi",
            "time",
        )
        .groupBy("day", F.expr("coalesce(oa_status, 'unknown') AS oa_status"))
        .agg(
            F.expr("sum(count) AS requests"), F.expr("count(DISTINCT doi) AS num_dois")
        )
    )


def approx_requested_dois(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    archive: str | None = None,
    client_email: str = CLIENT_EMAIL,
    request_table: str | None = None,
) -> DataFrame:
    """Estimate the number of distinct DOIs requested per day, per month and overall.

    A single scan of the logs builds daily HyperLogLog sketches, which are merged for the rollups.
    """
    # DOIs are hashed first because the sketch would ignore an empty string.
    sketch = F.expr(f"hll_sketch_agg(xxhash64(lower(doi)), {_SKETCH_BITS}) AS sketch")
    requests = read_requests(
        Store(spark, source, target), archive, client_email, request_table
    )
    daily_sketches = requests.groupBy("day").agg(F.expr("count(*) AS n"), sketch)
    return (
        daily_sketches.selectExpr("*", _MONTH)
        .rollup("month", "day")
        .agg(
            F.expr("sum(n) AS requests"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_dois"),
        )
        .selectExpr(
            "CASE WHEN day IS NOT NULL THEN 'day' WHEN month IS NOT NULL THEN 'month' ELSE 'all' END AS level",
            "coalesce(day, month) AS period_start",
            "requests",
            "approx_dois",
        )
    )


def frequent_requested_dois(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    share: float = 0.002,
    archive: str | None = None,
    client_email: str = CLIENT_EMAIL,
    request_table: str | None = None,
) -> DataFrame:
    """Find the heavy hitters: every DOI with at least ``share`` of all requests, and none below half of that.

    Tasks shuffle fixed-size frequent-item sketches instead of per-DOI counts. A sketch tracking m items has
    a maximum error of 3.5 / m of all requests, which is kept below a quarter of ``share``.
    """
    top_k = int(2 / share)
    max_tracked = int(20 / share)
    requests = read_requests(
        Store(spark, source, target), archive, client_email, request_table
    )
    summary = requests.selectExpr(
        f"approx_top_k(lower(doi), {top_k}, {max_tracked}) AS top", "count(*) AS total"
    )
    estimates = summary.selectExpr(
        "inline(top) AS (doi, approx_requests)", "total AS total_requests"
    )
    return estimates.filter(
        F.col("approx_requests") >= F.col("total_requests") * share * 0.75
    )
