"""Client usage and broken link impact reports. DOIs are lowercased for all comparisons."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greengold.functions.times import DEFAULT_AS_OF, needs_run_time
from greengold.operators.joins import lookup_join
from greengold.operators.requests import (
    CLIENT_EMAIL,
    parse_lines_with_clients,
    select_rejected_lines,
)
from greengold.plans.usage.logs import read_requests
from greengold.plans.warehouse.tables import LIVE
from greengold.sources.log_archive import load_log_lines
from greengold.sources.scratch import stage
from greengold.sources.sinks import guarded_replace
from greengold.sources.store import Store

log = logging.getLogger(__name__)

UNPARSED_LINES = "unparsed_client_lines"


@needs_run_time
def client_usage_by_month(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    archive: str | None = None,
    client_email: str | None = None,
) -> DataFrame:
    """Count monthly requests per client, or for one client, with subtotals for open and unknown articles."""
    store = Store(spark, source, target)
    parsed = stage(
        parse_lines_with_clients(load_log_lines(store, archive), client_email)
    )
    with store.commit(as_of) as commit:
        rejected_count = guarded_replace(
            commit, UNPARSED_LINES, select_rejected_lines(parsed)
        )
    if rejected_count:
        log.warning(
            "%d lines of clients are no request; they are listed in %s",
            rejected_count,
            UNPARSED_LINES,
        )
    requests = parsed.filter("rejected IS NULL").selectExpr(
        "trunc(day, 'month') AS month",
        "explode(clients) AS client_email",
        "lower(doi) AS doi",
    )
    articles = (
        store.read(LIVE)
        .groupBy(F.expr("lower(doi) AS doi"))
        .agg(F.expr("bool_or(is_oa <=> true) AS is_oa"))
    )
    return (
        lookup_join(
            requests.groupBy(*requests.columns).count(), articles, ["doi"], "left"
        )
        .groupBy("month", "client_email")
        .agg(
            F.expr("sum(count) AS requests"),
            F.expr("count(*) AS num_dois"),
            F.expr("sum(IF(is_oa, count, 0)) AS open_requests"),
            F.expr("sum(IF(is_oa IS NULL, count, 0)) AS unknown_requests"),
        )
    )


def find_broken_links(checks: DataFrame) -> DataFrame:
    """Return each ``url`` whose latest check found no PDF. On a timestamp tie, a success takes precedence."""
    latest = (
        checks.dropna(subset="is_pdf")
        .groupBy("url")
        .agg(F.expr("max(struct(last_checked, is_pdf)) AS check"))
    )
    return latest.filter("NOT check.is_pdf").select("url")


def broken_link_impact(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    archive: str | None = None,
    client_email: str = CLIENT_EMAIL,
    request_table: str | None = None,
) -> DataFrame:
    """List articles with a broken PDF link, along with a fallback URL and their request count."""
    store = Store(spark, source, target)
    urls_sql = "posexplode(concat(array(best_oa_location.url_for_pdf), coalesce(oa_locations.url_for_pdf, array())))"
    pdf_urls = (
        store.read(LIVE)
        .selectExpr("lower(doi) AS doi", f"{urls_sql} AS (place, url)")
        .dropna()
    )
    links = pdf_urls.groupBy("doi", "url").agg(F.expr("min(place) = 0 AS is_best"))
    affected = (
        lookup_join(
            links,
            find_broken_links(store.read("pdf_url")).withColumn("broken", F.lit(True)),
            ["url"],
            "left",
        )
        .groupBy("doi")
        .agg(
            F.expr("count(*) AS num_links"),
            F.expr("count(broken) AS num_broken"),
            F.expr("count_if(broken AND is_best) > 0 AS best_broken"),
            F.expr("min(url) FILTER (WHERE broken IS NULL) AS fallback_url"),
        )
        .filter("num_broken > 0")
    )
    counts = (
        read_requests(store, archive, client_email, request_table)
        .groupBy(F.expr("lower(doi) AS doi"))
        .count()
    )
    return affected.join(counts, "doi", "left").selectExpr(
        *affected.columns, "coalesce(count, 0) AS requests"
    )
