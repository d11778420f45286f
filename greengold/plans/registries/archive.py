"""Lookup tables for the PMC full-text archive, which identifies each article copy by ``pmcid``."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greengold.functions.json_values import json_string_sql, quote_json_numbers_sql
from greengold.functions.times import DEFAULT_AS_OF, needs_run_time
from greengold.operators.balance import repeat_rows, ensure_parallelism
from greengold.operators.documents import with_parsed_json, with_json_strings
from greengold.operators.joins import lookup_join
from greengold.schemas import INT, TEXT, TIME, struct_of
from greengold.session import run_concurrently
from greengold.sources.csv_files import read_csv_download, read_saved_bodies
from greengold.sources.sinks import guarded_replace, replace_table
from greengold.sources.store import Store

log = logging.getLogger(__name__)

PUBLISHED_VERSIONS = "pmcid_published_versions"
PUBLISHED_DATES = "pmcid_published_dates"
UNREADABLE_PAGES = "unreadable_search_pages"

# Maps lookup table columns to their headers in the downloaded CSV.
CSV_HEADERS = {"doi": "DOI", "pmcid": "PMCID", "release_date": "Release Date"}

# The archive's endpoint ID and record ID prefix in the harvested repository data.
ARCHIVE_ENDPOINT = "ep-archive"
ARCHIVE_RECORD_PREFIX = "oai:archive.example:"

_PUBLISHED_DATE_SCHEMA = struct_of(pmcid=TEXT, published_date=TIME, run_no=INT)


def read_pmc_lookup(store: Store, files: str | None = None) -> DataFrame:
    """Read ``doi, pmcid, release_date`` from the CSV, lowercasing the IDs. Released copies are marked 'live'."""
    records = read_csv_download(store, "pmc_ids", CSV_HEADERS, files)
    return records.selectExpr(
        "lower(doi) AS doi", "lower(pmcid) AS pmcid", "release_date"
    )


def read_search_pages(store: Store) -> DataFrame:
    """Read the saved search result pages for published versions. ``ids`` is null if a page cannot be parsed."""
    pages = with_parsed_json(
        read_saved_bodies(store, "pmc_search"),
        quote_json_numbers_sql("body"),
        "esearchresult",
    )
    ids_sql = (
        "try_variant_get(document.esearchresult, '$.idlist', 'array<variant>') AS ids"
    )
    return pages.selectExpr("download_id", "fetched_at", "body", ids_sql)


def extract_published_ids(pages: DataFrame) -> DataFrame:
    """Return one ``pmcid`` row per string or numeric ID in the output of :func:`read_search_pages`."""
    exploded_ids = pages.selectExpr("explode(ids) AS id")
    return exploded_ids.selectExpr(f"'pmc' || {json_string_sql('id')} AS pmcid").filter(
        "pmcid IS NOT NULL"
    )


@needs_run_time
def load_pmc_lookup(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    files: str | None = None,
    min_rows: int = 1,
) -> DataFrame:
    """Overwrite the DOI-to-PMCID lookup table with the CSV in ``files`` or ``saved_downloads``."""
    store = Store(spark, source, target)
    return replace_table(
        store, "pmcid_lookup", read_pmc_lookup(store, files), as_of, min_rows
    )


@needs_run_time
def load_pmc_published_versions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    min_rows: int = 1,
) -> DataFrame:
    """Overwrite the table of published-version PMCIDs and quarantine search pages that cannot be parsed."""
    store = Store(spark, source, target)
    pages = read_search_pages(store)
    with store.commit(as_of) as commit:
        _, unreadable_count = run_concurrently(
            spark,
            lambda: guarded_replace(
                commit, PUBLISHED_VERSIONS, extract_published_ids(pages), min_rows
            ),
            lambda: guarded_replace(
                commit, UNREADABLE_PAGES, pages.filter("ids IS NULL").drop("ids")
            ),
        )
    if unreadable_count:
        log.warning(
            "%d search pages could not be read; they are listed in %s",
            unreadable_count,
            UNREADABLE_PAGES,
        )
    return commit.read(PUBLISHED_VERSIONS)


def extract_publication_dates(
    ids: DataFrame,
    pages: DataFrame,
    endpoint: str = ARCHIVE_ENDPOINT,
    record_prefix: str = ARCHIVE_RECORD_PREFIX,
) -> DataFrame:
    """Return ``pmcid, published_date`` for each match between a live PMCID and a timestamped harvested record."""
    pmh_id_col = F.concat(F.lit(record_prefix), F.expr("replace(pmcid, 'pmc')")).alias(
        "pmh_id"
    )
    live_ids = (
        ids.filter("release_date = 'live'")
        .groupBy("pmcid", pmh_id_col)
        .agg(F.expr("count(*) AS listings"))
    )
    dated_pages = pages.filter(F.col("endpoint_id") == endpoint).filter(
        "record_timestamp IS NOT NULL"
    )
    page_counts = dated_pages.groupBy("pmh_id", "record_timestamp").agg(
        F.expr("count(*) AS pages")
    )
    matches = lookup_join(page_counts, live_ids, ["pmh_id"])
    return repeat_rows(
        matches.selectExpr(
            "pmcid", "record_timestamp AS published_date", "listings * pages AS n"
        ),
        "n",
    )


def append_published_dates(
    store: Store, dates: DataFrame, as_of: datetime
) -> DataFrame:
    """Append ``dates`` for PMCIDs not yet in the table, tagged with the run number. Returns the full table."""
    run_no = 1 + store.count_writes(PUBLISHED_DATES)
    existing_ids = (
        store.read(PUBLISHED_DATES, _PUBLISHED_DATE_SCHEMA).select("pmcid").distinct()
    )
    with store.commit(as_of) as commit:
        commit.append(
            PUBLISHED_DATES,
            lookup_join(dates, existing_ids, ["pmcid"], "left_anti").withColumn(
                "run_no", F.lit(run_no)
            ),
        )
    return store.read(PUBLISHED_DATES, _PUBLISHED_DATE_SCHEMA)


@needs_run_time
def load_pmc_published_dates(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    files: str | None = None,
    endpoint: str = ARCHIVE_ENDPOINT,
    record_prefix: str = ARCHIVE_RECORD_PREFIX,
) -> DataFrame:
    """Load publication dates for newly live PMCIDs from harvested records. Existing dates are not updated."""
    store = Store(spark, source, target)
    dates = extract_publication_dates(
        read_pmc_lookup(store, files), store.read("page_new"), endpoint, record_prefix
    )
    return append_published_dates(store, dates, as_of)


def pmc_article_versions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """List each article's PMC copies and their versions. ``missed`` flags live copies of closed articles."""
    store = Store(spark, source, target)
    pmc_lookup = read_pmc_lookup(store, files).dropna(subset=["doi", "pmcid"])
    copies = pmc_lookup.groupBy("doi", "pmcid").agg(
        F.expr("bool_or(release_date <=> 'live') AS is_live")
    )
    published_ids = (
        extract_published_ids(read_search_pages(store))
        .distinct()
        .selectExpr("pmcid", "true AS is_published")
    )
    responses = ensure_parallelism(store.read("pub").select("id", "response_jsonb"))
    articles = with_json_strings(responses, "response_jsonb", "oa_status").withColumn(
        "doi", F.lower("id")
    )
    return lookup_join(
        lookup_join(copies, published_ids, ["pmcid"], "left"), articles, ["doi"]
    ).selectExpr(
        "id",
        "pmcid",
        "is_live",
        "IF(is_published, 'publishedVersion', 'acceptedVersion') AS version",
        "oa_status",
        "is_live AND oa_status <=> 'closed' AS missed",
    )
