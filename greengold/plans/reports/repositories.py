"""Repository-level reports, keyed by ``endpoint_id``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from greengold.functions.times import (
    DEFAULT_AS_OF,
    needs_run_time,
    format_file_timestamp,
)
from greengold.operators.joins import lookup_join
from greengold.operators.overlap import count_shared_members
from greengold.plans.warehouse.tables import LIVE
from greengold.schemas import FLAG, TEXT, struct_of
from greengold.sources.csv_files import (
    read_typed_csv,
    with_row_numbers,
    write_sorted_csv,
)
from greengold.sources.exports import output_folder
from greengold.sources.scratch import stage
from greengold.sources.sinks import sync_table
from greengold.sources.store import Store

_REPORT_KEY = ("issn_l", "endpoint_id")

# A null check on the location struct prevents nested column pruning, so use an explicit read schema.
_ARTICLE_LOCATIONS_SCHEMA = struct_of(
    doi=TEXT, oa_locations=ArrayType(struct_of(endpoint_id=TEXT, is_best=FLAG))
)


def _explode_repository_locations(articles: DataFrame, *columns: str) -> DataFrame:
    """Return one row per repository location, with ``columns`` and ``endpoint_id``."""
    locations = articles.selectExpr(
        *columns, "explode(oa_locations.endpoint_id) AS endpoint_id"
    )
    return locations.filter("endpoint_id IS NOT NULL")


def articles_by_journal_repo(articles: DataFrame) -> DataFrame:
    """Count distinct DOIs per journal and repository."""
    locations = _explode_repository_locations(
        articles.filter("journal_issn_l IS NOT NULL"), "journal_issn_l AS issn_l", "doi"
    )
    return locations.groupBy(*_REPORT_KEY).agg(
        F.expr("count(DISTINCT doi) AS num_articles")
    )


@needs_run_time
def sync_articles_by_journal_repo(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    min_rows: int = 1,
) -> DataFrame:
    """Count articles per journal and repository, and sync the result to the stored table."""
    store = Store(spark, source, target)
    counts = articles_by_journal_repo(store.read(LIVE))
    return sync_table(
        store, "articles_by_journal_repo", counts, _REPORT_KEY, as_of, min_rows
    )


@needs_run_time
def report_csv_exchange(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Publish the journal-by-repository report as sorted CSV. Returns the records read back from the file."""
    store = Store(spark, source, target)
    articles = store.read(LIVE)
    journal_names = articles.groupBy(F.expr("journal_issn_l AS issn_l")).agg(
        F.expr("min(journal_name) AS journal_name")
    )
    report = lookup_join(articles_by_journal_repo(articles), journal_names, ["issn_l"])
    report = report.select(*_REPORT_KEY, "journal_name", "num_articles")
    folder = output_folder(store, output)
    filename = f"articles_by_journal_repo_{format_file_timestamp(as_of)}.csv"
    folder.publish(filename, lambda path: write_sorted_csv(report, _REPORT_KEY, path))
    return with_row_numbers(
        read_typed_csv(spark, f"{folder.path}/{filename}", report.schema)
    )


def repository_contribution(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count each repository's articles, and those for which it is the best or the only open-access location."""
    articles = (
        Store(spark, source, target)
        .read(LIVE, _ARTICLE_LOCATIONS_SCHEMA)
        .filter("doi IS NOT NULL")
    )
    exploded = articles.selectExpr("doi", "explode(oa_locations) AS copy")
    locations = exploded.filter("copy IS NOT NULL").select("doi", "copy.*")
    repository_counts = (
        locations.filter("endpoint_id IS NOT NULL")
        .groupBy("doi", "endpoint_id")
        .agg(F.expr("bool_or(is_best) AS is_best"))
        .groupBy("endpoint_id")
        .agg(
            F.expr("count(*) AS num_articles"), F.expr("count_if(is_best) AS num_best")
        )
    )
    is_sole_host_sql = (
        "count(endpoint_id) = count(*) AND min(endpoint_id) = max(endpoint_id)"
    )
    sole_hosts = locations.groupBy("doi").agg(
        F.expr(f"IF({is_sole_host_sql}, min(endpoint_id), NULL) AS endpoint_id")
    )
    joined = repository_counts.join(
        sole_hosts.groupBy("endpoint_id").count(), "endpoint_id", "left"
    )
    return joined.selectExpr(
        *repository_counts.columns, "coalesce(count, 0) AS num_sole"
    )


def repository_overlap(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute the Jaccard similarity of repositories that share articles, e.g. to find mirrors harvested twice."""
    articles = Store(spark, source, target).read(LIVE).filter("doi IS NOT NULL")
    repository_dois = stage(_explode_repository_locations(articles, "doi").distinct())
    article_counts = repository_dois.groupBy("endpoint_id").count()
    pairs = count_shared_members(repository_dois, "endpoint_id", "doi")
    for side in "ab":
        pairs = lookup_join(pairs, article_counts.toDF(side, f"num_{side}"), [side])
    return pairs.selectExpr(
        "a AS endpoint_a",
        "b AS endpoint_b",
        "num_shared",
        "num_a",
        "num_b",
        "num_shared / (num_a + num_b - num_shared) AS jaccard",
    )
