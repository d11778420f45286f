"""Cross-reference article ISSNs with the DOAJ directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greengold.functions.text import tidy_issn, parse_year
from greengold.operators.graph import connected_components
from greengold.operators.joins import lookup_join
from greengold.plans.registries.directory import DIRECTORY
from greengold.plans.warehouse.tables import LIVE
from greengold.sources.store import Store

_ISSN_PATTERN = r"\A\d{4}-\d{3}[\dX]\z"


def directory_flag_audit(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reconcile the articles' ``journal_is_in_doaj`` flags against directory coverage, per journal.

    An article is covered if the directory lists one of its ISSNs as open access since the article's year or earlier.
    """
    store = Store(spark, source, target)
    doaj_issns = store.read(DIRECTORY).selectExpr(
        "stack(2, issn, e_issn) AS issn", "coalesce(year, 0) AS year"
    )
    start_years = doaj_issns.groupBy(tidy_issn(F.col("issn")).alias("issn")).agg(
        F.expr("min(year) AS open_since")
    )
    # Pre-aggregate by journal, ISSNs and year so that coverage is checked once per group.
    article_counts = (
        store.read(LIVE)
        .withColumn("year", parse_year("year"))
        .dropna(subset=["journal_issn_l", "year"])
        .groupBy(F.expr("journal_issn_l AS issn_l"), "journal_issns", "year")
        .agg(
            F.expr("count(*) AS articles"),
            F.expr("count_if(journal_is_in_doaj) AS flagged"),
        )
    )
    exploded = article_counts.withColumn(
        "issn", F.explode_outer(F.transform(F.split("journal_issns", ","), tidy_issn))
    )
    return (
        lookup_join(exploded, start_years.filter("issn != ''"), ["issn"], "left")
        .groupBy(*article_counts.columns)
        .agg(F.expr("bool_or((open_since <= year) IS TRUE) AS covered"))
        .groupBy("issn_l")
        .agg(
            F.expr("sum(articles) AS num_articles"),
            F.expr("sum(IF(covered, articles, 0)) AS num_covered"),
            F.expr("sum(IF(covered, articles - flagged, 0)) AS num_unflagged"),
            F.expr("sum(IF(covered, 0, flagged)) AS num_unsupported"),
        )
    )


def issn_families(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cluster ISSNs linked directly or through journal renames, identifying each cluster by its smallest ISSN."""
    store = Store(spark, source, target)
    journals = store.read(LIVE).select("journal_issn_l", "journal_issns").distinct()
    issn_lists = journals.selectExpr(
        "array_append(split(coalesce(journal_issns, ''), ','), journal_issn_l) AS issns"
    )
    issn_lists = issn_lists.union(
        store.read(DIRECTORY).selectExpr("array(issn, e_issn)")
    )
    valid_issns = F.filter(
        F.transform("issns", tidy_issn), lambda issn: issn.rlike(_ISSN_PATTERN)
    )
    # Linking each ISSN to the first in its row yields the same connected components as linking every pair.
    edges = issn_lists.select(valid_issns.alias("issns")).selectExpr(
        "explode(issns) AS node", "get(issns, 0) AS neighbour"
    )
    components = connected_components(edges)
    families = components.groupBy("component").agg(
        F.expr("min(node) AS family"), F.expr("count(*) AS family_size")
    )
    return lookup_join(components, families, ["component"]).selectExpr(
        "node AS issn", "family", "family_size"
    )
