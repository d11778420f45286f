"""Article ranking over the citation graph built from raw Crossref metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greengold.operators.documents import with_json_string_array
from greengold.operators.graph import page_rank
from greengold.operators.joins import lookup_join
from greengold.sources.scratch import stage
from greengold.sources.store import Store


def citation_rank(
    spark: SparkSession, source: str, target: str | None = None, *, iterations: int = 20
) -> DataFrame:
    """Rank articles by citation PageRank to prioritize which to keep up to date or open access.

    Duplicate citations count once. Self-citations and citations of unknown DOIs are excluded.
    """
    pub = Store(spark, source, target).read("pub")
    references = with_json_string_array(pub, "crossref_api_raw_new", "reference", "DOI")
    # Assign and materialize numeric IDs so that the iterations shuffle integers instead of DOI strings.
    articles = stage(
        references.selectExpr(
            "id AS doi", "monotonically_increasing_id() AS id", "reference AS cited"
        )
    )
    citations = articles.selectExpr(
        "id AS source",
        "explode(array_distinct(transform(cited, d -> lower(d)))) AS doi",
    )
    matched_citations = lookup_join(
        citations.dropna(), articles.selectExpr("doi", "id AS target"), ["doi"]
    )
    edges = stage(matched_citations.filter("source != target").drop("doi"))
    citation_counts = edges.groupBy(F.expr("target AS id")).count()
    ranked = page_rank(articles.drop("cited"), edges, iterations).join(
        citation_counts, "id", "left"
    )
    return ranked.selectExpr(
        "doi AS id", "coalesce(count, 0) AS num_citations", "score"
    )
