"""Audit the warehouse against its operational source table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greengold.operators.articles import MAX_LIST_LENGTH, has_valid_update_time
from greengold.operators.balance import ensure_parallelism
from greengold.operators.documents import with_json_string_array
from greengold.plans.warehouse.tables import LIVE
from greengold.sources.store import Store

_DISCREPANCY_TYPE = """CASE
    WHEN live_rows = 0 THEN 'missing'
    WHEN NOT in_source THEN 'orphan'
    WHEN live_rows > 1 THEN 'duplicate'
    WHEN source_updated IS NOT NULL AND (live_updated IS NULL OR live_updated < source_updated) THEN 'stale'
END AS problem"""


def warehouse_reconciliation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reconcile the live table with the source and report missing, orphaned, duplicate and stale articles."""
    store = Store(spark, source, target)
    source_df = (
        store.read("pub")
        .filter("response_jsonb IS NOT NULL")
        .withColumn("source_updated", F.when(has_valid_update_time(), F.col("updated")))
        .selectExpr("id AS doi", "source_updated", "true AS in_source")
    )
    live_df = (
        store.read(LIVE)
        .filter("doi IS NOT NULL")
        .selectExpr("doi", "updated AS live_updated", "false AS in_source")
    )
    return (
        source_df.unionByName(live_df, allowMissingColumns=True)
        .groupBy("doi")
        .agg(
            F.expr("bool_or(in_source) AS in_source"),
            F.expr("count_if(NOT in_source) AS live_rows"),
            F.expr("max(source_updated) AS source_updated"),
            F.expr("max(live_updated) AS live_updated"),
        )
        .selectExpr(
            "doi", _DISCREPANCY_TYPE, "source_updated", "live_updated", "live_rows"
        )
        .filter("problem IS NOT NULL")
    )


def location_cap_loss(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    cap: int = MAX_LIST_LENGTH
) -> DataFrame:
    """Count the articles omitted from each repository's reports when locations are truncated to ``cap``."""
    responses = ensure_parallelism(
        Store(spark, source, target).read("pub").select("response_jsonb").dropna()
    )
    article_endpoints = with_json_string_array(
        responses, "response_jsonb", "oa_locations", "endpoint_id"
    )
    return (
        article_endpoints.withColumn("kept", F.slice("oa_locations", 1, cap))
        .selectExpr("kept", "explode(array_distinct(oa_locations)) AS endpoint_id")
        .filter("endpoint_id IS NOT NULL")
        .groupBy("endpoint_id")
        .agg(
            F.expr("count(*) AS num_articles"),
            F.expr("count_if(array_contains(kept, endpoint_id)) AS num_within_cap"),
        )
        .selectExpr("*", "num_articles - num_within_cap AS num_lost")
    )
