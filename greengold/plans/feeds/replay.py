"""Validate the feeds by replaying them as a subscriber would."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from greengold.functions.times import DEFAULT_AS_OF, needs_run_time
from greengold.operators.articles import parse_responses
from greengold.operators.merge import greatest_per_key, upsert_by_key
from greengold.plans.feeds.changefiles import export_weekly_changefile
from greengold.plans.feeds.snapshots import export_full_snapshot
from greengold.plans.warehouse.history import get_articles_as_of, read_versions
from greengold.schemas import ARTICLE_COLUMNS
from greengold.session import run_concurrently
from greengold.sources.scratch import stage
from greengold.sources.store import Store

MIRROR_TABLE = "subscriber_mirror"
INVALID_LINES_TABLE = "unusable_export_lines"

_OUTCOME_SQL = """CASE
    WHEN mirror IS NULL THEN 'missing'
    WHEN snapshot IS NULL THEN 'extra'
    WHEN mirror = snapshot THEN 'same'
    ELSE 'differs'
END AS outcome"""


@needs_run_time
def feed_replay_audit(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
    mirror_age_days: int = 7,
) -> DataFrame:
    """Check per article that applying the weekly change file to last week's data reproduces today's snapshot.

    Both exports are read back from their files, and are published first if they do not exist for this run time.
    """
    store = Store(spark, source, target)

    def load_export(export_job, columns) -> DataFrame:
        return stage(
            parse_responses(
                export_job(spark, source, store.target, as_of=as_of, output=output),
                "line",
                columns,
            )
        )

    def get_latest_records(lines: DataFrame) -> DataFrame:
        documents = lines.filter("doi IS NOT NULL").drop("is_document", "export_name")
        return greatest_per_key(documents, ["doi"], ["updated", "json_data"])

    def select_audit_fields(articles: DataFrame, side: str) -> DataFrame:
        return articles.selectExpr(
            "doi", f"struct(oa_status, best_oa_location.url) AS {side}"
        )

    changes, snapshot = run_concurrently(
        spark,
        lambda: load_export(export_weekly_changefile, ARTICLE_COLUMNS),
        lambda: load_export(
            export_full_snapshot,
            ("doi", "updated", "oa_status", "best_oa_location", "json_data"),
        ),
    )
    invalid_lines = (
        changes.select(*snapshot.columns).union(snapshot).filter("doi IS NULL")
    )
    baseline = get_articles_as_of(
        read_versions(store), as_of - timedelta(days=mirror_age_days)
    )
    updates = get_latest_records(changes)
    with store.commit(as_of) as commit:
        commit.replace(MIRROR_TABLE, upsert_by_key(baseline, updates, ["doi"]))
        commit.replace(
            INVALID_LINES_TABLE,
            invalid_lines.selectExpr("export_name", "json_data AS line"),
        )
    return (
        select_audit_fields(commit.read(MIRROR_TABLE), "mirror")
        .join(updates.selectExpr("doi", "true AS in_feed"), "doi", "left")
        .join(
            select_audit_fields(get_latest_records(snapshot), "snapshot"), "doi", "full"
        )
        .selectExpr(
            "doi",
            "in_feed IS NOT NULL AS in_feed",
            "mirror.oa_status AS mirror_status",
            "snapshot.oa_status AS snapshot_status",
            _OUTCOME_SQL,
        )
    )
