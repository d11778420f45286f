"""Recovery from an outage that exceeded the look-back windows and produced no dumps."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greengold.functions.times import (
    DEFAULT_AS_OF,
    timestamp_lit,
    needs_run_time,
    format_file_timestamp,
)
from greengold.operators.articles import (
    MAX_LIST_LENGTH,
    filter_valid_documents,
    parse_responses,
)
from greengold.plans.feeds import changefiles
from greengold.plans.warehouse.audits import warehouse_reconciliation
from greengold.plans.warehouse.dumps import build_quarantine_rows
from greengold.plans.warehouse.loads import merge_once
from greengold.plans.warehouse.tables import HISTORY, LIVE, QUARANTINE
from greengold.session import run_concurrently
from greengold.sources.exports import Export
from greengold.sources.store import Store

BATCH = "recovery_batch"
CHANGES = "recovery_changes"
MANIFEST = "recovery_changefile_manifest"


@needs_run_time
def outage_recovery(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
    look_back_days: int | None = None,
    list_cap: int = MAX_LIST_LENGTH,
) -> DataFrame:
    """Reload missing, stale or duplicated articles, and publish all unexported changes.

    ``look_back_days`` limits the age of those changes. Both datasets are snapshotted first, so a restart with the
    same ``as_of`` runs only the remaining steps. Returns the resulting table state for each affected id.
    """
    store = Store(spark, source, target)
    run_id = f"recovery-{format_file_timestamp(as_of)}"
    if not store.has(BATCH, run_id):
        _snapshot_batch(store, run_id, as_of, look_back_days, list_cap)
    batch = filter_valid_documents(store.read_run(BATCH, run_id))
    changes = store.read_run(CHANGES, run_id)

    def export_changes() -> None:
        Export(store, output, MANIFEST, "recovered_dois_with_versions", as_of).publish(
            changes, "response_jsonb"
        )
        if not store.has(changefiles.WATERMARK_TABLE, run_id):
            with store.commit(run_id) as commit:
                changefiles.advance_watermarks(store, commit, changes)

    run_concurrently(
        spark,
        lambda: merge_once(store, LIVE, batch.drop("id"), run_id),
        lambda: merge_once(store, HISTORY, batch.drop("id"), run_id),
        export_changes,
    )
    return _build_recovery_report(store, batch, changes)


def _snapshot_batch(
    store: Store, run_id: str, as_of: datetime, days: int | None, list_cap: int
) -> None:
    pub = store.read("pub")
    mismatches = warehouse_reconciliation(
        store.spark, store.source, store.target
    ).filter("problem != 'orphan'")
    responses = pub.select("id", "response_jsonb").join(
        mismatches.selectExpr("doi AS id"), "id", "left_semi"
    )
    with store.commit(run_id) as commit:
        commit.replace(
            BATCH, parse_responses(responses, "response_jsonb", list_cap=list_cap)
        )
        commit.append(
            QUARANTINE,
            build_quarantine_rows(
                commit.read(BATCH).withColumn("dump_time", timestamp_lit(as_of))
            ),
        )
        commit.replace(CHANGES, changefiles.get_changes_to_export(store, as_of, days))


def _build_recovery_report(
    store: Store, batch: DataFrame, changes: DataFrame
) -> DataFrame:
    report = batch.selectExpr("id", "1 AS reloaded").join(
        changes.selectExpr("id", "1 AS staged"), "id", "full"
    )
    id_col = F.expr("doi AS id")
    live = (
        store.read(LIVE)
        .groupBy(id_col)
        .agg(F.expr("count(*) AS live_rows"), F.expr("max(updated) AS live_updated"))
    )
    history = (
        store.read(HISTORY).groupBy(id_col).agg(F.expr("count(*) AS history_rows"))
    )
    for df in (live, history, store.read(changefiles.WATERMARK_TABLE)):
        report = report.join(df, "id", "left")
    return report.selectExpr(
        "id",
        "reloaded IS NOT NULL AS reloaded",
        "staged IS NOT NULL AS staged",
        "coalesce(live_rows, 0) AS live_rows",
        "coalesce(history_rows, 0) AS history_rows",
        "live_updated",
        "last_exported_update",
    )
