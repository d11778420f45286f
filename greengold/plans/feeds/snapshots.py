"""Full snapshot exports. Each is a directory of gzipped JSON Lines under ``output``, named by run time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greengold.functions.times import DEFAULT_AS_OF, needs_run_time
from greengold.operators.balance import ensure_parallelism
from greengold.operators.documents import with_parsed_json
from greengold.sources.exports import MANIFEST_SCHEMA, Export, output_folder
from greengold.sources.sinks import replace_table
from greengold.sources.store import Store

FULL_MANIFEST = "snapshot_manifest"
METADATA_MANIFEST = "metadata_snapshot_manifest"
DAILY_MANIFEST = "daily_snapshot_manifest"


def daily_snapshot_folder(store: Store, output: str | None) -> str:
    """Return the daily snapshot directory, kept separate from similarly named snapshots that never expire."""
    return f"{output_folder(store, output).path}/daily"


def responses_with_status(pub: DataFrame) -> DataFrame:
    """Return the raw text of responses that are JSON objects with a non-null ``oa_status``."""
    responses = with_parsed_json(
        ensure_parallelism(pub.select("response_jsonb").dropna()),
        "response_jsonb",
        "oa_status",
    )
    return responses.filter("schema_of_variant(document.oa_status) != 'VOID'").drop(
        "document"
    )


@needs_run_time
def export_full_snapshot(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Export every article response that has an open-access status."""
    store = Store(spark, source, target)
    export = Export(store, output, FULL_MANIFEST, "snapshot", as_of)
    export.publish(responses_with_status(store.read("pub")), "response_jsonb")
    return export.lines()


@needs_run_time
def export_metadata_snapshot(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Export every article's raw Crossref metadata without validation."""
    store = Store(spark, source, target)
    export = Export(store, output, METADATA_MANIFEST, "crossref_api_snapshot", as_of)
    export.publish(store.read("pub"), "crossref_api_raw_new")
    return export.lines()


@needs_run_time
def export_daily_snapshot(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
    keep: int = 2,
) -> DataFrame:
    """Export the daily full snapshot, then mark all but the latest ``keep`` snapshots as expired.

    Returns the ``daily_snapshots`` table, which lists the snapshots available to subscribers and the
    directories that the storage retention policy may delete.
    """
    store = Store(spark, source, target)
    export = Export(
        store, daily_snapshot_folder(store, output), DAILY_MANIFEST, "snapshot", as_of
    )
    export.publish(responses_with_status(store.read("pub")), "response_jsonb")
    return replace_table(
        store,
        "daily_snapshots",
        with_expired_flag(store.read(DAILY_MANIFEST, MANIFEST_SCHEMA), keep),
        as_of,
    )


def with_expired_flag(manifest: DataFrame, keep: int) -> DataFrame:
    """Add an ``expired`` column that is false for the first ``keep`` exports by descending name."""
    retained = (
        manifest.orderBy(F.desc("export_name"))
        .limit(keep)
        .selectExpr("export_name", "true AS kept")
    )
    return manifest.join(retained, "export_name", "left").selectExpr(
        *manifest.columns, "kept IS NULL AS expired"
    )
