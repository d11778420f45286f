"""Validation of published exports against their manifests."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greengold.plans.feeds import changefiles, snapshots
from greengold.sources.exports import MANIFEST_SCHEMA, measure_lines, output_folder
from greengold.sources.files import Folder
from greengold.sources.store import Store


def verify_exports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    output: str | None = None,
) -> DataFrame:
    """Read the latest export of each type and compare its line and byte counts with its manifest."""
    store = Store(spark, source, target)
    shared_folder = output_folder(store, output)
    folders_by_manifest = {
        snapshots.FULL_MANIFEST: shared_folder,
        snapshots.METADATA_MANIFEST: shared_folder,
        snapshots.DAILY_MANIFEST: Folder(
            spark, snapshots.daily_snapshot_folder(store, output)
        ),
        changefiles.WEEKLY_MANIFEST: shared_folder,
        changefiles.DAILY_MANIFEST: shared_folder,
    }
    checks = reduce(
        DataFrame.union,
        (
            _measure_latest_export(store, *entry)
            for entry in folders_by_manifest.items()
        ),
    )
    return checks.selectExpr(
        "*", "is_present AND lines = found_lines AND bytes = found_bytes AS is_intact"
    )


def _measure_latest_export(
    store: Store, manifest_table: str, folder: Folder
) -> DataFrame:
    latest_export = (
        store.read(manifest_table, MANIFEST_SCHEMA).orderBy(F.desc("updated")).limit(1)
    )
    paths = [
        f"{folder.path}/{row.export_name}"
        for row in latest_export.collect()
        if folder.holds(row.export_name)
    ]
    num_lines, num_bytes = measure_lines(
        store.spark.read.text(paths, lineSep="\n").toDF("line")
    )
    return latest_export.selectExpr(
        f"'{manifest_table}' AS manifest",
        "*",
        f"{bool(paths)} AS is_present",
        f"{num_lines}L AS found_lines",
        f"{num_bytes}L AS found_bytes",
    )
