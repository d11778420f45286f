"""Weekly and daily change file exports, and checks on their contents.

The weekly file contains everything that changed in its lookback window. The daily file contains each change
once: a per-article watermark records the time of the last exported change.
"""

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greengold.functions.times import (
    DEFAULT_AS_OF,
    timestamp_lit,
    lookback_start,
    needs_run_time,
    format_file_timestamp,
    to_naive_utc,
)
from greengold.operators.articles import has_valid_update_time
from greengold.operators.merge import upsert
from greengold.schemas import TEXT, TIME, struct_of
from greengold.sources.exports import Export
from greengold.sources.sinks import append_metrics
from greengold.sources.store import Commit, Store

WATERMARK_TABLE = "daily_export_dates"
STAGING_TABLE = "daily_export_staging"
DAILY_MANIFEST = "daily_changefile_manifest"
WEEKLY_MANIFEST = "weekly_changefile_manifest"

DAILY_LOOK_BACK_DAYS = 2
WEEKLY_LOOK_BACK_DAYS = 9
# The weekly file is published on Thursdays at 08:00 UTC.
WEEKLY_EXPORT_ISO_WEEKDAY = 4
WEEKLY_EXPORT_TIME = time(8)

_FILE_PREFIX = "changed_dois_with_versions"
_STAGING_SCHEMA = struct_of(
    id=TEXT, updated=TIME, last_changed_date=TIME, response_jsonb=TEXT
)


def changed_within(end: datetime, days: int | None) -> Column:
    """Match ``pub`` rows last changed in the ``days`` up to ``end``, inclusive. ``days=None`` means no lower bound."""
    is_recent = (
        F.lit(True)
        if days is None
        else F.col("last_changed_date") >= lookback_start(end, days=days)
    )
    return (
        is_recent
        & (F.col("last_changed_date") <= timestamp_lit(end))
        & has_valid_update_time()
    )


def filter_unexported(pub: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Join ``pub`` to ``watermarks`` and keep the rows that changed after their watermark or have none."""
    joined = pub.join(watermarks, "id", "left")
    return joined.filter(
        "last_exported_update IS NULL OR last_exported_update < last_changed_date"
    )


@needs_run_time
def export_weekly_changefile(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
    look_back_days: int = WEEKLY_LOOK_BACK_DAYS,
) -> DataFrame:
    """Publish the responses that changed in the lookback window, which overlaps the previous week's file."""
    store = Store(spark, source, target)
    since = as_of - timedelta(days=look_back_days)
    export = Export(
        store,
        output,
        WEEKLY_MANIFEST,
        f"{_FILE_PREFIX}_{format_file_timestamp(since)}_to",
        as_of,
    )
    export.publish(
        store.read("pub").filter(changed_within(as_of, look_back_days)),
        "response_jsonb",
    )
    return export.lines()


@needs_run_time
def export_daily_changefile(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
    look_back_days: int = DAILY_LOOK_BACK_DAYS,
) -> DataFrame:
    """Publish the unexported changes in the lookback window, then advance their watermarks.

    Any interrupted earlier run is completed first, under its original export name, so that its changes are
    published even if they are now outside the lookback window.
    """
    store = Store(spark, source, target)
    _finish_staged_run(store, output)
    if not store.has(DAILY_MANIFEST, as_of):
        stage_daily_changes(store, as_of, look_back_days)
        _finish_staged_run(store, output)
    return _daily_export(store, output, as_of).lines()


def daily_changefile_restart(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    output: str | None = None,
) -> DataFrame:
    """Resume a daily export that was interrupted after staging. Return each watermark's old and new value."""
    store = Store(spark, source, target)
    old_watermarks = store.read(WATERMARK_TABLE).withColumnRenamed(
        "last_exported_update", "mark_after_stop"
    )
    _finish_staged_run(store, output)
    joined = old_watermarks.join(store.read(WATERMARK_TABLE), "id", "right")
    return joined.selectExpr(
        "*", "mark_after_stop IS DISTINCT FROM last_exported_update AS advanced"
    )


def stage_daily_changes(
    store: Store, as_of: datetime, days: int = DAILY_LOOK_BACK_DAYS
) -> None:
    """Write pending changes to the staging table so that the file and the watermarks cover exactly the same rows."""
    with store.commit(as_of) as commit:
        commit.replace(STAGING_TABLE, get_changes_to_export(store, as_of, days))


def get_changes_to_export(store: Store, as_of: datetime, days: int | None) -> DataFrame:
    """Return the ``pub`` rows that changed within the lookback window and after their watermark."""
    recent_changes = store.read("pub").filter(changed_within(as_of, days))
    return filter_unexported(recent_changes, store.read(WATERMARK_TABLE)).select(
        *_STAGING_SCHEMA.names
    )


def advance_watermarks(store: Store, commit: Commit, exported: DataFrame) -> None:
    """Advance the watermarks for rows from :func:`get_changes_to_export` that have been published."""
    new_watermarks = exported.selectExpr(
        "id", "last_changed_date AS last_exported_update"
    )
    commit.replace(
        WATERMARK_TABLE, upsert(store.read(WATERMARK_TABLE), new_watermarks, ["id"])
    )


def _daily_export(store: Store, output: str | None, as_of: datetime) -> Export:
    return Export(store, output, DAILY_MANIFEST, _FILE_PREFIX, as_of)


def _finish_staged_run(store: Store, output: str | None) -> None:
    """Publish any staged changes, and only then advance the watermarks and truncate the staging table."""
    run_time = store.last_run_time(STAGING_TABLE)
    if run_time is None or store.has(WATERMARK_TABLE, run_time):
        return
    staged = store.read(STAGING_TABLE, _STAGING_SCHEMA)
    _daily_export(store, output, run_time).publish(staged, "response_jsonb")
    with store.commit(run_time) as commit:
        advance_watermarks(store, commit, staged)
        commit.replace(STAGING_TABLE, staged.limit(0))


@needs_run_time
def feed_missed_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    look_back_days: int = DAILY_LOOK_BACK_DAYS,
    weekly_look_back_days: int = WEEKLY_LOOK_BACK_DAYS,
) -> DataFrame:
    """Find unexported changes older than the daily lookback window, and flag those the weekly file still covers."""
    store = Store(spark, source, target)
    is_before_window = F.col("last_changed_date") < lookback_start(
        as_of, days=look_back_days
    )
    changes = (
        store.read("pub")
        .filter(is_before_window & has_valid_update_time())
        .filter("response_jsonb IS NOT NULL")
    )
    in_weekly_feed = F.col("last_changed_date") >= lookback_start(
        as_of, days=weekly_look_back_days
    )
    return filter_unexported(changes, store.read(WATERMARK_TABLE)).select(
        "id",
        "last_changed_date",
        "last_exported_update",
        in_weekly_feed.alias("in_weekly_feed"),
    )


def next_weekly_export(as_of: datetime) -> datetime:
    """Return the first scheduled weekly export time after ``as_of``."""
    now = to_naive_utc(as_of)
    export_date = now.date() + timedelta(
        days=(WEEKLY_EXPORT_ISO_WEEKDAY - now.isoweekday()) % 7
    )
    export_time = datetime.combine(export_date, WEEKLY_EXPORT_TIME)
    return export_time if export_time > now else export_time + timedelta(weeks=1)


@needs_run_time
def log_next_feed_size(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    look_back_days: int = WEEKLY_LOOK_BACK_DAYS,
) -> DataFrame:
    """Log the number of articles currently pending for the next weekly change file."""
    store = Store(spark, source, target)
    export_time = next_weekly_export(as_of)
    pending = store.read("pub").filter(changed_within(export_time, look_back_days))
    metrics = pending.select(
        timestamp_lit(export_time).alias("next_export"), F.expr("count(*) AS num_dois")
    )
    return append_metrics(store, "next_feed_size", metrics, as_of)
