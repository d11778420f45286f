"""Streaming jobs over response dumps. Each dump must be complete when it arrives in the ``dumps`` directory.

Dumps are applied atomically, ordered by the timestamps in their names rather than by file modification time. A dump
that arrives after a newer one has been applied fails the stream with an error naming it. With ``accept_late``, it is
applied on arrival instead.
"""

from collections.abc import Callable, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greengold.functions.times import timestamp_lit
from greengold.operators.articles import MAX_LIST_LENGTH
from greengold.operators.joins import lookup_join, semi_join
from greengold.operators.merge import greatest_per_key
from greengold.plans.feeds.changefiles import WATERMARK_TABLE
from greengold.plans.warehouse.dumps import build_quarantine_rows, parse_dump_lines
from greengold.plans.warehouse.loads import LOOKBACK_DAYS
from greengold.plans.warehouse.tables import (
    ARTICLE_KEY,
    HISTORY,
    LIVE,
    QUARANTINE,
    VERSION_KEY,
    merge_history,
    merge_live,
)
from greengold.schemas import (
    ARTICLE_SCHEMA,
    ARTICLE_COLUMNS,
    INT,
    TABLE_SCHEMAS,
    TEXT,
    TIME,
    struct_of,
)
from greengold.session import create_dataframe, run_concurrently
from greengold.sources.dumps import read_dumps, validate_dump_order
from greengold.sources.store import Commit, Store
from greengold.streaming.runner import file_stream_reader, for_each_batch

PENDING_ARTICLES = "api_live_pending"
VERSIONS = "article_versions"
RECENT_VERSIONS = "recent_article_versions"
CHANGE_FEED = "change_feed"
CHANGE_FEED_WATERMARKS = "change_feed_marks"

# Number of batches appended before a large table is rewritten: one day at a ten-minute trigger interval.
COMPACTION_INTERVAL = 144

_HAS_KEY = "doi IS NOT NULL AND updated IS NOT NULL"
_APPLIED_DUMP_SCHEMA = struct_of(dump_time=TIME, batch=TEXT)
_PENDING_SCHEMA = struct_of(*ARTICLE_SCHEMA, step=INT)
_VERSION_SCHEMA = struct_of(doi=TEXT, updated=TIME, first_dump=TIME)
_CHANGE_SCHEMA = struct_of(doi=TEXT, updated=TIME, dump_time=TIME, json_data=TEXT)


def _read_dump_stream(
    store: Store, dumps: str, columns: Sequence[str], list_cap: int = MAX_LIST_LENGTH
) -> DataFrame:
    # Limiting files per micro-batch could split a dump across batches or pick up a newer dump first.
    return parse_dump_lines(
        read_dumps(file_stream_reader(store, None), dumps), columns, list_cap=list_cap
    )


def _make_ordered_dump_handler(
    store: Store,
    table: str,
    write_batch: Callable[[DataFrame, Commit], None],
    dumps_per_batch: int | None,
    accept_late: bool,
) -> Callable[[DataFrame, str], None]:
    """Build a handler that commits dumps through ``write_batch``, oldest first and ``dumps_per_batch`` at a time.

    Each commit records its dumps in the ``<table>_dumps`` table, so a replayed micro-batch skips those already applied.
    """
    applied_table = f"{table}_dumps"

    def handle_batch(df: DataFrame, batch_name: str) -> None:
        applied_dumps = store.read(applied_table, _APPLIED_DUMP_SCHEMA)
        replayed_dumps = applied_dumps.filter(F.col("batch") == batch_name).select(
            "dump_time"
        )
        pending_times = sorted(
            row.dump_time
            for row in df.select("dump_time").subtract(replayed_dumps).collect()
        )
        if not accept_late:
            validate_dump_order(pending_times, applied_dumps)
        for times in batched(pending_times, dumps_per_batch or len(pending_times) or 1):
            with store.commit(batch_name) as commit:
                write_batch(
                    df.filter(
                        F.col("dump_time").between(
                            timestamp_lit(times[0]), timestamp_lit(times[-1])
                        )
                    ),
                    commit,
                )
                commit.append(
                    applied_table,
                    create_dataframe(
                        store.spark,
                        [(time, batch_name) for time in times],
                        _APPLIED_DUMP_SCHEMA,
                    ),
                )

    return handle_batch


def compact_pending(store: Store) -> None:
    """Merge pending articles into the live table in a single rewrite, and clear the pending table."""
    pending = store.read(PENDING_ARTICLES, _PENDING_SCHEMA)
    if not pending.isEmpty():
        with store.commit("fold") as commit:
            merge_live(
                store,
                commit,
                greatest_per_key(pending, ARTICLE_KEY, ["step"]).drop("step"),
            )
            commit.replace(PENDING_ARTICLES, pending.limit(0))


def stream_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    dumps: str,
    dumps_per_batch: int | None = None,
    accept_late: bool = False,
    every: str | None = None,
    fold_every: int = COMPACTION_INTERVAL,
    list_cap: int = MAX_LIST_LENGTH,
) -> DataFrame:
    """Upsert incoming dumps into the live and history tables, deduplicated by DOI and by version respectively.

    Each batch rewrites only the affected daily history partitions. Its articles are staged in ``api_live_pending``
    and merged into the live table when the run ends, or every ``fold_every`` batches in a long-running stream.

    Returns the main columns of each live row, with the history row count for its DOI.
    """
    store = Store(spark, source, target)

    def count_pending_batches() -> int:
        return (
            store.read(PENDING_ARTICLES, _PENDING_SCHEMA)
            .agg(F.max("step"))
            .collect()[0][0]
            or 0
        )

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        def deduplicate(keys: Sequence[str]) -> DataFrame:
            order_by = ["dump_time", "updated", "json_data"]
            return greatest_per_key(
                batch_df.filter(_HAS_KEY), keys, order_by
            ).selectExpr(*ARTICLE_COLUMNS)

        batch_number = F.lit(count_pending_batches() + 1)
        run_concurrently(
            spark,
            lambda: commit.append(
                PENDING_ARTICLES,
                deduplicate(ARTICLE_KEY).withColumn("step", batch_number),
            ),
            lambda: merge_history(store, commit, deduplicate(VERSION_KEY)),
            lambda: commit.append(
                QUARANTINE, build_quarantine_rows(batch_df, f"NOT ({_HAS_KEY})")
            ),
        )

    def handle_batch(batch_df: DataFrame, batch_name: str) -> None:
        _make_ordered_dump_handler(
            store, LIVE, write_batch, dumps_per_batch, accept_late
        )(batch_df, batch_name)
        if every and count_pending_batches() >= fold_every:
            compact_pending(store)

    for_each_batch(
        store,
        _read_dump_stream(store, dumps, ARTICLE_COLUMNS, list_cap),
        LIVE,
        handle_batch,
        every,
    )
    compact_pending(store)
    live_with_counts = lookup_join(
        store.read(LIVE), store.read(HISTORY).groupBy("doi").count(), ["doi"], "left"
    )
    return live_with_counts.selectExpr(
        "doi", "updated", "oa_status", "json_data", "coalesce(count, 0) AS history_rows"
    )


def stream_versions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    dumps: str,
    dumps_per_batch: int | None = None,
    accept_late: bool = False,
    every: str | None = None,
    look_back_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Emit each article version once, with the first dump that delivered it at most ``look_back_days`` late.

    The deduplication state keeps only versions that a later dump could still deliver within the lookback window.
    Eviction uses dump times rather than a watermark on ``updated``, which one future-dated document would advance
    past versions yet to arrive. As a result, an accepted late dump may re-emit versions that have been evicted.
    """
    store = Store(spark, source, target)
    expiry_sql = f"updated + INTERVAL {look_back_days} DAYS"

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        on_time_documents = batch_df.filter(f"{_HAS_KEY} AND dump_time <= {expiry_sql}")
        seen_versions = store.read(RECENT_VERSIONS, _VERSION_SCHEMA)
        versions = on_time_documents.groupBy(*VERSION_KEY).agg(
            F.expr("min(dump_time) AS first_dump")
        )
        commit.append(
            VERSIONS, versions.join(seen_versions, list(VERSION_KEY), "left_anti")
        )
        is_expired = (
            F.expr(expiry_sql) < on_time_documents.agg(F.max("dump_time")).scalar()
        )
        commit.replace(
            RECENT_VERSIONS,
            seen_versions.union(commit.read(VERSIONS)).filter(
                ~is_expired.eqNullSafe(True)
            ),
        )

    handler = _make_ordered_dump_handler(
        store, VERSIONS, write_batch, dumps_per_batch, accept_late
    )
    for_each_batch(
        store, _read_dump_stream(store, dumps, VERSION_KEY), VERSIONS, handler, every
    )
    return store.read(VERSIONS, _VERSION_SCHEMA)


def filter_newer_than_watermarks(
    documents: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Return each dump's latest document per DOI, if newer than the DOI's watermark and its earlier documents."""
    candidates = greatest_per_key(
        documents, ["doi", "dump_time"], ["updated", "json_data"]
    )
    preceding_window = "OVER (PARTITION BY doi ORDER BY dump_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        candidates.join(watermarks.withColumnRenamed("id", "doi"), "doi", "left")
        .withColumn(
            "mark",
            F.expr(f"greatest(last_exported_update, max(updated) {preceding_window})"),
        )
        .filter("mark IS NULL OR updated > mark")
        .selectExpr(*_CHANGE_SCHEMA.names)
    )


def stream_change_feed(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    dumps: str,
    dumps_per_batch: int | None = None,
    accept_late: bool = False,
    every: str | None = None,
    fold_every: int = COMPACTION_INTERVAL,
) -> DataFrame:
    """Emit an article whenever it is newer than its last exported version.

    The feed starts from the daily change file's watermarks and then maintains its own. Each batch appends the
    watermarks it advances, and the latest per article applies. Older ones are dropped every ``fold_every`` batches.
    """
    store = Store(spark, source, target)

    def get_latest_watermarks(watermarks: DataFrame) -> DataFrame:
        return watermarks.groupBy("id").agg(
            F.expr("max(last_exported_update) AS last_exported_update")
        )

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        documents = batch_df.filter(_HAS_KEY).drop("is_document")
        num_writes = store.count_writes(CHANGE_FEED_WATERMARKS)
        watermarks = store.read(
            CHANGE_FEED_WATERMARKS if num_writes else WATERMARK_TABLE,
            TABLE_SCHEMAS[WATERMARK_TABLE],
        )
        batch_watermarks = get_latest_watermarks(
            semi_join(watermarks, documents.selectExpr("doi AS id"), ["id"])
        )
        commit.append(
            CHANGE_FEED, filter_newer_than_watermarks(documents, batch_watermarks)
        )
        new_watermarks = commit.read(CHANGE_FEED).selectExpr(
            "doi AS id", "updated AS last_exported_update"
        )
        if num_writes % fold_every:
            commit.append(CHANGE_FEED_WATERMARKS, new_watermarks)
        else:
            commit.replace(
                CHANGE_FEED_WATERMARKS,
                get_latest_watermarks(watermarks.union(new_watermarks)),
            )

    handler = _make_ordered_dump_handler(
        store, CHANGE_FEED, write_batch, dumps_per_batch, accept_late
    )
    for_each_batch(
        store,
        _read_dump_stream(store, dumps, ("doi", "updated", "json_data")),
        CHANGE_FEED,
        handler,
        every,
    )
    return store.read(CHANGE_FEED, _CHANGE_SCHEMA)
