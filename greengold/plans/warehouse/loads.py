"""Daily incremental warehouse load and catch-up after an outage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greengold.functions.times import (
    DEFAULT_AS_OF,
    timestamp_lit,
    lookback_start,
    needs_run_time,
    format_file_timestamp,
    timestamp_sql,
)
from greengold.operators.articles import (
    MAX_LIST_LENGTH,
    filter_valid_documents,
    parse_responses,
    has_valid_update_time,
)
from greengold.operators.balance import ensure_parallelism
from greengold.operators.merge import upsert_by_key
from greengold.plans.warehouse.dumps import build_quarantine_rows, parse_dump_lines
from greengold.plans.warehouse.history import weekly_change_stats
from greengold.plans.warehouse.tables import (
    ARTICLE_KEY,
    HISTORY,
    LIVE,
    QUARANTINE,
    VERSION_KEY,
    keep_latest_dump_per_key,
    merge_history,
    merge_live,
)
from greengold.schemas import ARTICLE_SCHEMA, FLAG, TIME, struct_of
from greengold.session import run_concurrently
from greengold.sources.dumps import load_dump_lines, validate_dump_order
from greengold.sources.scratch import stage_with_metric
from greengold.sources.store import Commit, Run, Store

STAGING = "api_staging"
APPLIED_DUMPS = "applied_dumps"

LOOKBACK_DAYS = 2

_STAGING_SCHEMA = struct_of(*ARTICLE_SCHEMA, is_document=FLAG)
_ARTICLE_WITH_DUMP_SCHEMA = struct_of(*ARTICLE_SCHEMA, dump_time=TIME)


def parse_recent_updates(
    pub: DataFrame,
    as_of: datetime,
    strict: bool = False,
    days: int = LOOKBACK_DAYS,
    list_cap: int = MAX_LIST_LENGTH,
) -> DataFrame:
    """Parse the responses updated in the ``days`` up to ``as_of``; see :func:`parse_responses`."""
    is_recent = F.col("updated").between(
        lookback_start(as_of, days=days), timestamp_lit(as_of)
    )
    responses = (
        pub.filter(is_recent & has_valid_update_time())
        .select("response_jsonb")
        .dropna()
    )
    return parse_responses(
        ensure_parallelism(responses),
        "response_jsonb",
        strict=strict,
        list_cap=list_cap,
    )


def get_or_stage_daily_batch(
    store: Store,
    as_of: datetime,
    strict: bool = False,
    days: int = LOOKBACK_DAYS,
    list_cap: int = MAX_LIST_LENGTH,
) -> DataFrame:
    """Return the article batch for ``as_of``, staging it first if needed.

    Staging gives every table the same batch, even if the source changes before a restart. Later jobs must use
    the same ``days`` and ``list_cap``; in ``strict`` mode they revalidate the staged batch.
    """
    batch_id = f"{format_file_timestamp(as_of)}-{days}-{list_cap}"
    if not store.has(STAGING, batch_id):
        if store.has(STAGING, f"{format_file_timestamp(as_of)}-*"):
            raise ValueError(
                f"The load of {as_of} was staged with another look-back or list limit; use a new as_of"
            )
        with store.commit(batch_id) as commit:
            commit.replace(
                STAGING,
                parse_recent_updates(store.read("pub"), as_of, strict, days, list_cap),
            )
            commit.append(
                QUARANTINE,
                build_quarantine_rows(
                    commit.read(STAGING).withColumn("dump_time", timestamp_lit(as_of))
                ),
            )
    elif strict:
        raw_json = store.read_run(STAGING, batch_id, _STAGING_SCHEMA).selectExpr(
            "json_data AS text"
        )
        parse_responses(raw_json, "text", strict=True, list_cap=list_cap).write.format(
            "noop"
        ).mode("append").save()
    return filter_valid_documents(store.read_run(STAGING, batch_id, _STAGING_SCHEMA))


@needs_run_time
def warehouse_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    strict: bool = False,
    look_back_days: int = LOOKBACK_DAYS,
    list_cap: int = MAX_LIST_LENGTH,
) -> DataFrame:
    """Merge responses from the lookback window into the live and history tables, and record weekly change stats.

    Each step commits independently, and a restart skips completed steps. In ``strict`` mode, a cast error or
    malformed response fails the run during staging. Returns a summary of each live row.
    """
    store = Store(spark, source, target)
    batch = get_or_stage_daily_batch(store, as_of, strict, look_back_days, list_cap)

    def load_history() -> None:
        merge_once(store, HISTORY, batch, as_of)
        weekly_change_stats(spark, source, store.target, as_of=as_of)

    run_concurrently(spark, lambda: merge_once(store, LIVE, batch, as_of), load_history)
    return store.read(LIVE).selectExpr(
        "doi",
        "doi_url",
        "updated",
        "is_oa",
        "oa_status",
        "title",
        "year",
        "journal_issn_l",
        "published_date",
        "best_oa_location.url AS best_url",
        "coalesce(array_size(oa_locations), 0) AS num_locations",
        "coalesce(array_size(z_authors), 0) AS num_authors",
        "json_data",
    )


@needs_run_time
def warehouse_history_merge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    strict: bool = False,
    look_back_days: int = LOOKBACK_DAYS,
    list_cap: int = MAX_LIST_LENGTH,
) -> DataFrame:
    """Merge responses from the lookback window into the history table only. Returns a summary of each version."""
    store = Store(spark, source, target)
    merge_once(
        store,
        HISTORY,
        get_or_stage_daily_batch(store, as_of, strict, look_back_days, list_cap),
        as_of,
    )
    return store.read(HISTORY).selectExpr(
        "doi",
        "updated",
        "record.doi_url",
        "record.oa_status",
        "record.first_oa_location.url AS first_url",
        "record.json_data",
    )


def merge_once(store: Store, table: str, batch: DataFrame, run: Run) -> None:
    """Merge ``batch`` into the live or history table, unless ``run`` has already committed to it."""
    if not store.has(table, run):
        with store.commit(run) as commit:
            {LIVE: merge_live, HISTORY: merge_history}[table](store, commit, batch)


def warehouse_catch_up(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    dumps: str | None = None,
    until: datetime | None = None,
    strict: bool = False,
    list_cap: int = MAX_LIST_LENGTH,
    accept_late: bool = False,
) -> DataFrame:
    """Apply all pending dumps up to ``until``.

    Equivalent to applying the dumps in chronological order, but rewrites each table only once for the whole
    backlog. Live rows get an extra ``dump_time`` column identifying their source dump.

    A dump older than one already applied fails the run with an error naming the dump. With ``accept_late`` it
    is applied anyway and overwrites the matching documents from newer dumps.
    """
    store = Store(spark, source, target)
    lines = load_dump_lines(store, dumps)
    applied_dumps = store.read(APPLIED_DUMPS, struct_of(dump_time=TIME))
    # Timestamp literals let Spark prune the files of applied dumps without opening them.
    if applied_times := [
        timestamp_sql(row.dump_time) for row in applied_dumps.collect()
    ]:
        lines = lines.filter(f"dump_time NOT IN ({', '.join(applied_times)})")
    if until:
        lines = lines.filter(F.col("dump_time") <= timestamp_lit(until))
    backlog, row_count = stage_with_metric(
        parse_dump_lines(lines, strict=strict, list_cap=list_cap), F.count("*")
    )
    if row_count:
        if not accept_late:
            validate_dump_order(
                (row[0] for row in backlog.select("dump_time").distinct().collect()),
                applied_dumps,
            )
        with store.commit("catch-up") as commit:
            _apply_backlog(store, commit, backlog)
    return store.read(LIVE, _ARTICLE_WITH_DUMP_SCHEMA).select(
        "doi", "updated", "oa_status", "json_data", "dump_time"
    )


def _apply_backlog(store: Store, commit: Commit, backlog: DataFrame) -> None:
    documents = filter_valid_documents(backlog)

    def upsert_live() -> None:
        latest_articles = keep_latest_dump_per_key(documents, ARTICLE_KEY)
        commit.replace(
            LIVE,
            upsert_by_key(
                store.read(LIVE, _ARTICLE_WITH_DUMP_SCHEMA),
                latest_articles,
                ARTICLE_KEY,
            ),
        )

    run_concurrently(
        store.spark,
        upsert_live,
        lambda: merge_history(
            store, commit, keep_latest_dump_per_key(documents, VERSION_KEY)
        ),
        lambda: commit.append(QUARANTINE, build_quarantine_rows(backlog)),
        lambda: commit.append(
            APPLIED_DUMPS, backlog.groupBy("dump_time").agg(F.expr("count(*) AS lines"))
        ),
    )
