"""Merge logic for applying a batch of articles to the live and history tables."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greengold.functions.times import timestamp_lit, to_naive_utc
from greengold.operators.articles import to_history_records
from greengold.operators.joins import size_aware_lookup_join, anti_join
from greengold.operators.merge import upsert_by_key
from greengold.schemas import INT, TABLE_SCHEMAS, struct_of
from greengold.session import run_concurrently
from greengold.sources.scratch import stage
from greengold.sources.store import Commit, Store

LIVE = "api_live"
HISTORY = "api_history"
QUARANTINE = "quarantined_responses"

ARTICLE_KEY = ("doi",)
VERSION_KEY = ("doi", "updated")

# The stored history has a precomputed ``tie_rank`` and is partitioned by ``period``, the version's date as yyyyMMdd.
_STORED_HISTORY_SCHEMA = struct_of(*TABLE_SCHEMAS[HISTORY], tie_rank=INT, period=INT)
# To avoid small files, a past month with fewer versions than this is stored as a single partition, yyyyMM00.
SMALL_MONTH_ROWS = 10_000
_MONTH_PERIOD = "year(updated) * 10000 + month(updated) * 100"


def merge_live(store: Store, commit: Commit, batch: DataFrame) -> None:
    """Upsert ``batch`` into the live table by DOI, overwriting existing rows even if they are newer."""
    commit.replace(LIVE, upsert_by_key(store.read(LIVE), batch, ARTICLE_KEY))


def merge_history(store: Store, commit: Commit, batch: DataFrame) -> None:
    """Upsert ``batch`` into the history table as versions, keyed by DOI and update time.

    Only the partitions affected by the batch are read and rewritten. The first merge imports the full history
    from the source.
    """
    versions = to_history_records(batch)
    if store.has(HISTORY):
        period = _period(
            int(name) for name in store.partitions(HISTORY) if name.endswith("00")
        )
        affected_periods = versions.agg(F.collect_set(period)).collect()[0][0]
        existing = (
            store.read(HISTORY, _STORED_HISTORY_SCHEMA)
            .filter(F.col("period").isin(affected_periods))
            .select(*versions.columns)
        )
        merged = _upsert_versions(existing, versions)
    else:
        existing = store.read(HISTORY)
        small_months, merged = run_concurrently(
            store.spark,
            lambda: _small_past_months(existing, versions),
            lambda: _upsert_versions(existing, versions),
        )
        period = _period(small_months)
    commit.replace_partitions(HISTORY, merged.withColumn("period", period), "period")


def _upsert_versions(existing: DataFrame, versions: DataFrame) -> DataFrame:
    return with_tie_rank(upsert_by_key(existing, versions, VERSION_KEY))


def _period(monthly_periods: Iterable[int] = ()) -> Column:
    """Return the partition key: yyyyMM00 for ``monthly_periods``, otherwise yyyyMMdd, or 0 if ``updated`` is null."""
    month = F.expr(_MONTH_PERIOD)
    return F.coalesce(
        F.when(month.isin(*monthly_periods), month), month + F.day("updated"), F.lit(0)
    )


def _small_past_months(existing: DataFrame, versions: DataFrame) -> list[int]:
    """Return the months in ``existing`` below ``SMALL_MONTH_ROWS`` that precede the modal month of ``versions``."""
    batch_month = versions.selectExpr(f"mode({_MONTH_PERIOD}, true)").scalar()
    counts = (
        existing.groupBy(F.expr(f"{_MONTH_PERIOD} AS month"))
        .count()
        .filter(F.col("count") < SMALL_MONTH_ROWS)
    )
    return [
        row.month
        for row in counts.filter(~(F.col("month") >= batch_month).eqNullSafe(True))
        .dropna()
        .collect()
    ]


def read_history(store: Store) -> DataFrame:
    """Read the history with ``period`` and ``tie_rank``, computing both on the fly before the first load."""
    if store.has(HISTORY):
        return store.read(HISTORY, _STORED_HISTORY_SCHEMA)
    return with_tie_rank(store.read(HISTORY)).withColumn("period", _period())


def is_at_or_before(cutoff: datetime) -> Column:
    """Return a partition-pruning predicate for :func:`read_history` rows updated at or before ``cutoff``."""
    return (F.col("period") <= _to_date_key(cutoff)) & (
        F.col("updated") <= timestamp_lit(cutoff)
    )


def is_after(cutoff: datetime) -> Column:
    """Return a partition-pruning predicate for :func:`read_history` rows updated after ``cutoff``."""
    day = _to_date_key(cutoff)
    return ((F.col("period") >= day) | (F.col("period") == day // 100 * 100)) & (
        F.col("updated") > timestamp_lit(cutoff)
    )


def _to_date_key(timestamp: datetime) -> int:
    return int(to_naive_utc(timestamp).strftime("%Y%m%d"))


def with_tie_rank(history: DataFrame) -> DataFrame:
    """Add ``tie_rank``, which breaks ties on DOI and update time in favor of the source document that sorts last.

    The rank is 2 if the document wins across all case variants of the DOI, 1 if only for its exact case, and 0
    otherwise. Documents dominate the table's size and ties are rare, so only those of tied rows are shuffled.
    """
    keys = ["folded", "updated"]
    normalized = history.dropna(subset=VERSION_KEY).withColumn("folded", F.lower("doi"))
    tied = size_aware_lookup_join(
        normalized,
        normalized.groupBy(*keys).count().filter("count > 1"),
        keys,
        "left_semi",
    )
    max_documents = tied.groupBy("doi", *keys).agg(
        F.expr("max(record.json_data) AS document")
    )
    rank_expr = "IF(document <=> max(document) OVER (PARTITION BY folded, updated), 2, 1) AS tie_rank"
    ranked = size_aware_lookup_join(
        history,
        max_documents.selectExpr(
            *VERSION_KEY, "sha2(document, 256) AS digest", rank_expr
        ),
        VERSION_KEY,
        "left",
    )
    row_rank_expr = "CASE WHEN tie_rank IS NULL THEN 2 WHEN sha2(record.json_data, 256) <=> digest THEN tie_rank ELSE 0 END"
    return ranked.selectExpr(*history.columns, f"{row_rank_expr} AS tie_rank")


def keep_latest_dump_per_key(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop documents superseded by a later dump that contains the same key."""
    key_dumps = documents.select(*keys, "dump_time").dropna().distinct()
    last_dump = F.max("dump_time").over(Window.partitionBy(*keys))
    superseded = key_dumps.withColumn("last_dump", last_dump).filter(
        "dump_time < last_dump"
    )
    return anti_join(documents, stage(superseded), [*keys, "dump_time"])
