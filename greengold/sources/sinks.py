"""Write modes for job results: replace, sync, upsert and append. Each reads back and returns the stored rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from greengold.functions.times import timestamp_lit
from greengold.operators.merge import sync_by_key, upsert
from greengold.sources.store import Commit, Run, Store


class TooFewRowsError(RuntimeError):
    """Raised when a result has too few rows to safely overwrite a table."""


def guarded_replace(
    commit: Commit, table: str, df: DataFrame, min_rows: int = 0
) -> int:
    """Overwrite a table and return its row count. Raise if it is below ``min_rows``, which implies a broken source.

    Rows are counted during the write; raising aborts the entire commit.
    """
    observation = Observation()
    commit.replace(table, df.observe(observation, F.expr("count(*) AS size")))
    row_count = observation.get["size"]
    if row_count < min_rows:
        raise TooFewRowsError(
            f"{table} would hold {row_count} rows, but needs at least {min_rows}"
        )
    return row_count


def replace_table(
    store: Store, table: str, df: DataFrame, run_id: Run, min_rows: int = 0
) -> DataFrame:
    """Overwrite the table with ``df``."""
    with store.commit(run_id) as commit:
        guarded_replace(commit, table, df, min_rows)
    return commit.read(table)


def sync_table(
    store: Store,
    table: str,
    df: DataFrame,
    keys: Sequence[str],
    run_id: Run,
    min_rows: int = 0,
) -> DataFrame:
    """Upsert ``df`` and delete existing rows whose keys are not in it."""
    return replace_table(
        store,
        table,
        sync_by_key(read_or_empty(store, table, df), df, keys),
        run_id,
        min_rows,
    )


def upsert_table(
    store: Store, table: str, df: DataFrame, keys: Sequence[str], run_id: Run
) -> DataFrame:
    """Upsert ``df``, leaving rows with other keys unchanged."""
    return replace_table(
        store, table, upsert(read_or_empty(store, table, df), df, keys), run_id
    )


def append_once(store: Store, table: str, df: DataFrame, run_id: Run) -> DataFrame:
    """Append ``df`` idempotently, once per run. Returns only this run's rows."""
    if not store.has(table, run_id):
        with store.commit(run_id) as commit:
            commit.append(table, df)
    return store.read_run(table, run_id, df.schema)


def append_metrics(
    store: Store, table: str, metrics: DataFrame, as_of: datetime
) -> DataFrame:
    """Append ``metrics`` to a time series table via :func:`append_once`, with the run time as column ``time``."""
    return append_once(
        store, table, metrics.select(timestamp_lit(as_of).alias("time"), "*"), as_of
    )


def read_or_empty(store: Store, table: str, template: DataFrame) -> DataFrame:
    """Read a table with its own schema or, before its first write, return an empty copy of ``template``."""
    return store.read(table) if store.has(table) else template.limit(0)
