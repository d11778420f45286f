"""Write streams to the store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader

from greengold.schemas import TABLE_SCHEMAS
from greengold.sources.scratch import staged
from greengold.sources.store import Commit, Store

# By default Spark ignores a new file that is over a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def file_stream_reader(store: Store, files_per_batch: int | None) -> DataStreamReader:
    """Create a stream reader that picks up every file regardless of its age."""
    reader = store.spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    store: Store, table: str, landing_dir: str | None, files_per_batch: int | None
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` if given, or else from the source table."""
    # Using a glob lets the source table be either a single file or a directory.
    path = landing_dir or f"{store.source}/{{{table}}}.parquet"
    return (
        file_stream_reader(store, files_per_batch)
        .schema(TABLE_SCHEMAS[table])
        .parquet(str(path))
    )


def run_stream(
    store: Store,
    stream_df: DataFrame,
    table: str,
    write_batch: Callable[[DataFrame, Commit], None],
    trigger_interval: str | None,
    output_mode: str = "append",
) -> None:
    """Call ``write_batch`` to write each micro-batch to ``table``, and to any other tables, in a single commit.

    Spark replays the last micro-batch on restart. Each commit is named after its batch, so replaying an
    already committed batch is a no-op.
    """

    def commit_once(batch_df: DataFrame, batch_name: str) -> None:
        if not store.has(table, batch_name):
            with store.commit(batch_name) as commit:
                write_batch(batch_df, commit)

    for_each_batch(store, stream_df, table, commit_once, trigger_interval, output_mode)


def for_each_batch(
    store: Store,
    stream_df: DataFrame,
    table: str,
    handler: Callable[[DataFrame, str], None],
    trigger_interval: str | None,
    output_mode: str = "append",
) -> None:
    """Run the stream for ``table``, calling ``handler`` at least once with each micro-batch's rows and name.

    Each batch is staged first, so that it and its state are computed exactly once and ``handler`` runs as an
    ordinary batch job with adaptive query execution.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df, store.spark) as staged_df:
            handler(staged_df, f"batch-{batch_id}")

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=f"{store.target}/_streams/{table}")
    try:
        query.awaitTermination()
    finally:
        query.stop()
