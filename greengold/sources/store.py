"""Table storage for job inputs and outputs, with atomic commits.

Parquet cannot be updated in place, and overwriting a directory loses data if the job fails midway. Each write
therefore goes to a new directory, which becomes visible once its empty commit marker file exists::

    <target>/<table>/commit=<number>.<mode>.<run>.<token>/
    <target>/_commits/<token>

Directories that share a token become visible atomically. Nothing is renamed, so this also works on object stores.
A table supports concurrent readers, but only one writer at a time. Once a table has accumulated ``MAX_APPENDS``
appends, the next writer first compacts them into a single directory, which is read in their place.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import takewhile
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from greengold.functions.times import parse_file_timestamp, format_file_timestamp
from greengold.schemas import TABLE_SCHEMAS
from greengold.sources.files import Folder
from greengold.sources.scratch import scratch_path

CATALOG_PREFIX = "catalog:"
MAX_APPENDS = 100
# Most readers need only the latest few writes, and checking those markers individually is faster than listing all.
_MAX_MARKER_LOOKUPS = 4

# A run identifier, either a run time or a micro-batch name. Retries use it to detect what is already committed.
Run = datetime | str


def read_source(
    spark: SparkSession, source: str, table: str, schema: StructType | None = None
) -> DataFrame:
    """Read an input table from ``<source>/<table>.parquet``, or from a catalog for 'catalog:<namespace>'."""
    schema = schema or TABLE_SCHEMAS[table]
    if not source.startswith(CATALOG_PREFIX):
        return spark.read.schema(schema).parquet(f"{source}/{table}.parquet")
    return spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{table}").to(schema)


def _label(run: Run) -> str:
    return format_file_timestamp(run) if isinstance(run, datetime) else run


class _Write(NamedTuple):
    table: str
    number: str
    mode: str
    run: str
    token: str

    @property
    def folder(self) -> str:
        return f"{self.table}/commit={self.number}.{self.mode}.{self.run}.{self.token}"


def _list_writes(root: Folder, table: str, run: Run | None = None) -> list[_Write]:
    """List a table's committed and uncommitted writes, newest first."""
    names = root.names(table, f"commit=*.*.{'*' if run is None else _label(run)}.*")
    return [
        _Write(table, *name.removeprefix("commit=").split("."))
        for name in reversed(names)
    ]


def _committed_writes(
    root: Folder, table: str, run: Run | None = None
) -> Iterator[_Write]:
    writes = _list_writes(root, table, run)
    yield from (
        write
        for write in writes[:_MAX_MARKER_LOOKUPS]
        if root.holds(f"_commits/{write.token}")
    )
    if older_writes := writes[_MAX_MARKER_LOOKUPS:]:
        markers = set(root.names("_commits"))
        yield from (write for write in older_writes if write.token in markers)


def _active_writes(writes_newest_first: Iterator[_Write]) -> Iterator[_Write]:
    """Yield writes back to and including the latest full overwrite, skipping appends that have been compacted."""
    is_compacted = False
    for write in writes_newest_first:
        if write.mode != "append" or not is_compacted:
            yield write
        if write.mode == "replace":
            return
        is_compacted = (
            write.mode == "compacted" or is_compacted and write.mode == "append"
        )


class ConcurrentWriteError(RuntimeError):
    """Another run committed to a table while this one was writing it."""


class Commit:
    """A set of writes that are committed atomically. Writes may run concurrently, with one thread per table."""

    def __init__(self, spark: SparkSession, root: Folder, run: Run):
        self._spark = spark
        self._root = root
        self._run = _label(run)
        self._token = uuid4().hex
        self._folders: dict[str, str] = {}
        self._predecessors: dict[str, _Write | None] = {}
        self.schemas: dict[str, StructType] = {}

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(table, "replace", df)

    def replace_partitions(self, table: str, df: DataFrame, partition_by: str) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._write(table, "partitions", df, partition_by)

    def append(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Append ``df`` to the table."""
        self._compact_if_due(table, df.schema, partition_by)
        self._write(table, "append", df, partition_by)

    def read(self, table: str) -> DataFrame:
        """Read the rows written by this commit, to validate or reuse them before they become visible."""
        reader = self._spark.read.schema(self.schemas[table])
        return reader.parquet(f"{self._root.path}/{self._folders[table]}")

    def refuse_if_overtaken(self) -> None:
        """Raise on a write conflict, to avoid overwriting or duplicating data committed by a concurrent run."""
        for table, predecessor in self._predecessors.items():
            if next(_committed_writes(self._root, table), None) != predecessor:
                raise ConcurrentWriteError(
                    f"{table} changed while run {self._run} was writing it"
                )

    def finish(self) -> None:
        """Create the commit marker, making all writes visible."""
        self._root.touch(f"_commits/{self._token}")

    def abandon(self) -> None:
        """Roll back by deleting the directories written by this commit."""
        for folder in self._folders.values():
            self._root.discard(folder)

    def _compact_if_due(
        self, table: str, schema: StructType, partition_by: str | None
    ) -> None:
        """Compact the latest appends into one directory. No rows change, so this is committed separately."""
        appends = list(
            takewhile(
                lambda write: write.mode == "append",
                _committed_writes(self._root, table),
            )
        )
        if len(appends) >= MAX_APPENDS:
            reader = self._spark.read.schema(schema).option(
                "basePath", f"{self._root.path}/{table}"
            )
            df = reader.parquet(
                *(f"{self._root.path}/{write.folder}" for write in appends)
            ).drop("commit")
            with _commit_context(
                Commit(self._spark, self._root, "compaction")
            ) as compaction:
                compaction._write(
                    table,
                    "compacted",
                    df if partition_by else df.hint("rebalance"),
                    partition_by,
                )

    def _write(
        self, table: str, mode: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        if table in self._folders:
            raise ValueError(f"{table} is written twice in one commit")
        self._predecessors[table] = next(_committed_writes(self._root, table), None)
        existing_writes = _list_writes(self._root, table)
        sequence_number = int(existing_writes[0].number) + 1 if existing_writes else 1
        folder = _Write(
            table, f"{sequence_number:09d}", mode, self._run, self._token
        ).folder
        path = self._root.draft(folder)
        self._folders[table], self.schemas[table] = folder, df.schema
        if partition_by:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            df = df.hint("rebalance", partition_by)
        df.write.parquet(path, partitionBy=partition_by)


@contextmanager
def _commit_context(commit: Commit) -> Iterator[Commit]:
    try:
        yield commit
        commit.refuse_if_overtaken()
    except BaseException:
        commit.abandon()
        raise
    commit.finish()


class Store:
    """Read and write access to a job's tables.

    A table is read from ``target`` once a job has written it there, and from ``source`` until then. The
    source is read-only. Without a target the job is a dry run, whose output lasts only until the application exits.
    """

    def __init__(self, spark: SparkSession, source: str, target: str | None = None):
        self.spark, self.source = spark, str(source)
        self._root = Folder(spark, target or scratch_path(spark, "trial"))
        self.target = self._root.path
        self._schemas: dict[str, StructType] = {}

    def has(self, table: str, run: Run | None = None) -> bool:
        """Return whether ``table`` has a committed write in the target, optionally by ``run`` (a name or glob)."""
        return any(_committed_writes(self._root, table, run))

    def count_writes(self, table: str) -> int:
        """Count the commits to ``table``, excluding compactions."""
        return sum(
            write.mode != "compacted" for write in _committed_writes(self._root, table)
        )

    def last_run_time(
        self, table: str, *, before: Run | None = None
    ) -> datetime | None:
        """Return the run time, if any, of the latest write to ``table``, optionally ``before`` a given run."""
        latest = next(
            (
                write
                for write in self._committed_before(table, before)
                if write.mode != "compacted"
            ),
            None,
        )
        return parse_file_timestamp(latest.run) if latest else None

    def read(
        self, table: str, schema: StructType | None = None, *, before: Run | None = None
    ) -> DataFrame:
        """Read a table's current snapshot, or its snapshot from ``before`` a given run wrote to it.

        If the table is neither stored nor an input table, return an empty DataFrame, provided ``schema`` is given.
        """
        folders = self._current_folders(self._committed_before(table, before))
        if not folders and table in TABLE_SCHEMAS:
            return read_source(self.spark, self.source, table, schema)
        return self._load(table, folders, schema)

    def read_run(
        self, table: str, run: Run, schema: StructType | None = None
    ) -> DataFrame:
        """Read the rows that ``run`` wrote to a table."""
        return self._load(
            table,
            self._current_folders(_committed_writes(self._root, table, run)),
            schema,
        )

    def partitions(self, table: str) -> set[str]:
        """Return a table's partition values from its directory names, without opening any files."""
        return {
            name.partition("=")[2]
            for write in _active_writes(_committed_writes(self._root, table))
            for name in self._root.names(write.folder, "*=*")
        }

    def superseded(self, table: str) -> list[str]:
        """List the directories used only by earlier snapshots of ``table``, for a retention policy to delete."""
        active_folders = self._current_folders(_committed_writes(self._root, table))
        stale_folders = []
        for write in _committed_writes(self._root, table):
            if write.folder not in active_folders:
                partitions = [
                    f"{write.folder}/{name}"
                    for name in self._root.names(write.folder, "*=*")
                ]
                stale_partitions = [
                    partition
                    for partition in partitions
                    if partition not in active_folders
                ]
                stale_folders += (
                    [write.folder]
                    if stale_partitions == partitions
                    else stale_partitions
                )
        return [f"{self.target}/{folder}" for folder in stale_folders]

    @contextmanager
    def commit(self, run: Run) -> Iterator[Commit]:
        """Open a transaction that commits atomically when the block exits, or rolls back if it raises."""
        with _commit_context(Commit(self.spark, self._root, run)) as commit:
            yield commit
        self._schemas |= commit.schemas

    def _committed_before(self, table: str, run: Run | None) -> Iterator[_Write]:
        numbers = (
            []
            if run is None
            else [write.number for write in _committed_writes(self._root, table, run)]
        )
        return (
            write
            for write in _committed_writes(self._root, table)
            if not numbers or write.number < min(numbers)
        )

    def _current_folders(self, writes_newest_first: Iterator[_Write]) -> list[str]:
        folders, overwritten = [], set()
        for write in _active_writes(writes_newest_first):
            partitions = (
                set(self._root.names(write.folder, "*=*"))
                if write.mode == "partitions"
                else set()
            )
            if partitions & overwritten:
                folders += [
                    f"{write.folder}/{name}"
                    for name in sorted(partitions - overwritten)
                ]
            else:
                folders.append(write.folder)
            overwritten |= partitions
        return folders

    def _load(
        self, table: str, folders: list[str], schema: StructType | None
    ) -> DataFrame:
        schema = schema or TABLE_SCHEMAS.get(table) or self._schemas.get(table)
        if not folders and not schema:
            raise LookupError(f"{self.target} holds no table called {table}")
        if not folders:
            return self.spark.read.schema(schema).parquet().limit(0)
        reader = self.spark.read.option("basePath", f"{self.target}/{table}")
        paths = [f"{self.target}/{folder}" for folder in folders]
        if not schema:
            return reader.parquet(*paths).drop("commit")
        return (
            reader.schema(schema)
            .parquet(*paths)
            .selectExpr(*(f"`{name}`" for name in schema.names))
        )
