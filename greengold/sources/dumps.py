"""Text dumps of article responses.

A dump is a plain or gzip file, or a directory of such files, with a timestamp in its name, e.g.
``changes_2024-01-31T000000.jsonl.gz``. It is moved into the dump directory only once complete.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from greengold.operators.balance import ensure_parallelism
from greengold.sources.store import Store
from greengold.sources.text_files import read_lines

_TIMESTAMPED_PATH_PATTERN = r"\A.*(\d{4}-\d\d-\d\dT\d\d)(\d\d)(\d\d(?:\.\d{1,6}(?=/|\.[a-z]))?)[^/]*(?:/[^/]+)?\z"
_DUMP_TIME = f"""coalesce(
    try_cast(regexp_replace(_metadata.file_path, r'{_TIMESTAMPED_PATH_PATTERN}', '$1:$2:$3') AS timestamp_ntz),
    raise_error('No dump time in the name of ' || _metadata.file_path)
)"""


class LateDumpError(RuntimeError):
    """Raised when a dump arrives after a newer one was applied, since applying it would restore stale documents."""


def validate_dump_order(pending_times: Iterable[datetime], applied: DataFrame) -> None:
    """Raise :class:`LateDumpError` listing any pending dumps that are not newer than all ``applied`` dumps."""
    latest_applied = applied.agg(F.max("dump_time")).collect()[0][0]
    if late_times := [
        str(time)
        for time in sorted(pending_times)
        if latest_applied and time <= latest_applied
    ]:
        raise LateDumpError(
            f"Dumps of {', '.join(late_times)} came after that of {latest_applied}; accept_late applies them regardless"
        )


def read_dumps(reader: DataFrameReader | DataStreamReader, dump_dir: str) -> DataFrame:
    """Read the lines of all dumps in ``dump_dir`` as ``dump_time, data``, using a batch or streaming reader."""
    return read_lines(
        reader, dump_dir, F.expr(f"{_DUMP_TIME} AS dump_time"), F.expr("value AS data")
    )


def load_dump_lines(store: Store, dump_dir: str | None) -> DataFrame:
    """Load dump lines from ``dump_dir`` if given, otherwise from the ``api_changes`` table."""
    return (
        read_dumps(store.spark.read, dump_dir)
        if dump_dir
        else ensure_parallelism(store.read("api_changes"))
    )


def write_dumps(
    lines: DataFrame, column: str, dump_dir: str, compression: str = "gzip"
) -> None:
    """Write ``column`` as one dump per ``dump_time``, in the layout expected by :func:`read_dumps`."""
    dump_lines = lines.selectExpr(
        "translate(CAST(dump_time AS string), ' :', 'T') AS dump", column
    )
    dump_lines.write.partitionBy("dump").text(dump_dir, compression=compression)
