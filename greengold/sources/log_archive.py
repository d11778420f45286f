"""Readers for the archive of hourly web logs."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from greengold.functions.text import DAY_PATTERN
from greengold.functions.times import timestamp_lit, to_utc_ntz
from greengold.sources.store import Store
from greengold.sources.text_files import read_lines

# File paths are logs/<day>-<hour>.tsv.gz before this date, and logs/dt=<day>/<day>-<hour>.tsv.gz from it onward.
DAY_FOLDERS_SINCE = date(2019, 8, 17)

_BELONGS_IN_DAY_FOLDER = f"(day >= DATE '{DAY_FOLDERS_SINCE}')"
_HOURLY_FILE_PATTERN = (
    rf"\Alogs/(?:dt=({DAY_PATTERN})/\1|{DAY_PATTERN})-(?:[01]\d|2[0-3])\.tsv\.gz\z"
)


def read_log_archive(
    reader: DataFrameReader | DataStreamReader, archive: str
) -> DataFrame:
    """Read the log lines under ``<archive>/logs`` as ``file_path, delivered_at, line``.

    ``archive`` may be a glob matching one archive per web server. File lookup is recursive because partition
    discovery silently skips the unpartitioned files once any ``dt=`` directory exists.
    """
    return read_lines(
        reader.option("pathGlobFilter", "*.tsv.gz"),
        f"{archive}/logs",
        F.expr(
            "'logs/' || substring_index(_metadata.file_path, '/logs/', -1) AS file_path"
        ),
        to_utc_ntz("_metadata.file_modification_time").alias("delivered_at"),
        F.expr("value AS line"),
    )


def with_day_and_hour(df: DataFrame) -> DataFrame:
    """Add ``day`` and ``hour`` parsed from ``file_path``, dropping rows whose path does not match the layout."""
    in_day_folder = "startswith(file_path, 'logs/dt=')"
    day = F.expr(f"try_cast(substr(file_path, IF({in_day_folder}, 9, 6), 10) AS date)")
    matched = df.filter(F.col("file_path").rlike(_HOURLY_FILE_PATTERN))
    parsed = matched.withColumns(
        {"day": day, "hour": F.expr("try_cast(substr(file_path, -9, 2) AS int)")}
    )
    return parsed.filter(f"{in_day_folder} = {_BELONGS_IN_DAY_FOLDER}")


def hourly_file_path() -> Column:
    """Build the expected log file path from the ``day`` and ``hour`` columns."""
    partition_dir = f"IF({_BELONGS_IN_DAY_FOLDER}, 'dt=' || string(day) || '/', '')"
    return F.expr(
        f"format_string('logs/%s%s-%02d.tsv.gz', {partition_dir}, string(day), hour)"
    )


def load_log_lines(
    store: Store, archive: str | None = None, delivered_by: datetime | None = None
) -> DataFrame:
    """Load log lines with their day and hour from ``archive`` if given, otherwise from the ``request_logs`` table.

    ``delivered_by`` limits the table to rows delivered at or before that time. It is ignored for archives,
    because copying an archive resets its file modification times.
    """
    if archive:
        return with_day_and_hour(read_log_archive(store.spark.read, archive))
    lines = store.read("request_logs")
    if delivered_by:
        lines = lines.filter(F.col("delivered_at") <= timestamp_lit(delivered_by))
    return with_day_and_hour(lines)
