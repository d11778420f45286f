"""Run times and calendars. Nothing here depends on the session's time zone."""

from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime, timedelta
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Jobs never read the clock, so that a retry repeats its run exactly. This is the run time of a trial that
# names none; the command line passes the current time.
DEFAULT_AS_OF = datetime(2024, 1, 31)

_FILE_TIMESTAMP_FORMAT = "%Y-%m-%dT%H%M%S"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def needs_run_time(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Have ``job`` refuse a target without ``as_of``. Every such run would be taken for a retry of the first."""

    @wraps(job)
    def checked(
        spark: SparkSession, source: str, target: str | None = None, **options
    ) -> DataFrame:
        if target is not None and "as_of" not in options:
            raise TypeError(
                f"{job.__name__} needs as_of, the time of this run, when it is given a target"
            )
        return job(spark, source, target, **options)

    return checked


def to_naive_utc(moment: datetime) -> datetime:
    """``moment`` as UTC without a zone. A time that has no zone is taken to be UTC already."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def timestamp_sql(moment: datetime) -> str:
    """SQL for a ``timestamp_ntz`` literal, which Parquet scans can use as a pushed-down bound."""
    return f"TIMESTAMP_NTZ '{to_naive_utc(moment).isoformat(' ')}'"


def timestamp_lit(moment: datetime) -> Column:
    """:func:`time_sql` as a column."""
    return F.expr(timestamp_sql(moment))


def lookback_start(moment: datetime, **span: float) -> Column:
    """The start of a look-back, as in ``before(as_of, hours=8)``."""
    return timestamp_lit(moment - timedelta(**span))


def date_lit(day: date) -> Column:
    """A date literal."""
    return F.expr(f"DATE '{day.isoformat()}'")


def is_in_dates(day: str, days: Iterable[date]) -> Column:
    """Whether column ``day`` is among ``days``, of which there may be thousands or none."""
    listed = ", ".join(f"DATE '{each.isoformat()}'" for each in sorted(days))
    return F.expr(f"{day} IN ({listed})" if listed else "false")


def date_partition_filter(rows: DataFrame, day: str) -> Column:
    """Whether column ``day`` has a value, or a null, that it has in ``rows``. Literals let a scan skip partitions."""
    days = {row[0] for row in rows.select(day).distinct().collect()}
    return is_in_dates(day, days - {None}) | F.col(day).isNull() & F.lit(None in days)


def format_file_timestamp(moment: datetime) -> str:
    """A time as it appears in the names of files and folders."""
    return to_naive_utc(moment).strftime(_FILE_TIMESTAMP_FORMAT)


def parse_file_timestamp(text: str) -> datetime | None:
    """The inverse of :func:`stamp`, or none for any other text."""
    try:
        return datetime.strptime(text, _FILE_TIMESTAMP_FORMAT)
    except ValueError:
        return None


def date_sequence(first: date, last: date) -> Column:
    """The array of all days from ``first`` through ``last``; empty if ``last`` is the earlier one."""
    return (
        F.sequence(date_lit(first), date_lit(last))
        if first <= last
        else F.expr("CAST(array() AS array<date>)")
    )


def ceil_to_day(time: str) -> Column:
    """The day of the first midnight at or after column ``time``."""
    return F.expr(f"date({time} - INTERVAL 1 MICROSECOND) + 1")


def ceil_to_second(time: str) -> Column:
    """The first whole second at or after column ``time``."""
    return F.expr(f"{time} + pmod(-extract(SECOND FROM {time}), 1) * INTERVAL 1 SECOND")


def time_bucket(time: str, length: timedelta) -> Column:
    """The number of the slice of time that column ``time`` falls into. Later times never get lower ones."""
    return F.expr(
        f"CAST({time} - {_EPOCH} AS bigint) DIV {int(length.total_seconds())}"
    )


def to_utc_ntz(instant: str) -> Column:
    """The zoned timestamp in column ``instant`` as UTC without a zone."""
    return F.expr(f"{_EPOCH} + unix_micros({instant}) * INTERVAL 1 MICROSECOND")
