"""Extract the browser extension's DOI requests from web logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greengold.functions.text import CLOCK_PATTERN, DAY_PATTERN
from greengold.operators.balance import with_column_evaluated_once
from greengold.operators.joins import lookup_join

# The extension identifies each request with this email address, and the web application logs it after this tag.
CLIENT_EMAIL = "extension@client.example"
_LOG_TAG = "logthis:"

_TIMESTAMP_PATTERN = rf"\A\d++[ \t]++({DAY_PATTERN} {CLOCK_PATTERN})"
_DOI_KEY = '"doi": "'

# Extract the last DOI in a line. String functions are several times faster than the regex, which is only
# needed to fall back to an earlier DOI when the last one is truncated.
_AFTER_LAST_KEY_SQL = f"substring_index(line, '{_DOI_KEY}', -1)"
_LAST_DOI_SQL = rf"""CASE
    WHEN contains(line, '{_DOI_KEY}') AND contains({_AFTER_LAST_KEY_SQL}, '"')
        THEN substring_index({_AFTER_LAST_KEY_SQL}, '"', 1)
    WHEN line RLIKE '{_DOI_KEY}[^"]*+"' THEN regexp_extract(line, r'(?s)\A.*{_DOI_KEY}([^"]*+)"')
END"""


def parse_client_lines(
    lines: DataFrame, client_email: str = CLIENT_EMAIL, keep: Sequence[str] = ("day",)
) -> DataFrame:
    """Parse ``time`` and ``doi`` from one client's log lines, passing through the columns in ``keep``.

    Lines that are not valid requests retain their file path and raw text in the ``rejected`` struct.
    """
    line = F.col("line")
    return _parse_log_lines(
        lines.filter(
            line.contains(_LOG_TAG) & line.contains(f'"email": "{client_email}"')
        ),
        keep,
    )


def parse_lines_with_clients(
    lines: DataFrame, client_email: str | None = None
) -> DataFrame:
    """Like :func:`parse_client_lines`, but default to all clients and add each line's distinct emails as ``clients``."""
    clients = F.array_distinct(
        F.regexp_extract_all("line", F.lit('"email": (?="([^"]*+)")'))
    )
    if client_email is not None:
        clients = F.array_intersect(clients, F.array(F.lit(client_email)))
    tagged_lines = with_column_evaluated_once(
        lines.filter(F.col("line").contains(_LOG_TAG)), "clients", clients
    )
    return _parse_log_lines(
        tagged_lines.filter("size(clients) > 0"), ("day", "clients")
    )


def _parse_log_lines(lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    time_sql = (
        f"try_cast(regexp_extract(line, r'{_TIMESTAMP_PATTERN}') AS timestamp_ntz)"
    )
    parsed_fields = F.expr(f"struct({time_sql} AS time, {_LAST_DOI_SQL} AS doi)")
    return with_column_evaluated_once(lines, "found", parsed_fields).selectExpr(
        *keep,
        "found.time",
        "found.doi",
        "IF(found.time IS NULL OR found.doi IS NULL, struct(file_path, line), NULL) AS rejected",
    )


def select_valid_requests(parsed: DataFrame) -> DataFrame:
    """Return valid requests from :func:`parse_client_lines`. ``day`` comes from the file and ``time`` from the line."""
    return parsed.filter("rejected IS NULL").selectExpr("day", "time", "doi")


def select_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines rejected by :func:`parse_client_lines`, with the rejection reason."""
    reason = "IF(time IS NULL, 'no id or time', 'no DOI') AS reason"
    return parsed.filter("rejected IS NOT NULL").selectExpr("day", "rejected.*", reason)


def journals_by_doi(articles: DataFrame) -> DataFrame:
    """Return one ``doi, issn_l, is_oa`` row for each lowercased DOI that has a journal."""
    by_doi = articles.groupBy(F.expr("lower(doi) AS doi"))
    journals = by_doi.agg(
        F.expr("min(journal_issn_l) AS issn_l"), F.expr("bool_or(is_oa) AS is_oa")
    )
    return journals.filter("issn_l IS NOT NULL")


def count_requests_per_journal(
    requests: DataFrame, journals: DataFrame, period_col: str
) -> DataFrame:
    """Count ``requests`` and ``open_requests`` by ``period_col`` and journal, using :func:`journals_by_doi` output.

    DOIs are matched case-insensitively. Both sides are aggregated by DOI before the join, so popular
    articles do not cause skew and duplicate articles do not inflate the counts.
    """
    request_counts = requests.groupBy(period_col, F.expr("lower(doi) AS doi")).count()
    return (
        lookup_join(request_counts, journals, ["doi"])
        .groupBy(period_col, "issn_l")
        .agg(
            F.expr("sum(count) AS requests"),
            F.expr("sum(IF(is_oa, count, 0)) AS open_requests"),
        )
    )
