"""Helpers for parsing string columns and sanitizing text for line-delimited files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
CLOCK_PATTERN = r"\d\d:\d\d:\d\d"

# Accepted input formats for each type. Spark's built-in casts are more lenient, e.g. they accept '2020' as a date.
_CAST_PATTERNS = {
    "boolean": "(?i:true|false)",
    "bigint": r"[+-]?\d+",
    "date": DAY_PATTERN,
    "timestamp_ntz": rf"{DAY_PATTERN}T{CLOCK_PATTERN}(\.\d{{1,6}})?",
}


def cast_sql(expr: str, data_type: str, strict: bool = False) -> str:
    """Return SQL that casts ``expr`` to ``data_type``. Invalid values become null, or raise an error if ``strict``."""
    if data_type == "string":
        return expr
    cast_expr = rf"IF({expr} RLIKE r'\A{_CAST_PATTERNS[data_type]}\z', try_cast({expr} AS {data_type}), NULL)"
    if not strict:
        return cast_expr
    return f"IF({expr} IS NULL, NULL, coalesce({cast_expr}, raise_error('Bad cast to {data_type}: ' || {expr})))"


def parse_year(text_col: str) -> Column:
    """Parse a string column as an integer year. Values that are not one to four ASCII digits become null."""
    return F.expr(
        rf"IF({text_col} RLIKE r'\A\d{{1,4}}\z', try_cast({text_col} AS int), NULL)"
    )


def null_as_text(text_col: str) -> Column:
    """Replace nulls with the string ``'null'`` so that the column can be used in a key."""
    return F.expr(f"coalesce({text_col}, 'null')")


def is_not_blank(text_col: str) -> Column:
    """Check whether a string column contains anything other than ASCII whitespace."""
    return F.expr(rf"ltrim(' \t\n\r\013\014', {text_col}) != ''")


def replace_line_breaks(text_col: str) -> Column:
    """Replace raw line breaks with spaces. This does not change the meaning of a JSON document."""
    return F.expr(rf"replace(replace({text_col}, '\n', ' '), '\r', ' ')")


def unescape_backslashes(text_col: str) -> Column:
    """Unescape the doubled backslashes in a database text dump. Not idempotent: applying it twice corrupts JSON."""
    return F.replace(text_col, F.lit("\\\\"), F.lit("\\"))


def tidy_issn(issn: Column) -> Column:
    """Normalize an ISSN by trimming spaces and upper-casing its check character."""
    return F.upper(F.trim(issn))
