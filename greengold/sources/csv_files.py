"""CSV readers and writers for registry downloads and downstream systems.

Quoted fields may contain commas, line breaks and doubled quotes. Backslashes are literal, whitespace is
preserved, and an empty field is null whether or not it is quoted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from greengold.operators.balance import ensure_parallelism
from greengold.operators.joins import lookup_join
from greengold.sources.scratch import stage
from greengold.sources.store import Store

_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A field is an optional quoted section followed by any text up to the next comma or line ending.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_BYTE_ORDER_MARK = "\ufeff"
# These match all but the last field of the first record, and a trailing field with an unclosed quote.
_LEADING_FIELDS_PATTERN = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,\n]*+,)*+'
_UNCLOSED_FIELD_PATTERN = r'"(?:[^"]++|"")*+\z'


def _fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted values."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_replace(field, r'(?s)\A"(.*)"', "$1"), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    return F.transform(
        F.regexp_extract_all(
            F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
        ),
        unquote,
    )


def _column_positions(header: Column, headings: Mapping[str, str]) -> Column:
    """Return the 1-based position of each requested column in ``header``, or 0 if it is missing."""
    requested = F.array(*map(F.lit, headings.values()))
    return F.transform(
        requested, lambda heading: F.array_position(header, heading).cast("int")
    ).alias("places")


def _select_columns(records: DataFrame, headings: Mapping[str, str]) -> DataFrame:
    exprs = (
        f"nullif(get(fields, places[{i}] - 1), '') AS {name}"
        for i, name in enumerate(headings)
    )
    return records.selectExpr(*exprs)


def parse_csv_bodies(bodies: DataFrame, headings: Mapping[str, str]) -> DataFrame:
    """Parse the CSV text in column ``body`` into rows. ``headings`` maps output columns to CSV header names."""
    text = F.ltrim("body", F.lit(_BYTE_ORDER_MARK))
    split_bodies = bodies.select(
        F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0).alias("records")
    )
    with_positions = split_bodies.select(
        "records", _column_positions(_fields(F.get("records", 0)), headings)
    )
    records = ensure_parallelism(
        with_positions.select("places", F.posexplode_outer("records")).filter("pos > 0")
    )
    return _select_columns(
        records.select("places", _fields(F.col("col")).alias("fields")), headings
    )


def read_csv_files(
    spark: SparkSession, path: str, headings: Mapping[str, str]
) -> DataFrame:
    """Read plain or gzip CSV files whose column order may differ from file to file.

    Spark applies one file's header to all files, so they are instead parsed once by position, using the widest
    header's column count. No file is loaded fully into memory. Columns are then resolved from each file's header.
    """
    records = _records_by_position(
        spark, str(path), _max_header_width(spark, str(path))
    )
    headers = records.groupBy("file").agg(
        F.min("place").alias("first"), F.min_by("fields", "place").alias("header")
    )
    layouts = headers.select(
        "file", "first", _column_positions(F.col("header"), headings)
    )
    return _select_columns(
        lookup_join(records, layouts, ["file"]).filter("place > first"), headings
    )


def _max_header_width(spark: SparkSession, path: str, lines: int = 1) -> int:
    """Return the widest header's field count, checking ``lines`` lines per file, or more for multiline headers."""
    text = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).filter(
        "_metadata.file_block_start = 0"
    )
    indexed = text.selectExpr(
        "_metadata.file_path AS file", "monotonically_increasing_id() AS place", "value"
    )
    non_empty = indexed.withColumn(
        "value", F.ltrim("value", F.lit(_BYTE_ORDER_MARK))
    ).filter(r"value NOT IN ('', '\r')")
    numbered = non_empty.withColumn(
        "number", F.row_number().over(Window.partitionBy("file").orderBy("place"))
    )
    sorted_lines = F.expr(
        "sort_array(collect_list(struct(number, value))).value AS lines"
    )
    leading_lines = (
        numbered.filter(F.col("number") <= lines).groupBy("file").agg(sorted_lines)
    )
    leading_text = F.array_join("lines", "\n")
    max_commas, is_truncated = leading_lines.agg(
        F.max(
            F.regexp_count(
                F.regexp_extract(leading_text, _LEADING_FIELDS_PATTERN, 0), F.lit(",")
            )
        ),
        F.bool_or(
            (F.size("lines") == lines)
            & leading_text.rlike(_LEADING_FIELDS_PATTERN + _UNCLOSED_FIELD_PATTERN)
        ),
    ).first()
    return (
        _max_header_width(spark, path, 16 * lines)
        if is_truncated
        else (max_commas or 0) + 1
    )


def _records_by_position(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Parse the first ``width`` fields of each record by position and stage them as ``file, place, fields``.

    Records are split on LF, then the CR of a CRLF is stripped. Spark's automatic line ending detection would
    rewrite line breaks inside quoted fields and merge records in files with mixed line endings.
    """
    # Read one extra column to detect whether the last requested field also ends the record.
    columns = [f"_c{i}" for i in range(width + 1)]
    reader = spark.read.options(**_CSV_OPTIONS, recursiveFileLookup=True)
    raw = reader.csv(path, ", ".join(f"{name} string" for name in columns)).selectExpr(
        "_metadata.file_path AS file",
        "monotonically_increasing_id() AS place",
        f"array({', '.join(columns)}) AS raw",
    )
    strip_cr_expr = (
        r"IF(i = last AND endswith(field, '\r'), left(field, length(field) - 1), field)"
    )
    return stage(
        raw.selectExpr(
            "*",
            "array_max(transform(raw, (field, i) -> IF(field IS NULL, 0, i))) AS last",
        )
        .filter(r"last > 0 OR raw[0] IS DISTINCT FROM '\r'")
        .selectExpr(
            "file", "place", f"transform(raw, (field, i) -> {strip_cr_expr}) AS fields"
        )
    )


def read_saved_bodies(store: Store, feed: str) -> DataFrame:
    """Read the ``saved_downloads`` rows for ``feed``."""
    return store.read("saved_downloads").filter(F.col("feed") == feed)


def read_csv_download(
    store: Store, feed: str, headings: Mapping[str, str], files: str | None
) -> DataFrame:
    """Read a registry's CSV download from ``files`` if given, otherwise from the saved bodies for ``feed``."""
    if files:
        return read_csv_files(store.spark, files, headings)
    return parse_csv_bodies(read_saved_bodies(store, feed), headings)


def write_sorted_csv(df: DataFrame, sort_columns: Sequence[str], path: str) -> None:
    """Write ``df`` as CSV files with headers, globally sorted by ``sort_columns`` when read in file name order."""
    df.orderBy(*sort_columns).write.options(**_CSV_OPTIONS).csv(
        path, header=True, emptyValue=""
    )


def read_typed_csv(
    spark: SparkSession, path: str, schema: StructType, header: bool = True
) -> DataFrame:
    """Read CSV files with LF line endings, applying ``schema`` by position. A malformed record fails the job."""
    reader = spark.read.options(**_CSV_OPTIONS, columnPruning=False)
    return reader.csv(
        str(path),
        schema,
        header=header,
        mode="FAILFAST",
        unescapedQuoteHandling="RAISE_ERROR",
    )


def with_row_numbers(records: DataFrame) -> DataFrame:
    """Add a 1-based ``row_no`` to the result of :func:`read_typed_csv`, continuing across files in name order.

    Each file is read sequentially by a single task, so a record's position in its file is known without a sort.
    The running total is computed over just one row per file.
    """
    indexed = stage(
        records.selectExpr(
            "*", "_metadata.file_path AS file", "monotonically_increasing_id() AS place"
        )
    )
    file_stats = indexed.groupBy("file").agg(
        F.max("place").alias("last_place"), F.count("*").alias("size")
    )
    offsets = file_stats.select(
        "file",
        (F.sum("size").over(Window.orderBy("file")) - F.col("last_place")).alias(
            "shift"
        ),
    )
    return lookup_join(indexed, offsets, ["file"]).selectExpr(
        "place + shift AS row_no", *records.columns
    )
