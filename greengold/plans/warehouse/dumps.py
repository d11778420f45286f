"""Process text dumps of responses, from the files in ``dumps`` if given, otherwise from ``api_changes``."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greengold.functions.json_values import json_type_sql
from greengold.functions.times import (
    DEFAULT_AS_OF,
    needs_run_time,
    format_file_timestamp,
)
from greengold.operators.articles import (
    MAX_LIST_LENGTH,
    RESPONSE_SCHEMA,
    find_cast_failures,
    filter_valid_documents,
    clean_dump_lines,
    parse_responses,
)
from greengold.operators.documents import with_parsed_json
from greengold.schemas import ARTICLE_COLUMNS
from greengold.session import run_concurrently
from greengold.sources.dumps import load_dump_lines, read_dumps, write_dumps
from greengold.sources.exports import output_folder
from greengold.sources.store import Store


@needs_run_time
def repair_text_dump(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    dumps: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Convert database text dumps to clean, gzipped JSON Lines, with one folder per dump."""
    store = Store(spark, source, target)
    folder = output_folder(store, output)
    name = f"repaired_dumps_{format_file_timestamp(as_of)}"
    folder.publish(
        name,
        lambda path: write_dumps(
            clean_dump_lines(load_dump_lines(store, dumps)), "line", path
        ),
    )
    return read_dumps(spark.read, f"{folder.path}/{name}").withColumnRenamed(
        "data", "line"
    )


def parse_dump_lines(
    lines: DataFrame,
    columns: Sequence[str] = ARTICLE_COLUMNS,
    strict: bool = False,
    list_cap: int = MAX_LIST_LENGTH,
) -> DataFrame:
    """Clean raw dump lines and parse them into typed columns; see :func:`parse_responses`."""
    return parse_responses(clean_dump_lines(lines), "line", columns, strict, list_cap)


def build_quarantine_rows(
    parsed: DataFrame, reject_condition: str = "NOT is_document"
) -> DataFrame:
    """Build quarantine records from the :func:`parse_dump_lines` rows that match ``reject_condition``."""
    reason_sql = (
        "IF(is_document, 'no DOI or update time', 'not a JSON object') AS reason"
    )
    return parsed.filter(reject_condition).selectExpr(
        "dump_time", "json_data AS line", reason_sql
    )


@needs_run_time
def parse_articles(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    dumps: str | None = None,
    strict: bool = False,
    list_cap: int = MAX_LIST_LENGTH,
) -> DataFrame:
    """Parse dump lines into the typed, nested table ``parsed_articles``.

    Lines that are not JSON objects go to ``unparsed_lines``. In ``strict`` mode, such lines and cast errors
    fail the run. Returns the articles with their nested columns summarised.
    """
    store = Store(spark, source, target)
    lines = load_dump_lines(store, dumps)
    articles = filter_valid_documents(
        parse_dump_lines(lines, strict=strict, list_cap=list_cap)
    ).drop("dump_time")
    # Finding rejected lines in a second pass with no casts is cheaper than materialising all articles twice.
    rejected_lines = build_quarantine_rows(parse_dump_lines(lines, ["json_data"]))
    with store.commit(as_of) as commit:
        run_concurrently(
            spark,
            lambda: commit.replace("parsed_articles", articles),
            lambda: commit.replace("unparsed_lines", rejected_lines),
        )
    summary_exprs = {
        "best_oa_location": "best_oa_location.url AS best_url",
        "first_oa_location": "first_oa_location.url AS first_url",
        "oa_locations": "size(oa_locations) AS num_locations",
        "z_authors": "size(z_authors) AS num_authors",
    }
    return commit.read("parsed_articles").selectExpr(
        *(summary_exprs.get(name, name) for name in ARTICLE_COLUMNS)
    )


def parse_article_locations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    dumps: str | None = None,
    list_cap: int = MAX_LIST_LENGTH,
) -> DataFrame:
    """Explode each dumped article into one row per open-access location and role (best, first or listed)."""
    columns = (
        "doi",
        "updated",
        "best_oa_location",
        "first_oa_location",
        "oa_locations",
    )
    articles = parse_dump_lines(
        load_dump_lines(Store(spark, source, target), dumps), columns, list_cap=list_cap
    )
    roles_sql = "stack(3, 'best', array(best_oa_location), 'first', array(first_oa_location), 'listed', oa_locations)"
    return (
        articles.selectExpr(
            "doi", "updated AS article_updated", f"{roles_sql} AS (role, copies)"
        )
        .selectExpr(
            "doi", "article_updated", "role", "posexplode(copies) AS (pos, copy)"
        )
        .filter("copy IS NOT NULL")
        .selectExpr("doi", "article_updated", "role", "pos", "copy.*")
    )


def parse_article_authors(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    dumps: str | None = None,
    list_cap: int = MAX_LIST_LENGTH,
) -> DataFrame:
    """Explode the first ``list_cap`` authors of each dumped article into rows, with their positions."""
    columns = ("doi", "updated", "z_authors")
    articles = parse_dump_lines(
        load_dump_lines(Store(spark, source, target), dumps), columns, list_cap=list_cap
    )
    authors = articles.selectExpr(
        "doi", "updated", "posexplode_outer(z_authors) AS (pos, author)"
    )
    return authors.filter("pos IS NOT NULL").selectExpr(
        "doi", "updated AS article_updated", "pos", "author.*"
    )


def response_schema_drift(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    dumps: str | None = None,
) -> DataFrame:
    """Count responses per top-level key and JSON type, to detect unmapped fields and type mismatches."""
    documents = with_parsed_json(
        clean_dump_lines(load_dump_lines(Store(spark, source, target), dumps)), "line"
    )
    # Concatenate each type and key into a string so that repeated pairs are cheap to deduplicate.
    entries_sql = f"array_distinct(transform(map_entries(document), it -> {json_type_sql('it.value')} || ' ' || it.key))"
    return (
        documents.selectExpr("dump_time", f"explode({entries_sql}) AS entry")
        .selectExpr("dump_time", "split(entry, ' ', 2) AS entry")
        .groupBy(F.expr("entry[1] AS json_key"), F.expr("entry[0] AS json_type"))
        .agg(
            F.expr("count(*) AS num_documents"),
            F.expr("min(dump_time) AS first_dump"),
            F.expr("max(dump_time) AS last_dump"),
        )
        .withColumn("is_mapped", F.col("json_key").isin(RESPONSE_SCHEMA.names))
    )


def response_cast_failures(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    dumps: str | None = None,
    list_cap: int = MAX_LIST_LENGTH,
) -> DataFrame:
    """Count cast failures per field. These values become null in a normal load and fail a strict one."""
    failures = find_cast_failures(
        clean_dump_lines(load_dump_lines(Store(spark, source, target), dumps)),
        "line",
        list_cap,
    )
    return failures.groupBy("field").agg(
        F.expr("count(*) AS num_values"),
        F.expr("min(value) AS example"),
        F.expr("min(dump_time) AS first_dump"),
        F.expr("max(dump_time) AS last_dump"),
    )
