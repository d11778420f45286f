"""Helpers for building small test inputs and comparing results."""

import gzip
import json
import math
import random
from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from greengold.functions.times import DEFAULT_AS_OF as AS_OF
from greengold.functions.times import format_file_timestamp
from greengold.schemas import TABLE_SCHEMAS
from greengold.session import build_session


def local_session() -> SparkSession:
    spark = build_session(
        "greengold tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone far from UTC with daylight saving to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            # Code compilation and class loading dominate the runtime on inputs this small.
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def ago(**duration: float) -> datetime:
    return AS_OF - timedelta(**duration)


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write an input table as Parquet, filling missing columns with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table])), path
    )


def write_source(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables, leaving unspecified tables empty."""
    for table in TABLE_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def write_text(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if ".gz" in path.suffixes else text.encode()
    )


def write_dump(folder: Path, dump_time: datetime, lines: list[str]) -> None:
    text = "".join(line.replace("\\", "\\\\") + "\n" for line in lines)
    write_text(folder / f"changes_{format_file_timestamp(dump_time)}.jsonl.gz", text)


def response(doi: str | None, updated: datetime | None = AS_OF, **fields) -> str:
    return json.dumps(
        {"doi": doi, "updated": updated and updated.isoformat(), **fields}
    )


def pub_row(doi: str, changed_at: datetime, **fields) -> dict:
    document = response(doi, changed_at, **fields)
    return {
        "id": doi,
        "updated": changed_at,
        "last_changed_date": changed_at,
        "response_jsonb": document,
    }


def history_row(doi: str | None, updated: datetime | None, **record) -> dict:
    return {"doi": doi, "updated": updated, "record": record}


def request_line(time: str, doi: str) -> str:
    """Build a synthetic web log line."""
    return f'7\t{time}\tweb\tlogthis: {{"email": "extension@client.example", "doi": "{doi}"}}'


def log_row(time: str, doi: str) -> dict:
    path = f"logs/dt={time[:10]}/{time[:10]}-{time[11:13]}.tsv.gz"
    return {
        "file_path": path,
        "delivered_at": datetime.fromisoformat(time),
        "line": request_line(time, doi),
    }


def row_multiset(rows, *columns: str) -> Counter:
    """Return rows as a multiset of tuples, or of scalars if there is only one column."""
    if isinstance(rows, DataFrame):
        collected = (rows.selectExpr(*columns) if columns else rows).collect()
        return Counter(row[0] if len(row) == 1 else tuple(row) for row in collected)
    return Counter(rows)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(query: str, source: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in ``source`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{source}/{table}.parquet").create_view(table)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(result: DataFrame, query: str, source: str) -> None:
    """Assert that columns and rows match the query's, ignoring row order and float error from summation order."""

    def mask_floats(row: tuple) -> tuple:
        return tuple("float" if isinstance(value, float) else value for value in row)

    def extract_floats(rows: list[tuple]) -> list[float]:
        ordered = sorted(
            (
                repr(mask_floats(row)),
                [value for value in row if isinstance(value, float)],
            )
            for row in rows
        )
        return [value for _, values in ordered for value in values]

    expected_columns, expected_rows = run_sql(query, source)
    actual_rows = result.collect()
    assert result.columns == expected_columns
    actual = Counter(map(mask_floats, actual_rows))
    expected = Counter(map(mask_floats, expected_rows))
    assert (
        actual == expected
    ), f"missing {list(expected - actual)[:3]}, unexpected {list(actual - expected)[:3]}"
    for value, expected_value in zip(
        extract_floats(actual_rows), extract_floats(expected_rows), strict=True
    ):
        assert math.isclose(
            value, expected_value, rel_tol=1e-9, abs_tol=1e-12
        ), f"{value} should be {expected_value}"


def run_checks_concurrently(checks: dict) -> dict[object, Future]:
    """Run independent checks in threads, as small Spark jobs mostly wait. Each future re-raises its check's error."""
    with ThreadPoolExecutor(8) as pool:
        return {name: pool.submit(check) for name, check in checks.items()}


def write_dirty_tables(source: str, folder: Path) -> str:
    """Copy the source tables, injecting random nulls, duplicate rows, and a hot key on a third of the rows."""
    required_cols = {
        "id",
        "page_id",
        "download_id",
        "feed",
        "fetched_at",
        "url",
        "queue_name",
    }
    required_cols |= {
        *TABLE_SCHEMAS["api_changes"].names,
        *TABLE_SCHEMAS["request_logs"].names,
    }
    unique_key_tables = {"pub", "daily_export_dates", "saved_downloads", "page_new"}
    skew_cols = {
        "api_live": "doi",
        "api_history": "doi",
        "doaj_journals": "issn",
        "pub_refresh_result": "id",
    }
    rng, tables = random.Random(7), {}
    for table in TABLE_SCHEMAS:
        rows = pq.read_table(f"{source}/{table}.parquet").to_pylist()
        if table in skew_cols:
            hot_key = next(
                row[skew_cols[table]] for row in rows if row[skew_cols[table]]
            )
            for row in rows[::3]:
                row[skew_cols[table]] = hot_key
        for row in rows:
            row.update(
                {
                    column: None
                    for column in row
                    if column not in required_cols and rng.random() < 0.03
                }
            )
        tables[table] = (
            rows
            if table in unique_key_tables
            else rows + rng.sample(rows, len(rows) // 10)
        )
    return write_source(folder, **tables)
