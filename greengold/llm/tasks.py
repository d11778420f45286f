"""Helpers for applying Python functions to size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from greengold.llm.arrays import run_starts

BATCH_BYTES = 2 * 2**20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size, since text processing uses many times the input size in memory."""
    spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, producing batches with ``schema``."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[Batches], Batches],
    schema: pa.Schema,
    *sort_columns: str,
) -> DataFrame:
    """Group by the integer column ``key`` and stream each group, sorted by ``sort_columns``, through ``func``."""

    def split_by_key(batches: Batches) -> Batches:
        for batch in batches:
            starts = run_starts(batch[key].to_numpy()).tolist()
            yield from (
                batch[start:end]
                for start, end in zip(starts, [*starts[1:], len(batch)])
            )

    def apply_per_group(batches: Batches) -> Batches:
        for _, group in groupby(
            split_by_key(batches), lambda batch: batch[key][0].as_py()
        ):
            yield from func(group)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key, *sort_columns),
        apply_per_group,
        schema,
    )


def add_columns(
    df: DataFrame,
    func: Callable[..., pa.RecordBatch],
    schema: pa.Schema,
    *inputs: Column,
) -> DataFrame:
    """Add the columns in ``schema``, computed by calling ``func`` on ``inputs`` as Arrow arrays.

    Existing columns with the same names are replaced. Other columns stay in the JVM.
    """
    limit_arrow_batch_size(df.sparkSession)

    def compute(arguments: pa.Array) -> pa.Array:
        return func(*arguments.flatten()).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    compute_udf = F.arrow_udf(compute, from_arrow_schema(schema)).asNondeterministic()
    temp_column = f"_{uuid4().hex}"
    arguments = F.struct(
        *(column.alias(f"_{index}") for index, column in enumerate(inputs))
    )
    computed_df = df.withColumn(temp_column, compute_udf(arguments))
    return computed_df.withColumns(
        {name: F.col(temp_column)[name] for name in schema.names}
    ).drop(temp_column)


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def sanitize_utf8(column: str) -> Column:
    """Apply :func:`text_or_empty` and substitute the replacement character for invalid UTF-8 bytes."""
    return F.make_valid_utf8(text_or_empty(column))


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of ``batches`` as tuples of Python values."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def rows_to_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.record_batch(
        [pa.array(column, field.type) for column, field in zip(columns, schema)], schema
    )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, size_func: Callable[[tuple], int]
) -> Batches:
    """Buffer rows into batches of about ``BATCH_BYTES``. ``size_func`` returns the size of a row's large values."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += size_func(row) + 16 * len(row)
        if buffered_bytes >= BATCH_BYTES:
            yield rows_to_batch(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield rows_to_batch(buffer, schema)
