"""Load-balancing helpers for work that is expensive relative to its input size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greengold.session import get_shuffle_partitions, get_task_slots

_COPIES_PER_CHUNK = 10_000


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a freshly read DataFrame if it has too few partitions to keep the cluster busy.

    A gzip file or a highly compressed table is read by only a few tasks, however expensive it is to parse.
    Inputs with enough partitions and streaming DataFrames are returned unchanged.
    """
    task_slots = get_task_slots(df.sparkSession)
    if df.isStreaming or 2 * df.rdd.getNumPartitions() > task_slots:
        return df
    return df.repartition(task_slots)


def with_column_evaluated_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    The optimizer inlines a regular column's expression into every filter that references it. Wrapping the
    expression in a generator prevents this.
    """
    return df.withColumn(col_name, F.explode(F.array(expr)))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Counts must be positive.

    Large counts are split into chunks and repartitioned first, so no single task generates all the copies.
    """
    chunks = df.withColumn(
        count_col, F.expr(f"explode(sequence({count_col}, 1, -{_COPIES_PER_CHUNK}))")
    )
    chunks = chunks.repartition(get_shuffle_partitions(df.sparkSession))
    return chunks.withColumn(
        count_col,
        F.expr(f"explode(sequence(1, least({count_col}, {_COPIES_PER_CHUNK})))"),
    ).drop(count_col)
