"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from greengold.sources.files import Folder

_scratch_roots: dict[tuple[str, str], str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="greengold-"))
    return sc.getCheckpointDir()


def _scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _scratch_roots:
        _scratch_roots[cache_key] = Folder(spark, checkpoint_dir).temporary("greengold")
    return _scratch_roots[cache_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory. Its contents are deleted when the application exits."""
    return f"{_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in a scratch table to truncate lineage and give Spark size statistics."""
    path = scratch_path(rows.sparkSession, "stage")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, object]:
    """Like :func:`stage`, but also return the aggregate ``metric``, computed during the write."""
    observation = Observation()
    staged_df = stage(rows.observe(observation, metric.alias("value")))
    return staged_df, observation.get["value"]


@contextmanager
def staged(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Stage ``rows``, yield them read back with ``spark``, and clean up on exit. For long-running applications."""
    folder = Folder(spark, _scratch_root(spark))
    name = f"stage-{uuid4().hex}"
    path = folder.draft(name)
    try:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        folder.discard(name)
