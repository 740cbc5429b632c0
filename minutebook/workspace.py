"""Shared storage for intermediate results, so that they survive executor failures."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from minutebook.session import preferring
from minutebook.sources.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Without this, a small cached DataFrame keeps every shuffle partition and writes one file for each.
_CACHE_REPARTITION_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
# Upstream shuffle files are no longer needed once a DataFrame has been written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Store = Callable[[DataFrame], DataFrame]


def _shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session that names no folder falls back to a temporary one.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="minutebook-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, preserving their partitioning."""
    _shared_folder(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the shared directory.

    Unlike a checkpoint, the table has accurate size statistics and supports column pruning.
    """
    return _materialize_to_parquet(rows, new_folder(rows.sparkSession, "rows"))


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    with preferring(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes DataFrames like ``written``; delete its tables on exit."""
    shared_dir = _shared_folder(spark)
    with FileSystem(spark, shared_dir).staging(shared_dir) as staging_dir:
        yield lambda rows: _materialize_to_parquet(
            rows, f"{staging_dir}/rows-{uuid.uuid4().hex}"
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    with preferring(rows.sparkSession, _CACHE_REPARTITION_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
