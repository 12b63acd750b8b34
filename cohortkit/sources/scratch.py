"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cohortkit.session import get_shared_dir
from cohortkit.sources.files import TemporaryDirectory

_scratch_dirs: ContextVar[list[TemporaryDirectory] | None] = ContextVar(
    "scratch_scope", default=None
)


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory, kept until the session or `scratch_scope` ends."""
    temp_dir = TemporaryDirectory(spark, get_shared_dir(spark))
    if (scoped_dirs := _scratch_dirs.get()) is not None:
        scoped_dirs.append(temp_dir)
    return f"{temp_dir.path}/{name}"


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a shared checkpoint directory, if none is set, so that MLlib can truncate lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(
            TemporaryDirectory(spark, get_shared_dir(spark)).path
        )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in a block or job on exit. Write results out first."""
    scoped_dirs: list[TemporaryDirectory] = []
    token = _scratch_dirs.set(scoped_dirs)
    try:
        yield
    finally:
        _scratch_dirs.reset(token)
        for temp_dir in scoped_dirs:
            temp_dir.remove()


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `df` to a scratch table and read it back to avoid recomputing it on each pass.

    Parquet allows column pruning on each pass and makes row counts cheap.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
