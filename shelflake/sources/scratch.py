"""Scratch storage for intermediate results, in the shared folder configured by `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelflake.sources import filesystem

CHECKPOINT_DIR = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder that is accessible to all executors and lasts until the application exits."""
    return _create_temp_folder(spark, purpose).path


@contextmanager
def short_lived_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Like `create_scratch_folder`, but remove the folder when the context exits."""
    folder = _create_temp_folder(spark, purpose)
    try:
        yield folder.path
    finally:
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage and survives executor loss. Unlike `checkpoint()`, it runs the plan once instead
    of twice, and downstream steps get column pruning and accurate size statistics for join planning.
    """
    return _write_and_reload(df, create_scratch_folder(df.sparkSession, "step"))


class IterationCheckpoint:
    """A rolling checkpoint for iterative jobs that stores at most two iterations at a time."""

    def __init__(self):
        self._folder: filesystem.TemporaryFolder | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Materialize `df`, then delete the previous checkpoint, which must not be read again."""
        folder = _create_temp_folder(df.sparkSession, "loop")
        materialized_df = _write_and_reload(df, folder.path)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return materialized_df


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def _create_temp_folder(
    spark: SparkSession, purpose: str
) -> filesystem.TemporaryFolder:
    return filesystem.TemporaryFolder(
        spark, _shared_root(spark), f"shelflake-{purpose}"
    )


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(f"Set {CHECKPOINT_DIR} to a folder that all executors share.")
