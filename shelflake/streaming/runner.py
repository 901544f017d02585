"""Helpers for reading tables as file streams and running streaming queries until they have caught up."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.lake import Lake
from shelflake.sources import filesystem
from shelflake.sources.schemas import BRONZE, TableSpec
from shelflake.sources.tables import commit_name

# Split a backlog into several micro-batches to bound the batch size and the work lost on interruption.
_TARGET_BACKLOG_BATCHES = 3
_MAX_FILES_PER_BATCH = 4096
_MIN_ROWS_PER_FILE = 5000


def read_stream(lake: Lake, spec: TableSpec) -> DataFrame:
    """Read a raw table as a stream. A folder is read in place; a single file is first split into several."""
    path = lake.source_path(spec)
    if not filesystem.is_folder(lake.spark, path):
        path = _split_into_files(lake, spec)
    return _read_parquet_stream(lake, path, spec.ddl)


def read_bronze_stream(lake: Lake) -> DataFrame:
    """Stream bronze as the union of the source responses and those appended by loads, excluding aborted loads.

    A checkpoint fixes the number of streaming sources, so there are always two, even if one is empty.
    """
    bronze_output = lake.folder(BRONZE.name)
    for folder in bronze_output.unfinished():
        if filesystem.count_data_files(lake.spark, folder):
            raise RuntimeError(
                f"The load into {folder} has not finished. Wait for it, or run it again."
            )
    filesystem.make_folder(lake.spark, bronze_output.path)
    is_aborted = F.col("commit").isin(
        [commit_name(folder) for folder in bronze_output.superseded()]
    )
    appended_df = (
        _read_parquet_stream(lake, bronze_output.path, f"{BRONZE.ddl}, commit string")
        .filter(~is_aborted)
        .drop("commit")
    )
    has_only_loads = bronze_output.current() and not lake.has_source(BRONZE)
    source_df = (
        _create_empty_stream(lake, BRONZE)
        if has_only_loads
        else read_stream(lake, BRONZE)
    )
    return source_df.unionByName(appended_df)


def process_available(
    lake: Lake,
    job: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], object],
    mode: str = "append",
) -> None:
    """Call `write_batch` on each micro-batch that `job` has not processed yet, then stop the query."""
    query = (
        stream_df.writeStream.foreachBatch(lambda batch_df, _: write_batch(batch_df))
        .outputMode(mode)
        .option("checkpointLocation", f"{lake.output_dir}/checkpoints/{job}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _read_parquet_stream(lake: Lake, folder: str, schema: str) -> DataFrame:
    target_files_per_batch = math.ceil(
        filesystem.count_data_files(lake.spark, folder) / _TARGET_BACKLOG_BATCHES
    )
    files_per_batch = min(max(target_files_per_batch, 1), _MAX_FILES_PER_BATCH)
    # By default Spark ignores files more than a week older than the newest one it has seen.
    reader = lake.spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(schema).parquet(folder)


def _create_empty_stream(lake: Lake, spec: TableSpec) -> DataFrame:
    """Create a stream that never produces any rows."""
    folder = f"{lake.output_dir}/landing/none"
    filesystem.make_folder(lake.spark, folder)
    return _read_parquet_stream(lake, folder, spec.ddl)


def _split_into_files(lake: Lake, spec: TableSpec) -> str:
    """Split a single-file table into a folder of files on first use, since a stream advances file by file.

    Writes enough files for several micro-batches and, for large tables, to use all cores in each batch. A marker
    records the source's size and modification time, because a stream cannot identify new rows in a modified file.
    """
    landing_output = lake.folder(f"landing/{spec.name}")
    source_path = lake.source_path(spec)
    marker_name = f"_source-{filesystem.size(lake.spark, source_path)}-{filesystem.last_modified(lake.spark, source_path)}"
    if not landing_output.current():
        source_df = lake.source(spec)
        rows_per_batch = math.ceil(source_df.count() / _TARGET_BACKLOG_BATCHES)
        rows_per_core = math.ceil(
            rows_per_batch / lake.spark.sparkContext.defaultParallelism
        )
        with landing_output.commit() as path:
            filesystem.touch(lake.spark, f"{path}/{marker_name}")
            rows_per_file = min(rows_per_batch, max(rows_per_core, _MIN_ROWS_PER_FILE))
            source_df.write.mode("append").option(
                "maxRecordsPerFile", rows_per_file
            ).parquet(path)
    if not filesystem.exists(lake.spark, f"{landing_output.latest()}/{marker_name}"):
        raise RuntimeError(
            f"{source_path} has changed since a stream read it. A table that grows has to be a folder."
        )
    return landing_output.latest()
