"""Fixed output folders for external tools. Files are overwritten in place, so nothing is ever deleted."""

import re
from collections.abc import Callable, Iterator
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from shelflake.sources import filesystem
from shelflake.sources.scratch import create_scratch_folder

Writer = Callable[[DataFrame, str], None]


def stage_files(
    df: DataFrame, folder: str, suffix: str, writer: Writer, staging_dir: str = ""
) -> list[tuple[str, str]]:
    """Write `df` to staging files and pair each with its target path `part-<number>.<suffix>` in `folder`.

    Surplus part files from earlier runs are paired with a zero-row file. Other files are left untouched.
    Files are staged in `staging_dir`, which defaults to a scratch folder that lasts until the application exits.
    """
    spark = df.sparkSession
    filesystem.make_folder(spark, folder)
    staging_dir = staging_dir or create_scratch_folder(spark, "publish")
    folder, staging_dir = (
        filesystem.qualify_path(spark, path) for path in (folder, staging_dir)
    )

    def write_parts(output_df: DataFrame, name: str) -> list[str]:
        writer(output_df, f"{staging_dir}/{name}")
        return sorted(filesystem.glob(spark, f"{staging_dir}/{name}/part-*"))

    sources = write_parts(df, "rows")
    parts = list_part_names(spark, folder, suffix) | {
        f"part-{index:07d}.{suffix}" for index in range(len(sources))
    }
    empty_file = (
        write_parts(df.limit(0), "blank")[0] if len(parts) > len(sources) else None
    )
    return [
        (source, f"{folder}/{part}")
        for source, part in zip_longest(sources, sorted(parts), fillvalue=empty_file)
    ]


def list_part_names(spark: SparkSession, folder: str, suffix: str) -> set[str]:
    """Return the names of the existing part files in `folder` with the given suffix."""
    pattern = re.compile(rf"part-[0-9]{{7}}\.{re.escape(suffix)}")
    return set(filter(pattern.fullmatch, filesystem.list_names(spark, folder)))


def copy_files(spark: SparkSession, path_pairs: list[tuple[str, str]]) -> None:
    """Copy each source file over its target, using one task per file. The operation is idempotent."""

    # These functions are nested so they are serialized with the task and executors only need pyarrow.
    def resolve_filesystem(path: str):
        from pyarrow import fs

        if path.startswith("file:"):
            return fs.LocalFileSystem(), path.removeprefix("file:")
        return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))

    def copy_partition(batches: Iterator) -> Iterator:
        from pyarrow import fs

        for batch in batches:
            for index in batch["id"].to_pylist():
                (source_fs, source), (target_fs, target) = map(
                    resolve_filesystem, path_pairs[index]
                )
                fs.copy_files(
                    source,
                    target,
                    source_filesystem=source_fs,
                    destination_filesystem=target_fs,
                )
            yield batch

    spark.range(len(path_pairs), numPartitions=max(1, len(path_pairs))).mapInArrow(
        copy_partition, "id long"
    ).count()
