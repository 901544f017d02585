"""Readers and writers for the formats used to exchange data with other tools: CSV, JSON Lines and plain lists."""

import uuid
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.functions.text import strip_space
from shelflake.session import unsorted_subfolders

# Quotes are escaped by doubling (RFC 4180) and whitespace is preserved. The explicit line separator stops the
# parser from normalizing a CRLF inside a value.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV is not splittable (one task reads the whole file), so cap the file size.
_CSV_ROWS_PER_FILE = 1_000_000
# Amount of text that a task can sort without spilling to disk.
_SORTED_BYTES_PER_TASK = 64 * 2**20


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write CSV with headers to a new folder. Nulls are written as empty fields and empty strings as `""`."""
    rows.write.options(**_CSV_DIALECT, maxRecordsPerFile=_CSV_ROWS_PER_FILE).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read CSV written by `write_csv`, failing on any row or header that does not match the schema."""
    # By default Spark also reads `""` as null. A random null sentinel keeps empty strings distinct from nulls.
    options = {
        "nullValue": uuid.uuid4().hex,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**_CSV_DIALECT, **options).csv(folder)


def to_json_line(json_column: str) -> Column:
    """Replace line breaks with spaces. This is safe for valid JSON, where they only occur between tokens."""
    return F.replace(
        F.replace(json_column, F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )


def write_json_lines(
    rows: DataFrame,
    json_column: str,
    group: str,
    folder: str,
    order_by: Sequence[str] = (),
    *,
    keep: Column | str = "true",
    compress: bool = False,
) -> None:
    """Write `json_column`, which must contain valid JSON, as JSON Lines partitioned by `group`.

    With `order_by`, each group's lines are sorted across its files in file name order, and the task count
    scales with the data size. The size is measured before the `keep` filter, which may be expensive. With
    `compress`, the files are gzipped.
    """
    filtered_df = rows.filter(keep)
    codec = "gzip" if compress else None
    if order_by:
        total_bytes = rows.agg(F.sum(F.octet_length(json_column))).first()[0] or 0
        num_partitions = max(
            rows.sparkSession.sparkContext.defaultParallelism,
            total_bytes // _SORTED_BYTES_PER_TASK + 1,
        )
        filtered_df = filtered_df.repartitionByRange(
            num_partitions, group, *order_by
        ).sortWithinPartitions(group, *order_by)
    with nullcontext() if order_by else unsorted_subfolders(rows.sparkSession):
        filtered_df.select(group, to_json_line(json_column)).write.partitionBy(
            group
        ).text(folder, compression=codec)


def count_json_lines(spark: SparkSession, folder: str, group: str) -> DataFrame:
    """Return the `line_count` per `group` for a folder written by `write_json_lines`."""
    lines_df = spark.read.schema(f"value string, {group} string").text(folder)
    return lines_df.groupBy(group).agg(F.count("*").alias("line_count"))


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines file or folder into a `line` column, with a `line_no` that sorts by file name and position.

    `line_no` is a struct because consecutive numbering would require an extra pass over all files.
    """
    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    return spark.read.text(path).select(
        position.alias("line_no"), F.col("value").alias("line")
    )


def read_urls(spark: SparkSession, path: str) -> DataFrame:
    """Read one `url` per line, trimming whitespace and skipping blank lines."""
    return (
        spark.read.text(path)
        .select(strip_space(F.col("value")).alias("url"))
        .filter("url != ''")
    )
