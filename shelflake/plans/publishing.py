"""Jobs that publish the current tables and exports to fixed paths, for tools unaware of the lake's layout."""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake import refresh
from shelflake.functions.times import utc_timestamp_literal
from shelflake.lake import Lake
from shelflake.operators.bronze import is_usable
from shelflake.plans.loads import DEFAULT_SINCE
from shelflake.session import run_concurrently
from shelflake.sources import mirror, text_files
from shelflake.sources.schemas import ENDPOINTS, GOLD_PRICE_FEATURES
from shelflake.sources.scratch import materialize, short_lived_folder


class _OutputFormat(NamedTuple):
    suffix: str
    write: mirror.Writer
    read: Callable[[SparkSession, str], DataFrame]


_PARQUET = _OutputFormat(
    "parquet",
    lambda df, path: df.write.parquet(path),
    lambda spark, path: spark.read.parquet(path),
)
_CSV = _OutputFormat(
    "csv",
    text_files.write_csv,
    partial(text_files.read_csv, schema=GOLD_PRICE_FEATURES.ddl),
)
_JSON_LINES = _OutputFormat(
    "jsonl",
    lambda df, path: df.write.text(path),
    lambda spark, path: spark.read.text(path),
)
_GZIP_LINES = _OutputFormat(
    "jsonl.gz",
    lambda df, path: df.write.text(path, compression="gzip"),
    _JSON_LINES.read,
)


def publish_outputs(
    spark: SparkSession, source_dir: str, output_dir: str, *, compress: bool = False
) -> DataFrame:
    """Refresh silver and gold, then publish the tables and exports as plain folders under `published/`.

    Writes silver_product, silver_review_stats, silver_review and gold_ml_price_features as Parquet, plus gold_csv
    and jsonl_<endpoint> with the usable response bodies. On completion, each holds exactly the current rows. An
    interrupted job is safe to rerun. Returns the row and product counts from reading each folder back.

    Uncompressed bodies take several times the storage of bronze. `compress` writes `.jsonl.gz` instead of
    `.jsonl`, so readers must support gzip. Files in the other format from earlier runs are emptied.
    """
    lake = Lake(spark, source_dir, output_dir)
    refresh.refresh_incrementally(lake)
    return _publish(lake, lake.bronze(), compress)


def publish_current_outputs(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    since: str = DEFAULT_SINCE,
    compress: bool = True,
) -> DataFrame:
    """Publish the scrapes before `since`, then all scrapes, and report what external readers see each time.

    Each run rebuilds silver and gold and writes the same folders as `publish_outputs`. The counts per `run_no`
    show that the second run leaves no stale rows. Use this to test a new storage system or reader, with a
    separate output directory because the first run rolls the stored tables back. Since most response bodies are
    written twice, the JSON Lines files are gzipped unless `compress` is False.
    """
    lake = Lake(spark, source_dir, output_dir)
    bronze, reports = lake.bronze(), []
    for run_no, responses in enumerate(
        (bronze.filter(F.col("scraped_at") < utc_timestamp_literal(since)), bronze),
        start=1,
    ):
        refresh.rebuild_all(lake, responses)
        reports.append(
            _publish(lake, responses, compress).select(
                F.lit(run_no).alias("run_no"), "*"
            )
        )
    return reduce(DataFrame.unionByName, reports)


def _publish(lake: Lake, bronze: DataFrame, compress: bool) -> DataFrame:
    jsonl_format, stale_format = (
        (_GZIP_LINES, _JSON_LINES) if compress else (_JSON_LINES, _GZIP_LINES)
    )
    outputs = {
        spec.name: (lake.table(spec).read(spec.data_columns), _PARQUET)
        for spec in refresh.LAYER_TABLES
    }
    outputs["gold_csv"] = (lake.table(GOLD_PRICE_FEATURES).read(), _CSV)
    for endpoint in ENDPOINTS:
        usable_responses = bronze.filter((F.col("endpoint") == endpoint) & is_usable())
        outputs[f"jsonl_{endpoint}"] = (
            usable_responses.select(text_files.to_json_line("raw_response")),
            jsonl_format,
        )
    root = f"{lake.output_dir}/published"

    def stage_output(name: str, staging_dir: str) -> list[tuple[str, str]]:
        (df, output_format), folder = outputs[name], f"{root}/{name}"
        copy_pairs = mirror.stage_files(
            df, folder, output_format.suffix, output_format.write, staging_dir
        )
        if output_format is jsonl_format and mirror.list_part_names(
            lake.spark, folder, stale_format.suffix
        ):
            copy_pairs += mirror.stage_files(
                df.limit(0),
                folder,
                stale_format.suffix,
                stale_format.write,
                f"{staging_dir}/other",
            )
        return copy_pairs

    def count_published_rows(name: str) -> DataFrame:
        df = outputs[name][1].read(lake.spark, f"{root}/{name}")
        product_count_expr = (
            "count(DISTINCT product_id)"
            if "product_id" in df.columns
            else "bigint(NULL)"
        )
        return df.selectExpr(
            f"'{name}' AS output_name",
            "count(*) AS row_count",
            f"{product_count_expr} AS product_count",
        )

    # Stage all outputs before changing any published file, so the folders are inconsistent only during the copy.
    with short_lived_folder(lake.spark, "publish") as scratch_dir:
        staged = run_concurrently(
            lake.spark,
            *(partial(stage_output, name, f"{scratch_dir}/{name}") for name in outputs),
        )
        mirror.copy_files(
            lake.spark, [pair for copy_pairs in staged for pair in copy_pairs]
        )
    return materialize(
        reduce(DataFrame.unionByName, map(count_published_rows, outputs))
    )
