"""Lake maintenance jobs: ad hoc SQL, manual queue updates and retention."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from shelflake.lake import Lake
from shelflake.operators import url_queue
from shelflake.sources import text_files
from shelflake.sources.schemas import URL_QUEUE
from shelflake.sources.tables import find_outputs


def run_sql(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    statement: str
) -> DataFrame:
    """Run one Spark SQL `statement` on the lake.

    It can select from url_queue, bronze_raw_responses, silver_product, silver_review_stats, silver_review and
    gold_ml_price_features.
    """
    Lake(spark, source_dir, output_dir).create_views()
    return spark.sql(statement)


def queue_add_urls(
    spark: SparkSession, source_dir: str, output_dir: str, *, urls_path: str
) -> DataFrame:
    """Manually enqueue URLs, such as those missing from the sitemaps.

    `urls_path` is a text file or directory with one URL per line. URLs already in the queue are left
    unchanged. Returns the rows inserted into url_queue.
    """
    queue = Lake(spark, source_dir, output_dir).stored_queue()
    urls = text_files.read_urls(spark, urls_path)
    return queue.append(
        url_queue.build_new_entries(urls, queue.read(), datetime.now(timezone.utc))
    )


def queue_skip_urls(
    spark: SparkSession, source_dir: str, output_dir: str, *, urls_path: str
) -> DataFrame:
    """Manually mark URLs as processed so that the crawler skips them.

    `urls_path` is a text file or directory with one URL per line. Writes url_queue and returns the rows whose
    flag changed.
    """
    lake = Lake(spark, source_dir, output_dir)
    skipped = text_files.read_urls(spark, urls_path).selectExpr(
        "url AS source_url", "bigint(NULL) AS session_id"
    )
    marked = lake.table(URL_QUEUE).replace(
        url_queue.mark_processed(lake.queue(), skipped), notes=["was_marked"]
    )
    return marked.filter("was_marked").drop("was_marked")


def superseded_folders(
    spark: SparkSession, source_dir: str, output_dir: str
) -> DataFrame:
    """List the directories that hold superseded or abandoned writes.

    Jobs never delete output data, which protects concurrent readers and allows a bad run to be rolled back.
    Use this list as input to a retention policy; a directory can be deleted once all readers that started
    before it was superseded have finished.
    """
    folders = [
        (output.path, folder)
        for output in find_outputs(spark, output_dir)
        for folder in output.superseded()
    ]
    return spark.createDataFrame(folders, "output string, folder string")
