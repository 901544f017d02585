"""Product coverage across the pipeline, from the sitemaps to the feature table."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.functions.identifiers import product_id_from_url
from shelflake.operators import silver
from shelflake.operators.gold import ELIGIBILITY_COLUMNS
from shelflake.sources.schemas import RECENCY_COLUMNS

_VERDICT_SQL = """CASE WHEN detail IS NULL AND is_scraped THEN 'no_detail'
                   WHEN detail IS NULL AND is_queued THEN 'not_scraped'
                   WHEN detail IS NULL THEN 'not_queued'
                   WHEN detail.is_withdrawn THEN 'withdrawn'
                   WHEN (detail.price > 0) IS NOT TRUE THEN 'no_price'
                   WHEN detail.breadcrumb_section IS NULL THEN 'no_section'
                   ELSE 'in_gold' END"""


def trace_product_coverage(
    page_urls: DataFrame, queue: DataFrame, bronze: DataFrame
) -> DataFrame:
    """Return one row per product found in any layer, with a `verdict` showing which pipeline stage it reached.

    All sources are unioned and aggregated once, so there is no join and a hot product shuffles one row per task.
    """
    columns = ("is_withdrawn", *ELIGIBILITY_COLUMNS)
    source_dfs = (
        page_urls.select(
            product_id_from_url(F.col("url")).alias("product_id"),
            F.expr("true AS is_listed"),
        ),
        queue.selectExpr("commodity_id AS product_id", "true AS is_queued"),
        bronze.selectExpr("commodity_id AS product_id", "true AS is_scraped"),
        silver.parse_product_scrapes(bronze, columns).select(
            "product_id", F.struct(*RECENCY_COLUMNS, *columns).alias("detail")
        ),
    )
    flags = (
        F.expr(f"count({name}) > 0 AS {name}")
        for name in ("is_listed", "is_queued", "is_scraped")
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), source_dfs)
        .filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(*flags, F.max("detail").alias("detail"))
        .selectExpr(
            "product_id",
            "is_listed",
            "is_queued",
            "detail.scraped_at AS detail_scraped_at",
            f"{_VERDICT_SQL} AS verdict",
        )
    )
