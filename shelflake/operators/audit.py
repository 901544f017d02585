"""Data quality audits of bronze responses for values, keys, fields and pages that silver would silently lose."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.functions.casts import as_bigint
from shelflake.functions.identifiers import page_offset
from shelflake.functions.json_fields import field_types
from shelflake.operators import documents, silver
from shelflake.operators.documents import (
    DETAIL,
    REVIEW,
    REVIEW_PAGE,
    STATS,
    FieldExtractor,
    pick,
)
from shelflake.operators.ranking import get_latest_per_key
from shelflake.sources.schemas import (
    ENDPOINTS,
    PRODUCT_DETAIL,
    REVIEW_STATS,
    REVIEWS,
    REVIEWS_PER_PAGE,
)
from shelflake.sources.scratch import materialize

_AUDITED_CASTS = {
    PRODUCT_DETAIL: pick(
        DETAIL,
        (
            "price",
            "original_price",
            "rating",
            "sales",
            "producer_id",
            "category_id",
            "in_stock",
        ),
    ),
    REVIEW_STATS: pick(
        STATS, ("avg_rating", "recommendation_rate", "rating_count", "review_count")
    ),
    REVIEWS: pick(REVIEW, ("rating", "like_count", "is_translated")),
}
_BODY_IDS = {
    "detail_id": FieldExtractor(
        {"data": "struct<id string>"}, lambda data: as_bigint(data["id"])
    ),
    "linked_id": STATS["body_product_id"],
}
# Page offsets are generated in blocks so even an extreme review total is distributed across many tasks.
_REVIEWS_PER_BLOCK = 1000 * REVIEWS_PER_PAGE


def cast_failures(bronze: DataFrame) -> DataFrame:
    """Count the missing, valid and invalid values of each typed field, using the same casts as silver."""
    reports = []
    for endpoint, extractors in _AUDITED_CASTS.items():
        cast_checks = {
            field: _cast_check(extractor)
            for extractor in extractors.values()
            for field in extractor.fields
        }
        counts_sql = ", ".join(
            f"""struct('{field}' AS field, count(*) - count({field}) AS absent_count,
                       count_if({field}) AS readable_count, count_if(NOT {field}) AS unfit_count)"""
            for field in cast_checks
        )
        totals = silver.parse_scrapes(bronze, endpoint, cast_checks).selectExpr(
            f"array({counts_sql}) AS counts"
        )
        reports.append(
            totals.select(F.lit(endpoint).alias("endpoint"), F.inline("counts"))
        )
    return reduce(DataFrame.unionByName, reports)


def key_mismatches(bronze: DataFrame) -> DataFrame:
    """Return usable responses where the body's product id is missing or differs from the requested id."""
    responses = bronze.filter(
        F.col("endpoint").isin(*ENDPOINTS) & (F.col("http_status") == 200)
    )
    parsed = documents.parse(
        responses.withColumnRenamed("raw_response", "body"), _BODY_IDS
    )
    return (
        documents.unpack(parsed, _BODY_IDS)
        .withColumn(
            "body_product_id",
            F.expr(f"if(endpoint = '{PRODUCT_DETAIL}', detail_id, linked_id)"),
        )
        .filter("body_product_id IS DISTINCT FROM commodity_id")
        .selectExpr(
            "id AS response_id",
            "endpoint",
            "commodity_id",
            "body_product_id",
            "if(body_product_id IS NULL, 'missing', 'different') AS problem",
        )
    )


def schema_drift(bronze: DataFrame) -> DataFrame:
    """Report each endpoint's top-level and `data` fields, with their JSON types and first and last seen times."""
    return (
        bronze.filter("http_status = 200")
        .select(
            "endpoint",
            "scraped_at",
            F.explode(field_types(F.col("raw_response"), nested="data")).alias("typed"),
        )
        .groupBy("endpoint", "typed")
        .agg(
            F.expr("count(*) AS response_count"),
            F.expr("min(scraped_at) AS first_seen"),
            F.expr("max(scraped_at) AS last_seen"),
        )
        .withColumn("typed", F.split("typed", ":", 2))
        .selectExpr(
            "endpoint",
            "typed[1] AS field",
            "typed[0] AS json_type",
            "* EXCEPT (endpoint, typed)",
        )
    )


def missing_review_pages(bronze: DataFrame) -> DataFrame:
    """Return the review pages expected from each product's latest review total but missing from bronze."""
    responses = bronze.filter(
        (F.col("endpoint") == REVIEWS) & (F.col("http_status") == 200)
    ).select(
        F.expr("commodity_id AS product_id"),
        F.expr("struct(scraped_at, id) AS recency"),
        page_offset(F.col("request_params")).alias("page_offset"),
        F.expr("raw_response AS body"),
    )
    extractors = pick(REVIEW_PAGE, ("review_total",))
    scraped = documents.unpack(documents.parse(responses, extractors), extractors)
    # Deduplicate to one row per page so frequently scraped products do not skew the join below.
    pages = materialize(
        get_latest_per_key(scraped, ("product_id", "page_offset"), ("recency",))
    )
    review_totals = (
        pages.unionByName(
            bronze.selectExpr("commodity_id AS product_id"), allowMissingColumns=True
        )
        .groupBy("product_id")
        .agg(F.expr("greatest(max_by(review_total, recency), 0) AS review_total"))
    )
    return planned_pages(review_totals).join(
        pages, ["product_id", "page_offset"], "left_anti"
    )


def planned_pages(review_totals: DataFrame) -> DataFrame:
    """Generate every `page_offset` needed to cover each product's `review_total`, always including the first page."""
    last_index = "bigint(greatest(review_total - 1, 0))"
    offsets = f"sequence(block, least(block + {_REVIEWS_PER_BLOCK - 1}, {last_index}), {REVIEWS_PER_PAGE}L)"
    return (
        review_totals.selectExpr(
            "*", f"explode(sequence(0L, {last_index}, {_REVIEWS_PER_BLOCK}L)) AS block"
        )
        .repartition("product_id", "block")
        .selectExpr("product_id", f"explode({offsets}) AS page_offset", "review_total")
        .withColumn("page_offset", F.expr("int(page_offset)"))
    )


def _cast_check(extractor: FieldExtractor) -> FieldExtractor:
    """Build an extractor that returns whether a field casts to its type, or null if the field is missing."""

    def is_castable(raw_value: Column) -> Column:
        return F.when(F.isnotnull(raw_value), F.isnotnull(extractor.read(raw_value)))

    return FieldExtractor(extractor.fields, is_castable)
