"""Silver layer: parse bronze responses into typed rows, as either full scrape history or current state.

Failed requests and invalid bodies are dropped before the latest response is selected, so a failure never masks
an older valid scrape. Breadcrumb levels, specifications and star counts are extracted within the row, so each
current-state table needs one scan, one parse and one shuffle. The `columns` argument selects the fields to
extract; the key and recency columns are always included.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.functions.text import collapse_space, join_items
from shelflake.operators import documents
from shelflake.operators.documents import DETAIL, REVIEW, STATS, FieldExtractors
from shelflake.operators.joins import lookup_join
from shelflake.operators.ranking import get_latest_per_key
from shelflake.sources import schemas
from shelflake.sources.schemas import (
    PRODUCT_DETAIL,
    PRODUCT_KEY,
    RECENCY_COLUMNS,
    REVIEW_KEY,
    REVIEW_STATS,
    REVIEWS,
)

STAR_COLUMNS = {f"stars_{star}": star for star in range(1, 6)}

_PARSERS = {
    PRODUCT_DETAIL: documents.parse_details,
    REVIEW_STATS: documents.parse,
    REVIEWS: documents.parse_reviews,
}
_JOINED_LISTS = {"pros_text": "pros", "cons_text": "cons"}


def parse_scrapes(
    bronze: DataFrame, endpoint: str, extractors: FieldExtractors
) -> DataFrame:
    """Apply `extractors` to each valid response from an endpoint. Review pages yield one row per review."""
    return documents.unpack(_parse_responses(bronze, endpoint, extractors), extractors)


def parse_product_scrapes(bronze: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per valid productDetail response."""
    return parse_scrapes(bronze, PRODUCT_DETAIL, _select_extracts(DETAIL, columns))


def parse_review_stats_scrapes(bronze: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per valid reviewStats response."""
    return parse_scrapes(bronze, REVIEW_STATS, _select_extracts(STATS, columns))


def parse_review_scrapes(bronze: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per review on each valid page, with its `review_no` and raw text."""
    return parse_scrapes(bronze, REVIEWS, _select_extracts(REVIEW, columns))


def products(
    bronze: DataFrame, columns: Sequence[str] = tuple(schemas.SILVER_PRODUCT.fields)
) -> DataFrame:
    """Return one row per product, from its latest valid productDetail response."""
    return _latest(bronze, PRODUCT_DETAIL, _select_extracts(DETAIL, columns))


def review_stats(
    bronze: DataFrame,
    columns: Sequence[str] = tuple(schemas.SILVER_REVIEW_STATS.fields),
) -> DataFrame:
    """Return one row per product, from its latest valid reviewStats response."""
    extractors = _select_extracts(
        STATS, ("star_ratings" if name in STAR_COLUMNS else name for name in columns)
    )
    latest = _latest(bronze, REVIEW_STATS, extractors)
    return pivot_stars(latest) if "star_ratings" in extractors else latest


def reviews(
    bronze: DataFrame, columns: Sequence[str] = tuple(schemas.SILVER_REVIEW.fields)
) -> DataFrame:
    """Return deduplicated reviews with cleaned text, keeping each one's first occurrence on its latest page."""
    scrapes = parse_review_scrapes(
        bronze, [_JOINED_LISTS.get(name, name) for name in (*REVIEW_KEY, *columns)]
    )
    cleaned_cols = {
        name: join_items(F.col(array_col))
        for name, array_col in _JOINED_LISTS.items()
        if name in columns
    }
    if "review_text" in columns:
        cleaned_cols["review_text"] = collapse_space(F.col("review_text"))
    return deduplicate_reviews(scrapes, RECENCY_COLUMNS).withColumns(cleaned_cols)


def deduplicate_reviews(
    review_scrapes: DataFrame, page_order: Sequence[str]
) -> DataFrame:
    """Deduplicate reviews, keeping each one's first occurrence on its last page by `page_order`."""
    return get_latest_per_key(
        review_scrapes, REVIEW_KEY, (*page_order, F.negative("review_no"))
    ).drop("review_no")


def pivot_stars(stats: DataFrame) -> DataFrame:
    """Pivot `star_ratings` into one column per star rating. Missing counts are null, not 0."""
    totals = {name: _star_total(star) for name, star in STAR_COLUMNS.items()}
    return stats.withColumns(totals).drop("star_ratings")


def with_merge_action(
    incoming: DataFrame, existing: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add `merge_action` to incoming silver rows: 'updated' if the key already exists, otherwise 'inserted'."""
    existing_keys = existing.select(*key_cols, F.lit("updated").alias("merge_action"))
    return lookup_join(incoming, existing_keys, key_cols).fillna(
        "inserted", "merge_action"
    )


def _parse_responses(
    bronze: DataFrame, endpoint: str, extractors: FieldExtractors
) -> DataFrame:
    is_valid = F.expr(
        "http_status = 200 AND raw_response IS NOT NULL AND commodity_id IS NOT NULL"
    )
    responses = bronze.filter((F.col("endpoint") == endpoint) & is_valid).selectExpr(
        "commodity_id AS product_id",
        "id AS response_id",
        "scraped_at",
        "raw_response AS body",
    )
    return _PARSERS[endpoint](responses, extractors)


def _latest(bronze: DataFrame, endpoint: str, extractors: FieldExtractors) -> DataFrame:
    return documents.unpack_latest(
        _parse_responses(bronze, endpoint, extractors),
        extractors,
        PRODUCT_KEY,
        RECENCY_COLUMNS,
    )


def _select_extracts(
    extractors: FieldExtractors, columns: Iterable[str]
) -> FieldExtractors:
    """Select the extractors for the `columns` that come from the response body rather than the bronze row."""
    return documents.pick(
        extractors,
        (name for name in columns if name not in (*PRODUCT_KEY, *RECENCY_COLUMNS)),
    )


def _star_total(star: int) -> Column:
    return F.expr(f"""aggregate(
            filter(star_ratings, entry -> entry.star = {star} AND entry.star_count IS NOT NULL),
            CAST(NULL AS BIGINT),
            (total, entry) -> coalesce(total, 0) + entry.star_count)""")
