"""Explicit schemas for every table that a job reads or maintains. Schemas are never inferred."""

from dataclasses import dataclass

# The shop's API endpoints, as named in bronze and the crawler log.
PRODUCT_DETAIL = "productDetail"
REVIEW_STATS = "reviewStats"
REVIEWS = "reviews"
ENDPOINTS = (PRODUCT_DETAIL, REVIEW_STATS, REVIEWS)
# Page size the crawler uses when requesting reviews.
REVIEWS_PER_PAGE = 100

PRODUCT_KEY = ("product_id",)
# Natural key: reviews have no id, and the shop repeats them under every variant of a product.
REVIEW_KEY = ("author", "review_date", "product_name")
VISIT_KEY = ("session_id", "source_url")
# Orders responses chronologically, with the id as a tiebreaker for equal timestamps.
RECENCY_COLUMNS = ("scraped_at", "response_id")


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and deduplication rules.

    Among rows with the same `key`, the one with the greatest `recency` is current. Without recency columns,
    the last write wins. A table without a key is not deduplicated.

    Compaction runs once more than `max_deltas` commits have accumulated.
    """

    name: str
    fields: dict[str, str]
    key: tuple[str, ...] = ()
    recency: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    max_deltas: int | None = 32

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def data_columns(self) -> list[str]:
        """All columns except the recency columns, which only identify a row's source response."""
        return [name for name in self.fields if name not in self.recency]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.fields.items()
        )


SITEMAP_DOCUMENTS = TableSpec(
    "sitemap_documents",
    {
        "sitemap_url": "string",
        "is_entry": "boolean",
        "fetched_at": "timestamp",
        "content": "string",
    },
)

URL_QUEUE = TableSpec(
    "url_queue",
    {
        "url": "string",
        "processed": "boolean",
        "created_at": "timestamp_ntz",
        "commodity_id": "bigint",
        # Crawl session of the most recently loaded visit. A requeued URL waits for a later session.
        "loaded_session_id": "bigint",
    },
    key=("url",),
)

CRAWL_SESSIONS = TableSpec(
    "crawl_sessions",
    {"session_id": "bigint", "started_at": "timestamp", "home_html": "string"},
)

FETCH_ATTEMPTS = TableSpec(
    "fetch_attempts",
    {
        "attempt_id": "bigint",
        "session_id": "bigint",
        "source_url": "string",
        "commodity_id": "bigint",
        "endpoint": "string",
        "page_offset": "int",
        "attempt_no": "int",
        "http_status": "int",
        "body": "string",
        "fetched_at": "timestamp",
    },
)

BRONZE = TableSpec(
    "bronze_raw_responses",
    {
        "id": "bigint",
        "commodity_id": "bigint",
        "source_url": "string",
        "endpoint": "string",
        "request_params": "string",
        "http_status": "int",
        "raw_response": "string",
        "scraped_at": "timestamp",
        "batch_id": "string",
        # Lineage back to the crawler log; null for rows loaded from other sources.
        "attempt_id": "bigint",
        "session_id": "bigint",
    },
    partition_by=("endpoint",),
    # Compaction is disabled because streams reading bronze would treat rewritten files as new responses.
    max_deltas=None,
)

_DUMP_FIELDS = {"line_no": "bigint", "line": "string"}
PRODUCT_DETAIL_LINES = TableSpec("product_detail_lines", _DUMP_FIELDS)
REVIEW_STATS_LINES = TableSpec("review_stats_lines", _DUMP_FIELDS)
REVIEW_PAGE_LINES = TableSpec("review_page_lines", _DUMP_FIELDS)

_RECENCY_FIELDS = {"response_id": "bigint", "scraped_at": "timestamp"}

SILVER_PRODUCT = TableSpec(
    "silver_product",
    {
        "product_id": "bigint",
        "name": "string",
        "code": "string",
        "catalog_number": "string",
        "price": "double",
        "original_price": "double",
        "category_id": "int",
        "category": "string",
        "parent_category": "string",
        "rating": "double",
        "rating_count": "int",
        "sales": "int",
        "warranty": "string",
        "in_stock": "boolean",
        "availability": "string",
        "spec_summary": "string",
        "eshop": "string",
        "producer_id": "int",
        "discount_pct": "double",
        "breadcrumb_section": "string",
        "breadcrumb_category": "string",
        "breadcrumb_subcategory": "string",
        "specs": "map<string,string>",
        **_RECENCY_FIELDS,
    },
    key=PRODUCT_KEY,
    recency=RECENCY_COLUMNS,
)

SILVER_REVIEW_STATS = TableSpec(
    "silver_review_stats",
    {
        "product_id": "bigint",
        "name": "string",
        "avg_rating": "double",
        "rating_count": "int",
        "review_count": "int",
        "recommendation_rate": "double",
        "purchase_count_text": "string",
        "show_purchase_count": "boolean",
        "complaint_rate": "double",
        "complaint_description": "string",
        **{f"stars_{star}": "bigint" for star in range(1, 6)},
        **_RECENCY_FIELDS,
    },
    key=PRODUCT_KEY,
    recency=RECENCY_COLUMNS,
)

SILVER_REVIEW = TableSpec(
    "silver_review",
    {
        "product_id": "bigint",
        "author": "string",
        "rating": "double",
        "review_text": "string",
        "review_date": "string",
        "pros": "array<string>",
        "cons": "array<string>",
        "pros_text": "string",
        "cons_text": "string",
        "like_count": "int",
        "is_translated": "boolean",
        "product_name": "string",
        **_RECENCY_FIELDS,
    },
    key=REVIEW_KEY,
    recency=RECENCY_COLUMNS,
)

GOLD_PRICE_FEATURES = TableSpec(
    "gold_ml_price_features",
    {
        "product_id": "bigint",
        "price": "double",
        "name": "string",
        "breadcrumb_section": "string",
        "breadcrumb_category": "string",
        "breadcrumb_subcategory": "string",
        "producer_id": "int",
        "eshop": "string",
        "sales": "int",
        "warranty": "string",
        "spec_summary": "string",
        "rating": "double",
        "in_stock": "boolean",
        "review_count": "int",
        "avg_rating": "double",
        "recommendation_rate": "double",
        "complaint_rate": "double",
    },
    key=PRODUCT_KEY,
)

# Single row holding the highest bronze id that the regular load has applied to silver and gold.
REFRESH_WATERMARK = TableSpec("refresh_mark", {"last_response_id": "bigint"})

VISIT_STEPS = TableSpec(
    "visit_steps",
    {
        "attempt_id": "bigint",
        "session_id": "bigint",
        "source_url": "string",
        "endpoint": "string",
        "good_page_offset": "int",
        "fetched_at": "timestamp",
    },
)

VISITS = TableSpec(
    "visits",
    {
        "session_id": "bigint",
        "source_url": "string",
        "attempt_count": "bigint",
        "review_pages": "bigint",
        "is_complete": "boolean",
        "started_at": "timestamp",
        "ended_at": "timestamp",
    },
    key=VISIT_KEY,
)

CRAWL_HEALTH = TableSpec(
    "crawl_health",
    {
        "hour_start": "timestamp",
        "endpoint": "string",
        "response_count": "bigint",
        "failed_count": "bigint",
        "throttled_count": "bigint",
        "failure_rate": "double",
    },
    key=("hour_start", "endpoint"),
)

PRICE_OBSERVATIONS = TableSpec(
    "price_observations", {"product_id": "bigint", "price": "double", **_RECENCY_FIELDS}
)

LATEST_PRICES = TableSpec(
    "latest_prices", PRICE_OBSERVATIONS.fields, key=PRODUCT_KEY, recency=RECENCY_COLUMNS
)

PRICE_CHANGES = TableSpec(
    "price_changes",
    {
        "response_id": "bigint",
        "product_id": "bigint",
        "changed_at": "timestamp",
        "old_price": "double",
        "new_price": "double",
        "change_pct": "double",
    },
    key=("response_id",),
)
