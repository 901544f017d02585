"""Product history and time-series metrics derived from repeated scrapes.

Each function takes observations: one row per valid productDetail response, from `silver.parse_product_scrapes`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflake.functions.times import utc_month
from shelflake.operators.gold import (
    PRODUCT_FEATURES,
    STATS_FEATURES,
    filter_eligible_products,
)
from shelflake.operators.joins import lookup_join
from shelflake.operators.quantiles import MEDIAN, summarize
from shelflake.operators.ranking import get_latest_per_key, get_top_n
from shelflake.operators.sequences import forward_fill, with_consecutive_runs
from shelflake.sources.schemas import PRODUCT_KEY, RECENCY_COLUMNS
from shelflake.sources.scratch import materialize

VERSIONED_COLUMNS = ("price", "original_price", "in_stock")

_RECENCY = f"struct({', '.join(RECENCY_COLUMNS)})"
_MICROSECONDS_PER_DAY = 86_400_000_000
# Prior for smoothing a product's observed change rate: one change per this many days.
_PRIOR_DAYS_PER_CHANGE = 30


def build_price_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's price, original price and stock status."""
    # The observation that opens a version also closes the previous one, so it is assigned to both groups.
    versions_expr = (
        "if(starts_run AND run_no > 1, array(run_no, run_no - 1), array(run_no))"
    )
    return (
        with_consecutive_runs(
            observations, PRODUCT_KEY, RECENCY_COLUMNS, VERSIONED_COLUMNS
        )
        .selectExpr("*", f"explode(CAST({versions_expr} AS ARRAY<INT>)) AS version_no")
        .groupBy("product_id", "version_no")
        .agg(
            *(F.min_by(name, "run_no").alias(name) for name in VERSIONED_COLUMNS),
            F.expr("min(scraped_at) AS valid_from"),
            F.expr("max(scraped_at) FILTER (WHERE run_no > version_no) AS valid_to"),
            F.expr("count_if(run_no = version_no) AS observation_count"),
        )
    )


def build_month_end_snapshots(observations: DataFrame) -> DataFrame:
    """Compute each section's product count, stock and median price as of the end of every month with observations.

    Observations are first deduplicated to one per product and month, so the window and the month array are
    bounded by the number of months, regardless of scrape frequency.
    """
    with_month = observations.withColumn("observed_in", utc_month(F.col("scraped_at")))
    latest_per_month = materialize(
        get_latest_per_key(with_month, ("product_id", "observed_in"), RECENCY_COLUMNS)
    )
    months = latest_per_month.agg(F.collect_set("observed_in")).scalar()
    next_observed_month = F.lead("observed_in").over(
        Window.partitionBy("product_id").orderBy("observed_in")
    )
    effective_months_expr = "filter(months, month -> month >= observed_in AND (month < replaced_in) IS NOT FALSE)"
    snapshots = (
        filter_eligible_products(
            latest_per_month.withColumn("replaced_in", next_observed_month)
        )
        .withColumn("months", months)
        .selectExpr(
            "* EXCEPT (months)", f"explode({effective_months_expr}) AS month_start"
        )
    )
    return summarize(
        snapshots,
        ("month_start", "breadcrumb_section"),
        "price",
        MEDIAN,
        F.expr("count(price) AS product_count"),
        F.expr("count_if(in_stock) AS in_stock_count"),
        F.expr("count_if(observed_in = month_start) AS refreshed_count"),
    )


def compute_sales_velocity(observations: DataFrame) -> DataFrame:
    """Compute units sold per day between each product's first and last sales figures, if at least one day apart."""
    product_sales = (
        observations.filter("sales IS NOT NULL")
        .groupBy("product_id")
        .agg(
            F.expr("min(scraped_at) AS first_seen"),
            F.expr("max(scraped_at) AS last_seen"),
            F.expr("count(*) AS observation_count"),
            F.expr(
                f"bigint(max_by(sales, {_RECENCY})) - min_by(sales, {_RECENCY}) AS units_sold"
            ),
        )
    )
    elapsed_days = _days_between("first_seen", "last_seen")
    return product_sales.filter(elapsed_days >= 1).withColumn(
        "units_per_day", F.col("units_sold") / elapsed_days
    )


def classify_discounts(observations: DataFrame, lookback_days: int) -> DataFrame:
    """Classify each advertised discount against the product's other prices within `lookback_days` of its last scrape."""
    history = materialize(observations)
    discounts = get_latest_per_key(history, PRODUCT_KEY, RECENCY_COLUMNS).filter(
        "price > 0 AND original_price > price"
    )
    observed_prices = history.selectExpr(
        "product_id", "price AS seen_price", "scraped_at AS seen_at"
    )
    is_reference_price = F.expr("seen_price > 0 AND seen_price != price") & (
        _days_between("seen_at", "scraped_at") <= lookback_days
    )
    verdict_expr = """CASE WHEN lowest_prior_price IS NULL THEN 'unverified'
                      WHEN lowest_prior_price < price THEN 'price_raised'
                      WHEN lowest_prior_price < original_price THEN 'overstated'
                      ELSE 'confirmed' END"""
    return (
        lookup_join(observed_prices, discounts, PRODUCT_KEY, "inner")
        .groupBy("product_id", "price", "original_price")
        .agg(
            F.min(F.when(is_reference_price, F.col("seen_price"))).alias(
                "lowest_prior_price"
            )
        )
        .withColumn("verdict", F.expr(verdict_expr))
    )


def get_stalest_products(observations: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` products with the most expected price or stock changes since their last scrape."""
    runs = with_consecutive_runs(
        observations, PRODUCT_KEY, RECENCY_COLUMNS, VERSIONED_COLUMNS
    )
    change_stats = runs.groupBy("product_id").agg(
        F.expr("min(scraped_at) AS first_seen"),
        F.expr("max(scraped_at) AS last_seen"),
        F.expr("max(run_no) - 1 AS change_count"),
    )
    daily_rate = (F.col("change_count") + 1) / (
        _days_between("first_seen", "last_seen") + _PRIOR_DAYS_PER_CHANGE
    )
    scored = (
        change_stats.withColumn("crawl_end", runs.agg(F.max("scraped_at")).scalar())
        .withColumn(
            "expected_changes", daily_rate * _days_between("last_seen", "crawl_end")
        )
        .select("product_id", "last_seen", "change_count", "expected_changes")
    )
    return get_top_n(scored, (F.desc("expected_changes"), F.asc("product_id")), top_n)


def build_point_in_time_features(
    observations: DataFrame, stats_scrapes: DataFrame
) -> DataFrame:
    """As-of join each eligible observation to the product's latest review statistics at or before its scrape time.

    Both inputs are unioned into one timeline, with statistics sorted first on equal timestamps, and the
    statistics are forward-filled. Each observation therefore matches at most one statistics row.
    """
    feature_columns = [name for name in PRODUCT_FEATURES if name not in PRODUCT_KEY]
    stats = F.struct(
        *STATS_FEATURES,
        *(F.col(name).alias(f"stats_{name}") for name in ("response_id", "scraped_at")),
    )
    timeline = (
        filter_eligible_products(observations)
        .select(*PRODUCT_KEY, *RECENCY_COLUMNS, *feature_columns)
        .unionByName(
            stats_scrapes.select(*PRODUCT_KEY, *RECENCY_COLUMNS, stats.alias("stats")),
            allowMissingColumns=True,
        )
        .withColumn("is_observation", F.isnull("stats"))
    )
    filled = forward_fill(
        timeline, PRODUCT_KEY, ("scraped_at", "is_observation", "response_id"), "stats"
    )
    return filled.filter("is_observation").select(
        "response_id", "scraped_at", *PRODUCT_FEATURES, "stats.*"
    )


def find_late_arriving_products(
    incoming: DataFrame, last_known: DataFrame
) -> DataFrame:
    """Return the `product_id` of each product with an incoming observation at or before its last known one."""
    earliest_incoming = incoming.groupBy("product_id").agg(
        F.expr(f"min({_RECENCY}) AS first_arrived")
    )
    return (
        last_known.join(earliest_incoming, "product_id")
        .filter(f"first_arrived <= {_RECENCY}")
        .select("product_id")
    )


def compute_price_changes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Compute the change from the previous price for each observation affected by the `incoming` batch.

    This covers each incoming observation and, for late arrivals, the `existing` one that now follows it. Rows
    with an unchanged price are included because they may retract a previously reported change. Of a product's
    history before its earliest incoming observation, only the latest row is included in the sort.
    """
    earliest_incoming = incoming.groupBy("product_id").agg(
        F.expr(f"min({_RECENCY}) AS first_arrived")
    )
    dedup_key = F.expr(f"if({_RECENCY} >= first_arrived, response_id, NULL)")
    affected_history = lookup_join(
        existing, earliest_incoming, PRODUCT_KEY, "inner"
    ).select(*incoming.columns, dedup_key.alias("slot"), F.lit(False).alias("is_new"))
    candidates = affected_history.unionByName(
        incoming.selectExpr("*", "response_id AS slot", "true AS is_new")
    )
    timeline = get_latest_per_key(
        candidates, ("product_id", "slot"), (*RECENCY_COLUMNS, "is_new")
    ).drop("slot")
    return (
        with_consecutive_runs(
            timeline, PRODUCT_KEY, RECENCY_COLUMNS, ("price", "is_new")
        )
        .filter("previous IS NOT NULL AND (is_new OR previous.is_new)")
        .selectExpr(
            "response_id",
            "product_id",
            "scraped_at AS changed_at",
            "previous.price AS old_price",
            "price AS new_price",
            "(price - previous.price) / previous.price * 100 AS change_pct",
        )
    )


def _days_between(start_column: str, end_column: str) -> Column:
    return (
        F.unix_micros(end_column) - F.unix_micros(start_column)
    ) / _MICROSECONDS_PER_DAY
