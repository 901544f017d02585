"""Descriptive statistics of the gold feature table, used for exploratory notebook charts."""

from collections.abc import Sequence
from itertools import combinations_with_replacement, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.operators.gold import CATEGORY
from shelflake.operators.joins import lookup_join
from shelflake.operators.quantiles import MEDIAN, QUARTILES, summarize
from shelflake.operators.ranking import rank_report_rows, get_top_n
from shelflake.sources.literals import create_literal_table

# Numeric columns included in the correlation matrix.
NUMERIC_COLUMNS = (
    "price",
    "sales",
    "rating",
    "review_count",
    "avg_rating",
    "recommendation_rate",
    "complaint_rate",
)
# Rating bucket edges. Buckets are right-closed, so unrated products (rating 0) are excluded.
RATING_EDGES = (0, 2, 3, 4, 4.5, 5)
DEFAULT_HISTOGRAM_BINS = 50

# Tukey's fences. The epsilon stops floating-point error from flagging a price exactly on a fence as an outlier.
_FENCE_WIDTH = "(1.5D * (q3_price - q1_price) + 1e-6)"
_OUTLIER_SIDE = (
    f"CASE WHEN price < q1_price - {_FENCE_WIDTH} THEN 'low' "
    f"WHEN price > q3_price + {_FENCE_WIDTH} THEN 'high' END"
)


def summarize_columns(df: DataFrame) -> DataFrame:
    """Compute each column's data type, non-null count and null count in one pass, ranked by null count."""
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count(name).alias("non_null_count"),
        )
        for name, data_type in df.dtypes
    )
    counts = (
        df.agg(F.array(*column_stats).alias("entries"), F.count("*").alias("row_count"))
        .selectExpr("inline(entries)", "row_count")
        .selectExpr("* EXCEPT (row_count)", "row_count - non_null_count AS null_count")
    )
    return rank_report_rows(
        counts, (F.desc("null_count"), F.asc("column_name")), "null_rank"
    )


def describe_price(features: DataFrame) -> DataFrame:
    """Return one row with the count, mean, sample standard deviation, min, max and exact quartiles of price."""
    return summarize(
        features,
        (),
        "price",
        QUARTILES,
        F.count("price").alias("product_count"),
        F.avg("price").alias("mean_price"),
        F.stddev_samp("price").alias("std_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ).selectExpr("* EXCEPT (max_price)", "max_price")


def compute_histogram(
    features: DataFrame, value: Column, bins: int = DEFAULT_HISTOGRAM_BINS
) -> DataFrame:
    """Count `value` in equal-width bins between its min and max, including empty bins.

    The last bin is right-closed. If all values are equal, the range is padded by 0.5 on each side.
    """
    values = features.select(value.alias("x")).filter("x IS NOT NULL")
    padding = "if(min(x) = max(x), 0.5D, 0D)"
    bounds = values.selectExpr(
        f"struct(min(x) - {padding} AS low, max(x) + {padding} AS high) AS bounds"
    )
    bin_position = f"try_divide(x - bounds.low, bounds.high - bounds.low) * {bins}"
    counts = (
        values.withColumn("bounds", bounds.scalar())
        .groupBy(F.expr(f"least(int({bin_position}), {bins - 1}) AS bin_no"))
        .agg(F.count("*").alias("product_count"))
    )
    edges = (
        bounds.filter("bounds.low IS NOT NULL")
        .selectExpr("bounds.*", f"explode(sequence(0, {bins - 1})) AS bin_no")
        .selectExpr(
            "bin_no",
            f"low + bin_no * (high - low) / {bins} AS lower_edge",
            f"low + (bin_no + 1) * (high - low) / {bins} AS upper_edge",
        )
    )
    return edges.join(F.broadcast(counts), "bin_no", "left").fillna(0, "product_count")


def compute_correlations(
    features: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of `columns`, over rows where both are non-null.

    The correlation is null if either column is constant on those rows. This is detected by comparing min and
    max, because a variance merged from many tasks may not be exactly zero.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    pair_values_sql = ", ".join(
        f"struct(double({a}) AS a, double({b}) AS b)" for a, b in pairs
    )
    pearson = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    correlations = (
        features.selectExpr(f"posexplode(array({pair_values_sql})) AS (pair_no, pair)")
        .select("pair_no", "pair.*")
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("pair_no")
        .agg(
            F.count("*").alias("pair_count"),
            F.expr(f"if(min(a) < max(a) AND min(b) < max(b), {pearson}, NULL) AS r"),
        )
    )
    pair_names_sql = ", ".join(f"array('{a}', '{b}')" for a, b in pairs)
    matrix_cells = features.sparkSession.sql(
        f"SELECT posexplode(array({pair_names_sql})) AS (pair_no, names)"
    ).selectExpr(
        "pair_no", "explode(array_distinct(array(names, reverse(names)))) AS names"
    )
    return matrix_cells.join(F.broadcast(correlations), "pair_no", "left").selectExpr(
        "names[0] AS column_a",
        "names[1] AS column_b",
        "coalesce(pair_count, 0) AS pair_count",
        "if(names[0] = names[1] OR abs(r) > 1, signum(r), r) AS correlation",
    )


def price_by_section(features: DataFrame) -> DataFrame:
    """Return the median and mean price per section, ranked by the mean."""
    summary = summarize(
        features,
        ("breadcrumb_section",),
        "price",
        MEDIAN,
        F.avg("price").alias("mean_price"),
        F.count("price").alias("product_count"),
    ).select("breadcrumb_section", "median_price", "mean_price", "product_count")
    return rank_report_rows(
        summary, (F.desc("mean_price"), F.asc("breadcrumb_section")), "price_rank"
    )


def price_by_eshop(features: DataFrame) -> DataFrame:
    """Rank sub-stores by median price."""
    summary = summarize(
        features.filter("eshop IS NOT NULL"),
        ("eshop",),
        "price",
        MEDIAN,
        F.count("price").alias("product_count"),
    ).select("eshop", "median_price", "product_count")
    return rank_report_rows(
        summary, (F.desc("median_price"), F.asc("eshop")), "price_rank"
    )


def price_by_rating(
    features: DataFrame, edges: Sequence[float] = RATING_EDGES
) -> DataFrame:
    """Compute box plot statistics of price per rating bucket, including empty buckets."""
    conditions = {
        f"({low}, {high}]": f"rating > {low} AND rating <= {high}"
        for low, high in pairwise(edges)
    }
    bucket_sql = (
        "CASE "
        + " ".join(f"WHEN {cond} THEN '{label}'" for label, cond in conditions.items())
        + " END"
    )
    prices = features.selectExpr(f"{bucket_sql} AS rating_bucket", "price").filter(
        "rating_bucket IS NOT NULL"
    )
    quartiles = summarize(prices, ("rating_bucket",), "price", QUARTILES)
    boxplot_stats = (
        prices.join(F.broadcast(quartiles), "rating_bucket")
        .withColumn("side", F.expr(_OUTLIER_SIDE))
        .groupBy("rating_bucket")
        .agg(
            F.count("*").alias("product_count"),
            *(F.first(name).alias(name) for name in QUARTILES),
            F.expr("min(price) FILTER (WHERE side IS NULL) AS whisker_low"),
            F.expr("max(price) FILTER (WHERE side IS NULL) AS whisker_high"),
            F.count("side").alias("outlier_count"),
        )
    )
    buckets = create_literal_table(
        features.sparkSession,
        [(label,) for label in conditions],
        "rating_bucket string",
    )
    bucket_stats = buckets.join(F.broadcast(boxplot_stats), "rating_bucket", "left")
    return bucket_stats.fillna(0, ["product_count", "outlier_count"])


def find_price_outliers(features: DataFrame) -> DataFrame:
    """Return products priced outside their category's Tukey fences, with `side` set to 'low' or 'high'."""
    prices = features.select("product_id", *CATEGORY, "price")
    quartiles = summarize(
        prices, CATEGORY, "price", {"q1_price": 0.25, "q3_price": 0.75}
    )
    return (
        lookup_join(prices, quartiles, CATEGORY)
        .withColumn("side", F.expr(_OUTLIER_SIDE))
        .filter("side IS NOT NULL")
    )


def get_most_frequent_values(features: DataFrame, column: str, n: int) -> DataFrame:
    """Return the `n` most frequent non-null values of a column."""
    counts = (
        features.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("product_count"))
    )
    return get_top_n(counts, (F.desc("product_count"), F.asc(column)), n)


def preview(features: DataFrame, n: int) -> DataFrame:
    """Return the `n` rows with the lowest product IDs as a deterministic preview."""
    return features.orderBy("product_id").limit(n)


def unpivot_measures(
    df: DataFrame, report_name: str, key_cols: Sequence[str]
) -> DataFrame:
    """Unpivot a report to one row per measure, so reports with different schemas can share a table."""
    measures = [
        name
        for name, data_type in df.dtypes
        if name not in key_cols and data_type != "string"
    ]
    wide = df.select(
        F.lit(report_name).alias("report"),
        F.concat_ws("|", *(F.col(name).cast("string") for name in key_cols)).alias(
            "item"
        ),
        *(F.col(name).cast("double") for name in measures),
    )
    return wide.unpivot(["report", "item"], measures, "measure", "amount")
