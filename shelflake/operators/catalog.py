"""Product relationships: shared specifications, recommendations and variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.operators.gold import CATEGORY
from shelflake.operators.graphs import connected_components, page_rank
from shelflake.operators.joins import lookup_join
from shelflake.sources.scratch import materialize


def explode_specs(products: DataFrame) -> DataFrame:
    """Explode `spec_entries` into one row per parameter, with 1-based group and parameter positions."""
    # With plain `inline`, Spark infers a filter on the array size, which would evaluate each array three times.
    entries = products.select("product_id", F.inline_outer("spec_entries")).filter(
        "param_name IS NOT NULL"
    )
    return entries.selectExpr(
        "product_id",
        "group_index + 1 AS group_no",
        "param_index + 1 AS param_no",
        "param_name",
        "param_value",
    )


def spec_coverage(products: DataFrame) -> DataFrame:
    """Compute, per category, the fraction of products with each specification and its most frequent value."""
    category_sizes = products.groupBy(*CATEGORY).agg(
        F.count("*").alias("category_size")
    )
    spec_stats = (
        products.selectExpr(
            *CATEGORY, "inline(map_entries(specs)) AS (param_name, param_value)"
        )
        .groupBy(*CATEGORY, "param_name", "param_value")
        .agg(F.count("*").alias("uses"))
        .groupBy(*CATEGORY, "param_name")
        .agg(
            F.expr("sum(uses) AS product_count"),
            F.expr("count(*) AS distinct_values"),
            F.expr("min(struct(-uses, param_value)).param_value AS top_value"),
        )
    )
    return lookup_join(spec_stats, category_sizes, CATEGORY).selectExpr(
        *CATEGORY,
        "param_name",
        "product_count",
        "product_count / category_size AS coverage",
        "distinct_values",
        "top_value",
    )


def explode_recommendations(products: DataFrame) -> DataFrame:
    """Return one row per recommendation, excluding self-links, with the target's current price and section."""
    links = products.select("product_id", F.inline(_non_self_recommendations()))
    targets = products.selectExpr(
        "product_id AS related_id",
        "true AS is_scraped",
        "price AS current_price",
        "breadcrumb_section AS related_section",
    )
    return lookup_join(links, targets, ["related_id"]).fillna(False, "is_scraped")


def recommendation_rank(products: DataFrame) -> DataFrame:
    """Compute PageRank for every product and recommended id in the recommendation graph."""
    adjacency = materialize(
        products.select(
            F.expr("product_id AS node"),
            _non_self_recommendations()["related_id"].alias("targets"),
        )
    )
    in_degrees = (
        adjacency.selectExpr("explode(targets) AS node")
        .groupBy("node")
        .agg(F.expr("count(*) AS in_links"))
    )
    nodes = materialize(
        adjacency.withColumn("is_scraped", F.lit(True)).join(in_degrees, "node", "full")
    )
    return nodes.join(page_rank(nodes), "node").selectExpr(
        "node AS product_id",
        "is_scraped IS TRUE AS is_scraped",
        "coalesce(in_links, 0) AS in_links",
        "score",
    )


def variant_families(products: DataFrame) -> DataFrame:
    """Return each product's family id (the minimum id in its connected component of variants) and family size."""
    adjacency = materialize(products.selectExpr("product_id AS node", "variant_ids"))
    components = connected_components(
        adjacency.selectExpr("node AS source", "explode(variant_ids) AS target")
    )
    members = adjacency.join(components, "node", "left").selectExpr(
        "node AS product_id", "coalesce(component, node) AS family_id"
    )
    family_sizes = members.groupBy("family_id").agg(F.count("*").alias("family_size"))
    return lookup_join(members, family_sizes, ["family_id"])


def _non_self_recommendations() -> Column:
    return F.expr("filter(recommendations, link -> link.related_id != product_id)")
