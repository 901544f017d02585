"""Parse fetched sitemap documents and extract the page URLs they list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.functions.binding import evaluate_once
from shelflake.functions.sitemap_xml import (
    SITEMAP_INDEX,
    URLSET,
    is_root_closed,
    sitemap_kind,
    sitemap_locs,
    strip_comments,
)
from shelflake.operators.graphs import shortest_path_depths
from shelflake.sources.scratch import materialize


def parse(documents: DataFrame) -> DataFrame:
    """Replace `content` with the document's `kind` and `locs` array, which is null for non-sitemap documents."""

    def parse_xml(xml: Column) -> Column:
        return evaluate_once(
            sitemap_kind(xml), lambda kind: F.struct(kind, sitemap_locs(xml, kind))
        )

    # The generator blocks predicate pushdown, so filtering the result never re-parses a document.
    parsed = F.inline(
        F.array(evaluate_once(strip_comments(F.col("content")), parse_xml))
    ).alias("kind", "locs")
    return documents.select("*", parsed).drop("content")


def explode_locs(documents: DataFrame) -> DataFrame:
    """Return one row per URL in each document, with its 1-based position."""
    exploded = parse(documents).selectExpr(
        "sitemap_url", "kind", "posexplode(locs) AS (position, loc)"
    )
    return exploded.selectExpr("sitemap_url", "position + 1 AS loc_no", "kind", "loc")


def extract_page_urls(documents: DataFrame) -> DataFrame:
    """Return every `url` in the urlset documents, including duplicates."""
    return (
        parse(documents)
        .filter(F.col("kind") == URLSET)
        .select(F.explode("locs").alias("url"))
    )


def expand_one_level(documents: DataFrame) -> DataFrame:
    """Return the URLs reachable within one level of the entry documents, and how often each is listed.

    An entry whose first URL ends in '.xml' resolves to the documents it references; any other resolves to itself.
    References are aggregated before the join, so each document is read once however often it is referenced.
    """
    targets_sql = "if(endswith(get(locs, 0), '.xml'), locs, array(sitemap_url))"
    reference_counts = (
        parse(documents.filter("is_entry"))
        .selectExpr(f"explode({targets_sql}) AS sitemap_url")
        .groupBy("sitemap_url")
        .agg(F.count("*").alias("mentions"))
    )
    return (
        parse(documents)
        .join(reference_counts, "sitemap_url")
        .selectExpr("explode(locs) AS url", "mentions")
        .groupBy("url")
        .agg(F.sum("mentions").alias("times_listed"))
    )


def expand_recursively(documents: DataFrame) -> DataFrame:
    """Return the page URLs reachable from the entry documents through indexes at any depth. Handles cycles."""
    parsed = materialize(parse(documents).withColumn("locs", F.array_distinct("locs")))
    indexes = parsed.filter(F.col("kind") == SITEMAP_INDEX).selectExpr(
        "sitemap_url AS node", "locs AS targets"
    )
    reachable = shortest_path_depths(
        parsed.filter("is_entry").selectExpr("sitemap_url AS node"), indexes
    )
    return (
        parsed.filter(F.col("kind") == URLSET)
        .join(reachable.withColumnRenamed("node", "sitemap_url"), "sitemap_url")
        .selectExpr("explode(locs) AS url", "depth")
        .groupBy("url")
        .agg(F.min("depth").alias("depth"), F.count("*").alias("sitemap_count"))
    )


def check_health(documents: DataFrame) -> DataFrame:
    """Return the `status` of each fetched or referenced sitemap and the number of indexes referencing it."""
    content = F.col("content")
    status = """CASE WHEN has_text IS NOT TRUE THEN 'empty'
                     WHEN locs IS NULL THEN 'foreign'
                     WHEN NOT is_closed THEN 'cut_off'
                     ELSE 'ok' END"""
    fetched = materialize(
        parse(
            documents.withColumns(
                {"has_text": content.rlike(r"\S"), "is_closed": is_root_closed(content)}
            )
        ).selectExpr(
            "sitemap_url",
            "is_entry",
            f"{status} AS status",
            "greatest(size(locs), 0) AS loc_count",
            f"if(kind = '{SITEMAP_INDEX}', array_distinct(locs), NULL) AS named",
        )
    )
    reference_counts = (
        fetched.selectExpr("explode(named) AS sitemap_url")
        .groupBy("sitemap_url")
        .count()
    )
    return fetched.join(reference_counts, "sitemap_url", "full").selectExpr(
        "sitemap_url",
        "is_entry IS TRUE AS is_entry",
        "coalesce(status, 'not_fetched') AS status",
        "loc_count",
        "coalesce(count, 0) AS index_count",
    )
