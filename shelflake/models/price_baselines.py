"""Price estimates from group statistics: a median baseline, and target encodings for other models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.functions.text import warranty_months
from shelflake.models.folds import N_FOLDS, TEST_FOLD, fold_no, is_test
from shelflake.operators.gold import (
    CATEGORY,
    CATEGORY_NODE,
    CATEGORY_PATH,
    explode_category_levels,
)
from shelflake.operators.joins import broadcast_if_small, lookup_join
from shelflake.operators.quantiles import summarize
from shelflake.operators.ranking import get_latest_per_key
from shelflake.sources.scratch import materialize

MIN_CATEGORY_SIZE = 5
ENCODED_GROUPS = {
    "section_mean": ("breadcrumb_section",),
    "category_mean": CATEGORY,
    "producer_mean": ("producer_id",),
    "eshop_mean": ("eshop",),
}


def predict_category_medians(features: DataFrame) -> DataFrame:
    """Predict each price as the training median of the product's deepest category with enough training rows.

    The depth is selected once per distinct category path, before joining to the products.
    """
    products = features.withColumns(
        {"is_test": is_test(), "path": F.struct(*CATEGORY_PATH)}
    )
    node_medians = summarize(
        explode_category_levels(
            products.withColumn("known_price", F.expr("if(is_test, NULL, price)"))
        ),
        CATEGORY_NODE,
        "known_price",
        {"predicted_price": 0.5},
        F.count("known_price").alias("peer_count"),
    ).filter(f"peer_count >= {MIN_CATEGORY_SIZE} OR depth = 0")
    ancestors = explode_category_levels(
        products.select("path").distinct().select("path", "path.*")
    )
    path_medians = get_latest_per_key(
        lookup_join(ancestors, node_medians, CATEGORY_NODE, "inner").drop(
            *CATEGORY_PATH
        ),
        ("path",),
        ("depth",),
    )
    return lookup_join(products, path_medians, ("path",)).select(
        "product_id", "is_test", "price", "depth", "peer_count", "predicted_price"
    )


def build_feature_matrix(features: DataFrame) -> DataFrame:
    """Target-encode section, category, producer and sub-store with the out-of-fold mean log price.

    To prevent target leakage, each row's mean excludes its own fold and the test fold. Each group stores an
    array of means, indexed by the row's fold. All means are computed in one pass, and the products are not
    shuffled as long as the means are small enough to broadcast.
    """
    labelled = features.withColumns(
        {"fold_no": fold_no(), "log_price": F.log10("price")}
    )
    means_by_fold = F.array(
        *(
            F.expr(
                f"avg(log_price) FILTER (WHERE fold_no NOT IN ({TEST_FOLD}, {fold}))"
            )
            for fold in range(N_FOLDS)
        )
    )
    keys = sorted({key for group in ENCODED_GROUPS.values() for key in group})
    grouped = labelled.groupingSets([[], *map(list, ENCODED_GROUPS.values())], *keys)
    all_means = materialize(
        grouped.agg(
            means_by_fold.alias("means"),
            F.array(*map(F.grouping, keys)).alias("unused"),
        )
    )

    def get_group_means(group: Sequence[str]) -> DataFrame:
        grouping_flags = F.lit([int(key not in group) for key in keys]).cast(
            "array<tinyint>"
        )
        return all_means.filter(F.col("unused") == grouping_flags).select(
            *group, "means"
        )

    encoded = labelled.withColumn(
        "overall_mean", F.get(get_group_means(()).scalar(), "fold_no")
    )
    for name, group in ENCODED_GROUPS.items():
        means = broadcast_if_small(
            get_group_means(group).withColumnRenamed("means", name)
        )
        encoded = lookup_join(encoded, means, group).withColumn(
            name, F.coalesce(F.get(name, "fold_no"), "overall_mean")
        )
    warranty = warranty_months(F.col("warranty")).alias("warranty_months")
    return encoded.select(
        "product_id", "fold_no", "log_price", *ENCODED_GROUPS, warranty, "sales"
    )
