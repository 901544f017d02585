"""Exact token statistics for any context limit, computed in a single pass over the texts.

The corpus is aggregated into a histogram of document lengths, which has fewer than sqrt(2 * tokens) + 1 rows.
Totals, quantiles and truncation statistics are derived from its suffix sums without rescanning the texts.
"""

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.llm.columns import text_or_empty
from shelflake.llm.running_totals import with_prefix_sums
from shelflake.llm.tokenization import Vocabulary
from shelflake.llm.workers import Batches, split_batches, map_batches
from shelflake.sources.scratch import materialize


def length_histogram(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per distinct token count `n_tokens` of `text`, with `n_documents` and these aggregates:

    - `longer_documents`, `longer_tokens`: the number of longer documents and their total token count;
    - `truncated_tokens`: the tokens retained if every document is truncated to this length;
    - `quantile`: the fraction of documents of this length or shorter;
    - `total_documents`, `total_tokens`: corpus-wide totals.

    Null text is treated as empty, texts are counted without truncation, and rows are not deduplicated. Other
    columns are ignored, and empty input returns no rows.
    """
    lengths = map_batches(
        documents.select(text_or_empty("text").alias("text")),
        _count_tokens,
        "n_tokens long",
        vocabulary,
    )
    histogram = materialize(
        lengths.groupBy("n_tokens").agg(F.count("*").alias("n_documents"))
    )
    sum_exprs = {
        "longer_documents": F.col("n_documents"),
        "longer_tokens": F.expr("n_documents * n_tokens"),
    }
    suffix_sums, totals = with_prefix_sums(histogram, -F.col("n_tokens"), sum_exprs)
    return suffix_sums.selectExpr(
        "*",
        f"{totals['longer_documents']}L AS total_documents",
        f"{totals['longer_tokens']}L AS total_tokens",
    ).selectExpr(
        "*",
        "total_tokens - longer_tokens + longer_documents * n_tokens AS truncated_tokens",
        "try_divide(total_documents - longer_documents, total_documents) AS quantile",
    )


def truncation_stats(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `cut_documents`, `truncated_tokens` (tokens retained) and `lost_tokens` for each `context_limit`.

    Results are derived from the histogram row with the smallest length above each limit. An empty histogram
    returns no rows.
    """
    inclusive_sums = "struct(longer_documents + n_documents AS documents, longer_tokens + n_documents * n_tokens AS tokens)"
    return (
        histogram.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
        )
        .groupBy("context_limit", "total_tokens")
        .agg(
            F.expr(
                f"min_by({inclusive_sums}, n_tokens) FILTER (WHERE n_tokens > context_limit) AS above"
            )
        )
        .withColumn(
            "lost_tokens",
            F.expr("coalesce(above.tokens - above.documents * context_limit, 0)"),
        )
        .selectExpr(
            "context_limit",
            "coalesce(above.documents, 0) AS cut_documents",
            "total_tokens - lost_tokens AS truncated_tokens",
            "lost_tokens",
        )
    )


def length_quantiles(histogram: DataFrame, fractions: Sequence[float]) -> DataFrame:
    """For each `fraction`, return the smallest length `n_tokens` covering at least that fraction of documents."""
    return (
        histogram.withColumn(
            "fraction",
            F.explode(F.lit([Decimal(str(fraction)) for fraction in fractions])),
        )
        .filter("total_documents - longer_documents >= fraction * total_documents")
        .groupBy(F.col("fraction").cast("double").alias("fraction"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def _count_tokens(batches: Batches, vocabulary: Vocabulary) -> Batches:
    for batch in split_batches(batches, "text"):
        yield pa.record_batch(
            {"n_tokens": np.diff(vocabulary.encode(batch["text"])[1])}
        )
