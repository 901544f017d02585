"""Learn the abuse rule's word list from labelled documents in any language."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.functions.binding import evaluate_once
from shelflake.llm.columns import text_or_empty
from shelflake.llm.quality import Rule
from shelflake.sources.scratch import materialize


def learn_abuse_words(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_labelled: int = 5000,
    max_words: int = 1000,
    min_lift: float = 8.0,
    min_llr: float = 10.0,
) -> list[str]:
    """Return up to `max_words` words that best identify `toxic` documents, most discriminative first.

    Fits on at most `max_labelled` ids from `labels`, sampled by hash. Each word is counted once per text. A word
    qualifies if it is at least `min_lift` times as frequent in toxic texts and its log-likelihood ratio (Dunning,
    1993) reaches `min_llr`, so few or random labels yield a short or empty list. Ties are broken alphabetically.

    Labels with a null id or `toxic` value are ignored, and an id or text with conflicting labels is treated as
    toxic. Duplicates count once, null texts have no words, and other columns are ignored. Returns an empty list
    unless both classes are present.
    """
    # With a plain explode, Spark would infer a filter on the words and evaluate it for all documents at the scan.
    word_counts = materialize(
        _sample_labelled_words(documents, labels, max_labelled)
        .select("toxic", F.explode_outer("words").alias("word"))
        .dropna(subset="word")
        .groupBy("word")
        .agg(
            F.expr("count_if(toxic) AS in_toxic"),
            F.expr("count_if(NOT toxic) AS in_clean"),
        )
    )
    toxic_total, clean_total = word_counts.agg(
        F.sum("in_toxic"), F.sum("in_clean")
    ).first()
    if not toxic_total or not clean_total:
        return []

    def compute_llr_term(observed: Column, total: int) -> Column:
        expected = (toxic_count + clean_count) * (total / (toxic_total + clean_total))
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    toxic_count = F.col("in_toxic")
    clean_count = F.col("in_clean")
    llr = compute_llr_term(toxic_count, toxic_total) + compute_llr_term(
        clean_count, clean_total
    )
    candidates = word_counts.filter(
        (toxic_count / toxic_total >= min_lift * clean_count / clean_total)
        & (llr >= min_llr)
    )
    return [row.word for row in candidates.orderBy(llr.desc(), "word").take(max_words)]


def abuse_rule(
    words: Sequence[str],
    *,
    min_distinct: int = 2,
    min_percent: float = 1.0,
    severe_min_distinct: int = 6,
    severe_min_percent: float = 0.1,
) -> Rule:
    """Build a rule that rejects texts by their matches against the lowercase `words`.

    A text is rejected if at least `min_distinct` different words match and the matches make up at least
    `min_percent` of its words, so a single ambiguous word or a quotation in a long text does not trigger the rule.
    With `severe_min_distinct` or more different matches, the threshold is only `severe_min_percent`, so that
    surrounding text cannot dilute severe abuse. An empty word list rejects nothing.
    """

    def is_abusive(metrics: Mapping[str, Column]) -> Column:
        def meets_thresholds(matches: Column) -> Column:
            n_distinct = F.size(F.array_distinct(matches))
            threshold_percent = F.when(
                n_distinct >= severe_min_distinct, severe_min_percent
            ).otherwise(min_percent)
            return (n_distinct >= min_distinct) & (
                100 * F.size(matches) >= threshold_percent * metrics["n_words"]
            )

        return evaluate_once(
            F.filter(_extract_words(metrics["text"]), lambda word: word.isin(*words)),
            meets_thresholds,
        )

    return Rule("learned_abuse", is_abusive if words else lambda metrics: F.lit(False))


def _sample_labelled_words(
    documents: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Sample labelled documents and return each distinct set of `words` with its `toxic` label."""
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    labelled_docs = documents.select(
        "doc_id", text_or_empty("text").alias("text")
    ).join(F.broadcast(sampled_labels), "doc_id")
    words = F.sort_array(F.array_distinct(_extract_words(F.col("text"))))
    return labelled_docs.groupBy(words.alias("words")).agg(
        F.bool_or("toxic").alias("toxic")
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0)
