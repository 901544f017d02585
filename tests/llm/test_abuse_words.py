"""Tests for learning the abuse rule from toxicity labels. All texts and insults are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

from shelflake.llm.abuse_words import abuse_rule, learn_abuse_words
from shelflake.llm.jobs import read_table
from shelflake.llm.quality import evaluate_quality_rules
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_runs_in_the_jvm,
    documents,
    generate_text,
)
from tests.support import make_df, collect_sorted_rows

INSULTS = ["blörg", "snarfle"]
CORPUS = [
    (
        doc_id,
        generate_text(doc_id, 40)
        + (" Blörg, you SNARFLE!" if doc_id % 10 == 0 else " See you."),
    )
    for doc_id in range(1, 201)
]
TOXICITY_LABELS = [(doc_id, int(doc_id % 10 == 0)) for doc_id, _ in CORPUS]


def make_labels_df(spark, labels: list[tuple]):
    return make_df(
        spark,
        doc_id=[doc_id for doc_id, _ in labels],
        toxic=[toxic for _, toxic in labels],
    )


def test_learns_only_insults_despite_duplicates_and_edge_cases(spark):
    duplicates = [(doc_id, CORPUS[9][1]) for doc_id in range(300, 330)]
    edge_case_labels = [
        *((doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS),
        (None, 1),
        (1, None),
        (10, 0),
        (777, 1),
    ]
    docs_df = documents(spark, [*CORPUS, *duplicates, *EDGE_CASE_ROWS])
    assert (
        learn_abuse_words(
            docs_df,
            make_labels_df(
                spark,
                [
                    *TOXICITY_LABELS,
                    *edge_case_labels,
                    *((doc_id, 1) for doc_id, _ in duplicates),
                ],
            ),
        )
        == INSULTS
    )


def test_respects_max_words_and_max_labelled(spark):
    docs_df = documents(spark, CORPUS)
    labels_df = make_labels_df(spark, TOXICITY_LABELS)
    assert learn_abuse_words(docs_df, labels_df, max_words=1) == INSULTS[:1]
    assert learn_abuse_words(docs_df, labels_df, max_labelled=5) == []


@pytest.mark.parametrize(
    ("corpus", "toxic_share"), [(CORPUS, 0), (CORPUS, 0.2), (CORPUS, 1), ([], 0.2)]
)
def test_learns_no_words_from_uninformative_labels(spark, corpus, toxic_share):
    rng = random.Random(1)
    labels_df = make_labels_df(
        spark, [(doc_id, int(rng.random() < toxic_share)) for doc_id, _ in CORPUS]
    )
    assert learn_abuse_words(documents(spark, corpus), labels_df) == []


@pytest.mark.parametrize(("words", "rejected"), [(INSULTS, [(1,)]), ([], [])])
def test_rule_requires_multiple_distinct_insults_and_minimum_density(
    spark, words, rejected
):
    corpus = [
        (1, f"{generate_text(1, 198)} BLÖRG! (snarfle)"),
        (2, f"{generate_text(2, 199)} blörg snarfle"),
        (3, "blörg blörg blörg snarfles"),
    ]
    evaluated_df = evaluate_quality_rules(
        documents(spark, [*corpus, *EDGE_CASE_ROWS]), [abuse_rule(words)]
    )
    assert_runs_in_the_jvm(evaluated_df)
    assert (
        collect_sorted_rows(
            evaluated_df.filter("rejected_by IS NOT NULL").select("doc_id")
        )
        == rejected
    )


def test_rule_uses_lower_density_threshold_for_many_distinct_insults(spark):
    insults = [f"snarfle{suffix}" for suffix in "abcdef"]
    corpus = [
        (1, f"{generate_text(1, 5000)} {' '.join(insults)}"),
        (2, f"{generate_text(2, 5000)} {' '.join(insults[:5] * 2)}"),
        (3, f"{generate_text(3, 7000)} {' '.join(insults)}"),
    ]
    evaluated_df = evaluate_quality_rules(
        documents(spark, corpus), [abuse_rule(insults)]
    )
    assert collect_sorted_rows(
        evaluated_df.filter("rejected_by IS NOT NULL").select("doc_id")
    ) == [(1,)]


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, sample_dir
):
    source_dir = sample_dir.removesuffix("sf0.01") + "sf0.1"
    docs_df = read_table(spark, source_dir, "documents")
    words = learn_abuse_words(
        docs_df, read_table(spark, source_dir, "labels").filter("doc_id % 4 != 0")
    )
    evaluated_df = evaluate_quality_rules(
        docs_df.filter("doc_id % 4 = 0"), [abuse_rule(words)]
    )
    is_rejected = dict(
        collect_sorted_rows(
            evaluated_df.selectExpr("doc_id", "rejected_by IS NOT NULL")
        )
    )
    held_out = [
        row
        for row in pq.read_table(f"{source_dir}/labels.parquet").to_pylist()
        if row["doc_id"] in is_rejected
    ]
    toxic_preds, clean_preds = (
        [is_rejected[row["doc_id"]] for row in held_out if row["toxic"] == label]
        for label in (1, 0)
    )
    assert sum(toxic_preds) > 0.85 * len(toxic_preds)
    assert sum(clean_preds) < 0.005 * len(clean_preds)
