"""Tests for quality metrics against a Python reference, and for rule ordering. All texts and insults are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelflake.llm import quality
from shelflake.llm.quality import (
    DEFAULT_RULES,
    Rule,
    RuleProfile,
    drop_low_quality,
    evaluate_quality_rules,
    profile_rules,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_runs_in_the_jvm,
    documents,
    generate_text,
    split_words,
)
from tests.support import collect_sorted_rows

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(1, 9),
    "repeated_phrases": f"{generate_text(2, 5)} {generate_text(3, 39)} {generate_text(2, 5)}",
    "symbols": generate_text(4, 30).replace(" ", " | "),
    "repeated_lines": "".join(
        f"{generate_text(seed, 6)}\nMenu\nMenu\n" for seed in range(10, 20)
    ),
    "stutter": " ".join(f"{word} {word}" for word in generate_text(8, 10).split()),
    "word_length": " ".join(
        generate_text(seed, 6).replace(" ", "") for seed in range(20, 40)
    ),
    "few_letters": " ".join(map(str, range(1000, 1030))),
    "shouting": generate_text(5, 30).upper(),
    "abuse": f"Idiot! {generate_text(6, 30)} you moron.",
}
CLEAN_TEXTS = [
    generate_text(1, 10),
    f"{generate_text(2, 5)} {generate_text(3, 40)} {generate_text(2, 5)}",
    f"Take out the trash, {generate_text(7, 30)} & pay $5 for clownfish and jerky.",
]


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(3)
    fragments = ["a ", "a ", "b ", "a\n", "\n", "😀\r\n", "#\t", "\u00a0", " \n"]
    random_texts = (
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)
    )
    corpus = [
        *EDGE_CASE_ROWS,
        (1, "a " * 5),
        (2, "a " * 6),
        (3, "a " * 50_000),
        *enumerate(random_texts),
    ]
    evaluated_df = evaluate_quality_rules(
        documents(spark, corpus).withColumn("n_words", F.lit("replaced")),
        report=METRIC_COLUMNS,
    )
    assert_runs_in_the_jvm(evaluated_df)
    assert Counter(
        collect_sorted_rows(evaluated_df.select("doc_id", *METRIC_COLUMNS))
    ) == Counter((row[0], *compute_expected_metrics(row[1])) for row in corpus)


def test_each_rule_rejects_low_quality_text_and_accepts_clean_text(spark):
    docs_df = documents(
        spark, list(enumerate([*LOW_QUALITY_TEXTS.values(), *CLEAN_TEXTS, None, ""]))
    )
    rejected_by = [
        name
        for _, name in collect_sorted_rows(
            evaluate_quality_rules(docs_df).select("doc_id", "rejected_by")
        )
    ]
    assert rejected_by == [
        *(rule.name for rule in DEFAULT_RULES),
        None,
        None,
        None,
        "too_few_words",
        "too_few_words",
    ]


def test_filtering_preserves_valid_rows_and_input_columns(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS).withColumn(
        "rejected_by", F.lit("an earlier step")
    )
    assert collect_sorted_rows(drop_low_quality(docs_df)) == [
        row for row in collect_sorted_rows(docs_df) if len(split_words(row[1])) >= 10
    ]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def expensive_predicate(metrics):
        iterations = F.array_repeat(F.lit(0), 3000)
        return (
            F.aggregate(iterations, metrics["text"], lambda acc, _: F.sha2(acc, 512))
            != ""
        )

    rules = [
        Rule("useless", lambda m: m["n_words"] < 0),
        Rule("slow", expensive_predicate),
        Rule("quick", lambda m: m["n_words"] <= 75),
    ]
    profiles = profile_rules(
        documents(spark, [(size, generate_text(size, size)) for size in range(1, 101)]),
        rules,
    )
    assert [(profile.rule.name, profile.selectivity) for profile in profiles] == [
        ("quick", 0.75),
        ("slow", 1),
        ("useless", 0),
    ]


def test_rule_evaluation_short_circuits_after_rejection(spark, monkeypatch):
    rules = [
        Rule("short", lambda m: m["n_words"] < 2),
        Rule("divides", lambda m: 9 / (m["n_words"] - 1) > 5),
    ]
    monkeypatch.setattr(
        quality,
        "profile_rules",
        lambda *_, **__: [RuleProfile(rule, 1, 1) for rule in rules],
    )
    evaluated_df = evaluate_quality_rules(
        documents(spark, [(1, "a"), (2, "a b"), (3, "a b c")]), rules
    )
    assert collect_sorted_rows(evaluated_df.select("doc_id", "rejected_by")) == [
        (1, "short"),
        (2, "divides"),
        (3, None),
    ]


@pytest.mark.parametrize(
    "rules", [DEFAULT_RULES, ()], ids=["default rules", "no rules"]
)
def test_empty_input_returns_no_rows(spark, rules):
    assert drop_low_quality(documents(spark, []), rules).collect() == []
