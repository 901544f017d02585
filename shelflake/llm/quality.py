"""Document quality filtering with short-circuit rule evaluation.

A document is rejected by the first rule it fails, and the remaining rules are skipped. Rules are profiled on a
sample and then run in descending order of rejections per unit cost, which is optimal for independent rules.
The order affects which rule is reported, but never whether a document is kept.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.functions.binding import evaluate_once
from shelflake.llm.columns import text_or_empty
from shelflake.llm.text_measures import MEASURES, split_words

# Minimum rule cost as a fraction of the baseline pass, since timing noise can make a cheap rule appear free.
_MIN_COST = 0.05


@dataclass(frozen=True)
class Rule:
    """A quality rule. `rejects` receives `text`, `words` and the `text_measures` by name. A null result passes."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate and evaluation time on the sample."""

    rule: Rule
    selectivity: float
    seconds: float


BASE_RULES = (
    Rule("too_few_words", lambda m: m["n_words"] < 10),
    Rule("repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: 100 * m["n_symbols"] > 25 * m["n_words"]),
    Rule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    Rule("stutter", lambda m: 100 * m["n_echo_words"] > 30 * m["n_words"]),
    Rule(
        "word_length",
        lambda m: ~F.try_divide(m["word_chars"], m["n_words"]).between(2, 20),
    ),
    Rule("few_letters", lambda m: 100 * m["n_non_letters"] > 60 * m["word_chars"]),
    Rule("shouting", lambda m: 100 * m["n_capitals"] > 60 * m["word_chars"]),
    Rule(
        "abuse",
        lambda m: 1000 * m["n_insults"] >= F.greatest(F.lit(2000), m["n_words"]),
    ),
)


def evaluate_quality_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    report: Sequence[str] = (),
    sample_rows: int = 1000
) -> DataFrame:
    """Add `rejected_by` (the name of the first failed rule, or null) and the measures listed in `report`.

    Reported measures are computed for every document and reused by the rules. Other measures are computed
    lazily, when a rule that needs them is evaluated. Existing columns with the same names are replaced.

    Each row is evaluated on its full `text` only, so IDs may be null or duplicated. Null text is treated as
    empty and fails the default rules for having too few words. Empty input produces empty output.
    """
    ranked = [
        profile.rule
        for profile in profile_rules(
            documents, rules, report=report, sample_rows=sample_rows
        )
    ]
    text = text_or_empty("text")

    def evaluate(words: Column) -> Column:
        reported = F.struct(
            F.lit(None), *(MEASURES[name](text, words).alias(name) for name in report)
        )
        return evaluate_once(
            reported,
            lambda cached: cached.withField(
                "rejected_by", find_failed_rule(words, cached)
            ),
        )

    def find_failed_rule(words: Column, cached: Column) -> Column:
        measures = _build_measure_columns(text, words) | {
            name: cached[name] for name in report
        }
        failures = [F.when(rule.rejects(measures), rule.name) for rule in ranked]
        return F.coalesce(*failures, F.lit(None).cast("string"))

    row = F.col("row")
    for name in (*report, "rejected_by"):
        row = row.withField(name, F.col("verdict")[name])
    results = documents.select(
        F.struct("*").alias("row"),
        evaluate_once(split_words(text), evaluate).alias("verdict"),
    )
    return results.select(row.alias("row")).select("row.*")


def drop_low_quality(
    documents: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that pass all rules, with their columns unchanged."""
    wrapped = documents.select("text", F.struct("*").alias("document"))
    return (
        evaluate_quality_rules(wrapped, rules)
        .filter("rejected_by IS NULL")
        .select("document.*")
    )


def profile_rules(
    documents: DataFrame,
    rules: Sequence[Rule],
    *,
    report: Sequence[str] = (),
    sample_rows: int = 1000
) -> list[RuleProfile]:
    """Profile rules on a random sample of about `sample_rows` texts, and rank them by rejections per second.

    A rule's cost is the runtime of a pass with that rule minus a baseline pass with no rules. Words and the
    measures in `report` are precomputed, as they are during evaluation. Ties preserve the input order.
    """
    texts = documents.select(text_or_empty("text").alias("text"))
    sample = texts.sample(
        min(1.0, sample_rows / max(1, documents.count())), seed=0
    ).repartition(1)
    sample = sample.withColumn("words", split_words(F.col("text")))
    measures = _build_measure_columns(F.col("text"), F.col("words"))
    sample = sample.withColumns({name: measures[name] for name in report}).persist()
    measures |= {name: F.col(name) for name in report}
    try:
        sample.count()
        baseline = min(
            _profile_rule(sample, F.size("words") > F.length("text"))[1]
            for _ in range(2)
        )
        profiles = []
        for rule in rules:
            selectivity, seconds = _profile_rule(sample, rule.rejects(measures))
            profiles.append(
                RuleProfile(
                    rule, selectivity, max(seconds - baseline, _MIN_COST * baseline)
                )
            )
    finally:
        sample.unpersist()
    return sorted(profiles, key=lambda profile: -profile.selectivity / profile.seconds)


def _build_measure_columns(text: Column, words: Column) -> dict[str, Column]:
    return {"text": text, "words": words} | {
        name: measure(text, words) for name, measure in MEASURES.items()
    }


def _profile_rule(sample: DataFrame, is_rejected: Column) -> tuple[float, float]:
    rejection_rate = sample.agg(F.try_divide(F.count_if(is_rejected), F.count("*")))
    start_time = time.perf_counter()
    return rejection_rate.collect()[0][0] or 0.0, time.perf_counter() - start_time
