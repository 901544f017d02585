"""Tests for sentiment scoring: held-out accuracy, label leakage and full-text coverage. Inline reviews are synthetic."""

import math
import random
from pathlib import Path

import pytest

from shelflake.models import convergence, pretrained
from shelflake.models.sentiment import fit, score
from shelflake.plans import sentiment
from tests import tiny_classifier
from tests.support import (
    run_reference_query,
    make_df,
    make_response,
    review,
    collect_sorted_rows,
    write_tables,
)

EDGE_CASE_REVIEWS = [
    review("no text", 5, None),
    review("no letter", 5, "10/10 👍", positives=[None, ""]),
    review("pros only", None, None, positives=["Výborný"]),
    review("cons only", 3, "", negatives=["awful"]),
    review("unknown words", "n/a", "zyx wvu"),
    review("late verdict", 5, "filler " * 20_000 + "výborný"),
]


def write_reviews(folder: Path, flip_test_ratings: bool = False) -> str:
    rng = random.Random(9)
    pages = {10**10: EDGE_CASE_REVIEWS}
    for product_id in range(1, 41):
        pages[product_id] = []
        for i in range(10):
            stars = rng.choice([1, 2, 4, 5])
            text = f"{'výborný' if stars > 3 else 'awful'} {rng.choice(['kettle', 'filler', 'lamp'])}"
            rating = 6 - stars if flip_test_ratings and product_id % 5 == 0 else stars
            pages[product_id].append(review(f"{product_id}-{i}", rating, text))
    responses = [
        make_response(product_id, product_id, "reviews", {"value": page})
        for product_id, page in pages.items()
    ]
    return write_tables(folder, bronze_raw_responses=responses)


def collect_scores(df) -> dict:
    return dict(collect_sorted_rows(df.select("author", "positive_score")))


def logistic(value: float) -> float:
    return 1 / (1 + math.exp(-value))


def test_held_out_auc_and_product_score_aggregation(
    spark, sample_dir, output_dir, caplog
):
    with caplog.at_level("INFO", "shelflake"):
        scored = (
            sentiment.review_sentiment_model(spark, sample_dir, output_dir)
            .toArrow()
            .to_pandas()
        )
    silver = run_reference_query("silver_review", sample_dir).to_pandas()
    full_text = silver.review_text.fillna("") + silver.pros_text + silver.cons_text
    reviews_with_text = silver[full_text.map(lambda text: any(map(str.isalpha, text)))]
    assert (
        len(scored) == len(reviews_with_text)
        and scored.positive_score.between(0, 1).all()
    )
    assert list(scored.is_test) == list(scored.product_id % 5 == 0)

    pos_scores, neg_scores = (
        scored.positive_score[scored.is_test & (scored.label == label)].to_numpy()
        for label in (1, 0)
    )
    auc = (pos_scores[:, None] > neg_scores).mean() + (
        pos_scores[:, None] == neg_scores
    ).mean() / 2
    assert auc > 0.8
    assert caplog.records[-1].args == pytest.approx(
        (len(pos_scores) + len(neg_scores), auc), abs=0.001
    )

    mean_scores = scored.groupby("product_id").positive_score.mean()
    expected = (
        reviews_with_text.groupby("product_id")
        .rating.agg(["size", "mean"])
        .join(mean_scores)
    )
    products = (
        sentiment.product_sentiment_scores(spark, sample_dir, output_dir)
        .toArrow()
        .to_pandas()
    )
    assert products.set_index("product_id").sort_index().to_numpy() == pytest.approx(
        expected.to_numpy(), nan_ok=True
    )


def test_scores_edge_cases_without_test_label_leakage(spark, tmp_path):
    scores = collect_scores(
        sentiment.review_sentiment_model(spark, write_reviews(tmp_path / "plain"))
    )
    assert not {"no text", "no letter"} & scores.keys()
    assert (
        scores["cons only"]
        < 0.2
        < scores["unknown words"]
        < 0.8
        < min(scores["pros only"], scores["late verdict"])
    )
    flipped_df = sentiment.review_sentiment_model(
        spark, write_reviews(tmp_path / "flipped", flip_test_ratings=True)
    )
    assert collect_scores(flipped_df) == pytest.approx(scores)


def test_fit_converges_and_learns_rare_word_in_large_corpus(spark):
    words_expr = "concat(array_repeat('filler', 1100), array(if(id % 2 = 0, 'poor', 'fine'), if(id = 1, 'gem', 'it')))"
    reviews_df = spark.range(2000).selectExpr(
        f"{words_expr} AS words", "int(id % 2) AS label", "false AS is_test"
    )
    model = fit(reviews_df, hash_slots=1024)
    *_, previous_loss, final_loss = model.stages[-1].summary.objectiveHistory
    assert previous_loss == pytest.approx(final_loss, rel=1e-4)
    scores = collect_scores(
        score(
            model, make_df(spark, author=["rare", "unknown"], words=[["gem"], ["zyx"]])
        )
    )
    assert scores["rare"] > scores["unknown"]


def test_fit_raises_if_not_converged_within_max_iter(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(convergence.CONVERGENCE_PARAMS, "maxIter", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        sentiment.review_sentiment_model(spark, write_reviews(tmp_path))


@pytest.mark.parametrize(
    "page", [[], [review("Ana", 5, "fine")]], ids=["no reviews", "test reviews only"]
)
def test_scores_are_neutral_without_training_data(spark, tmp_path, page):
    source_dir = write_tables(
        tmp_path, bronze_raw_responses=[make_response(1, 5, "reviews", {"value": page})]
    )
    assert collect_sorted_rows(
        sentiment.product_sentiment_scores(spark, source_dir)
    ) == [(5, 1, 5, 0.5)] * len(page)


def test_pretrained_model_scores_reviews_without_truncation(spark, tmp_path):
    weights = {"výborný": 3.0, "awful": -3.0, "filler": 0.0}
    unknown_weight = 0.25
    max_tokens = 16
    model_dir = tiny_classifier.write(tmp_path / "model", weights, unknown_weight)
    source_dir = write_reviews(tmp_path / "raw")

    def compute_expected_score(words: list[str]) -> float:
        windows = [
            words[start : start + max_tokens]
            for start in range(0, len(words), max_tokens)
        ]
        logits = [
            sum(weights.get(word, unknown_weight) for word in window)
            for window in windows
        ]
        return sum(
            logistic(logit) * len(window) for logit, window in zip(logits, windows)
        ) / len(words)

    expected = {}
    for row in run_reference_query("silver_review", source_dir).to_pylist():
        text = " ".join(
            filter(
                None, [row["review_text"], *(row["pros"] or ()), *(row["cons"] or ())]
            )
        )
        if any(map(str.isalpha, text)):
            expected[row["author"]] = compute_expected_score(text.split())
    scores = collect_scores(
        sentiment.review_sentiment_pretrained(
            spark, source_dir, model_dir=model_dir, max_tokens=max_tokens
        )
    )
    assert scores == pytest.approx(expected, rel=1e-9)
    assert scores["late verdict"] > 0.5


def test_rejects_model_too_large_to_broadcast(spark, tmp_path, empty_dir, monkeypatch):
    monkeypatch.setattr(pretrained, "MAX_FILE_BYTES", 10)
    with pytest.raises(ValueError, match="at most 10"):
        sentiment.review_sentiment_pretrained(
            spark, empty_dir, model_dir=tiny_classifier.write(tmp_path / "m", {}, 0)
        )
