"""Tests that each corpus pipeline stage removes only the test data it targets."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelflake.llm.jobs import BYTE_TOKENIZER
from shelflake.llm.tokenization import ID_TYPE
from shelflake.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    Rows,
    documents,
    reference_token_ids,
    generate_text,
)

ITEM = generate_text(100, 20)
PASSAGE = generate_text(101, 55)
CLEAN_DOCS = {
    1: generate_text(1, 300),
    2: generate_text(2, 20_000),
    None: generate_text(3, 40),
}
CORPUS = [
    *CLEAN_DOCS.items(),
    *((10, None), (11, ""), (12, "buy now " * 50)),
    *((1, CLEAN_DOCS[1]), (20, CLEAN_DOCS[1]), (21, f"{CLEAN_DOCS[1]} and more")),
    *(
        (30, f"{generate_text(30, 20)}.{PASSAGE}"),
        (31, f"{PASSAGE}!{generate_text(31, 20)}"),
    ),
    (40, f"{generate_text(40, 50)} {ITEM} {generate_text(41, 50)}"),
]


def write_source(spark, source_dir, corpus: Rows) -> str:
    docs_df = documents(spark, corpus).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{source_dir}/documents.parquet")
    documents(spark, [(1, ITEM)]).selectExpr("doc_id AS item_id", "text").write.parquet(
        f"{source_dir}/benchmark.parquet"
    )
    return str(source_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    source_dir = write_source(spark, tmp_path, CORPUS)
    docs_df = input_df = spark.read.parquet(f"{source_dir}/documents.parquet")
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, source_dir))
        assert docs_df.dtypes == input_df.dtypes
        rows = docs_df.collect()
        assert all(row.n_chars == len(row.text) for row in rows)
        doc_ids_by_stage.append(sorted(row.doc_id or 0 for row in rows))
    assert doc_ids_by_stage == [
        [0, 1, 1, 2, 20, 21, 30, 31, 40],
        [0, 1, 2, 30, 31, 40],
        [0, 1, 2, 30, 31, 40],
        [0, 1, 2, 30, 31],
    ]

    expected_texts = {
        **CLEAN_DOCS,
        30: f"{generate_text(30, 20)}.",
        31: f"!{generate_text(31, 20)}",
    }
    packed_ids = {doc_id: [] for doc_id in expected_texts}
    for piece in sorted(
        corpus_pipeline.pack_sequences(spark, docs_df, source_dir).collect(),
        key=lambda row: row.start,
    ):
        packed_ids[piece.doc_id] += np.frombuffer(piece.ids, ID_TYPE).tolist()
    assert list(packed_ids.values()) == [
        [*ids, 1]
        for ids in reference_token_ids(BYTE_TOKENIZER, list(expected_texts.values()))
    ]


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.apply_quality_rules, [-5, -4, -3, -2, -1, None]),
        (corpus_pipeline.drop_near_duplicates, [900]),
        (corpus_pipeline.cut_repeated_passages, [900, 900]),
        (corpus_pipeline.drop_benchmark_leaks, []),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, stage, dropped):
    result_df = stage(
        spark, documents(spark, EDGE_CASE_ROWS), write_source(spark, tmp_path, [])
    ).select("doc_id", "text")
    actual = Counter(map(tuple, result_df.collect()))
    assert actual <= Counter(EDGE_CASE_ROWS)
    assert [
        doc_id for doc_id, _ in (Counter(EDGE_CASE_ROWS) - actual).elements()
    ] == dropped


@pytest.mark.parametrize(
    "corpus", [[], [(None, None)]], ids=["no rows", "no good rows"]
)
def test_corpus_without_valid_documents_returns_no_pieces(spark, tmp_path, corpus):
    assert (
        corpus_pipeline.run(spark, write_source(spark, tmp_path, corpus)).collect()
        == []
    )
