"""Five-stage pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py --source <folder> --output <new folder>

Each stage consumes the output of the previous one. All stages except the last preserve the input columns, including
any extra ones. Empty input produces empty output. See the operators in `shelflake.llm` for details.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.llm import (
    decontamination,
    near_duplicates,
    packing,
    quality,
    suffix_dedup,
)
from shelflake.llm.jobs import (
    BYTE_TOKENIZER,
    CONTEXT_TOKENS,
    END_ID,
    MIN_REPEAT_BYTES,
    quality_rules,
    read_table,
)
from shelflake.llm.tokenization import Vocabulary
from shelflake.session import build_session
from shelflake.sources.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Rules use only the row's own text.

    If the source folder has a `labels` table, one rule checks for words learned from its toxic documents.
    """
    return quality.drop_low_quality(docs, quality_rules(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping the lowest id in each cluster.

    Duplicate rows are reduced to one. Documents with no words or no id are not clustered.
    """
    return near_duplicates.drop_near_duplicates(
        docs, near_duplicates.SimilarityConfig(shingle_words=5, min_percent=80)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and recompute `n_chars`.

    Documents left empty are dropped, including duplicate rows of that length. Null and empty input texts pass through.
    """
    # The texts are shuffled only once, provided that every input column is also used downstream.
    deduped_df = suffix_dedup.remove_repeats(docs.drop("n_chars"), MIN_REPEAT_BYTES)
    return deduped_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *(f"`{name}`" for name in docs.columns)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Each row's text is checked independently."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences. A null text produces only the end token.

    Returns one row per document chunk, with its token `ids` and its `offset` within sequence `sequence_id`.
    """
    vocabulary = Vocabulary.load(BYTE_TOKENIZER, end_id=END_ID)
    return packing.unpack_pieces(
        packing.pack_documents(docs, vocabulary, CONTEXT_TOKENS)
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source folder's `documents` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "--source",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.source).write.parquet(arguments.output)
