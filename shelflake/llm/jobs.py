"""Jobs that run each corpus operator on a full table in a source directory and return a compact report.

Reports contain sizes and checksums instead of text and token ids, so runs or copies can be compared cheaply.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.llm import (
    abuse_words,
    chat,
    decontamination,
    near_duplicates,
    packing,
    quality,
    sharding,
    suffix_dedup,
    token_counts,
    token_store,
    warc,
)
from shelflake.llm.columns import text_or_empty
from shelflake.llm.tokenization import Vocabulary
from shelflake.sources import filesystem
from shelflake.sources.scratch import create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
CONTEXT_TOKENS = 2048
MIN_REPEAT_BYTES = 200
N_SHARDS = 24

_QUALITY_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
# A document's stored size is its text plus a 64-bit id.
_ID_BYTES = 8


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from the source directory."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def store_tokens(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip all documents through a token store and report `doc_id`, `start`, `n_tokens` and `ids_crc32`."""
    store_dir = output_dir or create_scratch_folder(spark, "tokens")
    vocabulary = Vocabulary.load(WORD_TOKENIZER, end_id=END_ID)
    token_store.write_token_store(
        read_table(spark, source_dir, "documents"), store_dir, vocabulary
    )
    stored_tokens = token_store.read_token_store(spark, store_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove duplicate substrings of 200+ bytes and report per-document stats and a digest of the remaining text."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return suffix_dedup.mark_repeats(documents, MIN_REPEAT_BYTES).select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        F.expr(
            "aggregate(repeats, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(suffix_dedup.bytes_outside(F.col("text"), F.col("repeats")), 256).alias(
            "kept_sha256"
        ),
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per matching document and benchmark item, with the similarity and word offset."""
    documents, benchmark = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(documents, benchmark)


def token_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the exact histogram of document lengths in tokens, with totals, quantiles and truncated totals."""
    vocabulary = Vocabulary.load(BYTE_TOKENIZER)
    return token_counts.length_histogram(
        read_table(spark, source_dir, "documents"), vocabulary
    )


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and report the position of each document chunk."""
    vocabulary = Vocabulary.load(BYTE_TOKENIZER, end_id=END_ID)
    sequences = packing.pack_documents(
        read_table(spark, source_dir, "documents"), vocabulary, CONTEXT_TOKENS
    )
    return packing.unpack_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster documents at 80% word-bigram Jaccard similarity: `doc_id`, `n_shingles`, `component_id`, `kept`."""
    similarity = near_duplicates.SimilarityConfig(shingle_words=2, min_percent=80)
    return near_duplicates.find_near_duplicates(
        read_table(spark, source_dir, "documents"), similarity
    )


def archive_pages(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip all pages through WARC files and report each page's payload size, digest and record type."""
    archive_dir = output_dir or create_scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, source_dir, "pages"), archive_dir)
    records = warc.resolve_records(
        warc.read_archives(spark, archive_dir)
    ).withColumnRenamed("refers_to_page", "refers_to")
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "is_intact",
    )


def quality_rules(spark: SparkSession, source_dir: str) -> tuple[quality.Rule, ...]:
    """The default rules and, if the source folder has `labels`, an abuse rule learned from its toxic documents."""
    if not filesystem.exists(spark, f"{source_dir}/labels.parquet"):
        return quality.DEFAULT_RULES
    documents, labels = (
        read_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    return (
        *quality.DEFAULT_RULES,
        abuse_words.abuse_rule(abuse_words.learn_abuse_words(documents, labels)),
    )


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's basic metrics, whether it fails a base rule, and whether it passes all rules."""
    documents = read_table(spark, source_dir, "documents")
    results = quality.evaluate_quality_rules(
        documents, quality_rules(spark, source_dir), report=_QUALITY_MEASURES
    )
    base_failures = F.array(*(rule.rejects(results) for rule in quality.BASE_RULES))
    base_failed = F.array_contains(base_failures, True).alias("base_failed")
    return results.select(
        "doc_id", *_QUALITY_MEASURES, base_failed, F.isnull("rejected_by").alias("kept")
    )


def shard_plan(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip all documents through 24 shards balanced by row count and report size, checksum and position.

    `law` is the balancing strategy. `grown_shard` is null, since adding a shard would reassign every row.
    """
    shard_dir = output_dir or f"{create_scratch_folder(spark, 'shards')}/documents"
    sharded = sharding.assign_shards(
        read_table(spark, source_dir, "documents"), N_SHARDS
    )
    sharding.write_shards(sharded, shard_dir)
    text = text_or_empty("text").cast("binary")
    return (
        spark.read.schema(sharded.schema)
        .parquet(shard_dir)
        .withColumns(
            {
                "size": F.length(text).cast("long") + _ID_BYTES,
                "text_crc32": F.crc32(text),
            }
        )
        .selectExpr(
            "doc_id",
            "size",
            "text_crc32",
            "'rows' AS law",
            "shard",
            "slot",
            "int(NULL) AS grown_shard",
        )
    )


def chat_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build one training example per assistant reply across all conversations."""
    return chat.expand_replies(read_table(spark, source_dir, "conversations"))


def audit_chat_formatting(
    turns: DataFrame, template: chat.ChatTemplate = chat.ChatTemplate()
) -> DataFrame:
    """Format conversations, then parse the examples to summarize each conversation's turns and trainable text.

    `turns_sha256` hashes the role and text of every turn, each followed by a newline. `loss_chars` and
    `loss_sha256` cover the trainable text of all examples, in order, and `formatted_chars` is the total length of
    the examples. Each turn with a null `conv_id` gets its own row.
    """
    short_examples, other_examples = chat.expand_replies_by_length(
        turns, template, keep_unanswered=True
    )
    short_parsed = _parse_examples(short_examples, template)
    other_parsed = _parse_examples(other_examples, template)
    return (
        _aggregate_by_conversation(short_parsed)
        .unionByName(
            _aggregate_by_conversation(other_parsed.filter("conv_id IS NOT NULL"))
        )
        .unionByName(
            other_parsed.filter("conv_id IS NULL").withColumn(
                "trained", F.col("trained.text")
            )
        )
        .selectExpr(
            *("conv_id", "n_turns", "turns_sha256"),
            "bigint(length(trained)) AS loss_chars",
            "sha2(trained, 256) AS loss_sha256",
            "formatted_chars",
        )
    )


def _parse_examples(examples: DataFrame, template: chat.ChatTemplate) -> DataFrame:
    """Summarize each example and extract its trainable text. Context is dropped so only replies are sorted later."""
    lines = F.expr(
        r"concat_ws('', transform(parsed, turn -> concat(turn.role, '\n', turn.text, '\n')))"
    )
    return examples.withColumn(
        "parsed", F.when(F.col("is_last"), template.parse(F.col("text")))
    ).select(
        "conv_id",
        F.array_size("parsed").cast("long").alias("n_turns"),
        F.when(F.col("is_last"), F.sha2(lines, 256)).alias("turns_sha256"),
        F.struct("example_no", chat.trainable_text(template).alias("text")).alias(
            "trained"
        ),
        F.length("text").alias("formatted_chars"),
    )


def _aggregate_by_conversation(examples: DataFrame) -> DataFrame:
    return examples.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.concat_ws("", F.sort_array(F.collect_list("trained"))["text"]).alias(
            "trained"
        ),
        F.sum("formatted_chars").alias("formatted_chars"),
    )
