"""Detect benchmark contamination by comparing item shingles with item-sized sliding windows over each document.

Every document shingle is looked up in an inverted index of item shingles. A window can only reach the similarity
threshold if it contains that fraction of the item's weight, so regions with less matching weight are pruned without
false negatives. In the remaining regions, the window at every word offset is compared with the item exactly. If the
full item does not match, the search is repeated for each of its parts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.llm.columns import text_or_empty, row_hash
from shelflake.operators.joins import broadcast_if_small, lookup_join
from shelflake.sources.scratch import materialize

# A part is half the length of an item, clamped to these bounds. Shorter parts would match common phrases.
_MIN_PART_WORDS = 11
_MAX_PART_WORDS = 47


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 3,
    min_similarity: float = 0.5,
    min_item_words: int = 5,
) -> DataFrame:
    """Return one row per matching document and benchmark item: `doc_id`, `item_id`, `similarity` and `word_start`.

    Words are lowercased alphanumeric sequences. `similarity` is the weighted Jaccard similarity between the
    shingle sets of the item and the best-matching document window of the same length, which begins at
    `word_start`. Ties resolve to the earliest window, and windows may be truncated at either end of the document.
    Shingles are weighted by character length, so sequences of short function words contribute less.

    Every copy that reaches `min_similarity` is found, however it was edited. Items shorter than `min_item_words`
    words are skipped, since they occur by chance in any large corpus.

    If a document does not match the full item, it is compared with each part of the item: every contiguous span
    of half its length, clamped to 11-47 words. `similarity` and `word_start` then refer to the best-matching part.

    Null and empty texts never match, and texts are searched in full. Ids may be null or duplicated: rows with the
    same id and text are reported once. Other columns are ignored. If either input is empty, so is the result.
    """
    if shingle_words < 1 or min_item_words < 2 or min_similarity <= 0:
        raise ValueError(
            "Shingles need at least one word and items two, and the similarity must be positive."
        )
    items = materialize(
        benchmark.select(
            "item_id", _extract_words(text_or_empty("text")).alias("words")
        )
        .filter(F.size("words") >= min_item_words)
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "words"))
    )
    texts = documents.select(
        row_hash(documents).alias("tag"), "doc_id", text_or_empty("text").alias("text")
    )
    candidates = materialize(
        _find_candidate_regions(texts, items, shingle_words, min_similarity)
    )
    regions = materialize(
        texts.join(broadcast_if_small(candidates.select("tag")), "tag", "left_semi")
        .join(
            candidates.groupBy("tag").agg(
                F.expr("collect_list(struct(item, origin, length)) AS found")
            ),
            "tag",
        )
        .select("tag", "doc_id", "found", _extract_words(F.col("text")).alias("words"))
        .select("tag", "doc_id", "words", F.inline("found"))
        .withColumn("words", F.expr("slice(words, origin + 1, 2 * length)"))
    )
    full_items = _with_shingles(items, shingle_words).select(
        "item", "item_id", F.col("shingles").alias("wanted")
    )
    full_matches = materialize(
        _find_best_matches(regions, full_items, shingle_words, min_similarity)
    )
    unmatched = regions.join(full_matches, ["tag", "item"], "left_anti")
    partial_matches = _find_best_matches(
        unmatched, _split_items(items, shingle_words), shingle_words, min_similarity
    )
    return full_matches.unionByName(partial_matches).drop("tag", "item")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the rows that `find_leaks` flags with the given options, leaving all columns unchanged."""
    # Use the row hash as a surrogate key, since the original ids may be null or duplicated.
    keyed_docs = documents.select(row_hash(documents).alias("doc_id"), "text")
    leaked_ids = broadcast_if_small(
        materialize(
            find_leaks(keyed_docs, benchmark, **options).select("doc_id").distinct()
        )
    )
    return documents.join(
        leaked_ids, row_hash(documents) == leaked_ids["doc_id"], "left_anti"
    )


def _find_candidate_regions(
    texts: DataFrame, items: DataFrame, shingle_words: int, min_similarity: float
) -> DataFrame:
    """Find regions (`tag`, `origin`) that share enough shingle weight with an `item` to contain a match.

    Regions start at every multiple of the item's `length` in words and are twice that long, so each fully contains
    every window that starts in its first half. Duplicate shingles and hash collisions can only add candidates.
    """
    shingle_sizes = items.agg(
        F.collect_set(F.least(F.size("words"), F.lit(shingle_words)))
    ).first()[0] or [shingle_words]
    min_part_weight = F.min(_shingle_weight(F.array_distinct("wanted"))).alias(
        "least_weight"
    )
    shingle_index = (
        _with_shingles(items, shingle_words)
        .join(
            _split_items(items, shingle_words).groupBy("item").agg(min_part_weight),
            "item",
        )
        .select(
            "item",
            "length",
            "least_weight",
            "words",
            F.posexplode("shingles").alias("at", "shingle"),
        )
        .select(
            "item",
            "length",
            "least_weight",
            _shingle_hash(shingle_words).alias("key"),
            F.length("shingle").alias("weight"),
        )
        .distinct()
    )
    doc_shingles = (
        texts.select("tag", _extract_words(F.col("text")).alias("words"))
        .withColumn(
            "at",
            F.explode(
                F.sequence(
                    F.lit(0), F.greatest(F.size("words") - min(shingle_sizes), F.lit(0))
                )
            ),
        )
        .select(
            "tag",
            "at",
            F.explode(F.array(*map(_shingle_hash, shingle_sizes))).alias("key"),
        )
    )
    return (
        doc_shingles.join(broadcast_if_small(materialize(shingle_index)), "key")
        .withColumn(
            "origin",
            F.expr("explode(array(at - at % length, at - at % length - length))"),
        )
        .filter("origin >= 0")
        .groupBy("tag", "item", "origin", "length")
        .agg((F.sum("weight") / F.min("least_weight")).alias("share"))
        .filter(F.col("share") >= min_similarity)
        .drop("share")
    )


def _find_best_matches(
    regions: DataFrame, targets: DataFrame, shingle_words: int, min_similarity: float
) -> DataFrame:
    """Return the window most similar to the `wanted` shingles per document and item, if it meets `min_similarity`."""
    # In a document's first region, negative offsets cover windows truncated by the start of the document.
    offsets = F.expr(
        "sequence(if(origin = 0, 1 - span, 0), least(length, size(shingles)) - 1)"
    )
    similarity = _shingle_weight(
        F.array_intersect("found", "wanted")
    ) / _shingle_weight(F.array_union("found", "wanted"))
    return (
        lookup_join(
            regions.withColumn("shingles", _shingles(shingle_words)).drop("words"),
            targets,
            ["item"],
            "inner",
        )
        .withColumns({"span": F.size("wanted"), "wanted": F.array_distinct("wanted")})
        .filter(
            _shingle_weight(F.array_intersect("shingles", "wanted"))
            / _shingle_weight(F.col("wanted"))
            >= min_similarity
        )
        .withColumn("shift", F.explode(offsets))
        .withColumn(
            "found",
            F.expr("slice(shingles, greatest(shift, 0) + 1, span + least(shift, 0))"),
        )
        .withColumn("earliness", F.expr("-origin - greatest(shift, 0)"))
        .groupBy("tag", "doc_id", "item", "item_id")
        .agg(F.max(F.struct(similarity.alias("similarity"), "earliness")).alias("best"))
        .filter(F.col("best.similarity") >= min_similarity)
        .selectExpr(
            "tag",
            "item",
            "doc_id",
            "item_id",
            "best.similarity",
            "-best.earliness AS word_start",
        )
    )


def _split_items(items: DataFrame, shingle_words: int) -> DataFrame:
    """Split items into overlapping parts, with shingles in `wanted`. Items too short to split yield one part."""
    part_length = f"least(greatest(int(length DIV 2), {_MIN_PART_WORDS}), {_MAX_PART_WORDS}, length)"
    return (
        _with_shingles(items, shingle_words)
        .withColumn("span", F.expr(f"greatest({part_length} - {shingle_words} + 1, 1)"))
        .withColumn("at", F.expr("explode(sequence(0, size(shingles) - span))"))
        .withColumn("wanted", F.expr("slice(shingles, at + 1, span)"))
        .drop("words", "length", "shingles", "span", "at")
    )


def _with_shingles(items: DataFrame, size: int) -> DataFrame:
    return items.withColumn("length", F.size("words")).withColumn(
        "shingles", _shingles(size)
    )


def _shingle_hash(size: int) -> Column:
    """Hash up to `size` elements of `words`, starting at index `at`."""
    return F.xxhash64(*(F.get("words", F.col("at") + offset) for offset in range(size)))


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _shingles(size: int) -> Column:
    """Return all `size`-word shingles of `words` in order, capping the shingle size at the item's `length`."""
    width = F.least(F.col("length"), F.lit(size))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))
    return F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice("words", start + 1, width))
    )


def _shingle_weight(shingles: Column) -> Column:
    return F.length(F.concat_ws("", shingles))
