"""Exact deduplication of long substrings using a distributed merge sort of suffixes.

1. Extract each text's anchors (see `anchors`). Anchors with a unique seed cannot match and are discarded.
2. Each task sorts the suffixes at the remaining anchors and shuffles them as front-coded runs, bucketed by their
   first bytes. A suffix ends at its anchor's last window and carries its left context back to the first window.
3. A loser tree merges each bucket's runs into a partition of the suffix array, with the longest common prefix
   (LCP) of adjacent entries (see `suffix_runs`). The LCPs and left contexts identify duplicate windows.

Hashes only select and route suffixes; duplicates are confirmed by comparing bytes. To avoid skew from frequent
passages, identical suffixes within a task are resolved locally and sent once, and the windows of a hot seed are
routed individually by their full contents.
"""

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shelflake.functions.binding import evaluate_once
from shelflake.llm.anchors import Anchors, find_anchors, seed_length
from shelflake.llm.columns import text_or_empty, row_hash
from shelflake.llm.suffix_runs import front_code, merge_runs
from shelflake.llm.workers import (
    Batches,
    iter_tuples,
    flatten_bytes,
    split_batches,
    map_batches,
)
from shelflake.operators.joins import lookup_join
from shelflake.sources.scratch import materialize

# (row key, row hash tag, row number that is unique even for duplicate rows, byte offset in the text)
Origin = tuple[int, int, int, int]
# (row key, row hash tag, start offset, end offset)
Span = tuple[int, int, int, int]

_SUFFIXES_PER_SORT = 100_000
_ANCHORS_PER_BUCKET = 50_000
# An anchor is packed into one integer: its position, then its extent before and after in 16 bits each.
_MAX_REACH = 0xFFFF


def mark_repeats(
    documents: DataFrame, min_bytes: int = 200, *, crowded_above: int = 10_000
) -> DataFrame:
    """Add `repeats`: the maximal byte spans of `text` covered by duplicate substrings of at least `min_bytes`.

    Spans are sorted, with `start` and exclusive `end` as UTF-8 byte offsets. Every occurrence is marked, including
    overlapping ones and those within a single text. Matches never cross document boundaries. Seeds with more than
    `crowded_above` anchors are spread across buckets to reduce skew; this does not affect the result.

    Null, empty and short texts have no spans. Each row is a separate document even if its `doc_id` is null or
    duplicated, so duplicate rows match each other. An existing `repeats` column is replaced, and other columns
    pass through unchanged. Empty input produces empty output.
    """
    marked = _with_repeats(documents, min_bytes, crowded_above)
    return marked.select(
        F.col("row").withField("repeats", F.col("repeats")).alias("row")
    ).select("row.*")


def remove_repeats(
    documents: DataFrame, min_bytes: int = 200, *, crowded_above: int = 10_000
) -> DataFrame:
    """Remove the spans found by `mark_repeats` from `text`, including any partially covered characters.

    A document is dropped if removal leaves only whitespace. Documents without repeats pass through unchanged,
    even if their text is null or empty. The output has the same columns as the input.
    """
    no_repeats = F.size("repeats") == 0
    deduped = bytes_outside(
        F.col("row.text"), F.col("repeats"), whole_characters=True
    ).cast("string")
    texts = F.when(no_repeats, F.array("row.text")).otherwise(
        F.filter(F.array(deduped), lambda x: x.rlike(r"\S"))
    )
    cleaned = _with_repeats(documents, min_bytes, crowded_above).select(
        "row", F.explode(texts).alias("text")
    )
    return cleaned.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def bytes_outside(
    text: Column, spans: Column, *, whole_characters: bool = False
) -> Column:
    """Return the UTF-8 bytes of `text` not covered by any span. Null text is treated as empty."""

    def concat_gaps(data: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            if whole_characters:
                start = _find_char_boundary(data, start, 1)
                end = _find_char_boundary(data, end, -1)
            return F.substring(data, start + 1, end - start).cast("string")

        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        return F.concat_ws("", F.zip_with(starts, ends, extract_gap)).cast("binary")

    return evaluate_once(F.coalesce(text, F.lit("")).cast("binary"), concat_gaps)


def _find_char_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Return the nearest offset in `direction` that does not point to a UTF-8 continuation byte."""
    positions = [offset + direction * distance for distance in range(4)]
    continuation = (F.lit(b"\x80"), F.lit(b"\xbf"))
    return F.coalesce(
        *(
            F.when(~F.substring(data, i + 1, 1).between(*continuation), i)
            for i in positions
        ),
        offset,
    )


def _with_repeats(documents: DataFrame, window: int, crowded_above: int) -> DataFrame:
    """Return each document as a `row` struct alongside its `repeats` spans."""
    if not 1 <= window <= _MAX_REACH:
        raise ValueError(f"min_bytes must be between 1 and {_MAX_REACH}.")
    join_key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("key")
    texts = documents.select(join_key, text_or_empty("text").alias("text"))
    anchors = materialize(
        map_batches(texts, _extract_anchors, "key long, seed long, anchor long", window)
    )
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(2 * n_partitions, anchors.count() // _ANCHORS_PER_BUCKET)

    repeated_seeds = anchors.groupBy("seed").count().filter("count > 1")
    candidates = (
        lookup_join(anchors, repeated_seeds, ["seed"], "inner")
        .groupBy("key")
        .agg(
            F.expr(
                f"collect_set(if(count > {crowded_above}, -anchor, anchor)) AS anchors"
            )
        )
    )
    # Both joins use the same document columns and join key, so Spark shuffles the texts only once.
    aliases = [f"c{i}" for i in range(len(documents.columns))]
    text_name = aliases[[name.lower() for name in documents.columns].index("text")]
    keyed = documents.select(join_key, row_hash(documents), "*").toDF(
        "key", "tag", *aliases
    )
    run_schema = "bucket long, is_settled boolean, data binary"
    runs = map_batches(
        keyed.join(candidates, "key"),
        _sort_suffixes,
        run_schema,
        text_name,
        window,
        n_buckets,
    )
    shuffled_runs = runs.repartition("bucket").sortWithinPartitions("bucket")
    spans = map_batches(
        shuffled_runs,
        _merge_buckets,
        "key long, tag long, start long, end long",
        window,
    )
    per_row = spans.groupBy("key", "tag").agg(
        F.expr("collect_set(struct(int(start), int(end))) AS spans")
    )
    per_key = per_row.groupBy("key").agg(
        F.expr("map_from_entries(collect_list(struct(tag, spans))) AS spans")
    )
    row_spans = F.coalesce(
        F.expr("spans[tag]").cast("array<struct<start: int, end: int>>"), F.array()
    )
    row = F.struct(
        *(
            F.col(name).alias(original)
            for name, original in zip(aliases, documents.columns)
        )
    )
    return keyed.join(per_key, "key", "left").select(
        row.alias("row"), evaluate_once(row_spans, _merge_spans).alias("repeats")
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans by sorting starts and ends separately and splitting at gaps."""

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        new_starts = F.filter(
            starts, lambda start, i: (i == 0) | (F.get(ends, i - 1) < start)
        )
        new_ends = F.filter(
            ends, lambda end, i: (i == F.size(ends) - 1) | (end < F.get(starts, i + 1))
        )
        return F.zip_with(
            new_starts,
            new_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    return evaluate_once(
        F.struct(starts.alias("starts"), ends.alias("ends")), merge_sorted_bounds
    )


def _extract_anchors(batches: Batches, window: int) -> Batches:
    for batch in batches:
        chunk_iter = find_anchors(*flatten_bytes(batch["text"]), window)
        while chunks := list(islice(chunk_iter, 32)):
            anchors = Anchors(*map(np.concatenate, zip(*chunks)))
            packed = anchors.position << 32 | anchors.before << 16 | anchors.after
            keys = batch["key"].take(anchors.text_no)
            yield pa.record_batch(
                {"key": keys, "seed": anchors.seed.view(np.int64), "anchor": packed}
            )


def _sort_suffixes(
    batches: Batches, text_name: str, window: int, n_buckets: int
) -> Batches:
    """For every `_SUFFIXES_PER_SORT` suffixes, emit one sorted run per bucket and any locally resolved spans."""
    suffixes = _iter_suffixes(batches, text_name, window)
    while True:
        origins_by_context = defaultdict(list)
        for context, origin in islice(suffixes, _SUFFIXES_PER_SORT):
            origins_by_context[context].append(origin)
        if not origins_by_context:
            return
        buckets, local_spans = defaultdict(list), []
        for (suffix, left_context, route_bytes), origins in sorted(
            origins_by_context.items(), key=itemgetter(0)
        ):
            buckets[xxh3_64_intdigest(suffix[:route_bytes]) % n_buckets].append(
                (suffix, (left_context, *origins[0]))
            )
            if len(set(origins)) > 1:
                local_spans += [
                    (key, tag, pos - len(left_context), pos + len(suffix))
                    for key, tag, _, pos in origins
                ]
        messages = [
            (bucket, False, front_code(entries)) for bucket, entries in buckets.items()
        ]
        if local_spans:
            messages.append(
                (
                    local_spans[0][1] % n_buckets,
                    True,
                    _merge_adjacent_spans(local_spans),
                )
            )
        bucket_ids, is_resolved, payloads = zip(*messages)
        compressor = zstandard.ZstdCompressor()
        data = [compressor.compress(pickle.dumps(payload)) for payload in payloads]
        yield pa.record_batch(
            {"bucket": bucket_ids, "is_settled": is_resolved, "data": data}
        )


def _iter_suffixes(
    batches: Batches, text_name: str, window: int
) -> Iterator[tuple[tuple[bytes, bytes, int], Origin]]:
    """Yield ((suffix, left context, routing prefix length), origin) pairs. Negative anchors indicate hot seeds."""
    seed_bytes = seed_length(window)
    row_numbers = count(TaskContext.get().partitionId() << 32)
    for batch in split_batches(batches, text_name):
        texts = batch[text_name].cast(pa.large_binary()).fill_null(b"").to_pylist()
        for (key, tag), text, anchors in zip(
            iter_tuples([batch], "key", "tag"), texts, batch["anchors"]
        ):
            row_no = next(row_numbers)
            for anchor in anchors.values.to_numpy().tolist():
                packed = abs(anchor)
                pos = packed >> 32
                start = pos - (packed >> 16 & _MAX_REACH)
                end = pos + (packed & _MAX_REACH)
                if end > len(text):
                    # This anchor belongs to a longer text with the same ID.
                    continue
                if anchor > 0:
                    yield (text[pos:end], text[start:pos], seed_bytes), (
                        key,
                        tag,
                        row_no,
                        pos,
                    )
                else:
                    for pos in range(start, end - window + 1):
                        yield (text[pos : pos + window], b"", window), (
                            key,
                            tag,
                            row_no,
                            pos,
                        )


def _merge_buckets(batches: Batches, window: int) -> Batches:
    messages = iter_tuples(
        split_batches(batches, "data"), "bucket", "is_settled", "data"
    )
    for _, bucket in groupby(messages, itemgetter(0)):
        runs, spans = [], []
        for _, is_resolved, data in bucket:
            payload = pickle.loads(zstandard.decompress(data))
            if is_resolved:
                spans += payload
            else:
                runs.append(payload)
        if runs:
            spans += _find_repeated_spans(merge_runs(runs), window)
        if spans:
            yield pa.record_batch(
                dict(
                    zip(
                        ("key", "tag", "start", "end"),
                        zip(*_merge_adjacent_spans(spans)),
                    )
                )
            )


def _find_repeated_spans(
    suffix_array: Iterable[tuple[int, bytes, tuple]], window: int
) -> list[Span]:
    """For each suffix, return the span covering its windows that also occur in another suffix.

    Two windows starting `shift` bytes before their anchors are equal if their suffixes lie in one suffix array
    interval with adjacent LCPs of at least `window - shift`, and their left contexts share the last `shift` bytes.
    Rows with the same ID receive each other's anchors, so a window can appear twice and must not match itself.
    """
    lcps, lengths, payloads = zip(
        *((lcp, len(suffix), payload) for lcp, suffix, payload in suffix_array)
    )
    left_contexts, keys, tags, row_numbers, positions = zip(*payloads)
    lcps = np.array(lcps)
    min_shift = window - np.array(lengths)
    max_shift = np.array(list(map(len, left_contexts)))
    left_ranks, left_lcps = _rank_reversed_prefixes(left_contexts, int(max_shift.max()))
    origin_to_id = {}
    origin_ids = np.array(
        [
            origin_to_id.setdefault(pair, len(origin_to_id))
            for pair in zip(row_numbers, positions)
        ]
    )

    min_match_shift = np.full(len(left_contexts), window)
    max_match_shift = np.full(len(left_contexts), -1)
    for shift in range(max_shift.max() + 1):
        active = np.flatnonzero((min_shift <= shift) & (shift <= max_shift))
        group_keys = (
            np.cumsum(lcps < window - shift)[active] << 32
            | np.cumsum(left_lcps < shift)[left_ranks[active]]
        )
        _, first_idx, group_ids = np.unique(
            group_keys, return_index=True, return_inverse=True
        )
        has_other_origin = (
            np.bincount(
                group_ids,
                origin_ids[active] != origin_ids[active[first_idx]][group_ids],
            )
            > 0
        )
        duplicates = active[has_other_origin[group_ids]]
        min_match_shift[duplicates] = np.minimum(min_match_shift[duplicates], shift)
        max_match_shift[duplicates] = shift
    matches = zip(
        keys, tags, positions, max_match_shift.tolist(), min_match_shift.tolist()
    )
    return [
        (key, tag, pos - high, pos - low + window)
        for key, tag, pos, high, low in matches
        if high >= 0
    ]


def _rank_reversed_prefixes(
    left_contexts: Iterable[bytes], max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rank of each reversed, zero-padded left context, and their LCP array in rank order."""
    padded = np.array(
        [context[::-1] for context in left_contexts], f"S{max_length + 1}"
    )
    order = np.argsort(padded)
    sorted_bytes = padded[order].view(np.uint8).reshape(len(order), -1)
    mismatches = sorted_bytes[1:] != sorted_bytes[:-1]
    mismatches[:, -1] = True
    return np.argsort(order), np.concatenate([[0], mismatches.argmax(axis=1)])


def _merge_adjacent_spans(spans: Iterable[Span]) -> list[Span]:
    merged = []
    for key, tag, start, end in sorted(spans):
        if merged and merged[-1][:2] == (key, tag) and start <= merged[-1][3]:
            merged[-1] = (key, tag, merged[-1][2], max(end, merged[-1][3]))
        else:
            merged.append((key, tag, start, end))
    return merged
