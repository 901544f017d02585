"""Cluster near-duplicate documents using circulant MinHash, LSH banding and exact Jaccard verification.

Exact duplicates are first reduced to one representative. Documents with the same band key share a bucket, whose
leader is its minimum id. Buckets with the same leader form a candidate group, which is verified in two passes
without enumerating all pairs:

1. Compare every member with the leader. This connects almost all of a large near-duplicate cluster.
2. Compare only the members outside the group's largest component with the rest of the group.

The resulting components match those of an all-pairs comparison within each bucket. Both passes split candidate
groups into tiles of bounded size, and each tile emits only the edges that merge separate components.
"""

import hashlib
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflake.llm.columns import select_id_and_text, row_hash
from shelflake.llm.minhash import (
    CirculantMinHash,
    build_shingles,
    find_spanning_edges,
    words_of,
)
from shelflake.llm.workers import Batches, iter_tuples, split_batches, map_batches
from shelflake.operators.graphs import connected_components
from shelflake.operators.joins import broadcast_if_small, lookup_join
from shelflake.sources.scratch import materialize

# A tile pairs a block of probes with a block of members. Block weight is shingle count plus a per-document overhead.
_BLOCK_WEIGHT = 100_000
_DOCUMENT_WEIGHT = 100
# When probes are few and cheap to replicate, smaller member blocks balance the load better across tasks.
_SMALL_BLOCK_WEIGHT = 10_000
_EDGES_PER_BATCH = 50_000

_get_hasher = lru_cache(maxsize=1)(CirculantMinHash)


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Documents match if their word-shingle Jaccard similarity is at least `min_percent`.

    A pair with similarity s shares no band with probability (1 - s ** band_rows) ** n_bands. With the defaults,
    the false negative rate is one in four million at exactly 80% and one in 10 ** 16 at 90%. Lower thresholds
    require fewer rows per band.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_bands: int = 50
    band_rows: int = 6
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shingle_words, self.n_bands, self.band_rows) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "Sizes must be positive, and min_percent must be between 1 and 100."
            )


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return one row per document: `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the minimum id in the connected component, and the document with that id is marked `kept`.
    Texts are compared in full after lowercasing ASCII letters and splitting on ASCII whitespace.

    Documents with no words, null text or a null id never match and are kept. Duplicate rows get the same result.
    Different texts with the same id count as one document, which can match through any of them. Other columns
    are ignored, and empty input yields no rows.
    """
    texts = select_id_and_text(documents).withColumn(
        "text", F.col("text").cast("binary")
    )
    schema = "doc_id long, n_shingles long, digest binary, bands array<long>"
    signatures = materialize(
        map_batches(texts, _compute_signatures, schema, similarity)
    )
    by_digest = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0").groupBy(
        "digest"
    )
    unique_docs = by_digest.agg(
        *map(
            F.expr,
            (
                "min(doc_id) AS doc_id",
                "min(n_shingles) AS size",
                "first(bands) AS bands",
            ),
        )
    )
    components = _find_components(
        materialize(_build_candidate_groups(unique_docs)), texts, similarity
    )

    doc_nodes = lookup_join(
        signatures.drop("bands"),
        by_digest.agg(F.min("doc_id").alias("node")),
        ["digest"],
    )
    component_id = "if(doc_id IS NULL, NULL, coalesce(component, node, doc_id))"
    # Fill null join keys to avoid skew: otherwise all documents without words would be shuffled to one task.
    return lookup_join(
        doc_nodes.withColumn("node", F.coalesce("node", "doc_id")), components, ["node"]
    ).selectExpr(
        "doc_id",
        "n_shingles",
        f"{component_id} AS component_id",
        f"doc_id <=> {component_id} AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as `kept`, leaving all columns unchanged.

    Rows with the same id and text are deduplicated by keeping the one with the lowest hash over all columns.
    """
    doc_flags = materialize(
        find_near_duplicates(documents, similarity).select("doc_id", "kept")
    )
    id_stats = doc_flags.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    ids_to_dedup = materialize(id_stats.filter("NOT kept OR n_rows > 1"))
    rows = documents.select(
        "doc_id", row_hash(documents).alias("tag"), F.struct("*").alias("row")
    )
    deduped = lookup_join(
        rows, broadcast_if_small(ids_to_dedup), ["doc_id"], "left_anti"
    ).select("row")
    duplicate_ids = ids_to_dedup.filter("kept")
    if not duplicate_ids.isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("doc_id", "tag").orderBy(F.xxhash64(F.to_json("row")))
        )
        duplicate_rows = lookup_join(
            rows, broadcast_if_small(duplicate_ids), ["doc_id"], "left_semi"
        )
        deduped = deduped.union(
            duplicate_rows.withColumn("place", row_number)
            .filter("place = 1")
            .select("row")
        )
    return deduped.select("row.*")


def _build_candidate_groups(unique_docs: DataFrame) -> DataFrame:
    """Return distinct (`leader`, `doc_id`, `weight`) rows for all LSH buckets with more than one member."""
    members = unique_docs.selectExpr(
        "doc_id", f"size + {_DOCUMENT_WEIGHT} AS weight", "explode(bands) AS band"
    )
    buckets = members.groupBy("band").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("n_members")
    )
    shared_buckets = buckets.filter("n_members > 1").select("band", "leader")
    return (
        lookup_join(members, shared_buckets, ["band"], "inner")
        .select("leader", "doc_id", "weight")
        .distinct()
    )


def _find_components(
    candidate_groups: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each matched `node` to its connected `component`, identified by the minimum node id."""
    texts = materialize(
        texts.join(
            broadcast_if_small(candidate_groups.select("doc_id")), "doc_id", "left_semi"
        )
    )
    initial_members = candidate_groups.selectExpr(
        "*", "doc_id AS label", "doc_id = leader AS is_probe"
    )
    first_pass = connected_components(
        _verify_candidates(initial_members, texts, similarity)
    )

    non_leaders = candidate_groups.filter("doc_id != leader")
    labelled = materialize(
        lookup_join(
            non_leaders, first_pass.withColumnRenamed("node", "doc_id"), ["doc_id"]
        ).selectExpr(
            "leader", "doc_id", "weight", "coalesce(component, doc_id) AS label"
        )
    )
    unresolved_groups = (
        labelled.groupBy("leader", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("leader")
        .agg(
            F.expr("max(struct(weight, label)).label AS largest"),
            F.count("*").alias("n_labels"),
        )
        .filter("n_labels > 1")
    )
    unresolved_members = lookup_join(
        labelled, unresolved_groups, ["leader"], "inner"
    ).withColumn("is_probe", F.expr("label != largest"))
    second_pass = connected_components(
        _verify_candidates(unresolved_members, texts, similarity)
    )

    merged = lookup_join(
        first_pass,
        second_pass.selectExpr("node AS component", "component AS merged"),
        ["component"],
    )
    components = merged.selectExpr(
        "node", "coalesce(merged, component) AS component"
    ).unionByName(second_pass)
    return components.groupBy("node").agg(F.min("component").alias("component"))


def _verify_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare `is_probe` documents with their candidate group and return edges between the `label`s of matches."""
    probe_weight = f"greatest(sum(if(is_probe, weight, 0)), {min(_SMALL_BLOCK_WEIGHT, _BLOCK_WEIGHT)})"
    grid_shapes = members.groupBy("leader").agg(
        F.expr(f"int(ceil({probe_weight} / {_BLOCK_WEIGHT})) AS n_rows"),
        F.expr(
            f"int(ceil(sum(weight) / least({probe_weight}, {_BLOCK_WEIGHT}))) AS n_columns"
        ),
    )
    # Replicate each member to every tile in one grid column, and each probe also to every tile in one grid row.
    column_tiles = "transform(sequence(0L, n_rows - 1), i -> i * n_columns + pmod(xxhash64(doc_id), n_columns))"
    row_tiles = "transform(sequence(0L, n_columns - 1), j -> pmod(xxhash64(doc_id), n_rows) * n_columns + j)"
    tiles = (
        lookup_join(members, grid_shapes, ["leader"], "inner")
        .join(texts, "doc_id")
        .withColumn(
            "tile",
            F.expr(
                f"explode(array_union({column_tiles}, if(is_probe, {row_tiles}, array())))"
            ),
        )
        .select("leader", "tile", "label", "is_probe", "text")
        .repartition("leader", "tile")
        .sortWithinPartitions("leader", "tile")
    )
    return map_batches(
        tiles, _compute_tile_edges, "source long, target long", similarity
    )


def _compute_signatures(batches: Batches, similarity: SimilarityConfig) -> Batches:
    for batch in split_batches(batches, "text"):
        hasher = _get_hasher(similarity.n_bands, similarity.band_rows, similarity.seed)
        sizes, digests, bands = [], [], []
        for words in map(words_of, batch["text"].to_pylist()):
            shingles = build_shingles(words, similarity.shingle_words)
            sizes.append(len(shingles))
            digests.append(hashlib.sha256(b" ".join(words)).digest()[:20])
            bands.append(hasher.band_keys(shingles))
        keys = pa.array(bands, pa.list_(pa.int64()))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": digests,
                "bands": keys,
            }
        )


def _compute_tile_edges(batches: Batches, similarity: SimilarityConfig) -> Batches:
    def iter_edges():
        rows = iter_tuples(
            split_batches(batches, "text"),
            "leader",
            "tile",
            "label",
            "is_probe",
            "text",
        )
        for _, tile in groupby(rows, itemgetter(0, 1)):
            _, _, labels, is_probe, texts = zip(*sorted(tile))
            shingle_sets = [
                build_shingles(words_of(text), similarity.shingle_words)
                for text in texts
            ]
            yield from find_spanning_edges(
                shingle_sets, labels, is_probe, similarity.min_percent
            )

    edges = iter_edges()
    while edge_batch := list(islice(edges, _EDGES_PER_BATCH)):
        yield pa.record_batch(dict(zip(("source", "target"), zip(*edge_batch))))
