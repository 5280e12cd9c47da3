"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Exact duplicates are collapsed. Each remaining document is added to one posting list per (coordinate, value) pair
   of its signature.
2. Prefix filtering: two documents with enough collisions must share one of their shortest posting lists (their
   prefix). Most documents share none of these lists and are pruned.
3. Each prefix list selects its best-connected document as its hub. A hub's lists are merged with those of the
   lower-ranked hubs on them into a candidate group, so a document is shuffled about once instead of once per list.
4. Candidate groups are split into blocks of bounded size. Each task counts collisions by skip merging, verifies pairs
   above the threshold against their full shingle sets, and emits only edges that connect two components.
5. In multi-block groups, members outside the hub's component are also compared with the other blocks: first by
   signature (see ``screening``), then by text only if the signatures have enough collisions.
6. If these unmatched members are very numerous or collide with many others (e.g. pages that are mostly the same
   boilerplate), the group is instead split by an exact filter (see ``rare_shingles``) and steps 4 and 5 run on each
   subgroup.

Candidate pairs are never materialized as rows. Only a large cluster of unmatched members with very few rare shingles
requires quadratic work, which uses signatures only and is distributed across tasks of bounded size.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.llm.batches import map_rows
from hostmetrics.llm.corpus import select_document_bytes, deduplicate_documents
from hostmetrics.llm.rare_shingles import group_by_rare_shingles
from hostmetrics.llm.screening import BLOCKS_PER_PREFILTER, prefilter_tile_assignments
from hostmetrics.llm.shingles import tokenize_lowercase, shingle_hashes, sorted_distinct
from hostmetrics.llm.skip_merge import SimilarityConfig, link_groups
from hostmetrics.operators.graphs import connected_components
from hostmetrics.sources.scratch import materialize_and_clean_shuffles

BLOCK_SHINGLES = 2**16
# Above this replication factor per text or signature, splitting a group is cheaper than comparing its unmatched members.
_DENSE_REPLICATION_THRESHOLD = 8


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group documents into connected components of near-duplicates.

    Returns one row per document with ``doc_id``, ``n_shingles`` (distinct count), ``component_id`` (the smallest id in
    its group) and ``kept`` (whether ``doc_id`` equals ``component_id``).

    The similarity threshold is inclusive. Null or empty texts have no shingles and never match, a text shorter than a
    shingle counts as one shingle, and long texts are not truncated. Rows are deduplicated by id (see
    ``deduplicate_documents``). Documents with a null id are kept and belong to no group. Other columns are ignored,
    and empty input produces empty output.
    """
    texts = select_document_bytes(docs)
    schema = "doc_id long, n_shingles long, digest binary, signature array<long>"
    sketches = materialize_and_clean_shuffles(
        map_rows(texts, partial(_sketch_documents, similarity), schema)
    )
    comparable = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    canonical_ids = materialize_and_clean_shuffles(
        comparable.groupBy("digest").agg(F.min("doc_id").alias("original"))
    )
    deduplicated = comparable.join(
        canonical_ids.selectExpr("original AS doc_id").hint("shuffle_hash"),
        "doc_id",
        "left_semi",
    )
    components = _find_duplicate_components(
        _build_candidate_groups(deduplicated, similarity),
        texts,
        similarity,
        block_shingles,
    )

    component_min_ids = materialize_and_clean_shuffles(
        components.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    node_labels = components.join(component_min_ids, "component").selectExpr(
        "node AS original", "smallest"
    )
    labels = canonical_ids.join(node_labels, "original", "left")
    grouped = comparable.join(labels, "digest").selectExpr(
        "doc_id", "n_shingles", "coalesce(smallest, original)"
    )
    ungrouped = sketches.where("doc_id IS NULL OR n_shingles = 0").select(
        "doc_id", "n_shingles", "doc_id"
    )
    groups = grouped.union(ungrouped).toDF("doc_id", "n_shingles", "component_id")
    return groups.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all input columns, for each document kept by ``find_near_duplicate_groups``."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, similarity).where("NOT kept").select("doc_id")
    )
    return deduplicate_documents(docs).join(
        duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti"
    )


def _sketch_documents(
    similarity: SimilarityConfig, texts: Iterator[tuple]
) -> Iterator[tuple]:
    for doc_id, text in texts:
        words = tokenize_lowercase(text)
        hashes = sorted_distinct(shingle_hashes(words, similarity.shingle_words))
        signature = similarity.signature(hashes).view(np.int64) if words else None
        yield doc_id, len(hashes), sha256(b" ".join(words)).digest(), signature


def _build_candidate_groups(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``hub``, ``doc_id`` and document ``weight`` rows. Any two documents with enough collisions share a hub."""
    postings = sketches.select(
        "doc_id", "n_shingles", F.posexplode("signature").alias("coordinate", "value")
    )
    postings = postings.selectExpr(
        "doc_id", "n_shingles", "xxhash64(coordinate, value) AS list"
    )
    list_lengths = materialize_and_clean_shuffles(
        postings.groupBy("list").agg(F.count("*").alias("length")).where("length > 1")
    )
    shared_lists = (
        postings.join(list_lengths.hint("shuffle_hash"), "list")
        .groupBy(
            "doc_id", (F.col("n_shingles") + similarity.coordinates).alias("weight")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("length", "list"))).alias("lists"),
            F.sum("length").alias("reach"),
        )
        .where(F.size("lists") >= similarity.min_collisions)
    )
    # The prefix excludes the longest (min_collisions - 1) posting lists.
    prefix = F.slice("lists.list", 1, F.size("lists") - similarity.min_collisions + 1)
    prefixes = materialize_and_clean_shuffles(
        shared_lists.select(
            "doc_id", "weight", "reach", F.explode(prefix).alias("list")
        )
    )
    hubs = prefixes.groupBy("list").agg(
        F.max(F.struct("reach", "doc_id")), F.count("*")
    )
    hubs = materialize_and_clean_shuffles(
        hubs.toDF("list", "hub", "length").where("length > 1")
    )
    members = materialize_and_clean_shuffles(
        prefixes.join(hubs, "list").select("hub", "doc_id", "weight").distinct()
    )
    # Reassign each hub's members to its own highest-ranked hub to avoid replicating a cluster across overlapping groups.
    hub_mapping = materialize_and_clean_shuffles(
        members.groupBy("doc_id").agg(F.max("hub")["doc_id"]).toDF("lesser_hub", "hub")
    )
    reassigned = members.selectExpr(
        "hub.doc_id AS lesser_hub", "doc_id", "weight"
    ).join(hub_mapping, "lesser_hub")
    return materialize_and_clean_shuffles(
        reassigned.select("hub", "doc_id", "weight").distinct()
    )


def _assign_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Add ``blocks`` (the block count for each hub) and ``block`` (each member's block index)."""
    block_count = F.ceil(
        F.sum(F.least("weight", F.lit(block_shingles))) / block_shingles
    )
    blocks_per_hub = materialize_and_clean_shuffles(
        members.groupBy("hub").agg(block_count.alias("blocks"))
    )
    return members.join(blocks_per_hub, "hub").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    )


def _find_duplicate_components(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
    known_edges: DataFrame | None = None,
) -> DataFrame:
    """Return ``node`` and ``component`` for every member that has a near-duplicate.

    The recursive call on split groups receives the edges found so far as ``known_edges`` and does not split again.
    """
    members = materialize_and_clean_shuffles(
        texts.join(
            _assign_blocks(members, block_shingles).hint("shuffle_hash"), "doc_id"
        )
    )
    # Replicate the hub to every block of its group, which is enough to connect a cluster of near-identical documents.
    intra_block_tiles = members.selectExpr(
        "hub",
        "explode(if(doc_id = hub, sequence(0, blocks - 1), array(block))) AS block",
        "0 AS visit",
        "true AS probe",
        "doc_id AS label",
        "text",
    )
    edges = _links(intra_block_tiles, similarity)
    edges = edges if known_edges is None else known_edges.union(edges)
    components = connected_components(edges)

    multi_block_members = (
        members.where("blocks > 1")
        .join(components.toDF("doc_id", "own"), "doc_id", "left")
        .withColumn("label", F.coalesce("own", "doc_id"))
    )
    unmatched = multi_block_members.join(
        components.toDF("hub", "hubs"), "hub", "left"
    ).where("label != coalesce(hubs, hub)")
    unmatched = materialize_and_clean_shuffles(
        unmatched.select("hub", "doc_id", "weight")
    )
    if unmatched.isEmpty():
        return components
    probe_blocks = _assign_blocks(unmatched, block_shingles).withColumnsRenamed(
        {"block": "visit", "blocks": "visits"}
    )
    probe_block_counts = materialize_and_clean_shuffles(
        probe_blocks.select("hub", "visits").distinct()
    )
    can_split = F.lit(known_edges is None) & (
        F.col("visits") > _DENSE_REPLICATION_THRESHOLD
    )
    is_too_large = can_split & (
        F.col("visits") > _DENSE_REPLICATION_THRESHOLD * BLOCKS_PER_PREFILTER
    )
    prefilter_hubs = probe_block_counts.where(~is_too_large).withColumn(
        "max_partners", F.when(can_split, _DENSE_REPLICATION_THRESHOLD / 2)
    )
    prefilter_input = multi_block_members.join(prefilter_hubs, "hub").join(
        probe_blocks.select("hub", "doc_id", "visit"), ["hub", "doc_id"], "left"
    )
    assignments = prefilter_tile_assignments(prefilter_input, similarity)
    dense_hubs = materialize_and_clean_shuffles(
        assignments.where("doc_id IS NULL")
        .select("hub")
        .union(probe_block_counts.where(is_too_large).select("hub"))
    )
    tiles = assignments.join(dense_hubs, "hub", "left_anti").join(
        multi_block_members.drop("block"), ["hub", "doc_id"]
    )
    edges = edges.union(_links(tiles, similarity))
    if dense_hubs.isEmpty():
        return connected_components(edges)

    dense_members = multi_block_members.join(dense_hubs, "hub", "left_semi").select(
        "doc_id", "text", "weight", "label"
    )
    dense_members = materialize_and_clean_shuffles(
        dense_members.dropDuplicates(["doc_id"])
    )
    subgroups = group_by_rare_shingles(dense_members, similarity)
    return _find_duplicate_components(
        subgroups,
        dense_members.select("doc_id", "text"),
        similarity,
        block_shingles,
        edges,
    )


def _links(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return edges ``(a, b)`` between labels by comparing each tile's probes with all other texts in the tile."""

    def find_tile_edges(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, tile_rows in groupby(rows, key=lambda row: row[:3]):
            *_, probe_flags, labels, texts = zip(*tile_rows)
            yield from link_groups(texts, labels, probe_flags.count(False), similarity)

    tile_keys = ["hub", "block", "visit"]
    sorted_tiles = tiles.repartition(*tile_keys).sortWithinPartitions(
        *tile_keys, "probe", F.expr("label != hub"), "label"
    )
    return materialize_and_clean_shuffles(
        map_rows(
            sorted_tiles.select(*tile_keys, "probe", "label", "text"),
            find_tile_edges,
            "a long, b long",
        )
    )
