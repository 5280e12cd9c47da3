"""Split large groups of MinHash candidates using exact prefix filtering (Xiao et al., 2008).

Pages that are 75% boilerplate collide on most signature positions without being near-duplicates. Their rarest shingles
distinguish them. With shingles ordered by ascending frequency, the overlap of two documents is bounded by the number
of shingles either has remaining from their first shared one onwards. Each document therefore only needs to be indexed
under its first few shingles, whose posting lists are short.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostmetrics.llm.batches import map_values
from hostmetrics.llm.shingles import tokenize_lowercase, shingle_hashes, sorted_distinct
from hostmetrics.llm.skip_merge import SimilarityConfig
from hostmetrics.sources.scratch import materialize_and_clean_shuffles, interim_phase


def group_by_rare_shingles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``hub``, ``doc_id`` and ``weight`` such that any two near-duplicates with different labels share a hub.

    ``docs`` has one row per document, with its ``doc_id``, ``text``, ``weight`` and current group ``label``.
    """
    prefixes = _get_prefix_shingles(docs, similarity)
    min_sizes = materialize_and_clean_shuffles(
        prefixes.groupBy("list").agg(F.min("size").alias("smallest"))
    )
    could_match = similarity.suffices(
        F.col("remaining"), F.col("size") + F.col("smallest")
    )
    postings = materialize_and_clean_shuffles(
        prefixes.join(min_sizes, "list").where(could_match)
    )
    # Use the document with the smallest fraction of rarer shingles as the hub: it is most likely to match the others.
    hub_id = F.max(F.struct(F.col("remaining") / F.col("size"), "doc_id"))["doc_id"]
    hubs = postings.groupBy("list").agg(
        hub_id.alias("hub"), (F.min("label") < F.max("label")).alias("is_mixed")
    )
    members = postings.join(
        materialize_and_clean_shuffles(hubs.where("is_mixed")), "list"
    )
    return materialize_and_clean_shuffles(
        members.select("hub", "doc_id", "weight").distinct()
    )


def _get_prefix_shingles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the shared shingles in each document's prefix, with the number of shingles remaining from each onwards.

    The prefix contains every shingle that could be the first one the document shares with a near-duplicate.
    """

    def hash_distinct_shingles(text: bytes) -> np.ndarray:
        return sorted_distinct(
            shingle_hashes(tokenize_lowercase(text), similarity.shingle_words)
        ).view(np.int64)

    shingles = map_values(F.col("text"), hash_distinct_shingles, "array<long>").alias(
        "shingles"
    )
    remaining = (
        F.row_number()
        .over(Window.partitionBy("doc_id").orderBy(F.desc("count"), "list"))
        .cast("long")
    )
    shingled_docs = docs.select("doc_id", "label", "weight", shingles).selectExpr(
        "*", "bigint(size(shingles)) AS size"
    )
    with interim_phase(shingled_docs) as shingle_sets:
        postings = shingle_sets.selectExpr(
            "doc_id", "label", "weight", "size", "explode(shingles) AS list"
        )
        doc_frequencies = materialize_and_clean_shuffles(
            postings.groupBy("list").count().where("count > 1")
        )
        ranked = (
            postings.join(doc_frequencies, "list")
            .withColumn("remaining", remaining)
            .drop("count")
        )
        return materialize_and_clean_shuffles(
            ranked.where(100 * F.col("remaining") >= similarity.percent * F.col("size"))
        )
