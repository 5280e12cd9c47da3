"""Prefilter by MinHash signature to find which documents of two blocks need a full-text comparison.

Similar documents that are not near-duplicates, such as pages built from a few boilerplate paragraphs, share many
inverted lists. Comparing every pair of their blocks would replicate each text more often as the corpus grows. They are
therefore first compared using one byte per coordinate, many blocks at a time. Pairs with enough collisions are checked
against a signature sixteen times as long, whose threshold is much closer to the target similarity. A text is only
shuffled to the tiles in which it still has a candidate match.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.llm.batches import map_rows, map_values
from hostmetrics.llm.shingles import tokenize_lowercase, shingle_hashes
from hostmetrics.llm.skip_merge import SimilarityConfig
from hostmetrics.sources.scratch import materialize_and_clean_shuffles

BLOCKS_PER_PREFILTER = 64
_FINE_COORDINATES, _FINE_MISS = 2048, 1e-9


def prefilter_tile_assignments(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``hub``, ``block``, ``visit``, ``probe`` and ``doc_id`` for each document that a tile needs.

    Each member has its ``text``, its group ``label``, and its ``block`` out of the hub's ``blocks``. Probe documents
    also have a probe batch id, ``visit``, out of the hub's ``visits``. A tile pairs one probe batch with one block.

    Signatures can't distinguish near misses from matches. If a hub's members average more than ``max_partners``
    candidates, prefiltering stops and emits a sentinel row in which only ``hub`` is set.
    """
    coordinates = max(_FINE_COORDINATES, similarity.coordinates)
    fine = SimilarityConfig(
        similarity.shingle_words, similarity.percent, coordinates, _FINE_MISS
    )

    def compute_signature(text: bytes) -> bytes:
        return fine.short_signature(
            shingle_hashes(tokenize_lowercase(text), fine.shingle_words)
        )

    signatures = materialize_and_clean_shuffles(
        members.withColumn(
            "signature", map_values(F.col("text"), compute_signature, "binary")
        ).drop("text")
    )
    bucket_expr = f"{{}} div {BLOCKS_PER_PREFILTER}".format
    all_buckets_expr = (
        f"explode(sequence(0, ({{}} - 1) div {BLOCKS_PER_PREFILTER}))".format
    )
    quota = (
        f"coalesce(max_partners / ceil(visits / {BLOCKS_PER_PREFILTER}), double('inf'))"
    )
    columns = ("doc_id", "label", "visit IS NOT NULL", "signature")
    probe_docs = signatures.where("visit IS NOT NULL")
    indexed = signatures.selectExpr(
        "hub",
        bucket_expr("block"),
        all_buckets_expr("visits"),
        quota,
        "false",
        "block",
        *columns,
    )
    probes = probe_docs.selectExpr(
        "hub",
        all_buckets_expr("blocks"),
        bucket_expr("visit"),
        quota,
        "true",
        "visit",
        *columns,
    )
    keys = ("hub", "hosts", "guests")
    combined = indexed.union(probes).toDF(
        *keys, "quota", "is_guest", "party", "doc_id", "label", "is_stray", "signature"
    )
    ordered = combined.repartition(*keys).sortWithinPartitions(
        *keys, "is_guest", "party"
    )
    schema = "hub long, block long, visit long, probe boolean, doc_id long"
    return materialize_and_clean_shuffles(
        map_rows(ordered, partial(_prefilter_candidates, similarity, fine), schema)
    )


def _prefilter_candidates(
    coarse: SimilarityConfig, fine: SimilarityConfig, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for (hub, *_, quota, is_probe), side_rows in groupby(rows, key=lambda row: row[:5]):
        members = (row[5:] for row in side_rows)
        if not is_probe:
            index = _CandidateIndex(list(members), coarse, fine)
        else:
            yield from (
                (hub, *assignment) for assignment in index.receive(members, quota)
            )


class _CandidateIndex:
    def __init__(
        self, rows: list[tuple], coarse: SimilarityConfig, fine: SimilarityConfig
    ):
        *columns, signatures = zip(*rows)
        self._blocks, self._ids, self._labels, self._is_stray = map(np.array, columns)
        self._signatures = np.frombuffer(b"".join(signatures), np.uint8).reshape(
            len(rows), -1
        )
        self._by_coordinate = self._signatures[:, : coarse.coordinates].T.copy()
        self._coarse, self._fine = coarse, fine

    def receive(self, probes: Iterator[tuple], quota: float) -> Iterator[tuple]:
        pair_budget = quota * len(self._ids)
        for batch_id, batch in groupby(probes, key=lambda probe: probe[0]):
            is_needed = np.zeros(len(self._ids), bool)
            for _, doc_id, label, _, signature in batch:
                candidates = self._partners(
                    doc_id, label, np.frombuffer(signature, np.uint8)
                )
                if (pair_budget := pair_budget - len(candidates)) < 0:
                    yield None, None, None, None
                    return
                is_needed[candidates] = True
                yield from (
                    (block, batch_id, True, doc_id)
                    for block in set(self._blocks[candidates].tolist())
                )
            yield from (
                (self._blocks[i], batch_id, False, self._ids[i])
                for i in np.flatnonzero(is_needed)
            )

    def _partners(self, doc_id: int, label: int, signature: np.ndarray) -> np.ndarray:
        """Return the positions of indexed documents from other groups that pass both thresholds.

        If both documents of a pair are probes, only the one with the larger id probes the other.
        """
        collisions = (
            self._by_coordinate == signature[: self._coarse.coordinates, None]
        ).sum(axis=0, dtype=np.uint16)
        is_eligible = (self._labels != label) & (~self._is_stray | (self._ids < doc_id))
        hits = np.flatnonzero(is_eligible & (collisions >= self._coarse.min_collisions))
        return hits[
            (self._signatures[hits] == signature).sum(axis=1, dtype=np.uint16)
            >= self._fine.min_collisions
        ]
