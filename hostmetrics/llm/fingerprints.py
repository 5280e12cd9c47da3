"""Document fingerprints based on FracMinHash sketches (Irber et al., 2022).

A sketch keeps every shingle hash in the lowest ``1 / scale`` of the hash range. A shingle is therefore sampled in all
documents or in none, and a sketch grows with its text. The fraction of one sketch found in another thus estimates
containment even for texts of very different sizes, and sketches can be merged or downsampled without the texts.

A sketch is a sorted array of distinct 63-bit integers. Sketches are comparable only if built with the same settings.
A short text may have an empty, uninformative sketch, so a fingerprint also includes a digest of the words.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from hostmetrics.functions import as_column
from hostmetrics.llm.batches import map_values
from hostmetrics.llm.corpus import encode_utf8
from hostmetrics.llm.shingles import tokenize_lowercase, shingle_hashes, sorted_distinct
from hostmetrics.sources.scratch import materialize

_MAX_HASH = 2**63 - 1


def compute_sketch(
    text: Column | str, scale: int = 8, shingle_words: int = 5
) -> Column:
    """Compute the sketch of the full text, keeping about one hash for every ``scale`` distinct shingles.

    The sketch depends only on the lowercased words, so identical texts and duplicate rows have identical sketches and
    other columns are ignored. A null or empty text has an empty sketch, and a very short text may have one too.
    """
    threshold = _hash_threshold(scale)
    return map_values(
        encode_utf8(text),
        lambda data: _hashes(tokenize_lowercase(data), shingle_words, threshold),
        "array<long>",
    )


def compute_fingerprint(
    text: Column | str, scale: int = 8, shingle_words: int = 5
) -> Column:
    """Return a struct with the ``digest`` of a text's words and the ``hashes`` of its sketch (see ``compute_sketch``).

    Null text is treated as empty, and long text is read in full. Rows are processed independently, so duplicate rows
    get identical fingerprints, other columns are ignored, and empty input produces empty output.
    """
    threshold = _hash_threshold(scale)

    def fingerprint_text(data: bytes) -> tuple[str, np.ndarray]:
        words = tokenize_lowercase(data)
        return xxh3_128_hexdigest(b" ".join(words)), _hashes(
            words, shingle_words, threshold
        )

    return map_values(
        encode_utf8(text), fingerprint_text, "struct<digest string, hashes array<long>>"
    )


def estimate_containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of the query's shingles in the reference. An empty sketch is uninformative and gives 0."""
    n_shared = F.array_size(F.array_intersect(query, reference))
    return F.coalesce(F.try_divide(n_shared, F.array_size(query)), F.lit(0.0))


def fingerprint_similarity(query: Column | str, reference: Column | str) -> Column:
    """Return 1 if the fingerprints' digests match, otherwise the estimated containment of the query in the reference."""
    query = as_column(query)
    reference = as_column(reference)
    return F.when(query["digest"] == reference["digest"], 1.0).otherwise(
        estimate_containment(query["hashes"], reference["hashes"])
    )


def merge(left: Column | str, right: Column | str) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    return F.sort_array(F.array_union(left, right))


def downsample_sketch(hashes: Column | str, scale: int) -> Column:
    """Downsample a sketch to a larger ``scale``."""
    return F.filter(hashes, lambda value: value <= _hash_threshold(scale))


def serialize_sketch(hashes: Column | str) -> Column:
    """Serialize a sketch as comma-separated hexadecimal hashes."""
    return F.array_join(F.transform(hashes, F.hex), ",")


def serialize_fingerprint(fingerprint: Column | str) -> Column:
    """Serialize a fingerprint as ``<digest>:<sketch>``."""
    return F.concat_ws(
        ":",
        as_column(fingerprint)["digest"],
        serialize_sketch(as_column(fingerprint)["hashes"]),
    )


def estimate_corpus_containment(
    docs: DataFrame, corpus: DataFrame, scale: int = 8, shingle_words: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_hashes`` and the estimated ``containment`` of each document in ``corpus`` as a whole.

    The corpus's merged sketch is kept as a table with one row per hash. Rows with the same id, including null, are also
    merged. Containment is 0 if the document's sketch or the corpus is empty.
    """
    hashes = F.explode_outer(compute_sketch("text", scale, shingle_words)).alias("hash")
    corpus_hashes = materialize(
        corpus.select(hashes).distinct().withColumn("found", F.lit(True))
    )
    joined_hashes = (
        docs.select("doc_id", hashes).distinct().join(corpus_hashes, "hash", "left")
    )
    containment = F.coalesce(
        F.try_divide(F.count("found"), F.count("hash")), F.lit(0.0)
    )
    return joined_hashes.groupBy("doc_id").agg(
        F.count("hash").alias("n_hashes"), containment.alias("containment")
    )


def _hashes(words: list[bytes], shingle_words: int, threshold: int) -> np.ndarray:
    hashes = (shingle_hashes(words, shingle_words) >> np.uint64(1)).view(np.int64)
    return sorted_distinct(hashes[hashes <= threshold])


def _hash_threshold(scale: int) -> int:
    if scale < 1:
        raise ValueError(f"the scale must be at least 1, not {scale}")
    return _MAX_HASH // scale
