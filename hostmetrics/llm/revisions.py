"""Compare documents with adjacent documents and with their edited versions by fingerprint similarity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostmetrics.llm.corpus import deduplicate_documents
from hostmetrics.llm.fingerprints import compute_fingerprint, fingerprint_similarity

_RANGES_PER_PARTITION = 4


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text``, ``fingerprint``, ``next_text`` and ``near_next`` (similarity to the next document).

    The next document is the one with the next smaller id. The smallest id wraps around to the largest, so a single
    document is compared with itself. Ids are range-partitioned, and the last document of each range is replicated to
    the following range. Apart from these boundary rows, each text is shuffled and fingerprinted once, and each task
    only processes its own ranges.

    Null text is treated as empty, and long text is not truncated. Rows are deduplicated by id. A document with a null
    id gets an empty ``next_text`` and no similarity to it. Other columns are ignored, and empty input returns an empty
    result.
    """
    spark = docs.sparkSession
    texts = deduplicate_documents(docs.select("doc_id", "text")).selectExpr(
        "doc_id", "coalesce(text, '') AS text"
    )
    num_ranges = _RANGES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    bounds = texts.approxQuantile(
        "doc_id", [i / num_ranges for i in range(1, num_ranges)], 0.1 / num_ranges
    )
    null_salt = -1 - F.pmod(F.hash("text"), F.lit(num_ranges))
    ranged = texts.withColumn(
        "range", _search_sorted(sorted(set(bounds)), F.col("doc_id"))
    )
    max_ids = sorted(
        ranged.where("doc_id IS NOT NULL")
        .groupBy("range")
        .agg(F.max("doc_id"))
        .collect()
    )
    replicas = [
        (last_id, next_range)
        for (_, last_id), (next_range, _) in zip(max_ids, [*max_ids[1:], *max_ids[:1]])
    ]
    replicas = F.broadcast(spark.createDataFrame(replicas, "doc_id long, lent_to int"))

    keys = F.array_compact(
        F.array(
            F.when(F.col("doc_id").isNull(), null_salt).otherwise(F.col("range")),
            "lent_to",
        )
    )
    keyed = ranged.join(replicas, "doc_id", "left").select(
        "doc_id", "text", F.posexplode(keys).alias("lent", "seat")
    )
    range_window = Window.partitionBy("seat").orderBy(F.desc("lent"), "doc_id")
    # Lag each field separately: lagging a struct would build it first and shuffle its fields twice.
    previous_row = F.struct(
        *(
            F.lag(name).over(range_window).alias(name)
            for name in ("text", "fingerprint")
        )
    )
    fingerprinted = keyed.withColumn("fingerprint", compute_fingerprint("text"))
    paired = fingerprinted.withColumn(
        "next", F.when(F.col("doc_id").isNotNull(), previous_row)
    ).where("lent = 0")
    return paired.select(
        "doc_id",
        "text",
        "fingerprint",
        F.coalesce("next.text", F.lit("")).alias("next_text"),
        fingerprint_similarity("fingerprint", "next.fingerprint").alias("near_next"),
    )


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Add ``edited_fingerprint`` and ``near_edited`` to rows that have a ``fingerprint`` and an ``edited_text``."""
    fingerprinted = docs.withColumn(
        "edited_fingerprint", compute_fingerprint("edited_text")
    )
    return fingerprinted.withColumn(
        "near_edited", fingerprint_similarity("fingerprint", "edited_fingerprint")
    )


def _search_sorted(bounds: list[float], value: Column) -> Column:
    """Count the ascending ``bounds`` that are less than ``value``, using binary search."""
    bounds_array = F.expr(
        f"cast(array({', '.join(f'{bound!r}D' for bound in bounds)}) AS array<double>)"
    )
    steps = F.lit([2**power for power in reversed(range(len(bounds).bit_length() + 1))])

    def advance(rank: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, rank + step - 1) < value, rank + step
        ).otherwise(rank)

    return F.aggregate(steps, F.lit(0), advance)
