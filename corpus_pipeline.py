"""From raw documents to a training mix: filter by quality, deduplicate, decontaminate, mask secrets, mix.

Each stage takes the Spark session, the previous stage's output, and the input table directory, which also contains
``labels`` and ``benchmark``. Stages preserve all input columns, including extra ones, and return an empty DataFrame
for empty input. Text is never truncated, and null text is treated as an empty string.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostmetrics.llm.corpus import load_corpus_table
from hostmetrics.llm.decontamination import drop_contaminated
from hostmetrics.llm.mixing import apply_mix
from hostmetrics.llm.near_duplicates import drop_near_duplicates
from hostmetrics.llm.quality import compute_labelled_statistics, drop_low_quality
from hostmetrics.llm.recipe import fit_on_training_labels, plan_standard_mix
from hostmetrics.llm.secret_scan import mask_secrets
from hostmetrics.session import create_session
from hostmetrics.sources.scratch import materialize_and_clean_shuffles


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a quality score below 0.3. If there are no usable labels, keep all rows.

    The score depends only on a row's full text, regardless of length, so duplicate rows get the same result. Null and
    empty texts share a score and are dropped if the labels mark such texts as low quality.
    """
    labels = load_corpus_table(spark, sf_dir, "labels")
    model = fit_on_training_labels(compute_labelled_statistics(docs, labels), labels)
    return drop_low_quality(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% similarity on five-word shingles), and one row per id.

    Documents with null or empty text or a null id are not clustered and are kept. Long texts are compared in full.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of documents, with or without an id, that contain 80% of a benchmark item's five-word shingles.

    Null and empty texts are kept. Long texts are scanned in full, so a match at the very end still counts.
    """
    return drop_contaminated(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` if the column exists. No rows are dropped.

    Null text stays null with a null ``n_chars``, and empty text stays empty. Long texts are scanned in full.
    """
    masked_docs = mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked_docs
    return masked_docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that each source meets its target.

    Null is treated as a separate source, and rows with the same id count as one document. Documents with null or
    empty text are included once, and long texts are never truncated.
    """
    return apply_mix(docs, plan_standard_mix(docs))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", scrub_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffles(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(create_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
