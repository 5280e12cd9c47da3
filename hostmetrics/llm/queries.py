"""Queries that run the corpus operators with production settings on a directory of tables.

Texts are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostmetrics.llm.corpus import load_corpus_table
from hostmetrics.llm.decontamination import find_benchmark_items
from hostmetrics.llm.licenses.scan import scan_licenses
from hostmetrics.llm.near_duplicates import find_near_duplicate_groups
from hostmetrics.llm.phrases.collocations import mine_collocations
from hostmetrics.llm.quality import compute_document_statistics, score_documents
from hostmetrics.llm.recipe import (
    fit_on_training_labels,
    is_held_out,
    plan_standard_mix,
)
from hostmetrics.llm.repeats.lempel_ziv import remove_copied_passages
from hostmetrics.llm.repeats.suffix_arrays import remove_repeated_bytes
from hostmetrics.llm.secret_scan import PATTERN_KINDS, find_secrets
from hostmetrics.llm.site_templates import extract_main_text
from hostmetrics.llm.skip_merge import SimilarityConfig
from hostmetrics.llm.warc.pages import archive_pages, read_page_records
from hostmetrics.sources.scratch import new_scratch_path

# Notices that the licence report counts and locates, including occurrences inside longer notices.
COMMON_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site template boilerplate."""
    return extract_main_text(load_corpus_table(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contaminated documents and the benchmark items they contain."""
    docs, benchmark = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_items(docs, benchmark)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using four-word shingles and an 80% similarity threshold."""
    return find_near_duplicate_groups(
        load_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=4),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back the record metadata."""
    archive_dir = new_scratch_path(spark, "archive")
    archive_pages(load_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = read_page_records(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix."""
    plan = plan_standard_mix(load_corpus_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing passages of at least 13 words that occur in earlier documents."""
    cleaned = remove_copied_passages(
        load_corpus_table(spark, data_dir, "documents"), min_words=13
    )
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of being high quality, and whether its label was held out from training."""
    doc_stats = compute_document_statistics(
        load_corpus_table(spark, data_dir, "documents")
    )
    model = fit_on_training_labels(
        doc_stats, load_corpus_table(spark, data_dir, "labels")
    )
    return score_documents(doc_stats, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing substrings of at least 100 bytes that occur earlier in the corpus."""
    cleaned = remove_repeated_bytes(
        load_corpus_table(spark, data_dir, "documents"), min_bytes=100
    )
    return cleaned.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(text, 256) AS kept_sha256",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of the pattern matches, plus a list of all detected spans."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(
        load_corpus_table(spark, data_dir, "documents"), with_names=True
    ).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans_by_kind(*PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 two- or three-word collocations per language, ranked by association strength."""
    return mine_collocations(load_corpus_table(spark, data_dir, "documents"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences: positions of common notices, all labels, and how restrictive the terms are."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    common_findings = F.filter(
        "findings", lambda finding: finding.phrase.isin(*COMMON_NOTICES)
    )
    reports = scan_licenses(load_corpus_table(spark, data_dir, "documents")).withColumn(
        "common", common_findings
    )
    return reports.select(
        "doc_id",
        "n_words",
        F.size("common").cast("long").alias("n_base"),
        F.array_min("common.word").alias("first_word"),
        F.array_max("common.word").alias("last_word"),
        format_labels(F.flatten("common.labels")).alias("base_labels"),
        format_labels(F.concat("labels", F.flatten("common.labels"))).alias("labels"),
        "score",
        "terms",
    )
