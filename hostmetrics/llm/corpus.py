"""Shared helpers for corpus operators: table loading, text encoding and document deduplication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table such as ``documents``, ``pages`` or ``conversations`` from ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def encode_utf8(text: Column | str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def document_key() -> Column:
    """Return the deduplication key: ``doc_id``, or the SHA-256 of the text if the id is null."""
    return F.coalesce(F.col("doc_id").cast("string"), F.sha2(encode_utf8(), 256))


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate rows by ``document_key``, keeping the row with the lexicographically greatest text.

    The ids are checked first, to avoid shuffling the text when there are no duplicates.
    """
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    row = F.struct("*")
    # Break ties on the other columns so that the result is deterministic.
    precedence = F.struct("text", F.to_json(row.dropFields("text")))
    keyed_docs = docs.select(
        document_key().alias("key"), row.alias("row"), precedence.alias("precedence")
    )
    return (
        keyed_docs.groupBy("key")
        .agg(F.max_by("row", "precedence").alias("row"))
        .select("row.*")
    )


def select_document_bytes(docs: DataFrame) -> DataFrame:
    """Deduplicate documents and select only ``doc_id`` and the UTF-8 encoded ``text``."""
    unique_docs = deduplicate_documents(docs.select("doc_id", "text"))
    return unique_docs.select(F.col("doc_id").cast("long"), encode_utf8().alias("text"))
