"""Small synthetic corpora, including the edge cases that every operator must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_table

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "size",
    "count",
    "spans",
    "score",
    "label",
    "copies",
    "kept",
    "statistics",
    "page",
    "a.b",
)


def make_random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_good_text(seed: int, n_words: int = 80) -> str:
    return make_random_text(seed, n_words).replace("7 ", ". ") + "."


def junk(seed: int) -> str:
    """Generate deliberately low-quality synthetic text."""
    return (
        make_good_text(seed).replace(" ", " | "),
        make_good_text(seed).upper().replace(" ", "!! "),
        make_good_text(seed, 8) * 12,
    )[seed % 3]


def mutate_text(text: str, seed: int, n_changes: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents(spark: SparkSession, texts: dict | list[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``{doc_id: text}`` or from ``(doc_id, text[, source])`` tuples."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return with_conflicting_columns(
        make_table(spark, [(*row, "web")[:3] for row in rows], DOCUMENTS_SCHEMA)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("other") for name in CONFLICTING_COLUMNS})


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict of single values or tuples, keyed by the first column, which must be unique."""
    rows = df.select(df.columns[0], *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
