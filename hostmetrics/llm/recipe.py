"""Train/holdout split and source mixing settings shared by the named queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostmetrics.llm.mixing import (
    measure_documents,
    plan_mix,
    assign_weights_round_robin,
)
from hostmetrics.llm.quality import QualityModel, fit_quality_model

_NUM_FOLDS = 5
_SOURCE_WEIGHTS = (5, 2, 1)
_BUDGET = 1.5
_MAX_COPIES = 2


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used for evaluation. False for a null ``doc_id``."""
    return (F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS).eqNullSafe(0)


def fit_on_training_labels(doc_stats: DataFrame, labels: DataFrame) -> QualityModel:
    return fit_quality_model(doc_stats, labels.where(~is_held_out()))


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5 times the corpus word count, with 5:2:1 source weights and at most two copies per document."""
    sizes = measure_documents(docs)
    return plan_mix(
        sizes, assign_weights_round_robin(sizes, _SOURCE_WEIGHTS), _BUDGET, _MAX_COPIES
    )
