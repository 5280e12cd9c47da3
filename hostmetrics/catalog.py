"""Every query by name. A query takes a session and the folder that holds the input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hostmetrics.plans.alerting import queries as alerting
from hostmetrics.plans.capacity import queries as capacity
from hostmetrics.plans.ingestion import queries as ingestion
from hostmetrics.plans.models import queries as models
from hostmetrics.plans.publishing import queries as publishing
from hostmetrics.plans.reliability import queries as reliability
from hostmetrics.plans.stages import queries as stages
from hostmetrics.plans.topic import queries as topic
from hostmetrics.plans.usage import queries as usage
from hostmetrics.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (
        stages,
        publishing,
        ingestion,
        topic,
        alerting,
        usage,
        capacity,
        reliability,
        models,
        streaming,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
