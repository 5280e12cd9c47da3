"""Live monitor that assigns alert levels to incoming samples and publishes one message per resource."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hostmetrics.operators.sample_lines import parse_sample_lines
from hostmetrics.plans.publishing.publisher import publish_samples
from hostmetrics.schemas import HOST_SAMPLES
from hostmetrics.sources.scratch import cached
from hostmetrics.sources.table import Table
from hostmetrics.sources.topic import Topic, publish
from hostmetrics.streaming.runner import StreamRun
from hostmetrics.wire import METRIC_MESSAGE, THRESHOLDS, MessageKind, Thresholds


def publish_stream(
    messages: DataFrame, topic: Topic, run: StreamRun, order_by: Sequence[str] = ()
) -> StreamingQuery:
    """Publish a stream of encoded messages of any kind. ``order_by`` sets the per-key order within a batch."""
    return run.start(
        messages, lambda batch_df, batch_id: publish(batch_df, topic, order_by)
    )


def monitor_samples(
    samples: DataFrame,
    topic: Topic,
    run: StreamRun,
    repeatable: bool = False,
    thresholds: Thresholds = THRESHOLDS,
    kind: MessageKind = METRIC_MESSAGE,
) -> StreamingQuery:
    """Publish three messages with alert levels for each sample, ordered per server within a batch.

    The last batch may be resent after a crash. Set ``repeatable`` if consumers need to detect the duplicates.
    """

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            publish_samples(batch_df, topic, repeatable, thresholds, kind)

    return run.start(samples, process_batch)


def monitor_lines(
    lines: DataFrame,
    topic: Topic,
    quarantine_path: str,
    run: StreamRun,
    thresholds: Thresholds = THRESHOLDS,
    kind: MessageKind = METRIC_MESSAGE,
) -> StreamingQuery:
    """Publish deterministic messages for each valid line of the collector files, and quarantine the invalid lines."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(parse_sample_lines(batch_df)) as parsed_df:
            invalid_df = parsed_df.where("NOT is_valid").select("file_name", "raw_line")
            Table(batch_df.sparkSession, quarantine_path).append(invalid_df, batch_id)
            samples = parsed_df.where("is_valid").select(HOST_SAMPLES.names)
            publish_samples(samples, topic, thresholds=thresholds, kind=kind)

    return run.start(lines, process_batch)
