"""Batch publishing: samples, byte counters and archived records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hostmetrics.functions.usage import resource_rank
from hostmetrics.operators.messages import (
    Body,
    add_trace_ids,
    add_header_time,
    to_messages,
)
from hostmetrics.operators.metrics import label_hosts, to_metrics
from hostmetrics.operators.readings import SAMPLE_ORDER
from hostmetrics.operators.scans import running_count
from hostmetrics.operators.series import Series
from hostmetrics.sources.merging import insert_missing
from hostmetrics.sources.scratch import checkpoint
from hostmetrics.sources.table import Table
from hostmetrics.sources.topic import Topic, publish
from hostmetrics.wire import METRIC_MESSAGE, THRESHOLDS, MessageKind, Thresholds

CAPACITY_MESSAGE = MessageKind(
    "HOST_CAPACITY", "capacity-export", "v2", topic="host-capacity", double_encode=False
)
CAPACITY_BODY_COLUMNS = (
    "host_id",
    "mem_total_bytes",
    "mem_free_bytes",
    "disk_total_bytes",
    "disk_usable_bytes",
)


def store_metrics(
    samples: DataFrame,
    path: str,
    thresholds: Thresholds = THRESHOLDS,
    overwrite: bool = False,
) -> Table:
    """Insert three metric records, with alert levels, for each sample not yet in the table at ``path``."""
    table = Table(samples.sparkSession, path, "sampled_at")
    return insert_missing(
        table, to_metrics(samples, thresholds=thresholds), ["sample_id"], overwrite
    )


def publish_samples(
    samples: DataFrame,
    topic: Topic,
    deterministic: bool = True,
    thresholds: Thresholds = THRESHOLDS,
    kind: MessageKind = METRIC_MESSAGE,
    keep: Sequence[str] = (),
    ordered: bool = True,
) -> None:
    """Publish three metric messages per sample, ordered per server by sample time, sample id and resource.

    If ``deterministic``, messages use the sample time and a trace id derived from sample id and resource, so every run
    sends identical bytes. Otherwise they use the publish time and a random id.

    With ``ordered=False`` there is no shuffle, so even a hot key's messages are sent from all tasks in parallel.
    """

    def expand_to_metrics(df: DataFrame) -> DataFrame:
        return to_metrics(df, SAMPLE_ORDER, thresholds).withColumn(
            "resource_rank", resource_rank("resource_name")
        )

    def encode(metrics: DataFrame) -> DataFrame:
        with_trace_ids = add_trace_ids(
            metrics, ["sample_id", "resource_name"] if deterministic else None
        )
        return to_messages(
            add_header_time(with_trace_ids, "sampled_at" if deterministic else None),
            kind=kind,
            keep=keep,
        )

    order_by = [*SAMPLE_ORDER, "resource_rank"] if ordered else []
    publish(
        label_hosts(samples), topic, order_by, "server_name", encode, expand_to_metrics
    )


def publish_counters(
    samples: DataFrame,
    topic: Topic,
    body: Body = CAPACITY_BODY_COLUMNS,
    kind: MessageKind = CAPACITY_MESSAGE,
) -> None:
    """Publish one deterministic message per distinct sample, with the columns in ``body`` as the message body."""

    def encode(sorted_df: DataFrame) -> DataFrame:
        with_headers = add_header_time(
            add_trace_ids(sorted_df, ["sample_id"]), "sampled_at"
        )
        return to_messages(with_headers, body, kind, keep=["sample_id"])

    deduplicated = checkpoint(samples.dropDuplicates(["sample_id"]))
    publish(
        label_hosts(deduplicated),
        topic,
        order_by=SAMPLE_ORDER,
        key="server_name",
        encode=encode,
    )


def republish_archive(
    history: DataFrame, topic: Topic, kind: MessageKind = METRIC_MESSAGE
) -> None:
    """Replay each distinct archived record to a topic, unchanged. ``send_order`` is a per-server sequence number."""

    def encode(sorted_df: DataFrame) -> DataFrame:
        return to_messages(
            add_header_time(sorted_df, "published_at"),
            kind=kind,
            keep=["trace_id", "send_order"],
        )

    records = history.withColumn("resource_rank", resource_rank("resource_name"))
    by_server = Series.of(
        records,
        ["server_name"],
        ["published_at", "resource_rank", "trace_id"],
        drop_copies=True,
    )
    numbered = checkpoint(by_server.annotate(send_order=running_count()).rows)
    publish(numbered, topic, order_by=["send_order"], key="server_name", encode=encode)
