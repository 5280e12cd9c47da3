"""Command-line interface. Run ``python -m hostmetrics COMMAND``, or pass ``__main__.py`` to ``spark-submit``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hostmetrics import schemas
from hostmetrics.catalog import QUERIES
from hostmetrics.operators.decoding import accepted_messages
from hostmetrics.plans.capacity.consolidation import host_demands, plan_consolidation
from hostmetrics.plans.ingestion.archive import (
    apply_retention,
    merge_topic,
    store_archive,
)
from hostmetrics.plans.ingestion.compaction import FILE_ROWS, compact_archive
from hostmetrics.plans.ingestion.repair import repair_archive
from hostmetrics.plans.ingestion.samples import (
    ingest_lines,
    merge_corrections,
    route_samples_by_validity,
    store_samples,
)
from hostmetrics.plans.publishing import migration, publisher, series_files
from hostmetrics.plans.usage.rollups import store_tiers
from hostmetrics.session import create_session
from hostmetrics.sources.inputs import read_files, read_sample_lines, read_samples
from hostmetrics.sources.table import Table
from hostmetrics.sources.topic import Topic, read_metrics, resolve_topic
from hostmetrics.sources.upkeep import Upkeep
from hostmetrics.streaming import (
    landing,
    notifications,
    pressure,
    rollups,
    routing,
    sessions,
)
from hostmetrics.streaming.monitor import monitor_lines, monitor_samples
from hostmetrics.streaming.resequencing import Resequencer
from hostmetrics.streaming.runner import StreamRun
from hostmetrics.wire import METRIC_MESSAGE, THRESHOLDS, MessageKind, Thresholds

Args = argparse.Namespace
Command = Callable[[SparkSession, Args], StreamingQuery | None]

_CLEANUP_INTERVAL_SECONDS = 900


def _key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _duration_option(help_text: str, default: timedelta | None = None) -> dict:
    return {
        "type": _minutes,
        "default": default,
        "metavar": "MINUTES",
        "help": help_text,
    }


def _path(help_text: str) -> dict:
    return {"required": True, "metavar": "PATH", "help": help_text}


def _key_value_option(help_text: str) -> dict:
    return {
        "action": "append",
        "default": [],
        "type": _key_value,
        "metavar": "KEY=VALUE",
        "help": help_text,
    }


_TOPIC_HELP = "kafka://HOST:PORT[/NAME], or a folder that stands in for a broker"

# Readers that derive the final results from each tracker's table.
_VIEWS = {
    "sliding-usage": rollups.read_sliding_usage,
    "hourly-usage": rollups.read_hourly_usage,
    "silences": sessions.read_silences,
    "sessions": sessions.read_alert_sessions,
    "notifications": notifications.read_notifications,
    "pressure": pressure.read_pressure,
}

# Option groups, keyed by the names passed to _register_command.
_OPTIONS = {
    "samples": {
        "--samples": _path("host samples"),
        "--format": {
            "default": "parquet",
            "choices": ["parquet", "orc", "json", "csv"],
        },
        "--read-option": _key_value_option(
            "option of the file reader, such as maxFilesPerTrigger"
        ),
    },
    "history": {"--history": _path("archived metric records")},
    "readings": {
        "--history": {
            "metavar": "PATH",
            "help": "folder in which metric records arrive; or else give --topic",
        },
        "--topic": {"help": _TOPIC_HELP},
        "--topic-option": _key_value_option("option of the Kafka or Parquet connector"),
    },
    "lines": {
        "--lines": _path("collectors' lines with line_id, file_name and line_text")
    },
    "drop_folder": {
        "--drop-folder": _path("folder of collectors' .csv and .jsonl files")
    },
    "topic": {
        "--topic": {"required": True, "help": _TOPIC_HELP},
        "--topic-option": _key_value_option("option of the Kafka or Parquet connector"),
    },
    "target": {
        "--target": {"required": True, "help": "the new topic, written like --topic"}
    },
    "table": {"--table": _path("the table that the command maintains")},
    "overwrite": {
        "--overwrite": {
            "action": "store_true",
            "help": "replace what is stored instead of adding to it",
        }
    },
    "view": {
        "--view": {
            "choices": list(_VIEWS),
            "help": "finish the rows of the tracker with that name",
        }
    },
    "placements": {"--placements": _path("the inventory log")},
    "partitions": {
        "--partitions": {
            "required": True,
            "type": int,
            "help": "how many the new topic has",
        }
    },
    "folder": {"--folder": _path("new folder for the files")},
    "unordered": {
        "--unordered": {
            "action": "store_true",
            "help": "give up each server's order, and save the shuffle",
        }
    },
    "start_from": {
        "--start-from": {
            "metavar": "PATH",
            "help": "rows to fill the table with if it doesn't exist",
        }
    },
    "quarantine": {"--quarantine": _path("the table that takes rejected input")},
    "output": {
        "--output": {
            "metavar": "PATH",
            "help": "new Parquet folder; without it the first rows are shown",
        }
    },
    "stream": {
        "--checkpoint": _path("where progress is kept; give the same folder to resume"),
        "--interval": {
            "default": StreamRun.interval,
            "help": "time between batches (default: %(default)s)",
        },
        "--drain": {"action": "store_true", "help": "process what is there and stop"},
        "--grace": _duration_option(
            "remove table files of this run once they have been out of use for so long"
        ),
    },
    "remember": {
        "--remember": _duration_option(
            "recognise copies for so long only, which bounds the stream's state"
        )
    },
    "relay": {
        "--waiting": _path("the table of the messages that are being held"),
        "--hold": _duration_option(
            "how long a message waits for older ones (default: 10)", Resequencer.hold
        ),
        "--end": {
            "action": "store_true",
            "help": "the stream has ended: drain it, then send all that still waits",
        },
    },
    "compaction": {
        "--file-rows": {
            "type": int,
            "default": FILE_ROWS,
            "help": "rows that a file should hold at most",
        },
        "--grace": _duration_option(
            "how long replaced files stay for their readers (default: a day)",
            timedelta(days=1),
        ),
    },
    "limit": {
        "--limit": {
            "type": float,
            "default": THRESHOLDS.info,
            "help": "usage that receivers must stay below",
        }
    },
    "thresholds": {
        "--thresholds": {
            "nargs": 3,
            "type": float,
            "default": [],
            "metavar": ("INFO", "WARN", "CRIT"),
        }
    },
    "repeatable": {
        "--repeatable": {
            "action": "store_true",
            "help": "stamp sample times and derived trace ids",
        }
    },
    "kind": {
        "--message-type": {},
        "--source": {},
        "--version": {},
        "--double-encode": {"action": argparse.BooleanOptionalAction},
    },
    "body": {
        "--body": {
            "nargs": "+",
            "default": publisher.CAPACITY_BODY_COLUMNS,
            "metavar": "COLUMN",
        }
    },
    "cutoff": {
        "--cutoff": {
            "required": True,
            "type": datetime.fromisoformat,
            "help": "thin out what is older than this",
        },
        "--since": {
            "type": datetime.fromisoformat,
            "help": "cutoff of the previous run",
        },
    },
    "keep_versions": {
        "--keep-versions": {
            "type": int,
            "default": 1,
            "help": "versions that readers may still use",
        }
    },
    "query": {
        "query": {"choices": list(QUERIES), "metavar": "QUERY"},
        "--data": _path("folder that holds the input tables as NAME.parquet"),
    },
}

_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*option_groups: str) -> Callable[[Command], Command]:
    def register(func: Command) -> Command:
        _COMMANDS[func] = option_groups
        return func

    return register


@_register_command("samples", "topic", "stream", "thresholds", "repeatable", "kind")
def monitor(spark: SparkSession, args: Args) -> StreamingQuery:
    """Stream samples from a folder, assign alert levels and publish three messages per sample."""
    samples = _read_sample_stream(spark, args)
    kind = _resolve_message_kind(args, METRIC_MESSAGE)
    return monitor_samples(
        samples,
        _get_topic(args),
        _build_stream_run(args),
        args.repeatable,
        _build_thresholds(args),
        kind,
    )


@_register_command("drop_folder", "topic", "quarantine", "stream", "thresholds", "kind")
def monitor_files(spark: SparkSession, args: Args) -> StreamingQuery:
    """Stream CSV and JSON files from a drop folder, publish their samples and quarantine invalid lines."""
    lines = read_sample_lines(spark, args.drop_folder, streaming=True)
    kind = _resolve_message_kind(args, METRIC_MESSAGE)
    return monitor_lines(
        lines,
        _get_topic(args),
        args.quarantine,
        _build_stream_run(args),
        _build_thresholds(args),
        kind,
    )


@_register_command("samples", "topic", "thresholds", "kind", "unordered")
def backfill(spark: SparkSession, args: Args) -> None:
    """Publish stored samples as deterministic messages."""
    samples = _read_sample_batch(spark, args)
    topic = _get_topic(args)
    kind = _resolve_message_kind(args, METRIC_MESSAGE)
    publisher.publish_samples(
        samples,
        topic,
        thresholds=_build_thresholds(args),
        kind=kind,
        ordered=not args.unordered,
    )


@_register_command("samples", "table", "thresholds", "overwrite")
def grade(spark: SparkSession, args: Args) -> None:
    """Convert samples to metric records with alert levels and write them to a table."""
    publisher.store_metrics(
        _read_sample_batch(spark, args),
        args.table,
        _build_thresholds(args),
        args.overwrite,
    )


@_register_command("samples", "topic", "body", "kind")
def publish_counters(spark: SparkSession, args: Args) -> None:
    """Publish selected sample columns as a separate message type."""
    publisher.publish_counters(
        _read_sample_batch(spark, args),
        _get_topic(args),
        args.body,
        _resolve_message_kind(args, publisher.CAPACITY_MESSAGE),
    )


@_register_command("history", "topic", "kind")
def republish(spark: SparkSession, args: Args) -> None:
    """Replay the archive to a topic, preserving per-server order."""
    history = read_files(spark, args.history, schemas.METRIC_HISTORY)
    publisher.republish_archive(
        history, _get_topic(args), _resolve_message_kind(args, METRIC_MESSAGE)
    )


@_register_command("topic", "target", "quarantine")
def reencode(spark: SparkSession, args: Args) -> None:
    """Copy double-encoded messages to a new topic as plain JSON."""
    migration.reencode_plain(
        _get_topic(args).read(spark), _get_target_topic(args), args.quarantine
    )


@_register_command("topic", "target", "partitions", "table")
def repartition(spark: SparkSession, args: Args) -> None:
    """Copy the topic to an empty one with a different partition count, and store the old-to-new offset mapping."""
    migration.repartition(
        _get_topic(args).read(spark),
        _get_target_topic(args),
        args.partitions,
        args.table,
    )


@_register_command("history", "folder")
def export_series(spark: SparkSession, args: Args) -> None:
    """Export the archive as text files of labelled data points for a time-series database."""
    series_files.export_series(
        read_files(spark, args.history, schemas.METRIC_HISTORY), args.folder
    )


@_register_command("topic", "output")
def read_topic(spark: SparkSession, args: Args) -> None:
    """Read the topic as a typed table, with undecodable records flagged."""
    _write_or_show(read_metrics(spark, _get_topic(args)), args)


@_register_command("drop_folder", "table", "quarantine", "overwrite")
def ingest(spark: SparkSession, args: Args) -> None:
    """Load collector files into a sample table and quarantine invalid lines."""
    ingest_lines(
        read_sample_lines(spark, args.drop_folder),
        args.table,
        args.quarantine,
        args.overwrite,
    )


@_register_command("samples", "table", "quarantine", "overwrite")
def validate(spark: SparkSession, args: Args) -> None:
    """Write valid samples to a table and quarantine invalid ones with the names of their failed rules."""
    route_samples_by_validity(
        _read_sample_batch(spark, args), args.table, args.quarantine, args.overwrite
    )


@_register_command("lines", "table", "start_from")
def correct(spark: SparkSession, args: Args) -> None:
    """Upsert new and corrected collector samples into the sample table."""
    table = Table(spark, args.table)
    if args.start_from and not table.exists:
        table = store_samples(read_samples(spark, args.start_from), args.table)
    merge_corrections(table, read_files(spark, args.lines, schemas.SAMPLE_LINES))


@_register_command("topic", "table", "start_from")
def archive(spark: SparkSession, args: Args) -> None:
    """Merge the topic's messages into the metric archive, skipping duplicates."""
    table = Table(spark, args.table, "published_at")
    if args.start_from and not table.exists:
        table = store_archive(
            read_files(spark, args.start_from, schemas.METRIC_HISTORY), args.table
        )
    merge_topic(table, _get_topic(args).read(spark))


@_register_command("history", "table", "quarantine")
def repair(spark: SparkSession, args: Args) -> None:
    """Fix spellings and alert levels in archived records, add them to a clean table and quarantine unfixable ones."""
    repair_archive(
        read_files(spark, args.history, schemas.METRIC_HISTORY),
        args.table,
        args.quarantine,
    )


@_register_command("table", "cutoff")
def retention(spark: SparkSession, args: Args) -> None:
    """Downsample archived records older than the cutoff to alerts and hourly peaks."""
    apply_retention(Table(spark, args.table), args.cutoff, args.since)


@_register_command("table", "compaction")
def compact(spark: SparkSession, args: Args) -> None:
    """Compact the archive into sorted files, and list expired paths written by other runs."""
    for path in compact_archive(spark, args.table, args.file_rows, args.grace):
        print(path)


@_register_command("samples", "placements", "limit", "output")
def consolidate(spark: SparkSession, args: Args) -> None:
    """Plan which hosts can be shut down and where to move their workloads."""
    demands = host_demands(
        _read_sample_batch(spark, args),
        read_files(spark, args.placements, schemas.HOST_PLACEMENTS),
    )
    _write_or_show(plan_consolidation(demands, args.limit), args)


@_register_command("samples", "table")
def rollup(spark: SparkSession, args: Args) -> None:
    """Downsample samples into the 5m, 1h and 1d tables under the table path."""
    store_tiers(_read_sample_batch(spark, args), args.table)


@_register_command("topic", "table", "quarantine", "stream", "remember")
def land(spark: SparkSession, args: Args) -> StreamingQuery:
    """Stream the topic into a typed table, deduplicating messages."""
    return landing.land_topic(
        _read_topic_stream(spark, args),
        args.table,
        args.quarantine,
        _build_stream_run(args),
    )


@_register_command("topic", "placements", "target", "stream", "remember")
def route_alerts(spark: SparkSession, args: Args) -> StreamingQuery:
    """Enrich warning and critical readings with host placement and route them to one topic per alert level."""
    return routing.route_alerts(
        _read_topic_stream(spark, args),
        args.placements,
        _get_target_topic(args),
        _build_stream_run(args),
    )


@_register_command("topic", "target", "quarantine", "stream", "relay")
def resequence(spark: SparkSession, args: Args) -> None:
    """Forward each server's messages in event-time order, excluding retries and records outside the time bounds."""
    resequencer = Resequencer(
        _get_target_topic(args), args.waiting, args.quarantine, args.hold
    )
    stream_run = replace(_build_stream_run(args), drain=args.drain or args.end)
    _await_with_cleanup(
        spark, resequencer.start(_read_topic_stream(spark, args), stream_run), args
    )
    if args.end:
        resequencer.finish(spark)


@_register_command("topic", "table", "stream")
def track_status(spark: SparkSession, args: Args) -> StreamingQuery:
    """Track each server's latest usage and alert level."""
    return landing.track_server_status(
        _read_topic_stream(spark, args), args.table, _build_stream_run(args)
    )


@_register_command("topic", "table", "stream", "remember")
def track_sliding_usage(spark: SparkSession, args: Args) -> StreamingQuery:
    """Track usage over fifteen-minute windows that slide every five minutes."""
    return rollups.track_sliding_usage(
        _read_topic_stream(spark, args), args.table, _build_stream_run(args)
    )


@_register_command("samples", "table", "stream", "remember")
def track_hourly_usage(spark: SparkSession, args: Args) -> StreamingQuery:
    """Track hourly usage and alert level counts per host."""
    return rollups.track_hourly_usage(
        _read_sample_stream(spark, args), args.table, _build_stream_run(args)
    )


@_register_command("samples", "table", "stream")
def track_silences(spark: SparkSession, args: Args) -> StreamingQuery:
    """Track each host's reporting sessions and the gaps between them."""
    return sessions.track_silent_hosts(
        _read_sample_stream(spark, args), args.table, _build_stream_run(args)
    )


@_register_command("readings", "table", "stream", "remember")
def track_sessions(spark: SparkSession, args: Args) -> StreamingQuery:
    """Track alert sessions per server."""
    return sessions.track_alert_sessions(
        _read_history_stream(spark, args), args.table, _build_stream_run(args)
    )


@_register_command("readings", "table", "stream", "remember")
def track_notifications(spark: SparkSession, args: Args) -> StreamingQuery:
    """Track throttled notifications for warning and critical readings."""
    return notifications.track_notifications(
        _read_history_stream(spark, args), args.table, _build_stream_run(args)
    )


@_register_command("readings", "table", "stream", "remember")
def track_pressure(spark: SparkSession, args: Args) -> StreamingQuery:
    """Track critical CPU readings that coincide with memory pressure."""
    return pressure.track_pressure(
        _read_history_stream(spark, args), args.table, _build_stream_run(args)
    )


@_register_command("table", "view", "output")
def export(spark: SparkSession, args: Args) -> None:
    """Show a table's contents, or export them as plain Parquet."""
    _write_or_show(
        (
            _VIEWS[args.view](spark, args.table)
            if args.view
            else Table(spark, args.table).read()
        ),
        args,
    )


@_register_command("table", "keep_versions")
def retired_folders(spark: SparkSession, args: Args) -> None:
    """List the folders that a table no longer needs."""
    for folder in Table(spark, args.table).retired_folders(args.keep_versions):
        print(folder)


@_register_command("query", "output")
def query(spark: SparkSession, args: Args) -> None:
    """Run one of the named queries on a folder of input tables."""
    _write_or_show(QUERIES[args.query](spark, args.data), args)


def _read_sample_batch(spark: SparkSession, args: Args) -> DataFrame:
    return read_samples(
        spark, args.samples, args.format, options=dict(args.read_option)
    )


def _read_sample_stream(spark: SparkSession, args: Args) -> DataFrame:
    return read_samples(
        spark, args.samples, args.format, streaming=True, options=dict(args.read_option)
    )


def _read_history_stream(spark: SparkSession, args: Args) -> DataFrame:
    if bool(args.history) == bool(args.topic):
        raise SystemExit("give either --history or --topic")
    if args.topic:
        return accepted_messages(_read_topic_stream(spark, args)).select(
            schemas.METRIC_HISTORY.names
        )
    return read_files(spark, args.history, schemas.METRIC_HISTORY, streaming=True)


def _read_topic_stream(spark: SparkSession, args: Args) -> DataFrame:
    return _get_topic(args).read(spark, streaming=True)


def _get_topic(args: Args) -> Topic:
    return resolve_topic(args.topic, dict(args.topic_option))


def _get_target_topic(args: Args) -> Topic:
    return resolve_topic(args.target, dict(args.topic_option))


def _build_stream_run(args: Args) -> StreamRun:
    return StreamRun(
        args.checkpoint, args.interval, args.drain, getattr(args, "remember", None)
    )


def _await_with_cleanup(
    spark: SparkSession, streaming_query: StreamingQuery, args: Args
) -> None:
    """Wait for the query to terminate, periodically deleting its obsolete table files if ``--grace`` is set."""
    table_paths = [
        getattr(args, name)
        for name in ("table", "quarantine")
        if name in args and args.grace is not None
    ]
    terminated = False
    while not terminated:
        terminated = streaming_query.awaitTermination(_CLEANUP_INTERVAL_SECONDS)
        for main_table in (Upkeep(spark, path) for path in table_paths):
            for table in (main_table, *main_table.side_tables):
                table.reclaim(args.grace)


def _build_thresholds(args: Args) -> Thresholds:
    return Thresholds(*args.thresholds)


def _resolve_message_kind(args: Args, default_kind: MessageKind) -> MessageKind:
    overrides = {
        name: getattr(args, name)
        for name in ("message_type", "source", "version", "double_encode")
    }
    return replace(
        default_kind,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _write_or_show(df: DataFrame, args: Args) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hostmetrics", description="Server telemetry on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for func, option_groups in _COMMANDS.items():
        name = func.__name__.replace("_", "-")
        summary = func.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=func)
        for group in option_groups:
            for flag, definition in _OPTIONS[group].items():
                subparser.add_argument(flag, **definition)
    subparsers.add_parser("queries", help="List the named queries.").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, func in QUERIES.items():
            print(f"{name:32}{func.__doc__}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("hostmetrics").setLevel(logging.INFO)
    spark = create_session(f"hostmetrics {args.command.__name__}")
    if streaming_query := args.command(spark, args):
        _await_with_cleanup(spark, streaming_query, args)
