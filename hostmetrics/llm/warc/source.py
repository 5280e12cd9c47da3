"""The ``warc`` data source for ``spark.read`` and ``DataFrame.write``.

``read_warc`` and ``write_warc`` resolve paths as Spark does, so a path without a scheme uses the default file system.
Files are then opened with Arrow, which supports local and mounted disks, HDFS, S3, Google Cloud Storage and Azure.
"""

import json
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from gzip import BadGzipFile
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    Filter,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hostmetrics.llm.warc.http_payloads import PayloadTooLarge, payload_text
from hostmetrics.llm.warc.predicates import can_evaluate, evaluate
from hostmetrics.llm.warc.records import encode_record, scan_range, split_block
from hostmetrics.sources.folders import SharedPath

# Column names mapped to standard WARC headers.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
_COMPRESSION_LEVEL = 3
_FILE_BYTES = 128 * 2**20
_MIN_SPLIT_BYTES = 4 * 2**20
_BATCH_BYTES = 8 * 2**20
_BYTES_PER_ROW = 1024
_BUFFER_BYTES = 2**18


def read_warc(
    spark: SparkSession,
    path: str,
    payloads: bool = True,
    header_columns: Mapping[str, str] | None = None,
    texts: bool = False,
    split_bytes: int = _FILE_BYTES,
) -> DataFrame:
    """Read one row per record from a file, or recursively from a directory's ``.warc`` and ``.warc.gz`` files.

    Returns the ``HEADER_COLUMNS``, any extra ``header_columns``, ``content_length``, ``path`` and a map of all
    ``headers`` keyed by lowercase name. ``payloads`` adds ``http_headers`` and the raw ``payload``, and ``texts`` adds
    the decoded ``text`` (see ``payload_text``). Filters on any column before ``headers`` are pushed down and evaluated
    before the record's block is read.

    Each task reads about ``split_bytes``. Larger files are split if their records are compressed individually.

    Missing headers are null. An empty directory or file yields no rows. A corrupt file, or a record whose text would
    not fit in memory, fails the job with an error identifying it. Filter on ``record_id`` to skip an oversized record.
    """
    options = {
        "payloads": payloads,
        "texts": texts,
        "split_bytes": split_bytes,
        "header_columns": json.dumps(dict(header_columns or {})),
        "min_partitions": spark.sparkContext.defaultParallelism,
    }
    location = _validate_path(SharedPath(spark, path))
    # Spark only replans a scan that has a filter to push down; otherwise it reuses the last plan and its stale filters.
    return (
        _register_source(spark)
        .read.format("warc")
        .options(**options)
        .load(location)
        .where("path IS NOT NULL")
    )


def write_warc(
    records: DataFrame,
    output_dir: str,
    level: int | None = _COMPRESSION_LEVEL,
    file_bytes: int = _FILE_BYTES,
) -> None:
    """Append rows to a directory as WARC records, compressed individually unless ``level`` is None.

    Writes whichever of the ``HEADER_COLUMNS``, ``headers``, ``http_headers`` and ``payload`` are present, omitting
    null headers. Files are committed only after all tasks succeed, so task retries create no duplicates and a failed
    job leaves no partial output.
    """
    target = SharedPath(_register_source(records.sparkSession), output_dir)
    target.make_folder()
    writer = records.write.format("warc").options(
        level=json.dumps(level), file_bytes=file_bytes
    )
    writer.mode("append").save(_validate_path(target))


def _validate_path(path: SharedPath) -> str:
    """Return the fully qualified path, failing fast on the driver if Arrow can't open it."""
    _resolve(location := path.resolved())
    return location


def _register_source(spark: SparkSession) -> SparkSession:
    # Spark looks up Python data sources in the calling thread's active session, not the one that reads or writes.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        columns = [f"`{name}` string" for name in self._header_columns()]
        columns += ["content_length long", "path string", "headers map<string, string>"]
        if self.options.get("payloads", "true").lower() == "true":
            columns += ["http_headers string", "payload binary"]
        if self.options.get("texts", "false").lower() == "true":
            columns += ["text string"]
        return ", ".join(columns)

    def reader(self, schema: StructType) -> "WarcReader":
        split_options = int(self.options.get("min_partitions", 1)), int(
            self.options.get("split_bytes", _FILE_BYTES)
        )
        return WarcReader(
            self.options["path"],
            to_arrow_schema(schema),
            self._header_columns(),
            *split_options,
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are only ever added to; write to a new folder instead"
            )
        level = self.options.get("level", str(_COMPRESSION_LEVEL))
        file_bytes = self.options.get("file_bytes", _FILE_BYTES)
        return WarcWriter(self.options["path"], json.loads(level), int(file_bytes))

    def _header_columns(self) -> dict[str, str]:
        return {
            **HEADER_COLUMNS,
            **json.loads(self.options.get("header_columns", "{}")),
        }


class _Split(NamedTuple):
    path: str
    start: int
    end: int

    @property
    def size(self) -> int:
        return self.end - self.start


class WarcReader(DataSourceReader):
    def __init__(
        self,
        location: str,
        schema: pa.Schema,
        header_columns: Mapping[str, str],
        min_partitions: int,
        split_bytes: int,
    ):
        self._location, self._schema = location, schema
        self._min_partitions = min_partitions
        self._split_bytes = split_bytes
        self._header_columns = {
            column: header.lower() for column, header in header_columns.items()
        }
        self._conditions: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> list[Filter]:
        pushdown_columns = {*self._header_columns, "content_length", "path"}
        self._conditions = [
            predicate
            for predicate in filters
            if can_evaluate(predicate, pushdown_columns)
        ]
        return [
            predicate
            for predicate in filters
            if not can_evaluate(predicate, pushdown_columns)
        ]

    def partitions(self) -> list[InputPartition]:
        """Bin-pack large-file splits and whole small files into partitions of a target size, largest first."""
        files = _list_archive_files(self._location)
        target_bytes = min(
            sum(file.size for file in files) / self._min_partitions, self._split_bytes
        )
        split_bytes = min(max(target_bytes, _MIN_SPLIT_BYTES), self._split_bytes)
        splits = (split for file in files for split in _plan_splits(file, split_bytes))
        partitions, partition_bytes = [[]], 0
        for split in sorted(splits, key=lambda split: (-split.size, split)):
            if partition_bytes and partition_bytes + split.size > target_bytes:
                partitions.append([])
                partition_bytes = 0
            partitions[-1].append(split)
            partition_bytes += split.size
        return [InputPartition(partition_splits) for partition_splits in partitions]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        file_system, _ = _resolve(self._location)
        rows, buffered_bytes = [], 0
        for row in (
            row for split in partition.value for row in self._rows(file_system, split)
        ):
            rows.append(row)
            buffered_bytes += (
                _BYTES_PER_ROW
                + len(row.get("payload", b""))
                + len(row.get("text") or "")
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, file_system: fs.FileSystem, split: _Split) -> Iterator[dict]:
        path = split.path
        needs_text = "text" in self._schema.names
        needs_block = not {"http_headers", "payload", "text"}.isdisjoint(
            self._schema.names
        )
        try:
            with file_system.open_input_file(path) as file:
                for headers, read_block in scan_range(file, split.start, split.end):
                    row = {
                        column: headers.get(header)
                        for column, header in self._header_columns.items()
                    }
                    row.update(
                        content_length=int(headers["content-length"]),
                        path=path,
                        headers=headers,
                    )
                    if all(evaluate(predicate, row) for predicate in self._conditions):
                        if needs_block:
                            row["http_headers"], row["payload"] = split_block(
                                headers, read_block()
                            )
                        if needs_text:
                            row["text"] = payload_text(
                                row["http_headers"], row["payload"]
                            )
                        yield row
        except PayloadTooLarge as error:
            raise PayloadTooLarge(
                f"record {headers.get('warc-record-id')} of {path} {error}"
            ) from error
        except (BadGzipFile, EOFError, ValueError, zlib.error) as error:
            raise ValueError(f"{path} is damaged: {error}") from error


@dataclass
class _StagedFiles(WriterCommitMessage):
    """Commit message listing the files staged by one task."""

    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """A writer that stages files in a per-job directory, with an underscore prefix to hide them from readers."""

    def __init__(self, location: str, level: int | None, file_bytes: int):
        self._location = location
        self._level = level
        self._file_bytes = file_bytes
        self._drafts = f"{location}/_drafts-{uuid.uuid4().hex}"
        file_system, staging_dir = _resolve(self._drafts)
        file_system.create_dir(staging_dir)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedFiles:
        file_system, staging_dir = _resolve(self._drafts)
        records = (self._encode(row) for batch in iterator for row in batch.to_pylist())
        names = []
        for record in records:
            names.append(
                f"{uuid.uuid4().hex}.warc{'' if self._level is None else '.gz'}"
            )
            with file_system.open_output_stream(
                f"{staging_dir}/_{names[-1]}", None, _BUFFER_BYTES
            ) as file:
                bytes_written = file.write(record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _StagedFiles(names)

    def commit(self, messages: list[_StagedFiles]) -> None:
        (file_system, staging_dir), (_, output_dir) = _resolve(self._drafts), _resolve(
            self._location
        )
        names = [name for message in messages for name in message.names]
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    lambda name: file_system.move(
                        f"{staging_dir}/_{name}", f"{output_dir}/{name}"
                    ),
                    names,
                )
            )
        file_system.delete_dir(staging_dir)

    def abort(self, messages: list[_StagedFiles | None]) -> None:
        file_system, staging_dir = _resolve(self._drafts)
        file_system.delete_dir(staging_dir)

    def _encode(self, row: dict) -> bytes:
        headers = {
            header: row[column]
            for column, header in HEADER_COLUMNS.items()
            if row.get(column) is not None
        }
        reserved = {"content-length", *map(str.lower, headers)}
        extra_headers = row.get("headers") or ()
        headers.update(
            (name, value)
            for name, value in extra_headers
            if value is not None and name.lower() not in reserved
        )
        http_headers = (
            b""
            if row.get("http_headers") is None
            else row["http_headers"].encode("latin-1") + b"\r\n\r\n"
        )
        return encode_record(
            headers, http_headers + (row.get("payload") or b""), self._level
        )


def _resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Return a location's Arrow file system and path. Hadoop paths are unescaped; Arrow expects percent-encoding."""
    if not (
        match := re.fullmatch(
            r"([a-z][a-z0-9+.-]*):(//[^/]*)?(.*)", location, re.DOTALL
        )
    ):
        raise ValueError(
            f"{location} names no file system; give its scheme, or use read_warc and write_warc"
        )
    scheme, authority, path = match.groups("//")
    try:
        return fs.FileSystem.from_uri(
            f"{re.sub('^s3[an]$', 's3', scheme)}:{authority}{quote(path)}"
        )
    except (pa.ArrowException, OSError) as error:
        raise ValueError(
            f"archives can't lie at {location}, because Arrow can't open it: {error}"
        ) from error


def _plan_splits(file: fs.FileInfo, split_bytes: float) -> list[_Split]:
    """Divide a gzip file into byte ranges of about ``split_bytes``.

    Uncompressed files are not splittable, because a record is indistinguishable from one embedded in a payload.
    """
    num_splits = max(round(file.size / split_bytes), 1) if file.extension == "gz" else 1
    return [
        _Split(file.path, *bounds)
        for bounds in pairwise(
            file.size * i // num_splits for i in range(num_splits + 1)
        )
    ]


def _list_archive_files(location: str) -> list[fs.FileInfo]:
    file_system, path = _resolve(location)
    if (entry := file_system.get_file_info(path)).is_file:
        return [entry]
    entries = file_system.get_file_info(fs.FileSelector(path, recursive=True))
    return [
        entry
        for entry in entries
        if entry.is_file and re.fullmatch(r"[^_.].*\.warc(\.gz)?", entry.base_name)
    ]
