"""Store intermediate results in the cluster's shared directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostmetrics.session import configured

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_MAX_BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_ROW = 32


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may go without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hostmetrics-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/hostmetrics/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame that several steps read, so that it is computed only once."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write Parquet to allow column pruning and accurate size estimates for join planning."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, "rows"))


def materialize_and_clean_shuffles(rows: DataFrame) -> DataFrame:
    """Run ``materialize`` and free its shuffle files immediately, so a job needs disk for only one phase at a time."""
    with configured(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return materialize(rows)


@contextmanager
def interim_phase(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize_and_clean_shuffles``, but delete the output on exit. For large data used only in the block."""
    spark = rows.sparkSession
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(
        path := new_scratch_path(spark, "interim")
    )
    try:
        with configured(spark, _SHUFFLE_CLEANUP_SETTINGS):
            materialized_df = _write_and_reload(rows, path)
        yield materialized_df
    finally:
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame on the executors for reuse within the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Broadcast checkpointed join keys if they fit. Their size is measured because Spark can only estimate it."""
    size_bytes = keys_df.selectExpr(
        f"coalesce(sum(octet_length(string(struct(*))) + {_BYTES_PER_ROW}), 0)"
    ).first()[0]
    return F.broadcast(keys_df) if size_bytes <= _MAX_BROADCAST_BYTES else keys_df
