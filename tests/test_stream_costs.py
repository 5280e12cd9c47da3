"""Per-batch streaming overhead (files, tasks and metrics) must not scale with the number of state partitions."""

from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from hostmetrics.catalog import QUERIES
from hostmetrics.schemas import METRIC_HISTORY
from hostmetrics.sources.inputs import read_files
from hostmetrics.streaming.pressure import read_pressure, track_pressure
from hostmetrics.streaming.replay import Replay
from hostmetrics.streaming.runner import StreamRun
from tests.support import make_history, values

SERVERS, HOURS = 10, 4
NORMAL_READING_COUNT = 60_000


def count_files_per_period(spark, base_dir: Path, start_query) -> set[int]:
    """Run two batches with a CPU and a memory alert per server and hour; return the distinct per-period file counts."""
    for minute in (0, 1):
        ticks = (
            (60 * hour + minute, f"s{server}")
            for hour in range(HOURS)
            for server in range(SERVERS)
        )
        readings = [
            (*tick, resource, 95) for tick in ticks for resource in ("CPU", "Memory")
        ]
        make_history(spark, readings).write.mode("append").parquet(f"{base_dir}/in")
        history = read_files(spark, f"{base_dir}/in", METRIC_HISTORY, streaming=True)
        start_query(
            history, f"{base_dir}/table", StreamRun(f"{base_dir}/progress", drain=True)
        ).awaitTermination()
    return set(
        Counter(path.parent for path in base_dir.glob("table/**/*.parquet")).values()
    )


def replay_with_sparse_alerts(
    spark, base_dir: Path, monkeypatch, query_name: str, alerts: list[tuple]
):
    """Run a query on mostly normal readings, asserting full delivery and at most two state partitions."""
    session = spark.newSession()
    replays = []
    original_run = Replay.run
    normal_readings = [
        (i / 1000, f"calm{i % SERVERS}", "CPU", 5) for i in range(NORMAL_READING_COUNT)
    ]
    make_history(session, [*alerts[:1], *normal_readings, *alerts[1:]]).write.parquet(
        f"{base_dir}/metric_history.parquet"
    )

    def run_spy(replay: Replay, *args, **kwargs) -> None:
        replays.append(replay)
        original_run(replay, *args, **kwargs)

    monkeypatch.setattr(Replay, "run", run_spy)
    result_df = QUERIES[query_name](session, str(base_dir))
    (staging_dir,) = (
        replay.folder for replay in replays if replay.stream.sparkSession is session
    )
    assert session.read.parquet(
        f"{staging_dir}/inbox"
    ).count() == NORMAL_READING_COUNT + len(alerts)
    state_partitions = [
        entry
        for entry in (staging_dir / "checkpoint/state/0").names()
        if entry.isdigit()
    ]
    assert len(state_partitions) == min(2, spark.sparkContext.defaultParallelism)
    return result_df


def test_batch_handler_lineage_excludes_state_store(spark, tmp_path):
    session = spark.newSession()
    lineages = []
    input_files = []

    def handle_batch(batch_df, batch_id: str) -> None:
        assert batch_df.count() == 10
        lineages.append(batch_df.rdd.toDebugString().decode())
        input_files.extend(
            Path(uri.removeprefix("file:")) for uri in batch_df.inputFiles()
        )

    session.range(20).selectExpr("id % 10 AS id").write.parquet(f"{tmp_path}/in")
    stream = session.readStream.schema("id long").parquet(f"{tmp_path}/in")
    StreamRun(f"{tmp_path}/progress", drain=True).start_on_new_rows(
        stream, handle_batch
    ).awaitTermination()
    assert len(lineages) == 1 and "StateStore" not in lineages[0]
    assert input_files and not any(path.exists() for path in input_files)


def test_pressure_writes_one_file_per_small_period(spark, tmp_path):
    assert count_files_per_period(spark.newSession(), tmp_path, track_pressure) == {1}
    assert values(read_pressure(spark, f"{tmp_path}/table"), "memory_readings") == [
        2
    ] * (2 * SERVERS * HOURS)


def test_replay_uses_one_state_partition_per_core_for_moderate_input(spark):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    queries = []
    session.conf.set("spark.sql.shuffle.partitions", str(100 * cores))

    def start_query(stream, run: StreamRun):
        queries.append(run.start_on_new_rows(stream, lambda batch_df, batch_id: None))
        return queries[-1]

    Replay.of_rows(session.range(30_000 * cores), F.lit(0), deliveries=1).run(
        start_query
    )
    state_metrics = queries[0].lastProgress.stateOperators[0]
    assert (state_metrics.numShufflePartitions, state_metrics.numRowsTotal) == (
        cores,
        30_000 * cores,
    )


def test_normal_readings_do_not_add_pressure_state_partitions(
    spark, tmp_path, monkeypatch
):
    alerts = [
        (2, "s", "CPU", 95),
        (0, "s", "Memory", 85),
        (4, "s", "Memory", 80),
        (5, "s", "Memory", 99),
    ]
    result_df = replay_with_sparse_alerts(
        spark, tmp_path, monkeypatch, "stream_cpu_memory_pressure", alerts
    )
    assert values(
        result_df, "cpu_percent", "memory_readings", "peak_memory_percent"
    ) == [(95, 2, 85)]
