"""Tests for the memory and storage footprint of publishing, storing and reading topic messages."""

from hostmetrics.functions.identifiers import uuid_to_bytes
from hostmetrics.operators.decoding import distinct_messages
from hostmetrics.plans.publishing.publisher import publish_samples
from hostmetrics.plans.stages import queries as stages
from hostmetrics.sources import offsets
from hostmetrics.sources.scratch import cached
from hostmetrics.sources.topic import TopicFolder
from tests.support import assert_same_rows, make_samples, make_table, values


def test_unordered_publishing_caches_samples_instead_of_messages(
    spark, tmp_path, monkeypatch
):
    cache_calls = []

    def cached_spy(df):
        cache_calls.append((df.count(), "msg_value" in df.columns))
        return cached(df)

    monkeypatch.setattr(offsets, "cached", cached_spy)
    make_samples(spark, *[{}] * 10).write.parquet(f"{tmp_path}/host_samples.parquet")
    assert stages.publish(spark, str(tmp_path)).distinct().count() == 30
    assert cache_calls == [(10, False)]


def test_topic_folder_default_codec_compresses_better_than_snappy(spark, tmp_path):
    def measure_topic_size(name: str, **options: str) -> int:
        publish_samples(
            make_samples(spark, *[{}] * 2000),
            TopicFolder(f"{tmp_path}/{name}", options),
        )
        return sum(
            path.stat().st_size for path in tmp_path.glob(f"{name}/**/*.parquet")
        )

    assert measure_topic_size("default") < 0.6 * measure_topic_size(
        "snappy", compression="snappy"
    )


def test_deduplication_on_binary_ids_has_no_collisions(spark):
    # Synthetic IDs. The second is a UUID whose binary form equals the ASCII bytes of the third.
    uuid = "00a1b2c3-d4e5-3f60-8000-0123456789ff"
    ascii_uuid = "61616161-6161-6161-6161-616161616161"
    short_id = "a" * 16
    ids = [
        uuid,
        ascii_uuid,
        short_id,
        uuid.upper(),
        uuid.replace("-", ""),
        f"{uuid}\n",
        "",
        None,
    ]
    df = make_table(
        spark,
        [(trace_id, usage) for usage in (1, 1, None) for trace_id in ids],
        "trace_id string, usage int",
    )
    assert_same_rows(distinct_messages(df), df.distinct())
    assert [
        id_bytes and len(id_bytes) for id_bytes in values(df, uuid_to_bytes("trace_id"))
    ] == [16, 16, *[None] * 6] * 3
