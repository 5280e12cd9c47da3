"""Structured Streaming jobs.

Telemetry can arrive days late and must still be counted, so these jobs don't drop late data with a watermark. Spark's
state store deduplicates by key without a table scan. Partial sums are appended and aggregated on read or during
compaction; other results are recomputed only near new rows with the same key. Every table records its last committed
batch, which makes batch replays idempotent.

Two cases trade these guarantees for bounded state: the relay in ``resequencing``, and runs that limit state retention
with ``remember``.
"""
