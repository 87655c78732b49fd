"""Daily counts of a change feed that arrives in pieces."""

from __future__ import annotations

from datetime import date, datetime, timezone

from imagelake.streaming.feed_counts import feed_counts, start_feed_counts
from imagelake.streaming.index_sync import feed_stream


def test_counts_outlast_a_restart_without_new_files(spark, tmp_path):
    landing, rows, checkpoint = (str(tmp_path / name) for name in ("landing", "rows", "checkpoint"))
    moment = datetime(2026, 1, 2, 12, 0, 0, 1, tzinfo=timezone.utc)
    # Made-up changes: one row twice, and one that differs by a microsecond.
    changes = [("a", 1, moment), ("a", 1, moment), ("a", 1, moment.replace(microsecond=2)), ("b", 2, moment)]
    feed = spark.createDataFrame(
        [(key, [1.0], n, "insert", n, at) for key, n, at in changes],
        "file_path string, clip_embeddings array<float>, id long, _change_type string, "
        "_commit_version long, _commit_timestamp timestamp")

    def counts():
        start_feed_counts(feed_stream(spark, landing), rows, checkpoint).awaitTermination()
        return [tuple(r) for r in feed_counts(spark, rows).collect()]

    feed.write.parquet(landing)
    assert counts() == [(date(2026, 1, 2), "insert", 3)]
    assert counts() == [(date(2026, 1, 2), "insert", 3)]
    feed.write.mode("append").parquet(landing)  # the same rows arrive again
    assert counts() == [(date(2026, 1, 2), "insert", 3)]
