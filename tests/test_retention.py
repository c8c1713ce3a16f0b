"""Tests for streaming log retention: out-of-order records and commits, crash recovery and compaction."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from feedwright.jobs.segments import SegmentedLog
from feedwright.sources.tables import stream_table
from feedwright.streaming.lifecycle import finish
from feedwright.streaming.retention import RetainedLog
from tests.support import timestamp_at, write_input_file, collect_multiset


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes ``(feed, seq)`` records and commits, then runs a job until they are processed."""

    def run(job: RetainedLog, records: list[tuple], commits: list[tuple]) -> None:
        write_input_file(
            tmp_path / "feed_log",
            "feed_log",
            [(feed, seq, timestamp_at(0), None) for feed, seq in records],
        )
        write_input_file(
            tmp_path / "feed_commits",
            "feed_commits",
            [(feed, 0, seq, None) for feed, seq in commits],
        )
        streams = (
            stream_table(spark, str(tmp_path / table), table)
            for table in ("feed_log", "feed_commits")
        )
        finish(job.start(*streams, str(tmp_path / "checkpoint"), available_now=True))

    return run


def collect_offsets(log) -> Counter:
    return collect_multiset(log.select("feed", "seq"))


def test_storage_scales_with_backlog_not_job_age(spark, tmp_path, deliver):
    job = RetainedLog(spark, str(tmp_path / "job"), tidy_every=2)
    for step in range(4):
        deliver(
            job,
            [("f", seq) for seq in range(10 * step, 10 * step + 10)],
            [("f", 10 * step - 3)],
        )
        backlog = Counter(
            ("f", seq) for seq in range(max(10 * step - 2, 0), 10 * step + 10)
        )
        assert collect_offsets(job.read()) == backlog
    assert collect_offsets(job.store.read()) == backlog
    assert (
        len(list(tmp_path.glob("job/log/files/*")))
        == len(list(tmp_path.glob("job/log/files/*/part-*")))
        == 1
    )


def test_replay_after_crash_is_idempotent_and_commits_may_precede_records(
    spark, tmp_path, deliver, monkeypatch
):
    def crash(*_) -> None:
        raise OSError("a crash after the append")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="a crash"
    ):
        patch.setattr(SegmentedLog, "compact", crash)
        failing_job = RetainedLog(spark, str(tmp_path / "job"), tidy_every=1)
        deliver(
            failing_job,
            [("f", 0), ("f", 1), ("f", 1)],
            [("f", 0), ("ahead", 5), ("f", None), ("odd", -7)],
        )
    job = RetainedLog(spark, str(tmp_path / "job"))
    deliver(job, [("ahead", 5), ("ahead", 6), ("odd", -3), ("odd", 0)], [("ahead", 2)])
    assert collect_offsets(job.store.read()) == Counter(
        [("f", 1), ("f", 1), ("ahead", 6), ("odd", 0)]
    )
    assert collect_multiset(job.positions()) == Counter([("f", 0), ("ahead", 5)])
