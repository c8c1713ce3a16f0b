"""Long-running receiver tasks that keep live feed connections open and write to the landing directory.

Micro-batch tasks are short-lived and would close their connections on exit. Receivers therefore run as a
separate Spark job, and the ``rsvp_feed`` source reads the segments they write. The driver only lists the files.
"""

from __future__ import annotations

import logging
import math
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from dataclasses import dataclass

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.operators.scan import count_before, with_running_aggregates
from feedwright.session import register_modules_by_value
from feedwright.sources.http import Listening, extract_endpoints, stream_endpoints
from feedwright.sources.landing import (
    COMMITTED_METADATA_FILE,
    STOP_MARKER_FILE,
    SegmentWriter,
    list_segments,
    format_segment_name,
)
from feedwright.sources.shared_folder import SharedFolder

register_modules_by_value(__name__)

_ASSIGNMENTS_PATH = "_shares"
_POLL_SECONDS = 0.5
_CLEANUP_THREADS = 16


@dataclass(frozen=True)
class Receiving:
    """Execution settings for receiver tasks.

    Received rows are flushed every ``roll_seconds``. With ``twins``, each endpoint is read by two replica
    tasks in separate jobs. A failed job is resubmitted up to ``max_restarts`` times. Each task needs a
    dedicated core, plus one for the streaming query, unless the feeds are finite and ``in_turns`` lets tasks
    queue for cores. With ``all_or_none``, all tasks stop as soon as any endpoint fails permanently.
    """

    roll_seconds: float = 5
    twins: bool = False
    max_restarts: int = 8
    in_turns: bool = False
    all_or_none: bool = False


class ReceiverManager:
    """Manages one receiver run, writing and cleaning up segments only in its own new ``folder`` under ``landing``."""

    def __init__(
        self,
        landing: SharedFolder,
        listening: Listening,
        receiver_config: Receiving = Receiving(),
    ) -> None:
        self._landing = landing
        self._listening = listening
        self._receiving = receiver_config
        self._name = f"run-{uuid.uuid4().hex}"
        self.folder = landing / self._name

    def deal(self, endpoints_df: DataFrame) -> DataFrame:
        """Assign distinct ``(feed, url)`` pairs to tasks round-robin, or raise if there are too few cores.

        Assignments are written to the run directory, and the result has just one row per task. This avoids a
        shuffle dependency, which would pull tasks onto the host holding the shuffle data and, if that host
        were lost, relaunch them all alongside the attempts still running.
        """
        indexed_df = with_running_aggregates(
            endpoints_df.select("feed", "url").distinct(),
            [],
            ["feed", "url"],
            place=count_before(),
        )
        n_tasks = max(math.ceil(indexed_df.count() / self._listening.connections), 1)
        n_cores = n_tasks * (1 + self._receiving.twins)
        if (
            not self._receiving.in_turns
            and n_cores >= endpoints_df.sparkSession.sparkContext.defaultParallelism
        ):
            raise ValueError(
                f"{n_cores} receiving tasks leave no core to commit; add cores or raise 'connections'"
            )
        assignments_uri = (self.folder / _ASSIGNMENTS_PATH).uri

        def write_assignment(
            task_key: tuple[pa.Scalar], assignment: pa.Table
        ) -> pa.Table:
            SharedFolder(assignments_uri).write_note(
                str(task_key[0]), extract_endpoints(assignment)
            )
            return pa.table({"n_endpoints": [assignment.num_rows]})

        assignment_counts_df = indexed_df.groupBy(
            F.col("place") % n_tasks
        ).applyInArrow(write_assignment, "n_endpoints BIGINT")
        assignment_counts_df.write.format("noop").mode("append").save()
        return endpoints_df.sparkSession.range(n_tasks, numPartitions=n_tasks)

    def receive(
        self, tasks_df: DataFrame, should_continue: Callable[[], bool]
    ) -> str | None:
        """Run the receivers in ``tasks_df`` while ``should_continue()`` is true, deleting committed segments periodically.

        Previous runs in the landing directory are signaled to stop. On return, all connections are closed
        and all received rows are flushed. Returns an error message if an endpoint failed permanently.
        """
        self.folder.create()
        for previous_run in (
            self._landing / name for name in self._landing.folders() - {self._name}
        ):
            if not previous_run.holds(STOP_MARKER_FILE):
                previous_run.write_note(STOP_MARKER_FILE, True)
        with ThreadPoolExecutor() as pool:
            jobs = [
                pool.submit(self._run_job, tasks_df, replica)
                for replica in range(1 + self._receiving.twins)
            ]
            try:
                while should_continue():
                    done, running = wait(jobs, _POLL_SECONDS, FIRST_EXCEPTION)
                    if not running or any(job.exception() for job in done):
                        break
                    self.free_committed()
            finally:
                self.folder.write_note(STOP_MARKER_FILE, True)
        return max(filter(None, [job.result() for job in jobs]), default=None)

    def free_committed(self) -> None:
        """Delete the segments of this run that the stream has committed."""
        committed_offsets = self._landing.read_note(COMMITTED_METADATA_FILE, {})
        paths = [
            self.folder.path(format_segment_name(segment.lane, segment.number))
            for segment in list_segments(self.folder)
            if segment.number < committed_offsets.get(f"{self._name}/{segment.lane}", 0)
        ]
        with ThreadPoolExecutor(_CLEANUP_THREADS) as pool:
            list(pool.map(self.folder.system.delete_file, paths))

    def free_all(self) -> None:
        """Delete this run's directory. Call only after the run has ended and all its segments are committed."""
        self.folder.system.delete_dir(self._landing.path(self._name))

    def _run_job(self, tasks_df: DataFrame, replica: int) -> str | None:
        task = _ReceiverTask(self.folder.uri, self._listening, self._receiving, replica)
        restarts_left = 0 if self._receiving.in_turns else self._receiving.max_restarts
        while True:
            try:
                failures = (
                    tasks_df.mapInArrow(task.run, "given_up STRING").dropna().collect()
                )
                return failures[0].given_up if failures else None
            except (PySparkException, Py4JJavaError):
                if (restarts_left := restarts_left - 1) < 0 or self.folder.holds(
                    STOP_MARKER_FILE
                ):
                    raise
                logging.getLogger(__name__).exception(
                    "the receivers of replica %d failed and start again", replica
                )


@dataclass
class _ReceiverTask:
    run_uri: str
    listening: Listening
    receiving: Receiving
    replica: int
    given_up: str | None = None
    next_look: float = 0.0

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_folder, (task_id,) = SharedFolder(self.run_uri), [
            task_id for batch in batches for task_id in batch["id"].to_pylist()
        ]
        endpoints = (run_folder / _ASSIGNMENTS_PATH).read_note(str(task_id), [])
        received_batches = stream_endpoints(
            endpoints, self.listening, lambda: self._is_stopped(run_folder)
        )
        SegmentWriter(run_folder, self.replica).roll(
            map(self._note_failures, received_batches), self.receiving.roll_seconds
        )
        if self.given_up and self.receiving.all_or_none:
            run_folder.write_note(STOP_MARKER_FILE, True)
        yield pa.record_batch({"given_up": pa.array([self.given_up], pa.string())})

    def _note_failures(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        for row in batch.filter(batch["gave_up"]).to_pylist():
            self.given_up = f"gave up on {row['url']}: {row['error']}"
        return batch

    def _is_stopped(self, run_folder: SharedFolder) -> bool:
        if self.given_up and self.receiving.all_or_none:
            return True
        if time.monotonic() < self.next_look:
            return False
        self.next_look = time.monotonic() + _POLL_SECONDS
        return run_folder.holds(STOP_MARKER_FILE)
