"""Capture unbounded HTTP feeds without gaps.

``ReceiverManager`` runs receivers that hold the connections and write incoming data to a landing directory.
A single ``rsvp_feed`` stream appends that data to the output exactly once, after which the receivers clean
it up. Connections are managed independently of micro-batches.
"""

from __future__ import annotations

import math
import threading
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwright.schemas import reject_user_schema
from feedwright.sources.formats import RSVP_FEED, open_source
from feedwright.sources.http import Listening
from feedwright.sources.receivers import ReceiverManager, Receiving
from feedwright.sources.shared_folder import SharedFolder
from feedwright.storage import get_qualified_uri
from feedwright.streaming.lifecycle import drain_and_stop
from feedwright.streaming.sinks import read_files, to_files
from feedwright.streaming.twins import deduplicate_replicas

_OUTPUT_SCHEMA = "feed STRING, timestamp TIMESTAMP, rsvp STRING, url STRING, error STRING, gave_up BOOLEAN, kind STRING"
_POLLS_PER_ROLL = 4


class LiveCapture:
    """Appends lines and errors from live endpoints to JSON Lines files in ``path/heard``.

    Output is partitioned into ``kind=record`` and ``kind=failure``. Received data is flushed to ``path/landing``
    every few seconds, is durable from then on, and is cleaned up once committed. A run cleans up only its own
    segments: the last segments of a crashed run are committed by the next run but remain in place.

    If an executor is lost, Spark reschedules its tasks and they reconnect. A live feed cannot be replayed, so
    unflushed lines and lines sent during the outage are lost unless ``receiver_config.twins`` enables replica
    receivers. Spark places each replica on an arbitrary executor, so colocated replicas fail together.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        listening: Listening = Listening(),
        receiver_config: Receiving = Receiving(),
        schema: object = None,
    ) -> None:
        reject_user_schema(schema)
        self._spark = spark
        self._listening = listening
        self._receiving = receiver_config
        self._heard = f"{path}/heard"
        self._landing = SharedFolder(get_qualified_uri(spark, f"{path}/landing"))
        self._stopped = threading.Event()

    def run(
        self, endpoints: DataFrame, checkpoint: str, seconds: float = math.inf
    ) -> None:
        """Capture ``(feed, url)`` endpoints until all exhaust their retries, ``seconds`` elapse, or ``stop`` is called."""
        manager = ReceiverManager(self._landing, self._listening, self._receiving)
        assignments = manager.deal(endpoints)
        query = self.commit(checkpoint)
        deadline = time.monotonic() + seconds
        try:
            manager.receive(
                assignments,
                lambda: query.isActive
                and time.monotonic() < deadline
                and not self.is_stopped,
            )
            drain_and_stop(query)
        finally:
            query.stop()
        manager.free_all()

    def stop(self) -> None:
        """Signal ``run`` to close connections, commit received data, and return. The instance cannot be reused."""
        self._stopped.set()

    @property
    def is_stopped(self) -> bool:
        return self._stopped.is_set()

    def commit(self, checkpoint: str) -> StreamingQuery:
        """Start the query that appends each line and failure from the landing directory exactly once."""
        received_df = open_source(
            self._spark, RSVP_FEED, {"path": self._landing.uri, "includeDetails": True}
        )
        is_failure = F.col("error").isNotNull()
        output_df = (
            deduplicate_replicas(received_df) if self._receiving.twins else received_df
        ).select(
            *("feed", "timestamp", "rsvp", "error", "gave_up"),
            F.when(is_failure, F.col("url")).alias("url"),
            F.when(is_failure, "failure").otherwise("record").alias("kind"),
        )
        trigger_seconds = self._receiving.roll_seconds / _POLLS_PER_ROLL
        return to_files(
            output_df,
            self._heard,
            checkpoint,
            every_seconds=trigger_seconds,
            partition_by=["kind"],
        )

    def records(self) -> DataFrame:
        return self._read("record").select("feed", "timestamp", "rsvp")

    def failures(self) -> DataFrame:
        """Return one row per failed connection attempt or dropped connection."""
        return self._read("failure").select(
            "feed", "timestamp", "url", "error", "gave_up"
        )

    def _read(self, kind: str) -> DataFrame:
        return read_files(self._spark, self._heard, _OUTPUT_SCHEMA).filter(
            F.col("kind") == kind
        )
