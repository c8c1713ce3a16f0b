"""Receivers whose lifecycle is tied to a streaming query that specifies ``urls``.

A streaming source runs in a separate process alongside the driver and cannot submit jobs, so it writes
a request to a shared requests directory. The session polls that directory during query startup, runs
the receivers for as long as the source's process is alive, and writes back their result.
"""

from __future__ import annotations

import os
import threading
import time
import uuid

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryIdleEvent,
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from feedwright.session import register_modules_by_value
from feedwright.sources.http import Listening
from feedwright.sources.receivers import ReceiverManager, Receiving
from feedwright.sources.shared_folder import SharedFolder
from feedwright.storage import get_qualified_uri, make_scratch_path

register_modules_by_value(__name__)

_SUBSCRIPTION_DIRS: dict[SparkSession, str] = {}
_REQUESTS_DIR = "mailbox"
_POLL_SECONDS = 0.1
_ROLL_SECONDS = 1


class Subscription:
    """Source-side client that requests receivers for ``urls``. ``listening`` holds ``Listening`` fields."""

    def __init__(
        self,
        home: SharedFolder,
        landing: SharedFolder,
        urls: list[str],
        listening: dict,
    ) -> None:
        self._mailbox = home / _REQUESTS_DIR
        self._name = uuid.uuid4().hex
        request = {
            "landing": landing.uri,
            "urls": urls,
            "listening": listening,
            "process": os.getpid(),
        }
        self._mailbox.write_note(f"{self._name}.request", request)

    def outcome(self, wait: bool = False) -> dict | None:
        """Return the receivers' result, a dict with a nullable ``error``, or None if they have not finished."""
        while (
            result := self._mailbox.read_note(f"{self._name}.outcome")
        ) is None and wait:
            time.sleep(_POLL_SECONDS)
        return result


def serve_subscriptions(spark: SparkSession) -> None:
    """Register a listener that handles subscription requests, unless the session already has one."""
    if get_subscriptions_dir(spark) is None:
        subscriptions_dir = SharedFolder(
            get_qualified_uri(spark, make_scratch_path(spark, "subscriptions"))
        )
        spark.streams.addListener(
            _SubscriptionServer(spark, subscriptions_dir / _REQUESTS_DIR)
        )
        _SUBSCRIPTION_DIRS[spark] = subscriptions_dir.uri


def get_subscriptions_dir(spark: SparkSession) -> str | None:
    """Return the session's subscriptions directory, or None if it is not serving subscriptions."""
    return _SUBSCRIPTION_DIRS.get(spark)


class _SubscriptionServer(StreamingQueryListener):
    """Query listener that starts receivers for each subscription request.

    A source subscribes during its query's first trigger, so polling stops once that trigger completes.
    """

    def __init__(self, spark: SparkSession, requests_dir: SharedFolder) -> None:
        self._session, self._mailbox = spark, requests_dir
        self._starting: set[uuid.UUID] = set()
        self._serving: dict[str, threading.Thread] = {}

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        self._starting.add(event.runId)
        threading.Thread(target=self._watch, args=[event.runId], daemon=True).start()

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        self._starting.discard(event.progress.runId)

    def onQueryIdle(self, event: QueryIdleEvent) -> None:
        self._starting.discard(event.runId)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        self._starting.discard(event.runId)

    def _watch(self, run_id: uuid.UUID) -> None:
        is_starting = True
        while is_starting:
            time.sleep(_POLL_SECONDS)
            is_starting = run_id in self._starting
            for request_id in (
                name.removesuffix(".request")
                for name in self._mailbox.files()
                if name.endswith(".request")
            ):
                thread = threading.Thread(
                    target=self._serve, args=[request_id], daemon=True
                )
                if self._serving.setdefault(request_id, thread) is thread:
                    thread.start()

    def _serve(self, request_id: str) -> None:
        """Run the receivers for a request. Errors are reported back so they fail the query, not just this thread."""
        try:
            request = self._mailbox.read_note(f"{request_id}.request")
            connection_config = Listening(**request["listening"])
            receiver_config = Receiving(
                _ROLL_SECONDS, in_turns=not connection_config.endless, all_or_none=True
            )
            manager = ReceiverManager(
                SharedFolder(request["landing"]), connection_config, receiver_config
            )
            endpoints_df = self._session.createDataFrame(
                pa.table({"feed": request["urls"], "url": request["urls"]})
            )
            error = manager.receive(
                manager.deal(endpoints_df),
                lambda: _is_process_alive(request["process"]),
            )
        except Exception as exc:
            error = f"the receivers failed: {exc}"
        self._mailbox.write_note(f"{request_id}.outcome", {"error": error})


def _is_process_alive(pid: int) -> bool:
    try:
        os.getpgid(pid)
    except ProcessLookupError:
        return False
    return True
