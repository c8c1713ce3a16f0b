"""The ``rsvp_feed`` streaming source: live HTTP feeds, received and read on the executors."""

from __future__ import annotations

import logging
import sys
import uuid
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql.datasource import DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from feedwright.schemas import RSVP_RECORD_SCHEMA
from feedwright.session import register_modules_by_value
from feedwright.sources.http import NO_RECOVERY_WARNING
from feedwright.sources.landing import (
    COMMITTED_METADATA_FILE,
    LandingWatcher,
    plan_next_offsets,
    read_segment,
    format_segment_name,
)
from feedwright.sources.options import FixedSchemaSource
from feedwright.sources.shared_folder import OffsetCheckpoint, SharedFolder
from feedwright.sources.subscriptions import Subscription

register_modules_by_value(__name__)

RSVP_FEED = "rsvp_feed"
DETAILS_SCHEMA = "feed STRING, url STRING, error STRING, gave_up BOOLEAN, replica INT, connection BIGINT, line_no BIGINT"
MAX_BYTES_PER_RECEIVER = 16 << 20


class RsvpFeedSource(FixedSchemaSource):
    """Streams lines from live HTTP feeds, each with its receive time truncated to the second.

    The whitespace-separated ``urls`` are read by receiver tasks that start and stop with the query. Each task
    needs a core and handles up to 64 connections. ``timeoutSeconds`` is the idle timeout, and the query fails
    after ``maxFailures`` consecutive failures. Set ``endless`` to false for finite bodies, read once per start.

    ``path`` is the landing directory, which is tied to one checkpoint. Without ``urls``, the stream reads the
    segments that a ``ReceiverManager`` writes there. Without ``path``, each start uses a new directory: an
    uncommitted micro-batch is still replayed, but lines written after it are lost.

    ``maxBytesPerReceiver`` is a soft limit on the bytes per task in a micro-batch; by default, finite bodies
    arrive in a single batch. ``includeDetails`` adds the ``DETAILS_SCHEMA`` columns and a row per failed attempt.
    """

    # The session's directory for subscription requests; set by ``formats.register_sources``.
    home: str | None = None

    @classmethod
    def name(cls) -> str:
        return RSVP_FEED

    def __init__(self, options: Mapping[str, str]) -> None:
        super().__init__(options)
        logging.getLogger(__name__).warning(NO_RECOVERY_WARNING)
        self.columns = (
            f"{RSVP_RECORD_SCHEMA}, {DETAILS_SCHEMA}"
            if self._flag("includeDetails", False)
            else RSVP_RECORD_SCHEMA
        )
        endless = self._flag("endless", True)
        self._max_bytes = self._integer(
            "maxBytesPerReceiver", MAX_BYTES_PER_RECEIVER if endless else sys.maxsize, 1
        )
        self._listening = {
            "endless": endless,
            "timeout_seconds": self._integer("timeoutSeconds", 30, least=1),
            "max_failures": self._integer("maxFailures", 8, least=1),
        }

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        self._refuse_user_schema()
        urls = self.options.get("urls", "").split()
        path = self.options.get("path")
        if not urls and not path:
            raise ValueError(
                "name the endpoints with option 'urls', or their landing folder with option 'path'"
            )
        if urls and self.home is None:
            raise ValueError(
                "option 'urls' needs a session in which register_sources was called"
            )
        landing = SharedFolder(path or f"{self.home}/landing-{uuid.uuid4().hex}")
        if not urls:
            return RsvpFeedReader(landing, schema.names, self._max_bytes)
        subscribe = partial(
            Subscription, SharedFolder(self.home), landing, urls, self._listening
        )
        return RsvpFeedReader(
            landing,
            schema.names,
            self._max_bytes,
            subscribe,
            not self._listening["endless"],
        )


class RsvpFeedReader(DataSourceStreamReader):
    """Reads segments using offsets that hold the ``landing`` directory URI and segment counts for its ``lanes``.

    The driver only lists the directory. Each task reads one lane, which preserves line order per connection.
    """

    def __init__(
        self,
        landing: SharedFolder,
        columns: list[str],
        max_lane_bytes: int = MAX_BYTES_PER_RECEIVER,
        subscribe: Callable[[], Subscription] | None = None,
        await_completion: bool = False,
    ) -> None:
        self._landing = landing
        self._columns = columns
        self._max_lane_bytes = max_lane_bytes
        self._subscribe = subscribe
        self._await_end = await_completion
        self._subscription: Subscription | None = None
        self._bookmark = OffsetCheckpoint(landing, self._offset({}))
        self._watcher = LandingWatcher(landing)

    def initialOffset(self) -> dict:
        return self._bookmark.first

    def latestOffset(self) -> dict:
        """Return the next end offset. If the receivers failed, raise only after delivering the lines already received."""
        outcome = self._subscribed() and self._subscription.outcome(self._await_end)
        planned_offsets = self._bookmark.planned["lanes"]
        next_offsets = plan_next_offsets(
            self._watcher.new_segments(planned_offsets),
            planned_offsets,
            self._max_lane_bytes,
        )
        if next_offsets != planned_offsets:
            runs = self._landing.folders()
            return self._offset(
                {
                    lane: offset
                    for lane, offset in next_offsets.items()
                    if lane.partition("/")[0] in runs
                }
            )
        if outcome and outcome["error"]:
            raise ConnectionError(outcome["error"])
        return self._bookmark.planned

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        """Return one partition per lane with new segments.

        This may be the first call after a restart, so it also subscribes; receivers should not wait for the replay.
        """
        self._subscribed()
        if end["landing"] == self._landing.uri:
            self._bookmark.move(
                start if start["landing"] == end["landing"] else self._bookmark.first,
                end,
            )
        ranges_by_lane = {
            lane: range(start["lanes"].get(lane, 0), end_offset)
            for lane, end_offset in end["lanes"].items()
        }
        return [
            InputPartition((end["landing"], lane, segment_range))
            for lane, segment_range in ranges_by_lane.items()
            if segment_range
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        uri, lane, segment_range = partition.value
        for segment_no in segment_range:
            table = read_segment(
                SharedFolder(uri), format_segment_name(lane, segment_no)
            )
            filtered_table = (
                table
                if "error" in self._columns
                else table.filter(table["error"].is_null())
            )
            yield from filtered_table.select(self._columns).to_batches()

    def commit(self, end: dict) -> None:
        SharedFolder(end["landing"]).write_note(COMMITTED_METADATA_FILE, end["lanes"])

    def _offset(self, lane_offsets: dict[str, int]) -> dict:
        return {"landing": self._landing.uri, "lanes": lane_offsets}

    def _subscribed(self) -> bool:
        """Subscribe lazily and return whether a subscription exists.

        Spark creates readers in several processes, and only the one that plans micro-batches may subscribe.
        """
        if self._subscribe and not self._subscription:
            self._subscription = self._subscribe()
        return self._subscription is not None
