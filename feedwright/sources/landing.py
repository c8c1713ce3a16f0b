"""The landing directory, which stages received lines until a micro-batch commits them.

Each start of the receivers is a *run* with its own directory, and each receiver task attempt is a *lane*
within that run. A lane writes Parquet *segments* ``<run>/<lane>-<number>.parquet``, numbered from 0. The
per-lane segment counts therefore form a stream offset, and the data between two offsets can be replayed.
"""

from __future__ import annotations

import re
import time
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from feedwright.session import register_modules_by_value
from feedwright.sources.http import RECEIVED_ARROW_SCHEMA
from feedwright.sources.shared_folder import SharedFolder

register_modules_by_value(__name__)

# Metadata file in which the stream reports its committed segment count per lane to the receivers.
COMMITTED_METADATA_FILE = "_committed"
# Marker file that stops a run. A new run writes it to the directories of all previous runs.
STOP_MARKER_FILE = "_stop"

_SEGMENT_NAME_PATTERN = re.compile(
    r"(?P<lane>(?:.+/)?replica(?P<replica>\d+)-\w+)-(?P<number>\d+)\.parquet"
)
_ROLL_BYTES = 16 << 20


class Segment(NamedTuple):
    landed_ns: int
    lane: str
    number: int
    n_bytes: int


def format_segment_name(lane: str, segment_no: int) -> str:
    return f"{lane}-{segment_no}.parquet"


def list_segments(folder: SharedFolder) -> list[Segment]:
    """Return the segments under a directory, oldest first, using a single recursive listing."""
    matches = (
        (_SEGMENT_NAME_PATTERN.fullmatch(name), info)
        for name, info in folder.files().items()
    )
    return sorted(
        Segment(info.mtime_ns, match["lane"], int(match["number"]), info.size)
        for match, info in matches
        if match
    )


class LandingWatcher:
    """Polls a landing directory for new segments, skipping finished runs.

    A crashed run leaves its last segments behind. Once a stopped run has had no new segments for
    ``grace_seconds``, this watcher no longer lists it.
    """

    def __init__(self, landing: SharedFolder, grace_seconds: float = 600) -> None:
        self._landing = landing
        self._grace_seconds = grace_seconds
        self._idle_since: dict[str, float] = {}
        self._over: set[str] = set()

    def new_segments(self, planned_offsets: Mapping[str, int]) -> list[Segment]:
        """Return the segments not covered by the per-lane ``planned_offsets``, oldest first."""
        segments = []
        for run in self._landing.folders() - self._over:
            run_segments = (
                segment._replace(lane=f"{run}/{segment.lane}")
                for segment in list_segments(self._landing / run)
            )
            segments += (
                unplanned := [
                    segment
                    for segment in run_segments
                    if segment.number >= planned_offsets.get(segment.lane, 0)
                ]
            )
            if unplanned or not (self._landing / run).holds(STOP_MARKER_FILE):
                self._idle_since.pop(run, None)
            elif (
                self._idle_since.setdefault(run, time.monotonic()) + self._grace_seconds
                <= time.monotonic()
            ):
                self._over.add(run)
        return sorted(segments)


def plan_next_offsets(
    segments: list[Segment], planned_offsets: Mapping[str, int], max_lane_bytes: int
) -> dict[str, int]:
    """Return the next micro-batch's per-lane end offsets, stopping once any lane would exceed ``max_lane_bytes``.

    Segments are taken oldest first, so replicas of an endpoint stay aligned while catching up on a backlog.
    A lane never advances past a segment that is missing from the listing.
    """
    offsets = dict(planned_offsets)
    bytes_by_lane = Counter()
    sizes = {(segment.lane, segment.number): segment.n_bytes for segment in segments}
    for lane in (segment.lane for segment in segments):
        if (lane, segment_no := offsets.get(lane, 0)) in sizes:
            if (
                bytes_by_lane[lane]
                and bytes_by_lane[lane] + sizes[lane, segment_no] > max_lane_bytes
            ):
                break
            offsets[lane], bytes_by_lane[lane] = (
                segment_no + 1,
                bytes_by_lane[lane] + sizes[lane, segment_no],
            )
    return offsets


def read_segment(folder: SharedFolder, name: str) -> pa.Table:
    """Read a segment and add its ``replica`` column. Fragments of a long line are reassembled into one row."""
    with pq.ParquetFile(folder.path(name), filesystem=folder.system) as file:
        table = file.read(use_threads=False)
    if table["fragment_no"].null_count == 0:
        line = pa.array(["".join(table["rsvp"].to_pylist())])
        table = table.drop_columns("rsvp")[-1:].append_column("rsvp", line)
    replica = pa.scalar(
        int(_SEGMENT_NAME_PATTERN.fullmatch(name)["replica"]), pa.int32()
    )
    return table.append_column("replica", pa.repeat(replica, len(table)))


class SegmentWriter:
    """Writes one task's received rows as segments, each published atomically by renaming a hidden file.

    Fragments of a long line are spilled to a dedicated file, which is published as a segment when the
    line is complete. If the line is truncated, that file is deleted.
    """

    def __init__(self, run: SharedFolder, replica: int = 0) -> None:
        self._run = run
        self._name = f"replica{replica}-{uuid.uuid4().hex}"
        self._n_segments = 0
        self._held: list[pa.RecordBatch] = []
        self._n_held_bytes = 0
        self._long_lines: dict[tuple[str, str], _PendingSegment] = {}

    def roll(self, batches: Iterable[pa.RecordBatch], roll_seconds: float) -> None:
        """Write ``batches`` as segments, rolling over by age and size."""
        roll_deadline = time.monotonic() + roll_seconds
        try:
            for batch in batches:
                for rows in _split_at_fragments(batch):
                    (self._spill if rows["fragment_no"][0].is_valid else self._hold)(
                        rows
                    )
                if (
                    self._n_held_bytes >= _ROLL_BYTES
                    or time.monotonic() >= roll_deadline
                ):
                    self._land_held()
                    roll_deadline = time.monotonic() + roll_seconds
        finally:
            self._land_held()
            while self._long_lines:
                self._long_lines.popitem()[1].discard()

    def _hold(self, batch: pa.RecordBatch) -> None:
        self._held.append(batch)
        self._n_held_bytes += batch.get_total_buffer_size()

    def _spill(self, fragment: pa.RecordBatch) -> None:
        endpoint = (fragment["feed"][0].as_py(), fragment["url"][0].as_py())
        if fragment["fragment_no"][0].as_py() == 0:
            if incomplete_segment := self._long_lines.pop(endpoint, None):
                incomplete_segment.discard()
            self._long_lines[endpoint] = _PendingSegment(self._run)
        self._long_lines[endpoint].add([fragment])
        if fragment["ends_line"][0].as_py():
            self._land_held()
            self._land(self._long_lines.pop(endpoint))

    def _land_held(self) -> None:
        buffered_batches, self._held, self._n_held_bytes = self._held, [], 0
        if buffered_batches:
            pending_segment = _PendingSegment(self._run)
            pending_segment.add(buffered_batches)
            self._land(pending_segment)

    def _land(self, pending_segment: _PendingSegment) -> None:
        pending_segment.publish(format_segment_name(self._name, self._n_segments))
        self._n_segments += 1


class _PendingSegment:
    def __init__(self, run: SharedFolder) -> None:
        self._run = run
        self._path = run.path(f".{uuid.uuid4().hex}.draft")
        self._writer = pq.ParquetWriter(
            self._path, RECEIVED_ARROW_SCHEMA, run.system, write_statistics=False
        )

    def add(self, batches: list[pa.RecordBatch]) -> None:
        self._writer.write_table(pa.Table.from_batches(batches))

    def publish(self, name: str) -> None:
        self._writer.close()
        self._run.system.move(self._path, self._run.path(name))

    def discard(self) -> None:
        self._writer.close()
        self._run.system.delete_file(self._path)


def _split_at_fragments(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into consecutive slices, with each fragment row in its own slice."""
    fragment_indices = np.flatnonzero(batch["fragment_no"].is_valid())
    boundaries = np.unique(
        np.concatenate([[0, batch.num_rows], fragment_indices, fragment_indices + 1])
    )
    return (batch[start:end] for start, end in zip(boundaries, boundaries[1:]))
