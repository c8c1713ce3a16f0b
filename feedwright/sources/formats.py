"""The stream formats ``random_alpha`` and ``rsvp_feed``, for ``spark.readStream.format(...)``.

Both fix their schema, check their options when they are loaded, and ignore options that they do not
know. Their offsets keep rising across restarts, and nothing runs on after the query has stopped.
"""

from __future__ import annotations

import math
import secrets
import time
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from feedwright import schemas
from feedwright.functions import alphanumeric
from feedwright.session import register_modules_by_value
from feedwright.sources.options import FixedSchemaSource
from feedwright.sources.rsvp_feed import RSVP_FEED, RsvpFeedSource
from feedwright.sources.shared_folder import OffsetCheckpoint, SharedFolder
from feedwright.sources.subscriptions import serve_subscriptions, get_subscriptions_dir

register_modules_by_value(__name__, alphanumeric.__name__)

RANDOM_ALPHA = "random_alpha"
SOURCE_SCHEMAS = {
    RANDOM_ALPHA: schemas.ALPHA_RECORD_SCHEMA,
    RSVP_FEED: schemas.RSVP_RECORD_SCHEMA,
}

# Maximum length of a random string.
MAX_LENGTH = 2**31 - 1

# Default rate of the random source: one record every 2 milliseconds.
DEFAULT_ROWS_PER_SECOND = 500

_MAX_CHARS_PER_BATCH = 1 << 20


def register_sources(spark: SparkSession) -> None:
    """Register both formats with the session."""
    serve_subscriptions(spark)
    for source_cls in (RandomAlphaSource, RsvpFeedSource):
        _register_source(spark, source_cls)


def _register_source(spark: SparkSession, source_cls: type[DataSource]) -> None:
    """Register a source. Spark serializes only the class, so ``rsvp_feed`` gets the session's subscriptions directory as a class attribute."""
    if source_cls is RsvpFeedSource:
        source_cls = type(
            source_cls.__name__, (source_cls,), {"home": get_subscriptions_dir(spark)}
        )
    spark.dataSource.register(source_cls)


def open_source(
    spark: SparkSession,
    source_format: str | None,
    options: Mapping[str, object],
    schema: object = None,
) -> DataFrame:
    """Open a source by its case-insensitive name, failing fast with ``ValueError`` if the definition is invalid.

    With plain ``readStream``, a user-specified schema is not rejected until the query starts.
    """
    source = validate_source_definition(source_format, options, schema)
    if source.name() == RSVP_FEED and "urls" in source.options:
        serve_subscriptions(spark)
    _register_source(spark, type(source))
    defaults = {"numpartitions": spark.sparkContext.defaultParallelism}
    return (
        spark.readStream.format(source.name())
        .options(**defaults | dict(source.options))
        .load()
    )


def validate_source_definition(
    source_format: str | None, options: Mapping[str, object], schema: object = None
) -> DataSource:
    """Return the configured source, or raise ``ValueError`` if the format, options or schema are invalid."""
    source_classes = {
        source_cls.name(): source_cls
        for source_cls in (RandomAlphaSource, RsvpFeedSource)
    }
    name = source_format.lower() if source_format and source_format.isascii() else None
    if name not in source_classes:
        raise ValueError(
            f"the format must be one of {', '.join(source_classes)}, got {source_format!r}"
        )
    source = source_classes[name](
        {key.lower(): str(value) for key, value in options.items() if value is not None}
    )
    schemas.reject_user_schema(schema)
    return source


class RandomAlphaSource(FixedSchemaSource):
    """Streaming source of random alphanumeric strings, each with its scheduled time truncated to the second.

    Options: ``len`` (required), ``rowsPerSecond``, ``seed``, ``numPartitions``, and ``startedAt``,
    the time of offset 0 in epoch milliseconds. If ``startedAt`` is set, ``numRows`` caps the total row
    count and ``includeOffset`` adds a ``seq`` column. Use the same options when resuming from a
    checkpoint. Strings are generated on the executors, one Arrow batch at a time.

    ``maxRowsPerBatch`` limits every micro-batch, including the first after long downtime; the stream then
    catches up without skipping offsets. It requires ``bookmark``, an offset-tracking directory that must
    be paired with the checkpoint from the first run.
    """

    @classmethod
    def name(cls) -> str:
        return RANDOM_ALPHA

    def __init__(self, options: Mapping[str, str]) -> None:
        super().__init__(options)
        if "len" not in options:
            raise ValueError("set the length of the strings with option 'len'")
        reader = self._reader = _RandomAlphaReader(
            length=self._integer("len", None, greatest=MAX_LENGTH),
            rows_per_second=self._integer(
                "rowsPerSecond", DEFAULT_ROWS_PER_SECOND, least=1
            ),
            seed=self._integer("seed", secrets.randbits(62)),
            started_ms=self._integer("startedAt", None),
            n_rows=self._integer("numRows", None),
            with_offset=self._flag("includeOffset", False),
            max_partitions=self._integer("numPartitions", 8, least=1),
            max_rows_per_batch=self._integer("maxRowsPerBatch", None, least=1),
            bookmark_uri=options.get("bookmark"),
        )
        if reader.max_rows_per_batch is not None and reader.bookmark_uri is None:
            raise ValueError(
                "option 'maxRowsPerBatch' counts from the folder in option 'bookmark', which is missing"
            )
        if reader.started_ms is None and (
            reader.n_rows is not None or reader.with_offset
        ):
            raise ValueError(
                "options 'numRows' and 'includeOffset' count from option 'startedAt', which is missing"
            )
        self.columns = ("seq BIGINT, " if reader.with_offset else "") + SOURCE_SCHEMAS[
            RANDOM_ALPHA
        ]

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        self._refuse_user_schema()
        return self._reader


@dataclass
class _RandomAlphaReader(DataSourceStreamReader):
    """Stream reader whose offset is the number of records scheduled since ``started_ms``, or since the epoch if unset."""

    length: int
    rows_per_second: int
    seed: int
    started_ms: int | None
    n_rows: int | None
    with_offset: bool
    max_partitions: int
    max_rows_per_batch: int | None
    bookmark_uri: str | None

    def __post_init__(self) -> None:
        self._rows_at_once = _MAX_CHARS_PER_BATCH // (self.length + 1) + 1
        self._first = {"next": 0 if self.started_ms is not None else self._due()}
        self._latest = self._first["next"]
        self._bookmark = self.bookmark_uri and OffsetCheckpoint(
            SharedFolder(self.bookmark_uri), self._first
        )

    def initialOffset(self) -> dict:
        return self._bookmark.first if self._bookmark else self._first

    def latestOffset(self) -> dict:
        planned_offset = (
            self._bookmark.planned["next"] if self._bookmark else self._latest
        )
        self._latest = min(
            max(planned_offset, self._due()),
            planned_offset + (self.max_rows_per_batch or math.inf),
        )
        return {"next": self._latest}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        if self._bookmark:
            self._bookmark.move(start, end)
        offsets = range(start["next"], end["next"])
        partition_size = max(
            math.ceil(len(offsets) / self.max_partitions), self._rows_at_once
        )
        return [
            InputPartition(offsets[i : i + partition_size])
            for i in range(0, max(len(offsets), 1), partition_size)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for batch_start in partition.value[:: self._rows_at_once]:
            offsets = np.arange(
                batch_start, min(batch_start + self._rows_at_once, partition.value.stop)
            )
            whole_seconds, remainder = np.divmod(offsets, self.rows_per_second)
            epoch_seconds = (
                whole_seconds
                + ((self.started_ms or 0) + remainder * 1000 // self.rows_per_second)
                // 1000
            )
            columns = {"seq": offsets} if self.with_offset else {}
            columns["timestamp"] = pa.array(
                epoch_seconds * 1_000_000, pa.timestamp("us", "UTC")
            )
            columns["value"] = alphanumeric.generate_counter_strings(
                self.length, offsets, self.seed
            )
            yield pa.record_batch(columns)

    def _due(self) -> int:
        n_scheduled = (
            max(time.time_ns() // 1_000_000 - (self.started_ms or 0), 0)
            * self.rows_per_second
            // 1000
        )
        return n_scheduled if self.n_rows is None else min(n_scheduled, self.n_rows)
