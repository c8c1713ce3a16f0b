"""Log offset operators: assign offsets, read ranges, find high-water marks and trim committed records.

A *log* has the columns ``feed`` and ``seq`` plus any payload columns. *Positions* hold each feed's
``committed`` offset; a null value or missing row means ``INITIAL_POSITION``. Offset ranges are
start-exclusive and end-inclusive.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.clock import ingest_timestamp
from feedwright.functions.text import byte_length, fingerprint
from feedwright.operators.scan import count_before, with_running_aggregates, sum_before
from feedwright.operators.spread import (
    explode_range,
    lookup_join,
    plan_skew_splits,
    salted_join,
)
from feedwright.storage import materialize

INITIAL_POSITION = -1
ARRIVAL_ORDER = ("received_at", "line_id")


def coalesce_position(offset: Column | str) -> Column:
    """Return the stored offset, or ``INITIAL_POSITION`` if it is null."""
    return F.coalesce(offset, F.lit(INITIAL_POSITION).cast("long"))


def hash_payloads(log: DataFrame) -> DataFrame:
    """Replace each payload with its hash (``text``) and size (``n_bytes``) to reduce shuffle volume."""
    payload = F.col("payload")
    return log.select(
        "feed",
        "seq",
        "ts",
        fingerprint(payload).alias("text"),
        byte_length(payload).alias("n_bytes"),
    )


def assign_offsets(
    lines: DataFrame, high_water_marks: DataFrame | None = None
) -> DataFrame:
    """Deduplicate lines and add ``seq``, which numbers each feed's lines in arrival order.

    Numbering starts at 0, or after the feed's ``latest_seq`` in ``high_water_marks``, and uses only the
    sort keys. Other columns are joined back on ``line_id``, so the payload is shuffled only once.
    """
    keys = ["feed", *ARRIVAL_ORDER]
    numbered = with_running_aggregates(
        lines.select(*keys).distinct(), ["feed"], ARRIVAL_ORDER, seq=count_before()
    )
    if high_water_marks is not None:
        numbered = lookup_join(
            numbered, high_water_marks.select("feed", "latest_seq"), ["feed"]
        )
        numbered = numbered.withColumn(
            "seq", F.col("seq") + coalesce_position("latest_seq") + 1
        )
    if set(lines.columns) != set(keys):
        numbered = lines.dropDuplicates(["line_id"]).join(
            numbered.select("line_id", "seq"), "line_id"
        )
    return numbered.select(*lines.columns, "seq")


def get_latest_offsets(log: DataFrame, positions: DataFrame | None = None) -> DataFrame:
    """Return each feed's high-water mark as ``latest_seq``, omitting feeds that have received nothing.

    ``positions`` preserves the high-water mark of feeds whose records have all been trimmed.
    Streaming DataFrames are supported when it is omitted.
    """
    offsets = log.select("feed", "seq")
    if positions is not None:
        offsets = offsets.unionByName(
            positions.select("feed", F.col("committed").alias("seq"))
        )
    return (
        offsets.filter(F.col("seq") > INITIAL_POSITION)
        .groupBy("feed")
        .agg(F.max("seq").alias("latest_seq"))
    )


def with_position(df: DataFrame, positions: DataFrame) -> DataFrame:
    """Add the feed's position to each row as a non-null ``committed`` column."""
    joined = lookup_join(df, positions.select("feed", "committed"), ["feed"])
    return joined.select(*df.columns, coalesce_position("committed").alias("committed"))


def trim_committed(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the log rows above their feed's committed position, preserving their offsets."""
    return (
        with_position(log, positions)
        .filter(F.col("seq") > F.col("committed"))
        .drop("committed")
    )


def read_range(log: DataFrame, start: int | None, end: int) -> DataFrame:
    """Return rows from all feeds with offsets in ``(start, end]``, using a filter that supports pushdown."""
    return log.filter(
        (F.col("seq") > (INITIAL_POSITION if start is None else start))
        & (F.col("seq") <= end)
    )


def read_ranges(
    log: DataFrame, requests: DataFrame, block_bits: int = 6, task_rows: int = 1 << 20
) -> DataFrame:
    """Return the log rows in each request's ``feed`` and ``(start_seq, end_seq]``, tagged with its ``batch_id``.

    A join on ``feed`` alone would compare every request with every record of the feed. Each request
    is therefore exploded into individual offsets, but only within non-empty blocks of ``2 ** block_bits``
    offsets. This allows an equi-join whose cost scales with the output, even for a range that spans
    billions of missing offsets. A block whose duplicates or overlapping requests could produce more than
    ``task_rows`` rows is salted across several tasks.
    """
    ranges = requests.select(
        "batch_id", "feed", coalesce_position("start_seq").alias("start_seq"), "end_seq"
    )
    block = F.shiftright("seq", block_bits).alias("block")
    block_stats = log.groupBy("feed", block).agg(
        F.min("seq").alias("lowest"),
        F.max("seq").alias("highest"),
        F.count("*").alias("n_rows"),
    )
    blocks, request_blocks = _number_blocks(
        block_stats, ranges.filter(F.col("end_seq") > F.col("start_seq")), block_bits
    )
    n_rows = F.col("n_rows").cast("double")
    n_requests = F.greatest("n_requests", F.lit(1))
    n_requested_offsets = n_requests * (F.col("highest") - F.col("lowest") + 1)
    splits = plan_skew_splits(
        blocks,
        F.struct("feed", "block"),
        n_rows * n_requests,
        n_rows >= n_requested_offsets,
        task_rows,
    )
    if splits is None:
        matched = log.join(
            _explode_requested_offsets(
                request_blocks.join(blocks, ["feed", "block_no"])
            ),
            ["feed", "seq"],
        )
    else:
        requested_offsets = _explode_requested_offsets(
            lookup_join(
                materialize(request_blocks), blocks, ["feed", "block_no"], "inner"
            )
        )
        matched = salted_join(
            log, requested_offsets, ["feed", "seq"], F.struct("feed", block), splits
        )
    return matched.select("batch_id", *log.columns)


def _explode_requested_offsets(request_blocks: DataFrame) -> DataFrame:
    first = F.greatest(F.col("start_seq") + 1, "lowest")
    last = F.least("end_seq", "highest")
    return request_blocks.filter(first <= last).select(
        "batch_id", "feed", F.explode(F.sequence(first, last)).alias("seq")
    )


def _number_blocks(
    blocks: DataFrame, ranges: DataFrame, block_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Return the non-empty blocks with ``block_no`` and ``n_requests``, and one row per range and overlapping block.

    Blocks and range endpoints are sorted together. Counting the non-empty blocks before each endpoint
    maps an offset range to a dense range of block numbers, which can then be exploded.
    """
    start_kind, block_kind, end_kind = -1, 0, 1

    def build_endpoint(offset: Column, kind: int) -> Column:
        return F.struct(
            F.shiftright(offset, block_bits).alias("block"), F.lit(kind).alias("kind")
        )

    endpoints = ranges.select(
        "*",
        F.inline(
            F.array(
                build_endpoint(F.col("start_seq") + 1, start_kind),
                build_endpoint(F.col("end_seq"), end_kind),
            )
        ),
    )
    sweep_events = endpoints.unionByName(
        blocks.withColumn("kind", F.lit(block_kind)), allowMissingColumns=True
    )
    is_block = F.col("kind") == block_kind
    aggregates = {
        "block_no": sum_before(is_block.cast("long")),
        "n_requests": sum_before(-F.col("kind")),
    }
    ranked = materialize(
        with_running_aggregates(
            sweep_events, ["feed"], ["block", "kind", "batch_id"], **aggregates
        )
    )
    block_ranges = (
        ranked.filter(~is_block)
        .groupBy(*ranges.columns)
        .agg(F.min("block_no").alias("first"), (F.max("block_no") - 1).alias("last"))
    )
    return ranked.filter(is_block).select(*blocks.columns, *aggregates), explode_range(
        block_ranges, "first", "last", "block_no"
    )


def seek_by_time(log: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Find each feed's replay start offset for each of a small number of timestamps.

    ``first_seq`` is the smallest offset that arrived at or after ``seek_at``, and ``n_replayed`` is
    the number of offsets at or above it. Each timestamp becomes one aggregate column, which avoids
    a cross join between the log and the timestamps.
    """
    seek_times = {
        f"first_{i}": F.lit(timestamp) for i, timestamp in enumerate(timestamps)
    }
    offsets = materialize(log.groupBy("feed", "seq").agg(F.max("ts").alias("ts")))
    first_offsets = offsets.groupBy("feed").agg(
        *(
            F.min(F.when(F.col("ts") >= timestamp, F.col("seq"))).alias(name)
            for name, timestamp in seek_times.items()
        )
    )
    seek_results = (
        F.struct(
            timestamp.alias("seek_at"),
            F.col(name).alias("first_seq"),
            F.count_if(F.col("seq") >= F.col(name)).alias("n_replayed"),
        )
        for name, timestamp in seek_times.items()
    )
    grouped = lookup_join(offsets, materialize(first_offsets), ["feed"]).groupBy(
        "feed", *seek_times
    )
    return grouped.agg(F.array(*seek_results).alias("seeks")).select(
        "feed", F.inline("seeks")
    )


def append_lines(log: DataFrame, positions: DataFrame, lines: DataFrame) -> DataFrame:
    """Append the lines not yet in ``log``, assigning offsets after each feed's high-water mark.

    The result has a ``line_id`` column, null for older records, which later loads use to skip
    lines that have already been appended.
    """
    if "line_id" in log.columns:
        lines = lines.dropDuplicates(["line_id"]).join(
            log.select("line_id").dropna(), "line_id", "left_anti"
        )
    new_records = assign_offsets(
        lines, materialize(get_latest_offsets(log, positions))
    ).select(
        "line_id",
        "feed",
        "seq",
        ingest_timestamp("received_at").alias("ts"),
        F.col("rsvp").alias("payload"),
    )
    return new_records.unionByName(log, allowMissingColumns=True)
