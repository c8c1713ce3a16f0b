"""Capture feeds into append-only directories of timestamped raw lines."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwright.operators.framing import split_lines
from feedwright.operators.health import is_success_status
from feedwright.operators.records import as_rsvp_records, add_arrival_timestamp
from feedwright.sources.landed import read_landing_stream
from feedwright.sources.tables import stream_table
from feedwright.streaming.sinks import to_files

TRACED_RECORD_SCHEMA = "line_id BIGINT, timestamp TIMESTAMP, rsvp STRING, run_no INT"
FAILED_RESPONSE_SCHEMA = (
    "response_id BIGINT, feed STRING, timestamp TIMESTAMP, http_status INT"
)


def capture_lines(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    file_format: str = "json",
    *,
    run_no: int | None = None,
    max_files_per_batch: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Append every line in the ``feed_lines`` files at ``source`` to ``output``, with its arrival time in seconds.

    Lines are not parsed, filtered or merged. If ``run_no`` is set, each record also includes it and
    its ``line_id``, so the record can be traced to the job run that wrote it.
    """
    lines_df = add_arrival_timestamp(
        stream_table(
            spark, source, "feed_lines", max_files_per_batch=max_files_per_batch
        )
    )
    if run_no is None:
        records_df = as_rsvp_records(lines_df)
    else:
        records_df = lines_df.select(
            "line_id", "timestamp", "rsvp", F.lit(run_no).alias("run_no")
        )
    return to_files(records_df, output, checkpoint, file_format, available_now)


def capture_responses(
    spark: SparkSession,
    source: str,
    output: str,
    failures_path: str,
    checkpoint: str,
    *,
    available_now: bool = False,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append the lines of successful ``feed_responses`` to ``output``, and failed responses to ``failures_path``.

    Error pages never produce records. Failures are written by a separate query that does not read response bodies.
    """
    responses_df = add_arrival_timestamp(stream_table(spark, source, "feed_responses"))
    records_df = as_rsvp_records(
        split_lines(responses_df.filter(is_success_status()), "body", "rsvp")
    )
    failed_df = responses_df.filter(~is_success_status()).select(
        "response_id", "feed", "timestamp", "http_status"
    )
    return (
        to_files(records_df, output, f"{checkpoint}/records", "json", available_now),
        to_files(
            failed_df, failures_path, f"{checkpoint}/failures", "json", available_now
        ),
    )


def capture_landing_files(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    file_format: str = "json",
    *,
    max_files_per_batch: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Append the lines of text files arriving in ``source`` to ``output``, processing each file exactly once."""
    return to_files(
        read_landing_stream(spark, source, max_files_per_batch),
        output,
        checkpoint,
        file_format,
        available_now,
    )
