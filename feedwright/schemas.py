"""Stream and table schemas, and helpers that enforce them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, LongType, StructType

RSVP_RECORD_SCHEMA = "timestamp TIMESTAMP, rsvp STRING"
ALPHA_RECORD_SCHEMA = "timestamp TIMESTAMP, value STRING"

TABLE_SCHEMAS = {
    "feed_lines": "line_id BIGINT, feed STRING, received_at TIMESTAMP, rsvp STRING",
    "feed_log": "feed STRING, seq BIGINT, ts TIMESTAMP, payload STRING",
    "feed_positions": "feed STRING, committed BIGINT",
    "feed_commits": "feed STRING, commit_no BIGINT, seq BIGINT, committed_at TIMESTAMP",
    "feed_batches": "batch_id BIGINT, feed STRING, start_seq BIGINT, end_seq BIGINT, planned_at TIMESTAMP",
    "feed_responses": "response_id BIGINT, feed STRING, received_at TIMESTAMP, http_status INT, body STRING",
    "feed_chunks": "connection_id BIGINT, chunk_no BIGINT, feed STRING, received_at TIMESTAMP, chunk BINARY",
    "archive_lines": "file_id BIGINT, line_no BIGINT, feed STRING, json_line STRING",
    "archive_manifest": "file_id BIGINT, feed STRING, listed_at TIMESTAMP",
    "source_specs": (
        "spec_id BIGINT, source_format STRING, len_option STRING, user_schema STRING, "
        "started_at TIMESTAMP, n_records BIGINT"
    ),
    "alpha_records": "spec_id BIGINT, ts TIMESTAMP, alpha STRING",
    "endpoints": "endpoint_id BIGINT, feed STRING, url STRING",
    "endpoint_replies": "reply_id BIGINT, endpoint_id BIGINT, http_status INT, ending STRING",
    "endpoint_pieces": "piece_id BIGINT, reply_id BIGINT, arrives_at TIMESTAMP, piece BINARY",
}


class SchemaError(ValueError):
    """Raised when data or a user-specified schema conflicts with the fixed schema of a source or job."""


def enforce_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of ``schema`` by name, in schema order.

    Unlike ``DataFrame.to``, a missing column or type mismatch raises ``SchemaError`` instead of being
    filled with nulls or cast to string. The only cast applied is widening smaller integers to ``BIGINT``.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    expected_schema = StructType.fromDDL(schema)
    for field in expected_schema:
        if field.name not in actual_types:
            raise SchemaError(
                f"column '{field.name}' is missing; found {', '.join(actual_types)}"
            )
        if not _is_compatible_type(actual_types[field.name], field.dataType):
            raise SchemaError(
                f"column '{field.name}' is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    return df.select(
        *(
            (
                f.name
                if actual_types[f.name] == f.dataType
                else F.col(f.name).cast(f.dataType)
            )
            for f in expected_schema
        )
    )


def reject_user_schema(schema: object) -> None:
    """Raise ``SchemaError`` for any user-specified schema, even a matching one, since source schemas are fixed."""
    if schema is not None:
        raise SchemaError(
            "this source has a fixed schema and takes none from the caller"
        )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    return actual == expected or (
        isinstance(actual, IntegralType) and expected == LongType()
    )
