"""Shared test helpers."""

from __future__ import annotations

import math
import os
import time
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.orc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedwright.functions.alphanumeric import ALPHABET
from feedwright.schemas import TABLE_SCHEMAS

START = datetime(2024, 3, 8, tzinfo=UTC)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from ``rows``. ``schema`` is a DDL string or a table name in ``TABLE_SCHEMAS``."""
    fields = [
        column.split() for column in TABLE_SCHEMAS.get(schema, schema).split(", ")
    ]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[sql_type])
            for i, (name, sql_type) in enumerate(fields)
        }
    )


def create_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_input_file(input_dir: Path, schema: str, rows: Sequence[tuple]) -> None:
    """Write ``rows`` to a new, uniquely named Parquet file in ``input_dir``."""
    input_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(schema, rows), input_dir / f"{uuid.uuid4().hex}.parquet"
    )


def read_table_rows(tables_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(tables_dir) / f"{table}.parquet").to_pylist()


def read_orc_records(orc_dir: Path) -> list[tuple]:
    """Read ``(timestamp, rsvp)`` from the ORC files under ``orc_dir`` with PyArrow, independently of Spark."""
    records = pa.concat_tables(
        pyarrow.orc.read_table(file) for file in orc_dir.rglob("part-*.orc")
    )
    assert pa.types.is_timestamp(records["timestamp"].type)
    return [
        (row["timestamp"].to_pydatetime().replace(tzinfo=UTC), row["rsvp"])
        for row in records.to_pylist()
    ]


def delete_last_checkpoint_commit(checkpoint_dir: Path) -> None:
    """Delete the latest commit file to simulate a crash just before the last micro-batch was committed."""
    last_batch_id = max(
        int(file.name)
        for file in (checkpoint_dir / "commits").iterdir()
        if file.name.isdigit()
    )
    (checkpoint_dir / "commits" / str(last_batch_id)).unlink()
    (checkpoint_dir / "commits" / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_until(
    query: StreamingQuery, condition: Callable[[], bool], timeout_seconds: float = 120
) -> None:
    """Wait until ``condition`` is true or the streaming query terminates, then stop the query."""
    deadline = time.monotonic() + timeout_seconds
    try:
        while not query.awaitTermination(0.3) and not condition():
            assert time.monotonic() < deadline, "the query did not get there in time"
    finally:
        query.stop()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_multiset(df: DataFrame) -> Counter:
    """Collect the rows of ``df`` as a multiset of tuples, with timestamps normalized to UTC."""
    return _to_multiset(df.toArrow())


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run DuckDB SQL over the tables in ``tables_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(tables_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that ``result_df`` has the same schema and rows as ``sql`` run over the tables in ``tables_dir``."""
    actual = result_df.toArrow()
    expected = run_sql(sql, tables_dir)
    assert _columns(actual) == _columns(expected)
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    extra_rows = actual_rows - expected_rows
    missing_rows = expected_rows - actual_rows
    assert (
        not extra_rows and not missing_rows
    ), f"surplus: {list(extra_rows)[:3]}, lacking: {list(missing_rows)[:3]}"


def assert_uniform_characters(values: Sequence[str], length: int) -> None:
    """Assert that all values have ``length`` and character counts are within six standard deviations of uniform."""
    assert {len(value) for value in values} == {length}
    counts = Counter("".join(values))
    probability = 1 / len(ALPHABET)
    assert set(counts) <= set(ALPHABET)
    expected = counts.total() * probability
    assert all(
        abs(counts[character] - expected) <= 6 * math.sqrt(expected * (1 - probability))
        for character in ALPHABET
    )


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _to_multiset(table: pa.Table) -> Counter:
    return Counter(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return value
