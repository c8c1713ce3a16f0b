"""Tests for the custom data source formats, the random source and table replay."""

from __future__ import annotations

import re
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from feedwright.functions.alphanumeric import ALPHABET, generate_counter_strings
from feedwright.operators.records import as_alpha_records
from feedwright.operators.specs import validate_specs
from feedwright.plans import alpha, alpha_sql
from feedwright.schemas import ALPHA_RECORD_SCHEMA, RSVP_RECORD_SCHEMA
from feedwright.sources.formats import (
    RandomAlphaSource,
    validate_source_definition,
    open_source,
    register_sources,
)
from feedwright.sources.random_alpha import random_alpha
from feedwright.sources.replay import replay_in_order, replay_table
from feedwright.sources.tables import read_table, stream_table, get_table_path
from feedwright.storage import VersionedFolder
from feedwright.streaming.generators import (
    NUMBERED_ALPHA_RECORD_SCHEMA,
    SpecStreamRunner,
    find_max_sustained_rate,
    run_load_test,
    print_random_alpha,
)
from feedwright.streaming.lifecycle import drain_and_stop, finish, for_each_batch
from feedwright.streaming.sinks import read_files, to_console, to_files
from tests.support import (
    assert_uniform_characters,
    timestamp_at,
    data_dir,
    delete_last_checkpoint_commit,
    write_input_file,
    collect_multiset,
    run_sql,
    run_until,
    read_table_rows,
    create_df,
)


def test_source_definition_validation_matches_spec_verdict(spark, odd_dir):
    for spec in validate_specs(read_table(spark, odd_dir, "source_specs")).collect():
        definition = (
            spec.source_format,
            {"LEN": spec.len_option, "unknown": "x"},
            spec.user_schema,
        )
        if spec.verdict == "ok":
            assert (
                StructType.fromDDL(
                    validate_source_definition(*definition).schema()
                ).names
                == spec.field_names
            )
        else:
            with pytest.raises(ValueError):
                validate_source_definition(*definition)


def test_formats_validate_options_on_load(spark):
    register_sources(spark)
    stream = spark.readStream.format("Random_Alpha").option("len", 5).load()
    assert stream.isStreaming and stream.dtypes == [
        ("timestamp", "timestamp"),
        ("value", "string"),
    ]
    with pytest.raises(PySparkException, match="option 'len'"):
        spark.readStream.format("random_alpha").load()


def test_user_specified_schema_fails_before_any_output_even_if_identical(
    spark, tmp_path
):
    register_sources(spark)
    stream = (
        spark.readStream.format("random_alpha")
        .schema(ALPHA_RECORD_SCHEMA)
        .option("len", 5)
        .load()
    )
    with pytest.raises(PySparkException, match="fixed schema"):
        finish(
            to_files(
                stream,
                str(tmp_path / "output"),
                str(tmp_path / "checkpoint"),
                available_now=True,
            )
        )
    assert not list(tmp_path.glob("output/part-*"))


def test_random_source_offsets_are_monotonic_across_restarts():
    def create_reader():
        source = RandomAlphaSource({"len": "3"})
        return source.streamReader(source.schema())

    reader = create_reader()
    time.sleep(0.05)
    start = reader.initialOffset()
    end = reader.latestOffset()
    assert start["next"] < end["next"] <= create_reader().latestOffset()["next"]
    rows = [
        row
        for partition in reader.partitions(start, end)
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]
    assert len(rows) == end["next"] - start["next"]
    assert all(
        len(row["value"]) == 3 and abs(row["timestamp"].timestamp() - time.time()) < 5
        for row in rows
    )


def test_rsvp_feed_reads_all_urls_and_logs_recovery_warning(spark, tmp_path, caplog):
    for name in "abc":
        (tmp_path / name).write_text(f"{name}\n\n")
    urls = " ".join((tmp_path / name).as_uri() for name in "abc")
    stream = open_source(spark, "RSVP_FEED", {"urls": urls, "endless": False})
    finish(
        to_files(
            stream,
            str(tmp_path / "output"),
            str(tmp_path / "checkpoint"),
            available_now=True,
        )
    )
    result_df = read_files(spark, str(tmp_path / "output"), RSVP_RECORD_SCHEMA).filter(
        "timestamp > '2024-01-01'"
    )
    assert collect_multiset(result_df.select("rsvp")) == Counter(
        [("a",), ("b",), ("c",)] + [("",)] * 3
    )
    assert "cannot be recovered" in caplog.text


def test_rsvp_feed_fails_on_unreachable_endpoint(spark, tmp_path):
    stream = open_source(
        spark, "rsvp_feed", {"urls": (tmp_path / "missing").as_uri(), "maxFailures": 1}
    )
    with pytest.raises(PySparkException, match="gave up on file:"):
        finish(to_files(stream, str(tmp_path / "output"), str(tmp_path / "checkpoint")))


def test_console_job_prints_requested_number_of_records(spark, capsys):
    input_dir = data_dir("sf0.01")
    start_time = time.time()
    records = sorted(
        collect_multiset(alpha.random_alpha_to_console(spark, input_dir)).elements()
    )
    assert [seq for seq, _, _ in records] == list(
        range(len(read_table_rows(input_dir, "alpha_records")))
    )
    assert all(
        ts.microsecond == 0 and start_time - 1 <= ts.timestamp() <= time.time()
        for _, ts, _ in records
    )
    assert_uniform_characters([value for _, _, value in records], length=5)
    stdout = capsys.readouterr().out
    assert (
        "value: string" in stdout
        and "Batch 0" in stdout
        and any(value in stdout for _, _, value in records)
    )
    assert not spark.streams.active


def test_console_job_resumes_from_next_offset(spark, tmp_path):
    printed_records = VersionedFolder(
        spark, str(tmp_path / "printed"), NUMBERED_ALPHA_RECORD_SCHEMA
    )
    for count in (30, 50):
        print_random_alpha(
            spark,
            str(tmp_path / "checkpoint"),
            length=2,
            count=count,
            record=printed_records,
        )
    assert collect_multiset(printed_records.read().select("seq")) == Counter(
        (seq,) for seq in range(50)
    )


def test_random_source_processes_backlog_in_bounded_batches(spark, tmp_path):
    one_hour_ago_ms = int(time.time() - 3_600) * 1_000
    batches = {}
    options = {
        "len": 1,
        "startedAt": one_hour_ago_ms,
        "includeOffset": True,
        "bookmark": tmp_path / "bookmark",
    }

    def record_batch(batch_df, batch_id: int) -> None:
        batches[batch_id] = sorted(row.seq for row in batch_df.collect())

    for n_rows, limit in ((80, 40), (130, 20)):
        stream = open_source(
            spark,
            "random_alpha",
            options | {"numRows": n_rows, "maxRowsPerBatch": limit},
        )
        drain_and_stop(
            for_each_batch(
                stream,
                record_batch,
                None,
                str(tmp_path / "checkpoint"),
                available_now=False,
            )
        )
    assert list(map(len, batches.values())) == [40, 40, 20, 20, 10]
    assert sum(batches.values(), []) == list(range(130))
    with pytest.raises(ValueError, match="option 'bookmark'"):
        validate_source_definition("random_alpha", {"len": 1, "maxRowsPerBatch": 5})


def test_wall_clock_random_source_resumes_from_bookmark(tmp_path):
    def create_reader():
        options = {
            "len": 1,
            "rowsPerSecond": 10**6,
            "maxRowsPerBatch": 100,
            "bookmark": tmp_path,
        }
        source = validate_source_definition("random_alpha", options)
        return source.streamReader(source.schema())

    initial_offset = start = create_reader().initialOffset()
    for _ in range(3):
        time.sleep(0.01)
        end = (reader := create_reader()).latestOffset()
        assert (
            reader.initialOffset() == initial_offset
            and end["next"] == start["next"] + 100
        )
        assert [partition.value for partition in reader.partitions(start, end)] == [
            range(start["next"], end["next"])
        ]
        start = end


def test_seeded_stream_is_reproducible_and_resumes_from_checkpoint(spark, tmp_path):
    output = str(tmp_path / "output")
    checkpoint = str(tmp_path / "checkpoint")
    for partitions in (1, 3):
        stream = random_alpha(
            spark,
            5,
            rows_per_second=10,
            seed=42,
            start=timestamp_at(0),
            partitions=partitions,
        )
        finish(to_files(stream, output, checkpoint, available_now=True))
    expected = Counter(
        (timestamp_at(seq // 10), value)
        for seq, value in enumerate(
            generate_counter_strings(5, np.arange(20), 42).to_pylist()
        )
    )
    assert collect_multiset(read_files(spark, output, ALPHA_RECORD_SCHEMA)) == expected


def test_rate_limited_stream_prints_to_console_while_running(spark, tmp_path, capsys):
    query = to_console(random_alpha(spark, 7, rows_per_second=3), str(tmp_path))
    run_until(
        query, lambda: any(progress.numInputRows for progress in query.recentProgress)
    )
    assert re.search(
        r"\|\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\|[0-9A-Za-z]{7}\|", capsys.readouterr().out
    )
    assert not spark.streams.active


def test_typed_records_match_between_batch_and_streaming(spark, odd_dir, tmp_path):
    stream = stream_table(
        spark, get_table_path(odd_dir, "alpha_records"), "alpha_records"
    )
    records = as_alpha_records(
        stream.selectExpr("alpha AS value", "spec_id", "ts AS timestamp")
    )
    finish(
        to_files(
            records,
            str(tmp_path / "output"),
            str(tmp_path / "checkpoint"),
            available_now=True,
        )
    )
    streamed_df = read_files(
        spark, str(tmp_path / "output"), "timestamp BIGINT, value STRING"
    )
    assert collect_multiset(streamed_df) == collect_multiset(
        alpha.typed_alpha_view(spark, odd_dir)
    )


def expected_random_value(length: int, spec_id: int, seq: int, seed: int) -> str:
    def spark_xxhash64(*values: int) -> int:
        digest = 42
        for value in values:
            digest = xxhash.xxh64_intdigest(
                value.to_bytes(8, "little", signed=True), digest
            )
        return digest - (digest >> 63 << 64)

    return "".join(
        ALPHABET[spark_xxhash64(seed, spark_xxhash64(spec_id, seq), position) % 62]
        for position in range(length)
    )


def test_generates_reproducible_records_for_each_spec(spark, tables_dir):
    requested = [
        tuple(row.values())
        for row in run_sql(alpha_sql.REQUESTED_RECORDS, tables_dir).to_pylist()
    ]
    expected = [
        (spec_id, seq, ts, expected_random_value(length, spec_id, seq, alpha.SEED))
        for spec_id, seq, ts, length in requested
    ]
    result_df = alpha.random_alpha_source(spark, tables_dir)
    assert result_df.dtypes == [
        ("spec_id", "bigint"),
        ("seq", "bigint"),
        ("timestamp", "timestamp"),
        ("value", "string"),
    ]
    assert collect_multiset(result_df) == Counter(expected)
    assert_uniform_characters(
        [character for *_, value in expected for character in value], length=1
    )


def test_spec_stream_runner_resumes_with_same_values(spark, tmp_path):
    definitions = [
        (1, "random_alpha", "4", None, timestamp_at(0), 10),
        (2, "random_alpha", "0", None, None, 1),
    ]
    specs = create_df(
        spark,
        "source_specs",
        [*definitions, (3, "random_alpha", "x", None, timestamp_at(0), 5)],
    )
    runner = SpecStreamRunner(spark, str(tmp_path / "output"), seed=7, rows_per_batch=4)
    checkpoint = tmp_path / "checkpoint"
    finish(runner.start(specs, str(checkpoint)))
    delete_last_checkpoint_commit(checkpoint)
    next(tmp_path.glob("output/records/version=2/*/_SUCCESS")).unlink()
    assert collect_multiset(
        runner.read().filter("spec_id = 1").select("seq")
    ) == Counter((seq,) for seq in range(8))
    finish(runner.start(specs, str(checkpoint)))
    expected = [
        (1, seq, timestamp_at(0), expected_random_value(4, 1, seq, 7))
        for seq in range(10)
    ] + [(2, 0, None, "")]
    assert collect_multiset(runner.read()) == Counter(expected)


@pytest.mark.parametrize(
    ("first_rate", "limit", "expected"),
    [(10, 100, (80, 160)), (999, 100, (63, 125)), (8, 0, (None, 1))],
)
def test_rate_search_brackets_limit_from_above_or_below(first_rate, limit, expected):
    sustained_rate, _, failed_rate, _, _ = find_max_sustained_rate(
        lambda rate: 0.5 if rate <= limit else 2.0, first_rate, interval_seconds=1
    )
    assert (sustained_rate, failed_rate) == expected


def test_load_test_finds_throughput_limit_of_throttled_sink(spark, tmp_path):
    def start_throttled_sink(stream, checkpoint):
        return for_each_batch(
            stream,
            lambda batch_df, _: time.sleep(batch_df.count() / 1_500),
            None,
            checkpoint,
            False,
        )

    (row,) = run_load_test(
        spark, str(tmp_path), {"slow": start_throttled_sink}, 400, interval_seconds=2
    ).collect()
    assert (row.sustained_per_second, row.failed_per_second) == (800, 1_600)


def test_load_test_reports_sustained_and_failed_rates_per_file_sink(spark):
    results = alpha.random_alpha_load_test(spark, data_dir("sf0.001")).collect()
    assert [row.sink for row in results] == ["json", "orc", "csv"]
    for row in results:
        assert row.sustained_batch_seconds <= 0.5 < row.failed_batch_seconds
        assert (
            row.sustained_per_second
            < row.failed_per_second
            <= 2 * row.sustained_per_second
        )


@pytest.mark.parametrize("n_files", [1, 7])
@pytest.mark.parametrize("order", [(), ("committed", "feed")])
def test_replay_delivers_each_row_exactly_once_across_batches(
    spark, tmp_path, n_files, order
):
    rows = [(f"f{i}", None if i % 10 == 0 else i * 37 % 101) for i in range(98)]
    for file_index in range(n_files):
        write_input_file(
            tmp_path / "feed_positions.parquet",
            "feed_positions",
            rows[file_index::n_files],
        )
    batches = []
    table_args = (spark, str(tmp_path), "feed_positions")
    checkpoint = str(tmp_path / "checkpoint")
    for stream in (
        replay_in_order(*table_args, order) if order else [replay_table(*table_args)]
    ):
        finish(
            for_each_batch(
                stream,
                lambda batch_df, _: batches.append(collect_multiset(batch_df)),
                None,
                checkpoint,
                True,
            )
        )
    assert len(batches) >= 3 and sum(batches, Counter()) == Counter(rows)
    if order:
        sort_keys = [
            sorted((committed is None, committed, feed) for feed, committed in batch)
            for batch in batches
        ]
        assert sum(sort_keys, []) == sorted(sum(sort_keys, []))
