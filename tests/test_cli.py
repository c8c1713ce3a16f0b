from __future__ import annotations

from collections import Counter

import pytest

from feedwright import cli
from feedwright.cli import main, get_builtin_queries
from feedwright.schemas import RSVP_RECORD_SCHEMA
from feedwright.streaming.live import LiveCapture
from feedwright.streaming.log import LatestOffsets
from feedwright.streaming.monitors import StallAlerts
from feedwright.streaming.sinks import read_files
from tests.support import timestamp_at, write_input_file, collect_multiset, run_until


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""

    def run_command(command: str) -> None:
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])

    return run_command


def test_list_command_prints_all_builtin_queries(capsys):
    main(["list"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(get_builtin_queries())


@pytest.mark.parametrize(
    ("command", "file_format"),
    [
        ("capture --source @lines --format csv", "csv"),
        ("capture-landed --source @texts --format orc", "orc"),
        ("capture-responses --source @responses --failures @failures", "json"),
    ],
)
def test_capture_commands(spark, tmp_path, run, command, file_format):
    write_input_file(
        tmp_path / "lines", "feed_lines", [(1, "f", timestamp_at(0), "hello")]
    )
    write_input_file(
        tmp_path / "responses",
        "feed_responses",
        [(1, "f", timestamp_at(0), 200, "hello\n")],
    )
    (tmp_path / "texts").mkdir()
    (tmp_path / "texts" / "body").write_text("hello\n")
    run(f"{command} --output @output --checkpoint @checkpoint --once")
    captured_df = read_files(
        spark, str(tmp_path / "output"), RSVP_RECORD_SCHEMA, file_format
    )
    assert collect_multiset(captured_df.select("rsvp")) == {("hello",): 1}


def test_http_commands(spark, tmp_path, run):
    (tmp_path / "body").write_text("hello\n")
    run("fetch --url file://@body --output @fetched")
    assert collect_multiset(
        spark.read.json(str(tmp_path / "fetched")).select("rsvp")
    ) == {("hello",): 1}
    run(
        "capture-live --url file://@missing --max-failures 1 --output @live --checkpoint @checkpoint"
    )
    assert LiveCapture(spark, str(tmp_path / "live")).failures().first().gave_up


def test_stall_alerts_command_supports_heartbeat_flag(
    spark, tmp_path, monkeypatch, run
):
    write_input_file(
        tmp_path / "lines", "feed_lines", [(1, "dead", timestamp_at(0), "")]
    )
    alerts = StallAlerts(spark, str(tmp_path / "alerts"))
    monkeypatch.setattr(
        cli,
        "finish",
        lambda query: run_until(query, lambda: not alerts.read().isEmpty()),
    )
    run(
        "stream stall-alerts --heartbeat --source @lines --output @alerts --checkpoint @checkpoint"
    )
    assert alerts.read().first().feed == "dead"


def test_log_commands(spark, tmp_path, run, capsys):
    write_input_file(
        tmp_path / "feed_log.parquet",
        "feed_log",
        [("news", seq, timestamp_at(seq), "x") for seq in range(3)],
    )
    write_input_file(
        tmp_path / "feed_positions.parquet", "feed_positions", [("news", 0)]
    )
    run(
        "stream latest-offsets --source @feed_log.parquet --output @marks --checkpoint @checkpoint --once"
    )
    assert collect_multiset(
        LatestOffsets(spark, str(tmp_path / "marks")).read()
    ) == Counter([("news", 2, timestamp_at(2))])
    run("query latest_offset --data @ --output @result")
    assert collect_multiset(spark.read.parquet(str(tmp_path / "result"))) == Counter(
        [("news", 2)]
    )
    run("consume --data @ --output @cycle")
    assert "|news|0|2|2|2|3|" in capsys.readouterr().out.replace(" ", "")
    run("consume --after @cycle --output @next")
    assert "|news|2|2|0|0|0|" in capsys.readouterr().out.replace(" ", "")


def test_segmented_log_commands(spark, tmp_path, run, capsys):
    write_input_file(
        tmp_path / "log",
        "feed_log",
        [("news", seq, timestamp_at(seq), "x") for seq in range(5)],
    )
    write_input_file(tmp_path / "positions", "feed_positions", [("news", 1)])
    run("log-append --store @store --rows @log")
    (first_file,) = tmp_path.glob("store/files/*/part-*")
    run("log-trim --store @store --positions @positions")
    run("log-read --store @store --feed news --through 3 --output @range")
    assert capsys.readouterr().out.split() == [f"file:{first_file}"]
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "range")).select("seq")
    ) == Counter([(2,), (3,)])


def test_log_is_initialized_in_place_and_appends_are_compacted(
    spark, tmp_path, run, capsys
):
    for seq, option in enumerate(("--in-place", "", "")):
        write_input_file(
            tmp_path / f"rows{seq}", "feed_log", [("news", seq, timestamp_at(seq), "x")]
        )
        run(f"log-append --store @store --rows @rows{seq} {option}")
    run("log-compact --store @store")
    run("log-read --store @store --feed news --through 9 --output @range")
    assert len(capsys.readouterr().out.split()) == 2
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "range")).select("seq")
    ) == Counter([(0,), (1,), (2,)])


def test_log_period_expire_and_consume_commands(spark, tmp_path, run):
    write_input_file(
        tmp_path / "log",
        "feed_log",
        [("news", 256 * i, timestamp_at(i), "x") for i in range(4)],
    )
    run("log-append --store @store --rows @log --in-place")
    run(
        f"log-period --store @store --since {timestamp_at(1).isoformat()} --until {timestamp_at(3).isoformat()} --output @period"
    )
    run(f"log-expire --store @store --before {timestamp_at(1).isoformat()}")
    run(
        "log-consume --store @store --output @consumer --rows-per-feed 1 --max-cycles 1"
    )
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "period")).select("seq")
    ) == Counter([(256,), (512,)])
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "consumer/delivered")).select("seq")
    ) == Counter([(256,)])
