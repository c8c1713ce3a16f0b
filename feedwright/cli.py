"""Command-line interface. Run ``python -m feedwright <command>``, or pass ``__main__.py`` to ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import math
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedwright.file_formats import FILE_FORMATS, JSON
from feedwright.jobs.consumer import ConsumeCycle
from feedwright.jobs.rollback import Rollback
from feedwright.jobs.segment_consumer import SegmentConsumer
from feedwright.jobs.segments import SegmentedLog
from feedwright.plans import alpha, archive, feeds, log, predictions, rsvps, streams
from feedwright.session import get_session
from feedwright.sources.formats import DEFAULT_ROWS_PER_SECOND
from feedwright.sources.http import Listening, fetch_feeds
from feedwright.sources.receivers import Receiving
from feedwright.sources.tables import read_table, read_tables, stream_table
from feedwright.storage import make_scratch_path
from feedwright.streaming import capture
from feedwright.streaming.catch_up import CatchUpJob
from feedwright.streaming.dedup import FirstDeliveries
from feedwright.streaming.framing import ChunkFramer
from feedwright.streaming.generators import print_random_alpha
from feedwright.streaming.lifecycle import finish
from feedwright.streaming.live import LiveCapture
from feedwright.streaming.log import (
    CommitGuard,
    CommitMatcher,
    LatestOffsets,
    OffsetAssigner,
)
from feedwright.streaming.monitors import (
    Sessions,
    StallAlerts,
    Throughput,
    with_heartbeat,
)
from feedwright.streaming.retention import RetainedLog
from feedwright.streaming.rsvps import CurrentRsvps, TrendingEvents

# Maps each stateful job name to its class and input tables.
STREAMING_JOBS = {
    "assign-offsets": (OffsetAssigner, ["feed_lines"]),
    "latest-offsets": (LatestOffsets, ["feed_log"]),
    "commit-guard": (CommitGuard, ["feed_commits"]),
    "commit-match": (CommitMatcher, ["feed_batches", "feed_commits"]),
    "retained-log": (RetainedLog, ["feed_log", "feed_commits"]),
    "chunk-framing": (ChunkFramer, ["feed_chunks"]),
    "first-deliveries": (FirstDeliveries, ["feed_lines"]),
    "throughput": (Throughput, ["feed_lines"]),
    "sessions": (Sessions, ["feed_lines"]),
    "stall-alerts": (StallAlerts, ["feed_lines"]),
    "current-rsvps": (CurrentRsvps, ["feed_lines"]),
    "trending-events": (TrendingEvents, ["feed_lines"]),
}


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of ``feedwright.plans``, keyed by name."""
    return {
        name: function
        for module in (feeds, alpha, log, archive, streams, rsvps, predictions)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_builtin_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    spark = get_session(f"feedwright {args.command}", args.master)
    try:
        finish(*args.run(spark, args) or ())
    except KeyboardInterrupt:
        print("Stopped.")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedwright", description="Capture, number, audit and analyse feeds."
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, streaming: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if streaming:
            subparser.add_argument(
                "--output", required=True, help="folder to append to"
            )
            subparser.add_argument(
                "--checkpoint",
                required=True,
                help="folder from which a restart resumes",
            )
            subparser.add_argument(
                "--once", action="store_true", help="handle what has arrived, then stop"
            )
        return subparser

    for name, handler in (("capture", _capture), ("capture-landed", _capture_landed)):
        capture_cmd = add_command(name, handler, streaming=True)
        capture_cmd.add_argument("--source", required=True)
        capture_cmd.add_argument("--format", choices=list(FILE_FORMATS), default="json")
        capture_cmd.add_argument("--max-files-per-batch", type=int)

    responses_cmd = add_command("capture-responses", _capture_responses, streaming=True)
    responses_cmd.add_argument("--source", required=True)
    responses_cmd.add_argument(
        "--failures", required=True, help="folder for the report on failed responses"
    )

    live_cmd = add_command("capture-live", _capture_live)
    live_cmd.add_argument(
        "--output", required=True, help="folder for heard/ and landing/"
    )
    live_cmd.add_argument(
        "--checkpoint", required=True, help="folder from which a restart resumes"
    )
    live_cmd.add_argument(
        "--seconds", type=float, default=math.inf, help="stop after this long"
    )
    live_cmd.add_argument(
        "--connections", type=int, default=Listening.connections, help="per task"
    )
    live_cmd.add_argument(
        "--max-failures", type=int, help="give an endpoint up after so many in a row"
    )
    live_cmd.add_argument(
        "--twins",
        action="store_true",
        help="hear each endpoint twice, to outlive a lost executor",
    )

    fetch_cmd = add_command("fetch", _fetch)
    fetch_cmd.add_argument(
        "--output", required=True, help="new folder for the lines and failures as JSON"
    )
    fetch_cmd.add_argument("--max-failures", type=int, default=8)
    for http_cmd in (live_cmd, fetch_cmd):
        endpoint_group = http_cmd.add_mutually_exclusive_group(required=True)
        endpoint_group.add_argument("--url", nargs="+")
        endpoint_group.add_argument(
            "--endpoints", help="Parquet table with the columns feed and url"
        )

    stream_cmd = add_command("stream", _stream, streaming=True)
    stream_cmd.add_argument("job", choices=list(STREAMING_JOBS))
    stream_cmd.add_argument(
        "--source",
        nargs="+",
        required=True,
        help="one folder of Parquet files per input",
    )
    stream_cmd.add_argument("--max-files-per-batch", type=int)
    stream_cmd.add_argument(
        "--heartbeat",
        action="store_true",
        help="stall-alerts: go by the wall clock, not the lines",
    )

    alpha_cmd = add_command("random-alpha", _random_alpha)
    alpha_cmd.add_argument(
        "--checkpoint", help="folder from which a restart resumes; by default a new one"
    )
    alpha_cmd.add_argument("--len", type=int, default=5)
    alpha_cmd.add_argument(
        "--rows-per-second", type=int, default=DEFAULT_ROWS_PER_SECOND
    )
    alpha_cmd.add_argument("--count", type=int, help="stop after this many records")
    alpha_cmd.add_argument(
        "--max-rows-per-batch", type=int, help="by default, ten seconds' worth"
    )

    consume_cmd = add_command("consume", _consume)
    input_group = consume_cmd.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--data", help="folder with feed_log.parquet and feed_positions.parquet"
    )
    input_group.add_argument(
        "--after", help="folder of the cycle whose log and positions to go on from"
    )
    consume_cmd.add_argument(
        "--output", required=True, help="folder of this cycle; give it again to resume"
    )

    catch_up_cmd = add_command("catch-up", _catch_up)
    catch_up_cmd.add_argument(
        "--data",
        required=True,
        help="folder with feed_log.parquet and feed_positions.parquet",
    )
    catch_up_cmd.add_argument(
        "--output", required=True, help="folder for delivered/, positions/ and queue/"
    )
    catch_up_cmd.add_argument(
        "--checkpoint", required=True, help="folder from which a restart resumes"
    )
    catch_up_cmd.add_argument("--max-entries-per-batch", type=int, required=True)

    rollback_cmd = add_command("rollback", _rollback)
    rollback_cmd.add_argument(
        "--data", required=True, help="folder with the commits, the archive and the log"
    )
    rollback_cmd.add_argument(
        "--to", type=_instant, required=True, help="such as 2024-03-05T00:00Z"
    )
    rollback_cmd.add_argument(
        "--output",
        required=True,
        help="folder of this rollback; give it again to resume",
    )

    append_cmd = add_command("log-append", _log_append)
    read_cmd = add_command("log-read", _log_read)
    trim_cmd = add_command("log-trim", _log_trim)
    period_cmd = add_command("log-period", _log_period)
    expire_cmd = add_command("log-expire", _log_expire)
    log_consume_cmd = add_command("log-consume", _log_consume)
    for log_cmd in (
        append_cmd,
        read_cmd,
        trim_cmd,
        period_cmd,
        expire_cmd,
        log_consume_cmd,
        add_command("log-compact", _log_compact),
    ):
        log_cmd.add_argument(
            "--store", required=True, help="folder of the segmented log"
        )
    append_cmd.add_argument("--rows", required=True, help="Parquet table of log rows")
    append_cmd.add_argument(
        "--in-place",
        action="store_true",
        help="index the table's files instead of copying them",
    )
    read_cmd.add_argument("--feed", required=True)
    read_cmd.add_argument(
        "--after", type=int, help="the last offset that is not wanted"
    )
    read_cmd.add_argument(
        "--through", type=int, required=True, help="the last offset that is wanted"
    )
    read_cmd.add_argument(
        "--output", required=True, help="new folder for the rows as Parquet"
    )
    trim_cmd.add_argument(
        "--positions",
        required=True,
        help="Parquet table with the columns feed and committed",
    )
    period_cmd.add_argument("--feed", help="by default, all feeds")
    period_cmd.add_argument(
        "--since", type=_instant, required=True, help="the first instant that is wanted"
    )
    period_cmd.add_argument(
        "--until",
        type=_instant,
        required=True,
        help="the first instant that is not wanted",
    )
    period_cmd.add_argument(
        "--output", required=True, help="new folder for the rows as Parquet"
    )
    expire_cmd.add_argument(
        "--before", type=_instant, required=True, help="such as 2024-03-05T00:00Z"
    )
    log_consume_cmd.add_argument(
        "--output",
        required=True,
        help="folder of this consumer; give it again to resume",
    )
    log_consume_cmd.add_argument(
        "--positions", help="Parquet table from which the first run starts"
    )
    log_consume_cmd.add_argument(
        "--rows-per-feed",
        type=int,
        required=True,
        help="per cycle, rounded up to whole segments",
    )
    log_consume_cmd.add_argument(
        "--max-cycles", type=int, help="by default, until no record waits"
    )

    query_cmd = add_command("query", _query)
    query_cmd.add_argument("name", choices=list(get_builtin_queries()), metavar="name")
    query_cmd.add_argument("--data", required=True, help="folder with the tables")
    query_cmd.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, some rows are printed",
    )

    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def _instant(text: str) -> datetime:
    if (timestamp := datetime.fromisoformat(text)).tzinfo is None:
        raise argparse.ArgumentTypeError("the time needs a zone, such as Z or +01:00")
    return timestamp


def _capture(spark: SparkSession, args: argparse.Namespace) -> list[StreamingQuery]:
    """Append stored feed lines to a file sink, with ingest timestamps truncated to the second."""
    paths = (args.source, args.output, args.checkpoint)
    trigger_options = {
        "max_files_per_batch": args.max_files_per_batch,
        "available_now": args.once,
    }
    return [capture.capture_lines(spark, *paths, args.format, **trigger_options)]


def _capture_landed(
    spark: SparkSession, args: argparse.Namespace
) -> list[StreamingQuery]:
    """Append lines from text files in a landing directory to a file sink."""
    paths = (args.source, args.output, args.checkpoint)
    trigger_options = {
        "max_files_per_batch": args.max_files_per_batch,
        "available_now": args.once,
    }
    return [
        capture.capture_landing_files(spark, *paths, args.format, **trigger_options)
    ]


def _capture_responses(
    spark: SparkSession, args: argparse.Namespace
) -> Sequence[StreamingQuery]:
    """Append the lines of successful HTTP responses to JSON Lines files, and report the failed ones."""
    paths = (args.source, args.output, args.failures, args.checkpoint)
    return capture.capture_responses(spark, *paths, available_now=args.once)


def _capture_live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream unbounded HTTP feeds over long-lived connections, and append their lines to JSON Lines files."""
    connection_config = Listening(
        max_failures=args.max_failures, connections=args.connections
    )
    live_capture = LiveCapture(
        spark, args.output, connection_config, Receiving(twins=args.twins)
    )
    live_capture.run(_create_endpoints_df(spark, args), args.checkpoint, args.seconds)


def _fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch finite HTTP responses once and write them to JSON Lines files."""
    fetched_df = fetch_feeds(
        _create_endpoints_df(spark, args),
        Listening(endless=False, max_failures=args.max_failures),
    )
    fetched_df.write.options(**JSON.options).json(args.output)


def _create_endpoints_df(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.endpoints:
        return spark.read.parquet(args.endpoints)
    return spark.createDataFrame(
        [(url, url) for url in args.url], "feed STRING, url STRING"
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> list[StreamingQuery]:
    """Run a stateful streaming job on the Parquet files that arrive in its source directories."""
    job_class, tables = STREAMING_JOBS[args.job]
    if len(args.source) != len(tables):
        raise SystemExit(
            f"{args.job} takes one source folder for each of: {', '.join(tables)}"
        )
    inputs = [
        stream_table(spark, path, table, max_files_per_batch=args.max_files_per_batch)
        for path, table in zip(args.source, tables)
    ]
    if args.heartbeat:
        if job_class is not StallAlerts:
            raise SystemExit("only stall-alerts takes a heartbeat")
        inputs = [with_heartbeat(lines) for lines in inputs]
    return [job_class(spark, args.output).start(*inputs, args.checkpoint, args.once)]


def _random_alpha(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a stream of timestamped random strings."""
    checkpoint = args.checkpoint or make_scratch_path(spark, "random-alpha")
    print_random_alpha(
        spark,
        checkpoint,
        args.len,
        args.rows_per_second,
        args.count,
        None,
        args.max_rows_per_batch,
    )


def _consume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deliver each feed's new records, commit their offsets and trim the log."""
    if args.after:
        tables = ConsumeCycle(spark, args.after).outcome()
    else:
        tables = read_tables(spark, args.data, "feed_log", "feed_positions")
    ConsumeCycle(spark, args.output).run(*tables).show()


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deliver the log's backlog in micro-batches of bounded size, committing after each."""
    tables = read_tables(spark, args.data, "feed_log", "feed_positions")
    CatchUpJob(spark, args.output).run(
        *tables, args.checkpoint, args.max_entries_per_batch
    )


def _rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the committed offsets and archive manifest as of a timestamp, and quarantine lines from later files."""
    rollback = Rollback(spark, args.output, args.to)
    rollback.run(
        *read_tables(
            spark, args.data, "feed_commits", "archive_manifest", "archive_lines"
        )
    )
    rollback.report(read_table(spark, args.data, "feed_log")).show()


def _log_append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append rows to a segmented log, creating it if needed."""
    store = SegmentedLog(spark, args.store)
    if args.in_place:
        store.adopt(args.rows)
    else:
        store.append(spark.read.parquet(args.rows))


def _log_read(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export an offset range of one feed from a segmented log."""
    SegmentedLog(spark, args.store).read_range(
        args.feed, args.after, args.through
    ).write.parquet(args.output)


def _log_trim(spark: SparkSession, args: argparse.Namespace) -> None:
    """Trim committed rows from a segmented log, and print the files that are no longer referenced."""
    store = SegmentedLog(spark, args.store)
    store.retain(spark.read.parquet(args.positions), free=False)
    print(*store.free(), sep="\n")


def _log_period(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the rows that arrived within a time range from a segmented log."""
    SegmentedLog(spark, args.store).read_period(
        args.since, args.until, args.feed
    ).write.parquet(args.output)


def _log_expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Expire old rows from the start of a segmented log, committed or not, and print the unreferenced files."""
    store = SegmentedLog(spark, args.store)
    store.expire(args.before, free=False)
    print(*store.free(), sep="\n")


def _log_consume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deliver, commit and trim a segmented log in bounded cycles, and print the unreferenced files."""
    store = SegmentedLog(spark, args.store)
    start_positions = spark.read.parquet(args.positions) if args.positions else None
    SegmentConsumer(spark, store, args.output, args.rows_per_feed).run(
        start_positions, args.max_cycles
    )
    print(*store.free(), sep="\n")


def _log_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files of a segmented log, and print the files that are no longer referenced."""
    store = SegmentedLog(spark, args.store)
    store.compact(free=False)
    print(*store.free(), sep="\n")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query over a directory of tables."""
    result_df = get_builtin_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
