"""Start, await and stop streaming queries.

Every job takes a ``checkpoint`` directory and resumes from it. With ``available_now``, it processes
the available data and terminates; otherwise it runs until stopped.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedwright.session import default_settings, is_local
from feedwright.storage import PARQUET_SETTINGS, get_file_system, has_files

_POLL_SECONDS = 0.05

# Keep state on executor disks instead of the JVM heap, and upload only the changelog when checkpointing.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On local disk, Hadoop already writes its own checksums, and its default rename spawns several subprocesses.
_LOCAL_DISK_CONF = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str | None,
    checkpoint: str,
    available_now: bool,
) -> StreamingQuery:
    """Start a query with the library's default settings. Explicit session settings take precedence.

    A new checkpoint restarts batch IDs at 0. An ``output`` directory written under an earlier checkpoint
    would treat those batches as replays and silently drop their rows, so that combination is rejected.
    """
    if (
        output is not None
        and has_files(spark, output)
        and not has_files(spark, f"{checkpoint}/offsets")
    ):
        raise ValueError(
            f"{output} was written under another checkpoint than {checkpoint}"
        )
    settings = PARQUET_SETTINGS | _STATE_STORE_CONF
    if get_file_system(spark, checkpoint)[0].getUri().getScheme() == "file":
        settings |= _LOCAL_DISK_CONF
    if is_local(spark):
        # Stateful queries cannot coalesce shuffle partitions, and the default of 200 is too many for one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with default_settings(spark, settings):
        return writer.option("checkpointLocation", checkpoint).start()


def for_each_batch(
    df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    output: str | None,
    checkpoint: str,
    available_now: bool,
) -> StreamingQuery:
    """Call ``batch_fn(batch_df, batch_id)`` for each micro-batch. After a crash, the last batch is replayed."""
    writer = df.writeStream.outputMode("update").foreachBatch(batch_fn)
    return start(df.sparkSession, writer, output, checkpoint, available_now)


def finish(*queries: StreamingQuery, drain_at: float = math.inf) -> None:
    """Wait for all queries to terminate. Stop them all if one fails or the wait is interrupted.

    At ``drain_at`` (epoch seconds), the queries process all available data and are stopped. This polls
    from Python rather than blocking in the JVM, where an interrupt would break the Py4J connection.
    """
    try:
        active_queries = list(queries)
        while active_queries and time.time() < drain_at:
            time.sleep(_POLL_SECONDS)
            active_queries = [
                query
                for query in active_queries
                if query.isActive or not query.awaitTermination(1)
            ]
        for query in active_queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def drain_and_stop(query: StreamingQuery) -> None:
    """Process and commit all available data, then stop the query. Raise an error if it terminates early.

    Python data sources need this because ``available_now`` runs only a single micro-batch for them.
    """
    try:
        query.processAllAvailable()
        if not query.isActive:
            raise query.exception() or RuntimeError(
                "the query was stopped before it had committed everything"
            )
    finally:
        query.stop()
