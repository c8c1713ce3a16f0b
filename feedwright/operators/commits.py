"""The consumer's commits: their order, their effect on positions, and how long records wait for them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.clock import add_seconds
from feedwright.operators.offsets import (
    INITIAL_POSITION,
    hash_payloads,
    coalesce_position,
    with_position,
)
from feedwright.operators.scan import (
    max_before,
    min_after,
    with_running_aggregates,
    sum_after,
    sum_before,
)


def audit_commits(commits: DataFrame, positions: DataFrame | None = None) -> DataFrame:
    """Add the position that each commit met, ``prev_seq``, and whether it was ``in_order``.

    A commit may repeat the position but not fall behind it, and its offset must be readable. A
    rejected commit moves nothing, so the position is a running maximum and not the previous row.
    Feeds start from ``positions``, or else from the beginning. Copies count once.
    """
    history = with_running_aggregates(
        commits.distinct(), ["feed"], ["commit_no"], prev_seq=max_before("seq")
    )
    if positions is None:
        history = history.withColumn("committed", F.lit(INITIAL_POSITION))
    else:
        history = with_position(history, positions)
    met = F.greatest("prev_seq", "committed")
    in_order = F.coalesce(F.col("seq") >= met, F.lit(False))
    return history.select(
        *commits.columns, met.alias("prev_seq"), in_order.alias("in_order")
    )


def advance_positions(positions: DataFrame, commits: DataFrame) -> DataFrame:
    """Move each feed's position to its furthest commit, never backwards, and say what changed."""
    stored = positions.select("feed", coalesce_position("committed").alias("stored"))
    feeds = (
        stored.unionByName(commits.select("feed", "seq"), allowMissingColumns=True)
        .groupBy("feed")
        .agg(F.max("stored").alias("stored"), F.max("seq").alias("seq"))
    )
    action = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("seq") > F.col("stored"), "advanced")
        .otherwise("unchanged")
    )
    return feeds.select(
        "feed",
        coalesce_position("stored").alias("old_committed"),
        F.greatest(coalesce_position("stored"), "seq").alias("committed"),
        action.alias("action"),
    )


def find_commit_overruns(commits: DataFrame, log: DataFrame) -> DataFrame:
    """The commits that ran ahead of what the log had received at their moment, and by how much."""
    arrivals = (
        log.filter(F.col("ts").isNotNull())
        .groupBy("feed", "ts")
        .agg(F.max("seq").alias("arrived_seq"))
    )
    attempts = (
        _filter_valid_commits(commits)
        .select(
            "feed",
            F.col("committed_at").alias("ts"),
            "commit_no",
            F.col("seq").alias("committed_seq"),
        )
        .distinct()
    )
    timeline = arrivals.unionByName(attempts, allowMissingColumns=True).withColumn(
        "is_commit", F.col("commit_no").isNotNull()
    )
    judged = with_running_aggregates(
        timeline,
        ["feed"],
        ["ts", "is_commit", "commit_no"],
        latest_seq=max_before("arrived_seq"),
    )
    ahead = F.col("committed_seq") - F.col("latest_seq")
    return judged.filter(ahead > 0).select(
        "feed", "commit_no", "committed_seq", "latest_seq", ahead.alias("n_ahead")
    )


def compute_record_commit_times(log: DataFrame, commits: DataFrame) -> DataFrame:
    """When records were first covered by a commit at or above their offset; null if never.

    One row per ``feed``, ``seq`` and ``ts``, with the ``n_records`` different records there, their
    ``n_bytes`` and ``settled_at``. Records without a time are left out. Commits are sorted in among
    the records, after those of their own offset, so no record is ever paired with a commit.
    """
    records = (
        hash_payloads(log.filter(F.col("ts").isNotNull()))
        .distinct()
        .groupBy("feed", "seq", "ts")
        .agg(F.count("*").alias("n_records"), F.sum("n_bytes").alias("n_bytes"))
    )
    covers = (
        _filter_valid_commits(commits)
        .groupBy("feed", "seq")
        .agg(F.min("committed_at").alias("committed_at"))
    )
    both = records.unionByName(covers, allowMissingColumns=True)
    settled = with_running_aggregates(
        both, ["feed"], ["seq", "ts"], settled_at=min_after("committed_at")
    )
    return settled.filter(F.col("ts").isNotNull()).drop("committed_at")


def commit_latency(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Per feed, the exact median, 95th percentile and maximum of the wait for a commit.

    The percentiles are read off running counts of the distinct waits, so no task holds all of a
    feed's waits, as it would for ``percentile``.
    """
    settled = F.col("settled_at").isNotNull()
    wait = F.when(
        settled, F.greatest(F.unix_micros("settled_at") - F.unix_micros("ts"), F.lit(0))
    )
    waits = (
        compute_record_commit_times(log, commits)
        .groupBy("feed", wait.alias("wait_us"))
        .agg(F.sum("n_records").alias("n"))
    )
    n_settled = F.when(F.col("wait_us").isNotNull(), F.col("n")).otherwise(0)
    ranked = with_running_aggregates(
        waits,
        ["feed"],
        ["wait_us"],
        shorter=sum_before(n_settled),
        longer=sum_after(n_settled),
    )

    def percentile(percent: int) -> Column:
        up_to_here = F.col("shorter") + n_settled
        return F.min(
            F.when(
                up_to_here * 100 >= (up_to_here + F.col("longer")) * percent,
                F.col("wait_us"),
            )
        )

    return ranked.groupBy("feed").agg(
        F.sum(n_settled).alias("n_settled"),
        F.sum(F.col("n") - n_settled).alias("n_pending"),
        percentile(50).alias("median_us"),
        percentile(95).alias("p95_us"),
        F.max("wait_us").alias("max_us"),
    )


def backlog_peak(log: DataFrame, commits: DataFrame) -> DataFrame:
    """The most records and the most bytes that each feed ever held uncommitted at one instant.

    A record adds to the backlog when it arrives and leaves it when it is settled, at the earliest
    on arrival. The running sum of these changes is the backlog at every instant.
    """

    def change(at: Column, sign: int) -> Column:
        return F.struct(
            at.alias("at"),
            (sign * F.col("n_records")).alias("records"),
            (sign * F.col("n_bytes")).alias("bytes"),
        )

    leaves_at = F.when(F.col("settled_at").isNotNull(), F.greatest("ts", "settled_at"))
    changes = (
        compute_record_commit_times(log, commits)
        .select(
            "feed", F.inline(F.array(change(F.col("ts"), 1), change(leaves_at, -1)))
        )
        .filter(F.col("at").isNotNull())
        .groupBy("feed", "at")
        .agg(F.sum("records").alias("records"), F.sum("bytes").alias("bytes"))
    )
    levels = with_running_aggregates(
        changes,
        ["feed"],
        ["at"],
        records_before=sum_before("records"),
        bytes_before=sum_before("bytes"),
    )
    held = F.col("records_before") + F.col("records")
    return levels.groupBy("feed").agg(
        F.max(held).alias("peak_records"),
        F.when(F.max(held) > 0, F.min_by("at", F.struct(-held, "at"))).alias("peak_at"),
        F.max(F.col("bytes_before") + F.col("bytes")).alias("peak_bytes"),
    )


def match_commits(events: DataFrame, within_seconds: int) -> DataFrame:
    """For each planned batch, the first commit of its last offset within a time limit, if any.

    ``events`` has ``feed``, ``seq``, ``at`` and ``batch_id``, which is null for a commit. Each batch
    looks ahead to the next commit, so retried batches and repeated commits of one offset are never
    paired with one another.
    """
    is_commit = F.col("batch_id").isNull()
    paired = with_running_aggregates(
        events.distinct(),
        ["feed"],
        ["seq", "at", "batch_id"],
        next=min_after(F.when(is_commit, F.struct("seq", "at"))),
    )
    in_time = (F.col("next.seq") == F.col("seq")) & (
        F.col("next.at") <= add_seconds("at", within_seconds)
    )
    committed_at = F.when(in_time, F.col("next.at"))
    return paired.filter(~is_commit).select(
        "batch_id",
        "feed",
        committed_at.alias("committed_at"),
        committed_at.isNull().alias("timed_out"),
    )


def _filter_valid_commits(commits: DataFrame) -> DataFrame:
    return commits.filter(F.col("seq").isNotNull() & F.col("committed_at").isNotNull())
