"""Tests for sequenced log invariants, and for idempotency and recovery of the consumer jobs."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedwright.jobs.consumer import (
    ConsumeCycle,
    append_to_log,
    trim_log,
    update_positions,
)
from feedwright.operators import chains
from feedwright.operators.commits import audit_commits
from feedwright.operators.offsets import (
    get_latest_offsets,
    read_range,
    read_ranges,
    trim_committed,
)
from feedwright.sources.tables import read_tables
from tests.support import timestamp_at, get_executed_plan, collect_multiset, create_df


@pytest.fixture
def five_records(spark):
    return create_df(
        spark,
        "feed STRING, seq BIGINT, payload STRING",
        [("f", *record) for record in enumerate("abcde")],
    )


@pytest.fixture
def odd(spark, odd_dir):
    return read_tables(
        spark, odd_dir, "feed_log", "feed_positions", "feed_lines", "feed_commits"
    )


def concat_sorted_payloads(log) -> str:
    return "".join(sorted(payload for (payload,) in log.select("payload").collect()))


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [(None, 2, "abc"), (2, 4, "de"), (2, 2, ""), (3, 1, "")],
)
def test_range_excludes_start_and_includes_end(five_records, start, end, expected):
    assert concat_sorted_payloads(read_range(five_records, start, end)) == expected


def test_range_filter_is_pushed_down_to_scan(odd):
    assert "GreaterThan(seq,3), LessThanOrEqual(seq,9)" in get_executed_plan(
        read_range(odd[0], 3, 9)
    )


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(
        st.integers(-5, 200) | st.integers(-(2**62), 2**62),
        min_size=2,
        max_size=12,
        unique=True,
    )
)
def test_adjacent_ranges_cover_log_without_gaps_or_overlap(spark, odd_dir, boundaries):
    (log,), boundaries = read_tables(spark, odd_dir, "feed_log"), sorted(boundaries)
    requests = [
        (i, "main", start, end, None)
        for i, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
    ]
    result = read_ranges(log, create_df(spark, "feed_batches", requests)).drop(
        "batch_id"
    )
    assert collect_multiset(result) == collect_multiset(
        read_range(log.where("feed = 'main'"), boundaries[0], boundaries[-1])
    )


def test_range_join_skips_rows_of_a_nearby_skewed_offset(spark):
    """Comparing every range with every row at the skewed offset would take ten billion comparisons."""
    log = spark.range(100_001).selectExpr("'f' AS feed", "IF(id = 0, 3L, 5L) AS seq")
    requests = spark.range(100_000).selectExpr(
        "id AS batch_id", "'f' AS feed", "2L AS start_seq", "4L AS end_seq"
    )
    assert collect_multiset(read_ranges(log, requests).select("seq")) == {(3,): 100_000}


def test_trim_preserves_offsets_and_high_water_marks(spark, five_records):
    committed_at_one, committed_at_end = (
        create_df(spark, "feed_positions", [("f", committed)]) for committed in (1, 4)
    )
    trimmed = trim_committed(five_records, committed_at_one)
    assert (
        concat_sorted_payloads(trimmed)
        == concat_sorted_payloads(trim_committed(trimmed, committed_at_one))
        == "cde"
    )
    assert concat_sorted_payloads(read_range(trimmed, 1, 3)) == "cd"
    assert collect_multiset(
        get_latest_offsets(
            trim_committed(five_records, committed_at_end), committed_at_end
        )
    ) == Counter([("f", 4)])


def test_rejected_commit_does_not_change_position(spark):
    commits = create_df(
        spark,
        "feed_commits",
        [
            ("f", commit_no, seq, None)
            for commit_no, seq in enumerate([3, 3, 1, 2, None, 4])
        ],
    )
    audited = (
        audit_commits(commits)
        .orderBy("commit_no")
        .select("prev_seq", "in_order")
        .collect()
    )
    assert audited == [
        (-1, True),
        (3, True),
        (3, False),
        (3, False),
        (3, False),
        (3, True),
    ]


def test_trim_log_writes_a_new_table(odd, tmp_path):
    log, positions, *_ = odd
    trimmed = trim_log(log, positions, str(tmp_path))
    assert all(str(tmp_path) in file for file in trimmed.inputFiles())
    assert collect_multiset(trimmed) == collect_multiset(trim_committed(log, positions))


def test_append_preserves_existing_rows_and_deduplicates_lines(odd, tmp_path):
    log, positions, lines, _ = odd
    partial_log = append_to_log(
        log, positions, lines.where("line_id < 2000"), str(tmp_path / "1")
    )
    full_log = append_to_log(partial_log, positions, lines, str(tmp_path / "2"))
    assert collect_multiset(
        full_log.where("line_id IS NULL").drop("line_id")
    ) == collect_multiset(log)
    assert collect_multiset(partial_log) <= collect_multiset(full_log)
    appended = full_log.where("line_id IS NOT NULL")
    assert collect_multiset(appended.select("line_id")) == collect_multiset(
        lines.select("line_id").distinct()
    )
    assert set(collect_multiset(appended.select("feed", "seq")).values()) == {1}
    assert collect_multiset(
        append_to_log(full_log, positions, lines, str(tmp_path / "3"))
    ) == collect_multiset(full_log)


def test_update_positions_is_idempotent(odd, tmp_path):
    _, positions, _, commits = odd
    once = update_positions(positions, commits, str(tmp_path / "1"))
    twice = update_positions(once, commits, str(tmp_path / "2"))
    assert collect_multiset(twice.select("feed", "committed")) == collect_multiset(
        once.select("feed", "committed")
    )
    assert collect_multiset(twice.select("action").distinct()) == Counter(
        [("unchanged",)]
    )


def test_new_commits_update_positions_when_output_path_is_reused(spark, tmp_path):
    positions = create_df(spark, "feed_positions", [("f", 0)])
    for seq in (5, 9):
        commits = create_df(spark, "feed_commits", [("f", 1, seq, None)])
        assert update_positions(positions, commits, str(tmp_path)).select(
            "committed"
        ).collect() == [(seq,)]


def test_trimmed_count_includes_trimmed_rows_that_arrived_mid_cycle(spark, tmp_path):
    records = [("f", seq, timestamp_at(seq), "x") for seq in range(3)]
    positions = create_df(spark, "feed_positions", [])
    cycle = ConsumeCycle(spark, str(tmp_path))
    cycle.fix_ranges(create_df(spark, "feed_log", records), positions)
    assert (
        cycle.run(create_df(spark, "feed_log", records + records[:2]), positions)
        .first()
        .n_trimmed
        == 5
    )


def test_second_cycle_delivers_nothing(spark, odd, tmp_path):
    log, positions, *_ = odd
    first, second = (ConsumeCycle(spark, str(tmp_path / name)) for name in "12")
    first.run(log, positions)
    assert collect_multiset(first.delivered.read()) == collect_multiset(
        trim_committed(log, positions)
    )
    second.run(*first.outcome())
    assert second.delivered.read().isEmpty()
    assert collect_multiset(second.positions.read()) == collect_multiset(
        first.positions.read()
    )


@pytest.mark.parametrize("steps_done", [1, 2, 3])
def test_interrupted_cycle_resumes_with_original_ranges_after_log_grows(
    spark, tmp_path, steps_done
):
    records = [("f", seq, timestamp_at(seq), "x") for seq in range(6)]
    log = create_df(spark, "feed_log", records[:4])
    extended_log = create_df(spark, "feed_log", records)
    positions = create_df(spark, "feed_positions", [("f", 0)])
    cycle = ConsumeCycle(spark, str(tmp_path))
    for step in [
        lambda: cycle.fix_ranges(log, positions),
        lambda: cycle.deliver(log),
        cycle.commit,
    ][:steps_done]:
        step()
    resumed = ConsumeCycle(spark, str(tmp_path))
    assert collect_multiset(resumed.run(extended_log, positions)) == Counter(
        [("f", 0, 3, 3, 3, 4)]
    )
    assert collect_multiset(resumed.delivered.read()) == Counter(records[1:4])
    assert collect_multiset(resumed.trimmed_log.read()) == Counter(records[4:])


def test_commit_requires_delivery_and_trim_requires_commit(spark, odd, tmp_path):
    log, positions, *_ = odd
    cycle = ConsumeCycle(spark, str(tmp_path))
    cycle.fix_ranges(log, positions)
    with pytest.raises(RuntimeError, match="delivered"):
        cycle.commit()
    with pytest.raises(RuntimeError, match="positions"):
        cycle.trim(log)


def reference_chain_traversal(
    edges: list[tuple[int, int]],
) -> tuple[int, int, int, bool]:
    origin = min(start for start, _ in edges)
    min_hops = {origin: 0}
    for start, end in sorted(edges):
        if start in min_hops:
            min_hops[end] = min(min_hops.get(end, len(edges)), min_hops[start] + 1)
    return (
        origin,
        max(min_hops),
        min_hops[max(min_hops)],
        max(min_hops) == max(end for _, end in edges),
    )


@pytest.mark.parametrize("block_size", [40, 100_000])
def test_chain_reach_matches_reference_traversal(spark, block_size):
    rng = random.Random(2)
    chain = [(step, step + 1) for step in range(-1, 1_500)]
    edges_by_feed = {
        "long": chain
        + [
            (start, start + rng.randrange(2, 90))
            for start in rng.sample(range(1_400), 30)
        ],
        "broken": chain[:700] + chain[701:900] + [(3, 2**40)],
        "dead end": [(-1, 2), (-1, 5_000)] + chain[5:200],
        "fan": [(-1, end) for end in range(0, 300, 2)]
        + [(start, 400) for start in range(1, 300, 2)]
        + [(298, 299)],
        "dense": [
            (start, start + rng.randrange(1, 60))
            for start in rng.choices(range(100), k=150)
        ],
        "replayed": chain[:600] + [(-1, end) for end in range(1, 590)],
        "single": [(7, 8)],
    }
    batches = [
        (0, feed, start, end, None)
        for feed, edges in edges_by_feed.items()
        for start, end in edges
    ]
    result = chains.compute_chain_reach(
        create_df(spark, "feed_batches", batches), block_size
    )
    assert collect_multiset(result) == Counter(
        (feed, *reference_chain_traversal(edges))
        for feed, edges in edges_by_feed.items()
    )


def test_feed_with_densely_overlapping_edges_is_never_loaded_into_one_task(
    spark, monkeypatch
):
    rng = random.Random(3)
    block_size = 300
    grouped_data_cls = type(spark.range(0).groupBy())
    edges = [
        (start, start + rng.randrange(1, 300))
        for start in rng.choices(range(-1, 300), k=3_000)
    ]
    apply_in_pandas = grouped_data_cls.applyInPandas
    follow_feeds = chains._follow_feeds

    def bounded_apply_in_pandas(grouped, func, schema):
        return apply_in_pandas(
            grouped,
            lambda block: func(block) if len(block) <= block_size else None,
            schema,
        )

    def follow_feeds_expecting_no_rows(frames):
        assert not sum(len(frame) for frame in frames)
        return follow_feeds(iter(()))

    monkeypatch.setattr(grouped_data_cls, "applyInPandas", bounded_apply_in_pandas)
    monkeypatch.setattr(chains, "_follow_feeds", follow_feeds_expecting_no_rows)
    result = chains.compute_chain_reach(
        create_df(spark, "feed_batches", [(0, "f", *edge, None) for edge in edges]),
        block_size,
    )
    assert collect_multiset(result) == Counter(
        [("f", *reference_chain_traversal(edges))]
    )


def test_64_blocks_of_interleaved_edges_converge_in_few_passes(spark, monkeypatch):
    edges = [(start, start + step) for start in range(9_600) for step in (1, 30)]
    passes = []
    cut_into_blocks = chains._cut_into_blocks
    monkeypatch.setattr(
        chains,
        "_cut_into_blocks",
        lambda *args: passes.append(1) or cut_into_blocks(*args),
    )
    monkeypatch.delattr(chains, "_relax_blocks")
    result = chains.compute_chain_reach(
        create_df(spark, "feed_batches", [(0, "f", *edge, None) for edge in edges]), 300
    )
    assert (
        collect_multiset(result) == Counter([("f", *reference_chain_traversal(edges))])
        and len(passes) <= 4
    )
