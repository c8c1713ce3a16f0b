"""Skew-resistant running counts, sums, minimums and maximums over ordered groups of any size.

``Window.partitionBy("feed")`` sends a whole feed to one task, and one feed may hold a third of all
rows. Instead, rows are range-partitioned evenly by group and sort keys, so a large group spans many
partitions. A window runs within each partition, and the aggregate of the group's other partitions
is merged in from a carry table with at most two rows per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedwright.storage import materialize

_PARTITION_ID_COL = "_slice"
_GLOBAL_GROUP_COL = "_whole_table"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows of a group that strictly precede or strictly follow the current row."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    looks_ahead: bool = False


def count_before() -> RunningAggregate:
    """Count the preceding rows, giving the zero-based row number within the group."""
    return sum_before(F.lit(1))


def sum_before(value: Column | str) -> RunningAggregate:
    """Sum ``value`` over the preceding rows; 0 if there are no non-null values."""
    return RunningAggregate(value, F.sum, _add_null_safe)


def sum_after(value: Column | str) -> RunningAggregate:
    """Sum ``value`` over the following rows; 0 if there are no non-null values."""
    return RunningAggregate(value, F.sum, _add_null_safe, looks_ahead=True)


def max_before(value: Column | str) -> RunningAggregate:
    """Take the maximum of ``value`` over the preceding rows; null if there are no non-null values."""
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column | str) -> RunningAggregate:
    """Take the minimum of ``value`` over the following rows; null if there are no non-null values."""
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


def with_running_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, grouped on ``by`` and sorted by ``order_by`` ascending, nulls last.

    If ``by`` is empty, the whole table is one group. The ``order_by`` key must be unique within a group,
    so drop or merge duplicates first. The partitioned input is materialized eagerly; pass only the
    columns that are needed downstream.
    """
    return with_chained_running_aggregates(rows, by, order_by, aggregates)


def with_chained_running_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    *steps: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Like ``with_running_aggregates``, but each step may reference columns added by earlier steps."""
    partitioned = _range_partition(rows, by, order_by)
    n_partitions = partitioned.rdd.getNumPartitions()
    group_keys = list(by) or [_GLOBAL_GROUP_COL]
    result = (
        partitioned.repartitionById(n_partitions, _PARTITION_ID_COL)
        if n_partitions > 1
        else partitioned
    )
    for aggregates in steps:
        windowed = result.withColumns(
            {
                name: spec.aggregate(spec.value).over(
                    _build_preceding_window(
                        [*group_keys, _PARTITION_ID_COL], order_by, spec.looks_ahead
                    )
                )
                for name, spec in aggregates.items()
            }
        )
        if n_partitions > 1:
            join_condition = F.struct(*group_keys, _PARTITION_ID_COL) == F.col(
                "_carried_to"
            )
            with_carries = windowed.join(
                F.broadcast(
                    _compute_partition_carries(partitioned, group_keys, aggregates)
                ),
                join_condition,
                "left",
            )
        else:
            with_carries = windowed.withColumns(
                {f"_carried_{name}": F.lit(None) for name in aggregates}
            )
        merged_columns = {
            name: spec.merge(F.col(name), F.col(f"_carried_{name}"))
            for name, spec in aggregates.items()
        }
        partitioned = result = with_carries.withColumns(merged_columns).select(
            *windowed.columns
        )
    return result.drop(_PARTITION_ID_COL, _GLOBAL_GROUP_COL)


def _range_partition(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition the rows and tag each with its partition ID.

    Range boundaries are sampled. Checkpointing fixes them, so each row stays in the same partition in
    later stages and in retries after executor loss. Adaptive query execution coalesces small partitions;
    if only one remains, as for a small micro-batch, no carry table is needed.
    """
    partitioned = rows.repartitionByRange(
        *by, *_build_sort_order(order_by, backwards=False)
    )
    with_partition_id = partitioned.withColumn(
        _PARTITION_ID_COL, F.spark_partition_id()
    )
    return materialize(
        with_partition_id
        if by
        else with_partition_id.withColumn(_GLOBAL_GROUP_COL, F.lit(True))
    )


def _compute_partition_carries(
    partitioned: DataFrame,
    group_keys: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute each aggregate over the preceding or following partitions, for groups that span several.

    Only the first and last group of a partition can cross its boundaries, so the size of the result is
    bounded by the number of shuffle partitions, regardless of data volume.
    """
    partition_totals = partitioned.groupBy(*group_keys, _PARTITION_ID_COL).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items())
    )
    carries = partition_totals.select(
        F.struct(*group_keys, _PARTITION_ID_COL).alias("_carried_to"),
        F.count("*").over(Window.partitionBy(*group_keys)).alias("_n_slices"),
        *(
            spec.aggregate(name)
            .over(
                _build_preceding_window(
                    group_keys, [_PARTITION_ID_COL], spec.looks_ahead
                )
            )
            .alias(f"_carried_{name}")
            for name, spec in aggregates.items()
        ),
    )
    return carries.filter(F.col("_n_slices") > 1).drop("_n_slices")


def _build_preceding_window(
    by: Sequence[str], order_by: Sequence[str], backwards: bool
) -> WindowSpec:
    """Build an expanding window frame, which Spark evaluates in linear time in either sort direction."""
    return (
        Window.partitionBy(*by)
        .orderBy(*_build_sort_order(order_by, backwards))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _build_sort_order(order_by: Sequence[str], backwards: bool) -> list[Column]:
    return [
        F.desc_nulls_first(name) if backwards else F.asc_nulls_last(name)
        for name in order_by
    ]


def _add_null_safe(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))
