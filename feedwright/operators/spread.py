"""Joins and range expansion that stay parallel under data skew."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from feedwright.functions.text import byte_length
from feedwright.session import get_broadcast_threshold, get_shuffle_partitions
from feedwright.storage import materialize

_BYTES_PER_FIELD = 16
_SALTS_PER_TASK = 4


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table that has at most one row per join key.

    The lookup table is materialized, and broadcast if its estimated size is within the session's
    ``spark.sql.autoBroadcastJoinThreshold``. Otherwise both sides are shuffled and hot keys are salted:
    a key gets salts in proportion to its share of the rows, and its lookup row is replicated once per
    salt. The number of hot keys stays small regardless of table size. A row's salt is derived from its
    input partition ID, which also distributes exact duplicates and is stable across task retries. Hot
    key detection scans only the key columns, so the other columns of ``df`` are read once.
    """
    join_keys = list(on)
    lookup_df = materialize(lookup_df)
    if _fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_keys, how)
    hot_keys_df = F.broadcast(_get_hot_keys(df, join_keys))
    salt_col = f"_salt_{uuid.uuid4().hex}"
    n_salts = F.coalesce(hot_keys_df["_n_salts"], F.lit(1))

    def add_salt(side_df: DataFrame, salt_expr: Column) -> DataFrame:
        joined_df = side_df.join(
            hot_keys_df, F.struct(*join_keys) == hot_keys_df["_hot_key"], "left"
        )
        return joined_df.withColumn(salt_col, salt_expr).drop(
            hot_keys_df["_hot_key"], hot_keys_df["_n_salts"]
        )

    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return (
        add_salt(df, F.spark_partition_id() % n_salts)
        .join(replicated_df, [*join_keys, salt_col], how)
        .drop(salt_col)
    )


def plan_skew_splits(
    groups_df: DataFrame,
    group_key: Column,
    n_pairs: Column,
    is_left_larger: Column,
    max_task_rows: int,
) -> DataFrame | None:
    """Return the split plan for ``salted_join``, or ``None`` if no key group exceeds ``max_task_rows`` joined rows.

    ``groups_df`` has one row per ``group_key``. ``n_pairs`` estimates the group's joined row count, and
    ``is_left_larger`` indicates which side is larger. Only groups with more than a quarter of a task's share
    of rows are split, so there are fewer than four per shuffle partition regardless of data size.
    """
    skewed_df = groups_df.filter(n_pairs > max_task_rows)
    if (total_pairs := skewed_df.agg(F.sum(n_pairs)).first()[0]) is None:
        return None
    rows_per_salt = max(
        max_task_rows,
        total_pairs
        / (_SALTS_PER_TASK * get_shuffle_partitions(groups_df.sparkSession)),
    )
    n_salts = F.ceil(n_pairs / rows_per_salt).cast("int").alias("_n_salts")
    return materialize(
        skewed_df.filter(n_pairs > rows_per_salt).select(
            group_key.alias("_group"), n_salts, is_left_larger.alias("_by_left")
        )
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    group_key: Column,
    splits_df: DataFrame,
) -> DataFrame:
    """Inner join two DataFrames whose join keys may be skewed on either or both sides.

    For each ``group_key`` in ``splits_df``, the larger side is distributed across several salts and the smaller
    side is replicated to all of them. Left rows are salted by input partition ID, which also distributes exact
    duplicates. Right rows are salted by row hash.
    """
    salt_col = f"_salt_{uuid.uuid4().hex}"
    n_salts = F.coalesce("_n_salts", F.lit(1))

    def add_salt(
        side_df: DataFrame, is_larger_side: Column, salt_expr: Column
    ) -> DataFrame:
        joined_df = side_df.withColumn(salt_col, salt_expr).join(
            F.broadcast(splits_df), group_key == F.col("_group"), "left"
        )
        salts = F.when(is_larger_side, F.array(F.pmod(salt_col, n_salts))).otherwise(
            F.sequence(F.lit(0), n_salts - 1)
        )
        return joined_df.select(*side_df.columns, F.explode(salts).alias(salt_col))

    salted_left_df = add_salt(left_df, F.col("_by_left"), F.spark_partition_id())
    return salted_left_df.join(
        add_salt(right_df, ~F.col("_by_left"), F.hash(*right_df.columns)),
        [*on, salt_col],
    ).drop(salt_col)


def explode_range(
    df: DataFrame,
    first_col: str,
    last_col: str,
    output_col: str,
    run_length: int = 16_384,
) -> DataFrame:
    """Explode each range into one row per integer from ``first_col`` to ``last_col`` inclusive.

    The integer is stored in ``output_col``. A range that ends before it starts produces no rows. Ranges are
    split into chunks of ``run_length`` and repartitioned before they are exploded, so a single range of
    billions parallelises as well as many short ones.
    """
    chunks_df = df.filter(F.col(first_col) <= F.col(last_col)).withColumn(
        "_run",
        F.explode(F.sequence(first_col, last_col, F.lit(run_length).cast("long"))),
    )
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks_df.columns
    )
    chunk_end = F.col("_run") + F.least(
        F.col(last_col) - F.col("_run"), F.lit(run_length - 1)
    )
    return repartitioned_df.withColumn(
        output_col, F.explode(F.sequence("_run", chunk_end))
    ).drop("_run")


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = get_broadcast_threshold(df.sparkSession)
    return (
        threshold >= 0
        and (df.agg(F.sum(_estimate_row_bytes(df))).first()[0] or 0) <= threshold
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    row_bytes = F.lit(_BYTES_PER_FIELD * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += byte_length(field.name)
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += byte_length(F.to_json(field.name))
    return row_bytes


def _get_hot_keys(df: DataFrame, join_keys: list[str]) -> DataFrame:
    """Return the hot keys and their salt counts. Keys are structs for null-safe equality, as null can be a hot key."""
    key_counts_df = df.groupBy(*join_keys).agg(F.count("*").alias("_n_rows"))
    n_buckets = _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    n_salts = F.ceil(
        F.col("_n_rows") * n_buckets / key_counts_df.agg(F.sum("_n_rows")).scalar()
    ).cast("int")
    salt_counts_df = key_counts_df.select(
        F.struct(*join_keys).alias("_hot_key"), n_salts.alias("_n_salts")
    )
    return materialize(salt_counts_df.filter(F.col("_n_salts") > 1))
