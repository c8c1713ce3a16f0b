"""Hilbert curve sharding, which enables file skipping on any of several metadata columns.

Each dimension is quantised into cells with roughly equal row counts. Shards and their files are
contiguous ranges of the curve, so each covers a small bounding box. All boundaries are computed from
the metadata alone; the texts are then shuffled once, directly to their output files.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from feedwright.llm.columns import unique_column_name
from feedwright.operators.scan import with_running_aggregates, sum_before
from feedwright.storage import escape_glob, materialize

_MAX_FILES = 1 << 20


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of ``cells``, using Skilling's transform (2004)."""
    axes = [axis.astype(np.int64) for axis in cells]
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = axis >> bit & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros_like(axes[0])
    for bit in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | axis >> bit & 1
    for shift in (1, 2, 4, 8, 16, 32):
        index ^= index >> shift
    return index


def assign_hilbert_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    *,
    bits: int = 10,
    rows_per_file: int = 100_000,
    id_col: str = "doc_id",
) -> DataFrame:
    """Add ``curve_index``, ``shard``, ``slot`` (0-based position within the shard) and ``file`` columns.

    Rows are ordered by curve index, then by integer id, and shard row counts differ by at most one. Each
    shard is split into files of at most ``rows_per_file`` rows; the limit is raised if it would produce
    over a million files. The file is the largest unit that a task has to sort.

    Numeric dimensions are quantised by value and other types by their string form, with nulls first.
    Skewed cells are split by id. Rows with the same id and cells, such as duplicates, stay in one file
    and may unbalance its shard. Texts of any length pass through unchanged. Empty input gives empty output.
    """
    if (
        not 1 <= bits <= 16
        or not 1 <= bits * len(dimensions) <= 62
        or min(n_shards, rows_per_file) < 1
    ):
        raise ValueError(
            "need 1 to 16 bits per dimension, at most 62 in all, and at least one shard and row per file"
        )
    sort_keys = [_sort_key(docs, name) for name in dimensions]
    row_id = F.coalesce(F.col(id_col).cast("long"), F.lit(np.iinfo(np.int64).min))
    key_cols = [f"value{axis}" for axis in range(len(sort_keys))]
    metadata = materialize(docs.select(row_id, *sort_keys).toDF("id", *key_cols))
    n_rows = metadata.count()
    curve_udf = _build_curve_index_fn(metadata, key_cols, n_rows, bits)

    key_counts = metadata.groupBy(curve_udf(*key_cols).alias("curve_index"), "id").agg(
        F.count("*").alias("n_rows")
    )
    ranked = with_running_aggregates(
        materialize(key_counts), [], ["curve_index", "id"], rank=sum_before("n_rows")
    )
    boundaries = _compute_file_boundaries(
        ranked, n_rows, n_shards, max(rows_per_file, n_rows // _MAX_FILES + 1)
    )

    lookup_col = unique_column_name(docs, "place")
    schema = "file INT, shard INT, first_slot BIGINT"
    indexed = docs.withColumn("curve_index", curve_udf(*sort_keys))
    assigned = indexed.withColumn(
        lookup_col,
        F.arrow_udf(_make_file_lookup(boundaries), schema)("curve_index", row_id),
    )
    assigned = assigned.withColumns(
        {"shard": F.col(lookup_col).shard, "file": F.col(lookup_col).file}
    )
    row_in_file = F.row_number().over(
        Window.partitionBy("shard", "file").orderBy("curve_index", row_id)
    )
    return assigned.withColumn(
        "slot", F.col(lookup_col).first_slot + row_in_file - 1
    ).drop(lookup_col)


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write ``assign_hilbert_shards`` output as Parquet to a new ``path/shard=S/file=F`` tree and read it back."""
    sharded.sortWithinPartitions("shard", "file", "slot").write.partitionBy(
        "shard", "file"
    ).parquet(path)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(escape_glob(path))


def build_shard_manifest(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each file's row count and per-dimension min/max statistics, for file skipping."""
    stats = (
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    )
    return sharded.groupBy("shard", "file").agg(F.count("*").alias("n_rows"), *stats)


def _sort_key(docs: DataFrame, name: str) -> Column:
    """Encode a dimension as a non-null ``(number, text)`` struct in which one field is constant."""
    value = F.col(name)
    is_numeric = isinstance(docs.select(name).schema[0].dataType, NumericType)
    number = (
        F.nanvl(value.cast("double"), F.lit(float("inf")))
        if is_numeric
        else F.when(value.isNotNull(), 0.0)
    )
    text = (
        F.lit(b"")
        if is_numeric
        else F.coalesce(value.cast("string").cast("binary"), F.lit(b""))
    )
    return F.struct(
        F.coalesce(number, F.lit(float("-inf"))).alias("number"), text.alias("text")
    )


def _build_curve_index_fn(
    metadata: DataFrame, key_cols: Sequence[str], n_rows: int, bits: int
):
    """Build the Hilbert index UDF, using exact quantiles to split each dimension into at most ``2**bits`` cells."""
    entries = F.posexplode(F.array(*key_cols)).alias("axis", "value")
    counts = (
        metadata.select(entries)
        .groupBy("axis", "value.number", "value.text")
        .agg(F.count("*").alias("n"))
    )
    cumulative = with_running_aggregates(
        counts, ["axis"], ["number", "text"], before=sum_before("n")
    )
    # Assign each value by its midpoint rank, so that even a two-valued dimension spans both halves of the axis.
    cell = F.floor((F.col("before") + F.col("n") / 2) / max(n_rows, 1) * (1 << bits))
    splits = cumulative.groupBy("axis", cell.alias("cell")).agg(
        F.min(F.struct("number", "text")).alias("least")
    )
    rows = sorted(
        (r.axis, r.cell, r.least.number, bytes(r.least.text)) for r in splits.collect()
    )
    axis_splits = [
        list(zip(*(row[1:] for row in rows if row[0] == axis)))
        for axis in range(len(key_cols))
    ]

    def compute_curve_index(*values: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(
                np.stack([_bucketize(*pair) for pair in zip(values, axis_splits)]), bits
            )
        )

    return F.arrow_udf(compute_curve_index, "long")


def _bucketize(values: pa.StructArray, splits: list[tuple]) -> np.ndarray:
    cells, number_splits, text_splits = splits
    numbers, texts = (
        values.field(name).to_numpy(zero_copy_only=False) for name in ("number", "text")
    )
    number_idx = np.searchsorted(number_splits, numbers, "right")
    text_idx = np.searchsorted(np.array(text_splits, object), texts, "right")
    return np.array(cells)[np.minimum(number_idx, text_idx) - 1]


def _compute_file_boundaries(
    ranked: DataFrame, n_rows: int, n_shards: int, rows_per_file: int
) -> pa.Table:
    """Return one row per file, in order, with its shard and the curve index, id and slot of its first row."""
    shard = F.call_function("div", F.col("rank") * n_shards, F.lit(max(n_rows, 1)))
    shard_start = F.call_function("div", shard * n_rows + n_shards - 1, F.lit(n_shards))
    file_idx = F.call_function("div", F.col("rank") - shard_start, F.lit(rows_per_file))
    first = F.min(F.struct("rank", "curve_index", "id")).alias("first")
    files = (
        ranked.groupBy(shard.cast("int").alias("shard"), file_idx.alias("run"))
        .agg(first)
        .select("shard", "first.*")
    )
    first_slot = F.col("rank") - F.min("rank").over(Window.partitionBy("shard"))
    return files.withColumn("first_slot", first_slot).toArrow().sort_by("rank")


def _make_file_lookup(boundaries: pa.Table):
    def encode_keys(curve_index: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Encode ``(curve_index, id)`` pairs as order-preserving byte strings."""
        pairs = np.stack([curve_index, ids ^ np.iinfo(np.int64).min], axis=1)
        return pairs.astype(">i8").view("S16").ravel()

    shards = boundaries["shard"].to_numpy()
    first_slots = boundaries["first_slot"].to_numpy()
    first_keys = encode_keys(
        boundaries["curve_index"].to_numpy(), boundaries["id"].to_numpy()
    )

    def find_file(curve_index: pa.Array, ids: pa.Array) -> pa.Array:
        file_idx = (
            np.searchsorted(
                first_keys, encode_keys(curve_index.to_numpy(), ids.to_numpy()), "right"
            )
            - 1
        )
        columns = [file_idx.astype(np.int32), shards[file_idx], first_slots[file_idx]]
        return pa.StructArray.from_arrays(columns, ["file", "shard", "first_slot"])

    return find_file
