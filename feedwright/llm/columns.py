"""Helpers for applying block-wise NumPy functions to the text column of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from feedwright.llm.words import TokenizedTexts, iter_block_slices
from feedwright.storage import materialize

BlockFunction = Callable[[pa.Array], Mapping[str, object]]

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_HASH_BITS = 64


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batches at 2 MB, unless a limit is already configured.

    With Spark's default of 10,000 rows per batch, several copies of that many documents are held off-heap.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONFIG_KEY, "2m")
    return df


def sanitize_text(column: str) -> Column:
    """Sanitize a text column for the operators: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    name = f"_{base_name}"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_block_columns(
    df: DataFrame,
    source: Column,
    schema: str,
    make_block_fn: Callable[[], BlockFunction],
) -> DataFrame:
    """Add the columns in ``schema``, computed over bounded-size blocks of the non-null ``source`` column.

    ``make_block_fn`` runs once per task and returns the function to apply to each block. Only ``source``
    is sent from the JVM to Python, and no shuffle is needed.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    def compute_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block_fn = make_block_fn()
        for batch in batches:
            for block_slice in iter_block_slices(batch):
                columns = block_fn(batch[block_slice])
                arrays = [
                    pa.array(columns[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for every filter on its output.
    block_udf = F.arrow_udf(compute_blocks, output_schema).asNondeterministic()
    result_col = unique_column_name(df, "result")
    computed = limit_arrow_batch_size(df).withColumn(result_col, block_udf(source))
    return computed.withColumns(
        {name: F.col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)


def with_word_count(
    docs: DataFrame, output_col: str = "n_words", text_col: str = "text"
) -> DataFrame:
    """Add the word count of each text, or 0 if the text is null."""
    return with_block_columns(
        docs,
        sanitize_text(text_col),
        f"{output_col} BIGINT",
        lambda: lambda t: {output_col: TokenizedTexts(t).counts},
    )


def sum_over_blocks(
    df: DataFrame, size: int, count_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum count vectors of length ``size`` over all rows, split into blocks based on the ``text`` column.

    Each task pre-aggregates its own blocks, so at most ``size`` rows leave a task or reach the driver.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, np.int64)
        for batch in batches:
            for block_slice in iter_block_slices(batch["text"]):
                totals += count_fn(batch[block_slice])
        nonzero_indexes = np.flatnonzero(totals)
        yield pa.record_batch({"slot": nonzero_indexes, "n": totals[nonzero_indexes]})

    partial_counts = limit_arrow_batch_size(df).mapInArrow(
        count_partition, "slot BIGINT, n BIGINT"
    )
    return collect_dense_vector(
        partial_counts.groupBy("slot").agg(F.sum("n")), size, np.int64
    )


def collect_dense_vector(entries: DataFrame, size: int, dtype: type) -> np.ndarray:
    """Collect at most ``size`` ``(index, value)`` rows into a dense vector, with 0 for missing indexes."""
    indexes, values = entries.toArrow().columns
    vector = np.zeros(size, dtype)
    vector[indexes.to_numpy()] = values.to_numpy()
    return vector


def bounded_sample(
    df: DataFrame, key: str, limit: int, seed: int = 0, *, tier: Column | int = 0
) -> DataFrame:
    """Sample at most ``limit`` rows by a hash of ``key``. The result is deterministic and safe to broadcast.

    Rows with a lower ``tier``, a small integer, take priority. A plain top-k would send ``limit`` rows from
    every partition to one task, so a histogram of hash bit lengths is first used to find a cutoff.
    Only about twice the limit is then shuffled.
    """
    key_hash = F.xxhash64(key, F.lit(seed))
    bucket = _HASH_BITS * tier + F.length(
        F.bin(key_hash.bitwiseXOR(-(1 << _HASH_BITS - 1)))
    )
    n_rows = 0
    for cutoff_bucket, bucket_count in sorted(df.groupBy(bucket).count().collect()):
        if (n_rows := n_rows + bucket_count) >= limit:
            df = df.where(bucket <= cutoff_bucket)
            break
    return materialize(df.orderBy(bucket, key_hash, key).limit(limit))
