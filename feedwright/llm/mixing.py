"""Mix sources to target weights with exact token budgets.

Each document is assigned a hash key. Within a source, documents are range-sorted by key, and prefix
sums of their sizes locate the cutoff where the source's budget is exhausted. A budget larger than the
source is filled with whole epochs first. Only keys and sizes are shuffled: the cutoff is one row per
source, and determines how many tokens each document contributes.
"""

from __future__ import annotations

import re
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.columns import unique_column_name, sanitize_text
from feedwright.operators.scan import (
    count_before,
    with_running_aggregates,
    sum_after,
    sum_before,
)
from feedwright.operators.spread import lookup_join
from feedwright.storage import materialize

_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def assign_cyclic_weights(
    docs: DataFrame, period: int = 3, *, source_col: str = "source"
) -> DataFrame:
    """Return ``(source, weight)``, cycling weights 1 to ``period`` over sources in code point order, nulls last."""
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    ranked = with_running_aggregates(sources, [], ["source"], place=count_before())
    return ranked.select("source", (F.col("place") % period + 1).alias("weight"))


def compute_source_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` to ``(source, source_size, weight)`` rows, allocating ``share`` of the total size by weight.

    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed by weight
    (water-filling). Sources are ordered by when they reach their cap. Each one defines a candidate split, in
    which all earlier sources are capped and the rest divide the remaining budget. The correct allocation per
    unit of weight is the maximum over these splits.
    """
    sources = materialize(
        sources.withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
    )
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weighted = sources.filter(F.col("weight") > 0).withColumn(
        "full_at", F.col("limit") / F.col("weight")
    )
    splits = with_running_aggregates(
        weighted,
        [],
        ["full_at", "source"],
        spent=sum_before("limit"),
        rest=sum_after("weight"),
    )
    size_per_weight = splits.agg(
        F.max((budget - F.col("spent")) / (F.col("rest") + F.col("weight")))
    ).first()[0]
    return sources.withColumn(
        "target", F.least("limit", F.col("weight") * (size_per_weight or 0.0))
    ).drop("limit")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
    size_col: str = "size",
    source_col: str = "source",
    id_col: str = "doc_id",
) -> DataFrame:
    """Add ``source_size``, the source's ``target``, and ``taken``, the tokens each document contributes to the mix.

    ``taken`` includes repeated epochs and sums to the rounded target within each source; one document per
    source may be partially included. ``weights`` has columns ``(source, weight)``. Null is treated as a regular
    source. A source without a positive weight contributes nothing, and a null or negative size counts as 0.
    Duplicate rows share a key; if the cutoff falls on that key, each gets an equal share, rounded down. The mix
    is deterministic for a given ``seed``, regardless of partitioning. Empty input produces empty output.
    """
    size = F.greatest(F.col(size_col).cast("long"), F.lit(0))
    source_key = F.struct(F.col(source_col).alias("name"))
    hash_key = F.xxhash64(id_col, size, F.lit(seed))
    key_sizes = materialize(
        docs.select(
            source_key.alias("source"), hash_key.alias("key"), size.alias("size")
        )
        .groupBy("source", "key")
        .agg(F.sum("size").alias("size"), F.count("*").alias("n_rows"))
    )
    source_weights = weights.groupBy(
        F.struct(F.col("source").alias("name")).alias("source")
    ).agg(F.greatest(F.max("weight").cast("double"), F.lit(0.0)).alias("weight"))
    source_sizes = key_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    budget = F.round("target").cast("long")
    divisor = F.greatest("source_size", F.lit(1))
    targets = compute_source_targets(
        source_sizes.join(source_weights, "source", "left").fillna({"weight": 0.0}),
        share,
        max_epochs,
    )
    targets = materialize(
        targets.withColumns(
            {"epochs": _int_div(budget, divisor), "remainder": budget % divisor}
        )
    )

    prefix_sums = with_running_aggregates(
        key_sizes, ["source"], ["key"], before=sum_before("size")
    )
    remaining = F.col("remainder") - F.col("before")
    cutoffs = (
        lookup_join(prefix_sums, targets.select("source", "remainder"), ["source"])
        .filter((remaining >= 0) & (remaining < F.col("size")))
        .select(
            "source",
            F.col("key").alias("cut_key"),
            _int_div(remaining, F.col("n_rows")).alias("cut_size"),
        )
    )
    join_key = unique_column_name(docs, "source")
    plan_col = unique_column_name(docs, "plan")
    plan_struct = F.struct("source_size", "target", "epochs", "cut_key", "cut_size")
    plans = targets.join(cutoffs, "source", "left").select(
        F.col("source").alias(join_key), plan_struct.alias(plan_col)
    )
    plan = F.col(plan_col)
    last_epoch_size = (
        F.when(hash_key < plan.cut_key, size)
        .when(hash_key == plan.cut_key, F.least(size, plan.cut_size))
        .otherwise(0)
    )
    new_columns = {
        "source_size": plan.source_size,
        "target": plan.target,
        "taken": plan.epochs * size + last_epoch_size,
    }
    return (
        lookup_join(docs.withColumn(join_key, source_key), plans, [join_key])
        .withColumns(new_columns)
        .drop(join_key, plan_col)
    )


def apply_mix(
    planned_docs: DataFrame, *, size_col: str = "size", text_col: str = "text"
) -> DataFrame:
    """Expand each ``plan_mix`` row into one row per ``epoch`` that includes it. Sizes must be word counts.

    If the budget ends within a text, its final copy is truncated after the last included word. Rows that
    contribute nothing are dropped, as are all texts without words.
    """
    size, taken = F.col(size_col), F.col("taken")
    exploded = planned_docs.filter(taken > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), _int_div(taken - 1, size)))
    )
    n_words = taken - F.col("epoch") * size
    truncated = F.arrow_udf(_truncate_to_words, "string")(
        F.when(n_words < size, sanitize_text(text_col)), n_words
    )
    return exploded.withColumn(text_col, F.coalesce(truncated, text_col))


def _truncate_to_words(texts: pa.Array, word_counts: pa.Array) -> pa.Array:
    def truncate(text: str, n_words: int) -> str:
        last_word = next(islice(_WORD_PATTERN.finditer(text), n_words - 1, None), None)
        return text[: last_word.end()] if last_word else text

    return pa.array(
        [
            text and truncate(text, n)
            for text, n in zip(texts.to_pylist(), word_counts.to_pylist())
        ],
        pa.string(),
    )


def _int_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
