"""Data quality checks on the output of random source runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.alphanumeric import ALPHABET
from feedwright.operators.spread import lookup_join


def audit_runs(records: DataFrame, specs: DataFrame) -> DataFrame:
    """Count each run's malformed and duplicate values, and measure the uniformity of its characters.

    A value is well formed if it contains only ``ALPHABET`` characters and has the run's configured length;
    if that length cannot be parsed, any length is accepted. ``chi_square`` tests the characters of the
    well-formed values against a uniform distribution, and is near 61 for a healthy run.
    """
    len_option = F.col("len_option")
    alpha = F.col("alpha")
    expected_lengths = specs.filter(len_option.rlike(r"^\+?[0-9]{1,9}\z")).select(
        "spec_id", len_option.cast("int").alias("length")
    )
    is_well_formed = alpha.rlike(rf"^[{ALPHABET}]*\z") & (
        F.length(alpha) == F.coalesce("length", F.length(alpha))
    )
    value_counts = (
        lookup_join(records.select("spec_id", "alpha"), expected_lengths, ["spec_id"])
        .groupBy("spec_id", F.when(is_well_formed, alpha).alias("value"))
        .agg(F.count("*").alias("n"))
    )
    n = F.col("n")
    is_first_position = F.coalesce("place", F.lit(0)) == 0
    char_counts = (
        value_counts.select(
            "*", F.posexplode_outer(F.split("value", "")).alias("place", "character")
        )
        .groupBy("spec_id", "character")
        .agg(
            F.sum(F.when(F.col("character") != "", n))
            .cast("decimal(18, 0)")
            .alias("n_drawn"),
            F.sum(F.when(is_first_position, n).otherwise(0)).alias("n_records"),
            F.sum(F.when(F.col("value").isNull(), n).otherwise(0)).alias("n_malformed"),
            F.sum(
                F.when(is_first_position & F.col("value").isNotNull(), n - 1).otherwise(
                    0
                )
            ).alias("n_repeats"),
        )
    )
    # Sum of (count - E)^2 / E over all characters, expanded so that zero-count characters need no row.
    total = F.sum("n_drawn")
    sum_of_squares = F.sum(F.col("n_drawn") * F.col("n_drawn"))
    chi_square = (len(ALPHABET) * sum_of_squares - total * total).cast(
        "double"
    ) / total.cast("double")
    return char_counts.groupBy("spec_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_records", "n_malformed", "n_repeats")
        ),
        chi_square.alias("chi_square"),
    )
