"""Fuzzy matching of strings within edit distance 1, without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmart.functions.text import hash_columns


def nearest_within_one_edit(
    queries_df: DataFrame, reference_df: DataFrame, text: str, known_id: str
) -> DataFrame:
    """Return each distinct query row with the ``known_id`` and ``edit_distance`` of its closest reference text.

    Ties are broken by smallest id. Both columns are null if no text is within one insertion, deletion or
    substitution. The index keeps only the smallest id per pattern and wildcard type, so the join yields
    at most two matches per pattern, no matter how many reference texts are similar.
    """
    index = _explode_wildcard_patterns(reference_df, text).groupBy(
        "pattern", F.col("covered").alias("known_covered")
    )
    # Pattern generation is quadratic in text length, so skip texts that are too long to match.
    max_length = reference_df.select(F.max(F.length(text))).scalar()
    patterns_df = _explode_wildcard_patterns(
        queries_df, text, only_if=F.length(text) <= max_length + 1
    )
    candidates_df = patterns_df.join(
        index.agg(F.min(known_id).alias(known_id)), "pattern", "left"
    )
    distance = F.greatest("covered", "known_covered").alias("edit_distance")
    best_match = F.min(
        F.when(F.col(known_id).isNotNull(), F.struct(distance, known_id))
    ).alias("best")
    return (
        candidates_df.groupBy(*queries_df.columns)
        .agg(best_match)
        .select(*queries_df.columns, "best.*")
    )


def _explode_wildcard_patterns(
    df: DataFrame, text: str, only_if: Column | None = None
) -> DataFrame:
    """Emit one pattern per wildcard position, replacing a character (``covered`` is 1) or inserted (0).

    Two texts share a pattern if and only if their edit distance is at most 1. They share a pattern
    with ``covered`` 0 on both sides if and only if they are equal.
    """
    variants_df = df.withColumn("covered", F.explode(F.array(F.lit(0), F.lit(1))))
    last_position = F.length(text) - F.col("covered")
    positions = F.when(last_position >= 0, F.sequence(F.lit(0), last_position))
    exploded_df = variants_df.withColumn(
        "place",
        F.explode_outer(positions if only_if is None else F.when(only_if, positions)),
    )
    prefix = F.left(text, "place")
    suffix = F.substr(text, F.col("place") + F.col("covered") + 1)
    return exploded_df.withColumn(
        "pattern", F.when(F.col("place").isNotNull(), hash_columns(prefix, suffix))
    )
