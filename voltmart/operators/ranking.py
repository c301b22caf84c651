"""Deduplication, top-N and ranking operators that scale to arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltmart.functions.text import ColumnOrName


def latest_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the row with the greatest ``order`` per key. Columns in ``totals`` use the given aggregate instead.

    Uses an aggregation rather than a window, so each task reduces a hot key to one row before the shuffle.
    """
    payload_cols = [
        name for name in rows.columns if name not in (*keys, *order, *totals)
    ]
    latest = F.max(F.struct(*order, *payload_cols)).alias("latest")
    aggregated = rows.groupBy(*keys).agg(
        latest, *(agg_expr.alias(name) for name, agg_expr in totals.items())
    )
    return aggregated.select(*keys, "latest.*", *totals).select(*rows.columns)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``place``.

    For limits up to 1000, Spark applies the group limit within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= limit)


def rank_top_n(rows: DataFrame, order: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based ``place``. Only those rows are sorted globally."""
    return (
        rows.orderBy(*order)
        .limit(limit)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate pre-counted values to their non-null mode, breaking ties by the smallest value."""
    candidate = F.when(
        F.col(value_col).isNotNull(),
        F.struct((-F.col(count_col)).alias("rarity"), value_col),
    )
    return F.min(candidate)[value_col]


def rank_scores(rows: DataFrame, keys: Sequence[str], score_col: str) -> DataFrame:
    """Return one row per group and decimal score, with its descending ``rank`` and group size (``group_rows``).

    Ties share a rank and leave a gap; a null score has no rank. Scores are banded by their floor. The windows
    run over the distinct scores in a band and over the bands, so the score's type bounds the size of both.
    """
    counts = (
        rows.groupBy(*keys, score_col).count().withColumn("band", F.floor(score_col))
    )
    band_window = Window.partitionBy(*keys, "band").orderBy(F.desc(score_col))
    scores = counts.withColumn(
        "ahead_in_band", F.sum("count").over(band_window) - F.col("count")
    )

    group_window = Window.partitionBy(*keys)
    bands = counts.groupBy(*keys, "band").agg(F.sum("count").alias("band_rows"))
    bands = bands.select(
        F.struct(*keys, "band").alias("band_key"),
        (
            F.sum("band_rows").over(group_window.orderBy(F.desc("band")))
            - F.col("band_rows")
        ).alias("ahead_of_band"),
        F.sum("band_rows").over(group_window).alias("group_rows"),
    )
    rank = F.when(
        F.col(score_col).isNotNull(),
        F.col("ahead_of_band") + F.col("ahead_in_band") + 1,
    )
    joined = scores.withColumn("band_key", F.struct(*keys, "band")).join(
        bands, "band_key"
    )
    return joined.select(*keys, score_col, rank.alias("rank"), "group_rows")
