"""Projection helpers that prevent repeated evaluation of expensive columns."""

from pyspark.sql import DataFrame


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows with a barrier that blocks predicate pushdown.

    Spark pushes down a filter on a computed column by inlining the column's expression into every
    comparison. A range check on a parsed price would run its regular expressions three times per row.
    """
    return df.selectExpr("inline(array(struct(*)))")
