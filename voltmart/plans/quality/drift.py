"""Distribution drift between a new bronze load and the stored specs it would replace."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltmart.functions.parsing import parse_spec_columns
from voltmart.schemas import SPEC_MEASURES
from voltmart.sources.storage import materialize
from voltmart.sources.tables import repartition_if_small, read_table

SIDES = ("old", "new")

# Cumulative counts run within value bands of this width, then across bands. The measures' types bound both windows.
BAND_WIDTH = 10_000


def _value_counts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count each side's rows per measure and value, including nulls. Every measure appears even for empty inputs."""

    def unpivot_measures(df: DataFrame, side: str) -> DataFrame:
        values = df.select(
            *(F.col(name).cast("decimal(12,2)") for name in SPEC_MEASURES)
        )
        side_indicators = {name: F.lit(int(name == side)) for name in SIDES}
        return values.unpivot(
            [], list(SPEC_MEASURES), "column_name", "value"
        ).withColumns(side_indicators)

    placeholder_rows = old_df.sparkSession.tvf.explode(
        F.lit(list(SPEC_MEASURES))
    ).selectExpr("col", "NULL", "0", "0")
    combined = (
        unpivot_measures(old_df, "old")
        .union(unpivot_measures(new_df, "new"))
        .union(placeholder_rows)
    )
    return combined.groupBy("column_name", "value").agg(
        *(F.sum(side).alias(side) for side in SIDES)
    )


def compute_metric_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute each measure's Kolmogorov-Smirnov distance (``drift``) and per-side non-null count, null count and median."""
    band = F.coalesce(F.floor(F.col("value") / BAND_WIDTH), F.lit(0))
    counts = materialize(_value_counts(old_df, new_df).withColumn("band", band))

    def count_non_null(side: str) -> Column:
        return F.sum(F.when(F.col("value").isNotNull(), F.col(side)).otherwise(0))

    measure_window = Window.partitionBy("column_name")
    band_window = Window.partitionBy("column_name", "band").orderBy("value")
    bands = counts.groupBy("column_name", "band").agg(
        *(count_non_null(side).alias(side) for side in SIDES)
    )
    for side in SIDES:
        band_offset = F.sum(side).over(measure_window.orderBy("band")) - F.col(side)
        bands = bands.withColumns(
            {
                f"{side}_before": band_offset,
                f"{side}_values": F.sum(side).over(measure_window),
            }
        ).drop(side)
    cumulative_columns = {
        f"{side}_so_far": F.col(f"{side}_before")
        + count_non_null(side).over(band_window)
        for side in SIDES
    }
    cumulative_counts = counts.join(bands, ["column_name", "band"]).withColumns(
        cumulative_columns
    )

    def summarize_side(side: str) -> list[Column]:
        return [
            F.max(f"{side}_values").alias(f"{side}_values"),
            (F.sum(side) - count_non_null(side)).alias(f"{side}_nulls"),
            F.expr(
                f"min(IF({side} > 0 AND 2 * {side}_so_far >= {side}_values, value, NULL)) AS {side}_median"
            ),
        ]

    drift = F.max(
        F.abs(
            F.try_divide("old_so_far", "old_values")
            - F.try_divide("new_so_far", "new_values")
        )
    )
    return cumulative_counts.groupBy("column_name").agg(
        *summarize_side("old"), *summarize_side("new"), drift.alias("drift")
    )


def load_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each measure's distribution in the bronze load with the stored specs to detect unit changes early.

    ``drift`` ranges from 0 for identical distributions to 1 for non-overlapping ones.
    """
    bronze = repartition_if_small(read_table(spark, data_dir, "bronze_listings"), "id")
    return compute_metric_drift(
        read_table(spark, data_dir, "vehicle_specs"),
        bronze.select(*parse_spec_columns()),
    )
