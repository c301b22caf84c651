"""Gold layer: a denormalized fact table with the seven metrics, and a per-brand summary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.functions.arithmetic import exact_mean
from voltmart.functions.metrics import metric
from voltmart.operators.numbering import with_unique_id
from voltmart.plans.warehouse.load import Load, start_load
from voltmart.plans.warehouse.star import StarSchema, read_star_schema
from voltmart.schemas import (
    GOLD_BRAND_SUMMARY,
    GOLD_EV_SUMMARY,
    GOLD_MEASURES,
    METRICS,
    VEHICLE_DETAILS,
)

AVERAGED_FIGURES = (
    "price_gbp",
    "range_miles",
    "battery_kwh",
    "efficiency_whpm",
    "zero_to_sixty_sec",
)


def build_ev_summary(star: StarSchema) -> DataFrame:
    """Return one row per fact with its attributes, measures and metrics. ``spec_id`` is reused as ``ev_id``."""
    return star.facts().select(
        F.col("spec_id").alias("ev_id"),
        "spec_id",
        "manufacturer_name",
        *VEHICLE_DETAILS,
        *GOLD_MEASURES,
        *map(metric, METRICS),
    )


def compute_brand_averages(summary: DataFrame) -> DataFrame:
    """Compute the row count, averages and price range per manufacturer name, excluding rows with no price."""

    def average_measure(name: str) -> Column:
        # Spark adds ten digits of precision to a decimal sum, too few for a trillion low-precision values.
        value_expr = (
            name if GOLD_MEASURES[name] == "int" else f"cast({name} AS decimal(8,2))"
        )
        return exact_mean(value_expr, precision=10).alias(f"avg_{name}")

    by_brand = summary.filter("price_gbp IS NOT NULL").groupBy("manufacturer_name")
    return by_brand.agg(
        F.count("*").alias("model_count"),
        *map(average_measure, AVERAGED_FIGURES),
        F.min("price_gbp").alias("min_price_gbp"),
        F.max("price_gbp").alias("max_price_gbp"),
    )


def load_gold(load: Load, star: StarSchema) -> DataFrame:
    """Overwrite the fact table, then rebuild the brand summary from it. Returns the stored fact table."""
    summary = load.replace(GOLD_EV_SUMMARY, lambda: build_ev_summary(star))
    load.replace(
        GOLD_BRAND_SUMMARY,
        lambda: with_unique_id(
            compute_brand_averages(summary), "manufacturer_name", "brand_id"
        ),
    )
    return summary


def gold_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the fact table with its seven metrics, and the brand summary, from the star schema."""
    with start_load(spark, "gold_load", data_dir, out_dir) as load:
        return load_gold(load, read_star_schema(spark, data_dir))
