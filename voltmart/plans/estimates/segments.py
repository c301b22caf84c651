"""Market segmentation by clustering vehicle specs, independent of the site's class codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.functions.metrics import in_search_range, is_plausible_offer
from voltmart.operators.k_means import k_means
from voltmart.sources.tables import read_table

SEGMENT_COUNT = 8
SEGMENT_FIGURES = (
    "price_gbp",
    "range_miles",
    "battery_kwh",
    "weight_kg",
    "zero_to_sixty_sec",
)


def vehicle_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the plausible specs into eight segments by price, range, battery, weight and acceleration.

    ``centre_distance`` is a vehicle's distance from its segment's centroid, in standard deviations.
    """
    specs = read_table(spark, data_dir, "vehicle_specs").filter(
        is_plausible_offer() & in_search_range(*SEGMENT_FIGURES)
    )
    scaled_specs = specs.select(
        "spec_id",
        *((F.col(name) * 100).cast("int").alias(name) for name in SEGMENT_FIGURES)
    )
    return k_means(
        scaled_specs, "spec_id", SEGMENT_FIGURES, SEGMENT_COUNT
    ).withColumnRenamed("cluster", "segment")
