"""Nearest-neighbour search for competing models from other manufacturers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.functions.metrics import in_search_range, is_plausible_offer
from voltmart.operators.neighbours import find_nearest_neighbours
from voltmart.plans.warehouse.star import read_facts
from voltmart.sources.storage import materialize

RIVALS = 5
COMPARED_FIGURES = ("range_miles", "battery_kwh", "weight_kg", "zero_to_sixty_sec")


def vehicle_nearest_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's five nearest neighbours from other manufacturers, with their price differences.

    A model is represented by its plausible spec with the lowest ``spec_id``. ``distance`` is computed on
    z-scores of range, battery, weight and acceleration.
    """
    plausible_facts = read_facts(spark, data_dir).filter(
        is_plausible_offer() & in_search_range(*COMPARED_FIGURES)
    )
    first_spec = F.min(F.struct("spec_id", "price_gbp", *COMPARED_FIGURES)).alias(
        "spec"
    )
    models = (
        plausible_facts.dropna(subset="model_name")
        .groupBy("manufacturer_name", "model_name")
        .agg(first_spec)
    )
    models = materialize(models.select("manufacturer_name", "model_name", "spec.*"))

    stddevs = (
        F.when(F.min(name) < F.max(name), F.stddev_pop(name))
        for name in COMPARED_FIGURES
    )
    feature_stats = map(F.struct, map(F.avg, COMPARED_FIGURES), stddevs)
    z_scores = [
        (F.col(name) - float(mean)) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(
            COMPARED_FIGURES, models.agg(*feature_stats).first()
        )
    ]
    points = models.select(
        "spec_id", F.xxhash64("manufacturer_name"), F.array(*z_scores)
    )
    pairs = find_nearest_neighbours(
        points.toDF("id", "owner", "point"), len(z_scores), RIVALS
    )

    pairs = pairs.withColumnsRenamed({"id": "spec_id", "other_id": "rival_spec_id"})
    rival_prices = models.selectExpr(
        "spec_id AS rival_spec_id", "price_gbp AS rival_price_gbp"
    )
    output_columns = (
        "spec_id",
        "manufacturer_name",
        "model_name",
        "place",
        "rival_spec_id",
        "distance",
    )
    priced_pairs = pairs.join(models, "spec_id").join(rival_prices, "rival_spec_id")
    return priced_pairs.selectExpr(
        *output_columns, "rival_price_gbp - price_gbp AS price_gap_gbp"
    )
