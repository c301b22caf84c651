"""Models that impute prices and classes missing from the source site.

Every fifth vehicle is held out of training, with all its spec rows, to evaluate the estimates. The
metrics are logged and saved to ``holdout_report.json`` along with those of a constant baseline.
"""

import json
import logging
import math
from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.functions.categories import CLASSES, DRIVETRAINS
from voltmart.plans.warehouse.star import read_facts, read_star_schema
from voltmart.sources.storage import (
    materialize,
    materialize_with_counts,
    resolve_output_dir,
    write_text_file,
)

logger = logging.getLogger(__name__)

HOLDOUT_EVERY = 5
CLASS_NAMES = tuple(CLASSES.values())
DRIVETRAIN_CODES = tuple(dict.fromkeys(DRIVETRAINS.values()))

# Typical value of each numeric feature. The site's price per mile is excluded to avoid target leakage.
TYPICAL_FIGURES = {
    "seat": 5,
    "range_miles": 230,
    "efficiency_whpm": 290,
    "weight_kg": 2000,
    "zero_to_sixty_sec": 7,
    "one_stop_range_miles": 300,
    "battery_kwh": 65,
    "rapidcharge_kw": 110,
    "towing_kg": 1000,
    "boot_space_liters": 500,
}
TYPICAL_PRICE = 45_000

# Values off from the typical one by more than this factor are treated as parsing errors, such as a price in pence.
SLIP_FACTOR = 8

# Sample weight for such outlier prices. Nonzero so that a model can be fitted even if all prices are outliers.
SLIP_WEIGHT = 0.001

# Shrinks each manufacturer's premium towards zero, as if it had this many extra rows with no premium.
PREMIUM_PRIOR_ROWS = 5


def _log_ratio_to_typical(name: str, typical: int) -> str:
    """Build SQL for the log ratio of a column to its typical value; null if missing, zero or an outlier."""
    is_plausible = f"{name} BETWEEN {typical / SLIP_FACTOR} AND {typical * SLIP_FACTOR}"
    return f"IF({is_plausible}, ln(double({name}) / {typical}), NULL)"


def _build_feature_exprs(
    typical_values: dict[str, int], categories: dict[str, tuple[str, ...]]
) -> dict[str, str]:
    """Build named SQL features: a log ratio and missing indicator per numeric column, and one-hot categories.

    Nothing is fitted to the data, so there is no holdout leakage and unseen values are handled safely.
    """
    log_ratios = [
        _log_ratio_to_typical(name, typical) for name, typical in typical_values.items()
    ]
    flags = [f"{log_ratio} IS NULL" for log_ratio in log_ratios]
    flags += [
        f"`{name}` <=> '{value}'"
        for name, values in categories.items()
        for value in values
    ]
    exprs = [f"coalesce({log_ratio}, 0)" for log_ratio in log_ratios] + [
        f"double({flag})" for flag in flags
    ]
    return {f"feature_{index}": expr for index, expr in enumerate(exprs)}


def _with_features(rows: DataFrame, features: dict[str, str]) -> DataFrame:
    return rows.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in features.items())
    )


def _assemble_vector(exprs: Iterable[str]) -> Column:
    return array_to_vector(F.expr(f"array({', '.join(exprs)})")).alias("features")


def _linear_predictor(
    features: Iterable[str], weights: Iterable[float], intercept: float
) -> Column:
    """Express a fitted model in SQL. Unlike ``transform``, this avoids per-row vectors and model serialization."""
    terms = (
        f"{name} * {float(weight)!r}D"
        for name, weight in zip(features, weights, strict=True)
    )
    return F.expr(f"{' + '.join(terms)} + {float(intercept)!r}D")


def _assign_split(has_label: Column) -> Column:
    is_holdout = F.col("vehicle_id") % HOLDOUT_EVERY == 0
    return (
        F.when(has_label & is_holdout, "holdout")
        .when(has_label, "training")
        .otherwise("missing")
    )


def _is_training() -> Column:
    return F.col("row_role") == "training"


def estimate_prices(facts: DataFrame) -> tuple[DataFrame, dict]:
    """Return price estimates for all non-training rows and the median relative error on the holdout set.

    Log price is modelled as linear in the features, which takes one pass to fit. The residuals are averaged
    into a premium per manufacturer, so the feature count does not grow with the number of manufacturers.
    """
    input_cols = (
        "spec_id",
        "manufacturer_name",
        "drivetrain",
        "class",
        "price_gbp",
        *TYPICAL_FIGURES,
    )
    rows, counts = materialize_with_counts(
        facts.select(
            *input_cols, _assign_split(F.col("price_gbp") > 0).alias("row_role")
        ),
        training=F.count_if(_is_training()),
    )
    features = _build_feature_exprs(
        TYPICAL_FIGURES, {"drivetrain": DRIVETRAIN_CODES, "class": CLASS_NAMES}
    )
    weight = (
        f"nvl2({_log_ratio_to_typical('price_gbp', TYPICAL_PRICE)}, 1D, {SLIP_WEIGHT}D)"
    )
    rows = _with_features(
        rows.selectExpr("*", "ln(price_gbp) AS label", f"{weight} AS weight"), features
    )
    if counts["training"]:
        examples = rows.filter(_is_training()).select(
            "label", "weight", _assemble_vector(features)
        )
        model = LinearRegression(
            weightCol="weight", regParam=1e-4, solver="normal"
        ).fit(examples)
        rows = rows.withColumn(
            "prediction",
            _linear_predictor(features, model.coefficients.toArray(), model.intercept),
        )
    else:
        rows = rows.withColumn("prediction", F.lit(math.log(TYPICAL_PRICE)))

    training = rows.filter(_is_training())
    premium = F.expr(
        f"sum(weight * (label - prediction)) / (sum(weight) + {PREMIUM_PRIOR_ROWS}) AS premium"
    )
    premiums = materialize(training.groupBy("manufacturer_name").agg(premium))
    estimates = (
        rows.filter(~_is_training())
        .join(premiums, "manufacturer_name", "left")
        .selectExpr(
            "spec_id",
            "row_role",
            "price_gbp",
            "exp(prediction + coalesce(premium, 0)) AS estimated_price_gbp",
        )
    )

    def median_relative_error(prediction_col: str) -> Column:
        return F.percentile_approx(
            F.abs(F.col(prediction_col) - F.col("price_gbp")) / F.col("price_gbp"), 0.5
        )

    median_price = training.select(F.percentile_approx("price_gbp", 0.5)).scalar()
    holdout = estimates.filter("row_role = 'holdout'").withColumn(
        "median_price", median_price
    )
    report = holdout.agg(
        F.count("*").alias("holdout_rows"),
        median_relative_error("estimated_price_gbp").alias("median_error"),
        median_relative_error("median_price").alias("baseline_median_error"),
    )
    return estimates, report.first().asDict()


def estimate_classes(vehicle_specs: DataFrame) -> tuple[DataFrame, dict]:
    """Return multinomial logistic regression estimates for all non-training rows and the holdout accuracy.

    Class is a vehicle-level label, so each vehicle's rows are averaged into one training example.
    Otherwise, a vehicle with very many rows would bias all estimates towards its class.
    """
    typical_values = {**TYPICAL_FIGURES, "price_gbp": TYPICAL_PRICE}
    split = _assign_split(F.col("class").isin(*CLASS_NAMES)).alias("row_role")
    rows, counts = materialize_with_counts(
        vehicle_specs.select(
            "spec_id", "vehicle_id", "drivetrain", "class", *typical_values, split
        ),
        **{
            name: F.count_if(_is_training() & (F.col("class") == name))
            for name in CLASS_NAMES
        },
    )
    majority_class = max(CLASS_NAMES, key=counts.get)
    training_classes = [name for name in CLASS_NAMES if counts[name]]
    if len(training_classes) > 1:
        features = _build_feature_exprs(
            typical_values, {"drivetrain": DRIVETRAIN_CODES}
        )
        label = F.array_position(F.lit(training_classes), F.col("class")) - 1
        rows = _with_features(rows, features)
        vehicles = rows.filter(_is_training()).groupBy(
            "vehicle_id", label.alias("label")
        )
        examples = vehicles.agg(_assemble_vector(f"avg({name})" for name in features))
        model = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=15).fit(
            examples
        )
        class_params = zip(
            model.coefficientMatrix.toArray(), model.interceptVector.toArray()
        )
        scores = [
            _linear_predictor(features, weights, intercept)
            for weights, intercept in class_params
        ]
        argmax_position = F.array_position(F.array(*scores), F.greatest(*scores)).cast(
            "int"
        )
        rows = rows.withColumn(
            "estimated_class", F.element_at(F.lit(training_classes), argmax_position)
        )
    else:
        rows = rows.withColumn("estimated_class", F.lit(majority_class))

    estimates = rows.filter(~_is_training()).select(
        "spec_id", "row_role", "class", "estimated_class"
    )
    report = estimates.filter("row_role = 'holdout'").agg(
        F.count("*").alias("holdout_rows"),
        F.avg((F.col("class") == F.col("estimated_class")).cast("int")).alias(
            "accuracy"
        ),
        F.avg((F.col("class") == majority_class).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    return estimates, report.first().asDict()


def _write_holdout_report(
    spark: SparkSession, job: str, report: dict, out_dir: str | None
) -> None:
    logger.info("%s: %s", job, report)
    write_text_file(
        spark,
        f"{resolve_output_dir(spark, out_dir, job)}/{job}/holdout_report.json",
        json.dumps(report),
    )


def price_estimate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate prices from vehicle specs and manufacturer for unpriced and holdout rows."""
    estimates, report = estimate_prices(read_facts(spark, data_dir))
    _write_holdout_report(spark, "price_estimate", report, out_dir)
    return estimates


def class_estimate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate market class from vehicle specs for holdout rows and rows with a missing or unmapped class."""
    star = read_star_schema(spark, data_dir)
    estimates, report = estimate_classes(star.specs.join(star.vehicles, "vehicle_id"))
    _write_holdout_report(spark, "class_estimate", report, out_dir)
    return estimates
