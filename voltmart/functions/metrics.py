"""Vehicle value and performance metrics, and plausibility checks for spec values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltmart.functions.arithmetic import positive_ratio
from voltmart.schemas import SPEC_MEASURES

# Maps each metric to its (numerator, denominator, decimal scale).
RATIO_METRICS = {
    "price_per_kwh": ("price_gbp", "battery_kwh", 2),
    "price_per_mile": ("price_gbp", "range_miles", 2),
    "value_score": ("range_miles", "price_gbp", 4),
    "performance_score": ("1", "zero_to_sixty_sec", 4),
    "efficiency_score": ("1", "efficiency_whpm", 4),
    "charging_score": ("rapidcharge_kw", "battery_kwh", 4),
    "price_per_weight": ("price_gbp", "weight_kg", 4),
}

# Inclusive bounds of the scraper's search filters. The site does not enforce them.
SEARCH_RANGES = {
    "price_gbp": (10_000, 100_000),
    "range_miles": (0, 500),
    "one_stop_range_miles": (0, 500),
    "zero_to_sixty_sec": (2, 23),
    "rapidcharge_kw": (0, 400),
    "battery_kwh": (10, 200),
    "towing_kg": (0, 2500),
    "efficiency_whpm": (150, 600),
    "weight_kg": (1000, 3500),
    "boot_space_liters": (0, 5000),
}


def metric(name: str) -> Column:
    """Compute the named ratio metric. Return null if either operand is not positive or the result overflows."""
    numerator, denominator, scale = RATIO_METRICS[name]
    if SPEC_MEASURES[denominator] != "int":
        numerator = f"{numerator} * 100L"
        denominator = f"{denominator} * 100"
    return positive_ratio(numerator, denominator, scale).alias(name)


def in_search_range(*columns: str) -> Column:
    """Check whether all given columns are within their search ranges."""
    bounds = ((name, *SEARCH_RANGES[name]) for name in columns)
    return F.expr(
        " AND ".join(f"{name} BETWEEN {low} AND {high}" for name, low, high in bounds)
    )


def is_plausible_offer() -> Column:
    """Check whether price and range are within the search ranges. A zero range is treated as a parsing error."""
    return in_search_range("price_gbp", "range_miles") & (F.col("range_miles") > 0)
