"""Approximate distinct counts and quantiles using sketches, which stay small regardless of group size."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltmart.functions.calendar import week_start
from voltmart.functions.text import trimmed
from voltmart.plans.history.sightings import select_with_listing_key
from voltmart.plans.warehouse.star import read_facts
from voltmart.schemas import LISTING_COLUMNS
from voltmart.sources.tables import read_table

# 2^14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six standard errors.
SKETCH_BITS = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
PRICE_PERCENTILES = (10, 50, 90, 99)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 16 bronze columns in one pass: blank count, maximum length and approximate distinct count."""

    def profile_column(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            (F.count("*") - F.count(name)).alias("blank_rows"),
            F.count(name).alias("filled_rows"),
            F.coalesce(F.max(F.length(name)), F.lit(0)).alias("max_length"),
            F.hll_sketch_estimate(F.hll_sketch_agg(name, SKETCH_BITS)).alias(
                "distinct_estimate"
            ),
        )

    bronze = read_table(spark, data_dir, "bronze_listings")
    values = bronze.select(*(trimmed(name).alias(name) for name in LISTING_COLUMNS))
    return values.agg(
        F.array(*map(profile_column, LISTING_COLUMNS)).alias("profiles")
    ).select(F.inline("profiles"))


def approx_models_on_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each brand's distinct models per week and, by merging sketches, over a rolling four-week window."""
    sightings = select_with_listing_key(
        read_table(spark, data_dir, "scraped_listings"),
        week_start("scraped_at").alias("week_start"),
    )
    weekly = sightings.groupBy("company", "week_start").agg(
        F.hll_sketch_agg("model", SKETCH_BITS).alias("models")
    )
    four_week_window = (
        Window.partitionBy("company")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-21, 0)
    )
    return weekly.select(
        "company",
        "week_start",
        F.hll_sketch_estimate("models").alias("week_models"),
        F.hll_sketch_estimate(F.hll_union_agg("models").over(four_week_window)).alias(
            "four_week_models"
        ),
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per class and drivetrain. Unlike means, they are robust to a few misparsed prices."""
    priced = (
        read_facts(spark, data_dir)
        .dropna(subset=["class", "drivetrain"])
        .filter("price_gbp > 0")
    )
    quantiles = F.percentile_approx(
        "price_gbp", [percent / 100 for percent in PRICE_PERCENTILES], QUANTILE_ACCURACY
    )
    quantile_cols = (
        quantiles[index].alias(f"p{percent}_price")
        for index, percent in enumerate(PRICE_PERCENTILES)
    )
    return priced.groupBy("class", "drivetrain").agg(
        F.count("*").alias("row_count"), *quantile_cols
    )
