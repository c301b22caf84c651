"""Consolidate all sightings of each vehicle into a single master record."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.functions.parsing import SPEC_SOURCE_COLUMNS, figure
from voltmart.functions.text import stripped
from voltmart.operators.skew import build_hot_key_filter
from voltmart.plans.history.sightings import extract_sightings
from voltmart.schemas import SPEC_MEASURES, LISTING_KEY, RECENCY
from voltmart.sources.storage import resolve_output_dir, overwrite_table
from voltmart.sources.tables import repartition_if_small, read_table

MASTER_TABLE = "vehicle_master_records"

# Spec measures are fixed per vehicle, so conflicts are resolved by frequency. Prices vary over time and are excluded.
VOTED_FIGURES = tuple(name for name in SPEC_SOURCE_COLUMNS if name != "price_per_mile")


def master_records(records: DataFrame) -> DataFrame:
    """Return each vehicle's most frequent value per measure (ties broken by recency) and latest non-null price.

    Every aggregation groups by the vehicle key, so they can share one shuffle. Hot keys would overload a
    task that way, so their sightings skip the repartition and are partially aggregated before each shuffle.
    """
    measure_cols = [
        figure(SPEC_SOURCE_COLUMNS[name], SPEC_MEASURES[name]).alias(name)
        for name in VOTED_FIGURES
    ]
    is_hot_key = build_hot_key_filter(records, *map(stripped, LISTING_KEY))
    if is_hot_key is None:
        return _build_master_records(
            extract_sightings(records, *measure_cols).repartition(*LISTING_KEY)
        )
    regular_key_df = extract_sightings(
        records.filter(~is_hot_key), *measure_cols
    ).repartition(*LISTING_KEY)
    hot_key_df = extract_sightings(records.filter(is_hot_key), *measure_cols)
    return _build_master_records(regular_key_df).unionByName(
        _build_master_records(hot_key_df)
    )


def _build_master_records(seen: DataFrame) -> DataFrame:
    """Build master records from the sightings in ``seen`` using only aggregations.

    Most sightings repeat all nine measures, so they are grouped into variants before being exploded into one
    row per measure. A variant's first row carries its sighting count and price, and is kept even if its value is null.
    """
    seen = seen.withColumn("sighting", F.struct(*RECENCY, "price_gbp"))
    sighting = F.col("sighting")
    variants = seen.groupBy(*LISTING_KEY, *VOTED_FIGURES).agg(
        F.count_distinct(sighting).alias("votes"),
        F.max(sighting.dropFields("price_gbp")).alias("last_seen"),
        F.max(F.when(sighting["price_gbp"].isNotNull(), sighting)).alias("last_priced"),
    )
    # Use posexplode because Spark would lose track of the partitioning by vehicle after an unpivot.
    exploded_df = variants.select(
        "*", F.posexplode(F.array(*VOTED_FIGURES)).alias("figure", "value")
    )
    is_first_measure = F.col("figure") == 0
    exploded_df = exploded_df.filter(is_first_measure | F.col("value").isNotNull())
    exploded_df = exploded_df.withColumn(
        "last_priced", F.when(is_first_measure, F.col("last_priced"))
    )
    value_counts = exploded_df.groupBy(*LISTING_KEY, "figure", "value").agg(
        F.sum("votes").alias("votes"),
        *(F.max(name).alias(name) for name in ("last_seen", "last_priced")),
    )

    def get_measure_value(name: str) -> Column:
        return F.when(F.col("figure") == VOTED_FIGURES.index(name), F.col("value"))

    def get_most_frequent_value(name: str) -> Column:
        sort_key = F.when(
            get_measure_value(name).isNotNull(), F.struct("votes", "last_seen", "value")
        )
        return F.max(sort_key)["value"].cast(SPEC_MEASURES[name]).alias(name)

    return value_counts.groupBy(*LISTING_KEY).agg(
        F.sum(F.when(is_first_measure, F.col("votes"))).alias("sightings"),
        *map(get_most_frequent_value, VOTED_FIGURES),
        F.max("last_priced")["price_gbp"].alias("price_gbp"),
        sum(
            (F.count(get_measure_value(name)) > 1).cast("int") for name in VOTED_FIGURES
        ).alias("disputed_figures"),
    )


def vehicle_master_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one typed record per vehicle, filling nulls from other sightings and resolving conflicts by frequency."""
    records = repartition_if_small(
        read_table(spark, data_dir, "scraped_listings"), "record_id"
    )
    return overwrite_table(
        master_records(records),
        resolve_output_dir(spark, out_dir, "master-records"),
        MASTER_TABLE,
    )
