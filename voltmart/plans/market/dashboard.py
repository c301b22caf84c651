"""Dashboard aggregates and samples whose size is independent of the size of the fact table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltmart.functions.arithmetic import mean_from_sum
from voltmart.operators.ranking import first_per_group, most_frequent
from voltmart.plans.market.rankings import filter_rankable_offers
from voltmart.plans.warehouse.star import read_facts
from voltmart.sources.storage import materialize

CUBE_DIMENSIONS = ("manufacturer_name", "class", "drivetrain")
CELL_MILES = 25
CELL_GBP = 2500
SAMPLE_ROWS_PER_CLASS = 200

# Split each fact into two rows: one with only the model name, and one with only the measures.
_NAME_AND_FIGURES = """stack(2,
    model_name, FALSE, NULL, NULL,
    NULL, TRUE, price_gbp, range_miles
) AS (model_name, is_fact, price_gbp, range_miles)"""


def _with_first_occurrence_flags(cells: DataFrame) -> DataFrame:
    """Add an ``is_first`` array, indexed by ``rolled_up``, that flags a model name's first cell in each group.

    Regardless of a model name's fact count, its windows process one row per cell and hold only the
    distinct preceding ``kind`` values, which are (class, drivetrain) pairs.
    """
    # Null model names need not be co-located, so salt them with a hash of the cube dimensions.
    partition_keys = (
        "model_name",
        F.when(F.col("model_name").isNull(), F.xxhash64(*CUBE_DIMENSIONS)),
    )
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    windows = {
        "kinds_at_maker": preceding_frame.partitionBy(
            *partition_keys, "manufacturer_name"
        ).orderBy("class", "drivetrain"),
        "kinds_anywhere": preceding_frame.partitionBy(*partition_keys).orderBy(
            *CUBE_DIMENSIONS
        ),
    }
    # The windows need this shuffle anyway. Repartitioning first avoids shuffling the kind column.
    cells = cells.repartition(*partition_keys).withColumn(
        "kind", F.struct("class", "drivetrain")
    )
    cells = cells.withColumns(
        {name: F.collect_set("kind").over(window) for name, window in windows.items()}
    )
    flags = (
        F.expr(f"NOT exists({name}, other -> {same_class} AND {same_drivetrain})")
        for name in ("kinds_at_maker", "kinds_anywhere")
        for same_class in ("other.class <=> class", "TRUE")
        for same_drivetrain in ("other.drivetrain <=> drivetrain", "TRUE")
    )
    return cells.withColumn("is_first", F.array(*flags))


def market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the facts into a cube over manufacturer, class and drivetrain.

    ``rolled_up`` is the grouping ID, which distinguishes subtotals from nulls in the data: the omitted
    dimensions add 4, 2 and 1 respectively. Model names are counted separately so that the measures can be
    pre-aggregated to one row per cell before the shuffle. A distinct count would shuffle each name once per
    subtotal, so its first cell in each group is flagged instead, which makes the count additive.
    """
    cells = (
        read_facts(spark, data_dir)
        .selectExpr(*CUBE_DIMENSIONS, _NAME_AND_FIGURES)
        .groupBy(*CUBE_DIMENSIONS, "model_name")
        .agg(
            F.count_if("is_fact").alias("row_count"),
            F.count("price_gbp").alias("prices"),
            F.sum("price_gbp").alias("price_total"),
            F.count("range_miles").alias("ranges"),
            F.sum("range_miles").alias("range_total"),
            F.min("price_gbp").alias("min_price_gbp"),
            F.max("price_gbp").alias("max_price_gbp"),
        )
    )
    grouping_id = F.grouping_id().cast("int")
    groups = _with_first_occurrence_flags(cells).cube(*CUBE_DIMENSIONS)
    cube = groups.agg(
        grouping_id.alias("rolled_up"),
        F.sum("row_count").alias("row_count"),
        F.count(F.when(F.col("is_first")[grouping_id], F.col("model_name"))).alias(
            "distinct_models"
        ),
        mean_from_sum("sum(price_total)", "sum(prices)").alias("avg_price_gbp"),
        mean_from_sum("sum(range_total)", "sum(ranges)").alias("avg_range_miles"),
        F.min("min_price_gbp").alias("min_price_gbp"),
        F.max("max_price_gbp").alias("max_price_gbp"),
    )
    return cube.selectExpr("rolled_up", "* EXCEPT (rolled_up)")


def range_price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 2D histogram of range and price, with each bin's row count, brand count and most frequent brand."""

    def floor_to_bin(name: str, width: int) -> Column:
        return F.col(name).cast("bigint") - F.pmod(name, F.lit(width))

    points = read_facts(spark, data_dir).dropna(subset=["range_miles", "price_gbp"])
    brand_counts = points.groupBy(
        floor_to_bin("range_miles", CELL_MILES).alias("range_from"),
        floor_to_bin("price_gbp", CELL_GBP).alias("price_from"),
        "manufacturer_name",
    ).count()
    return brand_counts.groupBy("range_from", "price_from").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("brand_count"),
        most_frequent("manufacturer_name", "count").alias("top_manufacturer"),
        F.max("count").alias("top_rows"),
    )


def range_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of price on range per class. Statistics undefined for constant inputs are null."""

    def is_non_constant(name: str) -> Column:
        # Variance is unreliable here: merging partial aggregates of a constant introduces floating-point error.
        return F.min(name) < F.max(name)

    covariance = F.when(
        is_non_constant("price_gbp"), F.covar_pop("price_gbp", "range_miles")
    ).otherwise(0.0)
    slope = F.when(
        is_non_constant("range_miles"),
        F.try_divide(covariance, F.var_pop("range_miles")),
    )
    correlation = F.try_divide(
        covariance, F.stddev_pop("price_gbp") * F.stddev_pop("range_miles")
    )
    offers_by_class = filter_rankable_offers(read_facts(spark, data_dir)).groupBy(
        "class"
    )
    return offers_by_class.agg(
        F.count("*").alias("row_count"),
        slope.alias("gbp_per_extra_mile"),
        (F.avg("price_gbp") - slope * F.avg("range_miles")).alias("base_price_gbp"),
        F.when(
            is_non_constant("range_miles") & is_non_constant("price_gbp"), correlation
        ).alias("correlation"),
    )


def dashboard_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a stratified sample of up to 200 scatter plot points per class, weighted to preserve class sizes.

    Sampling is deterministic: it selects the rows with the smallest ``spec_id`` hashes.
    """
    output_columns = (
        "spec_id",
        "class",
        "manufacturer_name",
        "model_name",
        "range_miles",
        "price_gbp",
    )
    plottable = read_facts(spark, data_dir).dropna(
        subset=["class", "range_miles", "price_gbp"]
    )
    points = materialize(plottable.select(*output_columns))
    sample = first_per_group(
        points, ["class"], [F.xxhash64("spec_id"), "spec_id"], SAMPLE_ROWS_PER_CLASS
    )
    weight = F.greatest(F.count("*") / SAMPLE_ROWS_PER_CLASS, F.lit(1.0)).alias(
        "sample_weight"
    )
    return sample.join(points.groupBy("class").agg(weight), "class").select(
        *output_columns, "sample_weight"
    )
