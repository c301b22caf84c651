"""Vehicle rankings, overall and per class, and the price/range Pareto frontier."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltmart.functions.metrics import metric, is_plausible_offer
from voltmart.functions.parsing import figure, price
from voltmart.operators.projection import with_pushdown_barrier
from voltmart.operators.ranking import first_per_group, rank_scores
from voltmart.plans.warehouse.star import read_facts
from voltmart.plans.warehouse.views import RANKING_LENGTH
from voltmart.sources.pages import page_listings, parse_pages, read_pages
from voltmart.sources.storage import materialize

NAMES = ("manufacturer_name", "model_name")
SCORED_ASPECTS = ("value", "performance", "efficiency", "charging")


def filter_rankable_offers(facts: DataFrame) -> DataFrame:
    """Keep facts with a class and a plausible price and range. Misparsed values would dominate the rankings."""
    return facts.filter(F.col("class").isNotNull() & is_plausible_offer())


def pages_to_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 distinct plausible offers by value directly from the pages, bypassing the warehouse layers."""
    listings = page_listings(parse_pages(read_pages(spark, data_dir))).select(
        F.col("company").alias("manufacturer_name"),
        F.col("model").alias("model_name"),
        price().alias("price_gbp"),
        figure("range_raw").alias("range_miles"),
    )
    offers = (
        with_pushdown_barrier(listings)
        .dropna(subset=NAMES)
        .filter(is_plausible_offer())
        .distinct()
    )
    scored = offers.select("*", metric("value_score"))
    return scored.orderBy(F.desc("value_score"), *listings.columns).limit(
        RANKING_LENGTH
    )


def top_value_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 20 best-value models of each class. A model appears once, with its best plausible offer."""
    offers = (
        filter_rankable_offers(read_facts(spark, data_dir))
        .dropna(subset="model_name")
        .select("*", metric("value_score"))
    )
    best_offer = F.min(
        F.struct(
            (-F.col("value_score")).alias("shortfall"),
            "spec_id",
            "price_gbp",
            "range_miles",
        )
    )
    models = (
        offers.groupBy("class", *NAMES)
        .agg(best_offer.alias("best"))
        .select("class", *NAMES, "best.*")
    )
    ranked = first_per_group(models, ["class"], ["shortfall", *NAMES], RANKING_LENGTH)
    return ranked.select(
        "class",
        "place",
        "spec_id",
        *NAMES,
        "price_gbp",
        "range_miles",
        metric("value_score"),
    )


def range_price_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles on each class's Pareto frontier of price and range.

    No pairwise comparison is needed. A class has at most 500 plausible range values; the minimum price
    for a range is on the frontier if every longer range costs more.
    """
    offers = filter_rankable_offers(read_facts(spark, data_dir))
    min_prices = offers.groupBy("class", "range_miles").agg(
        F.min("price_gbp").alias("price_gbp")
    )
    longer_range_window = (
        Window.partitionBy("class")
        .orderBy(F.desc("range_miles"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = min_prices.withColumn(
        "price_to_beat", F.min("price_gbp").over(longer_range_window)
    )
    frontier = materialize(
        candidates.filter("price_to_beat IS NULL OR price_gbp < price_to_beat")
    )

    # The first semi-join does not use class, so Spark pushes it below the join of specs to vehicles.
    join_keys = ["price_gbp", "range_miles"]
    frontier_offers = offers.join(frontier, join_keys, "left_semi").join(
        frontier, ["class", *join_keys], "left_semi"
    )
    return frontier_offers.select("spec_id", "class", *NAMES, *join_keys)


def vehicle_class_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every vehicle within its class on value, performance, efficiency and charging.

    Class has low cardinality, so a window partitioned by class would sort much of the table in one task.
    Instead, ranks are computed from score frequencies and joined back. Each aspect's ranks are materialized
    separately, so Spark sizes each join independently and shuffles the vehicles only for high-cardinality scores.
    """
    facts = read_facts(spark, data_dir).filter(F.col("class").isNotNull())
    scores = (metric(f"{aspect}_score").alias(aspect) for aspect in SCORED_ASPECTS)
    vehicles = materialize(facts.select("spec_id", "class", *NAMES, *scores))
    long_form = vehicles.select(
        "class", F.posexplode(F.array(*SCORED_ASPECTS)).alias("aspect_no", "score")
    )
    ranks = materialize(rank_scores(long_form, ["class", "aspect_no"], "score"))

    for aspect_no, aspect in enumerate(SCORED_ASPECTS):
        # A struct join key is null-safe, so null scores also match.
        aspect_ranks = ranks.filter(F.col("aspect_no") == aspect_no).select(
            F.struct("class", "score").alias("standing"),
            F.col("group_rows").alias("class_rows"),
            F.col("rank").alias(f"{aspect}_rank"),
        )
        join_key = F.struct("class", F.col(aspect).alias("score"))
        vehicles = (
            vehicles.withColumn("standing", join_key)
            .drop("class_rows")
            .join(materialize(aspect_ranks), "standing")
        )
    return vehicles.select(
        "spec_id",
        "class",
        *NAMES,
        "class_rows",
        *(f"{aspect}_rank" for aspect in SCORED_ASPECTS),
    )
