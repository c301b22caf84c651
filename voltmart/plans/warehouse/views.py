"""The eleven analytical views.

Each view is defined once. The same SQL is published over the persisted gold tables and run directly against
the star schema by the job of the same name, where Spark computes only the metrics that the view selects.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from voltmart.plans.warehouse.gold import (
    compute_brand_averages,
    build_ev_summary,
    load_gold,
)
from voltmart.plans.warehouse.load import Load, row_counts, start_load
from voltmart.plans.warehouse.star import StarSchema, read_star_schema
from voltmart.schemas import (
    ANALYTICS,
    BRAND_AVERAGES,
    GOLD_BRAND_SUMMARY,
    GOLD_EV_SUMMARY,
    LAYER_TABLES,
    Table,
)
from voltmart.sources.catalog import Warehouse
from voltmart.sources.storage import exists

RANKING_LENGTH = 20

# Scores have low precision, so ties are common. These tie-breakers keep rankings deterministic.
TIE_BREAK = "manufacturer_name, model_name NULLS LAST, spec_id"


@dataclass(frozen=True)
class View:
    name: str
    columns: str
    condition: str = "TRUE"
    rank_by: str | None = None
    table: Table = GOLD_EV_SUMMARY

    def sql(self, source: str) -> str:
        ranking_clause = (
            f" ORDER BY {self.rank_by}, {TIE_BREAK} LIMIT {RANKING_LENGTH}"
            if self.rank_by
            else ""
        )
        return f"SELECT {self.columns} FROM {source} WHERE {self.condition}{ranking_clause}"

    def full_name(self, warehouse: Warehouse) -> str:
        return f"{warehouse.namespace(self.table.layer)}.{self.name}"

    def over(self, star_schema: StarSchema) -> DataFrame:
        """Evaluate the view against the star schema without persisting the gold tables."""
        source_df = (
            compute_brand_averages(star_schema.facts())
            if self.table == GOLD_BRAND_SUMMARY
            else build_ev_summary(star_schema)
        )
        return source_df.sparkSession.sql(self.sql("{source}"), source=source_df)


TOP_VALUE = View(
    "vw_top_value_evs",
    "manufacturer_name, model_name, price_gbp, range_miles, value_score",
    "value_score IS NOT NULL",
    rank_by="value_score DESC",
)
BEST_PRICE_PER_KWH = View(
    "vw_best_price_per_kwh",
    "manufacturer_name, model_name, battery_kwh, price_gbp, price_per_kwh",
    "price_per_kwh IS NOT NULL",
    rank_by="price_per_kwh",
)
TOP_PERFORMANCE = View(
    "vw_top_performance",
    "manufacturer_name, model_name, zero_to_sixty_sec, performance_score",
    "zero_to_sixty_sec IS NOT NULL",
    rank_by="zero_to_sixty_sec",
)
BEST_EFFICIENCY = View(
    "vw_best_efficiency",
    "manufacturer_name, model_name, efficiency_whpm, efficiency_score",
    "efficiency_whpm IS NOT NULL",
    rank_by="efficiency_whpm",
)
RANGE_VS_PRICE = View(
    "vw_range_vs_price",
    "manufacturer_name, model_name, range_miles, price_gbp, price_per_mile, value_score",
    "range_miles IS NOT NULL AND price_gbp IS NOT NULL",
)
TOP_CHARGING = View(
    "vw_top_charging_vehicles",
    "manufacturer_name, model_name, rapidcharge_kw, battery_kwh, charging_score",
    "charging_score IS NOT NULL",
    rank_by="charging_score DESC",
)
CHEAPEST = View(
    "vw_cheapest_evs",
    "manufacturer_name, model_name, price_gbp, battery_kwh, range_miles",
    "price_gbp > 0",
    rank_by="price_gbp",
)
PREMIUM = View(
    "vw_premium_evs",
    "manufacturer_name, model_name, price_gbp, battery_kwh, range_miles",
    "price_gbp IS NOT NULL",
    rank_by="price_gbp DESC",
)
BRANDS = View("vw_brand_averages", ", ".join(BRAND_AVERAGES), table=GOLD_BRAND_SUMMARY)
BEST_PRICE_PER_WEIGHT = View(
    "vw_best_price_per_weight",
    "manufacturer_name, model_name, price_gbp, weight_kg, price_per_weight",
    "price_per_weight IS NOT NULL",
    rank_by="price_per_weight",
)
EV_ANALYTICS = View("vw_ev_analytics", ", ".join(ANALYTICS))

VIEWS = (
    TOP_VALUE,
    BEST_PRICE_PER_KWH,
    TOP_PERFORMANCE,
    BEST_EFFICIENCY,
    RANGE_VS_PRICE,
    TOP_CHARGING,
    CHEAPEST,
    PREMIUM,
    BRANDS,
    BEST_PRICE_PER_WEIGHT,
    EV_ANALYTICS,
)


def create_views(warehouse: Warehouse) -> None:
    """Create or replace the views in the gold namespace. They reference tables by name, so they reflect every refresh."""
    for view in VIEWS:
        query = view.sql(warehouse.create(view.table))
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {view.full_name(warehouse)} AS {query}"
        )


def register_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Register an existing warehouse's tables and views in the session catalog and switch to the gold namespace."""
    if not exists(spark, f"{root}/{GOLD_EV_SUMMARY.layer}"):
        raise FileNotFoundError(f"There is no loaded warehouse under {root}.")
    warehouse = Warehouse.open(spark, root)
    for table in LAYER_TABLES:
        warehouse.create(table)
    create_views(warehouse)
    spark.sql(f"USE {warehouse.namespace(GOLD_EV_SUMMARY.layer)}")
    return warehouse


def load_views(load: Load) -> None:
    with load.log.step("views") as counts:
        create_views(load.warehouse)
        counts["views_published"] = len(VIEWS)


def publish_gold_views(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load gold, publish the views for SQL and dashboard users, and return row counts per view."""
    with start_load(spark, "publish_gold_views", data_dir, out_dir) as load:
        load_gold(load, read_star_schema(spark, data_dir))
        load_views(load)
    return row_counts(
        {view.name: spark.table(view.full_name(load.warehouse)) for view in VIEWS},
        "view_name",
    )


def vw_top_value_evs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 vehicles with the most miles of range per GBP."""
    return TOP_VALUE.over(read_star_schema(spark, data_dir))


def vw_best_price_per_kwh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 vehicles with the lowest price per kWh of battery capacity."""
    return BEST_PRICE_PER_KWH.over(read_star_schema(spark, data_dir))


def vw_top_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 vehicles with the fastest 0-62 mph time. A time of zero ranks first and has a null score."""
    return TOP_PERFORMANCE.over(read_star_schema(spark, data_dir))


def vw_best_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 vehicles with the lowest Wh per mile. A value of zero ranks first and has a null score."""
    return BEST_EFFICIENCY.over(read_star_schema(spark, data_dir))


def vw_range_vs_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all vehicles with a non-null range and price, for the range vs. price scatter plot."""
    return RANGE_VS_PRICE.over(read_star_schema(spark, data_dir))


def vw_top_charging_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 vehicles with the highest charging power relative to battery capacity."""
    return TOP_CHARGING.over(read_star_schema(spark, data_dir))


def vw_cheapest_evs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 vehicles with the lowest positive price."""
    return CHEAPEST.over(read_star_schema(spark, data_dir))


def vw_premium_evs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 vehicles with the highest price, without filtering outliers."""
    return PREMIUM.over(read_star_schema(spark, data_dir))


def vw_brand_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate priced rows by brand: count, min/max price, and mean price, range, battery, efficiency and 0-62 time."""
    return BRANDS.over(read_star_schema(spark, data_dir))


def vw_best_price_per_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 vehicles with the lowest price per kilogram."""
    return BEST_PRICE_PER_WEIGHT.over(read_star_schema(spark, data_dir))


def vw_ev_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full fact table without its id columns, for dashboard tools."""
    return EV_ANALYTICS.over(read_star_schema(spark, data_dir))
