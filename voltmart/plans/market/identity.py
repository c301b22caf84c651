"""Entity resolution for manufacturer names and vehicle listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.functions.arithmetic import mean_from_sum
from voltmart.functions.parsing import price
from voltmart.functions.text import hash_columns, folded, trimmed
from voltmart.operators.components import connected_components
from voltmart.operators.near_match import nearest_within_one_edit
from voltmart.operators.ranking import most_frequent
from voltmart.operators.skew import lookup_join
from voltmart.sources.storage import materialize
from voltmart.sources.tables import repartition_if_small, read_table

# Listings that match on all of these columns are treated as rebadged versions of the same vehicle.
TWIN_FIGURES = (
    "battery",
    "weight",
    "range_raw",
    "efficiency",
    "zero_to_sixty",
    "boot_space",
)


def brand_summary_folded_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the bronze table by brand, merging spellings that differ only in case or accents.

    The most frequent spelling is the canonical name. Rows are pre-aggregated by spelling before normalization.
    """
    listings = read_table(spark, data_dir, "bronze_listings").select(
        trimmed("company").alias("spelling"), price().alias("price")
    )
    spelling_stats = (
        listings.filter("spelling IS NOT NULL")
        .groupBy("spelling")
        .agg(
            F.count("*").alias("listed"),
            F.count("price").alias("priced"),
            F.sum("price").alias("price_total"),
            F.min("price").alias("lowest"),
            F.max("price").alias("highest"),
        )
    )
    brands = spelling_stats.withColumn("brand", folded("spelling")).groupBy("brand")
    return brands.agg(
        most_frequent("spelling", "listed").alias("manufacturer_name"),
        F.count("*").alias("spellings"),
        F.sum("listed").alias("listing_count"),
        F.sum("priced").alias("priced_count"),
        mean_from_sum("sum(price_total)", "sum(priced)").alias("avg_price_gbp"),
        F.min("lowest").alias("min_price_gbp"),
        F.max("highest").alias("max_price_gbp"),
    ).drop("brand")


def manufacturer_alias_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each unknown company to a manufacturer within edit distance 1, ignoring case and accents.

    A company with no match is probably a new manufacturer.
    """
    manufacturers = read_table(spark, data_dir, "manufacturers")
    listings = (
        read_table(spark, data_dir, "bronze_listings")
        .select(trimmed("company").alias("company"))
        .dropna()
    )
    companies = listings.groupBy("company").agg(F.count("*").alias("listing_count"))
    unmatched = companies.join(
        manufacturers, F.col("company") == F.trim("manufacturer_name"), "left_anti"
    )
    matches = nearest_within_one_edit(
        unmatched.withColumn("folded_name", folded("company")),
        manufacturers.select(
            "manufacturer_id", folded(F.trim("manufacturer_name")).alias("folded_name")
        ),
        text="folded_name",
        known_id="manufacturer_id",
    )
    return matches.join(manufacturers, "manufacturer_id", "left").select(
        "company",
        "listing_count",
        "manufacturer_id",
        "manufacturer_name",
        "edit_distance",
    )


def find_duplicate_groups(bronze: DataFrame) -> DataFrame:
    """Assign each bronze row to a connected component, linking rows with the same model name or specs.

    To avoid pairwise comparison, rows with the same model name form one node, and nodes with the same specs
    get an edge to the lowest node ID among them. Few nodes share specs, so the graph is far smaller than the table.
    """
    has_all_specs = F.expr(
        " AND ".join(f"{name} RLIKE '[0-9]'" for name in TWIN_FIGURES)
    )
    listings = bronze.select(
        "id",
        trimmed("company").alias("company"),
        trimmed("model").alias("model"),
        F.when(has_all_specs, hash_columns(*map(F.trim, TWIN_FIGURES))).alias(
            "figures"
        ),
    )
    model_nodes = (
        listings.dropna(subset="model").groupBy("model").agg(F.min("id").alias("node"))
    )
    listings_with_node = lookup_join(listings, model_nodes, ["model"], "id", "left")
    nodes = materialize(
        listings_with_node.selectExpr(
            "id", "company", "figures", "coalesce(node, id) AS node"
        )
    )

    nodes_with_specs = nodes.dropna(subset="figures")
    node_bounds = nodes_with_specs.groupBy("figures").agg(
        F.min("node").alias("first_node"), F.max("node").alias("last_node")
    )
    edges = lookup_join(
        nodes_with_specs,
        node_bounds.filter("first_node < last_node"),
        ["figures"],
        "id",
    )
    components = connected_components(edges.selectExpr("node AS a", "first_node AS b"))

    members = lookup_join(nodes, components, ["node"], "id", "left")
    members = materialize(
        members.selectExpr("id", "company", "coalesce(component, node) AS component")
    )
    groups = members.groupBy("component").agg(
        F.min("id").alias("group_id"),
        F.count("*").alias("group_rows"),
        F.count_distinct("company").alias("group_companies"),
    )
    return lookup_join(members.drop("company"), groups, ["component"], "id").drop(
        "component"
    )


def vehicle_twin_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate bronze listings transitively, matching on model name or identical specs (rebadged vehicles)."""
    return find_duplicate_groups(
        repartition_if_small(read_table(spark, data_dir, "bronze_listings"), "id")
    )
