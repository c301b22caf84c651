"""Data quality checks on bronze for values that the silver load would misparse, leave unmapped or duplicate."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.functions.categories import look_up_class, look_up_drivetrain
from voltmart.functions.parsing import (
    SPEC_SOURCE_COLUMNS,
    digit_price,
    figure,
    price,
    seats,
)
from voltmart.functions.text import hash_columns, trimmed
from voltmart.operators.ranking import most_frequent
from voltmart.operators.skew import lookup_join
from voltmart.schemas import SPEC_MEASURES, LISTING_COLUMNS, LISTING_KEY
from voltmart.sources.storage import materialize, resolve_output_dir, overwrite_table
from voltmart.sources.tables import repartition_if_small, read_table

NUMERIC_COLUMNS = ("seat", "price_raw", *SPEC_SOURCE_COLUMNS.values())
DEDUPLICATED_TABLE = "bronze_deduplicated"


def _is_parseable(column_name: Column, text: str) -> Column:
    parseable = F.when(column_name == "seat", seats(text).isNotNull())
    parseable = parseable.when(column_name == "price_raw", price(text).isNotNull())
    for measure, source_column in SPEC_SOURCE_COLUMNS.items():
        if SPEC_MEASURES[measure] != "int":
            parseable = parseable.when(
                column_name == source_column,
                figure(text, SPEC_MEASURES[measure]).isNotNull(),
            )
    return parseable.otherwise(figure(text).isNotNull())


def count_parse_failures(bronze: DataFrame) -> DataFrame:
    """Count missing, parsed and failed rows per numeric column, and report the most frequent failing value.

    Raw values have low cardinality, so they are aggregated first and each distinct value is parsed once.
    """
    cells = bronze.unpivot([], list(NUMERIC_COLUMNS), "column_name", "cell")
    value_counts = cells.groupBy("column_name", trimmed("cell").alias("text")).count()
    zero_counts = bronze.sparkSession.tvf.explode(
        F.lit(list(NUMERIC_COLUMNS))
    ).selectExpr("col", "NULL", "0L")

    is_missing = F.col("text").isNull()
    is_parsed = _is_parseable(F.col("column_name"), "text")
    parse_results = value_counts.union(zero_counts).withColumn(
        "failed_text", F.when(~is_parsed, F.col("text"))
    )
    is_failed = F.col("failed_text").isNotNull()

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return parse_results.groupBy("column_name").agg(
        count_rows_where(is_missing).alias("missing_rows"),
        count_rows_where(~is_missing & ~is_failed).alias("parsed_rows"),
        count_rows_where(is_failed).alias("failed_rows"),
        most_frequent("failed_text", "count").alias("top_failed_value"),
    )


def find_duplicate_rows(bronze: DataFrame) -> DataFrame:
    """Return rows that duplicate a lower-id row on all 16 trimmed columns, with the id of the retained row.

    A SHA-256 content hash is shuffled instead of the columns, and very large duplicate groups are salted.
    """
    content_hash = hash_columns(*map(trimmed, LISTING_COLUMNS)).alias("content")
    hashed = materialize(
        bronze.select(
            "id", content_hash, *(trimmed(name).alias(name) for name in LISTING_KEY)
        )
    )
    hash_groups = hashed.groupBy("content").agg(
        F.min("id").alias("kept_id"), F.count("*").alias("copies")
    )
    duplicates = lookup_join(
        hashed, hash_groups.filter("copies > 1"), ["content"], "id"
    )
    return duplicates.filter("id != kept_id").select(
        "id", "kept_id", "copies", *LISTING_KEY
    )


def dq_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, parsed and unparseable raw values per numeric column, with the most frequent failing value."""
    return count_parse_failures(read_table(spark, data_dir, "bronze_listings"))


def dq_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the format patterns of each numeric column to find values that parse but mean something else.

    ``shape`` masks every number as 9. A weight in tonnes, a monthly price or two ranges in one cell all
    parse as a number, but show up here as rare patterns such as ``9 t``, ``£9/mo`` and ``9 - 9 mi``.
    """
    cells = read_table(spark, data_dir, "bronze_listings").unpivot(
        "id", list(NUMERIC_COLUMNS), "column_name", "cell"
    )
    value_counts = cells.groupBy("column_name", trimmed("cell").alias("text")).agg(
        F.count("*").alias("row_count"), F.min("id").alias("first_id")
    )
    pattern = F.regexp_replace("text", "[0-9]++(?:[.,][0-9]++)*+", "9").alias("shape")
    by_pattern = value_counts.filter("text IS NOT NULL").groupBy("column_name", pattern)
    return by_pattern.agg(
        F.sum("row_count").alias("row_count"), F.min("first_id").alias("first_id")
    )


def dq_duplicate_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List bronze rows that duplicate an earlier row in every field, and write a deduplicated copy of the table."""
    bronze = repartition_if_small(read_table(spark, data_dir, "bronze_listings"), "id")
    duplicates = materialize(find_duplicate_rows(bronze))
    deduplicated = bronze.join(duplicates, "id", "left_anti")
    overwrite_table(
        deduplicated,
        resolve_output_dir(spark, out_dir, "duplicates"),
        DEDUPLICATED_TABLE,
    )
    return duplicates


def dq_price_rule_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw prices that the two silver loads parse differently. Silver reflects whichever load ran last."""
    prices = read_table(spark, data_dir, "bronze_listings").select(
        "id",
        "price_raw",
        digit_price().alias("price_digits"),
        price().alias("price_stripped"),
    )
    return prices.filter("price_digits IS DISTINCT FROM price_stripped")


def dq_unmapped_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the drivetrains and classes that the silver load leaves unmapped, as candidates for new mappings."""
    unmapped = read_table(spark, data_dir, "bronze_listings").select(
        "id",
        trimmed("company").alias("company"),
        F.when(look_up_drivetrain("drivetrain").isNull(), trimmed("drivetrain")).alias(
            "drivetrain"
        ),
        F.when(look_up_class("class").isNull(), trimmed("class")).alias("class"),
    )
    values = unmapped.unpivot(
        ["id", "company"], ["drivetrain", "class"], "column_name", "raw_value"
    )
    return (
        values.filter("raw_value IS NOT NULL")
        .groupBy("column_name", "raw_value")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("company").alias("company_count"),
            F.min("id").alias("first_id"),
        )
    )
