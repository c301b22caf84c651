"""Data quality checks on the scraper's pages and output. They give the earliest warning of changes to the site."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.functions.calendar import day_of
from voltmart.functions.categories import look_up
from voltmart.functions.text import hash_columns, stripped
from voltmart.operators.skew import lookup_join
from voltmart.plans.warehouse.scrape import PAGE_QUARANTINE
from voltmart.schemas import BRONZE_WIDTHS, LISTING_COLUMNS, SILVER_WIDTHS
from voltmart.sources.csv_text import build_file_report
from voltmart.sources.pages import (
    fetch_succeeded,
    field_of,
    is_listing,
    page_problems,
    parse_pages,
    read_pages,
    shown_price,
)
from voltmart.sources.storage import materialize, resolve_output_dir, overwrite_table
from voltmart.sources.tables import read_table


def page_yield_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count total and usable items per page, and quarantine skipped items with the reason."""
    problems_only = F.transform(
        "items", lambda item: F.struct(item["problem"].alias("problem"))
    )
    pages = materialize(
        parse_pages(read_pages(spark, data_dir)).withColumn("items", problems_only)
    )
    overwrite_table(
        page_problems(pages),
        resolve_output_dir(spark, out_dir, "page-audit"),
        PAGE_QUARANTINE,
    )

    item_count = F.size("items")
    listing_count = F.size(F.filter("items", is_listing))
    return pages.select(
        "page_id",
        "url",
        F.when(~fetch_succeeded(), "fetch_failed")
        .when(listing_count == 0, "no_listings")
        .otherwise("ok")
        .alias("status"),
        item_count.alias("items_found"),
        listing_count.alias("items_kept"),
        (item_count - listing_count).alias("items_skipped"),
    )


def selector_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily page counts, listing counts and main field coverage. A sudden drop indicates a markup change."""

    def count_items(predicate: Callable[[Column], Column]) -> Column:
        return F.sum(F.size(F.filter("items", predicate)))

    pages_by_day = parse_pages(read_pages(spark, data_dir)).groupBy(
        day_of("fetched_at").alias("fetch_date")
    )
    return pages_by_day.agg(
        F.count("*").alias("pages"),
        F.count_if(~fetch_succeeded()).alias("failed_pages"),
        F.count_if(fetch_succeeded() & ~F.exists("items", is_listing)).alias(
            "empty_pages"
        ),
        count_items(is_listing).alias("listings"),
        count_items(lambda item: item["company"].isNotNull()).alias("with_company"),
        count_items(lambda item: item["model"].isNotNull()).alias("with_model"),
        count_items(lambda item: shown_price(item["price_text"]).isNotNull()).alias(
            "with_price"
        ),
        count_items(lambda item: item["has_spec_label"]).alias("with_specs"),
    )


def spec_label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each specification label's usage over time, to find labels that the scraper does not recognize.

    Each page's distinct labels are prepended to its full label array, so pages can be counted per label
    without shuffling page ids.
    """
    pages = parse_pages(read_pages(spark, data_dir))
    labels = pages.selectExpr(
        "fetched_at", "flatten(array_compact(items.blocks)).label AS labels"
    )
    occurrences = labels.withColumn(
        "distinct_labels", F.size(F.array_distinct("labels"))
    ).selectExpr(
        "fetched_at",
        "distinct_labels",
        "posexplode(array_distinct(labels) || labels) AS (position, label)",
    )
    in_distinct_prefix = F.col("position") < F.col("distinct_labels")
    report = occurrences.groupBy("label").agg(
        F.count_if(~in_distinct_prefix).alias("block_count"),
        F.count_if(in_distinct_prefix).alias("page_count"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    return report.select(
        "label",
        field_of(F.col("label")).isNotNull().alias("is_known"),
        *report.columns[1:],
    )


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the bronze load would accept each CSV file, along with any validation errors."""
    return build_file_report(read_table(spark, data_dir, "scrape_files")).drop(
        "file_name", "reason"
    )


def dq_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List CSV files whose content duplicates a file with a lower id. Bronze loads their records again."""
    files = read_table(spark, data_dir, "scrape_files").filter("csv_text != ''")
    files = materialize(
        files.select(
            "file_id",
            "file_name",
            "written_at",
            hash_columns("csv_text").alias("content"),
        )
    )
    hash_groups = files.groupBy("content").agg(
        F.min("file_id").alias("first_file_id"), F.count("*").alias("copies")
    )
    duplicates = lookup_join(
        files, hash_groups.filter("copies > 1"), ["content"], "file_id"
    )
    return duplicates.filter("file_id != first_file_id").drop("content")


def dq_length_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scraped values that exceed their column's length limit in bronze or, if they fit there, in silver."""
    # Byte length is an upper bound on character length, so this cheap prefilter rules out nearly every record.
    may_exceed_limit = " OR ".join(
        f"octet_length(`{name}`) > {width}" for name, width in SILVER_WIDTHS.items()
    )
    candidates = read_table(spark, data_dir, "scraped_listings").filter(
        may_exceed_limit
    )
    cells = candidates.unpivot(
        "record_id", list(LISTING_COLUMNS), "column_name", "cell"
    )

    length = F.length(stripped("cell"))
    bronze_width, silver_width = (
        look_up(widths, F.col("column_name"))
        for widths in (BRONZE_WIDTHS, SILVER_WIDTHS)
    )
    violations = cells.filter(length > silver_width).select(
        "record_id",
        "column_name",
        F.when(length > bronze_width, "bronze").otherwise("silver").alias("layer"),
        F.when(length > bronze_width, bronze_width)
        .otherwise(silver_width)
        .alias("max_length"),
        length.alias("text_length"),
    )
    return violations.distinct()
