"""Schemas of the input and warehouse tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

Columns = dict[str, str]

# Fields of a scraped listing, in CSV header order.
LISTING_COLUMNS = (
    "company",
    "model",
    "drivetrain",
    "class",
    "seat",
    "price_raw",
    "range_raw",
    "efficiency",
    "weight",
    "zero_to_sixty",
    "one_stop_range",
    "battery",
    "rapidcharge",
    "towing",
    "boot_space",
    "price_range",
)
LISTING: Columns = dict.fromkeys(LISTING_COLUMNS, "string")

# Declared widths of the string columns, in characters. Two columns are narrower in silver than in bronze.
BRONZE_WIDTHS = dict.fromkeys(LISTING_COLUMNS, 50) | {
    "company": 100,
    "model": 200,
    "drivetrain": 100,
    "class": 100,
    "seat": 20,
}
SILVER_WIDTHS = BRONZE_WIDTHS | {"drivetrain": 50, "class": 50}
MANUFACTURER_WIDTHS = {"manufacturer_name": 100}
VEHICLE_WIDTHS = {"model_name": 200, "drivetrain": 50, "class": 50}

# The source site has no vehicle id, so these two fields form the natural key.
LISTING_KEY = ("company", "model")
LISTING_KEY_COLUMNS: Columns = dict.fromkeys(LISTING_KEY, "string")

# Ordering columns for a vehicle's scraped records: the record that sorts highest is the latest.
RECENCY: Columns = {"scraped_at": "timestamp_ntz", "record_id": "bigint"}

SPEC_MEASURES: Columns = {
    "range_miles": "int",
    "efficiency_whpm": "int",
    "weight_kg": "int",
    "zero_to_sixty_sec": "decimal(4,2)",
    "one_stop_range_miles": "int",
    "battery_kwh": "decimal(5,2)",
    "rapidcharge_kw": "int",
    "towing_kg": "int",
    "boot_space_liters": "int",
    "price_per_mile": "int",
    "price_gbp": "int",
}
MANUFACTURER: Columns = {"manufacturer_id": "bigint", "manufacturer_name": "string"}
VEHICLE_DETAILS: Columns = {
    "model_name": "string",
    "drivetrain": "string",
    "class": "string",
    "seat": "int",
}
VEHICLE: Columns = {
    "vehicle_id": "bigint",
    "manufacturer_id": "bigint",
    **VEHICLE_DETAILS,
}

# Gold drops the one-stop range and recomputes price per mile instead of using the source site's value.
GOLD_MEASURES: Columns = {
    name: SPEC_MEASURES[name]
    for name in (
        "range_miles",
        "battery_kwh",
        "efficiency_whpm",
        "zero_to_sixty_sec",
        "weight_kg",
        "rapidcharge_kw",
        "towing_kg",
        "boot_space_liters",
        "price_gbp",
    )
}
METRICS: Columns = {
    "price_per_kwh": "decimal(10,2)",
    "price_per_mile": "decimal(10,2)",
    "value_score": "decimal(10,4)",
    "performance_score": "decimal(10,4)",
    "efficiency_score": "decimal(10,4)",
    "charging_score": "decimal(10,4)",
    "price_per_weight": "decimal(10,4)",
}
ANALYTICS: Columns = {
    "manufacturer_name": "string",
    **VEHICLE_DETAILS,
    **GOLD_MEASURES,
    **METRICS,
}
BRAND_AVERAGES: Columns = {
    "manufacturer_name": "string",
    "model_count": "bigint",
    "avg_price_gbp": "decimal(10,2)",
    "avg_range_miles": "decimal(10,2)",
    "avg_battery_kwh": "decimal(10,2)",
    "avg_efficiency_whpm": "decimal(10,2)",
    "avg_zero_to_sixty_sec": "decimal(10,2)",
    "min_price_gbp": "int",
    "max_price_gbp": "int",
}
VALUE_MEASURES: Columns = {
    name: ANALYTICS[name] for name in ("price_gbp", "range_miles", "value_score")
}
PRICE_STATS: Columns = {
    "avg_price_gbp": "decimal(12,2)",
    "min_price_gbp": "int",
    "max_price_gbp": "int",
}

INPUT_TABLES: dict[str, Columns] = {
    "listing_pages": {
        "page_id": "bigint",
        "url": "string",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "html": "string",
    },
    "scrape_files": {
        "file_id": "bigint",
        "file_name": "string",
        "written_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "scraped_listings": {
        "record_id": "bigint",
        "scraped_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **LISTING,
    },
    "bronze_listings": {"id": "bigint", **LISTING},
    "manufacturers": MANUFACTURER,
    "vehicles": VEHICLE,
    "vehicle_specs": {"spec_id": "bigint", "vehicle_id": "bigint", **SPEC_MEASURES},
}

RUN_LOG: Columns = {
    "attempt": "string",
    "job": "string",
    "source": "string",
    "logged_at": "timestamp",
    "step": "string",
    "event": "string",
    "counts": "map<string,bigint>",
    "error": "string",
}


@dataclass(frozen=True)
class Table:
    """A warehouse table definition: its name, schema and the layer that determines its namespace."""

    layer: str
    name: str
    columns: Columns

    def folder(self, root: str) -> str:
        return f"{root}/{self.layer}/{self.name}"


LAYERS = ("bronze", "silver", "gold")
BRONZE = Table(
    "bronze",
    "bronze",
    {"id": "bigint", "file_id": "bigint", "row_no": "int", **LISTING},
)
BRONZE_FILES = Table(
    "bronze",
    "bronze_files",
    {
        "file_id": "bigint",
        "file_name": "string",
        "status": "string",
        "reason": "string",
        "missing_columns": "string",
        "extra_columns": "string",
        "record_count": "bigint",
        "short_records": "bigint",
    },
)
SILVER_MANUFACTURER = Table("silver", "silver_manufacturer", MANUFACTURER)
SILVER_VEHICLE = Table("silver", "silver_vehicle", VEHICLE)
SILVER_SPECS = Table(
    "silver",
    "silver_specs",
    {
        "spec_id": "bigint",
        "vehicle_id": "bigint",
        "spec_row": "bigint",
        **SPEC_MEASURES,
    },
)
GOLD_EV_SUMMARY = Table(
    "gold", "gold_ev_summary", {"ev_id": "bigint", "spec_id": "bigint", **ANALYTICS}
)
GOLD_BRAND_SUMMARY = Table(
    "gold", "gold_brand_summary", {"brand_id": "bigint", **BRAND_AVERAGES}
)
LAYER_TABLES = (
    BRONZE,
    SILVER_MANUFACTURER,
    SILVER_VEHICLE,
    SILVER_SPECS,
    GOLD_EV_SUMMARY,
    GOLD_BRAND_SUMMARY,
)


def to_ddl(columns: Columns) -> str:
    """Format a schema as a DDL string for ``CREATE TABLE`` and DataFrame readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select and cast ``columns`` from ``df`` in order, filling missing columns with null and dropping extras."""
    existing_columns = set(df.columns)
    source_exprs = {
        name: f"`{name}`" if name in existing_columns else "NULL" for name in columns
    }
    return df.selectExpr(
        *(
            f"CAST({source_exprs[name]} AS {data_type}) AS `{name}`"
            for name, data_type in columns.items()
        )
    )
