"""Append bronze listings to an existing star schema, enforcing length limits, unique names and foreign keys.

Every row gets an ``outcome``: too_long or no_parent if it is rejected, merged if it is a duplicate
manufacturer, otherwise loaded. ``maker_id`` and ``maker`` identify the canonical manufacturer it resolves to.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.functions.categories import standard_class, standard_drivetrain
from voltmart.functions.parsing import seats, parse_spec_columns
from voltmart.functions.text import folded, exceeds_max_length
from voltmart.operators.numbering import with_unique_id
from voltmart.plans.warehouse.load import start_load
from voltmart.plans.warehouse.star import StarSchema, read_star_schema
from voltmart.schemas import (
    INPUT_TABLES,
    MANUFACTURER_WIDTHS,
    SILVER_WIDTHS,
    VEHICLE_WIDTHS,
    conform_to_schema,
)
from voltmart.sources.storage import materialize, overwrite_table
from voltmart.sources.tables import repartition_if_small, read_table

# Output directory under ``out_dir``. It has the same layout as a data directory, so any job can read it.
CHECKED_STAR = "checked_star"
REJECTED_ROWS = "quarantine/checked_star"

_LISTING_WIDTHS = {
    name: SILVER_WIDTHS[name] for name in ("company", "model", "drivetrain", "class")
}
_LOADED = "outcome = 'loaded'"
_REJECTED = "outcome IN ('too_long', 'no_parent')"


def _with_validation_outcome(
    rows: DataFrame, widths: dict[str, int], orphaned: str = "FALSE"
) -> DataFrame:
    trimmed = rows.withColumns({name: F.trim(name) for name in widths})
    outcome = (
        F.when(exceeds_max_length(widths), "too_long")
        .when(F.expr(orphaned), "no_parent")
        .otherwise("loaded")
    )
    return trimmed.withColumn("outcome", outcome)


def _deduplicate_manufacturers(
    rows: DataFrame, id_column: str, name_column: str
) -> DataFrame:
    name_variants = (
        rows.filter(_LOADED)
        .groupBy("name_key", name_column)
        .agg(F.min(id_column).alias(id_column))
    )
    return name_variants.groupBy("name_key").agg(
        F.min(id_column).alias("maker_id"),
        F.min_by(name_column, id_column).alias("maker"),
    )


def _get_max_id(table: DataFrame, id_column: str) -> int:
    return table.agg(F.max(id_column)).first()[0] or 0


def validate_star_schema(star: StarSchema) -> StarSchema:
    """Add validation outcomes to each table. Each is materialized so Spark can split skewed keys in the next join."""
    manufacturers = _with_validation_outcome(
        star.manufacturers, MANUFACTURER_WIDTHS
    ).withColumn("name_key", folded("manufacturer_name"))
    manufacturers = manufacturers.join(
        _deduplicate_manufacturers(
            manufacturers, "manufacturer_id", "manufacturer_name"
        ),
        "name_key",
        "left",
    )
    merge_outcome = F.expr(
        f"IF({_LOADED} AND maker_id != manufacturer_id, 'merged', outcome)"
    )
    manufacturers = materialize(manufacturers.withColumn("outcome", merge_outcome))

    def validate_children(
        rows: DataFrame, parents: DataFrame, key: str, widths: dict[str, int]
    ) -> DataFrame:
        valid_parents = parents.filter(f"NOT {_REJECTED}").selectExpr(
            key, "maker_id", "maker", f"{key} AS parent"
        )
        return materialize(
            _with_validation_outcome(
                rows.join(valid_parents, key, "left"),
                widths,
                orphaned=f"{key} IS DISTINCT FROM parent",
            )
        )

    vehicles = validate_children(
        star.vehicles, manufacturers, "manufacturer_id", VEHICLE_WIDTHS
    )
    return StarSchema(
        manufacturers,
        vehicles,
        validate_children(star.specs, vehicles, "vehicle_id", {}),
    )


def validate_listings(
    bronze: DataFrame, validated_manufacturers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the bronze rows with validation outcomes, and the union of existing and new manufacturers."""
    listings = _with_validation_outcome(
        bronze, _LISTING_WIDTHS, orphaned="company IS NULL OR company = ''"
    )
    listings = listings.withColumn("name_key", folded("company"))
    existing = validated_manufacturers.filter(_LOADED).select(
        "name_key", "maker_id", "maker"
    )
    unmatched = _deduplicate_manufacturers(listings, "id", "company").join(
        existing, "name_key", "left_anti"
    )
    new_id = _get_max_id(validated_manufacturers, "manufacturer_id") + F.col("number")
    new_manufacturers = with_unique_id(unmatched, "name_key", "number").select(
        "name_key", new_id, "maker"
    )
    manufacturers = materialize(existing.union(new_manufacturers))
    return materialize(listings.join(manufacturers, "name_key", "left")), manufacturers


def append_listings(
    validated_star: StarSchema, listings: DataFrame, manufacturers: DataFrame
) -> StarSchema:
    """Return the validated star schema's loaded rows, plus one vehicle and one spec row per loaded listing."""
    numbered = with_unique_id(listings.filter(_LOADED), "id", "number")
    new_rows = materialize(
        numbered.select(
            (
                _get_max_id(validated_star.vehicles, "vehicle_id") + F.col("number")
            ).alias("vehicle_id"),
            (_get_max_id(validated_star.specs, "spec_id") + F.col("number")).alias(
                "spec_id"
            ),
            F.col("maker_id").alias("manufacturer_id"),
            F.col("model").alias("model_name"),
            standard_drivetrain().alias("drivetrain"),
            standard_class().alias("class"),
            seats().alias("seat"),
            *parse_spec_columns(),
        )
    )

    def append_new_rows(rows: DataFrame, table: str) -> DataFrame:
        return conform_to_schema(rows.filter(_LOADED), INPUT_TABLES[table]).union(
            conform_to_schema(new_rows, INPUT_TABLES[table])
        )

    return StarSchema(
        manufacturers.selectExpr(
            "maker_id AS manufacturer_id", "maker AS manufacturer_name"
        ),
        append_new_rows(
            validated_star.vehicles.withColumn("manufacturer_id", F.col("maker_id")),
            "vehicles",
        ),
        append_new_rows(validated_star.specs, "vehicle_specs"),
    )


def star_checked_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine the existing star schema with bronze listings, enforcing constraints. Returns each row's outcome.

    Name matching is case- and accent-insensitive. Rejected rows are quarantined without truncation, and
    the output is fully overwritten, so reruns are idempotent.
    """
    star_tables = ("manufacturers", "vehicles", "vehicle_specs")
    with start_load(spark, "star_checked_append", data_dir, out_dir) as load:
        root = load.warehouse.root
        validated_star = validate_star_schema(read_star_schema(spark, data_dir))
        bronze = repartition_if_small(
            read_table(spark, data_dir, "bronze_listings"), "id"
        )
        listings, manufacturers = validate_listings(
            bronze, validated_star.manufacturers
        )
        sources = dict(zip(star_tables, validated_star), bronze_listings=listings)
        for table, rows in sources.items():
            with load.log.step(table) as counts:
                counts.update(rows.groupBy("outcome").count().collect())
                rejected = rows.filter(_REJECTED).select(
                    *INPUT_TABLES[table], F.col("outcome").alias("reason")
                )
                overwrite_table(rejected, root, f"{REJECTED_ROWS}/{table}")
        with load.log.step(CHECKED_STAR) as counts:
            for table, rows in zip(
                star_tables, append_listings(validated_star, listings, manufacturers)
            ):
                counts[table] = overwrite_table(
                    rows, root, f"{CHECKED_STAR}/{table}.parquet"
                ).count()

    def select_outcomes(table: str, rows: DataFrame) -> DataFrame:
        id_column = next(iter(INPUT_TABLES[table]))
        manufacturer_expr = f"IF({_REJECTED}, NULL, maker) AS manufacturer_name"
        return rows.selectExpr(
            f"'{table}' AS source_table",
            f"{id_column} AS row_id",
            "outcome",
            manufacturer_expr,
        )

    return reduce(DataFrame.union, map(select_outcomes, sources, sources.values()))
