"""Silver layer: transform raw listings into manufacturers, vehicles and typed specs."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.functions.categories import standard_class, standard_drivetrain
from voltmart.functions.parsing import (
    PriceParser,
    digit_price,
    price,
    seats,
    parse_spec_columns,
)
from voltmart.functions.text import folded, exceeds_max_length, trimmed
from voltmart.operators.numbering import with_unique_id
from voltmart.operators.skew import many_to_many_join
from voltmart.plans.warehouse.load import Load, start_load
from voltmart.plans.warehouse.star import StarSchema
from voltmart.schemas import (
    SPEC_MEASURES,
    MANUFACTURER_WIDTHS,
    SILVER_MANUFACTURER,
    SILVER_SPECS,
    SILVER_VEHICLE,
    VEHICLE_WIDTHS,
)
from voltmart.sources.storage import materialize
from voltmart.sources.tables import repartition_if_small, read_table


@dataclass(frozen=True)
class SilverRules:
    """Price parsing and matching options for a silver load."""

    digit_price: bool = False
    own_row_only: bool = False
    fold_names: bool = False

    @property
    def read_price(self) -> PriceParser:
        return digit_price if self.digit_price else price

    def job_name(self, job: str) -> str:
        """Return the run log job name, suffixed with the enabled options so a load cannot resume under other rules."""
        return "-".join(
            [job, *(option for option, enabled in asdict(self).items() if enabled)]
        )

    def comparable(self, column_name: str) -> Column:
        """Normalize a company or model name column for use as a join key. Blank values become null."""
        return folded(trimmed(column_name)) if self.fold_names else trimmed(column_name)


STANDARD = SilverRules()


def _has_company() -> Column:
    return trimmed("company").isNotNull()


def manufacturers(bronze: DataFrame, rules: SilverRules = STANDARD) -> DataFrame:
    """Deduplicate trimmed company names, keeping the first-loaded spelling, and assign surrogate keys."""
    valid_df = bronze.filter(_has_company())
    names_df = valid_df.groupBy(F.trim("company").alias("manufacturer_name")).agg(
        F.min("id").alias("first_id")
    )
    if rules.fold_names:
        name_groups = names_df.withColumn(
            "name_key", rules.comparable("manufacturer_name")
        ).groupBy("name_key")
        names_df = name_groups.agg(
            F.min_by("manufacturer_name", "first_id").alias("manufacturer_name")
        )
    return with_unique_id(names_df, "manufacturer_name", "manufacturer_id").select(
        *SILVER_MANUFACTURER.columns
    )


def vehicles(
    bronze: DataFrame, manufacturers_df: DataFrame, rules: SilverRules = STANDARD
) -> DataFrame:
    """Build one vehicle per bronze row with a company. Reusing the bronze id avoids generating a key sequence."""
    keyed_df = bronze.withColumn("name_key", rules.comparable("company"))
    return keyed_df.join(
        manufacturers_df.withColumn("name_key", rules.comparable("manufacturer_name")),
        "name_key",
    ).select(
        F.col("id").alias("vehicle_id"),
        F.col("id").alias("vehicle_row"),
        "manufacturer_id",
        "manufacturer_name",
        F.col("model").alias("model_name"),
        standard_drivetrain().alias("drivetrain"),
        standard_class().alias("class"),
        seats().alias("seat"),
    )


def specs_by_model(bronze: DataFrame, rules: SilverRules = STANDARD) -> DataFrame:
    """Join each vehicle to the specs of every bronze row with the same model name, regardless of manufacturer.

    A name shared by n rows fans out to up to n * n spec rows. Specs are parsed before the join, once per bronze row.
    """
    model_key = rules.comparable("model").alias("model")
    vehicles_df = bronze.filter(_has_company()).select(
        F.col("id").alias("vehicle_id"), model_key
    )
    specs_df = bronze.select(
        F.col("id").alias("spec_row"), model_key, *parse_spec_columns(rules.read_price)
    )
    return many_to_many_join(
        vehicles_df, specs_df, "model", "vehicle_id", "spec_row", match_id="spec_id"
    )


def specs_by_row(bronze: DataFrame, rules: SilverRules = STANDARD) -> DataFrame:
    """Parse each vehicle's specs from its own bronze row, with no join or fan-out."""
    id_columns = (
        F.col("id").alias(name) for name in ("spec_id", "vehicle_id", "spec_row")
    )
    return bronze.filter(_has_company()).select(
        *id_columns, "company", "model", *parse_spec_columns(rules.read_price)
    )


def load_silver(
    load: Load, bronze: DataFrame, rules: SilverRules = STANDARD
) -> StarSchema:
    """Overwrite the three silver tables, parent tables first, and return the persisted star schema.

    Names that exceed their declared width are not truncated, but are counted in the run log as ``rows_too_long``.
    """
    build_specs = specs_by_row if rules.own_row_only else specs_by_model
    manufacturer_overflows, vehicle_overflows = (
        F.count_if(exceeds_max_length(widths))
        for widths in (MANUFACTURER_WIDTHS, VEHICLE_WIDTHS)
    )
    manufacturers_df = load.replace(
        SILVER_MANUFACTURER,
        lambda: manufacturers(bronze, rules),
        rows_too_long=manufacturer_overflows,
    )
    valid_count = bronze.filter(_has_company()).count()
    vehicles_df = load.replace(
        SILVER_VEHICLE,
        lambda: vehicles(bronze, manufacturers_df, rules),
        valid_count,
        rows_too_long=vehicle_overflows,
    )
    specs_df = load.replace(
        SILVER_SPECS, lambda: build_specs(repartition_if_small(bronze, "id"), rules)
    )
    return StarSchema(manufacturers_df, vehicles_df, specs_df)


def _run_load(
    spark: SparkSession,
    job: str,
    data_dir: str,
    out_dir: str | None,
    rules: SilverRules,
) -> DataFrame:
    with start_load(spark, job, data_dir, out_dir) as load:
        star_schema = load_silver(
            load, read_table(spark, data_dir, "bronze_listings"), rules
        )
    return star_schema.facts().selectExpr(
        "vehicle_id AS vehicle_row",
        "spec_row",
        "manufacturer_name",
        "model_name",
        *SPEC_MEASURES,
    )


def silver_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the star schema from bronze, joining specs on model name. Return the persisted specs."""
    return _run_load(spark, "silver_load", data_dir, out_dir, STANDARD)


def silver_load_digit_price(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the same tables as ``silver_load``, but parse prices by stripping all non-digit characters."""
    return _run_load(
        spark,
        "silver_load_digit_price",
        data_dir,
        out_dir,
        SilverRules(digit_price=True),
    )


def silver_load_folded_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the same tables as ``silver_load``, but with case- and accent-insensitive company and model matching.

    This mirrors the default collation of many SQL databases, so it suits a warehouse migrated from one.
    """
    return _run_load(
        spark,
        "silver_load_folded_names",
        data_dir,
        out_dir,
        SilverRules(fold_names=True),
    )


def silver_manufacturers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manufacturer dimension: one row per distinct company name in bronze, with a surrogate key."""
    return manufacturers(read_table(spark, data_dir, "bronze_listings"))


def silver_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vehicle dimension: each listing with its manufacturer and standardized drivetrain, class and seats."""
    bronze = read_table(spark, data_dir, "bronze_listings")
    return vehicles(bronze, materialize(manufacturers(bronze)))


def silver_specs_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build typed specs without join duplicates: one row per vehicle, parsed from its own bronze row."""
    return specs_by_row(
        repartition_if_small(read_table(spark, data_dir, "bronze_listings"), "id")
    ).select(
        F.col("vehicle_id").alias("vehicle_row"),
        F.trim("company").alias("manufacturer_name"),
        F.col("model").alias("model_name"),
        *SPEC_MEASURES,
    )
