"""Measure how fan-out from joining specs on model name affects row counts and averages, without running the join.

Join cardinality is a product of per-key counts, so these reports scale linearly with the bronze table even
when the silver load would be quadratic. They can be run beforehand to check that the load is safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltmart.functions.arithmetic import mean_from_sum
from voltmart.functions.parsing import price
from voltmart.functions.text import ColumnOrName, trimmed
from voltmart.operators.skew import build_preaggregation_filter
from voltmart.sources.tables import read_table


def _read_offer_totals(
    spark: SparkSession, data_dir: str, gather_by: Sequence[Column] = ()
) -> DataFrame:
    """Return ``listed``, ``priced`` and ``price_total`` per company and model, either of which may be null.

    With ``gather_by``, the result is repartitioned by those keys and an offer may span several rows of partial totals.
    """
    rows = read_table(spark, data_dir, "bronze_listings").select(
        trimmed("company").alias("company"),
        trimmed("model").alias("model"),
        price().alias("price"),
    )
    return (
        _repartition_offers(rows, gather_by) if gather_by else _aggregate_offers(rows)
    )


def _aggregate_offers(rows: DataFrame) -> DataFrame:
    return rows.groupBy("company", "model").agg(
        F.count("*").alias("listed"),
        F.count("price").alias("priced"),
        F.sum("price").alias("price_total"),
    )


def _repartition_offers(rows: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Return partial offer totals repartitioned by ``keys``. Only hot keys are pre-aggregated, in an extra shuffle."""
    offers = rows.selectExpr(
        "company",
        "model",
        "1L AS listed",
        "bigint(price IS NOT NULL) AS priced",
        "bigint(price) AS price_total",
    )
    is_hot_key = build_preaggregation_filter(rows, *keys)
    if is_hot_key is not None:
        offers = offers.filter(~is_hot_key).unionByName(
            _aggregate_offers(rows.filter(is_hot_key))
        )
    return offers.repartition(*keys)


def _with_match_totals(
    offers: DataFrame, keys: Sequence[ColumnOrName] = ("model",)
) -> DataFrame:
    """Add ``matched_<total>`` columns that sum each total over all rows with the same model.

    A hot model's window processes one row per company, regardless of its listing count. Null models
    never match, so ``keys`` may partition their rows further.
    """
    model_window = Window.partitionBy(*keys)

    def sum_over_model(name: str) -> Column:
        return F.when(
            F.col("model").isNotNull(), F.sum(name).over(model_window)
        ).otherwise(0)

    return offers.withColumns(
        {
            f"matched_{name}": sum_over_model(name)
            for name in ("listed", "priced", "price_total")
        }
    )


def _vehicle_row_count() -> Column:
    return F.when(F.col("company").isNotNull(), F.col("listed")).otherwise(0)


def dq_model_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which model names cause join fan-out, and how many resulting rows get another manufacturer's specs."""
    models = (
        _read_offer_totals(spark, data_dir)
        .filter("model IS NOT NULL")
        .groupBy(F.col("model").alias("model_name"))
    )
    spec_rows = F.sum("listed") * F.sum(_vehicle_row_count())
    return models.agg(
        F.sum("listed").alias("bronze_rows"),
        F.sum(_vehicle_row_count()).alias("vehicle_rows"),
        F.count("company").alias("companies"),
        spec_rows.alias("spec_rows"),
        (spec_rows - F.sum(_vehicle_row_count() * F.col("listed"))).alias(
            "foreign_spec_rows"
        ),
    ).filter("bronze_rows > 1")


def layer_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per company from bronze to the brand summary, to locate dropped rows and fan-out."""
    # Null models need not be co-located, so partition them by company.
    keys = (F.col("model"), F.when(F.col("model").isNull(), F.col("company")))
    offers = _with_match_totals(
        _read_offer_totals(spark, data_dir, gather_by=keys), keys
    ).withColumn("vehicles", _vehicle_row_count())
    return offers.groupBy(F.coalesce("company", F.lit("")).alias("company")).agg(
        F.sum("listed").alias("bronze_rows"),
        F.sum("vehicles").alias("vehicle_rows"),
        F.sum(F.when(F.col("model").isNull(), F.col("vehicles")).otherwise(0)).alias(
            "vehicles_without_specs"
        ),
        F.sum(F.col("vehicles") * F.col("matched_listed")).alias("spec_rows"),
        F.sum(F.col("vehicles") * F.col("matched_priced")).alias("priced_spec_rows"),
    )


def brand_summary_fanout_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each brand's priced row count and mean price before and after the join on model name."""
    offers = _with_match_totals(_read_offer_totals(spark, data_dir)).filter(
        "company IS NOT NULL"
    )
    joined_count = "sum(listed * matched_priced)"
    joined_total = "sum(cast(listed AS decimal(15,0)) * matched_price_total)"
    brands = offers.groupBy(F.col("company").alias("manufacturer_name")).agg(
        F.sum("priced").alias("own_count"),
        mean_from_sum("sum(price_total)", "sum(priced)").alias("own_avg_price"),
        F.expr(joined_count).alias("joined_count"),
        mean_from_sum(joined_total, joined_count).alias("joined_avg_price"),
    )
    return brands.withColumn(
        "price_bias", F.col("joined_avg_price") - F.col("own_avg_price")
    )
