"""Incrementally update the brand summary from monthly deliveries without reprocessing the history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.functions.arithmetic import mean_from_sum
from voltmart.functions.calendar import month_start
from voltmart.plans.history.sightings import latest_sightings, extract_sightings
from voltmart.schemas import LISTING_KEY_COLUMNS, LISTING_KEY, PRICE_STATS, RECENCY
from voltmart.sources.batch_table import BatchTable, MergedTable
from voltmart.sources.storage import exists, resolve_output_dir, write_text_file
from voltmart.sources.tables import read_table

LATEST_PRICES = {**LISTING_KEY_COLUMNS, **RECENCY, "price_gbp": "int"}
BRAND_SUMMARY = {"company": "string", "model_count": "bigint", **PRICE_STATS}
BUCKET_TOTALS = {"bucket": "int", "price_total": "bigint", **BRAND_SUMMARY}


class IncrementalBrandSummary:
    """Maintains three tables: the latest sighting per vehicle, brand totals per bucket, and the brand summary.

    Totals are recomputed for changed buckets rather than adjusted by deltas: a replaced price may have
    been a brand's minimum or maximum, and those aggregates cannot be updated by subtraction.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._receipts = f"{root}/applied_deliveries"
        self.cars = MergedTable(
            spark, f"{root}/latest_prices", LATEST_PRICES, latest_sightings, LISTING_KEY
        )
        self.totals = BatchTable(spark, f"{root}/bucket_totals", BUCKET_TOTALS)
        self.brands = BatchTable(spark, f"{root}/brand_summary", BRAND_SUMMARY)

    def apply(self, delivery_id: str, records: DataFrame) -> None:
        """Ingest a delivery unless ``delivery_id`` was already applied, and complete any interrupted updates."""
        if not exists(self._spark, marker_path := f"{self._receipts}/{delivery_id}"):
            self.cars.add(self.cars.next_batch, extract_sightings(records))
            write_text_file(self._spark, marker_path, "")
        batch_no = self.cars.last_batch
        if not self.totals.has_batch(batch_no):
            changed_buckets = self.cars.buckets_changed(self.totals.next_batch)
            unchanged_totals = self.totals.read().filter(
                ~F.col("bucket").isin(changed_buckets)
            )
            self.totals.replace(
                batch_no,
                unchanged_totals.unionByName(self._bucket_totals(changed_buckets)),
            )
        if not self.brands.has_batch(batch_no):
            self.brands.replace(batch_no, _merge_totals(self.totals.read(), "company"))

    def _bucket_totals(self, buckets: set[int]) -> DataFrame:
        row_totals = dict.fromkeys(
            ["price_total", "min_price_gbp", "max_price_gbp"], F.col("price_gbp")
        )
        priced = self.cars.read(buckets).filter("price_gbp IS NOT NULL")
        return _merge_totals(
            priced.withColumns({"model_count": F.lit(1), **row_totals}),
            self.cars.bucket,
            "company",
        )


def _merge_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    aggregated = totals.groupBy(*keys).agg(
        F.sum("model_count").alias("model_count"),
        F.sum("price_total").alias("price_total"),
        F.min("min_price_gbp").alias("min_price_gbp"),
        F.max("max_price_gbp").alias("max_price_gbp"),
    )
    return aggregated.withColumn(
        "avg_price_gbp", mean_from_sum("price_total", "model_count")
    )


def brand_summary_incremental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply unprocessed monthly deliveries to the stored brand summary and return the summary.

    A delivery is identified by its month, row count and a checksum of its ids. Any month that has grown
    since the last run is therefore reapplied, which is safe because only the latest row per vehicle is kept.
    """
    summary = IncrementalBrandSummary(
        spark, resolve_output_dir(spark, out_dir, "brand-summary")
    )
    records = read_table(spark, data_dir, "scraped_listings").withColumn(
        "month", month_start("received_at")
    )
    id_checksum = F.sum(F.xxhash64("record_id").cast("decimal(28,0)"))
    monthly_stats = records.groupBy("month").agg(
        F.count("*"), id_checksum, F.min("record_id"), F.max("record_id")
    )
    for month, row_count, checksum, min_id, max_id in sorted(monthly_stats.collect()):
        # The id range filter is redundant, but enables data skipping, which timezone-naive timestamps do not.
        delivery = records.filter(
            f"month = DATE '{month}' AND record_id BETWEEN {min_id} AND {max_id}"
        )
        summary.apply(f"{month}_{row_count}_{checksum}", delivery)
    return summary.brands.read()
