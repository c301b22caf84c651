"""Streaming market metrics over scraped records, supporting out-of-order and arbitrarily late data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.functions.arithmetic import mean_from_sum, positive_ratio
from voltmart.functions.calendar import day_of
from voltmart.functions.metrics import metric, is_plausible_offer
from voltmart.functions.parsing import figure
from voltmart.functions.text import stripped
from voltmart.operators.ranking import rank_top_n, first_per_group, latest_rows
from voltmart.operators.timelines import merge_spells
from voltmart.plans.history.sightings import (
    select_with_listing_key,
    latest_sightings,
    scraped_price,
    extract_sightings,
)
from voltmart.plans.warehouse.views import RANKING_LENGTH
from voltmart.schemas import (
    LISTING_KEY_COLUMNS,
    LISTING_KEY,
    PRICE_STATS,
    RECENCY,
    VALUE_MEASURES,
)
from voltmart.sources.batch_table import BatchTable, MergedTable
from voltmart.sources.tables import stream_table
from voltmart.streaming.batches import (
    append_unseen_records,
    run_batches,
    resolve_stream_dir,
)

# Minimum percentage below a car's peak price that counts as a price drop.
DROP_PERCENT = 5

# A car is considered delisted when the gap between observations exceeds this many days.
SPELL_GAP_DAYS = 14

DAILY_TOTALS = {
    "company": "string",
    "scrape_date": "date",
    "records": "bigint",
    "priced_records": "bigint",
    "price_total": "bigint",
    **PRICE_STATS,
}
PRICE_PEAKS = {
    **LISTING_KEY_COLUMNS,
    **RECENCY,
    "price_gbp": "int",
    "peak_price_gbp": "int",
}
PRICE_DROPS = {
    **LISTING_KEY_COLUMNS,
    "scraped_at": "timestamp_ntz",
    "price_gbp": "int",
    "peak_price_gbp": "int",
    "drop_percent": "decimal(5,2)",
}
LATEST_OFFERS = {
    **LISTING_KEY_COLUMNS,
    **RECENCY,
    "price_gbp": "int",
    "range_miles": "int",
}
VALUE_RANKING = {"place": "int", **LISTING_KEY_COLUMNS, **VALUE_MEASURES}
SPELLS = {
    **LISTING_KEY_COLUMNS,
    "first_seen": "timestamp_ntz",
    "last_seen": "timestamp_ntz",
    "sightings": "bigint",
}


def _aggregate_daily_totals(rows: DataFrame) -> DataFrame:
    totals_df = rows.groupBy("company", "scrape_date").agg(
        *(
            F.sum(name).alias(name)
            for name in ("records", "priced_records", "price_total")
        ),
        F.min("min_price_gbp").alias("min_price_gbp"),
        F.max("max_price_gbp").alias("max_price_gbp"),
    )
    return totals_df.withColumn(
        "avg_price_gbp", mean_from_sum("price_total", "priced_records")
    )


def stream_daily_brand_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily record counts and price statistics per brand. Late records count toward their scrape date."""
    stream_dir = resolve_stream_dir(spark, out_dir, "daily_prices")
    dedup_table = BatchTable(
        spark,
        f"{stream_dir}/counted_records",
        {**RECENCY, "company": "string", "price_gbp": "int"},
    )
    daily_totals_table = MergedTable(
        spark,
        f"{stream_dir}/daily_brand_prices",
        DAILY_TOTALS,
        _aggregate_daily_totals,
        ["scrape_date"],
    )

    def process_batch(records_df: DataFrame, batch_id: int) -> None:
        partial_totals_df = append_unseen_records(
            dedup_table, batch_id, records_df
        ).select(
            "company",
            day_of("scraped_at").alias("scrape_date"),
            F.lit(1).alias("records"),
            F.col("price_gbp").isNotNull().cast("int").alias("priced_records"),
            *(
                F.col("price_gbp").alias(name)
                for name in ("price_total", "min_price_gbp", "max_price_gbp")
            ),
        )
        daily_totals_table.add(batch_id, partial_totals_df)

    stream_df = stream_table(spark, data_dir, "scraped_listings")
    prices_df = stream_df.select(
        *RECENCY, stripped("company").alias("company"), scraped_price()
    )
    run_batches(prices_df.filter("company IS NOT NULL"), stream_dir, process_batch)
    return daily_totals_table.read().drop("price_total")


def _merge_peak_prices(rows: DataFrame) -> DataFrame:
    return latest_sightings(rows, peak_price_gbp=F.max("peak_price_gbp"))


def _with_price_drop(prices_df: DataFrame) -> DataFrame:
    """Add ``drop_percent``, which is null if the drop from the peak price is less than ``DROP_PERCENT``."""
    scaled_drop_sql = "(peak_price_gbp - price_gbp) * 100L"
    meets_threshold = F.expr(f"{scaled_drop_sql} >= peak_price_gbp * {DROP_PERCENT}L")
    drop_percent = positive_ratio(
        scaled_drop_sql, "peak_price_gbp", scale=2, precision=5
    )
    return prices_df.withColumn("drop_percent", F.when(meets_threshold, drop_percent))


def stream_price_drops(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track cars whose latest price is at least 5% below their peak, removing those whose price recovers.

    Each batch appends an upsert or a tombstone for every car it contains and leaves other cars untouched.
    """
    stream_dir = resolve_stream_dir(spark, out_dir, "price_drops")
    peaks_table = MergedTable(
        spark, f"{stream_dir}/price_peaks", PRICE_PEAKS, _merge_peak_prices, LISTING_KEY
    )
    merge_fn = partial(latest_rows, keys=LISTING_KEY, order=["batch_no"])
    columns = {**PRICE_DROPS, "batch_no": "bigint"}
    drops_table = MergedTable(
        spark,
        f"{stream_dir}/price_drops",
        columns,
        merge_fn,
        LISTING_KEY,
        "drop_percent IS NOT NULL",
    )

    def process_batch(observations_df: DataFrame, batch_id: int) -> None:
        peaks_table.add(
            batch_id, observations_df.withColumn("peak_price_gbp", F.col("price_gbp"))
        )
        drops_table.add(
            batch_id,
            _with_price_drop(peaks_table.read_changed(observations_df)).withColumn(
                "batch_no", F.lit(batch_id)
            ),
        )

    run_batches(
        extract_sightings(stream_table(spark, data_dir, "scraped_listings")).filter(
            "price_gbp > 0"
        ),
        stream_dir,
        process_batch,
    )
    return drops_table.read().drop("batch_no")


def stream_current_top_value(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the top 20 cars by value score, using each car's latest offer if it is plausible.

    Every car's latest offer is stored, because any car may move up when a ranked car's price rises.
    Each bucket keeps its own top 20 and is fully re-ranked only when a batch contains one of those cars.
    """
    stream_dir = resolve_stream_dir(spark, out_dir, "top_value")
    offers_table = MergedTable(
        spark,
        f"{stream_dir}/latest_offers",
        LATEST_OFFERS,
        latest_sightings,
        LISTING_KEY,
    )
    bucket_top_table = BatchTable(spark, f"{stream_dir}/bucket_leaders", LATEST_OFFERS)
    ranking_table = BatchTable(spark, f"{stream_dir}/top_value", VALUE_RANKING)
    sort_order = [F.desc("value_score"), *LISTING_KEY]

    def process_batch(observations_df: DataFrame, batch_id: int) -> None:
        offers_table.add(batch_id, observations_df)
        stale_buckets = offers_table.buckets_of(
            observations_df.join(
                bucket_top_table.read(), list(LISTING_KEY), "left_semi"
            )
        )
        incremental_df = (
            bucket_top_table.read()
            .unionByName(offers_table.read_changed(observations_df))
            .filter(~offers_table.bucket.isin(stale_buckets))
        )
        offers_df = incremental_df.unionByName(offers_table.read(stale_buckets)).filter(
            is_plausible_offer()
        )
        offers_df = offers_df.select("*", offers_table.bucket, metric("value_score"))
        bucket_top_table.replace(
            batch_id, first_per_group(offers_df, ["bucket"], sort_order, RANKING_LENGTH)
        )
        candidates_df = bucket_top_table.read().select("*", metric("value_score"))
        ranking_table.replace(
            batch_id, rank_top_n(candidates_df, sort_order, RANKING_LENGTH)
        )

    stream_df = stream_table(spark, data_dir, "scraped_listings")
    run_batches(
        extract_sightings(stream_df, figure("range_raw").alias("range_miles")),
        stream_dir,
        process_batch,
    )
    return ranking_table.read()


def stream_listing_spells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each car's observations into spells (periods on sale). A late observation can merge two spells."""
    stream_dir = resolve_stream_dir(spark, out_dir, "listing_spells")
    dedup_table = BatchTable(
        spark, f"{stream_dir}/counted_sightings", {**LISTING_KEY_COLUMNS, **RECENCY}
    )
    merge_fn = partial(merge_spells, keys=LISTING_KEY, gap_days=SPELL_GAP_DAYS)
    spells_table = MergedTable(
        spark, f"{stream_dir}/spells", SPELLS, merge_fn, LISTING_KEY
    )

    def process_batch(observations_df: DataFrame, batch_id: int) -> None:
        initial_spell_columns = {
            "first_seen": F.col("scraped_at"),
            "last_seen": F.col("scraped_at"),
            "sightings": F.lit(1),
        }
        spells_table.add(
            batch_id,
            append_unseen_records(dedup_table, batch_id, observations_df).withColumns(
                initial_spell_columns
            ),
        )

    run_batches(
        select_with_listing_key(
            stream_table(spark, data_dir, "scraped_listings"), *RECENCY
        ),
        stream_dir,
        process_batch,
    )
    return spells_table.read()
