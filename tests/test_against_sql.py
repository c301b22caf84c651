"""Test that every job expressible in SQL returns the same rows and schema as its reference query in DuckDB."""

import pytest

from tests.awkward import build_small_tables
from tests.support import assert_matches_sql, append_input_tables
from voltmart.plans.history import backfill, deliveries, master_records, merges, prices
from voltmart.plans.history import plain_sql as history_sql
from voltmart.plans.market import dashboard, identity, rankings
from voltmart.plans.market import plain_sql as market_sql
from voltmart.plans.quality import drift, fanout, loaded_star, raw_values, scraping
from voltmart.plans.quality import plain_sql as quality_sql
from voltmart.plans.warehouse import (
    bronze,
    checked_append,
    gold,
    refresh,
    silver,
    views,
)
from voltmart.plans.warehouse import plain_sql as warehouse_sql
from voltmart.streaming import ingest, live_market
from voltmart.streaming import plain_sql as streaming_sql

EXPECTED_SQL_BY_JOB = {
    bronze.csv_export_roundtrip: warehouse_sql.CSV_EXPORT_ROUNDTRIP,
    checked_append.star_checked_append: warehouse_sql.STAR_CHECKED_APPEND,
    gold.gold_load: warehouse_sql.GOLD_LOAD,
    refresh.warehouse_restart_after_stop: warehouse_sql.WAREHOUSE_RESTART_AFTER_STOP,
    refresh.warehouse_rebuild_by_row: warehouse_sql.WAREHOUSE_REBUILD_BY_ROW,
    silver.silver_load: warehouse_sql.SILVER_LOAD,
    silver.silver_load_digit_price: warehouse_sql.SILVER_LOAD_DIGIT_PRICE,
    silver.silver_load_folded_names: warehouse_sql.SILVER_LOAD_FOLDED_NAMES,
    silver.silver_specs_by_row: warehouse_sql.SILVER_SPECS_BY_ROW,
    views.publish_gold_views: warehouse_sql.PUBLISH_GOLD_VIEWS,
    views.vw_top_value_evs: warehouse_sql.VW_TOP_VALUE_EVS,
    views.vw_best_price_per_kwh: warehouse_sql.VW_BEST_PRICE_PER_KWH,
    views.vw_top_performance: warehouse_sql.VW_TOP_PERFORMANCE,
    views.vw_best_efficiency: warehouse_sql.VW_BEST_EFFICIENCY,
    views.vw_range_vs_price: warehouse_sql.VW_RANGE_VS_PRICE,
    views.vw_top_charging_vehicles: warehouse_sql.VW_TOP_CHARGING_VEHICLES,
    views.vw_cheapest_evs: warehouse_sql.VW_CHEAPEST_EVS,
    views.vw_premium_evs: warehouse_sql.VW_PREMIUM_EVS,
    views.vw_brand_averages: warehouse_sql.VW_BRAND_AVERAGES,
    views.vw_best_price_per_weight: warehouse_sql.VW_BEST_PRICE_PER_WEIGHT,
    views.vw_ev_analytics: warehouse_sql.VW_EV_ANALYTICS,
    fanout.dq_model_fanout: quality_sql.DQ_MODEL_FANOUT,
    fanout.layer_row_reconciliation: quality_sql.LAYER_ROW_RECONCILIATION,
    fanout.brand_summary_fanout_bias: quality_sql.BRAND_SUMMARY_FANOUT_BIAS,
    loaded_star.post_load_validation: quality_sql.POST_LOAD_VALIDATION,
    loaded_star.dq_orphans: quality_sql.DQ_ORPHANS,
    loaded_star.dq_unique_manufacturers: quality_sql.DQ_UNIQUE_MANUFACTURERS,
    loaded_star.dq_price_per_mile_mismatch: quality_sql.DQ_PRICE_PER_MILE_MISMATCH,
    loaded_star.dq_spec_bounds: quality_sql.DQ_SPEC_BOUNDS,
    loaded_star.layer_preview: quality_sql.LAYER_PREVIEW,
    drift.load_drift_check: quality_sql.LOAD_DRIFT_CHECK,
    raw_values.dq_parse_failures: quality_sql.DQ_PARSE_FAILURES,
    raw_values.dq_value_shapes: quality_sql.DQ_VALUE_SHAPES,
    raw_values.dq_duplicate_listings: quality_sql.DQ_DUPLICATE_LISTINGS,
    raw_values.dq_price_rule_disagreements: quality_sql.DQ_PRICE_RULE_DISAGREEMENTS,
    raw_values.dq_unmapped_categories: quality_sql.DQ_UNMAPPED_CATEGORIES,
    scraping.dq_length_limits: quality_sql.DQ_LENGTH_LIMITS,
    scraping.dq_resent_files: quality_sql.DQ_RESENT_FILES,
    dashboard.market_cube: market_sql.MARKET_CUBE,
    dashboard.range_price_density: market_sql.RANGE_PRICE_DENSITY,
    dashboard.range_price_trend: market_sql.RANGE_PRICE_TREND,
    identity.brand_summary_folded_names: market_sql.BRAND_SUMMARY_FOLDED_NAMES,
    rankings.top_value_per_class: market_sql.TOP_VALUE_PER_CLASS,
    rankings.range_price_frontier: market_sql.RANGE_PRICE_FRONTIER,
    rankings.vehicle_class_scorecard: market_sql.VEHICLE_CLASS_SCORECARD,
    backfill.bronze_daily_backfill: history_sql.BRONZE_DAILY_BACKFILL,
    deliveries.brand_summary_incremental: history_sql.BRAND_SUMMARY_INCREMENTAL,
    master_records.vehicle_master_records: history_sql.VEHICLE_MASTER_RECORDS,
    merges.listings_upsert: history_sql.LISTINGS_UPSERT,
    merges.manufacturer_dimension_merge: history_sql.MANUFACTURER_DIMENSION_MERGE,
    prices.price_history_versions: history_sql.PRICE_HISTORY_VERSIONS,
    prices.weekly_listing_changes: history_sql.WEEKLY_LISTING_CHANGES,
    prices.brand_price_index: history_sql.BRAND_PRICE_INDEX,
    ingest.stream_silver_listings: streaming_sql.STREAM_SILVER_LISTINGS,
    live_market.stream_daily_brand_prices: streaming_sql.STREAM_DAILY_BRAND_PRICES,
    live_market.stream_price_drops: streaming_sql.STREAM_PRICE_DROPS,
    live_market.stream_current_top_value: streaming_sql.STREAM_CURRENT_TOP_VALUE,
    live_market.stream_listing_spells: streaming_sql.STREAM_LISTING_SPELLS,
}


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), EXPECTED_SQL_BY_JOB[job], data_dir)


@pytest.mark.parametrize(
    "job", [job for job in EXPECTED_SQL_BY_JOB if " 20 " in job.__doc__]
)
def test_ranking_returns_all_eligible_rows_when_below_limit(spark, tmp_path, job):
    data_dir = append_input_tables(tmp_path, **build_small_tables())
    ranking_df = job(spark, data_dir)
    assert_matches_sql(ranking_df, EXPECTED_SQL_BY_JOB[job], data_dir)
    assert 0 < ranking_df.count() < views.RANKING_LENGTH
