"""Test the physical plan properties that the jobs rely on at scale."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import get_final_plan, append_input_tables, settings
from voltmart.plans.history.master_records import master_records
from voltmart.plans.history.prices import brand_price_index, weekly_listing_changes
from voltmart.plans.market.dashboard import (
    CUBE_DIMENSIONS,
    dashboard_sample,
    market_cube,
)
from voltmart.plans.market.identity import manufacturer_alias_match, vehicle_twin_groups
from voltmart.plans.market.rankings import (
    range_price_frontier,
    top_value_per_class,
    vehicle_class_scorecard,
)
from voltmart.plans.quality.fanout import (
    brand_summary_fanout_bias,
    dq_model_fanout,
    layer_row_reconciliation,
)
from voltmart.plans.quality.loaded_star import (
    dq_orphans,
    dq_spec_bounds,
    dq_unique_manufacturers,
    find_orphans,
)
from voltmart.plans.quality.scraping import (
    csv_file_validation,
    selector_coverage_daily,
    spec_label_report,
)
from voltmart.plans.warehouse.bronze import bronze_load
from voltmart.plans.warehouse.silver import silver_specs_by_row, silver_vehicles
from voltmart.plans.warehouse.star import StarSchema
from voltmart.plans.warehouse.views import vw_cheapest_evs, vw_ev_analytics
from voltmart.sources.tables import read_table
from voltmart.streaming.ingest import stream_csv_bronze_load


def test_ranking_prunes_columns_pushes_down_filters_and_avoids_global_sort(
    spark, sample_dir
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_final_plan(vw_cheapest_evs(spark, sample_dir))
    assert "TakeOrderedAndProject(limit=20" in plan
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(price_gbp,0\)", plan)
    assert "weight_kg" not in plan and "drivetrain" not in plan


@pytest.mark.parametrize("job", [top_value_per_class, dashboard_sample])
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, job):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_final_plan(job(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "job", [csv_file_validation, silver_specs_by_row, dq_spec_bounds]
)
def test_row_level_jobs_require_no_shuffle(spark, sample_dir, job):
    assert "ENSURE_REQUIREMENTS" not in get_final_plan(job(spark, sample_dir))


@pytest.mark.parametrize(
    "job",
    [
        selector_coverage_daily,
        spec_label_report,
        dq_model_fanout,
        layer_row_reconciliation,
        brand_summary_fanout_bias,
    ],
)
def test_reports_use_single_scan_and_no_joins(spark, sample_dir, job):
    plan = get_final_plan(job(spark, sample_dir))
    assert plan.count("FileScan") == 1 and "Join" not in plan


@pytest.mark.parametrize("job", [bronze_load, stream_csv_bronze_load])
def test_csv_text_is_parsed_once_and_never_shuffled(
    spark, sample_dir, monkeypatch, job
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        job(spark, sample_dir)
    (csv_text_plan,) = [plan for plan in plans if "csv_text" in plan]
    assert csv_text_plan.count("MapInArrow") == "".join(plans).count("MapInArrow") == 1
    assert "Exchange" not in csv_text_plan


def test_master_record_voting_uses_single_shuffle(spark, sample_dir):
    plan = get_final_plan(
        master_records(read_table(spark, sample_dir, "scraped_listings"))
    )
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 2)


def test_master_records_preaggregate_hot_vehicles(spark, awkward_dir, as_if_large):
    plan = get_final_plan(
        master_records(read_table(spark, awkward_dir, "scraped_listings"))
    )
    assert plan.count("REPARTITION_BY_COL") == 1
    assert re.search(
        r"Exchange hashpartitioning\(company#\d+, model#\d+, figure#\d+, value#", plan
    )


def test_cube_sorts_model_names_once_and_excludes_them_from_subtotal_shuffle(
    spark, sample_dir
):
    plan = get_final_plan(market_cube(spark, sample_dir))
    (subtotal_keys,) = re.findall(
        r"Exchange hashpartitioning(.*spark_grouping_id.*)", plan
    )
    assert re.findall(r"(\w+)#", subtotal_keys) == [
        *CUBE_DIMENSIONS,
        "spark_grouping_id",
    ]
    assert plan.count("Sort [model_name") == 1


def test_cube_distributes_null_model_names_across_partitions(spark, sample_dir):
    (shuffle_keys,) = re.findall(
        r"Exchange hashpartitioning\(model_name.*",
        get_final_plan(market_cube(spark, sample_dir)),
    )
    assert "isnull(model_name" in shuffle_keys and "manufacturer_name" in shuffle_keys


def test_reconciliation_shuffles_model_names_once(spark, sample_dir):
    plan = get_final_plan(layer_row_reconciliation(spark, sample_dir))
    assert len(re.findall(r"Exchange hashpartitioning.*model#", plan)) == 1


def test_reconciliation_preaggregates_hot_models(spark, awkward_dir, as_if_large):
    plan = get_final_plan(layer_row_reconciliation(spark, awkward_dir))
    assert re.search(r"Exchange hashpartitioning\(company#\d+, model#", plan)


def test_filtered_price_is_parsed_once(spark, sample_dir):
    assert (
        get_final_plan(brand_price_index(spark, sample_dir)).count("regexp_replace(")
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        vw_ev_analytics,
        silver_vehicles,
        dq_orphans,
        dq_unique_manufacturers,
        manufacturer_alias_match,
        market_cube,
        range_price_frontier,
        vehicle_class_scorecard,
        vehicle_twin_groups,
        weekly_listing_changes,
    ],
)
def test_jobs_do_not_force_broadcast_or_cross_join(spark, sample_dir, job):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert not re.search(
            "Broadcast|Cartesian|BatchEvalPython",
            get_final_plan(job(spark, sample_dir)),
        )


def test_scorecard_shuffles_vehicles_only_for_high_cardinality_metrics(spark, tmp_path):
    spec_values = (
        {"rapidcharge_kw": n, "battery_kwh": Decimal(77)} for n in range(20_000)
    )
    data_dir = append_input_tables(
        tmp_path,
        manufacturers=[{"manufacturer_id": 1, "manufacturer_name": "Aura"}],
        vehicles=[{"vehicle_id": 1, "manufacturer_id": 1, "class": "mini"}],
        vehicle_specs=(
            {"spec_id": n, "vehicle_id": 1, **values}
            for n, values in enumerate(spec_values)
        ),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        plan = get_final_plan(vehicle_class_scorecard(spark, data_dir))
    assert (
        plan.count("BroadcastHashJoin"),
        plan.count("Exchange hashpartitioning"),
    ) == (3, 2)


def test_aqe_splits_skewed_vehicle_and_manufacturer_partitions(spark):
    def create_df(num_rows: int, *exprs: str):
        return spark.range(0, num_rows, 1, 8).selectExpr(*exprs)

    star = StarSchema(
        create_df(500, "id AS manufacturer_id"),
        create_df(
            30_000, "id AS vehicle_id", "IF(id % 3 = 0, 0, id % 500) AS manufacturer_id"
        ),
        create_df(
            30_000, "xxhash64(id) AS spec_id", "IF(id % 3 = 0, 0, id) AS vehicle_id"
        ),
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_conf):
        assert get_final_plan(star.facts()).count("skew=true") == 2
        assert get_final_plan(find_orphans(star)).count("skew=true") == 2
