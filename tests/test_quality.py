"""Tests for the data quality checks and their persisted output, using handcrafted cases."""

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_input_tables,
    collect_dicts,
    settings,
    read_table_rows,
    collect_sorted_tuples,
)
from voltmart.plans.quality import plain_sql
from voltmart.plans.quality.fanout import dq_model_fanout, layer_row_reconciliation
from voltmart.plans.quality.loaded_star import layer_preview, run_load_checks
from voltmart.plans.quality.raw_values import (
    DEDUPLICATED_TABLE,
    dq_duplicate_listings,
    dq_value_shapes,
    find_duplicate_rows,
)
from voltmart.plans.warehouse.gold import gold_load
from voltmart.plans.warehouse.silver import silver_load
from voltmart.settings import HOT_KEY_ROWS


def test_fanout_for_model_shared_across_companies(spark, tmp_path):
    rows = [
        {"id": row_id, "company": company, "model": "X"}
        for row_id, company in enumerate(["A", "A", "B", " "])
    ]
    assert collect_sorted_tuples(
        dq_model_fanout(spark, append_input_tables(tmp_path, bronze_listings=rows))
    ) == [("X", 4, 3, 2, 12, 7)]


def test_reconciliation_predicts_silver_row_counts(spark, awkward_dir):
    predicted_df = layer_row_reconciliation(spark, awkward_dir).filter("spec_rows > 0")
    actual_df = silver_load(spark, awkward_dir).groupBy("manufacturer_name").count()
    assert collect_sorted_tuples(
        predicted_df, "company", "spec_rows"
    ) == collect_sorted_tuples(actual_df)


@pytest.mark.parametrize("hot_key_rows", [10, HOT_KEY_ROWS.default])
def test_reconciliation_handles_edge_cases_with_and_without_hot_keys(
    spark, tmp_path, hot_key_rows
):
    # Synthetic listings that all share the same id.
    listings = [
        *[("A", "Hot", "£5")] * 200,
        *(("C", f"Type {number}", "£0") for number in range(100)),
        ("B", " Hot ", "TBA"),
        (None, "Hot", "£7"),
        (" A", "Type 1", None),
        *[
            ("A", None, "£5"),
            ("A", " ", None),
            ("B", "", None),
            (" ", None, None),
            (None, None, None),
        ],
        ("B", "A", "£5"),
    ]
    rows = [
        {"id": 1, "company": company, "model": model, "price_raw": price}
        for company, model, price in listings
    ]
    with settings(spark, {HOT_KEY_ROWS.key: hot_key_rows}):
        assert collect_sorted_tuples(
            layer_row_reconciliation(
                spark, append_input_tables(tmp_path, bronze_listings=rows)
            )
        ) == [
            ("", 3, 0, 0, 0, 0),
            ("A", 203, 203, 2, 200 * 202 + 2, 200 * 201 + 1),
            ("B", 3, 3, 1, 202 + 1, 201 + 1),
            ("C", 100, 100, 0, 101, 100),
        ]


def test_deduplicated_table_excludes_only_reported_duplicates(
    spark, awkward_dir, out_dir
):
    duplicate_ids = {
        row.id for row in dq_duplicate_listings(spark, awkward_dir, out_dir).collect()
    }
    expected = [
        row
        for row in read_table_rows(awkward_dir, "bronze_listings")
        if row["id"] not in duplicate_ids
    ]
    deduplicated_df = spark.read.parquet(f"{out_dir}/{DEDUPLICATED_TABLE}")
    assert_same_rows(collect_dicts(deduplicated_df), expected)
    assert duplicate_ids and find_duplicate_rows(deduplicated_df).isEmpty()


def test_value_shapes_detect_mixed_weight_units(spark, tmp_path):
    rows = [
        {"id": row_id, "weight": weight}
        for row_id, weight in enumerate(["1,850 kg", "990.5 kg ", "2.1 t", ""])
    ]
    shapes_df = dq_value_shapes(
        spark, append_input_tables(tmp_path, bronze_listings=rows)
    )
    assert collect_sorted_tuples(shapes_df) == [
        ("weight", "9 kg", 2, 0),
        ("weight", "9 t", 1, 2),
    ]


def test_load_checks_run_on_persisted_gold_table(spark, awkward_dir):
    assert_matches_sql(
        run_load_checks(gold_load(spark, awkward_dir)),
        plain_sql.POST_LOAD_VALIDATION,
        awkward_dir,
    )


def test_preview_finds_gold_rows_after_many_orphan_specs(spark, tmp_path):
    last_orphan_id = 197
    data_dir = append_input_tables(
        tmp_path,
        bronze_listings=[],
        manufacturers=[{"manufacturer_id": 1, "manufacturer_name": "Aura"}],
        vehicles=[{"vehicle_id": 1, "manufacturer_id": 1}],
        vehicle_specs=[
            {"spec_id": n, "vehicle_id": int(n > last_orphan_id)} for n in range(400)
        ],
    )
    assert_matches_sql(
        layer_preview(spark, data_dir), plain_sql.LAYER_PREVIEW, data_dir
    )
