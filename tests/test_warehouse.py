"""End-to-end tests for warehouse loads: persisted output, logging, reruns, interruptions and failures."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException

from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_input_tables,
    collect_dicts,
    settings,
    read_table_rows,
    collect_sorted_tuples,
)
from voltmart.plans.quality.loaded_star import find_orphans, post_load_validation
from voltmart.plans.warehouse import gold, plain_sql, refresh, silver, views
from voltmart.plans.warehouse.bronze import bronze_load
from voltmart.plans.warehouse.checked_append import star_checked_append
from voltmart.plans.warehouse.star import StarSchema
from voltmart.schemas import (
    ANALYTICS,
    GOLD_BRAND_SUMMARY,
    GOLD_EV_SUMMARY,
    LAYER_TABLES,
    SILVER_MANUFACTURER,
    SILVER_SPECS,
    SILVER_VEHICLE,
)
from voltmart.settings import WAREHOUSE_NAME
from voltmart.sources.catalog import Warehouse

SILVER_TABLES = (SILVER_MANUFACTURER, SILVER_VEHICLE, SILVER_SPECS)


def assert_unique_positive(df, column: str) -> None:
    values = [value for (value,) in collect_sorted_tuples(df, column)]
    assert len(values) == len(set(values))
    assert all(value > 0 for value in values)


def expected_counts(data_dir: str) -> dict[str, int]:
    bronze = [
        brute_force.clean_listing(row)
        for row in brute_force.parse_listings(
            read_table_rows(data_dir, "listing_pages")
        )
    ]
    companies = [row["company"] for row in bronze if row["company"]]
    matches = brute_force.join_on_model(bronze)
    priced_companies = {
        vehicle["company"]
        for vehicle, row in matches
        if brute_force.price_of(row["price_raw"]) is not None
    }
    counts = (
        len(bronze),
        len(set(companies)),
        len(companies),
        len(matches),
        len(matches),
        len(priced_companies),
    )
    return {table.name: count for table, count in zip(LAYER_TABLES, counts)}


def test_manufacturers_have_distinct_ids(spark, data_dir):
    manufacturers_df = silver.silver_manufacturers(spark, data_dir)
    assert_matches_sql(
        manufacturers_df.drop("manufacturer_id"),
        plain_sql.MANUFACTURERS_WITHOUT_IDS,
        data_dir,
    )
    assert_unique_positive(manufacturers_df, "manufacturer_id")


def test_vehicles_reference_correct_manufacturer_id(spark, data_dir):
    vehicles_df = silver.silver_vehicles(spark, data_dir)
    assert_matches_sql(
        vehicles_df.drop("vehicle_id", "manufacturer_id"),
        plain_sql.VEHICLES_WITHOUT_IDS,
        data_dir,
    )
    assert vehicles_df.select("vehicle_id").distinct().count() == vehicles_df.count()
    referenced_df = vehicles_df.select(
        "manufacturer_id", "manufacturer_name"
    ).distinct()
    assert collect_sorted_tuples(referenced_df) == collect_sorted_tuples(
        silver.silver_manufacturers(spark, data_dir)
    )


def test_silver_load_overwrites_previous_load(spark, tmp_path, out_dir):
    company_models = [
        ("A", "X"),
        ("A", "X "),
        ("B", "X"),
        (None, "X"),
        ("B", "Y"),
        ("B", None),
    ]
    rows = [
        {"id": n, "company": c, "model": m, "price_raw": "£45,995.50"}
        for n, (c, m) in enumerate(company_models, 1)
    ]
    data_dir = append_input_tables(tmp_path, bronze_listings=rows)

    for job, expected_price in (
        (silver.silver_load, 45995),
        (silver.silver_load_digit_price, 4599550),
    ):
        job(spark, data_dir, out_dir)
        star = StarSchema(*map(Warehouse.open(spark, out_dir).read, SILVER_TABLES))
        assert (star.manufacturers.count(), star.vehicles.count()) == (2, 5)
        assert (
            collect_sorted_tuples(star.specs, "price_gbp") == [(expected_price,)] * 13
        )
        assert collect_sorted_tuples(find_orphans(star)) == [
            ("vehicle_without_specs", 6, None)
        ]
        assert_unique_positive(star.specs, "spec_id")


def test_views_return_expected_rows_after_gold_refresh(
    spark, sample_dir, awkward_dir, out_dir
):
    first_result = collect_sorted_tuples(
        views.publish_gold_views(spark, sample_dir, out_dir)
    )
    assert (
        collect_sorted_tuples(views.publish_gold_views(spark, sample_dir, out_dir))
        == first_result
    )

    gold.gold_load(spark, awkward_dir, out_dir)
    warehouse = Warehouse.open(spark, out_dir)
    for view in views.VIEWS:
        view_df = spark.sql(f"SELECT * FROM {view.full_name(warehouse)}")
        assert_matches_sql(view_df, getattr(plain_sql, view.name.upper()), awkward_dir)
    assert_unique_positive(warehouse.read(GOLD_BRAND_SUMMARY), "brand_id")


def test_full_refresh_replaces_every_layer(spark, sample_dir, awkward_dir, out_dir):
    for data_dir in (sample_dir, awkward_dir):
        assert dict(
            refresh.warehouse_full_refresh(spark, data_dir, out_dir).collect()
        ) == expected_counts(data_dir)
    for table in LAYER_TABLES:
        assert Warehouse.open(spark, out_dir).read(table).dtypes == list(
            table.columns.items()
        )


def test_failed_or_incomplete_write_preserves_previous_version(spark, out_dir):
    warehouse = Warehouse.open(spark, out_dir)
    for row_count in (1, 2, 3):
        warehouse.replace(SILVER_VEHICLE, spark.range(row_count).toDF("vehicle_id"))
    table_name = warehouse.create(SILVER_VEHICLE)
    failing_df = spark.range(100).selectExpr(
        "IF(id < 99, id, raise_error('made-up fault')) AS vehicle_id"
    )
    with pytest.raises(PySparkException):
        warehouse.replace(SILVER_VEHICLE, failing_df)
    with pytest.raises(RuntimeError, match="should have 9 rows"):
        warehouse.replace(
            SILVER_VEHICLE, spark.range(8).toDF("vehicle_id"), expected_rows=9
        )
    assert (
        spark.table(table_name).count()
        == Warehouse.open(spark, out_dir).read(SILVER_VEHICLE).count()
        == 3
    )


def test_resume_restarts_when_input_changes(spark, tmp_path, out_dir, monkeypatch):
    def append_listings(*rows: tuple[int, str]) -> str:
        return append_input_tables(
            tmp_path,
            bronze_listings=[
                {"id": n, "company": name, "price_raw": "£9"} for n, name in rows
            ],
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(silver, "vehicles", lambda *_: 1 / 0)
        refresh.warehouse_rebuild_by_row(spark, append_listings((1, "A")), out_dir)
    brands_df = refresh.warehouse_rebuild_by_row(
        spark, append_listings((2, "A"), (3, "B")), out_dir, resume=True
    )
    assert collect_sorted_tuples(brands_df, "manufacturer_name", "model_count") == [
        ("A", 2),
        ("B", 1),
    ]


def test_rebuild_from_csv(spark, data_dir):
    matches = brute_force.join_on_model(
        brute_force.build_bronze_records(read_table_rows(data_dir, "scrape_files"))
    )
    expected = Counter(
        (
            vehicle["company"],
            vehicle["model"],
            brute_force.price_of(row["price_raw"]),
            brute_force.range_of(row["range_raw"]),
        )
        for vehicle, row in matches
    )
    analytics_df = refresh.csv_to_analytics_rebuild(spark, data_dir)
    assert analytics_df.dtypes == list(ANALYTICS.items())
    assert (
        Counter(
            collect_sorted_tuples(
                analytics_df,
                "manufacturer_name",
                "model_name",
                "price_gbp",
                "range_miles",
            )
        )
        == expected
    )


def test_layers_can_be_loaded_separately_and_validated_in_place(
    spark, awkward_dir, out_dir
):
    bronze_load(spark, awkward_dir, out_dir)
    silver.silver_load(spark, out_dir, out_dir)
    gold.gold_load(spark, out_dir, out_dir)
    rebuild_rows = collect_dicts(refresh.csv_to_analytics_rebuild(spark, awkward_dir))
    assert_same_rows(
        collect_dicts(
            Warehouse.open(spark, out_dir).read(GOLD_EV_SUMMARY).select(*ANALYTICS)
        ),
        rebuild_rows,
    )
    assert post_load_validation(spark, out_dir).first().checked_rows == len(
        rebuild_rows
    )


def test_table_is_readable_after_catalog_entry_is_dropped(spark, awkward_dir, tmp_path):
    warehouse_dir = str(tmp_path / "it's 100% a warehouse")
    loaded_rows = collect_dicts(gold.gold_load(spark, awkward_dir, warehouse_dir))
    warehouse = Warehouse.open(spark, warehouse_dir)
    spark.sql(f"DROP TABLE {warehouse.create(GOLD_EV_SUMMARY)}")
    assert_same_rows(collect_dicts(warehouse.read(GOLD_EV_SUMMARY)), loaded_rows)


def test_rejects_warehouse_path_with_glob_characters(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        gold.gold_load(spark, awkward_dir, str(tmp_path / "[a] warehouse"))


def test_rejects_duplicate_warehouse_name(spark, tmp_path):
    with settings(spark, {WAREHOUSE_NAME: "shared_name"}):
        Warehouse.open(spark, str(tmp_path / "the first")).create(SILVER_VEHICLE)
        assert (
            Warehouse.open(spark, str(tmp_path / "the first"))
            .read(SILVER_VEHICLE)
            .isEmpty()
        )
        assert spark.catalog.tableExists("shared_name_silver.silver_vehicle")
        with pytest.raises(ValueError, match="another warehouse"):
            Warehouse.open(spark, str(tmp_path / "second"))
