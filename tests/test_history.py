"""Test that merges and incremental jobs can be interrupted and rerun without losing or duplicating rows."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests.awkward import START
from tests.support import (
    assert_matches_sql,
    append_input_tables,
    settings,
    read_table_rows,
    collect_sorted_tuples,
)
from voltmart.plans.history import plain_sql
from voltmart.plans.history.backfill import (
    HISTORY_TABLE,
    append_to_history,
    bronze_daily_backfill,
    is_late,
)
from voltmart.plans.history.deliveries import (
    IncrementalBrandSummary,
    brand_summary_incremental,
)
from voltmart.plans.history.master_records import vehicle_master_records
from voltmart.plans.history.merges import listings_upsert, manufacturer_dimension_merge
from voltmart.plans.history.prices import weekly_listing_changes
from voltmart.settings import HOT_KEY_ROWS
from voltmart.sources.batch_table import BatchTable
from voltmart.sources.tables import read_table


def inject_write_failure(monkeypatch, failing_write: int) -> list[str]:
    """Make the nth write fail (1-based). Return a list that records the table name of each attempted write."""
    original_write = BatchTable._write
    table_names = []

    def write_or_fail(self, *args):
        table_names.append(Path(self.folder).name)
        if len(table_names) == failing_write:
            raise InterruptedError
        return original_write(self, *args)

    monkeypatch.setattr(BatchTable, "_write", write_or_fail)
    return table_names


def test_upsert_resumes_after_failure_and_is_idempotent(
    spark, awkward_dir, out_dir, monkeypatch
):
    inject_write_failure(monkeypatch, 2)
    with pytest.raises(InterruptedError):
        listings_upsert(spark, awkward_dir, out_dir)
    merged_df = listings_upsert(spark, awkward_dir, out_dir)
    assert_matches_sql(merged_df, plain_sql.LISTINGS_UPSERT, awkward_dir)

    rows_before = collect_sorted_tuples(merged_df.drop("change_kind"))
    rerun_df = listings_upsert(spark, awkward_dir, out_dir)
    assert collect_sorted_tuples(rerun_df.drop("change_kind")) == rows_before
    assert set(collect_sorted_tuples(rerun_df, "change_kind")) == {
        ("unchanged",),
        ("untouched",),
    }


def test_manufacturer_ids_are_stable_across_loads(spark, tmp_path, out_dir):
    def run_merge(load_name: str, *companies: str) -> list[tuple]:
        bronze = [
            {"id": row_id, "company": company}
            for row_id, company in enumerate(companies)
        ]
        existing = [{"manufacturer_id": 7, "manufacturer_name": " Bolt"}]
        data_dir = append_input_tables(
            tmp_path / load_name, manufacturers=existing, bronze_listings=bronze
        )
        return collect_sorted_tuples(
            manufacturer_dimension_merge(spark, data_dir, out_dir)
        )

    assert run_merge("first", "Zed", "Bolt ", "bolt") == [
        (7, " Bolt", False),
        (8, "Zed", True),
        (9, "bolt", True),
    ]
    unchanged_rows = [(7, " Bolt", False), (8, "Zed", False), (9, "bolt", False)]
    assert run_merge("repeat", "Zed", "Bolt ", "bolt") == unchanged_rows
    assert run_merge("second", "Aura", "Zed") == [*unchanged_rows, (10, "Aura", True)]


@pytest.mark.parametrize("failing_write", [5, 6])
def test_brand_summary_resumes_after_partial_write(
    spark, awkward_dir, out_dir, monkeypatch, failing_write
):
    months = {
        row["received_at"].month
        for row in read_table_rows(awkward_dir, "scraped_listings")
    }
    attempted_writes = inject_write_failure(monkeypatch, failing_write)
    with pytest.raises(InterruptedError):
        brand_summary_incremental(spark, awkward_dir, out_dir)
    for _ in range(2):
        summary_df = brand_summary_incremental(spark, awkward_dir, out_dir)
        assert_matches_sql(summary_df, plain_sql.BRAND_SUMMARY_INCREMENTAL, awkward_dir)
    assert attempted_writes.count("latest_prices") == len(months)


def test_brand_summary_ingests_rest_of_partially_loaded_month(
    spark, awkward_dir, tmp_path, out_dir
):
    records = read_table_rows(awkward_dir, "scraped_listings")
    mid_month = datetime(2025, 3, 5)
    partial_dir = append_input_tables(
        tmp_path / "in",
        scraped_listings=[row for row in records if row["received_at"] < mid_month],
    )
    brand_summary_incremental(spark, partial_dir, out_dir)
    full_dir = append_input_tables(
        tmp_path / "in",
        scraped_listings=[row for row in records if row["received_at"] >= mid_month],
    )
    assert_matches_sql(
        brand_summary_incremental(spark, full_dir, out_dir),
        plain_sql.BRAND_SUMMARY_INCREMENTAL,
        full_dir,
    )


def test_brand_summary_ingests_rows_at_or_before_latest_timestamp(
    spark, tmp_path, out_dir
):
    def append_and_summarize(*records: tuple[int, datetime, int]) -> list[tuple]:
        rows = [
            {
                "record_id": n,
                "scraped_at": ts,
                "received_at": ts,
                "company": "A",
                "model": str(n),
                "price_raw": str(price),
            }
            for n, ts, price in records
        ]
        return collect_sorted_tuples(
            brand_summary_incremental(
                spark,
                append_input_tables(tmp_path / "in", scraped_listings=rows),
                out_dir,
            )
        )

    february = datetime(2025, 2, 1)
    assert append_and_summarize(
        (1, datetime(2025, 1, 10), 20_000), (2, february, 40_000)
    ) == [("A", 2, 30_000, 20_000, 40_000)]
    assert append_and_summarize(
        (3, datetime(2025, 1, 31), 45_000), (4, february, 55_000)
    ) == [("A", 4, 40_000, 20_000, 55_000)]


def test_row_without_vehicle_key_still_marks_week_as_scraped(spark, tmp_path):
    next_week = START + timedelta(weeks=1)
    listing = {"record_id": 1, "scraped_at": START, "company": "Aura", "model": "One"}
    data_dir = append_input_tables(
        tmp_path, scraped_listings=[listing, {"record_id": 2, "scraped_at": next_week}]
    )
    changes = collect_sorted_tuples(
        weekly_listing_changes(spark, data_dir), "week_start", "present", "removed"
    )
    assert changes == [(START.date(), 1, 0), (next_week.date(), 0, 1)]


def test_replaying_a_batch_is_idempotent(spark, awkward_dir, out_dir):
    summary = IncrementalBrandSummary(spark, out_dir)
    for batch_name in ("first", "second", "first"):
        summary.apply(batch_name, read_table(spark, awkward_dir, "scraped_listings"))
    assert_matches_sql(
        summary.brands.read(), plain_sql.BRAND_SUMMARY_INCREMENTAL, awkward_dir
    )


def test_backfill_appends_only_to_partitions_with_late_records(
    spark, tmp_path, out_dir
):
    def make_record(record_id: int, day: int, hours_late: int) -> dict:
        scraped_at = START + timedelta(days=day)
        received_at = scraped_at + timedelta(hours=hours_late)
        return {
            "record_id": record_id,
            "scraped_at": scraped_at,
            "received_at": received_at,
        }

    def list_files() -> set[tuple]:
        return {
            (file.parent.name, file.name, file.stat().st_mtime_ns)
            for file in history_dir.glob("*/*.parquet")
        }

    records = [
        make_record(1, 0, 24),
        make_record(2, 1, 0),
        make_record(3, 1, 25),
        make_record(3, 1, 25),
        make_record(4, 2, 300),
    ]
    data_dir = append_input_tables(tmp_path / "in", scraped_listings=records)
    history_dir = Path(out_dir, HISTORY_TABLE)
    append_to_history(
        read_table(spark, data_dir, "scraped_listings").filter(~is_late()),
        str(history_dir),
    )
    files_before = list_files()

    assert_matches_sql(
        bronze_daily_backfill(spark, data_dir, out_dir),
        plain_sql.BRONZE_DAILY_BACKFILL,
        data_dir,
    )
    files_after = list_files()
    assert files_before < files_after
    assert {partition for partition, *_ in files_after - files_before} == {
        "scrape_date=2025-01-07",
        "scrape_date=2025-01-08",
    }

    assert_matches_sql(
        bronze_daily_backfill(spark, data_dir, out_dir),
        plain_sql.BRONZE_DAILY_BACKFILL,
        data_dir,
    )
    assert list_files() == files_after


def test_backfill_does_not_read_unaffected_partitions(spark, tmp_path, out_dir):
    corrupt_file = Path(out_dir, "scrape_date=2024-01-01", "part-0.parquet")
    corrupt_file.parent.mkdir(parents=True)
    corrupt_file.write_text("Made up for the test: reading this as Parquet would fail.")
    data_dir = append_input_tables(
        tmp_path,
        scraped_listings=[{"record_id": 1, "scraped_at": START, "received_at": START}],
    )

    append_to_history(read_table(spark, data_dir, "scraped_listings"), out_dir)
    assert spark.read.parquet(f"{out_dir}/scrape_date={START.date()}").count() == 1


@pytest.mark.parametrize("hot_key_rows", [0, 3, HOT_KEY_ROWS.default])
def test_master_records_handle_edge_cases_at_any_hot_key_threshold(
    spark, tmp_path, hot_key_rows
):
    def make_record(record_id: int | None, model: str | None, **overrides) -> dict:
        return {
            "record_id": record_id,
            "scraped_at": START,
            "company": "Aura",
            "model": model,
            **overrides,
        }

    # Synthetic scraped listings.
    records = [
        *[
            make_record(
                1, "One", range_raw="9 mi", weight="1,900 kg", price_raw="£30,000"
            )
        ]
        * 3,
        make_record(
            2, " One\t", range_raw="245 mi", weight="1,850 kg", price_raw="£29,000"
        ),
        make_record(3, "One", range_raw="245 mi", price_raw="TBA"),
        make_record(4, "Same id", weight="1,000 kg", price_raw="£20,000"),
        make_record(4, "Same id", weight="2,000 kg", price_raw="£10,000"),
        *[make_record(None, "Blank", scraped_at=None)] * 2,
        make_record(5, None, range_raw="100 mi"),
        make_record(6, "One", company=" ", range_raw="100 mi"),
    ]
    with settings(spark, {HOT_KEY_ROWS.key: hot_key_rows}):
        master_df = vehicle_master_records(
            spark, append_input_tables(tmp_path, scraped_listings=records)
        )
    assert collect_sorted_tuples(
        master_df,
        "model",
        "sightings",
        "range_miles",
        "weight_kg",
        "price_gbp",
        "disputed_figures",
    ) == [
        ("Blank", 1, None, None, None, 0),
        ("One", 3, 245, 1850, 29000, 2),
        ("Same id", 2, None, 2000, 20000, 1),
    ]
