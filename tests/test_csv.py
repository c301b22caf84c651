"""Test the CSV ingestion and export jobs. The malformed files in these tests are synthetic."""

from pathlib import Path
from random import Random

import pytest

from tests import brute_force
from tests.awkward import START
from tests.brute_force import CsvFile
from tests.support import (
    assert_same_rows,
    append_input_tables,
    collect_dicts,
    read_table_rows,
    collect_sorted_tuples,
)
from voltmart.plans.quality.scraping import csv_file_validation
from voltmart.plans.warehouse.bronze import (
    RECORD_QUARANTINE,
    RECORDS_CSV,
    bronze_load,
    csv_conform_columns,
    csv_export_roundtrip,
)
from voltmart.schemas import LISTING_COLUMNS
from voltmart.sources.csv_text import clean_cells

HEADER = ",".join(LISTING_COLUMNS)


def build_file_rows(*texts: str | None) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "file_name": "cars.csv",
            "written_at": START,
            "csv_text": text,
        }
        for file_id, text in enumerate(texts, 1)
    ]


def read_files(data_dir: str) -> list[CsvFile]:
    return [CsvFile.read(file) for file in read_table_rows(data_dir, "scrape_files")]


def assert_conforms(spark, data_dir: str, out_dir: str) -> None:
    files = read_files(data_dir)
    malformed_keys = {
        (file.file_id, row_no) for file in files for row_no in file.broken_rows
    }
    rows = (
        row | {"absent_columns": len(file.missing)}
        for file in files
        for row in file.rows()
    )
    expected = [
        row for row in rows if (row["file_id"], row["row_no"]) not in malformed_keys
    ]

    assert_same_rows(
        collect_dicts(csv_conform_columns(spark, data_dir, out_dir)), expected
    )
    quarantine_df = spark.read.parquet(f"{out_dir}/{RECORD_QUARANTINE}").filter(
        "reason IS NOT NULL"
    )
    assert collect_sorted_tuples(quarantine_df, "file_id", "row_no") == sorted(
        malformed_keys
    )


def test_file_validation_matches_reference(spark, data_dir):
    expected = []
    for file in read_files(data_dir):
        extra_columns = [name for name in file.header if name not in LISTING_COLUMNS]
        header_diff = (
            (",".join(file.missing), ",".join(extra_columns))
            if file.header
            else (None, None)
        )
        short_record_count = sum(
            len(record) < len(file.header) for record in file.records
        )
        counts = (
            (len(file.records), short_record_count)
            if file.status == "ok"
            else (None, None)
        )
        expected.append((file.file_id, file.status, *header_diff, *counts))
    assert collect_sorted_tuples(csv_file_validation(spark, data_dir)) == sorted(
        expected
    )


def test_conform_keeps_valid_records_and_quarantines_malformed_records(
    spark, data_dir, out_dir
):
    assert_conforms(spark, data_dir, out_dir)


def test_parsing_matches_reference_on_random_text(spark, tmp_path, out_dir):
    rng = Random(1)
    fragments = [
        "a",
        "é ",
        ",",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\\",
        "\N{LINE SEPARATOR}",
        "$1",
    ]
    texts = (
        "company,model,seat\n" + "".join(rng.choices(fragments, k=rng.randrange(25)))
        for _ in range(3000)
    )
    assert_conforms(
        spark,
        append_input_tables(tmp_path, scrape_files=build_file_rows(*texts)),
        out_dir,
    )


def test_large_field_is_not_truncated(spark, tmp_path):
    model = 'a "b",\n' * 200_000
    text = f'{HEADER}\nAura,"{model.replace(chr(34), 2 * chr(34))}"\n'
    assert (
        csv_conform_columns(
            spark, append_input_tables(tmp_path, scrape_files=build_file_rows(text))
        )
        .first()
        .model
        == model
    )


def test_bronze_load_assigns_sequential_ids_to_accepted_records(spark, data_dir):
    records = brute_force.build_bronze_records(
        read_table_rows(data_dir, "scrape_files")
    )
    expected = [{"id": row_id, **record} for row_id, record in enumerate(records, 1)]
    assert_same_rows(collect_dicts(bronze_load(spark, data_dir)), expected)


def test_clean_cells_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="drivetrain, class, seat"):
        clean_cells(spark.sql("SELECT 'Aura' AS company, 'One' AS model"))


def test_export_round_trips_arbitrary_text(spark, tmp_path, out_dir):
    rng = Random(2)
    fragments = [
        *'a ,"\\\n\r\t#\xa0\x00',
        '""',
        "\r\n",
        "null",
        "电",
        "\N{BYTE ORDER MARK}",
        "\N{AUTOMOBILE}",
    ]
    expected = [
        {"record_id": record_id}
        | {
            name: "".join(rng.choices(fragments, k=rng.randrange(5))) or None
            for name in LISTING_COLUMNS
        }
        for record_id in range(1500)
    ]
    data_dir = append_input_tables(tmp_path, scraped_listings=expected)
    csv_export_roundtrip(spark, data_dir, out_dir)
    assert_same_rows(
        collect_dicts(csv_export_roundtrip(spark, data_dir, out_dir)), expected
    )


def test_export_escapes_embedded_quotes_by_doubling(spark, tmp_path, out_dir):
    csv_export_roundtrip(
        spark,
        append_input_tables(
            tmp_path, scraped_listings=[{"record_id": 1, "model": 'É 21"'}]
        ),
        out_dir,
    )
    (csv_path,) = Path(out_dir, RECORDS_CSV).glob("*.csv")
    assert (
        csv_path.read_bytes().decode() == f'record_id,{HEADER}\n1,,"É 21"""{"," * 14}\n'
    )
