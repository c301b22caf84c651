"""Test that landing a directory ingests every CSV file unchanged."""

import os
from pathlib import Path

import pytest

from tests.support import settings, collect_sorted_tuples
from voltmart.plans.warehouse.bronze import bronze_load
from voltmart.schemas import LISTING_COLUMNS
from voltmart.sources.landing import land_csv_files, read_landed

VALID_CSV = f"{','.join(LISTING_COLUMNS)}\nAura,One\n".encode()

# Synthetic test files, including the malformed ones.
CSV_FILES = {
    "2025-01-06/1.csv": VALID_CSV,
    "2025-01-06/2.csv": VALID_CSV,
    "2025-01-06/3.csv": b"",
    "2025-01-07/late/1.CSV": "\N{BYTE ORDER MARK} a,b\r\n\r\n£1,\t".encode(),
    "day=8/a+b 100%25 #1 [x].csv": b'"never closed',
    "day=8/a+b 100%25 #2 [x].csv": b"",
    "latin.csv": b"Citro\xebn\x00\r",
}
IGNORED_FILES = dict.fromkeys(
    ["notes.txt", "2025-01-06/.4.csv", "_unfinished/5.csv"], VALID_CSV
) | {"empty.txt": b""}


def save(source_dir: Path, files: dict[str, bytes], written: int = 1_000) -> str:
    source_dir.mkdir(exist_ok=True)
    for name, content in files.items():
        (source_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (source_dir / name).write_bytes(content)
        os.utime(source_dir / name, (written, written))
    return str(source_dir)


def assert_landed(spark, data_dir: str, files: dict[str, bytes]) -> None:
    landed_df = read_landed(spark, data_dir, "scrape_files").selectExpr(
        "file_path", "size_bytes", "binary(csv_text)"
    )
    assert collect_sorted_tuples(landed_df) == sorted(
        (name, len(content), content) for name, content in files.items()
    )


def test_lands_late_arriving_files_with_old_mtime(spark, tmp_path, out_dir):
    late_files = {"2025-01-01/9.csv": b"late", "2025-01-01/10.csv": b""}
    land_csv_files(spark, save(tmp_path / "saved", CSV_FILES), out_dir)
    assert (
        land_csv_files(spark, save(tmp_path / "saved", late_files, written=5), out_dir)
        == 2
    )
    assert_landed(spark, out_dir, CSV_FILES | late_files)


def test_older_files_are_not_reread(spark, tmp_path, out_dir):
    land_csv_files(spark, save(tmp_path / "saved", {"old.csv": VALID_CSV}), out_dir)
    with settings(
        spark, {"spark.sql.sources.binaryFile.maxLength": len(VALID_CSV) - 1}
    ):
        assert (
            land_csv_files(
                spark,
                save(tmp_path / "saved", {"new.csv": b"a"}, written=2_000),
                out_dir,
            )
            == 1
        )


@pytest.mark.parametrize("files", [{}, {"a/empty.csv": b""}])
def test_empty_input_produces_readable_table(spark, tmp_path, out_dir, files):
    assert land_csv_files(spark, save(tmp_path / "saved", files), out_dir) == len(files)
    assert_landed(spark, out_dir, files)


def test_single_file_is_keyed_by_file_name(spark, tmp_path, out_dir):
    files = {"cars.csv": VALID_CSV, "empty.csv": b""}
    source_dir = save(tmp_path / "saved", files)
    assert [
        land_csv_files(spark, f"{source_dir}/{name}", out_dir) for name in (*files, "")
    ] == [1, 1, 0]
    assert_landed(spark, out_dir, files)
