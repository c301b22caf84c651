"""Test the CLI end to end, from file ingestion to querying a view. The HTML and CSV inputs are synthetic."""

import inspect
import os
from datetime import datetime
from pathlib import Path

import pytest

from tests.support import read_table_rows
from voltmart.cli import main
from voltmart.jobs import JOBS
from voltmart.schemas import LISTING_COLUMNS

PAGE = """<div class="list-item"><a class="title"><span>Aura</span><span class="model">One</span></a>
<div class="specs"><p><span class="label">Range</span><span>250 mi</span></p></div>
<div class="price_buy">£40,000</div></div>"""


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    yield run_cli
    spark.catalog.setCurrentDatabase("default")


def test_every_job_is_listed_and_documented(run):
    list_output = run("list")
    readme = (
        Path(__file__).parent.parent.joinpath("README.md").read_text(encoding="utf-8")
    )
    for name, job in JOBS.items():
        assert (
            inspect.getdoc(job) and name in list_output and f"`{name}`" in readme
        ), name


def test_ingests_html_page_and_queries_view(run, tmp_path, out_dir):
    source_dir = tmp_path / "saved"
    data_dir = tmp_path / "data"
    source_dir.mkdir()
    (source_dir / "cars.html").write_text(PAGE, encoding="utf-8")

    assert [
        run("land", "pages", source_dir, "--data-dir", data_dir) for _ in range(2)
    ] == ["1 new files\n", "0 new files\n"]
    assert "gold_brand_summary" in run(
        "run", "warehouse_full_refresh", "--data-dir", data_dir, "--out-dir", out_dir
    )
    assert "0.0063" in run(
        "sql", "SELECT * FROM vw_top_value_evs", "--out-dir", out_dir
    )
    assert "views_published -> 11" in run("log", "--out-dir", out_dir)


def test_ingests_csv_file_and_saves_job_result(run, spark, tmp_path):
    csv_path = tmp_path / "cars.csv"
    data_dir = tmp_path / "data"
    result_dir = tmp_path / "result"
    csv_path.write_text(
        ",".join(LISTING_COLUMNS) + "\r\nAura,One\r\n", encoding="utf-8-sig"
    )
    os.utime(csv_path, (86_400, 86_400))

    run("land", "csv", csv_path, "--data-dir", data_dir)
    assert read_table_rows(str(data_dir), "scrape_files")[0]["written_at"] == datetime(
        1970, 1, 2
    )
    run("run", "bronze_load", "--data-dir", data_dir, "--save", result_dir)
    assert spark.read.parquet(str(result_dir)).first().model == "One"


def test_ingests_and_reports_empty_file_and_applies_rules_to_silver(
    run, tmp_path, out_dir
):
    source_dir = tmp_path / "saved"
    data_dir = tmp_path / "data"
    source_dir.mkdir()
    (source_dir / "cars.csv").write_text(
        ",".join(LISTING_COLUMNS) + "\nAura,One,,,,£489/mo\n", encoding="utf-8"
    )
    for name in ("no cars.csv", "_SUCCESS"):
        (source_dir / name).touch()

    assert [
        run("land", "csv", source_dir, "--data-dir", data_dir) for _ in range(2)
    ] == ["2 new files\n", "0 new files\n"]
    assert "|empty" in run("run", "csv_file_validation", "--data-dir", data_dir)
    options = ("--data-dir", data_dir, "--out-dir", out_dir, "--rules", "digit_price")
    assert "|489" in run("run", "csv_to_analytics_rebuild", *options)
    assert "files_rejected -> 1" in run("log", "--out-dir", out_dir)


def test_invalid_usage_raises_descriptive_errors(run, sample_dir, out_dir):
    with pytest.raises(SystemExit, match="does not take --out-dir"):
        run("run", "vw_premium_evs", "--data-dir", sample_dir, "--out-dir", out_dir)
    with pytest.raises(FileNotFoundError, match="no loaded warehouse"):
        run("sql", "SELECT 1", "--out-dir", out_dir)
