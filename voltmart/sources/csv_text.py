"""Parse and validate CSV files stored one per row in the ``csv_text`` column.

Each file has its own header and is accepted or rejected as a whole, which Spark's CSV reader does not
support. Python's reader parses each file within its row instead, so validation needs no shuffle.
"""

import csv
import io
from collections.abc import Callable
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmart.functions.text import clean_cell
from voltmart.schemas import BRONZE_FILES, LISTING_COLUMNS
from voltmart.sources.documents import read_documents

_LAYOUT_FIELDS = {
    "header": pa.list_(pa.string()),
    "widths": pa.list_(pa.int32()),
    "open_quote": pa.bool_(),
}
_CONTENT_FIELDS = {**_LAYOUT_FIELDS, "records": pa.list_(pa.list_(pa.string()))}

_REQUIRED_COLUMNS_SQL = (
    "array(" + ", ".join(f"'{name}'" for name in LISTING_COLUMNS) + ")"
)
_UNCLOSED_QUOTE_REASON = "quote never closes"
_TOO_MANY_FIELDS_REASON = "more fields than the header"


def _parse_csv_text(
    files_df: DataFrame, output_fields: dict[str, pa.DataType]
) -> DataFrame:
    """Parse ``csv_text``, skipping a byte order mark and empty lines. The header is null if no lines remain."""

    def parse_file(text: str) -> dict:
        # The empty sentinel line parses as an empty row unless an unclosed quote consumes it.
        rows = list(
            csv.reader(
                chain(
                    io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline=""),
                    [""],
                )
            )
        )
        header, *records = list(filter(None, rows)) or [None]
        return {
            "header": header,
            "widths": list(map(len, records)),
            "open_quote": bool(rows[-1]),
            "records": records,
        }

    def create_parser() -> Callable[[str], dict]:
        csv.field_size_limit(2**31 - 1)
        return parse_file

    return read_documents(files_df, "csv_text", create_parser, pa.struct(output_fields))


def build_file_report(files_df: DataFrame) -> DataFrame:
    """Return one row per file with its status, rejection reason, missing and extra columns, and record counts.

    The status is the first match among empty, missing_columns, malformed and ok. Record counts are null
    for rejected files.
    """
    return _with_file_status(_parse_csv_text(files_df, _LAYOUT_FIELDS)).select(
        *BRONZE_FILES.columns
    )


def parse_files(files_df: DataFrame) -> DataFrame:
    """Return one row per file with its validation report and parsed records. Materialize the result to use both."""
    return _with_file_status(_parse_csv_text(files_df, _CONTENT_FIELDS)).select(
        *BRONZE_FILES.columns, "header", "open_quote", "records"
    )


def _with_file_status(parsed_df: DataFrame) -> DataFrame:
    outcome_sql = f"""CASE
        WHEN header IS NULL THEN array('empty', 'no header line')
        WHEN missing_columns != '' THEN array('missing_columns', 'header lacks columns')
        WHEN open_quote THEN array('malformed', '{_UNCLOSED_QUOTE_REASON}')
        WHEN array_max(widths) > size(header) THEN array('malformed', '{_TOO_MANY_FIELDS_REASON}')
        ELSE array('ok', NULL)
    END"""
    header_diff_df = parsed_df.selectExpr(
        "*",
        f"array_join(array_except({_REQUIRED_COLUMNS_SQL}, header), ',') AS missing_columns",
        f"array_join(filter(header, name -> name NOT IN {LISTING_COLUMNS}), ',') AS extra_columns",
    )
    return header_diff_df.withColumn("outcome", F.expr(outcome_sql)).selectExpr(
        "*",
        "outcome[0] AS status",
        "outcome[1] AS reason",
        "IF(outcome[0] = 'ok', bigint(size(widths)), NULL) AS record_count",
        "IF(outcome[0] = 'ok', bigint(size(array_remove(widths, size(header)))), NULL) AS short_records",
    )


def explode_records(parsed_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode parsed files into one row per record.

    Each row has ``passthrough_columns``, ``row_no``, the 16 listing columns resolved by header name,
    ``absent_columns`` (how many the header is missing) and ``problem`` (why the record is malformed).
    """
    layouts_df = parsed_df.selectExpr(
        *passthrough_columns,
        "records",
        "size(header) AS width",
        "IF(open_quote, size(records), NULL) AS unclosed_row",
        *(
            f"int(array_position(header, '{name}')) - 1 AS {name}_position"
            for name in LISTING_COLUMNS
        ),
        f"size(array_except({_REQUIRED_COLUMNS_SQL}, header)) AS absent_columns",
    )
    problem_sql = f"""CASE
        WHEN offset + 1 = unclosed_row THEN '{_UNCLOSED_QUOTE_REASON}'
        WHEN size(fields) > width THEN '{_TOO_MANY_FIELDS_REASON}'
    END"""
    return layouts_df.selectExpr(
        "* EXCEPT (records)", "posexplode(records) AS (offset, fields)"
    ).selectExpr(
        *passthrough_columns,
        "offset + 1 AS row_no",
        *(f"get(fields, {name}_position) AS `{name}`" for name in LISTING_COLUMNS),
        "absent_columns",
        f"{problem_sql} AS problem",
    )


def extract_accepted_records(
    parsed_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return the cleaned records from files that passed validation."""
    return clean_cells(
        explode_records(parsed_df.filter("status = 'ok'"), *passthrough_columns)
    )


def clean_cells(records_df: DataFrame) -> DataFrame:
    """Clean the 16 listing columns for bronze. Raise a ``ValueError`` listing any that are missing."""
    input_columns = records_df.columns
    if missing_columns := [
        name for name in LISTING_COLUMNS if name not in input_columns
    ]:
        raise ValueError(
            f"The records lack required columns: {', '.join(missing_columns)}"
        )
    return records_df.withColumns({name: clean_cell(name) for name in LISTING_COLUMNS})
