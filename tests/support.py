"""Helpers for building input tables and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from voltmart.schemas import INPUT_TABLES
from voltmart.settings import HOT_KEY_ROWS, HOT_PAIR_ROWS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(4,2)": pa.decimal128(4, 2),
    "decimal(5,2)": pa.decimal128(5, 2),
}

# These settings let a few hundred rows exercise the code paths for very large, heavily skewed tables.
LARGE_DATA_CONF = {
    HOT_KEY_ROWS.key: 10,
    HOT_PAIR_ROWS.key: 10,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@contextmanager
def settings(spark: SparkSession, values: dict) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def append_input_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each named input table. Columns missing from a row are written as null."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = pa.schema(
            {
                column: ARROW_TYPES[data_type]
                for column, data_type in INPUT_TABLES[name].items()
            }
        )
        part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        # Streams ignore hidden files, so write to one and rename it atomically to prevent partial reads.
        temp_path = part_path.with_name(f".{part_path.name}")
        pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_path)
        temp_path.rename(part_path)
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted in ascending order with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in sql:
                connection.register(table_path.stem, pq.read_table(table_path))
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""

    def get_non_float_key(row: dict) -> str:
        return repr(
            {
                name: value
                for name, value in sorted(row.items())
                if not isinstance(value, float)
            }
        )

    actual = sorted(actual, key=get_non_float_key)
    expected = sorted(expected, key=get_non_float_key)
    actual_counts = Counter(map(get_non_float_key, actual))
    expected_counts = Counter(map(get_non_float_key, expected))
    assert (
        actual_counts == expected_counts
    ), f"surplus: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"
    for row, expected_row in zip(actual, expected):
        float_columns = [
            name for name in row | expected_row if isinstance(row[name], float)
        ]
        assert all(
            math.isclose(row[name], expected_row[name], rel_tol=1e-9, abs_tol=1e-9)
            for name in float_columns
        ), (row, expected_row)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert actual_schema == expected_schema, (actual_schema, expected_schema)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
