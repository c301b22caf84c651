"""Test data and DataFrame helpers for the corpus operators."""

import os
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "a amount b block count dimensions fingerprint group key lane lot n_tokens node partial rank round_trip row "
    "row_key score shard size slot source_key spans taken target task tile toxic toxicity vector weight"
).split()

# Synthetic examples of worst-case crawled text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two  WORDS\n",
    "\x00nul \x1c\x85\xa0\u2028\u3000 \ufeff\ufffd",
    "İstanbul ẞ ǅ e\u0301 电动汽车 🚗👨\u200d👩\u200d👧 ١٢٣ ½",
    "it's we'll they'RE   spaced\n\n\n out  ",
    "x" * 70_000,
    "many short words, " * 20_000,
]


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def build_edge_case_rows() -> list[tuple]:
    """Return rows covering edge-case texts, exact duplicates, duplicate IDs and null IDs."""
    duplicate_id_rows = [
        (50, "said twice over"),
        (50, "said twice over"),
        (50, "same id, other text"),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *duplicate_id_rows,
        (None, "no id at all"),
        (None, "one"),
        (None, None),
    ]


def embeddings(
    spark: SparkSession, rows: Iterable[tuple], element_type: pa.DataType = pa.float32()
) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "odd.name"], F.expr("map('kept', 1)"))
    )


def generate_words(count: int, seed: int = 0) -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstuvwé", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``collect_sorted_tuples``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
