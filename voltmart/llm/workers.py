"""Helpers for running NumPy and Arrow code on text columns in bounded memory, without a shuffle."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from voltmart.sources.storage import hadoop_path, new_temp_dir

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

# Word cache limits: number of entries and characters per word. These affect performance only.
MAX_CACHED_WORDS = 1 << 19
MAX_CACHED_WORD_LENGTH = 32

_PACKAGE_DIR = Path(__file__).parent.parent
_contexts_with_package = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors, and cap the Arrow batch size unless it is already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    # If the package is not a directory, it came from a --py-files archive and the executors already have it.
    if spark.sparkContext not in _contexts_with_package and _PACKAGE_DIR.is_dir():
        spark.sparkContext.addPyFile(_store_package(spark))
        _contexts_with_package.add(spark.sparkContext)


def _store_package(spark: SparkSession) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
            )
    location = f"{new_temp_dir(spark, 'code')}.zip"
    file_system, path = hadoop_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    file_system.deleteOnExit(path)
    return file_system.makeQualified(path).toString()


def encode_utf8(text_col: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")


def iter_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Split a batch into chunks of about ``chunk_bytes``, without splitting any individual text."""
    sizes = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // chunk_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    return (texts[start:stop] for start, stop in zip(boundaries, boundaries[1:]))


def as_strings(texts: pa.Array) -> list[str]:
    """Decode UTF-8 texts to Python strings, replacing malformed bytes with U+FFFD."""
    return [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]


def map_distinct(
    values: pa.Array, func: Callable, return_type: pa.DataType
) -> pa.Array:
    """Map ``func`` over ``values``, calling it only once per distinct value."""
    encoded = values.dictionary_encode()
    return pa.array(
        map(func, encoded.dictionary.to_numpy(zero_copy_only=False)), return_type
    ).take(encoded.indices)


class WordCache(dict):
    """Memoize ``func`` on lookup. Only short words are cached, and the cache is cleared when full."""

    def __init__(self, func: Callable):
        super().__init__()
        self._function = func

    def __missing__(self, word: str):
        result = self._function(word)
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            if len(self) >= MAX_CACHED_WORDS:
                self.clear()
            self[word] = result
        return result


def with_text_udf(
    df: DataFrame,
    output_col: str,
    text_col: str,
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    chunk_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add or replace ``output_col`` by applying ``func`` to the UTF-8 encoded texts, treating null as empty.

    Only the text column is serialized to Python, so the other columns can have any name and type.
    """
    prepare_workers(df.sparkSession)

    @F.arrow_udf(from_arrow_type(return_type))
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk).cast(return_type) for chunk in iter_chunks(texts, chunk_bytes)]
        )

    return df.withColumn(output_col, process_batch(encode_utf8(text_col)))
