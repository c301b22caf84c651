"""Atomic table overwrites using versioned directories.

Each table directory has two slots. A new version is written to the inactive slot and committed by
adding a numbered marker file. A failed write therefore leaves the table unchanged, and at most two
versions are stored at a time.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from voltmart.sources.storage import glob_paths, write_text_file


def get_current_version_dir(spark: SparkSession, folder: str) -> str:
    """Return the directory of the current version, or ``folder`` itself if no version has been committed."""
    version = _get_current_version(spark, folder)
    return _slot_path(folder, version) if version else folder


@contextmanager
def next_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the inactive slot to overwrite, and commit it as the current version if the block succeeds."""
    version = _get_current_version(spark, folder) + 1
    yield _slot_path(folder, version)
    write_text_file(spark, f"{_slot_path(folder, version)}/_version_{version}", "")


def _get_current_version(spark: SparkSession, folder: str) -> int:
    markers = glob_paths(spark, f"{folder}/slot_*/_version_*")
    return max((int(marker.rpartition("_")[2]) for marker in markers), default=0)


def _slot_path(folder: str, version: int) -> str:
    return f"{folder}/slot_{version % 2}"
