"""Parquet tables updated in numbered batches with atomic, idempotent writes.

Each batch is written to its own directory and is committed once Spark writes the ``_SUCCESS`` marker
there. An interrupted write therefore leaves the table unchanged, and a replayed batch is skipped.
"""

import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.schemas import Columns, conform_to_schema, to_ddl
from voltmart.settings import STATE_BUCKETS, partition_count
from voltmart.sources.storage import (
    hadoop_path,
    glob_paths,
    materialized,
    write_with_counts,
    write_text_file,
)

logger = logging.getLogger(__name__)

# Compaction threshold: a MergedTable bucket is rewritten as a single part once it has this many parts.
PARTS_PER_BUCKET = 16

_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class _BatchPart(NamedTuple):
    batch_no: int
    kind: str
    folder: str


class BatchTable:
    """A table made up of the latest overwrite batch and all later appends. Concurrent writers are not supported."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Columns,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.columns = columns
        self._partition_by = list(partition_by)
        self._written_here: set[_BatchPart] = set()
        self._parts: list[_BatchPart] = []
        for part in sorted(
            map(_parse_marker, glob_paths(spark, f"{folder}/batch_*/_SUCCESS"))
        ):
            self._take(part)

    @property
    def last_batch(self) -> int | None:
        return self._parts[-1].batch_no if self._parts else None

    @property
    def next_batch(self) -> int:
        return 0 if self.last_batch is None else self.last_batch + 1

    @property
    def batch_folders(self) -> dict[int, str]:
        return {part.batch_no: part.folder for part in self._parts}

    def has_batch(self, batch_no: int) -> bool:
        return self.last_batch is not None and batch_no <= self.last_batch

    def read(self) -> DataFrame:
        return _read_folders(
            self.spark, self.columns, [part.folder for part in self._parts]
        )

    def read_last_batch(self) -> DataFrame:
        return _read_folders(
            self.spark, self.columns, [part.folder for part in self._parts[-1:]]
        )

    def append(self, batch_no: int, rows: DataFrame) -> int:
        """Append ``rows`` and return the number of rows written, or 0 if the batch is a replay."""
        return self._write(batch_no, rows, "added")

    def replace(self, batch_no: int, rows: DataFrame) -> int:
        """Overwrite the table with ``rows``, which may be derived from the table itself.

        Obsolete batch directories are deleted only if this instance wrote them.
        """
        rows_written = self._write(batch_no, rows, "whole")
        for part in self._written_here.difference(self._parts):
            file_system, path = hadoop_path(self.spark, part.folder)
            file_system.delete(path, True)
            self._written_here.remove(part)
        return rows_written

    def _write(self, batch_no: int, rows: DataFrame, kind: str) -> int:
        if batch_no == self.last_batch:
            return 0
        if self.has_batch(batch_no):
            raise ValueError(
                f"{self.folder} is at batch {self.last_batch} and cannot go back to batch {batch_no}."
            )
        part = _BatchPart(
            batch_no,
            kind,
            f"{self.folder}/batch_{batch_no:06d}_{kind}_{uuid.uuid4().hex[:12]}",
        )

        def write_parquet(df: DataFrame) -> None:
            df.write.option(_MARK_SUCCESS, True).parquet(
                part.folder, partitionBy=self._partition_by
            )

        counts = write_with_counts(conform_to_schema(rows, self.columns), write_parquet)
        self._written_here.add(part)
        self._take(part)
        logger.info(
            "Batch %d wrote %d rows to %s",
            batch_no,
            counts["rows_written"],
            self.folder,
        )
        return counts["rows_written"]

    def _take(self, part: _BatchPart) -> None:
        if part.kind == "whole":
            self._parts.clear()
        self._parts.append(part)


class MergedTable:
    """A running aggregate of all batches so far, divided into buckets by a hash of ``bucket_by``.

    ``merge`` combines rows of the same key, which must include ``bucket_by``, and must give the same
    whether it sees rows at once or in stages. A batch is stored merged within itself. It reads and
    rewrites only those buckets that it touches and that have gathered many parts. A merged row
    that fails the condition ``live`` marks its key as removed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Columns,
        merge: Callable[[DataFrame], DataFrame],
        bucket_by: Sequence[str],
        live: str = "TRUE",
    ):
        self._table = BatchTable(
            spark,
            folder,
            {**columns, "bucket": "int", "whole": "boolean"},
            ["bucket", "whole"],
        )
        self._columns = columns
        self._merge = merge
        self._bucket_by = list(bucket_by)
        self._live = live
        bucket_count_markers = glob_paths(spark, f"{folder}/_buckets_*")
        if self._table.batch_folders and not bucket_count_markers:
            raise ValueError(
                f"{folder} is not divided into buckets. Build the table again in a new folder."
            )
        self._buckets = (
            int(bucket_count_markers[0].rpartition("_")[2])
            if bucket_count_markers
            else STATE_BUCKETS.of(spark) or partition_count(spark)
        )
        self._first_own_batch = self._table.next_batch
        self._parts: dict[int, list[_BatchPart]] = defaultdict(list)
        for batch_no, batch_folder in self._table.batch_folders.items():
            self._take(batch_no, batch_folder)

    @property
    def last_batch(self) -> int | None:
        return self._table.last_batch

    @property
    def next_batch(self) -> int:
        return self._table.next_batch

    @property
    def bucket(self) -> Column:
        return (
            F.pmod(F.xxhash64(*self._bucket_by), F.lit(self._buckets))
            .cast("int")
            .alias("bucket")
        )

    def buckets_of(self, rows: DataFrame) -> set[int]:
        return {row.bucket for row in rows.select(self.bucket).distinct().collect()}

    def buckets_changed(self, from_batch: int) -> set[int]:
        return {
            bucket
            for bucket, parts in self._parts.items()
            if parts[-1].batch_no >= from_batch
        }

    def add(self, batch_no: int, rows: DataFrame) -> None:
        if batch_no == self.last_batch:
            return
        merged_df = self._merge(conform_to_schema(rows, self._columns)).select(
            *self._columns
        )
        if compaction_candidates := {
            bucket
            for bucket, parts in self._parts.items()
            if len(parts) >= PARTS_PER_BUCKET
        }:
            with materialized(merged_df) as batch_df:
                compacted_buckets = compaction_candidates & self.buckets_of(batch_df)
                # Compaction drops older tombstones. Keep this batch's, or an emptied bucket would get no new part.
                self._write(
                    batch_no,
                    self._merge(batch_df.unionByName(self.read(compacted_buckets))),
                    compacted_buckets,
                )
        else:
            self._write(batch_no, merged_df, set())

    def read(
        self, buckets: Iterable[int] | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the merged rows, optionally filtered by ``buckets`` and by the ``bucket_by`` values in ``keys``."""
        buckets = (
            self._parts.keys() if buckets is None else self._parts.keys() & buckets
        )
        folders = [part.folder for bucket in buckets for part in self._parts[bucket]]
        rows = _read_folders(self._table.spark, self._columns, folders)
        if keys is not None:
            rows = rows.join(keys, self._bucket_by, "left_semi")
        needs_merge = any(len(self._parts[bucket]) > 1 for bucket in buckets)
        return (
            (self._merge(rows) if needs_merge else rows)
            .select(*self._columns)
            .filter(self._live)
        )

    def read_changed(self, batch_df: DataFrame) -> DataFrame:
        """Read the merged rows for the keys in ``batch_df``, which must be the latest batch. Skips other buckets."""
        return self.read(self.buckets_changed(self.last_batch), batch_df)

    def _write(
        self, batch_no: int, rows: DataFrame, compacted_buckets: set[int]
    ) -> None:
        if self.last_batch is None:
            write_text_file(
                self._table.spark, f"{self._table.folder}/_buckets_{self._buckets}", ""
            )
        bucketed_df = rows.select(
            "*", self.bucket, self.bucket.isin(compacted_buckets).alias("whole")
        )
        self._table.append(batch_no, bucketed_df.hint("rebalance", "bucket"))
        self._take(batch_no, self._table.batch_folders[batch_no])

    def _take(self, batch_no: int, batch_folder: str) -> None:
        """Register a batch's parts. Parts that it supersedes are deleted only if this instance wrote them."""
        for folder in glob_paths(self._table.spark, f"{batch_folder}/bucket=*/whole=*"):
            bucket, compacted_flag = (
                segment.partition("=")[2] for segment in folder.split("/")[-2:]
            )
            for obsolete_part in (
                self._parts.pop(int(bucket), ()) if compacted_flag == "true" else ()
            ):
                if obsolete_part.batch_no >= self._first_own_batch:
                    file_system, path = hadoop_path(
                        self._table.spark, obsolete_part.folder
                    )
                    file_system.delete(path, True)
            self._parts[int(bucket)].append(
                _BatchPart(
                    batch_no, "whole" if compacted_flag == "true" else "added", folder
                )
            )


def _read_folders(
    spark: SparkSession, columns: Columns, folders: list[str]
) -> DataFrame:
    if not folders:
        return conform_to_schema(spark.range(0).limit(0).drop("id"), columns)
    return spark.read.schema(to_ddl(columns)).parquet(*folders)


def _parse_marker(marker: str) -> _BatchPart:
    folder = marker.removesuffix("/_SUCCESS")
    _, batch_no, kind, _ = folder.rsplit("_", 3)
    return _BatchPart(int(batch_no), kind, folder)
