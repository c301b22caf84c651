"""Tests for the shared checkpoint directory and batch-updated tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import settings, collect_sorted_tuples
from voltmart.settings import STATE_BUCKETS
from voltmart.sources import batch_table
from voltmart.sources.batch_table import BatchTable, MergedTable
from voltmart.sources.storage import (
    CHECKPOINT_DIR_KEY,
    exists,
    materialize_with_counts,
    materialized,
    get_checkpoint_dir,
)

COLUMNS = {"id": "bigint"}


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df, counts = materialize_with_counts(spark.range(5), total=F.sum("id"))
    assert counts == {"rows_written": 5, "total": 10}
    assert all(
        spark.conf.get(CHECKPOINT_DIR_KEY) in file
        for file in materialized_df.inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_batch_writes_are_idempotent_and_atomic(spark, out_dir):
    table = BatchTable(spark, out_dir, COLUMNS)
    assert table.read().isEmpty()
    assert [table.append(0, spark.range(2)) for _ in range(2)] == [2, 0]
    with pytest.raises(PySparkException):
        table.replace(
            1,
            spark.range(100).selectExpr(
                "IF(id < 99, id, raise_error('made-up fault')) AS id"
            ),
        )

    reopened = BatchTable(spark, out_dir, COLUMNS)
    assert collect_sorted_tuples(reopened.read()) == [(0,), (1,)]
    reopened.append(1, spark.range(7, 8))
    assert collect_sorted_tuples(reopened.read()) == [(0,), (1,), (7,)]


def test_rejects_decreasing_batch_ids(spark, out_dir):
    BatchTable(spark, out_dir, COLUMNS).append(5, spark.range(1))
    with pytest.raises(ValueError, match="cannot go back"):
        BatchTable(spark, out_dir, COLUMNS).append(0, spark.range(1))


def test_cleanup_removes_only_versions_from_same_run(spark, out_dir):
    BatchTable(spark, out_dir, COLUMNS).replace(0, spark.range(1))
    table = BatchTable(spark, out_dir, COLUMNS)
    for batch_id in (1, 2, 3):
        table.replace(batch_id, table.read().selectExpr("id + 1 AS id"))
    assert collect_sorted_tuples(BatchTable(spark, out_dir, COLUMNS).read()) == [(3,)]
    assert sorted(
        int(version_dir.name.split("_")[1]) for version_dir in Path(out_dir).iterdir()
    ) == [0, 3]


def open_counts_table(spark, table_dir: str, live: str = "TRUE") -> MergedTable:
    def merge_counts(df):
        return df.groupBy("id").agg(F.sum("seen").alias("seen"))

    return MergedTable(
        spark, table_dir, {"id": "bigint", "seen": "bigint"}, merge_counts, ["id"], live
    )


def test_compaction_preserves_merged_table_contents(spark, out_dir, monkeypatch):
    monkeypatch.setattr(batch_table, "PARTS_PER_BUCKET", 2)
    for batch_id in range(4):
        batch_df = spark.sql(
            f"SELECT explode(array(-1L, -1L, {batch_id})) AS id, 1 AS seen"
        )
        # The first batch fixes the bucket count; later changes to the setting are ignored.
        with settings(spark, {STATE_BUCKETS.key: 2 + batch_id}):
            for _ in range(2):
                open_counts_table(spark, out_dir).add(batch_id, batch_df)
        table = open_counts_table(spark, out_dir)
        assert collect_sorted_tuples(table.read()) == [
            (-1, 2 * batch_id + 2),
            *((n, 1) for n in range(batch_id + 1)),
        ]
        assert collect_sorted_tuples(table.read_changed(batch_df)) == [
            (-1, 2 * batch_id + 2),
            (batch_id, 1),
        ]
    assert list(Path(out_dir).glob("*/*/whole=true"))


def test_batch_does_not_read_or_rewrite_unaffected_buckets(spark, out_dir, monkeypatch):
    monkeypatch.setattr(batch_table, "PARTS_PER_BUCKET", 1)
    table = open_counts_table(spark, out_dir)
    single_key_df = spark.sql("SELECT 7L AS id, 1 AS seen")
    table.add(0, spark.range(100).withColumn("seen", F.lit(1)))
    (affected_bucket,) = table.buckets_of(single_key_df)
    other_files = [
        file
        for file in Path(out_dir).rglob("*.parquet")
        if f"bucket={affected_bucket}" not in file.parts
    ]
    for file in other_files:
        file.write_text("Made up for the test: reading this as Parquet would fail.")

    table.add(1, single_key_df)
    assert collect_sorted_tuples(table.read_changed(single_key_df)) == [(7, 2)]
    assert (
        other_files
        and len(set(Path(out_dir).rglob("*.parquet")).symmetric_difference(other_files))
        == 1
    )


def test_deleted_key_is_hidden_then_purged_by_compaction(spark, out_dir, monkeypatch):
    monkeypatch.setattr(batch_table, "PARTS_PER_BUCKET", 2)
    with settings(spark, {STATE_BUCKETS.key: 1}):
        table = open_counts_table(spark, out_dir, live="seen != 0")
    for batch_id, (key, delta, expected) in enumerate(
        [(1, 5, [(1, 5)]), (1, -5, []), (2, 1, [(2, 1)])]
    ):
        table.add(batch_id, spark.sql(f"SELECT {key} AS id, {delta} AS seen"))
        assert collect_sorted_tuples(table.read()) == expected
    assert collect_sorted_tuples(open_counts_table(spark, out_dir).read()) == [(2, 1)]


def test_compaction_can_remove_last_key_in_bucket(spark, out_dir, monkeypatch):
    monkeypatch.setattr(batch_table, "PARTS_PER_BUCKET", 1)
    for batch_id, delta in enumerate([5, -5]):
        open_counts_table(spark, out_dir, live="seen != 0").add(
            batch_id, spark.sql(f"SELECT 1 AS id, {delta} AS seen")
        )
    assert open_counts_table(spark, out_dir, live="seen != 0").read().isEmpty()


def test_merged_table_rejects_unbucketed_data(spark, out_dir):
    BatchTable(spark, out_dir, COLUMNS).append(0, spark.range(1))
    with pytest.raises(ValueError, match="not divided into buckets"):
        open_counts_table(spark, out_dir)


def test_materialized_deletes_files_on_exit(spark):
    with materialized(spark.range(3)) as materialized_df:
        file = materialized_df.inputFiles()[0]
        assert materialized_df.count() == 3 and exists(spark, file)
    assert not exists(spark, file)
