"""Check shard assignment against a greedy reference scheduler that assigns one group at a time."""

import heapq
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, build_edge_case_rows, with_conflicting_columns
from tests.support import collect_dicts, read_table_rows, collect_sorted_tuples
from voltmart.llm.jobs import balanced_shards
from voltmart.llm.sharding import assign_shards, assign_to_least_loaded, write_shards


def compute_greedy_loads(weights: Iterable[int], num_shards: int) -> list[int]:
    loads = [0] * num_shards
    for weight in sorted(weights, reverse=True):
        loads[loads.index(min(loads))] += weight
    return loads


def assert_valid_shard_assignment(assignments: list[tuple], num_shards: int) -> None:
    """Check (group, size, shard, slot) tuples for one shard per group, greedy loads and contiguous slots."""
    weights = Counter()
    group_shard_pairs = set()
    loads = [0] * num_shards
    slots = defaultdict(list)
    for group, size, shard, slot in assignments:
        weights[group] += size
        loads[shard] += size
        group_shard_pairs.add((group, shard))
        slots[shard].append(slot)
    assert len(group_shard_pairs) == len(weights)
    assert loads == compute_greedy_loads(weights.values(), num_shards)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_batch_assignment_matches_per_group_assignment(shards):
    rng = Random(shards)
    batches = [
        (weight, rng.choice([1, 2, 30, 500]))
        for weight in sorted(rng.sample(range(1, 300), 20))[::-1]
    ]
    heap = [(0, shard) for shard in range(shards)]
    loads = [0] * shards
    for weight, count in (batches := [(100_000, 1), *batches]):
        for shard, num_groups in assign_to_least_loaded(heap, weight, count).items():
            loads[shard] += weight * num_groups
    assert loads == compute_greedy_loads(Counter(dict(batches)).elements(), shards)
    assert heapq.nsmallest(shards, heap) == sorted(
        (load, shard) for shard, load in enumerate(loads)
    )


def test_handles_edge_case_rows_with_group_and_size_skew(spark, as_if_large):
    texts = (
        ["copied"] * 100
        + [f"{number:04d}" for number in range(150)]
        + ["y" * size for size in range(40)]
    )
    rows = [
        *build_edge_case_rows(),
        *[(7, "wholly repeated")] * 30,
        *enumerate(texts, 100),
    ]
    size = F.coalesce(F.length("text"), F.lit(0)) % 1000 + 1
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, rows)), 5, F.col("text"), size
    )
    assert (
        dict(sharded_df.dtypes)["size"] == "map<string,int>"
        and sharded_df.columns.count("shard") == 1
    )
    assignments = collect_sorted_tuples(
        sharded_df.select("text", size, "shard", "slot")
    )
    assert len(assignments) == len(rows)
    assert_valid_shard_assignment(assignments, 5)


def test_assignment_ignores_input_order_and_shards_are_written_in_slot_order(
    spark, out_dir
):
    rows = [(doc_id, "z" * (doc_id % 17)) for doc_id in range(60)]
    sharded_df, reordered_df = (
        assign_shards(df, 3, F.col("text"), F.nullif(F.length("text"), F.lit(5)))
        for df in (documents(spark, rows), documents(spark, rows[::-1]).repartition(3))
    )
    assert collect_sorted_tuples(sharded_df) == collect_sorted_tuples(reordered_df)
    write_shards(sharded_df, out_dir)
    slots = [
        pq.read_table(f"{out_dir}/shard={shard}")["slot"].to_pylist()
        for shard in range(3)
    ]
    assert sum(map(len, slots)) == 60 and all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots
    )


def test_sample_documents_are_assigned_to_balanced_shards(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(sample_dir, "documents")
    }
    actual = collect_dicts(balanced_shards(spark, sample_dir))
    assert {
        row["doc_id"]: (row["size"], row["text_crc32"], row["law"], row["grown_shard"])
        for row in actual
    } == {
        doc_id: (len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    }
    assert_valid_shard_assignment(
        [
            (texts[row["doc_id"]], row["size"], row["shard"], row["slot"])
            for row in actual
        ],
        40,
    )
