"""Check source mixing against iteratively computed targets, and its token blocks against the input texts."""

import re
from collections import Counter, defaultdict
from random import Random
from statistics import variance

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.llm.support import (
    documents,
    sort_nulls_first,
    build_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import (
    get_final_plan,
    collect_dicts,
    read_table_rows,
    collect_sorted_tuples,
)
from voltmart.llm.jobs import source_mix_usage
from voltmart.llm.mixing import (
    mix_sources,
    permute,
    weights_by_name,
    round_robin_weights,
)

USAGE_COLUMNS = ("doc_id", "size", "source_size", "target", "taken")


def count_tokens(text: str | None) -> int:
    return len((text or "").encode().split())


def compute_expected_targets(sizes: Counter) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: (5, 2, 1)[rank % 3] for rank, name in enumerate(names)}, {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining_budget = 1.5 * sizes.total() - sum(capped.values())
        shares = {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                name: 2 * sizes[name]
                for name in uncapped
                if shares[name] > 2 * sizes[name]
            }
        ):
            return shares | capped
        capped |= newly_capped


def assert_meets_targets(usage: list[dict]) -> None:
    sizes, sampled_tokens = Counter(), Counter()
    for row in usage:
        sizes[row["source"]] += row["size"]
        sampled_tokens[row["source"]] += row["taken"]
    targets = compute_expected_targets(sizes)
    for row in usage:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert 0 <= row["taken"] <= 2 * row["size"]
    assert dict(sampled_tokens) == pytest.approx(targets, abs=0.501)


def build_traceable_rows() -> list[tuple]:
    """Build documents in which each token encodes its document ID and position."""
    rng = Random(0)
    texts = (
        " ".join(f"{doc_id}:{position}" for position in range(rng.randint(1, 60)))
        for doc_id in range(240)
    )
    return [(doc_id, text, "aabc"[doc_id % 4]) for doc_id, text in enumerate(texts)]


def test_handles_edge_case_rows_and_sources(spark, as_if_large):
    sources = [None, "", "Z", "é", "\uffee", "\N{AUTOMOBILE}", "a"]
    rows = [
        (*row, sources[index % 7]) for index, row in enumerate(build_edge_case_rows())
    ]
    rows += [(70, "", "no words"), *[(71, "one of many equal rows", "hot")] * 40]
    docs = with_conflicting_columns(documents(spark, rows))
    mix = mix_sources(
        docs, round_robin_weights([5, 2, 1]), 1.5, block_tokens=16, shard_blocks=64
    )
    usage = collect_dicts(mix.usage().select("source", *USAGE_COLUMNS))
    assert sort_nulls_first(
        (row["doc_id"], row["size"]) for row in usage
    ) == sort_nulls_first((doc_id, count_tokens(text)) for doc_id, text, _ in rows)
    assert_meets_targets(usage)
    assert mix.documents().dtypes == docs.dtypes
    assert mix.documents().where("doc_id = 71").count() == 80


def test_blocks_contain_sampled_tokens_and_shard_sources_are_multinomial(spark):
    weights = weights_by_name({"a": 1, "b": 1})
    mix = mix_sources(
        documents(spark, build_traceable_rows()),
        weights,
        0.8,
        block_tokens=4,
        shard_blocks=32,
    )
    blocks = collect_dicts(mix.blocks())
    usage = collect_dicts(mix.usage())
    token_counts = Counter(token for block in blocks for token in block["tokens"])
    assert Counter(
        int(token.split(":")[0]) for token in token_counts.elements()
    ) == Counter({row["doc_id"]: row["taken"] for row in usage})
    assert sum(len(block["tokens"]) != 4 for block in blocks) <= 3

    counts_by_source = defaultdict(set)
    for _, text, source in build_traceable_rows():
        counts_by_source[source].update(token_counts[token] for token in text.split())
    assert counts_by_source == {"a": {0, 1}, "b": {1, 2}, "c": {0}}
    midpoint_counts = Counter(
        {
            doc_id: token_counts[text.split()[count_tokens(text) // 2]]
            for doc_id, text, _ in build_traceable_rows()
        }
    )
    assert Counter(row.doc_id for row in mix.documents().collect()) == midpoint_counts

    shards = defaultdict(list)
    for block in blocks:
        shards[block["shard"]].append(block)
    assert all(
        sorted(block["slot"] for block in shard) == list(range(len(shard)))
        for shard in shards.values()
    )
    source_a_counts = [
        sum(block["source"] == "a" for block in shards[shard])
        for shard in range(len(shards) - 4)
    ]
    assert variance(source_a_counts) == pytest.approx(32 * 0.5 * 0.5, rel=0.6)


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark):
    def collect_usage(docs, seed: int) -> list[tuple]:
        return collect_sorted_tuples(
            mix_sources(
                docs, round_robin_weights([1]), 0.5, block_tokens=8, seed=seed
            ).usage(),
            *USAGE_COLUMNS,
        )

    docs = documents(spark, build_traceable_rows())
    reordered = documents(spark, build_traceable_rows()[::-1]).repartition(3)
    assert (
        collect_usage(reordered, 1) == collect_usage(docs, 1) != collect_usage(docs, 2)
    )


def test_permute_is_a_bijection_with_few_fixed_points(spark):
    indexes = spark.sql(
        "SELECT size, explode(sequence(0L, size - 1)) AS at FROM VALUES 1L, 2, 7, 64, 1000 AS t(size)"
    )
    permuted = collect_sorted_tuples(
        indexes.withColumn("to", permute(F.col("at"), F.col("size"), F.lit(5)))
    )
    assert sorted((size, new_index) for size, _, new_index in permuted) == [
        (size, index) for size, index, _ in permuted
    ]
    assert sum(index == new_index for _, index, new_index in permuted) < 15


def test_sample_mix_meets_targets_without_python_udfs(spark, sample_dir, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    usage = source_mix_usage(spark, sample_dir)
    assert usage.columns == list(USAGE_COLUMNS)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop",
        "".join([*plans, get_final_plan(usage)]),
    )
    sources = {
        row["doc_id"]: row["source"] for row in read_table_rows(sample_dir, "documents")
    }
    assert_meets_targets(
        [row | {"source": sources[row["doc_id"]]} for row in collect_dicts(usage)]
    )
