"""Test that operators return exact results and distribute hot keys across tasks."""

from collections import defaultdict
from itertools import accumulate, product
from random import Random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tests.brute_force import edit_distance
from tests.support import get_final_plan, settings, collect_sorted_tuples
from voltmart.operators.components import connected_components
from voltmart.operators.near_match import nearest_within_one_edit
from voltmart.operators.numbering import with_prefix_sum, with_unique_id
from voltmart.operators.ranking import latest_rows, rank_scores
from voltmart.operators.skew import (
    HotKeys,
    build_hot_key_filter,
    lookup_join,
    many_to_many_join,
    build_preaggregation_filter,
)
from voltmart.operators.timelines import merge_spells, build_scd2_versions
from voltmart.settings import HOT_KEY_ROWS, HOT_PAIR_ROWS

PARTITIONS = 16


@pytest.fixture
def many_tasks(spark, as_if_large):
    with settings(spark, {"spark.sql.shuffle.partitions": PARTITIONS}):
        yield


def create_skewed_df(spark, num_rows: int) -> DataFrame:
    """Create a DataFrame where key 0 has a third of the rows and the remaining keys have two rows each."""
    return spark.range(num_rows).selectExpr(
        "id", "IF(id % 3 = 0, 0, id div 3 + 1) AS key"
    )


def max_partition_share(df: DataFrame) -> float:
    sizes = [
        size
        for _, size in df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_hot_key_count_is_bounded_by_partition_count(spark, many_tasks):
    assert HotKeys.find(spark.range(1000), ["id"]) is None
    assert (
        HotKeys.find(
            spark.range(10_000).selectExpr("id % 100 AS key"), ["key"]
        ).slices.count()
        == PARTITIONS
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_excluding_hot_keys_removes_shuffle_skew(spark, many_tasks, hot_key):
    df = create_skewed_df(spark, 9000).withColumn(
        "key", F.expr(f"IF(key = 0, {hot_key}, key)")
    )
    is_hot = build_hot_key_filter(df, F.col("key"))
    assert 3000 <= df.filter(is_hot).count() == 9000 - df.filter(~is_hot).count() < 3100
    assert max_partition_share(df.filter(~is_hot).repartition("key")) < 1.5 / PARTITIONS


def test_preaggregation_filter_selects_repeated_keys(spark, many_tasks):
    assert build_preaggregation_filter(spark.range(9000), F.col("id")) is None
    low_cardinality_df = spark.range(9000).selectExpr("id % 900 AS key")
    assert (
        low_cardinality_df.filter(
            build_preaggregation_filter(low_cardinality_df, F.col("key"))
        ).count()
        == 9000
    )

    df = spark.range(9000).selectExpr("IF(id % 3 = 0, NULL, id) AS key")
    is_repeated = build_preaggregation_filter(df, F.col("key"))
    assert (
        3000
        <= df.filter(is_repeated).count()
        == 9000 - df.filter(~is_repeated).count()
        < 3600
    )
    assert (
        max_partition_share(df.filter(~is_repeated).repartition("key"))
        < 1.5 / PARTITIONS
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_lookup_join_distributes_hot_key_across_partitions(spark, many_tasks, hot_key):
    df = create_skewed_df(spark, 9000).withColumn(
        "key", F.expr(f"IF(key = 0, {hot_key}, key)")
    )
    lookup_df = df.filter("key % 7 != 1").groupBy("key").count()
    joined_df = lookup_join(df, lookup_df, ["key"], "id", "left")
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        df.join(lookup_df, "key", "left")
    )
    assert (
        max_partition_share(joined_df.filter("count IS NULL OR count > 0"))
        < 2.5 / PARTITIONS
    )


def test_many_to_many_join_distributes_hot_key_across_partitions(spark, many_tasks):
    left_df = create_skewed_df(spark, 600)
    right_df = create_skewed_df(spark, 900).withColumnRenamed("id", "other_id")
    joined_df = many_to_many_join(left_df, right_df, "key", "id", "other_id")
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        left_df.join(right_df, "key")
    )
    assert max_partition_share(joined_df) < 2.5 / PARTITIONS


@pytest.mark.parametrize("broadcast_bytes", [-1, 10**7])
@pytest.mark.parametrize("hot_from", [10, 299, 300])
def test_match_ids_are_deterministic_without_post_join_sort(
    spark, many_tasks, hot_from, broadcast_bytes
):
    left_df = create_skewed_df(spark, 600)
    right_df = create_skewed_df(spark, 900).selectExpr(
        "xxhash64(id) AS other_id", "key"
    )
    with settings(
        spark,
        {
            HOT_PAIR_ROWS.key: hot_from,
            "spark.sql.autoBroadcastJoinThreshold": broadcast_bytes,
        },
    ):
        joined_df, rerun_df = (
            many_to_many_join(
                left_df.repartition(num_partitions),
                right_df.repartition(num_partitions),
                "key",
                "id",
                "other_id",
                "match_id",
            )
            for num_partitions in (2, 7)
        )
        matches = collect_sorted_tuples(joined_df)
        plan = get_final_plan(joined_df)
        assert collect_sorted_tuples(rerun_df) == matches
    assert [match[:-1] for match in matches] == collect_sorted_tuples(
        left_df.join(right_df, "key")
    )
    assert len({match[-1] for match in matches if match[-1] > 0}) == len(matches)
    above_join, below_join = plan.split("SortMergeJoin")
    assert (above_join.count("Sort ["), below_join.count("Sort [")) == (0, 2)


def test_ids_are_unique_and_do_not_depend_on_partitioning(spark):
    keys_df = spark.range(50_000).selectExpr("string(id) AS key")
    id_key_pairs = collect_sorted_tuples(
        with_unique_id(keys_df, "key", "number"), "number", "key"
    )
    assert len(dict(id_key_pairs)) == 50_000 and id_key_pairs[0][0] > 0
    assert (
        collect_sorted_tuples(
            with_unique_id(keys_df.repartition(7), "key", "number"), "number", "key"
        )
        == id_key_pairs
    )


def test_prefix_sum_spans_range_partition_boundaries(spark, many_tasks):
    df = spark.range(3000).selectExpr(
        "xxhash64(id) AS key", "id % 5 * 1000000000 AS weight"
    )
    keys, weights = zip(*collect_sorted_tuples(df))
    totals_df = with_prefix_sum(df, "key", F.col("weight"), "before")
    assert collect_sorted_tuples(totals_df, "key", "before") == list(
        zip(keys, accumulate(weights, initial=0))
    )


def test_latest_rows_returns_entire_row_including_nulls(spark):
    df = spark.sql(
        "VALUES (1, 1, 'old', 2), (1, 2, NULL, 3), (NULL, 1, 'x', 4) AS (key, time, text, n)"
    )
    assert collect_sorted_tuples(latest_rows(df, ["key"], ["time"], n=F.sum("n"))) == [
        (None, 1, "x", 4),
        (1, 2, None, 5),
    ]


def test_rank_scores_matches_window_rank(spark):
    score_expr = (
        "IF(id % 11 = 0, NULL, cast(hash(id) % 500 / 100 AS decimal(10,4))) AS score"
    )
    df = spark.range(3000).selectExpr("id % 3 AS key", score_expr)
    window = Window.partitionBy("key")
    rank = F.when(
        F.col("score").isNotNull(), F.rank().over(window.orderBy(F.desc("score")))
    )
    expected_df = df.select(
        "key", "score", rank.alias("rank"), F.count("*").over(window).alias("size")
    ).distinct()
    assert collect_sorted_tuples(
        rank_scores(df, ["key"], "score")
    ) == collect_sorted_tuples(expected_df)


def test_scd2_versions_match_with_and_without_hot_key_splitting(spark, many_tasks):
    long_then_short_runs = (
        "CASE WHEN id < 3000 THEN 1 WHEN id < 4000 THEN NULL ELSE hash(id) % 2 END"
    )
    df = create_skewed_df(spark, 6000).selectExpr(
        "key", "id", "id div 5 AS time", f"{long_then_short_runs} AS value"
    )
    split_versions = collect_sorted_tuples(
        build_scd2_versions(df, ["key"], "time", "id", "value")
    )
    with settings(spark, {HOT_KEY_ROWS.key: 10**9}):
        assert split_versions == collect_sorted_tuples(
            build_scd2_versions(df, ["key"], "time", "id", "value")
        )
    assert split_versions[:2] == [(0, 1, 1, 0, 600, 600), (0, 2, None, 600, 800, 200)]


def test_staged_interval_merge_matches_single_pass(spark):
    time_expr = "TIMESTAMP_NTZ '2025-01-06' + make_dt_interval(0, pmod(hash(id), 9000))"
    intervals_df = spark.range(2000).selectExpr(
        "id % 40 AS key",
        "id % 3 AS part",
        f"{time_expr} AS first_seen",
        f"{time_expr} AS last_seen",
        "1 AS sightings",
    )
    single_pass = collect_sorted_tuples(merge_spells(intervals_df, ["key"], 14))
    assert (
        collect_sorted_tuples(
            merge_spells(merge_spells(intervals_df, ["key", "part"], 14), ["key"], 14)
        )
        == single_pass
    )
    assert len(single_pass) > 80


def test_connected_components_of_chain_star_and_isolated_pairs(spark, as_if_large):
    nodes = Random(4).sample(range(-(10**12), 10**12), 1000)
    chain = nodes[:600]
    star = nodes[600:900]
    pair_nodes = nodes[900:]
    pairs = list(zip(pair_nodes[::2], pair_nodes[1::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((node, star[0]) for node in star),
        *pairs,
        *pairs,
    ]

    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )
    assert all(
        component in members for component, members in nodes_by_component.items()
    )


def test_fuzzy_match_agrees_with_brute_force_on_all_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("ab\N{AUTOMOBILE}", repeat=length)
    ]
    candidates = list(enumerate(Random(5).choices(texts, k=12) + [""]))
    expected = []
    for text in sorted(texts):
        distance, candidate_id = min(
            (edit_distance(text, candidate), candidate_id)
            for candidate_id, candidate in candidates
        )
        expected.append(
            (text, candidate_id, distance) if distance <= 1 else (text, None, None)
        )

    queries_df = spark.createDataFrame([(text,) for text in texts], "text string")
    matches_df = nearest_within_one_edit(
        queries_df,
        spark.createDataFrame(candidates, "id bigint, text string"),
        "text",
        "id",
    )
    assert collect_sorted_tuples(matches_df, "text", "id", "edit_distance") == expected


def test_fuzzy_match_does_not_hang_on_very_long_string(spark):
    queries_df = spark.sql("SELECT repeat('ab', 500000) AS text")
    candidates_df = spark.sql("SELECT 1 AS id, 'ab' AS text")
    assert collect_sorted_tuples(
        nearest_within_one_edit(queries_df, candidates_df, "text", "id"), "id"
    ) == [(None,)]
