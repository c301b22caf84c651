"""Test market analyses that have no SQL equivalent against brute-force results or expected invariants."""

import unicodedata
from collections import Counter, defaultdict
from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from tests.brute_force import edit_distance
from tests.support import (
    assert_matches_sql,
    append_input_tables,
    collect_dicts,
    run_sql,
    settings,
    read_table_rows,
    collect_sorted_tuples,
)
from voltmart.functions.plain_sql import FACTS, PLAUSIBLE_OFFER_FILTER
from voltmart.operators import boxes, neighbours
from voltmart.operators.neighbours import find_nearest_neighbours
from voltmart.plans.market.dashboard import (
    dashboard_sample,
    market_cube,
    range_price_trend,
)
from voltmart.plans.market.identity import (
    TWIN_FIGURES,
    manufacturer_alias_match,
    vehicle_twin_groups,
)
from voltmart.plans.market.plain_sql import MARKET_CUBE
from voltmart.plans.market.rivals import COMPARED_FIGURES, vehicle_nearest_rivals


def trim(text: str | None) -> str:
    return (text or "").strip(" ")


def normalize_name(name: str) -> str:
    decomposed = unicodedata.normalize("NFD", trim(name))
    return "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    ).lower()


def test_cube_counts_distinct_names_per_group_with_nulls_and_duplicate_ids(
    spark, tmp_path
):
    # Synthetic star schema. Each model name spans several cube cells, and one spans nearly all of them.
    rng = Random(1)
    manufacturer_pairs = [
        (1, "Aura"),
        (1, "Aura"),
        (2, "Aura"),
        (3, "Bolt"),
        (3, "Boat"),
        (4, None),
        (None, "Idle"),
    ]
    vehicles = [
        {
            "vehicle_id": i % 280,
            "manufacturer_id": rng.choice([1, 2, 3, 4, 99, None]),
            "model_name": rng.choice(
                ["Concept", "Concept", "", None, f"Type {i % 30}", f"Type {i}"]
            ),
            "class": rng.choice(["mini", "Mini", "", None]),
            "drivetrain": rng.choice(["AWD", "RWD", None]),
        }
        for i in range(300)
    ]
    specs = [
        {
            "spec_id": i % 400,
            "vehicle_id": rng.choice([*range(290), None]),
            "price_gbp": rng.choice([0, 29_471, 2**31 - 1, None]),
            "range_miles": rng.choice([0, 245, -30, None]),
        }
        for i in range(500)
    ]
    manufacturers = [
        {"manufacturer_id": manufacturer_id, "manufacturer_name": name}
        for manufacturer_id, name in manufacturer_pairs
    ]
    data_dir = append_input_tables(
        tmp_path, manufacturers=manufacturers, vehicles=vehicles, vehicle_specs=specs
    )
    assert_matches_sql(market_cube(spark, data_dir), MARKET_CUBE, data_dir)


def test_alias_match(spark, data_dir):
    manufacturers = [
        (row["manufacturer_id"], row["manufacturer_name"])
        for row in read_table_rows(data_dir, "manufacturers")
    ]
    normalized = {name: normalize_name(name) for _, name in manufacturers}
    company_counts = Counter(
        trim(row["company"]) for row in read_table_rows(data_dir, "bronze_listings")
    )
    expected = []
    for company in sorted(company_counts.keys() - {"", *map(trim, normalized)}):
        query = normalize_name(company)
        distance, *best_match = min(
            (edit_distance(query, normalized[name]), manufacturer_id, name)
            for manufacturer_id, name in manufacturers
        )
        expected.append(
            (
                company,
                company_counts[company],
                *((*best_match, distance) if distance <= 1 else [None] * 3),
            )
        )
    assert collect_sorted_tuples(manufacturer_alias_match(spark, data_dir)) == expected


def test_twin_groups_match_brute_force_connected_components(spark, data_dir):
    rows = {row["id"]: row for row in read_table_rows(data_dir, "bronze_listings")}
    keys_by_id = defaultdict(list)
    ids_by_key = defaultdict(list)
    for row_id, row in rows.items():
        spec_values = tuple(trim(row[name]) for name in TWIN_FIGURES)
        has_digits = all(set(text) & set("0123456789") for text in spec_values)
        for key in filter(None, (trim(row["model"]), has_digits and spec_values)):
            keys_by_id[row_id].append(key)
            ids_by_key[key].append(row_id)

    expected = {}
    for root_id in sorted(rows):
        component, stack = set(), [] if root_id in expected else [root_id]
        while stack:
            component.add(member := stack.pop())
            stack += [
                neighbour
                for key in keys_by_id[member]
                for neighbour in ids_by_key.pop(key, [])
            ]
        companies = {trim(rows[member]["company"]) for member in component} - {""}
        expected |= {
            member: (member, root_id, len(component), len(companies))
            for member in component
        }
    assert collect_sorted_tuples(vehicle_twin_groups(spark, data_dir)) == sorted(
        expected.values()
    )


def test_sample_is_stratified_weighted_and_deterministic(spark, data_dir):
    select_list = (
        "spec_id, class, manufacturer_name, model_name, range_miles, price_gbp"
    )
    not_null_filter = (
        "class IS NOT NULL AND range_miles IS NOT NULL AND price_gbp IS NOT NULL"
    )
    points = run_sql(
        f"SELECT {select_list} FROM {FACTS} WHERE {not_null_filter}", data_dir
    )
    population = {row["spec_id"]: row for row in points.to_pylist()}
    sample = collect_dicts(dashboard_sample(spark, data_dir))
    assert all(population[row["spec_id"]].items() < row.items() for row in sample)
    assert sorted({(row["spec_id"],) for row in sample}) == collect_sorted_tuples(
        dashboard_sample(spark, data_dir), "spec_id"
    )

    for market_class in {row["class"] for row in population.values()}:
        stratum, sampled = (
            [row for row in rows if row["class"] == market_class]
            for rows in (population.values(), sample)
        )
        assert len(sampled) == min(len(stratum), 200)
        assert sum(row["sample_weight"] for row in sampled) == pytest.approx(
            len(stratum)
        )
        for name in ("price_gbp", "range_miles", "spec_id"):
            values, sampled_values = (
                np.sort([row[name] for row in rows]) for rows in (stratum, sampled)
            )
            cdfs = [
                np.searchsorted(observed, values, "right") / len(observed)
                for observed in (values, sampled_values)
            ]
            assert np.abs(cdfs[0] - cdfs[1]).max() <= 0.2


def test_trend_with_constant_range_or_price(spark, tmp_path):
    points = {
        "one price": [(30_001, 101), (30_001, 203), (30_001, 307)],
        "one range": [(20_001, 333), (30_007, 333)],
    }
    vehicles = [
        {"vehicle_id": vehicle_id, "manufacturer_id": 1, "class": name}
        for vehicle_id, name in enumerate(points)
    ]
    append_input_tables(
        tmp_path,
        manufacturers=[{"manufacturer_id": 1, "manufacturer_name": "Aura"}],
        vehicles=vehicles,
    )
    for file_no, repeats in enumerate((1, 3, 7)):
        offers = [
            (vehicle_id, *offer)
            for vehicle_id, name in enumerate(points)
            for offer in points[name] * repeats
        ]
        columns = ("spec_id", "vehicle_id", "price_gbp", "range_miles")
        specs = [
            dict(zip(columns, (spec_id, *offer)))
            for spec_id, offer in enumerate(offers, 100 * file_no)
        ]
        append_input_tables(tmp_path, vehicle_specs=specs)
    assert collect_sorted_tuples(range_price_trend(spark, str(tmp_path))) == [
        ("one price", 33, 0.0, 30_001.0, None),
        ("one range", 22, None, None, None),
    ]


def test_rounding_error_does_not_create_trend_for_constant_values(spark, tmp_path):
    cases = [
        (kind, miles, row_count)
        for kind in ("range", "price")
        for miles in range(25, 500, 10)
        for row_count in (3, 7, 11)
    ]
    vehicles = [
        {"vehicle_id": case_id, "manufacturer_id": 1, "class": str(case_id)}
        for case_id in range(len(cases))
    ]
    append_input_tables(
        tmp_path,
        manufacturers=[{"manufacturer_id": 1, "manufacturer_name": "Aura"}],
        vehicles=vehicles,
    )
    for file_no in range(2):
        offers = [
            (
                (case_id, 20_000 + 997 * step, miles)
                if kind == "range"
                else (case_id, 7_500 + 100 * miles, 100 + 7 * step)
            )
            for case_id, (kind, miles, row_count) in enumerate(cases)
            for step in range(file_no * row_count, (file_no + 1) * row_count)
        ]
        columns = ("spec_id", "vehicle_id", "price_gbp", "range_miles")
        specs = [
            dict(zip(columns, (spec_id, *offer)))
            for spec_id, offer in enumerate(offers, 10_000 * file_no)
        ]
        append_input_tables(tmp_path, vehicle_specs=specs)

    trends = collect_sorted_tuples(range_price_trend(spark, str(tmp_path)))
    assert len(trends) == len(cases)
    for case_id, _, *trend in trends:
        kind, miles, _ = cases[int(case_id)]
        assert trend == (
            [None] * 3 if kind == "range" else [0.0, 7_500 + 100 * miles, None]
        )


def assert_nearest(actual: list[tuple], points: np.ndarray, owners: np.ndarray) -> None:
    """Check ``actual``, a sorted list of (row, rank, neighbour row, distance), against a brute-force search."""
    expected = []
    for row, (point, owner) in enumerate(zip(points, owners)):
        distances = np.sort(np.linalg.norm(points[owners != owner] - point, axis=1))[:5]
        expected += [
            (row, rank, distance) for rank, distance in enumerate(distances, 1)
        ]
    assert [pair[:2] for pair in actual] == [pair[:2] for pair in expected]
    assert len(
        {
            (row, neighbour)
            for row, _, neighbour, _ in actual
            if owners[row] != owners[neighbour]
        }
    ) == len(actual)
    recomputed = [
        np.linalg.norm(points[row] - points[neighbour])
        for row, _, neighbour, _ in actual
    ]
    assert np.allclose(
        [[pair[3] for pair in actual], recomputed],
        [pair[2] for pair in expected],
        rtol=0,
        atol=1e-9,
    )


def test_nearest_rivals_match_brute_force(spark, data_dir):
    sql = f"""
        FROM {FACTS}
        WHERE {PLAUSIBLE_OFFER_FILTER} AND battery_kwh BETWEEN 10 AND 200 AND weight_kg BETWEEN 1000 AND 3500
            AND zero_to_sixty_sec BETWEEN 2 AND 23 AND model_name IS NOT NULL
        QUALIFY spec_id = min(spec_id) OVER (PARTITION BY manufacturer_name, model_name) ORDER BY spec_id
    """
    models = run_sql(sql, data_dir).to_pylist()
    rivals = collect_sorted_tuples(vehicle_nearest_rivals(spark, data_dir))
    if not models:
        assert not rivals
        return
    points = np.array(
        [[model[name] for name in COMPARED_FIGURES] for model in models], dtype=float
    )
    index_by_id = {model["spec_id"]: i for i, model in enumerate(models)}
    actual = [
        (index_by_id[spec_id], rank, index_by_id[rival_id], distance)
        for spec_id, _, _, rank, rival_id, distance, _ in rivals
    ]
    scales = np.where(np.ptp(points, axis=0) > 0, points.std(axis=0), np.inf)
    assert_nearest(
        actual,
        points / scales,
        np.array([model["manufacturer_name"] for model in models]),
    )
    for spec_id, manufacturer, name, _, rival_id, _, price_diff in rivals:
        model = models[index_by_id[spec_id]]
        assert (manufacturer, name) == (model["manufacturer_name"], model["model_name"])
        assert (
            price_diff
            == models[index_by_id[rival_id]]["price_gbp"] - model["price_gbp"]
        )


def test_neighbours_across_cells_when_one_owner_fills_whole_cells(spark, as_if_large):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(4500, 4))
    owners = rng.integers(1, 4, 4500)
    points[:1500], owners[:1500] = rng.normal(2, 0.01, (1500, 4)), 0
    points[1500:3000] = -1
    rows = zip(range(4500), owners.tolist(), points.tolist())
    points_df = spark.createDataFrame(
        rows, "id bigint, owner bigint, point array<double>"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 12}):
        assert_nearest(
            collect_sorted_tuples(
                find_nearest_neighbours(points_df, 4, 5),
                "id",
                "place",
                "other_id",
                "distance",
            ),
            points,
            owners,
        )


def create_points_df(spark, points: np.ndarray, owners: np.ndarray):
    rows = zip(range(len(points)), owners.tolist(), points.tolist())
    return spark.createDataFrame(rows, "id bigint, owner bigint, point array<double>")


def generate_points(shape: str, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate four-dimensional points and their owner IDs for the named distribution."""
    rng = np.random.default_rng(0)
    indices = np.arange(count)
    points = rng.normal(size=(count, 4))
    owners = rng.integers(0, 50, count)
    return {
        "scattered": (points, owners),
        "grid": (points.round(), owners),
        "two heaps of copies": (np.eye(4)[indices % 2], indices % 2),
        "hardly any others": (points, indices.clip(max=3)),
    }[shape]


def test_neighbour_search_prunes_candidate_pairs_before_ranking(spark, as_if_large):
    points, owners = generate_points("scattered", 4000)
    with (
        settings(spark, {"spark.sql.shuffle.partitions": 16}),
        patch.object(
            neighbours, "first_per_group", wraps=neighbours.first_per_group
        ) as ranking_spy,
    ):
        neighbours_df = find_nearest_neighbours(
            create_points_df(spark, points, owners), 4, 5
        )
        assert_nearest(
            collect_sorted_tuples(neighbours_df, "id", "place", "other_id", "distance"),
            points,
            owners,
        )
        assert ranking_spy.call_args_list[0].args[0].count() < 1.5 * 5 * len(points)


@pytest.mark.parametrize("shape", ["grid", "two heaps of copies", "hardly any others"])
def test_neighbours_are_exact_in_cells_of_bounded_size(spark, monkeypatch, shape):
    points, owners = generate_points(shape, 3001)
    monkeypatch.setattr(neighbours, "CELL_POINTS", 100)
    with patch.object(
        neighbours, "materialize", wraps=neighbours.materialize
    ) as materialize_spy:
        neighbours_df = find_nearest_neighbours(
            create_points_df(spark, points, owners), 4, 5
        )
    assert_nearest(
        collect_sorted_tuples(neighbours_df, "id", "place", "other_id", "distance"),
        points,
        owners,
    )
    assert (
        max(
            Counter(
                collect_sorted_tuples(materialize_spy.call_args_list[0].args[0], "cell")
            ).values()
        )
        <= 110
    )


@pytest.mark.parametrize(
    "shape", ["scattered", "grid", "two heaps of copies", "hardly any others"]
)
def test_distance_computations_per_point_grow_sublinearly_with_cell_size(shape):
    def count_distances_per_point(count: int) -> float:
        coordinates, owners = generate_points(shape, count)
        points = boxes.Points(np.arange(count), owners, coordinates)
        with patch.object(boxes, "_lengths", wraps=boxes._lengths) as lengths_spy:
            boxes.nearest(points, points, np.full((count, 5), np.inf))
        return (
            sum(call.args[0][..., 0].size for call in lengths_spy.call_args_list)
            / count
        )

    assert count_distances_per_point(8000) < 2 * count_distances_per_point(1000)


@pytest.mark.parametrize("count", [1, 2, 7])
def test_neighbours_with_fewer_points_than_cells(spark, count):
    points, owners = generate_points("scattered", count)
    neighbours_df = find_nearest_neighbours(
        create_points_df(spark, points, owners), 4, 5
    )
    assert_nearest(
        collect_sorted_tuples(neighbours_df, "id", "place", "other_id", "distance"),
        points,
        owners,
    )
