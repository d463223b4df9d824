"""Tests for nearest-neighbour search and clustering against brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from brickyield.functions.geo import to_cartesian
from brickyield.operators.clusters import cluster_places
from brickyield.operators.components import connected_components
from brickyield.operators.nearest import find_nearby_sites, nearest
from brickyield.plans.addresses import address_clusters
from brickyield.plans.geocoding import recover_unmatched_listings, reverse_geocode
from brickyield.plans.modelling import comparable_sales
from brickyield.session import create_small_df
from tests import brute_force
from tests.support import (
    read_rows,
    collect_sorted_rows,
    rows_read,
    session_settings,
    run_reference_query,
)

PLACES_SCHEMA = "place_id bigint, latitude double, longitude double"


def create_places_df(spark, places):
    return create_small_df(
        spark, [tuple(place.values()) for place in places], PLACES_SCHEMA
    )


def generate_edge_case_places(seed: int) -> list[dict]:
    """Generate places with polar, antimeridian, grid, densely clustered and invalid coordinates."""
    rng = random.Random(seed)

    def generate_cluster(latitude, longitude, spread, size):
        return [
            (
                latitude + rng.uniform(-spread, spread),
                longitude + rng.uniform(-spread, spread),
            )
            for _ in range(size)
        ]

    coordinates = [
        *[
            (90 - rng.choice([0, rng.random() / 333]), rng.uniform(-180, 180))
            for _ in range(50)
        ],
        *[
            (lat, (lon + 180) % 360 - 180)
            for lat, lon in generate_cluster(10, 180, 3e-3, 50)
        ],
        *[(rng.randint(-6, 6) * 4e-4, rng.randint(-6, 6) * 4e-4) for _ in range(60)],
        *generate_cluster(-12, -53, 4e-3, 60),
        *generate_cluster(-12, -53, 1e-5, 100),
        *generate_cluster(-12, -53.00047, 1e-5, 50),
        *[(-12.001, -53.001)] * 40,
        *[
            (None, 1.0),
            (1.0, None),
            (91.0, 0.0),
            (0.0, -181.0),
            (-90.0, seed),
            (45.0, seed),
        ],
    ]
    rng.shuffle(coordinates)
    return [
        {"place_id": 2**60 + i, "latitude": latitude, "longitude": longitude}
        for i, (latitude, longitude) in enumerate(coordinates)
    ]


@pytest.mark.parametrize(("count", "sites_per_cube"), [(1, 8), (5, 8), (3, 1000)])
def test_nearest_matches_brute_force_on_edge_cases(spark, count, sites_per_cube):
    origins = generate_edge_case_places(1)
    places = generate_edge_case_places(2)
    input_dfs = create_places_df(spark, origins), create_places_df(spark, places)
    actual = nearest(
        *input_dfs, "place_id", 200, count, sites_per_cube=sites_per_cube
    ).collect()

    valid_places = list(filter(brute_force.on_globe, places))
    expected = {
        (origin["latitude"], origin["longitude"], place["place_id"]): distance
        for origin in origins
        for place, distance in brute_force.nearest_places(
            origin, valid_places, "place_id", 200, count
        )
    }
    assert len(actual) == len(expected)
    assert {row[:3]: row.distance_m for row in actual} == pytest.approx(
        expected, abs=1e-7
    )


def test_candidate_pairs_are_bounded_for_dense_cluster(spark):
    dense_df = spark.range(3000).selectExpr(
        "rand(1) / 1e3 AS latitude", "rand(2) / 1e3 AS longitude"
    )
    origins_df, sites_df = (
        dense_df.select(to_cartesian().alias(name)) for name in ("spot", "site")
    )
    assert (
        find_nearby_sites(origins_df, sites_df, 200, sites_per_cube=32).count()
        < 3000 * 32
    )


def test_nearest_does_not_sort_large_partition_in_single_task(spark):
    places_df = spark.range(0, 40_000, numPartitions=1).selectExpr(
        "id AS place_id",
        "id div 200 / 100 AS latitude",
        "id % 200 / 100 AS longitude",
        "rpad(id, 8000, '.') AS address",
    )
    peak_memory = []
    with rows_read(spark, peak_memory, "Peak Execution Memory", max):
        result_df = nearest(
            places_df.filter("place_id IN (7, 39999)"), places_df, "place_id", 200
        )
    assert collect_sorted_rows(result_df, "place_id", "distance_m") == [
        (7, 0),
        (39_999, 0),
    ]
    assert peak_memory[0] < 250e6


def test_nearest_keeps_lowest_keys_at_hot_site_without_task_skew(spark):
    places_df = spark.range(100_000).selectExpr(
        "100000 - id AS place_id", "if(id < 3, 1D, 2D) AS latitude", "0D AS longitude"
    )
    max_task_records = []
    with rows_read(spark, max_task_records, "Total Records Read", max):
        result_df = nearest(places_df, places_df, "place_id", 200, 5)
    expected = [(1, key) for key in range(99_998, 100_001)] + [
        (2, key) for key in range(1, 6)
    ]
    assert collect_sorted_rows(result_df, "latitude", "place_id") == expected
    assert max_task_records[0] < 30_000


def test_ranking_stays_distributed_when_shuffle_partitions_is_one(spark):
    grid_df = spark.range(4096).selectExpr(
        "id AS place_id", "id div 64 / 2000 AS latitude", "id % 64 / 2000 AS longitude"
    )
    max_task_records = []
    with (
        session_settings(spark, {"spark.sql.shuffle.partitions": "1"}),
        rows_read(spark, max_task_records, "Total Records Read", max),
    ):
        result_df = nearest(grid_df, grid_df, "place_id", 200, 5)
    assert result_df.count() == 5 * 4096
    assert max_task_records[0] < 4 * 4096


@pytest.mark.parametrize(("seed", "link_m"), [(3, 50), (4, 49.2), (5, 100), (6, 0.3)])
def test_clusters_match_brute_force_on_edge_cases(cluster_like, seed, link_m):
    places = generate_edge_case_places(seed)
    result_df = cluster_places(create_places_df(cluster_like, places), link_m)
    assert collect_sorted_rows(result_df) == brute_force.clusters(places, link_m)


def test_connected_components_merges_long_chains_across_tasks(cluster_like):
    nodes = random.Random(5).sample(range(10_000), 3000)
    chains = nodes[:2500], nodes[2500:]
    edges = [
        (left, right, left % 7)
        for chain in chains
        for left, right in zip(chain, chain[1:])
    ]
    edges_df = create_small_df(
        cluster_like, edges, "left bigint, right bigint, region int"
    )
    actual = collect_sorted_rows(connected_components(edges_df, edges_per_task=200))
    assert actual == sorted((node, min(chain)) for chain in chains for node in chain)


def test_address_clusters(spark, market):
    expected = brute_force.clusters(read_rows(market, "addresses"), 50)
    assert collect_sorted_rows(address_clusters(spark, market)) == expected


def test_reverse_geocode(spark, market):
    addresses = [a for a in read_rows(market, "addresses") if a["address"] is not None]
    addresses = list(filter(brute_force.on_globe, addresses))
    actual = collect_sorted_rows(reverse_geocode(spark, market))
    points = read_rows(market, "gps_points")
    address_columns = ["place_id", "address", "geocoded_neighborhood", "point_location"]
    for row, point in zip(actual, points, strict=True):
        matches = brute_force.nearest_places(point, addresses, "place_id", 200)
        place, distance = matches[0] if matches else ({}, None)
        assert row == (
            *point.values(),
            *map(place.get, address_columns),
            pytest.approx(distance, abs=1e-7),
        )


def test_recover_unmatched_listings(spark, market):
    neighborhoods = (
        run_reference_query(market, "address_parts")
        .set_index("place_id")
        .neighborhood.dropna()
        .to_dict()
    )
    addresses = [
        a for a in read_rows(market, "addresses") if a["place_id"] in neighborhoods
    ]
    addresses = list(filter(brute_force.on_globe, addresses))
    matched_ids = set(run_reference_query(market, "matched_listings").unit_id)
    unmatched = [
        unit
        for unit in read_rows(market, "listings")
        if unit["unit_id"] not in matched_ids
    ]
    for row, unit in zip(
        collect_sorted_rows(recover_unmatched_listings(spark, market)),
        unmatched,
        strict=True,
    ):
        matches = brute_force.nearest_places(unit, addresses, "place_id", 100)
        place_id, distance = (
            (matches[0][0]["place_id"], matches[0][1]) if matches else (None, None)
        )
        assert row[:3] == (unit["unit_id"], place_id, neighborhoods.get(place_id))
        assert row[3] == pytest.approx(distance, abs=1e-7)


def test_comparable_sales(spark, market):
    sales = [
        sale
        for sale in filter(brute_force.on_globe, read_rows(market, "listings"))
        if sale["sold"] == 1
        and (sale["value"] or 0) > 0
        and (sale["useful_area"] or 0) > 0
    ]
    targets = read_rows(market, "targets")
    for row, target in zip(
        collect_sorted_rows(comparable_sales(spark, market)), targets, strict=True
    ):
        nearby = brute_force.nearest_places(target, sales, "unit_id", 500, 5)
        mean = (
            np.mean([s["value"] / s["useful_area"] for s, _ in nearby])
            if nearby
            else None
        )
        area = target["useful_area"] or 0
        assert row[:2] == (target["unit_id"], len(nearby))
        assert row[2:] == pytest.approx(
            (mean, mean * area if nearby and area > 0 else None)
        )
