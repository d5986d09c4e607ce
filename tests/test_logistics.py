"""Tests for stockout zones, bike transfers, relief stations and truck tours, using brute-force references."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest

from docktide.operators import proximity, relief, tours, transfers, zones
from docktide.plans import logistics
from docktide.session import materialize
from tests.support import (
    assert_same_rows,
    at,
    great_circle_distance_m,
    make_reading,
    records,
    run_statement,
    station,
    to_sorted_tuples,
    write_tables,
)

METRES_PER_DEGREE = 111_195


def generate_random_positions(rng, count, lat, lon, spread_m):
    spread_deg = spread_m / METRES_PER_DEGREE
    return [
        (
            lat + rng.uniform(-spread_deg, spread_deg),
            lon + rng.uniform(-spread_deg, spread_deg),
        )
        for _ in range(count)
    ]


def with_random_ids(rng, items):
    return dict(zip(map(str, rng.sample(range(100_000), len(items))), items))


def flood_fill_zones(positions, stockout_types):
    zone_by_station = {}
    for seed in sorted(stockout_types):
        frontier = [] if seed in zone_by_station else [seed]
        while frontier:
            zone_by_station.update(dict.fromkeys(frontier, seed))
            candidates = (
                s
                for s in stockout_types
                if s in positions
                and s not in zone_by_station
                and stockout_types[s] == stockout_types[seed]
            )
            frontier = [
                s
                for s in candidates
                if any(
                    f in positions
                    and great_circle_distance_m(positions[f], positions[s]) <= 500
                    for f in frontier
                )
            ]
    zone_sizes = Counter(zone_by_station.values())
    return [
        (s, stockout_types[s], zone_by_station[s], zone_sizes[zone_by_station[s]])
        for s in sorted(stockout_types)
    ]


def reference_greedy_matching(positions, donors, receivers):
    pairs = sorted(
        (great_circle_distance_m(positions[d], positions[r]), d, r)
        for d in donors
        for r in receivers
    )
    matched_ids, matches = set(), []
    for distance, *pair in pairs:
        if distance <= 2000 and matched_ids.isdisjoint(pair):
            matched_ids.update(pair)
            matches.append(tuple(pair))
    return sorted(matches)


def load_station_positions(data_dir):
    return {
        station_id: (lat, lon)
        for station_id, lat, lon in to_sorted_tuples(
            run_statement("station_positions", data_dir)
        )
    }


def test_zones_match_flood_fill_on_sample_data(spark, sample_dir):
    stockout_types = dict(
        to_sorted_tuples(run_statement("chronic_stations", sample_dir))
    )
    assert to_sorted_tuples(
        logistics.stockout_zones(spark, sample_dir)
    ) == flood_fill_zones(load_station_positions(sample_dir), stockout_types)


def test_zones_connect_long_chains_and_separate_dense_clusters(spark, monkeypatch):
    monkeypatch.setattr(zones, "DIRECT_PAIRS", 100)
    rng = random.Random(2)
    points = (
        [(10 + n * 490 / METRES_PER_DEGREE, 20.0) for n in range(150)]
        + [(30.0, 30.0)] * 40
        + generate_random_positions(rng, 150, 5, 5, 3000)
    )
    # Two pairs of dense clusters: the closest points are just inside the radius in one and just outside it in the other.
    for lon, separation_m in ((40, 590), (41, 625)):
        points += generate_random_positions(
            rng, 60, 1, lon, 60
        ) + generate_random_positions(
            rng, 60, 1 + separation_m / METRES_PER_DEGREE, lon, 60
        )
    positions = with_random_ids(rng, points)
    stockout_types = {
        s: rng.choice(["empty", "full"]) if lon < 10 else "empty"
        for s, (_, lon) in positions.items()
    }
    stockout_types["nowhere"] = "empty"

    rows = [
        (s, stockout_type, *map(float, positions.get(s, (0, 0))))
        for s, stockout_type in stockout_types.items()
    ]
    stations_df = spark.createDataFrame(
        rows,
        "station_id string, stockout_type string, latitude double, longitude double",
    )
    assert to_sorted_tuples(
        zones.cluster_stockout_zones(stations_df, stations_df)
    ) == flood_fill_zones(positions, stockout_types)


def test_transfers_match_reference_on_sample_data(spark, sample_dir):
    positions = load_station_positions(sample_dir)
    stock = {
        s: (bikes, docks)
        for s, bikes, docks in to_sorted_tuples(
            run_statement("planning_stock", sample_dir)
        )
        if s in positions
    }
    surplus = {
        s: bikes - docks for s, (bikes, docks) in stock.items() if bikes >= 4 * docks
    }
    shortfall = {
        s: docks - bikes for s, (bikes, docks) in stock.items() if docks >= 4 * bikes
    }
    assert to_sorted_tuples(logistics.bike_transfer_plan(spark, sample_dir)) == [
        (
            d,
            r,
            pytest.approx(great_circle_distance_m(positions[d], positions[r])),
            min(surplus[d], shortfall[r]) // 2,
        )
        for d, r in reference_greedy_matching(positions, surplus, shortfall)
    ]


@pytest.mark.parametrize("tight", [False, True], ids=["default limits", "tight limits"])
def test_greedy_matching_equals_sequential_reference_regardless_of_limits(
    spark, monkeypatch, tight
):
    if tight:
        monkeypatch.setattr(transfers, "STATIONS_PER_TILE", 70)
        monkeypatch.setattr(proximity, "CROWDED_SITES", 70)
    rng = random.Random(4)
    points = (
        generate_random_positions(rng, 200, 48.85, 2.35, 4000)
        + generate_random_positions(rng, 80, 48.85, 2.35, 900)
        + [(48.85, 2.35)] * 30
    )
    labeled_points = [(point, rng.random() < 0.5) for point in points]
    # Add distance ties (co-located donors midway between two groups of receivers) and a chain where each pair blocks the next.
    labeled_points += [((1.0, 0.0), True)] * 20 + [
        ((1.0, sign * 2**-7), False) for sign in (-1, 1)
    ] * 8
    labeled_points += [
        ((20 + (n * 300 + n * n) / METRES_PER_DEGREE, 20.0), n % 2 == 0)
        for n in range(60 if tight else 800)
    ]
    stations = with_random_ids(rng, labeled_points)

    rows = [(s, *point, is_donor) for s, (point, is_donor) in stations.items()]
    stations_df = materialize(
        spark.createDataFrame(
            rows, "station_id string, lat double, lon double, gives boolean"
        )
    )
    positions = {s: point for s, (point, _) in stations.items()}
    donors = {s for s, (_, is_donor) in stations.items() if is_donor}
    matches_df = transfers.compute_greedy_matching(stations_df, 2000)
    assert to_sorted_tuples(
        matches_df, "donor_id", "receiver_id"
    ) == reference_greedy_matching(positions, donors, positions.keys() - donors)


def test_relief_search_handles_dense_and_colocated_stations(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(proximity, "CROWDED_SITES", 3)
    rng = random.Random(6)
    positions = with_random_ids(
        rng,
        generate_random_positions(rng, 80, 45, 7, 500)
        + generate_random_positions(rng, 20, 45, 7, 2000)
        + [(45.0, 7.0)] * 70,
    )
    times = [at("08:00") + timedelta(minutes=minute) for minute in range(0, 240, 5)]
    readings = [
        make_reading(s, time, bikes, 9 - bikes)
        for s in positions
        for time, bikes in zip(
            rng.sample(times, 6), [0, 9, *rng.choices([0, 9, 4], k=4)]
        )
    ]
    write_tables(
        data_dir,
        raw_status=readings,
        raw_info=[station(s, lat=p[0], lon=p[1]) for s, p in positions.items()],
    )
    assert_same_rows(
        logistics.nearest_relief_station(spark, data_dir),
        run_statement("nearest_relief_station", data_dir),
    )


def test_relief_search_prunes_irrelevant_readings_before_join(
    spark, data_dir, monkeypatch
):
    original_join = relief.lookup_join
    input_row_counts = []

    def counting_join(df, lookup_df, keys, *args, **kwargs):
        if "bucket" in keys:
            input_row_counts.append(df.count())
        return original_join(df, lookup_df, keys, *args, **kwargs)

    monkeypatch.setattr(relief, "lookup_join", counting_join)
    readings = [
        make_reading("B", at("00:00") + timedelta(minutes=5 * n), 4, 5)
        for n in range(500)
    ]
    readings += [make_reading("A", "08:00", 0, 9), make_reading("A", "08:05", 3, 6)]
    stations = [station("A", lat=45.0, lon=7.0), station("B", lat=45.001, lon=7.0)]
    write_tables(data_dir, raw_status=readings, raw_info=stations)
    assert to_sorted_tuples(
        logistics.nearest_relief_station(spark, data_dir),
        "relief_station_id",
        "available",
    ) == [("B", 4)]
    assert 0 < sum(input_row_counts) < 25


def make_two_clusters(size):
    rng = random.Random(7)
    points = generate_random_positions(
        rng, size, 45, 7, 100
    ) + generate_random_positions(rng, size, 45 + 300 / METRES_PER_DEGREE, 7, 100)
    return {f"station-{index:05d}": point for index, point in enumerate(points)}


def test_nearest_neighbor_join_scales_subquadratically(spark, monkeypatch):
    original_join = proximity.lookup_join
    joined_dfs = []
    monkeypatch.setattr(
        proximity,
        "lookup_join",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[-1],
    )

    def count_joined_rows(size):
        rows = [(s, *point) for s, point in make_two_clusters(size).items()]
        sources_df = spark.createDataFrame(rows[:size], ["station_id", "lat", "lon"])
        targets_df = spark.createDataFrame(
            rows[size:], ["to_station_id", "to_lat", "to_lon"]
        )
        joined_dfs.clear()
        nearest = to_sorted_tuples(
            proximity.find_nearest_targets(sources_df, targets_df, 500),
            "station_id",
            "to_station_id",
        )
        assert nearest[:50] == [
            (
                a[0],
                min(rows[size:], key=lambda b: great_circle_distance_m(a[1:], b[1:]))[
                    0
                ],
            )
            for a in rows[:50]
        ]
        return sum(df.count() for df in joined_dfs)

    assert count_joined_rows(4_000) < 8 * count_joined_rows(1_000)


def test_greedy_matching_handles_adjacent_donor_and_receiver_clusters(spark):
    positions = make_two_clusters(400)
    donors = set(list(positions)[:400])
    rows = [(s, *point, s in donors) for s, point in positions.items()]
    matches_df = transfers.compute_greedy_matching(
        spark.createDataFrame(rows, ["station_id", "lat", "lon", "gives"]), 2000
    )
    assert to_sorted_tuples(
        matches_df, "donor_id", "receiver_id"
    ) == reference_greedy_matching(positions, donors, positions.keys() - donors)


def assert_valid_tours(stops, positions):
    stops_by_tour = defaultdict(list)
    for stop in stops:
        assert (
            (stop["tour_no"] is None)
            == (stop["bikes_moved"] == 0)
            == (stop["skip_reason"] is not None)
        )
        if stop["tour_no"]:
            stops_by_tour[stop["network_id"], stop["tour_no"]].append(stop)
    assert all(
        tour_no == 1 or (network_id, tour_no - 1) in stops_by_tour
        for network_id, tour_no in stops_by_tour
    )
    for tour in stops_by_tour.values():
        assert (
            max(Counter(stop["action"] for stop in tour).values())
            <= tours.STOPS_PER_TYPE
        )
        route = sorted(tour, key=lambda stop: stop["stop_no"])
        load = 0
        for stop_no, stop in enumerate(route, 1):
            load += (
                stop["bikes_moved"]
                if stop["action"] == "collect"
                else -stop["bikes_moved"]
            )
            assert stop["stop_no"] == stop_no
            assert 0 < stop["bikes_moved"] <= stop["bikes_wanted"]
            assert 0 <= load == stop["truck_load"] <= tours.TRUCK_CAPACITY
        assert load == 0
        for prev_stop, stop in pairwise(route):
            assert stop["leg_m"] == pytest.approx(
                great_circle_distance_m(
                    positions[prev_stop["station_id"]], positions[stop["station_id"]]
                )
            )


def test_tours_are_feasible_on_sample_data(spark, sample_dir):
    stops = records(logistics.truck_tours(spark, sample_dir))
    assert_valid_tours(stops, load_station_positions(sample_dir))
    assert sum(stop["bikes_moved"] for stop in stops) > 0


def test_every_priority_station_has_stop_or_skip_reason(spark, data_dir):
    # Each value is (bikes at noon, bikes at night, network ID) for a station with 12 docks.
    cases = {
        "full": (12, 11, 1),
        "empty": (0, 1, 1),
        "already_balanced": (0, 9, 1),
        "no_recent_reading": (0, None, 1),
        "no_position": (0, 1, 1),
        "no_network": (0, 1, None),
        "no_bikes_left": (0, 1, 2),
        "no_takers_left": (12, 11, 3),
    }
    observations = (
        (s, time, n)
        for s, case in cases.items()
        for time, n in zip(("11:00", "12:00", "23:00"), (6, *case))
    )
    write_tables(
        data_dir,
        raw_status=[
            make_reading(s, time, bikes, 12 - bikes)
            for s, time, bikes in observations
            if bikes is not None
        ],
        raw_info=[
            station(s, lat=None if s == "no_position" else 45.0, lon=7.0) for s in cases
        ],
        network_stations=[
            {"station_id": s, "network_id": network_id}
            for s, (*_, network_id) in cases.items()
            if network_id
        ],
    )
    stops = to_sorted_tuples(
        logistics.truck_tours(spark, data_dir, night=at("23:30")),
        "station_id",
        "stop_no",
        "skip_reason",
    )
    assert stops == sorted(
        [
            ("full", 1, None),
            ("empty", 2, None),
            *((s, None, s) for s in list(cases)[2:]),
        ]
    )


def test_tour_plan_includes_all_stations_and_beats_random_order(spark):
    rng = random.Random(8)
    positions = with_random_ids(
        rng, generate_random_positions(rng, 300, 45, 7, 5000) + [(45.0, 7.0)] * 10
    )
    demands = [
        (
            1,
            s,
            *positions[s],
            20.0,
            rng.choice(["collect", "deliver"]),
            rng.randint(1, 25),
        )
        for s in positions
    ]
    demands += [(2, "alone", 1.0, 1.0, 50.0, "deliver", 255)]
    schema = """network_id long, station_id string, lat double, lon double,
                stockout_pct double, action string, bikes_wanted long"""
    null_skip_reason = "string(null) as skip_reason"
    stops = records(
        tours.plan_truck_tours(
            spark.createDataFrame(demands, schema).selectExpr("*", null_skip_reason)
        )
    )

    assert_valid_tours(stops, positions)
    assert sorted(stop["station_id"] for stop in stops) == sorted([*positions, "alone"])
    assert sum(stop["bikes_moved"] for stop in stops) > 0.7 * sum(
        demand[-1] for demand in demands[:-1]
    )
    legs = [stop["leg_m"] for stop in stops if (stop["stop_no"] or 0) > 1]
    random_legs = [
        great_circle_distance_m(*pair) for pair in pairwise(positions.values())
    ]
    assert sum(legs) / len(legs) < 0.4 * sum(random_legs) / len(random_legs)
