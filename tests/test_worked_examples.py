"""Tests against hand-computed results, with readings on both sides of each threshold.

Expected values are independent of the SQL statements and library code. ``GOLDEN_CASES`` use the dataset in
``golden``; each of the ``CUSTOM_INPUT_CASES`` supplies its own small input tables.
"""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pytest import approx

from docktide.catalog import discover_queries
from tests import golden
from tests.support import at, make_reading, station, to_sorted_tuples, write_tables

QUERIES = discover_queries()
DAY = date(2026, 9, 9)
NETWORK_TABLES = {
    "networks": [{"network_id": 1, "network_name": "One", "time_zone": "Asia/Kolkata"}],
    "network_stations": [
        {"station_id": station_id, "network_id": 1} for station_id in "AC"
    ],
}


def parse_times(text: str) -> list:
    return [None if token == "-" else at(token) for token in text.split()]


def make_expected_reading_rows(*columns) -> list[tuple]:
    """Build one expected row for each of the ten in-scope readings."""
    return list(
        zip(
            "AAAAAAAABB",
            parse_times("08:00 08:05 08:10 08:25 08:32 08:55 09:11 09:16 08:00 08:10"),
            *columns,
        )
    )


def parse_flags(text: str) -> list:
    return [{"y": True, "n": False, "-": None}[char] for char in text]


GOLDEN_CASES = {
    "in_scope_readings": (
        "station_id snapshot_ts bikes",
        make_expected_reading_rows([5, 0, 0, 0, 3, 0, 0, 10, 0, 0]),
    ),
    "reading_neighbours": (
        "",
        make_expected_reading_rows(
            parse_times("- 08:00 08:05 08:10 08:25 08:32 08:55 09:11 - 08:00"),
            parse_flags("-nyyynyy-y"),
            parse_times("08:05 08:10 08:25 08:32 08:55 09:11 09:16 - 08:10 -"),
        ),
    ),
    "episode_starts": (
        "",
        make_expected_reading_rows(
            [None, *["empty"] * 3, None, "empty", "empty", "full", "empty", "empty"],
            map(int, "0100011010"),
        ),
    ),
    "reading_ends": (
        "",
        make_expected_reading_rows(
            parse_times("08:05 08:10 08:25 08:32 08:37 09:00 09:16 09:21 08:10 08:15")
        ),
    ),
    "episode_numbers": ("", make_expected_reading_rows(map(int, "0111123311"))),
    "station_activity": (
        "",
        [
            ("A", 8, 10, 10),
            ("B", 5, 4, 8),
            ("C", 1, 0, 20),
            ("E", 1, 12, 0),
            ("X", 1, 0, 5),
        ],
    ),
    "set_aside_stations": (
        "station_id reason",
        [
            ("C", "never_supplied"),
            ("D", "unobserved"),
            ("E", "never_a_free_dock"),
            ("X", "unknown"),
        ],
    ),
    "scope_summary": ("", [(5, 2, 1, 1, 1, 1)]),
    "network_rates": ("", [(10, 70.0, 10.0, 80.0)]),
    "sampling_bias": ("", [(10, 7, 80.0, 71.429, approx(-8.571))]),
    "peak_hours": ("", [("empty", 8, 83.34), ("full", 9, 50.0)]),
    "profile_crossovers": ("", [(8, "empty", 83.34, 0.0), (9, "full", 50.0, 50.0)]),
    "hourly_priorities": (
        "hour_of_day stockout_type priority station_id rate_pct",
        [
            (8, "empty", 1, "B", 100.0),
            (8, "empty", 2, "A", 66.7),
            (9, "empty", 1, "A", 50.0),
            (9, "full", 1, "A", 50),
        ],
    ),
    "reporting_diagnostics": (
        "",
        [
            ("A", 8, 5, 5.375, 100, 100),
            ("B", 6, 5, 0, approx(400 / 6), 100),
            *((s, 1, 1, 0, 100, 100) for s in "CEX"),
        ],
    ),
    "collection_bursts": (
        "burst_no first_ts n_snapshots span_min",
        [(1, at("08:00"), 5, 32), (2, at("08:55"), 1, 0), (3, at("09:11"), 2, 5)],
    ),
    "daily_coverage": ("", [(1, DAY, 8, approx(800 / 288), 2, 9)]),
    "concurrent_stockouts": (
        "tick_ts n_empty n_full",
        [
            (tick, 1, 0)
            for tick in parse_times("08:05 08:10 08:15 08:20 08:25 08:30 08:55")
        ]
        + [(tick, 0, 1) for tick in parse_times("09:15 09:20")],
    ),
    "dashboard_totals": (
        "",
        [
            ("day", None, DAY, 2, 10, 70, 10, 4, 57),
            ("network", 1, None, 1, 8, 62.5, 12.5, 3, 42),
            ("network", None, None, 1, 2, 100, 0, 1, 15),
            ("network_day", 1, DAY, 1, 8, 62.5, 12.5, 3, 42),
            ("network_day", None, DAY, 1, 2, 100, 0, 1, 15),
            ("total", None, None, 2, 10, 70, 10, 4, 57),
        ],
    ),
    "gap_rule_sensitivity": (
        "",
        [("10", "empty", 4, 9.3, 8.5, 15), ("10", "full", 1, 10, 10, 10)]
        + [("15", "empty", 3, 15.7, 15, 27), ("15", "full", 1, 10, 10, 10)]
        + [
            (rule, *row)
            for rule in ("30", "60", "none")
            for row in [("empty", 2, 21, 21, 27), ("full", 1, 26, 26, 26)]
        ],
    ),
    "network_comparison": (
        "",
        [(1, 13, "One", 1, 4, 75, 0), (1, 14, "One", 1, 4, 50, 25)],
    ),
    "service_interruptions": (
        "",
        [
            ("B", *parse_times("08:05 08:10"), "not_renting", 1, True),
            ("B", *parse_times("08:15 08:30"), "no_slots", 3, False),
        ],
    ),
    "station_flows": (
        "",
        [("A", 8, 4, 3, 5, -2), ("A", 9, 1, 10, 0, 10), ("B", 8, 1, 0, 0, 0)],
    ),
    "time_weighted_rates": (
        "",
        [("A", 8, 52, 42, 75, approx(4200 / 52)), ("B", 2, 15, 15, 100, 100)],
    ),
    "lost_rides": ("", [("A", 32, 0, approx(32), 0), ("B", 10, 0, 0, 0)]),
    "check_relationship": ("", [("raw_status", "X", 1, at("08:00"), at("08:00"))]),
}


def make_history_tables(*readings, **extra_tables) -> dict:
    """Build input tables for a ten-slot station A from (time, bikes) pairs."""
    rows = [make_reading("A", time, bikes, 10 - bikes) for time, bikes in readings]
    return {"raw_info": [station("A", "Alpha")], "raw_status": rows, **extra_tables}


def make_delivery_row(row_id, station_id, time, bikes, received_time="09:00") -> dict:
    return make_reading(
        station_id, time, bikes, 5, row_id=row_id, received_at=at(received_time)
    )


DELIVERY_TABLES = {
    "raw_status": [make_reading("A", "08:00", 1, 5), make_reading("Z", "08:00", 1, 5)],
    "raw_info": [station("7", " Twin"), station("07", "Twin "), station("8", "twin")],
    "status_batch": [
        *[make_delivery_row(1, "A", "08:00", 2)] * 2,
        make_delivery_row(3, "B", "08:00", None),
        make_delivery_row(2, "B", "08:00", 0, "09:01"),
        make_delivery_row(4, None, "08:05", 1),
        make_delivery_row(5, "", None, 1),
    ],
    "info_batch": [station("A", None, row_id=9, received_at=at("09:00"))] * 2,
}
COUNTER_TABLES = {
    "raw_info": [station("A", capacity=10)],
    "raw_status": [
        make_reading("A", "08:00", 4, 6, num_bikes_mecha=4, num_bikes_ebike=0),
        make_reading(
            "A",
            "08:05",
            4,
            7,
            num_bikes_mecha=1,
            num_bikes_ebike=2,
            last_reported=at("08:00"),
        ),
        make_reading("A", "08:10", 9, 0, num_bikes_mecha=9, last_reported=None),
        make_reading("A", "08:15", None, 0, (2, None, -1)),
    ],
}
FEED_ENTRIES = [
    {"station_id": 7, "num_bikes_available_types": [{"ebike": 1}, 3, {"ebike": 2}]},
    {"station_id": "8"},
    9,
]
FEED_BODY = json.dumps(
    {
        "lastUpdatedOther": 0,
        "last_updated": at("08:00").timestamp(),
        "data": {"stations": FEED_ENTRIES},
    }
)
FEED_TABLES = {
    "status_docs": [
        {"poll_id": 1, "network_id": 1, "fetched_at": at("08:01"), "body": FEED_BODY}
    ]
}

CUSTOM_INPUT_CASES = {
    "check_not_null": (
        DELIVERY_TABLES,
        "column_name row_id n_rows",
        [("name", 9, 2), ("snapshot_ts", 5, 1), ("station_id", 4, 1)],
    ),
    "check_unique": (
        DELIVERY_TABLES,
        "",
        [("info_batch", "station_id", "A", 2), ("raw_info", "name", "Twin", 2)],
    ),
    "check_unique_combination": (
        DELIVERY_TABLES,
        "station_id n_rows last_received_at",
        [("A", 2, at("09:00")), ("B", 2, at("09:01"))],
    ),
    "load_audit": (
        DELIVERY_TABLES,
        "",
        [(at("08:00"), 4, 1, 3), (at("08:05"), 1, 0, 0)],
    ),
    "delivery_conflicts": (
        DELIVERY_TABLES,
        "",
        [
            (at("08:00"), "A", True, 1, 2, 1, 1, 5),
            (at("08:00"), "B", False, 2, 2, 1, None, 5),
        ],
    ),
    "check_accepted_values": (
        COUNTER_TABLES,
        "",
        [("is_installed", 2, 1, 1), ("is_returning", -1, 1, 1)],
    ),
    "counter_consistency": (COUNTER_TABLES, "", [("A", 4, 1, 10, 10, 1, 1)]),
    "bike_type_shortage": (COUNTER_TABLES, "", [("A", DAY, 2, 50, 0, 1, 2.5)]),
    "service_flags": (
        COUNTER_TABLES,
        "active_slots is_operating",
        [(0, False), (9, True), (10, True), (11, True)],
    ),
    "stockout_flags": (
        COUNTER_TABLES,
        "is_empty is_full is_stockout",
        [tuple(parse_flags(row)) for row in "nnn nnn nyy yyy".split()],
    ),
    "published_states": (
        COUNTER_TABLES,
        "last_reported last_seen_ts n_readings docks counters_varied",
        [(at("08:00"), at("08:05"), 2, 6, True), (None, at("08:10"), 1, 0, False)],
    ),
    "feed_stamp": (FEED_TABLES, "snapshot_ts", [(at("08:00"),)]),
    "bike_type_split": (
        FEED_TABLES,
        "num_bikes_mecha num_bikes_ebike",
        [(0, 3), (None, None)],
    ),
    "feed_key_profile": (
        FEED_TABLES,
        "key_name json_type n_entries",
        [
            ("num_bikes_available_types", "array", 1),
            ("station_id", "number", 1),
            ("station_id", "string", 1),
        ],
    ),
    "collection_outages": (
        make_history_tables(
            ("00:00", 1), ("03:00", 1), ("15:00", 1), (at("03:30", 10), 1)
        ),
        "last_seen_ts silence_h status",
        [
            (at("03:00"), 12, "warn"),
            (at("15:00"), 12.5, "error"),
            (at("03:30", 10), 46.5, "error"),
        ],
    ),
    "frozen_counter_spells": (
        make_history_tables(
            ("00:00", 1), ("12:00", 1), ("12:01", 2), (at("00:00", 10), 2)
        ),
        "",
        [("A", at("00:00"), at("12:00"), 1, 9, 2, 2, "stuck")],
    ),
    "episode_survival": (
        make_history_tables(
            ("08:00", 5),
            ("08:15", 0),
            ("08:20", 5),
            ("08:25", 0),
            ("08:40", 5),
            ("08:45", 0),
            ("09:01", 0),
        ),
        "",
        [
            ("empty", Decimal(5), 3, 1, 1, approx(2 / 3)),
            ("empty", Decimal(15), 1, 1, 0, 0),
        ],
    ),
    "stockout_outlook": (
        make_history_tables(
            ("08:00", 5),
            ("08:05", 1),
            ("08:09", 7),
            ("08:10", 0),
            ("09:00", 2),
            ("09:05", 2),
            ("09:15", 0),
        ),
        "",
        [("A", 1, 1, 0), ("A", 3, 2, approx(1 - 0.5**24, abs=1e-12))],
    ),
    "stockout_risk_by_fill": (
        make_history_tables(("07:59", 9), ("08:00", 9), ("10:00", 10), ("13:00", 1)),
        "",
        [(7, 9, 1, 0, 0, 0), (8, 9, 1, 0, 1, 100)],
    ),
    "priority_by_type": (
        make_history_tables(*((f"1{hour}:00", 10 * (hour % 2)) for hour in range(10))),
        "",
        [(1, "Alpha", 10, 100, 50, 50, "full")],
    ),
    # Local hours 21 to 3, with the station full at 22 and 3. Three shifts tie; the earliest start breaks the tie.
    "rebalancing_window": (
        make_history_tables(
            *(
                (at("15:30") + timedelta(hours=n), 10 if n in (1, 6) else 5)
                for n in range(7)
            ),
            **NETWORK_TABLES,
        ),
        "",
        [(1, 21, 5, 20)],
    ),
}


@pytest.mark.parametrize("name", GOLDEN_CASES)
def test_query_on_golden_dataset(spark, data_dir, name):
    columns, expected = GOLDEN_CASES[name]
    write_tables(
        data_dir, raw_status=golden.READINGS, raw_info=golden.STATIONS, **NETWORK_TABLES
    )
    assert (
        to_sorted_tuples(QUERIES[name](spark, data_dir), *columns.split()) == expected
    )


@pytest.mark.parametrize("name", CUSTOM_INPUT_CASES)
def test_query_on_custom_input(spark, data_dir, name):
    tables, columns, expected = CUSTOM_INPUT_CASES[name]
    assert (
        to_sorted_tuples(
            QUERIES[name](spark, write_tables(data_dir, **tables)), *columns.split()
        )
        == expected
    )
