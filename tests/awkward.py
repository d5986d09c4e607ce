"""Small input tables covering edge cases. All data, including the malformed documents, is synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta

from tests.support import at, make_reading, station

INT_MAX = 2**31 - 1
MICROSECOND = timedelta(microseconds=1)

STATION_IDS = [
    "hub",
    "7",
    "07",
    "",
    " 7",
    "é",
    "😀",
    "￮",
    *(f"s{n}" for n in range(12)),
]
STATION_NAMES = [
    None,
    None,
    "",
    "  ",
    "Same",
    " Same ",
    "same",
    "Same\t",
    " Same",
    "Ｚ",
    "😀",
    "é",
    "é",
    "x" * 40_000,
]
COORDINATES = [
    (48.85, 2.35),
    (48.85, 2.35),
    (48.852, 2.351),
    (10.0, 179.999),
    (10.0, -179.999),
    (89.999, 0.0),
]
COORDINATES += [
    (89.999, 180.0),
    (0.0, 0.0),
    (0.001, 0.0),
    (None, 2.35),
    (float("nan"), 1.0),
    (91.0, 2.0),
]

TIME_STEPS = [timedelta(minutes=5)] * 30 + [
    timedelta(minutes=m) for m in (1, 10, 15, 30, 60, 120, 180)
]
TIME_STEPS += [timedelta(seconds=2), timedelta(seconds=3), MICROSECOND]
TIME_STEPS += [timedelta(minutes=m) + MICROSECOND for m in (10, 15, 120, 180)]
EDGE_CASE_COUNTERS = [
    (None, 5),
    (5, None),
    (None, None),
    (0, 0),
    (-1, 9),
    (9, -2),
    (-3, 0),
    (INT_MAX, INT_MAX),
]
EDGE_CASE_FLAGS = [
    (0, 1, 1),
    (1, 0, 1),
    (1, 1, 0),
    (None, 1, 1),
    (1, None, 0),
    (1, 1, None),
    (2, 1, 1),
    (1, -1, 1),
]

EDGE_CASE_VALUES = [
    None,
    0,
    "",
    "0",
    "007",
    "n/a",
    "-3",
    -3,
    4.5,
    "4.5",
    True,
    [],
    {},
    40_000,
    2**31,
    "12\n",
    " 12",
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "<html>\n503\n</html>",
    '{"data": {"stations": [',
    "[]",
    "null",
    "7",
    '{"a": 1} x',
]
MALFORMED_BODIES += [
    '{"a": 1}{"a": 2}',
    '{"a": 1}]',
    "{}",
    '{"last_updated": 5, "data": {"stations": {"n": 1}}}',
]
MALFORMED_BODIES += [
    '{"last_updated": 5, "Data": {"stations": []}}',
    '{"data": {"stations": [{"station_id": 1}]}}',
]


def _generate_history(
    rng: random.Random,
    station_id: str,
    start: datetime,
    steps,
    count: int,
    change_prob: float,
) -> list[dict]:
    rows = []
    snapshot_ts = start
    bikes = 5
    last_reported = start
    flags = (1, 1, 1)
    for _ in range(count):
        if rng.random() < change_prob:
            bikes = rng.choice([0, 0, 10, rng.randint(0, 10), rng.randint(1, 9)])
        if rng.random() < 0.2:
            last_reported = rng.choice(
                [snapshot_ts] * 8
                + [
                    None,
                    snapshot_ts + timedelta(hours=1),
                    datetime(1970, 1, 1, tzinfo=UTC),
                ]
            )
        if rng.random() < 0.5:
            flags = rng.choice(EDGE_CASE_FLAGS) if rng.random() < 0.08 else (1, 1, 1)
        counters = (
            rng.choice(EDGE_CASE_COUNTERS)
            if rng.random() < change_prob / 5
            else (bikes, 10 - bikes)
        )
        mechanical = rng.choice([bikes, 0, None, -1])
        electric = rng.choice([0, bikes, INT_MAX])
        counts_by_type = {"num_bikes_mecha": mechanical, "num_bikes_ebike": electric}
        rows.append(
            make_reading(
                station_id,
                snapshot_ts,
                *counters,
                flags,
                last_reported=last_reported,
                **counts_by_type,
            )
        )
        snapshot_ts += rng.choice(steps)
    return rows


def _generate_readings(rng: random.Random) -> list[dict]:
    # "hub" is a hot key, dense enough to be split into slices. Its state flaps at first, then is stable across many slices.
    dense_steps = [timedelta(seconds=2, microseconds=n) for n in range(400)] + [
        timedelta(minutes=15),
        timedelta(minutes=16),
    ]
    rows = _generate_history(rng, "hub", at("21:30"), dense_steps, 5_000, 0.5)
    rows += _generate_history(
        rng, "hub", at("03:00", 11), dense_steps[:-1], 3_000, 0.0015
    )
    for n, station_id in enumerate(STATION_IDS[1:]):
        start = at("06:00", 8) + timedelta(hours=3 * n)
        rows += _generate_history(
            rng, station_id, start, TIME_STEPS, 220, [0.3, 0.08, 0.01][n % 3]
        )
    rows += _generate_history(
        rng, "7", datetime(1969, 12, 31, 23, 20, tzinfo=UTC), TIME_STEPS[:32], 20, 0.4
    )
    rows += _generate_history(rng, "unknown", at("10:00"), TIME_STEPS, 60, 0.3)
    rows += [
        make_reading("unsupplied", at("22:00") + n * TIME_STEPS[0], 0, 10)
        for n in range(150)
    ]
    return rows


def _generate_station(rng: random.Random, station_id: str | None, index: int) -> dict:
    lat, lon = COORDINATES[index % len(COORDINATES)]
    code = rng.choice([None, "001", "1"])
    capacity = rng.choice([None, 0, 9, 10, 11])
    return station(
        station_id,
        STATION_NAMES[index % len(STATION_NAMES)],
        station_code=code,
        lat=lat,
        lon=lon,
        capacity=capacity,
    )


def _simulate_delivery(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Assign row IDs and arrival times with many ties, add some exact duplicates, and sort by arrival order."""
    row_ids = rng.sample(range(-len(rows), len(rows)), len(rows))
    arrival_times = [at("00:00", 12) + timedelta(seconds=150 * n) for n in range(12)]
    delivered_rows = [
        {**row, "row_id": row_id, "received_at": rng.choice(arrival_times)}
        for row, row_id in zip(rows, row_ids)
    ]
    return sorted(
        delivered_rows + rng.sample(delivered_rows, len(delivered_rows) // 8),
        key=lambda row: (row["received_at"], row["row_id"]),
    )


def _generate_documents(rng: random.Random, make_entry) -> list[dict]:
    docs = []
    for poll_id in rng.sample(range(90), 84):
        entries = [
            make_entry(rng.choice([*STATION_IDS, 7, "unknown", "new", 10**20]))
            for _ in range(rng.randint(0, 9))
        ]
        for entry in entries:
            for key in rng.sample(sorted(entry), 2):
                entry[key] = rng.choice(EDGE_CASE_VALUES)
            del entry[rng.choice(sorted(entry))]
        entries.insert(
            rng.randint(0, len(entries)),
            rng.choice([None, 3, "n/a", [], {}, make_entry("7")]),
        )
        epoch_secs = int(at("22:00").timestamp()) + 300 * rng.randint(140, 160)
        raw_timestamp = rng.choice(
            [epoch_secs] * 9
            + [
                str(epoch_secs),
                epoch_secs + 0.9,
                epoch_secs * 1000,
                None,
                0,
                "",
                "soon",
                False,
            ]
        )
        payload = {
            "lastUpdatedOther": raw_timestamp,
            "last_updated": rng.choice([epoch_secs, epoch_secs, 0]),
            "data": {"stations": entries},
        }
        body = json.dumps(
            payload, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )
        fetched_at = at("00:00", 12) + timedelta(
            minutes=rng.randint(0, 20), microseconds=7
        )
        docs.append(
            {
                "poll_id": poll_id,
                "network_id": poll_id % 3,
                "fetched_at": fetched_at,
                "body": body,
            }
        )
    for doc, malformed_body in zip(docs, MALFORMED_BODIES):
        doc["body"] = malformed_body
    return sorted(docs, key=lambda doc: (doc["fetched_at"], doc["poll_id"]))


def tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of all eight input tables, keyed by table name."""
    rng = random.Random(seed)

    def make_status_entry(station_id) -> dict:
        bike_types = [
            {"mechanical": rng.choice([2, "3", None, INT_MAX])},
            7,
            {"ebike": 1, "mechanical": 1},
            None,
        ]
        counter_fields = [
            "numBikesAvailable",
            "num_bikes_available",
            "numDocksAvailable",
            "num_docks_available",
        ]
        return {
            "station_id": station_id,
            "stationCode": rng.choice(["s1", 7, ""]),
            **{key: rng.randint(0, 3) for key in counter_fields},
            "num_bikes_available_types": bike_types[: rng.randint(0, 4)],
            **{
                "is_installed": 1,
                "is_renting": "1",
                "is_returning": 1,
                "last_reported": 1_789_000_000,
            },
        }

    def make_info_entry(station_id) -> dict:
        return {
            "station_id": station_id,
            "stationCode": rng.choice(["001", 12]),
            "station_code": "other",
            "name": rng.choice(STATION_NAMES[:-1]),
            **{
                "lat": rng.choice([48, 48.5, "-48.25"]),
                "lon": 2.5,
                "capacity": rng.choice([20, "21"]),
            },
        }

    all_readings = _generate_readings(rng)
    rng.shuffle(all_readings)
    late_rows = all_readings[:500]
    stored_rows = all_readings[500:]
    replayed_rows = [
        {**row, "num_bikes_total": rng.choice([row["num_bikes_total"], 0, None])}
        for row in all_readings[400:700]
    ]
    null_key_rows = [
        {**late_rows[0], "station_id": None},
        {**late_rows[1], "snapshot_ts": None},
        {"station_id": None},
    ] * 2
    new_rows = [
        make_reading("unsupplied", at("00:00", 12) + n * TIME_STEPS[0], n, 10 - n)
        for n in range(-3, 3)
    ]
    # Epoch milliseconds misread as seconds give a timestamp about 58,000 years in the future.
    new_rows.append(
        {**make_reading("s0", "00:00", 0, 5), "snapshot_ts": 1_789_000_000_000 * 10**6}
    )

    known_ids = [*STATION_IDS, "unsupplied", "unobserved"]
    station_updates = [
        _generate_station(
            rng, rng.choice([*known_ids[:6], "new", None]), rng.choice([4, 10])
        )
        for _ in range(60)
    ]
    station_updates += [
        {
            **station_updates[0],
            "station_id": "hub",
            "capacity": rng.choice([1, 1, 1, 2]),
        }
        for _ in range(2_200)
    ]
    time_zones = [
        "Asia/Kolkata",
        None,
        "Mars/Olympus",
        "America/St_Johns",
        "Europe/Paris",
    ]
    return {
        "raw_status": stored_rows,
        "raw_info": [
            _generate_station(rng, station_id, n)
            for n, station_id in enumerate(known_ids)
        ],
        "status_batch": _simulate_delivery(
            rng, late_rows + replayed_rows + null_key_rows + new_rows
        ),
        "info_batch": _simulate_delivery(rng, station_updates),
        "status_docs": _generate_documents(rng, make_status_entry),
        "info_docs": _generate_documents(rng, make_info_entry),
        "networks": [
            {"network_id": n, "network_name": STATION_NAMES[2 * n], "time_zone": tz}
            for n, tz in enumerate(time_zones)
        ],
        "network_stations": [
            {"station_id": s, "network_id": [0, 1, 2, 3, 9][n % 5]}
            for n, s in enumerate(STATION_IDS[:-2])
        ],
    }
