"""Tests for feed document parsing. All documents, including the malformed ones, are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from docktide.operators import feeds
from docktide.sources import archive
from docktide.sources.schemas import DOCUMENT_SCHEMA
from tests.support import assert_same_rows, at, records, to_sorted_tuples

TIME = at("08:00")
EPOCH_SECONDS = int(TIME.timestamp())
UNIX_EPOCH = TIME.replace(1970, 1, 1, 0)


def documents(spark, bodies):
    texts = (json.dumps(body) if isinstance(body, dict) else body for body in bodies)
    return spark.createDataFrame(
        [(n, 1, at("08:00:01.000002"), text) for n, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def make_feed_payload(*entries):
    return {"last_updated": EPOCH_SECONDS, "data": {"stations": list(entries)}}


def test_timestamp_falls_back_only_when_preferred_key_is_blank(spark):
    cases = [
        ({"lastUpdatedOther": blank, "last_updated": EPOCH_SECONDS}, TIME)
        for blank in (None, 0, 0.0, "")
    ]
    cases += [
        ({"lastUpdatedOther": valid, "last_updated": 1}, TIME)
        for valid in (EPOCH_SECONDS, str(EPOCH_SECONDS), EPOCH_SECONDS + 0.9)
    ]
    cases += [
        ({"lastUpdatedOther": invalid, "last_updated": EPOCH_SECONDS}, None)
        for invalid in ("n/a", EPOCH_SECONDS * 1000, True, [])
    ]
    cases += [
        ({"last_updated": 0}, UNIX_EPOCH),
        ({"LAST_UPDATED": EPOCH_SECONDS}, None),
    ]
    summary_df = feeds.summarize_feed_documents(
        documents(spark, [body for body, _ in cases])
    )
    assert to_sorted_tuples(summary_df, "poll_id", "snapshot_ts") == [
        (n, time) for n, (_, time) in enumerate(cases)
    ]


@pytest.mark.parametrize(
    ("flatten", "cases"),
    [
        (
            feeds.status_flatten,
            [
                ({"station_id": 0, "stationCode": "S1"}, {"station_id": "S1"}),
                ({"station_id": "0", "stationCode": "S1"}, {"station_id": "0"}),
                ({"station_id": 10**20}, {"station_id": str(10**20)}),
                ({"num_bikes_available": 4}, {"num_bikes_total": 4}),
                (
                    {"numBikesAvailable": 0, "num_bikes_available": 4},
                    {"num_bikes_total": 0},
                ),
                (
                    {"numBikesAvailable": None, "num_bikes_available": 4},
                    {"num_bikes_total": None},
                ),
                (
                    {"numDocksAvailable": "12", "is_renting": 40_000},
                    {"num_docks_available": 12, "is_renting": None},
                ),
                (
                    {"numDocksAvailable": 2.0, "is_renting": True},
                    {"num_docks_available": None, "is_renting": None},
                ),
                (
                    {"num_bikes_available_types": {"mechanical": 2}},
                    {"num_bikes_mecha": None, "num_bikes_ebike": None},
                ),
                (
                    {"num_bikes_available_types": []},
                    {"num_bikes_mecha": 0, "num_bikes_ebike": 0},
                ),
                (
                    {
                        "num_bikes_available_types": [
                            {"mechanical": 2},
                            7,
                            None,
                            {"mechanical": 1},
                            {"ebike": 4},
                        ]
                    },
                    {"num_bikes_mecha": 3, "num_bikes_ebike": 4},
                ),
                ({"last_reported": ""}, {"last_reported": None}),
                ({"last_reported": 0}, {"last_reported": UNIX_EPOCH}),
            ],
        ),
        (
            feeds.info_flatten,
            [
                (
                    {"station_id": 0, "stationCode": "S1"},
                    {"station_id": "0", "station_code": "S1"},
                ),
                ({"stationCode": "", "station_code": 7}, {"station_code": "7"}),
                ({"name": " Île\t"}, {"name": " Île\t"}),
                ({"name": ["x"], "capacity": "n/a"}, {"name": None, "capacity": None}),
                ({"lat": "-48.5", "lon": 999}, {"lat": -48.5, "lon": 999.0}),
                ({"lat": "NaN", "lon": False}, {"lat": None, "lon": None}),
            ],
        ),
    ],
    ids=["status", "info"],
)
def test_flattens_entries_into_typed_rows(spark, flatten, cases):
    body = make_feed_payload(*({"station_id": 1, **entry} for entry, _ in cases))
    rows = sorted(
        records(flatten(documents(spark, [body]))), key=lambda row: row["entry_no"]
    )
    expected = [fields for _, fields in cases]
    assert [
        {name: row[name] for name in fields} for row, fields in zip(rows, expected)
    ] == expected


def test_rejected_records_include_reason_and_content(spark):
    json_with_trailing_text = json.dumps(make_feed_payload()) + " and more"
    bodies = [
        None,
        json_with_trailing_text,
        "[]",
        {"data": {}},
        {"data": {"stations": []}},
        make_feed_payload({"station_id": 1}, 5, {"x": 1}),
    ]
    rejected_df = feeds.get_rejected_records(
        feeds.parse_status_records(documents(spark, bodies))
    )
    assert to_sorted_tuples(
        rejected_df, "poll_id", "entry_no", "reason", "content"
    ) == [
        (0, 0, "bad_json", None),
        (1, 0, "bad_json", json_with_trailing_text),
        (2, 0, "bad_json", "[]"),
        (3, 0, "no_station_list", '{"data": {}}'),
        (4, 0, "no_time", '{"data": {"stations": []}}'),
        (5, 2, "no_station_id", "5"),
        (5, 3, "no_station_id", '{"x":1}'),
    ]


def test_archive_round_trip_preserves_documents(spark, output_dir):
    docs_df = documents(
        spark, [None, "", "null", '{\r\n "a":\n"é\\u00e9😀 \x00"', "x" * 300_000]
    )
    archive.write_documents(docs_df, output_dir)
    assert_same_rows(archive.read_documents(spark, output_dir), docs_df)


def test_handles_oversized_and_deeply_nested_bodies(spark, output_dir):
    body_exprs = [
        "repeat('x', 21000000)",
        "'{\"a\":' || repeat('[', 100000)",
        "'{\"a\":' || repeat('9', 5000) || '}'",
    ]
    docs_df = documents(spark, [None]).withColumn(
        "body", F.explode(F.array(*map(F.expr, body_exprs)))
    )
    archive.write_documents(docs_df, output_dir)
    archived_df = archive.read_documents(spark, output_dir)
    assert to_sorted_tuples(archived_df.select(F.length("body"))) == [
        (5_006,),
        (100_005,),
        (21_000_000,),
    ]
    assert (
        to_sorted_tuples(feeds.summarize_feed_documents(archived_df), "n_entries")
        == [(None,)] * 3
    )
