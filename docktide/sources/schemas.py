"""Declared schemas of the input tables, and the time column that each large table is partitioned by."""

READING_KEY = ["snapshot_ts", "station_id"]
COUNTER_COLUMNS = [
    "num_bikes_mecha",
    "num_bikes_ebike",
    "num_bikes_total",
    "num_docks_available",
]
FLAG_COLUMNS = ["is_installed", "is_renting", "is_returning"]
READING_VALUE_COLUMNS = [*COUNTER_COLUMNS, *FLAG_COLUMNS, "last_reported"]
STATION_ATTRIBUTES = ["station_code", "name", "lat", "lon", "capacity"]

_READING_SCHEMA = (
    "snapshot_ts timestamp, station_id string, "
    "num_bikes_mecha int, num_bikes_ebike int, num_bikes_total int, num_docks_available int, "
    "is_installed smallint, is_renting smallint, is_returning smallint, last_reported timestamp"
)
_STATION_SCHEMA = "station_id string, station_code string, name string, lat double, lon double, capacity int"
_DELIVERY_SCHEMA = "row_id bigint, received_at timestamp"
DOCUMENT_SCHEMA = "poll_id bigint, network_id bigint, fetched_at timestamp, body string"

SCHEMAS = {
    "raw_status": _READING_SCHEMA,
    "raw_info": f"{_STATION_SCHEMA}, loaded_at timestamp",
    "status_docs": DOCUMENT_SCHEMA,
    "info_docs": DOCUMENT_SCHEMA,
    "status_batch": f"{_DELIVERY_SCHEMA}, {_READING_SCHEMA}",
    "info_batch": f"{_DELIVERY_SCHEMA}, {_STATION_SCHEMA}",
    "networks": "network_id bigint, network_name string, time_zone string",
    "network_stations": "station_id string, network_id bigint",
}

# Tables that grow over time are partitioned by the UTC day of this column, so that a load reads
# and rewrites only the affected partitions.
PARTITION_TIME_COLUMNS = {
    "raw_status": "snapshot_ts",
    "delivered_readings": "snapshot_ts",
    "counted_readings": "snapshot_ts",
    "seen_keys": "snapshot_ts",
    "station_hour": "hour_ts",
    "hour_tallies": "hour_ts",
    "named_station_hours": "hour_ts",
    "episodes": "start_ts",
    "closed_episodes": "start_ts",
    "closed_alert_episodes": "start_ts",
    "stockout_alerts": "start_ts",
    "episodes_past": "snapshot_ts",
    "alert_episodes_past": "snapshot_ts",
    "live_station_hour": "hour_ts",
    "delivery_monitor": "slot_ts",
    "poll_log": "fetched_at",
    "pending_docs": "fetched_at",
}

# These tables are partitioned by hour instead, because every micro-batch rereads or rewrites its partition.
HOURLY_PARTITIONED_TABLES = {"hour_tallies", "live_station_hour", "pending_docs"}
