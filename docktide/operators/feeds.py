"""Parse GBFS feed documents into typed rows and flag invalid records.

A document is a row of ``poll_id``, ``network_id``, ``fetched_at`` and ``body``. ``parse_status_records`` and
``parse_info_records`` parse each body once into *records*: one for the document itself (``entry_no`` 0) and one
for each element of its station list. Rejected records carry a ``reason`` and their raw ``content``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.functions.clock import SECOND, elapsed_time
from docktide.functions.json_values import (
    as_double,
    as_epoch_time,
    as_integer,
    as_text,
    is_truthy,
    json_type,
    get_json_field,
    parse_wrapped_json,
    validate_json_object,
)
from docktide.sources.schemas import (
    FLAG_COLUMNS,
    READING_KEY,
    READING_VALUE_COLUMNS,
    STATION_ATTRIBUTES,
)

# Sort key that defines the arrival order of document entries.
ARRIVAL_ORDER = ["fetched_at", "poll_id", "entry_no"]

# Source JSON keys: the document timestamp, in order of precedence, and the fields extracted from each entry.
TIMESTAMP_KEYS = ["lastUpdatedOther", "last_updated"]
STATUS_FIELDS = [
    "station_id",
    "stationCode",
    "numBikesAvailable",
    "num_bikes_available",
    "num_bikes_available_types",
    "numDocksAvailable",
    "num_docks_available",
    *FLAG_COLUMNS,
    "last_reported",
]
INFO_FIELDS = [
    "station_id",
    "stationCode",
    "station_code",
    "name",
    "lat",
    "lon",
    "capacity",
]


def decode(docs: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body) and ``stations`` (its entry list). Each is null if missing or invalid."""
    # Parsing inside a generator stops the optimizer from repeating the parse in every later filter.
    return (
        docs.selectExpr("*", f"explode(array({parse_wrapped_json('body')})) as framed")
        .selectExpr(*docs.columns, f"{validate_json_object('framed', 'body')} as doc")
        .selectExpr(
            "*",
            f"{get_json_field('doc', 'data.stations', 'array<variant>')} as stations",
        )
    )


def feed_stamp(parsed_docs: DataFrame) -> DataFrame:
    """Add ``snapshot_ts``, the feed's event time. Unlike the ingestion time, it is stable across replays."""
    preferred, fallback = (get_json_field("doc", key) for key in TIMESTAMP_KEYS)
    with_timestamp = parsed_docs.selectExpr(
        "*", f"if({is_truthy(preferred)}, {preferred}, {fallback}) as stamp"
    )
    return with_timestamp.selectExpr(
        *parsed_docs.columns, f"{as_epoch_time('stamp')} as snapshot_ts"
    )


def summarize_feed_documents(status_docs: DataFrame) -> DataFrame:
    """Return each document's JSON validity, entry count, event time and ingestion lag."""
    return feed_stamp(decode(status_docs)).select(
        "poll_id",
        F.expr("doc is not null as is_json"),
        F.expr("array_size(stations) as n_entries"),
        "snapshot_ts",
        elapsed_time("snapshot_ts", "fetched_at", SECOND).alias("lag_s"),
    )


def bike_type_split(entries: DataFrame) -> DataFrame:
    """Add mechanical and electric bike counts, summed over the objects in the ``bike_types`` variant array."""

    def build_sum_expr(bike_type: str) -> str:
        items_expr = f"try_cast(bike_types as array<struct<{bike_type}: variant>>)"
        count_expr = f"coalesce({as_integer(f'item.{bike_type}')}, 0)"
        return f"try_cast(aggregate({items_expr}, 0L, (so_far, item) -> so_far + {count_expr}) as int)"

    return entries.selectExpr(
        "*",
        f"{build_sum_expr('mechanical')} as num_bikes_mecha",
        f"{build_sum_expr('ebike')} as num_bikes_ebike",
    )


def parse_status_records(status_docs: DataFrame) -> DataFrame:
    """Parse status documents into records with the columns of a stored reading."""
    # A JSON null is not a SQL null, so coalesce falls back to the alternate key only when the first is absent.
    typed_records = _explode_entries(
        feed_stamp(decode(status_docs)), "snapshot_ts is null", STATUS_FIELDS
    ).selectExpr(
        "*",
        f"{_first_non_empty_text('field.station_id', 'field.stationCode')} as station_id",
        f"{as_integer('coalesce(field.numBikesAvailable, field.num_bikes_available)')} as num_bikes_total",
        f"{as_integer('coalesce(field.numDocksAvailable, field.num_docks_available)')} as num_docks_available",
        *(
            f"{as_integer(f'field.{flag}', 'smallint')} as {flag}"
            for flag in FLAG_COLUMNS
        ),
        f"{as_epoch_time('field.last_reported')} as last_reported",
        "field.num_bikes_available_types as bike_types",
    )
    return _with_reject_reason(
        bike_type_split(typed_records), "status", [*READING_KEY, *READING_VALUE_COLUMNS]
    )


def parse_info_records(info_docs: DataFrame) -> DataFrame:
    """Parse information documents into records of station attributes. No document timestamp is required."""
    typed_records = _explode_entries(
        decode(info_docs), "false", INFO_FIELDS
    ).selectExpr(
        "*",
        f"{as_text('field.station_id')} as station_id",
        f"{_first_non_empty_text('field.stationCode', 'field.station_code')} as station_code",
        f"{as_text('field.name')} as name",
        f"{as_double('field.lat')} as lat",
        f"{as_double('field.lon')} as lon",
        f"{as_integer('field.capacity')} as capacity",
    )
    return _with_reject_reason(
        typed_records, "info", ["station_id", *STATION_ATTRIBUTES]
    )


def _first_non_empty_text(preferred: str, fallback: str) -> str:
    return f"if({is_truthy(preferred)}, {as_text(preferred)}, {as_text(fallback)})"


def _explode_entries(
    parsed_docs: DataFrame, missing_ts_condition: str, keys: list[str]
) -> DataFrame:
    """Emit one record per document and, for valid documents, one per entry with a ``field`` variant per key."""
    reason_expr = f"""
        case when doc is null then 'bad_json'
             when stations is null then 'no_station_list'
             when {missing_ts_condition} then 'no_time' end"""
    entries_expr = (
        "concat(array(cast(null as variant)), if(reason is null, stations, array()))"
    )
    return (
        parsed_docs.selectExpr("*", f"{reason_expr} as reason")
        .selectExpr("*", "if(reason is null, null, body) as rejected_body")
        .selectExpr("*", f"posexplode({entries_expr}) as (entry_no, entry)")
        .selectExpr(
            "*",
            f"try_cast(entry as struct<{', '.join(f'{key}: variant' for key in keys)}>) as field",
        )
    )


def _with_reject_reason(
    typed_records: DataFrame, feed: str, columns: list[str]
) -> DataFrame:
    return typed_records.selectExpr(
        f"'{feed}' as feed",
        *ARRIVAL_ORDER,
        *columns,
        "if(entry_no > 0 and station_id is null, 'no_station_id', reason) as reason",
        "if(entry_no > 0 and station_id is null, to_json(entry), rejected_body) as content",
    )


def get_accepted_records(records: DataFrame) -> DataFrame:
    """Return the valid entries, including their arrival order columns."""
    return records.filter("station_id is not null").drop("feed", "reason", "content")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the invalid documents (``entry_no`` 0) and entries with their reject reason and raw content."""
    return records.filter("reason is not null").select(
        "feed", "poll_id", "entry_no", "reason", "content"
    )


def status_flatten(status_docs: DataFrame) -> DataFrame:
    """Flatten status documents to one typed reading per valid entry, without deduplicating."""
    return get_accepted_records(parse_status_records(status_docs)).drop("fetched_at")


def info_flatten(info_docs: DataFrame) -> DataFrame:
    """Flatten information documents to one row of station attributes per valid entry, without deduplicating."""
    return get_accepted_records(parse_info_records(info_docs)).drop("fetched_at")


def validate_polls(status_records: DataFrame, info_records: DataFrame) -> DataFrame:
    """Return one row per poll, with a null ``reason`` if its status and information documents are both valid."""
    status_polls = status_records.filter("entry_no = 0").selectExpr(
        "poll_id", "fetched_at", "snapshot_ts", "coalesce(reason, 'ok') as status"
    )
    info_polls = info_records.filter("entry_no = 0").selectExpr(
        "poll_id", "fetched_at as info_fetched_at", "coalesce(reason, 'ok') as info"
    )
    polls = status_polls.join(info_polls, "poll_id", "full").fillna(
        "missing", ["status", "info"]
    )
    return polls.selectExpr(
        "poll_id",
        "coalesce(fetched_at, info_fetched_at) as fetched_at",
        "snapshot_ts",
        "case when status <> 'ok' then 'status_' || status when info <> 'ok' then 'info_' || info end as reason",
    )


def feed_key_profile(status_docs: DataFrame, info_docs: DataFrame) -> DataFrame:
    """Profile each feed's station entry schema: usage counts and first-seen time per key and JSON type."""
    docs = status_docs.withColumn("feed", F.lit("status")).unionByName(
        info_docs.withColumn("feed", F.lit("info"))
    )
    document_columns = ["feed", "poll_id", "network_id", "fetched_at"]
    per_document = (
        decode(docs)
        .selectExpr(*document_columns, "explode_outer(stations) as entry")
        .selectExpr(
            *document_columns,
            "explode(try_cast(entry as map<string, variant>)) as (key_name, value)",
        )
        .groupBy(
            *document_columns, "key_name", F.expr(f"{json_type('value')} as json_type")
        )
        .count()
    )
    return per_document.groupBy("feed", "key_name", "json_type").agg(
        F.expr("sum(count) as n_entries"),
        F.expr("count(*) as n_docs"),
        F.expr("count(distinct network_id) as n_networks"),
        F.expr("min(fetched_at) as first_seen_at"),
    )
