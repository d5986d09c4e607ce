"""Shared test helpers for writing small input tables, running DuckDB queries and comparing results."""

import math
import os
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from docktide.sources.schemas import SCHEMAS
from docktide.statements import render_statement

_ARROW_TYPES = {
    "timestamp": pa.timestamp("us", "UTC"),
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}


def at(time_of_day: str, day: int = 9) -> datetime:
    """Return a UTC timestamp for the given time and day in September 2026."""
    return datetime.fromisoformat(f"2026-09-{day:02d}T{time_of_day}").replace(
        tzinfo=UTC
    )


def make_reading(station_id, time, bikes, docks, flags=(1, 1, 1), **more) -> dict:
    """Build a ``raw_status`` row. Pass ``row_id`` and ``received_at`` for a ``status_batch`` row."""
    time = at(time) if isinstance(time, str) else time
    return {
        "snapshot_ts": time,
        "station_id": station_id,
        "num_bikes_total": bikes,
        "num_docks_available": docks,
        **dict(zip(("is_installed", "is_renting", "is_returning"), flags)),
        "last_reported": time,
        **more,
    }


def station(station_id, name=None, **more) -> dict:
    """Build a ``raw_info`` row. Pass ``row_id`` and ``received_at`` for an ``info_batch`` row."""
    return {"station_id": station_id, "name": name, "loaded_at": at("00:00"), **more}


def great_circle_distance_m(
    origin: tuple[float, float], destination: tuple[float, float]
) -> float:
    """Return the great-circle distance in metres between two (latitude, longitude) points."""
    lat_term, lon_term = (
        math.sin(math.radians(b - a) / 2) ** 2 for a, b in zip(origin, destination)
    )
    haversine = (
        lat_term
        + math.cos(math.radians(origin[0]))
        * math.cos(math.radians(destination[0]))
        * lon_term
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(min(haversine, 1)))


def add_input_file(data_dir, table: str, rows: Iterable[Mapping]) -> None:
    """Append a Parquet file to an input table. Streaming queries read the files in the order they were added."""
    fields = (field.split() for field in SCHEMAS[table].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    mtime = 1_700_000_000 + 60 * len(list(table_dir.iterdir()))
    temp_path = table_dir / f"_{uuid.uuid4().hex}"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_path)
    os.utime(temp_path, (mtime, mtime))
    temp_path.rename(table_dir / f"part-{mtime}.parquet")


def write_tables(data_dir, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        add_input_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def run_sql(sql: str, data_dir) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("set timezone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"create view {table} as select * from read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def run_statement(name: str, data_dir) -> pa.Table:
    """Run one of the library's named SQL statements in DuckDB and return the result."""
    return run_sql(render_statement(name), data_dir)


@contextmanager
def file_traffic(spark) -> Iterator[Counter]:
    """Yield a counter of the file bytes ``read`` and ``written`` by the local session, populated on exit."""

    def get_io_totals() -> Counter:
        stats = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
                "file"
            )
        )
        return Counter(
            read=stats.getLong("bytesRead"), written=stats.getLong("bytesWritten")
        )

    baseline, io_bytes = get_io_totals(), Counter()
    yield io_bytes
    io_bytes.update(get_io_totals() - baseline)


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, with timestamps in UTC."""
    return _to_arrow(result).to_pylist()


def to_sorted_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples with nulls last, optionally selecting only ``columns``."""
    table = _to_arrow(result)
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _to_comparable_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in sorted_table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float | Decimal):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order. Doubles are compared with a small tolerance."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    for left, right in zip(_to_comparable_rows(actual), _to_comparable_rows(expected)):
        assert left == right or all(
            map(_values_match, left, right)
        ), f"{left} is not {right}"
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
