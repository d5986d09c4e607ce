"""Staging models: the raw tables with business names, cleaned values and derived states."""

from pyspark.sql import DataFrame


def clean_stations(raw_info_df: DataFrame) -> DataFrame:
    """Return one row per station. Names are trimmed of spaces; tabs, case and Unicode form are preserved."""
    return raw_info_df.selectExpr(
        "station_id",
        "station_code",
        "trim(name) as station_name",
        "lat as latitude",
        "lon as longitude",
        "capacity",
        "loaded_at as updated_at",
    )


def normalize_readings(raw_status_df: DataFrame) -> DataFrame:
    """Default null counters to 0 and convert flags to booleans. Only 1 is true, and null flags stay null."""
    counter_cols = {
        "bikes": "num_bikes_total",
        "mechanical_bikes": "num_bikes_mecha",
        "ebikes": "num_bikes_ebike",
        "docks": "num_docks_available",
    }
    flag_cols = {
        "installed": "is_installed",
        "renting": "is_renting",
        "accepts_returns": "is_returning",
    }
    return raw_status_df.selectExpr(
        "snapshot_ts",
        "station_id",
        *(
            f"coalesce({source_col}, 0) as {name}"
            for name, source_col in counter_cols.items()
        ),
        *(f"{source_col} = 1 as {name}" for name, source_col in flag_cols.items()),
        "last_reported",
    )


def service_flags(readings_df: DataFrame) -> DataFrame:
    """Add service status flags, evaluated per reading because service can stop partway through a day.

    A station with neither bikes nor docks is out of service, regardless of its reported flags.
    """
    return (
        readings_df.selectExpr("*", "bigint(bikes) + docks as active_slots")
        .selectExpr("*", "active_slots > 0 as in_service")
        .selectExpr(
            "*",
            "installed and renting and accepts_returns and in_service as is_operating",
        )
    )


def stockout_flags(readings_df: DataFrame) -> DataFrame:
    """Add flags for no bikes (``is_empty``), no free docks (``is_full``) and either (``is_stockout``)."""
    return readings_df.selectExpr(
        "*", "bikes = 0 as is_empty", "docks = 0 as is_full"
    ).selectExpr("*", "is_empty or is_full as is_stockout")


def clean_readings(raw_status_df: DataFrame) -> DataFrame:
    """Return one row per stored reading, with cleaned counters, service flags and stock-out flags."""
    return stockout_flags(service_flags(normalize_readings(raw_status_df)))
