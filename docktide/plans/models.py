"""The star schema over a data directory's raw tables, exposed as lazy DataFrames shared by queries and jobs."""

from collections.abc import Iterator, Mapping
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from docktide.functions.clock import is_at_or_after
from docktide.operators import episodes, hourly, staging, stations
from docktide.settings import MAX_GAP
from docktide.sources.store import Store

# Maps each table name to its ``Models`` attribute.
_MODEL_ATTRIBUTES = {
    "raw_status": "raw_status",
    "raw_info": "raw_info",
    "clean_readings": "readings",
    "clean_stations": "stations",
    "dim_station": "dim",
    "station_hour": "hours",
    "episodes": "episodes",
}


class Models(Mapping[str, DataFrame]):
    """Staging models and marts over a single snapshot of a table store.

    Each model is built from its upstream models on first access, either as an attribute or by table name.
    """

    def __init__(self, store: Store):
        self.store = store
        self._written: set[str] = set()

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> "Models":
        """Create the models over the raw tables in ``data_dir``."""
        return cls(Store(spark, data_dir))

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, _MODEL_ATTRIBUTES[name])

    def __iter__(self) -> Iterator[str]:
        return iter(_MODEL_ATTRIBUTES)

    def __len__(self) -> int:
        return len(_MODEL_ATTRIBUTES)

    def use(self, name: str, materialized_df: DataFrame) -> None:
        """Replace a model with its materialized table. Only downstream models built after this call use it."""
        setattr(self, _MODEL_ATTRIBUTES[name], materialized_df)
        self._written.add(name)
        if name == "dim_station":
            self.active = stations.get_active_ids(materialized_df)

    @cached_property
    def raw_status(self) -> DataFrame:
        """The raw status readings."""
        return self.store.read("raw_status")

    @cached_property
    def raw_info(self) -> DataFrame:
        """The raw station attributes."""
        return self.store.read("raw_info")

    @cached_property
    def networks(self) -> DataFrame:
        """The polled networks."""
        return self.store.read("networks")

    @cached_property
    def membership(self) -> DataFrame:
        """The station-to-network mapping."""
        return self.store.read("network_stations")

    @cached_property
    def readings(self) -> DataFrame:
        """The staging model for readings."""
        return staging.clean_readings(self.raw_status)

    @cached_property
    def stations(self) -> DataFrame:
        """The staging model for stations."""
        return staging.clean_stations(self.raw_info)

    @cached_property
    def dim(self) -> DataFrame:
        """The station dimension."""
        return stations.dim_station(
            self.stations, stations.station_activity(self.readings)
        )

    @cached_property
    def active(self) -> DataFrame:
        """The ids of the active stations."""
        return stations.derive_active_ids(
            self.stations, stations.station_activity(self.readings)
        )

    @cached_property
    def sliced_with_scope(self) -> tuple[DataFrame, DataFrame]:
        """The readings and active station ids, for operators that process each station's time series."""
        if "dim_station" in self._written:
            return self.readings, self.active
        return stations.sliced_with_scope(self.readings, self.stations)

    @cached_property
    def hours(self) -> DataFrame:
        """The hourly fact table."""
        return hourly.station_hour(self.readings, self.active)

    def hours_since(self, since: datetime) -> DataFrame:
        """Return the hourly facts from ``since`` onward. If not materialized, only later readings are aggregated."""
        if "station_hour" in self._written:
            hourly_facts = self.hours
        else:
            hourly_facts = hourly.station_hour(
                self.readings.filter(is_at_or_after("snapshot_ts", since)), self.active
            )
        return hourly_facts.filter(is_at_or_after("hour_ts", since))

    @cached_property
    def episodes(self) -> DataFrame:
        """The episode fact table."""
        return episodes.episodes(*self.sliced_with_scope)

    def episodes_since(self, since: datetime) -> DataFrame:
        """Return the episodes that start at or after ``since``, without ``episode_no``.

        If the fact table is not materialized, readings are scanned with a lookback of only ``MAX_GAP``, which is
        enough to distinguish a new episode from an ongoing one.
        """
        if "episodes" in self._written:
            episode_facts = self.episodes
        else:
            episode_facts = episodes.episodes(
                self.readings.filter(is_at_or_after("snapshot_ts", since - MAX_GAP)),
                self.active,
            )
        return episode_facts.filter(is_at_or_after("start_ts", since)).drop(
            "episode_no"
        )
