"""JDBC access to the relational warehouse that serves the data marts to dashboards."""

import math
import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.session import is_single_process

URL_CONF_KEY = "spark.docktide.warehouse.url"
CONNECTIONS_CONF_KEY = "spark.docktide.warehouse.connections"
URL_ENV_VAR = "DOCKTIDE_WAREHOUSE_URL"
CREDENTIAL_ENV_VARS = {
    "user": "DOCKTIDE_WAREHOUSE_USER",
    "password": "DOCKTIDE_WAREHOUSE_PASSWORD",
}

# In-memory Apache Derby database embedded in the driver process. It does not open a port.
EMBEDDED_URL = "jdbc:derby:memory:docktide;create=true"

_EPOCH_SUFFIX = "_epoch_micros"


def count_non_finite(df: DataFrame) -> Column:
    """Return an aggregate counting the NaN and infinite values in ``df``, which the warehouse stores as null."""
    counts = (
        F.count_if(~(F.abs(name) < math.inf))
        for name, dtype in df.dtypes
        if dtype == "double"
    )
    return sum(counts, F.count_if(F.lit(False)))


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes tables over ``connections`` parallel connections, partitioned by an added ``shard`` column."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 5_000

    @classmethod
    def from_settings(cls, spark: SparkSession, url: str | None = None) -> "Warehouse":
        """Create a warehouse client for ``url``, falling back to the Spark config and then the environment.

        A local session with no URL configured uses an embedded database. Remote executors cannot reach
        that database, so a cluster requires an explicit URL.
        """
        url = url or spark.conf.get(URL_CONF_KEY, None) or os.environ.get(URL_ENV_VAR)
        if url:
            credentials = {
                key: os.environ[env_var]
                for key, env_var in CREDENTIAL_ENV_VARS.items()
                if env_var in os.environ
            }
            return cls(
                spark,
                url,
                credentials,
                int(spark.conf.get(CONNECTIONS_CONF_KEY, str(cls.connections))),
            )
        if not is_single_process(spark):
            raise RuntimeError(
                f"Give the warehouse's JDBC address in {URL_CONF_KEY} or {URL_ENV_VAR}."
            )
        # Stop Derby from writing its log file to the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, EMBEDDED_URL)

    def read(self, name: str) -> DataFrame:
        """Read a table written by ``replace``."""
        df = self.spark.read.jdbc(
            self.url,
            name,
            "shard",
            0,
            self.connections,
            self.connections,
            properties=self._options(),
        )
        epoch_columns = [
            column for column in df.columns if column.endswith(_EPOCH_SUFFIX)
        ]
        timestamp_columns = {
            column.removesuffix(_EPOCH_SUFFIX): F.timestamp_micros(column)
            for column in epoch_columns
        }
        return df.withColumns(timestamp_columns).drop("shard", *epoch_columns)

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Atomically overwrite all the given tables, creating any that do not exist.

        Spark tasks load staging tables, and a single transaction then moves the rows to the targets. NaN and
        infinite values, which most databases reject, are written as null; ``count_non_finite`` counts them. JDBC
        converts timestamps to local time, which is ambiguous when DST ends, so each is also stored as epoch microseconds.
        """
        staging_tables = {name: f"{name}_{uuid.uuid4().hex[:12]}" for name in tables}
        try:
            for name, df in tables.items():
                self._stage(df, staging_tables[name])
            with self._transaction() as connection:
                for name, staging_table in staging_tables.items():
                    self._move(connection, staging_table, name)
        finally:
            with self._transaction() as connection:
                for staging_table in staging_tables.values():
                    if _table_exists(connection, staging_table):
                        connection.createStatement().executeUpdate(
                            f"DROP TABLE {staging_table}"
                        )

    def _stage(self, df: DataFrame, staging_table: str, max_attempts: int = 3) -> None:
        """Load a staging table and verify its row count, since a task lost after its commit reruns and writes duplicates."""
        expected_count = df.count()
        finite_columns = {
            name: F.when(F.abs(name) < math.inf, F.col(name))
            for name, dtype in df.dtypes
            if dtype == "double"
        }
        epoch_columns = {
            name + _EPOCH_SUFFIX: F.unix_micros(name)
            for name, dtype in df.dtypes
            if dtype == "timestamp"
        }
        sharded_df = df.withColumns(
            finite_columns
            | epoch_columns
            | {"shard": F.pmod(F.hash(*df.columns), self.connections)}
        )
        for _ in range(max_attempts):
            sharded_df.write.jdbc(self.url, staging_table, "overwrite", self._options())
            with self._transaction() as connection:
                result_set = connection.createStatement().executeQuery(
                    f"SELECT COUNT(*) FROM {staging_table}"
                )
                result_set.next()
                if result_set.getLong(1) == expected_count:
                    return
        raise RuntimeError(
            f"{staging_table} did not receive exactly {expected_count} rows in {max_attempts} attempts."
        )

    def _move(self, connection, staging_table: str, name: str) -> None:
        if _table_exists(connection, name):
            # Reload the existing table to preserve its grants, indexes and dependent views.
            statements = [
                f"DELETE FROM {name}",
                f"INSERT INTO {name} SELECT * FROM {staging_table}",
            ]
        elif self.url.startswith("jdbc:derby:"):
            statements = [f"RENAME TABLE {staging_table} TO {name}"]
        else:
            statements = [f"ALTER TABLE {staging_table} RENAME TO {name}"]
        for statement in statements:
            connection.createStatement().executeUpdate(statement)

    def _options(self) -> dict[str, str]:
        sizes = {
            "batchsize": self.batch_size,
            "fetchsize": self.batch_size,
            "numPartitions": self.connections,
        }
        return {
            **{option: str(size) for option, size in sizes.items()},
            **self.properties,
        }

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _table_exists(connection, name: str) -> bool:
    metadata = connection.getMetaData()
    stored_name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
    result_set = metadata.getTables(
        connection.getCatalog(), connection.getSchema(), stored_name, None
    )
    try:
        return result_set.next()
    finally:
        result_set.close()
