"""Expose published tables to analysts as SQL views, and build a data catalogue that describes them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.jobs.build import DEPENDS_ON, VIEWS, build_marts
from docktide.jobs.loads import RAW_KEYS, load_batches, bootstrap_raw_tables
from docktide.plans.models import Models
from docktide.sources.store import Store, save, update


def register_tables(spark: SparkSession, store_dir: str) -> list[str]:
    """Register the tables in ``store_dir`` and their staging models as temp views, and return the view names.

    All views read the same snapshot, the latest committed version. Call this again to pick up later commits.
    """
    store = Store(spark, store_dir)
    tables = {name: store.read(name) for name in store.tables}
    tables |= {
        name: Models(store)[name]
        for name in VIEWS
        if all(map(store.has, DEPENDS_ON[name]))
    }
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)


def mart_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the marts, load pending batches and rebuild, then write a catalogue of row counts, nulls and lineage."""
    source = Store(spark, data_dir)

    def build(store: Store) -> None:
        bootstrap_raw_tables(store, source, *RAW_KEYS)
        build_marts(Models(store), store)

    def load_and_rebuild(store: Store) -> None:
        load_batches(store, source)
        build(store)

    root = update(spark, output_dir, build).root
    update(spark, root, load_and_rebuild)

    # Use a new session with only the published tables registered, so the catalogue matches what analysts see.
    analyst_session = spark.newSession()
    register_tables(analyst_session, root)
    save(
        root,
        "catalogue",
        reduce(
            DataFrame.union,
            (_profile_table(name, analyst_session.table(name)) for name in DEPENDS_ON),
        ),
    )
    return Store(spark, root).read("catalogue")


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    null_counts = (F.count_if(F.isnull(column)).alias(column) for column in df.columns)
    counts_df = df.agg(F.count("*").alias("n_rows"), *null_counts).unpivot(
        "n_rows", df.columns, "column_name", "n_nulls"
    )
    depends_on = (
        F.lit(",".join(sorted(DEPENDS_ON[name])) or None)
        .cast("string")
        .alias("depends_on")
    )
    return counts_df.select(
        F.lit(name).alias("table_name"), "column_name", "n_rows", "n_nulls", depends_on
    )
