"""Jobs that build, test and publish the star schema."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.functions.rounding import to_tenths_sql
from docktide.jobs.collector import collect
from docktide.operators import assertions, collection, reports
from docktide.plans.models import Models
from docktide.session import run_concurrently, create_literal_df
from docktide.settings import AS_OF, REPORT_START
from docktide.sources.store import Store, update

VIEWS = ("clean_readings", "clean_stations")
FACTS = ("station_hour", "episodes")
MARTS = ("dim_station", *FACTS)

# Upstream dependencies of each table, listed in build order.
DEPENDS_ON = {
    "raw_status": (),
    "raw_info": (),
    "clean_readings": ("raw_status",),
    "clean_stations": ("raw_info",),
    "dim_station": ("clean_readings", "clean_stations"),
    "station_hour": ("clean_readings", "dim_station"),
    "episodes": ("clean_readings", "dim_station"),
}

_BUILD_LOG_SCHEMA = "table_name string, outcome string, n_rows bigint, failed_checks bigint, freshness string"
_BUILD_CHECKS_SCHEMA = (
    "table_name string, check_name string, column_name string, failures bigint"
)


def build_model(models: Models, name: str, store: Store) -> None:
    """Register a staging model as a temp view, or materialize a mart and point downstream models at its table."""
    if name in VIEWS:
        models[name].createOrReplaceTempView(name)
    elif name in MARTS:
        models.use(name, store.replace(name, models[name]))


def build_marts(models: Models, store: Store) -> None:
    """Build both staging views and all three marts from the full history."""
    for name in (*VIEWS, "dim_station"):
        build_model(models, name, store)
    run_concurrently(
        store.spark, *(partial(build_model, models, name, store) for name in FACTS)
    )


def publish_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the three marts, publish them atomically, and return a per-station reconciliation.

    If the marts are consistent, ``n_stockout`` from the hourly fact equals ``episode_readings`` from the episode fact.
    """
    store = update(
        spark, output_dir, lambda store: build_marts(Models.at(spark, data_dir), store)
    )
    hourly_totals_df = (
        store.read("station_hour")
        .groupBy("station_id")
        .agg(
            F.expr("count(*) as n_hours"),
            F.expr("sum(n_readings) as n_readings"),
            F.expr("sum(n_stockout) as n_stockout"),
        )
    )
    episode_totals_df = (
        store.read("episodes")
        .groupBy("station_id")
        .agg(
            F.expr("count(*) as n_episodes"),
            F.expr("sum(n_readings) as episode_readings"),
            F.expr(f"sum({to_tenths_sql('duration_min')}) / 10 as episode_minutes"),
        )
    )
    stations_df = store.read("dim_station").select("station_id", "is_active")
    return (
        stations_df.join(hourly_totals_df, "station_id", "left")
        .join(episode_totals_df, "station_id", "left")
        .fillna(0)
    )


def daily_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Build and test each model in dependency order, check source freshness, and return one row per table.

    Tables downstream of a failure are skipped and keep their previous contents. Failed checks do not raise:
    they are recorded in ``build_checks``, and ``build_succeeded`` gives the overall result.
    """

    def build_and_test(store: Store) -> None:
        models = Models.at(spark, data_dir)
        freshness = {
            "raw_status": collection.source_freshness(models.raw_status, [as_of])
            .first()
            .status
        }
        passed_tables = set()
        log_rows = []
        check_rows = []
        for name, dependencies in DEPENDS_ON.items():
            if not passed_tables.issuperset(dependencies):
                log_rows.append((name, "skipped", None, None, None))
                continue
            build_model(models, name, store)
            check_results = assertions.count_failures(name, models).collect()
            check_rows += [(name, *result) for result in check_results]
            n_failed = sum(result.failures > 0 for result in check_results)
            if not n_failed:
                passed_tables.add(name)
            log_rows.append(
                (
                    name,
                    "fail" if n_failed else "pass",
                    models[name].count(),
                    n_failed,
                    freshness.get(name),
                )
            )
        store.replace(
            "build_log", create_literal_df(spark, log_rows, _BUILD_LOG_SCHEMA)
        )
        store.replace(
            "build_checks", create_literal_df(spark, check_rows, _BUILD_CHECKS_SCHEMA)
        )

    return update(spark, output_dir, build_and_test).read("build_log")


def build_succeeded(build_log: DataFrame) -> bool:
    """Check that every table in a ``daily_build`` passed and source freshness is within the error threshold."""
    return build_log.filter("outcome <> 'pass' or freshness = 'error'").isEmpty()


def feeds_to_priority_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime = REPORT_START,
) -> DataFrame:
    """Run the full pipeline: load the polls, rebuild and test the marts, and rank stations by rebalancing priority.

    Failed checks are recorded in the ``quality_report`` table and do not block the ranking.
    """

    def build_and_rank(store: Store) -> None:
        models = Models(store)
        build_marts(models, store)
        ranking_df = reports.top_stockout_stations(
            reports.summarize_stations(models.hours, models.dim, since)
        )
        store.replace_all(
            {
                "quality_report": assertions.quality_report(models),
                "top_stockout_stations": ranking_df,
            }
        )

    raw_store = collect(spark, data_dir, output_dir)
    return update(spark, raw_store.root, build_and_rank).read("top_stockout_stations")
