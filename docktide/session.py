"""Spark session setup, and helpers for checkpointing intermediate results to a shared directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docktide.sources.files import FileSystemClient

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike the default INT96, this encoding has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A micro-batch generates more classes than the default codegen cache holds, and the next batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Directories written by ``materialize`` during the current ``run_checkpointed_steps`` call, oldest first.
_chain_checkpoint_dirs: ContextVar[list[str]] = ContextVar("chain_folders")


def build_session(
    app_name: str = "docktide",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for these jobs. Results do not depend on these settings, including the time zone."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="docktide-"))
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/docktide/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the checkpoint directory as Parquet and read them back.

    This truncates the lineage, tolerates executor loss and, unlike ``checkpoint()``, gives the optimizer
    accurate size statistics, so it keeps choosing suitable join strategies inside loops.
    """
    spark = rows.sparkSession
    path = new_checkpoint_path(spark, "step")
    rows.write.parquet(path)
    _chain_checkpoint_dirs.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_checkpointed_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, materializing the output of each.

    Once a step's output is written, all earlier checkpoints created during this call are deleted.
    """
    checkpoint_dirs = []
    token = _chain_checkpoint_dirs.set(checkpoint_dirs)
    try:
        for step in steps:
            rows = materialize(step(rows))
            while len(checkpoint_dirs) > 1:
                FileSystemClient(rows.sparkSession, checkpoint_dirs[0]).remove_own(
                    checkpoint_dirs.pop(0)
                )
        return rows
    finally:
        _chain_checkpoint_dirs.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the ``with`` block, and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in parallel threads and return their results. This keeps cores busy during small stages."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small, possibly empty DataFrame from driver-side values without starting Python workers."""
    fields = StructType.fromDDL(schema).fields
    structs = [
        F.struct(
            *(
                F.lit(value).cast(field.dataType).alias(field.name)
                for value, field in zip(row, fields)
            )
        )
        for row in rows or [[None] * len(fields)]
    ]
    df = spark.range(0, 1, numPartitions=1).select(F.inline(F.array(*structs)))
    return df if rows else df.filter("false")
