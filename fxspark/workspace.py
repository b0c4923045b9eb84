"""Checkpoint, stage and cache intermediate results in ways that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fxspark.session import default_settings
from fxspark.sources import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_CACHE_AQE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
_scope: ContextVar[ExitStack | None] = ContextVar("staging scope", default=None)


def shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`, shared by all executors.

    A local session without the setting falls back to a temporary directory. On a cluster the
    setting is required, because a temporary directory would be visible to only one node.
    """
    sc = spark.sparkContext
    checkpoint_root = spark.conf.get(CHECKPOINT_SETTING, None)
    checkpoint_dir = sc.getCheckpointDir()
    if checkpoint_root:
        if not checkpoint_dir or not checkpoint_dir.startswith(
            storage.qualify_path(spark, checkpoint_root)
        ):
            sc.setCheckpointDir(checkpoint_root)
    elif not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fxspark-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_dir(spark)}/fxspark-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, truncating the lineage."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage_as_parquet(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Like `materialize`, but write Parquet to enable pruning and give the planner size statistics."""
    location = scratch_dir(rows.sparkSession)
    if scope := _scope.get():
        scope.callback(storage.remove_directory, rows.sparkSession, location)
    rows.write.parquet(location, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


@contextmanager
def staging_scope() -> Iterator[None]:
    """On exit, delete the tables that the current thread staged within the block."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across writes, keeping their partitioning. Lost blocks are recomputed."""
    with default_settings(rows.sparkSession, _CACHE_AQE_SETTINGS):
        rows.persist()
        try:
            yield rows
        finally:
            rows.unpersist()
