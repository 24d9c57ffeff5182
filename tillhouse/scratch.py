"""Store intermediate tables in the shared checkpoint directory so they survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary directory shared by all executors and deleted on application exit."""
    root = _shared_root(spark)
    return FileSystem(spark, root).folder_until_exit(root, f"tillhouse-{purpose}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this block's materialized tables on exit, so long-running jobs do not leak them."""
    root = _shared_root(spark)
    with FileSystem(spark, root).folder_for_block(root, "tillhouse-scope") as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame, read_with: SparkSession | None = None) -> DataFrame:
    """Write `rows` to Parquet and read them back, using the `read_with` session if given.

    This truncates the lineage, freezes partition-dependent values, and gives the optimizer
    accurate size statistics for deciding whether to broadcast the table.
    """
    spark = read_with or rows.sparkSession
    path = f"{_scope.get() or create_scratch_folder(spark, 'step')}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    # Local mode runs in one process, so use Spark's temp directory, which is deleted on shutdown.
    return f"file:{Path(SparkFiles.getRootDirectory()).parent}"
