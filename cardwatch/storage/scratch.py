"""Intermediate results, stored in the cluster's shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from cardwatch.storage.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SCRATCH_FOLDER_PROPERTY = "cardwatch.scratchFolder"

_folders: dict[SparkContext, str] = {}
_folders_lock = Lock()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors. Outside `own_scratch` it lasts until application exit."""
    scoped_folder = spark.sparkContext.getLocalProperty(SCRATCH_FOLDER_PROPERTY)
    return "/".join(
        filter(
            None,
            [
                _get_application_folder(spark),
                scoped_folder,
                f"{prefix}-{uuid4().hex[:12]}",
            ],
        )
    )


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope a scratch directory to the block and any concurrent steps it starts, and delete it on exit."""
    sc = spark.sparkContext
    previous_folder = sc.getLocalProperty(SCRATCH_FOLDER_PROPERTY)
    with Folder(spark, _get_application_folder(spark)).temporary_subfolder() as name:
        sc.setLocalProperty(SCRATCH_FOLDER_PROPERTY, name)
        try:
            yield
        finally:
            sc.setLocalProperty(SCRATCH_FOLDER_PROPERTY, previous_folder)


def stage(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize `df` as Parquet and read it back, truncating lineage and giving Spark its actual size.

    `compression` overrides the session's Parquet codec.
    """
    path = scratch_path(df.sparkSession, "stage")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_and_measure(df: DataFrame, agg_expr: str) -> tuple[DataFrame, Any]:
    """Stage `df` and return it with the value of `agg_expr`, computed in the same pass."""
    observation = Observation()
    staged = stage(df.observe(observation, expr(f"{agg_expr} AS measure")))
    return staged, observation.get["measure"]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for reuse across several writes, and unpersist it on exit. Lost blocks are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return tempfile.mkdtemp(prefix="cardwatch-")


def _get_application_folder(spark: SparkSession) -> str:
    """Return the scratch root, shared across sessions because each streaming micro-batch gets its own session."""
    with _folders_lock:
        if spark.sparkContext not in _folders:
            path = f"{get_shared_folder(spark).rstrip('/')}/cardwatch-{uuid4().hex}"
            Folder(spark, path).create_temporary()
            _folders[spark.sparkContext] = path
        return _folders[spark.sparkContext]
