"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from farelake.sources.storage import TemporaryFolder

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory that is deleted when the enclosing ``scratch_scope`` or the application exits."""
    folder = TemporaryFolder(spark, _get_checkpoint_dir(spark))
    _scoped_folders.get([]).append(folder)
    return folder.root


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit so that they do not accumulate in long-running jobs."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.discard()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table to truncate its lineage, then read it back, using ``spark`` if given.

    The data is computed once, downstream reads benefit from column pruning, and the planner knows its actual size.
    """
    spark = spark or df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_observe(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and return it with the value of the aggregate ``metric``, observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="farelake-"))
    return sc.getCheckpointDir()
