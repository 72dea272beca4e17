"""Context managers that temporarily override Spark session config while an operator runs its jobs."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from farelake.llm.batches import SLICE_BYTES


def enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete each step's shuffle files once its result is written, limiting disk usage to one step."""
    return _override_conf(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap Arrow batches sent to Python at a few slices, since several copies of each batch are held off-heap."""
    return _override_conf(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(4 * SLICE_BYTES)
    )


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
