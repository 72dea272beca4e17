"""Spark sessions for the jobs. Master, sizing and ``spark.checkpoint.dir`` are left to ``spark-submit``."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# ID generation and rounding make rows CPU-heavy for their size, so even small shuffles should use all cores.
DEFAULT_SPARK_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k"}


def object_store_settings(endpoint: str) -> dict[str, str]:
    """Return the Spark settings that route ``s3a://`` paths to an S3-compatible object store.

    Credentials come from Hadoop's default providers, so they never appear on a command line.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(
            not endpoint.startswith("http://")
        ).lower(),
    }


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the Spark session, applying ``DEFAULT_SPARK_CONF`` for any keys that are not already set."""
    spark = (
        SparkSession.builder.appName("farelake")
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    for key, value in DEFAULT_SPARK_CONF.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any of ``settings`` that are not already set on the session, and unset them on exit."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def in_own_session(rows: DataFrame, settings: Mapping[str, str]) -> Iterator[DataFrame]:
    """Yield ``rows`` bound to a cloned session, so that the extra ``settings`` do not affect concurrent jobs."""
    spark = rows.sparkSession
    view_name = f"rows_{uuid4().hex}"
    # Unlike newSession, cloneSession preserves runtime config such as the time zone and object store endpoint.
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    rows.createGlobalTempView(view_name)
    try:
        yield cloned_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently to make use of idle cores.

    All actions finish before this returns or raises. Each inherits the caller's job group and scratch scope.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    for future in futures:
        future.result()
