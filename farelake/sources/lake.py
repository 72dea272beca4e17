"""Data lake readers for JSON Lines objects stored in a directory or bucket, or packed into a Parquet table.

Both layouts yield one row per line, with ``object_key``, ``last_modified`` and ``line_text``. Lines end
at LF, CRLF or CR, and blank lines are dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, replace

from farelake.functions.text import is_not_blank, to_sql_literal
from farelake.operators.skew import repartition_small_scan
from farelake.schemas import LAKE_OBJECT_SCHEMA
from farelake.session import default_settings
from farelake.sources.objects import LISTING_SCHEMA, ObjectFolder
from farelake.sources.scratch import materialize_and_observe, scratch_scope
from farelake.sources.storage import Storage
from farelake.sources.text_files import numbered_lines, relative_path_expr

RAW_PREFIX = "raw/"
CONSUMERS_PREFIX = "_consumers/"
DATA_SUFFIX = ".jsonl"

# An object's partition date; null if the object is not in a date partition or the date is invalid.
_DATE_PARTITION_PATTERN = (
    f"^{RAW_PREFIX}ingestion_date=((?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/"
)
PARTITION_DATE_EXPR = (
    f"try_cast(regexp_extract(object_key, '{_DATE_PARTITION_PATTERN}') AS DATE)"
)

# Consumers write each batch to a directory named after the stream ID and batch ID.
LANDED_KEY_PATTERN = f"{_DATE_PARTITION_PATTERN}[0-9a-f-]{{36}}-[0-9]{{9,}}/"

# Listing and scan settings for small files, as most lake objects are a few kilobytes. By default, Spark fetches block
# locations for every object and assigns each a 4 MB open cost, which yields a task and an output file per 32 objects.
SMALL_FILES_CONF = {
    "spark.sql.sources.ignoreDataLocality": "true",
    "spark.sql.files.openCostInBytes": "16k",
}

_HAS_CONTENT = is_not_blank("line_text")
_LINE_SCHEMA = "object_key string, last_modified timestamp, line_text string"
_LAST_MODIFIED_EXPR = "_metadata.file_modification_time AS last_modified"
_DATA_FILE_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": f"*{DATA_SUFFIX}",
}

# Splitting on a single character is several times faster than splitting on a regex.
_BODY_LINES = r"split(IF(contains(body, '\r'), replace(replace(body, '\r\n', '\n'), '\r', '\n'), body), '\n')"

# By default, a file stream ignores files more than a week older than its newest file.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_discovery_lock = Lock()


@dataclass(frozen=True)
class LineStream:
    """A stream of lines. If ``poll`` is set, it must be called for the stream to discover all new objects."""

    rows: DataFrame
    poll: Callable[[], None] | None = None


class FolderLake:
    """A lake stored in a directory or an ``s3a://`` bucket.

    Visible objects are read with Spark's text reader. Hidden objects, whose file or directory name starts
    with ``_`` or a dot, are listed and read by ``ObjectFolder``.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._storage = Storage(spark, root)
        self._key = relative_path_expr(self._storage, "_metadata.file_path")

    def has_raw_objects(self) -> bool:
        return self._storage.has_files(self._folder(RAW_PREFIX))

    def raw_objects(self) -> DataFrame:
        """List the ``object_key`` of every object under ``raw/``, including empty ones, without reading them."""
        if not self._storage.exists(self._folder(RAW_PREFIX)):
            return self.spark.createDataFrame([], "object_key string")
        return (
            self._objects(RAW_PREFIX)
            .listing(self.spark)
            .selectExpr(f"'{RAW_PREFIX}' || name AS object_key")
        )

    def lines(self) -> DataFrame:
        """Read the lines of the data objects under ``raw/``. Large files are split across tasks."""
        if not self._storage.exists(self._folder(RAW_PREFIX)):
            return self.spark.createDataFrame([], _LINE_SCHEMA)
        with default_settings(self.spark, SMALL_FILES_CONF):
            text_df = self.spark.read.options(**_DATA_FILE_OPTIONS).text(
                self._folder(RAW_PREFIX)
            )
        return self._with_hidden(self._lines_of(text_df), RAW_PREFIX)

    def line_stream(self, checkpoint_dir: str) -> LineStream:
        """Stream ``lines`` without splitting objects across batches. Fails if an object is deleted before it is read.

        Polling appends each new hidden object to a manifest under the stream's ``checkpoint_dir``.
        """
        path = self._storage.stream_source(self._folder(RAW_PREFIX))
        visible_df = self._lines_of(
            self.spark.readStream.options(
                **_DATA_FILE_OPTIONS, **_MAX_FILE_AGE_OPTIONS
            ).text(path)
        )
        manifest_path = Storage(self.spark, checkpoint_dir).stream_source(
            f"{checkpoint_dir}/notices"
        )

        def poll() -> None:
            with _discovery_lock, scratch_scope():
                manifest_df = self.spark.read.schema(LISTING_SCHEMA).parquet(
                    manifest_path
                )
                untracked_df = self._hidden(RAW_PREFIX).join(
                    manifest_df, "name", "left_anti"
                )
                new_df, new_count = materialize_and_observe(untracked_df, F.count("*"))
                if new_count:
                    new_df.write.mode("append").parquet(manifest_path)

        hidden_df = (
            self.spark.readStream.schema(LISTING_SCHEMA)
            .options(**_MAX_FILE_AGE_OPTIONS)
            .parquet(manifest_path)
        )
        return LineStream(
            visible_df.unionByName(
                self._read(hidden_df, RAW_PREFIX).select(*visible_df.columns)
            ),
            poll,
        )

    def numbered_lines(self, prefix: str) -> DataFrame:
        """Read the lines of the data objects under ``prefix``, with a ``line_no`` that also counts blank lines."""
        if not self._storage.exists(self._folder(prefix)):
            return self.spark.createDataFrame([], f"{_LINE_SCHEMA}, line_no bigint")
        with default_settings(self.spark, SMALL_FILES_CONF):
            text_df = self.spark.read.options(**_DATA_FILE_OPTIONS).text(
                self._folder(prefix)
            )
            lines_df = numbered_lines(
                text_df, self._key, _LAST_MODIFIED_EXPR
            ).withColumnRenamed("file_name", "object_key")
        return self._with_hidden(
            self._visible(lines_df), f"{prefix.rstrip('/')}/".lstrip("/")
        )

    def _folder(self, prefix: str) -> str:
        return f"{self._storage.root}/{prefix}"

    def _objects(self, prefix: str) -> ObjectFolder:
        return ObjectFolder.at(self._storage, self._folder(prefix))

    def _lines_of(self, text_df: DataFrame) -> DataFrame:
        return self._visible(
            text_df.selectExpr(
                f"{self._key} AS object_key", _LAST_MODIFIED_EXPR, "value AS line_text"
            )
        )

    @staticmethod
    def _visible(lines_df: DataFrame) -> DataFrame:
        # Spark does read some hidden paths, such as names with an equals sign. Exclude them to avoid duplicates.
        return lines_df.filter(_HAS_CONTENT).filter(~_is_hidden(col("object_key")))

    def _hidden(self, prefix: str) -> DataFrame:
        """List the hidden data objects, excluding those that a consumer has not committed yet."""
        key = concat(lit(prefix), "name")
        is_data = key.endswith(DATA_SUFFIX) & ~key.startswith(CONSUMERS_PREFIX)
        return (
            self._objects(prefix).listing(self.spark).filter(is_data & _is_hidden(key))
        )

    def _with_hidden(self, visible_df: DataFrame, prefix: str) -> DataFrame:
        hidden_df, count = materialize_and_observe(self._hidden(prefix), F.count("*"))
        return (
            visible_df.unionByName(
                self._read(hidden_df, prefix).select(*visible_df.columns)
            )
            if count
            else visible_df
        )

    def _read(self, listing_df: DataFrame, prefix: str) -> DataFrame:
        lines_df = self._objects(prefix).lines(
            listing_df.repartition(self.spark.sparkContext.defaultParallelism, "name")
        )
        return lines_df.withColumn("object_key", concat(lit(prefix), "name")).filter(
            _HAS_CONTENT
        )


class PackedLake:
    """A lake stored as a Parquet table with one row per object, avoiding the overhead of millions of small files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._storage = Storage(spark, path)

    def has_raw_objects(self) -> bool:
        return not self.raw_objects().isEmpty()

    def raw_objects(self) -> DataFrame:
        """List the ``object_key`` of every object under ``raw/``."""
        return (
            self._objects()
            .filter(f"startswith(object_key, '{RAW_PREFIX}')")
            .select("object_key")
        )

    def lines(self) -> DataFrame:
        """Read the lines of the data objects under ``raw/``."""
        return self.numbered_lines(RAW_PREFIX).drop("line_no")

    def line_stream(self, checkpoint_dir: str) -> LineStream:
        """Stream ``lines`` from Parquet files as they are added to the table."""
        reader = self.spark.readStream.schema(LAKE_OBJECT_SCHEMA).options(
            **_MAX_FILE_AGE_OPTIONS
        )
        objects_df = reader.parquet(self._storage.stream_source(self._storage.root))
        return LineStream(self._lines_of(objects_df, RAW_PREFIX).drop("line_no"))

    def numbered_lines(self, prefix: str) -> DataFrame:
        """Read the lines of the data objects under ``prefix``, with a ``line_no`` that also counts blank lines."""
        return self._lines_of(self._objects(), prefix)

    def _objects(self) -> DataFrame:
        if not self._storage.exists(self._storage.root):
            return self.spark.createDataFrame([], LAKE_OBJECT_SCHEMA)
        return self.spark.read.schema(LAKE_OBJECT_SCHEMA).parquet(self._storage.root)

    def _lines_of(self, df: DataFrame, prefix: str) -> DataFrame:
        data_df = df.filter(
            f"startswith(object_key, {to_sql_literal(prefix)}) AND endswith(object_key, '{DATA_SUFFIX}')"
        )
        lines_df = data_df.selectExpr(
            "object_key",
            "last_modified",
            f"posexplode({_BODY_LINES}) AS (i, line_text)",
        )
        lines_df = lines_df.filter(_HAS_CONTENT).selectExpr(
            "object_key", "last_modified", "line_text", "i + 1L AS line_no"
        )
        # Unlike a text file, a packed object cannot be split across tasks until it is exploded into lines.
        return repartition_small_scan(lines_df, like=self._objects())


Lake = FolderLake | PackedLake


def open_lake(spark: SparkSession, root: str) -> Lake:
    """Return a ``PackedLake`` if ``root`` ends in ``.parquet``, otherwise a ``FolderLake``. The path need not exist."""
    return (
        PackedLake(spark, root)
        if root.rstrip("/").endswith(".parquet")
        else FolderLake(spark, root)
    )


def _is_hidden(key: Column) -> Column:
    """Return whether Spark's file readers treat the key as a hidden path.

    A filter recomputes the key per row and per reference, so normalize all markers to ``/_`` and search only once.
    """
    path = concat(lit("/"), key)
    for marker in ("/.", "._COPYING_/"):
        path = replace(path, lit(marker), lit("/_"))
    return path.contains("/_")
