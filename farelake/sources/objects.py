"""Distributed listing and reading of the objects in a directory or bucket.

Spark's built-in readers skip files and directories whose names start with ``_`` or a dot, and list the rest in
a single process. This module uses Arrow file systems on the executors to access every object.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from farelake.sources.storage import Storage

# Pickle the task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

LISTING_SCHEMA = "name string, is_folder boolean, modified_ms bigint"

_LISTING = pa.schema(
    {"name": pa.string(), "is_folder": pa.bool_(), "modified_ms": pa.int64()}
)
_LINES_PER_BATCH = 10_000

# Maps Arrow S3 options to Hadoop S3A config keys. Without access keys, Arrow uses the default credential chain.
_S3_SETTINGS = {
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
}


@dataclass(frozen=True)
class ObjectFolder:
    """A directory reference for use on executors. Objects are identified by ``name``, their relative path."""

    scheme: str
    authority: str
    path: str
    s3_options: dict[str, str] = field(default_factory=dict, repr=False)

    @staticmethod
    def at(storage: Storage, folder: str) -> "ObjectFolder":
        """Create a reference to an existing directory, resolving its path through any mount table."""
        scheme, authority, path = storage.resolve(folder)
        if scheme != "s3a":
            return ObjectFolder(
                scheme, authority, authority + path if scheme in ("s3", "gs") else path
            )
        options = {
            name: value
            for name, key in _S3_SETTINGS.items()
            if (value := storage.setting(key))
        }
        return ObjectFolder(scheme, authority, authority + path, options)

    def file_system(self) -> fs.FileSystem:
        if self.scheme == "s3a":
            return fs.S3FileSystem(**self.s3_options)
        return fs.FileSystem.from_uri(f"{self.scheme}://{self.authority}/")[0]

    def listing(self, spark: SparkSession) -> DataFrame:
        """List all objects recursively, including empty ones: the root in one task, then subdirectories in parallel."""
        root_df = spark.range(0, 1, numPartitions=1).selectExpr(
            "'' AS name", "true AS is_folder", "0L AS modified_ms"
        )
        entries_df = root_df.mapInArrow(self._opener(recursive=False), LISTING_SCHEMA)
        repartitioned_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, "name"
        )
        return repartitioned_df.mapInArrow(
            self._opener(recursive=True), LISTING_SCHEMA
        ).filter("NOT is_folder")

    def lines(self, listing_df: DataFrame) -> DataFrame:
        """Read the listed objects as rows of ``name``, ``last_modified``, ``line_text`` and ``line_no``."""

        def read_lines(batches: Batches) -> Batches:
            filesystem = self.file_system()
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                # Latin-1 round-trips every byte, so invalid bytes can still be detected downstream.
                with io.TextIOWrapper(
                    filesystem.open_input_stream(f"{self.path}/{entry['name']}", None),
                    "latin-1",
                ) as f:
                    numbered = (
                        (line_no, line.rstrip("\n").encode("latin-1"))
                        for line_no, line in enumerate(f, 1)
                    )
                    while chunk := list(islice(numbered, _LINES_PER_BATCH)):
                        metadata = [
                            pa.repeat(entry[column], len(chunk))
                            for column in ("name", "modified_ms")
                        ]
                        yield pa.record_batch(
                            [*metadata, *zip(*chunk)],
                            ["name", "modified_ms", "line_no", "line"],
                        )

        return listing_df.mapInArrow(
            read_lines, "name string, modified_ms bigint, line_no bigint, line binary"
        ).selectExpr(
            "name",
            "timestamp_millis(modified_ms) AS last_modified",
            "string(line) AS line_text",
            "line_no",
        )

    def _opener(self, recursive: bool) -> Callable[[Batches], Batches]:
        """Return a ``mapInArrow`` function that replaces each directory row with the directory's entries."""

        def expand_folders(batches: Batches) -> Batches:
            for batch in batches:
                entries = batch.to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [entry for entry in entries if not entry["is_folder"]], _LISTING
                )
                for entry in entries:
                    if entry["is_folder"]:
                        yield pa.RecordBatch.from_pylist(
                            list(self._entries(entry["name"], recursive)), _LISTING
                        )

        return expand_folders

    def _entries(self, folder: str, recursive: bool) -> Iterator[dict]:
        selector = fs.FileSelector(
            f"{self.path}/{folder}".rstrip("/"),
            allow_not_found=True,
            recursive=recursive,
        )
        for file_info in self.file_system().get_file_info(selector):
            # Skip the checksum files that Hadoop writes next to each file on the local file system.
            if not (
                self.scheme == "file"
                and file_info.base_name.startswith(".")
                and file_info.extension == "crc"
            ):
                name = file_info.path[len(self.path) + 1 :]
                modified_ms = (file_info.mtime_ns or 0) // 1_000_000
                yield {
                    "name": name,
                    "is_folder": not file_info.is_file,
                    "modified_ms": modified_ms,
                }
