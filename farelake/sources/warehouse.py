"""Parquet tables and views registered in Spark's catalog, updated with a write-then-publish protocol.

Overwriting Parquet in place deletes the old rows before the new ones exist. Instead, a job writes to
new folders, commits a small release manifest that lists the current folders, and points the catalog
at them. A job that fails before the commit leaves published data unchanged, and a new process can
recover the published tables even with an in-memory catalog.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, date, datetime
from functools import partial, reduce
from threading import RLock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from farelake.schemas import to_ddl
from farelake.session import in_own_session, run_concurrently
from farelake.sources.catalog import (
    Layout,
    Part,
    create_schema,
    register_table,
    create_or_replace_view,
)
from farelake.sources.scratch import create_scratch_folder
from farelake.sources.storage import Storage

_SCHEMA_PREFIX_PLACEHOLDER = "<schema prefix>"

# Hexadecimal IDs make up half of the marts' size. Snappy cannot compress them, whereas Zstandard halves them.
_DEFAULT_CODEC = "zstd"

# Tiered compaction threshold: this many appended parts in a tier are compacted into one part in the next tier.
# Each row is rewritten only a few times, and the folder count grows logarithmically with the number of appends.
PARTS_PER_TIER = 16

# Change.sift partitions its output by this column, writing kept and removed rows to separate subfolders.
_IS_REMOVED = "is_removed"
_KEPT = f"{_IS_REMOVED}=false"
_REMOVED = f"{_IS_REMOVED}=true"

# A task falls back to sorting by partition once it has this many open writers. Two partitions never reach the limit.
# A write fails if this setting changes between planning and execution, so it is never set in a shared session.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


@dataclass(frozen=True)
class Relation:
    """A table or view in a warehouse layer. A table with a ``day_column`` is partitioned by that date column."""

    layer: str
    name: str
    day_column: str | None = None

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"


@dataclass
class Release:
    """A manifest of the published state: table layouts, view definitions and job progress."""

    number: int = 0
    tables: dict[str, Layout] = field(default_factory=dict)
    views: dict[str, str] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> "Release":
        data = json.loads(text)
        return cls(
            **data
            | {
                "tables": {
                    name: Layout.from_dict(layout)
                    for name, layout in data["tables"].items()
                }
            }
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    def has(self, relation: Relation) -> bool:
        return str(relation) in self.tables or str(relation) in self.views

    def layers(self) -> set[str]:
        return {name.partition(".")[0] for name in [*self.tables, *self.views]}


def collect_distinct_dates(rows: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct dates to the driver. The result is bounded by the date range, not the row count."""
    return [day for (day,) in rows.select(column).distinct().collect()]


def filter_by_dates(
    rows: DataFrame, column: str, dates: Iterable[date | str]
) -> DataFrame:
    """Filter rows to the given dates, using literals so that partitions are pruned before files are listed."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return rows.filter(f"{column} IN ({date_literals})" if date_literals else "false")


class ConcurrentChangeError(RuntimeError):
    """Another job published a table while this one was preparing a change to it."""


class Warehouse:
    """The tables stored under ``root``, registered in the catalog as ``<prefix><layer>.<name>``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.storage = Storage(spark, root)
        self.root = self.storage.root
        self._prefix = prefix
        self._release = Release()
        self._lock = RLock()
        self.catch_up()

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch space with a unique schema prefix."""
        return cls(
            spark, create_scratch_folder(spark), prefix=f"tmp_{uuid4().hex[:12]}_"
        )

    def name_of(self, relation: Relation) -> str:
        return f"{self._prefix}{relation}"

    def has(self, relation: Relation) -> bool:
        return self._release.has(relation)

    def has_view(
        self, view: Relation, source: Relation, build_query: Callable[[str], str]
    ) -> bool:
        """Return whether the published view matches what ``Change.define_view`` would define from these arguments."""
        return self._release.views.get(str(view)) == build_query(
            f"{_SCHEMA_PREFIX_PLACEHOLDER}{source}"
        )

    def layout_of(self, relation: Relation) -> Layout | None:
        """Return a published table's storage layout, which changes on every write, or ``None`` for a view."""
        return self._release.tables.get(str(relation))

    def read(self, relation: Relation) -> DataFrame:
        """Read a published table or view from the catalog."""
        if not self.has(relation):
            raise LookupError(f"{relation} is not published in {self.root}")
        return self.spark.table(self.name_of(relation))

    def read_or_empty(
        self,
        relation: Relation,
        schema_df: DataFrame,
        dates: Iterable[date] | None = None,
    ) -> DataFrame:
        """Read a table, optionally filtered to ``dates``.

        If the table does not exist yet, return an empty DataFrame with the schema of ``schema_df``.
        """
        if not self.has(relation):
            return schema_df.limit(0)
        return (
            self.read(relation)
            if dates is None
            else filter_by_dates(self.read(relation), relation.day_column, dates)
        )

    def progress_of(self, job: str) -> Any:
        """Return the progress that the job last committed with a change."""
        return self._release.progress.get(job)

    def checkpoint_of(self, job: str) -> str:
        """Return the checkpoint location for a streaming job that writes to this warehouse."""
        return f"{self.root}/_checkpoints/{job}"

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Stage writes and publish them atomically on exit. Nothing is published if the block raises."""
        self.catch_up()
        change = Change(self, self._release)
        yield change
        if change.draft != Release():
            self._publish(change)

    def replace(self, table: Relation, rows: DataFrame) -> DataFrame:
        """Overwrite a single table and return the published result."""
        with self.change() as change:
            change.replace(table, rows)
        return self.read(table)

    def catch_up(self) -> None:
        """Sync the catalog with the latest release, regardless of which process published it."""
        with self._lock:
            latest = self._latest_release()
            for layer in latest.layers() - self._release.layers():
                create_schema(self.spark, self._prefix + layer, f"{self.root}/{layer}")
            for name, layout in latest.tables.items():
                if layout != self._release.tables.get(name):
                    register_table(
                        self.spark, self._prefix + name, layout, latest.number
                    )
            for name, query in latest.views.items():
                if query != self._release.views.get(name):
                    create_or_replace_view(
                        self.spark,
                        self._prefix + name,
                        query.replace(_SCHEMA_PREFIX_PLACEHOLDER, self._prefix),
                    )
            self._release = latest

    def unused_folders(self) -> list[str]:
        """List unreferenced folders: superseded, failed or in-progress writes, and rows removed by ``Change.sift``.

        The operator decides when to delete them.
        """
        self.catch_up()
        unused = []
        for name, layout in self._release.tables.items():
            table_path = f"{self.root}/{name.replace('.', '/')}"
            version_folders = {
                f"{table_path}/{version}" for version in self.storage.names(table_path)
            }
            referenced_folders = layout.folders()
            for folder in sorted(version_folders - referenced_folders):
                if f"{folder}/{_KEPT}" not in referenced_folders:
                    unused.append(folder)
                elif self.storage.exists(f"{folder}/{_REMOVED}"):
                    unused.append(f"{folder}/{_REMOVED}")
        return unused

    def _release_path(self, number: int) -> str:
        return f"{self.root}/_releases/{number:012d}"

    def _latest_release(self) -> Release:
        # List the releases folder only on the first lookup, because it grows with every micro-batch.
        number = self._release.number or int(
            self.storage.last_name(f"{self.root}/_releases/[0-9]*") or 0
        )
        while self.storage.exists(self._release_path(number + 1)):
            number += 1
        if number == self._release.number:
            return self._release
        return Release.from_json(self.storage.read_text(self._release_path(number)))

    def _publish(self, change: "Change", max_attempts: int = 20) -> None:
        with self._lock:
            for _ in range(max_attempts):
                release = change.on_top_of(self._latest_release())
                # Retry if a concurrent job writing other tables claims this release number first.
                with suppress(FileExistsError):
                    self.storage.write_new_text(
                        self._release_path(release.number), release.to_json()
                    )
                    return self.catch_up()
        raise ConcurrentChangeError(f"could not add a release to {self.root}")


class Change:
    """A set of staged writes that are not visible to readers until published."""

    def __init__(self, warehouse: Warehouse, published: Release) -> None:
        self.warehouse = warehouse
        self.draft = Release()
        self._published = published
        self._last_writes: dict[Relation, Layout] = {}

    def replace(self, table: Relation, rows: DataFrame) -> None:
        """Overwrite a table, creating it if it does not exist."""
        self.draft.tables[str(table)] = self._write(table, rows)

    def replace_all(self, tables: Mapping[Relation, DataFrame]) -> None:
        """Overwrite several independent tables concurrently."""
        run_concurrently(
            self.warehouse.spark,
            *(partial(self.replace, table, rows) for table, rows in tables.items()),
        )

    def sift(self, table: Relation, rows: DataFrame, flag_column: str) -> DataFrame:
        """Overwrite an unpartitioned table with the rows where ``flag_column`` is not true, and return the rest.

        Both sets are written in one pass, without the flag, so the removed rows are read back rather than recomputed.
        """
        if table.day_column:
            raise ValueError(f"{table} is stored by day; replace its days instead")
        folder = self._new_folder(table)
        columns = rows.drop(flag_column).dtypes
        flagged_df = rows.fillna({flag_column: False}).withColumnRenamed(
            flag_column, _IS_REMOVED
        )
        with in_own_session(flagged_df, _CONCURRENT_WRITERS_CONF) as isolated_df:
            isolated_df.write.partitionBy(_IS_REMOVED).parquet(
                folder, compression=self._codec()
            )
        kept_part = Part(f"{folder}/{_KEPT}")
        removed_part = Part(f"{folder}/{_REMOVED}")
        # Spark does not create a folder for an empty partition.
        for part in (kept_part, removed_part):
            self.warehouse.storage.make_folder(part.folder)
        layout = self.draft.tables[str(table)] = self._last_writes[table] = Layout(
            dict(columns), [kept_part]
        )
        return self._scan(layout, removed_part)

    def replace_days(
        self, table: Relation, rows: DataFrame, dates: Iterable[date] = ()
    ) -> None:
        """Overwrite the partitions for ``dates`` and for any date in ``rows``. Other partitions are not rewritten."""
        new_layout = self._write(table, rows)
        retained = (self._layout(table) or new_layout).without_days(
            {*map(str, dates), *new_layout.parts[0].days}
        )
        self.draft.tables[str(table)] = replace(
            retained, parts=retained.parts + new_layout.parts
        )

    def append(self, table: Relation, rows: DataFrame) -> None:
        """Append rows to a table as new files, creating the table if it does not exist."""
        if current := self._layout(table):
            self.draft.tables[str(table)] = self._extended(
                table, current, self._write(table, rows)
            )
        else:
            self.replace(table, rows)

    def advance(
        self, table: Relation, rows: DataFrame, keys: Sequence[str], column: str
    ) -> None:
        """Increase ``column`` to the given values for existing rows that match on ``keys``, without rewriting them.

        The updates stay in a side table until the rows are next overwritten. ``keys`` must include the
        partition column, if there is one.
        """
        current = self._layout(table)
        updates = self._store(table, rows.select(*keys, column))
        advances = self._extended(
            table, current.advances or replace(updates, parts=[]), updates
        )
        self.draft.tables[str(table)] = replace(
            current, advances=advances if advances.parts else None
        )

    def attach(self, table: Relation, path: str, columns: Mapping[str, str]) -> None:
        """Register existing Parquet data as an external table. The data is never copied or modified."""
        part = Part(Storage(self.warehouse.spark, path).root, borrowed=True)
        self.draft.tables[str(table)] = Layout(dict(columns), [part])

    def written(self, table: Relation) -> DataFrame:
        """Read back this change's last write to the table, for use in later steps of the job."""
        layout = self._last_writes[table]
        return self._scan(layout, *layout.parts)

    def define_view(
        self, view: Relation, source: Relation, build_query: Callable[[str], str]
    ) -> None:
        """Define a view. ``build_query`` takes the source's name and returns the view's SQL."""
        if not (self.draft.has(source) or self._published.has(source)):
            raise LookupError(f"{view} reads {source}, which does not exist yet")
        self.draft.views[str(view)] = build_query(
            f"{_SCHEMA_PREFIX_PLACEHOLDER}{source}"
        )

    def record_progress(self, job: str, progress: Any) -> None:
        """Commit a job's progress (any JSON value) with its writes, so that a rerun can detect completed work."""
        self.draft.progress[job] = progress

    def on_top_of(self, latest: Release) -> Release:
        """Build the next release by applying this change to ``latest``."""
        for name in self.draft.tables:
            if latest.tables.get(name) != self._published.tables.get(name):
                raise ConcurrentChangeError(
                    f"{name} was changed by another job; run this one again"
                )
        return Release(
            number=latest.number + 1,
            tables=latest.tables | self.draft.tables,
            views=latest.views | self.draft.views,
            progress=latest.progress | self.draft.progress,
        )

    def _layout(self, table: Relation) -> Layout | None:
        return self.draft.tables.get(str(table)) or self._published.tables.get(
            str(table)
        )

    def _write(self, table: Relation, rows: DataFrame) -> Layout:
        self._last_writes[table] = self._store(table, rows)
        return self._last_writes[table]

    def _new_folder(self, table: Relation) -> str:
        version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"
        return f"{self.warehouse.root}/{table.layer}/{table.name}/{version}"

    def _codec(self) -> str:
        return self.warehouse.spark.conf.get(
            "spark.sql.parquet.compression.codec", _DEFAULT_CODEC
        )

    def _store(self, table: Relation, rows: DataFrame) -> Layout:
        folder = self._new_folder(table)
        dates = []
        codec = self._codec()
        if table.day_column:
            # Rebalancing avoids small files in each partition while still splitting a skewed date across tasks.
            rebalanced_df = rows.hint("rebalance", table.day_column)
            rebalanced_df.write.partitionBy(table.day_column).parquet(
                folder, compression=codec
            )
            dates = [
                name.partition("=")[2]
                for name in self.warehouse.storage.names(folder)
                if "=" in name
            ]
        else:
            rows.write.parquet(folder, compression=codec)
        return Layout(dict(rows.dtypes), [Part(folder, dates)], table.day_column)

    def _extended(self, table: Relation, layout: Layout, appended: Layout) -> Layout:
        """Return the layout with the appended part added and any full tier compacted.

        For a partitioned table, a part that contains no partitions is skipped.
        """
        parts = layout.parts + [
            replace(part, tier=0)
            for part in appended.parts
            if part.days or not table.day_column
        ]
        tier = 0
        while (
            len(tier_parts := [part for part in parts if part.tier == tier])
            >= PARTS_PER_TIER
        ):
            tier += 1
            compacted_part = replace(self._merged(table, layout, tier_parts), tier=tier)
            parts = [part for part in parts if part not in tier_parts] + [
                compacted_part
            ]
        return replace(layout, parts=parts)

    def _merged(self, table: Relation, layout: Layout, parts: list[Part]) -> Part:
        if date_column := table.day_column:
            df = reduce(
                DataFrame.union,
                (
                    filter_by_dates(self._scan(layout, part), date_column, part.days)
                    for part in parts
                ),
            )
        else:
            df = reduce(
                DataFrame.union, (self._scan(layout, part) for part in parts)
            ).hint("rebalance")
        return self._store(table, df).parts[0]

    def _scan(self, layout: Layout, part: Part) -> DataFrame:
        return self.warehouse.spark.read.schema(to_ddl(layout.columns)).parquet(
            part.folder
        )
