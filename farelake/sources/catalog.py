"""Catalog DDL for registering Parquet directories as tables. All operations are metadata-only.

A published table is a view over external tables, with one generation of tables per release. Readers query only
the view, which is redefined atomically, so they always see a complete old or new snapshot and never a missing table.
"""

import re
from dataclasses import dataclass, field, replace
from hashlib import sha256

from pyspark.sql import SparkSession

from farelake.functions.text import to_sql_literal
from farelake.schemas import to_ddl


@dataclass(frozen=True)
class Part:
    """The output directory of one write. In a date-partitioned table, ``days`` lists its active partitions.

    ``tier`` is the number of times an appended part's rows have been compacted. ``borrowed`` marks a
    directory that the table references but does not own.
    """

    folder: str
    days: list[str] = field(default_factory=list)
    tier: int | None = None
    borrowed: bool = False


@dataclass(frozen=True)
class Layout:
    """A table's schema and data locations.

    ``advances`` is a merge-on-read update table: key columns followed by one column of newer values for matching rows.
    """

    columns: dict[str, str]
    parts: list[Part]
    day_column: str | None = None
    advances: "Layout | None" = None

    @classmethod
    def from_dict(cls, data: dict) -> "Layout":
        updates = data["advances"] and cls.from_dict(data["advances"])
        return cls(
            **data
            | {"parts": [Part(**part) for part in data["parts"]], "advances": updates}
        )

    def folders(self) -> set[str]:
        return {part.folder for part in self.parts} | (
            self.advances.folders() if self.advances else set()
        )

    def without_days(self, days: set[str]) -> "Layout":
        parts = [
            replace(part, days=remaining_days)
            for part in self.parts
            if (remaining_days := sorted({*part.days} - days))
        ]
        updates = self.advances and self.advances.without_days(days)
        return replace(
            self, parts=parts, advances=updates if updates and updates.parts else None
        )


def create_schema(spark: SparkSession, name: str, location: str) -> None:
    """Create a schema if it does not exist."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {to_sql_literal(location)}")


def register_table(
    spark: SparkSession, name: str, layout: Layout, release: int
) -> None:
    """Publish the layout as the view ``schema.table`` and drop the external tables of expired generations."""
    schema, _, table = name.partition(".")
    generation = f"_{table}_{release:012d}"
    if create_or_replace_view(
        spark, name, _build_layout_query(spark, f"{schema}.{generation}", layout)
    ):
        table_names = [
            row.tableName
            for row in spark.sql(f"SHOW TABLES IN {schema} LIKE '_{table}_*'").collect()
        ]
        generation_by_table = {
            table_name: table_name.rpartition("_")[0]
            for table_name in table_names
            if re.fullmatch(rf"_{table}_\d{{12}}_\w{{16}}", table_name)
        }
        # Retain the previous generation, since a reader may have just resolved the old view definition.
        expired_generations = sorted({*generation_by_table.values()} - {generation})[
            :-1
        ]
        for table_name in (
            table_name
            for table_name in generation_by_table
            if generation_by_table[table_name] in expired_generations
        ):
            spark.sql(f"DROP TABLE IF EXISTS {schema}.{table_name}")


def create_or_replace_view(spark: SparkSession, name: str, query: str) -> bool:
    """Create or redefine the view ``schema.view``, and return whether it already existed."""
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE VIEW {name} AS {query}")
        return False
    if spark.catalog.getTable(name).tableType != "VIEW":
        raise ValueError(
            f"the catalog already has a {name} that is not this warehouse's; choose a schema prefix"
        )
    # Use ALTER VIEW because CREATE OR REPLACE would drop the view first.
    spark.sql(f"ALTER VIEW {name} AS {query}")
    return True


def _build_layout_query(spark: SparkSession, generation: str, layout: Layout) -> str:
    """Register the layout's directories as external tables and return the SQL query that reads them."""
    part_groups = [[part] for part in layout.parts if part.borrowed] + [
        [part for part in layout.parts if not part.borrowed]
    ]
    tables = [
        _ensure_external_table(spark, generation, replace(layout, parts=parts))
        for parts in part_groups
        if parts
    ]
    base_query = " UNION ALL ".join(
        f"SELECT `{'`, `'.join(layout.columns)}` FROM {table}" for table in tables
    )
    if not layout.advances:
        return base_query
    *join_keys, updated_column = layout.advances.columns
    # The aggregated updates are unique per join key, so Spark eliminates the join if the updated column is unused.
    updates_query = _build_layout_query(spark, generation, layout.advances)
    latest_query = f"SELECT {', '.join(join_keys)}, max({updated_column}) AS _latest FROM ({updates_query}) GROUP BY ALL"
    columns = [
        (
            f"greatest({name}, _latest) AS {name}"
            if name == updated_column
            else f"`{name}`"
        )
        for name in layout.columns
    ]
    return f"SELECT {', '.join(columns)} FROM ({base_query}) LEFT JOIN ({latest_query}) USING ({', '.join(join_keys)})"


def _ensure_external_table(spark: SparkSession, generation: str, layout: Layout) -> str:
    """Create an external table over the parts, or complete one left by a failed job, and return its name."""
    table_name = f"{generation}_{sha256(repr(layout).encode()).hexdigest()[:16]}"
    day_column = layout.day_column
    data_columns = {
        column: data_type
        for column, data_type in layout.columns.items()
        if column != day_column
    }
    create_sql = f"CREATE TABLE IF NOT EXISTS {table_name} ({to_ddl(data_columns)}) USING parquet"
    location_clause = f"LOCATION {to_sql_literal(layout.parts[0].folder)}"
    if len(layout.parts) == 1 and not day_column:
        spark.sql(
            f"{create_sql} OPTIONS (recursiveFileLookup 'true') {location_clause}"
        )
        return table_name
    spark.sql(
        f"{create_sql} PARTITIONED BY ({f'{day_column} DATE, ' if day_column else ''}_part INT) {location_clause}"
    )
    partition_locations = {}
    for part_index, part in enumerate(layout.parts):
        day_locations = {
            f"{day_column} = '{day}', _part = {part_index}": f"{part.folder}/{day_column}={day}"
            for day in part.days
        }
        partition_locations |= (
            day_locations if day_column else {f"_part = {part_index}": part.folder}
        )
    if partition_clauses := " ".join(
        f"PARTITION ({spec}) LOCATION {to_sql_literal(location)}"
        for spec, location in partition_locations.items()
    ):
        spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_clauses}")
    return table_name
