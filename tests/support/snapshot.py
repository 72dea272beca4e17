"""Access test datasets without Spark, as Python rows or through DuckDB."""

from collections.abc import Iterable, Mapping
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from farelake.queries.sql import statement
from farelake.schemas import STAGING_TYPES

_UTC_TIMESTAMP = pa.timestamp("us", "UTC")
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "double": pa.float64(),
    "timestamp": _UTC_TIMESTAMP,
}
_STAGING_SCHEMA = pa.schema(
    {name: _ARROW_TYPES[dtype] for name, dtype in STAGING_TYPES.items()}
)

SCHEMAS = {
    "rides_staging": _STAGING_SCHEMA,
    "staging_delta": _STAGING_SCHEMA,
    "ride_messages": pa.schema(
        {
            "msg_offset": pa.int64(),
            "msg_partition": pa.int32(),
            "msg_time": _UTC_TIMESTAMP,
            "msg_key": pa.string(),
            "msg_value": pa.binary(),
        }
    ),
    "lake_objects": pa.schema(
        {
            "object_key": pa.string(),
            "last_modified": _UTC_TIMESTAMP,
            "body": pa.string(),
        }
    ),
    "ride_csv_lines": pa.schema(
        {"file_name": pa.string(), "line_no": pa.int64(), "line_text": pa.string()}
    ),
}


def write_table(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[table]), path)


class Snapshot:
    def __init__(self, folder: Path) -> None:
        self.folder = str(folder)

    @classmethod
    def create(cls, folder: Path, **tables: Iterable[Mapping]) -> "Snapshot":
        """Write a dataset to Parquet. Omitted tables are created empty."""
        for table in SCHEMAS:
            write_table(folder / f"{table}.parquet", table, tables.get(table, []))
        return cls(folder)

    @cache
    def rows(self, table: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()

    def sql_table(
        self, name: str, staging_rows: Iterable[Mapping] | None = None
    ) -> pa.Table:
        """Run a named SQL statement in DuckDB, optionally overriding the staging table's rows."""
        with duckdb.connect() as conn:
            for table in SCHEMAS:
                conn.register(table, pq.read_table(f"{self.folder}/{table}.parquet"))
            if staging_rows is not None:
                conn.register(
                    "rides_staging",
                    pa.Table.from_pylist(list(staging_rows), _STAGING_SCHEMA),
                )
            return conn.sql(statement(name)).to_arrow_table()

    def sql(
        self, name: str, staging_rows: Iterable[Mapping] | None = None
    ) -> list[dict]:
        return self.sql_table(name, staging_rows).to_pylist()
