"""Schemas for ride data, from the sources through to the staging table."""

from collections.abc import Mapping

COORDINATES = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)

# Meters do not send a ride ID, so these seven fields form the natural key of a ride event.
EVENT_FIELDS = ("pickup_datetime", *COORDINATES, "passenger_count", "fare_amount")

# JSON fields loaded into staging, in column order. Timestamps are kept as the raw strings sent by the meter.
RECORD_TYPES = {
    "vendor_id": "string",
    "pickup_datetime": "string",
    "dropoff_datetime": "string",
    "passenger_count": "int",
    "trip_distance": "double",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
    "rate_code_id": "string",
    "store_and_fwd_flag": "string",
    "dropoff_longitude": "double",
    "dropoff_latitude": "double",
    "payment_type": "string",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
}

EVENT_TYPES = {name: RECORD_TYPES[name] for name in EVENT_FIELDS}
STAGING_TYPES = {
    "source_file": "string",
    **RECORD_TYPES,
    "ingestion_timestamp": "timestamp",
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a Spark DDL schema string."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


EVENT_SCHEMA = to_ddl(EVENT_TYPES)
STAGING_SCHEMA = to_ddl(STAGING_TYPES)
CSV_LINE_SCHEMA = "file_name string, line_no bigint, line_text string"
LAKE_OBJECT_SCHEMA = "object_key string, last_modified timestamp, body string"
MESSAGE_SCHEMA = (
    "msg_partition int, msg_offset bigint, msg_time timestamp, msg_key string, msg_value binary, "
    "msg_headers array<struct<key: string, value: binary>>"
)
