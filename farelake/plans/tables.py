"""Warehouse table and view definitions."""

from farelake.sources.warehouse import Relation

STAGING = Relation("raw", "rides_staging")
LOADED_FILES = Relation("raw", "loaded_files")
COMPACTED_LINES = Relation("raw", "compacted_lines", day_column="ingestion_date")
SCREENED_LINES = Relation("raw", "screened_lines")
QUARANTINED_LINES = Relation("raw", "quarantined_lines")

BASE = Relation("raw", "base_rides")
SILVER = Relation("silver", "silver_rides")
REJECTED_RIDES = Relation("silver", "rejected_rides")

FACTS = Relation("gold", "fact_rides", day_column="pickup_date")
LOCATIONS = Relation("gold", "location_dimension")
DAILY = Relation("gold", "daily_metrics")

# Tables maintained by the streaming jobs.
DISTINCT_EVENTS = Relation("live", "distinct_events")
HOURLY_DEMAND = Relation("live", "hourly_demand")
TOPIC_HEALTH = Relation("live", "topic_health")
SESSION_PIECES = Relation("live", "session_pieces", day_column="pickup_date")
LANDINGS = Relation("live", "landings", day_column="landing_date")
MESSAGE_LATENCY = Relation("live", "message_latency", day_column="message_date")

# The five models keyed by name, in dependency order.
MODELS = {model.name: model for model in (BASE, SILVER, FACTS, LOCATIONS, DAILY)}

# Columns that record when each model was computed.
AUDIT_TIMESTAMP_COLUMNS = ("loaded_at", "processed_at", "gold_at", "aggregated_at")
