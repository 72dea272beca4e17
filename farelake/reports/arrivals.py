"""Ingestion reports: arrival times, duplicate counts and source file lineage of staged rides."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, count_if, expr, lead

from farelake.functions.geo import PICKUP_IN_AREA
from farelake.functions.keys import ride_id
from farelake.functions.times import SECONDS_PER_DAY, utc_date, parse_epoch_seconds
from farelake.models.base import normalize_columns, aggregate_by_event
from farelake.models.gold import build_facts_at_first_ingestion
from farelake.models.silver import IS_VALID_RIDE, PICKUP_DATE
from farelake.operators.ranking import quantile, compute_cumulative_counts
from farelake.schemas import EVENT_FIELDS
from farelake.sources.lake import LANDED_KEY_PATTERN


def load_stats(staging: DataFrame) -> DataFrame:
    """Return the record count per source file, along with the load totals."""
    file_counts = staging.groupBy("source_file").agg(count("*").alias("records"))
    totals = file_counts.selectExpr(
        "named_struct('total_records', sum(records), 'total_files', count(*))"
    ).scalar()
    return file_counts.withColumn("totals", totals).select(
        "source_file", "records", "totals.*"
    )


def row_counts_by_origin(daily_metrics: DataFrame, staging: DataFrame) -> DataFrame:
    """Return daily totals with counts of valid staging rows, split by origin: the consumer or other writers."""
    valid_rows = (
        staging.filter(PICKUP_IN_AREA)
        .selectExpr("source_file", *normalize_columns())
        .filter(IS_VALID_RIDE)
    )
    origin_counts = valid_rows.groupBy(expr(f"{PICKUP_DATE} AS pickup_date")).agg(
        count_if(~col("source_file").rlike(LANDED_KEY_PATTERN)).alias("object_rows"),
        count_if(col("source_file").rlike(LANDED_KEY_PATTERN)).alias("landed_rows"),
    )
    return daily_metrics.select(
        "pickup_date", "total_rides", "total_fare_revenue"
    ).join(origin_counts, "pickup_date")


def ride_lineage(staging: DataFrame) -> DataFrame:
    """Return each ride's row count, file count, and first and last source file. Ties are broken by file name."""
    rides = aggregate_by_event(
        staging.filter(PICKUP_IN_AREA),
        count("*").alias("copies"),
        countDistinct("source_file").alias("source_files"),
        expr("min((ingestion_timestamp, source_file)).source_file AS first_file"),
        F.min("ingestion_timestamp").alias("first_ingested"),
        expr(
            "min((-unix_micros(ingestion_timestamp), source_file)).source_file AS last_file"
        ),
        F.max("ingestion_timestamp").alias("last_ingested"),
    )
    return (
        rides.filter(IS_VALID_RIDE)
        .selectExpr(f"{ride_id()} AS ride_id", "*")
        .drop(*EVENT_FIELDS)
    )


def arrival_lags(
    staging: DataFrame, late_after_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Summarize the lag from pickup to first ingestion per pickup date. Pickup times are treated as UTC."""
    lag_expr = f"unix_seconds(ingestion_timestamp) - {parse_epoch_seconds('pickup_datetime')} AS lag"
    lag_counts = compute_cumulative_counts(
        build_facts_at_first_ingestion(staging).selectExpr("pickup_date", lag_expr),
        ["pickup_date"],
        "lag",
    )
    return lag_counts.groupBy("pickup_date").agg(
        F.sum("copies").alias("rides"),
        expr(f"sum(IF(lag > {late_after_seconds:d}, copies, 0)) AS late_rides"),
        quantile("lag", 50).alias("median_lag_seconds"),
        quantile("lag", 95).alias("p95_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
    )


def daily_history(staging: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history of each day's totals, versioned by the UTC date new rides were first ingested."""
    increments = (
        build_facts_at_first_ingestion(staging)
        .groupBy(
            "pickup_date", expr(f"{utc_date('ingestion_timestamp')} AS known_from")
        )
        .agg(count("*").alias("rides"), F.sum("fare_amount").alias("revenue"))
    )
    version_window = Window.partitionBy("pickup_date").orderBy("known_from")
    return increments.select(
        "pickup_date",
        "known_from",
        lead("known_from").over(version_window).alias("known_until"),
        F.sum("rides").over(version_window).alias("total_rides"),
        F.sum("revenue").over(version_window).alias("fare_revenue"),
    )
