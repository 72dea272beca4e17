"""Machine learning queries that train models on historical rides and apply them to unseen rides."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelake.learning import trip_models
from farelake.learning.anomalies import anomaly_scores
from farelake.learning.forecast import forecast_week
from farelake.learning.waiting_points import waiting_points
from farelake.models.trips import TRIP_FIELDS, timed_trips
from farelake.queries._inputs import build_facts, read_staging, materialize_facts
from farelake.schemas import COORDINATES, EVENT_FIELDS
from farelake.sources.scratch import materialize, create_scratch_folder


def fare_prediction(
    spark: SparkSession, folder: str, cutoff: date = date(2015, 3, 1)
) -> DataFrame:
    """Train and save a fare model, then predict fares for rides on or after ``cutoff`` and rides with no fare."""
    facts = materialize_facts(
        spark,
        folder,
        "ride_id",
        "pickup_datetime",
        "pickup_date",
        "fare_amount",
        *COORDINATES,
    )
    model = trip_models.train_fare_model(facts, before=cutoff)
    model.save(f"{create_scratch_folder(spark)}/fare_model")
    return trip_models.predict_fares(facts, model, since=cutoff)


def trip_duration_prediction(
    spark: SparkSession, folder: str, cutoff: date = date(2015, 3, 1)
) -> DataFrame:
    """Train and save a duration model, then predict durations for timed trips on or after ``cutoff``."""
    trips = materialize(
        timed_trips(read_staging(spark, folder)).select(
            *TRIP_FIELDS, "pickup_date", "duration_seconds"
        )
    )
    model = trip_models.train_duration_model(trips, before=cutoff)
    model.save(f"{create_scratch_folder(spark)}/duration_model")
    holdout = trips.filter(f"pickup_date >= DATE '{cutoff}'")
    return model.predict(
        holdout.selectExpr(*TRIP_FIELDS, "duration_seconds / 60 AS actual_minutes"),
        "predicted_minutes",
    )


def demand_forecast(
    spark: SparkSession, folder: str, start: date = date(2015, 3, 9)
) -> DataFrame:
    """Return forecast and actual hourly ride counts per borough for the week beginning on ``start``."""
    return forecast_week(build_facts(spark, folder), start)


def pickup_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the pickups to find twenty nearby waiting points."""
    return waiting_points(build_facts(spark, folder))


def ride_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ride's anomaly score and the reason for it."""
    derived_columns = (
        "ride_id",
        "pickup_hour",
        "pickup_day_of_week",
        "borough_approximation",
        "trip_distance_km",
    )
    return anomaly_scores(
        materialize_facts(spark, folder, *EVENT_FIELDS, *derived_columns)
    )
