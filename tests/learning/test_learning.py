"""Test model accuracy, data leakage and invariance on synthetic rides with known ground truth."""

from datetime import date

import pytest
from pyspark.sql.functions import (
    add_months,
    col,
    date_sub,
    desc,
    explode,
    expr,
    lit,
    sequence,
)

from farelake.learning.anomalies import anomaly_scores
from farelake.learning.forecast import forecast_week
from farelake.learning.trip_models import predict_fares, train_fare_model
from farelake.learning.waiting_points import waiting_points
from farelake.models.gold import build_facts_from_staging
from farelake.sources.scratch import materialize
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.samples import staged, make_staging_df

CUTOFF = date(2015, 1, 22)


def ride(n: int, **fields) -> dict:
    """Build the nth synthetic ride, heading due north with a base fare of 3 plus 2 per kilometre."""
    distance_km = 1 + n % 9
    defaults = {
        "pickup_datetime": f"2015-01-{1 + n % 28:02d} {8 + n % 5:02d}:{n // 60 % 60:02d}:{n % 60:02d}",
        **dict.fromkeys(
            ("pickup_longitude", "dropoff_longitude"), -73.999 + n % 37 / 1000
        ),
        "pickup_latitude": 40.73,
        "dropoff_latitude": 40.73 + distance_km / 111,
        "fare_amount": 3.0 + 2 * distance_km,
    }
    return staged(**defaults | fields)


@pytest.fixture(scope="module")
def facts(spark):
    return materialize(
        build_facts_from_staging(make_staging_df(spark, map(ride, range(2000))))
    )


def test_fare_model_trains_only_on_rides_before_cutoff(facts):
    corrupted_df = facts.withColumn(
        "fare_amount", expr(f"IF(pickup_date < DATE '{CUTOFF}', fare_amount, 999D)")
    )
    predictions = to_sorted_tuples(
        predict_fares(facts, train_fare_model(corrupted_df, CUTOFF), CUTOFF),
        "fare_amount",
        "predicted_fare",
    )
    assert [predicted for _, predicted in predictions] == pytest.approx(
        [fare for fare, _ in predictions], rel=0.02
    )


def test_forecast_ignores_future_rides_and_outlier_dates(facts):
    outliers_df = facts.withColumn("pickup_date", add_months("pickup_date", -120))
    history_df = facts.filter(col("pickup_date") < CUTOFF)
    actual_df, expected_df = (
        forecast_week(rides_df, CUTOFF).drop("actual_rides")
        for rides_df in (facts.union(outliers_df), history_df)
    )
    assert_same_rows(actual_df, expected_df)
    assert expected_df.groupBy().sum("forecast_rides").first()[0] == pytest.approx(
        500, rel=0.05
    )


def test_forecast_uses_history_regardless_of_age(facts):
    old_history_df = facts.withColumn("pickup_date", date_sub("pickup_date", 7 * 60))
    recent_outlier_df = facts.limit(1).withColumn("pickup_date", lit(date(2015, 1, 20)))
    forecast_df = forecast_week(old_history_df.union(recent_outlier_df), CUTOFF)
    assert forecast_df.groupBy().sum("forecast_rides").first()[0] == pytest.approx(
        500, rel=0.05
    )


def test_waiting_points_do_not_depend_on_partitioning(facts):
    assert_same_rows(
        waiting_points(facts, count=4), waiting_points(facts.repartition(7), count=4)
    )


def test_waiting_points_do_not_depend_on_ride_count(facts):
    replicated_df = facts.withColumn("copy", explode(sequence(lit(1), lit(64))))
    assert_same_rows(
        *(
            waiting_points(rides_df, count=4).select("longitude", "latitude")
            for rides_df in (facts, replicated_df)
        )
    )


def test_one_centroid_per_pickup_point_when_fewer_points_than_clusters(spark):
    rides_df = spark.createDataFrame(
        [(-73.99, 40.75), (-73.99, 40.75), (-73.990001, 40.75), (-73.9, 40.7)]
    )
    centroids_df = waiting_points(rides_df.toDF("pickup_longitude", "pickup_latitude"))
    assert to_sorted_tuples(centroids_df, "cluster_id", "rides") == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]


def test_injected_anomalies_score_highest_with_correct_reasons(spark, facts):
    anomalies = [ride(3001, fare_amount=400.0), ride(3002, passenger_count=99)]
    scores_df = anomaly_scores(
        facts.unionByName(build_facts_from_staging(make_staging_df(spark, anomalies)))
    )
    top_anomalies_df = scores_df.orderBy(desc("anomaly_score")).limit(2)
    assert to_sorted_tuples(
        top_anomalies_df, "main_reason", "passenger_count", "fare_amount"
    ) == [("fare", 2, 400), ("passengers", 99, 15)]
