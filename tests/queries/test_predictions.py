"""Check that the trained models score the expected rows and outperform simple baselines on held-out rides."""

from collections import Counter
from datetime import date, timedelta
from math import isfinite
from statistics import fmean, median

import numpy as np
import pytest

from farelake.models.trips import TRIP_FIELDS
from farelake.queries import predictions
from tests.queries.cases import NON_EMPTY_DATASETS, parametrize_queries
from tests.support.compare import assert_same_rows, to_dicts, to_sorted_tuples

CUTOFF = date(2015, 3, 1)
FORECAST_START = date(2015, 3, 9)


def take(rows, column):
    return np.array([row.pop(column) for row in rows])


@parametrize_queries(predictions.fare_prediction)
def test_fare_prediction_mae_is_at_most_half_of_median_baseline(result, data, dataset):
    rides = [ride for ride in data.sql("rides") if ride["ends_inside"]]
    training_fares = {
        r["ride_id"]: r["fare_amount"]
        for r in rides
        if r["fare_amount"] and r["pickup_date"] < CUTOFF
    }
    scored_rides = to_dicts(result)
    predicted = take(scored_rides, "predicted_fare")

    columns = ("ride_id", "pickup_date", "fare_amount")
    assert_same_rows(
        scored_rides,
        [
            {name: ride[name] for name in columns}
            for ride in rides
            if ride["ride_id"] not in training_fares
        ],
    )
    assert all(isfinite(fare) and fare > 0 for fare in predicted)
    if dataset == "typical":
        fare_pairs = [
            (row["fare_amount"], fare)
            for row, fare in zip(scored_rides, predicted)
            if row["fare_amount"]
        ]
        median_fare = median(training_fares.values())
        assert fmean(
            abs(actual - prediction) for actual, prediction in fare_pairs
        ) <= 0.5 * fmean(abs(actual - median_fare) for actual, _ in fare_pairs)


@parametrize_queries(predictions.trip_duration_prediction)
def test_duration_prediction_outperforms_fifteen_minute_baseline(result, data, dataset):
    holdout_trips = [
        trip for trip in data.sql("timed_trips") if trip["pickup_time"].date() >= CUTOFF
    ]
    scored_trips = to_dicts(result)
    predicted = take(scored_trips, "predicted_minutes")

    expected = [
        {name: trip[name] for name in TRIP_FIELDS}
        | {"actual_minutes": trip["duration"] / 60}
        for trip in holdout_trips
    ]
    assert_same_rows(scored_trips, expected)
    assert all(isfinite(minutes) and minutes > 0 for minutes in predicted)
    if dataset == "typical":
        actual = take(scored_trips, "actual_minutes")
        assert abs(actual - predicted).mean() <= 0.7 * abs(actual - 15).mean()


@parametrize_queries(predictions.demand_forecast)
def test_demand_forecast_outperforms_constant_mean_baseline(result, data, dataset):
    rides = data.sql("rides")
    hourly_counts = Counter(
        (ride["borough_approximation"], ride["pickup_date"], ride["pickup_hour"])
        for ride in rides
    )
    historical_rides = [ride for ride in rides if ride["pickup_date"] < FORECAST_START]
    horizon = [(FORECAST_START + timedelta(days=n // 24), n % 24) for n in range(168)]
    forecast_keys = [
        (borough, *hour)
        for borough in sorted(
            {ride["borough_approximation"] for ride in historical_rides}
        )
        for hour in horizon
    ]

    forecast = to_sorted_tuples(result)
    assert [row[:4] for row in forecast] == [
        (*key, hourly_counts[key]) for key in forecast_keys
    ]
    assert all(isfinite(row[4]) and row[4] >= 0 for row in forecast)
    if dataset == "typical":
        recent_counts = Counter(
            r["borough_approximation"]
            for r in historical_rides
            if r["pickup_date"] >= FORECAST_START - timedelta(28)
        )
        baseline_sse = sum(
            (row[3] - recent_counts[row[0]] / 672) ** 2 for row in forecast
        )
        assert sum((row[3] - row[4]) ** 2 for row in forecast) <= 0.85 * baseline_sse


@parametrize_queries(predictions.pickup_clusters, on=NON_EMPTY_DATASETS)
def test_cluster_centroids_are_near_mean_of_assigned_pickups(result, data):
    pickups = np.array(
        [
            (84 * ride["pickup_longitude"], 111 * ride["pickup_latitude"])
            for ride in data.sql("rides")
        ]
    )
    clusters = to_sorted_tuples(result)
    centroids = np.array([(84 * row[1], 111 * row[2]) for row in clusters])
    squared_distances = ((pickups[:, None] - centroids) ** 2).sum(axis=2)

    assert [row[0] for row in clusters] == list(range(1, 21))
    assert [row[1:3] for row in clusters] == sorted({row[1:3] for row in clusters})
    for i, (*_, ride_count, squared_km) in enumerate(clusters):
        cluster_mask = squared_distances.argmin(axis=1) == i
        assert (ride_count, squared_km) == (
            cluster_mask.sum(),
            pytest.approx(squared_distances[cluster_mask, i].sum()),
        )
        assert np.hypot(*(pickups[cluster_mask].mean(axis=0) - centroids[i])) <= 0.1
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.1 * ((pickups - pickups.mean(axis=0)) ** 2).sum()
    )


@parametrize_queries(predictions.pickup_clusters, on=["empty"])
def test_empty_input_returns_no_clusters(result):
    assert result.num_rows == 0


@parametrize_queries(predictions.ride_anomaly_scores)
def test_every_ride_gets_one_anomaly_score(result, data):
    scores = to_sorted_tuples(result, "ride_id", "anomaly_score")
    assert [ride_id for ride_id, _ in scores] == sorted(
        ride["ride_id"] for ride in data.sql("rides")
    )
    assert all(isfinite(score) and score >= 0 for _, score in scores)
