"""Check that approximate aggregations stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from farelake.queries import analytics
from tests.queries.cases import parametrize_queries
from tests.support.compare import to_sorted_tuples


@parametrize_queries(analytics.approx_distinct_locations)
def test_distinct_locations_are_within_five_percent(result, data):
    ride_counts = Counter()
    locations = defaultdict(set)
    for ride in data.sql("rides"):
        for period in (str(ride["pickup_date"]), ride["pickup_month"], "ALL"):
            ride_counts[period] += 1
            locations[period] |= {
                (ride[f"{endpoint}_longitude"], ride[f"{endpoint}_latitude"])
                for endpoint in ("pickup", "dropoff")
            }

    estimates = to_sorted_tuples(result)
    assert [row[:2] for row in estimates] == sorted(ride_counts.items())
    for period, _, estimate in estimates:
        assert abs(estimate - len(locations[period])) <= max(
            2, 0.05 * len(locations[period])
        )


@parametrize_queries(analytics.approx_fare_quantiles)
def test_fare_quantile_rank_error_is_within_one_percent(result, data):
    groups = defaultdict(list)
    for ride in data.sql("fact_rides"):
        for measure in ("fare_amount", "trip_distance_km", "fare_per_km"):
            if ride[measure] is not None:
                groups[ride["borough_approximation"], measure].append(ride[measure])

    estimates = to_sorted_tuples(result)
    percentiles = (5, 25, 50, 75, 95, 99)
    expected = [
        (*group, percentile, len(groups[group]))
        for group in sorted(groups)
        for percentile in percentiles
    ]
    assert [row[:4] for row in estimates] == expected
    for borough, measure, percentile, count, value in estimates:
        values = sorted(groups[borough, measure])
        assert value in values
        assert bisect_right(values, value) >= (percentile - 1) * count // 100
        assert bisect_left(values, value) <= -(-(percentile + 1) * count // 100)


@parametrize_queries(analytics.approx_frequent_pickups)
def test_frequent_pickups_include_all_heavy_hitters_within_error_bounds(result, data):
    pickups = [
        (row["pickup_longitude"], row["pickup_latitude"])
        for row in data.sql("staged_copies")
    ]
    counts = Counter(point for point in pickups if None not in point)
    total = counts.total()

    estimates = to_sorted_tuples(result)
    assert {row[:2] for row in estimates} >= {
        point for point, count in counts.items() if count >= 0.003 * total
    }
    for longitude, latitude, estimate, reported_total in estimates:
        assert counts[longitude, latitude] >= 0.002 * total
        assert abs(estimate - counts[longitude, latitude]) <= 0.001 * total
        assert reported_total == total
