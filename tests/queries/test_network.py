"""Check the grid-cell graph reports against single-machine reference algorithms."""

import heapq
from collections import Counter, defaultdict
from math import floor
from statistics import median_low

import numpy as np
import pytest

from farelake.queries import analytics
from tests.queries.cases import parametrize_queries
from tests.support.compare import to_dicts, to_sorted_tuples


def get_route(ride):
    endpoints = ("pickup", "dropoff")
    return tuple(
        (
            floor(ride[f"{endpoint}_longitude"] * 100),
            floor(ride[f"{endpoint}_latitude"] * 100),
        )
        for endpoint in endpoints
    )


def get_ride_routes(data):
    return [get_route(ride) for ride in data.sql("rides") if ride["ends_inside"]]


def modularity(routes, get_district):
    internal_count = sum(get_district(src) == get_district(dst) for src, dst in routes)
    volumes = Counter(get_district(cell) for route in routes for cell in route)
    return internal_count / len(routes) - sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )


@parametrize_queries(analytics.cell_flow_rank)
def test_flow_ranks_match_exact_pagerank(result, data):
    routes = get_ride_routes(data)
    pickup_counts = Counter(src for src, _ in routes)
    dropoff_counts = Counter(dst for _, dst in routes)
    cell_index = {
        cell: i for i, cell in enumerate(sorted(pickup_counts | dropoff_counts))
    }
    transition_matrix = np.zeros((len(cell_index), len(cell_index)))
    for src, dst in routes:
        transition_matrix[cell_index[dst], cell_index[src]] += 0.85 / pickup_counts[src]
    raw_ranks = np.linalg.solve(
        np.eye(len(cell_index)) - transition_matrix, np.ones(len(cell_index))
    )

    ranks = to_sorted_tuples(result)
    assert [row[:4] for row in ranks] == [
        (*cell, pickup_counts[cell], dropoff_counts[cell]) for cell in cell_index
    ]
    assert [row[4] for row in ranks] == pytest.approx(
        list(raw_ranks / raw_ranks.sum()), rel=1e-8
    )


@parametrize_queries(analytics.travel_time_reach)
def test_travel_times_match_dijkstra_shortest_paths(result, data):
    pickup_counts = Counter()
    edge_durations = defaultdict(lambda: defaultdict(list))
    for trip in data.sql("timed_trips"):
        src, dst = get_route(trip)
        pickup_counts[src] += 1
        edge_durations[src][dst].append(trip["duration"])
    path_costs = {}
    queue = (
        [(0, 0, min(pickup_counts, key=lambda cell: (-pickup_counts[cell], cell)))]
        if pickup_counts
        else []
    )
    while queue:
        seconds, hops, cell = heapq.heappop(queue)
        if cell not in path_costs:
            path_costs[cell] = (seconds, hops)
            for dst, durations in edge_durations[cell].items():
                heapq.heappush(queue, (seconds + median_low(durations), hops + 1, dst))

    assert to_sorted_tuples(result) == sorted(
        (*cell, *cost) for cell, cost in path_costs.items()
    )


@parametrize_queries(analytics.mobility_districts)
def test_districts_cover_all_cells_with_consistent_totals(result, data):
    routes = get_ride_routes(data)
    cells = to_dicts(result)
    district_by_cell = {
        (row["cell_x"], row["cell_y"]): row["district_id"] for row in cells
    }
    cell_counts = Counter(district_by_cell.values())
    ride_counts = Counter(district_by_cell[src] for src, _ in routes)
    internal_counts = Counter(
        district_by_cell[src]
        for src, dst in routes
        if district_by_cell[src] == district_by_cell[dst]
    )

    assert (
        len(cells)
        == len(district_by_cell)
        == len({cell for route in routes for cell in route})
    )
    pickup_counts = Counter(src for src, _ in routes)
    for label in cell_counts:
        x, y = min(
            (cell for cell in district_by_cell if district_by_cell[cell] == label),
            key=lambda cell: (-pickup_counts[cell], cell),
        )
        assert label == f"{x}:{y}"
    for row in cells:
        district_id = row["district_id"]
        assert (row["district_cells"], row["district_rides"]) == (
            cell_counts[district_id],
            ride_counts[district_id],
        )
        assert row["internal_share"] == (
            pytest.approx(internal_counts[district_id] / ride_counts[district_id])
            if ride_counts[district_id]
            else None
        )
    assert 2 * internal_counts.total() > len(routes) or not routes


@parametrize_queries(analytics.mobility_districts, on=["typical"])
def test_districts_have_higher_modularity_than_boroughs(result, data):
    cells = to_sorted_tuples(result, "cell_x", "cell_y", "district_id")
    district_by_cell = {(x, y): district_id for x, y, district_id in cells}
    borough_by_cell = {
        get_route(ride)[0]: ride["borough_approximation"] for ride in data.sql("rides")
    }
    routes = get_ride_routes(data)
    assert modularity(routes, district_by_cell.get) > 1.5 * modularity(
        routes, borough_by_cell.get
    )


@parametrize_queries(analytics.mobility_districts, on=["typical"])
def test_connected_district_ride_shares_are_within_bounds(result):
    districts = set(
        to_sorted_tuples(result, "district_id", "district_rides", "internal_share")
    )
    ride_counts = [
        ride_count for _, ride_count, internal_share in districts if internal_share < 1
    ]
    assert (
        0.02 < min(ride_counts) / sum(ride_counts)
        and max(ride_counts) / sum(ride_counts) < 0.6
    )
