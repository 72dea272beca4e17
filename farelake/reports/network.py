"""Graph reports on the ride network, with grid cells as nodes and routes as edges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    row_number,
    try_divide,
)

from farelake.functions.geo import DROPOFF, DROPOFF_IN_AREA, PICKUP, cell
from farelake.functions.times import format_year_month
from farelake.operators.communities import detect_communities
from farelake.operators.components import connected_components
from farelake.operators.ranking import quantile, compute_cumulative_counts
from farelake.operators.walks import compute_pagerank, shortest_paths
from farelake.sources.scratch import materialize

_ROUTE_COLUMNS = ("from_x", "from_y", "to_x", "to_y")

# Each cell is encoded as a single node ID, x * _NODE_ID_STRIDE + y, which preserves (x, y) sort order.
_NODE_ID_STRIDE = 1 << 32
_SOURCE_NODE_EXPR = f"from_x * {_NODE_ID_STRIDE} + from_y AS source"
_TARGET_NODE_EXPR = f"to_x * {_NODE_ID_STRIDE} + to_y AS target"


def top_routes(facts: DataFrame, routes_per_month: int = 10) -> DataFrame:
    """Return each month's top cell-to-cell routes by ride count. Ties are broken by ascending cell coordinates."""
    routes = (
        _with_route(facts)
        .groupBy(
            expr(f"{format_year_month('pickup_date')} AS pickup_month"), *_ROUTE_COLUMNS
        )
        .agg(count("*").alias("rides"), avg("fare_amount").alias("avg_fare"))
    )
    rank = row_number().over(
        Window.partitionBy("pickup_month").orderBy(desc("rides"), *_ROUTE_COLUMNS)
    )
    ranked = routes.select(
        "pickup_month", rank.alias("route_rank"), *_ROUTE_COLUMNS, "rides", "avg_fare"
    )
    return ranked.filter(col("route_rank") <= routes_per_month)


def pickup_hotspots(
    facts: DataFrame, cells_per_degree: int = 500, one_in: int = 5000
) -> DataFrame:
    """Cluster adjacent dense pickup cells into hotspots, each identified by its busiest cell.

    A cell is dense if it has at least two rides and at least ``1 / one_in`` of all rides, which limits
    the number of dense cells to ``one_in``.
    """
    cells = facts.selectExpr(*cell("cell", PICKUP, cells_per_degree)).selectExpr(
        f"cell_x * {_NODE_ID_STRIDE} + cell_y AS node"
    )
    counts = materialize(cells.groupBy("node").agg(count("*").alias("rides")))
    dense_cells = counts.filter(
        (col("rides") >= 2)
        & (col("rides") * one_in >= counts.selectExpr("sum(rides)").scalar())
    )
    forward_neighbours_expr = f"explode(array(node + 1, node + {_NODE_ID_STRIDE - 1}, node + {_NODE_ID_STRIDE}, node + {_NODE_ID_STRIDE + 1})) AS other"
    edges = dense_cells.selectExpr("node", forward_neighbours_expr).join(
        dense_cells.selectExpr("node AS other"), "other"
    )
    hotspot_window = Window.partitionBy(coalesce("component", "node"))
    members = dense_cells.join(connected_components(edges), "node", "left").select(
        "node",
        "rides",
        expr("max_by(node, (rides, -node))").over(hotspot_window).alias("busiest"),
        count("*").over(hotspot_window).alias("hotspot_cells"),
        F.sum("rides").over(hotspot_window).alias("hotspot_rides"),
    )
    return members.selectExpr(
        *_node_to_cell("node", "cell"),
        "rides",
        *_node_to_cell("busiest", "hotspot"),
        "hotspot_cells",
        "hotspot_rides",
    )


def flow_ranks(facts: DataFrame) -> DataFrame:
    """Return each cell's pickup count, dropoff count and PageRank, with edges weighted by ride count."""
    edges = _count_rides_per_route(facts)
    ranks = _aggregate_node_traffic(edges).join(compute_pagerank(edges), "node")
    return ranks.selectExpr(
        *_node_to_cell("node", "cell"), "pickups", "dropoffs", "share AS flow_rank"
    )


def travel_times(trips: DataFrame) -> DataFrame:
    """Compute the shortest travel time from the most common pickup cell of timed trips to every reachable cell.

    Each edge is weighted by the median duration of its trips.
    """
    routes = materialize(
        _with_route(trips).selectExpr(
            _SOURCE_NODE_EXPR, _TARGET_NODE_EXPR, "duration_seconds"
        )
    )
    source_node = (
        routes.groupBy("source")
        .count()
        .orderBy(desc("count"), "source")
        .limit(1)
        .select("source")
    )
    duration_counts = compute_cumulative_counts(
        routes.filter("source != target"), ["source", "target"], "duration_seconds"
    )
    edges = duration_counts.groupBy("source", "target").agg(
        quantile("duration_seconds", 50).alias("length")
    )
    return shortest_paths(edges, source_node).selectExpr(
        *_node_to_cell("node", "cell"), "length AS travel_seconds", "legs"
    )


def mobility_districts(facts: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign each cell to a district: a community of cells with more internal rides than expected by chance.

    The district ID is the ``x:y`` of its busiest cell. ``internal_share`` is the fraction of rides
    starting in a district that also end there.
    """
    edges = _count_rides_per_route(facts)
    labels = detect_communities(edges, resolution)
    internal_edges = edges.join(labels.toDF("source", "community"), "source").join(
        labels.toDF("target", "community"), ["target", "community"]
    )
    internal_counts = internal_edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("staying")
    )
    cells = (
        _aggregate_node_traffic(edges)
        .join(labels, "node")
        .join(internal_counts, "node", "left")
        .fillna(0)
    )

    district_window = Window.partitionBy("community")
    district_rides = F.sum("pickups").over(district_window)
    return cells.selectExpr("*", *_node_to_cell("node", "cell")).select(
        "cell_x",
        "cell_y",
        expr("max_by(concat(cell_x, ':', cell_y), (pickups, -node))")
        .over(district_window)
        .alias("district_id"),
        "pickups",
        "dropoffs",
        count("*").over(district_window).alias("district_cells"),
        district_rides.alias("district_rides"),
        try_divide(F.sum("staying").over(district_window), district_rides).alias(
            "internal_share"
        ),
    )


def _with_route(rides: DataFrame) -> DataFrame:
    return rides.filter(DROPOFF_IN_AREA).selectExpr(
        "*", *cell("from", PICKUP), *cell("to", DROPOFF)
    )


def _count_rides_per_route(facts: DataFrame) -> DataFrame:
    """Count rides per route, so that downstream work scales with the grid size rather than the number of rides."""
    routes = _with_route(facts).selectExpr(_SOURCE_NODE_EXPR, _TARGET_NODE_EXPR)
    return materialize(
        routes.groupBy("source", "target").agg(count("*").alias("weight"))
    )


def _aggregate_node_traffic(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, pickups, dropoffs)"
    )
    return endpoints.groupBy("node").agg(
        F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs")
    )


def _node_to_cell(node_column: str, prefix: str) -> list[str]:
    x_expr = f"shiftright({node_column} + {_NODE_ID_STRIDE // 2}, 32)"
    return [
        f"int({x_expr}) AS {prefix}_x",
        f"int({node_column} - {x_expr} * {_NODE_ID_STRIDE}) AS {prefix}_y",
    ]
