"""PageRank and shortest paths on weighted directed graphs.

Each iteration is one join and one aggregation that reference the previous state once, so the query
plan grows linearly. The state is materialized and checked for convergence only every few iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from farelake.sources.scratch import materialize, materialize_and_observe

# Graphs up to this size run faster in a single task, without shuffles.
_MAX_SINGLE_TASK_TRANSITIONS = 200_000


def compute_pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-11,
    check_interval: int = 10,
) -> DataFrame:
    """Return each ``node`` with its PageRank (``share``), given edges of ``source``, ``target`` and ``weight``.

    With probability ``damping`` the random walk follows an edge in proportion to its weight. Otherwise,
    and always from a dangling node, it teleports to a random node. Iteration stops once a step moves less
    than ``tolerance`` of the total mass. ``edges`` is read twice.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    nodes, num_nodes = materialize_and_observe(
        _compute_node_weights(edges, damping), count("*")
    )
    transitions, num_transitions = materialize_and_observe(
        _build_transitions(edges, nodes, damping, num_nodes), count("*")
    )
    is_small = num_transitions <= _MAX_SINGLE_TASK_TRANSITIONS
    transitions = broadcast(transitions) if is_small else transitions

    # The update is linear, so ``before`` starts one iteration behind ``mass`` and stays one behind.
    initial_state = nodes.selectExpr(
        "named_struct('node', node) AS place", "0D AS mass", "1D AS before"
    )
    first_step = initial_state.join(transitions, "place").selectExpr(
        "next_place AS place", "chance AS mass", "0D AS before"
    )
    state = initial_state.unionByName(first_step)
    residual = float("inf")
    while residual > tolerance * num_nodes:
        state = state.coalesce(1) if is_small else state
        for _ in range(check_interval):
            contributions = state.join(transitions, "place").groupBy(
                col("next_place").alias("place")
            )
            state = contributions.agg(
                expr("sum(mass * chance) AS mass"),
                expr("sum(before * chance) AS before"),
            )
        state, residual = materialize_and_observe(
            state, expr("coalesce(sum(abs(mass - before)), 0)")
        )

    raw_ranks = (
        state.select("place.node", "mass")
        .join(nodes, "node")
        .selectExpr("node", "mass / leaving AS stay")
    )
    return raw_ranks.select(
        "node",
        (col("stay") / raw_ranks.selectExpr("sum(stay)").scalar()).alias("share"),
    )


def shortest_paths(
    edges: DataFrame, start_nodes: DataFrame, check_interval: int = 5
) -> DataFrame:
    """Return each ``node`` reachable from ``start_nodes`` over edges of ``source``, ``target`` and ``length``.

    Lengths must be positive integers. The result has the minimum total ``length`` and, among paths of
    that length, the fewest hops (``legs``). Edges are relaxed until no path improves (Bellman-Ford).
    """
    start_nodes = materialize(start_nodes.toDF("node"))
    out_edges = edges.selectExpr(
        "source AS node", "target", "bigint(length) AS step", "1 AS leg"
    )
    # A zero-cost self-loop carries each node's best path over to the next iteration.
    nodes = start_nodes.union(edges.select("target")).distinct()
    transitions = materialize(
        out_edges.unionByName(
            nodes.selectExpr("node", "node AS target", "0L AS step", "0 AS leg")
        )
    )

    best_path = expr(
        "min(named_struct('length', length + step, 'legs', legs + leg)) AS best"
    )
    state = start_nodes.selectExpr("node", "0L AS length", "0 AS legs")
    iterations = 0
    max_hops = 0
    # Iteration n only discovers paths of n hops, so the search has converged if no best path has that many.
    while max_hops == iterations:
        for _ in range(check_interval):
            state = (
                state.join(transitions, "node")
                .groupBy("target")
                .agg(best_path)
                .selectExpr("target AS node", "best.*")
            )
        iterations += check_interval
        state, max_hops = materialize_and_observe(state, F.max("legs"))
    return state


def _compute_node_weights(edges: DataFrame, damping: float) -> DataFrame:
    """Compute each node's outgoing weight (``out``) and the probability of ``leaving`` it by an edge or teleport.

    Self-loops only slow convergence, so they are excluded and the ranks are rescaled for them at the end.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, double(weight), IF(source = target, double(weight), 0D), target, 0D, 0D) AS (node, out, loop)"
    )
    exit_probability = expr(
        f"1 - {damping}D * coalesce(try_divide(sum(loop), sum(out)), 0)"
    )
    return endpoints.groupBy("node").agg(
        F.sum("out").alias("out"), exit_probability.alias("leaving")
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, damping: float, num_nodes: int
) -> DataFrame:
    """Build the transition probabilities of the random walk.

    Teleports go through one virtual node with a null id to avoid all-pairs edges. That node retains half
    of its mass on each step, which prevents the walk from oscillating between it and the real nodes.
    """
    out_edges = (
        edges.filter("source != target")
        .withColumnRenamed("source", "node")
        .join(nodes, "node")
    )
    transitions = (
        out_edges.selectExpr(
            "node", "target", f"{damping}D * weight / out / leaving AS chance"
        )
        .union(
            nodes.selectExpr(
                "node", "NULL", f"IF(out > 0, 1 - {damping}D, 1) / leaving"
            )
        )
        .union(nodes.selectExpr("NULL", "node", f"0.5D / {max(1, num_nodes)}"))
        .union(edges.sparkSession.sql("SELECT NULL, NULL, 0.5D"))
    )
    return transitions.selectExpr(
        "named_struct('node', node) AS place",
        "named_struct('node', target) AS next_place",
        "chance",
    )
