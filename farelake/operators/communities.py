"""Two-level community detection on a weighted graph.

Modularity-based label propagation (Barber and Clark, 2009) groups the nodes. The much smaller graph of
those groups is then merged greedily (Clauset, Newman and Moore, 2004).
"""

from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, expr, lit, map_from_arrays, max_by

from farelake.sources.scratch import materialize_and_observe

_CONVERGENCE_CHECK_INTERVAL = 5
_SMALL_GROUP_SHARE = 0.02
# Merging runs on the driver, so graphs with more group-level edges than this are rejected.
_MAX_GROUP_EDGES = 1_000_000


def detect_communities(
    edges: DataFrame,
    resolution: float = 1.0,
    tolerance: float = 0.01,
    min_internal_share: float = 0.5,
) -> DataFrame:
    """Assign a ``community`` label to each ``node`` of a ``source``, ``target``, ``weight`` edge list.

    Every node starts in its own group, and in each iteration joins the neighbouring group with the highest
    modularity gain, until unconverged nodes hold at most ``tolerance`` of the total weight. Groups then merge while
    that raises modularity, while undersized groups have edges to other groups, and until more than
    ``min_internal_share`` of the total weight is inside communities. A higher ``resolution`` gives smaller ones.
    With integer weights the result is deterministic.

    The edge list may be large, but a community's nodes share one window partition, which suits a grid of cells.
    """
    adjacency, total_degree = _symmetrize_edges(edges)
    state = adjacency.filter("node = other").selectExpr(
        "node", "node AS community", "degree AS volume"
    )
    if not total_degree:
        return state.drop("volume")
    for iteration in count(1):
        state = _move_nodes(adjacency, state, resolution / total_degree, iteration)
        if iteration % _CONVERGENCE_CHECK_INTERVAL == 0:
            state, unconverged_degree = materialize_and_observe(
                state, F.sum("restless")
            )
            if unconverged_degree <= tolerance * total_degree:
                break
    labels = state.select("node", "community")
    labelled_edges = edges.join(labels.toDF("source", "start"), "source").join(
        labels.toDF("target", "end"), "target"
    )
    group_edges = (
        labelled_edges.groupBy("start", "end").sum("weight").take(_MAX_GROUP_EDGES + 1)
    )
    if len(group_edges) > _MAX_GROUP_EDGES:
        raise ValueError(
            "too many groups remain to be merged; choose a lower resolution"
        )
    merged_labels = _merge_groups(
        group_edges, resolution / total_degree, min_internal_share
    )
    label_map = map_from_arrays(
        lit(list(merged_labels)), lit(list(merged_labels.values()))
    )
    return labels.withColumn(
        "community", element_at(label_map, col("community")).cast(labels.dtypes[1][1])
    )


def _merge_groups(
    group_edges: Sequence[tuple], penalty: float, min_internal_share: float
) -> dict[Hashable, Hashable]:
    """Greedily merge groups along their ``(source, target, weight)`` edges, and map each group to its community."""
    labels = {group: group for edge in group_edges for group in edge[:2]}
    total_weight = sum(weight for _, _, weight in group_edges)
    while True:
        volume, cut_weights = Counter(), Counter()
        for source, target, weight in group_edges:
            left, right = sorted((labels[source], labels[target]))
            volume[left] += weight
            volume[right] += weight
            if left != right:
                cut_weights[left, right] += weight
        gains = {
            pair: weight - penalty * volume[pair[0]] * volume[pair[1]]
            for pair, weight in cut_weights.items()
        }
        if max(gains.values(), default=0) <= 0:
            undersized = {
                label
                for pair in gains
                for label in pair
                if volume[label] < _SMALL_GROUP_SHARE * volume.total()
            }
            if undersized:
                # An undersized group has too little weight for modularity to place it, so merge along its heaviest edge.
                smallest = min(undersized, key=lambda label: (volume[label], label))
                gains = {
                    pair: weight
                    for pair, weight in cut_weights.items()
                    if smallest in pair
                }
            elif (
                not gains
                or cut_weights.total() < (1 - min_internal_share) * total_weight
            ):
                return labels
        new_label, old_label = max(gains, key=lambda pair: (gains[pair], pair))
        labels = {
            group: new_label if label == old_label else label
            for group, label in labels.items()
        }


def _symmetrize_edges(edges: DataFrame) -> tuple[DataFrame, int | None]:
    """Return the edges in both directions with the ``degree`` of their ``node``, and the sum of all degrees.

    Each node also gets a zero-weight self-loop, so one join fetches both its own label and its neighbours' labels.
    """
    bidirectional = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, other)", "weight"
    )
    degrees = bidirectional.groupBy("node").agg(F.sum("weight").alias("degree"))
    self_loops = degrees.selectExpr("node", "node AS other", "0 AS weight", "degree")
    adjacency = (
        bidirectional.filter("node != other")
        .join(degrees, "node")
        .unionByName(self_loops)
    )
    return materialize_and_observe(adjacency, expr("sum(IF(node = other, degree, 0))"))


def _move_nodes(
    adjacency: DataFrame, state: DataFrame, penalty: float, iteration: int
) -> DataFrame:
    """Run one label propagation iteration and return the new state.

    The state has each node's ``community``, that community's ``volume``, and ``restless``: the node's
    degree if it preferred another community, otherwise 0.

    If all nodes moved at once, neighbouring labels would oscillate. So a growing fraction of nodes skips
    each iteration, until moves no longer conflict and each one raises modularity.
    """
    candidates = (
        adjacency.join(
            state.selectExpr("node AS other", "community", "volume"), "other"
        )
        .groupBy("node", "degree", "community", "volume")
        .agg(F.sum("weight").alias("pull"), expr("any(node = other) AS is_own"))
    )
    gain = f"pull - {penalty}D * degree * (volume - IF(is_own, degree, 0))"
    is_active = f"pmod(hash(node, {iteration}), {20 + iteration}) < 16"
    best_candidate = expr(f"max(struct({gain} AS gain, is_own, community)) AS best")
    assignments = (
        candidates.groupBy("node", "degree")
        .agg(best_candidate, max_by("community", "is_own").alias("own"))
        .selectExpr(
            "node",
            "degree",
            f"IF({is_active}, best.community, own) AS community",
            "best.is_own AS is_content",
        )
    )
    volume = F.sum("degree").over(Window.partitionBy("community"))
    return assignments.withColumns(
        {"volume": volume, "restless": expr("IF(is_content, 0, degree)")}
    )
