"""Connected components, by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from farelake.operators.skew import salted_join
from farelake.sources.scratch import materialize, materialize_and_observe

Batches = Iterator[pa.RecordBatch]


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` of the two-column ``edges`` with the smallest node of its ``component``, ignoring self-loops.

    Each task first contracts about ``links_per_task`` edges locally. A logarithmic number of iterations
    follows, and none collects a whole component or all neighbours of a node in one task.
    """
    source, target = edges.columns
    links = edges.filter(f"{source} != {target}").selectExpr(
        f"greatest({source}, {target}) AS child", f"least({source}, {target}) AS parent"
    )
    links, link_count = materialize_and_observe(links.distinct(), count("*"))
    coalesced = links.coalesce(link_count // links_per_task + 1)
    links = materialize(
        coalesced.mapInArrow(_make_contraction_fn(batches_at_once=100), links.schema)
    )
    while not _is_star_forest(links):
        large_star = _with_min_parent(links, "parent").selectExpr(
            "child", "coalesce(lowest, parent) AS parent"
        )
        with_min_parent = _with_min_parent(materialize(large_star.distinct()), "child")
        small_star = with_min_parent.selectExpr(
            "IF(parent = lowest, child, parent) AS child", "lowest AS parent"
        )
        links = materialize(small_star.distinct())
    roots = links.select("parent").distinct().selectExpr("parent AS child", "parent")
    return links.unionByName(roots).toDF("node", "component")


def _with_min_parent(links: DataFrame, join_key: str) -> DataFrame:
    min_parents = links.groupBy(col("child").alias(join_key)).agg(
        F.min("parent").alias("lowest")
    )
    return salted_join(links, min_parents, [join_key], "left")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no parent is itself a child."""
    by_node = links.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    ).groupBy("node")
    return (
        by_node.agg(expr("any(is_child) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _make_contraction_fn(batches_at_once: int) -> Callable[[Batches], Batches]:
    """Return a ``mapInArrow`` function that contracts each bounded chunk of edges into stars rooted at their smallest nodes."""

    def contract(batches: Batches) -> Batches:
        while chunk := list(islice(batches, batches_at_once)):
            endpoints = pa.concat_arrays(
                [batch.column(side) for side in (0, 1) for batch in chunk]
            )
            nodes = endpoints.unique().sort()
            pairs = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[pairs[0]] != root[pairs[1]]).any():
                np.minimum.at(root, root[pairs].max(axis=0), root[pairs].min(axis=0))
                while (root != root[root]).any():
                    root = root[root]
            children = np.flatnonzero(root != np.arange(len(nodes)))
            yield pa.record_batch(
                [nodes.take(children), nodes.take(root[children])],
                schema=chunk[0].schema,
            )

    return contract
