"""Exact proximity match counts for each journey, without enumerating every matching pair.

Journeys are grouped by the grid blocks of ``proximity``. Sparse blocks use pairwise comparison. Dense blocks
use a k-d tree search inside tasks, with time as a fifth axis: a node whose bounding box is fully within a journey's
limits is counted in one step, and only the nodes that partially overlap those limits are split further.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from farelake.operators.proximity import (
    AXES,
    TIME_AND_AXES,
    ProximityLimits,
    home_block_key,
    replicate_to_nearby_blocks,
    cogroup_shards,
)
from farelake.operators.skew import Lookup
from farelake.sources.scratch import materialize

# Up to these sizes, brute-force comparison is cheaper than splitting a node again.
_SMALL_PAIR_COUNT = 8192
_SMALL_MEMBER_COUNT = 16


def find_matches(
    journeys: DataFrame,
    limits: ProximityLimits,
    dense_threshold: int = 64,
    rows_per_shard: int = 20_000,
) -> DataFrame:
    """For each ``id`` with matches, return their count (``partners``) and the ``nearest`` in time with its ``gap``.

    ``journeys`` has the same schema as for ``find_neighbours``. Ties for nearest are broken by the smallest id.
    """
    partials = find_partial_matches(journeys, limits, dense_threshold, rows_per_shard)
    totals = partials.groupBy("id").agg(
        F.sum("partners").alias("partners"), expr("min((gap, nearest)) AS best")
    )
    return totals.select("id", "partners", "best.nearest", "best.gap")


def find_partial_matches(
    journeys: DataFrame,
    limits: ProximityLimits,
    dense_threshold: int,
    rows_per_shard: int,
) -> DataFrame:
    """Return each journey's partial results for ``find_matches``: a row per sparse-block match or dense-block shard."""
    journeys = materialize(journeys.select("id", *TIME_AND_AXES))
    probes = replicate_to_nearby_blocks(journeys, limits)
    members = journeys.withColumn("block", home_block_key(limits))
    block_sizes = members.groupBy("block").agg(count("*").alias("members"))
    dense_blocks = Lookup(
        block_sizes.filter(col("members") >= dense_threshold), ["block"]
    )

    sparse_members = dense_blocks.join_to(members, "left_anti").select(
        "block", struct("id", *TIME_AND_AXES).alias("other")
    )
    pairs = dense_blocks.join_to(probes, "left_anti").join(sparse_members, "block")
    is_near = limits.covers([f"{axis} - other.{axis}" for axis in AXES])
    sparse_matches = pairs.filter(
        f"id != other.id AND abs(second - other.second) <= {limits.seconds} AND {is_near}"
    ).selectExpr(
        "id",
        "1L AS partners",
        "bigint(abs(second - other.second)) AS gap",
        "other.id AS nearest",
    )
    if not dense_blocks.size:
        return sparse_matches
    cogrouped = cogroup_shards(
        materialize(dense_blocks.join_to(probes)), members, "block", rows_per_shard
    )
    return sparse_matches.unionByName(
        cogrouped.applyInArrow(_search(limits), sparse_matches.schema.toNullable())
    )


def _search(limits: ProximityLimits) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Return an ``applyInArrow`` function that matches probe journeys against a shard of a block's members."""
    axis_limits = np.array([limits.seconds, *map(limits.radius, AXES)], float)
    no_match = np.iinfo(np.int64).max

    def is_in_range(offsets: np.ndarray) -> np.ndarray:
        squares = offsets * offsets
        start_distance = np.sqrt(squares[1] + squares[2])
        end_distance = np.sqrt(squares[3] + squares[4])
        return (
            (np.abs(offsets[0]) <= axis_limits[0])
            & (start_distance <= axis_limits[1])
            & (end_distance <= axis_limits[3])
        )

    def search_shard(probes: pa.Table, members: pa.Table) -> pa.Table:
        members = members.sort_by("id")
        probe_coords, member_coords = (
            np.array(table.select(TIME_AND_AXES).columns, float)
            for table in (probes, members)
        )
        self_index = pc.index_in(probes["id"], members["id"]).fill_null(-1).to_numpy()
        counts = -(self_index >= 0).astype(np.int64)
        best_ranks = np.full(len(probes), no_match)

        def update_nearest(
            probe_rows: np.ndarray, candidates: np.ndarray, in_range: np.ndarray | bool
        ) -> None:
            """Update each probe's nearest match, encoded as one integer that sorts by time gap and then by id."""
            ranks = (
                np.abs(
                    member_coords[0, candidates] - probe_coords[0, probe_rows]
                ).astype(np.int64)
                * len(members)
                + candidates
            )
            ranks = np.where(
                in_range & (candidates != self_index[probe_rows]), ranks, no_match
            )
            best_ranks[probe_rows] = np.minimum(
                best_ranks[probe_rows], ranks.min(axis=0)
            )

        # The members of every node stay sorted by time, then by id.
        stack = (
            [(np.arange(len(probes)), np.argsort(member_coords[0], kind="stable"))]
            if len(members)
            else []
        )
        while stack:
            probe_rows, node_rows = stack.pop()
            points = probe_coords[:, probe_rows]
            node_coords = member_coords[:, node_rows]
            low = node_coords.min(axis=1, keepdims=True)
            high = node_coords.max(axis=1, keepdims=True)
            covers_node = is_in_range(np.maximum(points - low, high - points))
            full_overlap = probe_rows[covers_node]
            partial_overlap = probe_rows[
                ~covers_node & is_in_range(points - points.clip(low, high))
            ]
            if len(full_overlap):
                counts[full_overlap] += len(node_rows)
                later = np.searchsorted(node_coords[0], probe_coords[0, full_overlap])
                earlier = np.searchsorted(node_coords[0], node_coords[0, later - 1])
                update_nearest(
                    full_overlap,
                    node_rows[
                        np.array([earlier, later, later + 1]).clip(
                            max=len(node_rows) - 1
                        )
                    ],
                    True,
                )
            if (
                len(node_rows) <= _SMALL_MEMBER_COUNT
                or len(partial_overlap) * len(node_rows) <= _SMALL_PAIR_COUNT
            ):
                in_range = is_in_range(
                    probe_coords[:, None, partial_overlap] - node_coords[:, :, None]
                )
                counts[partial_overlap] += in_range.sum(axis=0)
                update_nearest(partial_overlap, node_rows[:, None], in_range)
            else:
                axis = ((high - low).ravel() / axis_limits.clip(1e-9)).argmax()
                is_lower = (
                    node_coords[axis] - low[axis] < high[axis] - node_coords[axis]
                )
                stack += [
                    (partial_overlap, node_rows[is_lower]),
                    (partial_overlap, node_rows[~is_lower]),
                ]
        matched = np.flatnonzero(counts)
        gap, nearest = np.divmod(best_ranks[matched], max(1, len(members)))
        columns = [
            probes["id"].take(matched),
            counts[matched],
            gap,
            members["id"].take(nearest),
        ]
        return pa.table(columns, ["id", "partners", "gap", "nearest"])

    return search_shard
