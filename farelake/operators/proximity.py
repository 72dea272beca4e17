"""Exact spatiotemporal self-join of journeys with nearby start points, end points and times.

Candidate pairs are generated by blocking on a grid over time and both endpoints. Because n co-located
journeys produce O(n^2) pairs, large groups that share a second and grid cells are treated as one dense
*cluster*, whose members all match each other. A journey matches a whole cluster if its bounding box is
within range. Only boxes that are partially in range are split recursively.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from farelake.operators.skew import Lookup, salted_join
from farelake.sources.scratch import materialize

AXES = ("start_x", "start_y", "end_x", "end_y")
TIME_AND_AXES = ("second", *AXES)

# This cell width keeps the cell diagonal just under one radius.
_CELL_SIZE_IN_RADII = 0.7
_BROADCAST_CLUSTER_LIMIT = 100_000
# Leaf size: up to this many members, brute-force comparison is cheaper than another split.
_SMALL_PART = 32


@dataclass(frozen=True)
class ProximityLimits:
    """Inclusive time and distance thresholds for matching two journeys.

    Each grid block is ``block_cells`` cells wide. Larger blocks mean less replication but more
    comparisons per journey; the result is the same.
    """

    seconds: int
    start_radius: float
    end_radius: float
    block_cells: int = 6

    def radius(self, axis: str) -> float:
        return self.start_radius if axis.startswith("start") else self.end_radius

    def covers(self, offsets: Sequence[str]) -> str:
        """Return a SQL predicate checking that the offsets along the four axes are within both radii."""
        squares = [f"({offset}) * ({offset})" for offset in offsets]
        return (
            f"(sqrt({squares[0]} + {squares[1]}) <= {self.start_radius}D"
            f" AND sqrt({squares[2]} + {squares[3]}) <= {self.end_radius}D)"
        )

    def cell(self, axis: str, position: str) -> str:
        return f"floor(({position}) / {_CELL_SIZE_IN_RADII * self.radius(axis)}D)"

    def block(self, axis: str, position: str) -> str:
        if axis == "second":
            return f"({position}) DIV {max(1, int(self.block_cells * _CELL_SIZE_IN_RADII * self.seconds))}"
        return f"{self.cell(axis, position)} DIV {self.block_cells}"

    def blocks_around(self, axis: str) -> str:
        # Pad the radius so that floating-point error cannot drop a journey exactly at the limit.
        margin = (
            self.seconds if axis == "second" else f"{self.radius(axis) * 1.000001}D"
        )
        return f"sequence({self.block(axis, f'{axis} - {margin}')}, {self.block(axis, f'{axis} + {margin}')})"


def find_neighbours(
    journeys: DataFrame,
    limits: ProximityLimits,
    same: Sequence[str] = (),
    min_cluster_size: int = 32,
    shard_rows: int = 20_000,
) -> DataFrame:
    """Find each journey's neighbours within ``limits``, including itself, counting each exactly once.

    ``journeys`` must have a unique ``id``, an integer ``second``, the four planar coordinates ``start_x``
    to ``end_y`` and the non-null ``same`` columns, which must match exactly. Each output row represents one
    neighbour or a subset of a cluster. It holds the query journey's ``id``, the ``gap`` in seconds, the
    number of ``members``, their minimum id (``first``), and whether they include the query journey (``is_own``).
    """
    journeys = materialize(journeys.select("id", *TIME_AND_AXES, *same))
    probes = replicate_to_nearby_blocks(journeys, limits, same)
    cells = [expr(limits.cell(axis, axis)).alias(f"cell_{axis}") for axis in AXES]
    cell_key = struct("second", *same, *cells)
    indexed = journeys.select(
        "id", *AXES, cell_key.alias("spot"), home_block_key(limits, same).alias("block")
    )

    dense_cells = (
        indexed.groupBy("spot")
        .count()
        .where(col("count") >= min_cluster_size)
        .select("spot")
    )
    cluster_lookup = Lookup(dense_cells, ["spot"], _BROADCAST_CLUSTER_LIMIT)
    if not cluster_lookup.size:
        return _match_sparse_journeys(probes, indexed, limits, same)

    members = cluster_lookup.join_to(indexed)
    candidates = _filter_by_time_gap(
        Lookup(
            _compute_bounding_boxes(members), ["block"], _BROADCAST_CLUSTER_LIMIT
        ).join_to(probes),
        limits,
        same,
    )
    nearest_in_range = limits.covers(
        [f"greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0D)" for axis in AXES]
    )
    farthest_in_range = limits.covers(
        [f"greatest({axis} - low_{axis}, high_{axis} - {axis})" for axis in AXES]
    )
    full_matches = candidates.where(farthest_in_range).select(
        "id", "gap", "members", "first", (col("spot") == cell_key).alias("is_own")
    )
    boundary_pairs = materialize(
        candidates.where(f"{nearest_in_range} AND NOT {farthest_in_range}").select(
            "id", "gap", *AXES, "spot", "members"
        )
    )
    return (
        _match_sparse_journeys(
            probes, cluster_lookup.join_to(indexed, "left_anti"), limits, same
        )
        .unionByName(full_matches)
        .unionByName(
            _search_boundary_clusters(
                boundary_pairs, members, limits, shard_rows
            ).withColumn("is_own", lit(False))
        )
    )


def _block_key(same: Sequence[str], block_exprs: Sequence[str]) -> Column:
    """Hash a block into a single join key, which is much faster than a composite. Collisions are filtered out later."""
    return xxhash64(*same, *map(expr, block_exprs))


def home_block_key(limits: ProximityLimits, same: Sequence[str] = ()) -> Column:
    """Return the key of the block that contains a journey."""
    return _block_key(same, [limits.block(axis, axis) for axis in TIME_AND_AXES])


def replicate_to_nearby_blocks(
    journeys: DataFrame, limits: ProximityLimits, same: Sequence[str] = ()
) -> DataFrame:
    """Replicate each journey to every ``block`` that overlaps its search range."""
    replicated = journeys
    for axis in TIME_AND_AXES:
        replicated = replicated.selectExpr(
            "*", f"explode({limits.blocks_around(axis)}) AS block_{axis}"
        )
    key = _block_key(same, [f"block_{axis}" for axis in TIME_AND_AXES])
    return replicated.select(*journeys.columns, key.alias("block"))


def _filter_by_time_gap(
    pairs: DataFrame, limits: ProximityLimits, same: Sequence[str]
) -> DataFrame:
    """Add ``gap`` and keep the (journey, ``spot``) pairs that are within the time limit and match on ``same``."""
    conditions = [
        f"gap <= {limits.seconds}",
        *(f"{name} = spot.{name}" for name in same),
    ]
    return pairs.withColumn("gap", expr("bigint(abs(second - spot.second))")).where(
        " AND ".join(conditions)
    )


def _match_sparse_journeys(
    probes: DataFrame,
    candidates: DataFrame,
    limits: ProximityLimits,
    same: Sequence[str],
) -> DataFrame:
    """Match probes to unclustered journeys. Matches per probe are bounded by the number of cells in range."""
    candidates = candidates.selectExpr(
        "block", "spot", "id AS first", *(f"{axis} AS their_{axis}" for axis in AXES)
    )
    pairs = _filter_by_time_gap(
        salted_join(probes, candidates, ["block"]), limits, same
    )
    matches = pairs.where(limits.covers([f"{axis} - their_{axis}" for axis in AXES]))
    return matches.selectExpr(
        "id", "gap", "1L AS members", "first", "id = first AS is_own"
    )


def _compute_bounding_boxes(members: DataFrame) -> DataFrame:
    """Compute each cluster's size (``members``), minimum id (``first``) and bounding box."""
    return members.groupBy("block", "spot").agg(
        count("*").alias("members"),
        F.min("id").alias("first"),
        *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
    )


def cogroup_shards(
    queries: DataFrame, members: DataFrame, key: str, shard_rows: int
) -> PandasCogroupedOps:
    """Cogroup every query shard with every member shard of a key. ``queries`` needs a ``members`` count column."""
    shard_counts = queries.groupBy(key).agg(
        ceil(count("*") / shard_rows).alias("asking_shards"),
        ceil(F.max("members") / shard_rows).alias("member_shards"),
    )
    shard_lookup = Lookup(shard_counts, [key], _BROADCAST_CLUSTER_LIMIT)

    def group_by_shard(df: DataFrame, side: str, other_side: str) -> GroupedData:
        own_shard = pmod(xxhash64("id"), f"{side}_shards").alias(f"{side}_shard")
        other_shards = explode(sequence(lit(0), col(f"{other_side}_shards") - 1)).alias(
            f"{other_side}_shard"
        )
        return (
            shard_lookup.join_to(df)
            .select(*df.columns, own_shard, other_shards)
            .groupBy(key, "asking_shard", "member_shard")
        )

    return group_by_shard(queries, "asking", "member").cogroup(
        group_by_shard(members, "member", "asking")
    )


def _search_boundary_clusters(
    boundary_pairs: DataFrame,
    members: DataFrame,
    limits: ProximityLimits,
    shard_rows: int,
) -> DataFrame:
    """Search the clusters whose bounding box is only partially within a journey's range."""
    id_type = dict(boundary_pairs.dtypes)["id"]
    groups = cogroup_shards(boundary_pairs, members, "spot", shard_rows)
    return groups.applyInArrow(
        _search(limits), f"id {id_type}, gap bigint, members bigint, first {id_type}"
    )


def _search(limits: ProximityLimits) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build an Arrow UDF that bisects the members' bounding box until each part is fully in or out of each query's range."""
    radii = np.array([limits.radius(axis) for axis in AXES])

    def is_within_radii(offsets: np.ndarray) -> np.ndarray:
        squares = offsets * offsets
        return (np.sqrt(squares[0] + squares[1]) <= radii[0]) & (
            np.sqrt(squares[2] + squares[3]) <= radii[2]
        )

    def search_cluster(queries: pa.Table, members: pa.Table) -> pa.Table:
        members = members.sort_by("id")
        query_coords, member_coords = (
            np.array([table[axis].to_numpy() for axis in AXES])
            for table in (queries, members)
        )
        counts = np.zeros(len(queries), np.int64)
        first_match_idx = np.full(len(queries), len(members))
        stack = (
            [(np.arange(len(queries)), np.arange(len(members)))] if len(members) else []
        )
        while stack:
            query_idx, member_idx = stack.pop()
            query_points = query_coords.take(query_idx, axis=1)
            box_points = member_coords.take(member_idx, axis=1)
            low = box_points.min(axis=1, keepdims=True)
            high = box_points.max(axis=1, keepdims=True)
            is_full_match = is_within_radii(
                np.maximum(query_points - low, high - query_points)
            )
            full_idx = query_idx[is_full_match]
            partial_idx = query_idx[
                ~is_full_match
                & is_within_radii(query_points - query_points.clip(low, high))
            ]
            counts[full_idx] += len(member_idx)
            first_match_idx[full_idx] = np.minimum(
                first_match_idx[full_idx], member_idx[0]
            )
            if len(partial_idx) and len(member_idx) <= _SMALL_PART:
                in_range = is_within_radii(
                    query_coords.take(partial_idx, axis=1)[:, None, :]
                    - box_points[:, :, None]
                )
                counts[partial_idx] += in_range.sum(axis=0)
                first_match_idx[partial_idx] = np.minimum(
                    first_match_idx[partial_idx],
                    np.where(in_range, member_idx[:, None], len(members)).min(axis=0),
                )
            elif len(partial_idx):
                axis = ((high - low).ravel() / radii).argmax()
                is_lower = box_points[axis] - low[axis] < high[axis] - box_points[axis]
                stack += [
                    (partial_idx, member_idx[is_lower]),
                    (partial_idx, member_idx[~is_lower]),
                ]
        matched_idx = np.flatnonzero(counts)
        return pa.table(
            {
                "id": queries["id"].take(matched_idx),
                "gap": queries["gap"].take(matched_idx),
                "members": counts[matched_idx],
                "first": members["id"].take(first_match_idx[matched_idx]),
            }
        )

    return search_cluster
