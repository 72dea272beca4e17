"""Exact verification of candidates without materializing the candidate pairs.

Nodes are partitioned into blocks of bounded size. The candidates between one block's probes and another's
postings form a *cell*, which a single task processes independently. A text is shuffled once to each cell that
needs it, and a long posting list is spread across all the cells formed by its blocks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from farelake.llm.batches import sizes_to_offsets, positions_in_runs
from farelake.llm.jaccard.index import InvertedIndex
from farelake.llm.jaccard.shingles import ShingleSets, Similarity

_EDGE_COLUMNS = ("node", "other", "shared")


def verify_candidate_pairs(
    index: InvertedIndex, nodes: DataFrame, similarity: Similarity, spanning: bool
) -> DataFrame:
    """Return the matching candidates in ``index`` as edges: ``node``, ``other`` and their ``shared`` shingle count.

    ``nodes`` provides each node's ``text``, ``block`` and ``component``. Nodes in the same component are not
    compared. With ``spanning``, each cell merges components incrementally and emits only the edges that merge two.
    """
    assignments = _route_nodes_to_cells(
        index, nodes.select("node", "block", "component")
    )
    cells = assignments.join(nodes.select("node", "component", "text"), "node").groupBy(
        "row", "column"
    )
    schema = ", ".join(f"{name} long" for name in _EDGE_COLUMNS)
    return cells.applyInArrow(
        lambda cell: _verify_cell_pairs(cell, similarity, spanning), schema
    )


def _route_nodes_to_cells(index: InvertedIndex, nodes: DataFrame) -> DataFrame:
    """Return the ``row`` and ``column`` of every cell that needs a ``node``, with its probed and posted lists.

    A posting list is skipped once all its nodes are in one component. In the remaining lists, nodes in the
    component with the lowest id are routed only to blocks that contain other components. Sets of blocks are
    encoded as bitmasks, in stripes of 64.
    """
    entries = index.probes.selectExpr("node", "list", "true AS probes").union(
        index.postings.selectExpr("node", "list", "false AS probes")
    )
    members = entries.join(nodes, "node")
    by_block = members.groupBy("list", "block", "probes").agg(
        F.min("component").alias("low"), F.max("component").alias("high")
    )
    list_window = Window.partitionBy("list")
    bounds = by_block.withColumns(
        {
            "least": F.min("low").over(list_window),
            "greatest": F.max("high").over(list_window),
        }
    )
    target_masks = (
        bounds.filter("least < greatest")
        .selectExpr(
            "*", "block DIV 64 AS stripe", "shiftleft(1L, int(block % 64)) AS bit"
        )
        .groupBy("list", expr("NOT probes AS probes"), "stripe", "least")
        .agg(
            expr("bit_or(bit) AS any_nodes"),
            expr("bit_or(IF(high > least, bit, 0)) AS other_nodes"),
        )
    )
    routed = members.join(target_masks, ["list", "probes"]).selectExpr(
        "*", "IF(component = least, other_nodes, any_nodes) AS mask"
    )
    by_stripe = (
        routed.filter("mask != 0")
        .groupBy("node", "block", "stripe")
        .agg(
            expr("bit_or(mask) AS mask"),
            expr("collect_list(list) FILTER (WHERE probes) AS probed"),
            expr("collect_list(list) FILTER (WHERE NOT probes) AS posted"),
        )
    )
    exploded = by_stripe.selectExpr(
        "*", "explode(filter(sequence(0, 63), bit -> bit_get(mask, bit) = 1)) AS bit"
    )
    block_pair = "block, stripe * 64 + bit"
    return exploded.selectExpr(
        "node",
        f"least({block_pair}) AS row",
        f"greatest({block_pair}) AS column",
        "probed",
        "posted",
    )


def _verify_cell_pairs(
    cell: pa.Table, similarity: Similarity, spanning: bool
) -> pa.Table:
    # The choice of spanning edges depends on row order, so sort to keep task retries deterministic.
    cell = cell.sort_by("node")
    text, probed, posted = (
        cell[name].combine_chunks() for name in ("text", "probed", "posted")
    )
    node = cell["node"].to_numpy()
    component = cell["component"].to_numpy().copy()
    sets = ShingleSets.of(text, similarity.words)

    posted_lists = posted.flatten().to_numpy()
    probed_lists = probed.flatten().to_numpy()
    order = np.argsort(posted_lists)
    posting_rows = posted.value_parent_indices().to_numpy()[order]
    starts, ends = (
        np.searchsorted(posted_lists[order], probed_lists, side)
        for side in ("left", "right")
    )
    offsets = sizes_to_offsets(probed.value_lengths().to_numpy())

    # Shingles unique to one set in the cell cannot overlap. This bound prunes most near misses before comparison.
    max_overlap = np.add.reduceat(
        np.bincount(sets.codes)[sets.codes] > 1, sets.starts, dtype=np.int64
    )
    in_probe_set = np.zeros(len(sets.codes), bool)
    edges = []
    for row in np.flatnonzero(np.diff(offsets)):
        probe_slice = slice(offsets[row], offsets[row + 1])
        lengths = ends[probe_slice] - starts[probe_slice]
        candidates = posting_rows[
            np.repeat(starts[probe_slice], lengths) + positions_in_runs(lengths)
        ]
        candidates = np.flatnonzero(
            (np.bincount(candidates, minlength=len(cell)) > 0)
            & (component != component[row])
        )
        candidates = candidates[
            similarity.links(
                max_overlap[candidates].clip(max=max_overlap[row]),
                sets.sizes[row],
                sets.sizes[candidates],
            )
        ]
        if not len(candidates):
            continue
        probe_codes = sets.codes[sets.starts[row] :][: sets.sizes[row]]
        in_probe_set[probe_codes] = True
        hits = in_probe_set[sets.codes[sets.members(candidates)]]
        in_probe_set[probe_codes] = False
        overlap = np.add.reduceat(
            hits, sizes_to_offsets(sets.sizes[candidates])[:-1], dtype=np.int64
        )
        matches = np.flatnonzero(
            similarity.links(overlap, sets.sizes[row], sets.sizes[candidates])
        )
        if spanning and len(matches):
            matched_components, first_indices = np.unique(
                component[candidates[matches]], return_index=True
            )
            matches = matches[first_indices]
            component[np.isin(component, matched_components)] = component[row]
        edges += [(node[row], node[candidates[i]], overlap[i]) for i in matches]
    return pa.table(
        dict(
            zip(
                _EDGE_COLUMNS,
                np.array(edges, np.int64).reshape(-1, len(_EDGE_COLUMNS)).T,
            )
        )
    )
