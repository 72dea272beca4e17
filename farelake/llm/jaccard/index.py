"""Build an inverted index of segments and their one-deletion neighbours, and select each set's cheapest probes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, posexplode, struct

from farelake.llm.batches import Batches, map_text_batches, sizes_to_offsets
from farelake.llm.jaccard.segments import (
    Placements,
    Segments,
    allocate_points,
    segment_count,
)
from farelake.llm.jaccard.shingles import ShingleSets, Similarity
from farelake.sources.scratch import materialize


@dataclass(frozen=True)
class InvertedIndex:
    """Two tables of ``node`` and ``list``. Joining ``probes`` to ``postings`` on ``list`` yields candidate pairs."""

    probes: DataFrame
    postings: DataFrame


def find_candidate_keys(
    texts: DataFrame, distinct_texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the ``key`` of each distinct text that may have a near duplicate. Only these need the full index.

    A segment unique to one text provides a point at zero cost. A text whose unique segments exceed its
    ``allowances`` in each of its bands has a zero-cost allocation and cannot have a match. This prunes most texts.
    """

    def compute_signatures(batch: pa.RecordBatch) -> dict:
        placements, segments = _segment_texts(batch["text"], similarity)
        owners = batch["content_hash"].to_numpy()[placements.row] ^ placements.guest
        non_empty = segments.filled()
        return {
            "signature": segments.signature[non_empty],
            "owner": owners[segments.placement[non_empty]],
        }

    signatures = map_text_batches(
        texts.select("key.content_hash", "text"),
        compute_signatures,
        "signature long, owner long",
    )
    owners = signatures.groupBy("signature").agg(
        F.min("owner").alias("owner"), F.max("owner").alias("other")
    )
    unique_counts = (
        owners.filter("owner = other")
        .groupBy("owner")
        .agg(count("*").alias("free_points"))
    )
    band_allowances = distinct_texts.select(
        "key", posexplode("allowances").alias("guest", "allowance")
    )
    scored = band_allowances.withColumn("owner", expr("key.content_hash ^ guest")).join(
        unique_counts, "owner", "left"
    )
    # A hash collision would combine the counts of different texts, so colliding texts are never pruned.
    flagged = scored.withColumn(
        "is_sure", count("*").over(Window.partitionBy("owner")) == 1
    )
    return (
        flagged.filter("NOT is_sure OR coalesce(free_points, 0) <= allowance")
        .select("key")
        .distinct()
    )


def build_inverted_index(nodes: DataFrame, similarity: Similarity) -> InvertedIndex:
    """Index each ``node`` by its ``text``. In each similar pair, the larger node probes a list containing the other.

    Each signature has two posting lists. The signature itself is the key for segments that match it exactly, and
    its bitwise complement is the key for segments that match it after one deletion. Lists that no node probes
    are dropped. A posting's ``company`` is the number of nodes with an identical segment.
    """
    exact_counts = _count_signature_entries(
        _entries(nodes, similarity, deletions=False), "n_whole"
    )
    entries = materialize(
        _entries(nodes, similarity, deletions=True).join(exact_counts, "signature")
    )
    deletion_counts = _count_signature_entries(entries.filter("deleted"), "n_deleted")
    own_band_entries = entries.filter("NOT guest")
    same_or_smaller = own_band_entries.selectExpr(
        "node",
        "segment",
        "signature AS list",
        "int(deleted) AS point",
        "n_whole - int(NOT deleted) AS cost",
    )
    larger = (
        own_band_entries.filter("NOT deleted")
        .join(deletion_counts, "signature")
        .selectExpr(
            "node", "segment", "~signature AS list", "1 AS point", "n_deleted AS cost"
        )
    )
    options = same_or_smaller.filter("cost > 0").unionByName(larger)
    probes = materialize(
        _select_cheapest_probes(options, nodes.select("node", "size"), similarity)
    )
    postings = entries.selectExpr(
        "node",
        "IF(deleted, ~signature, signature) AS list",
        "IF(deleted, 0, n_whole) AS company",
    )
    return InvertedIndex(
        probes,
        materialize(
            postings.join(materialize(probes.select("list").distinct()), "list")
        ),
    )


def _count_signature_entries(entries: DataFrame, count_column: str) -> DataFrame:
    """Count entries per signature. The result is materialised so that later joins can split skewed partitions."""
    return materialize(entries.groupBy("signature").agg(count("*").alias(count_column)))


def _segment_texts(
    texts: pa.Array, similarity: Similarity
) -> tuple[Placements, Segments]:
    shingle_sets = ShingleSets.of(texts, similarity.words)
    placements = Placements.of(shingle_sets.sizes, similarity)
    return placements, Segments.of(shingle_sets, placements, similarity)


def _entries(nodes: DataFrame, similarity: Similarity, deletions: bool) -> DataFrame:
    """Return signatures for all segments, including empty ones, plus one-deletion variants if ``deletions`` is set."""

    def build_entries(batch: pa.RecordBatch) -> dict:
        placements, segments = _segment_texts(batch["text"], similarity)
        segment = np.arange(len(segments.signature))
        signature = segments.signature
        if deletions:
            segment = np.concatenate([segment, segments.segment_of_shingle])
            signature = np.concatenate([signature, segments.deletions()])
        placement = segments.placement[segment]
        return {
            "signature": signature,
            "node": batch["node"].to_numpy()[placements.row][placement],
            "segment": segments.number[segment].astype(np.int32),
            "guest": placements.guest[placement] > 0,
            "deleted": np.arange(len(segment)) >= len(segments.signature),
        }

    schema = "signature long, node long, segment int, guest boolean, deleted boolean"
    return map_text_batches(nodes.select("node", "text"), build_entries, schema)


def _select_cheapest_probes(
    options: DataFrame, sizes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Select the lowest-cost probes for each node.

    Each option is a posting ``list`` of length ``cost`` that must be probed for a segment's ``point`` 0 or 1.
    """

    def select_probes(batches: Batches) -> Batches:
        for batch in batches:
            size = batch["size"].to_numpy()
            counts = batch["options"].value_lengths().to_numpy()
            segment, point, cost, lists = (
                field.to_numpy() for field in batch["options"].flatten().flatten()
            )
            placements = Placements.of(size, similarity)
            num_segments = segment_count(
                placements.largest[placements.guest == 0], similarity
            )
            required_points = similarity.most_differences(size, size) + 1
            offsets = sizes_to_offsets(counts)
            selected = np.zeros(len(lists), bool)
            for row, span in enumerate(map(slice, offsets[:-1], offsets[1:])):
                costs = np.bincount(
                    2 * segment[span] + point[span], cost[span], 2 * num_segments[row]
                ).reshape(-1, 2)
                selected[span] = (
                    point[span]
                    < allocate_points(costs, required_points[row])[segment[span]]
                )
            yield pa.record_batch(
                {
                    "node": np.repeat(batch["node"].to_numpy(), counts)[selected],
                    "list": lists[selected],
                }
            )

    by_node = options.groupBy("node").agg(
        collect_list(struct("segment", "point", "cost", "list")).alias("options")
    )
    return by_node.join(sizes, "node").mapInArrow(select_probes, "node long, list long")
