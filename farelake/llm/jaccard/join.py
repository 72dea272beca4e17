"""Jaccard similarity self-join and near-duplicate clustering of documents."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    max_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    unhex,
)

from farelake.llm.batches import map_text_batches, sizes_to_offsets
from farelake.llm.documents import (
    KEY_TYPE,
    filter_kept_documents,
    row_key,
    text,
    uniform,
)
from farelake.llm.jaccard.index import (
    InvertedIndex,
    build_inverted_index,
    find_candidate_keys,
)
from farelake.llm.jaccard.segments import Placements
from farelake.llm.jaccard.shingles import ShingleSets, Similarity
from farelake.llm.jaccard.verify import verify_candidate_pairs
from farelake.llm.settings import enable_shuffle_cleanup
from farelake.operators.components import connected_components
from farelake.operators.skew import Lookup, salted_join
from farelake.sources.scratch import materialize, materialize_and_observe

# Target bytes of text per block of nodes. A task holds two blocks in memory at a time.
BLOCK_BYTES = 1 << 20


def jaccard_components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster documents into the connected components of their Jaccard similarity graph.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``key`` and ``leader`` for each document. The component
    id is the smallest document id in the component, and ``leader`` is the key of that representative row. Null
    ids match normally, but represent a component only if it has no non-null id. Null texts and texts without
    words match nothing, not even their exact duplicates. Rows that share an id match only if their texts do.

    The cost of a near-duplicate cluster is linear in its size rather than quadratic: each probe is first compared
    with one pivot from its posting list, and then only with the postings that are not yet in its component.
    """
    with enable_shuffle_cleanup(docs.sparkSession):
        corpus = _Corpus(docs, similarity, block_bytes)
        labelled = corpus.nodes.join(_find_components(corpus.nodes, similarity), "node")
    leaders = Lookup(
        labelled.groupBy("component").agg(_min_key().alias("leader")), ["component"]
    )
    with_leader = corpus.distinct.join(
        leaders.join_to(labelled.select("key", "component")), "key", "left"
    )
    rows = corpus.rows_with(
        with_leader.select("digest", coalesce("leader", "key").alias("leader"))
    )
    return rows.selectExpr(
        "key.doc_id",
        "size AS n_shingles",
        "leader.doc_id AS component_id",
        "key",
        "leader",
    )


def jaccard_links(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similarity edges between distinct texts, and the mapping from documents to texts.

    A text is identified by ``text_id``, the smallest id among its documents. Edges have ``text_id``, ``other_id``
    (at least ``text_id``) and the ``shared`` shingle count. The mapping has ``doc_id``, ``text_id`` and
    ``n_shingles``. The edge count is quadratic in the size of a cluster; ``jaccard_components`` avoids that cost.
    """
    with enable_shuffle_cleanup(docs.sparkSession):
        corpus = _Corpus(docs, similarity, block_bytes)
        nodes = corpus.nodes
        index = build_inverted_index(corpus.nodes, similarity)
    matches = verify_candidate_pairs(
        index, nodes.withColumn("component", col("node")), similarity, spanning=False
    )
    edges = matches.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other", "shared"
    ).distinct()
    for endpoint in ("node", "other"):
        edges = edges.join(
            nodes.selectExpr(f"node AS {endpoint}", f"key.doc_id AS {endpoint}_doc"),
            endpoint,
        )
    endpoints = sort_array(array("node_doc", "other_doc"))
    doc_to_text = corpus.rows_with(
        corpus.distinct.selectExpr("digest", "key AS leader")
    )
    return (
        edges.select(
            endpoints[0].alias("text_id"), endpoints[1].alias("other_id"), "shared"
        ),
        doc_to_text.selectExpr(
            "key.doc_id", "leader.doc_id AS text_id", "size AS n_shingles"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep only the representative row of each ``jaccard_components`` cluster, with all its columns."""
    key_counts = jaccard_components(docs, similarity).groupBy("key", "leader").count()
    # A duplicated row also gets a false ``kept`` flag, so that only one of its copies is retained.
    keep_flags = key_counts.selectExpr(
        "key", "explode(array(key = leader, key = leader AND count = 1)) AS kept"
    )
    return filter_kept_documents(docs, keep_flags)


def _min_key() -> Column:
    """Return an aggregate expression for the key with the smallest id, nulls last."""
    return expr("min(struct(key.doc_id IS NULL, key)).key")


class _Corpus:
    """Materialized inputs of the similarity join.

    ``rows`` is a narrow profile of every row, ``distinct`` has the distinct texts that contain words, and
    ``nodes`` has those that are match candidates. Identical texts are deduplicated by their SHA-256 digest.
    """

    def __init__(
        self, docs: DataFrame, similarity: Similarity, block_bytes: int
    ) -> None:
        texts = docs.select(row_key(), text())
        self.rows = materialize(_profile_texts(texts, similarity))
        by_text = self.rows.filter("size > 0").groupBy(
            "digest", "bytes", "size", "family", "allowances"
        )
        self.distinct = materialize(by_text.agg(_min_key().alias("key")))
        candidates = self.distinct.join(
            find_candidate_keys(texts, self.distinct, similarity), "key"
        )
        with_text = (
            Lookup(_assign_blocks(candidates, block_bytes), ["key"])
            .join_to(texts)
            .dropDuplicates(["key"])
        )
        self.nodes = materialize(
            with_text.withColumn("node", monotonically_increasing_id())
        )

    def rows_with(self, leaders: DataFrame) -> DataFrame:
        """Join each row to its ``leader`` on ``digest``. A row without words falls back to its own key."""
        return salted_join(self.rows, leaders, ["digest"], "left").withColumn(
            "leader", coalesce("leader", "key")
        )


def _profile_texts(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each row's shingle set ``size``, difference bounds per band (``allowances``) and MinHash (``family``)."""

    def profile_batch(batch: pa.RecordBatch) -> dict:
        sets = ShingleSets.of(batch["text"], similarity.words)
        placements = Placements.of(sets.sizes, similarity)
        allowances = placements.allowance[np.argsort(placements.row, kind="stable")]
        return {name: batch[name] for name in ("key", "digest", "bytes")} | {
            "size": sets.sizes,
            "family": np.minimum.reduceat(
                np.append(sets.hashes.view(np.int64), 2**63 - 1), sets.starts
            ),
            "allowances": pa.ListArray.from_arrays(
                sizes_to_offsets(np.bincount(placements.row, None, len(batch))),
                allowances,
            ),
        }

    with_digest = texts.withColumns(
        {"digest": unhex(sha2("text", 256)), "bytes": octet_length("text")}
    )
    schema = f"key {KEY_TYPE}, digest binary, bytes int, size long, family long, allowances array<long>"
    return map_text_batches(with_digest, profile_batch, schema)


def _assign_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each text to a block, returning ``key``, ``size`` and ``block``.

    Near-duplicates usually share a MinHash (``family``), so they land in adjacent blocks.
    """
    texts, total_bytes = materialize_and_observe(
        texts.select("key", "size", "family", "bytes"), F.sum("bytes")
    )
    salt_counts = texts.groupBy("family").agg(
        F.ceil(F.sum("bytes") * 2 / block_bytes).alias("shares")
    )
    num_blocks = ceil((total_bytes or 1) / block_bytes)
    block_expr = f"(pmod(xxhash64(family), {num_blocks}) + pmod(xxhash64(key), shares)) % {num_blocks} AS block"
    return texts.join(materialize(salt_counts), "family").selectExpr(
        "key", "size", block_expr
    )


def _find_components(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Label each ``node`` with its ``component``.

    A first pass over the pivots connects most of each cluster, and a second over the full index adds the rest.
    """
    index = build_inverted_index(nodes, similarity)
    labels = nodes.selectExpr("node", "node AS component")
    for candidates in (_select_pivots(index), index):
        edges = verify_candidate_pairs(
            candidates, nodes.join(labels, "node"), similarity, spanning=True
        )
        merged = nodes.join(
            connected_components(edges.select("node", "other").union(labels)),
            "node",
            "left",
        )
        labels = materialize(
            merged.select("node", coalesce("component", "node").alias("component"))
        )
    return labels


def _select_pivots(index: InvertedIndex) -> InvertedIndex:
    """Build an index that pairs each probe with only the most central posting of its list, the likeliest match."""
    # Per-node jitter breaks ties the same way in every list, so that a node is compared with few distinct pivots.
    scores = index.postings.groupBy("node").agg(
        (F.sum("company") + uniform("node", 0)).alias("typicality")
    )
    top_node = max_by("node", "typicality").alias("pivot")
    pivots = materialize(
        index.postings.join(scores, "node").groupBy("list").agg(top_node)
    )
    pairs = materialize(
        index.probes.join(pivots, "list")
        .filter("node != pivot")
        .select("node", "pivot")
        .distinct()
    )
    return InvertedIndex(
        pairs.toDF("node", "list"),
        pairs.selectExpr("pivot AS node", "pivot AS list").distinct(),
    )
