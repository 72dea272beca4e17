"""An exact, partition-based Jaccard similarity self-join on word shingles (Deng, Li, Wen and Feng, 2015).

Shingles are hashed into segments, whose number depends on the set's size band. Two similar sets differ in at
most H shingles. Probing a segment for an exact match counts as one *point*, or as two if its one-deletion
neighbourhood is also probed. By the pigeonhole principle, allocating H + 1 points finds every similar set.

``shingles`` and ``segments`` run within tasks. ``index`` builds the inverted index and allocates each set's points
to the shortest posting lists, ``verify`` compares the candidates' words, and ``join`` orchestrates these steps.
"""

from farelake.llm.jaccard.join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from farelake.llm.jaccard.shingles import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "jaccard_components", "jaccard_links"]
