"""Data selection by importance resampling (Xie et al., 2023).

Target text and raw text are each modelled as a bag of hashed unigrams and bigrams. A document's importance
weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking the top
k samples k documents without replacement, in proportion to their weights.
"""

from dataclasses import dataclass
from string import punctuation, whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log

from farelake.llm.batches import (
    Words,
    distributed_bincount,
    map_text_batches,
    splitmix64_mix,
)
from farelake.llm.documents import (
    KEY_TYPE,
    doc_id,
    aggregate_quality_labels,
    row_key,
    text,
    uniform,
)
from farelake.operators.skew import Lookup
from farelake.sources.scratch import materialize_and_observe

# Each run of punctuation is a separate token.
_TOKEN_CLASSES = bytes(
    0 if chr(byte) in whitespace else 2 if chr(byte) in punctuation else 1
    for byte in range(256)
)

_HISTOGRAM_BINS = 4096


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target probability to raw probability for each hash bucket."""

    log_ratios: np.ndarray

    @staticmethod
    def fit(
        raw: DataFrame, target: DataFrame, buckets: int = 1 << 16, prior: float = 5
    ) -> "ImportanceModel":
        """Fit the model from the n-gram counts of the ``text`` column in both tables.

        Target counts are smoothed with an average of ``prior`` pseudocounts per bucket, following the raw distribution.
        A small target therefore has little effect on rare n-grams, and an empty one gives all documents equal weight.
        """
        raw_counts = _count_ngram_buckets(raw, buckets) + 1
        raw_probs = raw_counts / raw_counts.sum()
        target_counts = (
            _count_ngram_buckets(target, buckets) + prior * buckets * raw_probs
        )
        return ImportanceModel(np.log(target_counts / target_counts.sum() / raw_probs))

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return ``key``, ``n_ngrams`` and ``log_weight`` for each document. Empty texts have a log weight of 0."""

        def compute_weights(batch: pa.RecordBatch) -> dict:
            row_ids, buckets = hash_ngrams(batch["text"], len(self.log_ratios))
            return {
                "key": batch["key"],
                "n_ngrams": np.bincount(row_ids, minlength=len(batch)),
                "log_weight": np.bincount(
                    row_ids, self.log_ratios[buckets], len(batch)
                ).astype(float),
            }

        return map_text_batches(
            docs.select(row_key(), text()),
            compute_weights,
            f"key {KEY_TYPE}, n_ngrams long, log_weight double",
        )


def resample(
    docs: DataFrame, model: ImportanceModel, share: float, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``key``, ``n_ngrams``, ``log_weight``, the noisy ``score`` and ``kept`` for each document.

    The top ``share`` of rows by score are kept. The noise is derived from the ID, which may be null, and the text.
    Duplicate rows therefore have equal scores, and all rows tied at the cutoff are kept.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    score = col("log_weight") - log(-log(uniform("key", seed)))
    scored, row_count = materialize_and_observe(
        model.weigh(docs).withColumn("score", score), F.count("*")
    )
    sample_size = round(share * row_count)
    is_selected = (
        col("score") >= find_kth_largest(scored, "score", sample_size)
        if sample_size
        else lit(False)
    )
    return scored.select("key.doc_id", "*", is_selected.alias("kept"))


def resample_by_quality(
    docs: DataFrame, labels: DataFrame, share: float | None = None, seed: int = 0
) -> DataFrame:
    """Run ``resample`` with the documents labelled good as the target distribution.

    ``share`` defaults to the fraction of labelled documents that are good, or to 1 if there are no labels.
    """
    labelled = aggregate_quality_labels(labels)
    good_ids = Lookup(labelled.filter("good").select("doc_id"), ["doc_id"])
    model = ImportanceModel.fit(
        docs, good_ids.join_to(docs.select(doc_id(), text()), "left_semi")
    )
    if share is None:
        share = (
            good_ids.size / num_labelled if (num_labelled := labelled.count()) else 1
        )
    return resample(docs, model, share, seed)


def hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram.

    A token equal to the previous one is replaced by a sentinel. All consecutive repetition then maps to the
    same buckets, giving a clear signal instead of being diluted among the n-grams of ordinary text.
    """
    words = Words.of(texts, _TOKEN_CLASSES)
    row_ids = np.repeat(np.arange(len(texts)), words.per_text)
    same_row = row_ids[1:] == row_ids[:-1]
    unigrams = words.hashes()
    unigrams[1:][same_row & (words.codes[1:] == words.codes[:-1])] = 1
    bigrams = (splitmix64_mix(unigrams[:-1]) + unigrams[1:])[same_row]
    hashes = np.concatenate([unigrams, bigrams])
    return np.concatenate([row_ids, row_ids[1:][same_row]]), (
        hashes % np.uint64(buckets)
    ).view(np.int64)


def find_kth_largest(df: DataFrame, column: str, k: int) -> float:
    """Return the exact ``k``-th largest (1-based) of a column of finite values, refining histograms to avoid a sort."""
    value = col(column)
    low, high = df.agg(F.min(value), F.max(value)).first()
    while low < high:
        bin_index = floor((value - low) / (high - low) * _HISTOGRAM_BINS)
        bins = (
            df.filter(value.between(low, high))
            .groupBy(bin_index)
            .agg(F.count("*"), F.min(value), F.max(value))
        )
        for _, count, low, high in sorted(bins.collect(), reverse=True):
            if k <= count:
                break
            k -= count
    return low


def _count_ngram_buckets(docs: DataFrame, buckets: int) -> np.ndarray:
    return distributed_bincount(
        docs.select(text()),
        lambda batch: hash_ngrams(batch["text"], buckets)[1],
        buckets,
    )
