"""Distinguish random strings from ordinary identifiers using two character-level Markov models."""

from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farelake.llm.batches import (
    distributed_bincount,
    positions_in_runs,
    get_utf8_buffers,
)

ALPHABET = ascii_letters + digits + "+/_-"

# Markov order: the number of preceding characters used to predict the next one.
ORDER = 2

# Symbol 0 represents both start-of-string padding and any byte outside the alphabet.
_NUM_SYMBOLS = len(ALPHABET) + 1
_BYTE_TO_SYMBOL = np.array([ALPHABET.find(chr(byte)) + 1 for byte in range(256)])
_NUM_TRANSITIONS = _NUM_SYMBOLS ** (ORDER + 1)

# Each order is smoothed towards the next lower one with a pseudocount and a fixed minimum backoff weight.
_PRIOR_CHARACTERS, _LEAST_BACKOFF = 50, 0.1


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios, in bits, of the random model to the ordinary model."""

    log_ratios: np.ndarray

    @staticmethod
    def fit(samples: DataFrame) -> "RandomnessModel":
        """Fit both models by counting transitions in ``text`` per ``is_random`` label. Rows with a null are skipped."""

        def encode_batch(batch: pa.RecordBatch) -> np.ndarray:
            rows, transitions = _encode_transitions(batch["text"])
            return batch["label"].to_numpy()[rows] * _NUM_TRANSITIONS + transitions

        labelled = samples.select(
            "text", col("is_random").cast("long").alias("label")
        ).dropna()
        counts = distributed_bincount(
            labelled, encode_batch, 2 * _NUM_TRANSITIONS
        ).reshape(2, *[_NUM_SYMBOLS] * (ORDER + 1))
        ordinary_probs, random_probs = map(_interpolate_probabilities, counts)
        return RandomnessModel(
            np.log2(random_probs / ordinary_probs).astype(np.float32).ravel()
        )

    def bits(self, strings: pa.Array) -> np.ndarray:
        """Return each string's log-likelihood ratio, which is positive if it is more likely under the random model."""
        rows, transitions = _encode_transitions(strings)
        return np.bincount(rows, self.log_ratios[transitions], len(strings))


def _encode_transitions(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's row index and a transition id that encodes the character and its context."""
    data, offsets = get_utf8_buffers(strings)
    lengths = np.diff(offsets)
    symbols = _BYTE_TO_SYMBOL[data]
    positions = positions_in_runs(lengths)
    context = sum(
        np.roll(symbols, lag) * (positions >= lag) * _NUM_SYMBOLS**lag
        for lag in range(1, ORDER + 1)
    )
    return np.repeat(np.arange(len(strings)), lengths), context + symbols


def _interpolate_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate the probabilities of the last axis given the others, interpolated with the lower-order models."""
    lower_order = (
        _interpolate_probabilities(counts.sum(axis=0))
        if counts.ndim > 1
        else 1 / _NUM_SYMBOLS
    )
    estimate = (counts + _PRIOR_CHARACTERS * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + _PRIOR_CHARACTERS
    )
    return (1 - _LEAST_BACKOFF) * estimate + _LEAST_BACKOFF * lower_order
