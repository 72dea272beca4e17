"""Vectorised text processing on Arrow batches, sliced to limit Python worker memory usage."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use tens of bytes of memory per byte of text.
SLICE_BYTES = 1 << 20


def slice_batches(batches: Batches, *columns: str) -> Batches:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` in the given columns."""
    for batch in batches:
        row_sizes = sum(
            pc.binary_length(batch[name]).to_numpy().astype(np.int64)
            for name in columns
        )
        yield from (
            batch.slice(start, length) for start, length in slice_bounds(row_sizes)
        )


def slice_bounds(row_sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start row and row count of each slice, given the row sizes in bytes."""
    slice_ids = (np.cumsum(row_sizes) - row_sizes) // SLICE_BYTES
    _, starts, counts = np.unique(slice_ids, return_index=True, return_counts=True)
    return zip(starts.tolist(), counts.tolist())


def map_text_batches(
    df: DataFrame, map_fn: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``map_fn``, which returns a dict of output columns, to each batch slice. ``text`` must not be null."""
    return df.mapInArrow(
        lambda batches: map(
            pa.record_batch, map(map_fn, slice_batches(batches, "text"))
        ),
        schema,
    )


def distributed_bincount(
    df: DataFrame, bin_fn: Callable[[pa.RecordBatch], np.ndarray], num_bins: int
) -> np.ndarray:
    """Count each index below ``num_bins`` that ``bin_fn`` returns across all slices. Only counts are shuffled."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(num_bins, np.int64)
        for batch in slice_batches(batches, "text"):
            counts += np.bincount(bin_fn(batch), minlength=num_bins)
        yield pa.record_batch(
            {"kind": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    bins, counts = (
        df.mapInArrow(count_partition, "kind long, count long")
        .groupBy("kind")
        .sum("count")
        .toArrow()
        .columns
    )
    totals = np.zeros(num_bins, np.int64)
    totals[bins.to_numpy()] = counts.to_numpy()
    return totals


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive runs to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(size)`` for each size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_weights(count: int) -> np.ndarray:
    """Return deterministic, pseudorandom odd weights for hashing a sequence as a weighted sum."""
    return splitmix64_mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and each text's offset into them."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_bytes(values: pa.Array) -> np.ndarray:
    """Hash each non-empty value to 64 bits using a position-weighted byte sum. Hashes are stable across tasks."""
    data, offsets = get_utf8_buffers(values)
    lengths = np.diff(offsets)
    terms = hash_weights(lengths.max(initial=0))[positions_in_runs(lengths)] * (
        data + np.uint64(1)
    )
    return splitmix64_mix(np.add.reduceat(terms, offsets[:-1]))


def binary_array_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array of the bytes between consecutive offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


@dataclass(frozen=True)
class Words:
    """The flattened, dictionary-encoded words of a batch. Words share a code if and only if their bytes are equal."""

    codes: np.ndarray
    vocabulary: pa.Array
    per_text: np.ndarray

    @staticmethod
    def of(texts: pa.Array, byte_classes: bytes) -> "Words":
        """Tokenise into maximal runs of same-class bytes. ``byte_classes`` has 256 entries; 0 marks delimiters."""
        data, offsets = get_utf8_buffers(texts)
        classes = np.frombuffer(data.tobytes().translate(byte_classes), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(classes[bounds[:-1]])
        encoded = (
            binary_array_from_offsets(data, bounds).take(word_runs).dictionary_encode()
        )
        return Words(
            encoded.indices.to_numpy(),
            encoded.dictionary,
            np.diff(np.searchsorted(bounds[word_runs], offsets)),
        )

    def hashes(self) -> np.ndarray:
        return hash_bytes(self.vocabulary)[self.codes]
