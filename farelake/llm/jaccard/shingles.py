"""Word shingling and the Jaccard similarity threshold for shingle sets."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from farelake.llm.batches import (
    Words,
    hash_weights,
    sizes_to_offsets,
    positions_in_runs,
    splitmix64_mix,
)

_WORD_CLASSES = bytes(byte not in b" \t\n\x0b\x0c\r" for byte in range(256))


@dataclass(frozen=True)
class Similarity:
    """Match criteria: the shingle width in ``words`` and the minimum Jaccard similarity in ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 1 <= self.percent <= 100:
            raise ValueError("a shingle needs a word, and percent must be 1 to 100")

    def links(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        return 100 * size // self.percent

    def most_differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between two matching sets of these sizes."""
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text in a batch, stored in flat arrays.

    Two shingles share a code if and only if their words are equal after ASCII lowercasing. A text shorter than
    the shingle width yields one shingle, and a text without words yields none.
    """

    codes: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def of(texts: pa.Array, width: int) -> "ShingleSets":
        words = Words.of(pc.ascii_lower(texts), _WORD_CLASSES)
        # Pad the end of each text so that a short text still forms a full shingle.
        offsets = sizes_to_offsets(words.per_text + width)
        word_positions = np.repeat(offsets[:-1], words.per_text) + positions_in_runs(
            words.per_text
        )
        word_codes = np.full(offsets[-1], -1, np.int32)
        word_hashes = np.zeros(offsets[-1], np.uint64)
        word_codes[word_positions], word_hashes[word_positions] = (
            words.codes,
            words.hashes(),
        )

        counts = np.maximum(words.per_text - width + 1, words.per_text > 0)
        starts = np.repeat(offsets[:-1], counts) + positions_in_runs(counts)
        hashes = splitmix64_mix(
            (sliding_window_view(word_hashes, width) @ hash_weights(width))[starts]
        )
        codes = factorize_windows(
            sliding_window_view(word_codes, width), starts, hashes
        )
        hash_by_code = np.empty_like(hashes)
        hash_by_code[codes] = hashes

        packed_keys = np.sort(np.repeat(np.arange(len(texts)) << 32, counts) | codes)
        packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
        distinct_codes = packed_keys & 0xFFFFFFFF
        sizes = np.bincount(packed_keys >> 32, minlength=len(texts))
        return ShingleSets(
            distinct_codes,
            hash_by_code[distinct_codes],
            sizes_to_offsets(sizes)[:-1],
            sizes,
        )

    def members(self, rows: np.ndarray) -> np.ndarray:
        """Return the concatenated indices into ``codes`` and ``hashes`` of the given rows' shingles."""
        return np.repeat(self.starts[rows], self.sizes[rows]) + positions_in_runs(
            self.sizes[rows]
        )


def factorize_windows(
    windows: np.ndarray, starts: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Encode the windows at ``starts`` as integer codes that are equal if and only if the windows are.

    A single sort of the hashes, with their indices packed into the low bits, groups equal windows together.
    In the rare case of a hash collision, this falls back to dictionary-encoding the windows themselves.
    """
    index_bits = np.uint64(len(starts).bit_length())
    sorted_keys = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(starts), dtype=np.uint64)
    )
    prefixes = sorted_keys >> index_bits
    order = (sorted_keys - (prefixes << index_bits)).view(np.int64)
    is_first = np.diff(prefixes, prepend=~prefixes[:1]) != 0
    duplicates = np.flatnonzero(~is_first)
    if (
        windows[starts[order[duplicates]]] != windows[starts[order[duplicates - 1]]]
    ).any():
        rows = pa.Array.from_buffers(
            pa.binary(windows[0].nbytes),
            len(starts),
            [None, pa.py_buffer(windows[starts])],
        )
        return rows.dictionary_encode().indices.to_numpy()
    codes = np.empty(len(starts), np.int64)
    codes[order] = np.cumsum(is_first) - 1
    return codes
