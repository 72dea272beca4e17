"""A per-worker cache of word token ids, stored in a fixed-size hash table backed by flat arrays.

A dictionary of Python objects would take three times the memory and would not support vectorized batch lookups.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from farelake.llm.batches import (
    hash_weights,
    sizes_to_offsets,
    splitmix64_mix,
    get_utf8_buffers,
)

# A slot holds a word's bytes and its token ids, each with its length in the last element. Longer words are not cached.
_KEY_BYTES, _ID_PLACES = 24, 12
_MAX_PROBES = 8


class WordCache:
    """Caches up to ``num_slots`` words with token ids up to ``largest_id``. Evicts an entry if probing finds no free slot."""

    def __init__(self, num_slots: int, largest_id: int) -> None:
        self._keys = np.zeros((num_slots, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((num_slots, _ID_PLACES), np.min_scalar_type(largest_id))

    def look_up(
        self, words: pa.Array, tokenize: Callable[[bytes], list[int]]
    ) -> pa.LargeListArray:
        """Return the token ids of each non-empty word. ``tokenize`` is called only on cache misses."""
        keys = _pad_runs(*get_utf8_buffers(words), _KEY_BYTES).view(np.uint64)
        slots, is_hit = self._search(keys)
        rows = self._ids[slots[is_hit]]
        cached = pa.LargeListArray.from_arrays(
            sizes_to_offsets(rows[:, -1]), rows[np.arange(_ID_PLACES) < rows[:, -1:]]
        )
        new_ids = pa.array(
            list(map(tokenize, words.filter(~is_hit).to_numpy(zero_copy_only=False))),
            cached.type,
        )
        self._store(
            slots[~is_hit],
            keys[~is_hit],
            _pad_runs(
                new_ids.values.to_numpy(), new_ids.offsets.to_numpy(), _ID_PLACES
            ),
        )
        indices = (
            np.where(is_hit, np.cumsum(is_hit), len(cached) + np.cumsum(~is_hit)) - 1
        )
        return pa.concat_arrays([cached, new_ids]).take(indices)

    def clear(self) -> None:
        self._keys.fill(0)

    def _search(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's slot (its insertion slot on a miss) and a mask of cache hits."""
        slots = (
            splitmix64_mix(keys @ hash_weights(keys.shape[1]))
            % np.uint64(len(self._keys))
        ).view(np.int64)
        is_hit = np.zeros(len(keys), bool)
        pending = np.arange(len(keys))
        for step in range(_MAX_PROBES):
            slots[pending] = (slots[pending] + step) % len(self._keys)
            stored_keys = self._keys[slots[pending]]
            is_hit[pending] = (stored_keys == keys[pending]).all(axis=1)
            pending = pending[~is_hit[pending] & (stored_keys[:, -1] != 0)]
        return slots, is_hit

    def _store(self, slots: np.ndarray, keys: np.ndarray, ids: np.ndarray) -> None:
        cacheable = np.flatnonzero(
            (keys.view(np.uint8)[:, -1] < _KEY_BYTES) & (ids[:, -1] < _ID_PLACES)
        )
        unique_slots, first_index = np.unique(slots[cacheable], return_index=True)
        self._keys[unique_slots], self._ids[unique_slots] = (
            keys[cacheable[first_index]],
            ids[cacheable[first_index]],
        )


def _pad_runs(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Pad each run of values to a fixed-width row whose last element is its length, or ``width`` if it does not fit."""
    lengths = np.diff(offsets).clip(max=width)
    rows = sliding_window_view(np.pad(values, (0, width)), width)[offsets[:-1]] * (
        np.arange(width) < lengths[:, None]
    )
    rows[:, -1] = lengths
    return rows
