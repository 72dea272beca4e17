"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import re
from collections.abc import Callable
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from farelake.llm.batches import binary_array_from_offsets, get_utf8_buffers
from farelake.llm.word_cache import WordCache

# Token id columns are binary, with each value holding a contiguous array of this dtype.
ID_TYPE = np.dtype("<u4")

_CACHED_WORDS = 1 << 20
_PROBE_TEXT = (
    "It's one of the  12 345 ways,\n to say   \tÉté à Köln - 'm ok... 你好 。 "
)

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_PLAIN_WORD_PATTERN = re.compile(f" ?[{_LATIN_LETTERS}]+")

# Control bytes, space, and the UTF-8 lead bytes of all other whitespace characters.
_MAY_BE_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(punctuation.encode()))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Broadcast the vocabulary and return an ``Encoder.encode`` wrapper. Workers reuse their encoder across tasks."""
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"], end_id
            )
        return broadcast_state.value["encoder"].encode(texts)

    return encode


def ids_to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``ids`` at ``offsets`` and return the slices as an Arrow binary array."""
    return binary_array_from_offsets(
        ids.astype(ID_TYPE, copy=False), offsets * ID_TYPE.itemsize
    ).cast(pa.binary())


class Encoder:
    """Tokenizer wrapper that caches frequent words while producing the same ids as full-text tokenization.

    Per-word caching is valid for tokenizers that always start a token at the space before a word and at punctuation
    after a letter, as byte-level and word-level BPE do. Tokenizers that fail a probe for this fall back to full-text
    encoding. Special token strings are treated as ordinary text, so documents cannot inject special tokens.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        self._definition = definition
        self._end_id = end_id
        self._tokenizer: Tokenizer | None = None
        self._by_words = True
        self._known: WordCache | None = None
        self._spelling: dict[int, str] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id appended to each text, and the offsets of the texts."""
        if self._tokenizer is None:
            self._load()
        data, offsets = get_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._by_words:
            space_indices = np.flatnonzero(data[:-1] == ord(" "))
            is_boundary[space_indices[~_MAY_BE_WHITESPACE[data[space_indices + 1]]]] = (
                True
            )
            pre_punct_indices = np.flatnonzero(_IS_PUNCTUATION[data[1:]])
            is_boundary[pre_punct_indices[_IS_LETTER[data[pre_punct_indices]]] + 1] = (
                True
            )
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array_from_offsets(data, boundaries).dictionary_encode()
        ids_per_word = self._known.look_up(words.dictionary, self._ids).take(
            words.indices
        )
        ids = ids_per_word.values.to_numpy().astype(np.uint32)
        text_offsets = ids_per_word.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ]
        return np.insert(ids, text_offsets[1:], self._end_id), text_offsets + np.arange(
            len(offsets)
        )

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = WordCache(
            _CACHED_WORDS, max(self._tokenizer.get_vocab().values())
        )
        self._learn_spelling()
        probe_ids, _ = self.encode(pa.array([_PROBE_TEXT]))
        self._by_words = probe_ids[:-1].tolist() == self._whole(_PROBE_TEXT)
        self._known.clear()

    def _learn_spelling(self) -> None:
        """Map each Latin-1 letter and a word's leading space to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(text: str) -> str:
            text = normalizer.normalize_str(text) if normalizer else text
            return (
                "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
                if pre_tokenizer
                else text
            )

        self._spelling = {
            ord(letter): preprocess(letter) for letter in _LATIN_LETTERS
        } | {ord(" "): preprocess(" a")[:-1]}

    def _ids(self, word: bytes) -> list[int]:
        """Tokenize one word. Words of only Latin-1 letters skip pre-tokenization, which is three times faster."""
        text = word.decode(errors="replace")
        if self._by_words and _PLAIN_WORD_PATTERN.fullmatch(text):
            return [
                token.id
                for token in self._tokenizer.model.tokenize(
                    text.translate(self._spelling)
                )
            ]
        return self._whole(text)

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids
