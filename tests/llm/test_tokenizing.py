import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from farelake.llm import tokenizing
from farelake.llm.tokenizing import Encoder, resolve_tokenizer_path
from farelake.llm.word_cache import WordCache
from tests.llm.corpus import tokenize_whole_texts

WHITESPACE_CHARS = [
    chr(code_point)
    for code_point in [*range(0x3001), 0xFEFF]
    if chr(code_point).isspace() or code_point in (0x180E, 0x200B, 0xFEFF)
]
TEXT_FRAGMENTS = [
    "word",
    "A",
    "'s",
    "'",
    "ll",
    "é",
    "Σ",
    "İ",
    "12",
    ".",
    "<",
    "😀",
    "中",
    "<|endoftext|>",
    "\x00",
    *" " * 8,
]
COMBINING_MARKS = ["\N{COMBINING ACUTE ACCENT}", "\N{COMBINING LONG SOLIDUS OVERLAY}"]


def encode(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    return [chunk.tolist() for chunk in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_whole_text_tokenization(vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_WORDS", 500)
    rng = random.Random(0)
    encoder = Encoder(Path(resolve_tokenizer_path(vocabulary)).read_text(), end_id=7)
    for whitespace in WHITESPACE_CHARS:
        texts = [
            "".join(
                rng.choices(
                    [*TEXT_FRAGMENTS, *COMBINING_MARKS, *whitespace * 4], k=size % 25
                )
            )
            for size in range(200)
        ]
        assert encode(encoder, texts) == tokenize_whole_texts(vocabulary, texts, 7)
    assert encode(encoder, ["", ""]) == [[7], [7]]


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_latin_text_matches_whole_text_tokenization(vocabulary):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*map(chr, range(0x41, 0x250)), *" " * 100], k=60))
        for _ in range(2000)
    ]
    encoder = Encoder(Path(resolve_tokenizer_path(vocabulary)).read_text(), end_id=7)
    assert encode(encoder, texts) == tokenize_whole_texts(vocabulary, texts, 7)


def test_cache_distinguishes_similar_words_and_retokenizes_only_oversized_entries():
    ids_by_word = {b"a": [1], b"a\0": [70_000], b" ": [], b"x" * 23: [2] * 11}
    oversized = {b"x" * 24: [3], b"x" * 23 + b"y": [4], b"x" * 279: [5], b"b": [6] * 12}
    ids_by_word |= oversized
    cache = WordCache(1000, largest_id=70_000)
    cache_misses = []

    def tokenize(word):
        cache_misses.append(word)
        return ids_by_word[word]

    for _ in range(2):
        assert cache.look_up(pa.array(list(ids_by_word)), tokenize).to_pylist() == list(
            ids_by_word.values()
        )
    assert cache_misses == [*ids_by_word, *oversized]


def test_unsupported_pre_tokenizer_falls_back_to_whole_text_tokenization():
    config = json.loads(Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    expected = Tokenizer.from_str(json.dumps(config)).encode("Yes, no.").ids
    assert encode(Encoder(json.dumps(config), end_id=7), ["Yes, no."]) == [
        [*expected, 7]
    ]
