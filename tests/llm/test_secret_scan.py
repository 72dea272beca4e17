"""Tests for secret scanning. All credentials here are fake."""

import random
import re
from collections import Counter
from hashlib import sha256
from string import ascii_letters, ascii_lowercase, digits

import pyarrow as pa
import pytest

from farelake.llm import queries
from farelake.llm.markov import RandomnessModel
from farelake.llm.secret_scan import (
    extract_corpus_samples,
    generate_synthetic_samples,
    scan_secrets,
)
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, make_documents_df, read_table

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def by_pattern(text):
    spans = []
    for kind, pattern, group, min_length in SECRET_PATTERNS:
        spans += [
            (kind, *match.span())
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, data_dir):
    docs_df = queries.table(spark, str(data_dir / "sf0.01"), "documents")
    return RandomnessModel.fit(
        extract_corpus_samples(docs_df).unionByName(generate_synthetic_samples(spark))
    )


def find_secret_spans(spark, model, texts):
    rows = (
        scan_secrets(make_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    return [list(map(tuple, row.spans)) for row in rows]


def test_query_matches_reference_regexes_without_flagging_prose(spark, data_dir):
    folder = data_dir / "sf0.01"
    expected = Counter()
    for doc in read_table(folder):
        spans = by_pattern(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in SECRET_PATTERNS
        ]
        expected[
            doc["doc_id"],
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ] += 1
    assert to_multiset(queries.secret_spans(spark, str(folder))) == expected


def test_scan_matches_reference_regexes_on_boundary_cases(spark, model):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "=",
        " : ",
        '"',
        "😀",
        "abcd",
        "0123456789abcdef",
        "AKIA",
        "ABCDEF",
        *" \n",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(2000)]
    regex_spans = [
        [span for span in spans if span[0] != "random"]
        for spans in find_secret_spans(spark, model, texts)
    ]
    assert regex_spans == list(map(by_pattern, texts))
    assert {span[0] for spans in regex_spans for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_model_detects_keys_missed_by_regexes(spark, model):
    texts = [
        "é😀 use Zq8vK2xT0pLm7RwB3nYc== with getUserAccountById",
        "token=Zq8vK2xT0pLm7RwB3nYc",
    ]
    assert find_secret_spans(spark, model, texts) == [
        [("random", 7, 29)],
        [("assign", 0, 26)],
    ]


def test_held_out_accuracy(model):
    rng = random.Random(0)
    alphabets = [ascii_letters + digits, ascii_lowercase + digits, digits + "ABCDEF"]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 50)))
        for _ in range(1000)
    ]
    identifiers = [
        name
        for module in (pa, pa.compute, pytest, random, re)
        for name in dir(module)
        if len(name) >= 16
    ]
    assert (model.bits(pa.array(keys)) >= 16).mean() >= 0.98
    assert (
        len(identifiers) > 100
        and (model.bits(pa.array(identifiers)) >= 16).mean() <= 0.02
    )


def test_handles_edge_case_rows(spark, model):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    assert extract_corpus_samples(docs_df).count() == 0
    span_counts_df = scan_secrets(docs_df, model).selectExpr("doc_id", "size(spans)")
    assert to_multiset(span_counts_df) == Counter((row[0], 0) for row in EDGE_CASE_ROWS)


def test_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        scan_secrets(
            docs_df, RandomnessModel.fit(extract_corpus_samples(docs_df))
        ).count()
        == 0
    )
