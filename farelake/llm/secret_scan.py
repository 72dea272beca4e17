"""Secret detection using regexes for known formats and a character-level randomness model for the rest."""

import re
from bisect import bisect_left
from itertools import accumulate
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    get,
    initcap,
    lit,
    make_valid_utf8,
    overlay,
    pmod,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    stack,
    transform,
    upper,
)

from farelake.llm.batches import map_text_batches
from farelake.llm.documents import doc_id, text
from farelake.llm.markov import RandomnessModel

Span = tuple[str, int, int]

PATTERN_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_VALUE_LENGTH = 8
_ACCESS_KEY_PATTERN = re.compile("AKIA[A-Z0-9]{12,}")
_HEX_PATTERN = re.compile("[0-9a-f]{32,}")
_CANDIDATE_PATTERN = re.compile("([A-Za-z0-9+/_-]{16,})={0,2}")

# Tokens with digits between letters or alternating case are not words, so exclude them from the negative samples.
_AMBIGUOUS_TOKEN_PATTERN = "[A-Za-z][0-9]++[A-Za-z]|[a-z][A-Z][a-z]?[A-Z]"

# Common key alphabets: hexadecimal, and bases 32, 36, 52, 62 and 64.
_KEY_ALPHABETS = (
    digits + "abcdef",
    digits + "ABCDEF",
    ascii_uppercase + "234567",
    ascii_lowercase + digits,
    ascii_uppercase + digits,
    ascii_letters,
    ascii_letters + digits,
    ascii_letters + digits + "+/",
    ascii_letters + digits + "_-",
)

# Common words in source code identifiers and paths.
_IDENTIFIER_WORDS = """
account action adapter add address all api application array async attribute base batch body buffer build button
by cache callback channel check child class client column command config connection content context control count
create current data default delete directory document element enable engine error event exception export factory
field file filter find for format from function get global group handler header http id image import index input
instance interface item json layout length library line list load local manager map max message method model
module name network node number object of on option order output package page parameter parse path pool process
property provider query queue read record request resource response result return row schema search server service
session set size source start state status stream string system table target test thread time to type update url
user util v1 v2 value version view window with worker write
""".split()


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, min_bits: float = 16
) -> DataFrame:
    """Return each ``doc_id`` with its secret ``spans``: ``kind``, ``start`` and exclusive ``end`` in code points.

    Regexes independently match credential assignments (e.g. to ``password``), access keys and long hex strings.
    The model flags any other run of 16 or more key characters whose log-likelihood ratio is at least
    ``min_bits``. Spans are sorted by start, then by ``PATTERN_KINDS`` order. Each row is scanned independently,
    even if its id is null or duplicated. Null or empty texts have no spans.
    """
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

    def scan_batch(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].to_pylist()
        spans = list(map(_find_pattern_spans, texts))
        candidates = [
            (row, match)
            for row, content in enumerate(texts)
            for match in _find_unmatched_candidates(content, spans[row])
        ]
        scores = model.bits(
            pa.array([match[1] for _, match in candidates], pa.string())
        )
        for (row, match), bits in zip(candidates, scores):
            if bits >= min_bits:
                spans[row].append((MODEL_KIND, *match.span()))
        sorted_spans = [
            sorted(doc_spans, key=lambda span: span[1]) for doc_spans in spans
        ]
        return {
            "doc_id": batch["doc_id"],
            "spans": pa.array(sorted_spans, pa.list_(span_type)),
        }

    texts_df = docs.select(doc_id(), make_valid_utf8(text()).alias("text"))
    return map_text_batches(
        texts_df,
        scan_batch,
        "doc_id long, spans array<struct<kind: string, start: long, end: long>>",
    )


def extract_corpus_samples(docs: DataFrame) -> DataFrame:
    """Extract training samples from the full corpus, labelling regex-matched keys random and plain words non-random."""
    candidates_df = docs.select(
        explode(regexp_extract_all(text(), lit(_CANDIDATE_PATTERN.pattern))).alias(
            "text"
        )
    )
    labelled_df = candidates_df.withColumn(
        "is_random",
        col("text").rlike(f"^({_ACCESS_KEY_PATTERN.pattern}|{_HEX_PATTERN.pattern})$"),
    )
    return labelled_df.filter(
        col("is_random") | ~col("text").rlike(_AMBIGUOUS_TOKEN_PATTERN)
    )


def generate_synthetic_samples(
    spark: SparkSession, samples_per_label: int = 50_000
) -> DataFrame:
    """Generate labelled samples a corpus may lack: keys in common alphabets and identifiers in common naming styles."""

    def sample_one(options: Column, *salt: Column) -> Column:
        return get(options, pmod(F.hash("id", *salt), size(options)))

    def sample_many(options: Column, count: int) -> Column:
        return transform(
            sequence(lit(1), lit(count)), lambda index: sample_one(options, index)
        )

    def to_array(options: list[str] | tuple[str, ...]) -> Column:
        return split(lit(" ".join(options)), " ")

    base_df = spark.range(samples_per_label).withColumns(
        {
            "alphabet": split(sample_one(to_array(_KEY_ALPHABETS)), ""),
            "words": sample_many(to_array(_IDENTIFIER_WORDS), 4),
        }
    )
    pascal_case = replace(initcap(concat_ws(" ", "words")), lit(" "))
    camel_case = overlay(pascal_case, col("words")[0], 1)
    joined_names = [concat_ws(separator, "words") for separator in ("_", "-", "/", "")]
    identifier = sample_one(
        array(pascal_case, camel_case, upper(joined_names[0]), *joined_names)
    )
    key = concat_ws("", sample_many(col("alphabet"), 40))
    return base_df.select(
        stack(lit(2), key, lit(True), identifier, lit(False)).alias("text", "is_random")
    )


def _find_pattern_spans(content: str) -> list[Span]:
    assignments = (
        _ASSIGNMENT_PATTERN.finditer(content)
        if "=" in content or ":" in content
        else ()
    )
    matches_by_kind = (
        (match for match in assignments if len(match[2]) >= _MIN_ASSIGNED_VALUE_LENGTH),
        _ACCESS_KEY_PATTERN.finditer(content),
        _HEX_PATTERN.finditer(content),
    )
    spans = (
        (kind, *match.span())
        for kind, matches in zip(PATTERN_KINDS, matches_by_kind)
        for match in matches
    )
    return sorted(spans, key=lambda span: span[1])


def _find_unmatched_candidates(content: str, spans: list[Span]) -> list[re.Match]:
    """Return candidates for model scoring that do not overlap ``spans``, which must be sorted by start."""
    starts = [start for _, start, _ in spans]
    max_ends = list(accumulate((end for _, _, end in spans), max, initial=0))
    return [
        match
        for match in _CANDIDATE_PATTERN.finditer(content)
        if max_ends[bisect_left(starts, match.end())] <= match.start()
    ]
